"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network with position-wise addition, as in Bellare, Rogaway and Spies,
"The FFX Mode of Operation for Format-Preserving Encryption" (2010), with SHA-256 in the round
function. It is intended for pseudonymization and is not a certified cipher.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    transform,
    xxhash64,
)

_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so that it is evaluated once, however many times `body` references it."""
    return transform(array(value), body)[0]


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation keyed by `key`; set `inverse` to decrypt."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, symbols: Column, radices: Column, tweak: str) -> Column:
        """Map an array with 0 <= symbols[i] < radices[i] bijectively to another such array.

        Rounds alternate between even and odd positions, shifting one half by a keyed hash of the
        other. Different tweaks produce unrelated permutations.
        """
        subkey = lit(hashlib.sha256(f"{tweak}:{self.key}".encode()).hexdigest())
        direction = -1 if self.inverse else 1
        rounds = lit(list(range(_ROUNDS))[::direction])

        def run_rounds(radix: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                fixed_half = F.filter(state, lambda _, i: (i + round_idx) % 2 == 0)
                message = concat_ws(
                    ",",
                    subkey,
                    size(state),
                    round_idx,
                    fixed_half.cast("array<string>"),
                )

                def shift_symbol(digest: Column, symbol: Column, i: Column) -> Column:
                    offset = pmod(xxhash64(digest, i), radix[i]) * ((i + round_idx) % 2)
                    return pmod(symbol + direction * offset, radix[i])

                return let(
                    sha2(message, 256),
                    lambda digest: transform(
                        state, lambda s, i: shift_symbol(digest, s, i)
                    ),
                )

            return aggregate(rounds, symbols.cast("array<long>"), apply_round)

        return let(radices, run_rounds)

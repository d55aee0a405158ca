"""Normalized join keys that match plants and complexes despite spelling differences in feeds."""

import re
import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_substr,
    rlike,
    str_to_map,
    transform,
    translate,
    try_element_at,
)

from windlake.functions import ColumnOrName

# The core code is the identifying part of a plant code: six digits, a hyphen and a check digit.
CORE_PATTERN = "[0-9]{6}-[0-9]"

# No character beyond the first two Unicode planes decomposes into a Latin letter or a digit.
_FOLDABLE_CODE_POINTS = range(0x20000)


def plant_core(code: ColumnOrName) -> Column:
    """The first core in a plant code, or null: `EOL.001234-5.01` gives `001234-5`."""
    return regexp_substr(code, lit(CORE_PATTERN))


def has_core_code(code: ColumnOrName) -> Column:
    """Check whether a plant code contains a core code."""
    return rlike(code, lit(CORE_PATTERN))


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name: uppercase it, apply NFKD decomposition and keep only A-Z and 0-9.

    `São João Ⅱ` gives `SAOJOAOII`, `Nº 1` gives `N1` and `-.-` gives the empty key.

    Spark has no Unicode normalization function, but each character maps independently of its
    neighbors, so a lookup table gives the same result. The expression is expensive: on large
    tables use `windlake.operators.name_keys`, which evaluates it once per distinct name.
    """
    single_char_map, multi_char_map = _build_folding_tables()
    folded = translate(
        name,
        "".join(single_char_map) + string.punctuation + " ",
        "".join(single_char_map.values()),
    )
    tokens = regexp_extract_all(
        folded, lit(f"[A-Z0-9]+|[{''.join(multi_char_map)}]"), 0
    )
    expansions = str_to_map(
        lit(",".join(f"{char}:{key}" for char, key in multi_char_map.items()))
    )
    expanded = transform(
        tokens, lambda token: coalesce(try_element_at(expansions, token), token)
    )
    return array_join(expanded, "")


@cache
def _build_folding_tables() -> tuple[dict[str, str], dict[str, str]]:
    """Build the ASCII folding tables for single-character and multi-character replacements."""
    non_alphanumeric = re.compile("[^A-Z0-9]")
    single_char_map, multi_char_map = {}, {}
    for char in map(chr, _FOLDABLE_CODE_POINTS):
        decomposed = unicodedata.normalize("NFKD", char.upper())
        if decomposed != char and (key := non_alphanumeric.sub("", decomposed)):
            (single_char_map if len(key) == 1 else multi_char_map)[char] = key
    return single_char_map, multi_char_map

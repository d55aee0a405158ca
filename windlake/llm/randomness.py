"""Statistical tests for whether a string was drawn at random from its encoding's alphabet."""

import math
from collections import Counter
from collections.abc import Collection, Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Character classes of each encoding, ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "decimal": (digits,),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
    "mixed": (ascii_uppercase, ascii_lowercase, digits + "+/-_"),
}
_RANKS = {
    name: {character: rank for rank, character in enumerate("".join(classes))}
    for name, classes in ENCODINGS.items()
}


def assess_randomness(token: str) -> tuple[str, float]:
    """Return the smallest encoding that covers the token and the combined p-value of all tests.

    The p-value is roughly uniform for random strings and near 0 for words, sequential values and
    placeholders.
    """
    counts = Counter(token)
    encoding = next(
        name for name, ranks in _RANKS.items() if counts.keys() <= ranks.keys()
    )
    alphabet_size = len(_RANKS[encoding])
    ranks = [_RANKS[encoding][character] for character in token]
    p_values = [
        symbol_uniformity_p_value(counts.values(), alphabet_size),
        runs_p_value(ranks, alphabet_size),
        serial_correlation_p_value(ranks),
        step_uniformity_p_value(ranks, alphabet_size),
    ]
    if len(ENCODINGS[encoding]) > 1:
        p_values.append(class_uniformity_p_value(counts, ENCODINGS[encoding]))
    return encoding, _fisher_combined_p_value(p_values)


def symbol_uniformity_p_value(counts: Collection[int], alphabet_size: int) -> float:
    """Chi-squared test that all symbols of the alphabet are equally frequent."""
    length = sum(counts)
    statistic = alphabet_size * sum(count * count for count in counts) / length - length
    return _chi_squared_sf(statistic, alphabet_size - 1)


def class_uniformity_p_value(counts: Counter, classes: Sequence[str]) -> float:
    """Chi-squared test of the digit and letter-case proportions; effective on short strings."""
    expected_per_symbol = counts.total() / sum(map(len, classes))
    statistic = 0.0
    for char_class in classes:
        expected = expected_per_symbol * len(char_class)
        statistic += (
            sum(counts[char] for char in char_class) - expected
        ) ** 2 / expected
    return _chi_squared_sf(statistic, len(classes) - 1)


def runs_p_value(ranks: Sequence[int], alphabet_size: int) -> float:
    """Runs test that the string switches between the alphabet's halves with probability 1/2."""
    in_upper_half = [2 * rank >= alphabet_size for rank in ranks]
    transitions = sum(a != b for a, b in pairwise(in_upper_half))
    num_pairs = max(len(ranks) - 1, 1)
    return _two_sided_p_value((2 * transitions - num_pairs) / math.sqrt(num_pairs))


def serial_correlation_p_value(ranks: Sequence[int]) -> float:
    """Test that consecutive symbols are uncorrelated (lag-1 autocorrelation)."""
    length, mean = len(ranks), sum(ranks) / len(ranks)
    centred = [rank - mean for rank in ranks]
    sum_of_squares = sum(value * value for value in centred)
    if not sum_of_squares:
        return 0.0
    correlation = sum(a * b for a, b in pairwise(centred)) / sum_of_squares
    return _two_sided_p_value((correlation + 1 / length) * math.sqrt(length))


def step_uniformity_p_value(ranks: Sequence[int], alphabet_size: int) -> float:
    """Chi-squared test that the differences between consecutive symbols are uniform.

    This catches counters that wrap around, which show little serial correlation.
    """
    step_counts = Counter(
        (current - previous) % alphabet_size for previous, current in pairwise(ranks)
    )
    return (
        symbol_uniformity_p_value(step_counts.values(), alphabet_size)
        if step_counts
        else 1.0
    )


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))


def _chi_squared_sf(statistic: float, dof: int) -> float:
    """Compute the survival function using the finite series for integer degrees of freedom."""
    half_statistic = max(statistic, 0.0) / 2
    is_odd = dof % 2
    tail = math.erfc(math.sqrt(half_statistic)) if is_odd else 0.0
    term = math.exp(-half_statistic) * (
        2 * math.sqrt(half_statistic / math.pi) if is_odd else 1.0
    )
    for order in range(1, dof // 2 + 1):
        tail += term
        term *= half_statistic / (order + is_odd / 2)
    return min(tail, 1.0)


def _fisher_combined_p_value(p_values: Sequence[float]) -> float:
    product = math.prod(p_values)
    return (
        _chi_squared_sf(-2 * math.log(product), 2 * len(p_values)) if product else 0.0
    )

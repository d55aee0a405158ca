"""Tokenize texts into templates, replacing numbers, names and units with typed slots."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Token kinds. A *view* is a threshold: tokens of that kind or higher are replaced with slots.
LITERAL, NAME, NUMBER, UNIT = range(4)
FULL_VIEW = NAME
# Names are detected by capitalization, so an all-uppercase or all-lowercase copy only matches
# when names are kept as literals.
CASELESS_VIEW = NUMBER
VERBATIM_VIEW = UNIT + 1
VIEWS = (VERBATIM_VIEW, CASELESS_VIEW, FULL_VIEW)

# Character classes.
_GAP, _LETTER, _CAPITAL, _DIGIT, _SEPARATOR, _CURRENCY, _PERCENT = range(7)
_SYMBOL_CLASSES = (
    dict.fromkeys(".,/:", _SEPARATOR)
    | dict.fromkeys("$€£¥", _CURRENCY)
    | {"%": _PERCENT}
)
_HASH_BASE = 0xD1342543DE82EF95

# English number words.
_NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time, speed, energy, currency and percentage.
# Plurals ending in "s" also match.
_UNITS = frozenset(
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch
    inches foot feet ft yard mile mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml
    liter litre gallon pint quart cup second minute hour day week month year mph kph watt kw mw kwh
    mwh joule calorie volt degree $ € £ ¥ dollar euro cent yen usd eur % percent""".split()
)
# Words that often start a sentence and are not treated as names when capitalized.
_SENTENCE_STARTERS = frozenset(
    """a after all an and are as at before but by calculate each every find for from given how i if
    in is it let of on suppose that the then there these this to we what when where which while who
    why with you""".split()
)
# Pronouns can change when a name is substituted, so they are all normalized to one token.
_PRONOUNS = frozenset("he she they him her them his hers their himself herself".split())


class _TokenArrays:
    """A text's tokens as arrays: `starts`, `classes`, case-insensitive `hashes` and `is_title`.

    A token is a run of letters, a number with separators between its digits, a currency sign before
    a digit or a percent sign after one. Python-level loops only cover the distinct characters.
    """

    def __init__(self, text: str):
        self.points, alphabet = _to_code_points(text)
        table_size = ord(alphabet[-1]) + 1

        def map_chars(func: Callable[[str], int], dtype: type) -> np.ndarray:
            lookup_table = np.zeros(table_size, dtype)
            lookup_table[list(map(ord, alphabet))] = np.array(
                list(map(func, alphabet)), dtype
            )
            return lookup_table.take(self.points)

        classes = map_chars(_classify_char, np.uint8)
        capital_positions = np.flatnonzero(classes == _CAPITAL)
        classes[capital_positions] = _LETTER
        _resolve_symbol_classes(classes)
        boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        token_indices = np.flatnonzero(classes[boundaries] != _GAP)
        self.starts = boundaries[token_indices]
        self.classes = classes[self.starts]

        char_hashes = map_chars(
            lambda char: xxh3_64_intdigest(char.casefold().encode()), np.uint64
        )
        self.hashes = _hash_ranges(
            char_hashes, self.starts, boundaries[token_indices + 1]
        )

        capital_tokens = (
            np.searchsorted(self.starts, capital_positions, side="right") - 1
        )
        self.is_title = np.zeros(len(token_indices), bool)
        self.is_title[capital_tokens] = True
        self.is_title[
            capital_tokens[capital_positions != self.starts[capital_tokens]]
        ] = False


def _to_code_points(text: str) -> tuple[np.ndarray, list[str]]:
    """Return the code points and sorted alphabet of the text, padded with a space at each end.

    Letters that case-fold to multiple characters, such as ß, are expanded first.
    """
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4").astype(np.intp)
    alphabet = list(map(chr, np.flatnonzero(np.bincount(code_points))))
    ligatures = [char for char in alphabet if len(char.casefold()) > 1]
    for char in ligatures:
        letters = "".join(filter(str.isalpha, char.casefold()))
        text = text.replace(char, letters.title() if char.istitle() else letters)
    return _to_code_points(text) if ligatures else (code_points, alphabet)


def _classify_char(char: str) -> int:
    if char.isdecimal():
        return _DIGIT
    if char.isalnum():
        return _CAPITAL if char.istitle() else _LETTER
    return _SYMBOL_CLASSES.get(char, _GAP)


def _resolve_symbol_classes(classes: np.ndarray) -> None:
    """Reclassify symbols in place based on the adjacent characters.

    Separators between digits become part of the number. Currency signs before a digit and percent
    signs after one keep their class. All other symbols become gaps.
    """
    positions = np.flatnonzero(classes >= _SEPARATOR)
    symbol_class = classes[positions]
    after_digit = classes[positions - 1] == _DIGIT
    before_digit = classes[positions + 1] == _DIGIT
    is_sign = (symbol_class == _CURRENCY) & before_digit | (
        symbol_class == _PERCENT
    ) & after_digit
    classes[positions[~is_sign]] = _GAP
    classes[positions[(symbol_class == _SEPARATOR) & after_digit & before_digit]] = (
        _DIGIT
    )


def _hash_ranges(
    char_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a position-independent polynomial hash of each range. Overwrites `char_hashes`."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), len(char_hashes)))

    char_hashes *= powers(_HASH_BASE)
    prefix_sums = np.cumsum(char_hashes, out=char_hashes)
    hashes = (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * powers(
        pow(_HASH_BASE, -1, 2**64)
    )[starts]
    return hashes ^ hashes >> 32


def _build_lexicon() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hashes of the lexicon words, their normalized hashes and their kinds."""
    lexicon = {word: (word, LITERAL) for word in _SENTENCE_STARTERS}
    lexicon |= {word: ("they", LITERAL) for word in _PRONOUNS}
    units = (unit + suffix for unit in _UNITS for suffix in ("", "s" * unit.isalpha()))
    lexicon |= {word: (word.removesuffix("s"), UNIT) for word in units}
    lexicon |= {word: (word, NUMBER) for word in _NUMBER_WORDS}

    def hash_words(words: Iterable[str]) -> np.ndarray:
        # Join with digits so that currency and percent signs are also tokenized.
        return _TokenArrays(f"0{'0'.join(words)}0").hashes[1::2]

    stems, kinds = zip(*lexicon.values(), strict=True)
    hashes, order = np.unique(hash_words(lexicon), return_index=True)
    return hashes, hash_words(stems)[order], np.array(kinds, np.uint8)[order]


_LISTED_HASHES, _LISTED_VALUES, _LISTED_KINDS = _build_lexicon()


class Tokens:
    """The concatenated tokens of multiple texts. Punctuation and whitespace are dropped."""

    def __init__(self, texts: Sequence[bytes]):
        joined = b"".join(text.replace(b"\0", b" ") + b"\0" for text in texts)
        tokens = _TokenArrays(joined.decode(errors="replace"))
        self.ends = np.searchsorted(tokens.starts, np.flatnonzero(tokens.points == 0))
        self.lengths = np.diff(self.ends, prepend=0)

        self.values = tokens.hashes
        self.kinds = np.full(len(tokens.hashes), LITERAL, np.uint8)
        self.kinds[tokens.is_title] = NAME
        self.kinds[tokens.classes == _DIGIT] = NUMBER
        lexicon_indices = np.searchsorted(_LISTED_HASHES[:-1], self.values)
        matches = np.flatnonzero(_LISTED_HASHES[lexicon_indices] == self.values)
        self.values[matches] = _LISTED_VALUES[lexicon_indices[matches]]
        self.kinds[matches] = _LISTED_KINDS[lexicon_indices[matches]]

    def template(self, view: int) -> np.ndarray:
        """Return one symbol per token: its kind if it is a slot in this view, else its hash."""
        return np.where(self.kinds >= view, self.kinds, self.values)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token position."""
        return np.searchsorted(self.ends, positions, side="right")

    def slots(self, view: int, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the slot values of each window, with 0 for literal words."""
        positions = starts[:, None] + np.arange(width)
        return np.where(self.kinds[positions] >= view, self.values[positions], 0).view(
            np.int64
        )

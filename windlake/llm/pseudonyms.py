"""Format-preserving pseudonymization of PII, using only built-in DataFrame functions.

Each validated value is replaced using a keyed permutation over all valid values of its PII type.
Equal values therefore stay linkable across documents and formats without a lookup table, and
pseudonyms pass the same validation as the originals.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    inline,
    length,
    lit,
    month,
    pmod,
    position,
    printf,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    year,
    zip_with,
)

from windlake.llm.feistel import FeistelCipher, let

# Email characters are permuted within their class; characters in no class are left unchanged.
_CHARACTER_CLASSES = (
    digits,
    ascii_lowercase,
    ascii_uppercase,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
# The years 1900 to 2099 span exactly 17 x 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
# Date formats in priority order: (regex, ISO replacement, printf output format).
_DATE_FORMATS = (
    (r"^(\d+)-(\d+)-(\d+)$", "$1-$2-$3", "%1$04d-%2$02d-%3$02d"),
    (r"^(\d+)\.(\d+)\.(\d+)$", "$3-$2-$1", "%3$02d.%2$02d.%1$04d"),
    (r"^(\d+)/(\d+)/(\d+)$", "$3-$1-$2", "%2$02d/%3$02d/%1$04d"),
    (r"^(\d+)/(\d+)/(\d+)$", "$3-$2-$1", "%3$02d/%2$02d/%1$04d"),
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


def _permute_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute everything before the top-level domain."""

    def get_character_class(character: Column) -> Column:
        classes = (when(lit(c).contains(character), lit(c)) for c in _CHARACTER_CLASSES)
        return coalesce(*classes, character)

    characters = regexp_extract_all(regexp_replace(value, r"[^.]+$", ""), lit("."), 0)

    def permute_characters(classes: Column) -> Column:
        symbols = zip_with(
            characters, classes, lambda c, alphabet: position(c, alphabet) - 1
        )
        permuted = cipher.permute(
            symbols, transform(classes, lambda c: length(c)), "email"
        )
        return zip_with(
            classes, permuted, lambda c, s: substring(c, s.cast("int") + 1, 1)
        )

    permuted_characters = let(
        transform(characters, get_character_class), permute_characters
    )
    return concat(array_join(permuted_characters, ""), substring_index(value, ".", -1))


def _permute_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the digits and recompute the check digits, preserving the country code and letters."""
    country = substring(value, 1, 2)
    account = substring(value, 5, 64)

    def compute_check_digits(bban: Column) -> Column:
        characters = regexp_extract_all(concat(bban, country, lit("00")), lit(r"\w"), 0)
        char_values = transform(characters, lambda c: conv(c, 36, 10).cast("int"))
        remainder = aggregate(
            char_values,
            lit(0),
            lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97,
        )
        return format_string("%02d", 98 - remainder)

    permuted = _replace_digits(
        account, _permute_digits(_extract_digits(account), lit(0), cipher, "iban")
    )
    pseudonym = let(
        permuted, lambda bban: concat(country, compute_check_digits(bban), bban)
    )
    return when(compute_check_digits(account) == substring(value, 3, 2), pseudonym)


def _permute_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the digits after the leading industry identifier and recompute the Luhn digit."""

    def append_check_digit(payload: Column) -> Column:
        weighted = transform(reverse(payload), lambda digit, i: digit * (2 - i % 2))
        total = aggregate(
            weighted, lit(0).cast("long"), lambda acc, x: acc + x + floor(x / 10)
        )
        return array_append(payload, pmod(-total, 10))

    def permute_if_valid(card_digits: Column) -> Column:
        payload = F.slice(card_digits, 1, size(card_digits) - 1)
        permuted = let(
            _permute_digits(payload, lit(1), cipher, "card"), append_check_digit
        )
        return when(
            append_check_digit(payload) == card_digits, _replace_digits(value, permuted)
        )

    return let(_extract_digits(value), permute_if_valid)


def _permute_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the digits, preserving the one- or two-digit region prefix after a plus sign."""
    prefix_length = length(regexp_extract(value, r"^\+([17]|\d\d?)", 1))
    return _replace_digits(
        value, _permute_digits(_extract_digits(value), prefix_length, cipher, "phone")
    )


def _permute_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute within the valid SSNs: area 001 to 899 except 666, and non-zero group and serial."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return when(
        is_valid, let(cipher.permute(symbols, lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _permute_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the octets, preserving each one's digit count: 0 to 9, 10 to 99 or 100 to 255."""
    octets = split(value, r"\.")
    lower_bounds = transform(octets, lambda octet: lit([0, 10, 100])[length(octet) - 1])
    radices = transform(octets, lambda octet: lit([10, 90, 156])[length(octet) - 1])
    symbols = zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low)
    permuted = zip_with(
        cipher.permute(symbols, radices, "ipv4"), lower_bounds, lambda s, low: s + low
    )
    return array_join(permuted.cast("array<string>"), ".")


def _permute_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a date within 1900 to 2099 and return it zero-padded in the input's format."""
    num_blocks, days_per_block = _DAY_RADICES

    def parse_date(pattern: str, iso_replacement: str, output_format: str) -> Column:
        day_offset = datediff(
            regexp_replace(value, pattern, iso_replacement).try_cast("date"),
            lit(_FIRST_DAY),
        )
        is_valid = value.rlike(pattern) & day_offset.between(
            0, num_blocks * days_per_block - 1
        )
        return when(
            is_valid,
            struct(day_offset.alias("day"), lit(output_format).alias("layout")),
        )

    def permute_if_valid(parsed: Column) -> Column:
        symbols = array(floor(parsed.day / days_per_block), parsed.day % days_per_block)
        permuted = cipher.permute(symbols, lit(list(_DAY_RADICES)), "date")
        day_offset = let(
            permuted, lambda parts: (parts[0] * days_per_block + parts[1]).cast("int")
        )
        formatted = let(
            date_add(lit(_FIRST_DAY), day_offset),
            lambda day: printf(parsed.layout, year(day), month(day), F.day(day)),
        )
        return when(parsed.isNotNull(), formatted)

    return let(
        coalesce(*(parse_date(*date_format) for date_format in _DATE_FORMATS)),
        permute_if_valid,
    )


@dataclass(frozen=True)
class _PiiFormat:
    """A PII type's regex and its pseudonym function, which returns null for invalid values."""

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


PII_FORMATS = {
    "email": _PiiFormat(
        r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}", _permute_email
    ),
    "iban": _PiiFormat(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)",
        _permute_iban,
    ),
    "card": _PiiFormat(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _permute_card
    ),
    "phone": _PiiFormat(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d(?:[ ()-]{0,2}\d){7,14}",
        _permute_phone,
    ),
    "ssn": _PiiFormat(r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "ipv4": _PiiFormat(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _permute_ipv4),
    "date": _PiiFormat(
        r"\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}", _permute_date
    ),
}
# A match must not be part of a word or a longer dotted number, but a time may follow a date.
_PII_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\d])(?<!\d\.)(?:"
    + "|".join(pii_format.pattern for pii_format in PII_FORMATS.values())
    + r")(?:(?![\p{L}\d]|\.\d)|(?=T\d\d:))"
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace the PII in the `text` column with pseudonyms, without a shuffle.

    Values that fail validation (Luhn, mod 97, range or calendar checks) are left unchanged, as are
    all other text and columns. Null and empty texts pass through, long texts are not truncated, ids
    and duplicate rows have no effect, and empty input returns no rows. Anyone with the key, or with
    a query plan built from it, can reverse the replacement.
    """
    return docs.withColumn("text", _replace_pii(FeistelCipher(key)).text)


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Reverse `pseudonymize`.

    Restored dates are zero-padded. A DD/MM/YYYY date cannot be restored if its pseudonym is also a
    valid MM/DD/YYYY date.
    """
    return docs.withColumn("text", _replace_pii(FeistelCipher(key, inverse=True)).text)


def pseudonym_report(docs: DataFrame, key: str) -> DataFrame:
    """Return each row's `doc_id`, pseudonymized `text` and `n_<kind>` replacement counts."""

    def count_replacements(kind: str) -> Column:
        return size(F.filter("kinds", lambda x: x == kind)).cast("long")

    pseudonymized_df = docs.select(
        "doc_id", inline(array(_replace_pii(FeistelCipher(key))))
    )
    return pseudonymized_df.select(
        "doc_id", "text", *(count_replacements(k).alias(f"n_{k}") for k in PII_FORMATS)
    )


def _replace_pii(cipher: FeistelCipher) -> Column:
    """Return a struct of the rewritten `text` and the PII types (`kinds`) that were replaced."""
    text = col("text").cast("string")

    def replace_match(value: Column) -> Column:
        def try_format(kind: str, pii_format: _PiiFormat) -> Column:
            replacement = struct(
                lit(kind).alias("kind"),
                pii_format.pseudonym(value, cipher).alias("text"),
            )
            return when(value.rlike(f"^(?:{pii_format.pattern})$"), replacement)

        original = struct(lit(None).cast("string").alias("kind"), value.alias("text"))
        first_match = coalesce(
            *(try_format(kind, pii_format) for kind, pii_format in PII_FORMATS.items())
        )
        return let(
            first_match,
            lambda result: when(result.text.isNotNull(), result).otherwise(original),
        )

    def apply_replacements(replacements: Column) -> Column:
        rewritten = _interleave(split(text, _PII_CANDIDATE_PATTERN), replacements.text)
        return struct(rewritten.alias("text"), replacements.kind.alias("kinds"))

    replacements = transform(
        regexp_extract_all(text, lit(_PII_CANDIDATE_PATTERN), 0), replace_match
    )
    unchanged = struct(text.alias("text"), array().cast("array<string>").alias("kinds"))
    return when(text.rlike(r"[\d@]"), let(replacements, apply_replacements)).otherwise(
        unchanged
    )


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<long>")


def _permute_digits(
    digit_array: Column, prefix_length: Column, cipher: FeistelCipher, tweak: str
) -> Column:
    suffix = F.slice(digit_array, prefix_length + 1, size(digit_array))
    permuted = cipher.permute(suffix, array_repeat(lit(10), size(digit_array)), tweak)
    return concat(F.slice(digit_array, 1, prefix_length), permuted)


def _replace_digits(value: Column, new_digits: Column) -> Column:
    return _interleave(split(value, r"\d"), new_digits.cast("array<string>"))


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )

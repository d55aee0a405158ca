"""Column expressions for timestamps, half-hour slots and time keys.

Feed timestamps are wall-clock times without a time zone. These functions never use the session
time zone, so a timestamp that falls in a daylight-saving gap is preserved.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_format,
    dayofmonth,
    expr,
    floor,
    format_string,
    lit,
    lpad,
    make_timestamp_ntz,
    overlay,
    regexp_replace,
    substring,
    try_to_timestamp,
    unix_micros,
    when,
)

from windlake.functions import ColumnOrName, as_column

SLOT_MINUTES = 30
SLOTS_PER_HOUR = 60 // SLOT_MINUTES
SLOTS_PER_DAY = 24 * SLOTS_PER_HOUR

# A time key is the integer yyyyMMddHHmm. Floor division by a scale gives yyyy, yyyyMM or yyyyMMdd.
YEAR_SCALE = 10**8
MONTH_SCALE = 10**6
DAY_SCALE = 10**4

# Slots are numbered from the minimum supported timestamp, so slot numbers are never negative.
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

_TIME_OF_DAY_PATTERN = r"([ T]\d{2}:\d{2}(:\d{2})?)?\z"
_ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}" + _TIME_OF_DAY_PATTERN
_SLASH_DATE_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})"

# The default timestamp formats, extended with single-digit months and days and fractional seconds.
LENIENT_FORMATS = tuple(
    f"{date_pattern}[{separator}HH:mm[:ss[.SSSSSS]]]"
    for date_pattern in ("yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy")
    for separator in (" ", "'T'")
)


def parse_instant(text: ColumnOrName, formats: Sequence[str] | None = None) -> Column:
    """Parse a timestamp whose format may vary by row; return null if it cannot be parsed.

    The date is `yyyy-MM-dd`, `MM/dd/yyyy` or, if the first field exceeds 12, `dd/MM/yyyy`. It may
    be followed by a space or `T` and `HH:mm` or `HH:mm:ss`. A date alone means midnight.

    `formats` overrides these defaults with Spark datetime patterns (no time zone), tried in order.
    """
    text = as_column(text)
    if formats:
        # Only zone-aware parsing can return null on failure, so parse as UTC and drop the zone.
        utc_text = concat(text, lit("|Z"))
        utc_timestamp = coalesce(
            *(try_to_timestamp(utc_text, lit(f"{fmt}|X")) for fmt in formats)
        )
        microsecond = expr("INTERVAL '0.000001' SECOND")
        return start_of_day(date(1970, 1, 1)) + microsecond * unix_micros(utc_timestamp)
    iso_replacement = when(substring(text, 1, 2) <= "12", "$3-$1-$2").otherwise(
        "$3-$2-$1"
    )
    return (
        when(text.rlike(_ISO_TIMESTAMP_PATTERN), text)
        .when(
            text.rlike(_SLASH_DATE_PATTERN + _TIME_OF_DAY_PATTERN),
            regexp_replace(text, _SLASH_DATE_PATTERN, iso_replacement),
        )
        .try_cast("timestamp_ntz")
    )


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to a date."""
    return as_column(timestamp).cast("date")


def truncate_to_minute(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the minute."""
    return expr(_EPOCH_SQL) + expr("INTERVAL 1 MINUTE") * minutes_between(
        expr(_EPOCH_SQL), timestamp
    )


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as `yyyy-MM`."""
    return date_format(truncate_to_day(timestamp), "yyyy-MM")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `dd/MM/yyyy HH:mm`."""
    time_of_day = format_string(" %02d:%02d", F.hour(timestamp), F.minute(timestamp))
    return concat(date_format(truncate_to_day(timestamp), "dd/MM/yyyy"), time_of_day)


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for midnight at the start of `day`."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole minutes from `start` to a later `end`."""
    return floor((as_column(end) - as_column(start)).cast("long") / 60)


def slot_count(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the points on a half-hour grid anchored at `start`, up to and including `end`."""
    return floor(minutes_between(start, end) / SLOT_MINUTES) + 1


def slot_number(timestamp: ColumnOrName) -> Column:
    """Return the sequential number of the half-hour slot that contains a timestamp."""
    return floor(minutes_between(expr(_EPOCH_SQL), timestamp) / SLOT_MINUTES)


def slot_start(slot_no: ColumnOrName) -> Column:
    """Convert a slot number to the slot's start timestamp."""
    return expr(_EPOCH_SQL) + expr(f"INTERVAL {SLOT_MINUTES} MINUTES") * as_column(
        slot_no
    )


def slot_bitmask(slot_no: ColumnOrName) -> Column:
    """Encode a slot's position in its day as one bit. Use `bit_or` to build a daily bitmap."""
    slot_of_day = (as_column(slot_no) % SLOTS_PER_DAY).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), slot_of_day)


def calendar_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Extract year, month, day, hour and minute, keyed by their time dimension column names."""
    return {
        "ano": F.year(timestamp),
        "mes": F.month(timestamp),
        "dia": dayofmonth(timestamp),
        "hora": F.hour(timestamp),
        "minuto": F.minute(timestamp),
    }


def time_key(timestamp: ColumnOrName) -> Column:
    """Encode a timestamp as the integer yyyyMMddHHmm, dropping seconds and preserving order."""
    year, month, day, hour, minute = calendar_parts(timestamp).values()
    day_key = year.cast("long") * YEAR_SCALE + month * MONTH_SCALE + day * DAY_SCALE
    return day_key + hour * 100 + minute


def time_key_prefix(key: ColumnOrName, scale: int | Column) -> Column:
    """Truncate a time key to yyyy, yyyyMM or yyyyMMdd, depending on `scale`."""
    return floor(as_column(key) / scale)


def time_key_date_parts(key: ColumnOrName) -> dict[str, Column]:
    """Extract year, month and day from a time key, avoiding a join to the time dimension."""
    return {
        "ano": time_key_prefix(key, YEAR_SCALE).cast("int"),
        "mes": _extract_two_digits(key, MONTH_SCALE),
        "dia": _extract_two_digits(key, DAY_SCALE),
    }


def time_key_month_label(key: ColumnOrName) -> Column:
    """Format a time key as `yyyy-MM`."""
    digits = lpad(time_key_prefix(key, MONTH_SCALE).cast("string"), 6, "0")
    return overlay(digits, lit("-"), 5, 0)


def time_key_to_timestamp(key: ColumnOrName) -> Column:
    """Convert a time key to a timestamp with minute precision."""
    year, month, day = time_key_date_parts(key).values()
    hour = _extract_two_digits(key, 100)
    minute = _extract_two_digits(key, 1)
    return make_timestamp_ntz(year, month, day, hour, minute, lit(0))


def month_labels(start: date, end: date) -> list[str]:
    """List the months whose first day is between `start` and `end` inclusive, as `yyyy-MM`."""
    first_month = start.year * 12 + start.month - (1 if start.day == 1 else 0)
    last_month = end.year * 12 + end.month - 1
    return [
        f"{index // 12:04d}-{index % 12 + 1:02d}"
        for index in range(first_month, last_month + 1)
    ]


def _extract_two_digits(key: ColumnOrName, scale: int) -> Column:
    return (time_key_prefix(key, scale) % 100).cast("int")

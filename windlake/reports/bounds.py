"""Convert report periods to time key bounds that filter the fact tables directly.

Both bounds are inclusive and optional. A date without a time means midnight, so an end bound of
`2026-03-02` includes only the first reading of that day; specify a time to include more.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, second

from windlake.errors import InvalidInputError
from windlake.functions.instants import time_key_month_label, parse_instant, time_key
from windlake.schema import YEAR_MONTH, TIME_FK
from windlake.sources.scratch import create_literal_df

Bound = str | date | None


def with_key_bounds(df: DataFrame, start_column: str, end_column: str) -> DataFrame:
    """Parse two string columns into `first_key` and `last_key` (null if open) and `bad_date`."""
    parsed = df.withColumns(
        {"_start": parse_instant(start_column), "_end": parse_instant(end_column)}
    )
    return parsed.select(
        *df.columns,
        _ceil_time_key("_start").alias("first_key"),
        time_key("_end").alias("last_key"),
        (
            _is_unparseable(start_column, "_start")
            | _is_unparseable(end_column, "_end")
        ).alias("bad_date"),
    )


def filter_by_period(facts: DataFrame, start: Bound, end: Bound) -> DataFrame:
    """Filter facts from `Warehouse.by_month` to the bounds, pruning other month partitions.

    Raises `InvalidInputError` if a bound cannot be parsed as a timestamp.
    """
    if not start and not end:
        return facts
    if isinstance(start, datetime) and start.microsecond:
        start += timedelta(seconds=1)
    bound_strings = [_format_bound(start), _format_bound(end)]
    bounds_df = create_literal_df(
        facts.sparkSession, [bound_strings], "start string, end string"
    )
    period = with_key_bounds(bounds_df, "start", "end").first()
    if period.bad_date:
        raise InvalidInputError(f"Cannot read the period from {start!r} to {end!r}")
    if start:
        first_key = lit(period.first_key)
        facts = facts.filter(
            (col(TIME_FK) >= first_key)
            & (col(YEAR_MONTH) >= time_key_month_label(first_key))
        )
    if end:
        last_key = lit(period.last_key)
        facts = facts.filter(
            (col(TIME_FK) <= last_key)
            & (col(YEAR_MONTH) <= time_key_month_label(last_key))
        )
    return facts


def _format_bound(bound: Bound) -> str | None:
    return (
        f"{bound.year:04d}-{bound:%m-%d %H:%M:%S}" if isinstance(bound, date) else bound
    )


def _ceil_time_key(timestamp: Column | str) -> Column:
    """Round a timestamp up to a time key, since facts have minute granularity."""
    return time_key(timestamp) + (second(timestamp) > 0).cast("int")


def _is_unparseable(raw_column: str, parsed_column: str) -> Column:
    """Return whether `raw_column` holds a non-empty bound but `parsed_column` is null."""
    return isnotnull(raw_column) & (col(raw_column) != "") & isnull(parsed_column)

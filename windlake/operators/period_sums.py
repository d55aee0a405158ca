"""Sum time series over a large number of periods at once.

A range join of queries to facts would cost O(queries * facts) and be skewed towards the most
queried subject. Instead, the facts are pre-aggregated once by month, day and minute. Any period is
then covered by its inner months, the inner days of its first and last month, and the minutes of
its first and last day: a few dozen partial sums, found by an equi-join, regardless of the number
of underlying facts. Nothing is subtracted, so small totals lose no precision to large ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from windlake.functions.instants import (
    DAY_SCALE,
    MONTH_SCALE,
    YEAR_SCALE,
    time_key_prefix,
)
from windlake.operators.frames import repartition_across_cores
from windlake.schema import TIME_FK
from windlake.sources.scratch import materialize

SUBJECT = "subject"

_MINUTE_SCALE = 1

# Minutes are looked up by their day, days by their month and months by their year.
_PARENT_SCALES = {
    _MINUTE_SCALE: DAY_SCALE,
    DAY_SCALE: MONTH_SCALE,
    MONTH_SCALE: YEAR_SCALE,
}


class PeriodSums:
    """Materialized sums of `measures` by `subject` and `groups`, at month, day and minute grain."""

    def __init__(
        self, facts: DataFrame, measures: Sequence[str], groups: Sequence[str] = ()
    ):
        sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
        rollup_levels = [
            struct(
                lit(scale).alias("scale"),
                time_key_prefix(TIME_FK, parent_scale).alias("parent"),
                time_key_prefix(TIME_FK, scale).alias("unit"),
            )
            for scale, parent_scale in _PARENT_SCALES.items()
        ]
        minute_sums = facts.groupBy(SUBJECT, *groups, TIME_FK).agg(*sum_exprs)
        exploded_df = minute_sums.select("*", inline(array(*rollup_levels)))
        totals = exploded_df.groupBy(SUBJECT, *groups, "scale", "parent", "unit").agg(
            *sum_exprs
        )
        self._totals = materialize(totals, "period-sums")

    def covering(self, queries: DataFrame, by_day: Column) -> DataFrame:
        """Join each query to the partial sums that cover its period without gaps or overlaps.

        A query has a `subject` and inclusive time keys `first_key` and `last_key`, null when
        unbounded. No partial sum spans two months or, where `by_day` is true, two days. Its time
        key identifies the month or day it belongs to.
        """
        daily_sums = self._totals.filter(col("scale") == DAY_SCALE)
        subject_bounds = daily_sums.groupBy(SUBJECT).agg(
            (F.min("unit") * DAY_SCALE).alias("_earliest"),
            ((F.max("unit") + 1) * DAY_SCALE - 1).alias("_latest"),
        )
        clamped_bounds = {
            "first_key": greatest("first_key", "_earliest"),
            "last_key": least("last_key", "_latest"),
        }
        return (
            repartition_across_cores(queries.join(subject_bounds, SUBJECT))
            .withColumns(clamped_bounds)
            .select(*queries.columns, inline(_build_range_lookups(by_day)))
            .join(self._totals, [SUBJECT, "scale", "parent"])
            .filter("unit BETWEEN low AND high")
            .withColumn(TIME_FK, col("unit") * col("scale"))
            .drop("scale", "parent", "unit", "low", "high")
        )


def _build_range_lookups(by_day: Column) -> Column:
    """Build an array of (`scale`, `parent`) join keys, each with the range of units to select."""
    first_key = col("first_key")
    last_key = col("last_key")
    first_day = time_key_prefix(first_key, DAY_SCALE)
    last_day = time_key_prefix(last_key, DAY_SCALE)
    first_month = time_key_prefix(first_key, MONTH_SCALE)
    last_month = time_key_prefix(last_key, MONTH_SCALE)
    years = sequence(
        time_key_prefix(first_key, YEAR_SCALE), time_key_prefix(last_key, YEAR_SCALE)
    )

    def build_lookups(parents: Column, scale: int, low: Column, high: Column) -> Column:
        range_fields = [lit(scale).alias("scale"), low.alias("low"), high.alias("high")]
        return transform(
            array_distinct(parents),
            lambda parent: struct(parent.alias("parent"), *range_fields),
        )

    all_months = F.filter(
        sequence(first_month, last_month), lambda month: (month % 100).between(1, 12)
    )
    parent_months = when(by_day, all_months).otherwise(array(first_month, last_month))
    parent_years = when(by_day, array()).otherwise(years)
    lookups = concat(
        build_lookups(array(first_day, last_day), _MINUTE_SCALE, first_key, last_key),
        build_lookups(parent_months, DAY_SCALE, first_day + 1, last_day - 1),
        build_lookups(parent_years, MONTH_SCALE, first_month + 1, last_month - 1),
    )
    return when(first_key <= last_key, lookups)

"""Compute exact medians of groups that may be too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    percentile_approx,
    size,
    sort_array,
    when,
)

from windlake.sources.scratch import materialize

# Groups up to this size can be sorted in a single aggregation buffer.
_MAX_SMALL_GROUP_ROWS = 10_000

# The sketch's relative rank error is at most 1 / accuracy; the bracket margin is four times that.
_SKETCH_ACCURACY = 10_000
_BRACKET_QUANTILES = [0.5 - 4 / _SKETCH_ACCURACY, 0.5 + 4 / _SKETCH_ACCURACY]


def summarize_with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Compute `n_rows`, the given aggregates and the exact `median` of `value_col` per group.

    Spark's built-in median collects all values of a group into one buffer; here only small groups
    are collected. Large groups are few, so their keys can be broadcast without shuffling `df`.
    The input is read several times, and neither keys nor values may be null.
    """
    keys = list(keys)
    summaries = df.groupBy(*keys).agg(count("*").alias("n_rows"), *aggregates)
    summaries = materialize(summaries, "group-summaries")
    large_groups = summaries.filter(col("n_rows") > _MAX_SMALL_GROUP_ROWS).select(*keys)
    large_groups = materialize(large_groups, "large-groups")
    small_group_medians = _compute_sorted_medians(
        df.join(large_groups, keys, "left_anti"), keys, value_col
    )
    large_group_medians = _compute_bracketed_medians(
        df.join(large_groups, keys, "left_semi"), keys, value_col
    )
    return summaries.join(small_group_medians.unionByName(large_group_medians), keys)


def _compute_sorted_medians(
    df: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Compute the medians of small groups by collecting their values into sorted arrays."""
    groups = df.groupBy(*keys).agg(sort_array(collect_list(value_col)).alias("_values"))
    median = _median(size("_values"), lambda rank: get("_values", rank.cast("int") - 1))
    return groups.select(*keys, median)


def _compute_bracketed_medians(
    df: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Compute the medians of groups of any size.

    A mergeable quantile sketch first brackets each group's median. Values below the bracket are
    only counted, and only the distinct values inside it, about 0.1% of the group, are sorted.
    """
    brackets = df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        percentile_approx(value_col, _BRACKET_QUANTILES, _SKETCH_ACCURACY).alias(
            "_bracket"
        ),
    )
    brackets = materialize(brackets, "median-brackets")

    low = get("_bracket", 0)
    high = get("_bracket", 1)
    # Map values below the bracket to null, which sorts first.
    candidate = when(col(value_col) >= low, col(value_col)).alias(value_col)
    ranked = (
        df.join(brackets, keys)
        .filter(col(value_col) <= high)
        .groupBy(*keys, "n_rows", candidate)
        .count()
        .withColumn(
            "_last_rank",
            F.sum("count").over(Window.partitionBy(*keys).orderBy(value_col)),
        )
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("_last_rank") >= rank, col(value_col)))

    return ranked.groupBy(*keys).agg(_median(col("n_rows"), value_at_rank))


def _median(n_rows: Column, value_at_rank: Callable[[Column], Column]) -> Column:
    middle_rank = (n_rows + 1) / 2
    return (
        (value_at_rank(floor(middle_rank)) + value_at_rank(ceil(middle_rank))) / 2
    ).alias("median")

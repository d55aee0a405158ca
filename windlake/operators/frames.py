"""Small relational helpers that the DataFrame API lacks."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, lit

# Feed rows per task: the minimum worth the overhead, and the maximum to group and sort in memory.
MIN_ROWS_PER_TASK = 20_000
MAX_TASK_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows filter pushdown."""
    return rows.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def add_missing_string_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Add any of `columns` that are missing as null string columns."""
    missing_columns = [column for column in columns if column not in rows.columns]
    return rows.select(
        "*", *(lit(None).cast("string").alias(column) for column in missing_columns)
    )


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before a step that multiplies rows, such as an explode.

    Spark sizes tasks by input bytes, so it would otherwise process a small input in a single task.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def range_partition(
    rows: DataFrame, *keys: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Range-partition by `keys`, deriving the number of partitions from the row count.

    An aggregation or window whose keys include these needs no further shuffle, and adjacent keys
    are colocated. This triggers an eager count of `rows`, or of `sized_by` if it is given as a
    cheaper proxy.
    """
    n_rows = (rows if sized_by is None else sized_by).count()
    parallelism = min(
        n_rows // MIN_ROWS_PER_TASK, rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.repartitionByRange(
        max(math.ceil(n_rows / MAX_TASK_ROWS), parallelism, 1), *keys
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a `with` block. Lost partitions are recomputed.

    Unlike a scratch table, this leaves no data behind, which long-running jobs require.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [equal_null(key, alias) for key, alias in right_aliases.items()]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )

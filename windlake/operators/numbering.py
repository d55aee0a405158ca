"""Assign gapless row numbers without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from windlake.sources.scratch import materialize

# `monotonically_increasing_id` keeps the row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add `output_col` with consecutive row numbers from `start`, in ascending `order_by` order.

    `order_by` must uniquely identify each row, which makes the numbering deterministic. The rows
    are globally sorted and materialized with their position within each partition. Only the
    partition sizes are collected to the driver, to compute each partition's offset.
    """
    position_cols = {
        "_partition": spark_partition_id(),
        "_position": monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
    }
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(position_cols), f"numbered-{output_col}"
    )
    partition_sizes = dict(sorted_df.groupBy("_partition").count().collect())
    preceding_sizes = (
        partition_sizes.get(partition, 0)
        for partition in range(max(partition_sizes, default=0))
    )
    partition_offsets = lit(list(accumulate(preceding_sizes, initial=start)))
    row_number = get(partition_offsets, "_partition") + col("_position")
    return sorted_df.select(row_number.alias(output_col), *df.columns)

"""Skew-resistant time series operations that never process a whole series in one task.

A window partitioned only by plant or complex would send the largest series to a single task. These
operators split each series into blocks of at most four weeks, process them independently and then
merge results across block boundaries. Rows must have `slot_no`, the index of their half-hour slot.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)

from windlake.functions import as_non_nullable
from windlake.functions.instants import SLOTS_PER_DAY, slot_number, slot_start
from windlake.schema import INSTANT, SLOT_NO

BLOCK_SLOTS = 28 * SLOTS_PER_DAY

_BLOCK = "_block"


def slot_no() -> Column:
    """Return the `slot_no` column for feed rows with a non-null timestamp."""
    return as_non_nullable(slot_number(INSTANT), 0).alias(SLOT_NO)


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    lookback_slots: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    order: Sequence[str] = (SLOT_NO,),
) -> DataFrame:
    """Add window columns that depend on at most `lookback_slots` slots before each row.

    `build_columns` receives a window over the series identified by `keys`. Rows near the end of a
    block are replicated into the next one, so the window always includes the lookback range; it
    may or may not include earlier slots.
    """
    slot = col(SLOT_NO)
    block_ids = sequence(_block_id(slot), _block_id(slot + lookback_slots))
    window = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    return (
        df.withColumn(_BLOCK, explode(block_ids))
        .withColumns(build_columns(window))
        .filter(col(_BLOCK) == _block_id(slot))
        .drop(_BLOCK)
    )


def with_rolling_sums(
    df: DataFrame, keys: Sequence[str], n_slots: int, sums: Mapping[str, Column]
) -> DataFrame:
    """Add a rolling sum of each value in `sums` over the `n_slots` slots ending at the current one.

    Spark recomputes a sliding frame for every row. With blocks as long as the frame, each frame is
    a prefix of one block plus a suffix of the previous one, so two running sums are enough.
    """
    current_block = floor(col(SLOT_NO) / n_slots)
    offset = col(SLOT_NO) % n_slots
    is_current_block = col(_BLOCK) == current_block
    block_window = Window.partitionBy(*keys, _BLOCK)
    prefix_window = block_window.orderBy(offset).rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(-offset).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def rolling_sum(value: Column) -> Column:
        previous_block_sum = coalesce(
            F.sum(when(~is_current_block, value)).over(suffix_window), lit(0)
        )
        return previous_block_sum + F.sum(when(is_current_block, value)).over(
            prefix_window
        )

    return (
        df.withColumn(_BLOCK, explode(array(current_block, current_block + 1)))
        .withColumns({name: rolling_sum(value) for name, value in sums.items()})
        .filter(is_current_block)
        .drop(_BLOCK)
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], totals: Sequence[str] = (), min_slots: int = 1
) -> DataFrame:
    """Find maximal runs of consecutive slots (gaps and islands).

    `df` must be unique by `keys` and slot. Returns one row per run of at least `min_slots`: the
    keys, its first `slot_no`, its `n_slots`, and the sum of each column in `totals`.
    """

    def merge_adjacent(partial_runs: DataFrame) -> DataFrame:
        running_window = Window.partitionBy(*keys, _BLOCK).orderBy(SLOT_NO)
        run_id = col(SLOT_NO) + col("n_slots") - F.sum("n_slots").over(running_window)
        sum_exprs = [F.sum(column).alias(column) for column in ("n_slots", *totals)]
        return (
            partial_runs.withColumn("_run", run_id)
            .groupBy(*keys, _BLOCK, "_run")
            .agg(F.min(SLOT_NO).alias(SLOT_NO), *sum_exprs)
            .drop("_run")
        )

    first_slot = col(SLOT_NO)
    run_length = col("n_slots")
    partial_runs = merge_adjacent(
        df.withColumns({_BLOCK: _block_id(first_slot), "n_slots": lit(1)})
    )
    # Only runs that touch a block boundary, at most two per block, are merged across blocks.
    at_boundary = (first_slot % BLOCK_SLOTS == 0) | (
        (first_slot + run_length) % BLOCK_SLOTS == 0
    )
    meets_min_length = run_length >= min_slots
    partial_runs = partial_runs.filter(at_boundary | meets_min_length).withColumn(
        _BLOCK, when(~at_boundary, col(_BLOCK))
    )
    return merge_adjacent(partial_runs).filter(meets_min_length).drop(_BLOCK)


def find_repeated_slot_maxima(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the maximum `value_col` per `keys` and slot, where an adjacent slot may equal it.

    This is a prefilter for `find_consecutive_runs`: it keeps every slot in a run of equal values,
    with few false positives.
    """
    value = col(value_col)
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(SLOT_NO)
    at_boundary = (col(SLOT_NO) % BLOCK_SLOTS).isin(0, BLOCK_SLOTS - 1)
    equals_neighbour = (lag(value).over(block_window) == value) | (
        lead(value).over(block_window) == value
    )
    return (
        df.withColumn(_BLOCK, _block_id(col(SLOT_NO)))
        .repartition(*keys, _BLOCK)
        .groupBy(*keys, _BLOCK, SLOT_NO)
        .agg(F.max(value_col).alias(value_col))
        .withColumn("_may_repeat", at_boundary | equals_neighbour)
        .filter("_may_repeat")
        .drop(_BLOCK, "_may_repeat")
    )


def run_bounds() -> list[Column]:
    """Return the start of the first slot and end of the last for a `find_consecutive_runs` run."""
    return [
        slot_start(SLOT_NO).alias("started_at"),
        slot_start(col(SLOT_NO) + col("n_slots")).alias("ended_at"),
    ]


def find_change_points(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value_col: str,
    is_change: Callable[[Column], Column],
) -> DataFrame:
    """Return the first row of each series and every row for which `is_change` is true.

    `is_change` receives the previous row's non-null `value_col`, regardless of the time gap. That
    value is returned as `previous`, which is null for a first row. `order` must be unique within a
    series and increase with time.
    """
    previous = col("previous")
    is_first_or_change = previous.isNull() | is_change(previous)
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(order)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.withColumn(_BLOCK, _block_id(col(SLOT_NO)))
        .withColumn("previous", lag(value_col).over(block_window))
        .withColumn("_closing", last(value_col).over(full_block_window))
        .filter(is_first_or_change)
        # Only each block's first row is windowed across blocks, to get the prior block's last value.
        .withColumn(_BLOCK, when(previous.isNotNull(), col(_BLOCK)))
        .withColumn("previous", coalesce(previous, lag("_closing").over(block_window)))
        .filter(is_first_or_change)
        .drop(_BLOCK, "_closing")
    )


def _block_id(slot: Column) -> Column:
    return floor(slot / BLOCK_SLOTS)

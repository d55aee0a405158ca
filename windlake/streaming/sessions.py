"""Incremental sessionization: new slots extend, merge or create sessions in a table.

Sessions are partitioned by their end month. A new slot cannot affect a session that ended well
before it, so a batch of current data reads only the latest partition, and only partitions with an
affected session are rewritten.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, sequence

from windlake.functions.instants import SLOT_MINUTES, truncate_to_day, month_label
from windlake.operators.frames import cached
from windlake.schema import BATCH_NO, READING_DATE, INSTANT, YEAR_MONTH, NAME_KEY
from windlake.sources.tables import Table, get_partition_values

_SESSION_KEY_COLUMNS = [NAME_KEY, "started_at"]


def upsert_sessions(
    table: Table, slots_df: DataFrame, batch_id: int, max_break_slots: int
) -> None:
    """Merge a batch of distinct (`name_key`, slot) rows, not yet in any session, into `table`.

    Updated sessions are tagged with `batch_id`, so a replayed batch is not merged twice.
    """
    slot_duration = expr(f"INTERVAL {SLOT_MINUTES} MINUTES")
    max_gap = slot_duration * max_break_slots
    slot_intervals_df = slots_df.select(
        NAME_KEY,
        col(INSTANT).alias("started_at"),
        (col(INSTANT) + slot_duration).alias("ended_at"),
        lit(1).alias("n_slots"),
        truncate_to_day(INSTANT).alias(READING_DATE),
    )
    metadata_cols = {
        YEAR_MONTH: month_label("ended_at"),
        BATCH_NO: lit(batch_id).cast("long"),
    }
    table.recover()
    # Merge slots within each day first, so the per-complex window holds only a few rows per day.
    with cached(
        _merge_intervals(slot_intervals_df, max_gap, NAME_KEY, READING_DATE)
    ) as daily_intervals_df:
        if not table.exists():
            table.replace(
                _merge_intervals(daily_intervals_df, max_gap, NAME_KEY).withColumns(
                    metadata_cols
                )
            )
            return
        with cached(
            _find_affected_sessions(
                table.read(), daily_intervals_df, max_gap + slot_duration
            )
        ) as affected_df:
            if (
                daily_intervals_df.isEmpty()
                or not affected_df.filter(col(BATCH_NO) == batch_id).isEmpty()
            ):
                return
            intervals_df = daily_intervals_df.drop(READING_DATE).unionByName(
                affected_df.drop(*metadata_cols)
            )
            sessions_df = _merge_intervals(intervals_df, max_gap, NAME_KEY).withColumns(
                metadata_cols
            )
            table.update(
                lambda existing_df: existing_df.join(
                    affected_df, _SESSION_KEY_COLUMNS, "left_anti"
                ).unionByName(sessions_df),
                sessions_df.schema,
                get_partition_values(intervals_df, metadata_cols[YEAR_MONTH]),
            )


def _find_affected_sessions(
    existing_df: DataFrame, intervals_df: DataFrame, tolerance: Column
) -> DataFrame:
    """Return existing sessions within `tolerance` of a day on which their complex has a new slot."""
    lower_bound = col("started_at") - tolerance
    upper_bound = col("ended_at") + tolerance
    first_month, last_day = intervals_df.agg(
        F.min(month_label(lower_bound)), F.max(truncate_to_day(upper_bound))
    ).first()
    candidates_df = existing_df.filter(
        (col(YEAR_MONTH) >= first_month) & (truncate_to_day("started_at") <= last_day)
    )
    session_days_df = candidates_df.withColumn(
        READING_DATE,
        explode(sequence(truncate_to_day(lower_bound), truncate_to_day(upper_bound))),
    )
    return (
        session_days_df.join(intervals_df, [NAME_KEY, READING_DATE], "left_semi")
        .drop(READING_DATE)
        .distinct()
    )


def _merge_intervals(intervals_df: DataFrame, max_gap: Column, *keys: str) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "_opens", col("started_at") > max_previous_end + max_gap
        )
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_slots").alias("n_slots"),
        )
        .drop("_session")
    )

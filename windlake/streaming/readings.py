"""Streaming jobs that retain every reading, since a duplicate or join match may arrive at any time.

They store this history in a `RowLog` rather than in the state store. Each takes raw streams and a
target, and returns the started query.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from windlake.functions.instants import truncate_to_day
from windlake.operators.cleaning import drop_invalid_wind, fill_missing_measures
from windlake.operators.frames import cached, union_all, filter_not_null
from windlake.operators.joining import JOIN_KEYS
from windlake.operators.name_keys import NameKeys, build_name_key_lookup
from windlake.operators.scoping import get_raw_portfolio_rows
from windlake.plans.row_log import days_of, in_batch, instants_of
from windlake.schema import (
    BATCH_NO,
    CODE,
    READING_DATE,
    ESTIMATED,
    INSTANT,
    LIMITED_GENERATION,
    YEAR_MONTH,
    PROJECT,
    RESTRICTION_REASON,
    TOTAL_MW,
    VERIFIED,
)
from windlake.session import run_in_parallel
from windlake.streaming.runtime import StreamTarget, with_batch_cache
from windlake.streaming.totals import upsert_totals


def start_cleaning(raw_df: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append the cleaned rows of either feed, dropping duplicates however late they arrive."""
    row_log = target.log("rows")
    table = target.table(BATCH_NO)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.put_batch(
            batch_id, fill_missing_measures(row_log.new_rows(batch_df, batch_id))
        )

    return target.start(drop_invalid_wind(raw_df), with_batch_cache(append_batch))


def start_daily_generation(
    plants: DataFrame, registry: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain each project's daily total of verified MW. Late rows update their reading date."""
    row_log = target.log("readings")
    table = target.table(YEAR_MONTH)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = fill_missing_measures(
            row_log.new_rows(batch_df, batch_id)
        ).withColumns(
            {
                READING_DATE: truncate_to_day(INSTANT),
                "n_rows": lit(1),
                TOTAL_MW: col(VERIFIED),
            }
        )
        upsert_totals(
            table, new_df, batch_id, [PROJECT], {"n_rows": F.sum, TOTAL_MW: F.sum}
        )

    readings_df = filter_not_null(get_raw_portfolio_rows(plants, registry), INSTANT)
    return target.start(readings_df, with_batch_cache(upsert_batch))


def start_restricted_readings(
    plants: DataFrame, complexes: DataFrame, registry: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Join portfolio readings to restrictions and append the matches, in any arrival order."""
    reading_log = target.log("readings")
    restriction_log = target.log("restrictions")
    table = target.table(BATCH_NO)
    streams_by_side = {
        "reading": get_raw_portfolio_rows(plants, registry),
        "restriction": filter_not_null(complexes, RESTRICTION_REASON),
    }

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        readings_df, restrictions_df = (
            filter_not_null(batch_df, side).select(f"{side}.*")
            for side in streams_by_side
        )
        days = days_of(readings_df, restrictions_df)
        with cached(
            build_name_key_lookup(readings_df, restrictions_df)
        ) as name_lookup_df:
            name_keys = NameKeys(name_lookup_df)
            run_in_parallel(
                target.spark,
                partial(
                    reading_log.add,
                    in_batch(name_keys.matchable(readings_df), batch_id),
                    days,
                ),
                partial(
                    restriction_log.add,
                    in_batch(name_keys.matchable(restrictions_df), batch_id),
                    days,
                ),
            )
        with instants_of(readings_df, restrictions_df) as timestamps_df:
            left_df, right_df = (
                row_log.read(days).join(timestamps_df, INSTANT, "left_semi")
                for row_log in (reading_log, restriction_log)
            )
            # Avoid a broadcast join: both logs grow with the feeds, however well they compress.
            right_df = right_df.withColumnRenamed(BATCH_NO, "_other").hint("merge")
            # Emit each match only in the batch where the later of its two rows arrived.
            matches_df = (
                left_df.join(right_df, JOIN_KEYS)
                .filter(greatest(BATCH_NO, "_other") == batch_id)
                .select(
                    PROJECT,
                    CODE,
                    INSTANT,
                    ESTIMATED,
                    VERIFIED,
                    LIMITED_GENERATION,
                    RESTRICTION_REASON,
                )
            )
            table.put_batch(batch_id, fill_missing_measures(matches_df))

    combined_df = union_all(
        df.select(struct("*").alias(side)) for side, df in streams_by_side.items()
    )
    return target.start(combined_df, with_batch_cache(append_matches))

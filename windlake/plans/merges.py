"""Upsert new batches into tables that have one row per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    greatest,
    isnull,
    least,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from windlake.functions.instants import truncate_to_day
from windlake.operators.cleaning import (
    READING_PRECEDENCE,
    drop_invalid_wind,
    get_keyed_readings,
)
from windlake.operators.frames import range_partition, filter_not_null
from windlake.operators.numbering import add_row_numbers
from windlake.operators.scoping import filter_portfolio_plants
from windlake.schema import (
    CODE,
    CORE_CODE,
    READING_DATE,
    ESTIMATED,
    FILE_MONTH,
    FLAG,
    INSTANT,
    PLANT_ID,
    PROJECT,
    VERIFIED,
    WIND,
)
from windlake.sources.lake import CURRENT_READINGS, PLANT_KEYS, Lake
from windlake.sources.registry import require_unique_codes
from windlake.sources.scratch import materialize
from windlake.sources.tables import get_partition_values

_PLANT_KEYS_SCHEMA = (
    f"{CODE} string, {PROJECT} string, {PLANT_ID} bigint, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz"
)


def upsert_readings(lake: Lake, plants: DataFrame) -> DataFrame:
    """Upsert raw plant rows into the current readings table, keyed by plant and timestamp.

    The latest file takes precedence. Ties are broken by value, so the upsert is idempotent and
    independent of batch order. Only the date partitions in the batch are read and rewritten. A
    single range shuffle by timestamp both ranks the readings and co-locates each day's rows.
    """
    table = lake.table(CURRENT_READINGS)
    key_columns = [CORE_CODE, INSTANT]
    batch_df = get_keyed_readings(plants).select(
        *key_columns,
        CODE,
        WIND,
        FLAG,
        ESTIMATED,
        VERIFIED,
        FILE_MONTH,
        truncate_to_day(INSTANT).alias(READING_DATE),
    )

    def merge_batch(existing_df: DataFrame) -> DataFrame:
        combined_df = range_partition(
            existing_df.unionByName(batch_df), INSTANT, CORE_CODE
        )
        sort_order = map(desc_nulls_last, READING_PRECEDENCE)
        rank = row_number().over(
            Window.partitionBy(INSTANT, CORE_CODE).orderBy(*sort_order)
        )
        return combined_df.withColumn("rank", rank).filter("rank = 1").drop("rank")

    affected_dates = get_partition_values(
        filter_not_null(plants, INSTANT), truncate_to_day(INSTANT)
    )
    table.prearranged().update(merge_batch, batch_df.schema, affected_dates)
    return table.read().drop(READING_DATE)


def upsert_plant_dimension(
    lake: Lake, plants: DataFrame, registry: DataFrame
) -> DataFrame:
    """Upsert a batch's registered plants into a plant dimension with stable surrogate keys.

    New plants get sequential keys after the current maximum. Each row records the result of the
    latest merge: `outcome` is `inserted`, `matched` or `retained`, and `old_id` is its prior key.
    """
    require_unique_codes(registry)
    table = lake.table(PLANT_KEYS)
    time_ranges = drop_invalid_wind(plants).groupBy(CODE)
    time_ranges = time_ranges.agg(
        F.min(INSTANT).alias("batch_first"), F.max(INSTANT).alias("batch_last")
    )
    batch_df = materialize(
        filter_portfolio_plants(time_ranges, registry).withColumnRenamed(
            PROJECT, "batch_project"
        ),
        "batch-plants",
    )

    def merge_batch(existing_df: DataFrame) -> DataFrame:
        max_id = existing_df.agg(F.max(PLANT_ID)).first()[0] or 0
        new_plants = batch_df.join(existing_df, CODE, "left_anti").select(CODE)
        new_ids = add_row_numbers(new_plants, [CODE], "new_id", start=max_id + 1)
        outcome = (
            when(isnull(PLANT_ID), "inserted")
            .when(isnull("batch_project"), "retained")
            .otherwise("matched")
        )
        return (
            existing_df.join(batch_df, CODE, "full")
            .join(new_ids, CODE, "left")
            .select(
                CODE,
                coalesce("batch_project", PROJECT).alias(PROJECT),
                col(PLANT_ID).alias("old_id"),
                coalesce(PLANT_ID, "new_id").alias(PLANT_ID),
                least("first_seen", "batch_first").alias("first_seen"),
                greatest("last_seen", "batch_last").alias("last_seen"),
                outcome.alias("outcome"),
            )
        )

    table.update(merge_batch, StructType.fromDDL(_PLANT_KEYS_SCHEMA))
    return table.read()

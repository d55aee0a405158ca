"""Deduplicate, clean and validate raw feed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit

from windlake.functions import as_non_nullable
from windlake.functions.measures import canonical
from windlake.functions.names import has_core_code, plant_core
from windlake.operators.frames import range_partition
from windlake.schema import (
    CODE,
    COMPLEX,
    COMPLEX_NAME,
    CORE_CODE,
    ESTIMATED,
    FILE_MONTH,
    FLAG,
    INSTANT,
    LINEAGE_COLUMNS,
    VERIFIED,
    WIND,
)

DUPLICATE_COUNT = "_copies"

# Picks the current reading for a plant and timestamp: the first by these, descending, nulls last.
READING_PRECEDENCE = (FILE_MONTH, VERIFIED, ESTIMATED, WIND, FLAG, CODE)


def replace_nan_with_null(raw_df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts NaN above all numbers and propagates it in sums."""
    measure_columns = [name for name, dtype in raw_df.dtypes if dtype == "double"]
    return raw_df.withColumns({name: canonical(name) for name in measure_columns})


def normalize_feed_rows(raw_df: DataFrame) -> DataFrame:
    """Prepare rows for deduplication by dropping lineage columns and replacing NaN with null."""
    return replace_nan_with_null(raw_df.drop(*LINEAGE_COLUMNS))


def repartition_by_series(raw_df: DataFrame) -> DataFrame:
    """Range-partition a full feed by complex, plant and time, ahead of deduplication.

    Partition sizes are bounded. Nearly every row is unique, so map-side aggregation saves little
    and fills memory. A colocated series also compresses well, and is reduced by partial
    aggregation before the next shuffle.
    """
    keys = [
        key for key in (COMPLEX, COMPLEX_NAME, CODE, INSTANT) if key in raw_df.columns
    ]
    return range_partition(raw_df, *keys)


def deduplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Drop duplicate rows across source files. Input from `range_partition` needs no shuffle."""
    return normalize_feed_rows(raw_df).dropDuplicates()


def deduplicate_with_counts(raw_df: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_rows`, adding each row's occurrence count."""
    df = normalize_feed_rows(raw_df)
    return df.groupBy(*df.columns).agg(count("*").alias(DUPLICATE_COUNT))


def is_wind_valid(df: DataFrame) -> Column:
    """Return whether the wind flag is 0: null for a null flag, true if there is no flag column."""
    return col(FLAG) == 0 if FLAG in df.columns else lit(True)


def drop_invalid_wind(df: DataFrame) -> DataFrame:
    """Remove the rows whose wind reading is not known to be valid."""
    return df.filter(is_wind_valid(df))


def fill_missing_measures(df: DataFrame) -> DataFrame:
    """Fill numeric nulls with 0. Null strings and timestamps are left unchanged."""
    return df.fillna(0.0)


def clean(raw_df: DataFrame) -> DataFrame:
    """Drop duplicate and flagged rows from a feed, and fill missing measures with 0.

    Nulls are filled last, so rows that only become identical after filling are all kept.
    """
    return fill_missing_measures(deduplicate_rows(drop_invalid_wind(raw_df)))


def clean_counted(counted_df: DataFrame) -> DataFrame:
    """Apply the remaining cleaning steps to the output of `deduplicate_with_counts`."""
    return fill_missing_measures(drop_invalid_wind(counted_df.drop(DUPLICATE_COUNT)))


def build_cleaning_metrics(counted_df: DataFrame) -> list[Column]:
    """Build row count aggregates over the output of `deduplicate_with_counts`.

    The counts satisfy rows_in = duplicates + invalid + rows_out.
    """
    rows_in = coalesce(F.sum(DUPLICATE_COUNT), lit(0))
    n_distinct = count("*")
    rows_out = count_if(is_wind_valid(counted_df))
    return [
        rows_in.alias("rows_in"),
        (rows_in - n_distinct).alias("duplicates"),
        (n_distinct - rows_out).alias("invalid"),
        rows_out.alias("rows_out"),
    ]


def get_keyed_readings(plants: DataFrame) -> DataFrame:
    """Return the plant rows that have a core code and a timestamp, adding `core`.

    Duplicate and flagged rows are kept.
    """
    return with_core(replace_nan_with_null(_drop_missing_keys(plants)))


def get_valid_readings(plants: DataFrame) -> DataFrame:
    """Return the keyed readings with valid wind, for jobs that are unaffected by duplicates."""
    return get_keyed_readings(drop_invalid_wind(plants))


def get_distinct_valid_readings(plants: DataFrame) -> DataFrame:
    """Return the rows of `get_valid_readings`, deduplicated. Missing measures stay null."""
    return with_core(
        deduplicate_rows(
            drop_invalid_wind(_drop_missing_keys(repartition_by_series(plants)))
        )
    )


def with_core(readings: DataFrame) -> DataFrame:
    """Add `core` to plant rows that are known to have a core code."""
    return readings.withColumn(CORE_CODE, as_non_nullable(plant_core(CODE), ""))


def _drop_missing_keys(plants: DataFrame) -> DataFrame:
    return plants.filter(isnotnull(INSTANT) & has_core_code(CODE))

"""Quality checks on monthly raw feed deliveries: coverage, duplicates, nulls and late data."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    struct,
    trunc,
    unix_date,
    xxhash64,
)

from windlake.functions.instants import month_label, month_labels
from windlake.functions.measures import percent, rounded_percent
from windlake.operators.cleaning import (
    build_cleaning_metrics,
    deduplicate_with_counts,
    normalize_feed_rows,
    get_keyed_readings,
    replace_nan_with_null,
)
from windlake.operators.frames import union_all, filter_not_null
from windlake.operators.name_keys import NameKeys
from windlake.schema import (
    CORE_CODE,
    FILE_MONTH,
    INSTANT,
    LIMITED_GENERATION,
    LOAD_MONTH,
    YEAR_MONTH,
    NAME_KEY,
    PLANT_FEED,
    RESTRICTION_REASON,
    REFERENCE_GENERATION,
    Feed,
)
from windlake.sources.scratch import create_literal_df

# 2^16 registers: a sketch of at most 64 KiB with a standard error of about 0.4%.
_SKETCH_LOG_REGISTERS = 16


def union_feed_reports(
    feeds: Mapping[Feed, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run `report_fn` on each feed and union the results, with a leading `feed` column."""
    return union_all(
        report_fn(raw).select(lit(feed.name).alias("feed"), "*")
        for feed, raw in feeds.items()
    )


def count_rows_by_delivery_month(raw: DataFrame, start: date, end: date) -> DataFrame:
    """Count delivered rows for each month that starts within the bounds, flagging empty months."""
    month_rows = [[label] for label in month_labels(start, end)]
    expected_months = create_literal_df(
        raw.sparkSession, month_rows, f"{LOAD_MONTH} string"
    )
    delivered_counts = (
        raw.groupBy(FILE_MONTH)
        .count()
        .groupBy(month_label(FILE_MONTH).alias(LOAD_MONTH))
        .agg(F.sum("count").alias("n_rows"))
    )
    coverage = expected_months.join(delivered_counts, LOAD_MONTH, "left")
    return coverage.withColumn("is_missing", isnull("n_rows")).fillna(0, ["n_rows"])


def cleaning_counts(raw: DataFrame) -> DataFrame:
    """Count input rows, duplicates, rows with invalid wind, and rows remaining after cleaning."""
    deduplicated = deduplicate_with_counts(raw)
    return deduplicated.agg(*build_cleaning_metrics(deduplicated))


def missing_values(raw: DataFrame) -> DataFrame:
    """Return the null/NaN count and percentage before cleaning for each column that has any."""
    normalized = normalize_feed_rows(raw)
    null_counts = [
        count_if(isnull(column)).alias(column) for column in normalized.columns
    ]
    return (
        normalized.agg(count("*").alias("_rows"), *null_counts)
        .unpivot("_rows", normalized.columns, "column_name", "n_null")
        .filter("n_null > 0")
        .select(
            "column_name",
            "n_null",
            rounded_percent("n_null", "_rows").alias("null_pct"),
        )
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Return total rows, new rows and cumulative percent received per event month and delivery."""
    timestamped = replace_nan_with_null(filter_not_null(raw, INSTANT))
    first_deliveries = timestamped.groupBy(*normalize_feed_rows(raw).columns).agg(
        F.min(FILE_MONTH).alias(FILE_MONTH)
    )
    arrival_counts = union_all(
        df.groupBy(trunc(INSTANT, "month").alias("month"), FILE_MONTH).agg(
            count("*").alias(count_column)
        )
        for df, count_column in [(timestamped, "n_rows"), (first_deliveries, "n_new")]
    )
    month_window = Window.partitionBy(YEAR_MONTH)
    cumulative_new = F.sum("n_new").over(month_window.orderBy(LOAD_MONTH))
    return (
        arrival_counts.fillna(0)
        .groupBy(
            month_label("month").alias(YEAR_MONTH),
            month_label(FILE_MONTH).alias(LOAD_MONTH),
        )
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_new").alias("n_new"))
        .withColumn(
            "known_pct", percent(cumulative_new, F.sum("n_new").over(month_window))
        )
    )


def find_revised_restrictions(complexes: DataFrame) -> DataFrame:
    """Find restrictions that differ between the first and last file for a complex and timestamp.

    Ties within a file are broken by the greatest limit, then the greatest reference and reason.
    """
    fields = {
        "limited": LIMITED_GENERATION,
        "reference": REFERENCE_GENERATION,
        "reason": RESTRICTION_REASON,
    }
    values_struct = struct(
        *(col(column).alias(name) for name, column in fields.items())
    )
    values_struct = values_struct.alias("values")
    versions = (
        NameKeys.of(complexes)
        .matchable(replace_nan_with_null(complexes))
        .groupBy(NAME_KEY, INSTANT)
        .agg(
            F.max(struct(-unix_date(FILE_MONTH), values_struct, FILE_MONTH)).alias(
                "old"
            ),
            F.max(struct(FILE_MONTH, values_struct)).alias("new"),
        )
    )
    field_paths = {FILE_MONTH: FILE_MONTH} | {name: f"values.{name}" for name in fields}
    comparison_columns = [
        col(f"{version}.{path}").alias(f"{version}_{name}")
        for name, path in field_paths.items()
        for version in ("old", "new")
    ]
    return versions.filter("old.values != new.values").select(
        NAME_KEY, INSTANT, *comparison_columns
    )


def build_reading_sketches(plants: DataFrame) -> DataFrame:
    """Build a row count and mergeable HLL sketch of (plant, timestamp) pairs per delivery."""
    reading_hash = xxhash64(CORE_CODE, INSTANT)
    return (
        get_keyed_readings(plants)
        .groupBy(trunc(FILE_MONTH, "month").alias(FILE_MONTH))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(reading_hash, _SKETCH_LOG_REGISTERS).alias("sketch"),
        )
        .select(
            lit(PLANT_FEED.name).alias("feed"),
            month_label(FILE_MONTH).alias(LOAD_MONTH),
            "n_rows",
            "sketch",
        )
    )


def estimate_cumulative_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate per-delivery and cumulative distinct reading counts using only the sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("feed").orderBy(LOAD_MONTH)
    )
    return sketches.select(
        LOAD_MONTH,
        "n_rows",
        hll_sketch_estimate("sketch").alias("approx_readings"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_readings_to_date"),
    )

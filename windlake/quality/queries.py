"""Entry points for the data quality reports. Each runs on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from windlake.operators.cleaning import get_valid_readings
from windlake.periods import FIRST_MONTH, LAST_DAY, LATEST_MONTH
from windlake.plans.adhoc import build_unpersisted_warehouse, build_temp_warehouse
from windlake.plans.steps import store
from windlake.quality import (
    audit,
    deliveries,
    files,
    integrity,
    matching,
    overcount,
    readings,
)
from windlake.quality.audit import COMPLETENESS_THRESHOLD
from windlake.quality.deliveries import union_feed_reports
from windlake.sources.inputs import InputTables
from windlake.sources.lake import (
    GENERATION_FACT,
    READING_SKETCHES,
    RESTRICTION_FACT,
    WAREHOUSE_TABLES,
    Lake,
)


def validate_warehouse(
    spark: SparkSession, data_dir: str, threshold: float = COMPLETENESS_THRESHOLD
) -> DataFrame:
    """Audit the persisted warehouse for schema, freshness, physical rules and completeness."""
    warehouse = build_temp_warehouse(InputTables(spark, data_dir), *WAREHOUSE_TABLES)
    return audit.audit_warehouse(warehouse, threshold)


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness and referential integrity in the persisted warehouse."""
    return integrity.check_key_integrity(
        build_temp_warehouse(InputTables(spark, data_dir), *WAREHOUSE_TABLES)
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that violate a physical rule."""
    inputs = InputTables(spark, data_dir)
    return audit.violations(
        build_unpersisted_warehouse(inputs, GENERATION_FACT, RESTRICTION_FACT)
    )


def project_completeness(
    spark: SparkSession, data_dir: str, threshold: float = COMPLETENESS_THRESHOLD
) -> DataFrame:
    """Compare received and expected half-hourly readings per project, with an alert flag."""
    warehouse = build_unpersisted_warehouse(
        InputTables(spark, data_dir), GENERATION_FACT
    )
    return audit.compute_completeness(warehouse, threshold)


def file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose header has missing or unexpected columns."""
    inputs = InputTables(spark, data_dir)
    return files.detect_schema_drift(inputs.files, inputs.lines)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines and their rejection causes to a quarantine table and return it."""
    inputs = InputTables(spark, data_dir)
    quarantine = Lake.temporary(spark).quarantine("archive")
    store(files.find_malformed_lines(inputs.files, inputs.lines), quarantine)
    return quarantine.read()


def month_coverage(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_MONTH,
    end: date = LATEST_MONTH,
) -> DataFrame:
    """Report which monthly deliveries of each feed are present or missing."""
    feeds = InputTables(spark, data_dir).feeds
    return union_feed_reports(
        feeds, lambda raw: deliveries.count_rows_by_delivery_month(raw, start, end)
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning drops from each feed, by reason."""
    return union_feed_reports(
        InputTables(spark, data_dir).feeds, deliveries.cleaning_counts
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of missing values per column of the raw feeds."""
    return union_feed_reports(
        InputTables(spark, data_dir).feeds, deliveries.missing_values
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late-arriving data per month, to help decide when a month can be closed."""
    return union_feed_reports(
        InputTables(spark, data_dir).feeds, deliveries.late_arrivals
    )


def restriction_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restrictions revised by a later file, with old and new values."""
    return deliveries.find_revised_restrictions(InputTables(spark, data_dir).complexes)


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-delivery and cumulative distinct readings from stored monthly HLL sketches."""
    sketch_table = Lake.temporary(spark).table(READING_SKETCHES)
    sketch_table.replace_folders(
        deliveries.build_reading_sketches(InputTables(spark, data_dir).plants)
    )
    return deliveries.estimate_cumulative_cardinality(sketch_table.read())


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fan-out and unmatched readings in the join to the complex feed."""
    inputs = InputTables(spark, data_dir)
    return matching.audit_join_cardinality(
        inputs.plants, inputs.complexes, inputs.registry
    )


def generation_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much revised readings and join fan-out inflate the reported generation."""
    inputs = InputTables(spark, data_dir)
    return overcount.compute_energy_overcount(
        inputs.plants, inputs.complexes, inputs.registry
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plants, complexes and time keys with conflicting dimension values."""
    inputs = InputTables(spark, data_dir)
    return matching.find_dimension_conflicts(
        inputs.plants, inputs.complexes, inputs.registry
    )


def complex_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each complex name spelling to its key and flag whether the other feed has that key."""
    return matching.build_name_crosswalk(
        matching.count_name_spellings(InputTables(spark, data_dir).feeds)
    )


def suggest_complex_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fuzzy match for each complex name that fails to join because it is misspelled."""
    return matching.suggest_name_matches(
        matching.count_name_spellings(InputTables(spark, data_dir).feeds)
    )


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile registry and plant feed to find non-reporting, unregistered and invalid codes."""
    inputs = InputTables(spark, data_dir)
    return matching.classify_registry_status(inputs.plants, inputs.registry)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily sum of plant estimates with each complex's reference generation."""
    inputs = InputTables(spark, data_dir)
    return matching.reconcile_estimates_with_reference(inputs.plants, inputs.complexes)


def project_freshness(
    spark: SparkSession, data_dir: str, fresh_from: date = LATEST_MONTH
) -> DataFrame:
    """Check data freshness per project, so that an up-to-date project cannot mask a stale one."""
    inputs = InputTables(spark, data_dir)
    return readings.check_project_freshness(inputs.plants, inputs.registry, fresh_from)


def plant_daily_completeness(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_MONTH,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Report completeness for every registered plant and day, including those with no readings."""
    inputs = InputTables(spark, data_dir)
    return readings.compute_daily_completeness(
        inputs.plants, inputs.registry, first_day, last_day
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive half-hour slots in which a plant has no valid reading."""
    inputs = InputTables(spark, data_dir)
    return readings.find_reading_gaps(inputs.plants, inputs.registry)


def stuck_wind_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wind sensors that report a constant value for at least three hours while marked valid."""
    return readings.find_stuck_sensor_runs(
        get_valid_readings(InputTables(spark, data_dir).plants)
    )


def invalid_wind_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the metered energy excluded from reports by dropping rows with invalid wind."""
    inputs = InputTables(spark, data_dir)
    return readings.compute_dropped_energy(inputs.plants, inputs.registry)

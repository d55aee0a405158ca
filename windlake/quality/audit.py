"""Audit the warehouse for schema, freshness, physical rules and completeness."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from windlake.errors import MissingTableError
from windlake.functions.instants import (
    time_key_to_timestamp,
    start_of_day,
    slot_count,
    time_key,
)
from windlake.functions.measures import percent, rounded_percent
from windlake.functions.rules import (
    ValidationRule,
    find_rule_violations,
    complex_rules,
    plant_rules,
)
from windlake.operators.frames import union_all
from windlake.operators.modeling import join_complex_dimension, join_plant_dimension
from windlake.periods import LATEST_MONTH
from windlake.schema import (
    CODE,
    COMPLEX,
    MINUTE_TIMESTAMP,
    PLANT_FK,
    PROJECT,
    TIME_FK,
    WIND,
)
from windlake.sources.lake import TIME_DIMENSION, WAREHOUSE_TABLES, Warehouse
from windlake.sources.scratch import create_literal_df, materialize

logger = logging.getLogger(__name__)

COMPLETENESS_THRESHOLD = 95.0

# Columns that the generation fact table must have to be usable.
REQUIRED_COLUMNS = (TIME_FK, PLANT_FK, WIND)

_FINDINGS_SCHEMA = "check_name string, subject string, observed double, passed boolean"


def audit_warehouse(
    warehouse: Warehouse,
    threshold: float = COMPLETENESS_THRESHOLD,
    fresh_from: date = LATEST_MONTH,
) -> DataFrame:
    """Return one row per check and subject, with the observed value and whether it passed.

    A failed check does not stop the others. If a table cannot be loaded, a failed `load` row
    replaces the checks that depend on it.
    """
    get_plant_counts = cache(
        lambda: materialize(_count_by_plant(warehouse), "plant-tallies")
    )
    checks: list[Callable[[], DataFrame]] = [
        lambda: check_columns(warehouse.generation, REQUIRED_COLUMNS),
        lambda: check_freshness(warehouse.times, fresh_from),
        lambda: check_rules(get_plant_counts(), plant_rules()),
        lambda: check_rules(
            warehouse.restrictions.agg(*_build_violation_counts(complex_rules())),
            complex_rules(),
        ),
        lambda: check_completeness(
            _compute_project_completeness(warehouse, get_plant_counts(), threshold)
        ),
    ]
    findings = [check_loadable(warehouse)]
    for check in checks:
        try:
            findings.append(check())
        except MissingTableError as error:
            logger.error("A check could not run: %s", error)
    return union_all(findings)


def check_loadable(warehouse: Warehouse) -> DataFrame:
    """Return a failed finding for each warehouse table that is missing or incomplete."""
    failures = []
    for name in WAREHOUSE_TABLES:
        try:
            warehouse.table(name)
        except MissingTableError:
            failures.append(("load", name, None, False))
    return create_literal_df(warehouse.spark, failures, _FINDINGS_SCHEMA)


def check_columns(df: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Check that the DataFrame has each of the expected columns."""
    column_exists = {column: column in df.columns for column in expected_columns}
    findings = [
        ("schema", column, float(exists), exists)
        for column, exists in column_exists.items()
    ]
    return create_literal_df(df.sparkSession, findings, _FINDINGS_SCHEMA)


def check_freshness(time_dim: DataFrame, fresh_from: date) -> DataFrame:
    """Check that the time dimension reaches `fresh_from`; `observed` is its latest time key."""
    latest_df = time_dim.agg(F.max(MINUTE_TIMESTAMP).alias("latest"))
    is_fresh = coalesce(col("latest") >= start_of_day(fresh_from), lit(False))
    return _build_findings(
        latest_df, "freshness", lit(TIME_DIMENSION), time_key("latest"), is_fresh
    )


def check_rules(partial_counts: DataFrame, rules: list[ValidationRule]) -> DataFrame:
    """Report the total violations of each rule, given partial counts with one column per rule."""
    totals = partial_counts.agg(
        *(F.sum(rule.name).alias(rule.name) for rule in rules)
    ).fillna(0)
    per_rule = totals.unpivot([], totals.columns, "rule_name", "violations")
    n_violations = col("violations")
    return _build_findings(
        per_rule, "rule", col("rule_name"), n_violations, n_violations == 0
    )


def check_completeness(completeness_df: DataFrame) -> DataFrame:
    """Report each project's unrounded completeness and whether it meets the threshold."""
    completeness_pct = percent("received", "expected")
    return _build_findings(
        completeness_df, "completeness", col(PROJECT), completeness_pct, ~col("alert")
    )


def compute_completeness(
    warehouse: Warehouse, threshold: float = COMPLETENESS_THRESHOLD
) -> DataFrame:
    """Compare each project's fact count to one per plant and half hour of the warehouse's span.

    Revised readings count as separate facts, and plants that never reported are excluded from the
    expected count. `windlake.quality.readings.compute_daily_completeness` has neither limitation.
    """
    return _compute_project_completeness(
        warehouse, _count_by_plant(warehouse), threshold
    )


def _count_by_plant(warehouse: Warehouse) -> DataFrame:
    """Compute each plant's fact `count` and violations per rule in a single scan."""
    per_plant = _with_required_columns(warehouse.generation).groupBy(PLANT_FK)
    return per_plant.agg(
        count("*").alias("count"), *_build_violation_counts(plant_rules())
    )


def _build_violation_counts(rules: list[ValidationRule]) -> list[Column]:
    return [count_if(rule.broken).alias(rule.name) for rule in rules]


def _compute_project_completeness(
    warehouse: Warehouse, plant_counts: DataFrame, threshold: float
) -> DataFrame:
    n_slots = warehouse.times.agg(
        slot_count(F.min(MINUTE_TIMESTAMP), F.max(MINUTE_TIMESTAMP))
    ).scalar()
    return (
        join_plant_dimension(plant_counts, warehouse.plants)
        .groupBy(PROJECT)
        .agg(count("*").alias("n_plants"), F.sum("count").alias("received"))
        .select(PROJECT, (col("n_plants") * n_slots).alias("expected"), "received")
        .select(
            "*",
            rounded_percent("received", "expected").alias("pct"),
            (percent("received", "expected") < threshold).alias("alert"),
        )
    )


def violations(warehouse: Warehouse) -> DataFrame:
    """Return every fact that violates a physical rule, with its plant or complex as `subject`."""
    plant_violations = join_plant_dimension(
        find_rule_violations(warehouse.generation, plant_rules()), warehouse.plants
    )
    complex_violations = join_complex_dimension(
        find_rule_violations(warehouse.restrictions, complex_rules()),
        warehouse.complexes,
    )
    timestamp = time_key_to_timestamp(TIME_FK).alias(MINUTE_TIMESTAMP)
    return union_all(
        df.select(
            "rule_name",
            col(subject_column).alias("subject"),
            timestamp,
            "observed",
            "limit_value",
        )
        for df, subject_column in [
            (plant_violations, CODE),
            (complex_violations, COMPLEX),
        ]
    )


def _with_required_columns(generation: DataFrame) -> DataFrame:
    """Add any missing required columns as nulls so that the other checks can still run."""
    missing_columns = [
        column for column in REQUIRED_COLUMNS if column not in generation.columns
    ]
    return generation.withColumns(
        {column: lit(None).cast("double") for column in missing_columns}
    )


def _build_findings(
    df: DataFrame, check_name: str, subject: Column, observed: Column, passed: Column
) -> DataFrame:
    return df.select(
        lit(check_name).alias("check_name"),
        subject.alias("subject"),
        observed.cast("double").alias("observed"),
        passed.alias("passed"),
    )

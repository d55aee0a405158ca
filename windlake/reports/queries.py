"""Report entry points. Each builds the tables it needs from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from windlake.operators.scoping import (
    get_portfolio_assignments,
    get_clean_portfolio_rows,
)
from windlake.plans.adhoc import (
    build_unpersisted_warehouse,
    build_generation_warehouse,
    build_restriction_warehouse,
    build_temp_warehouse,
)
from windlake.reports.bounds import Bound
from windlake.reports.generation import (
    DAILY,
    MONTHLY,
    build_energy_rollup,
    project_generation,
)
from windlake.reports.projects import (
    sample_plant_mapping,
    get_project_locations,
    count_rows_by_project,
)
from windlake.reports.requests import (
    build_generation_responses,
    build_restriction_responses,
)
from windlake.reports.restrictions import (
    aggregate_monthly_restrictions,
    restrictions_by_reason,
)
from windlake.sources.inputs import InputTables
from windlake.sources.lake import (
    COMPLEX_DIMENSION,
    GENERATION_FACT,
    PLANT_DIMENSION,
    RESTRICTION_FACT,
)


def list_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the projects in the warehouse with their state and grid subsystem."""
    inputs = InputTables(spark, data_dir)
    return get_project_locations(
        build_temp_warehouse(inputs, PLANT_DIMENSION, COMPLEX_DIMENSION)
    )


def project_generation_monthly(
    spark: SparkSession,
    data_dir: str,
    project: str = "zef",
    start: Bound = None,
    end: Bound = None,
) -> DataFrame:
    """Return a project's verified generation per month."""
    warehouse = build_generation_warehouse(InputTables(spark, data_dir), project)
    return project_generation(warehouse, project, start, end, MONTHLY)


def project_generation_daily(
    spark: SparkSession,
    data_dir: str,
    project: str = "Zef",
    start: Bound = "2026-02-01",
    end: Bound = "2026-03-02",
) -> DataFrame:
    """Return a project's verified generation per day within a period."""
    warehouse = build_generation_warehouse(InputTables(spark, data_dir), project)
    return project_generation(warehouse, project, start, end, DAILY)


def restriction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize restricted hours and lost energy by reason for the whole portfolio."""
    return restrictions_by_reason(
        build_restriction_warehouse(InputTables(spark, data_dir))
    )


def project_restriction_summary(
    spark: SparkSession,
    data_dir: str,
    project: str = "zef",
    start: Bound = "2026-02-01",
    end: Bound = "2026-03-02",
) -> DataFrame:
    """Summarize restricted hours and lost energy by reason for one project and period."""
    warehouse = build_temp_warehouse(
        InputTables(spark, data_dir), RESTRICTION_FACT, PLANT_DIMENSION
    )
    return restrictions_by_reason(warehouse, project, start, end)


def restrictions_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize restrictions per project and month."""
    warehouse = build_unpersisted_warehouse(
        InputTables(spark, data_dir), RESTRICTION_FACT
    )
    return aggregate_monthly_restrictions(warehouse)


def generation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly energy by project, complex and plant, with subtotals."""
    return build_energy_rollup(
        build_unpersisted_warehouse(InputTables(spark, data_dir), GENERATION_FACT)
    )


def answer_generation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-process all generation requests, each with its own project, period and grain."""
    inputs = InputTables(spark, data_dir)
    return build_generation_responses(
        build_unpersisted_warehouse(inputs, GENERATION_FACT), inputs.requests
    )


def answer_restriction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-process all restriction summary requests, each with its own project and period."""
    inputs = InputTables(spark, data_dir)
    return build_restriction_responses(
        build_unpersisted_warehouse(inputs, RESTRICTION_FACT), inputs.requests
    )


def plant_mapping_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 plant-to-project mappings."""
    inputs = InputTables(spark, data_dir)
    return sample_plant_mapping(
        get_portfolio_assignments(inputs.plants, inputs.registry)
    )


def rows_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned readings per project."""
    inputs = InputTables(spark, data_dir)
    return count_rows_by_project(
        get_clean_portfolio_rows(inputs.plants, inputs.registry)
    )

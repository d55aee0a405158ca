"""Report the duration and lost energy of grid operator restrictions on portfolio complexes.

Hours are complex-hours, so they are additive across complexes. Lost energy is computed from the
limited generation itself, not its difference from the reference generation. A complex shared by
several projects counts in full for each; see `windlake.analytics.losses` for additive allocations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from windlake.errors import ProjectNotFoundError
from windlake.functions.instants import time_key_month_label
from windlake.functions.measures import slots_to_hours, total_energy_mwh
from windlake.operators.frames import filter_not_null
from windlake.reports.bounds import Bound, filter_by_period
from windlake.reports.projects import get_project_plants
from windlake.schema import (
    COMPLEX_FK,
    LIMITED_GENERATION,
    LOST_MWH,
    YEAR_MONTH,
    PROJECT,
    RESTRICTION_REASON,
    RESTRICTED_HOURS,
    TIME_FK,
)
from windlake.sources.lake import RESTRICTION_FACT, Warehouse


def build_restriction_aggregates() -> list[Column]:
    """Return aggregate expressions for restricted hours and lost energy over half-hourly rows."""
    return [
        slots_to_hours(count("*")).alias(RESTRICTED_HOURS),
        total_energy_mwh(LIMITED_GENERATION).alias(LOST_MWH),
    ]


def restrictions_by_reason(
    warehouse: Warehouse,
    project: str | None = None,
    start: Bound = None,
    end: Bound = None,
) -> DataFrame:
    """Aggregate hours and lost energy by reason for `project`, or for all if it is empty or None.

    Raises `ProjectNotFoundError` if the project's complexes have no facts in any period. Every
    complex in the warehouse has facts, so checking the plant dimension is sufficient.
    """
    facts = warehouse.by_month(RESTRICTION_FACT)
    if project:
        plants = get_project_plants(warehouse, project)
        if plants.isEmpty():
            raise ProjectNotFoundError(f"Project {project!r} has no restriction facts")
        facts = facts.join(plants, COMPLEX_FK, "left_semi")
    restricted_df = filter_not_null(
        filter_by_period(facts, start, end), RESTRICTION_REASON
    )
    return (
        restricted_df.groupBy(RESTRICTION_REASON)
        .agg(*build_restriction_aggregates())
        .orderBy(RESTRICTION_REASON)
    )


def aggregate_monthly_restrictions(warehouse: Warehouse) -> DataFrame:
    """Aggregate restricted hours and lost energy by project, month and reason."""
    monthly_complex_totals = (
        filter_not_null(warehouse.restrictions, RESTRICTION_REASON)
        .groupBy(
            COMPLEX_FK,
            time_key_month_label(TIME_FK).alias(YEAR_MONTH),
            RESTRICTION_REASON,
        )
        .agg(*build_restriction_aggregates())
    )
    return (
        monthly_complex_totals.join(get_project_complexes(warehouse), COMPLEX_FK)
        .groupBy(PROJECT, YEAR_MONTH, RESTRICTION_REASON)
        .agg(
            *(F.sum(measure).alias(measure) for measure in (RESTRICTED_HOURS, LOST_MWH))
        )
    )


def get_project_complexes(warehouse: Warehouse) -> DataFrame:
    """Return the distinct (project, complex) pairs in the plant dimension."""
    return warehouse.plants.select(PROJECT, COMPLEX_FK).distinct()

"""Generation reports for the portfolio."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when

from windlake.errors import ProjectNotFoundError
from windlake.functions.instants import time_key_date_parts, time_key_month_label
from windlake.functions.measures import total, total_energy_mwh
from windlake.operators.modeling import join_complex_dimension, join_plant_dimension
from windlake.reports.bounds import Bound, filter_by_period
from windlake.reports.projects import get_project_plants
from windlake.schema import (
    CODE,
    COMPLEX,
    ESTIMATED,
    YEAR_MONTH,
    PLANT_FK,
    PLANT_ID,
    PROJECT,
    TIME_FK,
    TOTAL_MW,
    VERIFIED,
)
from windlake.sources.lake import GENERATION_FACT, Warehouse

DAILY = "diario"
MONTHLY = "mensal"


def project_generation(
    warehouse: Warehouse,
    project: str,
    start: Bound = None,
    end: Bound = None,
    grain: str = MONTHLY,
) -> DataFrame:
    """Sum a project's verified generation per day if `grain` is `diario`, otherwise per month.

    The total is the unscaled sum of the half-hourly MW values, which is twice the MWh. Raises
    `ProjectNotFoundError` for an unknown project; a period with no facts returns no rows.
    """
    plants = get_project_plants(warehouse, project)
    min_id, max_id = plants.agg(F.min(PLANT_ID), F.max(PLANT_ID)).first()
    if min_id is None:
        raise ProjectNotFoundError(f"Project {project!r} has no generation facts")
    # Predicate pushdown on the key range skips other projects' pages; the semi join filters exactly.
    facts = warehouse.by_month(GENERATION_FACT).filter(
        col(PLANT_FK).between(min_id, max_id)
    )
    period_columns = ["ano", "mes", "dia"] if grain == DAILY else ["ano", "mes"]
    return (
        filter_by_period(facts, start, end)
        .join(plants, col(PLANT_FK) == col(PLANT_ID), "left_semi")
        .withColumns(time_key_date_parts(TIME_FK))
        .groupBy(*period_columns)
        .agg(total(VERIFIED).alias(TOTAL_MW))
        .orderBy(*period_columns)
    )


def aggregate_plant_months(warehouse: Warehouse) -> DataFrame:
    """Count facts and sum power measures per plant and month, then join the plant dimension."""
    monthly_totals = warehouse.generation.groupBy(
        PLANT_FK, time_key_month_label(TIME_FK).alias(YEAR_MONTH)
    ).agg(
        count("*").alias("n_facts"),
        total(VERIFIED).alias(VERIFIED),
        total(ESTIMATED).alias(ESTIMATED),
    )
    return join_plant_dimension(monthly_totals, warehouse.plants)


def build_energy_rollup(warehouse: Warehouse) -> DataFrame:
    """Roll up monthly energy per plant, with complex, project and portfolio subtotals."""
    hierarchy = [YEAR_MONTH, PROJECT, COMPLEX, CODE]
    grain = (
        when(grouping(CODE) == 0, "plant")
        .when(grouping(COMPLEX) == 0, "complex")
        .when(grouping(PROJECT) == 0, "project")
        .otherwise("portfolio")
    )
    return (
        join_complex_dimension(aggregate_plant_months(warehouse), warehouse.complexes)
        .groupingSets(
            [hierarchy[:depth] for depth in range(1, len(hierarchy) + 1)], *hierarchy
        )
        .agg(
            grain.alias("grain"),
            F.sum("n_facts").alias("n_facts"),
            total_energy_mwh(VERIFIED).alias("verified_mwh"),
            total_energy_mwh(ESTIMATED).alias("estimated_mwh"),
        )
        .select("grain", *hierarchy, "n_facts", "verified_mwh", "estimated_mwh")
    )

"""Project and plant lookups and summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    isnotnull,
    min_by,
    when,
)

from windlake.operators.modeling import join_complex_dimension
from windlake.schema import CODE, COMPLEX, PROJECT, STATE, SUBSYSTEM
from windlake.sources.lake import Warehouse


def get_project_locations(warehouse: Warehouse) -> DataFrame:
    """Return each project's first non-null state and subsystem, in plant code order."""

    def first_non_null(column: str) -> Column:
        return min_by(column, when(isnotnull(column), col(CODE))).alias(column)

    return (
        join_complex_dimension(warehouse.plants, warehouse.complexes)
        .groupBy(PROJECT)
        .agg(first_non_null(STATE), first_non_null(SUBSYSTEM))
        .orderBy(PROJECT)
    )


def matches_project(project: str) -> Column:
    """Return a predicate for rows that belong to `project`, which may be given in any case."""
    return col(PROJECT) == project.upper()


def get_project_plants(warehouse: Warehouse, project: str) -> DataFrame:
    """Return a project's plants. `project` is upper-cased; stored codes are compared as is."""
    return warehouse.plants.filter(matches_project(project))


def sample_plant_mapping(portfolio: DataFrame, n_rows: int = 15) -> DataFrame:
    """Return the first `n_rows` mappings of plants to complexes and projects, for spot checks."""
    assignments = portfolio.select(COMPLEX, CODE, PROJECT).distinct()
    return assignments.orderBy(CODE, asc_nulls_last(COMPLEX)).limit(n_rows)


def count_rows_by_project(portfolio: DataFrame) -> DataFrame:
    """Count readings per project, sorted by descending count."""
    counts = portfolio.groupBy(PROJECT).agg(count("*").alias("n_rows"))
    return counts.orderBy(desc("n_rows"), PROJECT)

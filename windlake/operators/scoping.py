"""Filter the grid-wide feeds to one owner's portfolio."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from windlake.functions.names import plant_core
from windlake.operators.cleaning import clean, drop_invalid_wind
from windlake.operators.name_keys import NameKeys
from windlake.schema import CODE, COMPLEX, CORE_CODE, PROJECT, SUBSYSTEM


def build_project_lookup(registry: DataFrame) -> DataFrame:
    """Return the registry as a lookup table from `core` to `projeto`.

    There is no broadcast hint: Spark broadcasts the table when it is small and shuffles otherwise.
    """
    return registry.select(col(CODE).alias(CORE_CODE), PROJECT)


def with_project(
    plants: DataFrame, registry: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `projeto` by joining on the plant's core code; null for other owners' plants."""
    return plants.join(
        build_project_lookup(registry), plant_core(CODE) == col(CORE_CODE), how
    ).drop(CORE_CODE)


def filter_portfolio_plants(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the rows of registered plants, with `projeto` added."""
    return with_project(plants, registry, "inner")


def get_clean_portfolio_rows(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the cleaned rows of registered plants, dropping other rows before the shuffle."""
    return clean(filter_portfolio_plants(plants, registry))


def get_raw_portfolio_rows(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the valid rows of registered plants without deduplicating them.

    Saves a shuffle over `get_clean_portfolio_rows` when only the existence of a row matters.
    """
    return drop_invalid_wind(filter_portfolio_plants(plants, registry))


def get_portfolio_assignments(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the distinct (code, complex name, subsystem, project) of the valid portfolio rows."""
    return filter_portfolio_plants(
        drop_invalid_wind(plants).select(CODE, COMPLEX, SUBSYSTEM).distinct(), registry
    )


def filter_portfolio_complexes(complexes: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return the complex rows whose name key appears in the portfolio (null-safe match).

    Matching is done on distinct names, so the large tables are only joined to a small lookup.
    """
    return NameKeys.of(portfolio, complexes).hosts(complexes)

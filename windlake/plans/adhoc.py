"""Build a warehouse for ad hoc queries directly from the input tables.

The staged build persists every intermediate table. These builders run one plan from the raw feeds
to the facts, drop other owners' rows before the first shuffle, and compute only what is requested.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from windlake.operators.frames import filter_not_null
from windlake.operators.joining import (
    build_analytic_rows,
    join_restrictions,
    clean_portfolio_complexes,
    replicate_per_match,
    find_duplicate_join_keys,
)
from windlake.operators.modeling import (
    DimensionalModel,
    build_model,
    build_generation_fact,
    number_complexes,
    number_plants,
    build_restriction_fact,
)
from windlake.operators.name_keys import NameKeys
from windlake.operators.scoping import (
    get_portfolio_assignments,
    get_clean_portfolio_rows,
    get_raw_portfolio_rows,
)
from windlake.plans.steps import write_model, store_table
from windlake.reports.projects import matches_project
from windlake.schema import (
    CODE,
    COMPLEX,
    ESTIMATED,
    FEEDS,
    INSTANT,
    LIMITED_GENERATION,
    PROJECT,
    RESTRICTION_REASON,
    REFERENCE_GENERATION,
    STATE,
    SUBSYSTEM,
    VERIFIED,
    WIND,
    Feed,
)
from windlake.session import run_in_parallel
from windlake.sources.inputs import InputTables
from windlake.sources.lake import (
    GENERATION_FACT,
    PLANT_DIMENSION,
    RESTRICTION_FACT,
    Lake,
    Warehouse,
)
from windlake.sources.scratch import materialize

_DIMENSION_COLUMNS = (CODE, PROJECT, COMPLEX, STATE, SUBSYSTEM, INSTANT)
_FACT_COLUMNS = {
    GENERATION_FACT: (WIND, ESTIMATED, VERIFIED),
    RESTRICTION_FACT: (LIMITED_GENERATION, REFERENCE_GENERATION, RESTRICTION_REASON),
}


def build_unpersisted_warehouse(inputs: InputTables, *tables: str) -> Warehouse:
    """Build an unpersisted warehouse with the dimensions and the fact tables listed in `tables`."""
    return build_model_from_feeds(inputs.feeds, inputs.registry, tables).warehouse


def build_temp_warehouse(inputs: InputTables, *tables: str) -> Warehouse:
    """Write the named warehouse tables to a temporary lake and return its warehouse."""
    lake = Lake.temporary(inputs.spark)
    write_model(
        build_model_from_feeds(inputs.feeds, inputs.registry, tables), lake, tables
    )
    return lake.warehouse()


def build_generation_warehouse(
    inputs: InputTables, project: str | None = None
) -> Warehouse:
    """Write only what generation reports read: the fact and each plant's key, code and project.

    Surrogate keys are assigned before the join, so the joined rows are written only once, as facts.
    A project's facts do not depend on other plants, so a report's `project` filter is pushed down
    ahead of the first shuffle.
    """
    registry = inputs.registry
    if project is not None:
        registry = registry.filter(matches_project(project))
    readings, complexes, assignments = _load_dated_feeds(inputs, registry)

    def join_readings() -> DataFrame:
        name_keys = NameKeys.of(assignments, complexes)
        duplicate_keys = materialize(
            find_duplicate_join_keys(clean_portfolio_complexes(complexes, name_keys)),
            "repeated-keys",
        )
        return replicate_per_match(
            name_keys.attach(get_clean_portfolio_rows(readings, registry)),
            duplicate_keys,
        )

    assign_plant_keys = partial(
        number_plants, assignments.select(CODE, PROJECT).distinct()
    )
    joined_df, plant_dim = run_in_parallel(
        inputs.spark, join_readings, assign_plant_keys
    )
    facts = build_generation_fact(joined_df, plant_dim)
    return _write_temp_warehouse(
        inputs.spark, {PLANT_DIMENSION: plant_dim, GENERATION_FACT: facts}
    )


def build_restriction_warehouse(inputs: InputTables) -> Warehouse:
    """Write only the restriction fact, which needs just one reading per complex and timestamp."""
    readings, complexes, assignments = _load_dated_feeds(inputs, inputs.registry)

    def join_distinct_readings() -> DataFrame:
        name_keys = NameKeys.of(assignments, complexes)
        distinct_readings = (
            get_raw_portfolio_rows(readings, inputs.registry)
            .select(COMPLEX, INSTANT)
            .distinct()
        )
        return join_restrictions(
            name_keys.attach(distinct_readings),
            clean_portfolio_complexes(complexes, name_keys),
        )

    assign_complex_keys = partial(
        number_complexes, assignments.select(COMPLEX).distinct()
    )
    joined_df, complex_dim = run_in_parallel(
        inputs.spark, join_distinct_readings, assign_complex_keys
    )
    return _write_temp_warehouse(
        inputs.spark, {RESTRICTION_FACT: build_restriction_fact(joined_df, complex_dim)}
    )


def build_model_from_feeds(
    feeds: Mapping[Feed, DataFrame],
    registry: DataFrame,
    tables: Sequence[str],
    keys_from: Warehouse | None = None,
) -> DimensionalModel:
    """Build the dimensional model from the raw feeds, with the fact tables listed in `tables`.

    Facts and dimension attributes both derive from the joined rows, so those are materialized when
    a fact table is requested. See `build_model` for `keys_from`.
    """
    plants, complexes = (filter_not_null(feeds[feed], INSTANT) for feed in FEEDS)
    analytic_df = build_analytic_rows(plants, complexes, registry)
    measures = [column for table in tables for column in _FACT_COLUMNS.get(table, ())]
    if measures:
        analytic_df = materialize(
            analytic_df.select(*_DIMENSION_COLUMNS, *measures), "analytic"
        )
    return build_model(analytic_df, keys_from)


def _load_dated_feeds(
    inputs: InputTables, registry: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return both feeds without null timestamps, and the registered plants' assignments."""
    plants, complexes = (filter_not_null(df, INSTANT) for df in inputs.feeds.values())
    assignments = materialize(get_portfolio_assignments(plants, registry), "placements")
    return plants, complexes, assignments


def _write_temp_warehouse(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Warehouse:
    lake = Lake.temporary(spark)
    unpersisted_warehouse = Warehouse(spark, tables.get)
    run_in_parallel(
        spark,
        *(partial(store_table, unpersisted_warehouse, lake, name) for name in tables)
    )
    return lake.warehouse()

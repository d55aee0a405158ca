"""Build and maintenance jobs that read a directory of input tables and write a temporary lake."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from windlake.functions.instants import LENIENT_FORMATS, start_of_day
from windlake.operators import modeling
from windlake.operators.cleaning import clean
from windlake.operators.frames import union_all
from windlake.operators.modeling import join_complex_dimension, join_plant_dimension
from windlake.operators.scoping import (
    get_portfolio_assignments,
    get_clean_portfolio_rows,
    get_raw_portfolio_rows,
    filter_portfolio_complexes,
)
from windlake.periods import FIRST_MONTH, LATEST_MONTH
from windlake.plans.adhoc import build_temp_warehouse
from windlake.plans.build import model_stage, refresh_analytic, run_build
from windlake.plans.history import build_membership_history
from windlake.plans.merges import upsert_plant_dimension, upsert_readings
from windlake.plans.quarantine import QuarantineStore
from windlake.plans.steps import store, write_clean_feed
from windlake.schema import (
    CODE,
    COMPLEX,
    COMPLEX_FK,
    ESTIMATED,
    FEEDS,
    FILE_MONTH,
    LIMITED_GENERATION,
    MINUTE_TIMESTAMP,
    PLANT_FK,
    PLANT_ID,
    PROJECT,
    RESTRICTION_REASON,
    REFERENCE_GENERATION,
    STATE,
    SUBSYSTEM,
    TIME_FK,
    TIME_ID,
    VERIFIED,
    WIND,
    Feed,
)
from windlake.session import run_in_parallel
from windlake.sources.inputs import InputTables
from windlake.sources.lake import (
    CLEAN_COMPLEXES,
    CLEAN_PLANTS,
    COMPLEX_DIMENSION,
    COMPLEX_HISTORY,
    GENERATION_FACT,
    PLANT_DIMENSION,
    PORTFOLIO_COMPLEXES,
    PORTFOLIO_PLANTS,
    RESTRICTION_FACT,
    TIME_DIMENSION,
    Lake,
)
from windlake.sources.landing import land_months
from windlake.sources.registry import require_unique_codes


def land_monthly_files(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LATEST_MONTH,
    earlier_run: date = date(2026, 1, 10),
) -> DataFrame:
    """Land files published before `earlier_run`, then the rest; return the second run's report."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.temporary(spark)
    earlier_files = inputs.files.filter(col("published_at") < start_of_day(earlier_run))
    land_months(earlier_files, inputs.lines, lake.raw_root, first_month, last_month)
    return land_months(
        inputs.files, inputs.lines, lake.raw_root, first_month, last_month
    )


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    first_formats: Sequence[str] = ("yyyy-MM-dd HH:mm:ss",),
    later_formats: Sequence[str] = LENIENT_FORMATS,
) -> DataFrame:
    """Load with `first_formats`, replay rejected lines with `later_formats` and return outcomes."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.temporary(spark)

    def load_and_replay(feed: Feed) -> DataFrame:
        quarantine_store = QuarantineStore(lake, feed)
        quarantine_store.load(inputs.files, inputs.lines, first_formats)
        return quarantine_store.replay(later_formats)

    return union_all(
        run_in_parallel(spark, *(partial(load_and_replay, feed) for feed in FEEDS))
    )


def clean_plant_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated plant feed without invalid wind; null measures become 0."""
    table = Lake.temporary(spark).table(CLEAN_PLANTS)
    write_clean_feed(InputTables(spark, data_dir).plants, table)
    return table.read()


def clean_complex_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated complex feed; null measures become 0."""
    table = Lake.temporary(spark).table(CLEAN_COMPLEXES)
    write_clean_feed(InputTables(spark, data_dir).complexes, table)
    return table.read()


def scope_portfolio_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean readings of the portfolio's plants, each with its project."""
    inputs = InputTables(spark, data_dir)
    require_unique_codes(inputs.registry)
    return _write_and_read_back(
        get_clean_portfolio_rows(inputs.plants, inputs.registry), PORTFOLIO_PLANTS
    )


def scope_portfolio_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean rows of the complexes that contain the portfolio's plants."""
    inputs = InputTables(spark, data_dir)
    complexes = filter_portfolio_complexes(
        inputs.complexes, get_portfolio_assignments(inputs.plants, inputs.registry)
    )
    return _write_and_read_back(clean(complexes), PORTFOLIO_COMPLEXES)


def analytic_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the wide table of readings joined to their complex's restriction."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.temporary(spark)
    refresh_analytic(lake, inputs.feeds, inputs.registry)
    return lake.read_analytic()


def dimensional_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the stored analytic table, then join every generation fact back to its dimensions."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.temporary(spark)
    refresh_analytic(lake, inputs.feeds, inputs.registry)
    model_stage(lake)
    warehouse = lake.warehouse()
    # Spark knows each stored dimension's size, but overestimates the size of a join between two.
    return (
        join_complex_dimension(
            join_plant_dimension(warehouse.generation, warehouse.plants),
            warehouse.complexes,
        )
        .join(warehouse.times, col(TIME_FK) == col(TIME_ID))
        .select(
            MINUTE_TIMESTAMP,
            CODE,
            PROJECT,
            COMPLEX,
            STATE,
            SUBSYSTEM,
            WIND,
            ESTIMATED,
            VERIFIED,
        )
    )


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension: one row per minute that has a portfolio reading."""
    inputs = InputTables(spark, data_dir)
    time_dim = modeling.build_time_dimension(
        get_raw_portfolio_rows(inputs.plants, inputs.registry)
    )
    return _write_and_read_back(time_dim, TIME_DIMENSION)


def complex_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the complex dimension, with state and subsystem."""
    return build_temp_warehouse(
        InputTables(spark, data_dir), COMPLEX_DIMENSION
    ).complexes


def plant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plant dimension and return it joined to each plant's complex name."""
    warehouse = build_temp_warehouse(
        InputTables(spark, data_dir), PLANT_DIMENSION, COMPLEX_DIMENSION
    )
    plants = join_complex_dimension(warehouse.plants, warehouse.complexes)
    return plants.select(PLANT_ID, CODE, PROJECT, COMPLEX_FK, COMPLEX)


def generation_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the generation fact table and return it joined to each row's plant code."""
    warehouse = build_temp_warehouse(
        InputTables(spark, data_dir), GENERATION_FACT, PLANT_DIMENSION
    )
    facts = join_plant_dimension(warehouse.generation, warehouse.plants)
    return facts.select(TIME_FK, PLANT_FK, CODE, WIND, ESTIMATED, VERIFIED)


def restriction_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the restriction fact table and return it joined to each row's complex name."""
    warehouse = build_temp_warehouse(
        InputTables(spark, data_dir), RESTRICTION_FACT, COMPLEX_DIMENSION
    )
    facts = join_complex_dimension(warehouse.restrictions, warehouse.complexes)
    return facts.select(
        TIME_FK,
        COMPLEX_FK,
        COMPLEX,
        LIMITED_GENERATION,
        REFERENCE_GENERATION,
        RESTRICTION_REASON,
    )


def upsert_revised_readings(
    spark: SparkSession, data_dir: str, new_from: date = LATEST_MONTH
) -> DataFrame:
    """Load the current readings from older files, then upsert files from `new_from` onward."""
    lake = Lake.temporary(spark)
    initial_df, incremental_df = _split_deliveries(
        InputTables(spark, data_dir).plants, new_from
    )
    upsert_readings(lake, initial_df)
    return upsert_readings(lake, incremental_df)


def merge_plant_dimension(
    spark: SparkSession, data_dir: str, new_from: date = LATEST_MONTH
) -> DataFrame:
    """Assign surrogate keys to plants in older files, then upsert files from `new_from` onward."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.temporary(spark)
    initial_df, incremental_df = _split_deliveries(inputs.plants, new_from)
    upsert_plant_dimension(lake, initial_df, inputs.registry)
    return upsert_plant_dimension(lake, incremental_df, inputs.registry)


def plant_complex_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each plant's complex membership history."""
    return _write_and_read_back(
        build_membership_history(InputTables(spark, data_dir).plants), COMPLEX_HISTORY
    )


def _write_and_read_back(df: DataFrame, name: str) -> DataFrame:
    table = Lake.temporary(df.sparkSession).table(name)
    store(df, table)
    return table.read()


def _split_deliveries(df: DataFrame, new_from: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col(FILE_MONTH) < new_from
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)

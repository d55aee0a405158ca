"""Import an externally written warehouse and update it while preserving its surrogate keys."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from windlake.errors import InvalidInputError, MissingTableError
from windlake.functions.instants import time_key_month_label, month_label
from windlake.functions.measures import total
from windlake.operators.frames import (
    range_partition,
    null_safe_join,
    union_all,
    filter_not_null,
)
from windlake.plans.adhoc import build_model_from_feeds
from windlake.plans.steps import store
from windlake.plans.totals import CONTROL_MEASURES
from windlake.quality.integrity import KEY_COLUMNS, check_key_integrity
from windlake.schema import (
    COMPLEX_ID,
    FILE_MONTH,
    INSTANT,
    YEAR_MONTH,
    PLANT_ID,
    TIME_FK,
    TIME_ID,
    Feed,
)
from windlake.session import run_in_parallel
from windlake.sources import filesystem
from windlake.sources.lake import (
    COMPLEX_DIMENSION,
    FACT_TABLES,
    PLANT_DIMENSION,
    TIME_DIMENSION,
    WAREHOUSE_TABLES,
    Lake,
    Warehouse,
)
from windlake.sources.registry import require_unique_codes
from windlake.sources.tables import get_partition_values, build_partition_filter

_DIMENSION_KEYS = {
    TIME_DIMENSION: TIME_ID,
    COMPLEX_DIMENSION: COMPLEX_ID,
    PLANT_DIMENSION: PLANT_ID,
}


def read_parquet_warehouse(spark: SparkSession, base_dir: str) -> Warehouse:
    """Open a warehouse of plain Parquet files or folders named `<table>` or `<table>.parquet`."""

    def load_table(name: str) -> DataFrame:
        paths = filesystem.find_existing_paths(
            spark, base_dir, [name, f"{name}.parquet"]
        )
        if not paths:
            raise MissingTableError(f"Table {name} is missing in {base_dir}")
        try:
            return spark.read.parquet(filesystem.escape_glob(paths[0]))
        except AnalysisException as error:
            raise MissingTableError(
                f"Table {name} in {base_dir} cannot be read: {error}"
            ) from error

    return Warehouse(spark, load_table)


def import_warehouse(source: Warehouse, lake: Lake) -> None:
    """Validate a warehouse and copy it into the lake's layout, leaving the source unchanged.

    A missing table or key column, a duplicate dimension key or an orphaned row raises an error
    naming the table, and nothing is copied.
    """
    for name, columns in KEY_COLUMNS.items():
        if missing_cols := [
            column for column in columns if column not in source.table(name).columns
        ]:
            raise InvalidInputError(
                f"Table {name} lacks the key columns {missing_cols}"
            )
    # Duplicate keys are expected in fact tables wherever a reading was revised.
    is_exempt = col("table_name").isin(*FACT_TABLES) & (col("key_kind") == "unique")
    if (
        failed_checks := check_key_integrity(source)
        .filter(~col("passed") & ~is_exempt)
        .collect()
    ):
        raise InvalidInputError(
            "; ".join(
                f"{check.n_violations} rows of {check.table_name} break the {check.key_kind} key "
                f"{check.key_columns}"
                for check in failed_checks
            )
        )
    copy_tasks = (
        partial(store, source.as_stored(name), lake.table(name))
        for name in WAREHOUSE_TABLES
    )
    run_in_parallel(lake.spark, *copy_tasks)


def update_warehouse(
    lake: Lake, feeds: Mapping[Feed, DataFrame], registry: DataFrame, start_month: date
) -> None:
    """Apply deliveries from `start_month` onwards to a stored warehouse built from earlier ones.

    `feeds` must contain all deliveries, because dimension attributes are resolved over the full
    history. Existing plants and complexes keep their surrogate keys and new ones get higher keys.
    Only the monthly fact partitions that contain new rows are overwritten. Dimensions are upserted
    first, so an interrupted run leaves no orphaned rows. The update is idempotent.
    """
    require_unique_codes(registry)
    model = build_model_from_feeds(
        feeds, registry, FACT_TABLES, keys_from=lake.warehouse()
    ).warehouse
    for name, key in _DIMENSION_KEYS.items():
        current = model.table(name)
        lake.table(name).update(
            partial(_union_retained_rows, current, key), current.schema
        )

    feed_rows = union_all(df.select(FILE_MONTH, INSTANT) for df in feeds.values())
    new_rows = filter_not_null(
        feed_rows.filter(col(FILE_MONTH) >= start_month), INSTANT
    )
    partition_filter = build_partition_filter(
        YEAR_MONTH, get_partition_values(new_rows, month_label(INSTANT))
    )
    facts = {
        lake.table(name): model.by_month(name).filter(partition_filter)
        for name in FACT_TABLES
    }
    run_in_parallel(
        lake.spark, *(partial(table.replace_folders, facts[table]) for table in facts)
    )


def diff_warehouses(before: Warehouse, after: Warehouse) -> DataFrame:
    """Compare two warehouses by table and month.

    Returns the row counts before (`n_adopted`), in both (`n_kept`) and after (`n_rows`), and the
    control total of `after` (`total_mw`).
    """

    def diff_table(name: str) -> DataFrame:
        columns = after.table(name).columns
        measure = CONTROL_MEASURES[name]
        combined_df = union_all(
            warehouse.table(name).withColumn("is_new", lit(warehouse is after))
            for warehouse in (before, after)
        )
        if name in FACT_TABLES:
            # Co-locating the rows of each series improves shuffle compression.
            combined_df = range_partition(
                combined_df, *sorted(KEY_COLUMNS[name], key=lambda key: key == TIME_FK)
            )
        row_counts = combined_df.groupBy(*columns).agg(
            count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
        )
        month_exprs = [
            time_key_month_label(key) for key in (TIME_ID, TIME_FK) if key in columns
        ]
        month = month_exprs[0] if month_exprs else lit(None).cast("string")
        total_mw = (
            total(col(measure) * col("new")) if measure else lit(None).cast("double")
        )
        return row_counts.groupBy(
            lit(name).alias("table_name"), month.alias(YEAR_MONTH)
        ).agg(
            F.sum("old").alias("n_adopted"),
            F.sum(least("old", "new")).alias("n_kept"),
            F.sum("new").alias("n_rows"),
            total_mw.alias("total_mw"),
        )

    return union_all(map(diff_table, WAREHOUSE_TABLES)).filter("n_rows > 0")


def _union_retained_rows(current: DataFrame, key: str, stored: DataFrame) -> DataFrame:
    """Union a dimension's current rows with the stored rows that no longer appear in the feeds."""
    retained_df = null_safe_join(stored, current.select(key), [key], "left_anti")
    return union_all([current, retained_df]).to(current.schema.toNullable())

"""Store intermediate results in the cluster's shared checkpoint directory."""

import os
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windlake.errors import ConfigurationError
from windlake.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_SCRATCH_VARIABLE = "WINDLAKE_LOCAL_SCRATCH"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory that is shared by all executors and deleted when the application exits."""
    return filesystem.make_temporary_folder(
        spark, _get_checkpoint_folder(spark), f"windlake-{label}"
    )


def materialize(df: DataFrame, label: str, folders_by: Sequence[str] = ()) -> DataFrame:
    """Compute a DataFrame once, write it to scratch storage and read it back.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives Spark
    accurate size statistics, so downstream joins broadcast the result only if it is small.
    `folders_by` lists the partition columns, which enables partition pruning on read.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, label)
    # Measures have high cardinality, so dictionary encoding only slows down a short-lived table.
    measure_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    options = {f"parquet.enable.dictionary#{name}": False for name in measure_columns}
    df.write.mode("append").options(**options).parquet(
        path, partitionBy=list(folders_by) or None
    )
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return materialized_df.select(df.columns) if folders_by else materialized_df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as a list of months or files.

    Using Arrow embeds the rows in the plan as a local relation with exact size statistics.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, with a fallback in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ConfigurationError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return os.environ.get(LOCAL_SCRATCH_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )

"""Parquet tables that treat an incomplete write as a missing table."""

import json
import secrets
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, floor, isnull, lit
from pyspark.sql.types import StructType

from windlake.errors import MissingTableError
from windlake.sources import filesystem
from windlake.sources.scratch import create_literal_df

_SCHEMA_FILE = "_schema.json"
_READY_FILE = "_READY"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Number of consecutive values of a table's first sort column that are written by the same task.
_KEYS_PER_BAND = 32


@dataclass(frozen=True)
class Table:
    """A Parquet table, optionally partitioned by some of its columns.

    A write finishes by saving a schema file next to the data. This file distinguishes a complete
    table from an interrupted write, preserves the schema of an empty table, and prevents partition
    column type inference, which would turn project `007` into the number 7.

    With `sort_by`, whose first column must be an integer key, each partition is clustered by ranges
    of that key and sorted, so that filters on it can skip data using Parquet statistics.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    arranges_rows: bool = True

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def prearranged(self) -> "Table":
        """Return a copy that writes without a shuffle, for data already clustered by partition."""
        return replace(self, arranges_rows=False)

    def exists(self) -> bool:
        """Return whether the table has been completely written."""
        return self._recorded_schema() is not None

    def read(self) -> DataFrame:
        """Read the table. Raises `MissingTableError` if it is missing or incomplete."""
        schema = self._schema()
        df = self.spark.read.schema(schema).parquet(filesystem.escape_glob(self.path))
        return df.select(*schema.fieldNames()) if self.partition_by else df

    def read_folders(self, partition_values: Iterable) -> DataFrame:
        """Read the rows with the given days, months or numbers in the first partition column.

        No other partition is listed or opened.
        """
        schema = self._schema()
        paths = self._existing_folders(partition_values)
        if not paths:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(filesystem.escape_glob, paths)).select(
            *schema.fieldNames()
        )

    def replace(self, df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Overwrite the whole table, removing all existing partitions.

        `metrics` are aggregates over the written rows. They are computed during the write and
        returned by name.
        """
        df = self._arranged(df)
        observation = Observation()
        if metrics:
            df = df.observe(
                observation, *(agg.alias(name) for name, agg in metrics.items())
            )
        _create_overwrite_writer(df, self.partition_by, "static").parquet(self.path)
        self._record_schema(df.schema)
        return observation.get if metrics else {}

    def replace_folders(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        df = self._arranged(df)
        _create_overwrite_writer(df, self.partition_by, "dynamic").parquet(self.path)
        self._record_schema(df.schema)

    def clear_folders(self, partition_values: Iterable) -> None:
        """Truncate the given partitions, if they exist."""
        for path in self._existing_folders(partition_values):
            empty_df = create_literal_df(self.spark, [], self._schema()).drop(
                *self.partition_by
            )
            _create_overwrite_writer(empty_df, (), "static").parquet(path)

    def append(self, df: DataFrame) -> None:
        """Append rows. This is not atomic: a failure may leave some of them in the table."""
        self._record_schema(df.schema)
        # A unique attempt ID prevents the commit from picking up files left by a failed write.
        write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        writer = self._arranged(df).write.mode("append").options(**write_options)
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def put_batch(self, batch_id: int, df: DataFrame) -> None:
        """Write `df` to partition `batch_id` of the table's only partition column.

        Writing the same batch again overwrites it, so retries are idempotent. New columns are added
        to the table's schema.
        """
        (batch_column,) = self.partition_by
        _create_overwrite_writer(df, (), "static").parquet(
            f"{self.path}/{batch_column}={batch_id}"
        )
        self._record_schema(StructType(list(df.schema)).add(batch_column, "long"))

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        schema: StructType,
        partition_values: Collection[str | None] | None = None,
    ) -> None:
        """Rewrite the table by applying `transform` to its current rows.

        `transform` receives the existing rows or, on the first write, an empty DataFrame with
        `schema`. It returns the new contents of the whole table or, for a partitioned table, of the
        partitions to overwrite. If `partition_values` is given, only those partitions are read, and
        any of them with no output rows are truncated.

        The result is written to a staging table first. If the job fails while copying it to the
        target, the next update completes the copy, so existing rows are never lost.
        """
        self.recover()
        if not self.exists():
            self.replace(transform(create_literal_df(self.spark, [], schema)))
            return
        staging_table = self._pending
        partitions_to_clear = []
        if partition_values is None:
            staging_table.replace(transform(self.read()))
        else:
            partition_col = coalesce(
                col(self.partition_by[0]).cast("string"), lit(_NULL_PARTITION)
            )
            metrics = staging_table.replace(
                transform(self.read_folders(partition_values)),
                to=collect_set(partition_col),
            )
            partitions_to_clear = [
                value
                for value in partition_values
                if (value or _NULL_PARTITION) not in metrics["to"]
            ]
        filesystem.write_text(
            self.spark,
            f"{staging_table.path}/{_READY_FILE}",
            json.dumps(partitions_to_clear),
        )
        self.recover()

    def recover(self) -> None:
        """Commit a fully staged update that has not been applied yet, if there is one."""
        # The marker file lists the partitions to truncate, and is cleared once the update is applied.
        marker_path = f"{self._pending.path}/{_READY_FILE}"
        if marker_json := self._record(marker_path):
            overwrite = self.replace_folders if self.partition_by else self.replace
            overwrite(self._pending.read())
            self.clear_folders(json.loads(marker_json))
            filesystem.write_text(self.spark, marker_path, "")

    @property
    def _pending(self) -> "Table":
        return Table(self.spark, f"{self.path}_pending")

    def _existing_folders(self, partition_values: Iterable) -> list[str]:
        dir_names = [
            f"{self.partition_by[0]}={_NULL_PARTITION if v is None else v}"
            for v in partition_values
        ]
        return filesystem.find_existing_paths(self.spark, self.path, dir_names)

    def _arranged(self, df: DataFrame) -> DataFrame:
        if self.arranges_rows:
            df = self._clustered(df)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files while splitting oversized partitions."""
        if self.sort_by:
            banded_df = df.withColumn(
                "_band", floor(col(self.sort_by[0]) / _KEYS_PER_BAND)
            )
            return banded_df.hint("rebalance", *self.partition_by, "_band").drop(
                "_band"
            )
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _schema(self) -> StructType:
        schema = self._recorded_schema()
        if schema is None:
            raise MissingTableError(
                f"Table {self.name} is missing or incomplete at {self.path}"
            )
        return schema

    def _record_schema(self, written_schema: StructType) -> None:
        """Append any new columns to the saved schema, marking the table as readable."""
        existing_schema = self._recorded_schema() or StructType()
        existing_names = {field.name.lower() for field in existing_schema}
        new_fields = [
            field
            for field in written_schema
            if field.name.lower() not in existing_names
        ]
        if new_fields:
            schema = StructType([*existing_schema, *new_fields])
            filesystem.write_text(
                self.spark, f"{self.path}/{_SCHEMA_FILE}", schema.json()
            )

    def _recorded_schema(self) -> StructType | None:
        schema_json = self._record(f"{self.path}/{_SCHEMA_FILE}")
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None

    def _record(self, path: str) -> str:
        file_exists = filesystem.exists(self.spark, path)
        return filesystem.first_line(self.spark, path) if file_exists else ""


def get_partition_values(df: DataFrame, period: Column | str) -> list[str | None]:
    """Collect the distinct days or months in `df` as strings. The date range bounds their count."""
    periods_df = df.select(period).distinct().toDF("period")
    return [row[0] for row in periods_df.select(col("period").cast("string")).collect()]


def build_partition_filter(column: str, values: Collection[str | None]) -> Column:
    """Build a null-safe filter on a partition column that enables partition pruning."""
    matches_value = col(column).isin([value for value in values if value is not None])
    return coalesce(matches_value, lit(False)) | (isnull(column) & lit(None in values))


def _create_overwrite_writer(
    df: DataFrame, partition_by: Collection[str], mode: str
) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
    return writer.partitionBy(*partition_by) if partition_by else writer

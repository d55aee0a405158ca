from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tests.support import assert_rows_equal
from windlake.errors import ConfigurationError, MissingTableError
from windlake.sources.scratch import create_literal_df, create_scratch_folder
from windlake.sources.tables import Table, build_partition_filter

SCHEMA = "folder string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "example"), ("folder",))


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


def test_replace_drops_stale_partitions_and_keeps_partition_values_as_strings(
    table, rows
):
    table.replace(rows(("old", 1)))
    metrics = table.replace(
        rows(("007", 2), ("a/b=c", 3), (None, 4)), total=F.sum("value")
    )
    assert metrics == {"total": 9}
    assert_rows_equal(table.read(), [("007", 2), ("a/b=c", 3), (None, 4)])


def test_empty_table_keeps_its_schema(table, rows):
    assert table.replace(rows(), n=count("*")) == {"n": 0}
    assert table.read().dtypes == [("folder", "string"), ("value", "int")]


def test_incomplete_table_is_treated_as_missing(table, rows):
    rows(("a", 1)).write.partitionBy("folder").parquet(table.path)
    with pytest.raises(MissingTableError, match="example"):
        table.read()


def test_partition_overwrite_preserves_other_partitions(table, rows):
    table.replace(rows(("a", 1), ("b", 2), (None, 3)))
    table.replace_folders(rows(("b", 4)))
    assert_rows_equal(table.read(), [("a", 1), ("b", 4), (None, 3)])
    assert_rows_equal(
        table.read().filter(build_partition_filter("folder", ["a", None])),
        [("a", 1), (None, 3)],
    )
    assert_rows_equal(
        table.read().filter(~build_partition_filter("folder", ["a"])),
        [("b", 4), (None, 3)],
    )


def test_partial_update_can_empty_a_partition(table, rows):
    table.replace(rows(("a", 1), ("b", 2), (None, 3)))
    table.update(
        lambda df: df.withColumn("folder", lit("a")), rows().schema, ["a", None]
    )
    assert_rows_equal(table.read(), [("a", 1), ("a", 3), ("b", 2)])


def test_append_ignores_temporary_files_from_failed_write(table, rows):
    stale_task_dir = f"{table.path}/_temporary/0/task_202601010000000000_0001_m_000000"
    rows(("a", 1)).write.partitionBy("folder").parquet(stale_task_dir)
    table.append(rows(("a", 2)))
    assert_rows_equal(table.read_folders(["a", "missing"]), [("a", 2)])


def test_put_batch_is_idempotent_and_allows_new_columns(spark, table):
    table.put_batch(1, create_literal_df(spark, [[1]], "value int"))
    for _ in range(2):
        table.put_batch(
            2, create_literal_df(spark, [[2, "x"]], "value int, note string")
        )
    assert_rows_equal(table.read(), [(1, 1, None), (2, 2, "x")])


@pytest.mark.parametrize("partition_by", [(), ("folder",)])
def test_update_interrupted_during_copy_loses_no_rows(
    spark, tmp_path, rows, partition_by
):
    class FailingTable(Table):
        def replace(self, df):
            super().replace(df.filter("false"))
            raise OSError("stopped after the old files were gone")

        replace_folders = replace

    def add_row(target, value):
        target.update(lambda df: df.union(rows(("a", value))), rows().schema)

    table = Table(spark, str(tmp_path / "example"), partition_by)
    add_row(table, 1)
    with pytest.raises(OSError):
        add_row(FailingTable(spark, table.path, partition_by), 2)
    add_row(table, 3)
    assert_rows_equal(table.read(), [("a", 1), ("a", 2), ("a", 3)])


def test_scratch_folder_is_created_in_configured_checkpoint_dir(spark, tmp_path):
    session = Mock(
        _jvm=spark._jvm, _jsc=spark._jsc, conf={"spark.checkpoint.dir": str(tmp_path)}
    )
    assert Path(create_scratch_folder(session, "example")).parent == tmp_path


def test_scratch_folder_on_cluster_requires_checkpoint_dir():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        create_scratch_folder(Mock(sparkContext=context, conf={}), "example")

"""Helpers for building small inputs and for comparing results."""

import os
import re
import tempfile
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from windlake.catalogue import get_sql_definition, with_shared_ctes
from windlake.schema import COMPLEX_FEED, PLANT_FEED
from windlake.session import get_session, run_in_parallel
from windlake.sources.inputs import TABLE_SCHEMAS
from windlake.sources.scratch import create_literal_df


def create_local_session() -> SparkSession:
    spark = get_session(
        "windlake-tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="windlake-tests-"),
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to verify that it does not affect TIMESTAMP_NTZ values.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_dir(size: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("needs the sample tables that TEST_DATA_DIR names")
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def parse_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def core(number: int) -> str:
    return f"{number:06d}-{number % 10}"


def code(number: int) -> str:
    return f"EOL.{core(number)}.01"


def reading(
    plant=1,
    instant="2026-02-01 00:00",
    *,
    name="Conj. Serra",
    subsystem="NE",
    wind=8.0,
    flag=0.0,
    estimated=10.0,
    verified=9.0,
    month="2026-02",
):
    """Build a plant feed row. `plant` is either a plant number or a raw code, used as is."""
    plant_code = code(plant) if isinstance(plant, int) else plant
    instant = parse_timestamp(instant) if isinstance(instant, str) else instant
    file_month = date.fromisoformat(f"{month}-01")
    return (
        plant_code,
        name,
        subsystem,
        instant,
        wind,
        flag,
        estimated,
        verified,
        file_month,
    )


def restriction(
    instant="2026-02-01 00:00",
    *,
    name="CONJ SERRA",
    state="BAHIA",
    limited=4.0,
    reference=20.0,
    reason="ENE",
    month="2026-02",
):
    """Build a complex feed row."""
    instant = parse_timestamp(instant) if isinstance(instant, str) else instant
    return (
        name,
        state,
        instant,
        limited,
        reference,
        reason,
        date.fromisoformat(f"{month}-01"),
    )


def plant_feed(spark: SparkSession, *rows) -> DataFrame:
    return create_literal_df(spark, rows, PLANT_FEED.delivery_schema)


def complex_feed(spark: SparkSession, *rows) -> DataFrame:
    return create_literal_df(spark, rows, COMPLEX_FEED.delivery_schema)


def make_registry(spark: SparkSession, project_by_plant: dict[int, str]) -> DataFrame:
    rows = [(core(plant), project) for plant, project in project_by_plant.items()]
    return create_literal_df(spark, rows, "ceg string, projeto string")


def collect_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that the rows match exactly, ignoring order."""
    assert Counter(collect_rows(df)) == Counter(expected)


def run_sql(input_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a directory."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def select(input_dir: str, query: str) -> pd.DataFrame:
    """Run a SELECT that references the shared CTEs of the SQL definitions."""
    return run_sql(input_dir, with_shared_ctes(query)).to_pandas()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance because sums depend on the order of addition.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name


def assert_matches_sql(
    spark: SparkSession, query: Callable, input_dirs: Sequence[str]
) -> None:
    """Assert that a query matches its SQL definition on each input directory.

    Also checks the physical plan of the result and of every table the query writes.
    """
    write_parquet = DataFrameWriter.parquet

    def write_with_plan_check(writer: DataFrameWriter, *args, **options) -> None:
        assert_efficient_plan(writer._df)
        write_parquet(writer, *args, **options)

    def check_query(input_dir: str) -> None:
        result_df = query(spark, input_dir)
        assert_efficient_plan(result_df)
        assert_tables_equal(
            result_df.toArrow(), run_sql(input_dir, get_sql_definition(query))
        )

    with patch.object(DataFrameWriter, "parquet", write_with_plan_check):
        run_in_parallel(
            spark, *(partial(check_query, input_dir) for input_dir in input_dirs)
        )


def assert_efficient_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian product, nested loop join or Python UDF."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.findall("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def _sort_table(table: pa.Table) -> pa.Table:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {name: pc.round(table[name], 6) for name in float_columns}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )

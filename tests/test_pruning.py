"""Tests for predicate pushdown, column pruning and partition pruning."""

import re
from pathlib import Path

import pytest

from tests.support import (
    assert_rows_equal,
    complex_feed,
    plant_feed,
    reading,
    make_registry,
    restriction,
    get_sample_dir,
)
from windlake.analytics.queries import generation_ramps
from windlake.errors import ProjectNotFoundError
from windlake.plans.adhoc import build_model_from_feeds
from windlake.plans.steps import write_model
from windlake.reports.generation import project_generation
from windlake.reports.restrictions import restrictions_by_reason
from windlake.schema import CODE, COMPLEX_FEED, FLAG, INSTANT, PLANT_FEED, VERIFIED
from windlake.sources.lake import FACT_TABLES


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, capsys):
    generation_ramps(spark, get_sample_dir("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    (schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == [CODE, INSTANT, FLAG, VERIFIED]
    assert f"EqualTo({FLAG},0.0)" in plan


def corrupt_files(folder, pattern):
    """Overwrite matching Parquet files with invalid data so that reading any of them fails the test."""
    paths = list(Path(folder).glob(f"{pattern}/*.parquet"))
    assert paths
    for path in paths:
        path.write_text("not Parquet")


def test_reports_prune_fact_partitions_outside_date_range(spark, lake):
    days = ["2026-01-31", "2026-02-01", "2026-03-01"]
    feeds = {
        PLANT_FEED: plant_feed(
            spark, *(reading(1, day) for day in days), reading(2, days[0])
        ),
        COMPLEX_FEED: complex_feed(spark, *map(restriction, days)),
    }
    write_model(
        build_model_from_feeds(
            feeds, make_registry(spark, {1: "A", 2: "B"}), FACT_TABLES
        ),
        lake,
    )
    corrupt_files(lake.root, "warehouse/*/ano_mes=2026-0[13]")

    warehouse = lake.warehouse()
    february = ("2026-02-01", "2026-02-28")
    assert_rows_equal(project_generation(warehouse, "A", *february), [(2026, 2, 9.0)])
    assert_rows_equal(
        restrictions_by_reason(warehouse, "A", *february), [("ENE", 0.5, 2.0)]
    )
    assert project_generation(warehouse, "B", *february).isEmpty()
    with pytest.raises(ProjectNotFoundError):
        restrictions_by_reason(warehouse, "C", *february)

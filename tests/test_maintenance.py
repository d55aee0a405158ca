"""Tests for republished files, quarantine replay and warehouse import, using synthetic data."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows_equal,
    parse_timestamp,
    code,
    complex_feed,
    plant_feed,
    reading,
    make_registry,
)
from windlake.errors import InvalidInputError, MissingTableError
from windlake.plans.adhoc import build_model_from_feeds
from windlake.plans.adoption import (
    import_warehouse,
    read_parquet_warehouse,
    update_warehouse,
    diff_warehouses,
)
from windlake.plans.quarantine import QuarantineStore
from windlake.plans.republished import FeedMirror
from windlake.schema import COMPLEX_FEED, LIMITED_GENERATION, PLANT_FEED
from windlake.sources.inputs import TABLE_SCHEMAS
from windlake.sources.lake import PLANT_DIMENSION, WAREHOUSE_TABLES, Warehouse
from windlake.sources.scratch import create_literal_df
from windlake.sources.tables import Table


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_republished_file_replaces_only_its_own_rows(lake, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("publisher")
    mirror = FeedMirror(lake, COMPLEX_FEED)

    def publish(name, line):
        (source_dir / name).write_bytes(f"{LIMITED_GENERATION}\r\n{line}".encode())

    for name, line in {"same.csv": "1", "mended.csv": "x", "_spoiled.csv": "3"}.items():
        publish(name, line)
    mirror.refresh(str(source_dir))
    mtimes_before = get_file_mtimes(lake.root)
    for name, line in {"mended.csv": "2", "_spoiled.csv": "y", "new.csv": ""}.items():
        publish(name, line)
    assert_rows_equal(
        mirror.refresh(str(source_dir)).drop("feed"),
        [
            ("same.csv", "unchanged", 1, 1, 1.0),
            ("mended.csv", "replaced", 0, 1, 2.0),
            ("_spoiled.csv", "replaced", 1, 0, 0.0),
            ("new.csv", "added", 0, 0, 0.0),
        ],
    )
    assert_rows_equal(mirror.quarantine(), [("_spoiled.csv", "bad_number", "y")])
    raw_dir = Path(lake.raw_folder(COMPLEX_FEED))
    mtimes_after = get_file_mtimes(lake.root)
    assert (raw_dir / "mended.csv").read_bytes() == (
        source_dir / "mended.csv"
    ).read_bytes()
    unchanged_paths = {path for path, _ in mtimes_before.items() & mtimes_after.items()}
    assert raw_dir / "same.csv" in unchanged_paths and any(
        path.suffix == ".parquet" for path in unchanged_paths
    )

    assert_rows_equal(
        mirror.refresh(str(source_dir)).select("status"), [("unchanged",)] * 4
    )
    assert get_file_mtimes(lake.root) == mtimes_after


def test_quarantine_replay_does_not_lose_or_duplicate_rows_after_failure(spark, lake):
    file = (
        "u.csv",
        "usinas",
        date(2026, 1, 1),
        parse_timestamp("2026-02-01"),
        f"din_instante;{LIMITED_GENERATION}",
    )
    line_texts = [
        "2026-01-02;1",
        "2.1.2026;2",
        "2.1.2026;2",
        "20260102;4",
        "2.1.2026;x",
    ]
    lines = [(line_id, "u.csv", text) for line_id, text in enumerate(line_texts)]
    store = QuarantineStore(lake, COMPLEX_FEED)
    store.load(
        create_literal_df(spark, [file], TABLE_SCHEMAS["feed_files"]),
        create_literal_df(spark, lines, TABLE_SCHEMAS["feed_lines"]),
        ["yyyy-MM-dd"],
    )
    with patch.object(Table, "update", side_effect=OSError), pytest.raises(OSError):
        store.replay(["d.M.yyyy"])
    assert_rows_equal(
        store.replay(["d.M.yyyy"]).drop("file_name"),
        [
            (1, "recovered", parse_timestamp("2026-01-02"), 2.0),
            (2, "recovered", parse_timestamp("2026-01-02"), 2.0),
            (3, "bad_instant", None, None),
            (4, "bad_number", None, None),
        ],
    )
    store.replay(["d.M.yyyy", "yyyyMMdd"])
    assert_rows_equal(
        store.rows().select("line_id", LIMITED_GENERATION),
        [(0, 1.0), (1, 2.0), (2, 2.0), (3, 4.0)],
    )
    assert_rows_equal(store.quarantine(), [(4, "u.csv", "bad_number", "2.1.2026;x")])


EARLIER_READINGS = [
    reading(2, "2026-01-05", name="M", month="2026-01"),
    reading(3, name="M"),
]


@pytest.fixture(scope="module")
def registry(spark):
    return make_registry(spark, {1: "A", 2: "A", 3: "B"})


@pytest.fixture(scope="module")
def foreign(spark, registry, tmp_path_factory):
    """External warehouse with one pandas-written file per table and surrogate keys multiplied by 10."""
    folder = tmp_path_factory.mktemp("foreign")
    feeds = {
        PLANT_FEED: plant_feed(spark, *EARLIER_READINGS),
        COMPLEX_FEED: complex_feed(spark),
    }
    warehouse = build_model_from_feeds(feeds, registry, WAREHOUSE_TABLES).warehouse
    for name in WAREHOUSE_TABLES:
        pdf = warehouse.table(name).toPandas()
        pdf[[column for column in pdf if column.endswith(("_spe", "_conjunto"))]] *= 10
        pdf.to_parquet(folder / f"{name}.parquet", coerce_timestamps="us")
    return read_parquet_warehouse(spark, str(folder))


def test_imported_warehouse_preserves_surrogate_keys_across_updates(
    spark, lake, registry, foreign
):
    new_readings = [
        reading(plant, "2026-03-01", name="A", month="2026-03") for plant in (1, 3)
    ]
    new_readings.append(reading(3, "2026-02-02", name="A", month="2026-03"))
    feeds = {
        PLANT_FEED: plant_feed(spark, *EARLIER_READINGS, *new_readings),
        COMPLEX_FEED: complex_feed(spark),
    }
    import_warehouse(foreign, lake)
    january_mtimes = get_file_mtimes(
        f"{lake.root}/warehouse/fato_geracao_spe/ano_mes=2026-01"
    )
    for _ in range(2):
        update_warehouse(lake, feeds, registry, date(2026, 3, 1))

    warehouse = lake.warehouse()
    assert_rows_equal(
        warehouse.plants,
        [(10, code(2), "A", 10), (20, code(3), "B", 11), (21, code(1), "A", 11)],
    )
    assert (
        january_mtimes and january_mtimes.items() <= get_file_mtimes(lake.root).items()
    )
    assert_rows_equal(
        diff_warehouses(foreign, warehouse).where(col("table_name").endswith("_spe")),
        [
            ("dim_spe", None, 2, 1, 3, None),
            ("fato_geracao_spe", "2026-01", 1, 1, 1, 9.0),
            ("fato_geracao_spe", "2026-02", 1, 1, 2, 18.0),
            ("fato_geracao_spe", "2026-03", 0, 0, 2, 18.0),
        ],
    )


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda df: df.drop("id_spe"), "dim_spe lacks"),
        (
            lambda df: df.withColumn("id_spe", lit(10)),
            "dim_spe.*unique.*fato_geracao_spe",
        ),
    ],
)
def test_import_rejects_invalid_warehouse(spark, lake, foreign, damage, message):
    def load_table(name):
        return (
            damage(foreign.table(name))
            if name == PLANT_DIMENSION
            else foreign.table(name)
        )

    with pytest.raises(InvalidInputError, match=message):
        import_warehouse(Warehouse(spark, load_table), lake)
    with pytest.raises(MissingTableError, match="dim_tempo"):
        import_warehouse(read_parquet_warehouse(spark, f"{lake.root}/warehouse"), lake)

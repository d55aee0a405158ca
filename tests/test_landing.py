from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.support import assert_rows_equal, parse_timestamp, collect_rows
from windlake.quality.files import count_landed_files
from windlake.schema import COMPLEX_FEED, LIMITED_GENERATION
from windlake.sources.csv_files import consolidate_csv_files, list_csv_files
from windlake.sources.csv_lines import BYTE_ORDER_MARK
from windlake.sources.landing import PublishedFile, land_months, write_files
from windlake.sources.scratch import create_literal_df

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
LINES_SCHEMA = "line_id bigint, file_name string, line_text string"


@pytest.fixture
def catalogue(spark):
    files = [
        ("u_2026_01.csv", "usinas", JANUARY, f"{BYTE_ORDER_MARK}a;b"),
        ("u_2026_01.csv.tmp", "usinas", JANUARY, "a;b"),
        ("u_2026_02.csv", "usinas", FEBRUARY, "a"),
        ("u_2026_03.csv", "usinas", date(2026, 3, 1), "a"),
        ("solar_2026_01.csv", "solar", JANUARY, "a"),
    ]
    return create_literal_df(
        spark,
        [(*file, parse_timestamp("2026-04-01")) for file in files],
        "file_name string, feed string, file_month date, header_text string, "
        "published_at timestamp_ntz",
    )


@pytest.fixture
def lines(spark):
    rows = [
        (30, "u_2026_01.csv", ""),
        (-5, "u_2026_01.csv", ' "é;1'),
        (7, "u_2026_01.csv", "2;3"),
    ]
    return create_literal_df(spark, rows, LINES_SCHEMA)


def test_land_months_preserves_content_and_skips_existing_files(lake, catalogue, lines):
    first_run_df = land_months(catalogue, lines, lake.raw_root, JANUARY, JANUARY)
    assert_rows_equal(
        first_run_df,
        [
            ("usinas", "2026-01", "u_2026_01.csv", "landed", 3),
            ("detalhamento", "2026-01", None, "unavailable", 0),
        ],
    )
    landed_path = Path(lake.raw_folder(COMPLEX_FEED)) / "u_2026_01.csv"
    assert landed_path.read_bytes() == f'{BYTE_ORDER_MARK}a;b\n "é;1\n2;3\n\n'.encode()
    original_mtime = landed_path.stat().st_mtime_ns

    second_run_df = land_months(catalogue, lines, lake.raw_root, JANUARY, FEBRUARY)
    assert_rows_equal(
        second_run_df.filter("feed = 'usinas'").select(
            "file_name", "status", "n_lines"
        ),
        [("u_2026_01.csv", "skipped", 3), ("u_2026_02.csv", "landed", 0)],
    )
    assert landed_path.stat().st_mtime_ns == original_mtime
    assert collect_rows(count_landed_files(lake, FEBRUARY, FEBRUARY)) == [
        ("detalhamento", "2026-02", 0, True),
        ("usinas", "2026-02", 1, False),
    ]


def test_failed_run_leaves_no_partial_files(lake, catalogue, lines):
    failing_id = when(col("line_id") == 30, raise_error("lost")).otherwise(
        col("line_id")
    )
    failing_df = lines.repartition(2).withColumn("line_id", failing_id)
    with pytest.raises(PySparkException, match="lost"):
        land_months(catalogue, failing_df, lake.raw_root, JANUARY, JANUARY)
    assert list_csv_files(lake.spark, lake.raw_folder(COMPLEX_FEED)) == []

    retry_df = land_months(catalogue, lines, lake.raw_root, JANUARY, JANUARY)
    assert ("landed", 3) in collect_rows(retry_df, "status", "n_lines")


def test_write_files_concatenates_part_files_in_order(spark, lake):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "100")
    lines_df = create_literal_df(
        session, [(n * n, "big.csv", str(n)) for n in range(2000)], LINES_SCHEMA
    )
    file = PublishedFile("usinas", "2026-01", "big.csv", LIMITED_GENERATION)
    write_files([file], lines_df.repartition(3), lake.raw_root)

    assert len(list(Path(lake.raw_root).glob("_landing*/*/part-*"))) > 5
    expected = "".join(f"{line}\n" for line in [LIMITED_GENERATION, *range(2000)])
    assert Path(file.path_under(lake.raw_root)).read_bytes() == expected.encode()
    df = consolidate_csv_files(
        spark, lake.raw_folder(COMPLEX_FEED), COMPLEX_FEED, lake.quarantine("q")
    )
    assert_rows_equal(
        df.select("file_name", LIMITED_GENERATION),
        [("big.csv", n) for n in range(2000)],
    )


def test_files_with_unsafe_names_are_listed_in_raw_folder(spark, lake, lines):
    names = {"../outside.csv", "_hidden.csv", "12:00 100%25.csv"}
    write_files(
        [PublishedFile("usinas", "2026-01", n, "a") for n in names],
        lines,
        lake.raw_root,
    )
    assert {
        file.name for file in list_csv_files(spark, lake.raw_folder(COMPLEX_FEED))
    } == names

"""Pre-load checks on published files: missing months, schema drift and malformed lines."""

import re
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    regexp_replace,
    split,
    when,
)

from windlake.functions.instants import month_labels
from windlake.operators.frames import union_all, filter_not_null
from windlake.schema import FEEDS, FILE_NAME, LOAD_MONTH
from windlake.sources.csv_files import list_csv_files
from windlake.sources.csv_lines import (
    BYTE_ORDER_MARK,
    REJECTION_CAUSE,
    LINE_TEXT,
    SEPARATOR,
    parse_lines,
)
from windlake.sources.lake import Lake
from windlake.sources.landing import is_feed_file, list_published_files
from windlake.sources.scratch import create_literal_df

_MONTH_IN_FILE_NAME = re.compile(r"([0-9]{4})[_-]([0-9]{2})")


def count_landed_files(lake: Lake, start: date, end: date) -> DataFrame:
    """Count raw CSV files per feed and month, parsing the month from each file name."""
    coverage = []
    for feed in FEEDS:
        file_names = (
            file.name for file in list_csv_files(lake.spark, lake.raw_folder(feed))
        )
        matches = filter(None, map(_MONTH_IN_FILE_NAME.search, file_names))
        file_counts = Counter("-".join(match.groups()) for match in matches)
        for month in month_labels(start, end):
            coverage.append(
                (feed.name, month, file_counts[month], month not in file_counts)
            )
    schema = f"feed string, {LOAD_MONTH} string, n_files bigint, is_missing boolean"
    return create_literal_df(lake.spark, coverage, schema)


def detect_schema_drift(file_catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's `missing` and `extra` columns, with the number of affected lines."""
    actual_columns = split(
        regexp_replace("header_text", f"^{BYTE_ORDER_MARK}", ""), SEPARATOR
    )
    expected_columns = coalesce(
        *(when(col("feed") == feed.name, lit(feed.columns)) for feed in FEEDS)
    )
    schema_diff = create_map(
        lit("missing"),
        array_except(expected_columns, actual_columns),
        lit("extra"),
        array_except(actual_columns, expected_columns),
    )
    line_counts = lines.filter(col(LINE_TEXT) != "").groupBy(FILE_NAME).count()
    return (
        file_catalog.filter(is_feed_file())
        .select(FILE_NAME, explode(schema_diff).alias("finding", "columns"))
        .join(line_counts, FILE_NAME, "left")
        .select(
            FILE_NAME,
            explode("columns").alias("column_name"),
            "finding",
            coalesce("count", lit(0)).alias("n_lines"),
        )
    )


def find_malformed_lines(file_catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines that consolidation would reject, with their ID and rejection cause."""
    files = list_published_files(file_catalog.filter(is_feed_file()))
    rejected_dfs = []
    for feed in FEEDS:
        headers = {file.name: file.header for file in files if file.feed == feed.name}
        parsed = parse_lines(lines, headers, feed)
        rejected_dfs.append(
            filter_not_null(parsed, REJECTION_CAUSE).select(
                "line_id", FILE_NAME, REJECTION_CAUSE, LINE_TEXT
            )
        )
    return union_all(rejected_dfs)

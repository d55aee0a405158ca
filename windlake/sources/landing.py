"""Land the publisher's monthly files in the raw zone.

The publisher's archive consists of a catalog with one row per file and a table of file lines. The
catalog has only a few rows per month, so it is collected to the driver; the lines never are.
"""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from windlake.functions.instants import month_label, month_labels
from windlake.schema import FEEDS, FILE_MONTH, FILE_NAME, LOAD_MONTH
from windlake.sources import filesystem
from windlake.sources.csv_files import (
    CSV_SUFFIX,
    list_csv_files,
    read_lines,
    escape_file_name,
)
from windlake.sources.csv_lines import LINE_TEXT
from windlake.sources.scratch import create_literal_df
from windlake.sources.transfer import concatenate_files

logger = logging.getLogger(__name__)


class PublishedFile(NamedTuple):
    """An entry in the publisher's catalog."""

    feed: str
    month: str
    name: str
    header: str

    def path_under(self, raw_root: str) -> str:
        """Return the file's destination path under `raw_root`."""
        return f"{raw_root}/{self.feed}/{escape_file_name(self.name)}"


def is_feed_file() -> Column:
    """Return a predicate matching catalog rows that are CSV files of a known feed."""
    is_known_feed = col("feed").isin([feed.name for feed in FEEDS])
    return is_known_feed & col(FILE_NAME).endswith(CSV_SUFFIX)


def list_published_files(catalog: DataFrame) -> list[PublishedFile]:
    """Collect the catalog entries, sorted by publication time."""
    entries = catalog.select(
        "published_at", "feed", month_label(FILE_MONTH), FILE_NAME, "header_text"
    )
    return [PublishedFile(*entry[1:]) for entry in sorted(entries.collect())]


def land_months(
    catalog: DataFrame,
    lines: DataFrame,
    raw_root: str,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Land the files for a range of months in `<raw_root>/<feed>/`, skipping existing files.

    Returns one row per file with status `landed` or `skipped` and its line count excluding the
    header, plus one row with status `unavailable` for each feed and month that has no file.
    """
    spark = catalog.sparkSession
    months = month_labels(first_month, last_month)
    requested_files = list_published_files(
        catalog.filter(is_feed_file() & month_label(FILE_MONTH).isin(months))
    )
    new_files = {
        file
        for file in requested_files
        if not filesystem.exists(spark, file.path_under(raw_root))
    }
    write_files(sorted(new_files), lines, raw_root)
    logger.info(
        "Landed %d files, skipped %d",
        len(new_files),
        len(requested_files) - len(new_files),
    )

    status_rows = [
        (file.feed, file.month, file.name, "landed" if file in new_files else "skipped")
        for file in requested_files
    ]
    expected_feed_months = {(feed.name, month) for feed in FEEDS for month in months}
    for feed, month in sorted(
        expected_feed_months - {(file.feed, file.month) for file in requested_files}
    ):
        logger.warning("%s: no file is available for %s", feed, month)
        status_rows.append((feed, month, None, "unavailable"))

    requested_keys = {(file.feed, file.name) for file in requested_files}
    landed_files = [
        file
        for feed in FEEDS
        for file in list_csv_files(spark, f"{raw_root}/{feed.name}")
        if (feed.name, file.name) in requested_keys
    ]
    line_counts = (
        read_lines(spark, landed_files)
        .groupBy(FILE_NAME)
        .agg((count("*") - 1).alias("n_lines"))
    )
    report = create_literal_df(
        spark,
        status_rows,
        f"feed string, {LOAD_MONTH} string, {FILE_NAME} string, status string",
    )
    return (
        report.join(line_counts, FILE_NAME, "left")
        .select(*report.columns, "n_lines")
        .fillna(0)
    )


def write_files(
    files: Sequence[PublishedFile], lines: DataFrame, raw_root: str
) -> None:
    """Write each source file verbatim as a single file: the header, then its lines in order.

    The lines are sorted and written as part files across the cluster, then one task per file
    concatenates the parts. Output is staged in a hidden directory and renamed once complete, so
    an interrupted run never leaves a partial file in a feed's raw directory.
    """
    if not files:
        return
    spark = lines.sparkSession
    headers = create_literal_df(
        spark,
        [(file.name, file_no, file.header) for file_no, file in enumerate(files)],
        f"{FILE_NAME} string, file_no int, {LINE_TEXT} string",
    )
    staging_dir = filesystem.make_temporary_folder(spark, raw_root, "_landing")
    (
        lines.filter(col(FILE_NAME).isin([file.name for file in files]))
        .join(headers.drop(LINE_TEXT), FILE_NAME)
        # Header rows have a null line_id, so they sort first.
        .unionByName(headers, allowMissingColumns=True)
        .repartitionByRange("file_no", "line_id")
        .sortWithinPartitions("file_no", "line_id")
        .select("file_no", LINE_TEXT)
        .write.partitionBy("file_no")
        .mode("append")
        .text(staging_dir, compression="none")
    )

    def list_sorted_parts(file_no: int) -> list[str]:
        parts = filesystem.list_folder(spark, f"{staging_dir}/file_no={file_no}")
        return [
            part.path
            for part in sorted(parts, key=lambda part: int(part.name.split("-")[1]))
        ]

    staged_paths = concatenate_files(
        spark,
        [list_sorted_parts(file_no) for file_no in range(len(files))],
        staging_dir,
    )
    for file, staged_path in zip(files, staged_paths, strict=True):
        filesystem.publish(spark, staged_path, file.path_under(raw_root))

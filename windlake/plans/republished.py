"""Incrementally sync a publisher's CSV directory, where files are added and sometimes replaced."""

import logging
from functools import partial
from hashlib import sha1

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from windlake.functions.measures import total
from windlake.operators.frames import cached, union_all
from windlake.schema import FEEDS, FILE_NAME, Feed
from windlake.session import run_in_parallel
from windlake.sources import filesystem
from windlake.sources.csv_files import (
    CsvFile,
    get_accepted_rows,
    list_csv_files,
    parse_files,
    get_rejected_lines,
    escape_file_name,
)
from windlake.sources.lake import Lake
from windlake.sources.scratch import create_literal_df
from windlake.sources.tables import Table
from windlake.sources.transfer import compute_checksums, concatenate_files

logger = logging.getLogger(__name__)

# Each file's rows are stored in their own partition, keyed by a hash of the file name.
_FILE_KEY = "file_key"
_STATUS_SCHEMA = f"{FILE_NAME} string, feed string, status string, rows_before bigint"


def sync_published_files(lake: Lake, publisher_dir: str) -> DataFrame:
    """Land and load the new and changed files in `<publisher_dir>/<feed>/`.

    Returns one row per published file: its `status` (`added`, `replaced` or `unchanged`), plus
    `rows_before`, `rows_after` and `total_mw` computed from the stored table.
    """
    tasks = (
        partial(FeedMirror(lake, feed).refresh, f"{publisher_dir}/{feed.name}")
        for feed in FEEDS
    )
    return union_all(run_in_parallel(lake.spark, *tasks))


class FeedMirror:
    """Stores one feed's landed files, parsed rows and rejected lines, each replaceable per file.

    Changes are detected by checksum. Checksums are written last, so an interrupted run can safely
    be retried.
    """

    def __init__(self, lake: Lake, feed: Feed):
        self._lake = lake
        self._spark = lake.spark
        self._feed = feed
        base_path = f"{lake.root}/mirror/{feed.name}"
        self._rows = Table(lake.spark, f"{base_path}/rows", (_FILE_KEY,))
        self._quarantine = Table(lake.spark, f"{base_path}/quarantine", (_FILE_KEY,))
        self._ledger = f"{base_path}/checksums"

    def rows(self) -> DataFrame:
        """Return the parsed rows of all files, with `file_name`."""
        return self._rows.read().drop(_FILE_KEY)

    def quarantine(self) -> DataFrame:
        """Return the lines that failed to parse, across all files."""
        return self._quarantine.read().drop(_FILE_KEY)

    def refresh(self, source_dir: str) -> DataFrame:
        """Sync from a directory of the feed's CSV files; see `sync_published_files`."""
        files = list_csv_files(self._spark, source_dir)
        checksums = dict(
            zip(
                files,
                compute_checksums(self._spark, [file.path for file in files]),
                strict=True,
            )
        )
        statuses = {file: self._status(file, checksums[file]) for file in files}
        counts_before = (
            dict(self.rows().groupBy(FILE_NAME).count().collect())
            if self._is_set_up()
            else {}
        )

        changed_files = [file for file in files if statuses[file] != "unchanged"]
        if changed_files or not self._is_set_up():
            self._store(self._land(changed_files))
        for file in changed_files:
            filesystem.write_text(
                self._spark, f"{self._ledger}/{_hash_file_name(file)}", checksums[file]
            )
        logger.info(
            "%s: stored %d of %d files", self._feed.name, len(changed_files), len(files)
        )

        status_rows = [
            (f.name, self._feed.name, statuses[f], counts_before.get(f.name, 0))
            for f in files
        ]
        metrics = [
            count("*").alias("rows_after"),
            total(self._feed.headline).alias("total_mw"),
        ]
        metrics_df = self.rows().groupBy(FILE_NAME).agg(*metrics)
        status_df = create_literal_df(self._spark, status_rows, _STATUS_SCHEMA)
        return status_df.join(metrics_df, FILE_NAME, "left").fillna(0)

    def _is_set_up(self) -> bool:
        return self._rows.exists() and self._quarantine.exists()

    def _status(self, file: CsvFile, checksum: str) -> str:
        checksum_path = f"{self._ledger}/{_hash_file_name(file)}"
        if not filesystem.exists(self._spark, checksum_path):
            return "added"
        return (
            "unchanged"
            if filesystem.first_line(self._spark, checksum_path) == checksum
            else "replaced"
        )

    def _land(self, files: list[CsvFile]) -> list[CsvFile]:
        staging_dir = filesystem.make_temporary_folder(
            self._spark, self._lake.raw_root, "_landing"
        )
        staged_paths = concatenate_files(
            self._spark, [[file.path] for file in files], staging_dir
        )
        raw_dir = self._lake.raw_folder(self._feed)
        landed_files = [
            CsvFile(file.name, f"{raw_dir}/{escape_file_name(file.name)}")
            for file in files
        ]
        for staged_path, file in zip(staged_paths, landed_files, strict=True):
            filesystem.publish_with_overwrite(self._spark, staged_path, file.path)
        return landed_files

    def _store(self, files: list[CsvFile]) -> None:
        with cached(parse_files(self._spark, files, self._feed)) as lines:
            for table, df in (
                (self._rows, get_accepted_rows(lines)),
                (self._quarantine, get_rejected_lines(lines)),
            ):
                if table.exists():
                    table.clear_folders(map(_hash_file_name, files))
                table.replace_folders(df.withColumn(_FILE_KEY, F.sha1(FILE_NAME)))


def _hash_file_name(file: CsvFile) -> str:
    return sha1(file.name.encode()).hexdigest()

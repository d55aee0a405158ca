"""Ingest the CSV files of both feeds exactly once as they arrive in the raw directories."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from windlake.errors import InvalidInputError
from windlake.functions.measures import total
from windlake.operators.frames import union_all
from windlake.schema import BATCH_NO, FEEDS, FILE_NAME, INSTANT, Feed
from windlake.session import run_in_parallel
from windlake.sources.csv_files import (
    CSV_SUFFIX,
    CsvFile,
    get_accepted_rows,
    list_csv_files,
    parse_files,
    get_rejected_lines,
)
from windlake.sources.scratch import create_literal_df
from windlake.sources.tables import Table
from windlake.streaming.runtime import (
    StreamTarget,
    with_batch_cache,
    create_file_stream_reader,
)

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LEDGER_SCHEMA = f"{FILE_NAME} string, feed string"
_SUMMARY_SCHEMA = (
    f"{_LEDGER_SCHEMA}, n_parsed bigint, n_rejected bigint, "
    "first_instant timestamp_ntz, last_instant timestamp_ntz, total_mw double"
)


class FileIngest:
    """Maintains a typed table and a quarantine table per feed under the target directory.

    The stream contains only the paths of new files; their contents are parsed by a batch job, which
    can split large files and read each with its own header. Each micro-batch writes to its own
    partitions, so a batch replayed after a failure overwrites its previous output.
    """

    def __init__(self, raw_root: str, target: StreamTarget):
        self._raw_root = raw_root
        self._target = target
        self._spark = target.spark
        self._ledger = self._table("files")

    def start(self, max_files_per_batch: int = 1000) -> StreamingQuery:
        """Start watching `<raw_root>/<feed>/`.

        Spark's file source ignores names that begin with `_` or `.`, so such a CSV file is an error.
        """
        for feed in FEEDS:
            self._files(feed)
        file_stream = (
            create_file_stream_reader(self._spark, max_files_per_batch)
            .format("binaryFile")
            .schema(_FILE_LISTING_SCHEMA)
            .option("pathGlobFilter", f"*{CSV_SUFFIX}")
            .load(self._raw_root)
        )
        return self._target.start(file_stream.select("path"), self._ingest)

    def rows(self, feed: Feed) -> Table:
        """Return the table of a feed's parsed rows."""
        return self._table(f"tables/{feed.name}")

    def quarantine(self, feed: Feed) -> Table:
        """Return the table of a feed's rejected lines."""
        return self._table(f"quarantine/{feed.name}")

    def summary(self) -> DataFrame:
        """Return parsed and rejected counts, time range and total power for each ingested file."""
        empty_df = create_literal_df(self._spark, [], _SUMMARY_SCHEMA)
        if not self._ledger.exists():
            return empty_df
        parsed_df = union_all(
            self.rows(feed)
            .read()
            .select(FILE_NAME, INSTANT, col(feed.headline).alias("mw"))
            for feed in FEEDS
        )
        parsed_stats_df = parsed_df.groupBy(FILE_NAME).agg(
            count("*").alias("n_parsed"),
            F.min(INSTANT).alias("first_instant"),
            F.max(INSTANT).alias("last_instant"),
            total("mw").alias("total_mw"),
        )
        rejected_df = union_all(self.quarantine(feed).read() for feed in FEEDS)
        rejected_counts_df = rejected_df.groupBy(FILE_NAME).agg(
            count("*").alias("n_rejected")
        )
        summary_df = (
            self._ledger.read()
            .join(parsed_stats_df, FILE_NAME, "left")
            .join(rejected_counts_df, FILE_NAME, "left")
        )
        return summary_df.select(empty_df.columns).fillna(0)

    def _files(self, feed: Feed) -> list[CsvFile]:
        files = list_csv_files(self._spark, f"{self._raw_root}/{feed.name}")
        if hidden_paths := [file.path for file in files if file.is_hidden]:
            raise InvalidInputError(
                f"Rename {hidden_paths}: a stream skips names that begin with _ or ."
            )
        return files

    def _ingest(self, paths_df: DataFrame, batch_id: int) -> None:
        new_paths = {row.path for row in paths_df.collect()}
        ledger_entries, write_tasks = [], []
        for feed in FEEDS:
            files = [file for file in self._files(feed) if file.path in new_paths]
            ledger_entries += [(file.name, feed.name) for file in files]
            if files or not self._ledger.exists():
                write_tasks.append(partial(self._store, feed, files, batch_id))
        run_in_parallel(self._spark, *write_tasks)
        self._ledger.put_batch(
            batch_id, create_literal_df(self._spark, ledger_entries, _LEDGER_SCHEMA)
        )

    def _store(self, feed: Feed, files: list[CsvFile], batch_id: int) -> None:
        def write_batch(lines_df: DataFrame, batch_no: int) -> None:
            self.rows(feed).put_batch(batch_no, get_accepted_rows(lines_df))
            self.quarantine(feed).put_batch(batch_no, get_rejected_lines(lines_df))

        with_batch_cache(write_batch)(parse_files(self._spark, files, feed), batch_id)

    def _table(self, name: str) -> Table:
        return Table(self._spark, f"{self._target.folder}/{name}", (BATCH_NO,))

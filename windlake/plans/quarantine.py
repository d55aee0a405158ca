"""Load the publisher's CSV lines, and replay rejected lines with other timestamp formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from windlake.schema import BATCH_NO, FILE_NAME, INSTANT, Feed
from windlake.sources.csv_lines import (
    REJECTION_CAUSE,
    IS_HEADER,
    LINE_TEXT,
    parse_lines,
)
from windlake.sources.lake import Lake
from windlake.sources.landing import is_feed_file
from windlake.sources.scratch import materialize
from windlake.sources.tables import Table

_ATTEMPTS = "attempts"


class QuarantineStore:
    """Stores one feed's parsed rows, plus the rejected lines and headers needed for a replay.

    Rows are partitioned by the attempt that parsed them, and the quarantine tracks the attempt
    count. A replay that fails before rewriting the quarantine therefore reuses its attempt number
    on retry, overwriting its own partition instead of creating duplicates.
    """

    def __init__(self, lake: Lake, feed: Feed):
        base_path = f"{lake.root}/lines/{feed.name}"
        self._feed = feed
        self._headers = Table(lake.spark, f"{base_path}/headers")
        self._rows = Table(lake.spark, f"{base_path}/rows", (BATCH_NO,))
        self._quarantine = Table(lake.spark, f"{base_path}/quarantine")

    def rows(self) -> DataFrame:
        """Return the parsed rows, with `line_id` and `file_name`."""
        return self._rows.read().drop(BATCH_NO)

    def quarantine(self) -> DataFrame:
        """Return the lines that failed every parse attempt, with the latest `cause`."""
        return self._quarantine.read().drop(_ATTEMPTS)

    def load(
        self, file_catalog: DataFrame, lines: DataFrame, formats: Sequence[str]
    ) -> None:
        """Overwrite the store with the feed's CSV lines; see `parse_instant` for `formats`."""
        feed_files = file_catalog.filter(
            is_feed_file() & (col("feed") == self._feed.name)
        )
        self._quarantine.recover()
        self._headers.replace(feed_files.select(FILE_NAME, "header_text"))
        parsed_df = self._parsed(lines, formats)
        self._rows.replace(
            _get_valid_rows(parsed_df).withColumn(BATCH_NO, lit(0).cast("long"))
        )
        self._quarantine.replace(_get_rejected_lines(parsed_df, attempts=1))

    def replay(self, formats: Sequence[str]) -> DataFrame:
        """Move quarantined lines that now parse to the rows table, without rereading source files.

        Returns each line's `outcome` (`recovered` or its rejection cause) and, for recovered lines,
        the timestamp and primary measure.
        """
        self._quarantine.recover()
        quarantined_df = self._quarantine.read()
        parsed_df = self._parsed(quarantined_df, formats)
        if attempts := quarantined_df.agg(F.max(_ATTEMPTS)).first()[0]:
            rejected_df = _get_rejected_lines(parsed_df, attempts + 1)
            self._rows.put_batch(attempts, _get_valid_rows(parsed_df))
            self._quarantine.update(lambda _: rejected_df, rejected_df.schema)
        return parsed_df.select(
            "line_id",
            FILE_NAME,
            coalesce(REJECTION_CAUSE, lit("recovered")).alias("outcome"),
            when(isnull(REJECTION_CAUSE), col(INSTANT)).alias(INSTANT),
            when(isnull(REJECTION_CAUSE), col(self._feed.headline)).alias("value_mw"),
        )

    def _parsed(self, lines: DataFrame, formats: Sequence[str]) -> DataFrame:
        headers = dict(self._headers.read().collect())
        parsed_df = parse_lines(
            lines.select("line_id", FILE_NAME, LINE_TEXT), headers, self._feed, formats
        )
        rejected_text = when(isnotnull(REJECTION_CAUSE), col(LINE_TEXT))
        return materialize(parsed_df.withColumn(LINE_TEXT, rejected_text), "lines")


def _get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(isnull(REJECTION_CAUSE)).drop(
        LINE_TEXT, REJECTION_CAUSE, IS_HEADER
    )


def _get_rejected_lines(parsed_df: DataFrame, attempts: int) -> DataFrame:
    rejected_df = parsed_df.filter(isnotnull(REJECTION_CAUSE))
    return rejected_df.select(
        "line_id", FILE_NAME, REJECTION_CAUSE, LINE_TEXT, lit(attempts).alias(_ATTEMPTS)
    )

"""Read a directory of monthly CSV files into a single typed DataFrame."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
    xxhash64,
)

from windlake.errors import InvalidInputError
from windlake.schema import FILE_NAME, FLAG, Feed
from windlake.session import run_in_parallel
from windlake.sources import filesystem
from windlake.sources.csv_lines import (
    REJECTION_CAUSE,
    IS_HEADER,
    LINE_TEXT,
    parse_lines,
)
from windlake.sources.scratch import (
    create_literal_df,
    materialize,
    create_scratch_folder,
)
from windlake.sources.tables import Table
from windlake.sources.transfer import concatenate_files

logger = logging.getLogger(__name__)

CSV_SUFFIX = ".csv"


@dataclass(frozen=True)
class CsvFile:
    """The published name and storage path of a source CSV file."""

    name: str
    path: str

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers would skip the file because of its name."""
        return filesystem.is_hidden(self.path)


def consolidate_csv_files(
    spark: SparkSession,
    directory: str,
    feed: Feed,
    quarantine: Table,
    timestamp_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Return the valid rows of a directory's `.csv` files with `file_name`; quarantine the rest.

    Columns are aligned by header name, and those not in the feed schema are kept as strings. A
    directory with no files returns an empty typed DataFrame. The files are parsed only once.
    `timestamp_formats` is passed to `parse_instant`.
    """
    files = list_csv_files(spark, directory)
    parsed_df = parse_files(spark, files, feed, timestamp_formats)
    lines = materialize(
        parsed_df, f"parsed-{feed.name}", folders_by=[REJECTION_CAUSE, IS_HEADER]
    )
    n_rejected = quarantine.replace(get_rejected_lines(lines), n=count("*"))["n"]
    level = logging.WARNING if n_rejected or not files else logging.INFO
    logger.log(
        level,
        "%s: read %d files, quarantined %d lines",
        feed.name,
        len(files),
        n_rejected,
    )
    return get_accepted_rows(lines)


def list_csv_files(spark: SparkSession, directory: str) -> list[CsvFile]:
    """List all `.csv` files in a directory, including hidden files."""
    entries = filesystem.list_folder(spark, directory, with_hidden=True)
    entries = [entry for entry in entries if entry.name.endswith(CSV_SUFFIX)]
    if subdirectories := [entry.path for entry in entries if entry.is_folder]:
        raise InvalidInputError(
            f"Expected CSV files but found the folders {subdirectories}"
        )
    return [CsvFile(unquote(entry.name), entry.path) for entry in entries]


def escape_file_name(name: str) -> str:
    """Percent-encode characters that would make the file hidden or allow path traversal."""
    return re.sub(r"^[_.]|[/:%]", lambda match: f"%{ord(match[0]):02X}", name)


def read_lines(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Read all lines, including headers. Hidden files are read from temporary copies."""
    if not files:
        return create_literal_df(spark, [], f"{FILE_NAME} string, {LINE_TEXT} string")
    paths = {file: file.path for file in files}
    if hidden_files := [file for file in files if file.is_hidden]:
        copy_paths = concatenate_files(
            spark,
            [[file.path] for file in hidden_files],
            create_scratch_folder(spark, "csv"),
        )
        paths.update(zip(hidden_files, copy_paths, strict=True))
    uris = [
        (filesystem.to_spark_uri(spark, path), file.name)
        for file, path in paths.items()
    ]
    unlisted_file_error = raise_error(
        concat(lit("Read a file that was not listed: "), "uri")
    )
    return (
        spark.read.text([filesystem.escape_glob(path) for path in paths.values()])
        .select(col("_metadata.file_path").alias("uri"), col("value").alias(LINE_TEXT))
        .join(
            create_literal_df(spark, uris, f"uri string, {FILE_NAME} string"),
            "uri",
            "left",
        )
        .select(coalesce(FILE_NAME, unlisted_file_error).alias(FILE_NAME), LINE_TEXT)
    )


def parse_files(
    spark: SparkSession,
    files: Sequence[CsvFile],
    feed: Feed,
    timestamp_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Parse files into one DataFrame to split with `get_accepted_rows` and `get_rejected_lines`."""
    header_readers = (
        partial(filesystem.first_line, spark, file.path) for file in files
    )
    headers = dict(
        zip(
            (file.name for file in files),
            run_in_parallel(spark, *header_readers),
            strict=True,
        )
    )
    if FLAG in feed.columns and (
        files_missing_flag := [name for name in headers if FLAG not in headers[name]]
    ):
        logger.warning(
            "%s lack the column %s, so cleaning will drop all their rows",
            files_missing_flag,
            FLAG,
        )
    lines = parse_lines(read_lines(spark, files), headers, feed, timestamp_formats)
    return lines.withColumn(LINE_TEXT, when(isnotnull(REJECTION_CAUSE), col(LINE_TEXT)))


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid typed rows. A repeated header is kept as data if it parses successfully."""
    valid_df = parsed_df.filter(isnull(REJECTION_CAUSE)).drop(
        LINE_TEXT, REJECTION_CAUSE
    )
    return (
        valid_df.filter(~col(IS_HEADER))
        .drop(IS_HEADER)
        .union(_drop_header_lines(valid_df.filter(IS_HEADER)))
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their file name and rejection cause."""
    return _drop_header_lines(
        parsed_df.filter(isnotnull(REJECTION_CAUSE)).select(
            FILE_NAME, REJECTION_CAUSE, LINE_TEXT, IS_HEADER
        )
    )


def _drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop exactly one header line per file. Non-header lines are salted to avoid skew."""
    salt = when(~col(IS_HEADER), xxhash64(*lines.columns))
    row_number = F.row_number().over(
        Window.partitionBy(FILE_NAME, salt).orderBy(FILE_NAME)
    )
    numbered_df = lines.withColumn("_copy", row_number)
    return numbered_df.filter(~col(IS_HEADER) | (col("_copy") > 1)).drop(
        "_copy", IS_HEADER
    )

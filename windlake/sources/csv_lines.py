"""Parse CSV lines into typed feed rows using the header of each line's source file.

Spark's CSV reader matches columns across files by position, so it would silently swap them when
the publisher reorders a header. Instead, each line is joined to its file's column layout, so a
single scan handles any number of layouts.
"""

import csv
import re
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import DoubleType

from windlake.functions.instants import parse_instant
from windlake.functions.measures import parse_number
from windlake.schema import (
    CORE_CODE,
    READING_DATE,
    FILE_NAME,
    INSTANT,
    YEAR_MONTH,
    NAME_KEY,
    PROJECT,
    LINEAGE_COLUMNS,
    Feed,
)
from windlake.sources.scratch import create_literal_df

LINE_TEXT = "line_text"
REJECTION_CAUSE = "cause"
IS_HEADER = "is_header"

SEPARATOR = ";"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# A quoted field, where "" is an escaped quote. An unterminated field runs to the end of the line.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
_SEPARATOR_AND_FIELD_PATTERN = (
    f"{SEPARATOR}((?:{_QUOTED_FIELD_PATTERN})?[^{SEPARATOR}]*)"
)

# Column names added downstream, which undeclared source columns must not collide with.
_RESERVED_NAMES = (
    *LINEAGE_COLUMNS,
    "line_id",
    "file_key",
    LINE_TEXT,
    REJECTION_CAUSE,
    IS_HEADER,
)
_RESERVED_NAMES += (PROJECT, CORE_CODE, NAME_KEY, YEAR_MONTH, READING_DATE)


def parse_lines(
    lines: DataFrame,
    headers: Mapping[str, str],
    feed: Feed,
    timestamp_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Parse the non-empty lines of the files in `headers`, which maps file name to header line.

    The result keeps the columns of `lines` and adds the feed's typed columns, all other header
    columns as strings, `is_header`, and `cause`: null for a valid line, else `too_many_fields`,
    `bad_instant` or `bad_number`. `timestamp_formats` is passed to `parse_instant`.
    """
    headers = {
        name: header.removeprefix(BYTE_ORDER_MARK) for name, header in headers.items()
    }
    column_mapping = _map_output_columns(headers, feed)
    layouts = create_literal_df(
        lines.sparkSession,
        [
            (name, header, *_get_header_layout(header, column_mapping))
            for name, header in headers.items()
        ],
        f"{FILE_NAME} string, _header string, _width int, _positions array<int>",
    )
    raw_aliases = {
        column: f"_text_{index}" for index, column in enumerate(column_mapping.values())
    }
    aligned_df = _align_fields(lines, layouts, list(raw_aliases.values()))
    raw_columns = {column: col(name) for column, name in raw_aliases.items()}
    numeric_columns = [
        field.name for field in feed.schema if isinstance(field.dataType, DoubleType)
    ]
    typed_df = aligned_df.withColumns(
        raw_columns
        | {INSTANT: parse_instant(raw_columns[INSTANT], timestamp_formats)}
        | {column: parse_number(raw_columns[column]) for column in numeric_columns}
    )

    cause = when(col("_overlong"), "too_many_fields")
    for column, error_code in [
        (INSTANT, "bad_instant"),
        *((name, "bad_number") for name in numeric_columns),
    ]:
        cause = cause.when(raw_columns[column].isNotNull() & isnull(column), error_code)
    # Predicate pushdown would inline these expressions and split each line once per column. Spark
    # does not push filters on a generator's output, so explode() acts as an optimization barrier.
    validated_df = typed_df.withColumn(REJECTION_CAUSE, explode(array(cause)))
    return validated_df.drop("_overlong", *raw_aliases.values())


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Lines without quotes take a fast path."""

    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, f"^{_QUOTED_FIELD_PATTERN}", "$1")
        unescaped = replace(unquoted, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(
        concat(lit(SEPARATOR), line), lit(_SEPARATOR_AND_FIELD_PATTERN), 1
    )
    unquoted_fields = transform(fields, unquote)
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, SEPARATOR))


def _align_fields(
    lines: DataFrame, layouts: DataFrame, column_names: list[str]
) -> DataFrame:
    """Extract each output column as a string, converting missing fields and null tokens to null."""
    fields = [
        get("_fields", get("_positions", i)).alias(name)
        for i, name in enumerate(column_names)
    ]
    normalized_columns = {
        name: when(~col(name).isin(*NULL_TOKENS), col(name)) for name in column_names
    }
    return (
        lines.filter(col(LINE_TEXT) != "")
        .join(layouts, FILE_NAME)
        .withColumn("_fields", split_fields(col(LINE_TEXT)))
        .select(
            *lines.columns,
            (col(LINE_TEXT) == col("_header")).alias(IS_HEADER),
            (size("_fields") > col("_width")).alias("_overlong"),
            *fields,
        )
        .withColumns(normalized_columns)
    )


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header], delimiter=SEPARATOR))


def _get_header_layout(
    header: str, column_mapping: Mapping[str, str]
) -> tuple[int, list[int | None]]:
    """Return the header's field count and the index of each output column's first occurrence."""
    header_names = _parse_header(header)
    return max(len(header_names), 1), [
        header_names.index(name) if name in header_names else None
        for name in column_mapping
    ]


def _map_output_columns(headers: Mapping[str, str], feed: Feed) -> dict[str, str]:
    """Map header names to column names: declared columns first, then the rest sorted by name.

    A name that is not a plain identifier, or that collides case-insensitively with another, is
    sanitized and suffixed with a checksum so that it maps to the same column in every load.
    """
    column_mapping = {name: name for name in feed.columns}
    used_names = {name.lower() for name in (*feed.columns, *_RESERVED_NAMES)}
    header_names = {
        name for header in headers.values() for name in _parse_header(header)
    }
    for name in sorted(header_names - set(column_mapping)):
        column = name
        if name.lower() in used_names or not re.fullmatch(r"[^\W_]\w*", name):
            sanitized_name = re.sub(r"\W+", "_", name)
            column = f"extra_{sanitized_name}_{zlib.crc32(name.encode()):08x}"
        column_mapping[name] = column
        used_names.add(column.lower())
    return column_mapping

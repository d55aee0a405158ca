"""Shared DataFrame helpers for the corpus operators: row keys, sampling and broadcast lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from windlake.sources.scratch import materialize

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

BROADCAST_LIMIT_SETTING = "spark.windlake.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def row_key() -> list[Column]:
    """Return `doc_id` and a text `digest`, which distinguishes rows with null or duplicate ids."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("digest"),
    ]


def join_on_row_key(docs: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a DataFrame keyed by `row_key`, dropping the right side's key columns."""
    join_condition = docs["doc_id"].eqNullSafe(keyed_df["doc_id"]) & (
        xxhash64(docs["text"]) == keyed_df["digest"]
    )
    return docs.join(keyed_df, join_condition, how).drop(
        keyed_df["doc_id"], keyed_df["digest"]
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared scratch directory and let Spark clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the limit.

    Without the hint, the join shuffles. Broadcasting a table of per-document results avoids
    shuffling the texts it is joined to, which justifies a higher limit than Spark's auto-broadcast
    threshold. `row_bytes` is the in-memory size of one row.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if total_bytes <= limit else df


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit("ticket"), *columns), 11) / float(2**53)


def bounded_sample(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by a hash of `key`.

    Rows are pre-filtered so that the final sort handles about `max_rows` rows at any input size.
    """
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(uniform_hash(key) < fraction)
        .orderBy(uniform_hash(key), key)
        .limit(max_rows)
    )

"""Helpers for running Python on Arrow batches inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from windlake.llm.frames import text_bytes

# Maximum number of distinct words whose results are cached per task.
WORD_CACHE_SIZE = 1 << 18

_WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_text(
    result_type: str, make_mapper: Callable[[], Callable[[bytes], Any]]
) -> Column:
    """Return a column computed from each full `text`, passed as UTF-8 bytes (null as empty).

    `make_mapper` runs once per task and returns the function to apply to each text.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for texts in batches:
            yield pa.array([mapper(text.as_py()) for text in texts], arrow_type)

    return map_text_udf(text_bytes())


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `text`, plus one full text."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        yield from _split_batch_by_keys(batch, end_offsets // max_bytes)


def compute_rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each window of `width` symbols, which should already be hashed."""
    hashes = np.zeros(max(len(symbols) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= _WINDOW_MULTIPLIER
    return hashes


def build_and_probe(
    build_df: DataFrame,
    probe_df: DataFrame,
    build: Callable[[pa.Table], Any],
    probe: Callable[[Any, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Index each `group`'s build-side rows and stream its probe-side rows against the index.

    Both sides must have the same columns. Unlike a cogroup, only the build side must fit in memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_batch_by_keys(
                batch, 2 * batch["group"].to_numpy() + batch["visits"].to_numpy()
            )
        )
        for _, group_chunks in groupby(chunks, lambda chunk: chunk["group"][0].as_py()):
            index = None
            for is_probe, side_chunks in groupby(
                group_chunks, lambda chunk: chunk["visits"][0].as_py()
            ):
                if not is_probe:
                    index = build(pa.Table.from_batches(side_chunks))
                elif index is not None:
                    yield from (probe(index, chunk) for chunk in side_chunks)

    combined_df = build_df.withColumn("visits", lit(0)).unionByName(
        probe_df.withColumn("visits", lit(1))
    )
    return (
        combined_df.repartition("group")
        .sortWithinPartitions("group", "visits")
        .mapInArrow(process_partition, schema)
    )


def _split_batch_by_keys(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
    return (
        batch.slice(start, end - start)
        for start, end in pairwise(boundaries)
        if end > start
    )

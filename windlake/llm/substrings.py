"""Exact substring deduplication: remove long word sequences that occur in an earlier document.

Reference passages are packed into bounded-size shards, and a suffix automaton is built for each
shard. Passages are streamed through the automata to compute matching statistics, and the maximal
spans that meet the length threshold are removed.

Matching every passage against every shard would be quadratic, so each passage probes only the
shards selected by `passage_routes`. The automata of the hottest shards are broadcast, which keeps
boilerplate out of the shuffle. The broadcast size is capped, so passages are shuffled to all other
shards, and a heavily probed shard is replicated across several tasks.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    floor,
    isnull,
    lit,
    log,
    pmod,
    sequence,
    shiftleft,
    size,
    xxhash64,
)

from windlake.llm.frames import (
    broadcast_if_small,
    join_on_row_key,
    row_key,
    stored,
    text_bytes,
)
from windlake.llm.passage_routes import find_routes
from windlake.llm.suffix_automaton import SuffixAutomaton
from windlake.llm.tasks import build_and_probe, split_batches_by_bytes
from windlake.operators.numbering import add_row_numbers

_PASSAGE_KEY = ["doc_id", "passage"]
_PASSAGES_SCHEMA = "doc_id long, digest long, passage long, text binary"
_SPANS_SCHEMA = "doc_id long, digest long, start long, end long"
_RESULT_SCHEMA = (
    "doc_id long, text binary, n_words long, n_removed long, "
    "spans array<struct<start long, end long>>"
)
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_SLICE_BYTES = 4 << 20
_MAX_BROADCAST_SHARD_BYTES = 2 << 20
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])

_Matcher = Callable[[SuffixAutomaton, pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class ShardingConfig:
    """Settings that control how the work is partitioned. They do not affect the result.

    A passage starts every `passage_words` words, and each shard holds `shard_passages` passages. At
    most `broadcast_shards` automata are broadcast. Every other automaton is built once per
    `visits_per_task` probing passages.
    """

    passage_words: int = 128
    shard_passages: int = 256
    broadcast_shards: int = 4
    visits_per_task: int = 1024


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 13, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove word sequences that also occur in an earlier document.

    Returns one row per input row with `doc_id`, the remaining `text`, `n_words`, `n_removed` and
    the removed `spans`.

    A word is removed if it is part of `min_words` consecutive words that also occur in an input
    document with a smaller id. Words are split on ASCII whitespace and compared exactly. Spans are
    maximal [start, end) word ranges, and each is removed together with its trailing whitespace.

    A null text stays null and has zero words. Rows with the same id are not deduplicated against
    each other, and rows with a null id are neither modified nor used as references. Long texts are
    not truncated, other columns are ignored, and empty input returns no rows.
    """
    spans_df = find_repeated_spans(docs, min_words, sharding)
    row_spans_df = spans_df.groupBy("doc_id", "digest").agg(
        collect_set(array("start", "end")).alias("spans")
    )
    lookup_df = broadcast_if_small(
        stored(row_spans_df, "repeated-spans"), 64 + 40 * size("spans")
    )
    joined_df = join_on_row_key(
        docs.select("doc_id", "text"), lookup_df, "left"
    ).select(
        col("doc_id").cast("long"),
        text_bytes().alias("text"),
        isnull("text").alias("missing"),
        "spans",
    )
    result_df = joined_df.mapInArrow(_remove_spans_from_batches, _RESULT_SCHEMA)
    return result_df.withColumn("text", col("text").cast("string"))


def find_repeated_spans(
    docs: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the row key, `start` and `end` of the matches in each passage. Spans may overlap."""
    texts_df = docs.filter("doc_id IS NOT NULL").select(
        *row_key(), text_bytes().alias("text")
    )
    routes_df = stored(
        find_routes(texts_df, min_words, sharding.passage_words), "routes"
    )
    passages = stored(
        _tokenize_routed_passages(texts_df, routes_df, min_words, sharding), "passages"
    )
    references_df = _assign_reference_shards(passages, routes_df, sharding)

    shard_lookup_df = references_df.select(
        col("doc_id").alias("reference_id"),
        col("passage").alias("reference_passage"),
        "shard",
    )
    probes_df = routes_df.join(
        broadcast_if_small(shard_lookup_df), ["reference_id", "reference_passage"]
    )
    probes_df = stored(probes_df.select(*_PASSAGE_KEY, "shard").distinct(), "visits")

    matcher = partial(
        _match_passages, min_words=min_words, stride=sharding.passage_words
    )
    automata = _build_hot_shard_automata(references_df, sharding.broadcast_shards)
    is_broadcast = col("shard").isin(list(automata))
    return _match_broadcast(
        passages, probes_df.filter(is_broadcast), automata, matcher
    ).unionByName(
        _match_shuffled(
            passages, probes_df.filter(~is_broadcast), references_df, sharding, matcher
        )
    )


def _tokenize_routed_passages(
    texts_df: DataFrame, routes_df: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Extract the words of every passage that is the source or the reference of a route."""
    stride = sharding.passage_words
    endpoints_df = routes_df.select(*_PASSAGE_KEY).union(
        routes_df.select("reference_id", "reference_passage")
    )
    passage_ids_df = stored(
        endpoints_df.groupBy("doc_id").agg(collect_set("passage").alias("wanted")),
        "wanted",
    )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            passage_texts = []
            for text, passage_ids in zip(
                batch["text"], batch["wanted"].to_pylist(), strict=True
            ):
                words = text.as_py().split()
                for start in (passage_id * stride for passage_id in passage_ids):
                    passage_texts.append(
                        b" ".join(words[start : start + stride + min_words - 1])
                    )
            row_keys = batch.select(["doc_id", "digest"]).take(
                pc.list_parent_indices(batch["wanted"])
            )
            passage_keys = row_keys.append_column(
                "passage", pc.list_flatten(batch["wanted"])
            )
            yield passage_keys.append_column(
                "text", pa.array(passage_texts, pa.binary())
            )

    lookup_df = broadcast_if_small(passage_ids_df, 64 + 8 * size("wanted"))
    return texts_df.join(lookup_df, "doc_id").mapInArrow(
        extract_passages, _PASSAGES_SCHEMA
    )


def _assign_reference_shards(
    passages: DataFrame, routes_df: DataFrame, sharding: ShardingConfig
) -> DataFrame:
    """Assign a `shard` to each reference passage, starting with the most frequently referenced.

    Reference counts are bucketed on a log scale so a document's passages mostly stay in one shard.
    """
    frequency_df = routes_df.groupBy(
        col("reference_id").alias("doc_id"), col("reference_passage").alias("passage")
    ).agg((-floor(log(8.0, F.count("*")))).alias("quietness"))
    references_df = passages.join(
        broadcast_if_small(stored(frequency_df, "demand")), _PASSAGE_KEY
    )
    sort_columns = ["quietness", *_PASSAGE_KEY, "digest"]
    numbered_df = add_row_numbers(
        references_df.distinct(), sort_columns, "number", start=0
    )
    shard = floor(col("number") / sharding.shard_passages).alias("shard")
    return numbered_df.select(*passages.columns, shard)


def _build_hot_shard_automata(references_df: DataFrame, count: int) -> dict[int, bytes]:
    """Return pickled automata for the first `count` shards, skipping any too large to broadcast."""

    def build_pickled_automaton(shard: pa.Table) -> pa.Table:
        can_broadcast = (
            pc.sum(pc.binary_length(shard["text"])).as_py()
            <= _MAX_BROADCAST_SHARD_BYTES
        )
        automaton = (
            cloudpickle.dumps(_build_automaton(shard)) if can_broadcast else None
        )
        return pa.table(
            {"shard": shard["shard"][:1], "built": pa.array([automaton], pa.binary())}
        )

    hot_shards = references_df.filter(col("shard") < count).groupBy("shard")
    return dict(
        hot_shards.applyInArrow(build_pickled_automaton, "shard long, built binary")
        .dropna()
        .collect()
    )


def _match_broadcast(
    passages: DataFrame,
    probes_df: DataFrame,
    automata: dict[int, bytes],
    matcher: _Matcher,
) -> DataFrame:
    """Match passages map-side against the broadcast automata."""
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(automata)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[int, SuffixAutomaton] = {}
        for batch in batches:
            for shard in pc.unique(batch["shard"]).to_pylist():
                if shard not in cache:
                    cache[shard] = pickle.loads(broadcast_automata.value[shard])
                yield matcher(
                    cache[shard], batch.filter(pc.equal(batch["shard"], shard))
                )

    return passages.join(broadcast_if_small(probes_df), _PASSAGE_KEY).mapInArrow(
        match_batches, _SPANS_SCHEMA
    )


def _match_shuffled(
    passages: DataFrame,
    probes_df: DataFrame,
    references_df: DataFrame,
    sharding: ShardingConfig,
    matcher: _Matcher,
) -> DataFrame:
    """Shuffle passages to their shards and match them.

    Shards are salted by `lane` to limit skew, and each salt builds its own copy of the automaton.
    """
    num_salts = ceil(F.count("*") / sharding.visits_per_task).alias("lanes")
    salt_counts_df = broadcast_if_small(
        stored(probes_df.groupBy("shard").agg(num_salts), "lanes")
    )
    build_side_df = references_df.join(salt_counts_df, "shard").withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    probe_side_df = (
        passages.join(broadcast_if_small(probes_df), _PASSAGE_KEY)
        .join(salt_counts_df, "shard")
        .withColumn("lane", pmod(xxhash64(*_PASSAGE_KEY), "lanes"))
    )
    columns = [(shiftleft("lane", 36) + col("shard")).alias("group"), *passages.columns]
    return build_and_probe(
        build_side_df.select(columns),
        probe_side_df.select(columns),
        _build_automaton,
        matcher,
        _SPANS_SCHEMA,
    )


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    words = (text.split() for text in shard["text"].to_pylist())
    return SuffixAutomaton(zip(shard["doc_id"].to_pylist(), words, strict=True))


def _match_passages(
    automaton: SuffixAutomaton, passages: pa.RecordBatch, min_words: int, stride: int
) -> pa.RecordBatch:
    matches = []
    for row in passages.select(["doc_id", "digest", "passage", "text"]).to_pylist():
        offset = row["passage"] * stride
        for start, end in automaton.spans(
            row["text"].split(), row["doc_id"], min_words
        ):
            matches.append((row["doc_id"], row["digest"], offset + start, offset + end))
    columns = np.array(matches, np.int64).reshape(-1, 4).T
    return pa.record_batch(list(columns), names=["doc_id", "digest", "start", "end"])


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        spans = [
            _merge_spans(row_spans or []) for row_spans in batch["spans"].to_pylist()
        ]
        texts, word_counts = zip(
            *map(_remove_spans, batch["text"].to_pylist(), spans), strict=True
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.if_else(
                    batch["missing"], None, pa.array(texts, pa.binary())
                ),
                "n_words": pa.array(word_counts),
                "n_removed": [
                    sum(end - start for start, end in row_spans) for row_spans in spans
                ],
                "spans": pa.array(spans, _SPAN_LIST_TYPE),
            }
        )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """Return the text with the given word ranges removed, and its original word count."""
    is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
    boundaries = [
        0,
        *(word_starts[word_index] for span in spans for word_index in span),
        len(text),
    ]
    segments = (
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return b"".join(segments), len(word_starts) - 1

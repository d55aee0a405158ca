"""Detect benchmark items in documents, including variants with changed numbers, names or units.

Documents and items are converted to templates (see `templates`), and their token windows are joined
on hash. Matching windows with the same relative offset form an alignment. An alignment is accepted
if its slots are bound consistently: a value that the item repeats must be replaced by the same
value each time.

A Bloom filter of the benchmark's windows prunes non-matching windows during the scan. Its size is
capped; saturating it only sends more false positives to the join. Stock phrases (shared by many
items and too short to be a match) are looked up only for document-item pairs that already match on
another window. This is prefix filtering and introduces no false negatives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from windlake.llm.frames import (
    broadcast_if_small,
    join_on_row_key,
    row_key,
    stored,
    text_bytes,
)
from windlake.llm.tasks import split_batches_by_bytes, compute_rolling_hashes
from windlake.llm.templates import VERBATIM_VIEW, VIEWS, Tokens
from windlake.operators.frames import null_safe_join

_WINDOWS_SCHEMA = "doc_id long, digest long, length long, view int, hash long, start long, slots array<long>"
_WINDOW_KEY = ["view", "hash"]
# Small enough to keep the tokenizer's arrays in the CPU cache.
_SLICE_BYTES = 1 << 17
_MAX_BLOOM_INDEX_BITS = 22
_BLOOM_HASH_SHIFTS = (12, 18, 24, 30)

# Selects windows from tokenized texts, yielding (view, width, starts, hashes).
_WindowSelector = Callable[[Tokens], Iterator[tuple[int, int, np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    Consistent windows of `window` tokens must cover `min_tokens` of the item's tokens or, for a
    short item, the fraction `min_coverage`. An item shorter than `window` forms a single window. A
    window needs at least `min_literals` non-slot tokens, so items shorter than that never match.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.75

    def tokens_needed(self, length: Column) -> Column:
        """Return the number of tokens a match must cover for an item of the given length."""
        required = least(lit(self.min_tokens), length * self.min_coverage)
        return greatest(ceil(required), lit(1))


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document (`doc_id`, `digest`) and benchmark item it contains.

    `benchmark` has `item_id` and `text`; items are deduplicated by text, keeping the smallest id.
    `coverage` is the fraction of the item's tokens that match. `reparameterised` is true if some
    of them match only after substituting slot values.
    """
    aligned = _find_consistent_tokens(
        find_matching_windows(docs, benchmark, rules), rules
    )
    position = col("position")
    length = col("item.length")
    token_counts = aligned.groupBy("doc_id", "digest", "item").agg(
        size(collect_set(position)).alias("tokens"),
        size(collect_set(when(col("view") == VERBATIM_VIEW, position))).alias(
            "verbatim"
        ),
    )
    return token_counts.filter(col("tokens") >= rules.tokens_needed(length)).select(
        "doc_id",
        "digest",
        col("item.id").alias("item_id"),
        (col("tokens") / length).alias("coverage"),
        (col("tokens") > col("verbatim")).alias("reparameterised"),
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the highest-coverage match for each input row.

    The match columns are `item_id`, `coverage` and `reparameterised` (null, 0 and false for a clean
    row). Ties go to the smallest item id. Null and empty texts never match on either side. Rows
    with null or duplicate ids are each evaluated on their own full text, and other columns are
    ignored. Empty input returns no rows, and an empty benchmark leaves every row clean.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", "reparameterised")
    )
    doc_matches = (
        find_benchmark_matches(docs, benchmark, rules)
        .groupBy("doc_id", "digest")
        .agg(count("*").alias("n_items"), best_match.alias("best"))
    )
    lookup = broadcast_if_small(stored(doc_matches, "contamination"), 96)
    return join_on_row_key(docs.select("doc_id", "text"), lookup, "left").select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce(-col("best.rank"), lit(0.0)).alias("coverage"),
        coalesce("best.reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the rest unchanged."""
    keys = (
        find_benchmark_matches(docs, benchmark, rules)
        .select("doc_id", "digest")
        .distinct()
    )
    return join_on_row_key(
        docs, broadcast_if_small(stored(keys, "contaminated")), "left_anti"
    )


def find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, rules: MatchConfig
) -> DataFrame:
    """Return the matching windows of each document-item pair sharing more than a stock phrase."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("doc_id"))
    item_windows = _extract_windows(
        items, partial(_select_item_windows, rules=rules)
    ).select(
        *_WINDOW_KEY,
        struct(col("doc_id").alias("id"), "digest", "length").alias("item"),
        col("start").alias("item_start"),
        col("slots").alias("item_slots"),
    )
    benchmark_windows = stored(item_windows, "item-windows")
    shapes = list(
        map(
            tuple,
            benchmark_windows.select("view", size("item_slots")).distinct().collect(),
        )
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_windows)
    )
    doc_windows = stored(
        _extract_windows(
            docs, partial(_select_candidate_windows, shapes=shapes, bloom=bloom)
        ),
        "windows",
    )

    flagged_windows = stored(
        _flag_stock_phrases(benchmark_windows, rules), "marked-windows"
    )
    distinctive_windows = broadcast_if_small(
        flagged_windows.filter("NOT stock"), 96 + 8 * rules.window
    )
    matches = doc_windows.join(distinctive_windows, _WINDOW_KEY)
    candidate_pairs = matches.select("doc_id", "digest", "item").distinct()
    stock_windows = candidate_pairs.join(flagged_windows.filter("stock"), "item")
    stock_matches = null_safe_join(
        doc_windows, stock_windows, ["doc_id", "digest", *_WINDOW_KEY], "inner"
    )
    return matches.unionByName(stock_matches).drop("stock")


def _flag_stock_phrases(windows: DataFrame, rules: MatchConfig) -> DataFrame:
    """Flag each item's most frequent windows as `stock`, provided they cannot form a match alone.

    A token's frequency is that of the most frequent window covering it. Each item's threshold
    (`bar`) is chosen so that fewer tokens exceed it than a match requires, and windows above the
    threshold cover only those tokens.
    """
    frequencies = (
        windows.groupBy(_WINDOW_KEY).agg(count("*").alias("uses")).filter("uses > 1")
    )
    with_frequency = windows.join(
        stored(frequencies, "shared-windows"), _WINDOW_KEY, "left"
    )
    positions = sequence("item_start", col("item_start") + size("item_slots") - 1)
    by_frequency_desc = Window.partitionBy("item").orderBy(desc("bar"))
    thresholds = (
        with_frequency.filter("uses IS NOT NULL")
        .select("item", "uses", explode(positions).alias("position"))
        .groupBy("item", "position")
        .agg(F.max("uses").alias("bar"))
        .withColumn("rank", row_number().over(by_frequency_desc))
        .filter(col("rank") == rules.tokens_needed(col("item.length")))
        .select("item", "bar")
    )
    is_stock = coalesce("uses", lit(1)) > coalesce("bar", lit(1))
    return with_frequency.join(thresholds, "item", "left").select(
        *windows.columns, is_stock.alias("stock")
    )


def _find_consistent_tokens(matches: DataFrame, rules: MatchConfig) -> DataFrame:
    """Return the item token positions of alignments whose repeated slots meet `min_consistency`.

    Each set collected for an alignment has at most one entry per item token.
    """
    alignment_keys = ["doc_id", "digest", "item", "view"]
    tokens = matches.select(
        *alignment_keys,
        "item_start",
        (col("start") - col("item_start")).alias("shift"),
        posexplode(arrays_zip("item_slots", "slots")).alias("offset", "pair"),
    )
    position = col("item_start") + col("offset")
    item_slot = col("pair.item_slots")
    alignments = tokens.groupBy(*alignment_keys, "shift").agg(
        collect_set(position).alias("positions"),
        size(collect_set(when(item_slot != 0, position))).alias("slots"),
        size(collect_set(when(item_slot != 0, item_slot))).alias("values"),
        size(collect_set(when(item_slot != 0, xxhash64("pair")))).alias("bindings"),
    )
    repeats = col("slots") - col("values")
    consistent_repeats = col("slots") - col("bindings")
    consistent = alignments.filter(
        consistent_repeats >= rules.min_consistency * repeats
    )
    return consistent.select(*alignment_keys, explode("positions").alias("position"))


def _extract_windows(docs: DataFrame, selector: _WindowSelector) -> DataFrame:
    """Extract the selected windows with their offsets and slots, skipping any that span texts."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            tokens = Tokens(batch["text"].to_pylist())
            for view, width, starts, hashes in selector(tokens):
                text_indices = tokens.text_of(starts)
                in_bounds = starts + width <= tokens.ends[text_indices]
                text_indices = text_indices[in_bounds]
                starts = starts[in_bounds]
                slots = tokens.slots(view, starts, width).ravel()
                columns = {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "digest": batch["digest"].take(text_indices),
                    "length": tokens.lengths[text_indices],
                    "view": np.full(len(text_indices), view, np.int32),
                    "hash": hashes[in_bounds].view(np.int64),
                    "start": starts - (tokens.ends - tokens.lengths)[text_indices],
                    "slots": pa.ListArray.from_arrays(
                        np.arange(0, len(slots) + 1, width), slots
                    ),
                }
                yield pa.record_batch(columns)

    return docs.select(*row_key(), text_bytes().alias("text")).mapInArrow(
        scan_batches, _WINDOWS_SCHEMA
    )


def _select_item_windows(tokens: Tokens, rules: MatchConfig) -> Iterator[tuple]:
    """Yield item windows with enough literal tokens, skipping views that add no slots to the item."""
    item_indices = tokens.text_of(np.arange(len(tokens.kinds)))
    widths = np.minimum(tokens.lengths, rules.window)[item_indices]
    prev_slot_counts = -1
    for view in VIEWS:
        slot_counts = np.bincount(item_indices, tokens.kinds >= view)[item_indices]
        for width in np.unique(widths).tolist():
            hashes = compute_rolling_hashes(tokens.template(view), width)
            starts = np.flatnonzero(
                ((widths == width) & (slot_counts > prev_slot_counts))[: len(hashes)]
            )
            literal_counts = (tokens.slots(view, starts, width) == 0).sum(axis=1)
            starts = starts[literal_counts >= rules.min_literals]
            yield view, width, starts, hashes[starts]
        prev_slot_counts = slot_counts


def _select_candidate_windows(
    tokens: Tokens, shapes: list[tuple[int, int]], bloom: Broadcast
) -> Iterator[tuple]:
    """Yield the windows that pass the Bloom filter, for each (view, width) in the benchmark."""
    blocks = bloom.value
    for view, width in shapes:
        hashes = compute_rolling_hashes(tokens.template(view), width)
        probed_blocks = blocks[
            (hashes >> (65 - len(blocks).bit_length())).view(np.int64)
        ]
        starts = np.flatnonzero(probed_blocks)
        for shift in _BLOOM_HASH_SHIFTS:
            starts = starts[
                probed_blocks[starts] >> (hashes[starts] >> shift & 63) & 1 == 1
            ]
        yield view, width, starts, hashes[starts]


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of at most 32 MiB.

    Each hash selects a 64-bit block by its top bits and sets four bits in it.
    """
    index_bits = min(windows.count().bit_length() + 3, _MAX_BLOOM_INDEX_BITS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {s}) & 63))" for s in _BLOOM_HASH_SHIFTS
    )
    block_index = shiftrightunsigned("hash", 64 - index_bits).alias("cell")
    nonzero_blocks = (
        windows.groupBy(block_index).agg(bit_or(expr(mask)).alias("bits")).toArrow()
    )
    blocks = np.zeros(1 << index_bits, np.int64)
    blocks[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return blocks.view(np.uint64)

"""Near-duplicate detection using SimHash and an exact Hamming distance search.

Fingerprints are deduplicated first, so any number of copies costs the same as one document. The top
levels of a vantage-point tree partition the distinct fingerprints into overlapping shards, each
task continues the tree within its shard, and the per-shard clusters are merged into connected
components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from windlake.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    join_on_row_key,
    row_key,
    get_shuffle_partitions,
    stored,
)
from windlake.llm.tasks import map_text
from windlake.llm.vantage_trees import ShardTree, find_connected_components
from windlake.operators.components import COMPONENT, with_component

_HASH_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Fingerprints are built from shingles of `shingle_words` words and are linked if their Hamming
    distance is at most `max_distance`. The other two settings affect partitioning only, never the
    result: `shard_size` is the target maximum number of fingerprints per shard, and shard
    boundaries are fitted on at most `max_fit_rows` fingerprints.
    """

    shingle_words: int = 3
    max_distance: int = 2
    shard_size: int = 1 << 20
    max_fit_rows: int = 100_000


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with too few words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_near_duplicate_groups(
    docs: DataFrame, rules: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each input row.

    `component_id` is the smallest id in the connected component, and is null only if all its ids
    are null. Null and empty texts have fingerprint 0 and are linked like any other. Rows with a
    duplicate id are each assigned by their own full text. Other columns are ignored, and empty
    input returns no rows.
    """
    return _with_component_representative(docs, rules).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, rules: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per component: the one with the smallest id, nulls last.

    Ties between rows with the same id are broken by hash, and exact duplicates are also removed.
    """
    is_representative = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("digest") == col("first.digest")
    )
    grouped = _with_component_representative(docs, rules).groupBy(
        "doc_id", "digest", is_representative.alias("stays")
    )
    duplicate_keys = stored(
        grouped.count().filter("NOT stays OR count > 1"), "near-duplicates"
    )
    unique_docs = join_on_row_key(docs, broadcast_if_small(duplicate_keys), "left_anti")

    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = join_on_row_key(docs, broadcast_if_small(tied_keys), "left_semi")
    dedup_window = Window.partitionBy("doc_id", "digest").orderBy(
        col("row").cast("string")
    )
    numbered = tied_docs.select(*row_key(), struct("*").alias("row")).withColumn(
        "copy", row_number().over(dedup_window)
    )
    return unique_docs.union(numbered.filter("copy = 1").select("row.*"))


def cluster_fingerprints(fingerprints: DataFrame, rules: SimHashConfig) -> DataFrame:
    """Return the `component` (its smallest member) of each `fingerprint` that has a neighbour.

    `fingerprints` must be materialized and distinct.
    """

    def cluster_tile(tile: pa.Table) -> pa.Table:
        points = np.sort(tile["fingerprint"].to_numpy().view(np.uint64))
        roots = find_connected_components(points, rules.max_distance)
        is_linked = np.bincount(roots)[roots] > 1
        signed = points.view(np.int64)
        return pa.table(
            {"fingerprint": signed[is_linked], "root": signed[roots[is_linked]]}
        )

    tiles = _split_shards_into_tiles(
        _assign_shards(fingerprints.select("fingerprint"), rules), rules.shard_size
    )
    local_clusters = tiles.groupBy("shard", "tile").applyInArrow(
        cluster_tile, "fingerprint long, root long"
    )
    memberships = stored(local_clusters.distinct(), "fingerprint-links")
    return with_component(memberships, "fingerprint", "root").drop("root").distinct()


def _with_component_representative(docs: DataFrame, rules: SimHashConfig) -> DataFrame:
    """Return each row's key, `fingerprint` and the key of its component representative, `first`."""
    fingerprint = map_text(
        "long", lambda: partial(simhash, shingle_words=rules.shingle_words)
    )
    doc_fingerprints = stored(
        docs.select(*row_key(), fingerprint.alias("fingerprint")), "fingerprints"
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "digest")
    distinct = stored(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )

    clustered = distinct.join(
        cluster_fingerprints(distinct, rules), "fingerprint", "left"
    )
    clustered = stored(
        clustered.withColumn(COMPONENT, coalesce(COMPONENT, "fingerprint")), "groups"
    )
    representatives = clustered.groupBy(COMPONENT).agg(F.min("first").alias("first"))
    # Materialize both join sides so AQE can split partitions skewed by a component or fingerprint.
    labels = clustered.drop("first").join(stored(representatives, "firsts"), COMPONENT)
    return doc_fingerprints.join(
        stored(labels.drop(COMPONENT), "labels"), "fingerprint"
    )


def _assign_shards(fingerprints: DataFrame, rules: SimHashConfig) -> DataFrame:
    """Return one row per fingerprint and `shard` it belongs to."""
    sample = bounded_sample(fingerprints, rules.max_fit_rows, "fingerprint").toArrow()
    tree = ShardTree.fit(
        sample["fingerprint"].to_numpy().view(np.uint64),
        rules.max_distance,
        min_shards=get_shuffle_partitions(fingerprints),
        max_share=rules.shard_size / max(fingerprints.count(), 1),
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_shard = dict(tree.route(batch["fingerprint"].to_numpy().view(np.uint64)))
            shards = np.repeat(
                list(by_shard), [len(points) for points in by_shard.values()]
            )
            points = np.concatenate(list(by_shard.values())).view(np.int64)
            yield pa.record_batch({"shard": shards, "fingerprint": points})

    return stored(
        fingerprints.mapInArrow(route_batches, "shard long, fingerprint long"), "shards"
    )


def _split_shards_into_tiles(shards: DataFrame, shard_size: int) -> DataFrame:
    """Split shards into tiles to bound task input, even if no vantage point can split a shard.

    An oversized shard is hash-partitioned into slices and each pair of slices forms a `tile`, so no
    fingerprint pair is missed. Every other shard is a single tile.
    """
    # Safe to broadcast: one row per tree leaf, which is bounded by the size of the fitted sample.
    slice_counts = shards.groupBy("shard").agg(
        ceil(count("*") / shard_size).alias("slices")
    )
    n_slices = col("slices")
    other_slice = col("other")
    own_slice = pmod(xxhash64("fingerprint"), n_slices)
    tile_id = least(own_slice, other_slice) * n_slices + greatest(
        own_slice, other_slice
    )
    return (
        shards.join(broadcast(slice_counts), "shard")
        .withColumn("other", explode(sequence(lit(0), n_slices - 1)))
        .filter((other_slice != own_slice) | (n_slices == 1))
        .select("shard", tile_id.alias("tile"), "fingerprint")
    )

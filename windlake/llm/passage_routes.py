"""Candidate generation: find the earlier passages that each passage must be compared with.

Documents are split into passages that overlap by the window size minus one word, so every window is
fully contained in exactly one passage. For each window that may occur in an earlier document, a
route links its passage to one reference passage with the same window hash. Routes are only
candidate pairs; matches are verified downstream.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from xxhash import xxh3_64_intdigest

from windlake.llm.frames import get_shuffle_partitions
from windlake.llm.tasks import split_batches_by_bytes, compute_rolling_hashes

_ROUTE_COLUMNS = ["doc_id", "passage", "reference_id", "reference_passage"]
_ROUTES_SCHEMA = ", ".join(f"{name} long" for name in _ROUTE_COLUMNS)
_BUCKET_PAYLOAD_SCHEMA = "bucket long, hashes binary, places binary, routes binary"
_SLICE_BYTES = 2 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20


def find_routes(texts_df: DataFrame, window_size: int, stride: int) -> DataFrame:
    """Return the distinct (`doc_id`, `passage`, `reference_id`, `reference_passage`) routes.

    `texts_df` must have a non-null `doc_id` and a binary `text`. Each window has `window_size`
    words, and passage n contains the `stride` windows starting at word n * stride.

    Windows are shuffled in packed binary payloads (about 9 bytes per window rather than one row
    each) to hash buckets whose count scales with the corpus. Duplicates within an input slice are
    routed before the shuffle, so a window shared by many documents emits only one hash per slice.
    A passage's windows are spread across buckets, so many buckets find the same route; a second
    shuffle deduplicates them.
    """
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(texts_df), total_bytes // _TEXT_BYTES_PER_BUCKET
    )

    def bucket_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            hashes, locations = _hash_windows(batch, window_size, stride)
            if len(hashes):
                routes, unresolved = _route_duplicate_windows(hashes, locations)
                yield _build_bucket_payloads(
                    hashes[unresolved], locations[:, unresolved], routes, num_buckets
                )

    def route_bucket(payloads: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(payloads["hashes"].to_pylist()), np.uint64)
        new_routes, _ = _route_duplicate_windows(
            hashes, _decompress_ints(payloads["places"], 2)
        )
        routes = np.hstack([new_routes, _decompress_ints(payloads["routes"], 4)])
        routes = routes[:, np.lexsort(routes[1::-1])]
        bucket_ids, partitions = _partition_by_hash(
            compute_rolling_hashes(routes[0].view(np.uint64), 1), num_buckets
        )
        compressed = pa.array(
            [_compress_ints(routes[:, indices]) for indices in partitions], pa.binary()
        )
        return pa.table({"bucket": bucket_ids, "routes": compressed})

    def merge_routes(payloads: pa.Table) -> pa.Table:
        return _deduplicate_routes(_decompress_ints(payloads["routes"], 4))

    windows_df = texts_df.select("doc_id", "text").mapInArrow(
        bucket_windows, _BUCKET_PAYLOAD_SCHEMA
    )
    routes_df = windows_df.groupBy("bucket").applyInArrow(
        route_bucket, "bucket long, routes binary"
    )
    return routes_df.groupBy("bucket").applyInArrow(merge_routes, _ROUTES_SCHEMA)


def _hash_windows(
    batch: pa.RecordBatch, window_size: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window hashes and their locations, one (doc id, passage) column per window."""
    words = [text.split() for text in batch["text"].to_pylist()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
    )
    row_indices = np.repeat(np.arange(len(words)), lengths)
    offsets = np.arange(len(word_hashes)) - (np.cumsum(lengths) - lengths)[row_indices]
    starts = np.flatnonzero(offsets + window_size <= lengths[row_indices])
    locations = np.stack(
        [batch["doc_id"].to_numpy()[row_indices[starts]], offsets[starts] // stride]
    )
    return compute_rolling_hashes(word_hashes, window_size)[starts], locations


def _route_duplicate_windows(
    hashes: np.ndarray, locations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Route each window to the first occurrence of its hash, if that is in an earlier document.

    Returns the distinct routes, one per column, and a mask of the windows that are still unresolved.
    """
    order = np.argsort(hashes)
    equals_next = np.diff(hashes[order]) == 0
    duplicates = order[np.append(equals_next, False) | np.append(False, equals_next)]
    duplicates = duplicates[
        np.lexsort(
            (locations[1, duplicates], locations[0, duplicates], hashes[duplicates])
        )
    ]
    dup_hashes = hashes[duplicates]
    dup_locations = locations[:, duplicates]
    first_locations = dup_locations[:, np.searchsorted(dup_hashes, dup_hashes)]
    is_routed = dup_locations[0] > first_locations[0]

    unresolved = np.ones(len(hashes), bool)
    unresolved[duplicates[is_routed]] = False
    unresolved[
        duplicates[1:][(np.diff(dup_hashes) == 0) & ~np.diff(dup_locations).any(axis=0)]
    ] = False
    routes = _deduplicate_routes(
        np.vstack([dup_locations[:, is_routed], first_locations[:, is_routed]])
    )
    return np.stack([column.to_numpy() for column in routes.columns]), unresolved


def _deduplicate_routes(routes: np.ndarray) -> pa.Table:
    table = pa.table(list(routes), _ROUTE_COLUMNS)
    return table.group_by(_ROUTE_COLUMNS, use_threads=False).aggregate([])


def _partition_by_hash(
    hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the non-empty bucket ids and, for each, the indices of its hashes in input order."""
    assignments = ((hashes >> 24) % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(assignments, kind="stable")
    bucket_ids, starts = np.unique(assignments[order], return_index=True)
    return bucket_ids.astype(np.int64), [
        order[a:b] for a, b in pairwise([*starts, len(order)])
    ]


def _build_bucket_payloads(
    hashes: np.ndarray, locations: np.ndarray, routes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack the windows into one row per bucket. The first row also holds the routes found so far."""
    bucket_ids, partitions = _partition_by_hash(hashes, num_buckets)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "hashes": [hashes[indices].tobytes() for indices in partitions],
            "places": [_compress_ints(locations[:, indices]) for indices in partitions],
            "routes": [_compress_ints(routes)] + [None] * (len(partitions) - 1),
        }
    )


def _compress_ints(values: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(values, prepend=0).tobytes(), 1)


def _decompress_ints(compressed: pa.ChunkedArray, num_rows: int) -> np.ndarray:
    delta_buffers = (
        zstandard.decompress(blob) for blob in compressed.drop_null().to_pylist()
    )
    arrays = [
        np.frombuffer(buffer, np.int64).reshape(num_rows, -1).cumsum(axis=1)
        for buffer in delta_buffers
    ]
    return np.hstack([np.zeros((num_rows, 0), np.int64), *arrays])

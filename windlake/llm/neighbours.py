"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Spark range-sorts the vectors along several Hilbert curves and splits each ordering into equal-size
blocks. Each query is scored against its own block and the adjacent blocks on every curve, and the
top results are merged. See Liao, Lopez and Leutenegger, "High Dimensional Similarity Search with
Space Filling Curves" (ICDE 2001).

The required search window depends on the data, so it is tuned empirically: a bounded sample of
queries is answered by brute force, and the smallest window that meets the target recall is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
)

from windlake.llm.frames import bounded_sample, stored
from windlake.llm.hilbert import Curves
from windlake.llm.tasks import build_and_probe
from windlake.operators.numbering import add_row_numbers
from windlake.sources.scratch import create_literal_df

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MAX_BLOCK_VALUES = 1 << 23
_SCORES_PER_STEP = 1 << 20

_Vectors = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours` found, the search `window` in rows per curve, and the measured `recall`."""

    neighbours: DataFrame
    window: int
    recall: float


def search_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    *,
    curves: int = 16,
    target_recall: float = 0.95,
    max_probes: int = 256,
    max_fit_rows: int = 4096,
    seed: int = 0,
) -> SearchResult:
    """Find the top `k` other rows by inner product for each row matching `is_query`.

    `vectors` must have `vec_id` and `embedding` columns. The neighbours have `query_id`, a 1-based
    `rank`, `vec_id` and the exact double-precision `score`; ties are broken by the smaller id. The
    curves are fitted on at most `max_fit_rows` vectors, and recall is measured on at most
    `max_probes` queries.

    Rows are dropped if the id is null or the vector is null, empty, all zeros, or contains a null
    or non-finite value. Shorter vectors are zero-padded. Duplicate ids keep the minimum vector.
    Other columns are ignored. The result is empty if there are no queries or no candidates.
    """
    valid_df = stored(_prepare_vectors(vectors, is_query), "vectors")
    dimensions, has_queries = valid_df.agg(
        F.max(size("embedding")), F.max("asks")
    ).first()
    if not has_queries:
        return SearchResult(
            create_literal_df(vectors.sparkSession, [], _RESULT_SCHEMA), 0, 1.0
        )

    # Fetch k + 1 results because each query also matches itself.
    read = partial(_read_vectors, dimensions=dimensions)
    top_k = partial(_score_top_k_pairs, count=k + 1)
    candidates_df, query_map_df = _cap_duplicate_vectors(valid_df, k + 1)
    _, sample = read(bounded_sample(candidates_df, max_fit_rows, "vec_id").toArrow())
    num_rows = candidates_df.count()
    index_df = _build_index(
        candidates_df, num_rows, Curves.fit(sample, curves, seed), dimensions
    )

    probes = read(
        bounded_sample(candidates_df.filter("asks"), max_probes, "vec_id").toArrow()
    )
    exact_df = candidates_df.mapInArrow(
        lambda rows: (top_k(read(r), probes) for r in rows), _PAIRS_SCHEMA
    )
    ground_truth_df = _top_k_per_query(exact_df, k + 1).filter("query_id != vec_id")
    block_size, radius, recall = _tune_search_window(
        index_df, ground_truth_df, target_recall, k + 1, _MAX_BLOCK_VALUES // dimensions
    )

    pairs_df = build_and_probe(
        _assign_blocks(index_df, num_rows, block_size, 0),
        _assign_blocks(index_df.filter("asks"), num_rows, block_size, radius),
        read,
        lambda candidates, queries: top_k(candidates, read(queries)),
        _PAIRS_SCHEMA,
    )
    matches_df = (
        _top_k_per_query(pairs_df, k + 1)
        .distinct()
        .withColumnRenamed("query_id", "leader")
    )
    ranked_df = _top_k_per_query(
        query_map_df.join(matches_df, "leader").filter("query_id != vec_id"), k
    )
    neighbours_df = ranked_df.select("query_id", "rank", "vec_id", "score")
    return SearchResult(
        neighbours_df, min(block_size * (2 * radius + 1), num_rows), recall
    )


def _prepare_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    valid_df = vectors.filter(is_valid).select(
        col("vec_id").cast("long"),
        "embedding",
        coalesce(is_query, lit(False)).alias("asks"),
    )
    return valid_df.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"), F.max("asks").alias("asks")
    )


def _cap_duplicate_vectors(
    vectors: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to index and a mapping from `query_id` to its representative (`leader`).

    Ties are broken by the smaller id, so only the first `count` identical vectors can appear in a
    result, and identical queries can share one search. This does not change the results, and it
    keeps heavily duplicated vectors from adding search cost.
    """
    copy_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    capped_df = stored(
        vectors.withColumn("copy", copy_number).filter(col("copy") <= count), "copies"
    )
    leaders_df = capped_df.filter("copy = 1").select(
        "embedding", col("vec_id").alias("leader")
    )
    query_map_df = vectors.filter("asks").join(leaders_df, "embedding")
    query_map_df = stored(
        query_map_df.select(col("vec_id").alias("query_id"), "leader"), "askers"
    )
    candidates_df = capped_df.join(
        query_map_df.select("leader").distinct(), col("vec_id") == col("leader"), "left"
    ).select("vec_id", "embedding", isnotnull("leader").alias("asks"))
    return stored(candidates_df, "members"), query_map_df


def _build_index(
    vectors: DataFrame, num_rows: int, curves: Curves, dimensions: int
) -> DataFrame:
    """Add a `places` column with the row's rank on each curve. Only ids and keys are sorted."""

    def compute_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, matrix = _read_vectors(batch, dimensions)
            for curve, keys in enumerate(curves.keys(matrix).T):
                curve_ids = np.full(len(ids), curve)
                yield pa.record_batch({"curve": curve_ids, "key": keys, "vec_id": ids})

    keys_df = stored(
        vectors.mapInArrow(compute_curve_keys, "curve long, key long, vec_id long"),
        "curve-keys",
    )
    numbered_df = add_row_numbers(
        keys_df, ["curve", "key", "vec_id"], "number", start=0
    )
    ranks = transform(
        sort_array(collect_list("number")), lambda row_number: row_number % num_rows
    )
    ranks_df = numbered_df.groupBy("vec_id").agg(ranks.alias("places"))
    return stored(vectors.join(ranks_df, "vec_id"), "curve-index")


def _tune_search_window(
    index_df: DataFrame,
    ground_truth_df: DataFrame,
    target_recall: float,
    min_block: int,
    max_block: int,
) -> tuple[int, int, float]:
    """Return a block size and radius (blocks per side) that meet the target, and their recall."""
    queries_df = index_df.select(
        col("vec_id").alias("query_id"), col("places").alias("origins")
    )
    # Safe to broadcast: the ground truth has at most k pairs per probe query.
    neighbours_df = broadcast(
        broadcast(ground_truth_df).join(index_df.select("vec_id", "places"), "vec_id")
    )
    pairs = (
        neighbours_df.join(queries_df, "query_id").select("origins", "places").toArrow()
    )
    if not pairs.num_rows:
        return min_block, 1, 1.0
    query_ranks, neighbour_ranks = (
        pc.list_flatten(c).to_numpy().reshape(len(c), -1) for c in pairs.columns
    )
    block_size, radius = min_block, 1
    while True:
        recall = (
            (
                np.abs(query_ranks // block_size - neighbour_ranks // block_size)
                <= radius
            )
            .any(axis=1)
            .mean()
        )
        if recall >= min(target_recall, 1.0):
            return block_size, radius, float(recall)
        if block_size < max_block:
            block_size += block_size // 16 + 1
        else:
            radius += radius // 16 + 1


def _assign_blocks(
    index_df: DataFrame, num_rows: int, block_size: int, radius: int
) -> DataFrame:
    """Replicate each row to all blocks within `radius` of its own on each curve, keyed by `group`."""
    last_block = (num_rows - 1) // block_size
    own_block = floor(col("place") / block_size)
    blocks = sequence(
        greatest(own_block - radius, lit(0)), least(own_block + radius, lit(last_block))
    )
    exploded_df = index_df.select(
        "vec_id", "embedding", posexplode("places").alias("curve", "place")
    )
    group_key = col("curve").cast("long") * (last_block + 1) + col("block")
    return exploded_df.withColumn("block", explode(blocks)).select(
        group_key.alias("group"), "vec_id", "embedding"
    )


def _top_k_per_query(pairs_df: DataFrame, count: int) -> DataFrame:
    """Keep the top `count` distinct matches per query. Spark prunes the rest before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = pairs_df.withColumn("rank", dense_rank().over(rank_window))
    return ranked_df.filter(col("rank") <= count)


def _read_vectors(rows: pa.Table | pa.RecordBatch, dimensions: int) -> _Vectors:
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return rows["vec_id"].to_numpy(), matrix


def _score_top_k_pairs(
    candidates: _Vectors, queries: _Vectors, count: int
) -> pa.RecordBatch:
    """Return the top `count` candidates for each query, with their scores.

    A matrix product shortlists the candidates. Its rounding error depends on row position, so the
    shortlist is rescored by summing in component order, giving a pair the same score in any block.
    """
    (ids, matrix), (query_ids, query_matrix) = candidates, queries
    count = min(count, len(ids))
    chunk_size = max(_SCORES_PER_STEP // len(ids), 1)
    tolerance = 1e-12 * np.abs(matrix).max() * np.abs(query_matrix).sum(axis=1)
    components = np.ascontiguousarray(matrix.T)
    batches = []
    for start in range(0, len(query_ids), chunk_size):
        chunk = slice(start, start + chunk_size)
        approx_scores = query_matrix[chunk] @ components
        threshold = (
            np.partition(approx_scores, -count, axis=1)[:, -count] - tolerance[chunk]
        )
        rows, columns = np.nonzero(approx_scores >= threshold[:, None])
        scores = np.zeros(len(rows))
        for query_values, candidate_values in zip(
            query_matrix[chunk].T, components, strict=True
        ):
            scores += query_values[rows] * candidate_values[columns]
        order = np.lexsort((ids[columns], -scores, rows))
        top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
        top_pairs = (
            query_ids[chunk][rows[top_indices]],
            ids[columns[top_indices]],
            scores[top_indices],
        )
        batches.append(
            pa.record_batch(list(top_pairs), names=["query_id", "vec_id", "score"])
        )
    return pa.concat_batches(batches)

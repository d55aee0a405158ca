import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, without_broadcasts
from tests.support import assert_rows_equal, collect_rows
from windlake.llm.near_duplicates import (
    SimHashConfig,
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from windlake.llm.vantage_trees import find_connected_components
from windlake.sources.scratch import create_literal_df


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 2, 1) if words else 0)
    shingles = (" ".join(words[start : start + 3]).encode() for start in starts)
    hashes = Counter(xxhash.xxh64(shingle, 42).intdigest() for shingle in shingles)
    bit_counts = [
        sum(count for h, count in hashes.items() if h >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > hashes.total())


def brute_force_components(points, labels, radius=2):
    """Propagate the minimum label across all pairs within Hamming `radius` until convergence."""
    left, right = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= radius)
    labels = np.array(labels)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
    return labels


@pytest.fixture(scope="module")
def points():
    """Generate singletons, many close pairs, a chain, and a dense cluster (a third of all points)."""
    rng = random.Random(0)

    def flip_bits(point, n_flips, bit_width=64):
        return point ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_flips))

    generated = [rng.getrandbits(64) for _ in range(1000)]
    generated += [flip_bits(point, rng.randint(1, 4)) for point in generated[:900]]
    for _ in range(100):
        generated.append(flip_bits(generated[-1], 2))
    generated += [
        flip_bits(generated[0], rng.randint(1, 5), bit_width=20) for _ in range(1300)
    ]
    return np.unique(np.array(generated, np.uint64))


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_vantage_tree_components_match_brute_force(points, radius):
    expected = brute_force_components(points, range(len(points)), radius)
    assert (find_connected_components(points, radius) == expected).all()


def test_clustering_preserves_edges_across_shards_and_tiles(spark, points):
    signed = points.view(np.int64)
    labels = brute_force_components(points, signed).tolist()
    cluster_sizes = Counter(labels)
    fingerprints = create_literal_df(
        spark, [[point] for point in signed.tolist()], "fingerprint long"
    )
    assert_rows_equal(
        cluster_fingerprints(
            fingerprints, SimHashConfig(shard_size=150, max_fit_rows=300)
        ),
        [
            row
            for row in zip(signed.tolist(), labels, strict=True)
            if cluster_sizes[row[1]] > 1
        ],
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [random_text(rng, size) for size in (1, 2, 3, 4, 50, 600, 900)]
    texts += [text.upper().replace(" ", "\t ") for text in texts] + [
        f"{texts[-1]} more",
        "É",
        "é",
    ]
    return [*enumerate(texts + texts[4:5] * 20), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    labels = brute_force_components(
        fingerprints, [np.inf if doc_id is None else doc_id for doc_id, _ in rows]
    )
    return [
        (doc_id, f"{fingerprint:016x}", None if label == np.inf else label)
        for (doc_id, _), fingerprint, label in zip(
            rows, fingerprints, labels, strict=True
        )
    ]


def test_assigns_fingerprint_and_min_id_of_connected_component(spark, rows, expected):
    assert_rows_equal(find_near_duplicate_groups(documents(spark, rows)), expected)


def test_keeps_exactly_one_row_per_group(spark, rows, expected):
    docs = documents(spark, rows)
    with without_broadcasts(spark):
        deduplicated = collect_rows(drop_near_duplicates(docs))
    assert set(deduplicated) <= set(collect_rows(docs))
    representatives = {row for row in expected if row[0] == row[2]}
    assert Counter(row[0] for row in deduplicated) == Counter(
        doc_id for doc_id, *_ in representatives
    )

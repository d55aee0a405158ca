import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    random_text,
    without_broadcasts,
)
from tests.support import assert_rows_equal, collect_rows
from windlake.llm.corpus import plan_default_mix
from windlake.llm.mixing import plan_mix
from windlake.sources.scratch import create_literal_df

SCHEMA = "doc_id long, text string, source string"
SIZES = {"B": 100, "a": 1000, "b": 3000, "é": 2900, None: 3000}
# With weights 5, 2, 1, 5, 2 and a 15,000-word budget, B, a and é are capped at twice their size.
TARGETS = {"B": 200, "a": 2000, "b": 7000 / 3, "é": 5800, None: 14000 / 3}


@pytest.fixture(scope="module")
def rows():
    rng, generated = random.Random(0), []
    for source, remaining in SIZES.items():
        while remaining:
            size = min(remaining, rng.randint(1, 60))
            generated.append(
                (len(generated), random_text(rng, size).replace(" ", " \n", 1), source)
            )
            remaining -= size
    return [*generated, (-1, None, "a"), (-2, " ", None)]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_default_mix(documents(spark, rows, SCHEMA))


def test_allocates_exact_capped_share_per_source_in_key_order(mix):
    expected = []
    budgets = {source: round(target) for source, target in TARGETS.items()}
    remainders = {source: budget % SIZES[source] for source, budget in budgets.items()}
    for row in sorted(mix.sizes.collect(), key=lambda row: row.key):
        partial_epoch_words = min(row.size, remainders[row.source])
        remainders[row.source] -= partial_epoch_words
        allocated = (
            budgets[row.source] // SIZES[row.source] * row.size + partial_epoch_words
        )
        target = pytest.approx(TARGETS[row.source])
        expected.append(
            (row.doc_id, row.size, SIZES[row.source], target, allocated, row.source)
        )
    assert sorted(collect_rows(mix.allocation())) == sorted(expected)


def test_mixed_word_counts_match_allocation(spark, rows, mix):
    docs = documents(spark, rows, SCHEMA)
    mixed = mix.apply(docs)
    texts = {row[0]: row[1] for row in rows}
    word_counts = Counter()
    assert mixed.columns == [*docs.columns, "epoch", "n_words"]
    assert_no_python_udfs(mixed)
    for row in mixed.collect():
        assert (
            texts[row.doc_id].startswith(row.text)
            and len(row.text.split()) == row.n_words
        )
        assert row["size"] == "extra" and row.epoch in (0, 1)
        word_counts[row.doc_id] += row.n_words
    assert word_counts == dict(
        collect_rows(mix.allocation().filter("taken > 0"), "doc_id", "taken")
    )


def test_allocation_is_independent_of_row_order_and_partitioning(spark, rows, mix):
    with without_broadcasts(spark):
        repartitioned_mix = plan_default_mix(
            documents(spark, rows[::-1], SCHEMA).repartition(5)
        )
        assert_rows_equal(
            repartitioned_mix.allocation(), collect_rows(mix.allocation())
        )


def test_duplicate_rows_are_truncated_equally_and_unweighted_sources_get_zero(spark):
    rows = (
        [(1, "a b c d", "s")] * 3
        + [(2, None, "empty")]
        + [(*row, "odd") for row in EDGE_CASE_ROWS]
    )
    weights = create_literal_df(
        spark, [("s", 1), ("empty", 1)], "source string, weight int"
    )
    total_words = sum(len((text or "").encode().split()) for _, text, _ in rows)
    mix = plan_mix(
        documents(spark, rows, SCHEMA), weights, budget_share=19 / total_words
    )
    expected = [(1, 6)] * 3 + [(doc_id, 0) for doc_id, *_ in rows[3:]]
    assert_rows_equal(mix.allocation().select("doc_id", "taken"), expected)

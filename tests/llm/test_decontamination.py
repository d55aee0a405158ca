"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random

import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    without_broadcasts,
)
from tests.support import assert_rows_equal, collect_rows
from windlake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contamination,
    find_matching_windows,
)

ITEM_TEMPLATE = "{} drove {} {} to visit {}, and then {} turned around, so how far has {} gone in total?"
ITEM = ITEM_TEMPLATE.format("Maria", 12, "km", "Omar", "Maria", "Maria")
ITEMS = [
    (1, ITEM),
    (5, ITEM),
    (2, "name the largest moon of saturn"),
    (3, "what is 12 + 7 * 3 - 8 + 19 * 4"),
    (4, "too short"),
    (6, None),
    (7, ""),
    (None, "an item that has lost its identifier"),
]
VERBATIM = {
    f"Some words before. {ITEM} And after.": 1,
    ITEM.upper(): 1,
    ITEM.lower().replace(" ", " |\n"): 1,
    f"{LONG_TEXT} {ITEM} {ITEM}": 1,
    "Quiz: Name the largest moon of Saturn!": 2,
    "what is 12 + 7 * 3 - 8 + 19 * 4": 3,
    "an item that has lost its identifier": None,
}
REPARAMETERISED = [
    ITEM_TEMPLATE.format("Chen", "7.5", "miles", "Ingrid", "Chen", "Chen"),
    ITEM_TEMPLATE.format("Maria", "forty", "metres", "Omar", "Maria", "Maria").upper(),
]
CLEAN = [
    ITEM_TEMPLATE.format("Chen", 3, "miles", "Ingrid", "Ingrid", "Pavel"),
    "Maria drove 12 km to visit Omar, and then it began to rain on all the hills around.",
    "what is 1 + 2 * 3 - 4 + 5 * 6",
    "too short",
    "name the largest",
    "moon of saturn",
]


@pytest.fixture
def benchmark(spark):
    return documents(spark, ITEMS, "item_id long, text string")


def test_flags_only_verbatim_copies_and_consistent_template_variants(spark, benchmark):
    texts = [*VERBATIM, *REPARAMETERISED, *CLEAN]
    flags = flag_contamination(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), benchmark
    )
    expected = [(True, 1, item_id, 1.0, False) for item_id in VERBATIM.values()]
    expected += [(True, 1, 1, 1.0, True)] * len(REPARAMETERISED)
    expected += [(False, 0, None, 0.0, False)] * (len(CLEAN) + len(EDGE_CASE_ROWS))
    ids = [*range(len(texts)), *(doc_id for doc_id, _ in EDGE_CASE_ROWS)]
    assert_rows_equal(
        flags, [(doc_id, *row) for doc_id, row in zip(ids, expected, strict=True)]
    )


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark, benchmark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (9006, ITEM), (9006, ITEM), (None, ITEM)])
    with without_broadcasts(spark):
        assert_rows_equal(
            drop_contaminated(docs, benchmark),
            collect_rows(documents(spark, EDGE_CASE_ROWS)),
        )


def test_common_phrase_yields_no_candidate_pairs_but_counts_towards_coverage(spark):
    rng = random.Random(0)
    phrase = "which of the following statements is true about the"
    suffixes = [random_text(rng, 11) for _ in range(200)]
    items = [(n or None, f"{phrase} {suffix}") for n, suffix in enumerate(suffixes)]
    benchmark = documents(spark, items, "item_id long, text string")

    def get_prefix(item_index: int, n_words: int) -> str:
        return " ".join(items[item_index][1].split()[:n_words])

    clean_rows = [(n, f"{phrase} weather {n}") for n in range(300)]
    docs = documents(
        spark, [*clean_rows, (None, get_prefix(0, 20)), (501, get_prefix(7, 13))]
    )
    docs = docs.union(documents(spark, [(502, get_prefix(8, 12))]))

    pairs = (
        find_matching_windows(docs, benchmark, MatchConfig())
        .select("doc_id", "item.id")
        .distinct()
    )
    assert_rows_equal(pairs, [(None, None), (501, 7), (502, 8)])
    flagged = flag_contamination(docs, benchmark).filter("contaminated")
    expected = [(None, 1, None, 1.0), (501, 1, 7, 13 / 20)]
    assert_rows_equal(
        flagged.select("doc_id", "n_items", "item_id", "coverage"), expected
    )


def test_handles_empty_tables(spark, benchmark):
    assert flag_contamination(documents(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(documents(spark, [(1, ITEM)]), benchmark.limit(0)).count()
        == 1
    )

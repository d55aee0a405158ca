import random
from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, without_broadcasts
from windlake.llm.substrings import ShardingConfig, remove_repeated_spans
from windlake.llm.suffix_automaton import SuffixAutomaton


def brute_force_removed_positions(texts, width):
    """For each (id, words), return the positions in any window that also occurs under a lower id."""
    min_id_by_window = {}
    for doc_id, words in sorted(text for text in texts if text[0] is not None):
        for start in range(len(words) - width + 1):
            min_id_by_window.setdefault(tuple(words[start : start + width]), doc_id)
    return [
        {
            position
            for start in range(len(words) - width + 1)
            if doc_id is not None
            and min_id_by_window[tuple(words[start : start + width])] < doc_id
            for position in range(start, start + width)
        }
        for doc_id, words in texts
    ]


def assert_matches_brute_force(result, rows, width):
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    expected = Counter(
        (
            doc_id,
            len(words),
            len(removed),
            tuple(w for n, w in enumerate(words) if n not in removed),
        )
        for (doc_id, words), removed in zip(
            texts, brute_force_removed_positions(texts, width), strict=True
        )
    )
    assert expected == Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in result
    )


@pytest.mark.parametrize("seed", range(10))
def test_automaton_matches_only_within_individual_lower_id_texts(seed):
    rng, width = random.Random(seed), 3 + seed % 5
    doc_ids = rng.choices(range(-3, 9), k=15)
    texts = [
        (doc_id, rng.choices([b"a", b"b"], k=rng.randrange(30))) for doc_id in doc_ids
    ]
    automaton = SuffixAutomaton(texts)
    for (doc_id, words), removed in zip(
        texts, brute_force_removed_positions(texts, width), strict=True
    ):
        spans = automaton.spans(words, doc_id, width)
        assert [position for span in spans for position in range(*span)] == sorted(
            removed
        )


def test_matches_brute_force_with_small_shards_small_tasks_and_shuffle_joins(spark):
    rng, texts = random.Random(0), []
    boilerplate = random_text(rng, 20)
    for _ in range(150):
        parts = [
            random_text(rng, rng.randrange(40)),
            boilerplate * (rng.random() < 0.4),
            "la " * 7,
        ]
        for source in rng.sample(texts, min(len(texts), 2)):
            start = rng.randrange(40)
            parts.append(" ".join(source.split()[start : start + rng.randrange(3, 25)]))
        texts.append("\n".join(rng.sample(parts, len(parts))))
    rows = list(zip(rng.choices(range(-50, 300), k=len(texts)), texts, strict=True))
    sharding = ShardingConfig(
        passage_words=8, shard_passages=10, broadcast_shards=2, visits_per_task=9
    )
    with without_broadcasts(spark):
        result = remove_repeated_spans(documents(spark, rows), 5, sharding).collect()
    assert_matches_brute_force(result, rows, 5)


def test_handles_edge_case_rows_and_exact_length_threshold(spark):
    words = [f"w{number}" for number in range(13)]
    span_text = " ".join(words)
    rows = [
        (1, f"{span_text} {span_text}"),
        (1, span_text),
        (2, f" before\t{span_text.replace(' ', '\r\n')}  after\n"),
        (3, " ".join(words[:12])),
        (4, span_text.upper()),
        (None, span_text),
        *EDGE_CASE_ROWS,
        *((doc_id + 100, text) for doc_id, text in EDGE_CASE_ROWS[:5] * 2),
    ]
    result = remove_repeated_spans(documents(spark, rows)).collect()
    assert_matches_brute_force(result, rows, 13)
    by_id = {row.doc_id: (row.text, list(map(tuple, row.spans))) for row in result}
    assert by_id[2] == (" before\tafter\n", [(1, 14)])
    assert by_id[9104] == ("", [(0, 40_000)])
    assert by_id[9101] == (None, [])


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()

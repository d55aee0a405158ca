"""Tests for toxicity classification. The toxic words are synthetic nonsense words."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_rows_equal, collect_rows
from windlake.llm.logistic import WordCounts, fit_logistic
from windlake.llm.toxicity import (
    drop_category,
    fit_chain,
    predict_out_of_fold,
    score_categories,
)
from windlake.sources.scratch import create_literal_df

CATEGORIES = ["insult", "threat", "unseen", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, unseen int, toxic int"
TOXIC_WORDS = (["blorgh", "Snarfle!", "GRUMPO"], ["zapzor", "krunch,"])


def generate_labelled_docs(seed, count):
    rng, docs, labels = random.Random(seed), [], []
    for doc_id in range(count):
        words = random_text(rng, rng.randint(5, 200)).split()
        category_flags = [int(rng.random() < 0.2) for _ in TOXIC_WORDS]
        for present, category_words in zip(category_flags, TOXIC_WORDS, strict=True):
            words += rng.choices(category_words, k=3 * present)
        rng.shuffle(words)
        docs.append((doc_id, " ".join(words)))
        labels.append((doc_id, *category_flags, 0, max(category_flags)))
    return docs, labels


@pytest.fixture(scope="module")
def chain(spark):
    docs, labels = generate_labelled_docs(0, 700)
    edge_case_labels = [(doc_id, 0, None, None, 0) for doc_id, _ in EDGE_CASE_ROWS] + [
        (12345, 1, 1, 1, 1)
    ]
    labels_df = create_literal_df(
        spark, labels + labels[:50] + edge_case_labels, LABELS_SCHEMA
    )
    return fit_chain(
        documents(spark, docs + EDGE_CASE_ROWS), labels_df, CATEGORIES, max_rows=500
    )


def test_predicts_categories_of_held_out_documents(spark, chain):
    docs, labels = generate_labelled_docs(1, 300)
    scores = np.array(
        sorted(collect_rows(score_categories(documents(spark, docs), chain)))
    )
    assert ((scores[:, 1:] >= 0.5) == np.array(labels)[:, 1:]).mean(
        axis=0
    ).min() >= 0.99


def test_chained_model_uses_earlier_categories_as_features(chain):
    *_, insult_weight, threat_weight, unseen_weight = chain.models[
        "toxic"
    ].dense_weights
    assert insult_weight > 0 and threat_weight > 0
    assert unseen_weight == 0 and chain.models["unseen"] is None


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, chain):
    toxic_suffix_row = (
        1,
        random_text(random.Random(2), 5000) + " blorgh grumpo snarfle" * 5,
    )
    filtered_df = drop_category(
        documents(spark, [*EDGE_CASE_ROWS, toxic_suffix_row]), chain, "toxic"
    )
    assert_rows_equal(filtered_df, collect_rows(documents(spark, EDGE_CASE_ROWS)))
    assert drop_category(documents(spark, []), chain, "toxic").isEmpty()


def test_scores_are_zero_without_training_labels(spark):
    chain = fit_chain(
        documents(spark, []), create_literal_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert_rows_equal(
        score_categories(documents(spark, [(1, "blorgh")]), chain), [(1, 0, 0, 0, 0)]
    )


def test_training_sample_is_capped_at_max_entries(spark):
    docs, labels = generate_labelled_docs(3, 200)
    labels_df = create_literal_df(spark, labels, LABELS_SCHEMA)
    with patch("windlake.llm.toxicity.fit_logistic", wraps=fit_logistic) as fit_spy:
        fit_chain(documents(spark, docs), labels_df, ["toxic"], max_entries=5000)
    assert 4500 < len(fit_spy.call_args.args[0].features) <= 5000


def test_out_of_fold_predictions_do_not_leak_labels():
    rows = np.arange(400)
    fold_ids, positive = rows % 4, rows < 100
    # The positive rows in each fold contain a word unique to that fold.
    word_counts = WordCounts(rows[positive], fold_ids[positive], np.ones(100))
    dense_features = np.ones((400, 1))
    in_sample = fit_logistic(
        word_counts, dense_features, positive, ~positive
    ).probabilities(word_counts, dense_features)
    assert in_sample[positive].min() > 0.9
    assert (
        predict_out_of_fold(
            word_counts, dense_features, positive, ~positive, fold_ids
        ).max()
        < 0.1
    )

import random

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_rows_equal, collect_rows
from windlake.llm.byte_network import WINDOW_BYTES, ByteNetwork
from windlake.llm.language import fit_language_model, identify_language

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {"aa": "ta ri mo ne su", "bb": "ti ro me nu sa", "cc": "жи ла до ку не"}


def generate_docs(seed, doc_counts):
    rng = random.Random(seed)
    languages = [
        language for language, count in doc_counts.items() for _ in range(count)
    ]
    return [
        (doc_id, random_text(rng, rng.randint(3, 150), SYLLABLES[language]), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_docs(0, {"aa": 900, "bb": 90, "cc": 10})
    invalid_rows = [
        (1, None, "zz"),
        (2, "123", "zz"),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    return fit_language_model(
        documents(spark, rows + invalid_rows, SCHEMA), max_rows=200, steps=80
    )


def test_identifies_held_out_texts_including_rare_language(spark, model):
    rows = generate_docs(1, dict.fromkeys(SYLLABLES, 50))
    predictions = identify_language(documents(spark, rows, SCHEMA), model)
    assert model.languages == ["aa", "bb", "cc"]
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred"),
        [(n, language) for n, _, language in rows],
    )


def test_prediction_uses_full_text(model):
    rng = random.Random(2)
    text = (
        random_text(rng, 2000, SYLLABLES["aa"])
        + " "
        + random_text(rng, 6000, SYLLABLES["bb"])
    )
    assert model.predict(text.encode()) == ("bb", pytest.approx(0.75, abs=0.03))


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 34 😀")]
    predictions = collect_rows(identify_language(documents(spark, rows), model))
    assert [doc_id for doc_id, *_ in predictions] == [doc_id for doc_id, _ in rows]
    for (_, text), (_, language, score) in zip(rows, predictions, strict=True):
        assert (
            (language == "und")
            == (score == 0)
            == (not any(map(str.isalpha, text or "")))
        )
        assert 0 <= score <= 1


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [], SCHEMA)
    model = fit_language_model(empty_df)
    assert_rows_equal(
        identify_language(documents(spark, [(1, "tari")]), model), [(1, "und", 0.0)]
    )
    assert identify_language(empty_df, model).isEmpty()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, rng)
    for name, weights in vars(network).items():
        setattr(network, name, weights.astype(float))
    windows = rng.integers(256, size=(6, WINDOW_BYTES))
    classes = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()

    for weights, gradient in zip(
        network.weights, network.gradients(windows, classes), strict=True
    ):
        loss_before = compute_loss()
        weights += 1e-7 * gradient
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )

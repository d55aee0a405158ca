"""Multi-label toxicity classification with a chain of linear classifiers.

Each classifier takes the text features and the probabilities of the preceding categories as input.
During training these probabilities are out-of-fold predictions, so later classifiers learn how
reliable earlier ones are on unseen texts. See Read et al., "Classifier Chains for Multi-label
Classification" (2011).
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, broadcast, coalesce, col, floor, lit
from xxhash import xxh32_intdigest

from windlake.llm.frames import bounded_sample, stored, uniform_hash
from windlake.llm.logistic import (
    FEATURE_BITS,
    LinearModel,
    WordCounts,
    fit_logistic,
    sigmoid,
)
from windlake.llm.tasks import WORD_CACHE_SIZE, map_text

_LETTERS = re.compile(r"[^\W\d_]+")
_STEM_LENGTH = 4
_NUM_STYLE_FEATURES = 3
_FEATURES_TYPE = "features array<int>, values array<float>, style array<double>"

_Features = tuple[np.ndarray, np.ndarray, list[float]]


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in chain order; None for a category with no positive examples."""

    models: dict[str, LinearModel | None]

    def probabilities(self) -> Column:
        """Return an array of category probabilities for the full `text`; 0 if it has no letters."""
        models = list(self.models.values())

        def make_predictor() -> Callable[[bytes], list[float]]:
            featurize = _make_featurizer()
            weight_tables = [
                model.weight_table() if model else None for model in models
            ]

            def predict(text: bytes) -> list[float]:
                indices, values, dense_features = featurize(text)
                for model, weights in zip(models, weight_tables, strict=True):
                    if model and len(indices):
                        logit = (
                            weights[indices] @ values
                            + model.dense_weights @ dense_features
                        )
                        dense_features.append(float(sigmoid(logit)))
                    else:
                        dense_features.append(0.0)
                return dense_features[_NUM_STYLE_FEATURES:]

            return predict

        return map_text("array<double>", make_predictor)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 4,
    max_rows: int = 10_000,
    max_entries: int = 1 << 23,
) -> ClassifierChain:
    """Train a classifier chain on a sample of at most `max_rows` labelled documents.

    Documents are never truncated. If they are very long, fewer are sampled, so that the sample has
    at most `max_entries` nonzero word counts. Without labelled rows every category scores 0.

    `labels` has `doc_id` and a 0/1 column per category. A null label excludes the document from
    training for that category, conflicting labels resolve to 1, and null ids never match. For
    duplicate ids the lexicographically smallest text is used. Identical texts share a fold.
    """
    sample = _collect_within_budget(
        _sample_examples(docs, labels, categories, folds, max_rows), max_entries
    )
    word_counts = WordCounts(
        pc.list_parent_indices(sample["features"]).to_numpy().astype(np.int32),
        pc.list_flatten(sample["features"]).to_numpy(),
        pc.list_flatten(sample["values"]).to_numpy(),
    )
    dense_features = (
        pc.list_flatten(sample["style"]).to_numpy().reshape(-1, _NUM_STYLE_FEATURES)
    )
    label_matrix = (
        pc.list_flatten(sample["truths"]).to_numpy().reshape(-1, len(categories))
    )
    fold_ids = sample["fold"].to_numpy()

    models: dict[str, LinearModel | None] = {}
    for category, category_labels in zip(categories, label_matrix.T, strict=True):
        positive = category_labels == 1
        negative = category_labels == 0
        model = (
            fit_logistic(word_counts, dense_features, positive, negative)
            if positive.any()
            else None
        )
        models[category] = model
        oof_predictions = np.zeros(len(dense_features))
        if model and category != categories[-1]:
            oof_predictions = predict_out_of_fold(
                word_counts, dense_features, positive, negative, fold_ids
            )
        dense_features = np.column_stack([dense_features, oof_predictions])
    return ClassifierChain(models)


def predict_out_of_fold(
    word_counts: WordCounts,
    dense_features: np.ndarray,
    positive: np.ndarray,
    negative: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each row with a model fitted on all other folds."""
    probabilities = np.zeros(len(dense_features))
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        model = fit_logistic(
            word_counts, dense_features, positive & ~held_out, negative & ~held_out
        )
        probabilities[held_out] = model.probabilities(word_counts, dense_features)[
            held_out
        ]
    return probabilities


def score_categories(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return `doc_id` and a `p_<category>` column per category for each row, without a shuffle.

    Null and empty texts score 0, as does a category without positive examples. Rows with null or
    duplicate ids are scored like any other, long texts are not truncated, other columns are
    ignored, and an empty input returns no rows.
    """
    scored_df = docs.select("doc_id", chain.probabilities().alias("p"))
    columns = (
        col("p")[index].alias(f"p_{name}") for index, name in enumerate(chain.models)
    )
    return scored_df.select("doc_id", *columns)


def drop_category(
    docs: DataFrame, chain: ClassifierChain, category: str, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold` for `category`, with all columns unchanged."""
    return docs.filter(
        chain.probabilities()[list(chain.models).index(category)] < threshold
    )


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int,
    max_rows: int,
) -> DataFrame:
    label_array = array(
        *(coalesce(F.max(col(c).cast("int")), lit(-1)) for c in categories)
    )
    labelled_df = (
        labels.groupBy("doc_id")
        .agg(label_array.alias("truths"))
        .filter(array_max("truths") >= 0)
    )
    matched_df = labelled_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_df = broadcast(bounded_sample(matched_df, max_rows, "doc_id"))
    texts_df = (
        docs.select("doc_id", "text")
        .join(sampled_df, "doc_id")
        .groupBy("doc_id", "truths")
        .agg(F.min("text").alias("text"))
    )
    featurized_df = texts_df.select(
        "doc_id",
        "truths",
        floor(uniform_hash("text") * folds).alias("fold"),
        map_text(_FEATURES_TYPE, _make_featurizer).alias("read"),
    )
    return stored(
        featurized_df.select("doc_id", "truths", "fold", "read.*"), "examples"
    )


def _collect_within_budget(examples: DataFrame, max_entries: int) -> pa.Table:
    """Collect as many examples, in sampling order, as fit within `max_entries` feature entries."""
    sizes_by_hash = sorted(
        examples.select(uniform_hash("doc_id"), F.size("features")).collect()
    )
    n_within_budget = np.searchsorted(
        np.cumsum([size for _, size in sizes_by_hash]), max_entries, side="right"
    )
    hash_cutoff = (
        sizes_by_hash[n_within_budget][0]
        if n_within_budget < len(sizes_by_hash)
        else 1.0
    )
    return (
        examples.filter(uniform_hash("doc_id") < hash_cutoff)
        .toArrow()
        .sort_by("doc_id")
    )


def _make_featurizer() -> Callable[[bytes], _Features]:
    """Return a function that extracts the sparse and style features of a text.

    The sparse features are log-scaled counts of hashed words and stems. The style features are a
    bias term, the log word count and lexical diversity.
    """
    hash_word = lru_cache(WORD_CACHE_SIZE)(_hash_word_and_stem)

    def featurize(text: bytes) -> _Features:
        words = _LETTERS.findall(text.decode(errors="replace").lower())
        hashes = np.fromiter(map(hash_word, words), np.uint64, len(words)).view(
            np.uint32
        )
        indices, counts = np.unique(hashes >> (32 - FEATURE_BITS), return_counts=True)
        style_features = [4.0, np.log1p(len(words)), len(indices) / max(len(words), 1)]
        return (
            indices.astype(np.int32),
            np.log1p(counts).astype(np.float32),
            style_features,
        )

    return featurize


def _hash_word_and_stem(word: str) -> int:
    stem = word[:_STEM_LENGTH]
    return xxh32_intdigest(word.encode()) << 32 | xxh32_intdigest(stem.encode(), seed=1)

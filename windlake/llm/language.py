"""Language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
)

from windlake.llm.byte_network import (
    WINDOW_BYTES,
    ByteNetwork,
    to_byte_windows,
    train_network,
)
from windlake.llm.frames import broadcast_if_small, stored, text_bytes, uniform_hash
from windlake.llm.tasks import map_text

UNDETERMINED = "und"

_PASSAGE_BYTES = 8 * WINDOW_BYTES
# Small enough to keep the convolution activations in the CPU cache.
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier. `network` is None if there was no training data."""

    languages: list[str]
    network: ByteNetwork | None

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the language with the highest mean probability over all windows, and that mean."""
        if not (self.network and text):
            return UNDETERMINED, 0.0
        windows = to_byte_windows(text.lower())
        window_lengths = np.minimum(
            len(text) - WINDOW_BYTES * np.arange(len(windows)), WINDOW_BYTES
        )
        scores = np.zeros(len(self.languages))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            scores += window_lengths[batch] @ self.network.probabilities(windows[batch])
        return self.languages[scores.argmax()], float(scores.max() / scores.sum())


def fit_language_model(
    labelled_docs: DataFrame, *, max_rows: int = 20_000, steps: int = 600, seed: int = 0
) -> LanguageModel:
    """Train on one passage from each of at most `max_rows` texts, using only `text` and `lang`.

    The sample is stratified with an equal quota per language, and each passage starts at a
    hash-derived offset. Rows with a null language or no letters are excluded, and duplicates count
    once.
    """
    df = labelled_docs.select("text", col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    lang_counts = stored(df.groupBy("lang").count(), "language-sizes")
    quota = max_rows / max(lang_counts.count(), 1)
    max_offset = greatest(octet_length("text") - _PASSAGE_BYTES, lit(0))
    passage = substring(
        text_bytes(), pmod(F.hash("text"), max_offset + 1) + 1, _PASSAGE_BYTES
    )
    sample = (
        df.join(broadcast_if_small(lang_counts), "lang")
        .withColumn("turn", uniform_hash("text") * col("count"))
        .filter((col("turn") < quota) & _has_letter())
        .select("turn", "lang", passage.alias("passage"))
        .distinct()
        .orderBy("turn", "lang", "passage")
        .limit(max_rows)
    )
    passages: dict[str, list[bytes]] = {}
    for row in sample.collect():
        passages.setdefault(row.lang, []).append(bytes(row.passage).lower())
    languages = sorted(passages)
    by_class = [passages[language] for language in languages]
    return LanguageModel(
        languages, train_network(by_class, steps, seed) if languages else None
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` in [0, 1] for each input row, without a shuffle.

    Predictions use the full text and nothing else. Texts that are null or have no letters get `und`
    with score 0, as do all texts if the model has no languages. Ties go to the first language by
    name. Rows with null or duplicate ids get no special handling, other columns are ignored, and
    empty input returns no rows.
    """
    prediction = map_text("lang string, score double", lambda: model.predict)
    return docs.select(
        "doc_id", _has_letter().alias("readable"), prediction.alias("guess")
    ).select(
        "doc_id",
        when(col("readable"), col("guess.lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(col("readable"), col("guess.score")).otherwise(0.0).alias("score"),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")

"""Corpus table readers and default settings for the built-in jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from windlake.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from windlake.llm.toxicity import ClassifierChain, fit_chain

TOXIC = "toxic"
TOXICITY_THRESHOLD = 0.5
PSEUDONYM_KEY_SETTING = "spark.windlake.llm.pseudonymSecret"

_DEMO_PSEUDONYM_KEY = "a public key for trial runs"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Corpus:
    """Reads corpus tables on demand from `<folder>/<table>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) `quality` and `toxic` labels by `doc_id`, for a subset of documents."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items (`item_id`, `text`) that must be excluded from training data."""
        return self._read("benchmark")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors, with columns `vec_id` and `embedding`."""
        return self._read("embeddings")

    def toxicity_chain(self) -> ClassifierChain:
        """Fit a classifier chain on the two labels: low quality first, then toxicity."""
        labels = self.labels.select(
            "doc_id", (1 - col("quality")).alias("low_quality"), TOXIC
        )
        return fit_chain(self.documents, labels, ["low_quality", TOXIC])

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with cyclic source weights 5, 2, 1, a 150% word budget and at most two epochs."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budget_share=1.5, max_epochs=2
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonym key, or log a warning and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return key or _DEMO_PSEUDONYM_KEY

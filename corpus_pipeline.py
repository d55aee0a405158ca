"""Five-stage pipeline that turns raw documents into a training data mix.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. Empty input yields empty output, texts of any
length are processed in full, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from windlake.llm.corpus import (
    TOXIC,
    TOXICITY_THRESHOLD,
    Corpus,
    get_pseudonym_key,
    plan_default_mix,
)
from windlake.llm.decontamination import drop_contaminated
from windlake.llm.frames import stored
from windlake.llm.near_duplicates import SimHashConfig, drop_near_duplicates
from windlake.llm.pseudonyms import pseudonymize
from windlake.llm.toxicity import drop_category


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier chain trained on the labels in `sf_dir`.

    Null and empty texts are kept.
    """
    return drop_category(
        docs, Corpus(spark, sf_dir).toxicity_chain(), TOXIC, TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate the documents, keeping one row with the lowest id per near-duplicate group.

    Texts without words form a single group.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in the text with pseudonyms. All rows are kept and null texts remain null."""
    return _recompute_n_chars(pseudonymize(docs, get_pseudonym_key(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, drop and truncate rows to meet each source's target, and set `epoch` and `n_words`.

    Rows without words are dropped, and a null source is treated as a separate source.
    """
    return _recompute_n_chars(plan_default_mix(docs).apply(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing and reading back each stage's output."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))

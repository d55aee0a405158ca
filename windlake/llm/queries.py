"""Queries that run each corpus operator on the full tables in a data directory; see `Corpus`."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
)

from windlake.errors import ConfigurationError
from windlake.llm.corpus import (
    TOXIC,
    TOXICITY_THRESHOLD,
    Corpus,
    get_pseudonym_key,
    plan_default_mix,
)
from windlake.llm.decontamination import flag_contamination
from windlake.llm.frames import WORD_PATTERN
from windlake.llm.language import fit_language_model, identify_language
from windlake.llm.near_duplicates import find_near_duplicate_groups
from windlake.llm.neighbours import search_neighbours
from windlake.llm.pseudonyms import pseudonym_report
from windlake.llm.substrings import remove_repeated_spans
from windlake.llm.token_counts import count_tokens
from windlake.llm.toxicity import score_categories
from windlake.llm.vocabularies import read_vocabulary

_DEFAULT_VOCABULARY = "piece_bpe_32k.model"

log = logging.getLogger(__name__)


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the words and greedily matched subword tokens in each document.

    `vocabulary` is the path to a tokenizer file. Defaults to `$TOKENIZER_DIR/piece_bpe_32k.model`.
    """
    if not vocabulary and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError("Name a vocabulary file or set TOKENIZER_DIR")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    return count_tokens(Corpus(spark, data_dir).documents, read_vocabulary(path))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's classifier-chain category probabilities and `toxic` rejection flag."""
    corpus = Corpus(spark, data_dir)
    scores = score_categories(corpus.documents, corpus.toxicity_chain())
    return scores.withColumn(TOXIC, col(f"p_{TOXIC}") >= TOXICITY_THRESHOLD)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% `held_out` split is excluded from training."""
    docs = Corpus(spark, data_dir).documents
    hash_bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    is_held_out = hash_bucket.eqNullSafe(2)
    predictions = identify_language(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    corpus = Corpus(spark, data_dir)
    return flag_contamination(corpus.documents, corpus.benchmark)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    result = search_neighbours(
        Corpus(spark, data_dir).embeddings, col("vec_id") % 20 == 0, 20
    )
    log.info("Windows of %d rows reach a recall of %.3f", result.window, result.recall)
    return result.neighbours.orderBy("query_id", "rank")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words allocated to each document in the default data mix."""
    return plan_default_mix(Corpus(spark, data_dir).documents).allocation()


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and its replacement counts by PII type."""
    return pseudonym_report(Corpus(spark, data_dir).documents, get_pseudonym_key(spark))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component.

    Documents are connected if their hashes are within a Hamming distance of 2.
    """
    return find_near_duplicate_groups(Corpus(spark, data_dir).documents)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents; return word counts and a text digest."""
    deduplicated_df = remove_repeated_spans(
        Corpus(spark, data_dir).documents, min_words=13
    )
    words = regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0)
    digest = sha2(array_join(words, " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )

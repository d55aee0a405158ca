"""End-to-end tests on a synthetic corpus with one case per stage. Toxic words and PII are fake."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from windlake.sources.scratch import create_literal_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMAIL_ADDRESS = "ana.lima@mail.example.org"


def write_corpus(spark, output_dir, rows, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    tables = {
        "documents": documents(spark, rows, SCHEMA),
        "labels": create_literal_df(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_literal_df(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{output_dir}/{name}.parquet")
    return tables["documents"].columns


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    benchmark_item = random_text(rng, 20)
    clean_rows = [(n, random_text(rng, 60)) for n in range(100)]
    toxic_rows = [
        (n, f"{random_text(rng, 60)} blorgh grumpo blorgh") for n in range(100, 130)
    ]
    duplicate_and_leaked_rows = [
        (200, clean_rows[0][1].upper()),
        (201, f"{random_text(rng, 60)} {benchmark_item}"),
    ]
    pii_rows = [(n, f"{random_text(rng, 60)} {EMAIL_ADDRESS}") for n in (300, 301)]
    labels = [(n, 1, int(n >= 100)) for n in range(20, 125)]
    rows = (
        clean_rows + toxic_rows + duplicate_and_leaked_rows + pii_rows + EDGE_CASE_ROWS
    )
    columns = write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_item)])

    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*columns, "epoch", "n_words"]
    result = mixed.collect()
    first_epoch = [row for row in result if row.epoch == 0]
    expected_ids = [*range(100), 300, 301, 9004, 9005, 9006, 9006, None, -7]
    assert sorted((row.doc_id for row in first_epoch), key=str) == sorted(
        expected_ids, key=str
    )
    (pseudonym,) = {
        row.text.split()[-1] for row in first_epoch if row.doc_id in (300, 301)
    }
    assert pseudonym != EMAIL_ADDRESS and len(pseudonym) == len(EMAIL_ADDRESS)
    assert all(row.n_chars == len(row.text) for row in result)
    first_epoch_words = sum(row.n_words for row in first_epoch)
    assert sum(row.n_words for row in result) == pytest.approx(
        1.5 * first_epoch_words, abs=0.5
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

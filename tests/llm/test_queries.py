"""Tests for the predefined queries, run against the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import assert_tables_equal, get_sample_dir
from windlake.catalogue import get_sql_definition
from windlake.llm import queries
from windlake.llm.__main__ import main


@pytest.fixture(scope="module")
def folder():
    return get_sample_dir("sf0.01")


def test_repeated_substrings_matches_sql_definition(spark, folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = pa.table(
            connection.sql(get_sql_definition(queries.repeated_substrings))
        )
    assert_tables_equal(queries.repeated_substrings(spark, folder).toArrow(), expected)


def test_predicts_language_of_held_out_documents(spark, folder):
    docs = pd.read_parquet(f"{folder}/documents.parquet")
    predictions = queries.language_predictions(spark, folder).toPandas().merge(docs)
    assert list(predictions.held_out) == [
        zlib.crc32(str(n).encode()) % 4 == 2 for n in predictions.doc_id
    ]
    assert len(predictions) == len(docs)
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98


def test_nearest_neighbours_reaches_target_recall_on_unclustered_vectors(spark, folder):
    vectors = (
        pd.read_parquet(f"{folder}/embeddings.parquet").set_index("vec_id").embedding
    )
    matrix = np.stack(vectors).astype(float)
    scores = pd.DataFrame(matrix @ matrix.T, vectors.index, vectors.index)
    actual = queries.nearest_neighbours(spark, folder).toPandas()
    query_ids = vectors.index[vectors.index % 20 == 0]
    expected = {
        (query, n)
        for query in query_ids
        for n in scores[query].drop(query).nlargest(20).index
    }
    assert len(actual) == len(expected)
    assert len(
        expected & set(zip(actual.query_id, actual.vec_id, strict=True))
    ) >= 0.9 * len(expected)


def test_cli_output_flags_documents_containing_full_benchmark_item(
    spark, folder, tmp_path
):
    main(["benchmark_contamination", folder, str(tmp_path / "result")])
    flags = pd.read_parquet(tmp_path / "result")
    docs = pd.read_parquet(f"{folder}/documents.parquet").merge(flags)
    items = pd.read_parquet(f"{folder}/benchmark.parquet").text.str.casefold()
    leaked = docs.text.str.casefold().map(
        lambda text: any(item in text for item in items)
    )
    assert leaked.any() and docs.contaminated[leaked].all()
    assert docs.contaminated[~leaked].mean() < 0.005

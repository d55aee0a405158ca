"""Compare each query that has an SQL definition with that SQL on sample, messy and empty tables."""

import inspect

import pytest

from tests.support import assert_matches_sql, get_sample_dir
from windlake.catalogue import get_all_queries, get_sql_definition
from windlake.errors import ProjectNotFoundError

QUERIES = [query for query in get_all_queries().values() if get_sql_definition(query)]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(spark, query, messy_folder, empty_folder):
    folders = [get_sample_dir("sf0.001"), messy_folder]
    if "project" in inspect.signature(query).parameters:
        with pytest.raises(ProjectNotFoundError):
            query(spark, empty_folder)
    else:
        folders.append(empty_folder)
    assert_matches_sql(spark, query, folders)

"""Test that each query returns the same rows as its reference SQL, where it has one."""

import pytest

from pagetrail.queries.catalogue import all_queries, get_reference_sql
from tests.support import assert_matches_sql, assert_scalable_plan, data_dir

WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if get_reference_sql(query)
]
WITHOUT_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if not get_reference_sql(query)
]
EMPTY_INPUT_ROW_COUNTS = {
    "partition_report": 18,
    "approx_vocabulary_size": 1,
    "topic_vectors": 20,
    "article_vectors": 20,
}


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_sample_tables(spark, query):
    assert_matches_sql(
        query(spark, data_dir("sf0.001")), get_reference_sql(query), data_dir("sf0.001")
    )


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_edge_cases_with_salted_joins(spark, odd_dir, salted, query):
    result = query(spark, odd_dir)
    assert_scalable_plan(result)
    assert_matches_sql(result, get_reference_sql(query), odd_dir)


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), get_reference_sql(query), empty_dir)


@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_queries_without_sql_accept_empty_tables(spark, empty_dir, query):
    assert len(query(spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        query.__name__, 0
    )

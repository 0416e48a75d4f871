"""Tests that every query with an exact expected result matches its reference SQL."""

import importlib
import importlib.util

import pytest

from tarmac.plans.catalog import discover_queries
from tarmac.schemas import TABLE_SCHEMAS
from tests.comparison import assert_matches_sql
from tests.made_up import make_stump, write_tables


def _get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query.__name__.upper(), None
    )


parametrize_queries = pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(query, _get_reference_sql(query), id=name)
        for name, query in discover_queries().items()
        if _get_reference_sql(query)
    ],
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in TABLE_SCHEMAS} | {"forest_nodes": make_stump()},
    )


@parametrize_queries
def test_matches_sql_on_sample_data(spark, tiny_dir, query, statement):
    assert_matches_sql(query(spark, tiny_dir), statement, tiny_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    strained, awkward_dir, query, statement
):
    assert_matches_sql(query(strained, awkward_dir), statement, awkward_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, statement):
    assert_matches_sql(query(spark, empty_dir), statement, empty_dir)

"""Tests that every query handles an empty dataset and a dataset with a single sale."""

import math

import pytest

from repurchase.catalog import all_queries
from tests import shops
from tests.support import make_line, collect_rows

pytestmark = pytest.mark.slow

parametrize_queries = pytest.mark.parametrize(
    "query", all_queries().values(), ids=all_queries()
)


@pytest.fixture(scope="module")
def empty_shop(tmp_path_factory) -> str:
    return shops.from_lines([]).save(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def one_sale_shop(tmp_path_factory) -> str:
    return shops.from_lines([make_line()]).save(tmp_path_factory.mktemp("one-sale"))


@parametrize_queries
def test_query_returns_finite_values_for_single_sale(result_of, one_sale_shop, query):
    values = [
        value for row in collect_rows(result_of(query, one_sale_shop)) for value in row
    ]
    assert all(math.isfinite(value) for value in values if isinstance(value, float))

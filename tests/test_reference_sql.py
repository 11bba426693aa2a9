"""Each query with reference SQL returns the same rows as that SQL run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root
from vaultflow.plans import analytics, capture, current, duckdb_sql, marts, vault_load

_MODULES = (capture, current, marts, analytics, vault_load)


def _job(name):
    for module in _MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(duckdb_sql.BY_QUERY))
def test_matches_reference_sql(spark, sf_tiny, name):
    assert_same(_job(name)(spark, sf_tiny), sf_tiny, duckdb_sql.BY_QUERY[name])


@pytest.mark.parametrize("name", ["decode_change_messages", "quarantine_bad_messages", "current_sales_lines", "customer_percentile_groups"])
def test_matches_reference_sql_on_odd_rows(spark, name):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder next to the test data")
    assert_same(_job(name)(spark, folder), folder, duckdb_sql.BY_QUERY[name])

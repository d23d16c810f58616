"""Every query with a DuckDB statement of its result must match it, on the smallest
tables and on the copy with nulls, repeated rows and repeated keys."""

import importlib

import pytest

from oracle import compare, duckdb_result
from panelcast.plans.sql import oracle_queries

MODULES = ["readings", "panel", "covariates", "forecasts", "jobs", "streams"]
SQL = oracle_queries()


def query_function(name):
    for m in MODULES:
        mod = importlib.import_module(f"panelcast.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = query_function(name)(spark, data_dir).toPandas()
    expected = duckdb_result(SQL[name], data_dir)
    assert compare(got, expected) is None, compare(got, expected)


ZONE_SENSITIVE = ["to_utc", "daily_presence", "attach_holidays", "date_features", "slice_panel",
                  "build_covariate_calendar", "best_coverage_window", "tail_per_series"]

"""Each report query against its reference SQL, on DuckDB over the same tables."""

import importlib

import pytest

from tests import oracle

PLAN_MODULES = ["accounts", "contacts", "outbox_reports", "alerts", "audit", "claims", "scans"]


def _library_queries():
    found = {}
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"ledgerline.plans.{module}")
        for path in oracle.SQL_DIR.glob("*.sql"):
            if hasattr(mod, path.stem):
                found[path.stem] = getattr(mod, path.stem)
    return found


QUERIES = _library_queries()


def test_every_reference_sql_has_a_query():
    assert sorted(QUERIES) == sorted(p.stem for p in oracle.SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    con = oracle.duck(tables)
    oracle.assert_same(QUERIES[name](spark, tables), con, oracle.reference_sql(name))

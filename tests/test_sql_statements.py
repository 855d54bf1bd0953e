"""Every query with a DuckDB statement returns exactly the statement's rows."""

import pytest

from aeroledger.plans import analytics, dims, ingest, loads
from aeroledger.plans.sql_checks import QUERY_SQL
from tests.compare import compare

MODULES = [analytics, dims, ingest, loads]


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    source = f"{data_root}/{folder}"
    ok, msg = compare(query(name)(spark, source), source, QUERY_SQL[name])
    assert ok, msg

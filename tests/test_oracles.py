"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from tests.oracle_compare import compare, duckdb_rows
from tickflow.plans import analytics, decoding, feed, maintenance, operators, quality, watchlists
from tickflow.plans.oracles import oracle_queries

MODULES = (analytics, decoding, feed, maintenance, operators, quality, watchlists)
ORACLES = oracle_queries()


def plan(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, data_set):
    data_dir = f"{data_root}/{data_set}"
    df = plan(name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    want = duckdb_rows(data_dir, ORACLES[name], df.columns)
    diff = compare(got, want)
    assert not diff, diff[:5]

"""Each report against its reference SQL, run in DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from revlens.plans import exports, reports
from revlens.plans.reference_sql import BY_QUERY

STORED = {
    "clean_reviews": exports.clean_reviews,
    "product_summary": exports.product_summary,
    "load_catalogue": exports.load_catalogue,
}


def report(name):
    return STORED.get(name) or getattr(reports, name)


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    return str(value)


def rows_of(records):
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(tables_root):
    def run(scale, sql):
        con = duckdb.connect()
        for table in ("product_info", "reviews", "brands"):
            path = os.path.join(tables_root, scale, f"{table}.parquet")
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
        result = con.execute(sql)
        cols = [d[0] for d in result.description]
        return cols, result.fetchall()

    return run


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_report_matches_reference(spark, tables_root, duck, scale, name):
    if not os.path.isdir(os.path.join(tables_root, scale)):
        pytest.skip(f"no {scale} tables")
    got = report(name)(spark, os.path.join(tables_root, scale))
    cols, expected = duck(scale, BY_QUERY[name])
    assert got.columns == cols
    actual = got.collect()
    assert len(actual) == len(expected)
    assert rows_of(actual) == rows_of(expected)

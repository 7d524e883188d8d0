"""Campaign queries against their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from canopy.plans import campaign

CASES = [
    (campaign.campaign_trim_rows, campaign.FIRST_LINE_TRIM_SQL),
    (campaign.campaign_split_fields, campaign.FIELD_SPLIT_SQL),
]


def _duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW campaign_lines AS SELECT * FROM read_parquet('{tables_dir}/campaign_lines.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_sql(spark, query, sql, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted(tuple(r) for r in query(spark, tables_dir).collect())
    expected = sorted(tuple(list(v) if isinstance(v, list) else v for v in r) for r in _duckdb_rows(tables_dir, sql))
    got = [tuple(list(v) if isinstance(v, list) else v for v in r) for r in got]
    assert got == expected

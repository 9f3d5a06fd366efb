"""The DataFrame builds agree with plain SQL statements run in DuckDB.

Both engines read the same landed tables; the SQL is written from the
tables' definitions, so agreement checks deduplication, joins, grouping and
rounding.  The odd copy carries nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from tests.conftest import assert_same_rows
from touchline.operators.sql_equivalents import STATEMENTS
from touchline.plans import build


def run_duckdb(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_build_matches_sql(spark, small_root, odd_root, name, which):
    root = small_root if which == "small" else odd_root
    df = getattr(build, name)(spark, root)
    expected = run_duckdb(root, STATEMENTS[name])
    assert set(expected[0].keys()) == set(df.columns) if expected else True
    assert_same_rows(df, expected)

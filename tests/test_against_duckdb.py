"""Every job with a DuckDB statement of its result must return the same rows."""

import duckdb
import pytest

from shelfmart.plans import duckdb_sql, jobs
from shelfmart.sources.schemas import RAW_SCHEMAS
from tests.compare import assert_same_rows

NAMES = sorted(duckdb_sql.all_sql())


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, duck, name):
    df = getattr(jobs, f"{name}_job")(spark, sf001)
    got = [tuple(r) for r in df.collect()]
    cur = duck.execute(duckdb_sql.all_sql()[name])
    expected = cur.fetchall()
    cols = [d[0] for d in cur.description]
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    assert_same_rows(got, expected, name)

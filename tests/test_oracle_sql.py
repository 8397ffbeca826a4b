"""Every query that has oracle SQL returns the same rows as DuckDB over the same tables."""

import duckdb
import pytest

from flightmart import oracle_sql
from flightmart.plans import jobs, loading, pipelines
from tests.compare import assert_same_rows

TABLES = ["flight_records", "weather_daily", "airport_catalog", "runway_catalog", "alt_airports",
          "airline_catalog", "route_lines"]

JOBS = {}
for mod in (jobs, loading, pipelines):
    for name in oracle_sql.all_queries():
        if hasattr(mod, name):
            JOBS[name] = getattr(mod, name)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(oracle_sql.all_queries()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_oracle(spark, name, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(folder)
    expected = con.execute(oracle_sql.all_queries()[name]).fetchall()
    got = JOBS[name](spark, folder)
    assert_same_rows([tuple(r) for r in got.collect()], expected)

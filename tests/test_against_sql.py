"""Each job against its DuckDB statement of what it returns, on real deliveries.

The SQL files beside the jobs state each query's result independently of
Spark; both sides read the same raw tables.
"""

from __future__ import annotations

import pathlib

import duckdb
import pytest

from tests.conftest import rows_of
from tillpoint.plans import jobs
from tillpoint.streaming import alerts, silence
from tillpoint.streaming import jobs as stream_jobs

SQL_DIR = pathlib.Path(jobs.__file__).parent / "sql"
TABLES = ["payments", "merchant_roster", "campaign_calendar", "outage_log", "provider_settlements", "wallet_payments"]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name):
    return next(getattr(module, name) for module in (jobs, stream_jobs, alerts, silence) if hasattr(module, name))


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("delivery", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_dir, name, delivery):
    folder = f"{data_dir}/{delivery}"
    got = rows_of(job(name)(spark, folder).collect())
    want = rows_of(duck(folder, (SQL_DIR / f"{name}.sql").read_text()))
    assert len(got) == len(want)
    assert got == want

"""Queries without an exact statement: approximations against brute force, and the refresh."""

from __future__ import annotations

import math
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from tillpoint.plans import jobs
from tillpoint.plans import refresh as refresh_mod


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.1"


def test_active_merchants_estimate_within_bounds(spark, folder):
    est = {r.month: r.active_merchants_estimate for r in jobs.approx_active_merchants_monthly(spark, folder).collect()}
    pay = spark.read.parquet(f"{folder}/payments.parquet")
    exact = {r.month: r.n for r in pay.filter((F.col("status") == "Success") & F.col("merchant_id").isNotNull())
             .groupBy(F.date_format("transaction_datetime", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("merchant_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= max(0.05 * n, 2)


def _position_ok(sorted_values, value, p):
    n = len(sorted_values)
    target = math.ceil(p * n)
    slack = 0.01 * n
    return any(abs((i + 1) - target) <= slack for i, v in enumerate(sorted_values) if v == value)


def test_rfm_quartile_edges_are_near_exact_positions(spark, folder):
    metrics = jobs.rfm_metrics(spark, folder).collect()
    edges = jobs.approx_rfm_quartile_edges(spark, folder).collect()
    assert len(edges) == 9
    for e in edges:
        values = sorted(float(getattr(m, e.measure)) for m in metrics if getattr(m, e.measure) is not None)
        assert _position_ok(values, e.value, e.p), (e.measure, e.p, e.value)


def test_inactivity_quantiles_are_near_exact_positions(spark, folder):
    friction = jobs.outage_friction(spark, folder).collect()
    for row in jobs.approx_inactivity_quantiles(spark, folder).collect():
        values = sorted(f.days_inactive for f in friction if f.failed_outage_txns == row.failed_outage_txns)
        assert row.n == len(values)
        for p, v in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert _position_ok(values, v, p)


def test_refresh_resumes_after_a_failed_step(spark, data_dir, monkeypatch):
    out = tempfile.mkdtemp(prefix="refresh-test-")
    reports = refresh_mod._reports()
    names = list(reports)

    def broken():
        def fail(tables):
            raise RuntimeError("made-up failure of one report step")
        return {**reports, names[3]: fail}

    monkeypatch.setattr(refresh_mod, "_reports", broken)
    with pytest.raises(RuntimeError):
        jobs.refresh_all(spark, f"{data_dir}/sf0.001", out)
    monkeypatch.setattr(refresh_mod, "_reports", lambda: reports)
    log = {r.step: r.status for r in jobs.refresh_all(spark, f"{data_dir}/sf0.001", out).collect()}
    assert log["clean_fact_transaction"] == "skipped"
    assert log[f"report_{names[2]}"] == "skipped"
    assert log[f"report_{names[3]}"] == "done"
    assert all(s == "done" for k, s in log.items() if k.startswith("report_") and names.index(k[7:]) > 3)
    again = {r.status for r in jobs.refresh_all(spark, f"{data_dir}/sf0.001", out).collect()}
    assert again == {"skipped"}
    run = refresh_mod.Refresh(spark, f"{data_dir}/sf0.001", out)
    churn = run.output("report_merchant_churn")
    assert churn.count() == run.output("clean_dim_merchant").count()


def test_reports_are_built_at_the_same_time(spark, data_dir, monkeypatch):
    both = threading.Barrier(2)

    def waits_for_the_other(tables):
        both.wait(60)
        return tables["dim_outage"]

    monkeypatch.setattr(refresh_mod, "_reports", lambda: {"one": waits_for_the_other, "two": waits_for_the_other, "last": lambda t: t["two"]})
    log = jobs.refresh_all(spark, f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="refresh-both-")).collect()
    assert [(r.step, r.status) for r in log[-3:]] == [("report_one", "done"), ("report_two", "done"), ("report_last", "done")]
    assert log[-1].rows == log[-2].rows > 0


def test_warehouse_sql_query_runs_analyst_sql(spark, data_dir):
    root = tempfile.mkdtemp(prefix="wh-sql-test-")
    df = jobs.warehouse_sql_query(spark, f"{data_dir}/sf0.001",
                                  "SELECT count(*) AS n FROM fact_transaction WHERE status = 'Success'", root)
    fact = jobs.clean_payments(spark, f"{data_dir}/sf0.001")
    assert df.first().n == fact.filter(F.col("status") == "Success").count()


def test_the_next_delivery_is_built_anew_in_the_same_folder(spark, data_dir):
    out = tempfile.mkdtemp(prefix="refresh-days-")
    for delivery in ("sf0.001", "odd"):
        run = refresh_mod.Refresh(spark, f"{data_dir}/{delivery}", out, "refresh_days")
        assert {r.status for r in run.run().collect()} == {"done"}
        assert run.output("clean_dim_merchant").count() == run.cleaned()["dim_merchant"].count() > 0

"""Streaming jobs: restarts, re-sent copies and batch independence.

The feed is a landing folder of Parquet files cut from a real delivery in
arrival order; files are added between runs to model a job that stops and
starts again on the same checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import rows_of
from tillpoint.operators.cleaning import keep_first
from tillpoint.operators.reports import SUCCESS
from tillpoint.schemas import RAW_PAYMENTS
from tillpoint.streaming import alerts
from tillpoint.streaming import jobs as sj
from tillpoint.streaming.snapshot import KeyedSnapshot


@pytest.fixture(scope="module")
def chunks(data_dir):
    table = pq.read_table(f"{data_dir}/sf0.001/payments.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    n = table.num_rows
    cuts = [0, n // 5, 2 * n // 5, 3 * n // 5, 4 * n // 5, n]
    return [table.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _land(folder, parts, start):
    for i, t in enumerate(parts, start):
        pq.write_table(t, os.path.join(folder, f"batch_{i:03d}.parquet"))


def _paths():
    base = tempfile.mkdtemp(prefix="stream-test-")
    return sj.StreamPaths(f"{base}/ck", f"{base}/sink"), f"{base}/src"


def _raw(spark, data_dir):
    return spark.read.schema(RAW_PAYMENTS).parquet(f"{data_dir}/sf0.001/payments.parquet")


def test_landing_survives_restart(spark, data_dir, chunks):
    paths, src = _paths()
    os.makedirs(src)
    _land(src, chunks[:2], 0)
    sj.land_payments(spark, src, paths, pattern="*.parquet", max_files=1)
    _land(src, chunks[2:], 2)
    sj.land_payments(spark, src, paths, pattern="*.parquet", max_files=2)
    sj.land_payments(spark, src, paths, pattern="*.parquet")
    got = sj.read_landing(spark, paths)
    assert rows_of(got.collect()) == rows_of(_raw(spark, data_dir).distinct().collect())


def test_monthly_totals_and_late_side_output(spark, data_dir, chunks):
    paths, src = _paths()
    os.makedirs(src)
    _land(src, chunks[:3], 0)
    sj.monthly_totals(spark, src, paths, pattern="*.parquet", max_files=1)
    _land(src, chunks[3:], 3)
    sj.monthly_totals(spark, src, paths, pattern="*.parquet", max_files=1)
    kept, late = sj.read_monthly_totals(spark, paths)
    raw = _raw(spark, data_dir).distinct()
    is_late = F.col("received_at") > F.col("transaction_datetime") + F.expr("INTERVAL 7 DAYS")
    want = (raw.filter(~is_late & (F.col("status") == SUCCESS))
            .groupBy(F.date_format("transaction_datetime", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.round(F.sum("amount_mad"), 2).alias("g"),
                 F.round(F.sum(F.col("amount_mad") * F.col("commission_rate")), 2).alias("r")))
    assert rows_of(kept.collect()) == rows_of(want.collect())
    assert late.agg(F.sum("late_rows")).first()[0] == raw.filter(is_late).count()


def test_last_activity_independent_of_batches(spark, data_dir, chunks):
    paths, src = _paths()
    os.makedirs(src)
    _land(src, chunks, 0)
    sj.merchant_last_activity(spark, src, paths, pattern="*.parquet", max_files=2, buckets=4)
    got = KeyedSnapshot(spark, paths.sink, ["merchant_id"], sj.ACTIVITY_SCHEMA).read()
    raw = _raw(spark, data_dir).distinct()
    want = (raw.filter((F.col("status") == SUCCESS) & F.col("merchant_id").isNotNull())
            .groupBy("merchant_id").agg(F.max("transaction_datetime"), F.count(F.lit(1))))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_upsert_laws(spark, data_dir, chunks):
    raw = _raw(spark, data_dir)
    want = rows_of(keep_first(raw, ["transaction_id"], [F.col("received_at").desc()]).collect())
    results = []
    for order in ([0, 1, 2, 3, 4], [4, 2, 0, 3, 1]):
        base = tempfile.mkdtemp(prefix="upsert-test-")
        src = f"{base}/src"
        os.makedirs(src)
        _land(src, [chunks[i] for i in order], 0)
        sj.upsert_payments(spark, src, f"{base}/t", f"{base}/ck", pattern="*.parquet", max_files=1, buckets=4)
        target = KeyedSnapshot(spark, f"{base}/t", ["transaction_id"], RAW_PAYMENTS, buckets=4)
        results.append(rows_of(target.read().collect()))
        # Merging a batch again changes nothing; replaying a committed epoch is skipped.
        again = spark.read.schema(RAW_PAYMENTS).parquet(f"{src}/batch_000.parquet")
        last = target.committed_epoch(f"{base}/ck")
        assert last == 4 and not target.merge(again, last, resolve=sj.latest_delivery, stream=f"{base}/ck")
        target.merge(sj.latest_delivery(again), last + 1, resolve=sj.latest_delivery, stream=f"{base}/ck")
        assert rows_of(target.read().collect()) == results[-1]
    assert results[0] == results[1] == want


def test_a_large_bucket_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "50000")
    try:
        target = KeyedSnapshot(spark, str(tmp_path), ["id"], T.StructType([T.StructField("id", T.LongType())]), buckets=1)
        target.merge(spark.range(0, 100_000, 1, 8), 0)
        target.merge(spark.range(50_000, 150_000, 1, 8), 1)
    finally:
        spark.conf.set(size, before)
    assert len(target.read().inputFiles()) > 1
    assert sorted(r.id for r in target.read().collect()) == list(range(150_000))


def test_hourly_windows_match_batch(spark, data_dir, chunks):
    paths, src = _paths()
    os.makedirs(src)
    _land(src, chunks, 0)
    sj.hourly_failures(spark, src, paths, pattern="*.parquet", max_files=1)
    got = sj.read_hourly_failures(spark, paths).drop("failure_rate_pct")
    raw = _raw(spark, data_dir).distinct()
    kept = raw.filter(F.col("received_at") <= F.col("transaction_datetime") + F.expr("INTERVAL 1 DAY"))
    start = F.date_trunc("hour", "transaction_datetime").cast("timestamp_ntz")
    want = kept.groupBy("provider", start.alias("s")).agg(
        F.count(F.lit(1)), F.count_if(F.col("status") == "Failed")).select(
        "provider", "s", (F.col("s") + F.expr("INTERVAL 1 HOUR")).alias("e"), "count(1)",
        "count_if((status = Failed))")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_closed_windows_are_final(spark, data_dir, chunks):
    paths, src = _paths()
    os.makedirs(src)
    _land(src, chunks[:2], 0)
    sj.hourly_failures(spark, src, paths, pattern="*.parquet", max_files=1)
    early = rows_of(sj.read_closed_hourly_failures(spark, paths).collect())
    _land(src, chunks[2:], 2)
    sj.hourly_failures(spark, src, paths, pattern="*.parquet", max_files=1)
    final = set(rows_of(sj.read_hourly_failures(spark, paths).collect()))
    assert early and set(early) <= final


def test_long_running_query_with_interval(spark, data_dir, chunks):
    paths, src = _paths()
    os.makedirs(src)
    _land(src, chunks[:2], 0)
    query = sj.monthly_totals(spark, src, paths, pattern="*.parquet", available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        _land(src, chunks[2:], 2)
        query.processAllAvailable()
    finally:
        query.stop()
    kept, _ = sj.read_monthly_totals(spark, paths)
    raw = _raw(spark, data_dir).distinct()
    is_late = F.col("received_at") > F.col("transaction_datetime") + F.expr("INTERVAL 7 DAYS")
    assert kept.agg(F.sum("total_txns")).first()[0] == raw.filter(~is_late & (F.col("status") == SUCCESS)).count()


def test_files_out_of_arrival_order_lose_nothing(spark, data_dir, chunks):
    paths, src = _paths()
    os.makedirs(src)
    _land(src, [chunks[i] for i in (4, 0, 2, 1, 3)], 0)
    sj.land_payments(spark, src, paths, pattern="*.parquet", max_files=1)
    assert rows_of(sj.read_landing(spark, paths).collect()) == rows_of(_raw(spark, data_dir).distinct().collect())


def test_a_table_stored_as_a_folder_is_streamed(spark, data_dir, chunks):
    _, src = _paths()
    os.makedirs(f"{src}/payments.parquet")
    _land(f"{src}/payments.parquet", chunks, 0)
    assert sj.stream_payment_landing(spark, src).count() == _raw(spark, data_dir).distinct().count()


def test_two_deliveries_merge_into_one_target(spark, chunks):
    base, ids = tempfile.mkdtemp(prefix="upsert-test-"), set()
    for day, part in enumerate(chunks[:2]):
        os.makedirs(f"{base}/{day}")
        pq.write_table(part, f"{base}/{day}/payments.parquet")
        ids |= set(part["transaction_id"].to_pylist())
        merged = sj.incremental_payment_upsert(spark, f"{base}/{day}", target_root=f"{base}/target", buckets=4)
    assert merged.count() == len(ids)


def test_alerts_are_raised_once_across_restarts(spark, chunks):
    (one, src), (whole, whole_src) = _paths(), _paths()
    for folder in (src, whole_src):
        os.makedirs(folder)
    _land(src, chunks[:2], 0)
    alerts.watch_failures(spark, src, one, pattern="*.parquet", max_files=1)
    early = rows_of(alerts.read_alerts(spark, one).collect())
    _land(src, chunks[2:], 2)
    alerts.watch_failures(spark, src, one, pattern="*.parquet", max_files=1)
    _land(whole_src, chunks, 0)
    alerts.watch_failures(spark, whole_src, whole, pattern="*.parquet")
    got = rows_of(alerts.read_alerts(spark, one).collect())
    assert early and set(early) < set(got)
    assert got == rows_of(alerts.read_alerts(spark, whole).collect())

"""Alerts for silent shops: the same whatever the batches, once each, and never taken back."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest

from tillpoint.schemas import RAW_PAYMENTS
from tillpoint.streaming import silence
from tillpoint.streaming.jobs import StreamPaths

START = dt.datetime(2026, 4, 1)
DAYS = dt.timedelta(days=15)


def payment(i, shop, at, arrived, status="Success"):
    return (f"T{i}", shop, at, "Telecom", "Orbi", Decimal("10.00"), Decimal("0.0250"), "Cash", status, None, arrived)


@pytest.fixture(scope="module")
def feed():
    """Made-up payments, many of them up to 20 days late, some re-sent, in arrival order."""
    r = random.Random(3)
    rows = []
    for i in range(400):
        at = START + dt.timedelta(seconds=r.randrange(60 * 86400))
        late = dt.timedelta(seconds=r.choice((5, r.randrange(20 * 86400), r.randrange(14 * 86400, 16 * 86400))))
        rows.append(payment(i, f"M{r.randrange(1, 30)}", at, at + late, r.choice(("Success",) * 4 + ("Failed",))))
    rows += [(*row[:10], row[10] + dt.timedelta(days=3)) for row in rows[:60]]
    return sorted(rows, key=lambda row: row[10])


def expected(rows):
    counting = [(row[1], row[2], row[10]) for row in rows if row[8] == "Success" and row[1] != "M29" and row[10] < row[2] + DAYS]
    reached = max(row[10] for row in rows)
    return {(shop, at, at + DAYS) for shop, at, _ in counting if at + DAYS <= min(reached, dt.datetime(2026, 6, 30, 23, 59, 59))
            and not any(s == shop and t > at and arrived < at + DAYS for s, t, arrived in counting)}


def test_alerts_do_not_depend_on_batches_and_stay(spark, feed):
    shops = spark.createDataFrame([(f"M{i}",) for i in range(1, 29)], "merchant_id string")
    base = tempfile.mkdtemp(prefix="silence-test-")
    source, paths = f"{base}/feed", StreamPaths(f"{base}/ck", f"{base}/sink")
    os.makedirs(source)
    seen, step = set(), len(feed) // 5 + 1
    for i in range(0, len(feed), step):
        spark.createDataFrame(feed[i:i + step], RAW_PAYMENTS).coalesce(1).write.mode("append").parquet(source)
        silence.watch_silence(spark, source, shops, paths, pattern="*.parquet")  # stops, and starts again on the same checkpoint
        now = [tuple(r) for r in silence.read_silence_alerts(spark, paths).collect()]
        assert len(now) == len(set(now)) and seen <= set(now) == expected(feed[:i + step])
        seen = set(now)
    assert len(seen) > 20
    at_once = StreamPaths(f"{base}/ck2", f"{base}/sink2")
    silence.watch_silence(spark, source, shops, at_once, pattern="*.parquet")
    assert {tuple(r) for r in silence.read_silence_alerts(spark, at_once).collect()} == seen


def test_open_payments_are_found_in_one_pass_over_each_shop(spark, feed):
    rows = [(row[1], row[2], row[10]) for row in feed if row[10] < row[2] + DAYS]
    rows += rows[:20] + [(shop, at, arrived + dt.timedelta(minutes=1)) for shop, at, arrived in rows[20:40] if arrived + dt.timedelta(minutes=1) < at + DAYS]
    found = silence.still_open(spark.createDataFrame(rows, "merchant_id string, at timestamp_ntz, arrived timestamp_ntz"), 15)
    text = found._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange") == text.count("Sort [") == 1 and "Join" not in text and "lambda" not in text
    first = {}
    for shop, at, arrived in rows:
        first[shop, at] = min(arrived, first.get((shop, at), arrived))
    expected = {(shop, at, arrived) for (shop, at), arrived in first.items()
                if not any(s == shop and t > at and a < at + DAYS for (s, t), a in first.items())}
    is_open = [tuple(r)[:3] for r in found.where("open").collect()]
    assert len(is_open) == len(set(is_open)) and set(is_open) == expected


def test_only_the_columns_that_alerts_need_are_read(spark, feed, tmp_path, monkeypatch):
    read = []
    find = silence.open_payments
    monkeypatch.setattr(silence, "open_payments", lambda rows, days: read.append(set(rows.columns)) or find(rows, days))
    spark.createDataFrame(feed, RAW_PAYMENTS).coalesce(1).write.parquet(str(tmp_path / "feed"))
    shops = spark.createDataFrame([], "merchant_id string")  # no shop is known, so there is no alert either
    paths = StreamPaths(str(tmp_path / "ck"), str(tmp_path / "sink"))
    silence.watch_silence(spark, str(tmp_path / "feed"), shops, paths, pattern="*.parquet")
    assert read == [{"merchant_id", "transaction_datetime", "status", "received_at"}]
    assert silence.read_silence_alerts(spark, paths).count() == 0


def test_a_shop_is_reported_without_paying_again(spark, tmp_path):
    rows = [payment(1, "M1", START, START), payment(2, "M2", START + DAYS - dt.timedelta(seconds=1), START + DAYS - dt.timedelta(seconds=1))]
    shops = spark.createDataFrame([("M1",), ("M2",)], "merchant_id string")
    paths, source = StreamPaths(str(tmp_path / "ck"), str(tmp_path / "sink")), str(tmp_path / "feed")
    for more in (rows, [payment(3, None, START, START + DAYS, "Failed")]):
        spark.createDataFrame(more, RAW_PAYMENTS).coalesce(1).write.mode("append").parquet(source)
        silence.watch_silence(spark, source, shops, paths, pattern="*.parquet")
        found = [tuple(r) for r in silence.read_silence_alerts(spark, paths).collect()]
        assert found == ([("M1", START, START + DAYS)] if len(more) == 1 else [])

"""Rolling activity from stored daily summaries, against exact counts."""

import datetime as dt
import tempfile
from tillpoint.plans import jobs


def exact(spark, payments):
    rows = payments.where("status = 'Success' and merchant_id is not null").selectExpr("to_date(transaction_datetime) d", "merchant_id m", "amount_mad a").collect()
    days = {}
    for r in rows:
        days.setdefault(r["d"], []).append((r["m"], r["a"]))
    for day in (min(days) + dt.timedelta(i) for i in range((max(days) - min(days)).days + 1)):
        spans = {n: [x for i in range(n) for x in days.get(day - dt.timedelta(i), [])] for n in (1, 7, 30)}
        yield day, {n: len({m for m, _ in s}) for n, s in spans.items()}, [a for _, a in spans[30] if a is not None]


def check(spark, payments, got):
    got = {r["day"]: r for r in got.collect()}
    want = list(exact(spark, payments))
    assert sorted(got) == [day for day, _, _ in want]
    for day, counts, amounts in want:
        for n, count in counts.items():
            assert abs(got[day][f"active_{n}d"] - count) <= max(2, 0.05 * count)
        middle = got[day]["median_amount_30d"]
        assert (middle is None) == (not amounts)
        if amounts:
            assert sum(a <= middle for a in amounts) >= 0.48 * len(amounts) <= len(amounts) and sum(a >= middle for a in amounts) >= 0.48 * len(amounts)


def test_stays_within_its_errors(spark, data_dir):
    for delivery in ("sf0.01", "odd"):
        folder = f"{data_dir}/{delivery}"
        check(spark, spark.read.parquet(f"{folder}/payments.parquet"), jobs.rolling_active_merchants(spark, folder))

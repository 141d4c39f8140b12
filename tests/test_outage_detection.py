"""Outages found from failures: the runs themselves, made-up payments, and the logged outages of a real delivery."""

import datetime as dt
import random
from decimal import Decimal
from tillpoint.plans import jobs

START = dt.datetime(2026, 3, 1)


def by_definition(scores, at=0):
    """The best run, and the same on either side of it."""
    best = max(((sum(scores[i:j]), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    _, i, j = best
    return [*by_definition(scores[:i], at), (at + i, at + j - 1), *by_definition(scores[j:], at + j)]


def payment(i, minute, failed, provider="Orbi"):
    at = START + dt.timedelta(minutes=minute)
    return (f"T{provider}{i}", "M1", at, "Telecom", provider, Decimal("10.00"), Decimal("0.0250"), "Cash", "Failed" if failed else "Success", None, at)


def test_finds_the_logged_outages(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    found = jobs.detect_provider_outages(spark, folder).collect()
    assert all(r["attempts"] >= 10 and 2 * r["failed_txns"] >= r["attempts"] for r in found)
    logged = {}
    for r in sorted(spark.read.parquet(f"{folder}/outage_log.parquet").where("start_datetime <= end_datetime").collect(), key=lambda r: r["start_datetime"]):
        spans = logged.setdefault(r["provider"].strip(), [])
        if spans and r["start_datetime"] <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], r["end_datetime"])
        else:
            spans.append([r["start_datetime"], r["end_datetime"]])
    paid = {}
    for r in spark.read.parquet(f"{folder}/payments.parquet").select("provider", "transaction_datetime", "status").toLocalIterator():
        paid.setdefault(r["provider"].strip(), []).append((r["transaction_datetime"], r["status"] == "Failed"))
    hits = []
    for provider, spans in logged.items():
        for start, end in spans:
            inside = [failed for at, failed in paid.get(provider, []) if start <= at <= end]
            if len(inside) >= 20 and 2 * sum(inside) >= len(inside):
                shares = [(min(end, r["ended_at"]) - max(start, r["started_at"])) / (max(end, r["ended_at"]) - min(start, r["started_at"]))
                          for r in found if r["provider"] == provider]
                hits.append(max(shares, default=0) >= 0.7)
    assert len(hits) >= 20 and sum(hits) >= 0.9 * len(hits)

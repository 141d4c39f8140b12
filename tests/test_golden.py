"""Hand-made shop network with worked results.

Six shops, three campaigns, three outages (two overlapping) and twelve
payments placed one second either side of every threshold.  All rows are
made up for the test.  Expected values were worked out by hand with exact
decimal arithmetic.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.conftest import rows_of
from tillpoint.operators import  outages, reports
from tillpoint.schemas import RAW_CAMPAIGN_CALENDAR, RAW_MERCHANT_ROSTER, RAW_OUTAGE_LOG, RAW_PAYMENTS

T = dt.datetime
DAY = dt.date


@pytest.fixture(scope="module")
def shops(spark):
    rows = [
        ("M1", "Alpha", "Casablanca", DAY(2026, 1, 10), "Premium", 1),
        ("M2", "Beta", "Casablanca", DAY(2026, 1, 20), "Standard", 2),
        ("M3", "Gamma", "Fès", DAY(2025, 12, 5), "Standard", 3),
        ("M4", "Delta", "Rabat", DAY(2026, 2, 1), "Standard", 4),
        ("M5", "Epsilon", "Rabat", DAY(2026, 2, 14), "Premium", 5),
        ("M6", "Zeta", "Agadir", DAY(2026, 1, 31), "Standard", 6),
    ]
    from tillpoint.operators.cleaning import clean_merchants

    return clean_merchants(spark.createDataFrame(rows, RAW_MERCHANT_ROSTER))


@pytest.fixture(scope="module")
def cal(spark):
    rows = [
        (1, "Winter", DAY(2026, 2, 1), DAY(2026, 2, 15), "Telecom", None, D("10.00")),
        (2, "Summer", DAY(2026, 6, 1), DAY(2026, 6, 30), "Gaming", None, D("4.00")),
        (3, "Unused", DAY(2026, 3, 1), DAY(2026, 3, 31), "Utility", None, D("100.00")),
    ]
    return spark.createDataFrame(rows, RAW_CAMPAIGN_CALENDAR)


@pytest.fixture(scope="module")
def outs(spark):
    rows = [
        (1, "IAM", T(2026, 5, 9, 18), T(2026, 5, 9, 22), "First"),
        (2, "IAM", T(2026, 5, 9, 21), T(2026, 5, 9, 23), "Overlapping"),
        (3, "PUBG", T(2026, 6, 30, 11), T(2026, 6, 30, 13), "No failures"),
    ]
    return spark.createDataFrame(rows, RAW_OUTAGE_LOG)


PAY = [
    ("T01", "M1", T(2026, 1, 15, 10), "Telecom", "IAM", "100.00", "0.0250", "Cash", "Success", None),
    ("T02", "M3", T(2026, 1, 20, 9), "Utility", "Lydec", "200.00", "0.0150", "Cash", "Success", None),
    ("T03", "M2", T(2026, 2, 15, 23, 59, 59), "Telecom", "Orange", "50.00", "0.0250", "Wallet", "Success", 1),
    ("T04", "M1", T(2026, 2, 16), "Telecom", "Orange", "40.20", "0.0250", "Wallet", "Success", None),
    ("T05", "M2", T(2026, 5, 9, 18), "Telecom", "IAM", "20.00", "0.0250", "Cash", "Failed", None),
    ("T06", "M5", T(2026, 5, 9, 22), "Telecom", "IAM", "30.00", "0.0200", "Cash", "Failed", None),
    ("T07", "M6", T(2026, 5, 9, 23, 0, 1), "Telecom", "IAM", "10.00", "0.0200", "Cash", "Failed", None),
    ("T08", "M5", T(2026, 5, 30, 23, 59, 59), "Utility", "Lydec", "100.00", "0.0100", "Cash", "Success", None),
    ("T09", "M4", T(2026, 5, 31), "Utility", "Lydec", "400.00", "0.0125", "Cash", "Success", None),
    ("T10", "M3", T(2026, 6, 15, 23, 59, 59), "Gaming", "PUBG", "20.00", "0.1000", "Cash", "Success", 2),
    ("T11", "M2", T(2026, 6, 16), "Gaming", "PUBG", "25.00", "0.0800", "Wallet", "Success", 2),
    ("T12", "M1", T(2026, 6, 30, 12), "Gaming", "PUBG", "100.00", "0.0900", "Wallet", "Success", 2),
]


@pytest.fixture(scope="module")
def tx(spark):
    rows = [(i, m, ts, s, p, D(a), D(r), pm, st, c, ts) for (i, m, ts, s, p, a, r, pm, st, c) in PAY]
    return spark.createDataFrame(rows, RAW_PAYMENTS)


def r(df):
    return rows_of(df.collect())


def exp(rows):
    return rows_of(rows)


def test_monthly_financials(tx):
    got = reports.monthly_financials(tx)
    assert [x.month for x in got.collect()] == ["2026-06", "2026-05", "2026-02", "2026-01"]
    assert r(got) == exp([
        ("2026-06", D("145.00"), D("13.00"), 3, D("8.966"), D("116.67")),
        ("2026-05", D("500.00"), D("6.00"), 2, D("1.200"), D("166.08")),
        ("2026-02", D("90.20"), D("2.26"), 2, D("2.500"), D("-59.00")),
        ("2026-01", D("300.00"), D("5.50"), 2, D("1.833"), None),
    ])


def test_city_margins(tx, shops):
    assert r(reports.city_margins(tx, shops)) == exp([
        ("Casablanca", 5, D("315.20"), D("15.76"), D("4.998")),
        ("Rabat", 2, D("500.00"), D("6.00"), D("1.200")),
        ("Fès", 2, D("220.00"), D("5.00"), D("2.273")),
    ])


def test_product_economics(tx):
    assert r(reports.product_economics(tx)) == exp([
        ("Gaming", "PUBG", 3, D("145.00"), D("13.00"), D("9.00")),
        ("Utility", "Lydec", 3, D("700.00"), D("9.00"), D("1.25")),
        ("Telecom", "IAM", 1, D("100.00"), D("2.50"), D("2.50")),
        ("Telecom", "Orange", 2, D("90.20"), D("2.26"), D("2.50")),
    ])


def test_wallet_reports(tx, shops):
    assert r(reports.wallet_penetration(tx)) == exp([
        ("2026-01", 2, 0, D("0.00")), ("2026-02", 2, 2, D("100.00")),
        ("2026-05", 2, 0, D("0.00")), ("2026-06", 3, 2, D("66.67"))])
    assert r(reports.segment_wallet_adoption(tx, shops)) == exp([
        ("Premium", 4, 2, D("50.00")), ("Standard", 5, 2, D("40.00"))])


def test_average_ticket(tx):
    got = reports.average_ticket(tx).collect()
    assert [tuple(x) for x in got] == [
        ("Cash", "Gaming", 1, D("20.00")), ("Wallet", "Gaming", 2, D("62.50")),
        ("Cash", "Telecom", 1, D("100.00")), ("Wallet", "Telecom", 2, D("45.10")),
        ("Cash", "Utility", 3, D("233.33"))]


def test_outage_cost_counts_overlaps_twice(tx, outs):
    assert r(outages.outage_cost(tx, outs)) == exp([
        (1, "IAM", "First", 2, D("50.00"), D("1.10")),
        (2, "IAM", "Overlapping", 1, D("30.00"), D("0.60"))])


def test_success_rate(tx):
    got = {(x.service, x.provider): tuple(x)[2:] for x in reports.success_rate(tx).collect()}
    assert got[("Telecom", "IAM")] == (4, 1, 3, D("25.00"))
    assert all(v[-1] == D("100.00") for k, v in got.items() if k != ("Telecom", "IAM"))


def test_campaign_romi(tx, cal):
    assert r(reports.campaign_romi(tx, cal)) == exp([
        ("Winter", D("10.00"), 1, D("50.00"), D("1.25"), D("0.13")),
        ("Summer", D("4.00"), 3, D("145.00"), D("13.00"), D("3.25"))])


def test_headline_kpis(tx):
    assert r(reports.headline_kpis(tx)) == exp([(D("1035.20"), D("26.76"), D("2.58"), 12, 9, 5)])


def test_outage_friction(tx, outs):
    fr = outages.outage_friction(tx, outs)
    assert r(fr) == exp([("M1", 0, 0), ("M2", 1, 14), ("M3", 0, 15), ("M4", 0, 30), ("M5", 2, 31)])
    assert round(outages.friction_correlation(fr).first().pearson_r, 3) == 0.478
    box = {x.failed_outage_txns: tuple(x)[1:] for x in outages.inactivity_distribution(fr).collect()}
    assert box[0] == (3, 7.5, 15.0, 22.5, 0.0, 30.0, 0)


def test_mark_outage_failures_keeps_rows(tx, outs):
    marked = outages.mark_outage_failures(tx, outs).collect()
    assert len(marked) == 12
    assert {x.transaction_id for x in marked if x.in_outage} == {"T05", "T06", "T12"}
    changed = {x.transaction_id for x, p in zip(sorted(marked, key=lambda m: m.transaction_id), PAY)
               if x.status != p[8]}
    assert changed == {"T12"}


def test_status_counts_and_value_counts(tx, shops):
    row = reports.status_counts(tx, "raw").first()
    assert tuple(row) == ("raw", 12, 9, 3)
    cities = [tuple(x) for x in reports.merchant_city_distribution(shops).collect()]
    assert cities[0] == ("Casablanca", 2) or cities[0] == ("Rabat", 2)
    assert sorted(cities) == [("Agadir", 1), ("Casablanca", 2), ("Fès", 1), ("Rabat", 2)]

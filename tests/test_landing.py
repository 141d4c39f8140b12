"""Delivered CSV files: what their columns hold, and loading them with bad rows set apart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.conftest import rows_of
from tillpoint.operators import quarantine
from tillpoint.schemas import STAR_SCHEMA
from tillpoint.sources.landing import count_records, profile_columns, read_landing_csv, read_text_csv


def test_missing_values_never_change_a_type(spark, tmp_path):
    # Made-up fields, one column per type, with missing-value tokens among them.
    (tmp_path / "t.csv").write_text("i,big,d,day,ts,mixed,none,padded\n"
                                    "1,1,-1.5,2026-01-02,2026-01-02 03:04:05,2026-01-02,NA,1\n"
                                    "NA,99999999999999999999,.5,NULL,2026-01-02 03:04:05.25,7,,' 2'\n"
                                    "-3,2,4,\"\",nan,x,None,3\n")
    profile = profile_columns(read_text_csv(spark, str(tmp_path / "t.csv")))
    assert [tuple(r) for r in profile.collect()] == [
        ("i", "bigint", 1), ("big", "double", 0), ("d", "double", 0), ("day", "date", 2), ("ts", "timestamp", 1),
        ("mixed", "string", 0), ("none", "string", 3), ("padded", "string", 0)]
    typed = read_landing_csv(spark, str(tmp_path / "t.csv"))
    assert dict(typed.dtypes)["i"] == "bigint" and [r.i for r in typed.collect()] == [1, None, -3]


def test_records_are_counted_as_the_reader_counts_them(spark, tmp_path):
    # Made-up files: blank lines before and after the header, a header alone, nothing at all, no break at the end, a repeated header.
    files = ["a,b\n1,2\n\n3,\"x \"\"y\"\"\"\n", "\n \t\na,b\n,\n", "a,b\n", "", "\n", "a,b\r\n5,6\r\n\r\n7,8", "a,b\na,b\n"]
    for i, text in enumerate(files):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    assert count_records(spark, str(tmp_path)) == read_text_csv(spark, str(tmp_path)).count() == 6
    assert count_records(spark, str(tmp_path / "2.csv")) == 0
    (tmp_path / "broken.csv").write_text('a,b\n1,"two\nlines"\n')
    assert count_records(spark, str(tmp_path)) is None


def test_payments_stay_where_they_are_when_repeated_ids_are_looked_up(spark, monkeypatch):
    # Made-up rows: ids that are missing or repeated, and shops that are missing, unknown or repeated.
    at, day = dt.datetime(2026, 3, 1), dt.date(2026, 1, 1)
    payments = [("T1", "M1"), ("T2", "M1"), ("T2", None), (None, "M1"), (None, "M1"), ("T3", "M2"), ("T4", "M9")]
    rows = {"dim_merchant": [(shop, "Shop", "Rabat", day, "Standard") for shop in ("M1", "M2", "M2")], "dim_campaign": [], "dim_outage": [],
            "fact_transaction": [(i, shop, at, "Telecom", "Orbi", Decimal(1), Decimal(0), "Cash", "Success", None) for i, shop in payments]}
    tables = {name: spark.createDataFrame(r, STAR_SCHEMA[name].schema) for name, r in rows.items()}
    no_id, twice, no_shop = "transaction_id: not_null", "transaction_id: primary_key_duplicate", "merchant_id: foreign_key"
    expected = [("T1", "M1", []), ("T2", "M1", [twice]), ("T2", None, [twice]), (None, "M1", [no_id]), (None, "M1", [no_id]),
                ("T3", "M2", [no_shop]), ("T4", "M9", [no_shop])]

    def fact():
        return quarantine.find_broken_rules(tables)["fact_transaction"].select("transaction_id", "merchant_id", quarantine.RULES)

    few = fact()
    assert "hashpartitioning(transaction_id" not in few._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(quarantine, "maybe_broadcast", lambda df: df.hint("merge"))  # as where there are too many to broadcast
    many = fact()
    assert "hashpartitioning(transaction_id" in many._jdf.queryExecution().executedPlan().toString()
    assert rows_of(few.collect()) == rows_of(many.collect()) == rows_of(expected)

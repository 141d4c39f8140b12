"""Text and money expressions against Python's own semantics."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tillpoint.functions.money import round_ratio
from tillpoint.functions.text import WHITE_SPACE, strip_text, strip_title, title_case

# Letters with unusual case rules, separators and every white-space kind.
ALPHABET = list("abzAZ -'_4.ßÈèéÉİıǆǅſª") + list(WHITE_SPACE) + ["​"]


def test_white_space_set_is_pythons():
    assert {chr(i) for i in range(0x110000) if chr(i).isspace()} == set(WHITE_SPACE)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=10), min_size=1, max_size=60))
def test_strip_and_title_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", strip_text("s").alias("a"), title_case("s").alias("b"), strip_title("s").alias("c")).collect()
    for row in got:
        assert row.a == row.s.strip()
        assert row.b == row.s.title()
        assert row.c == row.s.strip().title()


def test_named_examples(spark):
    cases = {"\t fÈS ": "Fès", "beni-mellal": "Beni-Mellal", "m'diq": "M'Diq", "4g top_up": "4G Top_Up",
             "ßeta": "Sseta", "": ""}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.t for r in df.select("s", strip_title("s").alias("t")).collect()}
    assert got == {**cases, None: None}


def _exact(n: Decimal, d: Decimal, places: int, factor: int) -> Decimal | None:
    if d == 0:
        return None
    return (factor * n / d).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6), st.integers(0, 3)),
                min_size=1, max_size=40))
def test_round_ratio_is_exact(spark, triples):
    import decimal

    decimal.getcontext().prec = 60
    rows = [(Decimal(a).scaleb(-6), Decimal(b).scaleb(-2)) for a, b, _ in triples]
    df = spark.createDataFrame(rows, "n decimal(20,6), d decimal(12,2)")
    for places, factor in [(2, 100), (3, 100), (1, 1), (2, 1)]:
        got = [x.q for x in df.select(round_ratio("n", "d", places, factor).alias("q")).collect()]
        want = [_exact(n, d, places, factor) for n, d in rows]
        assert got == want


def test_half_cases_round_away_from_zero(spark):
    df = spark.createDataFrame([(23, 160), (-23, 160), (1, 8), (0, 5), (3, 0)], "w bigint, t bigint")
    got = [x.q for x in df.select(round_ratio("w", "t", 2, 100).alias("q")).collect()]
    assert got == [Decimal("14.38"), Decimal("-14.38"), Decimal("12.50"), Decimal("0.00"), None]


def test_sentinels_and_parsing(spark):
    import datetime as dt

    from tillpoint.functions import null_to_sentinel, parse_date, parse_timestamp, sentinel_to_null

    df = spark.createDataFrame([("1.0", "2026-02-01 10:30:00"), ("-1", "2026-02-01"), (None, None)],
                               "c string, t string")
    got = df.select(sentinel_to_null("c").alias("id"), parse_date("t").alias("d"),
                    parse_timestamp("t").alias("ts"), null_to_sentinel(sentinel_to_null("c")).alias("back")).collect()
    assert [r.id for r in got] == [1, None, None]
    assert [r.back for r in got] == [1, -1, -1]
    assert [r.d for r in got] == [dt.date(2026, 2, 1), dt.date(2026, 2, 1), None]
    assert got[0].ts == dt.datetime(2026, 2, 1, 10, 30)


def test_landing_csv_keeps_first_occurrence_order(spark, tmp_path):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tillpoint.sources.landing import SOURCE_ORDER, read_landing_csv

    # Made-up roster lines: a quoted name with a comma, missing-value tokens, and a repeated id.
    lines = ["merchant_id,store_name,city,join_date,segment"]
    lines += [f"M{i % 50},\"Shop, {i}\",{'NA' if i % 7 == 0 else 'Rabat'},2026-01-0{1 + i % 9},Standard"
              for i in range(2000)]
    path = tmp_path / "roster.csv"
    path.write_text("\n".join(lines) + "\n")
    # Small splits so that the one file is read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_landing_csv(spark, str(path), date_cols=["join_date"]).cache()
        assert df.rdd.getNumPartitions() > 5
        df.count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert df.count() == 2000
    assert df.filter(F.col("city").isNull()).count() == len([i for i in range(2000) if i % 7 == 0])
    first = df.withColumn("_rn", F.row_number().over(Window.partitionBy("merchant_id").orderBy(SOURCE_ORDER)))
    got = {r.merchant_id: r.store_name for r in first.filter("_rn = 1").collect()}
    assert got == {f"M{i}": f"Shop, {i}" for i in range(50)}
    assert dict(df.dtypes)["join_date"] == "date"


def test_keep_first_matches_pandas(spark):
    import random

    import pandas as pd

    from tillpoint.operators.cleaning import keep_first

    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 3), i, rnd.random()) for i in range(500)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k1 string, k2 int, line bigint, x double")
    got = sorted((tuple(r) for r in keep_first(df, ["k1", "k2"], ["line"]).collect()), key=repr)
    pdf = pd.DataFrame(rows, columns=["k1", "k2", "line", "x"]).sort_values("line")
    firsts = pdf.drop_duplicates(["k1", "k2"], keep="first").itertuples(index=False)
    want = sorted((tuple(None if v is None or v != v else v for v in r) for r in firsts), key=repr)
    assert got == want


def test_pearson_matches_numpy_and_is_null_when_constant(spark):
    import numpy as np

    from tillpoint.operators.outages import friction_correlation

    xs = [0, 1, 0, 2, 5, 0, 3]
    ys = [3, 10, 1, 7, 40, 2, 11]
    df = spark.createDataFrame(list(zip(xs, ys)), "failed_outage_txns bigint, days_inactive bigint")
    assert abs(friction_correlation(df).first().pearson_r - np.corrcoef(xs, ys)[0, 1]) < 1e-12
    flat = spark.createDataFrame([(0, 5), (0, 9)], "failed_outage_txns bigint, days_inactive bigint")
    assert friction_correlation(flat).first().pearson_r is None
    one = spark.createDataFrame([(1, 5)], "failed_outage_txns bigint, days_inactive bigint")
    assert friction_correlation(one).first().pearson_r is None

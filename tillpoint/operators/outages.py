"""Provider outages: failure marking, cost of downtime and outage friction.

A payment is inside an outage when the outage's provider equals the
payment's provider exactly (no trimming or case folding; a padded outage
provider therefore matches nothing) and the window holds the payment time,
both ends included.  A window whose end precedes its start holds no instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.money import pct, revenue, round_money
from tillpoint.functions.time import DEFAULT_AS_OF, days_inactive, ntz_micros
from tillpoint.operators.intervals import explode_days, keyed_lookup
from tillpoint.operators.reports import FAILED, SUCCESS
from tillpoint.session import cut_lineage

_TS = "transaction_datetime"


def outage_days(outages: DataFrame) -> DataFrame:
    """``provider, _day, outage_id, _start, _end``: each valid window once per day it touches."""
    o = outages.select("provider", "outage_id", F.col("start_datetime").alias("_start"),
                       F.col("end_datetime").alias("_end"))
    return explode_days(o, F.col("_start"), F.col("_end"), "_day")


def outage_pairs(tx: DataFrame, outages: DataFrame) -> DataFrame:
    """Every (payment row, outage) pair with the payment inside the outage window.

    A payment has one calendar day, so each pair is produced exactly once.
    """
    left = tx.withColumn("_day", F.to_date(_TS))
    pairs = keyed_lookup(left, outage_days(outages), ["provider", "_day"])
    return pairs.filter(F.col(_TS).between(F.col("_start"), F.col("_end"))).drop("_day", "_start", "_end")


def outage_windows(outages: DataFrame) -> DataFrame:
    """``provider, _day, _windows``: the windows touching each provider-day, as an array."""
    return outage_days(outages).groupBy("provider", "_day").agg(
        F.collect_list(F.struct(F.col("_start").alias("s"), F.col("_end").alias("e"))).alias("_windows"))


def flag_outages(tx: DataFrame, outages: DataFrame) -> DataFrame:
    """Add ``in_outage`` (never null) without adding rows, however windows overlap."""
    left = tx.withColumn("_day", F.to_date(_TS))
    joined = keyed_lookup(left, outage_windows(outages), ["provider", "_day"], how="left")
    inside = F.exists(F.col("_windows"), lambda w: F.col(_TS).between(w["s"], w["e"]))
    return joined.withColumn("in_outage", F.coalesce(inside, F.lit(False))).drop("_day", "_windows")


def mark_outage_failures(tx: DataFrame, outages: DataFrame) -> DataFrame:
    """Every payment row with ``in_outage`` and status set to ``Failed`` inside an outage."""
    cols = tx.columns
    flagged = flag_outages(tx, outages)
    status = F.when(F.col("in_outage"), F.lit(FAILED)).otherwise(F.col("status")).alias("status")
    return flagged.select(*[status if c == "status" else F.col(c) for c in cols], "in_outage")


def status_summary(tx: DataFrame, outages: DataFrame) -> DataFrame:
    """Total, successful and failed rows as stored and after outage marking, in one pass."""
    flagged = flag_outages(tx.select("provider", _TS, "status"), outages)
    inside = F.col("in_outage")
    ok = F.col("status") == SUCCESS
    failed = F.col("status") == FAILED
    g = flagged.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(ok).alias("ok"), F.count_if(failed).alias("failed"),
        F.count_if(ok & ~inside).alias("ok_marked"), F.count_if(failed | inside).alias("failed_marked"))
    stages = F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("n").alias("total_rows"),
                 F.col("ok").alias("successful_rows"), F.col("failed").alias("failed_rows")),
        F.struct(F.lit("outage_marked").alias("stage"), F.col("n").alias("total_rows"),
                 F.col("ok_marked").alias("successful_rows"), F.col("failed_marked").alias("failed_rows")))
    return g.select(F.explode(stages).alias("s")).select("s.*")


def outage_cost(tx: DataFrame, outages: DataFrame) -> DataFrame:
    """Failed payments, lost GMV and lost commission per outage that had a failure."""
    pairs = outage_pairs(tx.filter(F.col("status") == FAILED), outages)
    g = pairs.groupBy("outage_id").agg(
        F.count(F.lit(1)).alias("failed_txns_during_outage"),
        F.sum("amount_mad").alias("gmv"), F.sum(revenue()).alias("rev"))
    info = outages.select("outage_id", "provider", "reason")
    return g.join(info, "outage_id").select(
        "outage_id", "provider", "reason", "failed_txns_during_outage",
        round_money("gmv").alias("lost_gmv_mad"),
        round_money("rev").alias("lost_commission_revenue_mad"),
    ).orderBy(F.col("lost_commission_revenue_mad").desc_nulls_last())


def outage_friction(tx: DataFrame, outages: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per shop with a successful payment: outage failures suffered and days inactive.

    One pass over the payments: each row learns how many outage windows of
    its provider contain it (a failure inside two outages counts twice), and
    one aggregation per shop takes the latest success and sums the failures'
    window counts.  Shops with only failures are left out; the null shop id
    is kept as one shop and, matching nothing, suffers no failures.
    """
    left = tx.select("merchant_id", "provider", _TS, "status").withColumn("_day", F.to_date(_TS))
    joined = keyed_lookup(left, outage_windows(outages), ["provider", "_day"], how="left")
    # size(null) is -1 without ANSI mode
    hits = F.when(F.col("_windows").isNull(), 0).otherwise(
        F.size(F.filter(F.col("_windows"), lambda w: F.col(_TS).between(w["s"], w["e"]))))
    failed = (F.col("status") == FAILED) & F.col("merchant_id").isNotNull()
    g = joined.groupBy("merchant_id").agg(
        F.max(F.when(F.col("status") == SUCCESS, F.col(_TS))).alias("last_ts"),
        F.sum(F.when(failed, hits)).alias("_fails"))
    return g.filter(F.col("last_ts").isNotNull()).select(
        "merchant_id",
        F.coalesce("_fails", F.lit(0)).cast("bigint").alias("failed_outage_txns"),
        days_inactive("last_ts", as_of).alias("days_inactive"),
    )


def friction_correlation(friction: DataFrame) -> DataFrame:
    """Sample Pearson correlation of outage failures and days inactive; null when undefined."""
    x = F.col("failed_outage_txns").cast("double")
    y = F.col("days_inactive").cast("double")
    return friction.agg(
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).cast("double").alias("pearson_r"))


def inactivity_distribution(friction: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics of days inactive per count of outage failures.

    Quartiles are exact and linearly interpolated.  A value is an outlier when
    it lies beyond ``whisker`` x IQR from the box; whiskers reach the farthest
    non-outlier values and never end inside the box.
    """
    # Two passes read the shop-level friction table: materialise it once.
    friction = cut_lineage(friction)
    d = F.col("days_inactive").cast("double")
    q = friction.groupBy("failed_outage_txns").agg(
        F.count(F.lit(1)).alias("n"), F.percentile(d, [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select("failed_outage_txns", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + whisker * (F.col("q3") - F.col("q1")))
    per = friction.join(q, "failed_outage_txns").groupBy(
        "failed_outage_txns", "n", "q1", "median", "q3").agg(
        F.min(F.when(d >= F.col("_lo"), d)).alias("_wl"),
        F.max(F.when(d <= F.col("_hi"), d)).alias("_wh"),
        F.count_if((d < F.col("_lo")) | (d > F.col("_hi"))).alias("outliers"))
    return per.select(
        "failed_outage_txns", "n", "q1", "median", "q3",
        F.least("q1", "_wl").alias("whisker_low"), F.greatest("q3", "_wh").alias("whisker_high"),
        "outliers").orderBy("failed_outage_txns")


def approx_inactivity_quantiles(friction: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of days inactive per count of outage failures (bounded memory)."""
    g = friction.groupBy("failed_outage_txns").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("days_inactive", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return g.select("failed_outage_txns", "n",
                    *[F.col("_q")[i].cast("bigint").alias(c) for i, c in enumerate(("q1", "median", "q3"))]
                    ).orderBy("failed_outage_txns")


def provider_outage_reliability(tx: DataFrame, outages: DataFrame) -> DataFrame:
    """Attempts and failures inside versus outside each provider's outage windows."""
    flagged = flag_outages(tx.select("provider", _TS, "status"), outages)
    inside = F.col("in_outage")
    failed = F.col("status") == FAILED
    g = flagged.groupBy("provider").agg(
        F.count_if(inside).alias("attempts_inside"),
        F.count_if(inside & failed).alias("failed_inside"),
        F.count_if(~inside).alias("attempts_outside"),
        F.count_if(~inside & failed).alias("failed_outside"))
    return g.withColumn("failure_rate_outside_pct", pct("failed_outside", "attempts_outside", 2))


def outage_overlaps(outages: DataFrame) -> DataFrame:
    """Pairs of incidents of the same provider whose windows share an instant.

    Incidents meet on ``(provider, day)``; a pair is kept on the day of its
    overlap start only, so each overlapping pair appears once and pairs that
    never share a day are never formed.
    """
    days = outage_days(outages)
    a = days.select(*[F.col(c).alias(f"a{c}") for c in days.columns])
    b = days.select(*[F.col(c).alias(f"b{c}") for c in days.columns])
    j = a.join(b, (F.col("aprovider") == F.col("bprovider")) & (F.col("a_day") == F.col("b_day"))
               & (F.col("aoutage_id") < F.col("boutage_id")))
    start = F.greatest("a_start", "b_start")
    end = F.least("a_end", "b_end")
    return j.filter((start <= end) & (F.to_date(start) == F.col("a_day"))).select(
        F.col("aoutage_id").alias("outage_id_a"), F.col("boutage_id").alias("outage_id_b"),
        F.col("aprovider").alias("provider"), start.alias("overlap_start"), end.alias("overlap_end"))



def outage_impact_by_city(tx: DataFrame, outages: DataFrame, merchants: DataFrame) -> DataFrame:
    """Failed payments, lost GMV and lost commission per outage and shop city.

    Pairs are first reduced to one row per (outage, shop), so the join to the
    shop dimension pairs small tables; payments of unknown or null shops drop
    out.  Lost amounts are rounded to 2 dp from unrounded sums.
    """
    pairs = outage_pairs(tx.filter((F.col("status") == FAILED) & F.col("merchant_id").isNotNull()), outages)
    per_shop = pairs.groupBy("outage_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_mad").alias("gmv"), F.sum(revenue()).alias("rev"))
    g = per_shop.join(merchants.select("merchant_id", "city"), "merchant_id").groupBy("outage_id", "city").agg(
        F.sum("n").cast("bigint").alias("failed_txns"), F.sum("gmv").alias("gmv"), F.sum("rev").alias("rev"))
    return g.select("outage_id", "city", "failed_txns", round_money("gmv").alias("lost_gmv_mad"),
                    round_money("rev").alias("lost_commission_revenue_mad"))


def provider_daily_downtime(outages: DataFrame) -> DataFrame:
    """Per provider and calendar day: incidents, seconds down and the share of the day down.

    Overlapping windows of a provider are merged first (islands of windows
    whose start is not after the latest end seen so far), so an hour covered
    by two incidents counts once.  Windows are closed intervals; a reversed
    window holds no instant.  Providers are compared exactly as stored.
    """
    valid = outages.filter(F.col("start_datetime") <= F.col("end_datetime")).select(
        "provider", "outage_id", F.col("start_datetime").alias("s"), F.col("end_datetime").alias("e"))
    w = Window.partitionBy("provider").orderBy("s", "e", "outage_id")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = valid.withColumn("_new", F.when(prev_end.isNull() | (F.col("s") > prev_end), 1).otherwise(0))
    islands = flagged.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy("provider", "_island").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    day_start = F.col("_day").cast("timestamp_ntz")
    day_end = F.date_add("_day", 1).cast("timestamp_ntz")
    # Microseconds between two zone-less times, free of any zone's clock changes.
    per_day = explode_days(merged, F.col("s"), F.col("e"), "_day").select(
        "provider", F.col("_day").alias("day"),
        (ntz_micros(F.least("e", day_end)) - ntz_micros(F.greatest("s", day_start))).alias("_micros"))
    incidents = explode_days(valid, F.col("s"), F.col("e"), "_day").groupBy(
        "provider", F.col("_day").alias("day")).agg(F.count(F.lit(1)).alias("incidents"))
    down = per_day.groupBy("provider", "day").agg(
        F.floor(F.sum("_micros") / F.lit(1_000_000)).cast("bigint").alias("down_seconds"))
    return incidents.join(down, ["provider", "day"]).select(
        "provider", "day", "incidents", "down_seconds",
        pct("down_seconds", F.lit(86400), 2).alias("down_pct"))

"""Business reports over the payment fact.

All reports read payments as given (raw feed or cleaned fact): "successful"
means ``status`` exactly ``'Success'``, GMV is ``sum(amount_mad)`` and revenue
``sum(amount_mad * commission_rate)``; null amounts add nothing but their rows
still count.  Ratios use unrounded sums and are rounded once, half away from
zero; a zero or null denominator gives null.

Reports that need shop attributes aggregate payments to one row per shop (or
shop and month) *before* joining the shop dimension.  The partial aggregation
absorbs the hot shop on the map side, and the join then pairs one row per key
on each side, so it cannot skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.money import pct, revenue, round_money, round_ratio
from tillpoint.functions.text import strip_text
from tillpoint.functions.time import month_text

SUCCESS = "Success"
FAILED = "Failed"
WALLET = "Wallet"


def successful(tx: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``Success``."""
    return tx.filter(F.col("status") == SUCCESS)


def _money_aggs():
    return [
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount_mad").alias("gmv"),
        F.sum(revenue()).alias("rev"),
    ]


def _with_growth(monthly: DataFrame) -> DataFrame:
    # One row per month: a global window over a few dozen rows.
    w = Window.orderBy("month")
    return monthly.withColumn("_prev", F.lag("rev").over(w))


def monthly_financials(tx: DataFrame) -> DataFrame:
    """GMV, revenue, count, take rate and month-over-month revenue growth per month."""
    monthly = successful(tx).groupBy(month_text("transaction_datetime").alias("month")).agg(*_money_aggs())
    monthly = _with_growth(monthly)
    return monthly.select(
        "month",
        round_money("gmv").alias("total_gmv_mad"),
        round_money("rev").alias("net_revenue_mad"),
        F.col("txns").alias("total_txns"),
        pct("rev", "gmv", 3).alias("blended_take_rate_pct"),
        pct(F.col("rev") - F.col("_prev"), "_prev", 2).alias("mom_net_revenue_growth_pct"),
    ).orderBy(F.col("month").desc())


def merchant_totals(tx: DataFrame, *extra_keys) -> DataFrame:
    """Successful count, GMV, revenue and wallet count per shop (and extra keys)."""
    return successful(tx).groupBy("merchant_id", *extra_keys).agg(
        *_money_aggs(), F.count_if(F.col("payment_method") == WALLET).alias("wallet"))


def city_margins(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Successful count, GMV, revenue and take rate per shop city."""
    per_shop = merchant_totals(tx).join(merchants.select("merchant_id", "city"), "merchant_id")
    by_city = per_shop.groupBy("city").agg(
        F.sum("txns").alias("txns"), F.sum("gmv").alias("gmv"), F.sum("rev").alias("rev"))
    return by_city.select(
        "city",
        F.col("txns").cast("bigint").alias("total_success_txns"),
        round_money("gmv").alias("total_gmv_mad"),
        round_money("rev").alias("net_revenue_mad"),
        pct("rev", "gmv", 3).alias("city_take_rate_pct"),
    ).orderBy(F.col("net_revenue_mad").desc_nulls_last())


def product_economics(tx: DataFrame) -> DataFrame:
    """Per service and provider: count, GMV, revenue and the plain mean commission rate."""
    g = successful(tx).groupBy("service", "provider").agg(
        *_money_aggs(), F.sum("commission_rate").alias("rate_sum"),
        F.count("commission_rate").alias("rate_n"))
    return g.select(
        "service", "provider",
        F.col("txns").alias("transaction_count"),
        round_money("gmv").alias("total_gmv_mad"),
        round_money("rev").alias("net_revenue_mad"),
        pct("rate_sum", "rate_n", 2).alias("avg_commission_rate_pct"),
    ).orderBy(F.col("net_revenue_mad").desc_nulls_last())


def wallet_penetration(tx: DataFrame) -> DataFrame:
    """Monthly share of successful payments paid by wallet, by count."""
    g = successful(tx).groupBy(month_text("transaction_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("payment_method") == WALLET).alias("wallet_transactions"))
    return g.withColumn(
        "wallet_penetration_rate_pct", pct("wallet_transactions", "total_transactions", 2)
    ).orderBy("month")


def segment_wallet_adoption(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Wallet share of successful payments per shop segment."""
    per_shop = merchant_totals(tx).join(merchants.select("merchant_id", "segment"), "merchant_id")
    g = per_shop.groupBy("segment").agg(
        F.sum("txns").cast("bigint").alias("total_txns"), F.sum("wallet").cast("bigint").alias("wallet_txns"))
    return g.withColumn("wallet_adoption_pct", pct("wallet_txns", "total_txns", 2))


def wallet_adoption_by_segment_month(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Monthly wallet share of successful payments per shop segment."""
    per_shop = merchant_totals(tx, month_text("transaction_datetime").alias("month")).join(
        merchants.select("merchant_id", "segment"), "merchant_id")
    g = per_shop.groupBy("segment", "month").agg(
        F.sum("txns").cast("bigint").alias("total_txns"), F.sum("wallet").cast("bigint").alias("wallet_txns"))
    return g.withColumn("wallet_share_pct", pct("wallet_txns", "total_txns", 2))


def average_ticket(tx: DataFrame) -> DataFrame:
    """Count and exact mean amount per payment method and service."""
    g = successful(tx).groupBy("payment_method", "service").agg(
        F.count("transaction_id").alias("txns"),
        F.sum("amount_mad").alias("amount_sum"),
        F.count("amount_mad").alias("amount_n"))
    return g.select(
        "payment_method", "service", "txns",
        round_ratio("amount_sum", "amount_n", 2).alias("avg_ticket_size_mad"),
    ).orderBy("service", "payment_method")


def success_rate(tx: DataFrame) -> DataFrame:
    """Attempts, successes, failures and success rate per service and provider."""
    g = tx.groupBy("service", "provider").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.count_if(F.col("status") == SUCCESS).alias("successful_txns"),
        F.count_if(F.col("status") == FAILED).alias("failed_txns"))
    return g.withColumn("success_rate_pct", pct("successful_txns", "total_attempts", 2)).orderBy(
        "success_rate_pct")


def campaign_romi(tx: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Promotion payments, GMV, revenue and revenue over budget per campaign.

    Payments are reduced to one row per campaign id before the join, so the
    join is between two small tables whatever the feed size.  Campaigns that
    share a trimmed name and a budget are one group.
    """
    per_id = successful(tx).filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(*_money_aggs())
    cal = campaigns.select("campaign_id", strip_text("campaign_name").alias("campaign_name"),
                           F.col("budget").alias("campaign_budget"))
    g = per_id.join(cal, "campaign_id").groupBy("campaign_name", "campaign_budget").agg(
        F.sum("txns").cast("bigint").alias("promo_txns"), F.sum("gmv").alias("gmv"), F.sum("rev").alias("rev"))
    return g.select(
        "campaign_name", "campaign_budget", "promo_txns",
        round_money("gmv").alias("promo_gmv"),
        round_money("rev").alias("promo_net_revenue"),
        round_ratio("rev", "campaign_budget", 2).alias("return_on_marketing_investment_romi"),
    )


def headline_kpis(tx: DataFrame) -> DataFrame:
    """Whole-period totals in one row."""
    ok = F.col("status") == SUCCESS
    g = tx.agg(
        F.sum(F.when(ok, F.col("amount_mad"))).alias("gmv"),
        F.sum(F.when(ok, revenue())).alias("rev"),
        F.count(F.lit(1)).alias("total_attempts"),
        F.count_if(ok).alias("successful_txns"),
        F.count_distinct(F.when(ok, F.col("merchant_id"))).alias("active_merchants"),
    )
    return g.select(
        round_money("gmv").alias("total_gmv_mad"),
        round_money("rev").alias("net_revenue_mad"),
        pct("rev", "gmv", 2).alias("blended_take_rate_pct"),
        "total_attempts", "successful_txns", "active_merchants",
    )


def provider_monthly_take_rate(tx: DataFrame) -> DataFrame:
    """GMV, revenue and take rate per provider and month."""
    g = successful(tx).groupBy("provider", month_text("transaction_datetime").alias("month")).agg(*_money_aggs())
    return g.select(
        "provider", "month", "txns",
        round_money("gmv").alias("gmv_mad"),
        round_money("rev").alias("net_revenue_mad"),
        pct("rev", "gmv", 3).alias("take_rate_pct"),
    )


def merchant_monthly_revenue(tx: DataFrame) -> DataFrame:
    """Successful count and unrounded GMV and revenue per shop and month."""
    g = successful(tx).groupBy("merchant_id", month_text("transaction_datetime").alias("month")).agg(*_money_aggs())
    return g.select(
        "merchant_id", "month", "txns",
        F.col("gmv").cast("decimal(38,2)").alias("gmv_mad"),
        F.col("rev").cast("decimal(38,6)").alias("net_revenue_mad"),
    )


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-null value, most frequent first."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)).orderBy(F.col(count_name).desc(), column))


def merchant_city_distribution(merchants: DataFrame) -> DataFrame:
    """Cleaned shops per city, most frequent first."""
    return value_counts(merchants, "city", "merchants")


def status_counts(tx: DataFrame, stage: str) -> DataFrame:
    """Total, successful and failed rows of one stage."""
    return tx.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("status") == SUCCESS).alias("successful_rows"),
        F.count_if(F.col("status") == FAILED).alias("failed_rows"),
    ).select(F.lit(stage).alias("stage"), "*")

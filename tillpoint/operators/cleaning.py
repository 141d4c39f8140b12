"""Cleaning of the four raw landing tables into the star schema.

The rules mirror the shop network's landing conventions:

* the shop master file keeps the first line of each shop id (smallest
  ``line_no``); ids are compared exactly as stored;
* the payment feed drops re-deliveries of the same payment, grouped by
  ``(merchant_id, transaction_datetime, amount_mad, provider)`` as stored,
  keeping the earliest delivery; then non-positive and null amounts;
* text columns are trimmed of Unicode white space and, where the column is a
  label, title-cased.  ``provider`` is only trimmed in payments and left
  exactly as stored in the outage log, so a padded outage provider matches
  no payment.

"Keep first" is a ``row_number() == 1`` filter, which Spark plans as a partial
group limit before the shuffle: every map task forwards at most one row per
key, so a key holding a third of the feed costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.text import strip_text, strip_title

PAYMENT_GROUP_KEY = ("merchant_id", "transaction_datetime", "amount_mad", "provider")
PAYMENT_DELIVERY_ORDER = ("received_at", "transaction_id")


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first by ``order_by`` (null keys equal each other)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_delivery(tx: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the one with the greatest ``received_at``."""
    return keep_first(tx, ["transaction_id"], [F.col("received_at").desc()])


def keep_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is above zero; zero, negative and null rows go."""
    return df.filter(F.col(column) > 0)


def clean_merchants(raw: DataFrame) -> DataFrame:
    """Shop dimension: first roster line per exact ``merchant_id``, text normalised."""
    first = keep_first(raw, ["merchant_id"], ["line_no"])
    return first.select(
        "merchant_id",
        strip_text("store_name").alias("store_name"),
        strip_title("city").alias("city"),
        "join_date",
        strip_title("segment").alias("segment"),
    )


def clean_campaigns(raw: DataFrame) -> DataFrame:
    """Campaign dimension: every row kept, name trimmed, target service normalised."""
    return raw.select(
        "campaign_id",
        strip_text("campaign_name").alias("campaign_name"),
        "start_date",
        "end_date",
        strip_title("target_service").alias("target_service"),
        "target_provider",
        "budget",
    )


def clean_outages(raw: DataFrame) -> DataFrame:
    """Outage dimension: every row kept, reason trimmed, provider left as stored."""
    return raw.select(
        "outage_id", "provider", "start_datetime", "end_datetime",
        strip_text("reason").alias("reason"),
    )


def dedupe_payments(raw: DataFrame) -> DataFrame:
    """Step 1 of payment cleaning: one row per delivery group, the earliest delivery."""
    return keep_first(raw, PAYMENT_GROUP_KEY, PAYMENT_DELIVERY_ORDER)


def clean_payments(raw: DataFrame) -> DataFrame:
    """Fact table: re-deliveries dropped, positive amounts only, labels normalised."""
    kept = keep_positive(dedupe_payments(raw), "amount_mad")
    return kept.select(
        "transaction_id",
        "merchant_id",
        "transaction_datetime",
        strip_title("service").alias("service"),
        strip_text("provider").alias("provider"),
        "amount_mad",
        "commission_rate",
        strip_title("payment_method").alias("payment_method"),
        strip_title("status").alias("status"),
        "campaign_id",
    )


def clean_all(raw_tables) -> dict[str, DataFrame]:
    """The four star-schema candidates from a :class:`RawTables` bundle."""
    return {
        "dim_merchant": clean_merchants(raw_tables.merchant_roster),
        "dim_campaign": clean_campaigns(raw_tables.campaign_calendar),
        "dim_outage": clean_outages(raw_tables.outage_log),
        "fact_transaction": clean_payments(raw_tables.payments),
    }


def _report_row(name: str, df: DataFrame, input_rows: Column, duplicates: Column,
                invalid: Column, null_amounts: Column) -> DataFrame:
    return df.agg(
        input_rows.cast("bigint").alias("input_rows"),
        duplicates.cast("bigint").alias("duplicates_removed"),
        invalid.cast("bigint").alias("invalid_amounts"),
        null_amounts.cast("bigint").alias("null_amounts"),
    ).select(F.lit(name).alias("table_name"), "*")


def quality_report(raw_tables) -> DataFrame:
    """Rows read, duplicates removed, bad amounts dropped and rows kept per raw table.

    The payment figures come from one hash aggregation over the delivery groups:
    a group's amount is part of its key, so the surviving row's amount is known
    without picking the row.
    """
    zero = F.lit(0)
    groups = raw_tables.payments.groupBy(*PAYMENT_GROUP_KEY).agg(F.count(F.lit(1)).alias("n"))
    payments = _report_row(
        "payments", groups,
        F.coalesce(F.sum("n"), zero),
        F.coalesce(F.sum("n"), zero) - F.count(F.lit(1)),
        F.count_if(F.col("amount_mad") <= 0),
        F.count_if(F.col("amount_mad").isNull()),
    )
    roster = raw_tables.merchant_roster
    merchants = _report_row(
        "merchant_roster", roster.select("merchant_id"),
        F.count(F.lit(1)), F.count(F.lit(1)) - F.count_distinct(F.col("merchant_id")), zero, zero,
    )
    campaigns = _report_row("campaign_calendar", raw_tables.campaign_calendar.select("campaign_id"),
                            F.count(F.lit(1)), zero, zero, zero)
    outages = _report_row("outage_log", raw_tables.outage_log.select("outage_id"),
                          F.count(F.lit(1)), zero, zero, zero)
    report = merchants.unionByName(campaigns).unionByName(outages).unionByName(payments)
    return report.withColumn(
        "output_rows",
        F.col("input_rows") - F.col("duplicates_removed") - F.col("invalid_amounts") - F.col("null_amounts"),
    )


def duplicate_payment_audit(raw: DataFrame) -> DataFrame:
    """Every delivery group that cleaning collapses, with its size and surviving id.

    Groups with more than one row are found first by a fixed-width hash count
    over the key columns; only their rows go through the distinct count, the
    status set and the survivor pick.  A group of any size is reduced on the
    map side in both steps.
    """
    key = list(PAYMENT_GROUP_KEY)
    repeated = (raw.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).drop("_n"))
    # Null keys must match each other, as they do in the grouping.
    cond = [raw[c].eqNullSafe(repeated[c]) for c in key]
    rows = raw.join(repeated, cond, "left_semi")
    survivor = F.min(F.struct(*[F.col(c) for c in PAYMENT_DELIVERY_ORDER]))
    return (
        rows.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("transaction_id").alias("distinct_ids"),
            survivor.getField("transaction_id").alias("kept_transaction_id"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
    )

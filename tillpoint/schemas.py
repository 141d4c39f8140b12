"""Declared schemas of the raw landing tables and of the star schema.

Raw tables are read with these schemas so that a file with drifted types fails
at the scan instead of silently changing a report.  The star-schema specs carry
the keys, required columns and text limits that the warehouse enforces.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TS = T.TimestampNTZType()

RAW_PAYMENTS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("transaction_datetime", TS),
    T.StructField("service", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("amount_mad", T.DecimalType(10, 2)),
    T.StructField("commission_rate", T.DecimalType(5, 4)),
    T.StructField("payment_method", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("received_at", TS),
])

RAW_MERCHANT_ROSTER = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("join_date", T.DateType()),
    T.StructField("segment", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

RAW_CAMPAIGN_CALENDAR = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("target_service", T.StringType()),
    T.StructField("target_provider", T.StringType()),
    T.StructField("budget", T.DecimalType(12, 2)),
])

RAW_OUTAGE_LOG = T.StructType([
    T.StructField("outage_id", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("start_datetime", TS),
    T.StructField("end_datetime", TS),
    T.StructField("reason", T.StringType()),
])

RAW_PROVIDER_SETTLEMENTS = T.StructType([
    T.StructField("settlement_id", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("settled_txns", T.LongType()),
    T.StructField("settled_amount_mad", T.DecimalType(14, 2)),
    T.StructField("commission_paid_mad", T.DecimalType(14, 2)),
])

RAW_WALLET_PAYMENTS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("wallet_id", T.LongType()),
])

RAW_SCHEMAS = {
    "payments": RAW_PAYMENTS,
    "merchant_roster": RAW_MERCHANT_ROSTER,
    "campaign_calendar": RAW_CAMPAIGN_CALENDAR,
    "outage_log": RAW_OUTAGE_LOG,
    "provider_settlements": RAW_PROVIDER_SETTLEMENTS,
    "wallet_payments": RAW_WALLET_PAYMENTS,
}

DIM_MERCHANT = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("join_date", T.DateType()),
    T.StructField("segment", T.StringType()),
])

DIM_CAMPAIGN = RAW_CAMPAIGN_CALENDAR

DIM_OUTAGE = RAW_OUTAGE_LOG

FACT_TRANSACTION = T.StructType([f for f in RAW_PAYMENTS.fields if f.name != "received_at"])


@dataclass(frozen=True)
class TableSpec:
    """What the warehouse enforces for one star-schema table."""

    name: str
    schema: T.StructType
    key: str
    nullable: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in self.nullable]


# Text limits of the star schema, in characters.
ID_LIMIT = 50
NAME_LIMIT = 100
REASON_LIMIT = 255

STAR_SCHEMA = {
    "dim_merchant": TableSpec(
        "dim_merchant", DIM_MERCHANT, "merchant_id",
        max_length={"merchant_id": ID_LIMIT, "store_name": NAME_LIMIT,
                    "city": ID_LIMIT, "segment": ID_LIMIT},
    ),
    "dim_campaign": TableSpec(
        "dim_campaign", DIM_CAMPAIGN, "campaign_id", nullable=("target_provider",),
        max_length={"campaign_name": NAME_LIMIT, "target_service": ID_LIMIT,
                    "target_provider": ID_LIMIT},
    ),
    "dim_outage": TableSpec(
        "dim_outage", DIM_OUTAGE, "outage_id",
        max_length={"provider": ID_LIMIT, "reason": REASON_LIMIT},
    ),
    "fact_transaction": TableSpec(
        "fact_transaction", FACT_TRANSACTION, "transaction_id",
        nullable=("merchant_id", "campaign_id"),
        max_length={"transaction_id": ID_LIMIT, "merchant_id": ID_LIMIT, "service": ID_LIMIT,
                    "provider": ID_LIMIT, "payment_method": ID_LIMIT, "status": ID_LIMIT},
    ),
}

"""Alerts when a provider fails far more often than it usually does at that hour.

Payments are counted per provider and clock hour.  An hour is closed once the feed has reached the latest arrival
that still counts for it, so a closed hour never changes and its alert, once raised, stays as it is.  Hours and
alerts are two keyed tables under the sink; each skips a batch that it has already merged, so no alert comes twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.functions.money import pct
from tillpoint.operators.reports import FAILED
from tillpoint.streaming.jobs import HOURLY_LATENESS_DAYS, HOURLY_SCHEMA, StreamPaths, added_up, arrived_late, hourly_counts, watch_payments
from tillpoint.streaming.snapshot import KeyedSnapshot

KEY = ["provider", "window_start"]
# The days before, whose same hour a failure rate is compared with.
BASELINE_DAYS = 7
HOURS_SCHEMA = T.StructType([*HOURLY_SCHEMA.fields, T.StructField("latest_arrival", T.TimestampNTZType())])
ALERT_SCHEMA = T.StructType([*HOURLY_SCHEMA.fields, T.StructField("failure_rate_pct", T.DecimalType(38, 2)),
                             T.StructField("baseline_rate_pct", T.DecimalType(38, 2))])


def failure_alerts(hours: DataFrame, margin: int = 20) -> DataFrame:
    """Closed hours whose failure rate exceeds the baseline by more than ``margin`` percentage points.

    ``hours`` has a row per provider and hour.  Hours without a payment at the same time on the days before are left out.
    """
    reached = hours.agg(F.max("latest_arrival").cast("string")).first()[0]
    day = F.make_dt_interval(days=F.lit(HOURLY_LATENESS_DAYS))
    closed = hours.where(F.col("window_end") + day <= F.lit(reached).cast("timestamp_ntz"))
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(BASELINE_DAYS)),
                                  lambda d: F.col("window_start") + F.make_dt_interval(days=d)))
    usual = (hours.select("provider", later.alias("window_start"), "attempts", "failed_txns").groupBy(*KEY)
             .agg(F.sum("attempts").alias("usual_attempts"), F.sum("failed_txns").alias("usual_failed")))

    def count(name: str) -> F.Column:
        return F.col(name).cast("decimal(15,0)")

    above = (count("failed_txns") * count("usual_attempts") - count("usual_failed") * count("attempts")) * 100
    return (closed.join(usual, KEY).where((F.col("attempts") > 0) & (F.col("usual_attempts") > 0))
            .where(above > count("attempts") * count("usual_attempts") * margin)
            .select(*HOURLY_SCHEMA.fieldNames(), pct("failed_txns", "attempts", 2).alias("failure_rate_pct"),
                    pct("usual_failed", "usual_attempts", 2).alias("baseline_rate_pct")))


def _alerts(spark: SparkSession, paths: StreamPaths) -> KeyedSnapshot:
    return KeyedSnapshot(spark, f"{paths.sink}/alerts", KEY, ALERT_SCHEMA, buckets=1)


def watch_failures(spark: SparkSession, source_dir: str, paths: StreamPaths, margin: int = 20, pattern: str = "payments.parquet",
                   max_files: int | None = None, available_now: bool = True, interval: str | None = None):
    """Count the feed's payments per hour and add each batch's new alerts to the table of alerts."""
    counts = ~arrived_late(HOURLY_LATENESS_DAYS)
    hours, alerts = KeyedSnapshot(spark, f"{paths.sink}/hours", KEY, HOURS_SCHEMA, buckets=8), _alerts(spark, paths)

    def merge(rows: DataFrame, epoch: int) -> None:
        new = hourly_counts(rows, F.count_if(counts).alias("attempts"), F.count_if(counts & (F.col("status") == FAILED)).alias("failed_txns"),
                            F.max("received_at").alias("latest_arrival"))
        hours.merge(new, epoch, resolve=added_up(hours, window_end=F.max, latest_arrival=F.max))
        alerts.merge(failure_alerts(hours.read(), margin).join(alerts.read(), KEY, "left_anti"), epoch)

    return watch_payments(spark, source_dir, paths, ["transaction_datetime", "provider", "status"], merge,
                          pattern, max_files, available_now, interval)


def read_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _alerts(spark, paths).read()


def provider_failure_alerts(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None, margin: int = 20) -> DataFrame:
    """Run the payment feed through the alerts and return all that were raised."""
    paths = paths or StreamPaths.fresh(spark, "alerts")
    watch_failures(spark, tables_dir, paths, margin)
    return read_alerts(spark, paths)

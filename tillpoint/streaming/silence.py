"""Alerts for shops that have gone quiet, while they can still be won back.

A shop's latest payment falls due for an alert after ``days`` without another one.  Open payments are a keyed table
with one row per shop; a newer payment that arrives in time closes the older ones.  The clock is the feed itself: each
batch moves it to the latest arrival, and all open payments that are due by then raise an alert, whichever shops
the batch held.  So no alert waits for its own shop to pay again.

Tables skip a batch that they have merged already, and an alert is added only where none exists, so a restart repeats
nothing.  A re-sent payment arrives later than the first copy and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.functions.time import DEFAULT_AS_OF, ts_ntz
from tillpoint.operators.reports import successful
from tillpoint.sources.tables import read_raw
from tillpoint.streaming.jobs import StreamPaths, raw_feed, run_stream
from tillpoint.streaming.snapshot import KeyedSnapshot

#: Days without a payment until the alert; the same as in the churn labels, where a shop is then at risk.
SILENT_DAYS = 15
_TIME = T.TimestampNTZType()
OPEN_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("payments", T.ArrayType(T.StructType([T.StructField("at", _TIME), T.StructField("arrived", _TIME)]))),
])
CLOCK_SCHEMA = T.StructType([T.StructField("feed", T.StringType()), T.StructField("reached", _TIME)])
ALERT_SCHEMA = T.StructType([T.StructField("merchant_id", T.StringType()), T.StructField("last_active", _TIME), T.StructField("alert_at", _TIME)])


def due(at: Column, days: int) -> Column:
    """When a payment's silence has lasted too long."""
    return at + F.make_dt_interval(days=F.lit(days))


def open_payments(rows: DataFrame, days: int) -> DataFrame:
    """Each shop's payments that may still raise an alert or prevent one.

    Payments are first reduced within each day, so that a busy shop brings a few rows per day to its own row: those
    without a later one in time, and the day's first to arrive, which may close payments of earlier days.
    """
    moments = rows.groupBy("merchant_id", F.col("transaction_datetime").alias("at")).agg(F.min("received_at").alias("arrived"))
    day = Window.partitionBy("merchant_id", F.to_date("at"))
    later = F.min("arrived").over(day.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1))
    return (moments.withColumn("later", later).withColumn("first", F.min("arrived").over(day))
            .where(F.col("later").isNull() | (F.col("later") >= due(F.col("at"), days)) | (F.col("arrived") == F.col("first")))
            .groupBy("merchant_id").agg(F.collect_list(F.struct("at", "arrived")).alias("payments")))


def still_open(payments: DataFrame, days: int) -> DataFrame:
    """``payments`` with ``open``: False for those that a later one of their shop closes in time.

    Of several payments at one moment, only the first to arrive is open.
    """
    latest_first = Window.partitionBy("merchant_id").orderBy(F.desc("at"), "arrived")
    later = F.min("arrived").over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    again = F.col("at").eqNullSafe(F.lag("at").over(latest_first))
    return payments.withColumn("open", ~again & F.coalesce(later >= due(F.col("at"), days), F.lit(True)))


def _tables(spark: SparkSession, paths: StreamPaths) -> tuple[KeyedSnapshot, KeyedSnapshot, KeyedSnapshot]:
    return (KeyedSnapshot(spark, f"{paths.sink}/open", ["merchant_id"], OPEN_SCHEMA),
            KeyedSnapshot(spark, f"{paths.sink}/clock", ["feed"], CLOCK_SCHEMA, buckets=1),
            KeyedSnapshot(spark, f"{paths.sink}/alerts", ["merchant_id", "last_active"], ALERT_SCHEMA, buckets=4))


def watch_silence(spark: SparkSession, source_dir: str, shops: DataFrame, paths: StreamPaths, days: int = SILENT_DAYS, as_of: str = DEFAULT_AS_OF,
                  pattern: str = "payments.parquet", max_files: int | None = None, available_now: bool = True, interval: str | None = None):
    """Add an alert for each of ``shops`` that has been silent for ``days``, as far as the feed tells by ``as_of``.

    Payments that arrive ``days`` or more after they were made come too late to count.
    """
    known = shops.select("merchant_id").distinct()
    waiting, clock, alerts = _tables(spark, paths)

    def merge(batch: DataFrame, epoch: int) -> None:
        before = clock.read().first() if clock.committed_epoch() < epoch else None
        counting = successful(batch).where(F.col("received_at") < due(F.col("transaction_datetime"), days)).join(known, "merchant_id", "left_semi")

        def resolve(rows: DataFrame) -> DataFrame:
            # Shuffled as they are stored, a row per shop.
            payments = still_open(rows.repartition("merchant_id").select("merchant_id", F.inline("payments")), days)
            kept = F.col("open")
            if before:  # what was due by the last batch has had its alert
                kept &= due(F.col("at"), days) > F.lit(before["reached"]).cast(_TIME)
            return payments.groupBy("merchant_id").agg(F.collect_list(F.when(kept, F.struct("at", "arrived"))).alias("payments"))

        waiting.merge(open_payments(counting, days), epoch, resolve=resolve)
        clock.merge(batch.agg(F.lit("payments").alias("feed"), F.max("received_at").alias("reached")).where("reached is not null"), epoch,
                    resolve=lambda rows: rows.groupBy("feed").agg(F.max("reached").alias("reached")))
        reached = clock.read().first()
        if reached:
            found = waiting.read().select("merchant_id", F.explode("payments").alias("p")).select(
                "merchant_id", F.col("p.at").alias("last_active"), due(F.col("p.at"), days).alias("alert_at"))
            new = found.where(F.col("alert_at") <= F.least(F.lit(reached["reached"]).cast(_TIME), ts_ntz(as_of)))
            alerts.merge(new.join(alerts.read(), ["merchant_id", "last_active"], "left_anti"), epoch)

    feed = raw_feed(spark, source_dir, pattern, max_files).select("merchant_id", "transaction_datetime", "status", "received_at")
    writer = (feed.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(merge))
    return run_stream(writer, available_now, interval)


def read_silence_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _tables(spark, paths)[2].read()


def stream_merchant_silence_alerts(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None, days: int = SILENT_DAYS) -> DataFrame:
    """Run the payment feed through the alerts and return all that were raised."""
    paths = paths or StreamPaths.fresh(spark, "silence")
    watch_silence(spark, tables_dir, read_raw(spark, tables_dir, "merchant_roster"), paths, days)
    return read_silence_alerts(spark, paths)

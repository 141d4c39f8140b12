"""Structured Streaming jobs over the payment feed.

The feed is the folder where payment files land (for a delivery folder, the
``payments.parquet`` dataset in it).  It is read with ``readStream`` and the
declared schema, in file-arrival order, ``max_files`` files per micro-batch.
Re-sent copies (same ``transaction_id`` and ``received_at``) count once, whatever
the order in which files land (see :mod:`tillpoint.streaming.deliveries`).

Each job keeps its progress in a checkpoint folder; restarting it with the
same checkpoint and sink continues after the last committed batch.  Each batch's
figures are added to a :class:`KeyedSnapshot`, which skips a batch that is
replayed, so no state is kept between batches but the tables themselves.  When called with only a
session and a folder, a job processes everything available
(``Trigger.AvailableNow``) into fresh folders and returns the final table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.functions.money import pct, revenue, round_money
from tillpoint.functions.time import event_time, from_event_time, month_text
from tillpoint.operators.cleaning import latest_delivery
from tillpoint.operators.reports import FAILED, SUCCESS
from tillpoint.schemas import RAW_PAYMENTS
from tillpoint.session import scratch_path
from tillpoint.sources.fs import is_folder
from tillpoint.streaming.deliveries import Deliveries
from tillpoint.streaming.snapshot import KeyedSnapshot

# Deliveries later than this after the payment are left out of monthly totals.
MONTHLY_LATENESS_DAYS = 7
# Deliveries later than this after the payment are left out of hourly windows.
HOURLY_LATENESS_DAYS = 1


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output."""

    checkpoint: str
    sink: str

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> StreamPaths:
        base = scratch_path(spark, f"stream-{name}")
        return StreamPaths(f"{base}/checkpoint", f"{base}/sink")


def raw_feed(spark: SparkSession, source_dir: str, pattern: str = "payments.parquet",
             max_files: int | None = None) -> DataFrame:
    """The payment feed as a stream with its declared schema."""
    folder = f"{source_dir.rstrip('/')}/{pattern}"
    if not set(pattern) & set("*?[{") and is_folder(spark, folder):
        source_dir, pattern = folder, "*.parquet"  # the table is a folder of part files
    reader = spark.readStream.schema(RAW_PAYMENTS).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_dir)


def watch_payments(spark: SparkSession, source_dir: str, paths: StreamPaths, columns: list[str] | None,
                   merge: Callable[[DataFrame, int], None], pattern: str = "payments.parquet", max_files: int | None = None,
                   available_now: bool = True, interval: str | None = None):
    """Call ``merge`` with each batch's deliveries that no earlier batch had, and the number of the batch."""
    taken = deliveries_of(spark, paths, columns)
    writer = (raw_feed(spark, source_dir, pattern, max_files).writeStream.option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda batch, epoch: merge(taken.take(batch, epoch), epoch)))
    return run_stream(writer, available_now, interval)


def deliveries_of(spark: SparkSession, paths: StreamPaths, columns: list[str] | None = None) -> Deliveries:
    """The deliveries that the job with these ``paths`` has taken in."""
    return Deliveries(spark, f"{paths.sink}/deliveries", columns)


def run_stream(writer, available_now: bool = True, interval: str | None = None):
    """Process what is available and stop, or start a long-running query and return it.

    ``interval`` (for example ``"1 minute"``) spaces the micro-batches of a
    long-running query; without it each batch starts when the last ends.
    """
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return (writer.trigger(processingTime=interval) if interval else writer).start()


def arrived_late(days: int) -> F.Column:
    return F.col("received_at") > F.col("transaction_datetime") + F.make_dt_interval(days=F.lit(days))


# -- landing -------------------------------------------------------------------------

def land_payments(spark: SparkSession, source_dir: str, paths: StreamPaths, pattern: str = "payments.parquet",
                  max_files: int | None = None, available_now: bool = True, interval: str | None = None):
    """Append each delivery once to the landing table, which has a folder per arrival day."""
    return watch_payments(spark, source_dir, paths, None, lambda rows, epoch: None, pattern, max_files, available_now, interval)


def read_landing(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return deliveries_of(spark, paths).read()


def stream_payment_landing(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Land the payment feed once per delivery and return the landing table."""
    paths = paths or StreamPaths.fresh(spark, "landing")
    land_payments(spark, tables_dir, paths)
    return read_landing(spark, paths)


def added_up(target: KeyedSnapshot, **others: Callable[[str], F.Column]) -> Callable[[DataFrame], DataFrame]:
    """Merges rows of one key by adding up each column, or by the function that ``others`` names for it."""
    columns = [f for f in target.schema.fields if f.name not in target.key]
    return lambda rows: rows.groupBy(*target.key).agg(*(others.get(f.name, F.sum)(f.name).cast(f.dataType).alias(f.name) for f in columns))


# -- monthly totals --------------------------------------------------------------------

MONTHLY_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("late", T.BooleanType()),
    T.StructField("rows", T.LongType()),
    T.StructField("txns", T.LongType()),
    T.StructField("gmv", T.DecimalType(38, 2)),
    T.StructField("rev", T.DecimalType(38, 6)),
])


def monthly_totals(spark: SparkSession, source_dir: str, paths: StreamPaths, pattern: str = "payments.parquet",
                   max_files: int | None = None, available_now: bool = True, interval: str | None = None):
    """Keep per-month successful totals, and late-row counts as a side output, current."""
    ok = F.col("status") == SUCCESS
    target = KeyedSnapshot(spark, paths.sink, ["month", "late"], MONTHLY_SCHEMA, buckets=4)

    def merge(rows: DataFrame, epoch: int) -> None:
        target.merge(rows.groupBy(month_text("transaction_datetime").alias("month"), arrived_late(MONTHLY_LATENESS_DAYS).alias("late")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("txns"),
            F.sum(F.when(ok, F.col("amount_mad"))).cast("decimal(38,2)").alias("gmv"),
            F.sum(F.when(ok, revenue())).cast("decimal(38,6)").alias("rev")), epoch, resolve=added_up(target))

    return watch_payments(spark, source_dir, paths, ["transaction_datetime", "status", "amount_mad", "commission_rate"], merge,
                          pattern, max_files, available_now, interval)


def read_monthly_totals(spark: SparkSession, paths: StreamPaths) -> tuple[DataFrame, DataFrame]:
    """(monthly financials of kept rows, late rows left out per month)."""
    t = KeyedSnapshot(spark, paths.sink, ["month", "late"], MONTHLY_SCHEMA, buckets=4).read()
    kept = t.filter(~F.col("late") & (F.col("txns") > 0)).select(
        "month", F.col("txns").alias("total_txns"),
        round_money("gmv").alias("total_gmv_mad"), round_money("rev").alias("net_revenue_mad"))
    late = t.filter(F.col("late")).select("month", F.col("rows").alias("late_rows"))
    return kept.orderBy("month"), late.orderBy("month")


def stream_monthly_financials(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    paths = paths or StreamPaths.fresh(spark, "monthly")
    monthly_totals(spark, tables_dir, paths)
    return read_monthly_totals(spark, paths)[0]


# -- hourly provider failures -------------------------------------------------------------

HOURLY_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("failed_txns", T.LongType()),
])


def hourly_failures(spark: SparkSession, source_dir: str, paths: StreamPaths, pattern: str = "payments.parquet",
                    max_files: int | None = None, available_now: bool = True, interval: str | None = None):
    """Hourly attempts and failures per provider over payments that arrive at most a day late.

    Windows are upserted as they change; :func:`read_closed_hourly_failures` lists those that are final.
    """
    target = KeyedSnapshot(spark, paths.sink, ["provider", "window_start"], HOURLY_SCHEMA, buckets=8)

    def merge(rows: DataFrame, epoch: int) -> None:
        counts = hourly_counts(rows.filter(~arrived_late(HOURLY_LATENESS_DAYS)), F.count(F.lit(1)).alias("attempts"),
                               F.count_if(F.col("status") == FAILED).alias("failed_txns"))
        target.merge(counts, epoch, resolve=added_up(target, window_end=F.max))

    return watch_payments(spark, source_dir, paths, ["transaction_datetime", "provider", "status"], merge,
                          pattern, max_files, available_now, interval)


def hourly_counts(rows: DataFrame, *counts: F.Column) -> DataFrame:
    """``counts`` per provider and clock hour of the payment."""
    return (rows.groupBy("provider", F.window(event_time("transaction_datetime"), "1 hour").alias("w")).agg(*counts)
            .select("*", from_event_time("w.start").alias("window_start"), from_event_time("w.end").alias("window_end")).drop("w"))


def read_hourly_failures(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current counts of every window, with the failure rate."""
    t = KeyedSnapshot(spark, paths.sink, ["provider", "window_start"], HOURLY_SCHEMA, buckets=8).read()
    return t.withColumn("failure_rate_pct", pct("failed_txns", "attempts", 2))


def read_closed_hourly_failures(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Only the windows that can no longer change.

    A window is closed once the feed reaches the latest arrival that still counts for it.  This is the append-only
    view for alerting.
    """
    bound = F.make_dt_interval(days=F.lit(HOURLY_LATENESS_DAYS))
    reached = F.lit(deliveries_of(spark, paths).reached()).cast("timestamp_ntz")
    return read_hourly_failures(spark, paths).filter(F.col("window_end") + bound <= reached)


def stream_provider_failures_hourly(spark: SparkSession, tables_dir: str,
                                    paths: StreamPaths | None = None) -> DataFrame:
    paths = paths or StreamPaths.fresh(spark, "hourly")
    hourly_failures(spark, tables_dir, paths)
    return read_hourly_failures(spark, paths)


# -- per-shop last activity ------------------------------------------------------------------

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("last_active", T.TimestampNTZType()),
    T.StructField("successful_txns", T.LongType()),
])


def merchant_last_activity(spark: SparkSession, source_dir: str, paths: StreamPaths,
                           pattern: str = "payments.parquet", max_files: int | None = None,
                           available_now: bool = True, buckets: int = 16, interval: str | None = None):
    """Per shop, latest successful payment time and successful count, upserted each batch."""
    target = KeyedSnapshot(spark, paths.sink, ["merchant_id"], ACTIVITY_SCHEMA, buckets=buckets)

    def merge(rows: DataFrame, epoch: int) -> None:
        shops = (rows.filter((F.col("status") == SUCCESS) & F.col("merchant_id").isNotNull()).groupBy("merchant_id")
                 .agg(F.max("transaction_datetime").alias("last_active"), F.count(F.lit(1)).alias("successful_txns")))
        target.merge(shops, epoch, resolve=added_up(target, last_active=F.max))

    return watch_payments(spark, source_dir, paths, ["merchant_id", "transaction_datetime", "status"], merge,
                          pattern, max_files, available_now, interval)


def stream_merchant_last_activity(spark: SparkSession, tables_dir: str,
                                  paths: StreamPaths | None = None) -> DataFrame:
    paths = paths or StreamPaths.fresh(spark, "activity")
    merchant_last_activity(spark, tables_dir, paths)
    return KeyedSnapshot(spark, paths.sink, ["merchant_id"], ACTIVITY_SCHEMA).read()


# -- latest version of each payment ---------------------------------------------------------------

def upsert_payments(spark: SparkSession, source_dir: str, target_root: str, checkpoint: str,
                    pattern: str = "payments.parquet", max_files: int | None = None,
                    available_now: bool = True, buckets: int = 16, interval: str | None = None):
    """Merge the feed batch by batch into a fact keyed by ``transaction_id`` (latest delivery wins)."""
    target = KeyedSnapshot(spark, target_root, ["transaction_id"], RAW_PAYMENTS, buckets=buckets)
    feed = raw_feed(spark, source_dir, pattern, max_files)
    writer = (feed.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, epoch: target.merge(latest_delivery(df), epoch,
                                                           resolve=latest_delivery, stream=checkpoint)))
    return run_stream(writer, available_now, interval)


def incremental_payment_upsert(spark: SparkSession, tables_dir: str, target_root: str | None = None,
                               checkpoint: str | None = None, buckets: int = 16) -> DataFrame:
    """Merge the payment feed into the latest-version fact and return the fact.

    ``buckets`` sets how finely the target is split; a batch rewrites only the
    buckets holding its transaction ids.
    """
    base = scratch_path(spark, "upsert")
    target_root = target_root or f"{base}/target"
    upsert_payments(spark, tables_dir, target_root, checkpoint or f"{base}/checkpoint", buckets=buckets)
    return KeyedSnapshot(spark, target_root, ["transaction_id"], RAW_PAYMENTS, buckets=buckets).read()


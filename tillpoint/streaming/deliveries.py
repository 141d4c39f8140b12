"""The deliveries that a stream has taken in, each once, in a table with a folder per arrival day.

A re-sent copy has the id and the arrival time of the first delivery, so it belongs to the same arrival day.  A batch
is therefore compared with the folders of its own arrival days only, however late its payments are: nothing is kept
in memory, and what a batch costs does not grow with the feed.

Rows are stored with the number of their batch.  A batch that is replayed after a failure adds what its first attempt
left out and returns all of its rows again, so each row is handed on in one batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.schemas import RAW_PAYMENTS
from tillpoint.sources import fs

KEY = ["transaction_id", "received_at"]
DAY, BATCH = "arrival_day", "batch"


class Deliveries:
    """Payment rows with ``columns`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, columns: list[str] | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.fields = [f for f in RAW_PAYMENTS.fields if columns is None or f.name in {*KEY, *columns}]

    def _stored(self, days: set[str] | None = None) -> DataFrame:
        """The rows of all arrival days, or of those given, with their batch."""
        names = [n for n in fs.list_names(self.spark, self.root) if n.startswith(f"{DAY}=") and (days is None or n.partition("=")[2] in days)]
        schema = T.StructType([*self.fields, T.StructField(DAY, T.StringType()), T.StructField(BATCH, T.LongType())])
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*(f"{self.root}/{n}" for n in names))

    def read(self) -> DataFrame:
        return self._stored().select(*(f.name for f in self.fields))

    def take(self, batch: DataFrame, number: int) -> DataFrame:
        """Store the rows of batch ``number`` that no earlier one had, and return them."""
        rows = batch.select(*(f.name for f in self.fields)).withColumn(DAY, F.date_format("received_at", "yyyy-MM-dd"))
        days = {r[0] for r in rows.select(DAY).distinct().collect()}  # as many as the days on which the batch arrived
        known = self._stored(days).select(*KEY)
        new = rows.dropDuplicates(KEY).join(known, KEY, "left_anti").withColumn(BATCH, F.lit(number).cast("long"))
        new.hint("rebalance", DAY).write.mode("append").partitionBy(DAY, BATCH).parquet(self.root)
        return self._stored(days).where(F.col(BATCH) == number).select(*(f.name for f in self.fields))

    def reached(self) -> dt.datetime | None:
        """The latest arrival so far."""
        days = [n.partition("=")[2] for n in fs.list_names(self.spark, self.root) if n.startswith(f"{DAY}=")]
        return self._stored({max(days)}).agg(F.max("received_at")).first()[0] if days else None

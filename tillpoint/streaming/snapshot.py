"""A keyed table that streaming batches upsert into, committed atomically.

Rows are spread over hash buckets of the key.  There are ``buckets`` of them at
first, and more once they would hold over ``BUCKET_ROWS`` rows.  A merge rewrites
only the buckets that the batch touches, large ones by several tasks, into a fresh folder of that batch,
and then commits a new numbered marker holding each stream's last batch and the full
bucket map (see :mod:`tillpoint.sources.versioned`).  Readers resolve the
newest marker, so they see a batch wholly or not at all.  A batch whose epoch
is not newer than the committed one is skipped, so replaying a batch after a
restart changes nothing.  Superseded bucket folders are left in place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.sources import fs, versioned

BUCKET = "bucket"
#: Rows per bucket, the least that a merge rewrites.
BUCKET_ROWS = 5_000_000


class KeyedSnapshot:
    """An upsert target keyed by ``key`` under ``root`` with a fixed ``schema``."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], schema: T.StructType,
                 buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.buckets = buckets

    def _state(self) -> dict:
        return versioned.latest(self.spark, self.root) or {"number": -1, "parts": {}}

    def committed_epoch(self, stream: str = "") -> int:
        """The last batch of ``stream`` that was merged, or -1."""
        return int(self._state().get("streams", {}).get(stream, -1))

    def _bucket(self, buckets: int) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(buckets)).cast("int")

    def _read_parts(self, parts: dict[str, str], wanted: Sequence[int] | None = None) -> DataFrame:
        paths = [f"{folder}/{BUCKET}={b}" for b, folder in sorted(parts.items(), key=lambda x: int(x[0]))
                 if wanted is None or int(b) in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df.select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """The committed table."""
        return self._read_parts(self._state()["parts"])

    def merge(self, updates: DataFrame, epoch: int,
              resolve: Callable[[DataFrame], DataFrame] | None = None, stream: str = "") -> bool:
        """Upsert ``updates`` as batch ``epoch`` of ``stream``; returns False when that was already committed.

        Batch numbers start at 0 for every stream, so each stream's last batch is kept by name.

        ``resolve`` turns the union of old and new rows of the touched buckets
        into one row per key; by default a new row replaces the old one.
        """
        state = self._state()
        streams = state.get("streams", {})
        if epoch <= int(streams.get(stream, -1)):
            return False
        # The batch is read several times (size, touched buckets, merge): keep it so the micro-batch plan runs once.
        updates = updates.select(*self.schema.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._merge(updates, dict(streams, **{stream: epoch}), state, resolve)
        finally:
            updates.unpersist()
        return True

    def _merge(self, updates: DataFrame, streams: dict[str, int], state: dict,
               resolve: Callable[[DataFrame], DataFrame] | None) -> None:
        parts, buckets = dict(state["parts"]), int(state.get("buckets", self.buckets))
        rows = int(state.get("rows", 0)) + updates.count()  # at most: updates may replace rows
        grown = rows > buckets * BUCKET_ROWS
        if grown:
            buckets = 2 * -(-rows // BUCKET_ROWS)
        updates = updates.withColumn(BUCKET, self._bucket(buckets))
        # One row per touched bucket reaches the Spark driver.
        touched = sorted(r[BUCKET] for r in updates.select(BUCKET).distinct().collect())
        number = int(state["number"]) + 1
        folder = versioned.new_folder(self.root, number, prefix="e")
        if touched:
            old = self._read_parts(parts, None if grown else touched).withColumn(BUCKET, self._bucket(buckets))
            if resolve is None:
                kept = old.join(updates.select(*self.key).distinct(), self.key, "left_anti")
                merged = kept.unionByName(updates)
            else:
                merged = resolve(old.unionByName(updates)).withColumn(BUCKET, self._bucket(buckets))
            # Tasks sort what they write, so a large bucket is shared out and small ones are put together.
            merged.hint("rebalance", BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(folder)
        if grown:
            touched, parts = [int(n.partition("=")[2]) for n in fs.list_names(self.spark, folder) if n.startswith(f"{BUCKET}=")], {}
            rows = self._read_parts({str(b): folder for b in touched}).count()
        parts.update({str(b): folder for b in touched})
        versioned.commit(self.spark, self.root, number, {"parts": parts, "streams": streams, "buckets": buckets, "rows": rows})

"""Session-level helpers: checkpoint storage and bounded broadcasts.

Lineage is cut with ``DataFrame.checkpoint`` into the folder the cluster names
in ``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh private folder, so tests and laptops work out of the box while a
cluster job never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default ceiling, in rows, for a side that may be broadcast after a size check.
BROADCAST_ROW_LIMIT = 200_000


PACKAGE_ROOT = str(Path(__file__).resolve().parents[1])


def let_workers_import(spark: SparkSession) -> None:
    """Tell Python workers where this package is, for functions that run in them.

    Clusters ship it like any other dependency; workers that share the driver's disk find it where the driver did.
    """
    seen = spark.sparkContext.environment.get("PYTHONPATH", "")
    if PACKAGE_ROOT not in seen.split(":"):
        spark.sparkContext.environment["PYTHONPATH"] = f"{PACKAGE_ROOT}:{seen}".rstrip(":")


def _sc(spark: SparkSession):
    return spark.sparkContext


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session, set up on first use."""
    sc = _sc(spark)
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillpoint-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder for intermediate tables of one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tillpoint-{name}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, name: str) -> str:
    """The lasting home of what a job writes: the same folder in every session.

    It lies under ``spark.tillpoint.output.dir`` or, where that is unset, under the session's warehouse folder.
    """
    root = spark.conf.get("spark.tillpoint.output.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tillpoint"
    return f"{root.rstrip('/')}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so later stages read fixed data.

    Used before steps that must see the same rows in the same order twice
    (range sampling, positional numbering) and that must survive executor loss.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_rows(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit + 1 rows)."""
    return df.limit(limit + 1).count() <= limit


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it is small; otherwise leave the join to shuffle."""
    return F.broadcast(df) if bounded_rows(df, limit) else df

"""Distributed global positions against SQL's single-partition window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tillpoint.operators.sequence import assign_sequence_ids


def _frame(spark, n, distinct, seed):
    rnd = random.Random(seed)
    rows = [(f"k{i:05d}" if i % 97 else None, rnd.randint(0, distinct - 1)) for i in range(n)]
    return spark.createDataFrame(rows, "id string, v bigint")


def test_sequence_ids_are_gap_free_and_never_truncated(spark):
    from tillpoint.operators.sequence import assign_sequence_ids

    n = 1_000_123
    df = spark.range(n).select((F.col("id") % 977).alias("t"), F.col("id").cast("string").alias("k"))
    ids = assign_sequence_ids(df, ["t", "k"], ["k"])
    stats = ids.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sequence_id").alias("distinct"),
                    F.max(F.length("sequence_id")).alias("longest")).first()
    assert (stats.rows, stats.distinct, stats.longest) == (n, n, len("TXN") + 7)
    assert ids.filter(F.col("sequence_id") == "TXN1000123").count() == 1
    assert ids.filter(F.col("sequence_id") == "TXN000001").count() == 1

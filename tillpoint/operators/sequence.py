"""Gap-free sequence ids in time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.ranking import global_positions


def assign_sequence_ids(df: DataFrame, order_by: Sequence[Column | str], keep: Sequence[str],
                        prefix: str = "TXN", width: int = 6) -> DataFrame:
    """Number rows 1..n in ``order_by`` and format ``prefix`` + zero-padded number.

    Numbers are never truncated (``TXN1234567``).  A scan-order tie-breaker is
    appended to the sort key so that even a huge run of identical rows spreads
    over several range buckets; identical rows may take their numbers in any
    order.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # Only the kept columns and the sort key travel through the sort.
    keys = [c.alias(f"_o{i}") for i, c in enumerate(cols)]
    narrow = df.select(*keep, *keys).withColumn("_scan", F.monotonically_increasing_id())
    ranked = global_positions(narrow, [*[F.col(f"_o{i}") for i in range(len(cols))], F.col("_scan")], rows=df.count())
    sid = F.concat(F.lit(prefix), F.format_string(f"%0{width}d", F.col("_pos")))
    return ranked.select(sid.alias("sequence_id"), *keep)


def assign_payment_sequence_ids(payments: DataFrame) -> DataFrame:
    """``sequence_id, transaction_id, transaction_datetime, received_at`` in time order."""
    keep = ["transaction_id", "transaction_datetime", "received_at"]
    return assign_sequence_ids(payments, ["transaction_datetime", "transaction_id", "received_at"], keep)

"""Interval lookups: payments against provider outages and promotion calendars.

Both outage windows and promotion date ranges are intervals of time.  A
payment can only fall inside an interval that covers its calendar day, so
intervals are exploded into one row per ``(key, day)`` they touch and matched
with an equi-join on ``(key, day)`` plus the exact range test.  The day in the
key spreads a provider's payments over many join keys, so no single
provider becomes one giant join partition, and the interval table is
broadcast only after its row count is checked; beyond the limit the join is a
shuffle join that adaptive execution can split when a day is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.session import BROADCAST_ROW_LIMIT, maybe_broadcast


def explode_days(df: DataFrame, start: Column, end: Column, day: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``; reversed ranges give no rows."""
    s, e = F.to_date(start), F.to_date(end)
    return df.filter(s <= e).withColumn(day, F.explode(F.sequence(s, e)))


def keyed_lookup(left: DataFrame, table: DataFrame, keys: list[str], how: str = "inner",
                 limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Equi-join ``left`` to a per-(key, day) table, broadcasting it when it is small."""
    return left.join(maybe_broadcast(table, limit), keys, how)

"""Rows that the star schema would reject, told apart so that all others can be loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.schemas import STAR_SCHEMA, TableSpec
from tillpoint.session import cut_lineage, maybe_broadcast

RULES = "broken_rules"


def _repeated_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
    return (df.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(F.count("*").alias("_n")).where("_n > 1")
            .select(spec.key, F.lit(True).alias("_repeated")))


def _with_rules(spec: TableSpec, df: DataFrame, repeated: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """``df`` with ``broken_rules``: ``column: rule`` for each that a row breaks; a repeated key counts on all its rows."""
    rules = [F.when(F.col(c).isNull(), f"{c}: not_null") for c in spec.required]
    rules += [F.when(F.char_length(c) > limit, f"{c}: max_length") for c, limit in spec.max_length.items()]
    rules += [F.when(F.col("_repeated"), f"{spec.key}: primary_key_duplicate"), *extra]
    return df.join(repeated, spec.key, "left").select(*spec.schema.fieldNames(), F.array_compact(F.array(*rules)).alias(RULES))


def find_broken_rules(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four cleaned tables with the rules that each row breaks.

    A payment also needs its shop, if it names one, among the shops that break no rule.

    Payment ids that come several times are found first.  There are few in most deliveries, and then the payments are
    not shuffled to join them.
    """
    out = {name: _with_rules(STAR_SCHEMA[name], df, _repeated_keys(STAR_SCHEMA[name], df))
           for name, df in tables.items() if name != "fact_transaction"}
    shops = loadable(out["dim_merchant"]).select("merchant_id", F.lit(True).alias("_known"))
    spec, payments = STAR_SCHEMA["fact_transaction"], tables["fact_transaction"]
    repeated = maybe_broadcast(cut_lineage(_repeated_keys(spec, payments)))
    orphan = F.when(F.col("merchant_id").isNotNull() & F.col("_known").isNull(), "merchant_id: foreign_key")
    out["fact_transaction"] = _with_rules(spec, payments.join(shops, "merchant_id", "left"), repeated, [orphan])
    return out


def loadable(checked: DataFrame) -> DataFrame:
    return checked.where(F.size(RULES) == 0).drop(RULES)


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.where(F.size(RULES) > 0)

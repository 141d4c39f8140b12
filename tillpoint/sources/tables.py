"""Reading the raw landing tables.

Each raw table is one Parquet dataset ``<dir>/<name>.parquet``.  It is read
with its declared schema, so Spark prunes columns and pushes filters into the
scan and a drifted file fails loudly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillpoint.schemas import RAW_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The four raw landing tables of one delivery folder (read lazily)."""

    spark: SparkSession
    tables_dir: str

    @property
    def payments(self) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, "payments")

    @property
    def merchant_roster(self) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, "merchant_roster")

    @property
    def campaign_calendar(self) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, "campaign_calendar")

    @property
    def outage_log(self) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, "outage_log")

    def get(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, name)

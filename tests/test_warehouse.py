"""Warehouse loads are all or nothing; CSV exports read back to the cleaned rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tillpoint.operators import cleaning
from tillpoint.plans import jobs
from tillpoint.schemas import  RAW_PAYMENTS, STAR_SCHEMA
from tillpoint.sources import versioned
from tillpoint.sources.tables import RawTables


def _clean_candidates(spark, folder):
    """Cleaned tables with the rows the star schema would reject removed."""
    c = cleaning.clean_all(RawTables(spark, folder))
    shops = c["dim_merchant"].filter(F.char_length("store_name") <= 100).filter(F.char_length("city") <= 50)
    fact = c["fact_transaction"].join(shops.select("merchant_id"), "merchant_id", "left_semi")
    fact = fact.dropDuplicates(["transaction_id"])
    outs = c["dim_outage"].filter(F.char_length("reason") <= 255)
    return {"dim_merchant": shops, "dim_campaign": c["dim_campaign"], "dim_outage": outs, "fact_transaction": fact}


def test_rewriting_a_table_commits_a_new_version_and_keeps_the_old(spark, data_dir):
    import os

    out = tempfile.mkdtemp(prefix="versioned-test-")
    first = jobs.clean_outage_log(spark, f"{data_dir}/sf0.001", out)
    folder_one = versioned.current_folder(spark, f"{out}/dim_outage")
    second = jobs.clean_outage_log(spark, f"{data_dir}/odd", out)
    folder_two = versioned.current_folder(spark, f"{out}/dim_outage")
    assert folder_one != folder_two
    assert versioned.latest_number(spark, f"{out}/dim_outage") == 2
    assert os.path.isdir(folder_one.replace("file:", ""))
    assert rows_of(spark.read.parquet(folder_one).collect()) == rows_of(first.collect())
    assert rows_of(second.collect()) == rows_of(spark.read.parquet(folder_two).collect())


def test_an_empty_feed_is_cleaned_to_an_empty_fact(spark):
    folder = tempfile.mkdtemp(prefix="empty-test-")
    spark.createDataFrame([], RAW_PAYMENTS).write.parquet(f"{folder}/payments.parquet")
    assert jobs.clean_payments(spark, folder).count() == 0


def _star(spark, n):
    """Made-up star-schema tables with ``n`` rows each."""
    return {name: spark.range(n).select(*(F.lit("2026-01-01" if f.dataType.typeName() in ("date", "timestamp_ntz") else "1")
                                          .cast(f.dataType).alias(f.name) for f in table.schema.fields)) for name, table in STAR_SCHEMA.items()}


SIZES = " UNION ALL ".join(f"SELECT count(*) AS n FROM {{0}}{name}" for name in STAR_SCHEMA)

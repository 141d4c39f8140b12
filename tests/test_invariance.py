"""Results do not depend on partition counts or on the session time zone."""

from __future__ import annotations

import pytest

from tests.conftest import rows_of
from tillpoint.plans import jobs
from tillpoint.streaming import jobs as stream_jobs

NAMES = ["pareto_contribution", "rfm_scores", "assign_sequence_ids", "merchant_churn", "cohort_retention",
         "outage_friction", "monthly_financials", "mark_outage_failures"]


@pytest.fixture()
def settings(spark):
    keep = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")}
    yield spark
    for k, v in keep.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", NAMES)
def test_same_result_with_other_partitions_and_zone(settings, data_dir, name):
    spark = settings
    folder = f"{data_dir}/odd"
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = rows_of(getattr(jobs, name)(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    # A zone with a daylight-saving change inside the reporting period.
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    assert rows_of(getattr(jobs, name)(spark, folder).collect()) == base


def test_hourly_windows_independent_of_zone(settings, data_dir):
    spark = settings
    folder = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = rows_of(stream_jobs.stream_provider_failures_hourly(spark, folder).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert rows_of(stream_jobs.stream_provider_failures_hourly(spark, folder).collect()) == base


def test_outage_failures_do_not_depend_on_ansi_mode(spark, data_dir):
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append(rows_of(jobs.outage_friction(spark, f"{data_dir}/sf0.001").collect()))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]

"""The daily refresh: clean, check, load, and rebuild every report.

Each step writes its output into a fresh folder under ``out_dir`` and then a
completion marker ``_progress/<delivery>/<step>.json`` naming that folder.  A
delivery is known by its files, so the next day's builds everything anew into the
same ``out_dir`` and warehouse, also where it replaces the last one in its folder.  Running the refresh again for one delivery skips
every step that already has a marker, so a refresh that failed half way resumes where it stopped instead of
starting over; the folder of an interrupted attempt is simply never used.  Reports
are built from the cleaned tables written by the first steps, i.e. the data
the warehouse serves.  Those about deliveries, customers and statements read the raw tables, which alone know
when a payment arrived, who paid and what was settled.

Some reports are built at the same time, so that the small last stages of one leave no cores idle.  They are still
completed in order: after a failure, no report behind the failed one counts as done.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import (
    calendar,
    campaigns,
    churn_forecast,
    cleaning,
    constraints,
    daily_summaries,
    dashboard,
    forecast,
    identities,
    movements,
    outage_churn,
    outage_detection,
    outages,
    pareto,
    profile,
    recovery,
    reports,
    restatement,
    retention,
    rfm,
    settlements,
    survival,
    wallets,
)
from tillpoint.schemas import DIM_CAMPAIGN, DIM_MERCHANT, DIM_OUTAGE, FACT_TRANSACTION, RAW_SCHEMAS
from tillpoint.sources import fs
from tillpoint.sources.files import read_parquet, write_fact, write_parquet
from tillpoint.sources.tables import RawTables, table_path
from tillpoint.sources.warehouse import Warehouse

CLEANED = {
    "dim_merchant": DIM_MERCHANT,
    "dim_campaign": DIM_CAMPAIGN,
    "dim_outage": DIM_OUTAGE,
    "fact_transaction": FACT_TRANSACTION,
}

#: Reports built at the same time.
AT_ONCE = 4

#: Raw tables that a delivery may lack, by the reports that need them.
NEEDS = {
    "provider_settlement_reconciliation": "provider_settlements",
    "repeat_wallet_customers": "wallet_payments",
    "provider_cross_sell": "wallet_payments",
}


class Built(dict):
    """The cleaned tables by name, and the reports built so far, read when asked for; ``raw`` has the raw tables."""

    def __init__(self, cleaned: dict[str, DataFrame], report: Callable[[str], DataFrame], raw: RawTables):
        super().__init__(cleaned)
        self.report, self.raw = report, raw

    def __missing__(self, name: str) -> DataFrame:
        return self.report(f"report_{name}")


def _reports() -> dict[str, Callable[[Built], DataFrame]]:
    """Every report, as a function of the cleaned tables and of the reports before it."""
    def tx(t):
        return t["fact_transaction"]

    return {
        "monthly_financials": lambda t: reports.monthly_financials(tx(t)),
        "city_margins": lambda t: reports.city_margins(tx(t), t["dim_merchant"]),
        "product_economics": lambda t: reports.product_economics(tx(t)),
        "wallet_penetration": lambda t: reports.wallet_penetration(tx(t)),
        "segment_wallet_adoption": lambda t: reports.segment_wallet_adoption(tx(t), t["dim_merchant"]),
        "average_ticket": lambda t: reports.average_ticket(tx(t)),
        "success_rate": lambda t: reports.success_rate(tx(t)),
        "campaign_romi": lambda t: reports.campaign_romi(tx(t), t["dim_campaign"]),
        "headline_kpis": lambda t: reports.headline_kpis(tx(t)),
        "provider_monthly_take_rate": lambda t: reports.provider_monthly_take_rate(tx(t)),
        "merchant_churn": lambda t: retention.merchant_churn(tx(t), t["dim_merchant"]),
        "cohort_retention": lambda t: retention.cohort_retention(tx(t), t["dim_merchant"]),
        "cohort_matrix": lambda t: retention.cohort_matrix(tx(t), t["dim_merchant"]),
        "pareto_contribution": lambda t: pareto.pareto_contribution(tx(t)),
        "top_merchants": lambda t: pareto.top_merchants(tx(t)),
        "rfm_metrics": lambda t: rfm.rfm_metrics(tx(t)),
        "rfm_scores": lambda t: rfm.rfm_scores(t["rfm_metrics"]),
        "rfm_segments": lambda t: rfm.rfm_segments(t["rfm_scores"]),
        "rfm_distribution": lambda t: rfm.rfm_distribution(t["rfm_segments"]),
        "pareto_curve": lambda t: pareto.pareto_curve(tx(t)),
        "pareto_cutoff": lambda t: pareto.pareto_cutoff(tx(t)),
        "outage_friction": lambda t: outages.outage_friction(tx(t), t["dim_outage"]),
        "inactivity_distribution": lambda t: outages.inactivity_distribution(t["outage_friction"]),
        "friction_correlation": lambda t: outages.friction_correlation(t["outage_friction"]),
        "merchant_city_distribution": lambda t: reports.merchant_city_distribution(t["dim_merchant"]),
        "merchant_segment_distribution": lambda t: reports.value_counts(t["dim_merchant"], "segment", "merchants"),
        "outage_cost": lambda t: outages.outage_cost(tx(t), t["dim_outage"]),
        "outage_impact_by_city": lambda t: outages.outage_impact_by_city(tx(t), t["dim_outage"], t["dim_merchant"]),
        "outage_churn_impact": lambda t: outage_churn.outage_churn_impact(tx(t), t["dim_outage"]),
        "provider_outage_reliability": lambda t: outages.provider_outage_reliability(tx(t), t["dim_outage"]),
        "provider_daily_downtime": lambda t: outages.provider_daily_downtime(t["dim_outage"]),
        "outage_overlaps": lambda t: outages.outage_overlaps(t["dim_outage"]),
        "campaign_daily_performance": lambda t: campaigns.campaign_daily_performance(tx(t), t["dim_campaign"]),
        "campaign_rule_romi": lambda t: campaigns.campaign_rule_romi(tx(t), t["dim_campaign"]),
        "campaign_uplift": lambda t: campaigns.campaign_uplift(tx(t), t["dim_campaign"]),
        "ramadan_uplift": lambda t: calendar.ramadan_uplift(tx(t)),
        "merchant_activity_rate": lambda t: calendar.merchant_activity_rate(tx(t), t["dim_merchant"]),
        "wallet_adoption_by_segment_month": lambda t: reports.wallet_adoption_by_segment_month(tx(t), t["dim_merchant"]),
        "merchant_monthly_revenue": lambda t: reports.merchant_monthly_revenue(tx(t)),
        "monthly_revenue_movements": lambda t: movements.monthly_revenue_movements(tx(t)),
        "dashboard_summary": lambda t: dashboard.dashboard_summary(tx(t), t["dim_merchant"]),
        "top_merchants_per_city": lambda t: pareto.top_merchants_per_city(tx(t), t["dim_merchant"]),
        "churn_by_city": lambda t: retention.churn_by_city(t["merchant_churn"]),
        "cohort_revenue": lambda t: retention.cohort_revenue(tx(t), t["dim_merchant"]),
        "merchant_reactivations": lambda t: retention.merchant_reactivations(tx(t)),
        "merchant_lifetime_value": lambda t: retention.merchant_lifetime_value(tx(t), t["dim_merchant"]),
        "merchant_profile": lambda t: profile.merchant_profile(tx(t), t["dim_merchant"], t["dim_outage"]),
        "merchant_churn_forecast": lambda t: churn_forecast.merchant_churn_forecast(tx(t), t["dim_merchant"], t["dim_outage"]),
        "rfm_churn_crosstab": lambda t: rfm.churn_crosstab(t["rfm_scores"], t["dim_merchant"]),
        "status_summary": lambda t: outages.status_summary(tx(t), t["dim_outage"]),
        "merchant_survival_curves": lambda t: survival.survival_curves(survival.shop_tenures(tx(t), t["dim_merchant"])),
        "campaign_incremental_romi": lambda t: campaigns.campaign_incremental_romi(tx(t), t["dim_campaign"]),
        "provider_revenue_forecast": lambda t: forecast.provider_revenue_forecast(forecast.provider_days(tx(t))),
        "rolling_active_merchants": lambda t: daily_summaries.rolling_activity(daily_summaries.summarise_days(tx(t))),
        "detect_provider_outages": lambda t: outage_detection.detect_provider_outages(t.raw.payments, t.raw.outage_log),
        "failed_payment_recovery": lambda t: recovery.failed_payment_recovery(t.raw.payments, t.raw.outage_log),
        "monthly_revenue_restatement": lambda t: restatement.revenue_restatement(t.raw.payments),
        "provider_settlement_reconciliation": lambda t: settlements.settlement_reconciliation(t.raw.payments, t.raw.get("provider_settlements")),
        "repeat_wallet_customers": lambda t: wallets.repeat_customers(t.raw.payments, t.raw.get("wallet_payments")),
        "shops_under_several_ids": lambda t: identities.shops_under_several_ids(
            t.raw.merchant_roster, t.raw.payments, t.raw.get("wallet_payments")),
        "provider_cross_sell": lambda t: wallets.provider_cross_sell(t.raw.payments, t.raw.get("wallet_payments")),
    }


class Refresh:
    """One refresh run writing under ``out_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str, namespace: str = "merchant_dw"):
        self.spark = spark
        self.raw = RawTables(spark, tables_dir)
        self.out = out_dir.rstrip("/")
        files = "\n".join(fs.fingerprint(spark, table_path(tables_dir, name)) for name in RAW_SCHEMAS)
        self.delivery = f"{tables_dir.rstrip('/').rpartition('/')[2]}-{hashlib.sha256(files.encode()).hexdigest()[:12]}"
        self.namespace = namespace
        self.log: list[tuple[str, str, int, float]] = []

    def _marker(self, step: str) -> str:
        return f"{self.out}/_progress/{self.delivery}/{step}.json"

    def _done(self, step: str) -> dict | None:
        text = fs.read_text(self.spark, self._marker(step))
        return None if text is None else json.loads(text)

    def _build(self, step: str, work: Callable[[str], int]) -> tuple[str, int, float]:
        """Run ``work(folder)`` into a fresh folder; returns the folder, its rows and the seconds it took."""
        start = time.time()
        folder = f"{self.out}/{step}-{uuid.uuid4().hex[:12]}"
        return folder, int(work(folder)), round(time.time() - start, 3)

    def _complete(self, step: str, folder: str, rows: int, seconds: float) -> None:
        fs.write_text_atomic(self.spark, self._marker(step), json.dumps({"rows": rows, "folder": folder}))
        self.log.append((step, "done", rows, seconds))

    def _skip(self, step: str) -> bool:
        """Whether the step already completed."""
        done = self._done(step)
        if done is not None:
            self.log.append((step, "skipped", int(done["rows"]), 0.0))
        return done is not None

    def _step(self, step: str, work: Callable[[str], int]) -> None:
        if not self._skip(step):
            self._complete(step, *self._build(step, work))

    def cleaned(self) -> dict[str, DataFrame]:
        """The cleaned tables written by this refresh's clean steps."""
        return {n: read_parquet(self.spark, self._done(f"clean_{n}")["folder"], s) for n, s in CLEANED.items()}

    def run(self) -> DataFrame:
        candidates = cleaning.clean_all(self.raw)
        for name, df in candidates.items():
            def clean_step(folder, df=df, name=name):
                (write_fact if name == "fact_transaction" else write_parquet)(df, folder)
                return read_parquet(self.spark, folder, CLEANED[name]).count()

            self._step(f"clean_{name}", clean_step)

        def check_step(folder):
            write_parquet(constraints.check_constraints(self.cleaned()), folder)
            return self.spark.read.parquet(folder).count()

        self._step("check_constraints", check_step)

        def load_step(folder):
            wh = Warehouse(self.spark, f"{self.out}/warehouse", self.namespace)
            result = wh.load(self.cleaned(), self.output("check_constraints"))
            write_parquet(result, folder)
            return sum(r["candidate_rows"] for r in result.collect() if r["loaded"])

        self._step("load_warehouse", load_step)
        self._build_reports()
        return self.spark.createDataFrame(self.log, "step string, status string, rows bigint, seconds double")

    def _build_reports(self) -> None:
        building: dict[str, Future] = {}

        def report(step: str) -> DataFrame:
            # reports need only earlier ones, which began before them
            return self.spark.read.parquet(building[step].result()[0]) if step in building else self.output(step)

        pool = ThreadPoolExecutor(AT_ONCE)
        try:
            steps = []
            for name, build in _reports().items():
                step = f"report_{name}"
                steps.append((step, name in NEEDS and not fs.exists(self.spark, table_path(self.raw.tables_dir, NEEDS[name]))))
                if steps[-1][1] or self._done(step) is not None:
                    continue

                def work(folder, build=build):
                    write_parquet(build(Built(self.cleaned(), report, self.raw)), folder)
                    return self.spark.read.parquet(folder).count()

                building[step] = pool.submit(self._build, step, work)
            for step, lacking in steps:
                if lacking:
                    self.log.append((step, "not delivered", 0, 0.0))
                elif not self._skip(step):
                    self._complete(step, *building[step].result())
        finally:
            pool.shutdown(cancel_futures=True)

    def output(self, step: str) -> DataFrame:
        """The table a completed step wrote (for example ``report_merchant_churn``)."""
        done = self._done(step)
        if done is None:
            raise FileNotFoundError(f"step {step} has not completed under {self.out}")
        return self.spark.read.parquet(done["folder"])

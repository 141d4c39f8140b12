"""Runnable jobs: each takes a session and the folder of raw tables.

Every job reads the raw landing tables of ``tables_dir`` (payments,
merchant_roster, campaign_calendar, outage_log), applies the operators and
returns a DataFrame.  Jobs that must also write something (cleaned tables,
CSV exports, the warehouse) take an output folder; when none is given they
write to the same place in every session (:func:`tillpoint.session.output_path`).  A written table replaces the previous one by committing a newer
version in its folder (:mod:`tillpoint.sources.versioned`); nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from types import SimpleNamespace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.time import DEFAULT_AS_OF, month_text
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
    quarantine,
    recovery,
    reports,
    restatement,
    retention,
    rfm,
    sequence,
    settlements,
    survival,
    wallets,
)
from tillpoint.plans.refresh import Refresh
from tillpoint.schemas import DIM_CAMPAIGN, DIM_MERCHANT, DIM_OUTAGE, FACT_TRANSACTION, RAW_SCHEMAS
from tillpoint.session import cut_lineage, output_path, scratch_path
from tillpoint.sources.files import read_parquet, write_csv, write_fact, write_parquet
from tillpoint.sources import versioned
from tillpoint.sources.landing import MISSING_TOKENS, count_records, profile_columns, read_landing_csv, read_text_csv
from tillpoint.sources.tables import RawTables
from tillpoint.sources.warehouse import Warehouse
from tillpoint.streaming.snapshot import KeyedSnapshot

# Delivered CSV files and the warehouse tables they become.
LANDING_TABLES = {"merchant_roster": "dim_merchant", "campaign_calendar": "dim_campaign", "outage_log": "dim_outage",
                  "payments": "fact_transaction"}


def _raw(spark: SparkSession, tables_dir: str) -> RawTables:
    return RawTables(spark, tables_dir)


def _payments(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d).payments


def _shops(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_merchants(_raw(spark, d).merchant_roster)


def _outages(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d).outage_log


def _campaigns(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d).campaign_calendar


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else output_path(spark, name)


# -- cleaning and loading ------------------------------------------------------

def clean_merchant_roster(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the shop master file, write the shop dimension and return it."""
    shops = _shops(spark, tables_dir)
    folder = versioned.write_new_version(spark, _out(spark, out_dir, "dim_merchant"),
                                         lambda f: write_parquet(shops, f))
    return read_parquet(spark, folder, DIM_MERCHANT)


def clean_campaign_calendar(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the promotion calendar, write the campaign dimension and return it."""
    cal = cleaning.clean_campaigns(_campaigns(spark, tables_dir))
    folder = versioned.write_new_version(spark, _out(spark, out_dir, "dim_campaign"),
                                         lambda f: write_parquet(cal, f))
    return read_parquet(spark, folder, DIM_CAMPAIGN)


def clean_outage_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the incident log, write the outage dimension and return it."""
    log = cleaning.clean_outages(_outages(spark, tables_dir))
    folder = versioned.write_new_version(spark, _out(spark, out_dir, "dim_outage"),
                                         lambda f: write_parquet(log, f))
    return read_parquet(spark, folder, DIM_OUTAGE)


def clean_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the payment feed, write the fact partitioned by month and return it."""
    fact = cleaning.clean_payments(_payments(spark, tables_dir))
    folder = versioned.write_new_version(spark, _out(spark, out_dir, "fact_transaction"),
                                         lambda f: write_fact(fact, f))
    return read_parquet(spark, folder, FACT_TRANSACTION)


def cleaning_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quality_report(_raw(spark, tables_dir))


def duplicate_payment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.duplicate_payment_audit(_payments(spark, tables_dir))


def warehouse_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row the star schema would reject, counted per table, column and rule.

    The cleaned candidates are kept on executor disk while the checks run, so
    the cleaning is computed once for the per-table rules and the foreign-key
    check; the result (one row per failing rule) is materialised and the
    candidates released.
    """
    candidates = {n: df.persist(StorageLevel.DISK_ONLY)
                  for n, df in cleaning.clean_all(_raw(spark, tables_dir)).items()}
    try:
        rows = constraints.check_constraints(candidates).collect()
    finally:
        for df in candidates.values():
            df.unpersist()
    return spark.createDataFrame(rows, constraints.RESULT_SCHEMA)


def load_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None,
                   namespace: str = "merchant_dw") -> DataFrame:
    """Clean, check and load the four tables into the warehouse all or nothing."""
    wh = Warehouse(spark, root or output_path(spark, "warehouse"), namespace)
    return wh.load(cleaning.clean_all(_raw(spark, tables_dir)))


def warehouse_sql_query(spark: SparkSession, tables_dir: str, sql: str | None = None,
                        root: str | None = None) -> DataFrame:
    """Run analyst SQL against the tables that the last committed load left in the warehouse.

    When no load was ever accepted (the constraint check rejected every
    delivery), it runs against the cleaned tables under the same names, so
    analysts can still inspect the data that was refused.  Without ``sql``
    the query is the turnover per city.
    """
    wh = Warehouse(spark, root or output_path(spark, "warehouse"))
    if wh.current_version() is not None:
        return wh.sql(sql or CITY_TURNOVER_SQL)
    for name, df in cleaning.clean_all(_raw(spark, tables_dir)).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql or CITY_TURNOVER_SQL)


CITY_TURNOVER_SQL = """
SELECT m.city, COUNT(*) AS txns, SUM(t.amount_mad) AS gmv_mad
FROM fact_transaction t JOIN dim_merchant m ON t.merchant_id = m.merchant_id
WHERE t.status = 'Success'
GROUP BY m.city
"""


def profile_landing_csv(spark: SparkSession, landing_dir: str, missing_tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Type and missing values of each column of the delivered ``<table>.csv`` files, before anything is loaded."""
    profiles = [profile_columns(read_text_csv(spark, f"{landing_dir}/{name}.csv"), missing_tokens)
                .select(F.lit(name).alias("table_name"), "*") for name in LANDING_TABLES]
    return reduce(DataFrame.unionByName, profiles)


def load_landing_csv(spark: SparkSession, landing_dir: str, root: str | None = None,
                     namespace: str = "merchant_landing") -> DataFrame:
    """Clean the delivered ``<table>.csv`` files and load every row that the schema accepts.

    The others go to ``quarantine_<table>`` beside the loaded tables, with the rules they break, so one bad row
    does not hold up a delivery.  Returns the row counts per table.
    """
    records = {name: count_records(spark, f"{landing_dir}/{name}.csv") for name in LANDING_TABLES}
    landed = {name: read_landing_csv(spark, f"{landing_dir}/{name}.csv", RAW_SCHEMAS[name], na_tokens=(), multiline=True, broken=n is None)
              for name, n in records.items()}
    cleaned = {name: cut_lineage(df) for name, df in cleaning.clean_all(SimpleNamespace(**landed)).items()}
    checked = {name: cut_lineage(df) for name, df in quarantine.find_broken_rules(cleaned).items()}
    rejected = {f"quarantine_{name}": quarantine.quarantined(df) for name, df in checked.items()}
    wh = Warehouse(spark, root or output_path(spark, "landing_warehouse"), namespace)
    loaded = wh.publish({name: quarantine.loadable(df) for name, df in checked.items()}, beside=rejected)
    counts = {star: df.agg(F.count("*"), F.count_if(F.size(quarantine.RULES) > 0)).first() for star, df in checked.items()}
    rows = [(star, landed[name].count() if records[name] is None else records[name], *counts[star], loaded[star])
            for name, star in LANDING_TABLES.items()]
    return spark.createDataFrame(rows, "table_name string, landed_rows bigint, cleaned_rows bigint, "
                                       "quarantined_rows bigint, loaded_rows bigint")


def export_cleaned_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four cleaned tables as header CSV folders and report rows written.

    Each table's CSV folder is a new committed version under ``<out_dir>/<table>``;
    :func:`tillpoint.sources.versioned.current_folder` names the newest one.
    """
    root = out_dir or output_path(spark, "csv")
    cleaned = cleaning.clean_all(_raw(spark, tables_dir))
    specs = [("merchant_roster", "dim_merchant", DIM_MERCHANT, ()),
             ("campaign_calendar", "dim_campaign", DIM_CAMPAIGN, ()),
             ("outage_log", "dim_outage", DIM_OUTAGE, ()),
             ("payments", "fact_transaction", FACT_TRANSACTION, ("campaign_id",))]
    counts = []
    for name, star, _schema, sentinel in specs:
        # Kept on executor disk so that the count and the write share one computation.
        rows = cleaned[star].persist(StorageLevel.DISK_ONLY)
        counts.append((name, rows.count()))
        versioned.write_new_version(spark, f"{root.rstrip('/')}/{name}",
                                    lambda f, rows=rows, sentinel=sentinel: write_csv(rows, f, sentinel))
        rows.unpersist()
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


# -- reports on the raw feed -------------------------------------------------------

def monthly_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly GMV, revenue, successful count, take rate and revenue growth of the raw feed."""
    return reports.monthly_financials(_payments(spark, tables_dir))


def cleaned_monthly_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly financials over the cleaned fact, as the warehouse serves them."""
    return reports.monthly_financials(cleaning.clean_payments(_payments(spark, tables_dir)))


def city_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful count, GMV, revenue and take rate per cleaned shop city."""
    return reports.city_margins(_payments(spark, tables_dir), _shops(spark, tables_dir))


def product_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, GMV, revenue and plain mean commission rate per service and provider."""
    return reports.product_economics(_payments(spark, tables_dir))


def wallet_penetration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of successful payments paid by wallet, by count."""
    return reports.wallet_penetration(_payments(spark, tables_dir))


def segment_wallet_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet share of successful payments per shop segment."""
    return reports.segment_wallet_adoption(_payments(spark, tables_dir), _shops(spark, tables_dir))


def wallet_adoption_by_segment_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly wallet share of successful payments per shop segment."""
    return reports.wallet_adoption_by_segment_month(_payments(spark, tables_dir), _shops(spark, tables_dir))


def average_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and exact mean amount per payment method and service."""
    return reports.average_ticket(_payments(spark, tables_dir))


def success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, successes, failures and success rate per service and provider."""
    return reports.success_rate(_payments(spark, tables_dir))


def campaign_romi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion payments, GMV, revenue and revenue over budget by stored campaign id."""
    return reports.campaign_romi(_payments(spark, tables_dir), _campaigns(spark, tables_dir))


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period GMV, revenue, take rate, attempts, successes and active shops."""
    return reports.headline_kpis(_payments(spark, tables_dir))


def provider_monthly_take_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GMV, revenue and take rate per provider and month."""
    return reports.provider_monthly_take_rate(_payments(spark, tables_dir))


def merchant_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful count and unrounded GMV and revenue per shop and month."""
    return reports.merchant_monthly_revenue(_payments(spark, tables_dir))


def merchant_city_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned shops per city, most frequent first."""
    return reports.merchant_city_distribution(_shops(spark, tables_dir))


def merchant_segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned shops per segment, most frequent first: the share of Premium shops in the master data."""
    return reports.value_counts(_shops(spark, tables_dir), "segment", "merchants")


# -- retention -----------------------------------------------------------------------

def merchant_churn(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every cleaned shop with its last successful payment, days inactive and churn label."""
    return retention.merchant_churn(_payments(spark, tables_dir), _shops(spark, tables_dir), as_of)


def churn_by_city(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned shops per city and churn label."""
    return retention.churn_by_city(merchant_churn(spark, tables_dir, as_of))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each join-month cohort active in each month of tenure (up to 5)."""
    return retention.cohort_retention(_payments(spark, tables_dir), _shops(spark, tables_dir))


def cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort retention at 1 dp as a cohort x tenure 0..5 matrix."""
    return retention.cohort_matrix(_payments(spark, tables_dir), _shops(spark, tables_dir))


# -- concentration and RFM -------------------------------------------------------------

def pareto_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops ranked by revenue with own, cumulative revenue and cumulative shop shares."""
    return pareto.pareto_contribution(_payments(spark, tables_dir))


def pareto_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded cumulative revenue curve over shops ranked by revenue."""
    return pareto.pareto_curve(_payments(spark, tables_dir))


def top_merchants(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k highest-revenue shops with rank and unrounded revenue."""
    return pareto.top_merchants(_payments(spark, tables_dir), k)


def pareto_cutoff(spark: SparkSession, tables_dir: str, threshold: float = 80) -> DataFrame:
    """The first ranked shop whose cumulative revenue share reaches the threshold."""
    return pareto.pareto_cutoff(_payments(spark, tables_dir), threshold)


def top_merchants_per_city(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k highest-revenue shops of each cleaned city."""
    return pareto.top_merchants_per_city(_payments(spark, tables_dir), _shops(spark, tables_dir), k)


def rfm_metrics(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per shop with a successful payment."""
    return rfm.rfm_metrics(_payments(spark, tables_dir), as_of)


def rfm_scores(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """RFM quartile scores per shop and their sum."""
    return rfm.rfm_scores(rfm_metrics(spark, tables_dir, as_of))


def rfm_segments(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """RFM label per scored shop."""
    return rfm.rfm_segments(rfm_scores(spark, tables_dir, as_of))


def rfm_distribution(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Shops per RFM label in the fixed label order."""
    return rfm.rfm_distribution(rfm_segments(spark, tables_dir, as_of))


def approx_rfm_quartile_edges(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Approximate quartile edges of recency, frequency and monetary value."""
    return rfm.approx_rfm_quartile_edges(rfm_metrics(spark, tables_dir, as_of))


def rfm_churn_crosstab(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Shops cross-counted by RFM label and inactivity churn label."""
    return rfm.churn_crosstab(rfm.rfm_scores(rfm_metrics(spark, tables_dir, as_of)), _shops(spark, tables_dir))


# -- outages -------------------------------------------------------------------------------

def mark_outage_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment row with its outage flag, marked Failed inside an outage."""
    return outages.mark_outage_failures(_payments(spark, tables_dir), _outages(spark, tables_dir))


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, successful and failed rows before and after outage marking."""
    return outages.status_summary(_payments(spark, tables_dir), _outages(spark, tables_dir))


def outage_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed payments, lost GMV and lost commission per outage."""
    return outages.outage_cost(_payments(spark, tables_dir), _outages(spark, tables_dir))


def outage_friction(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per active shop: outage failures suffered and days inactive."""
    return outages.outage_friction(_payments(spark, tables_dir), _outages(spark, tables_dir), as_of)


def friction_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of outage failures and days inactive across shops."""
    return outages.friction_correlation(outage_friction(spark, tables_dir))


def inactivity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of days inactive per count of outage failures."""
    return outages.inactivity_distribution(outage_friction(spark, tables_dir))


def approx_inactivity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of days inactive per count of outage failures."""
    return outages.approx_inactivity_quantiles(outage_friction(spark, tables_dir))


def provider_outage_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and failures inside versus outside each provider's outages."""
    return outages.provider_outage_reliability(_payments(spark, tables_dir), _outages(spark, tables_dir))


def outage_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of same-provider incidents whose windows overlap."""
    return outages.outage_overlaps(_outages(spark, tables_dir))


# -- campaigns and calendar --------------------------------------------------------------------

def attribute_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment row with its campaign id re-attributed by the calendar rules."""
    return campaigns.attribute_campaigns(_payments(spark, tables_dir), _campaigns(spark, tables_dir))


def campaign_rule_romi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign return on marketing investment after rule-based attribution."""
    return campaigns.campaign_rule_romi(_payments(spark, tables_dir), _campaigns(spark, tables_dir))


def campaign_daily_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily successful promotion payments, GMV and revenue over each campaign's dates."""
    return campaigns.campaign_daily_performance(_payments(spark, tables_dir), _campaigns(spark, tables_dir))


def flag_ramadan_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment row flagged in or out of the Ramadan 2026 season."""
    return calendar.flag_ramadan_period(_payments(spark, tables_dir))


def ramadan_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily GMV, revenue and payment counts inside versus outside the season."""
    return calendar.ramadan_uplift(_payments(spark, tables_dir))


def merchant_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cleaned shop and eligible day of the first half of 2026."""
    return calendar.merchant_days(_shops(spark, tables_dir))


def merchant_activity_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible days, active days and activity rate per cleaned shop."""
    return calendar.merchant_activity_rate(_payments(spark, tables_dir), _shops(spark, tables_dir))


def assign_sequence_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free sequence ids over all payment rows in time order."""
    return sequence.assign_payment_sequence_ids(_payments(spark, tables_dir))


# -- approximate ---------------------------------------------------------------------------------

def approx_active_merchants_monthly(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct shops with a successful payment per month (HyperLogLog++)."""
    ok = reports.successful(_payments(spark, tables_dir)).filter(F.col("merchant_id").isNotNull())
    return ok.groupBy(month_text("transaction_datetime").alias("month")).agg(
        F.approx_count_distinct("merchant_id", rsd).alias("active_merchants_estimate")).orderBy("month")


# -- wide profile -------------------------------------------------------------------------------

def merchant_profile(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per cleaned shop joining churn state, RFM label, outage failures and activity."""
    return profile.merchant_profile(_payments(spark, tables_dir), _shops(spark, tables_dir),
                                    _outages(spark, tables_dir), as_of)


def refresh_all(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily refresh: clean, check, load and rebuild every report; resumable per step."""
    return Refresh(spark, tables_dir, out_dir or output_path(spark, "refresh")).run()


def provider_settlement_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and commission that a provider's statement leaves out, per provider and day."""
    return settlements.settlement_reconciliation(_payments(spark, tables_dir), _raw(spark, tables_dir).get("provider_settlements"))


# -- further reports -------------------------------------------------------------------------

def outage_impact_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which cities each provider outage hit, and what it cost there."""
    return outages.outage_impact_by_city(_payments(spark, tables_dir), _outages(spark, tables_dir),
                                         _shops(spark, tables_dir))


def cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue retention of join-month cohorts, beside the shop retention of cohort_retention."""
    return retention.cohort_revenue(_payments(spark, tables_dir), _shops(spark, tables_dir))


def campaign_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign-period revenue of each campaign's target against the window before it."""
    return campaigns.campaign_uplift(_payments(spark, tables_dir), _campaigns(spark, tables_dir))


def provider_daily_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds and share of each day each provider was down, overlapping incidents merged."""
    return outages.provider_daily_downtime(_outages(spark, tables_dir))


def merchant_reactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops that came back after more than 30 days without a successful payment."""
    return retention.merchant_reactivations(_payments(spark, tables_dir))


def merchant_lifetime_value(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue of every cleaned shop from joining to the as-of date, in total and per month observed."""
    return retention.merchant_lifetime_value(_payments(spark, tables_dir), _shops(spark, tables_dir), as_of)


def monthly_revenue_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue change split into new, returning, growing, shrinking and lost shops."""
    return movements.monthly_revenue_movements(_payments(spark, tables_dir))


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly figures of the cleaned fact by city, segment and service with every subtotal."""
    return dashboard.dashboard_summary(cleaning.clean_payments(_payments(spark, tables_dir)), _shops(spark, tables_dir))


def outage_churn_impact(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether shops hit by an outage fell silent more often than others trading at the time."""
    return outage_churn.outage_churn_impact(_payments(spark, tables_dir), _outages(spark, tables_dir), as_of)


def merchant_churn_forecast(spark: SparkSession, tables_dir: str, cutoff: str = churn_forecast.DEFAULT_CUTOFF,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every active shop's risk of going silent within 30 days of ``cutoff``, to start retention work in time."""
    return churn_forecast.merchant_churn_forecast(
        _payments(spark, tables_dir), _shops(spark, tables_dir), _outages(spark, tables_dir), cutoff, as_of)


# -- customers, lifetimes and outlook -----------------------------------------------------------

def merchant_survival_curves(spark: SparkSession, tables_dir: str, cutoff: str = survival.DEFAULT_CUTOFF) -> DataFrame:
    """Per segment, the share of shops that trade longer than each number of days."""
    return survival.survival_curves(survival.shop_tenures(_payments(spark, tables_dir), _shops(spark, tables_dir), cutoff))


def detect_provider_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each provider was really down, as its payments tell, and which logged incident that was."""
    return outage_detection.detect_provider_outages(_payments(spark, tables_dir), _outages(spark, tables_dir))


def failed_payment_recovery(spark: SparkSession, tables_dir: str, minutes: int = 30) -> DataFrame:
    """Failed payments that were soon repeated with success, and what the others cost."""
    return recovery.failed_payment_recovery(_payments(spark, tables_dir), _outages(spark, tables_dir), minutes)


def monthly_revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue as known at the end of it and of every later month."""
    return restatement.revenue_restatement(_payments(spark, tables_dir))


def campaign_incremental_romi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue that each promotion added beyond what other sales suggest, and the return on its budget."""
    return campaigns.campaign_incremental_romi(_payments(spark, tables_dir), _campaigns(spark, tables_dir))


def repeat_wallet_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, how many wallet customers come back and what they bring."""
    return wallets.repeat_customers(_payments(spark, tables_dir), _raw(spark, tables_dir).get("wallet_payments"))


def shops_under_several_ids(spark: SparkSession, tables_dir: str, max_gap_days: int = 30) -> DataFrame:
    """Shops with mistyped ids or a new registration, so that none of them counts as one shop lost and one won."""
    raw = _raw(spark, tables_dir)
    return identities.shops_under_several_ids(raw.merchant_roster, raw.payments, raw.get("wallet_payments"), max_gap_days)


def provider_cross_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which provider to offer customers who use certain others."""
    return wallets.provider_cross_sell(_payments(spark, tables_dir), _raw(spark, tables_dir).get("wallet_payments"))


def provider_revenue_forecast(spark: SparkSession, tables_dir: str, last_day: str = forecast.DEFAULT_LAST_DAY, out_dir: str | None = None) -> DataFrame:
    """Daily revenue per provider for 30 days after ``last_day``; writes how far off earlier forecasts would have been."""
    days = cut_lineage(forecast.provider_days(_payments(spark, tables_dir)))
    versioned.write_new_version(spark, _out(spark, out_dir, "provider_forecast_errors"), lambda f: write_parquet(forecast.forecast_errors(days, last_day), f))
    return forecast.provider_revenue_forecast(days, last_day)


def renew_daily_summaries(spark: SparkSession, root: str, payments: DataFrame, arrived: DataFrame | None = None) -> KeyedSnapshot:
    """The table of daily summaries under ``root``, with those days of ``payments`` made anew that ``arrived`` has payments of.

    Without ``arrived`` all days are made anew.
    """
    table = KeyedSnapshot(spark, root, ["day"], daily_summaries.SUMMARY_SCHEMA, buckets=8)
    if arrived is not None:
        day = F.to_date("transaction_datetime")
        days = [r[0] for r in arrived.select(day).distinct().collect()]  # days of the calendar
        payments = payments.where(day.isin(days))
    table.merge(daily_summaries.summarise_days(payments), table.committed_epoch() + 1)
    return table


def rolling_active_merchants(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Shops active in the last 1, 7 and 30 days, for every day, from summaries stored under ``root``."""
    table = renew_daily_summaries(spark, root or scratch_path(spark, "daily-summaries"), _payments(spark, tables_dir))
    return daily_summaries.rolling_activity(table.read())

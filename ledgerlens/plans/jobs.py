"""Jobs of ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the stored tables as ``<name>.parquet``: the ledger
``txn_ledger``, raw CSV rows ``txn_landing``, the payment status feed
``status_updates``, the per-customer inputs ``acquisition_costs`` and
``lifetime_values`` and the stored amount-clustering model
``amount_clusters``.  Each job reads what it needs and returns a lazy
DataFrame; jobs that store tables write under the session's shared folder
(see :func:`ledgerlens.session.shared_root`) and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import (
    anomaly,
    customers,
    forecasts,
    history,
    labels,
    ledger,
    models,
    paths,
    pricing,
    quality,
    reports,
    retention,
    revenue,
    sketches,
)
from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, SOURCE_SCHEMA
from ledgerlens.session import new_work_dir
from ledgerlens.sources import csv_files, marts, store, versions, warehouse
from ledgerlens.sources.landing import judge_rows
from ledgerlens.sources.tables import read_table, stream_table
from ledgerlens.streaming import landing as landing_stream
from ledgerlens.streaming import lapsed as lapsed_stream
from ledgerlens.streaming import monthly as monthly_stream
from ledgerlens.streaming import once as once_stream
from ledgerlens.streaming import scoring as scoring_stream
from ledgerlens.streaming import status as status_stream

log = logging.getLogger(__name__)

LEDGER = "txn_ledger"
ACQUISITION_COSTS = "acquisition_costs"
LIFETIME_VALUES = "lifetime_values"
LANDING = "txn_landing"
STATUS_UPDATES = "status_updates"
AMOUNT_CLUSTERS = "amount_clusters"

# Parameters of the reporting jobs.
PLAN_MIX_MONTH = "2025-03-01"
DRILL_DOWN_REGION = "US"
QUALITY_AS_OF = "2026-07-01 00:00:00"
LOADED_AT = "2026-07-02 00:00:00"
SAMPLE_SIZE, SAMPLE_SEED = 10_000, 42
ANOMALY_CLUSTER = 1
AS_OF_MONTH = "2026-06-01"
CUSTOMER_FORECAST_START = "2025-07-01"
FORECAST_MONTHS = 6
SEGMENT_FORECAST_START = "2026-01-01"
PRICING_UNTIL = "2026-07-01"
REPORT_DATES = ("2025-07-01", "2025-10-01", "2026-01-01", "2026-04-01")
LAPSED_AS_OF = "2026-07-01 00:00:00"
SCAN_START, SCAN_END = "2025-01-01 00:00:00", "2025-06-30 23:59:59.999999"
TREND_START, TREND_END = "2025-01-01 00:00:00", "2025-12-31 00:00:00"
QUARTERLY_START, QUARTERLY_END = "2023-01-01 00:00:00", "2025-12-31 00:00:00"


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEDGER)


# -- revenue ---------------------------------------------------------------

def mrr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MRR over every Subscription row, any category or status."""
    return revenue.mrr(_ledger(spark, tables_dir), basis="all")


def mrr_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MRR over Subscription rows booked as Revenue."""
    return revenue.mrr(_ledger(spark, tables_dir), basis="revenue")


def mrr_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MRR over completed Subscription payments booked as Revenue."""
    return revenue.mrr(_ledger(spark, tables_dir), basis="completed")


def monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription revenue and distinct subscribers per month."""
    return revenue.monthly_metrics(_ledger(spark, tables_dir))


def arr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual recurring revenue per month."""
    return revenue.arr(_ledger(spark, tables_dir))


def arpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average revenue per user per month, free-plan users included."""
    return revenue.arpu(_ledger(spark, tables_dir))


def arpu_paying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average revenue per paying user per month."""
    return revenue.arpu(_ledger(spark, tables_dir), exclude_free=True)


def mrr_by_plan(spark: SparkSession, tables_dir: str, month: str = PLAN_MIX_MONTH) -> DataFrame:
    """Plan mix of subscription revenue in one month."""
    return revenue.mrr_by_plan(_ledger(spark, tables_dir), month)


def revenue_trend(spark: SparkSession, tables_dir: str, start: str = TREND_START,
                  end: str = TREND_END) -> DataFrame:
    """Monthly revenue between two literal bounds."""
    return revenue.revenue_trend(_ledger(spark, tables_dir), start, end, grain="month")


def revenue_trend_quarterly(spark: SparkSession, tables_dir: str, start: str = QUARTERLY_START,
                            end: str = QUARTERLY_END) -> DataFrame:
    """Quarterly revenue between two literal bounds."""
    return revenue.revenue_trend(_ledger(spark, tables_dir), start, end, grain="quarter")


def recognized_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recognized revenue per month and plan, any payment status."""
    return revenue.recognized_revenue(_ledger(spark, tables_dir))


def recognized_revenue_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recognized revenue per month and plan, completed payments only."""
    return revenue.recognized_revenue(_ledger(spark, tables_dir), completed_only=True)


def recognition_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service-month schedule of completed subscription payments."""
    return revenue.recognition_schedule(_ledger(spark, tables_dir))


def deferred_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deferred and current shares per collection month."""
    return revenue.deferred_revenue(_ledger(spark, tables_dir))


def normalized_mrr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MRR per service month with annual payments spread over their months."""
    return revenue.normalized_mrr(_ledger(spark, tables_dir))


def gross_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly gross margin."""
    return revenue.gross_margin(_ledger(spark, tables_dir))


def quick_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quick ratio for months having all four parts."""
    return revenue.quick_ratio(_ledger(spark, tables_dir))


def quick_ratio_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quick ratio with missing parts counted as zero."""
    return revenue.quick_ratio(_ledger(spark, tables_dir), fill_missing=True)


def mrr_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, expansion, contraction and churned MRR per month."""
    return revenue.mrr_movements(_ledger(spark, tables_dir))


def prorated_mrr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MRR prorated over one month of service."""
    return revenue.prorated_mrr(_ledger(spark, tables_dir))


def profit_and_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly profit and loss by accounting category."""
    return revenue.profit_and_loss(_ledger(spark, tables_dir))


# -- customers -------------------------------------------------------------

def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and sales revenue per type and region."""
    return customers.customer_segments(_ledger(spark, tables_dir), sales_only=True)


def customer_segments_all_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and all Revenue-category amounts per type and region."""
    return customers.customer_segments(_ledger(spark, tables_dir), sales_only=False)


def segment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue per customer type."""
    return customers.segment_revenue(_ledger(spark, tables_dir))


def region_segments(spark: SparkSession, tables_dir: str, region: str = DRILL_DOWN_REGION) -> DataFrame:
    """Customers and revenue per type within one region."""
    return customers.region_segments(_ledger(spark, tables_dir), region)


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales revenue and active span per customer."""
    return customers.customer_value(_ledger(spark, tables_dir))


def clv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated lifetime value per customer type."""
    return customers.clv(_ledger(spark, tables_dir))


def cac(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer acquisition cost per month."""
    return customers.cac(_ledger(spark, tables_dir))


def ltv_cac_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LTV:CAC per customer type from the value and cost tables."""
    return customers.ltv_cac_ratio(
        read_table(spark, tables_dir, LIFETIME_VALUES),
        read_table(spark, tables_dir, ACQUISITION_COSTS),
    )


def ltv_cac_ratio_from_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LTV:CAC per customer type from the ledger alone."""
    return customers.ltv_cac_ratio_from_ledger(_ledger(spark, tables_dir))


# -- retention -------------------------------------------------------------

def monthly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month retention over this month's customers."""
    return retention.monthly_retention(_ledger(spark, tables_dir), base="current")


def monthly_retention_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month retention over last month's customers."""
    return retention.monthly_retention(_ledger(spark, tables_dir), base="prior")


def churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate as the documented query computes it."""
    return retention.churn_rate(_ledger(spark, tables_dir), method="as_written")


def churn_rate_lost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate counting customers lost since last month."""
    return retention.churn_rate(_ledger(spark, tables_dir), method="lost")


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort retention keyed by first subscription day."""
    return retention.cohort_retention(_ledger(spark, tables_dir))


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort retention keyed by first subscription month."""
    return retention.monthly_cohort_retention(_ledger(spark, tables_dir))


def cohort_ltv_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative revenue per customer of monthly subscriber cohorts."""
    return retention.cohort_ltv_curve(_ledger(spark, tables_dir))


def cohort_churn_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free survival of monthly subscriber cohorts over twelve months."""
    return retention.cohort_churn_curve(_ledger(spark, tables_dir))


def cohort_revenue_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue retention of monthly subscriber cohorts."""
    return retention.cohort_revenue_retention(_ledger(spark, tables_dir))


def net_revenue_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month NRR over customers present in both months."""
    return retention.net_revenue_retention(_ledger(spark, tables_dir), base="survivors")


def net_revenue_retention_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month NRR over every customer of the base month."""
    return retention.net_revenue_retention(_ledger(spark, tables_dir), base="all")


def customer_month_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-month activity table."""
    return retention.customer_month_activity(_ledger(spark, tables_dir))


# -- reports and sketches --------------------------------------------------

def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard KPI row per month."""
    return reports.kpi_summary(_ledger(spark, tables_dir))


def revenue_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue drill-down with subtotals."""
    return reports.revenue_breakdown(_ledger(spark, tables_dir))


def expense_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend by expense category and region with shares."""
    return reports.expense_breakdown(_ledger(spark, tables_dir))


def deferred_revenue_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deferred revenue balance carried from month to month."""
    return revenue.deferred_revenue_rollforward(_ledger(spark, tables_dir))


def subscription_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken subscription periods of every customer."""
    return retention.subscription_history(_ledger(spark, tables_dir))


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly MRR with a sketched subscriber count."""
    return sketches.approx_monthly_active_customers(_ledger(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched amount percentiles per transaction type."""
    return sketches.approx_amount_quantiles(_ledger(spark, tables_dir))


# -- data quality ----------------------------------------------------------

def null_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows missing an id, timestamp or amount."""
    return quality.null_row_count(read_table(spark, tables_dir, LANDING))


def critical_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count per critical landing column."""
    return quality.critical_null_counts(read_table(spark, tables_dir, LANDING))


def profile_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary profile of the ledger."""
    return quality.profile_ledger(_ledger(spark, tables_dir))


def check_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness rule."""
    return quality.check_completeness(_ledger(spark, tables_dir))


def check_unique_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness rule."""
    return quality.check_unique_ids(_ledger(spark, tables_dir))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity rule."""
    return quality.check_domains(_ledger(spark, tables_dir))


def check_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format rules."""
    return quality.check_formats(_ledger(spark, tables_dir))


def check_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consistency rules."""
    return quality.check_consistency(_ledger(spark, tables_dir))


def check_timeliness(spark: SparkSession, tables_dir: str, as_of: str = QUALITY_AS_OF) -> DataFrame:
    """Timeliness rules."""
    return quality.check_timeliness(_ledger(spark, tables_dir), as_of)


def recording_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording delay per event month against the 24-hour target."""
    return quality.recording_delay_profile(_ledger(spark, tables_dir))


def fiscal_period_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored quarter labels that disagree with the calendar quarter, per month."""
    return quality.fiscal_period_mismatches(_ledger(spark, tables_dir))


def superseded_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions stored in more than one version."""
    return quality.superseded_versions(_ledger(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str, as_of: str = QUALITY_AS_OF) -> DataFrame:
    """All quality rules in one report."""
    return quality.quality_report(_ledger(spark, tables_dir), as_of)


# -- ledger maintenance ----------------------------------------------------

def dedupe_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per transaction id."""
    return ledger.dedupe_ledger(_ledger(spark, tables_dir))


def extend_ledger(spark: SparkSession, tables_dir: str, loaded_at: str = LOADED_AT) -> DataFrame:
    """Ten source columns plus the extended fields."""
    return ledger.extend_ledger(_ledger(spark, tables_dir), loaded_at)


def upsert_status_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the de-duplicated ledger, merge the status feed into it in place, read it back.

    Only the months holding a transaction whose status changes are rewritten.
    """
    target = new_work_dir(spark, "ledger-current")
    store.write_ledger(ledger.dedupe_ledger(_ledger(spark, tables_dir)), target)
    return store.upsert_stored_ledger(
        spark, target, read_table(spark, tables_dir, STATUS_UPDATES), LEDGER_COLUMNS
    )


def standardize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with misspelt labels and customer ids corrected."""
    return labels.standardize_labels(_ledger(spark, tables_dir))


def payment_retry_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed payments later collected by a retry, per month."""
    return ledger.payment_retry_recovery(_ledger(spark, tables_dir))


def sample_ledger_rows(spark: SparkSession, tables_dir: str, n: int = SAMPLE_SIZE,
                       seed: int = SAMPLE_SEED) -> DataFrame:
    """Exact-size repeatable sample of ledger rows."""
    return ledger.sample_ledger_rows(_ledger(spark, tables_dir), n, seed)


# -- anomaly model ---------------------------------------------------------

def _model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, AMOUNT_CLUSTERS)


def fit_amount_clusters(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Train the amount clusters, store the model next to the job's output and read it back."""
    model = anomaly.fit_amount_clusters(_ledger(spark, tables_dir), k=k, seed=seed)
    path = new_work_dir(spark, "amount-clusters")
    model.write.parquet(path)
    return spark.read.parquet(path).select("centroid_id", "centre", "size")


def score_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest stored cluster of each failed payment."""
    return anomaly.score_amounts(_ledger(spark, tables_dir), _model(spark, tables_dir))


def payment_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows matching the amount of a failed payment in the anomaly cluster."""
    return anomaly.payment_anomalies(
        _ledger(spark, tables_dir), _model(spark, tables_dir), ANOMALY_CLUSTER, match="amount"
    )


def payment_anomalies_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed payments in the anomaly cluster, each once."""
    return anomaly.payment_anomalies(
        _ledger(spark, tables_dir), _model(spark, tables_dir), ANOMALY_CLUSTER, match="id"
    )


# -- loading, storing and exporting ----------------------------------------

def load_ledger_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two full-replace loads into one ledger: an export of the stored ledger, then the raw landing rows.

    A load with a missing or unparseable required value is reported as failed
    and leaves what the load before it stored.
    """
    target, exported = new_work_dir(spark, "ledger"), new_work_dir(spark, "csv")
    csv_files.export_ledger_csv(_ledger(spark, tables_dir), exported)
    for raw in (csv_files.read_ledger_csv(spark, exported), read_table(spark, tables_dir, LANDING)):
        try:
            store.load_ledger_replace(raw, target)
        except store.LoadRejected as rejected:
            log.error("load failed, the stored ledger stays as it was: %s", rejected)
    return store.scan_ledger(spark, target, SOURCE_SCHEMA.fieldNames())


def load_ledger_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw CSV rows, storing good rows and quarantining bad ones; returns every judged row."""
    judged, _ = store.load_ledger_quarantine(
        read_table(spark, tables_dir, LANDING),
        new_work_dir(spark, "ledger"),
        new_work_dir(spark, "quarantine"),
    )
    return judged


def scan_ledger_months(spark: SparkSession, tables_dir: str, start: str = SCAN_START,
                       end: str = SCAN_END) -> DataFrame:
    """Store the ledger month-partitioned, then read back only the months in range."""
    target = new_work_dir(spark, "ledger")
    store.write_ledger(_ledger(spark, tables_dir), target)
    return store.scan_ledger(spark, target, LEDGER_COLUMNS, start, end)


def export_ledger_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the ledger as headed CSV in time order and read the files back as text."""
    path = new_work_dir(spark, "export")
    csv_files.export_ledger_csv(_ledger(spark, tables_dir), path)
    return csv_files.read_ledger_csv(spark, path).drop("source_file", "line_no")


def materialize_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the three derived tables and report their stored row counts."""
    return store.materialize_marts(_ledger(spark, tables_dir), new_work_dir(spark, "marts"))


def merge_exports(spark: SparkSession, tables_dir: str, loaded_at: str = LOADED_AT) -> DataFrame:
    """Store the de-duplicated ledger as a catalog table and merge the raw export rows into it."""
    work = new_work_dir(spark, "merged")
    table = _catalog_name(work)
    warehouse.publish_table(ledger.dedupe_ledger(_ledger(spark, tables_dir)), table, f"{work}/ledger")
    return warehouse.merge_exports(
        read_table(spark, tables_dir, LANDING), table, f"{work}/ledger", f"{work}/rejected", loaded_at
    )


def refresh_warehouse(spark: SparkSession, tables_dir: str, as_of: str = QUALITY_AS_OF) -> DataFrame:
    """The daily run: merge exports and status changes, check quality, rebuild the derived tables."""
    work = new_work_dir(spark, "warehouse")
    table = _catalog_name(work)
    warehouse.publish_table(ledger.dedupe_ledger(_ledger(spark, tables_dir)), table, f"{work}/ledger")
    refreshed = warehouse.merge_exports(
        read_table(spark, tables_dir, LANDING), table, f"{work}/ledger", f"{work}/rejected", LOADED_AT,
        read_table(spark, tables_dir, STATUS_UPDATES),
    )
    quality.quality_report(refreshed, as_of).write.parquet(f"{work}/quality_report")
    store.materialize_marts(refreshed, f"{work}/marts")
    completed = revenue.mrr(refreshed, basis="completed").withColumnRenamed("mrr", "completed_mrr")
    return spark.read.parquet(f"{work}/marts/monthly_metrics").join(completed, "month", "left").select(
        "month", "mrr", "active_customers", "completed_mrr"
    )


def update_marts(spark: SparkSession, tables_dir: str, loaded_at: str = LOADED_AT) -> DataFrame:
    """Load exports and bring the stored marts up to date; returns each month's metrics before and after."""
    work = new_work_dir(spark, "updated-marts")
    judged = judge_rows(read_table(spark, tables_dir, LANDING), keep_text=True)
    ledger.dedupe_ledger(_ledger(spark, tables_dir)).write.parquet(f"{work}/before")
    before = spark.read.schema(LEDGER_SCHEMA).parquet(f"{work}/before")
    warehouse.merge_export_rows(before, judged, loaded_at).write.parquet(f"{work}/after")
    after = spark.read.schema(LEDGER_SCHEMA).parquet(f"{work}/after")
    store.materialize_marts(before, f"{work}/marts")
    spark.read.parquet(f"{work}/marts/monthly_metrics").write.parquet(f"{work}/monthly_before")
    marts.update_marts(before, after, judged.where("accepted"), f"{work}/marts")
    earlier = spark.read.parquet(f"{work}/monthly_before").withColumnsRenamed(
        {"mrr": "mrr_before", "active_customers": "active_customers_before"}
    )
    return (
        earlier.join(spark.read.parquet(f"{work}/marts/monthly_metrics"), "month", "full").fillna(0)
        .select("month", "mrr_before", "mrr", "active_customers_before", "active_customers")
    )


def ledger_as_known(spark: SparkSession, tables_dir: str, report_dates=REPORT_DATES) -> DataFrame:
    """Payment status of every transaction as known at past report dates."""
    return history.ledger_as_known(_ledger(spark, tables_dir), read_table(spark, tables_dir, STATUS_UPDATES), report_dates)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each customer's versions, and every transaction with the number of the one valid at its time."""
    work = new_work_dir(spark, "customer-history")
    tx = _ledger(spark, tables_dir)
    history.customer_moments(tx).write.parquet(f"{work}/moments")
    moments = spark.read.parquet(f"{work}/moments")
    versions = moments.select("customer_id", "timestamp", "version_no")
    tx.join(versions, ["customer_id", "timestamp"]).write.parquet(f"{work}/transactions")
    history.customer_versions(moments).write.parquet(f"{work}/customers")
    return spark.read.parquet(f"{work}/customers")


def compare_ledger_versions(spark: SparkSession, tables_dir: str, loaded_at: str = LOADED_AT) -> DataFrame:
    """Store the ledger before and after a load of exports and status changes; returns what the load changed."""
    work = new_work_dir(spark, "versions")
    before = versions.store_version(ledger.dedupe_ledger(_ledger(spark, tables_dir)), f"{work}/before")
    judged = judge_rows(read_table(spark, tables_dir, LANDING), keep_text=True)
    merged = warehouse.merge_export_rows(before, judged, loaded_at)
    versions.store_version(ledger.upsert_status_updates(merged, read_table(spark, tables_dir, STATUS_UPDATES)), f"{work}/after")
    return versions.compare_versions(spark, f"{work}/before", f"{work}/after")


def active_customers_any_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary of subscribing customers per month; returns the distinct customers of every span."""
    path = new_work_dir(spark, "customer-summaries")
    sketches.monthly_customer_summaries(_ledger(spark, tables_dir)).write.parquet(path)
    return sketches.active_customers_any_span(spark.read.parquet(path))


def upgrade_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common sequences of plan upgrades, add-ons and downgrades."""
    return paths.upgrade_paths(_ledger(spark, tables_dir))


def _catalog_name(folder: str) -> str:
    """A table name of its own for a working folder."""
    return folder.rsplit("/", 1)[-1].replace("-", "_")


def load_ledger_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw export rows under the strict schema; returns what each stored column holds."""
    work = new_work_dir(spark, "strict")
    return warehouse.load_ledger_strict(read_table(spark, tables_dir, LANDING), f"{work}/ledger", f"{work}/rejected")


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ledger as facts and dimensions; returns every member's rows and amount."""
    root = new_work_dir(spark, "star")
    warehouse.build_star_schema(_ledger(spark, tables_dir), root)
    return warehouse.star_schema_totals(spark, root)


# -- streaming -------------------------------------------------------------
# Each job streams the stored table's files through a checkpoint until all
# available input is processed, then returns what the sink holds.

def stream_score_failed_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score failed payments as ledger files arrive; returns the sink's rows."""
    work = new_work_dir(spark, "stream-scores")
    scoring_stream.stream_score_failed_payments(
        stream_table(spark, tables_dir, LEDGER), _model(spark, tables_dir), f"{work}/sink", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/sink").select(*scoring_stream.SCORED_COLUMNS)


def stream_monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly metrics kept current from the ledger stream; returns the stored table."""
    work = new_work_dir(spark, "stream-monthly")
    monthly_stream.stream_monthly_metrics(stream_table(spark, tables_dir, LEDGER), work, f"{work}/checkpoint")
    return monthly_stream.read_monthly_metrics(spark, work)


def stream_load_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuously load raw CSV rows; returns every processed row, judged."""
    work = new_work_dir(spark, "stream-landing")
    ledger_dir, quarantine_dir = f"{work}/ledger", f"{work}/quarantine"
    landing_stream.stream_load_landing(
        stream_table(spark, tables_dir, LANDING), ledger_dir, quarantine_dir, f"{work}/checkpoint"
    )
    return landing_stream.loaded_rows(spark, ledger_dir, quarantine_dir)


def stream_lapsed_payments(spark: SparkSession, tables_dir: str, as_of: str = LAPSED_AS_OF) -> DataFrame:
    """Failed payments that no retry collected within seven days, from the ledger stream."""
    work = new_work_dir(spark, "stream-lapsed")
    lapsed_stream.stream_lapsed_payments(stream_table(spark, tables_dir, LEDGER), work, f"{work}/checkpoint", as_of)
    return lapsed_stream.read_lapsed_payments(spark, work)


def stream_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the status feed stream to the de-duplicated ledger; returns the current ledger."""
    work = new_work_dir(spark, "stream-status")
    ledger_rows = ledger.dedupe_ledger(_ledger(spark, tables_dir))
    status_stream.stream_status_upsert(
        ledger_rows, stream_table(spark, tables_dir, STATUS_UPDATES), work, f"{work}/checkpoint"
    )
    return status_stream.current_ledger(spark, work, LEDGER_COLUMNS)


def stream_pass_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment status events passed on once each while the feed streams in with repeats."""
    work = new_work_dir(spark, "stream-once")
    once_stream.stream_pass_once(stream_table(spark, tables_dir, STATUS_UPDATES), work, f"{work}/checkpoint")
    return once_stream.passed_events(spark, work)


# -- prediction ----------------------------------------------

def predict_churn(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_MONTH) -> DataFrame:
    """Churn probability of each subscriber of the last full month."""
    return models.predict_churn(_ledger(spark, tables_dir), as_of)


def forecast_mrr(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_MONTH,
                 horizon: int = FORECAST_MONTHS) -> DataFrame:
    """MRR trend forecast for the months after the last full month."""
    return models.forecast_mrr(_ledger(spark, tables_dir), as_of, horizon)


def forecast_customer_value(spark: SparkSession, tables_dir: str, as_of: str = CUSTOMER_FORECAST_START) -> DataFrame:
    """Expected revenue of each customer over the coming twelve months."""
    return models.forecast_customer_value(_ledger(spark, tables_dir), as_of)


def forecast_segment_revenue(spark: SparkSession, tables_dir: str, as_of: str = SEGMENT_FORECAST_START) -> DataFrame:
    """Expected revenue per region and customer type for six months, adding up to the total."""
    return forecasts.forecast_segment_revenue(_ledger(spark, tables_dir), as_of, FORECAST_MONTHS)


def price_change_scenarios(spark: SparkSession, tables_dir: str, until: str = PRICING_UNTIL) -> DataFrame:
    """Expected effect of price changes on customers' staying and on revenue, per plan."""
    return pricing.price_change_scenarios(_ledger(spark, tables_dir), until)

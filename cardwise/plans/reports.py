"""Named report jobs over the card warehouse.

Each job takes the session and the folder holding the raw tables, loads (or
reuses) the card warehouse for those inputs and returns the report DataFrame.
"""

from __future__ import annotations

import hashlib
import hmac
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import (
    analytics, billing, churn, conform, contacts, edits, loan_feed, loan_history, loans, lookups, models, pseudonyms, quality,
    sketches, spending, trends,
)
from cardwise.plans.catalog import CARD_SOURCES, card_warehouse, publish_tables, rules_digest, warehouse_root
from cardwise.session import shared_dir, use_utc
from cardwise.sources import fs
from cardwise.sources.raw import read_raw, table_path


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-table rows read, loaded and quarantined, and undated transactions."""
    return card_warehouse(spark, source_dir).summary


def transaction_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return spending.transaction_type_counts(card_warehouse(spark, source_dir).transactions)


def customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = card_warehouse(spark, source_dir)
    return spending.customer_spend(wh.transactions, wh.customers)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = card_warehouse(spark, source_dir)
    return spending.top_customers(wh.transactions, wh.customers)


def customer_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = card_warehouse(spark, source_dir)
    return spending.customer_transactions(wh.transactions, wh.customers)


def customers_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return spending.customers_per_state(card_warehouse(spark, source_dir).customers)


def top_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return spending.top_states(card_warehouse(spark, source_dir).customers)


def monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return spending.monthly_activity(card_warehouse(spark, source_dir).transactions)


def monthly_activity_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return spending.monthly_activity_by_year(card_warehouse(spark, source_dir).transactions)


def top_months_by_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return spending.top_months_by_count(card_warehouse(spark, source_dir).transactions)


def top_months_by_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return spending.top_months_by_value(card_warehouse(spark, source_dir).transactions)


def branch_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = card_warehouse(spark, source_dir)
    return spending.branch_transactions(wh.transactions, wh.branches)


def branch_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = card_warehouse(spark, source_dir)
    return spending.branch_totals(wh.transactions, wh.branches)


def top_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = card_warehouse(spark, source_dir)
    return spending.top_branches(wh.transactions, wh.branches)


# --- conform and quality -------------------------------------------------------

def conform_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return conform.conform_customers(read_raw(spark, source_dir, "customer_records"))


def conform_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.conform_transactions(read_raw(spark, source_dir, "credit_records"))


def conform_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return conform.conform_branches(read_raw(spark, source_dir, "branch_records"))


def _conformed(spark: SparkSession, source_dir: str):
    return (
        conform_customers(spark, source_dir),
        conform_branches(spark, source_dir),
        conform_transactions(spark, source_dir),
    )


def validate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.validate_customers(card_warehouse(spark, source_dir).customers)


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    c, b, t = _conformed(spark, source_dir)
    return quality.all_primary_key_violations(c, b, t)


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    c, b, t = _conformed(spark, source_dir)
    return quality.foreign_key_violations(t, c, b)


def width_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    c, b, t = _conformed(spark, source_dir)
    return quality.all_width_violations(c, b, t)


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    c, b, t = _conformed(spark, source_dir)
    return quality.data_quality_summary(
        quality.all_primary_key_violations(c, b, t),
        quality.foreign_key_violations(t, c, b),
        quality.all_width_violations(c, b, t),
        validate_customers(spark, source_dir),
    )


# --- lookups and billing ----------------------------------------------------------

def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "lookup_requests")


def validate_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookups.validate_requests(_requests(spark, source_dir))


def customer_by_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = card_warehouse(spark, source_dir)
    return lookups.customer_by_phone(_requests(spark, source_dir), wh.customers)


def transactions_by_zip_month(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = card_warehouse(spark, source_dir)
    return lookups.transactions_by_zip_month(_requests(spark, source_dir), wh.transactions, wh.customers)


def transactions_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = card_warehouse(spark, source_dir)
    return lookups.transactions_by_period(_requests(spark, source_dir), wh.transactions, wh.customers)


def statement_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = card_warehouse(spark, source_dir)
    return lookups.statement_lines_for_requests(_requests(spark, source_dir), wh.transactions, wh.customers, wh.branches)


def monthly_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """The billing run: statements of all cards and months, written once for each load of the warehouse."""
    def tables() -> dict[str, DataFrame]:
        wh = card_warehouse(spark, source_dir)
        return {"statements": billing.monthly_statements(wh.transactions, wh.customers, wh.branches)}

    target = _published(spark, source_dir, "statements", [*CARD_SOURCES], tables)
    return spark.read.parquet(f"{target}/statements")


def format_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.format_statements(monthly_statements(spark, source_dir))


def statement_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.statement_due_dates(monthly_statements(spark, source_dir))


# --- edits ------------------------------------------------------------------------

def normalize_customer_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    wh = card_warehouse(spark, source_dir)
    return edits.normalize_edits(read_raw(spark, source_dir, "customer_edits"), wh.customers).select(*edits.EDIT_COLUMNS)


def apply_customer_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The edited customers, written as a new snapshot; refused edits go to ``rejected`` beside it."""
    use_utc(spark)

    def tables() -> dict[str, DataFrame]:
        wh = card_warehouse(spark, source_dir)
        normalized = edits.normalize_edits(read_raw(spark, source_dir, "customer_edits"), wh.customers)
        return {
            "customers": edits.apply_edits(wh.customers, normalized),
            "rejected": normalized.where(~F.col("accepted")).select(*edits.EDIT_COLUMNS),
        }

    target = _published(spark, source_dir, "edited-customers", [*CARD_SOURCES, "customer_edits"], tables)
    return spark.read.parquet(f"{target}/customers")


def update_customer_field(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    wh = card_warehouse(spark, source_dir)
    normalized = edits.normalize_edits(read_raw(spark, source_dir, "customer_edits"), wh.customers)
    values = edits.latest_field_values(normalized, "CUST_EMAIL")
    return edits.update_customer_field(wh.customers, values, "CUST_EMAIL", "2020-01-01 00:00:00")


def customer_edit_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit trail of the edit log: each accepted edit with the value it replaced."""
    use_utc(spark)
    wh = card_warehouse(spark, source_dir)
    normalized = edits.normalize_edits(read_raw(spark, source_dir, "customer_edits"), wh.customers)
    return edits.edit_history(wh.customers, normalized)


def customer_by_ssn(spark: SparkSession, source_dir: str) -> DataFrame:
    edited = read_raw(spark, source_dir, "customer_edits").select("ssn").where("ssn IS NOT NULL").distinct()
    return lookups.customer_by_ssn(edited, apply_customer_edits(spark, source_dir))


# --- loans ------------------------------------------------------------------------

def _loans(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "loan_applications")


def self_employed_approval_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.self_employed_approval_rate(_loans(spark, source_dir))


def married_male_rejection_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.married_male_rejection_rate(_loans(spark, source_dir))


def loan_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.loan_segment(_loans(spark, source_dir), Married="Yes", Gender="Male")


def segment_status_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.segment_status_shares(_loans(spark, source_dir), Self_Employed="Yes")


def status_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.status_crosstab(_loans(spark, source_dir))


def conditional_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.conditional_shares(_loans(spark, source_dir))


def joint_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.joint_shares(_loans(spark, source_dir))


def approval_rates_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.approval_rates_by_segment(_loans(spark, source_dir))


def approval_rate_by_attribute(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.approval_rate_by_attribute(_loans(spark, source_dir))


def like_for_like_approval_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.like_for_like_gaps(_loans(spark, source_dir))


def loan_payload_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return loan_feed.classify_responses(read_raw(spark, source_dir, "loan_feed"))


def _published(
    spark: SparkSession, source_dir: str, job: str, inputs: list[str], tables: Callable[[], dict[str, DataFrame]]
) -> str:
    """Folder of a job's written tables, made once for these inputs and rules."""
    version = f"{fs.fingerprint(spark, *[table_path(source_dir, n) for n in inputs])}-{rules_digest()}"
    return publish_tables(spark, f"{warehouse_root(spark, source_dir)}/{job}", version, tables)


def load_loan_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed's applications, written as the new loan table; other responses go to ``rejected`` beside it."""
    feed = read_raw(spark, source_dir, "loan_feed")
    target = _published(spark, source_dir, "loan-feed", ["loan_feed"], lambda: {
        "applications": loan_feed.flatten_feed(feed), "rejected": loan_feed.quarantined_responses(feed),
    })
    return spark.read.parquet(f"{target}/applications")


def upsert_loan_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loan table with the feed merged into it, written; other responses go to ``rejected`` beside it."""
    use_utc(spark)
    feed = read_raw(spark, source_dir, "loan_feed")
    target = _published(spark, source_dir, "merged-loans", ["loan_applications", "loan_feed"], lambda: {
        "applications": loan_feed.upsert_applications(_loans(spark, source_dir), feed),
        "rejected": loan_feed.quarantined_responses(feed),
    })
    return spark.read.parquet(f"{target}/applications")


def loan_application_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each application, written; ids whose loan table rows differ go to ``contradictory`` beside it."""
    use_utc(spark)
    feed = read_raw(spark, source_dir, "loan_feed")
    target = _published(spark, source_dir, "loan-history", ["loan_applications", "loan_feed"], lambda: {
        "history": loan_history.application_history(_loans(spark, source_dir), feed),
        "contradictory": loan_history.contradictory_ids(_loans(spark, source_dir)),
    })
    return spark.read.parquet(f"{target}/history")


def trained_loan_model(spark: SparkSession, source_dir: str):
    """The approval model for these loan applications: trained once, saved under the
    shared folder (keyed by the input files and the rules), and loaded afterwards."""
    from pyspark.ml import PipelineModel

    code = hashlib.sha256(inspect.getsource(models).encode("utf-8")).hexdigest()[:12]
    key = f"{fs.fingerprint(spark, table_path(source_dir, 'loan_applications'))}-{rules_digest()}-{code}"
    path = f"{shared_dir(spark)}/models/loan-approval-{key}"
    if fs.exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    model, _ = models.train_loan_model(_loans(spark, source_dir))
    model.write().overwrite().save(path)
    return model


def loan_approval_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out quality of the approval model (one row per metric)."""
    return models.loan_model_report(_loans(spark, source_dir), model=trained_loan_model(spark, source_dir))


def loan_approval_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval probability of every application object of the loaded feed responses."""
    model = trained_loan_model(spark, source_dir)
    feed = loan_feed.flatten_feed(read_raw(spark, source_dir, "loan_feed"), pass_through=False)
    apps = feed.select(
        "fetch_id", F.col("application_id").alias("Application_ID"),
        *[F.col(c.lower()).alias(c) for c in models.LOAN_FEATURES],
    )
    return models.score_applications(model, apps).select("fetch_id", "Application_ID", "approval_probability")


# --- analytics --------------------------------------------------------------------

def _wh(spark: SparkSession, source_dir: str):
    return card_warehouse(spark, source_dir)


def duplicate_phone_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.duplicate_phone_customers(_wh(spark, source_dir).customers)


def inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analytics.inactive_customers(wh.transactions, wh.customers)


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analytics.customer_profile(wh.transactions, wh.customers)


def branch_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.branch_month_summary(_wh(spark, source_dir).transactions)


def type_month_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.type_month_matrix(_wh(spark, source_dir).transactions)


def state_spend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analytics.state_spend_summary(wh.transactions, wh.customers)


def card_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.card_running_balance(_wh(spark, source_dir).transactions)


def card_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.card_month_over_month(_wh(spark, source_dir).transactions)


def customer_rank_in_state(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analytics.customer_rank_in_state(wh.transactions, wh.customers)


def value_outliers_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.value_outliers_per_customer(_wh(spark, source_dir).transactions)


def cross_state_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analytics.cross_state_spend(wh.transactions, wh.customers, wh.branches)


def spend_rollup_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.spend_rollup_by_period(_wh(spark, source_dir).transactions)


def card_owner_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analytics.card_owner_mismatches(wh.transactions, wh.customers)


def shared_contact_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return contacts.shared_contact_groups(_wh(spark, source_dir).customers)


def approx_value_quantiles_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_value_quantiles_by_type(_wh(spark, source_dir).transactions)


def approx_distinct_cards_per_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_cards_per_branch(_wh(spark, source_dir).transactions)


def approx_frequent_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_frequent_cards(_wh(spark, source_dir).transactions)


def customer_spend_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _wh(spark, source_dir).transactions
    return models.spend_segments(t, models.main_types(t))


def spend_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.spend_anomaly_scores(_wh(spark, source_dir).transactions)


def load_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records the card warehouse load set aside: table, key, rule broken, the conformed
    record as JSON and the number of input records behind it."""
    return card_warehouse(spark, source_dir).quarantine


def quarantine_summary_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined rows and the input records behind them, per table and rule of the load."""
    q = card_warehouse(spark, source_dir).quarantine
    return q.groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("record_count").cast("long").alias("records")
    )


def pseudonymized_transactions(spark: SparkSession, source_dir: str, secret: bytes) -> DataFrame:
    """The transactions copy for analysts, written with the matching ``customers`` beside it.

    The same secret gives the same tokens on every run; another one gives a version of its own.
    """
    wh = card_warehouse(spark, source_dir)
    inputs = fs.fingerprint(spark, *[table_path(source_dir, n) for n in CARD_SOURCES])
    version = hmac.new(secret, f"{inputs}-{rules_digest()}".encode(), hashlib.sha256).hexdigest()[:32]
    transactions, customers = pseudonyms.pseudonymize(wh.transactions, wh.customers, secret)
    target = publish_tables(
        spark, f"{warehouse_root(spark, source_dir)}/pseudonymized", version,
        lambda: {"customers": customers, "transactions": transactions},
    )
    return spark.read.parquet(f"{target}/transactions")


def branch_spend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = card_warehouse(spark, source_dir)
    return trends.branch_spend_forecast(wh.transactions, wh.branches)


def customer_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.retention_by_cohort(card_warehouse(spark, source_dir).transactions)


def customer_churn_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each customer is to stop using their card, in the last three known months and the next three."""
    return churn.churn_scores(card_warehouse(spark, source_dir).transactions)

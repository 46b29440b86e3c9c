"""Models: held-out quality better than chance, probabilities in range, segments for every customer."""

from __future__ import annotations

from cardwise.plans import reports
from tests.conftest import data_dir


def test_loan_model_beats_chance(spark):
    metrics = {r.metric: r.value for r in reports.loan_approval_model(spark, data_dir("sf0.01")).collect()}
    assert metrics["area_under_roc"] > 0.6
    assert metrics["accuracy"] >= metrics["approval_base_rate"] - 0.02
    assert metrics["test_rows"] > 100


def test_scoring_and_segments(spark):
    scores = reports.loan_approval_scoring(spark, data_dir("sf0.01"))
    feed = reports.load_loan_feed(spark, data_dir("sf0.01"))
    assert scores.count() == feed.count()
    assert scores.where("approval_probability < 0 OR approval_probability > 1 OR approval_probability IS NULL").count() == 0
    seg = reports.customer_spend_segments(spark, data_dir("sf0.01"))
    spend = reports.customer_spend(spark, data_dir("sf0.01"))
    assert seg.count() == spend.count()
    assert seg.select("segment").distinct().count() > 1
    scored = reports.spend_anomaly_scores(spark, data_dir("sf0.01"))
    assert scored.count() == reports.customer_transactions(spark, data_dir("sf0.01")).count() + \
        reports.card_warehouse(spark, data_dir("sf0.01")).transactions.where("cust_ssn IS NOT NULL").join(
            reports.card_warehouse(spark, data_dir("sf0.01")).customers.selectExpr("ssn AS cust_ssn"), "cust_ssn", "left_anti").count()

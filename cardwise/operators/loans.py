"""Loan application analytics: segments, approval and rejection rates, shares.

Every row of the loan table counts, repeats included, and values are compared
exactly (``yes`` and ``Yes`` differ). Percentages are rounded half-up in exact
integer arithmetic (``cardwise.functions.money.pct``). The share reports
aggregate first and compute denominators with windows over the few aggregated
cells, never over application rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.money import pct


LOAN_COLUMNS = (
    "Application_ID", "Application_Status", "Credit_History", "Dependents", "Education",
    "Gender", "Income", "Married", "Property_Area", "Self_Employed",
)


def loan_segment(loans: DataFrame, **equals: str) -> DataFrame:
    """Rows whose columns equal every given value (NULL never matches)."""
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    return loans.where(cond)


def segment_outcome_rate(
    loans: DataFrame, segment: dict[str, str], status: str, count_name: str, rate_name: str
) -> DataFrame:
    """One row: segment size, rows of it with the status, and their percentage (two places)."""
    in_segment = F.lit(True)
    for column, value in segment.items():
        in_segment = in_segment & F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    agg = loans.agg(
        F.count_if(in_segment).cast("long").alias("applicants"),
        F.count_if(in_segment & (F.col("Application_Status") == status)).cast("long").alias(count_name),
    )
    return agg.withColumn(rate_name, pct(F.col(count_name), F.col("applicants"), 2))


def self_employed_approval_rate(loans: DataFrame) -> DataFrame:
    return segment_outcome_rate(loans, {"Self_Employed": "Yes"}, "Y", "approved", "approval_rate_pct")


def married_male_rejection_rate(loans: DataFrame) -> DataFrame:
    return segment_outcome_rate(
        loans, {"Married": "Yes", "Gender": "Male"}, "N", "rejected", "rejection_rate_pct"
    )


def segment_status_shares(loans: DataFrame, **equals: str) -> DataFrame:
    """Count and share (one place) of each non-NULL status within a segment."""
    counts = (
        loan_segment(loans, **equals)
        .where(F.col("Application_Status").isNotNull())
        .groupBy(F.col("Application_Status").alias("application_status"))
        .agg(F.count(F.lit(1)).alias("applications"))
    )
    total = F.sum("applications").over(Window.partitionBy())
    return counts.withColumn("share_pct", pct(F.col("applications"), total, 1))


def status_crosstab(loans: DataFrame, by: str = "Self_Employed") -> DataFrame:
    """Counts for every pair of occurring status and ``by`` values; empty pairs are 0."""
    known = loans.where(F.col("Application_Status").isNotNull() & F.col(by).isNotNull())
    cells = known.groupBy(
        F.col("Application_Status").alias("application_status"), F.col(by).alias("by_value")
    ).agg(F.count(F.lit(1)).alias("applications"))
    # The grid pairs every occurring status with every occurring ``by`` value. The
    # values are the distinct codes of one categorical column, gathered once by a
    # scalar subquery over the counted cells.
    values = cells.agg(F.collect_set("by_value").alias("v")).scalar()
    grid = cells.select("application_status").distinct().select(
        "application_status", F.explode(values).alias("by_value")
    )
    return (
        grid.join(cells, ["application_status", "by_value"], "left")
        .select(
            "application_status",
            F.col("by_value").alias(by.lower()),
            F.coalesce(F.col("applications"), F.lit(0)).cast("long").alias("applications"),
        )
    )


def conditional_shares(loans: DataFrame, by: str = "Self_Employed") -> DataFrame:
    """Per cell: share within its ``by`` group and within its status group (one place)."""
    by_col = by.lower()
    cells = status_crosstab(loans, by)
    return cells.select(
        "application_status", by_col, "applications",
        pct(F.col("applications"), F.sum("applications").over(Window.partitionBy(by_col)), 1)
        .alias("pct_of_employment"),
        pct(F.col("applications"), F.sum("applications").over(Window.partitionBy("application_status")), 1)
        .alias("pct_of_status"),
    )


def joint_shares(loans: DataFrame, by: str = "Self_Employed") -> DataFrame:
    """Each cell's share of all applications in the crosstab (one place)."""
    cells = status_crosstab(loans, by)
    return cells.withColumn(
        "pct_of_all", pct(F.col("applications"), F.sum("applications").over(Window.partitionBy()), 1)
    )


def approval_rates_by_segment(loans: DataFrame) -> DataFrame:
    """Applications, approvals, rejections and approval rate per gender, marital and employment."""
    keys = ["Gender", "Married", "Self_Employed"]
    known = loans.where(F.col("Gender").isNotNull() & F.col("Married").isNotNull() & F.col("Self_Employed").isNotNull())
    agg = known.groupBy(*[F.col(k).alias(k.lower()) for k in keys]).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("Application_Status") == "Y").cast("long").alias("approved"),
        F.count_if(F.col("Application_Status") == "N").cast("long").alias("rejected"),
    )
    return agg.withColumn("approval_rate_pct", pct(F.col("approved"), F.col("applications"), 2))


APPROVAL_ATTRIBUTES = ("Credit_History", "Dependents", "Education", "Income", "Property_Area")


def approval_rate_by_attribute(loans: DataFrame, attributes=APPROVAL_ATTRIBUTES) -> DataFrame:
    """Approval rate per value of each attribute, from one pass over the loan rows.

    The rows are unpivoted to (attribute, value) pairs and aggregated once,
    rather than scanned once per attribute.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
        for a in attributes
    ]))
    long = loans.select(pairs.alias("p"), "Application_Status").select("p.*", "Application_Status")
    agg = long.where(F.col("value").isNotNull()).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("Application_Status") == "Y").cast("long").alias("approved"),
    )
    return agg.withColumn("approval_rate_pct", pct(F.col("approved"), F.col("applications"), 2))


def like_for_like_gaps(loans: DataFrame) -> DataFrame:
    """How far each value of each attribute moves approval, overall and among applicants alike in all else.

    ``raw_gap`` is the value's approval rate less that of applications with another value,
    in percent. ``like_for_like_gap`` takes this gap within every group that agrees in the
    other attributes (NULL equals NULL) and averages the gaps by how much a group tells.
    """
    attributes = LOAN_COLUMNS[2:]
    alike = loans.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Application_Status") == "Y").alias("yes"))
    cells = alike.select("n", "yes", F.explode(F.array(*[
        F.struct(
            F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"),
            F.struct(*[(F.lit(None) if c == a else F.col(c)).cast("string").alias(c) for c in attributes]).alias("others"),
        ) for a in attributes
    ])).alias("c")).where("c.value is not null").groupBy("c.attribute", "c.others", "c.value").agg(
        F.sum("n").alias("n"), F.sum("yes").alias("yes")
    )

    def with_rivals(rows: DataFrame, *group: str) -> DataFrame:
        """Add the number ``m`` of rivals in the group and the gap to their rate, NULL without any."""
        all_of = Window.partitionBy(*group)
        m, theirs = F.sum("n").over(all_of) - F.col("n"), F.sum("yes").over(all_of) - F.col("yes")
        gap = 100 * F.col("yes") / F.col("n") - 100 * F.col("theirs") / F.nullif(F.col("m"), F.lit(0))
        return rows.withColumns({"m": m, "theirs": theirs}).withColumn("gap", gap)

    weight = F.when(F.col("m") > 0, F.col("n") * F.col("m") / (F.col("n") + F.col("m")))
    values = with_rivals(cells, "attribute", "others").groupBy("attribute", "value").agg(
        F.sum("n").alias("n"), F.sum("yes").alias("yes"), F.sum(F.when(F.col("m") > 0, F.col("n")).otherwise(0)).alias("matched"),
        (F.sum(weight * F.col("gap")) / F.sum(weight)).alias("like_for_like_gap"),
    )
    return with_rivals(values, "attribute").select(
        "attribute", "value", F.col("n").alias("applications"), "matched", F.round("gap", 6).alias("raw_gap"),
        F.round("like_for_like_gap", 6).alias("like_for_like_gap"),
    )

"""Customer edits: check typed values by the console's rules and apply them in bulk.

An edit batch is a table ``(edit_seq, ssn, field, new_value, edited_at)``. The
console's prompt-and-retry loop becomes ``normalize_edits``, which keeps every
edit with ``accepted`` and a rejection ``reason``; ``apply_edits`` then updates
many customers and fields in one aggregation and one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.text import ascii_digits, capitalize_first, format_phone, has_exactly, valid_email, valid_state
from cardwise.operators.conform import CUSTOMER_COLUMNS
from cardwise.session import shared_dir

# Editable fields as the edit log names them, and the customer column each sets.
EDITABLE_FIELDS = {
    "FIRST_NAME": "first_name",
    "MIDDLE_NAME": "middle_name",
    "LAST_NAME": "last_name",
    "CUST_PHONE": "cust_phone",
    "CUST_EMAIL": "cust_email",
    "FULL_STREET_ADDRESS": "full_street_address",
    "CUST_CITY": "cust_city",
    "CUST_STATE": "cust_state",
    "CUST_ZIP": "cust_zip",
    "CUST_COUNTRY": "cust_country",
}

EDIT_COLUMNS = ("edit_seq", "ssn", "field", "new_value", "accepted", "reason")


def normalize_edits(edits: DataFrame, customers: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each distinct edit_seq with its normalized value, ``accepted`` and ``reason``.

    Reasons, first that applies: not_editable, unknown_customer, missing_value,
    invalid_value. Copies of one edit_seq are identical, so one is kept.
    """
    field, value = F.col("field"), F.col("new_value")
    known = customers.select(F.col("ssn").cast("long").alias("_known_ssn"))  # unique: no row is doubled
    one_each = edits.dropDuplicates(["edit_seq"]) if dedupe else edits
    tagged = one_each.join(known, one_each.ssn == known._known_ssn, "left")
    invalid = (
        F.when(field == "CUST_PHONE", F.length(ascii_digits(value)) != 10)
        .when(field == "CUST_EMAIL", ~valid_email(value))
        .when(field == "CUST_STATE", ~valid_state(value))
        .when(field == "CUST_ZIP", ~has_exactly(value, 5))
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(~field.isin(*EDITABLE_FIELDS), F.lit("not_editable"))
        .when(F.col("_known_ssn").isNull(), F.lit("unknown_customer"))
        .when(value.isNull() | (value == ""), F.lit("missing_value"))
        .when(invalid, F.lit("invalid_value"))
    )
    normalized = (
        F.when(field.isin("FIRST_NAME", "LAST_NAME"), capitalize_first(value))
        .when(field == "MIDDLE_NAME", F.lower(value))
        .when(field == "CUST_PHONE", format_phone(value))
        .when(field == "CUST_STATE", F.upper(value))
        .otherwise(value)
    )
    return tagged.select(
        "edit_seq", "ssn", "field", "edited_at", reason.alias("reason"), value.alias("raw"),
        normalized.alias("normalized"),
    ).select(
        "edit_seq", "ssn", "field",
        F.when(F.col("reason").isNull(), F.col("normalized")).otherwise(F.col("raw")).alias("new_value"),
        F.col("reason").isNull().alias("accepted"),
        "reason", "edited_at",
    )


def latest_accepted(normalized: DataFrame) -> DataFrame:
    """Per customer: the latest accepted value of each field and the latest change time.

    One aggregation by ssn; ``max_by`` per field picks the value of the greatest
    edit_seq, and combines map-side, so a customer with very many edits is
    reduced before the shuffle.
    """
    accepted = normalized.where("accepted")
    aggs = [
        F.max_by(F.col("new_value"), F.when(F.col("field") == f, F.col("edit_seq"))).alias(col)
        for f, col in EDITABLE_FIELDS.items()
    ] + [
        F.max(F.when(F.col("field") == f, F.col("edit_seq"))).alias(f"_{col}_set")
        for f, col in EDITABLE_FIELDS.items()
    ]
    return accepted.groupBy(F.col("ssn").try_cast("int").alias("ssn")).agg(
        F.max(F.col("edited_at").cast("timestamp")).alias("_stamp"), *aggs
    )


def apply_edits(customers: DataFrame, normalized: DataFrame | None, latest: DataFrame | None = None) -> DataFrame:
    """Customers with their accepted edits applied; edited customers get the latest edited_at.

    ``latest`` may be given instead of ``normalized``: the per-customer result of
    ``latest_accepted``, as a streaming job keeps it.
    """
    if latest is None:
        latest = latest_accepted(normalized)
    renamed = latest.select(
        "ssn", "_stamp",
        *[F.col(c).alias(f"_new_{c}") for c in EDITABLE_FIELDS.values()],
        *[F.col(f"_{c}_set") for c in EDITABLE_FIELDS.values()],
    )
    joined = customers.join(renamed, "ssn", "left")
    out = []
    for col in CUSTOMER_COLUMNS:
        if col in EDITABLE_FIELDS.values():
            out.append(F.when(F.col(f"_{col}_set").isNotNull(), F.col(f"_new_{col}")).otherwise(F.col(col)).alias(col))
        elif col == "last_updated":
            out.append(F.coalesce(F.col("_stamp"), F.col("last_updated")).alias("last_updated"))
        else:
            out.append(F.col(col))
    return joined.select(*out)


def update_customer_field(customers: DataFrame, values: DataFrame, field: str, as_of) -> DataFrame:
    """Set one column from a table of (ssn, value) and stamp ``as_of`` on every matched customer."""
    column = EDITABLE_FIELDS.get(field, field)
    vals = values.select(F.col("ssn").try_cast("int").alias("ssn"), F.col("value").alias("_value"), F.lit(True).alias("_hit"))
    joined = customers.join(vals, "ssn", "left")
    out = []
    for col in CUSTOMER_COLUMNS:
        if col == column:
            out.append(F.when(F.col("_hit"), F.col("_value")).otherwise(F.col(col)).alias(col))
        elif col == "last_updated":
            out.append(F.when(F.col("_hit"), F.lit(as_of).cast("timestamp")).otherwise(F.col(col)).alias(col))
        else:
            out.append(F.col(col))
    return joined.select(*out)


def latest_field_values(normalized: DataFrame, field: str) -> DataFrame:
    """(ssn, value): per customer, the accepted value of ``field`` with the greatest edit_seq."""
    return (
        normalized.where(F.col("accepted") & (F.col("field") == field))
        .groupBy("ssn")
        .agg(F.max_by("new_value", "edit_seq").alias("value"))
    )


def edit_history(customers: DataFrame, normalized: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every accepted edit with the value it replaced, in edit_seq order per customer and field.

    The replaced value is the previous accepted value of the same customer and
    field, or the loaded customer's value for the first edit. Edits are
    range-partitioned by (ssn, field, edit_seq) and checkpointed, so a customer
    with a very large share of the edits is cut into pieces; within a piece the
    previous value is a lag, and a piece's first edit takes the last value carried
    from earlier pieces (at most one row per piece).
    """
    spark = normalized.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    accepted = normalized.where("accepted").select(
        "edit_seq", F.col("ssn").try_cast("int").alias("ssn"), "field", "new_value", "edited_at"
    )
    ranged = (
        accepted.repartitionByRange(n, "ssn", "field", "edit_seq")
        .withColumn("piece", F.spark_partition_id())
        .checkpoint()
    )
    piece = ["piece", "ssn", "field"]
    in_piece = Window.partitionBy(*piece).orderBy("edit_seq")
    earlier = Window.partitionBy("ssn", "field").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(*piece).agg(F.max_by("new_value", "edit_seq").alias("piece_last")).select(
        *piece, F.last("piece_last", ignorenulls=True).over(earlier).alias("carried")
    )
    originals = customers.select(
        "ssn",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(c).alias("original")) for f, c in EDITABLE_FIELDS.items()
        ])).alias("o"),
    ).select("ssn", "o.field", "o.original")
    return (
        ranged.withColumn("lag", F.lag("new_value").over(in_piece))
        .withColumn("first_in_piece", F.row_number().over(in_piece) == 1)
        .join(carried, piece)
        .join(originals, ["ssn", "field"], "left")
        .select(
            "edit_seq", "ssn", "field",
            F.when(~F.col("first_in_piece"), F.col("lag"))
            .otherwise(F.coalesce(F.col("carried"), F.col("original"))).alias("previous_value"),
            "new_value", "edited_at",
        )
    )

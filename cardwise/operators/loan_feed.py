"""Loan feed responses: validation, flattening into application rows, and merge.

A response is loaded when its status is 200 and its body is a complete JSON
array whose elements are all objects. Bodies are parsed once with
``try_parse_json`` into a VARIANT, so malformed text gives NULL instead of
failing the job, and fields are read with ``try_variant_get`` by exact name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.operators.loans import LOAN_COLUMNS

# Fields of an application object in the feed, and the two known optional ones.
FEED_TEXT_FIELDS = (
    "Application_ID", "Application_Status", "Dependents", "Education", "Gender", "Income",
    "Married", "Property_Area", "Self_Employed", "Notes",
)
FEED_INTEGER_FIELDS = ("Credit_History", "Loan_Term_Months")
FEED_COLUMNS = (
    "fetch_id", "application_id", "application_status", "credit_history", "dependents",
    "education", "gender", "income", "married", "property_area", "self_employed",
    "loan_term_months", "notes",
)


def _elements(body: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(body), "$", "array<variant>")


def _complete_array(body: Column) -> Column:
    """The body is one whole JSON array: it stays one value inside other brackets."""
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    named = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    bracketed = body.rlike(r"^[ \t\r\n]*\[") & body.rlike(r"\][ \t\r\n]*\z")
    return F.coalesce(bracketed & (F.size(listed) == 1) & named.isNotNull(), F.lit(False))


def with_outcome(feed: DataFrame) -> DataFrame:
    """The responses with ``outcome`` (loaded, http_error, malformed) and ``object_count``.

    A projection only, so it works the same on a table and on a stream.
    """
    elements = _elements(F.col("body"))
    all_objects = F.forall(elements, lambda x: F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False)))
    is_loaded = _complete_array(F.col("body")) & elements.isNotNull() & all_objects
    outcome = (
        F.when(F.col("status_code") != 200, F.lit("http_error"))
        .when(F.coalesce(is_loaded, F.lit(False)), F.lit("loaded"))
        .otherwise(F.lit("malformed"))
    )
    return feed.withColumn("outcome", outcome).withColumn(
        "object_count",
        F.when(F.col("outcome") == "loaded", F.size(elements)).otherwise(F.lit(0)).cast("long"),
    )


def classify_responses(feed: DataFrame) -> DataFrame:
    """One row per response: fetch_id, url, status_code, outcome and object_count."""
    return with_outcome(feed).select("fetch_id", "url", "status_code", "outcome", "object_count")


def integer_text(value: Column) -> Column:
    """An integer written as a JSON number or as text; anything else gives NULL."""
    return F.when(value.rlike(r"^\s*[+-]?[0-9]+\s*\z"), F.trim(value).try_cast("long"))


def feed_objects(feed: DataFrame, *carried: str) -> DataFrame:
    """Objects of loaded responses: fetch_id, fetched_at, ``carried`` columns, position and the object (VARIANT)."""
    return (
        with_outcome(feed).where(F.col("outcome") == "loaded")
        .select("fetch_id", "fetched_at", *carried, F.posexplode(_elements(F.col("body"))).alias("position", "obj"))
    )


def _field(obj: Column, name: str, integer: bool) -> Column:
    if name and not set(name) & set("'?"):
        text = F.try_variant_get(obj, f"$['{name}']", "string")
    else:  # a path cannot name such a field
        text = F.from_json(F.to_json(obj), "map<string,string>")[name]
    return integer_text(text) if integer else text


def extra_field_names(objects: DataFrame) -> list[str]:
    """Names of object fields beyond the known ones; each becomes a column or part of one."""
    keys = objects.select(F.explode(F.json_object_keys(F.to_json("obj"))).alias("k"))
    found = keys.where(~F.col("k").isin(*FEED_TEXT_FIELDS, *FEED_INTEGER_FIELDS)).distinct()
    return sorted(r.k for r in found.collect())


def flatten_feed(feed: DataFrame, pass_through: bool = True, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per object of a loaded response with the fields under lower-case names, after ``carried`` columns.

    Unknown fields pass through as text columns when ``pass_through`` is set. Names
    that differ only in case share a column, which takes the first value that is
    not NULL, the known name's before others'. A field called like the column
    ``fetch_id`` goes to ``feed_fetch_id``.
    """
    objects = feed_objects(feed, *carried)
    names = [*FEED_TEXT_FIELDS, *FEED_INTEGER_FIELDS, *(extra_field_names(objects) if pass_through else [])]
    integers = {name.lower() for name in FEED_INTEGER_FIELDS}
    values: dict[str, list[Column]] = {column: [] for column in FEED_COLUMNS[1:]}
    for name in names:
        column = "feed_fetch_id" if name.lower() == "fetch_id" else name.lower()
        values.setdefault(column, []).append(_field(F.col("obj"), name, column in integers))
    return objects.select(*carried, "fetch_id", *[F.coalesce(*fields).alias(column) for column, fields in values.items()])


def quarantined_responses(feed: DataFrame) -> DataFrame:
    """Responses that were not loaded, with the reason and the response itself."""
    return with_outcome(feed).where(F.col("outcome") != "loaded").select(
        "fetch_id", "url", "status_code", "fetched_at", F.col("outcome").alias("reason"), "body"
    )


def application_versions(feed: DataFrame) -> DataFrame:
    """Every object with an application id: the id, its place ``o`` in time and its loan table fields ``r``."""
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"), F.col("position"))
    row = F.struct(*[_field(F.col("obj"), n, n == "Credit_History").alias(n) for n in LOAN_COLUMNS[1:]])
    return feed_objects(feed).select(
        _field(F.col("obj"), "Application_ID", False).alias("Application_ID"), order.alias("o"), row.alias("r")
    ).where(F.col("Application_ID").isNotNull())


def latest_versions(feed: DataFrame) -> DataFrame:
    """The winning object per application id: latest fetched_at, then fetch_id, then position."""
    keyed = application_versions(feed)
    # max_by keeps one winner per id and combines map-side, so an id repeated in
    # many responses is reduced before the shuffle.
    return keyed.groupBy("Application_ID").agg(F.max_by("r", "o").alias("r")).select("Application_ID", "r.*")


def upsert_applications(loans: DataFrame, feed: DataFrame) -> DataFrame:
    """Replace every loan row whose id the feed has by the feed's winner; insert new ids."""
    winners = latest_versions(feed)
    kept = loans.join(winners.select("Application_ID"), "Application_ID", "left_anti")
    return kept.select(*LOAN_COLUMNS).unionByName(winners.select(*LOAN_COLUMNS))

"""Readers for the raw input tables of the card and loan workload.

Each raw table is a Parquet dataset named ``<name>.parquet`` under a base folder.
The readers select and cast to the canonical raw schema, so later stages see
stable types whatever the writer used (for example a timestamp with or without
a time zone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_RECORDS = _schema(
    ("SSN", _L), ("FIRST_NAME", _S), ("MIDDLE_NAME", _S), ("LAST_NAME", _S),
    ("CREDIT_CARD_NO", _S), ("APT_NO", _S), ("STREET_NAME", _S), ("CUST_CITY", _S),
    ("CUST_STATE", _S), ("CUST_COUNTRY", _S), ("CUST_ZIP", _S), ("CUST_PHONE", _L),
    ("CUST_EMAIL", _S), ("LAST_UPDATED", _S),
)
CREDIT_RECORDS = _schema(
    ("TRANSACTION_ID", _L), ("CUST_SSN", _L), ("CREDIT_CARD_NO", _S), ("BRANCH_CODE", _L),
    ("YEAR", _L), ("MONTH", _L), ("DAY", _L), ("TRANSACTION_TYPE", _S),
    ("TRANSACTION_VALUE", _D),
)
BRANCH_RECORDS = _schema(
    ("BRANCH_CODE", _L), ("BRANCH_NAME", _S), ("BRANCH_STREET", _S), ("BRANCH_CITY", _S),
    ("BRANCH_STATE", _S), ("BRANCH_ZIP", _L), ("BRANCH_PHONE", _S), ("LAST_UPDATED", _S),
)
CUSTOMER_EDITS = _schema(
    ("edit_seq", _L), ("ssn", _L), ("field", _S), ("new_value", _S), ("edited_at", _TS),
)
LOAN_APPLICATIONS = _schema(
    ("Application_ID", _S), ("Application_Status", _S), ("Credit_History", _L),
    ("Dependents", _S), ("Education", _S), ("Gender", _S), ("Income", _S),
    ("Married", _S), ("Property_Area", _S), ("Self_Employed", _S),
)
LOAN_FEED = _schema(
    ("fetch_id", _L), ("url", _S), ("status_code", _L), ("fetched_at", _TS), ("body", _S),
)
LOOKUP_REQUESTS = _schema(
    ("request_id", _L), ("zip", _S), ("card", _S), ("phone", _S), ("month", _S),
    ("year", _S), ("start_date", _S), ("end_date", _S),
)

RAW_SCHEMAS = {
    "customer_records": CUSTOMER_RECORDS,
    "credit_records": CREDIT_RECORDS,
    "branch_records": BRANCH_RECORDS,
    "customer_edits": CUSTOMER_EDITS,
    "loan_applications": LOAN_APPLICATIONS,
    "loan_feed": LOAN_FEED,
    "lookup_requests": LOOKUP_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table under ``base_dir`` with its canonical schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    return conform_to_schema(df, RAW_SCHEMAS[name])

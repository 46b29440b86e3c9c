"""JDBC sources and sinks for relational copies of the warehouse.

Credentials always come from the caller (``properties``); nothing here reads
them from code, files or the environment, and they are never logged. Reads of
large tables are split by a numeric partition column into at most
``num_partitions`` parallel queries, so the database sees a bounded number of
connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwise.operators.warehouse import BRANCHES, CUSTOMERS, TRANSACTIONS, TableSpec


def jdbc_scan(
    spark: SparkSession, url: str, table_or_query: str, properties: dict,
    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """A table, or a SELECT given in parentheses with an alias, read over JDBC."""
    if partition_column is None:
        return spark.read.jdbc(url, table_or_query, properties=properties)
    return spark.read.jdbc(
        url, table_or_query, column=partition_column, lowerBound=lower, upperBound=upper,
        numPartitions=num_partitions, properties=properties,
    )


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict, num_partitions: int = 8) -> None:
    """Append rows to an existing table, with at most ``num_partitions`` writers."""
    df.coalesce(num_partitions).write.jdbc(url, table, mode="append", properties=properties)


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict, num_partitions: int = 8) -> None:
    """Replace a table with the DataFrame's rows and schema."""
    df.coalesce(num_partitions).write.jdbc(url, table, mode="overwrite", properties=properties)


_SQL_TYPES = {"int": "INT", "double": "DOUBLE", "timestamp": "TIMESTAMP"}


def create_table_sql(spec: TableSpec, types: dict[str, str], foreign_keys: dict[str, tuple[str, str]] | None = None) -> str:
    """CREATE TABLE text for a warehouse table: widths as VARCHAR(n), the key, the references."""
    cols = []
    for c in spec.columns:
        sql_type = f"VARCHAR({spec.widths[c]})" if c in spec.widths else _SQL_TYPES[types[c]]
        cols.append(f"{c} {sql_type}" + (" NOT NULL" if c == spec.key else ""))
    cols.append(f"PRIMARY KEY ({spec.key})")
    for column, (table, ref) in (foreign_keys or {}).items():
        cols.append(f"FOREIGN KEY ({column}) REFERENCES {table} ({ref})")
    return f"CREATE TABLE {spec.name} (" + ", ".join(cols) + ")"


def card_tables_sql() -> list[str]:
    """DDL of the three card tables, parents first."""
    customer_types = {"ssn": "int", "last_updated": "timestamp"}
    branch_types = {"branch_code": "int", "last_updated": "timestamp"}
    txn_types = {"cust_ssn": "int", "branch_code": "int", "transaction_value": "double", "transaction_id": "int"}
    return [
        create_table_sql(CUSTOMERS, customer_types),
        create_table_sql(BRANCHES, branch_types),
        create_table_sql(
            TRANSACTIONS, txn_types,
            {"cust_ssn": ("customers", "ssn"), "branch_code": ("branches", "branch_code")},
        ),
    ]


def export_card_warehouse(
    spark: SparkSession, customers: DataFrame, branches: DataFrame, transactions: DataFrame,
    loans: DataFrame, url: str, properties: dict,
) -> DataFrame:
    """Append the card tables (parents before the fact) into existing tables and
    replace the loan table; returns the row count read back from each table."""
    jdbc_append(customers, url, "customers", properties)
    jdbc_append(branches, url, "branches", properties)
    jdbc_append(transactions, url, "transactions", properties)
    jdbc_overwrite(loans, url, "loan_applications", properties)
    counts = []
    for name in ("customers", "branches", "transactions", "loan_applications"):
        n = jdbc_scan(spark, url, f"(SELECT COUNT(*) AS n FROM {name}) AS c", properties).first()[0]
        counts.append((name, int(n)))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")

"""Repair of a loaded card warehouse: settle conflicting versions by time, then release what waited for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.warehouse import BRANCHES, CUSTOMERS, RECORD_JSON, TRANSACTIONS, CardWarehouse, TableSpec, width_failures

#: Stands for a missing time of change: before any other.
_NEVER = -(1 << 62)


def _records(quarantine: DataFrame, spec: TableSpec, table: DataFrame, rules: str) -> DataFrame:
    """Quarantined records of a table that broke a rule like ``rules``, as the rows that they were."""
    schema = table.select(*spec.columns).schema
    return quarantine.where((F.col("table_name") == spec.name) & F.col("rule").like(rules)).select(
        F.from_json("record", schema, RECORD_JSON).alias("row"), "rule", "record", "record_count"
    )


def settle_conflicts(quarantine: DataFrame, spec: TableSpec, table: DataFrame) -> DataFrame:
    """For each conflicting key the row that changed last, unless several share that time or its text is too wide.

    One aggregation keeps the least and the greatest of the latest rows, so a key with
    very many versions is reduced before the shuffle.
    """
    row = F.col("row")
    time = F.coalesce(F.unix_micros(row["last_updated"]), F.lit(_NEVER))
    return (
        _records(quarantine, spec, table, "conflicting_key")
        .groupBy(row[spec.key].alias("key"))
        .agg(F.min(F.struct((-time).alias("time"), "row")).alias("lo"), F.max(F.struct(time.alias("time"), "row")).alias("hi"))
        .where(F.col("lo.row").eqNullSafe(F.col("hi.row")) & (F.size(width_failures(spec, F.col("hi.row"))) == 0))
        .select("hi.row.*")
    )


def repair_warehouse(wh: CardWarehouse) -> tuple[CardWarehouse, DataFrame]:
    """The warehouse with all that can be released from its quarantine, and what was released (table_name, record_key).

    Conflicting customers and branches are settled by their latest ``last_updated``
    (NULL is earliest). Then transactions load whose only fault was a customer or branch
    that is there now. Conflicting transactions stay, as nothing says which came last.
    Loaded rows never change, and repairing the result releases nothing more. The
    summary stays that of the load.
    """
    customers = settle_conflicts(wh.quarantine, CUSTOMERS, wh.customers)
    branches = settle_conflicts(wh.quarantine, BRANCHES, wh.branches)
    settled = customers.select(F.lit("customers").alias("table_name"), F.col("ssn").alias("record_key")).unionByName(
        branches.select(F.lit("branches").alias("table_name"), F.col("branch_code").alias("record_key"))
    )
    waiting = _records(wh.quarantine, TRANSACTIONS, wh.transactions, "foreign_key:%")
    # A rule is mended when the key that it missed has been settled.
    faults = waiting.select(
        "row", "rule", "record", "record_count",
        F.when(F.col("rule") == "foreign_key:cust_ssn", "customers").otherwise("branches").alias("table_name"),
        F.when(F.col("rule") == "foreign_key:cust_ssn", F.col("row.cust_ssn")).otherwise(F.col("row.branch_code")).alias("record_key"),
    ).join(settled.withColumn("mended", F.lit(True)), ["table_name", "record_key"], "left")
    open_faults = faults.where("mended is null")
    free = faults.groupBy(F.col("row.transaction_id").alias("id")).agg(
        F.count("mended").alias("mended"), F.count(F.lit(1)).alias("all"), F.first("row").alias("row")
    ).where("mended = all").select("row.*")
    released = settled.unionByName(free.select(F.lit("transactions").alias("table_name"), F.col("transaction_id").alias("record_key")))
    others = wh.quarantine.where(~F.col("rule").like("foreign_key:%")).join(
        settled.select("table_name", F.col("record_key").cast("long").alias("key_value"), F.lit("conflicting_key").alias("rule")),
        ["table_name", "key_value", "rule"], "left_anti",
    )
    quarantine = others.select(*wh.quarantine.columns).unionByName(open_faults.select(
        F.lit(TRANSACTIONS.name).alias("table_name"), F.col("row.transaction_id").cast("long").alias("key_value"),
        "rule", "record", "record_count",
    ))
    return CardWarehouse(
        customers=wh.customers.select(*CUSTOMERS.columns).unionByName(customers),
        branches=wh.branches.select(*BRANCHES.columns).unionByName(branches),
        transactions=wh.transactions.select(*TRANSACTIONS.columns).unionByName(free),
        quarantine=quarantine, summary=wh.summary,
    ), released

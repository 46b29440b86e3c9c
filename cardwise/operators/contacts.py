"""Customers linked by a shared phone or e-mail, grouped into connected components.

No customer pairs are ever built: a contact shared by very many customers links
each of them to the least one. Chains of any length are followed in few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.components import connected_components


def contact_edges(c: DataFrame) -> DataFrame:
    """(ssn, contact) edges: the phone, and the e-mail compared case-insensitively for ASCII letters."""
    email_key = F.translate(F.col("cust_email"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    phones = c.where(F.col("cust_phone").isNotNull()).select("ssn", F.concat(F.lit("p:"), "cust_phone").alias("contact"))
    emails = c.where(F.col("cust_email").isNotNull()).select("ssn", F.concat(F.lit("e:"), email_key).alias("contact"))
    return phones.unionByName(emails).distinct()


def shared_contact_groups(c: DataFrame) -> DataFrame:
    """One row per customer in a group of two or more: ssn, group_id (least ssn), group_size."""
    edges = contact_edges(c).where(F.col("ssn").isNotNull())
    # A contact links its customers to the least of them, so it gives as many links as it has customers.
    least = edges.groupBy("contact").agg(F.min("ssn").alias("least"))
    links = edges.join(least, "contact").select(F.col("ssn").alias("a"), F.col("least").alias("b"))
    labels = connected_components(links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("ssn"), F.col("component").cast("int").alias("group_id"), "group_size"
    )

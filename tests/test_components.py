"""Connected components of long chains and hubs, and whole JSON arrays of the loan feed."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardwise.operators.components import connected_components
from cardwise.operators.loan_feed import _complete_array


def test_long_chain_and_hub_are_one_component_each(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    hub = spark.range(10_001, 10_500).select(F.lit(10_000).cast("long").alias("a"), F.col("id").alias("b"))
    odd = spark.createDataFrame([(20_000, 20_000), (None, 5), (7, None)], "a long, b long")
    found = connected_components(chain.unionByName(hub).unionByName(odd)).groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in found} == {(0, 3001), (10_000, 500)}


def test_only_whole_arrays_are_complete(spark):
    # Deliberately broken response bodies, made up for this test.
    bodies = {'[{"a":1}]': True, ' [ ] ': True, '[{"a":1}] x ]': False, '[{"a":1}][{"b":2}]': False,
              '[1],[2]': False, '[1': False, '{"a":[1]}': False, '': False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("whole", _complete_array(F.col("body")))
    assert {r.body: r.whole for r in rows.collect()} == bodies

"""Chat formatting of preference pairs: one prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.running import running_total
from cardwise.session import shared_dir


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render pairs of conversations from their turns (pair_id, side, turn, role, text).

    ``side`` is ``chosen`` or ``rejected``. The longest run of first turns that both
    sides share in role and text is the prompt, rendered once; what follows on each
    side is its completion. Returns one row for each rendered turn: pair_id, part
    (``prompt``, ``chosen`` or ``rejected``), start (characters of the part before
    it), rendered and trained. Only the assistant's turns of completions are
    trained; all else is masked. A part is its rows in order of start. So even a
    conversation that holds most turns of the table is spread over tasks. Only keys,
    digests and lengths are put in order; each text is dealt between tasks once.

    Repeated rows count once; turns of one number follow each other by role, and those
    of one role by the digest of their text. NULL roles and texts are empty. Rows
    without a pair, or of neither side, are left out. A pair with one side has no
    prompt; equal sides are all prompt. An empty table gives an empty result.
    """
    shared_dir(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rendered = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))
    told = turns.where(F.col("pair_id").isNotNull() & F.col("side").isin("chosen", "rejected")).select(
        "pair_id", "side", "turn", role.alias("role"), F.sha2(F.to_json(F.struct(role.alias("role"), text.alias("text"))), 256).alias("told"),
        rendered.alias("rendered"),
    )
    key = ["pair_id", "side", "turn", "role", "told"]
    rows = told.select(*key, F.length("rendered").alias("size"), F.lit(1).alias("one")).distinct().checkpoint()
    rows = running_total(rows, key, "one", "place")
    first = rows.groupBy("pair_id", "side").agg(F.min("place").alias("first"))
    rows = rows.join(first, ["pair_id", "side"]).withColumn("place", F.col("place") - F.col("first")).drop("first", "one")
    parting = (
        rows.groupBy("pair_id", "place").agg(
            F.count(F.lit(1)).alias("sides"), F.min("told").alias("low"), F.max("told").alias("high")
        )
        .where((F.col("sides") < 2) | (F.col("low") != F.col("high")))
        .groupBy("pair_id").agg(F.min("place").alias("parting"))
    )
    shared = F.col("parting").isNull() | (F.col("place") < F.col("parting"))
    parts = (
        rows.join(parting, "pair_id", "left")
        .where(~shared | (F.col("side") == "chosen"))
        .select(
            *key, "place", "size", F.when(shared, "prompt").otherwise(F.col("side")).alias("part"),
            (~shared & (F.col("role") == "assistant")).alias("trained"),
        )
    )
    placed = running_total(parts, ["pair_id", "part", "place"], "size", "start")
    begun = placed.groupBy("pair_id", "part").agg(F.min("start").alias("begun"))
    placed = placed.join(begun, ["pair_id", "part"]).withColumn("start", F.col("start") - F.col("begun"))
    # Turns may lack a number, so rows find their text by a digest of the whole key.
    name = F.sha2(F.to_json(F.struct(*key), {"ignoreNullFields": "false"}), 256).alias("name")
    texts = told.select(name, "rendered").groupBy("name").agg(F.first("rendered").alias("rendered"))
    return placed.select(name, "pair_id", "part", "start", "trained").join(texts, "name").select(
        "pair_id", "part", "start", "rendered", "trained"
    )

"""Fixity audit of WARC replicas with Merkle trees over ordered offset ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm.running import running_total
from cardwise.session import shared_dir

#: Bytes of an archive under one lowest node, and nodes under each higher one.
RANGE_BYTES, FANOUT = 1 << 18, 16


def warc_record(page_id: Column, url: Column, html: Column) -> Column:
    """A page as a WARC resource record; NULL parts are empty. Pages have no capture time, so all get the same."""
    body = F.coalesce(html, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head, body, F.lit("\r\n\r\n"))


def catalogue(pages: DataFrame) -> DataFrame:
    """The records of an archive of all pages in order of page_id: page_id, offset, size, digest.

    Only sizes and SHA-256 digests are dealt between tasks, never the pages. They are
    written before they are put in order, as finding the ranges of an order reads its rows too.
    """
    shared_dir(pages.sparkSession)
    record = warc_record(F.col("page_id"), F.col("url"), F.col("html"))
    records = pages.select("page_id", F.octet_length(record).cast("long").alias("size"), F.sha2(record, 256).alias("digest")).checkpoint()
    return running_total(records, ["page_id", "digest"], "size", "offset").select("page_id", "offset", "size", "digest")


def _tree(records: DataFrame, height: int) -> list[DataFrame]:
    """Levels of (node, digest) from the ranges up to the root; a range holds few records."""
    leaf = F.concat_ws(":", F.lpad(F.col("offset").cast("string"), 20, "0"), "size", "digest")
    level = records.groupBy(F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(
        F.sha2(F.concat_ws("\n", F.array_sort(F.collect_list(leaf))), 256).alias("digest")
    ).checkpoint()
    levels = [level]
    for _ in range(height):
        child = F.concat_ws(":", F.lpad(F.col("node").cast("string"), 20, "0"), "digest")
        level = level.groupBy(F.floor(F.col("node") / FANOUT).alias("node")).agg(
            F.sha2(F.concat_ws("\n", F.array_sort(F.collect_list(child))), 256).alias("digest")
        ).checkpoint()
        levels.append(level)
    return levels


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    other = theirs.select(F.col("node").alias("_node"), F.col("digest").alias("_digest"))
    return ours.join(other, F.col("node") == F.col("_node"), "full").where(
        ~F.col("digest").eqNullSafe(F.col("_digest"))
    ).select(F.coalesce("node", "_node").alias("node"))


def _first_difference(ours: list[DataFrame], theirs: list[DataFrame]) -> int | None:
    """Offset of the first range in which two trees differ, found from the root down; None if the roots agree."""
    node = None
    for mine, other in zip(ours[::-1], theirs[::-1], strict=True):
        if node is not None:
            mine, other = (t.where(F.floor(F.col("node") / FANOUT) == node) for t in (mine, other))
        node = _differing(mine, other).agg(F.min("node")).first()[0]
        if node is None:
            return None
    return node * RANGE_BYTES


def _placed(original: DataFrame, replica: DataFrame, end: int) -> DataFrame:
    """The replica's records at the offsets that the original has them at, with their own as ``found``.

    Records are matched by page_id. Where an archive has several of one page_id, those
    with equal digests are matched first and the others in order. Records that the
    original lacks come after its ``end``.
    """
    ours, theirs = (t.withColumn("id", F.coalesce(F.concat(F.lit("="), F.col("page_id").cast("string")), F.lit(""))) for t in (original, replica))
    several = ours.groupBy("id").count().unionByName(theirs.groupBy("id").count()).where(F.col("count") > 1).select(
        "id", F.lit(True).alias("several")
    ).distinct().checkpoint()

    def numbered(records: DataFrame, keys: list[str]) -> DataFrame:
        return records.withColumn("turn", F.row_number().over(Window.partitionBy(*keys).orderBy("offset")))

    alike = ["id", "content", "turn"]
    ours, theirs = (
        numbered(
            t.join(several, "id", "left").withColumn("content", F.when(F.col("several"), F.col("digest")).otherwise("")), alike[:2]
        ).drop("several")
        for t in (ours, theirs)
    )
    places = ours.select(*alike, F.col("offset").alias("place"))
    first = theirs.join(places, alike, "left").checkpoint()
    left = numbered(first.where(F.col("place").isNull()).drop("place", "turn"), ["id"])
    free = numbered(ours.join(theirs.select(*alike), alike, "left_anti").drop("turn"), ["id"])
    second = left.join(free.select("id", "turn", F.col("offset").alias("place")), ["id", "turn"], "left")
    return first.where(F.col("place").isNotNull()).unionByName(second).select(
        F.coalesce("place", F.col("offset") + end).alias("offset"), F.col("offset").alias("found"), "page_id", "size", "digest"
    )


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs from the original: offset, page_id, status.

    Both are catalogues, each with the offsets of its own archive. Record digests are
    hashed by offset range, ranges by sixteen and so on up to a root. Where the roots
    agree the replicas are equal, and nothing else is compared. Otherwise the first
    differing range is looked up. A lost or resized record shifts all later ones, so from
    there on the replica's records are placed where the original has them, and its tree
    is built anew. Then only nodes below differing ones are compared, and records only in
    differing ranges. The offset given is the original's, or the replica's for records
    that only it has. The status is ``altered``, ``missing`` or ``unexpected``. Records
    without an offset take no part; repeated ones count as one. Empty archives are equal.
    """
    shared_dir(original.sparkSession)
    original, replica = (
        t.where(F.col("offset").isNotNull()).select("offset", "page_id", "size", "digest").distinct().checkpoint()
        for t in (original, replica)
    )
    end, other_end = (t.agg(F.max(F.col("offset") + F.col("size"))).first()[0] or 0 for t in (original, replica))
    height, nodes = 0, (end + other_end) // RANGE_BYTES + 1
    while nodes > 1:
        height, nodes = height + 1, -(-nodes // FANOUT)
    ours = _tree(original, height)
    start = _first_difference(ours, _tree(replica, height))
    if start is None:
        return original.select("offset", "page_id", F.lit("").alias("status")).limit(0)
    moved = F.col("offset") >= start
    replica = replica.where(~moved).withColumn("found", F.col("offset")).unionByName(
        _placed(original.where(moved), replica.where(moved), end)
    ).checkpoint()
    theirs = _tree(replica, height)
    suspect = _differing(ours[-1], theirs[-1])
    for mine, other in zip(ours[-2::-1], theirs[-2::-1], strict=True):
        parents = suspect.select(F.col("node").alias("parent"))
        below = [t.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, "parent", "left_semi") for t in (mine, other)]
        suspect = _differing(*below).checkpoint()
    place = F.floor(F.col("offset") / RANGE_BYTES)
    left, right = (t.withColumn("node", place).join(suspect, "node", "left_semi") for t in (original, replica))
    right = right.select("offset", "found", F.col("page_id").alias("_page_id"), F.col("digest").alias("_digest"))
    status = F.when(F.col("_digest").isNull(), "missing").when(F.col("digest").isNull(), "unexpected").otherwise("altered")
    return left.join(right, "offset", "full").where(~F.col("digest").eqNullSafe(F.col("_digest"))).select(
        F.when(F.col("digest").isNull(), F.col("found")).otherwise(F.col("offset")).alias("offset"),
        F.coalesce("page_id", "_page_id").alias("page_id"), status.alias("status"),
    )

"""Small file-system helpers over the Hadoop FileSystem API of the session.

They work on any Hadoop-compatible store (local, HDFS, object stores) and are
used for commit markers, manifests and input fingerprints.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file (a marker): write a sibling, then rename it into place.

    An existing file is never replaced; writing a marker twice is an error.
    """
    fs, p = _path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(path)


def publish_pointer(spark: SparkSession, folder: str, text: str) -> None:
    """Publish ``text`` as the newest entry of a pointer folder.

    Each entry is a new numbered file, written under a temporary name and then
    renamed to a name not used before, so a reader sees either the previous
    newest entry or the new one, never a partial file or none.
    """
    fs_, p = _path(spark, folder)
    jvm = spark.sparkContext._jvm
    fs_.mkdirs(p)
    seq = _newest_seq(fs_, p) + 1
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/_tmp-{seq:012d}")
    out = fs_.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    while not fs_.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{folder}/{seq:012d}")):
        if not fs_.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{seq:012d}")):
            raise OSError(f"cannot publish {folder}/{seq:012d}")
        seq += 1


def _newest_seq(fs_, p) -> int:
    best = 0
    for st in fs_.listStatus(p):
        name = st.getPath().getName()
        if name.isdigit():
            best = max(best, int(name))
    return best


def read_pointer(spark: SparkSession, folder: str) -> str | None:
    """The text of the newest entry of a pointer folder, or None when there is none."""
    fs_, p = _path(spark, folder)
    if not fs_.exists(p):
        return None
    seq = _newest_seq(fs_, p)
    return read_text(spark, f"{folder}/{seq:012d}") if seq else None


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself in this run, if it is there."""
    fs_, p = _path(spark, path)
    fs_.delete(p, True)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a path (0 when it does not exist)."""
    fs_, p = _path(spark, path)
    if not fs_.exists(p):
        return 0
    return int(fs_.getContentSummary(p).getLength())


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of the files under the given paths (names, sizes, times).

    Two runs over unchanged inputs get the same digest, so a job can reuse or
    resume work keyed by it.
    """
    parts = []
    for path in paths:
        fs, p = _path(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        parts.append(f"{path}:" + ",".join(sorted(entries)))
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()[:20]

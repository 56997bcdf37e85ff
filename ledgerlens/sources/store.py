"""Stored tables with all-or-nothing replacement.

A table is a folder of versions, ``<root>/<name>/v<millis>-<nonce>/``. A new
version is written next to the old ones and becomes current only once Spark
has committed it (its ``_SUCCESS`` marker exists), so a failed or stopped run
leaves the previous version current and never a partial table. Readers take
the newest committed version. Older versions are kept; removing them is left
to the operator's retention policy.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, jpath = _fs_and_path(spark, table_path)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            marker = status.getPath().toString() + "/_SUCCESS"
            if path_exists(spark, marker):
                names.append(name)
    return sorted(names)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the cluster file system."""
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_version_path(self, name: str) -> str:
        stamp = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        return f"{self.table_path(name)}/{stamp}"

    def current_path(self, name: str) -> str | None:
        versions = committed_versions(self.spark, self.table_path(name))
        if not versions:
            return None
        return f"{self.table_path(name)}/{versions[-1]}"

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def publish(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return it re-read."""
        target = self.new_version_path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.spark.read.parquet(path)

    def read_or_none(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return None if path is None else self.spark.read.parquet(path)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the size and modification time of input files or folders."""
    parts = []
    for path in paths:
        fs, jpath = _fs_and_path(spark, path)
        if not fs.exists(jpath):
            parts.append(f"{path}:missing")
            continue
        summary = fs.getContentSummary(jpath)
        status = fs.getFileStatus(jpath)
        parts.append(f"{path}:{summary.getLength()}:{summary.getFileCount()}:"
                     f"{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:12]


def mark_committed(spark: SparkSession, folder: str, note: str = "") -> None:
    write_text(spark, f"{folder}/_COMMITTED", note)


def is_committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_COMMITTED")


class BatchLog:
    """An append-only table made of numbered batches.

    Batch ``i`` is written to its own attempt folder and counts once Spark
    has committed it. A batch written again after a failure (same id, same
    content) leaves two committed attempts; readers take one of them, so a
    replay never doubles rows. Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def subfolders(self, path: str) -> list[str]:
        fs, jpath = _fs_and_path(self.spark, path)
        if not fs.exists(jpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())

    def committed(self) -> dict[int, str]:
        out = {}
        for name in self.subfolders(self.root):
            if not name.startswith("batch_id="):
                continue
            batch = int(name.split("=", 1)[1])
            folder = f"{self.root}/{name}"
            done = [a for a in self.subfolders(folder)
                    if path_exists(self.spark, f"{folder}/{a}/_SUCCESS")]
            if done:
                out[batch] = f"{folder}/{done[-1]}"
        return out

    def write(self, df: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        attempt = f"attempt={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        (df.write.mode("errorifexists").partitionBy(*partition_by)
         .parquet(f"{self.root}/batch_id={batch_id:012d}/{attempt}"))

    def read(self, schema, below: int | None = None) -> DataFrame:
        paths = [p for b, p in sorted(self.committed().items()) if below is None or b < below]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

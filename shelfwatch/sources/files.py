"""File-system helpers for folders a job made itself."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created, through the file system of its path.

    Works alike for local disks, HDFS and object stores.  Callers pass only
    folders they made in the same run (staging copies), never inputs.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(conf).delete(target, True)


def _located(spark: SparkSession, path: str):
    """The path and its file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if it does not exist."""
    target, fs = _located(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(target)) if fs.exists(target) else []


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files below a folder."""
    target, fs = _located(spark, path)
    return fs.getContentSummary(target).getLength()


def content_state(spark: SparkSession, path: str) -> tuple:
    """Length and modification time of a file, or of the files in a folder."""
    target, fs = _located(spark, path)
    return tuple((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(target)) if fs.exists(target) else ()


def newest_state(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """The number and content of the newest complete JSON file of a folder; (0, {}) if there is none."""
    for name in reversed([name for name in names(spark, folder) if name.endswith(".json")]):
        target, fs = _located(spark, f"{folder}/{name}")
        stream = fs.open(target)
        try:
            return int(name.removesuffix(".json")), json.loads(
                spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except json.JSONDecodeError:  # its writer was stopped: the one before is in force
            continue
        finally:
            stream.close()
    return 0, {}


def write_state(spark: SparkSession, folder: str, number: int, state: dict) -> None:
    """Write a state as the folder's newest JSON file; never over one that is complete."""
    present = newest_state(spark, folder)[0]
    if number <= present:
        raise FileExistsError(f"version {number} of {folder} was written meanwhile")
    target, fs = _located(spark, f"{folder}/{number:012d}.json")
    stream = fs.create(target, True)
    try:
        stream.write(bytearray(json.dumps(state).encode()))
    finally:
        stream.close()

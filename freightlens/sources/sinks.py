"""The publishing sink: each refresh writes a complete new version of a stored result.

A stored result lives under a target folder as one sub-folder per refresh,
``<target>/run-<UTC time>-<random>``. A refresh never deletes or rewrites
anything already under the target: it writes a new version through Spark's
commit protocol, which marks the folder complete (``_SUCCESS``) only after
every task has succeeded. Readers take the newest complete version, so a
refresh that stops part-way leaves the previous version in force, and a
rerun produces the same table as a newer version. Removing superseded
versions is a retention decision left to the storage owner.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "run-"


def materialize(df: DataFrame, target: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new complete version under ``target`` and return the version's path.

    Large outputs can be partitioned (for example by month) so readers prune
    partitions.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{target.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def refresh_target(spark: SparkSession, target: str | None, name: str) -> str:
    """Where a job publishes its result: under ``target``, else under the shared folder in ``spark.checkpoint.dir``."""
    if target:
        return f"{target.rstrip('/')}/{name}"
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("name a target folder that all executors share, or set spark.checkpoint.dir")
    return f"{base.rstrip('/')}/freightlens/{name}"


def latest_version(spark: SparkSession, target: str) -> str | None:
    """Path of the newest complete version under ``target``, or None when there is none.

    Only folder names are listed (on the driver, through Hadoop's file
    system API); no data is read.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    versions = sorted(
        (s.getPath().getName() for s in fs.listStatus(root)
         if s.isDirectory() and s.getPath().getName().startswith(VERSION_PREFIX)
         and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))),
        reverse=True,
    )
    return f"{target.rstrip('/')}/{versions[0]}" if versions else None


def read_latest(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of a stored result."""
    path = latest_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no complete version under {target}")
    return spark.read.format(fmt).load(path)

"""Writing result tables to the cluster's shared folder.

Tables are written as Parquet under the folder named by the session setting
``spark.checkpoint.dir`` (shared storage on a cluster), each write in a new
folder of its own, so that a run never overwrites or deletes earlier output
and a lost executor only re-runs its tasks: the Parquet commit protocol
publishes a table only when the whole job has succeeded.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the folder given to
    ``SparkContext.setCheckpointDir``). Only a local session without the
    setting gets a fresh folder of its own; a cluster session must name one,
    because a machine-local folder is not visible to other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="loanlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


@contextmanager
def files_kept_open(spark: SparkSession, files: int) -> Iterator[None]:
    """Inside, tasks write partitioned tables with up to ``files`` files open at once.

    Otherwise a task sorts all its rows by partition first, and so holds them in
    memory. Rows of further partitions are still sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(files))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes the shuffled rows of each job when its result is written.

    Otherwise they stay on the executors' disks until the driver collects garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class TableStore:
    """Writes named tables as Parquet and reads them back.

    ``root`` defaults to ``<shared folder>/loanlens-tables``. Every write goes
    to ``<root>/<name>/<run id>``, a folder no earlier run used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or os.path.join(shared_folder(spark), "loanlens-tables")).rstrip("/")
        self.run_id = uuid.uuid4().hex[:12]

    def location(self, name: str) -> str:
        return f"{self.root}/{name}/{self.run_id}"

    def save(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        cluster_by: list[str] | None = None,
    ) -> str:
        """Write ``df`` as table ``name``; return the folder written.

        For tables that many later jobs scan, ``cluster_by`` sorts each
        task's rows by those columns (a local sort, no shuffle), which makes
        the files smaller and gives their row groups narrow value ranges, so
        filters on those columns skip most of them.
        """
        path = self.location(name)
        out = df.sortWithinPartitions(*cluster_by) if cluster_by else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return the written table."""
        return self.spark.read.schema(df.schema).parquet(self.save(df, name, partition_by))


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder, for streaming checkpoints and sinks."""
    return os.path.join(shared_folder(spark), "loanlens-runs", f"{name}-{uuid.uuid4().hex[:12]}")

"""Intermediate tables on the cluster's shared folder.

A job that reads an intermediate result several times writes it once as Parquet under
``spark.checkpoint.dir``: lineage is cut, and a lost executor costs only the tasks it
was running. A ``Scratch`` removes the tables it wrote itself when it closes, and Spark
the shuffle files of a table as soon as it is stored, since nothing reads them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables that live until the end of a ``with`` block, save those that are kept."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.paths = spark, name, []

    def __enter__(self) -> Scratch:
        return self

    def store(self, df: DataFrame, keep: bool = False) -> DataFrame:
        """Write ``df`` and continue from the stored copy. With ``keep`` the copy
        outlives the block, for a result that is handed to the caller."""
        path = scratch_path(self.spark, self.name)
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        if not keep:
            self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_) -> None:
        self.clear()

    def clear(self) -> None:
        """Remove the tables written so far, once nothing reads them any more."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while self.paths:
            path = self.paths.pop()
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)

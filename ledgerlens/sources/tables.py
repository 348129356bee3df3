"""Reading the register's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PROJECTS = "investment_projects"
API_PAGES = "api_pages"
ADDRESS_REPLIES = "address_replies"
PLACE_REPLIES = "place_replies"
FEATURE_REPLIES = "feature_replies"
GEOCODE_CACHE = "geocode_cache"
REDOWNLOADED = "redownloaded_projects"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the register, stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def projects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PROJECTS)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def with_appended(table: DataFrame, path: str) -> DataFrame:
    """``table`` together with the rows appended to it under ``path``, if any."""
    spark = table.sparkSession
    if not path_exists(spark, path):
        return table
    return table.unionByName(spark.read.schema(table.schema).parquet(path).select(*table.columns))


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Numbers of the versions under ``path``, and whether each was written completely."""
    if not path_exists(spark, path):
        return {}
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    numbers = [int(name[len("version=") :]) for name in names if name.startswith("version=")]
    return {n: path_exists(spark, f"{path}/version={n}/_SUCCESS") for n in numbers}


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of the table at ``path``, if there is one."""
    complete = [n for n, done in _versions(spark, path).items() if done]
    return spark.read.parquet(f"{path}/version={max(complete)}") if complete else None


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return the stored copy.
    Earlier versions stay as they are, so ``df`` may read them, and a job that fails half
    way leaves the table as it was."""
    target = f"{path}/version={max(_versions(df.sparkSession, path), default=-1) + 1}"
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)

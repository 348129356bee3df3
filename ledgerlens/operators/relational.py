"""Relational form of the records: bridge tables for list columns and dimension
tables for organisations and subtypes, plus storing them as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import ORGANIZATION_ROLES, ROW_ID


def explode_list(df: DataFrame, column: str) -> DataFrame:
    """One row per list element with its 0-based position; null and empty lists
    give none."""
    return df.select(ROW_ID, F.posexplode(F.col(column)).alias("pos", "_e")).select(
        ROW_ID, F.col("pos").cast("int"), "_e.*"
    )


def subtype_bridge(df: DataFrame) -> DataFrame:
    return explode_list(df, "subTipos").select(
        ROW_ID,
        "pos",
        F.col("id").alias("subtype_id"),
        F.col("descricao").alias("description"),
        F.col("idTipo").alias("type_id"),
    )


def organization_bridge(df: DataFrame) -> DataFrame:
    """The three organisation lists in one table with the role each list means."""
    parts = [
        explode_list(df, column).select(ROW_ID, F.lit(role).alias("role"), "pos", "name", "codigo")
        for column, role in ORGANIZATION_ROLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def funding_bridge(df: DataFrame) -> DataFrame:
    return explode_list(df, "fontesDeRecurso").select(ROW_ID, "pos", "origin", "amount")


def _most_frequent(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per key, the most frequent non-null value, ties to the smallest."""
    counted = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return counted.groupBy(key).agg(
        F.min_by(F.col(value), F.struct(-F.col("_n"), F.col(value))).alias(out)
    )


def organization_dimension(bridge: DataFrame) -> DataFrame:
    """One row per organisation code with its usual name and usage."""
    coded = bridge.where(F.col("codigo").isNotNull())
    stats = coded.groupBy("codigo").agg(
        F.count_distinct("name").cast("long").alias("spellings"),
        F.count(F.lit(1)).cast("long").alias("uses"),
        F.count_distinct(ROW_ID).cast("long").alias("projects"),
        F.array_sort(F.collect_set("role")).alias("roles"),
    )
    names = _most_frequent(coded, "codigo", "name", "name")
    return stats.join(names, "codigo", "left").select(
        "codigo", "name", "spellings", "uses", "projects", "roles"
    )


def subtype_dimension(bridge: DataFrame) -> DataFrame:
    """One row per subtype id with its usual description and parent type."""
    ided = bridge.where(F.col("subtype_id").isNotNull())
    stats = ided.groupBy("subtype_id").agg(
        F.count_distinct("type_id").cast("long").alias("parent_types"),
        F.count(F.lit(1)).cast("long").alias("uses"),
    )
    desc = _most_frequent(ided, "subtype_id", "description", "description")
    parent = _most_frequent(ided, "subtype_id", "type_id", "type_id")
    return (
        stats.join(desc, "subtype_id", "left")
        .join(parent, "subtype_id", "left")
        .select("subtype_id", "description", "type_id", "parent_types", "uses")
    )


class TableStore:
    """Stores tables as Parquet folders under one location, replacing earlier
    contents, and reads each table back to check its schema and count its rows."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.counts: list[tuple[str, int]] = []

    def put(self, name: str, frame: DataFrame) -> DataFrame:
        """Write ``frame`` as table ``name`` and return the stored table."""
        path = f"{self.location}/{name}"
        frame.write.mode("overwrite").parquet(path)
        stored = self.spark.read.parquet(path)
        if stored.schema.simpleString() != frame.schema.simpleString():
            raise RuntimeError(f"table {name} was stored with another schema")
        # The row count comes from the files as read back (Parquet footers).
        self.counts.append((name, stored.count()))
        return stored

    def report(self) -> DataFrame:
        return self.spark.createDataFrame(self.counts, "table_name string, rows bigint")

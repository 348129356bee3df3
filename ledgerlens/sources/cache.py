"""Geocoding cache kept as a JSON object file: postcode -> [lat, lon].

Each file is one JSON document, so one task parses one file; the provider is the
file's name (``two_hop.json``, ``direct.json``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

CACHE_TABLE_DDL = "provider string, postcode string, lat double, lon double, status string, batch_id bigint"


def read_cache_files(spark: SparkSession, path: str, import_batch: int = 0) -> DataFrame:
    """Entries of JSON cache files under ``path`` (a file or a folder of them) as
    cache-table rows; a missing path gives no rows. ``status`` is ``ok`` when both
    numbers are present, else ``not_found``."""
    try:
        files = spark.read.text(path, wholetext=True)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], CACHE_TABLE_DDL)
        raise
    members = files.select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.json$", 1).alias("provider"),
        F.explode(F.from_json(F.col("value"), "map<string, array<double>>")).alias("postcode", "pair"),
    )
    lat, lon = F.get(F.col("pair"), 0), F.get(F.col("pair"), 1)
    return members.select(
        "provider",
        "postcode",
        lat.alias("lat"),
        lon.alias("lon"),
        F.when(lat.isNotNull() & lon.isNotNull(), F.lit("ok")).otherwise(F.lit("not_found")).alias("status"),
        F.lit(import_batch).cast("long").alias("batch_id"),
    )

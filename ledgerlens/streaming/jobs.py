"""Incremental jobs on Structured Streaming.

Each job reads a folder of files as a stream, processes every micro-batch with
``foreachBatch`` and keeps its progress in a checkpoint folder, so a restart after a
stop resumes where it left off. Every batch writes what it adds under a folder named
for its batch id (or skips rows it has already written), so replaying a batch after
a failure writes nothing twice. ``run_*`` functions drain the stream with an
``availableNow`` trigger and return the job's result as a batch DataFrame;
``max_files`` is how many files a batch takes, each at least one task's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions.replies import feature_parts
from ledgerlens.operators.duplicates import false_duplicate_rows
from ledgerlens.schema import KEY, ROW_ID
from ledgerlens.sources import pages as pg
from ledgerlens.sources.tables import path_exists
from ledgerlens.session import materialize

KEY_BUCKETS = 64
PARTIALS_DDL = "window_start timestamp_ntz, http_status int, page int, attempts bigint, batch_id int"
VERSIONS_DDL = "page int, fetch_id bigint, fetched_at timestamp_ntz, body_hash string, batch_id int"
LANDED_DDL = "body_hash string, page_size int, body string, page int"
STATES_DDL = "key string, flagged_rows bigint, first_row_id bigint, batch_id int"


def _drain(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def file_stream(spark: SparkSession, source: str, schema: StructType, max_files: int = 1) -> DataFrame:
    """A Parquet folder read as a stream, oldest file first, ``max_files`` per batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source)


def deduplicated_attempts(stream: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Fetch attempts with an event-time watermark of ``lateness`` and each
    ``fetch_id`` kept once, so a re-delivered attempt is not counted twice. The
    deduplication state only spans the watermark, and attempts are promised to be at
    most that late, so none is dropped. The watermark needs a zoned timestamp; the
    zone-free ``fetched_at`` is kept as it is."""
    return (
        stream.withColumn("_event_time", F.col("fetched_at").cast("timestamp"))
        .withWatermark("_event_time", lateness)
        .dropDuplicatesWithinWatermark(["fetch_id"])
        .drop("_event_time")
    )


# ---------------------------------------------------------------- fetch counts


def run_fetch_status_counts(
    spark: SparkSession, source: str, work: str, schema: StructType, max_files: int = 1
) -> DataFrame:
    """Attempts per hour window and status, and distinct pages among them.

    Each batch appends its partial counts per (hour, status, page) under its batch
    id; late attempts just add partials to their window, so every attempt counts
    once however late it arrives. The result folds the partials."""
    partials = os.path.join(work, "partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(
            F.date_trunc("hour", F.col("fetched_at")).cast("timestamp_ntz").alias("window_start"),
            "http_status",
            "page",
        ).agg(F.count(F.lit(1)).alias("attempts"))
        counts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(partials)

    stream = deduplicated_attempts(file_stream(spark, source, schema, max_files))
    _drain(stream, handle, os.path.join(work, "checkpoint"))
    return fetch_status_counts_result(spark, partials)


def fetch_status_counts_result(spark: SparkSession, partials: str) -> DataFrame:
    folded = spark.read.schema(PARTIALS_DDL).parquet(partials) if path_exists(spark, partials) else spark.createDataFrame([], PARTIALS_DDL)
    per_page = folded.groupBy("window_start", "http_status", "page").agg(F.sum("attempts").alias("attempts"))
    return per_page.groupBy("window_start", "http_status").agg(
        F.sum("attempts").cast("long").alias("attempts"), F.count(F.lit(1)).cast("long").alias("pages")
    )


# ---------------------------------------------------------------- landed pages


def run_landed_pages(
    spark: SparkSession, source: str, work: str, schema: StructType, max_files: int = 1
) -> DataFrame:
    """Land good attempts as they arrive, partitioned by page. A body identical to
    one already landed for its page is not landed again; every good attempt is
    still logged as a version (page, attempt, body hash), so a page whose body
    returns to an earlier text counts that text. The result is the records of each
    page's latest version."""
    landing = os.path.join(work, "landing")
    versions = os.path.join(work, "versions")
    started: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(pg.good_attempt(F.col("http_status"), F.col("body"))).select(
            "page", "page_size", "fetch_id", "fetched_at", "body", F.sha2("body", 256).alias("body_hash")
        ).transform(materialize)
        good.select("page", "fetch_id", "fetched_at", "body_hash").withColumn("batch_id", F.lit(batch_id)).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(versions)
        # The first attempt per (page, body) is chosen on ids alone, so bodies do not
        # go through the aggregation's shuffle.
        first_ids = good.groupBy("page", "body_hash").agg(
            F.min_by(F.col("fetch_id"), F.struct("fetched_at", "fetch_id")).alias("fetch_id")
        )
        first_copies = good.join(first_ids, ["page", "body_hash", "fetch_id"], "left_semi").select(
            "page", "body_hash", "page_size", "body"
        )
        if started:
            # The log of versions tells what earlier batches landed. Asking the landing
            # folder would list the folder of every page, batch after batch.
            landed = spark.read.schema(VERSIONS_DDL).parquet(versions).where(F.col("batch_id") < batch_id)
            first_copies = first_copies.join(landed, ["page", "body_hash"], "left_anti")
        elif path_exists(spark, landing):
            # Before a restart this very batch may have been landed.
            landed = spark.read.schema(LANDED_DDL).parquet(landing)
            first_copies = first_copies.join(landed, ["page", "body_hash"], "left_anti")
        started.append(batch_id)
        fresh = first_copies.transform(materialize)
        if not fresh.isEmpty():
            fresh.write.mode("append").partitionBy("page").parquet(landing)

    stream = deduplicated_attempts(file_stream(spark, source, schema, max_files))
    _drain(stream, handle, os.path.join(work, "checkpoint"))
    return landed_pages_result(spark, landing, versions)


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(ddl).parquet(path)
    return spark.createDataFrame([], ddl)


def landed_pages_result(spark: SparkSession, landing: str, versions: str) -> DataFrame:
    latest = (
        _read(spark, versions, VERSIONS_DDL)
        .groupBy("page")
        .agg(F.max_by(F.col("body_hash"), F.struct("fetched_at", "fetch_id")).alias("body_hash"))
    )
    bodies = _read(spark, landing, LANDED_DDL).select("page", "body_hash", "page_size", "body")
    return pg.unwrap_records(bodies.join(latest, ["page", "body_hash"], "left_semi"))


# ---------------------------------------------------------------- cache updates


def run_geocode_cache_updates(
    spark: SparkSession, source: str, work: str, schema: StructType, cache: DataFrame, max_files: int = 1
) -> DataFrame:
    """Grow the direct geocoder's cache from streamed replies: per batch, each
    postcode's earliest reply becomes an entry unless the cache as grown so far has
    one; one append per batch to the updates folder, which is never overwritten. Its rows
    have the columns of ``cache``, so that it counts as part of the cache table;
    ``cached_at`` is when the provider answered.

    Entries are stored bucketed by a hash of the postcode, and each batch looks up
    only the buckets of its own postcodes (dynamic partition pruning on the join),
    so a batch does not rescan everything appended before it."""
    updates = os.path.join(work, "updates")
    bucket = F.pmod(F.xxhash64(F.col("postcode")), F.lit(KEY_BUCKETS))
    last_batch = cache.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]
    base_keys = cache.where(F.col("provider") == "direct").select("postcode").distinct().transform(materialize)

    def handle(batch: DataFrame, batch_id: int) -> None:
        outcome, lat, lon = feature_parts(F.col("http_status"), F.col("body"))
        replies = batch.select("postcode", "fetched_at", "http_status", outcome.alias("status"), lat.alias("lat"), lon.alias("lon"))
        earliest = (
            replies.groupBy("postcode")
            .agg(
                F.min_by(F.struct("lat", "lon", "status", "fetched_at"), F.struct(F.col("fetched_at"), -F.col("http_status"))).alias("_r")
            )
            .select("postcode", "_r.*")
            .withColumn("bucket", bucket)
        )
        fresh = earliest.join(base_keys, "postcode", "left_anti")
        if path_exists(spark, updates):
            asked = earliest.select("bucket", "postcode")
            known = spark.read.parquet(updates).select("bucket", "postcode").join(asked, ["bucket", "postcode"], "left_semi")
            fresh = fresh.join(known, ["bucket", "postcode"], "left_anti")
        fresh = fresh.select(
            F.lit("direct").alias("provider"), "postcode", "lat", "lon", "status",
            F.lit(last_batch + 1 + batch_id).cast("long").alias("batch_id"), F.col("fetched_at").alias("cached_at"), "bucket",
        ).transform(materialize)
        if not fresh.isEmpty():
            fresh.write.mode("append").partitionBy("bucket").parquet(updates)

    _drain(file_stream(spark, source, schema, max_files), handle, os.path.join(work, "checkpoint"))
    if not path_exists(spark, updates):
        return spark.createDataFrame([], "postcode string, lat double, lon double, status string, fetched_at timestamp_ntz")
    return spark.read.parquet(updates).select("postcode", "lat", "lon", "status", F.col("cached_at").cast("timestamp_ntz").alias("fetched_at"))


# ---------------------------------------------------------------- false duplicates


def run_false_duplicate_keys(
    spark: SparkSession, source: str, work: str, schema: StructType, max_files: int = 1
) -> DataFrame:
    """Keep the project ids with false duplicates current as records arrive.

    A record's scalars include its id, so a new record can only change the flags of
    rows with the same id. Each batch stores its rows bucketed by id hash, re-reads
    the stored rows of the ids it touched (only their buckets are scanned),
    recomputes their flagged rows and appends the new state of those ids under its
    batch id. The current set is, per id, the state of its latest batch."""
    rows_path = os.path.join(work, "rows")
    states = os.path.join(work, "states")
    bucket = F.pmod(F.xxhash64(F.col(KEY)), F.lit(KEY_BUCKETS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.withColumn("bucket", bucket).withColumn("batch_id", F.lit(batch_id))
        batch.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket", "batch_id"
        ).parquet(rows_path)
        touched = batch.select(KEY, "bucket").distinct().transform(materialize)
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        stored = spark.read.parquet(rows_path).where(F.col("bucket").isin(buckets))
        stored = stored.where(F.col("batch_id") <= batch_id)
        keys = touched.select(KEY)
        affected = stored.join(keys, stored[KEY].eqNullSafe(keys[KEY]), "left_semi").drop("bucket", "batch_id")
        flagged = false_duplicate_rows(affected)
        state = flagged.groupBy(KEY).agg(
            F.count(F.lit(1)).cast("long").alias("flagged_rows"), F.min(ROW_ID).cast("long").alias("first_row_id")
        )
        # Touched ids without flagged rows get a zero state, which hides older ones.
        full = keys.join(state, keys[KEY].eqNullSafe(state[KEY]), "left").select(
            keys[KEY].alias("key"),
            F.coalesce(state["flagged_rows"], F.lit(0)).cast("long").alias("flagged_rows"),
            state["first_row_id"],
        )
        full.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(states)

    _drain(file_stream(spark, source, schema, max_files), handle, os.path.join(work, "checkpoint"))
    return false_duplicate_keys_result(spark, states)


def false_duplicate_keys_result(spark: SparkSession, states: str) -> DataFrame:
    logged = _read(spark, states, STATES_DDL)
    current = logged.groupBy("key").agg(
        F.max_by(F.struct("flagged_rows", "first_row_id"), F.col("batch_id")).alias("_s")
    ).select("key", "_s.*")
    return current.where(F.col("flagged_rows") > 0)

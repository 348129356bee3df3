"""Ingest jobs: the listing service's fetch log, landed pages and new records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import listing
from ledgerlens.sources import pages as pg
from ledgerlens.sources.tables import API_PAGES, projects, read_table, with_appended
from ledgerlens.session import materialize, scratch_path


def ingest_listing_pages(
    spark: SparkSession, base_dir: str, landing_path: str | None = None
) -> DataFrame:
    """Land each page's counting attempt and unwrap it into numbered records.
    Without a landing path the pages land in a fresh folder under the session's
    checkpoint folder."""
    target = landing_path or scratch_path(spark, "landing")
    return pg.ingest_listing_pages(read_table(spark, base_dir, API_PAGES), target)


def download_listing(
    spark: SparkSession,
    url: str,
    landing_path: str,
    pages: int | None = None,
    page_size: int = 100,
    state: str | None = "DF",
    partitions: int = 4,
    transport: str = "http",
    pages_at_once: int = 100,
) -> DataFrame:
    """Fetch the listing with the ``listing_pages`` source up to the page marked
    ``last``, land the raw pages and return the records unwrapped from the landed copy.

    Ranges of ``pages_at_once`` pages are fetched one after the other, each by parallel
    tasks; what the service answers past the last page does not matter. Any other page
    answered with a status other than 200 fails the download before anything is landed.
    Only a caller who gives ``pages`` gets no more than that many; a full last page then
    raises a warning (the cap may have cut the listing)."""
    listing.register(spark)
    raw = scratch_path(spark, "listing")
    marked_last = F.get_json_object("body", "$.last") == "true"
    first, last = 0, None
    while last is None and (pages is None or first < pages):
        count = pages_at_once if pages is None else min(pages_at_once, pages - first)
        (
            spark.read.format("listing_pages")
            .option("url", url)
            .option("transport", transport)
            .option("first", str(first))
            .option("pages", str(count))
            .option("failures", "rows")
            .option("pageSize", str(page_size))
            .option("partitions", str(partitions))
            .option("state", state or "")
            .load()
            .write.parquet(f"{raw}/range_start={first}")
        )
        end = spark.read.schema(listing.LISTING_SCHEMA).parquet(f"{raw}/range_start={first}").agg(
            F.min(F.when((F.col("http_status") == 200) & marked_last, F.col("page"))).alias("last"),
            F.min(F.when(F.col("http_status") != 200, F.struct("page", "http_status"))).alias("failed"),
            F.min(F.when((F.col("http_status") == 200) & marked_last.isNull(), F.col("page"))).alias("unmarked"),
        ).first()
        last, failed = end["last"], end["failed"]
        if failed is not None and (last is None or failed["page"] < last):
            raise listing.ListingPageError(f"page {failed['page']}: status {failed['http_status']}")
        if pages is None and last is None and end["unmarked"] is not None:
            raise listing.ListingPageError(f"page {end['unmarked']} does not say whether it is the last")
        first += count
    top = first - 1 if last is None else last
    whole = (
        spark.read.schema(listing.LISTING_SCHEMA).parquet(raw)
        .where(F.col("page") <= top)
        .withColumn("fetch_id", F.col("page").cast("long"))
        .withColumn("fetched_at", F.localtimestamp())
    )
    pg.check_counting_attempts(whole, capped=last is None)
    pg.land_pages(whole, landing_path)
    # Pages landed by an earlier, longer download are no part of this one.
    return pg.unwrap_records(pg.read_landed(spark, landing_path).where(F.col("page") <= top))


def page_fetch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing page: failures, retries, repeated landings and the counting size."""
    return pg.page_fetch_audit(read_table(spark, base_dir, API_PAGES))


def page_gap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing pages with no fetch attempt at all between page 0 and the highest
    page fetched: holes the download left in the listing."""
    fetched = read_table(spark, base_dir, API_PAGES).select("page").distinct()
    top = fetched.agg(F.max("page").alias("_top"))
    pages = spark.range(0, 1).select(F.explode(F.sequence(F.lit(0), top.select("_top").scalar())).alias("page"))
    return pages.join(fetched, "page", "left_anti").select(F.col("page").cast("int"))


def append_new_records(
    spark: SparkSession, base_dir: str, landing_path: str | None = None, stored_path: str | None = None
) -> DataFrame:
    """Newly downloaded records that the stored project table does not hold yet. They
    are appended under ``stored_path``, which counts as part of that table, so a rerun
    with the same pages appends nothing. Without a path they go to a fresh folder."""
    target = stored_path or scratch_path(spark, "appended-projects")
    stored = with_appended(projects(spark, base_dir), target)
    new = pg.new_records(ingest_listing_pages(spark, base_dir, landing_path), stored).transform(materialize)
    pg.append_records(new, stored, target)
    return new


# ---------------------------------------------------------------- reference SQL

PAGE_FETCH_AUDIT_SQL = """
WITH a AS (
  SELECT *, coalesce(http_status = 200 AND json_type(jb) = 'OBJECT' AND json_type(jb -> '$.content') = 'ARRAY', false) AS ok,
         json_array_length(jb -> '$.content') AS n
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM api_pages)
), c AS (
  SELECT page, fetch_id, ok, CASE WHEN ok THEN n END::INT AS records FROM a
  QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT a.page, count(*)::BIGINT AS attempts, count(*) FILTER (WHERE NOT a.ok)::BIGINT AS failed,
       count(*) FILTER (WHERE a.ok)::BIGINT AS landed, c.fetch_id AS counting_fetch_id, c.ok AS counting_ok,
       c.records, min(a.fetched_at) AS first_fetched_at, max(a.fetched_at) AS last_fetched_at,
       count(*) FILTER (WHERE a.ok) > 1 AS repeated
FROM a JOIN c USING (page) GROUP BY a.page, c.fetch_id, c.ok, c.records
"""

"""Geocoding jobs: cache state, reply classification, per-project coordinates and
coverage, over the register's reply logs and cache table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.postcode import postcode_form, without_hyphens
from ledgerlens.functions.parsing import cents_total
from ledgerlens.functions.geo import haversine_km
from ledgerlens.functions.replies import OK
from ledgerlens.functions.text import is_blank
from ledgerlens.operators import geocode as geo
from ledgerlens.schema import KEY, ROW_ID
from ledgerlens.session import materialize, scratch_path
from ledgerlens.sources.tables import (
    ADDRESS_REPLIES,
    FEATURE_REPLIES,
    GEOCODE_CACHE,
    PLACE_REPLIES,
    projects,
    read_table,
    with_appended,
)


def _keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return projects(spark, base_dir).select(F.col("cep").alias("key"))


def two_hop_keys(
    spark: SparkSession, base_dir: str, cache: DataFrame | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """Per distinct raw postcode of the projects, or of ``keys(key)``, the two-hop answer."""
    return geo.resolve_keys_two_hop(
        _keys(spark, base_dir) if keys is None else keys,
        cache if cache is not None else read_table(spark, base_dir, GEOCODE_CACHE),
        read_table(spark, base_dir, ADDRESS_REPLIES),
        read_table(spark, base_dir, PLACE_REPLIES),
    )


def direct_keys(
    spark: SparkSession, base_dir: str, cache: DataFrame | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """Per distinct raw postcode of the projects, or of ``keys(key)``, the direct geocoder's answer."""
    return geo.resolve_keys_direct(
        _keys(spark, base_dir) if keys is None else keys,
        cache if cache is not None else read_table(spark, base_dir, GEOCODE_CACHE),
        read_table(spark, base_dir, FEATURE_REPLIES),
    )


def _per_row(spark: SparkSession, base_dir: str, resolved: DataFrame) -> DataFrame:
    rows = projects(spark, base_dir).select(ROW_ID, "cep")
    return geo.answer_rows(rows, "cep", resolved).select(
        ROW_ID, "cep", "lat", "lon", "status", "from_cache"
    )


def _resolve_and_cache(
    spark: SparkSession,
    base_dir: str,
    resolve: Callable[[SparkSession, str, DataFrame], DataFrame],
    provider: str,
    cache_errors: bool,
    cache_path: str | None,
) -> DataFrame:
    """Every project record's answer, after the new ones were appended to the cache."""
    target = cache_path or scratch_path(spark, "appended-geocode-cache")
    cache = with_appended(read_table(spark, base_dir, GEOCODE_CACHE), target)
    resolved = resolve(spark, base_dir, cache).transform(materialize)
    batch = cache.agg(F.coalesce(F.max("batch_id"), F.lit(0)) + 1).first()[0]
    geo.append_cache_entries(geo.new_cache_entries(resolved, provider, cache_errors), cache, target, batch)
    return _per_row(spark, base_dir, resolved)


def geocode_postcodes_two_hop(spark: SparkSession, base_dir: str, cache_path: str | None = None) -> DataFrame:
    """Coordinates of every project record through the address-then-search pair. New
    results, failures aside, are appended under ``cache_path``, which counts as part of
    the cache, so a rerun finds them there. Without a path they go to a fresh folder."""
    return _resolve_and_cache(spark, base_dir, two_hop_keys, geo.TWO_HOP, False, cache_path)


def geocode_postcodes_direct(spark: SparkSession, base_dir: str, cache_path: str | None = None) -> DataFrame:
    """Coordinates of every project record through the direct geocoder. New results,
    failures too, are cached like those of the address-then-search pair."""
    return _resolve_and_cache(spark, base_dir, direct_keys, geo.DIRECT, True, cache_path)


def refresh_geocode_cache(spark: SparkSession, base_dir: str, cache_path: str | None = None) -> DataFrame:
    """Resolve all project postcodes that the cache lacks, with both providers, and append
    the results in one batch under ``cache_path``, which counts as part of the cache. Returns
    the new entries; a rerun finds them in the cache and returns none."""
    target = cache_path or scratch_path(spark, "appended-geocode-cache")
    cache = with_appended(read_table(spark, base_dir, GEOCODE_CACHE), target)
    found = geo.new_cache_entries(two_hop_keys(spark, base_dir, cache), geo.TWO_HOP, cache_errors=False)
    found = found.unionByName(geo.new_cache_entries(direct_keys(spark, base_dir, cache), geo.DIRECT, cache_errors=True))
    found = found.transform(materialize)
    batch = cache.agg(F.coalesce(F.max("batch_id"), F.lit(0)) + 1).first()[0]
    geo.append_cache_entries(found, cache, target, batch)
    return found.withColumn("batch_id", F.lit(batch).cast("long"))


def current_cache_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The geocoding cache as it stands: one counting entry per provider and key."""
    return geo.current_cache_entries(read_table(spark, base_dir, GEOCODE_CACHE))


def cached_coordinates(spark: SparkSession, base_dir: str, provider: str = "direct") -> DataFrame:
    """Project postcodes answered from the cache alone; stored negatives are hits."""
    entries = geo.current_cache_entries(read_table(spark, base_dir, GEOCODE_CACHE)).where(
        F.col("provider") == provider
    )
    rows = projects(spark, base_dir).select(ROW_ID, "cep")
    return rows.join(
        entries.select(F.col("postcode").alias("cep"), "lat", "lon", "status"), "cep", "left"
    ).select(ROW_ID, "cep", F.col("status").isNotNull().alias("hit"), "lat", "lon", "status")


def postcodes_to_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct project postcodes with no cache entry, per provider."""
    cache = read_table(spark, base_dir, GEOCODE_CACHE)
    counts = (
        projects(spark, base_dir)
        .where(F.col("cep").isNotNull())
        .groupBy("cep")
        .agg(F.count(F.lit(1)).cast("long").alias("projects"))
    )
    stored = cache.select("provider", F.col("postcode").alias("cep")).distinct()
    wanted = counts.select(
        F.explode(F.array(F.lit(geo.TWO_HOP), F.lit(geo.DIRECT))).alias("provider"),
        "cep",
        "projects",
    )
    return wanted.join(stored, ["provider", "cep"], "left_anti").select("provider", "cep", "projects")


def classify_address_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every address reply as found, not found or failed, with street and city."""
    return geo.classify_addresses(read_table(spark, base_dir, ADDRESS_REPLIES)).select(
        "postcode", "fetched_at", "http_status", "outcome", "street", "city", "query"
    )


def recover_missing_postcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postcodes of projects registered without a usable one, found by their address."""
    return geo.recovered_postcodes(projects(spark, base_dir), read_table(spark, base_dir, ADDRESS_REPLIES))


def classify_feature_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every direct-geocoder reply classified, its point as latitude, longitude."""
    return geo.classify_features(read_table(spark, base_dir, FEATURE_REPLIES)).select(
        "postcode", "fetched_at", "outcome", "lat", "lon"
    )


def parse_place_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first search hit of the latest reply for each address query."""
    latest = geo.latest_reply(geo.classify_places(read_table(spark, base_dir, PLACE_REPLIES)), "query")
    return latest.select(
        "query", F.col("hits").cast("int"), "outcome", "lat", "lon"
    )


def build_address_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The search text of the second hop for each postcode's latest address reply."""
    latest = geo.latest_reply(geo.classify_addresses(read_table(spark, base_dir, ADDRESS_REPLIES)), "postcode")
    return latest.select("postcode", "query", "street_missing")


def _reconciled(spark: SparkSession, base_dir: str, keys: DataFrame | None = None) -> DataFrame:
    return geo.reconcile(two_hop_keys(spark, base_dir, keys=keys), direct_keys(spark, base_dir, keys=keys))


def provider_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both geocoders per postcode, one whole pair chosen, and their disagreement."""
    return _reconciled(spark, base_dir).select(
        F.col("key").alias("cep"),
        "two_hop_status",
        "direct_status",
        "lat",
        "lon",
        "source",
        "distance_km",
    )


def postcode_points(spark: SparkSession, base_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """One map point per raw postcode, of the projects or of ``keys(key)``, from the
    reconciled geocoders."""
    return _reconciled(spark, base_dir, keys).select(F.col("key").alias("cep"), "lat", "lon", "source")


def combined_project_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One map point per project record from the reconciled geocoders."""
    rows = projects(spark, base_dir).select(ROW_ID, KEY, "cep")
    return rows.join(postcode_points(spark, base_dir), "cep", "left").select(ROW_ID, KEY, "lat", "lon", "source")


def geocode_coverage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys and projects each geocoder resolves, misses or fails on."""
    rec = _reconciled(spark, base_dir)
    counts = (
        projects(spark, base_dir)
        .where(F.col("cep").isNotNull())
        .groupBy(F.col("cep").alias("key"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_key = rec.join(counts, "key").select(
        "key",
        "_rows",
        F.array(
            F.struct(F.lit("two_hop").alias("provider"), F.col("two_hop_status").alias("status")),
            F.struct(F.lit("direct").alias("provider"), F.col("direct_status").alias("status")),
            F.struct(
                F.lit("combined").alias("provider"),
                F.when((F.col("two_hop_status") == OK) | (F.col("direct_status") == OK), F.lit(OK))
                .otherwise(F.col("direct_status"))
                .alias("status"),
            ),
        ).alias("_s"),
    )
    exploded = per_key.select("key", "_rows", F.explode("_s").alias("_s")).select(
        "key", "_rows", "_s.provider", "_s.status"
    )
    grouped = exploded.groupBy("provider", "status").agg(
        F.count(F.lit(1)).cast("long").alias("keys"), F.sum("_rows").cast("long").alias("projects")
    )
    # Every key has one status per provider, so a provider's keys sum to all keys.
    all_keys = F.sum("keys").over(Window.partitionBy("provider"))
    return grouped.select(
        "provider", "status", "keys", "projects", (F.col("keys") / all_keys).alias("share")
    )


def shared_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Different postcodes that the cache places on exactly the same point."""
    entries = geo.current_cache_entries(read_table(spark, base_dir, GEOCODE_CACHE)).where(
        F.col("status") == OK
    )
    grouped = entries.groupBy("provider", "lat", "lon").agg(
        F.array_sort(F.collect_set(without_hyphens(F.col("postcode")))).alias("codes"),
        F.count(F.lit(1)).cast("long").alias("entries"),
    )
    return grouped.where(F.size("codes") > 1)


def stale_cache_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cached negative entries (``not_found`` or ``error``) whose provider now
    answers: the reply logs resolve the same raw key to a point. Entries are never
    refreshed, so these are the keys worth re-asking."""
    cache = read_table(spark, base_dir, GEOCODE_CACHE)
    entries = geo.current_cache_entries(cache).where(F.col("status") != OK)
    no_cache = cache.where(F.lit(False))  # same schema, no entries: ask the replies only
    stored_keys = entries.select(F.col("postcode").alias("key"))
    answers = geo.resolve_keys_two_hop(
        stored_keys,
        no_cache,
        read_table(spark, base_dir, ADDRESS_REPLIES),
        read_table(spark, base_dir, PLACE_REPLIES),
    ).withColumn("provider", F.lit(geo.TWO_HOP)).unionByName(
        geo.resolve_keys_direct(stored_keys, no_cache, read_table(spark, base_dir, FEATURE_REPLIES)).withColumn(
            "provider", F.lit(geo.DIRECT)
        )
    )
    return (
        entries.join(answers.withColumnRenamed("key", "postcode"), ["provider", "postcode"])
        .where(answers["status"] == OK)
        .select(
            "provider",
            "postcode",
            entries["status"].alias("cached_status"),
            entries["cached_at"],
            answers["lat"],
            answers["lon"],
        )
    )


def cached_key_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postcodes the cache holds under more than one raw form (with and without the
    hyphen are separate keys), per provider, and whether those entries agree: same
    status and, when both are points, the distance between them."""
    entries = geo.current_cache_entries(read_table(spark, base_dir, GEOCODE_CACHE)).withColumn(
        "code", without_hyphens(F.col("postcode"))
    )
    grouped = entries.groupBy("provider", "code").agg(
        F.array_sort(F.collect_list("postcode")).alias("forms"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.count(F.lit(1)).cast("long").alias("entries"),
        F.min_by(F.struct("lat", "lon"), F.col("postcode")).alias("_a"),
        F.max_by(F.struct("lat", "lon"), F.col("postcode")).alias("_b"),
    )
    spread = haversine_km(F.col("_a.lat"), F.col("_a.lon"), F.col("_b.lat"), F.col("_b.lon"))
    return grouped.where(F.col("entries") > 1).select(
        "provider",
        "code",
        "forms",
        "statuses",
        "entries",
        (F.size("statuses") == 1).alias("same_status"),
        spread.alias("distance_km"),
    )


def postcode_format_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How project postcodes are written, with rows and distinct codes per form."""
    df = projects(spark, base_dir).select(F.col("cep"), postcode_form(F.col("cep")).alias("form"))
    code = F.when(F.col("form").isin("hyphenated", "plain"), without_hyphens(F.col("cep")))
    return df.groupBy("form").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.when(F.col("form").isin("hyphenated", "plain"), F.count_distinct(code)).cast("long").alias("distinct_codes"),
    )


def investment_by_town(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects and planned investment per town, the town from the address reply."""
    latest = geo.latest_reply(
        geo.classify_addresses(read_table(spark, base_dir, ADDRESS_REPLIES)), "postcode"
    ).select(
        F.col("postcode").alias("_req"),
        F.when(~is_blank(F.col("district")), F.col("district")).alias("town"),
    )
    rows = projects(spark, base_dir).select(
        without_hyphens(F.col("cep")).alias("_req"), "investment"
    )
    return (
        rows.join(latest, "_req", "left")
        .groupBy("town")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            cents_total(F.col("investment")).alias("total_investment"),
        )
    )


# ---------------------------------------------------------------- reference SQL

_LATEST_SQL = """
  SELECT * FROM {table}
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, http_status DESC) = 1
"""

_ENTRIES_CTE = """
WITH e AS (
  SELECT provider, postcode, lat, lon,
         coalesce(status, CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN 'ok' ELSE 'not_found' END) AS status,
         batch_id, cached_at,
         count(*) OVER (PARTITION BY provider, postcode) AS stored
  FROM geocode_cache
  QUALIFY row_number() OVER (PARTITION BY provider, postcode
                             ORDER BY batch_id, cached_at, lat IS NULL, lat) = 1
)
"""

CURRENT_CACHE_ENTRIES_SQL = _ENTRIES_CTE + """
SELECT provider, postcode, lat, lon, status, batch_id, cached_at, stored::BIGINT AS stored FROM e
"""

CACHED_COORDINATES_SQL = _ENTRIES_CTE + """
SELECT p.row_id, p.cep, e.postcode IS NOT NULL AS hit, e.lat, e.lon, e.status
FROM investment_projects p LEFT JOIN e ON e.provider = 'direct' AND e.postcode = p.cep
"""

POSTCODES_TO_RESOLVE_SQL = """
SELECT pr.provider, p.cep, count(*)::BIGINT AS projects
FROM investment_projects p, (VALUES ('two_hop'), ('direct')) pr(provider)
WHERE p.cep IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM geocode_cache c WHERE c.provider = pr.provider AND c.postcode = p.cep)
GROUP BY pr.provider, p.cep
"""

CLASSIFY_FEATURE_REPLIES_SQL = """
WITH f AS (
  SELECT postcode, fetched_at, http_status,
         jb IS NOT NULL AS is_json,
         coalesce(json_array_length(jb -> '$.features'), 0) AS n,
         TRY_CAST(jb ->> '$.features[0].geometry.coordinates[0]' AS DOUBLE) AS x,
         TRY_CAST(jb ->> '$.features[0].geometry.coordinates[1]' AS DOUBLE) AS y
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM feature_replies)
), o AS (
  SELECT *, CASE WHEN http_status <> 200 OR NOT is_json THEN 'error'
                 WHEN n = 0 THEN 'not_found'
                 WHEN x IS NULL OR y IS NULL THEN 'error' ELSE 'ok' END AS outcome
  FROM f
)
SELECT postcode, fetched_at, outcome,
       CASE WHEN outcome = 'ok' THEN y END AS lat, CASE WHEN outcome = 'ok' THEN x END AS lon
FROM o
"""

_ADDRESS_CLASSIFIED = """
  SELECT postcode, fetched_at, http_status,
         CASE WHEN http_status <> 200 OR NOT coalesce(json_type(jb) = 'OBJECT', false) THEN 'error'
              WHEN list_contains(json_keys(jb), 'erro') THEN 'not_found' ELSE 'ok' END AS outcome,
         jb ->> '$.logradouro' AS s, jb ->> '$.localidade' AS c, jb ->> '$.bairro' AS b
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM {source})
"""

CLASSIFY_ADDRESS_REPLIES_SQL = "WITH a AS (" + _ADDRESS_CLASSIFIED.format(source="address_replies") + """)
SELECT postcode, fetched_at, http_status, outcome,
       CASE WHEN outcome = 'ok' THEN s END AS street, CASE WHEN outcome = 'ok' THEN c END AS city,
       CASE WHEN outcome = 'ok' THEN coalesce(s, '') || ', ' || coalesce(c, '') || ', DF, Brazil' END AS query
FROM a
"""

_COMPARABLE = "trim(regexp_replace(lower(strip_accents({0})), '[\\s\\pZ]+', ' ', 'g'))"

RECOVER_MISSING_POSTCODES_SQL = (
    "WITH l AS (" + _LATEST_SQL.format(table="address_replies", key="postcode") + "), a AS ("
    + _ADDRESS_CLASSIFIED.format(source="l") + f"""), k AS (
  SELECT postcode, {_COMPARABLE.format("s || ', ' || b")} AS address FROM a
  WHERE outcome = 'ok' AND regexp_full_match(postcode, '[0-9]{{8}}') AND regexp_matches(s, '[^\\s\\pZ]') AND regexp_matches(b, '[^\\s\\pZ]')
)
SELECT row_id, idUnico, endereco, count(postcode), CASE WHEN count(postcode) = 1 THEN min(postcode) END
FROM investment_projects LEFT JOIN k ON address = {_COMPARABLE.format("endereco")}
WHERE NOT coalesce(regexp_full_match(regexp_replace(cep, '[-.]', '', 'g'), '[0-9]{{8}}'), false) AND regexp_matches(endereco, '[^\\s\\pZ]')
GROUP BY ALL
""")

BUILD_ADDRESS_QUERIES_SQL = (
    "WITH l AS (" + _LATEST_SQL.format(table="address_replies", key="postcode") + "), a AS ("
    + _ADDRESS_CLASSIFIED.format(source="l") + """)
SELECT postcode,
       CASE WHEN outcome = 'ok' THEN coalesce(s, '') || ', ' || coalesce(c, '') || ', DF, Brazil' END AS query,
       coalesce(s, '') = '' AS street_missing
FROM a
""")

_PLACES_CLASSIFIED = """
  SELECT query, fetched_at, http_status,
         CASE WHEN json_type(jb) = 'ARRAY' THEN json_array_length(jb) END AS hits,
         TRY_CAST(jb ->> '$[0].lat' AS DOUBLE) AS y, TRY_CAST(jb ->> '$[0].lon' AS DOUBLE) AS x
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM {source})
"""

PARSE_PLACE_HITS_SQL = (
    "WITH l AS (" + _LATEST_SQL.format(table="place_replies", key="query") + "), p AS ("
    + _PLACES_CLASSIFIED.format(source="l") + """), o AS (
  SELECT *, CASE WHEN http_status <> 200 OR hits IS NULL THEN 'error' WHEN hits = 0 THEN 'not_found'
                 WHEN x IS NULL OR y IS NULL THEN 'error' ELSE 'ok' END AS outcome FROM p
)
SELECT query, hits::INT AS hits, outcome,
       CASE WHEN outcome = 'ok' THEN y END AS lat, CASE WHEN outcome = 'ok' THEN x END AS lon
FROM o
""")

GEOCODE_POSTCODES_DIRECT_SQL = _ENTRIES_CTE + """
, f AS (""" + CLASSIFY_FEATURE_REPLIES_SQL.replace("FROM feature_replies", "FROM (" + _LATEST_SQL.format(table="feature_replies", key="postcode") + ")") + """)
SELECT p.row_id, p.cep,
       CASE WHEN e.postcode IS NOT NULL THEN e.lat ELSE f.lat END AS lat,
       CASE WHEN e.postcode IS NOT NULL THEN e.lon ELSE f.lon END AS lon,
       CASE WHEN p.cep IS NULL THEN 'unresolved' WHEN e.postcode IS NOT NULL THEN e.status
            ELSE coalesce(f.outcome, 'unresolved') END AS status,
       e.postcode IS NOT NULL AS from_cache
FROM investment_projects p
LEFT JOIN e ON e.provider = 'direct' AND e.postcode = p.cep
LEFT JOIN f ON f.postcode = p.cep
"""

GEOCODE_POSTCODES_TWO_HOP_SQL = _ENTRIES_CTE + """
, la AS (""" + _LATEST_SQL.format(table="address_replies", key="postcode") + """)
, a AS (""" + _ADDRESS_CLASSIFIED.format(source="la") + """)
, lp AS (""" + _LATEST_SQL.format(table="place_replies", key="query") + """)
, pl AS (""" + _PLACES_CLASSIFIED.format(source="lp") + """)
, pc AS (
  SELECT *, CASE WHEN http_status <> 200 OR hits IS NULL THEN 'error' WHEN hits = 0 THEN 'not_found'
                 WHEN x IS NULL OR y IS NULL THEN 'error' ELSE 'ok' END AS outcome FROM pl
)
, r AS (
  SELECT p.row_id, p.cep, e.postcode IS NOT NULL AS from_cache, e.lat AS elat, e.lon AS elon, e.status AS estatus,
         a.outcome AS aout, pc.outcome AS pout, pc.y AS py, pc.x AS px
  FROM investment_projects p
  LEFT JOIN e ON e.provider = 'two_hop' AND e.postcode = p.cep
  LEFT JOIN a ON a.postcode = replace(p.cep, '-', '')
  LEFT JOIN pc ON a.outcome = 'ok' AND pc.query = coalesce(a.s, '') || ', ' || coalesce(a.c, '') || ', DF, Brazil'
), s AS (
  SELECT *, CASE WHEN cep IS NULL THEN 'unresolved' WHEN from_cache THEN estatus
                 WHEN aout IS NULL THEN 'unresolved' WHEN aout <> 'ok' THEN aout
                 WHEN pout IS NULL THEN 'unresolved' ELSE pout END AS status
  FROM r
)
SELECT row_id, cep,
       CASE WHEN from_cache THEN elat WHEN status = 'ok' THEN py END AS lat,
       CASE WHEN from_cache THEN elon WHEN status = 'ok' THEN px END AS lon,
       status, from_cache
FROM s
"""

_TWO_HOP_KEYS_SQL = GEOCODE_POSTCODES_TWO_HOP_SQL.replace(
    "SELECT row_id, cep,\n       CASE WHEN from_cache", "SELECT DISTINCT cep,\n       CASE WHEN from_cache"
)
_DIRECT_KEYS_SQL = GEOCODE_POSTCODES_DIRECT_SQL.replace(
    "SELECT p.row_id, p.cep,", "SELECT DISTINCT p.cep,"
)

_RECONCILED_CTE = (
    "WITH th AS (" + _TWO_HOP_KEYS_SQL + "), di AS (" + _DIRECT_KEYS_SQL + """),
r AS (
  SELECT th.cep, th.status AS two_hop_status, di.status AS direct_status,
         CASE WHEN di.status = 'ok' THEN di.lat WHEN th.status = 'ok' THEN th.lat END AS lat,
         CASE WHEN di.status = 'ok' THEN di.lon WHEN th.status = 'ok' THEN th.lon END AS lon,
         CASE WHEN di.status = 'ok' THEN 'direct' WHEN th.status = 'ok' THEN 'two_hop' END AS source,
         CASE WHEN di.status = 'ok' AND th.status = 'ok' THEN
           2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(th.lat - di.lat) / 2), 2)
             + cos(radians(di.lat)) * cos(radians(th.lat)) * pow(sin(radians(th.lon - di.lon) / 2), 2)))) END AS distance_km
  FROM th JOIN di ON th.cep = di.cep
  WHERE th.cep IS NOT NULL
)
""")

PROVIDER_RECONCILIATION_SQL = _RECONCILED_CTE + "SELECT * FROM r"

COMBINED_PROJECT_COORDINATES_SQL = _RECONCILED_CTE + """
SELECT p.row_id, p.idUnico, r.lat, r.lon, r.source FROM investment_projects p LEFT JOIN r ON r.cep = p.cep
"""

GEOCODE_COVERAGE_SUMMARY_SQL = _RECONCILED_CTE + """
, c AS (SELECT cep, count(*) AS n FROM investment_projects WHERE cep IS NOT NULL GROUP BY cep),
s AS (
  SELECT 'two_hop' AS provider, two_hop_status AS status, cep FROM r
  UNION ALL SELECT 'direct', direct_status, cep FROM r
  UNION ALL SELECT 'combined', CASE WHEN two_hop_status = 'ok' OR direct_status = 'ok' THEN 'ok' ELSE direct_status END, cep FROM r
)
SELECT provider, status, count(*)::BIGINT AS keys, sum(n)::BIGINT AS projects, count(*) / (SELECT count(*) FROM c) AS share
FROM s JOIN c USING (cep) GROUP BY provider, status
"""

SHARED_POINTS_SQL = _ENTRIES_CTE + """
SELECT provider, lat, lon, list_sort(list_distinct(list(replace(postcode, '-', '')))) AS codes, count(*)::BIGINT AS entries
FROM e WHERE status = 'ok' GROUP BY provider, lat, lon HAVING count(DISTINCT replace(postcode, '-', '')) > 1
"""

INVESTMENT_BY_TOWN_SQL = (
    "WITH l AS (" + _LATEST_SQL.format(table="address_replies", key="postcode") + "), a AS ("
    + _ADDRESS_CLASSIFIED.format(source="l") + """),
t AS (SELECT postcode, CASE WHEN outcome = 'ok' THEN nullif(regexp_replace(b, '^[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F}\\x{85}\\pZ]+|[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F}\\x{85}\\pZ]+$', '', 'g'), '') END AS town FROM a)
SELECT t.town, count(*)::BIGINT AS rows, coalesce(round(sum(p.investment), 2), 0)::DECIMAL(38,2) AS total_investment
FROM investment_projects p LEFT JOIN t ON t.postcode = replace(p.cep, '-', '')
GROUP BY t.town
""")

POSTCODE_FORMAT_AUDIT_SQL = """
WITH f AS (
  SELECT cep, CASE WHEN cep IS NULL THEN 'null'
                   WHEN regexp_full_match(cep, '[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F}\\x{85}\\pZ]*') THEN 'blank'
                   WHEN regexp_full_match(cep, '[0-9]{5}-[0-9]{3}') THEN 'hyphenated'
                   WHEN regexp_full_match(cep, '[0-9]{8}') THEN 'plain' ELSE 'other' END AS form
  FROM investment_projects
)
SELECT form, count(*)::BIGINT AS rows,
       CASE WHEN form IN ('hyphenated', 'plain') THEN count(DISTINCT replace(cep, '-', '')) END::BIGINT AS distinct_codes
FROM f GROUP BY form
"""

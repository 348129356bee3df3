"""Postcode geocoding behind a persistent cache, as joins over reply logs.

Providers are not called here: their replies are tables (one row per request, with
status, time and body). Resolving a postcode is a lookup join against the cache,
then joins against the latest reply of each provider hop.

* ``two_hop``: postcode (hyphens removed) -> street and city -> address search;
  only ``ok`` and ``not_found`` results are cached.
* ``direct``: raw postcode -> GeoJSON point; every result but ``unresolved`` is
  cached (failures included).

Work is done once per distinct key; answers go back to project rows in one join on
the key. A few generic postcodes are shared by many projects, so that join is left
to adaptive execution, which broadcasts the key table when its measured size is
small and splits skewed partitions otherwise. Cache keys are raw text: a code with
and without its hyphen are different entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.postcode import eight_digit_code, without_hyphens
from ledgerlens.functions.replies import (
    ERROR,
    NOT_FOUND,
    OK,
    UNRESOLVED,
    address_outcome,
    address_query,
    feature_parts,
    json_text,
    place_parts,
)
from ledgerlens.functions.text import fold, strip_ws
from ledgerlens.schema import KEY, ROW_ID
from ledgerlens.session import materialize

TWO_HOP, DIRECT = "two_hop", "direct"


# ---------------------------------------------------------------- cache


def current_cache_entries(cache: DataFrame) -> DataFrame:
    """The entry that counts per (provider, raw postcode): entries are never
    refreshed, so the earliest (smallest batch, then time, then smallest lat with
    nulls last). A null status (imported entry) becomes ``ok`` when both numbers are
    present, else ``not_found``. ``stored`` counts all rows of the key."""
    order = F.struct(
        F.col("batch_id"), F.col("cached_at"), F.col("lat").isNull(), F.col("lat")
    )
    entry = F.struct("lat", "lon", "status", "batch_id", "cached_at")
    grouped = cache.groupBy("provider", "postcode").agg(
        F.min_by(entry, order).alias("_e"), F.count(F.lit(1)).alias("stored")
    )
    status = F.coalesce(
        F.col("_e.status"),
        F.when(F.col("_e.lat").isNotNull() & F.col("_e.lon").isNotNull(), F.lit(OK)).otherwise(
            F.lit(NOT_FOUND)
        ),
    )
    return grouped.select(
        "provider",
        "postcode",
        F.col("_e.lat").alias("lat"),
        F.col("_e.lon").alias("lon"),
        status.alias("status"),
        F.col("_e.batch_id").alias("batch_id"),
        F.col("_e.cached_at").cast("timestamp_ntz").alias("cached_at"),
        F.col("stored").cast("long"),
    )


def cache_misses(keys: DataFrame, key: str, cache: DataFrame, provider: str) -> DataFrame:
    """Distinct non-null keys with no cache row of the provider."""
    stored = cache.where(F.col("provider") == provider).select(F.col("postcode").alias(key))
    return (
        keys.where(F.col(key).isNotNull())
        .select(key)
        .distinct()
        .join(stored, key, "left_anti")
    )


def new_cache_entries(resolved: DataFrame, provider: str, cache_errors: bool) -> DataFrame:
    """Results of keys resolved from replies that belong in the cache:
    ``(provider, postcode, lat, lon, status)``; ``unresolved`` is never stored."""
    storable = [OK, NOT_FOUND] + ([ERROR] if cache_errors else [])
    return resolved.where(
        (~F.col("from_cache")) & F.col("status").isin(storable)
    ).select(
        F.lit(provider).alias("provider"),
        F.col("key").alias("postcode"),
        "lat",
        "lon",
        "status",
    )


def append_cache_entries(
    entries: DataFrame, cache: DataFrame, path: str, batch_id: int
) -> int:
    """Append entries for keys the cache does not hold yet, as one batch, to the
    cache folder ``path``. Existing entries are never refreshed and the folder is
    only ever appended to. Returns the number of entries written."""
    existing = cache.select("provider", "postcode").distinct()
    fresh = (
        entries.join(existing, ["provider", "postcode"], "left_anti")
        .dropDuplicates(["provider", "postcode"])
        .select(
            "provider",
            "postcode",
            F.col("lat").cast("double"),
            F.col("lon").cast("double"),
            "status",
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.localtimestamp().cast("timestamp_ntz").alias("cached_at"),
        )
    )
    fresh = fresh.transform(materialize)
    count = fresh.count()
    if count:
        fresh.write.mode("append").parquet(path)
    return count


# ---------------------------------------------------------------- replies


def latest_reply(replies: DataFrame, key: str) -> DataFrame:
    """Of several replies for one request key, the latest by ``fetched_at``, ties to
    the larger ``http_status``. Classify replies first, so the shuffle carries the
    extracted fields instead of raw bodies."""
    others = [c for c in replies.columns if c != key]
    return replies.groupBy(key).agg(
        F.max_by(F.struct(*others), F.struct("fetched_at", "http_status")).alias("_r")
    ).select(key, "_r.*")


def classify_addresses(addresses: DataFrame) -> DataFrame:
    """Each address reply as ``ok`` / ``not_found`` / ``error`` with street, city
    and the search text of the second hop (ok rows only)."""
    outcome = address_outcome(F.col("http_status"), F.col("body"))
    street = json_text(F.col("body"), "$.logradouro")
    city = json_text(F.col("body"), "$.localidade")
    return addresses.withColumn("outcome", outcome).select(
        "postcode",
        "fetched_at",
        "http_status",
        "outcome",
        F.when(F.col("outcome") == OK, street).alias("street"),
        F.when(F.col("outcome") == OK, city).alias("city"),
        F.when(F.col("outcome") == OK, address_query(street, city)).alias("query"),
        F.when(F.col("outcome") == OK, strip_ws(json_text(F.col("body"), "$.bairro"))).alias(
            "district"
        ),
        (F.coalesce(street, F.lit("")) == "").alias("street_missing"),
    )


def recovered_postcodes(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """The postcode of records without a usable one, by their written address:
    ``(row_id, idUnico, endereco, candidates, recovered_cep)``.

    An address matches where street and district are the same but for case, accents and
    spacing. One that several postcodes share gives their number and no postcode."""
    lost = df.where(eight_digit_code(F.col("cep")).isNull() & (strip_ws(F.col("endereco")) != ""))
    latest = latest_reply(classify_addresses(addresses.where(F.col("postcode").rlike("^[0-9]{8}$"))), "postcode")
    known = (
        latest.where((F.col("outcome") == OK) & (strip_ws(F.col("street")) != "") & (F.col("district") != ""))
        .groupBy(fold(F.concat_ws(", ", "street", "district")).alias("address"))
        .agg(F.count(F.lit(1)).alias("found"), F.min("postcode").alias("first"))
    )
    return (
        lost.select(ROW_ID, KEY, "endereco", fold(F.col("endereco")).alias("address"))
        .join(known, "address", "left")
        .select(
            ROW_ID,
            KEY,
            "endereco",
            F.coalesce("found", F.lit(0)).alias("candidates"),
            F.when(F.col("found") == 1, F.col("first")).alias("recovered_cep"),
        )
    )


def classify_features(features: DataFrame) -> DataFrame:
    outcome, lat, lon = feature_parts(F.col("http_status"), F.col("body"))
    return features.select(
        "postcode", "fetched_at", "http_status", outcome.alias("outcome"), lat.alias("lat"), lon.alias("lon")
    )


def classify_places(places: DataFrame) -> DataFrame:
    hits, outcome, lat, lon = place_parts(F.col("http_status"), F.col("body"))
    return places.select(
        "query", "fetched_at", "http_status", hits.alias("hits"), outcome.alias("outcome"), lat.alias("lat"), lon.alias("lon")
    )


# ---------------------------------------------------------------- resolution


def _answer(status: Column, lat: Column, lon: Column) -> list[Column]:
    keep = status == OK
    return [F.when(keep, lat).alias("lat"), F.when(keep, lon).alias("lon"), status.alias("status")]


def resolve_keys_two_hop(
    keys: DataFrame, cache: DataFrame, addresses: DataFrame, places: DataFrame
) -> DataFrame:
    """Per distinct non-null key ``(key, lat, lon, status, from_cache)`` through the
    cache, then the address reply for the key without hyphens, then the search reply
    for the address text."""
    entries = current_cache_entries(cache).where(F.col("provider") == TWO_HOP)
    distinct = keys.where(F.col("key").isNotNull()).select("key").distinct()
    looked = distinct.join(
        entries.select(F.col("postcode").alias("key"), "lat", "lon", "status"), "key", "left"
    )
    hits = looked.where(F.col("status").isNotNull()).select(
        "key", "lat", "lon", "status", F.lit(True).alias("from_cache")
    )
    misses = looked.where(F.col("status").isNull()).select("key")

    addr = latest_reply(classify_addresses(addresses), "postcode").select(
        F.col("postcode").alias("_req"), F.col("outcome").alias("_a_outcome"), "query"
    )
    place = latest_reply(classify_places(places), "query").select(
        "query", F.col("outcome").alias("_p_outcome"), F.col("lat").alias("_plat"), F.col("lon").alias("_plon")
    )
    walked = (
        misses.withColumn("_req", without_hyphens(F.col("key")))
        .join(addr, "_req", "left")
        .join(place, "query", "left")
    )
    status = (
        F.when(F.col("_a_outcome").isNull(), F.lit(UNRESOLVED))
        .when(F.col("_a_outcome") != OK, F.col("_a_outcome"))
        .when(F.col("_p_outcome").isNull(), F.lit(UNRESOLVED))
        .otherwise(F.col("_p_outcome"))
    )
    resolved = walked.select(
        "key", *_answer(status, F.col("_plat"), F.col("_plon")), F.lit(False).alias("from_cache")
    )
    return hits.unionByName(resolved)


def resolve_keys_direct(keys: DataFrame, cache: DataFrame, features: DataFrame) -> DataFrame:
    """Per distinct non-null raw key ``(key, lat, lon, status, from_cache)`` through
    the cache, then the latest GeoJSON reply for exactly that key."""
    entries = current_cache_entries(cache).where(F.col("provider") == DIRECT)
    distinct = keys.where(F.col("key").isNotNull()).select("key").distinct()
    looked = distinct.join(
        entries.select(F.col("postcode").alias("key"), "lat", "lon", "status"), "key", "left"
    )
    hits = looked.where(F.col("status").isNotNull()).select(
        "key", "lat", "lon", "status", F.lit(True).alias("from_cache")
    )
    misses = looked.where(F.col("status").isNull()).select("key")
    feat = latest_reply(classify_features(features), "postcode").select(
        F.col("postcode").alias("key"), F.col("outcome").alias("_f_outcome"), F.col("lat").alias("_flat"), F.col("lon").alias("_flon")
    )
    walked = misses.join(feat, "key", "left")
    status = F.coalesce(F.col("_f_outcome"), F.lit(UNRESOLVED))
    resolved = walked.select(
        "key", *_answer(status, F.col("_flat"), F.col("_flon")), F.lit(False).alias("from_cache")
    )
    return hits.unionByName(resolved)


def answer_rows(rows: DataFrame, key: str, resolved: DataFrame) -> DataFrame:
    """Give every row its key's answer; a null key, or one without any reply, is
    ``unresolved`` with null coordinates."""
    joined = rows.join(
        resolved.withColumnRenamed("key", key), key, "left"
    )
    return joined.withColumns(
        {
            "status": F.coalesce(F.col("status"), F.lit(UNRESOLVED)),
            "from_cache": F.coalesce(F.col("from_cache"), F.lit(False)),
        }
    )


def reconcile(two_hop: DataFrame, direct: DataFrame) -> DataFrame:
    """Per key: both statuses, one whole coordinate pair (direct first, then two-hop,
    never mixed) and the great-circle distance when both are ok."""
    from ledgerlens.functions.geo import haversine_km

    a = two_hop.select("key", F.col("status").alias("two_hop_status"), F.col("lat").alias("_tlat"), F.col("lon").alias("_tlon"))
    b = direct.select("key", F.col("status").alias("direct_status"), F.col("lat").alias("_dlat"), F.col("lon").alias("_dlon"))
    j = a.join(b, "key", "full_outer")
    d_ok = F.col("direct_status") == OK
    t_ok = F.col("two_hop_status") == OK
    return j.select(
        "key",
        F.coalesce("two_hop_status", F.lit(UNRESOLVED)).alias("two_hop_status"),
        F.coalesce("direct_status", F.lit(UNRESOLVED)).alias("direct_status"),
        F.when(d_ok, F.col("_dlat")).when(t_ok, F.col("_tlat")).alias("lat"),
        F.when(d_ok, F.col("_dlon")).when(t_ok, F.col("_tlon")).alias("lon"),
        F.when(d_ok, F.lit(DIRECT)).when(t_ok, F.lit(TWO_HOP)).alias("source"),
        F.when(d_ok & t_ok, haversine_km(F.col("_dlat"), F.col("_dlon"), F.col("_tlat"), F.col("_tlon"))).alias(
            "distance_km"
        ),
    )

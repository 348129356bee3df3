"""Geocoding through the cache and the providers' reply logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import replies
from ledgerlens.operators import geocode as geo
from ledgerlens.plans import geocoding
from ledgerlens.sources.tables import read_table

T0 = dt.datetime(2024, 9, 2, 10, 0, 0)
CACHE = "provider string, postcode string, lat double, lon double, status string, batch_id bigint, cached_at timestamp_ntz"
REPLY = "postcode string, http_status int, fetched_at timestamp_ntz, body string"
PLACE = "query string, http_status int, fetched_at timestamp_ntz, body string"


def _keys(spark, *keys):
    return spark.createDataFrame([(k,) for k in keys], "key string")


def test_two_hop_cases(spark):
    # Made-up provider replies for the test.
    cache = spark.createDataFrame([("two_hop", "11111-111", None, None, "not_found", 1, T0)], CACHE)
    addresses = spark.createDataFrame(
        [
            ("11111111", 200, T0, '{"logradouro": "Rua A", "localidade": "Cidade"}'),
            ("22222222", 200, T0, '{"logradouro": "Rua B", "localidade": "Cidade"}'),
            ("33333333", 200, T0, '{"erro": true}'),
            ("44444444", 200, T0, '{"erro": null}'),
            ("55555555", 200, T0, '{"logradouro": null, "localidade": "Vila Um"}'),
            ("66666666", 500, T0, "<html>down</html>"),
            ("77777777", 200, T0, '{"logradouro": "Rua C", "localidade": "Cidade"}'),
            ("88888888", 200, T0, '{"logradouro": "Rua D", "localidade": "Cidade"}'),
        ],
        REPLY,
    )
    places = spark.createDataFrame(
        [
            ("Rua A, Cidade, DF, Brazil", 200, T0, '[{"lat": "-15.0", "lon": "-47.0"}]'),
            ("Rua B, Cidade, DF, Brazil", 429, T0, "Too many requests"),
            ("Rua B, Cidade, DF, Brazil", 200, T0 + dt.timedelta(hours=1), '[{"lat": "-15.1", "lon": "-47.1"}, {"lat": "1", "lon": "1"}]'),
            (", Vila Um, DF, Brazil", 200, T0, "[]"),
            ("Rua C, Cidade, DF, Brazil", 200, T0, '[{"lat": "abc", "lon": "-47"}]'),
        ],
        PLACE,
    )
    keys = _keys(spark, "11111-111", "11111111", "22222-222", "22222222", "33333333", "44444444",
                 "55555555", "66666666", "77777777", "88888888", "99999999", None)
    got = {r["key"]: (r["status"], r["lat"], r["from_cache"]) for r in geo.resolve_keys_two_hop(keys, cache, addresses, places).collect()}
    assert got["11111-111"] == ("not_found", None, True)   # stored negative is a hit
    assert got["11111111"] == ("ok", -15.0, False)          # same code without hyphen: own key
    assert got["22222-222"] == ("ok", -15.1, False)         # hyphen removed for the request; first hit
    assert got["33333333"][0] == "not_found" and got["44444444"][0] == "not_found"
    assert got["55555555"][0] == "not_found"                # ', Vila Um, DF, Brazil' had no hits
    assert got["66666666"][0] == "error"
    assert got["77777777"][0] == "error"                    # lat not a number
    assert got["88888888"][0] == "unresolved"               # no search reply
    assert got["99999999"][0] == "unresolved"               # no address reply
    assert None not in got
    resolved = geo.resolve_keys_two_hop(keys, cache, addresses, places)
    stored = {r["postcode"]: r["status"] for r in geo.new_cache_entries(resolved, "two_hop", cache_errors=False).collect()}
    assert "66666666" not in stored and "88888888" not in stored and "11111-111" not in stored
    assert stored["33333333"] == "not_found" and stored["11111111"] == "ok"


def test_direct_cases_and_swap(spark):
    cache = spark.createDataFrame([], CACHE)
    features = spark.createDataFrame(
        [
            ("1", 200, T0, '{"features": [{"geometry": {"coordinates": [-47.9, -15.8]}}]}'),
            ("2", 200, T0, '{"features": []}'),
            ("3", 200, T0, '{"type": "FeatureCollection"}'),
            ("4", 500, T0, "Internal Server Error"),
            ("5", 200, T0, '{"features": [{"geometry": {"coordinates": [-47.9]}}]}'),
        ],
        REPLY,
    )
    got = {r["key"]: (r["status"], r["lat"], r["lon"]) for r in geo.resolve_keys_direct(_keys(spark, "1", "2", "3", "4", "5", "6"), cache, features).collect()}
    assert got["1"] == ("ok", -15.8, -47.9)
    assert got["2"][0] == got["3"][0] == "not_found"
    assert got["4"][0] == got["5"][0] == "error"
    assert got["6"][0] == "unresolved"
    resolved = geo.resolve_keys_direct(_keys(spark, "1", "2", "3", "4", "5", "6"), cache, features)
    stored = {r["postcode"] for r in geo.new_cache_entries(resolved, "direct", cache_errors=True).collect()}
    assert stored == {"1", "2", "3", "4", "5"}


def test_rows_share_their_key_answer(spark):
    cache = spark.createDataFrame([], CACHE)
    features = spark.createDataFrame([("7", 200, T0, '{"features": [{"geometry": {"coordinates": [1.0, 2.0]}}]}')], REPLY)
    rows = spark.createDataFrame([(1, "7"), (2, "7"), (3, "7"), (4, None)], "row_id bigint, cep string")
    resolved = geo.resolve_keys_direct(rows.select(F.col("cep").alias("key")), cache, features)
    out = {r["row_id"]: (r["status"], r["lat"]) for r in geo.answer_rows(rows, "cep", resolved).collect()}
    assert out == {1: ("ok", 2.0), 2: ("ok", 2.0), 3: ("ok", 2.0), 4: ("unresolved", None)}
    assert geo.new_cache_entries(resolved, "direct", True).count() == 1


def test_cache_append_then_rerun_answers_from_cache(spark, tmp_dir):
    path = f"{tmp_dir}/cache"
    spark.createDataFrame([("direct", "0", 1.0, 1.0, "ok", 1, T0)], CACHE).write.parquet(path)
    features = spark.createDataFrame(
        [("8", 200, T0, '{"features": [{"geometry": {"coordinates": [3.0, 4.0]}}]}'), ("9", 503, T0, "busy")], REPLY
    )
    keys = _keys(spark, "0", "8", "9")
    cache = spark.read.parquet(path)
    first = geo.resolve_keys_direct(keys, cache, features)
    assert geo.append_cache_entries(geo.new_cache_entries(first, "direct", True), cache, path, batch_id=2) == 2
    cache = spark.read.parquet(path)
    second = {r["key"]: r["from_cache"] for r in geo.resolve_keys_direct(keys, cache, features).collect()}
    assert second == {"0": True, "8": True, "9": True}
    again = geo.resolve_keys_direct(keys, cache, features)
    assert geo.append_cache_entries(geo.new_cache_entries(again, "direct", True), cache, path, batch_id=3) == 0
    assert spark.read.parquet(path).count() == 3


def test_counting_entry_is_the_earliest(spark):
    cache = spark.createDataFrame(
        [
            ("direct", "1", None, None, None, 5, T0),
            ("direct", "1", 1.0, 1.0, "ok", 7, T0),
            ("direct", "2", 2.0, 2.0, None, 1, T0),
        ],
        CACHE,
    )
    got = {r["postcode"]: (r["status"], r["batch_id"], r["stored"]) for r in geo.current_cache_entries(cache).collect()}
    assert got == {"1": ("not_found", 5, 2), "2": ("ok", 1, 1)}


def test_reconcile_never_mixes_pairs(spark):
    two = spark.createDataFrame([("a", 1.0, 1.0, "ok"), ("b", 2.0, 2.0, "ok"), ("c", None, None, "error")], "key string, lat double, lon double, status string")
    direct = spark.createDataFrame([("a", 1.0, 2.0, "ok"), ("b", None, None, "not_found"), ("c", None, None, "not_found")], "key string, lat double, lon double, status string")
    got = {r["key"]: (r["lat"], r["lon"], r["source"], r["distance_km"]) for r in geo.reconcile(two, direct).collect()}
    assert got["a"][:3] == (1.0, 2.0, "direct") and abs(got["a"][3] - 111.19) < 0.1
    assert got["b"] == (2.0, 2.0, "two_hop", None)
    assert got["c"] == (None, None, None, None)


def test_stale_negatives_are_found(spark, tmp_dir):
    from ledgerlens.plans import geocoding

    spark.createDataFrame(
        [("direct", "1", None, None, "not_found", 1, T0), ("direct", "2", None, None, "error", 1, T0),
         ("direct", "3", 5.0, 5.0, "ok", 1, T0), ("two_hop", "4", None, None, "not_found", 1, T0)],
        CACHE,
    ).write.parquet(f"{tmp_dir}/geocode_cache.parquet")
    spark.createDataFrame(
        [("1", 200, T0, '{"features": [{"geometry": {"coordinates": [1.0, 2.0]}}]}'),
         ("2", 200, T0, '{"features": []}'),
         ("3", 200, T0, '{"features": [{"geometry": {"coordinates": [9.0, 9.0]}}]}')],
        REPLY,
    ).write.parquet(f"{tmp_dir}/feature_replies.parquet")
    spark.createDataFrame([("4", 200, T0, '{"erro": true}')], REPLY).write.parquet(f"{tmp_dir}/address_replies.parquet")
    spark.createDataFrame([], PLACE).write.parquet(f"{tmp_dir}/place_replies.parquet")
    got = [(r["provider"], r["postcode"], r["cached_status"], r["lat"]) for r in geocoding.stale_cache_negatives(spark, tmp_dir).collect()]
    assert got == [("direct", "1", "not_found", 2.0)]


def test_cached_key_forms(spark, tmp_dir):
    from ledgerlens.plans import geocoding

    spark.createDataFrame(
        [("direct", "70000-001", 1.0, 1.0, "ok", 1, T0), ("direct", "70000001", 1.0, 2.0, "ok", 2, T0),
         ("direct", "70000-002", None, None, "not_found", 1, T0), ("direct", "70000002", 1.0, 1.0, "ok", 1, T0),
         ("two_hop", "70000-001", 1.0, 1.0, "ok", 1, T0)],
        CACHE,
    ).write.parquet(f"{tmp_dir}/geocode_cache.parquet")
    got = {r["code"]: (list(r["forms"]), r["same_status"], r["distance_km"]) for r in geocoding.cached_key_forms(spark, tmp_dir).collect()}
    assert set(got) == {"70000001", "70000002"}
    assert got["70000001"][0] == ["70000-001", "70000001"] and got["70000001"][1] is True
    assert abs(got["70000001"][2] - 111.18) < 0.1
    assert got["70000002"][1] is False and got["70000002"][2] is None


def test_page_gaps(spark, tmp_dir):
    from ledgerlens.plans import ingest

    rows = [(i, p, 100, "DF", T0, 200, "{}") for i, p in enumerate([0, 1, 1, 4, 6])]
    spark.createDataFrame(rows, "fetch_id bigint, page int, page_size int, uf string, fetched_at timestamp_ntz, http_status int, body string").write.parquet(f"{tmp_dir}/api_pages.parquet")
    assert sorted(r["page"] for r in ingest.page_gap_audit(spark, tmp_dir).collect()) == [2, 3, 5]


@pytest.mark.parametrize("job,cached", [("two_hop", {"ok", "not_found"}), ("direct", {"ok", "not_found", "error"})])
def test_new_results_are_cached_once(spark, sf001, tmp_dir, job, cached):
    from ledgerlens.plans import geocoding

    geocode = getattr(geocoding, f"geocode_postcodes_{job}")
    path = f"{tmp_dir}/cache"
    first = {r["row_id"]: r for r in geocode(spark, sf001, path).collect()}
    new = {r["cep"] for r in first.values() if not r["from_cache"] and r["status"] in cached}
    assert new
    again = {r["row_id"]: r for r in geocode(spark, sf001, path).collect()}
    entries = spark.read.parquet(path).collect()
    assert sorted(r["postcode"] for r in entries) == sorted(new)
    assert len({r["batch_id"] for r in entries}) == 1
    for row_id, row in again.items():
        before = first[row_id]
        assert (row["lat"], row["lon"], row["status"]) == (before["lat"], before["lon"], before["status"])
        assert row["from_cache"] == (before["from_cache"] or row["cep"] in new)


def test_rare_replies(spark):
    """Replies made up for the test: whole text must be JSON, and numbers must be numbers."""
    bodies = {"[]": "not_found", '{"a":1} junk': "error", '{"a":1}': "not_found", '{"features":null}': "not_found", "oops": "error", "": "error"}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = df.select("body", replies.feature_parts(F.lit(200), F.col("body"))[0]).collect()
    assert {r[0]: r[1] for r in got} == bodies
    values = {'"NaN"': None, '"1.5d"': None, '" -15.5 "': -15.5, "1e1": 10.0, '"7."': 7.0, "null": None, '"Infinity"': None}
    hits = spark.createDataFrame([(v, f'[{{"lat": {v}, "lon": 2}}]') for v in values], "v string, body string")
    got = {r[0]: (r[1], r[2]) for r in hits.select("v", *replies.place_parts(F.lit(200), F.col("body"))[1:3]).collect()}
    assert got == {v: ("error" if n is None else "ok", n) for v, n in values.items()}


def test_refreshed_cache_answers_the_next_run(spark, sf0001, tmp_dir):
    new = geocoding.refresh_geocode_cache(spark, sf0001, f"{tmp_dir}/cache").collect()
    cache = read_table(spark, sf0001, "geocode_cache")
    stored = {(r.provider, r.postcode) for r in cache.collect()}
    keys = [(r.provider, r.postcode) for r in new]
    assert new and len(keys) == len(set(keys)) and not stored & set(keys)
    assert {r.batch_id for r in new} == {cache.agg(F.max("batch_id")).first()[0] + 1}
    for provider, job in (("two_hop", geocoding.geocode_postcodes_two_hop), ("direct", geocoding.geocode_postcodes_direct)):
        savable = ("ok", "not_found", "error") if provider == "direct" else ("ok", "not_found")
        want = {(r.cep, r.lat, r.lon, r.status) for r in job(spark, sf0001).collect() if not r.from_cache and r.status in savable}
        assert {(r.postcode, r.lat, r.lon, r.status) for r in new if r.provider == provider} == want
    assert geocoding.refresh_geocode_cache(spark, sf0001, f"{tmp_dir}/cache").count() == 0

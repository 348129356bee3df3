"""Streaming jobs on small feeds built by the test: restart safety and late data."""

from __future__ import annotations

import datetime as dt
import json
import os

from ledgerlens.sources.tables import read_table, with_appended
from ledgerlens.streaming import jobs

T0 = dt.datetime(2024, 9, 2, 10, 0, 0)
PAGES = "fetch_id bigint, page int, page_size int, uf string, fetched_at timestamp_ntz, http_status int, body string"


def _write_batches(spark, folder, batches, schema):
    """Each non-empty batch becomes one more Parquet file with a later modification
    time; staging happens outside the streamed folder."""
    start = len(os.listdir(folder))
    for i, rows in enumerate(batches):
        if not rows:
            continue
        n = start + i
        stage = f"{folder}-stage-{n}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(stage)
        part = next(name for name in os.listdir(stage) if name.startswith("part-"))
        target = os.path.join(folder, f"part-{n:05d}.parquet")
        os.replace(os.path.join(stage, part), target)
        os.utime(target, (1_700_000_000 + n, 1_700_000_000 + n))


def _body(ids):
    return json.dumps({"content": [{"idUnico": i, "name": "Obra"} for i in ids]})


def test_landed_pages_keep_latest_version_and_restart(spark, tmp_dir):
    source, work = f"{tmp_dir}/source", f"{tmp_dir}/work"
    os.makedirs(source)
    schema = spark.createDataFrame([], PAGES).schema
    _write_batches(
        spark,
        source,
        [
            [(1, 0, 2, "DF", T0, 200, _body(["a", "b"])), (2, 1, 2, "DF", T0, 500, "oops")],
            [(3, 1, 2, "DF", T0 + dt.timedelta(hours=1), 200, _body(["c"])), (4, 0, 2, "DF", T0 + dt.timedelta(hours=2), 200, _body(["z"]))],
        ],
        schema,
    )
    first = jobs.run_landed_pages(spark, source, work, schema)
    assert sorted((r["page"], r["idUnico"]) for r in first.collect()) == [(0, "z"), (1, "c")]
    # A later copy identical to the first landing: no new body, but it is the latest.
    _write_batches(spark, source, [[], [], [(5, 0, 2, "DF", T0 + dt.timedelta(days=3), 200, _body(["a", "b"]))]], schema)
    again = jobs.run_landed_pages(spark, source, work, schema)
    assert sorted((r["page"], r["idUnico"]) for r in again.collect()) == [(0, "a"), (0, "b"), (1, "c")]
    assert spark.read.parquet(f"{work}/landing").count() == 3


def test_landed_bodies_are_looked_up_in_the_log(spark, tmp_dir, monkeypatch):
    source, work = f"{tmp_dir}/source", f"{tmp_dir}/work"
    os.makedirs(source)
    schema = spark.createDataFrame([], PAGES).schema
    hour = dt.timedelta(hours=1)
    _write_batches(spark, source, [[(i, 0, 2, "DF", T0 + i * hour, 200, _body(["ab"[i % 2]]))] for i in range(4)], schema)
    asked, path_exists = [], jobs.path_exists
    monkeypatch.setattr(jobs, "path_exists", lambda s, path: asked.append(path) or path_exists(s, path))
    found = jobs.run_landed_pages(spark, source, work, schema)
    assert [r["idUnico"] for r in found.collect()] == ["b"]
    assert spark.read.parquet(f"{work}/landing").count() == 2
    assert asked.count(f"{work}/landing") == 2  # by the first batch and for the result


def test_fetch_counts_include_late_rows_once(spark, tmp_dir):
    source, work = f"{tmp_dir}/source", f"{tmp_dir}/work"
    os.makedirs(source)
    schema = spark.createDataFrame([], PAGES).schema
    late = T0 - dt.timedelta(days=6)
    _write_batches(
        spark,
        source,
        [[(1, 0, 2, "DF", T0, 200, "{}"), (2, 1, 2, "DF", T0, 200, "{}")], [(3, 0, 2, "DF", late, 429, "x")]],
        schema,
    )
    jobs.run_fetch_status_counts(spark, source, work, schema)
    counts = jobs.run_fetch_status_counts(spark, source, work, schema)  # restart: nothing new
    got = sorted((r["window_start"], r["http_status"], r["attempts"], r["pages"]) for r in counts.collect())
    assert got == [(late.replace(minute=0), 429, 1, 1), (T0, 200, 2, 2)]


def test_cache_updates_are_cache_rows_and_survive_a_restart(spark, sf0001, tmp_dir):
    source, work = f"{tmp_dir}/source", f"{tmp_dir}/work"
    os.makedirs(source)
    schema = "postcode string, http_status int, fetched_at timestamp_ntz, body string"
    cache = read_table(spark, sf0001, "geocode_cache")

    def reply(code, hour, lat):
        return code, 200, T0 + dt.timedelta(hours=hour), json.dumps({"features": [{"geometry": {"coordinates": [1, lat]}}]})

    stored = cache.where("provider = 'direct'").first().postcode
    parsed = spark.createDataFrame([], schema).schema
    _write_batches(spark, source, [[reply("new-1", 0, 5), reply(stored, 0, 5)], [reply("new-1", 1, 6), reply("new-2", 1, 7)]], schema)
    jobs.run_geocode_cache_updates(spark, source, work, parsed, cache)
    _write_batches(spark, source, [[reply("new-2", 2, 8), reply("new-3", 2, 9)]], schema)
    again = jobs.run_geocode_cache_updates(spark, source, work, parsed, cache)
    assert sorted((r.postcode, r.lat) for r in again.collect()) == [("new-1", 5.0), ("new-2", 7.0), ("new-3", 9.0)]
    grown = with_appended(cache, f"{work}/updates")
    assert grown.columns == cache.columns and grown.count() == cache.count() + 3
    assert grown.where("postcode like 'new-%'").agg({"batch_id": "min"}).first()[0] > cache.agg({"batch_id": "max"}).first()[0]

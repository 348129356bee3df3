"""Listing pages: counting attempts, landing, unwrapping and page files."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from ledgerlens.sources.cache import read_cache_files

T0 = dt.datetime(2024, 9, 2, 10, 0, 0)
PAGES = "fetch_id bigint, page int, page_size int, uf string, fetched_at timestamp_ntz, http_status int, body string"


def _record(i, name="Obra", subtypes=None):
    return {"idUnico": f"{i}.53-00", "name": name, "investment": 10.5, "subTipos": subtypes, "tomadores": []}


def _body(records, indent=None):
    return json.dumps({"content": records, "pageable": {}, "last": False}, indent=indent)


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGES)


def test_cache_file_import(spark, tmp_dir):
    with open(f"{tmp_dir}/two_hop.json", "w") as fh:
        json.dump({"70000000": [-15.8, -47.9], "70000-001": [None, None]}, fh)
    with open(f"{tmp_dir}/direct.json", "w") as fh:
        json.dump({"70000000": [-15.7, -47.8]}, fh, indent=4)
    got = sorted((r["provider"], r["postcode"], r["status"], r["batch_id"]) for r in read_cache_files(spark, tmp_dir).collect())
    assert got == [("direct", "70000000", "ok", 0), ("two_hop", "70000-001", "not_found", 0), ("two_hop", "70000000", "ok", 0)]
    assert read_cache_files(spark, f"{tmp_dir}/missing").count() == 0


def test_ingest_matches_python_json(spark, sf001, tmp_dir):
    import pyarrow.parquet as pq

    from ledgerlens.plans import ingest

    fetched = pq.read_table(os.path.join(sf001, "api_pages.parquet")).to_pandas()
    latest = fetched.sort_values(["fetched_at", "fetch_id"]).groupby("page").tail(1)
    want = []
    for row in latest.itertuples():
        for pos, rec in enumerate(json.loads(row.body)["content"]):
            subtypes = rec.get("subTipos")
            want.append((row.page, pos, row.page * row.page_size + pos, rec.get("idUnico"), rec.get("name"),
                         rec.get("cep"), rec.get("investment"),
                         None if subtypes is None else tuple((s["id"], s["descricao"], s["idTipo"]) for s in subtypes)))
    got = [
        (r["page"], r["pos"], r["row_id"], r["idUnico"], r["name"], r["cep"], r["investment"],
         None if r["subTipos"] is None else tuple((s["id"], s["descricao"], s["idTipo"]) for s in r["subTipos"]))
        for r in ingest.ingest_listing_pages(spark, sf001, f"{tmp_dir}/landing").collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_new_records_match_python(spark, sf001, tmp_dir):
    import pyarrow.parquet as pq

    from ledgerlens.plans import ingest
    from ledgerlens.schema import RECORD_FIELDS

    def key(row):
        return tuple(
            tuple(tuple(sorted((e if isinstance(e, dict) else e.asDict()).items())) for e in v)
            if isinstance(v, (list, tuple)) or hasattr(v, "tolist") else v
            for v in (row[f] for f in RECORD_FIELDS)
        )

    stored = pq.read_table(os.path.join(sf001, "investment_projects.parquet")).to_pylist()
    stored_keys = {key(r) for r in stored}
    records = [r.asDict() for r in ingest.ingest_listing_pages(spark, sf001, f"{tmp_dir}/l1").collect()]
    want, seen = set(), set()
    for r in sorted(records, key=lambda r: (r["page"], r["pos"])):
        k = key(r)
        if k not in stored_keys and k not in seen:
            want.add((r["page"], r["pos"]))
        seen.add(k)
    got = {(r["page"], r["pos"]) for r in ingest.append_new_records(spark, sf001, f"{tmp_dir}/l2").collect()}
    assert got == want
    assert len(want) < len(records)


def test_new_records_are_appended_once(spark, sf0001, tmp_dir):
    from ledgerlens.plans import ingest
    from ledgerlens.sources.tables import projects

    stored = f"{tmp_dir}/stored"
    new = ingest.append_new_records(spark, sf0001, f"{tmp_dir}/landing", stored).count()
    top = max(r["row_id"] for r in projects(spark, sf0001).select("row_id").collect())
    assert new > 0
    for _ in range(2):
        ids = sorted(r["row_id"] for r in spark.read.parquet(stored).select("row_id").collect())
        assert ids == list(range(top + 1, top + 1 + new))
        assert ingest.append_new_records(spark, sf0001, f"{tmp_dir}/landing", stored).count() == 0

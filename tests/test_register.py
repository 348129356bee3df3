"""Keeping the register in line with downloads, and flows between bodies."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import spread, sync
from ledgerlens.operators.marks import marks_of, with_marked
from ledgerlens.plans import geocoding, register
from ledgerlens.schema import RECORD_DDL
from ledgerlens.sources.tables import projects, read_table, read_version, write_version


def test_second_synchronisation_reports_nothing(spark, odd, tmp_dir):
    first = register.sync_register(spark, odd, tmp_dir)
    assert first.count() > 0
    stored = read_version(spark, f"{tmp_dir}/register")
    assert stored.count() == stored.select("row_id").distinct().count()
    # Records that stay keep their row ids.
    before = {r.row_id: r for r in projects(spark, odd).collect()}
    kept = [r for r in stored.collect() if r.row_id in before]
    assert kept and all(r == before[r.row_id] for r in kept)
    assert register.sync_register(spark, odd, tmp_dir).count() == 0
    assert read_version(spark, f"{tmp_dir}/register").count() == stored.count()


def test_rows_outside_a_list_are_told_without_a_shuffle(spark):
    rows = spark.range(-2000, 2000).withColumn("hash", F.xxhash64("id"))
    listed = rows.where("id % 10 = 0").select("hash")
    got = with_marked(rows, F.col("hash"), marks_of(listed)).where("marked").select("id").collect()
    assert {r.id for r in got} >= set(range(-2000, 2000, 10)) and len(got) < 420
    assert with_marked(rows, F.col("hash"), marks_of(listed.limit(0))).where("marked").count() == 0


def test_only_rows_that_may_be_gone_are_shuffled(spark, sf0001, monkeypatch):
    old, new = projects(spark, sf0001), read_table(spark, sf0001, "redownloaded_projects")
    seen = []
    monkeypatch.setattr(sync, "with_marked", lambda *args: seen.append(with_marked(*args)) or seen[-1])
    kept = sync.synchronized(old, new).join(old.select("row_id"), "row_id", "left_semi").count()
    assert 0 < old.count() - kept <= seen[0].where("marked").count() < old.count() / 2


def test_swapped_tables_swap_the_report(spark, sf0001):
    old, new = projects(spark, sf0001), read_table(spark, sf0001, "redownloaded_projects")
    there = {r.idUnico: r for r in sync.register_changes(old, new).collect()}
    back = {r.idUnico: r for r in sync.register_changes(new, old).collect()}
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert there.keys() == back.keys()
    for key, r in there.items():
        b = back[key]
        assert (b.change, b.new_records, b.gone_records) == (turned[r.change], r.gone_records, r.new_records)
        assert b.changed_columns == r.changed_columns


def test_recombined_values_change_no_column(spark):
    def table(rows):
        fields = [f.split()[0] for f in RECORD_DDL.split(", ") if ":" not in f]
        rows = [{"row_id": i, **dict.fromkeys(fields), "idUnico": k, "name": n, "uf": u} for i, (k, n, u) in enumerate(rows)]
        return spark.createDataFrame(rows, "row_id long, " + RECORD_DDL)

    old = table([("a", "x", "1"), ("a", "y", "2"), (None, "n", None), ("gone", "g", "1")])
    new = table([("a", "x", "2"), ("a", "y", "1"), ("a", "y", "1"), (None, None, None), ("more", "m", "1")])
    got = {r[0]: tuple(r)[1:] for r in sync.register_changes(old, new).collect()}
    assert got == {
        "a": ("changed", 2, 2, 2, 2, []),
        None: ("changed", 1, 1, 1, 1, ["name"]),
        "gone": ("removed", 1, 0, 0, 1, None),
        "more": ("added", 0, 1, 1, 0, None),
    }
    assert sorted(r.row_id for r in sync.synchronized(old, new).collect()) == [4, 5, 6, 7]


def test_an_unfinished_version_is_not_read(spark, tmp_dir):
    assert read_version(spark, f"{tmp_dir}/t") is None
    write_version(spark.range(3), f"{tmp_dir}/t")
    os.makedirs(f"{tmp_dir}/t/version=1")
    assert read_version(spark, f"{tmp_dir}/t").count() == 3
    assert write_version(read_version(spark, f"{tmp_dir}/t").limit(1), f"{tmp_dir}/t").count() == 1
    assert read_version(spark, f"{tmp_dir}/t").count() == 1


def test_calendar_of_made_up_works(spark):
    rows = [("2024-01-31", "2024-01-31", "5"), ("2024-01-05", "2024-04-01", None), ("2024-04-09", "2024-05-01", "1.10"), ("2024-03-01", "2024-02-01", "9"), (None, "2024-02-01", "9")]
    works = spark.createDataFrame(rows, "s string, e string, i string").selectExpr("cast(s as date) planned_start", "cast(e as date) planned_end", "cast(i as decimal(18,2)) investment")
    got = [tuple(map(str, r)) for r in spread.monthly_load(works).orderBy("month").collect()]
    assert got == [
        ("2024-01-01", "2", "1", "2", "5.00"),
        ("2024-02-01", "0", "0", "1", "0.00"),
        ("2024-03-01", "0", "0", "1", "0.00"),
        ("2024-04-01", "1", "1", "2", "1.10"),
        ("2024-05-01", "0", "1", "1", "1.10"),
    ]
    assert spread.monthly_load(works.limit(0)).collect() == []


def test_outliers_do_not_depend_on_the_unit(spark, sf001):
    df = projects(spark, sf001).where("investment > 0").select("row_id", F.get("tipos", F.lit(0))["id"].alias("type"), "investment")
    flagged = [
        {(r.row_id, r.side) for r in spread.outliers(df.withColumn("x", F.log10(F.col("investment") * factor)), "x", "type").collect()}
        for factor in (1.0, 1000.0)
    ]
    assert flagged[0] == flagged[1] and flagged[0]


def test_published_download_accounts_for_every_record(spark, odd, tmp_dir):
    got = register.publish_download(spark, odd, tmp_dir).collect()
    pages = pq.read_table(f"{odd}/api_pages.parquet").to_pylist()
    latest = {}
    for page in sorted(pages, key=lambda p: (p["fetched_at"], p["fetch_id"])):
        try:
            content = json.loads(page["body"] or "null")["content"]
        except (ValueError, TypeError, KeyError):
            continue
        if page["http_status"] == 200 and isinstance(content, list):
            latest[page["page"]] = content
    seen, first = set(), {}
    for page in sorted(latest):
        for pos, record in enumerate(latest[page]):
            text = json.dumps({k: v for k, v in record.items() if v is not None}, sort_keys=True)
            if text not in seen:
                first[page, pos] = record
            seen.add(text)
    assert {(r.page, r.pos) for r in got} == first.keys()
    points = {r.cep: (r.lat, r.lon, r.source) for r in geocoding.provider_reconciliation(spark, odd).collect()}
    for r in got:
        record = first[r.page, r.pos]
        if r.rejected is None and record.get("cep") in points:
            assert (r.lat, r.lon, r.source) == points[record["cep"]]
        state = (record.get("uf") or "").strip().upper()
        want = "no_id" if not (record.get("idUnico") or "").strip() else "other_state" if state not in ("", "DF") else None
        assert r.rejected == want and (r.lat is None or want is None)
    # A rerun replaces both tables and adds nothing.
    assert set(register.publish_download(spark, odd, tmp_dir).collect()) == set(got)
    stored = [read_version(spark, f"{tmp_dir}/{t}").count() for t in ("published", "rejected")]
    assert stored == [sum(r.rejected is None for r in got), sum(r.rejected is not None for r in got)]

"""The paged listing data source with a file-backed transport, and the missing-value
and repeated-group operators."""

from __future__ import annotations

import json
import os

import pytest
from ledgerlens.operators.duplicates import mark_duplicate_groups
from ledgerlens.sources import listing


def _write_pages(folder, bodies, statuses=None):
    for page, records in bodies.items():
        with open(os.path.join(folder, f"page-{page}.json"), "w", encoding="utf-8") as fh:
            json.dump({"content": records, "last": False}, fh, ensure_ascii=True)
    for page, status in (statuses or {}).items():
        with open(os.path.join(folder, f"page-{page}.status"), "w") as fh:
            fh.write(str(status))


def _reader(spark, folder, pages_count):
    listing.register(spark)
    return (
        spark.read.format("listing_pages")
        .option("transport", "files")
        .option("url", folder)
        .option("pages", str(pages_count))
        .option("pageSize", "2")
        .option("partitions", "2")
        .load()
    )


def test_a_failed_page_fails_the_read(spark, tmp_dir):
    _write_pages(tmp_dir, {0: [], 1: []}, statuses={1: 429})
    with pytest.raises(Exception, match="status 429"):
        _reader(spark, tmp_dir, 2).collect()


def test_every_member_of_a_repeated_group_is_marked(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "a", 1), (4, None, None)], "row_id bigint, k string, v int")
    out = {r["row_id"]: r["in_repeated_group"] for r in mark_duplicate_groups(df, ["k", "v"]).collect()}
    assert out == {1: True, 2: True, 3: False, 4: False}


def test_download_lands_and_unwraps(spark, tmp_dir):
    import warnings

    from ledgerlens.plans import ingest

    source = os.path.join(tmp_dir, "service")
    os.makedirs(source)
    _write_pages(source, {0: [{"idUnico": "1"}, {"idUnico": "2"}], 1: [{"idUnico": "3"}]})
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        records = ingest.download_listing(spark, source, f"{tmp_dir}/landing", pages=2, page_size=2, transport="files")
    assert sorted((r["row_id"], r["idUnico"]) for r in records.collect()) == [(0, "1"), (1, "2"), (2, "3")]
    assert sorted(d for d in os.listdir(f"{tmp_dir}/landing") if d.startswith("page=")) == ["page=0", "page=1"]


def _write_listing(folder, count):
    os.makedirs(folder)
    for page in range(count):
        with open(os.path.join(folder, f"page-{page}.json"), "w", encoding="utf-8") as fh:
            json.dump({"content": [] if page == 3 else [{"idUnico": str(page)}], "last": page == count - 1}, fh)


def test_download_goes_on_to_the_last_page(spark, tmp_dir):
    from ledgerlens.plans import ingest

    for count in (230, 100, 7):  # a shorter listing leaves no records of the longer one
        _write_listing(f"{tmp_dir}/{count}", count)
        records = ingest.download_listing(spark, f"{tmp_dir}/{count}", f"{tmp_dir}/landing", page_size=1, transport="files")
        assert sorted(r["page"] for r in records.collect()) == [p for p in range(count) if p != 3]


def test_download_with_a_failed_page_lands_nothing(spark, tmp_dir):
    from ledgerlens.plans import ingest

    _write_listing(f"{tmp_dir}/service", 120)
    with open(f"{tmp_dir}/service/page-110.status", "w") as fh:
        fh.write("500")
    with pytest.raises(listing.ListingPageError, match="page 110: status 500"):
        ingest.download_listing(spark, f"{tmp_dir}/service", f"{tmp_dir}/landing", page_size=1, transport="files")
    assert not os.path.exists(f"{tmp_dir}/landing")

"""Jobs without reference SQL, checked against brute-force Python on the samples."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerlens.operators import duplicates as dup
from ledgerlens.plans import  duplicates

LISTS = ["tomadores", "executores", "repassadores", "eixos", "tipos", "subTipos", "fontesDeRecurso"]


def _projects(folder):
    return pq.read_table(os.path.join(folder, "investment_projects.parquet")).to_pylist()


def test_report_matches_python_rendering(spark, sf001):
    rows = _projects(sf001)
    flagged = {r["row_id"]: r["idUnico"] for r in duplicates.false_duplicate_rows(spark, sf001).collect()}
    first = {}
    for rid, key in flagged.items():
        if key is not None:
            first[key] = min(first.get(key, rid), rid)

    def js(value):
        return "null" if value is None else json.dumps(value, ensure_ascii=False, separators=(",", ":"))

    want = ["Report of Records with Differing List Values", "=" * 42, ""]
    for key in sorted(first, key=first.get):
        members = sorted((r for r in rows if r["idUnico"] == key), key=lambda r: r["row_id"])
        differing = [c for c in LISTS if len({js(r[c]) for r in members}) > 1]
        want += [f"idUnico: {key}", "Differing columns: " + ", ".join(differing), ""]
        for c in differing:
            want.append(f"{c}:")
            want += [f"  Row {r['row_id']}: {js(r[c])}" for r in members]
        want += ["", "=" * 50, ""]
    got = [r["line"] for r in sorted(duplicates.conflict_report_lines(spark, sf001).collect(), key=lambda r: r["line_no"])]
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_records_lose_no_element(spark, request, folder):
    rows = sorted(_projects(request.getfixturevalue(folder)), key=lambda r: r["row_id"])
    groups = defaultdict(list)
    for r in rows:
        groups[repr([v for c, v in r.items() if c != "row_id" and c not in LISTS])].append(r)
    want = {}
    for members in groups.values():
        merged = dict(members[0])
        for c in LISTS:
            found = {json.dumps(e): e for r in members for e in r[c] or []}
            merged[c] = list(found.values()) if any(r[c] is not None for r in members) else None
        want[merged["row_id"]] = merged | {"merged_rows": len(members)}
    once = duplicates.merge_false_duplicates(spark, request.getfixturevalue(folder))
    assert {r["row_id"]: r.asDict(recursive=True) for r in once.collect()} == want
    again = dup.merge_variants(once.drop("merged_rows"))
    assert {r["row_id"]: r.asDict(recursive=True) for r in again.collect()} == {k: r | {"merged_rows": 1} for k, r in want.items()}

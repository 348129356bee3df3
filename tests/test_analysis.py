"""Analysis jobs checked against brute-force computations on the sample tables."""

from __future__ import annotations

import math
import os
import re
import unicodedata

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.ordered import exact_quantiles, previous_in_group, running_before


def _fold(text):
    if text is None:
        return None
    s = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).lower()
    s = " ".join(s.split())
    return s or None


def _projects(folder):
    return pq.read_table(os.path.join(folder, "investment_projects.parquet")).to_pandas()


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_running_before_matches_cumsum(spark):
    df = spark.createDataFrame([(i, (i * 7) % 5) for i in range(200)], "k bigint, w bigint")
    got = {r["k"]: r["before"] for r in running_before(df, ["k"], weight=df["w"], num_partitions=7).collect()}
    want = np.concatenate([[0], np.cumsum([(i * 7) % 5 for i in range(200)])[:-1]])
    assert [got[i] for i in range(200)] == list(want)


def test_exact_quantiles_match_numpy(spark):
    values = [float(v) for v in np.random.default_rng(3).integers(0, 50, 301)] + [7.0] * 40
    groups = ["a" if i % 3 else None for i in range(len(values))]
    df = spark.createDataFrame(list(zip(groups, values)), "g string, x double")
    got = {(r["g"], r["q"]): r["quantile"] for r in exact_quantiles(df, "x", [0.1, 0.5, 0.9], ["g"]).collect()}
    for g in ("a", None):
        xs = np.array([v for v, gg in zip(values, groups) if gg == g])
        for q in (0.1, 0.5, 0.9):
            assert math.isclose(got[(g, q)], float(np.quantile(xs, q)), rel_tol=1e-12)


def test_previous_in_group_spans_ranges(spark):
    rows = [("hot", i, i % 3) for i in range(60)] + [("cold", i, 0) for i in range(5)]
    df = spark.createDataFrame(rows, "key string, t bigint, v bigint")
    out = previous_in_group(df, "key", ["t"], ["v"], num_partitions=6).collect()
    got = {(r["key"], r["t"]): (r["has_prev"], r["prev_v"]) for r in out}
    for key, t, _ in rows:
        if t == 0:
            assert got[(key, t)] == (False, None)
        else:
            prev_v = (t - 1) % 3 if key == "hot" else 0
            assert got[(key, t)] == (True, prev_v)


def test_connected_components_match_union_find(spark):
    memberships = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (6, "d"), (3, "e"), (7, None)]
    nodes = spark.createDataFrame([(n,) for n in range(1, 9)], "node bigint")
    got = {r["node"]: r["component"] for r in connected_components(nodes, spark.createDataFrame(memberships, "node bigint, key string")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}


def _word_set(text):
    f = _fold(text)
    if f is None:
        return frozenset()
    f = re.sub(r"[^\w\s]", "", f)
    return frozenset(w for w in f.split(" ") if w)


def test_subtype_reassignments_on_odd_rows(spark):
    from ledgerlens.operators.history import subtype_reassignments

    schema = "idUnico string, row_id bigint, dataCadastro string, subTipos array<struct<id:bigint,descricao:string,idTipo:bigint>>"
    rows = [
        # a: parent 1, then the same subtype listed twice (parents 1 and 2), then an
        # unparsable time (ordered last) back to parent 1 alone.
        ("a", 1, "2020-01-01T00:00:00", [(10, "Obra", 1)]),
        ("a", 2, "2020-02-01T00:00:00", [(10, "Obra", 2), (10, "Obra", 1)]),
        ("a", 3, "not a time", [(10, "Obra", 1)]),
        # a: a record without the subtype does not break the chain of those with it.
        ("a", 4, "2020-01-15T00:00:00", [(11, "Outra", 5)]),
        ("a", 5, "2020-01-20T00:00:00", None),
        # b: a null parent is a value of its own; a null element is a subtype with null id.
        ("b", 6, "2021-01-01T00:00:00", [(20, "X", None), None]),
        ("b", 7, "2021-01-02T00:00:00", [(20, "X", 3), None]),
        ("b", 8, "2021-01-03T00:00:00", [(20, "X", 3), (None, None, 4)]),
        # same id, different description: a different subtype.
        ("b", 9, "2021-01-04T00:00:00", [(20, "Y", 9)]),
        # null key: never paired.
        (None, 10, "2020-01-01T00:00:00", [(10, "Obra", 7)]),
        (None, 11, "2020-01-02T00:00:00", [(10, "Obra", 8)]),
    ]
    got = {
        (r["key"], r["subtype_id"], r["subtype_description"], r["from_row_id"], r["to_row_id"],
         tuple(r["from_parent_types"]), tuple(r["to_parent_types"]))
        for r in subtype_reassignments(spark.createDataFrame(rows, schema)).collect()
    }
    assert got == {
        ("a", 10, "Obra", 1, 2, (1,), (1, 2)),
        ("a", 10, "Obra", 2, 3, (1, 2), (1,)),
        ("b", 20, "X", 6, 7, (None,), (3,)),
        ("b", None, None, 7, 8, (None,), (4,)),
    }

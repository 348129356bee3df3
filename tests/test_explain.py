"""Associations, distinctive words, the fit of investment, periods of works and postcodes
found by address, on small rows made for the test."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import explain, geocode, spread
from ledgerlens.plans import register

FIT = "size double, years double, natureza string, axis long"


def fit(spark, rows):
    return {r.term: (r.estimate, r.std_error) for r in explain.drivers(spark.createDataFrame(rows, FIT)).collect()}


def test_fit_equals_least_squares_on_all_rows(spark):
    rng = random.Random(4)
    kinds, axes = ["b", "a", "b", "c"], [7, 7, 10, 2]
    rows = [(rng.gauss(6, 1), rng.randrange(4000) / 365, rng.choice(kinds), rng.choice(axes)) for _ in range(400)]
    terms = ["constant", "years", "natureza=a", "natureza=c", "axis=2", "axis=10"]
    x = np.array([[1, y, k == "a", k == "c", a == 2, a == 10] for _, y, k, a in rows], float)
    size = np.array([r[0] for r in rows])
    want, rss, *_ = np.linalg.lstsq(x, size, rcond=None)
    errors = np.sqrt(rss[0] / (len(rows) - 6) * np.diag(np.linalg.inv(x.T @ x)))
    got = fit(spark, rows)
    assert sorted(got) == sorted(terms)
    for term, estimate, error in zip(terms, want, errors):
        assert got[term] == pytest.approx((estimate, error), abs=1e-9)
    tenfold = fit(spark, [(s + 1, *rest) for s, *rest in rows])
    for term in terms:
        assert tenfold[term][0] - got[term][0] == pytest.approx(float(term == "constant"), abs=1e-8)


def test_dependent_terms_stay_out_of_the_fit(spark):
    rows = [(1.0, 0.0, "a", 1), (2.0, 0.0, "a", 1), (4.0, 0.0, "b", 2)]
    got = fit(spark, rows)
    assert got["years"] == (None, None) and got["axis=2"] == (None, None)
    assert got["constant"][0] == pytest.approx(1.5) and got["natureza=b"][0] == pytest.approx(2.5)
    assert fit(spark, [(1.0, 0.0, "a", 1)]) == {"constant": (1.0, None), "years": (None, None)}
    assert fit(spark, []) == {}


def test_associations_of_equal_and_of_missing_attributes(spark):
    rows = [("x", 1, None, "k"), ("y", 2, None, "k"), ("z", 2, None, "k"), (None, 2, None, "k")] * 3
    df = spark.createDataFrame(rows, "a string, b long, c string, d string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in explain.associations(df, ["a", "b", "c", "d"]).collect()}
    assert len(got) == 6
    assert got["a", "b"] == (9, 3, 2, pytest.approx(9.0), pytest.approx(1.0))
    assert got["a", "c"] == (0, 0, 0, None, None)
    assert got["b", "d"] == (12, 2, 1, None, None)


def test_distinctive_words_ignore_repeats_case_and_accents(spark):
    rows = [("Escola escola ESCÓLA", [1]), ("escola", [1, 1, None]), ("ponte", [2]), ("ponte nova", [2]), ("escola", None), (None, [2])]
    df = spark.createDataFrame(rows, "name string, axes array<long>")
    got = {(r["group"], r["word"]): r for r in explain.distinctive_words(df, ["name"], "axes").collect()}
    assert set(got) == {(1, "escola"), (2, "ponte"), (2, "nova")}
    r = got[1, "escola"]
    assert (r["rank"], r.with_word, r.group_rows, r.others_with_word, r.other_rows) == (1, 2, 2, 0, 3)
    assert r.score == pytest.approx(2 * (2 * math.log(5 / 2) + 3 * math.log(5 / 3)))


def test_work_periods_equal_day_by_day_counts(spark):
    rng, first = random.Random(5), date(2024, 1, 1)
    works = [(rng.choice("pqr"), s := rng.randrange(120), s + rng.randrange(-1, 9), rng.choice([None, 5])) for _ in range(60)]
    day = lambda n: first + timedelta(days=n)
    rows = [(c, day(s), day(e), None if m is None else Decimal(m)) for c, s, e, m in works] + [(None, first, first, None), ("p", None, first, None)]
    df = spark.createDataFrame(rows, "cep string, planned_start date, planned_end date, investment decimal(18,2)")
    want = set()
    for cep in "pqr":
        own = [w for w in works if w[0] == cep and w[1] <= w[2]]
        busy = {d: n for d in range(140) if (n := sum(s <= d <= e for _, s, e, _ in own))}
        going_on = {d for d in busy if any(s <= d < e for _, s, e, _ in own)}
        for start in (d for d in busy if d - 1 not in going_on):
            end = next(d for d in range(start, 140) if d not in going_on)
            inside = [w for w in own if start <= w[1] <= end]
            most = max(busy[d] for d in range(start, end + 1))
            want.add((cep, day(start), day(end), len(inside), most, Decimal(sum(w[3] or 0 for w in inside))))
    assert {tuple(r) for r in spread.work_periods(df).collect()} == want


def test_postcode_found_by_address_unless_ambiguous(spark):
    def reply(postcode, street, district, status=200, day=1):
        return postcode, status, f"2024-01-0{day} 00:00:00", f'{{"logradouro": "{street}", "bairro": "{district}", "localidade": "X"}}'

    replies = spark.createDataFrame(
        [reply("70000001", "Rua Água", "Centro"), reply("70000002", "Rua B", "Sul"), reply("70000003", "rua b", "SUL "),
         reply("70000004", "Rua C", "Sul"), reply("70000004", "Rua C", "Sul", 500, 2), reply("7000-005", "Rua D", "Sul"),
         reply("70000006", " ", "Sul")],
        "postcode string, http_status int, fetched_at string, body string",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    addresses = ["RUA  AGUA, centro", "Rua B, Sul", "Rua C, Sul", "Rua D, Sul", ", Sul", " ", None]
    rows = [(i, "k", a, None) for i, a in enumerate(addresses)] + [(9, "k", "Rua B, Sul", "70123-456")]
    df = spark.createDataFrame(rows, "row_id long, idUnico string, endereco string, cep string")
    got = {r.row_id: (r.candidates, r.recovered_cep) for r in geocode.recovered_postcodes(df, replies).collect()}
    assert got == {0: (1, "70000001"), 1: (2, None), 2: (0, None), 3: (0, None), 4: (0, None)}


def test_fit_of_the_register_has_a_row_per_term(spark, sf0001):
    terms = [r.term for r in register.investment_drivers(spark, sf0001).collect()]
    assert terms[:2] == ["constant", "years"] and len(terms) == len(set(terms)) > 4

"""Properties of the duplicate operators and the funding-gap check on random small
tables with nulls, NaN, repeats and empty lists."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import duplicates as dup
from tests.conftest import rows_of

SCHEMA = "row_id bigint, idUnico string, name string, subTipos array<int>"
LISTS = ["subTipos"]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", None]),
        st.sampled_from(["x", "y", None]),
        st.one_of(st.none(), st.lists(st.sampled_from([1, 2]), max_size=2)),
    ),
    min_size=0,
    max_size=14,
)

PROFILE = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _table(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)


@PROFILE
@given(rows_strategy)
def test_surplus_laws(spark, rows):
    df = _table(spark, rows)
    counts = dup.count_duplicates(df, LISTS).first()
    assert counts["full_surplus"] <= counts["scalar_surplus"] <= max(counts["rows"] - 1, 0)
    marks = dup.mark_repeats(df, LISTS).collect()
    assert sum(r["scalar_repeat"] for r in marks) == counts["scalar_surplus"]
    assert sum(r["full_repeat"] for r in marks) == counts["full_surplus"]
    assert all(r["scalar_repeat"] or not r["full_repeat"] for r in marks)


@PROFILE
@given(rows_strategy)
def test_deduplicate_is_idempotent_and_keeps_false_duplicates(spark, rows):
    df = _table(spark, rows)
    once = dup.deduplicate(df, LISTS)
    assert rows_of(dup.deduplicate(once, LISTS).collect()) == rows_of(once.collect())
    flagged = {r["row_id"] for r in dup.false_duplicate_rows(df, LISTS).collect()}
    kept = {r["row_id"] for r in once.collect()}
    assert flagged <= kept


@PROFILE
@given(rows_strategy)
def test_repartitioning_changes_nothing(spark, rows):
    df = _table(spark, rows)
    spread = df.repartition(5)
    assert rows_of(dup.false_duplicate_rows(df, LISTS).collect()) == rows_of(dup.false_duplicate_rows(spread, LISTS).collect())
    assert rows_of(dup.flagged_keys(df, LISTS).collect()) == rows_of(dup.flagged_keys(spread, LISTS).collect())


@PROFILE
@given(rows_strategy)
def test_false_duplicates_match_definition(spark, rows):
    df = _table(spark, rows)
    keys = [(r[0], r[1]) for r in rows]
    full = [(r[0], r[1], None if r[2] is None else tuple(r[2])) for r in rows]
    want = {i for i in range(len(rows)) if keys.count(keys[i]) > 1 and full.count(full[i]) == 1}
    assert {r["row_id"] for r in dup.false_duplicate_rows(df, LISTS).collect()} == want


funding_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 10.0, 99.99, 100.0])),
        st.one_of(
            st.none(),
            st.lists(
                st.one_of(st.none(), st.tuples(st.just("Federal"), st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 0.01, 40.0, 60.0, 99.99])))),
                max_size=3,
            ),
        ),
    ),
    max_size=12,
)


@PROFILE
@given(funding_strategy)
def test_funding_gaps_equal_python(spark, rows):
    import math

    from ledgerlens.operators.quality import funding_investment_gaps

    schema = "row_id bigint, idUnico string, investment double, fontesDeRecurso array<struct<origin:string,amount:double>>"
    df = spark.createDataFrame([(i, "k", inv, src) for i, (inv, src) in enumerate(rows)], schema)
    want = set()
    for i, (inv, src) in enumerate(rows):
        amounts = [e[1] for e in src or [] if e is not None and e[1] is not None and not math.isnan(e[1])]
        if inv is None or math.isnan(inv) or not amounts:
            continue
        total = 0.0
        for a in amounts:
            total += a
        if abs(total - inv) > 0.005:
            want.add((i, total, len(amounts), "over" if total > inv else "under"))
    got = {(r["row_id"], r["funded_total"], r["sources"], r["direction"]) for r in funding_investment_gaps(df).collect()}
    assert got == want

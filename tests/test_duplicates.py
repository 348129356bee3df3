"""Duplicate rules on a small table that covers each edge case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import duplicates as dup

SCHEMA = "row_id bigint, idUnico string, name string, subTipos array<int>, executores array<int>"
SUB = {
    0: [1], 1: [1],            # exact copies
    2: [1], 3: [2],            # plain false duplicate
    4: [1], 5: [1], 6: [2],    # only the lone variant is flagged
    7: [1], 8: [1], 9: [2], 10: [2],  # every variant has a copy
    11: [1, 2], 12: [2, 1],    # order matters
    13: [], 14: None,          # empty is not null
    15: [1], 16: [2],          # same key, different scalars
    17: [1],                   # reported under B, not flagged
    18: [1], 19: [2],          # null key
    20: [1],                   # unique row
}
KEYS = {0: "A", 1: "A", 2: "B", 3: "B", 4: "C", 5: "C", 6: "C", 7: "D", 8: "D", 9: "D", 10: "D",
        11: "E", 12: "E", 13: "F", 14: "F", 15: "G", 16: "G", 17: "B", 18: None, 19: None, 20: "H"}
NAMES = {0: "a", 1: "a", 2: "b", 3: "b", 4: "c", 5: "c", 6: "c", 7: "d", 8: "d", 9: "d", 10: "d",
         11: "e", 12: "e", 13: None, 14: None, 15: "g", 16: "g2", 17: "b2", 18: "h", 19: "h", 20: "i"}


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, KEYS[i], NAMES[i], SUB[i], [8] if i == 17 else [9]) for i in range(21)]
    return spark.createDataFrame(rows, SCHEMA)


LISTS = ["executores", "subTipos"]


def test_counts(table):
    row = dup.count_duplicates(table, LISTS).first()
    assert (row["rows"], row["scalar_surplus"], row["full_surplus"]) == (21, 10, 4)


def test_flagged_rows(table):
    flagged = {r["row_id"] for r in dup.false_duplicate_rows(table, LISTS).collect()}
    assert flagged == {2, 3, 6, 11, 12, 13, 14, 18, 19}


def test_flagged_keys(table):
    keys = {r["key"]: (r["flagged_rows"], r["first_row_id"], r["key_rows"]) for r in dup.flagged_keys(table, LISTS).collect()}
    assert keys == {"B": (2, 2, 3), "C": (1, 6, 3), "E": (2, 11, 2), "F": (2, 13, 2), None: (2, 18, 0)}


def test_differing_columns_and_values(table):
    diff = {(r["key"], r["column_name"]) for r in dup.differing_list_columns(table, LISTS).collect()}
    assert diff == {("B", "subTipos"), ("C", "subTipos"), ("E", "subTipos"), ("F", "subTipos"), ("B", "executores")}
    assert dup.conflict_values(table, LISTS).count() == 13


def test_rows_of_flagged_keys_include_unflagged(table):
    rows = {r["row_id"]: r["flagged"] for r in dup.rows_of_flagged_keys(table, LISTS).collect()}
    assert rows[17] is False and rows[2] is True
    assert 18 not in rows and 19 not in rows


def test_marks_agree_with_counts(table):
    marks = dup.mark_repeats(table, LISTS).agg(
        F.sum(F.col("scalar_repeat").cast("int")).alias("s"), F.sum(F.col("full_repeat").cast("int")).alias("f")
    ).first()
    assert (marks["s"], marks["f"]) == (10, 4)


def test_deduplicate_is_idempotent(table):
    once = dup.deduplicate(table, LISTS)
    twice = dup.deduplicate(once, LISTS)
    assert once.count() == 17 == twice.count()


def test_repeats_within_a_list(spark):
    df = spark.createDataFrame([(1, [1]), (2, [1, 1]), (3, []), (4, None)], "row_id bigint, subTipos array<int>")
    rows = dup.repeated_list_elements(df, ["subTipos"]).collect()
    assert [(r["row_id"], r["size"], r["distinct_elements"]) for r in rows] == [(2, 2, 1)]


def test_empty_table_and_no_lists(spark):
    empty = spark.createDataFrame([], SCHEMA)
    row = dup.count_duplicates(empty, LISTS).first()
    assert (row["rows"], row["scalar_surplus"], row["full_surplus"]) == (0, 0, 0)
    flat = spark.createDataFrame([(1, "a"), (2, "a")], "row_id bigint, idUnico string")
    assert dup.count_duplicates(flat, []).first()["full_surplus"] == 1
    assert dup.false_duplicate_rows(flat, []).count() == 0


def test_report_layout(table):
    lines = [r["line"] for r in dup.conflict_report_lines(table, LISTS).orderBy("line_no").collect()]
    assert lines[:3] == ["Report of Records with Differing List Values", "=" * 42, ""]
    assert lines[3:18] == [
        "idUnico: B",
        "Differing columns: executores, subTipos",
        "",
        "executores:",
        "  Row 2: [9]",
        "  Row 3: [9]",
        "  Row 17: [8]",
        "subTipos:",
        "  Row 2: [1]",
        "  Row 3: [2]",
        "  Row 17: [1]",
        "",
        "=" * 50,
        "",
        "idUnico: C",
    ]
    assert lines.count("=" * 50) == 5
    without_key = lines.index("idUnico: null")
    assert lines[without_key:] == ["idUnico: null", "Differing columns: ", "", "", "=" * 50, ""]
    assert lines[-3:] == ["", "=" * 50, ""]
    numbers = [r["line_no"] for r in dup.conflict_report_lines(table, LISTS).collect()]
    assert sorted(numbers) == list(range(1, len(numbers) + 1))


def test_conflict_values(spark, table):
    got = {(r.key, r.column_name, r.row_id): r.value_json for r in dup.conflict_values(table, LISTS).collect()}
    assert got["F", "subTipos", 13] == "[]" and got["F", "subTipos", 14] is None
    assert None not in {key for key, _, _ in got}
    amounts = [1e16, 1.5e-5, 12802173.03, 5e6, -2.5e20, 0.1]
    json = spark.createDataFrame([([("e10 \"1e5", a) for a in amounts],)], "x array<struct<o: string, amount: double>>").select(dup.plain_json(F.to_json("x")))
    plain = ["10000000000000000.0", "0.000015", "12802173.03", "5000000.0", "-250000000000000000000.0", "0.1"]
    assert json.first()[0] == "[" + ",".join(f'{{"o":"e10 \\"1e5","amount":{a}}}' for a in plain) + "]"


def test_variant_groups(table):
    got = {r["idUnico"]: (r["first_row_id"], r["rows"], r["variants"], r["lone_variants"]) for r in dup.variant_groups(table, LISTS).collect()}
    assert got == {"B": (2, 2, 2, 2), "C": (4, 3, 2, 1), "D": (7, 4, 2, 0), "E": (11, 2, 2, 2), "F": (13, 2, 2, 2), None: (18, 2, 2, 2)}

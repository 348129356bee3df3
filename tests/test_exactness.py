"""Totals, list columns, page bodies and text forms that once lost or merged data."""

from pyspark.sql import functions as F

from ledgerlens.functions.parsing import cents_total
from ledgerlens.functions.postcode import eight_digit_code, postcode_form
from ledgerlens.functions.text import strip_accents
from ledgerlens.operators.duplicates import count_duplicates, false_duplicate_summary


def test_totals_are_exact(spark):
    amounts = spark.range(20_000_000).select((F.lit(12345678.91) + F.col("id") % 7).alias("v"))
    total = amounts.agg(cents_total(F.col("v"))).first()[0]
    assert total * 100 == 20_000_000 * 1234567891 + sum(i % 7 for i in range(20_000_000 % 7)) * 100 + 20_000_000 // 7 * 2100


def test_every_list_column_counts(spark):
    rows = [(1, "a", [1]), (2, "a", [2]), (3, "b", [1])]
    df = spark.createDataFrame(rows, "row_id long, idUnico string, extra array<int>")
    assert tuple(count_duplicates(df).first()) == (3, 1, 0)
    assert tuple(false_duplicate_summary(df).first()) == (2, 1)


def test_final_line_break_is_no_postcode(spark):
    row = spark.createDataFrame([("70123456\n", "が", "が")], "c string, a string, b string")
    got = row.select(eight_digit_code(F.col("c")), postcode_form(F.col("c")), strip_accents(F.col("a")), strip_accents(F.col("b"))).first()
    assert got[0] is None and got[1] == "other" and got[2] == got[3]

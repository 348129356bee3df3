"""Postal-code expressions. Cache and request keys are raw text: a code with and
without its hyphen are different keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import is_blank


def without_hyphens(col: Column) -> Column:
    """The request form of the address service: every '-' removed, nothing else."""
    return F.replace(col, F.lit("-"), F.lit(""))


def eight_digit_code(col: Column) -> Column:
    """'-' and '.' removed; kept only when exactly eight digits remain."""
    digits = F.regexp_replace(col, r"[-.]", "")
    return F.when(digits.rlike(r"^[0-9]{8}\z"), digits)


def postcode_form(col: Column) -> Column:
    """How a postcode is written: null, blank, hyphenated, plain or other."""
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(is_blank(col), F.lit("blank"))
        .when(col.rlike(r"^[0-9]{5}-[0-9]{3}\z"), F.lit("hyphenated"))
        .when(col.rlike(r"^[0-9]{8}\z"), F.lit("plain"))
        .otherwise(F.lit("other"))
    )

"""Typing of raw text fields: dates, timestamps, whole numbers and money.

A bad value gives null and never raises, also under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import ASCII_WHITESPACE, strip_ws


def flexible_date(col: Column) -> Column:
    """Dates written ``yyyy-MM-dd``, ``yyyy-MM-ddTHH:mm:ss`` or ``dd/MM/yyyy``."""
    return (
        F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col, "yyyy-MM-dd"))
        .when(
            col.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
            F.when(
                F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull(),
                F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"),
            ),
        )
        .when(col.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(col, "dd/MM/yyyy"))
    )


def iso_timestamp(col: Column) -> Column:
    """ISO date-time with optional fraction of a second, as TIMESTAMP_NTZ."""
    return F.when(
        col.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"),
        col.try_cast("timestamp_ntz"),
    )


def digits_only_count(col: Column) -> Column:
    """Whole counts written with digits only, Unicode whitespace trimmed; else null."""
    trimmed = strip_ws(col)
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("bigint"))


def strict_long(col: Column) -> Column:
    """Optional sign and digits within 64-bit range, ASCII whitespace trimmed."""
    trimmed = F.regexp_replace(col, f"^{ASCII_WHITESPACE}+|{ASCII_WHITESPACE}+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def money(col: Column) -> Column:
    """Amount in cents precision; negatives are not amounts."""
    return F.when(col >= 0, col.try_cast("decimal(18,2)"))


def cents_total(col: Column) -> Column:
    """Sum of non-null amounts rounded to cents, 0 when none. Decimals add up exactly in
    any order and number; sums of floating-point numbers drift."""
    return F.coalesce(F.round(F.sum(col.try_cast("decimal(28,6)")), 2).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))


def date_diff_days(end: Column, start: Column) -> Column:
    return F.datediff(end, start).cast("int")

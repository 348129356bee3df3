"""Text expressions: whitespace, blanks, accents and case.

Everything here is a native Spark expression except :func:`nfc`, which needs
Unicode composition that Spark SQL does not offer and runs as an Arrow-batched
pandas UDF.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Java regex class equal to Python's str.isspace(): ASCII controls that count as
# spacing, the C1 next-line character and every Unicode separator (Z*).
WHITESPACE = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
BLANK_PATTERN = f"^{WHITESPACE}*$"
ASCII_WHITESPACE = r"[ \t\n\r\f\x{0B}]"


def _decomposition_table() -> tuple[str, str]:
    """Precomposed characters and the single character that canonical decomposition
    leaves once marks are dropped, for all of Unicode (derived from Python's data). Only
    Hangul syllables leave more than one; see :func:`_hangul_letters`."""
    src, dst = [], []
    for code in range(0x80, 0x110000):
        parts = unicodedata.normalize("NFD", chr(code))
        base = "".join(c for c in parts if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != chr(code):
            src.append(chr(code))
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _decomposition_table()


@functools.lru_cache(maxsize=1)
def nfc_sensitive_class() -> str:
    """A Java regex class matching every character that can make NFC change a
    string: combining marks, Hangul conjoining jamo, and the code points that NFC
    maps to another character on their own (derived from Python's Unicode data)."""
    singles = [
        code
        for code in range(0x30000)
        if not unicodedata.category(chr(code)).startswith("M")
        and unicodedata.normalize("NFC", chr(code)) != chr(code)
    ]
    ranges: list[list[int]] = []
    for code in singles:
        if ranges and ranges[-1][1] == code - 1:
            ranges[-1][1] = code
        else:
            ranges.append([code, code])
    parts = "".join(
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges
    )
    return f"[\\p{{M}}\\x{{1100}}-\\x{{11FF}}{parts}]"


def is_blank(col: Column) -> Column:
    """True for empty or whitespace-only text, null for null."""
    return col.rlike(BLANK_PATTERN)


def blank_to_null(col: Column) -> Column:
    return F.when(is_blank(col), F.lit(None).cast("string")).otherwise(col)


def strip_ws(col: Column) -> Column:
    """Trim Unicode whitespace at both ends (``trim`` leaves tabs and NBSP)."""
    return F.regexp_replace(col, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def squish(col: Column) -> Column:
    """Trim both ends and collapse inner whitespace runs to one space."""
    return strip_ws(F.regexp_replace(col, f"{WHITESPACE}+", " "))


def _hangul_letters(col: Column) -> Column:
    """Text with each Hangul syllable written as its two or three letters. Syllables are
    numbered by initial, vowel and final letter, so arithmetic finds the letters."""

    def letter(first: int, count: int, number: Column) -> Column:
        return F.substring(F.lit("".join(map(chr, range(first, first + count)))), number.cast("int") + 1, F.lit(1))

    def letters(char: Column) -> Column:
        number = F.ascii(char) - 0xAC00
        final = F.when(number % 28 > 0, letter(0x11A8, 27, number % 28 - 1)).otherwise("")
        parts = F.concat(letter(0x1100, 19, F.floor(number / 588)), letter(0x1161, 21, F.floor(number % 588 / 28)), final)
        return F.when(number.between(0, 11171), parts).otherwise(char)

    return F.when(col.rlike("[\uac00-\ud7a3]"), F.array_join(F.transform(F.split(col, ""), letters), "")).otherwise(col)


def strip_accents(col: Column) -> Column:
    """Canonical decomposition with combining marks dropped."""
    return F.regexp_replace(F.translate(_hangul_letters(col), _ACCENTED, _BASE), r"\p{M}+", "")


def fold(col: Column) -> Column:
    """Comparable form: no accents, lower case, single spaces, trimmed; an empty
    result is null. Idempotent."""
    folded = squish(F.lower(strip_accents(col)))
    return F.when(folded == "", F.lit(None).cast("string")).otherwise(folded)


@pandas_udf(StringType())
def _nfc_batch(values: pd.Series) -> pd.Series:
    return values.map(
        lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v
    )


def nfc(col: Column) -> Column:
    """Unicode NFC composition (decomposed accents become precomposed letters). Only text
    that composition can change goes to Python; the rest stays native in the same scan."""
    return F.coalesce(_nfc_batch(F.when(col.rlike(nfc_sensitive_class()), col)), col)


def tidy_text(col: Column) -> Column:
    """Cleaning form of a text field: squished, NFC, blank to null, case kept."""
    tidy = nfc(squish(col))
    return F.when(tidy == "", F.lit(None).cast("string")).otherwise(tidy)


def has_letter(col: Column) -> Column:
    return col.rlike(r"\p{L}")


def is_all_caps(col: Column) -> Column:
    """At least one letter and equal to its own upper-case form."""
    return has_letter(col) & (col == F.upper(col))


def code_like(col: Column) -> Column:
    """A dotted classification code such as ``11.222.3333.4A55.0001``."""
    return strip_ws(col).rlike(r"^[0-9][0-9A-Z]*(\.[0-9A-Z]+)+$")


def to_snake_case(name: str) -> str:
    """camelCase to snake_case, ASCII only."""
    ascii_name = "".join(
        c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)
    )
    out = []
    for i, ch in enumerate(ascii_name):
        if ch.isupper() and i > 0 and (ascii_name[i - 1].islower() or ascii_name[i - 1].isdigit()):
            out.append("_")
        out.append(ch.lower())
    return "".join(out)

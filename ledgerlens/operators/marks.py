"""Telling rows whose key is surely not in a long list, without a shuffle of these rows.

The hashes of the list become a bitmap of bounded size, which every task gets. Rows that it
lets through still need a join with the list; the others do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter for hashes. When it fills up, it lets more of the other hashes through.
MARKS = 1 << 26


def _place(hash: Column) -> Column:
    return F.pmod(hash, F.lit(MARKS)) + 1


def marks_of(hashes: DataFrame) -> DataFrame:
    """A bitmap, in parts, of the values of the column ``hash``. Its size is bounded."""
    place = _place(F.col("hash"))
    return hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )


def with_marked(rows: DataFrame, hash: Column, marks: DataFrame) -> DataFrame:
    """``rows`` with ``marked``: true for all hashes in ``marks``, and by chance for a few others."""
    bit = F.bitmap_bit_position(_place(hash)).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))
    return rows.join(F.broadcast(marks), F.bitmap_bucket_number(_place(hash)) == F.col("part"), "left").select(
        *rows.columns, marked.alias("marked")
    )

"""Comparing a stored register with a later download of the whole register.

Records are compared as sets: each is one digest of all its columns but ``row_id``, so a
record returned twice counts once, and only digests and ids go through the shuffles. What
changes in the stored copy is usually small beside it; its own rows are then kept in place
by joins that need not shuffle them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.duplicates import signature
from ledgerlens.operators.marks import marks_of, with_marked
from ledgerlens.operators.ordered import running_before
from ledgerlens.schema import KEY, ROW_ID
from ledgerlens.session import materialize


def _record_fields(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != ROW_ID]


def record_sets(stored: DataFrame, downloaded: DataFrame) -> DataFrame:
    """``(idUnico, _sig, _old, _new)``: each distinct record, and which table holds it."""
    sig = signature(_record_fields(stored)).alias("_sig")
    both = stored.select(KEY, sig, F.lit(True).alias("_stored")).union(downloaded.select(KEY, sig, F.lit(False)))
    return both.groupBy(KEY, "_sig").agg(F.bool_or("_stored").alias("_old"), F.bool_or(~F.col("_stored")).alias("_new"))


def _changed_columns(stored: DataFrame, downloaded: DataFrame, keys: DataFrame) -> DataFrame:
    """Per key, the columns whose set of values over its rows differs between the tables."""
    fields = _record_fields(stored)
    cells = F.array(*[F.struct(F.lit(i).alias("pos"), signature([c]).alias("value")) for i, c in enumerate(fields)])
    rows = stored.select(F.lit(True).alias("_stored"), *fields).union(downloaded.select(F.lit(False), *fields))
    wanted = keys.select(F.col(KEY).alias("_key"))
    values = rows.join(wanted, F.col(KEY).eqNullSafe(F.col("_key")), "left_semi").select(KEY, "_stored", F.explode(cells).alias("c"))
    sides = values.groupBy(KEY, "c").agg(F.min("_stored").alias("low"), F.max("_stored").alias("high"))
    one_sided = sides.where(F.col("low") == F.col("high")).groupBy(KEY).agg(F.array_sort(F.collect_set("c.pos")).alias("at"))
    names = F.array(*map(F.lit, fields))
    return one_sided.select(F.col(KEY).alias("_key"), F.transform("at", lambda i: F.get(names, i)).alias("changed_columns"))


def register_changes(stored: DataFrame, downloaded: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """One row per project id (null is one of its own) whose records differ:
    ``(idUnico, change, stored_records, downloaded_records, new_records, gone_records,
    changed_columns)``. ``records`` saves computing ``record_sets`` again."""
    records = records if records is not None else record_sets(stored, downloaded)
    old, new = F.col("_old"), F.col("_new")
    counts = records.groupBy(KEY).agg(
        F.count_if(old).alias("stored_records"),
        F.count_if(new).alias("downloaded_records"),
        F.count_if(new & ~old).alias("new_records"),
        F.count_if(old & ~new).alias("gone_records"),
    )
    change = (
        F.when(F.col("stored_records") == 0, "added").when(F.col("downloaded_records") == 0, "removed").otherwise("changed")
    )
    changed = counts.where("new_records + gone_records > 0").withColumn("change", change).transform(materialize)
    columns = _changed_columns(stored, downloaded, changed.where("change = 'changed'"))
    return changed.join(columns, F.col(KEY).eqNullSafe(F.col("_key")), "left").select(
        KEY,
        "change",
        "stored_records",
        "downloaded_records",
        "new_records",
        "gone_records",
        F.when(F.col("change") == "changed", F.coalesce("changed_columns", F.array().cast("array<string>"))).alias("changed_columns"),
    )


def synchronized(stored: DataFrame, downloaded: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """The stored rows without the records that are gone, and the new records (one row
    each) with row ids that follow the largest stored one in the download's order."""
    records = records if records is not None else record_sets(stored, downloaded)
    sig = signature(_record_fields(stored))
    gone = records.where(F.col("_old") & ~F.col("_new")).select("_sig")
    # Most rows stay: only those that may be gone are shuffled to be compared.
    marks = materialize(marks_of(gone.select(F.xxhash64("_sig").alias("hash"))))
    rows = with_marked(stored.withColumn("_sig", sig), F.xxhash64("_sig"), marks)
    kept = rows.where("not marked").union(rows.where("marked").join(gone, "_sig", "left_anti").select(*rows.columns))
    kept = kept.select(*stored.columns)
    new = records.where(F.col("_new") & ~F.col("_old")).select("_sig")
    first = downloaded.select(ROW_ID, sig.alias("_sig")).join(new, "_sig", "left_semi").groupBy("_sig").agg(F.min(ROW_ID).alias(ROW_ID))
    added = running_before(downloaded.join(first.select(ROW_ID), ROW_ID, "left_semi"), [ROW_ID], out="_before")
    top = stored.agg(F.coalesce(F.max(ROW_ID), F.lit(-1)).alias("_top"))
    added = added.withColumn(ROW_ID, top.select("_top").scalar() + 1 + F.col("_before"))
    return kept.unionByName(added.select(*stored.columns))

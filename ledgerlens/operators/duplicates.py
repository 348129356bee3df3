"""Duplicate analysis of records that carry list columns.

Two records are *scalar copies* when all their scalar fields are equal, and *exact
copies* when their list columns are equal too (order, repeats and empty-versus-null
matter; nulls equal each other; ``row_id`` never takes part). A *false duplicate* is
a row whose scalars occur more than once while the whole row occurs exactly once.

Scale design: every row gets two compact signatures (SHA-256 of the JSON form of its
scalars, and of scalars plus lists). Groups are counted with ``groupBy`` on the
signatures, whose partial aggregation collapses even a group holding a third of the
table to one row per map task before the shuffle. Group-level facts come back to
rows through the unique ``row_id`` (the smallest row of a group stands for it), so
no join or window is keyed on a hot signature.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerlens.schema import KEY, LIST_COLUMNS, ROW_ID, array_columns, scalar_columns
from ledgerlens.operators.ordered import running_before
from ledgerlens.session import materialize

_JSON_OPTS = {"ignoreNullFields": "false"}


def signature(cols: Sequence[str]) -> Column:
    """Exact, typed identity of a set of columns as a 32-byte digest.

    The JSON form keeps field names and nulls, so ``('a', NULL)`` and
    ``(NULL, 'a')`` differ, as do ``([1], [2, 3])`` and ``([1, 2], [3])``."""
    if not cols:
        return F.unhex(F.sha2(F.lit(""), 256))
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), _JSON_OPTS), 256))


#: A JSON text, or a number written with an exponent.
_EXPONENT = re.compile(r'"(?:[^"\\]|\\.)*"|-?\d[\d.]*e[+-]?\d+')


def _plain_number(found: re.Match) -> str:
    token = found[0]
    if token[0] == '"':
        return token
    digits = format(Decimal(token), "f")
    return digits if "." in digits else digits + ".0"


@pandas_udf(StringType())
def plain_json(values: pd.Series) -> pd.Series:
    """Rewrite JSON with numbers in plain notation (12802173.03, not 1.280217303E7), as the
    shortest digits that read back as the same number."""
    return values.map(
        lambda v: _EXPONENT.sub(_plain_number, json.dumps(json.loads(v), ensure_ascii=False, separators=(",", ":")))
        if isinstance(v, str)
        else v
    )


def list_columns_of(df: DataFrame, lists: Sequence[str] | None = None) -> list[str]:
    """The given list columns that exist, by default all that the schema declares."""
    present = array_columns(df)
    return [c for c in (lists or dict.fromkeys([*LIST_COLUMNS, *present])) if c in present]


def with_signatures(df: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """Add ``_scalar_sig`` and ``_full_sig`` to every row."""
    lists = list_columns_of(df, lists)
    scalars = [c for c in scalar_columns(df) if c not in lists]
    return df.withColumns(
        {
            "_scalar_sig": signature(scalars),
            "_full_sig": signature(scalars + lists),
        }
    )


def copy_groups(df: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """One row per exact-copy group: its scalar signature, size, smallest row and
    the key of that row."""
    signed = with_signatures(df, lists)
    return signed.groupBy("_scalar_sig", "_full_sig").agg(
        F.count(F.lit(1)).alias("n_full"),
        F.min_by(F.struct(F.col(ROW_ID), F.col(KEY)), F.col(ROW_ID)).alias("_first"),
    )


def count_duplicates(df: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """Surplus rows (a group of n counts n - 1), ignoring lists and over all columns."""
    groups = copy_groups(df, lists)
    return groups.agg(
        F.coalesce(F.sum("n_full"), F.lit(0)).cast("long").alias("rows"),
        (
            F.coalesce(F.sum("n_full"), F.lit(0)) - F.count_distinct("_scalar_sig")
        ).cast("long").alias("scalar_surplus"),
        (F.coalesce(F.sum("n_full"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias(
            "full_surplus"
        ),
    )


def false_duplicate_rows(df: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """Rows whose scalars occur more than once and whose whole row occurs once:
    ``(row_id, idUnico, n_scalar)``."""
    groups = copy_groups(df, lists)
    scalar_sizes = groups.groupBy("_scalar_sig").agg(F.sum("n_full").alias("n_scalar"))
    lone = groups.where(F.col("n_full") == 1)
    return (
        lone.join(scalar_sizes.where(F.col("n_scalar") > 1), "_scalar_sig")
        .select(
            F.col("_first")[ROW_ID].alias(ROW_ID),
            F.col("_first")[KEY].alias(KEY),
            F.col("n_scalar").cast("long").alias("n_scalar"),
        )
    )


def false_duplicate_summary(df: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """One row: how many rows are false duplicates, and how many project ids they concern."""
    return false_duplicate_rows(df, lists).agg(
        F.count(F.lit(1)).alias("flagged_rows"), F.count_distinct(KEY).alias("flagged_ids")
    )


def variant_groups(df: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """Groups of rows with equal scalars that hold more than one list variant:
    ``(first_row_id, idUnico, rows, variants, lone_variants)``. ``lone_variants``
    counts variants that occur in one row only, which are the rows flagged as false
    duplicates; a group whose every variant has a copy has none."""
    groups = copy_groups(df, lists)
    return (
        groups.groupBy("_scalar_sig")
        .agg(
            F.min_by(F.col("_first"), F.col("_first")[ROW_ID]).alias("_f"),
            F.sum("n_full").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("variants"),
            F.count_if(F.col("n_full") == 1).cast("long").alias("lone_variants"),
        )
        .where(F.col("variants") > 1)
        .select(
            F.col("_f")[ROW_ID].alias("first_row_id"),
            F.col("_f")[KEY].alias(KEY),
            "rows",
            "variants",
            "lone_variants",
        )
    )


def mark_repeats(df: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """Per row: does an earlier row (smaller ``row_id``) have equal scalars, and equal
    scalars and lists?"""
    groups = copy_groups(df, lists)
    first_full = groups.select(F.col("_first")[ROW_ID].alias(ROW_ID))
    first_scalar = groups.groupBy("_scalar_sig").agg(
        F.min(F.col("_first")[ROW_ID]).alias(ROW_ID)
    )
    return (
        df.select(ROW_ID)
        .join(first_full.withColumn("_ff", F.lit(True)), ROW_ID, "left")
        .join(first_scalar.select(ROW_ID).withColumn("_fs", F.lit(True)), ROW_ID, "left")
        .select(
            ROW_ID,
            F.col("_fs").isNull().alias("scalar_repeat"),
            F.col("_ff").isNull().alias("full_repeat"),
        )
    )


def mark_duplicate_groups(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``in_repeated_group``: true for every member of a group of rows equal on
    ``columns`` (nulls equal) that has more than one row. Group sizes come from a
    partial aggregation on the signature; the join back on the signature is left
    to adaptive execution, which splits a skewed group's partition."""
    signed = df.withColumn("_group_sig", signature(list(columns)))
    sizes = signed.groupBy("_group_sig").agg(F.count(F.lit(1)).alias("_group_rows"))
    return (
        signed.join(sizes.where(F.col("_group_rows") > 1), "_group_sig", "left")
        .withColumn("in_repeated_group", F.col("_group_rows").isNotNull())
        .drop("_group_sig", "_group_rows")
    )


def deduplicate(df: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """Keep the first row (smallest ``row_id``) of each exact-copy group, all columns
    unchanged. False duplicates are all kept. Idempotent.

    The rows to drop are found by digest and taken out by an anti-join. They are usually the
    small side, so that adaptive execution broadcasts their ids and full rows stay in place."""
    lists = list_columns_of(df, lists)
    rows = df.select(ROW_ID, signature([c for c in scalar_columns(df) if c not in lists] + lists).alias("_sig"))
    groups = rows.groupBy("_sig").agg(F.min(ROW_ID).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    copies = rows.join(groups.where("_rows > 1"), "_sig").where(F.col(ROW_ID) != F.col("_first"))
    return df.join(copies.select(ROW_ID), ROW_ID, "left_anti")


def _of_list(number: int) -> Callable[[Column], Column]:
    return lambda element: element["list"] == number


def merge_variants(df: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """One row per group of rows with equal scalars, and ``merged_rows``, how many it had.
    ``row_id`` is the group's smallest. Each list holds every distinct element of the group
    once, in order of first appearance; it is null only if it is null in all rows.

    Most rows have no equal and stay where they are. Elements are gathered from one row of
    each variant, so copies add nothing to what a group brings together."""
    lists = list_columns_of(df, lists)
    variants = copy_groups(df, lists).withColumn("_id", F.col("_first")[ROW_ID])
    groups = variants.groupBy("_scalar_sig").agg(
        F.min("_id").alias("_smallest"), F.sum("n_full").alias("merged_rows"), F.count(F.lit(1)).alias("_variants")
    )
    repeated = groups.where("merged_rows > 1").transform(materialize)
    rows = with_signatures(df, lists).select(ROW_ID, "_scalar_sig").join(repeated, "_scalar_sig").transform(materialize)

    varied = variants.join(repeated.where("_variants > 1").select("_scalar_sig", "_smallest"), "_scalar_sig")
    source = df.select(ROW_ID, *lists).join(varied.select(F.col("_id").alias(ROW_ID), "_smallest"), ROW_ID)

    def cells(number: int, name: str) -> Column:
        def cell(place: Column, value: Column) -> Column:
            return F.struct(F.lit(number).alias("list"), place.cast("int").alias("place"), value.alias("value"))

        # An empty text marks a list that is there, with or without elements.
        there = F.array(cell(F.lit(-1), F.lit("")))
        own = F.transform(name, lambda e, i: cell(i, F.coalesce(F.to_json(e, _JSON_OPTS), F.lit("null"))))
        return F.coalesce(F.concat(there, own), F.array().cast("array<struct<list: int, place: int, value: string>>"))

    elements = source.select("_smallest", ROW_ID, F.explode(F.concat(*[cells(i, c) for i, c in enumerate(lists)])).alias("_c"))
    first = F.struct(ROW_ID, "_c.place")
    elements = elements.groupBy("_smallest", "_c.list", "_c.value").agg(F.min(first).alias("first"))
    gathered = elements.groupBy(F.col("_smallest").alias(ROW_ID)).agg(F.array_sort(F.collect_list(F.struct("first", "list", "value"))).alias("_all"))

    out = (
        df.join(rows.where(F.col(ROW_ID) != F.col("_smallest")).select(ROW_ID), ROW_ID, "left_anti")
        .join(repeated.select(F.col("_smallest").alias(ROW_ID), "merged_rows"), ROW_ID, "left")
        .join(gathered, ROW_ID, "left")
    )
    merged = {}
    for i, name in enumerate(lists):
        own = F.filter("_all", _of_list(i))
        texts = F.transform(F.filter(own, lambda e: e["value"] != ""), lambda e: e["value"])
        parsed = F.from_json(F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]")), df.schema[name].dataType)
        merged[name] = F.when(F.col("_all").isNull(), F.array_distinct(name)).when(F.size(own) > 0, parsed)
    return out.withColumns(merged).select(*df.columns, F.coalesce("merged_rows", F.lit(1)).cast("long").alias("merged_rows"))


def flagged_rows_once(df: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """False-duplicate rows materialised in the checkpoint folder, for jobs that use
    them in several branches (the signatures are then computed once)."""
    return false_duplicate_rows(df, lists).transform(materialize)


def flagged_keys(
    df: DataFrame, lists: Sequence[str] | None = None, flagged: DataFrame | None = None
) -> DataFrame:
    """Per distinct key of the false-duplicate rows (null its own row): how many rows
    are flagged, the first of them, and how many rows the key has in all."""
    flagged = flagged if flagged is not None else false_duplicate_rows(df, lists)
    per_key = flagged.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("flagged_rows"), F.min(ROW_ID).alias("first_row_id")
    )
    key_rows = df.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("key_rows")
    )
    return per_key.join(key_rows, KEY, "left").select(
        F.col(KEY).alias("key"),
        F.col("flagged_rows").cast("long"),
        F.col("first_row_id").cast("long"),
        F.coalesce(F.col("key_rows"), F.lit(0)).cast("long").alias("key_rows"),
    )


def rows_of_flagged_keys(
    df: DataFrame, lists: Sequence[str] | None = None, flagged: DataFrame | None = None
) -> DataFrame:
    """Every row whose key equals a flagged key (plain equality: a null key matches
    nothing), flagged or not, with a ``flagged`` marker."""
    flagged = flagged if flagged is not None else flagged_rows_once(df, lists)
    keys = flagged.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    return (
        df.join(keys, KEY, "left_semi")
        .join(flagged.select(ROW_ID).withColumn("flagged", F.lit(True)), ROW_ID, "left")
        .withColumn("flagged", F.coalesce(F.col("flagged"), F.lit(False)))
    )


def _unpivot_lists(rows: DataFrame, lists: Sequence[str]) -> DataFrame:
    entries = []
    for pos, name in enumerate(lists):
        fields = [
            F.lit(name).alias("column_name"),
            F.lit(pos).alias("column_pos"),
            F.coalesce(F.unhex(F.sha2(F.to_json(F.col(name), _JSON_OPTS), 256)), F.lit(b"\x00")).alias("value_sig"),
        ]
        entries.append(F.struct(*fields))
    return rows.select(
        F.col(KEY).alias("key"), ROW_ID, F.explode(F.array(*entries)).alias("_e")
    ).select("key", ROW_ID, "_e.*")


def differing_list_columns(
    df: DataFrame, lists: Sequence[str] | None = None, rows: DataFrame | None = None
) -> DataFrame:
    """Per flagged key and list column: the number of distinct values among the
    key's rows (null is a value), kept when above one, and the key's row count."""
    lists = list_columns_of(df, lists)
    rows = rows if rows is not None else rows_of_flagged_keys(df, lists)
    cells = _unpivot_lists(rows.select(KEY, ROW_ID, *lists), lists)
    per_value = cells.groupBy("key", "column_name", "column_pos", "value_sig").agg(
        F.count(F.lit(1)).alias("_c")
    )
    return (
        per_value.groupBy("key", "column_name", "column_pos")
        .agg(
            F.count(F.lit(1)).cast("long").alias("distinct_values"),
            F.sum("_c").cast("long").alias("rows"),
        )
        .where(F.col("distinct_values") > 1)
    )


def conflict_values(
    df: DataFrame, lists: Sequence[str] | None = None, flagged: DataFrame | None = None
) -> DataFrame:
    """Every row's value of every differing column of its key:
    ``(key, column_name, column_pos, first_row_id, row_id, value_json)``. A null list has a
    null value. Null keys match no rows and so have no values."""
    lists = list_columns_of(df, lists)
    flagged = flagged if flagged is not None else flagged_rows_once(df, lists)
    rows = rows_of_flagged_keys(df, lists, flagged).select(KEY, ROW_ID, *lists).transform(materialize)
    differing = differing_list_columns(df, lists, rows).select("key", "column_name", "column_pos")
    firsts = (
        flagged.where(F.col(KEY).isNotNull())
        .groupBy(F.col(KEY).alias("key"))
        .agg(F.min(ROW_ID).alias("first_row_id"))
    )
    chosen = F.lit(None).cast("string")
    for name in lists:
        chosen = F.when(
            F.col("column_name") == name, F.to_json(F.col(name), _JSON_OPTS)
        ).otherwise(chosen)
    return (
        rows.withColumnRenamed(KEY, "key")
        .join(differing, "key")
        .join(firsts, "key")
        .select("key", "column_name", "column_pos", "first_row_id", ROW_ID, plain_json(chosen).alias("value_json"))
    )


REPORT_TITLE = "Report of Records with Differing List Values"
TITLE_RULE = "=" * 42
BLOCK_RULE = "=" * 50


def conflict_report_lines(df: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """The false-duplicate report as ``(line_no, line)``, numbered from 1.

    Layout: a title, a rule and a blank line; then per key, in order of its first
    flagged row, the key, its differing columns and a blank line; per differing
    column its name and one indented line per row; the block ends with a blank line, a
    rule and a blank line. Flagged rows without a key have a block without columns. Every
    line gets a sort key ``(first_row_id, section, column_pos, item)`` and the numbering
    is one distributed running count over that key."""
    spark = df.sparkSession
    flagged = flagged_rows_once(df, lists)
    values = conflict_values(df, lists, flagged).transform(materialize)
    columns = values.select("first_row_id", "column_pos", "column_name").distinct()
    named = columns.groupBy("first_row_id").agg(
        F.array_sort(F.collect_list(F.struct("column_pos", "column_name"))).alias("_cols")
    )
    blocks = flagged.groupBy(F.col(KEY).alias("key")).agg(F.min(ROW_ID).alias("first_row_id"))
    per_key = blocks.join(named, "first_row_id", "left")

    def line(section: int, pos, item, text) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            (pos if isinstance(pos, Column) else F.lit(pos)).alias("column_pos"),
            (item if isinstance(item, Column) else F.lit(item)).cast("long").alias("item"),
            text.alias("line"),
        )

    key_lines = per_key.select(
        "first_row_id",
        F.explode(
            F.array(
                line(0, 0, 0, F.concat(F.lit("idUnico: "), F.coalesce("key", F.lit("null")))),
                line(
                    0, 0, 1,
                    F.concat(
                        F.lit("Differing columns: "),
                        F.coalesce(F.array_join(F.transform("_cols", lambda c: c["column_name"]), ", "), F.lit("")),
                    ),
                ),
                line(0, 0, 2, F.lit("")),
                line(2, 0, 0, F.lit("")),
                line(2, 0, 1, F.lit(BLOCK_RULE)),
                line(2, 0, 2, F.lit("")),
            )
        ).alias("_l"),
    )
    column_heads = columns.select(
        "first_row_id", line(1, F.col("column_pos"), -1, F.concat(F.col("column_name"), F.lit(":"))).alias("_l")
    )
    row_lines = values.select(
        "first_row_id",
        line(
            1, F.col("column_pos"), F.col(ROW_ID),
            F.concat(F.lit("  Row "), F.col(ROW_ID).cast("string"), F.lit(": "), F.coalesce("value_json", F.lit("null"))),
        ).alias("_l"),
    )
    body = (
        key_lines.unionByName(column_heads)
        .unionByName(row_lines)
        .select("first_row_id", "_l.*")
    )
    numbered = running_before(body, ["first_row_id", "section", "column_pos", "item"], out="_before")
    title = spark.createDataFrame(
        [(1, REPORT_TITLE), (2, TITLE_RULE), (3, "")], "line_no bigint, line string"
    )
    return title.unionByName(
        numbered.select((F.col("_before") + 4).cast("long").alias("line_no"), "line")
    )


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report lines in order as one text file in folder ``path``."""
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(path)


def repeated_list_elements(df: DataFrame, lists: Sequence[str] | None = None) -> DataFrame:
    """Rows whose list holds some element more than once (whole structs compared,
    nulls equal): ``(row_id, column_name, size, distinct_elements)``."""
    lists = list_columns_of(df, lists)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.size(F.col(name)).alias("size"),
            F.size(F.array_distinct(F.col(name))).alias("distinct_elements"),
        )
        for name in lists
    ]
    return (
        df.select(ROW_ID, F.explode(F.array(*entries)).alias("_e"))
        .select(ROW_ID, "_e.*")
        .where(F.col("size") > F.col("distinct_elements"))
        .select(ROW_ID, "column_name", F.col("size").cast("int"), F.col("distinct_elements").cast("int"))
    )

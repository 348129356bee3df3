"""A project's successive registrations: how its status changed, and its current record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import date_diff_days, flexible_date, iso_timestamp, money
from ledgerlens.operators.duplicates import signature
from ledgerlens.operators.ordered import previous_in_group
from ledgerlens.schema import KEY, ROW_ID


def status_changes(df: DataFrame) -> DataFrame:
    """Consecutive registrations of one project id (ordered by registration time,
    unparsable last, then row) whose status differs; null is a status of its own."""
    rows = df.where(F.col(KEY).isNotNull()).select(
        KEY,
        ROW_ID,
        "situacao",
        iso_timestamp(F.col("dataCadastro")).alias("_ts"),
    )
    # Sort key with unparsable times last.
    rows = rows.withColumn("_late", F.col("_ts").isNull())
    paired = previous_in_group(rows, KEY, ["_late", "_ts", ROW_ID], [ROW_ID, "situacao"])
    changed = paired.where(F.col("has_prev") & ~F.col("situacao").eqNullSafe(F.col("prev_situacao")))
    return changed.select(
        F.col(KEY).alias("key"),
        F.col(f"prev_{ROW_ID}").alias("from_row_id"),
        F.col(ROW_ID).alias("to_row_id"),
        F.col("prev_situacao").alias("from_status"),
        F.col("situacao").alias("to_status"),
        F.col("_ts").alias("changed_at"),
    )


def subtype_reassignments(df: DataFrame) -> DataFrame:
    """Per project id and subtype (id and description), consecutive registrations
    listing that subtype (ordered as in ``status_changes``) whose parent types
    differ. A record's parent types of a subtype are the sorted distinct ``idTipo``
    of its elements with that id and description; a null parent is a value."""

    def same(e, s):
        return e["id"].eqNullSafe(s["id"]) & e["descricao"].eqNullSafe(s["descricao"])

    # Built inside each record, so no shuffle is needed to form a record's parents.
    subtypes = F.array_distinct(F.transform("subTipos", lambda e: F.struct(e["id"].alias("id"), e["descricao"].alias("descricao"))))
    per_subtype = F.transform(
        subtypes,
        lambda s: F.struct(
            s["id"].alias("subtype_id"),
            s["descricao"].alias("subtype_description"),
            F.array_sort(F.array_distinct(F.transform(F.filter("subTipos", lambda e: same(e, s)), lambda e: e["idTipo"]))).alias("parents"),
        ),
    )
    rows = (
        df.where(F.col(KEY).isNotNull())
        .select(KEY, ROW_ID, iso_timestamp(F.col("dataCadastro")).alias("_ts"), F.explode(per_subtype).alias("_s"))
        .select(
            F.struct(F.col(KEY), F.col("_s.subtype_id"), F.col("_s.subtype_description")).alias("_grp"),
            ROW_ID,
            "_ts",
            F.col("_ts").isNull().alias("_late"),
            "_s.parents",
        )
    )
    paired = previous_in_group(rows, "_grp", ["_late", "_ts", ROW_ID], [ROW_ID, "parents"])
    changed = paired.where(F.col("has_prev") & ~F.col("parents").eqNullSafe(F.col("prev_parents")))
    return changed.select(
        F.col(f"_grp.{KEY}").alias("key"),
        F.col("_grp.subtype_id").alias("subtype_id"),
        F.col("_grp.subtype_description").alias("subtype_description"),
        F.col(f"prev_{ROW_ID}").alias("from_row_id"),
        F.col(ROW_ID).alias("to_row_id"),
        F.col("prev_parents").alias("from_parent_types"),
        F.col("parents").alias("to_parent_types"),
        F.col("_ts").alias("changed_at"),
    )


def current_records(df: DataFrame) -> DataFrame:
    """One row per project id: the registration with the latest time (null is earliest, ties
    to the smallest ``row_id``), the project's first and last registration time, how many
    distinct records it has, and all its subtype ids and executor codes. A row without an id
    is a project of its own.

    Copies are merged first, which combines before the shuffle; lists are gathered from
    distinct elements. So an id that holds a large share of all rows stays small."""
    project = F.coalesce(F.concat(F.lit("id "), F.col(KEY)), F.concat(F.lit("row "), F.col(ROW_ID).cast("string")))
    rows = df.withColumn("_project", project).withColumn("_at", iso_timestamp(F.col("dataCadastro")))
    fields = F.struct(ROW_ID, KEY, "name", "situacao", "investment", F.col("_at").alias("last_registered_at"))
    order = F.struct("_at", -F.col(ROW_ID))
    copies = rows.select("_project", "_at", signature([c for c in df.columns if c != ROW_ID]).alias("_sig"), fields.alias("_row"), order.alias("_order"))
    copies = copies.groupBy("_project", "_sig").agg(F.max("_at").alias("_at"), F.max(F.struct("_order", "_row")).alias("_best"))
    projects = copies.groupBy("_project").agg(
        F.max("_best").alias("_best"), F.min("_at").alias("first_registered_at"), F.count(F.lit(1)).alias("records")
    )
    lists = {"subtype_ids": "subTipos.id", "executor_codes": "executores.codigo"}
    elements = [rows.select("_project", F.lit(name).alias("_list"), F.explode(source).alias("_e")) for name, source in lists.items()]
    elements = elements[0].union(elements[1]).where("_e is not null").distinct().groupBy("_project").agg(
        *[F.array_sort(F.collect_list(F.when(F.col("_list") == name, F.col("_e")))).alias(name) for name in lists]
    )
    none = F.array().cast("array<long>")
    return projects.join(elements, "_project", "left").select(
        *[F.col(f"_best._row.{c}").alias(c) for c in (ROW_ID, KEY, "name", "situacao", "investment")],
        "first_registered_at",
        F.col("_best._row.last_registered_at").alias("last_registered_at"),
        "records",
        *[F.coalesce(name, none).alias(name) for name in lists],
    )


def _current_plans(df: DataFrame, suffix: str) -> DataFrame:
    """Typed investment and planned end of each project id's latest registration."""
    plan = F.struct(money(F.col("investment")).alias(f"investment_{suffix}"), flexible_date(F.col("planned_end")).alias(f"end_{suffix}"))
    order = F.struct(iso_timestamp(F.col("dataCadastro")), -F.col(ROW_ID))
    return df.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max_by(plan, order).alias("_plan")).select(KEY, "_plan.*")


def plan_revisions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Projects of both tables whose planned investment or end differs, with both values and
    the differences: 0 where they are equal, null where one is missing."""
    both = _current_plans(earlier, "before").join(_current_plans(later, "after"), KEY)
    same = {c: F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in ("investment", "end")}
    return both.where(~(same["investment"] & same["end"])).select(
        KEY,
        "investment_before",
        "investment_after",
        F.when(same["investment"], 0).otherwise(F.col("investment_after") - F.col("investment_before")).cast("decimal(19,2)").alias("investment_change"),
        "end_before",
        "end_after",
        F.when(same["end"], 0).otherwise(date_diff_days(F.col("end_after"), F.col("end_before"))).alias("days_later"),
    )

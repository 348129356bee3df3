"""Data-quality checks over the project table.

Row rules are column expressions, so every rule of a record is evaluated in the same
scan; findings are one row per (record, rule, column, offending value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.functions.parsing import flexible_date, strict_long
from ledgerlens.functions.text import code_like, fold, is_all_caps, is_blank, strip_ws
from ledgerlens.schema import KEY, ORGANIZATION_ROLES, ROW_ID


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each column of a one-row aggregate to every row as a scalar subquery:
    Spark evaluates it once and ships the value to every task, with no join."""
    return df.withColumns({c: totals.select(c).scalar() for c in totals.columns})


COUNT_COLUMNS = ("qdtEmpregosGerados", "populacaoBeneficiada")
BLANK_RULE_COLUMNS = ("cep", "endereco", "qdtEmpregosGerados", "populacaoBeneficiada")


def code_like_names(df: DataFrame, column: str = "name") -> DataFrame:
    return df.where(code_like(F.col(column))).select(ROW_ID, KEY, column)


def all_caps_values(df: DataFrame, column: str = "populacaoBeneficiada") -> DataFrame:
    return df.where(is_all_caps(F.col(column))).select(ROW_ID, F.col(column).alias("value"))


def boilerplate_values(
    df: DataFrame, column: str = "descPopulacaoBeneficiada", min_count: int = 3
) -> DataFrame:
    """Stock text repeated in at least ``min_count`` rows, grouped by its folded form."""
    folded = df.select(KEY, F.col(column).alias("_raw"), fold(F.col(column)).alias("value_norm"))
    return (
        folded.where(F.col("value_norm").isNotNull())
        .groupBy("value_norm")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_distinct(KEY).cast("long").alias("projects"),
            F.min("_raw").alias("example"),
        )
        .where(F.col("rows") >= min_count)
    )


def mixed_category_usage(
    df: DataFrame,
    column: str = "descPlanoNacionalPoliticaVinculado",
    min_rows: int = 3,
    min_share: float = 0.01,
) -> DataFrame:
    """How much of a field holds category labels (values repeated at least
    ``max(min_rows, min_share * N)`` times) and how much free text."""
    values = df.select(strip_ws(F.col(column)).alias("_v")).where(
        F.col("_v").isNotNull() & (F.col("_v") != "")
    )
    counts = values.groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total_rows"))
    usage = F.when(
        F.col("_n") >= F.greatest(F.lit(float(min_rows)), F.lit(min_share) * F.col("_total_rows")),
        F.lit("category"),
    ).otherwise(F.lit("free_text"))
    labelled = attach_totals(counts, total).withColumn("usage", usage)
    summary = labelled.groupBy("usage").agg(
        F.count(F.lit(1)).cast("long").alias("distinct_values"),
        F.sum("_n").cast("long").alias("rows"),
        (F.sum(F.col("_n") * F.length("_v")) / F.sum("_n")).alias("avg_length"),
    )
    both = df.sparkSession.createDataFrame(
        [("category",), ("free_text",)], "usage string"
    )
    return both.join(summary, "usage", "left").select(
        "usage",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "avg_length",
    )


def organization_elements(df: DataFrame) -> DataFrame:
    """All organisation list elements of all roles: ``(row_id, name, codigo)``."""
    parts = [
        df.select(ROW_ID, F.explode(F.col(c)).alias("_e")).select(ROW_ID, "_e.name", "_e.codigo")
        for c, _ in ORGANIZATION_ROLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def organization_code_conflicts(df: DataFrame) -> DataFrame:
    """One organisation name (folded) used with more than one code."""
    elements = organization_elements(df).withColumn("name_norm", fold(F.col("name")))
    grouped = elements.where(F.col("name_norm").isNotNull()).groupBy("name_norm").agg(
        F.array_sort(F.collect_set("codigo")).alias("codes"),
        F.array_sort(F.collect_set("name")).alias("spellings"),
        F.count(F.lit(1)).cast("long").alias("uses"),
    )
    return grouped.where(F.size("codes") > 1)


def zero_duration_investments(
    df: DataFrame, low: float = 1_000_000, high: float = 10_000_000
) -> DataFrame:
    start = flexible_date(F.col("planned_start"))
    end = flexible_date(F.col("planned_end"))
    return df.where(
        F.col("investment").between(low, high) & (start == end)
    ).select(ROW_ID, KEY, "investment", start.alias("planned_start"))


def funding_investment_gaps(df: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Records whose funding sources do not add up to the planned investment.

    The funded total sums the sources' amounts in list order, skipping null and NaN
    amounts; a record is kept when it has a planned investment, at least one amount,
    and the two differ by more than ``tolerance`` (half a cent by default). ``gap``
    is funded total minus investment. Computed inside each row: no shuffle."""
    amounts = F.transform(
        F.filter("fontesDeRecurso", lambda x: x["amount"].isNotNull() & ~F.isnan(x["amount"])), lambda x: x["amount"]
    )
    investment = F.when(~F.isnan("investment"), F.col("investment"))
    rows = df.select(
        ROW_ID,
        KEY,
        investment.alias("investment"),
        F.aggregate(amounts, F.lit(0.0), lambda acc, x: acc + x).alias("funded_total"),
        F.size(amounts).cast("long").alias("sources"),
    ).withColumn("gap", F.col("funded_total") - F.col("investment"))
    return rows.where(
        F.col("investment").isNotNull() & (F.col("sources") > 0) & (F.abs("gap") > F.lit(tolerance))
    ).withColumn("direction", F.when(F.col("gap") > 0, F.lit("over")).otherwise(F.lit("under")))


def subtype_parent_conflicts(df: DataFrame) -> DataFrame:
    """Subtypes (id and description) found under more than one parent type."""
    elements = df.select(ROW_ID, F.explode("subTipos").alias("_e")).select(
        ROW_ID, F.col("_e.id").alias("subtype_id"), F.col("_e.descricao").alias("description"), F.col("_e.idTipo").alias("parent")
    )
    grouped = elements.groupBy("subtype_id", "description").agg(
        F.array_sort(F.collect_set("parent")).alias("parents"),
        F.count_distinct(ROW_ID).cast("long").alias("projects"),
    )
    return grouped.where(F.size("parents") > 1)


def blank_value_counts(df: DataFrame) -> DataFrame:
    """Per top-level text column: rows, nulls and blanks, in one aggregation."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n::{c}"))
        aggs.append(F.count_if(F.coalesce(is_blank(F.col(c)), F.lit(False))).alias(f"b::{c}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"`n::{c}`").alias("nulls"), F.col(f"`b::{c}`").alias("blanks"))
        for c in cols
    ]
    return wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("_e")).select(
        "_e.column_name",
        F.col("rows").cast("long").alias("rows"),
        F.col("_e.nulls").cast("long").alias("nulls"),
        F.col("_e.blanks").cast("long").alias("blanks"),
    )


def non_numeric_values(df: DataFrame, columns: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Distinct non-null values that are not a whole number, with their counts."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    cells = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    return (
        cells.where(F.col("value").isNotNull() & strict_long(F.col("value")).isNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


def defect_signatures(df: DataFrame, columns: Sequence[str] = BLANK_RULE_COLUMNS) -> DataFrame:
    """Records grouped by the set of blank-field defects they share."""
    names = [
        F.when(F.coalesce(is_blank(F.col(c)), F.lit(False)), F.lit(f"blank_{c}")) for c in columns
    ]
    signed = df.select(F.array_compact(F.array(*names)).alias("_rules"))
    return (
        signed.where(F.size("_rules") > 0)
        .groupBy(F.array_join("_rules", ",").alias("signature"))
        .agg(F.first(F.size("_rules")).cast("int").alias("rules"), F.count(F.lit(1)).cast("long").alias("rows"))
    )


def _finding(rule: str, column: str, condition: Column, value: Column) -> Column:
    return F.when(
        F.coalesce(condition, F.lit(False)),
        F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), value.cast("string").alias("value")),
    )


def defects_by_group(df: DataFrame, findings: DataFrame, members: DataFrame, group: str) -> DataFrame:
    """How many rows of each group have a finding of each rule: ``(group, rule, records,
    defective, share, overall_share)``. ``members(row_id, group)`` says which groups a row
    belongs to, ``findings(row_id, rule)`` may name a row and rule several times."""
    defects = findings.select(ROW_ID, "rule").distinct()
    overall = defects.groupBy("rule").agg((F.count(F.lit(1)) / df.agg(F.count(F.lit(1)).alias("n")).scalar()).alias("overall_share"))
    sizes = members.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("records"))
    defective = members.join(defects, ROW_ID).groupBy(group, "rule").agg(F.count(F.lit(1)).alias("defective"))
    return (
        defective.join(sizes, F.col(group).eqNullSafe(F.col("_group")))
        .join(overall, "rule")
        .select(group, "rule", "records", "defective", (F.col("defective") / F.col("records")).alias("share"), "overall_share")
    )


def quality_findings(df: DataFrame) -> DataFrame:
    """Every anomaly of every record: ``(row_id, rule, column_name, value)``.

    Row rules are evaluated together in one scan; the subtype rule joins the
    records' subtype elements to the conflicting groups."""
    start = flexible_date(F.col("planned_start"))
    end = flexible_date(F.col("planned_end"))
    checks = [
        _finding("code_like_name", "name", code_like(F.col("name")), F.col("name")),
        _finding("all_caps", "populacaoBeneficiada", is_all_caps(F.col("populacaoBeneficiada")), F.col("populacaoBeneficiada")),
        _finding(
            "zero_duration",
            "investment",
            F.col("investment").between(1_000_000, 10_000_000) & (start == end),
            F.col("investment"),
        ),
    ]
    checks += [_finding("blank", c, is_blank(F.col(c)), F.col(c)) for c in BLANK_RULE_COLUMNS]
    checks += [
        _finding("non_numeric", c, F.col(c).isNotNull() & strict_long(F.col(c)).isNull(), F.col(c))
        for c in COUNT_COLUMNS
    ]
    row_rules = df.select(ROW_ID, F.explode(F.array_compact(F.array(*checks))).alias("_f")).select(
        ROW_ID, "_f.*"
    )
    conflicts = subtype_parent_conflicts(df).select(
        F.col("subtype_id").alias("_cid"), F.col("description").alias("_cdesc")
    )
    elements = df.select(ROW_ID, F.explode("subTipos").alias("_e")).select(
        ROW_ID, F.col("_e.id").alias("subtype_id"), F.col("_e.descricao").alias("description")
    )
    same_group = F.col("subtype_id").eqNullSafe(F.col("_cid")) & F.col("description").eqNullSafe(
        F.col("_cdesc")
    )
    subtype_rows = (
        elements.join(conflicts, same_group, "left_semi")
        .select(
            ROW_ID,
            F.lit("subtype_parent_conflict").alias("rule"),
            F.lit("subTipos").alias("column_name"),
            F.col("subtype_id").cast("string").alias("value"),
        )
        .distinct()
    )
    return row_rules.unionByName(subtype_rows)

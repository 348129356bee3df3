"""Duplicate-audit jobs over the project register.

Each job takes a session and the folder holding the register's tables and returns a
DataFrame. The SQL constants state the same results in plain SQL over tables
registered under their names; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import duplicates as dup
from ledgerlens.schema import KEY, ROW_ID, array_columns, sql_type
from ledgerlens.session import scratch_path, materialize
from ledgerlens.sources.tables import projects

SCALARS_SQL = (
    "idUnico, name, descricao, uf, cep, endereco, situacao, natureza, investment, "
    "planned_start, planned_end, dataCadastro, qdtEmpregosGerados, populacaoBeneficiada, "
    "descPopulacaoBeneficiada, descPlanoNacionalPoliticaVinculado, isModeladaPorBim"
)
LISTS_SQL = "tomadores, executores, repassadores, eixos, tipos, subTipos, fontesDeRecurso"

_COUNTS_CTE = f"""
WITH c AS (
  SELECT row_id, idUnico,
         count(*) OVER (PARTITION BY {SCALARS_SQL}) AS n_scalar,
         count(*) OVER (PARTITION BY {SCALARS_SQL}, {LISTS_SQL}) AS n_full,
         min(row_id) OVER (PARTITION BY {SCALARS_SQL}) AS first_scalar,
         min(row_id) OVER (PARTITION BY {SCALARS_SQL}, {LISTS_SQL}) AS first_full
  FROM investment_projects
), flagged AS (
  SELECT row_id, idUnico, n_scalar FROM c WHERE n_scalar > 1 AND n_full = 1
)
"""

COUNT_DUPLICATES_SQL = f"""
SELECT count(*)::BIGINT AS rows,
       (count(*) - count(DISTINCT ({SCALARS_SQL})))::BIGINT AS scalar_surplus,
       (count(*) - count(DISTINCT ({SCALARS_SQL}, {LISTS_SQL})))::BIGINT AS full_surplus
FROM investment_projects
"""

FALSE_DUPLICATE_ROWS_SQL = _COUNTS_CTE + """
SELECT row_id, idUnico, n_scalar::BIGINT AS n_scalar FROM flagged
"""

FLAGGED_KEYS_SQL = _COUNTS_CTE + """
SELECT f.idUnico AS key, count(*)::BIGINT AS flagged_rows, min(f.row_id)::BIGINT AS first_row_id,
       coalesce((SELECT count(*) FROM investment_projects p WHERE p.idUnico = f.idUnico), 0)::BIGINT AS key_rows
FROM flagged f GROUP BY f.idUnico
"""

ROWS_OF_FLAGGED_KEYS_SQL = _COUNTS_CTE + """
SELECT p.row_id, p.idUnico, p.situacao, p.subTipos, p.executores,
       p.row_id IN (SELECT row_id FROM flagged) AS flagged
FROM investment_projects p
WHERE p.idUnico IN (SELECT idUnico FROM flagged WHERE idUnico IS NOT NULL)
"""

DIFFERING_LIST_COLUMNS_SQL = _COUNTS_CTE + """
, r AS (
  SELECT * FROM investment_projects
  WHERE idUnico IN (SELECT idUnico FROM flagged WHERE idUnico IS NOT NULL)
), cells AS (
  SELECT idUnico AS key, 'tomadores' AS column_name, to_json(tomadores)::VARCHAR AS v FROM r
  UNION ALL SELECT idUnico, 'executores', to_json(executores)::VARCHAR FROM r
  UNION ALL SELECT idUnico, 'repassadores', to_json(repassadores)::VARCHAR FROM r
  UNION ALL SELECT idUnico, 'eixos', to_json(eixos)::VARCHAR FROM r
  UNION ALL SELECT idUnico, 'tipos', to_json(tipos)::VARCHAR FROM r
  UNION ALL SELECT idUnico, 'subTipos', to_json(subTipos)::VARCHAR FROM r
  UNION ALL SELECT idUnico, 'fontesDeRecurso', to_json(fontesDeRecurso)::VARCHAR FROM r
)
SELECT key, column_name, count(DISTINCT coalesce(v, 'null'))::BIGINT AS distinct_values,
       count(*)::BIGINT AS rows
FROM cells GROUP BY key, column_name
HAVING count(DISTINCT coalesce(v, 'null')) > 1
"""

DUPLICATE_VARIANT_GROUPS_SQL = f"""
WITH v AS (
  SELECT min(row_id) AS first_row, count(*) AS n, {SCALARS_SQL}
  FROM investment_projects GROUP BY {SCALARS_SQL}, {LISTS_SQL}
)
SELECT min(first_row)::BIGINT AS first_row_id, arg_min(idUnico, first_row) AS idUnico, sum(n)::BIGINT AS rows,
       count(*)::BIGINT AS variants, count(*) FILTER (WHERE n = 1)::BIGINT AS lone_variants
FROM v GROUP BY {SCALARS_SQL} HAVING count(*) > 1
"""

MARK_REPEAT_ROWS_SQL = _COUNTS_CTE + """
SELECT row_id, row_id <> first_scalar AS scalar_repeat, row_id <> first_full AS full_repeat FROM c
"""

DEDUPLICATE_PROJECTS_SQL = f"""
SELECT * FROM investment_projects
QUALIFY row_id = min(row_id) OVER (PARTITION BY {SCALARS_SQL}, {LISTS_SQL})
"""

SCALAR_COLUMNS_ONLY_SQL = f"SELECT row_id, {SCALARS_SQL} FROM investment_projects"

REPEATED_LIST_ELEMENTS_SQL = """
WITH l AS (
  SELECT row_id, 'tomadores' AS column_name, len(tomadores) AS size, len(list_distinct(tomadores)) AS d FROM investment_projects
  UNION ALL SELECT row_id, 'executores', len(executores), len(list_distinct(executores)) FROM investment_projects
  UNION ALL SELECT row_id, 'repassadores', len(repassadores), len(list_distinct(repassadores)) FROM investment_projects
  UNION ALL SELECT row_id, 'eixos', len(eixos), len(list_distinct(eixos)) FROM investment_projects
  UNION ALL SELECT row_id, 'tipos', len(tipos), len(list_distinct(tipos)) FROM investment_projects
  UNION ALL SELECT row_id, 'subTipos', len(subTipos), len(list_distinct(subTipos)) FROM investment_projects
  UNION ALL SELECT row_id, 'fontesDeRecurso', len(fontesDeRecurso), len(list_distinct(fontesDeRecurso)) FROM investment_projects
)
SELECT row_id, column_name, size::INT AS size, d::INT AS distinct_elements FROM l WHERE size > d
"""

PROJECTS_IN_STATE_SQL = "SELECT * FROM investment_projects WHERE uf = 'DF'"


def count_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus copies of project records, ignoring lists and over all columns."""
    return dup.count_duplicates(projects(spark, base_dir))


def false_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that repeat on scalars but are unique once lists count."""
    return dup.false_duplicate_rows(projects(spark, base_dir))


def false_duplicate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many records are false duplicates, and how many project ids they concern."""
    return dup.false_duplicate_summary(projects(spark, base_dir))


def flagged_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project ids holding false duplicates, with counts and first flagged row."""
    return dup.flagged_keys(projects(spark, base_dir))


def rows_of_flagged_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """All records of each project id that has a false duplicate, for review."""
    rows = dup.rows_of_flagged_keys(projects(spark, base_dir))
    return rows.select(ROW_ID, KEY, "situacao", "subTipos", "executores", "flagged")


def differing_list_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which list columns disagree across the records of each flagged id."""
    return dup.differing_list_columns(projects(spark, base_dir)).select(
        "key", "column_name", "distinct_values", "rows"
    )


def merge_false_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that agree on every scalar merged into one that loses no list element."""
    return dup.merge_variants(projects(spark, base_dir))


def conflict_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The differing list values of each flagged id side by side, record by record."""
    return dup.conflict_values(projects(spark, base_dir))


def conflict_report_lines(
    spark: SparkSession, base_dir: str, report_path: str | None = None
) -> DataFrame:
    """The false-duplicate report, one row per numbered line, also written in order
    as one text file (to ``report_path``, or a fresh folder under the session's
    checkpoint folder)."""
    lines = dup.conflict_report_lines(projects(spark, base_dir)).transform(materialize)
    dup.write_report(lines, report_path or scratch_path(spark, "conflict-report"))
    return lines


def duplicate_variant_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of scalar copies that differ in their lists, with how many variants
    they hold and how many of those occur once."""
    return dup.variant_groups(projects(spark, base_dir))


def mark_repeat_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flags on each record that repeats an earlier one."""
    return dup.mark_repeats(projects(spark, base_dir))


def deduplicate_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project records without exact copies, the first of each group kept."""
    return dup.deduplicate(projects(spark, base_dir))


def scalar_columns_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record table without its list columns."""
    df = projects(spark, base_dir)
    return df.drop(*array_columns(df))


def repeated_list_elements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose lists repeat an element."""
    return dup.repeated_list_elements(projects(spark, base_dir))


def projects_in_state(spark: SparkSession, base_dir: str, state: str = "DF") -> DataFrame:
    """Records of one state, compared exactly as the listing's filter does."""
    return projects(spark, base_dir).where(F.col("uf") == F.lit(state))


def list_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns of the record table are lists, read from the schema."""
    df = projects(spark, base_dir)
    rows = [
        (f.name, pos, f.dataType.typeName() == "array", sql_type(f.dataType))
        for pos, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "column_name string, column_pos int, is_list boolean, data_type string"
    )

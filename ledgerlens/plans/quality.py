"""Data-quality jobs over the project register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import projects


def code_like_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project names that are only a dotted classification code."""
    return quality.code_like_names(projects(spark, base_dir))


def boilerplate_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock beneficiary sentences repeated across records."""
    return quality.boilerplate_values(projects(spark, base_dir))


def all_caps_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beneficiary values written wholly in capitals."""
    return quality.all_caps_values(projects(spark, base_dir))


def mixed_category_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the linked-policy field is a category and how far free text."""
    return quality.mixed_category_usage(projects(spark, base_dir))


def organization_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One organisation name under several codes."""
    return quality.organization_code_conflicts(projects(spark, base_dir))


def zero_duration_investments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Investments of one to ten million planned to last zero days."""
    return quality.zero_duration_investments(projects(spark, base_dir))


def funding_investment_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose funding sources sum to more or less than the planned investment."""
    return quality.funding_investment_gaps(projects(spark, base_dir))


def subtype_parent_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subtypes found under more than one parent type."""
    return quality.subtype_parent_conflicts(projects(spark, base_dir))


def blank_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blank and null cells per text column."""
    return quality.blank_value_counts(projects(spark, base_dir))


def non_numeric_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text where a whole number belongs."""
    return quality.non_numeric_values(projects(spark, base_dir))


def defect_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records grouped by their shared blank-field defects."""
    return quality.defect_signatures(projects(spark, base_dir))


def quality_findings(
    spark: SparkSession, base_dir: str, findings_path: str | None = None
) -> DataFrame:
    """Every anomaly of every record in one findings table, written to
    ``findings_path`` (or a fresh folder under the session's checkpoint folder) and
    returned as stored."""
    target = findings_path or scratch_path(spark, "quality-findings")
    quality.quality_findings(projects(spark, base_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- reference SQL

_WS = "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F}\\x{85}\\pZ]"
_BLANK = "regexp_full_match(@c, '" + _WS + "*')"
_STRICT_LONG = (
    "(regexp_full_match(trim({c}, ' \\t\\n\\r\\f\\v'), '[+-]?[0-9]+') "
    "AND TRY_CAST(trim({c}, ' \\t\\n\\r\\f\\v') AS BIGINT) IS NOT NULL)"
)
_DATE = """CASE
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S')::DATE
  WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({c}, '%d/%m/%Y')::DATE
END"""

CODE_LIKE_NAMES_SQL = (
    "SELECT row_id, idUnico, name FROM investment_projects WHERE regexp_full_match("
    "regexp_replace(name, '^" + _WS + "+|" + _WS + "+$', '', 'g'), '[0-9][0-9A-Z]*(\\.[0-9A-Z]+)+')"
)

ALL_CAPS_VALUES_SQL = """
SELECT row_id, populacaoBeneficiada AS value FROM investment_projects
WHERE regexp_matches(populacaoBeneficiada, '\\pL') AND populacaoBeneficiada = upper(populacaoBeneficiada)
"""

ZERO_DURATION_INVESTMENTS_SQL = (
    "SELECT row_id, idUnico, investment, " + _DATE.format(c="planned_start") + " AS planned_start "
    "FROM investment_projects WHERE investment BETWEEN 1000000 AND 10000000 AND "
    + _DATE.format(c="planned_start") + " = " + _DATE.format(c="planned_end")
)

FUNDING_INVESTMENT_GAPS_SQL = """
WITH f AS (
    SELECT row_id, idUnico, CASE WHEN NOT isnan(investment) THEN investment END AS investment,
           [x.amount FOR x IN fontesDeRecurso IF x.amount IS NOT NULL AND NOT isnan(x.amount)] AS amounts
    FROM investment_projects
), t AS (
    SELECT row_id, idUnico, investment,
           list_reduce(list_prepend(0.0::DOUBLE, amounts), lambda acc, x: acc + x) AS funded_total,
           len(amounts)::BIGINT AS sources
    FROM f
)
SELECT row_id, idUnico, investment, funded_total, sources, funded_total - investment AS gap,
       CASE WHEN funded_total - investment > 0 THEN 'over' ELSE 'under' END AS direction
FROM t
WHERE investment IS NOT NULL AND sources > 0 AND abs(funded_total - investment) > 0.005
"""

SUBTYPE_PARENT_CONFLICTS_SQL = """
WITH e AS (SELECT row_id, unnest(subTipos) AS s FROM investment_projects)
SELECT s.id AS subtype_id, s.descricao AS description, list_sort(list_distinct(list(s.idTipo))) AS parents,
       count(DISTINCT row_id)::BIGINT AS projects
FROM e GROUP BY s.id, s.descricao HAVING count(DISTINCT s.idTipo) > 1
"""

NON_NUMERIC_VALUES_SQL = (
    "WITH c AS (SELECT 'qdtEmpregosGerados' AS column_name, qdtEmpregosGerados AS value FROM investment_projects "
    "UNION ALL SELECT 'populacaoBeneficiada', populacaoBeneficiada FROM investment_projects) "
    "SELECT column_name, value, count(*)::BIGINT AS rows FROM c WHERE value IS NOT NULL AND NOT "
    + _STRICT_LONG.format(c="value") + " GROUP BY column_name, value"
)

DEFECT_SIGNATURES_SQL = (
    "WITH s AS (SELECT list_filter([CASE WHEN " + _BLANK.replace("@c", "cep") + " THEN 'blank_cep' END, "
    "CASE WHEN " + _BLANK.replace("@c", "endereco") + " THEN 'blank_endereco' END, "
    "CASE WHEN " + _BLANK.replace("@c", "qdtEmpregosGerados") + " THEN 'blank_qdtEmpregosGerados' END, "
    "CASE WHEN " + _BLANK.replace("@c", "populacaoBeneficiada") + " THEN 'blank_populacaoBeneficiada' END], "
    "lambda x: x IS NOT NULL) AS r FROM investment_projects) "
    "SELECT array_to_string(r, ',') AS signature, len(r)::INT AS rules, count(*)::BIGINT AS rows "
    "FROM s WHERE len(r) > 0 GROUP BY r"
)

BLANK_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"count(*) FILTER (WHERE " + _BLANK.replace("@c", c) + ")::BIGINT AS blanks FROM investment_projects"
    for c in (
        "idUnico", "name", "descricao", "uf", "cep", "endereco", "situacao", "natureza", "planned_start",
        "planned_end", "dataCadastro", "qdtEmpregosGerados", "populacaoBeneficiada",
        "descPopulacaoBeneficiada", "descPlanoNacionalPoliticaVinculado",
    )
)

MIXED_CATEGORY_USAGE_SQL = (
    "WITH v AS (SELECT regexp_replace(descPlanoNacionalPoliticaVinculado, '^" + _WS + "+|" + _WS + "+$', '', 'g') AS v "
    "FROM investment_projects), c AS (SELECT v, count(*) AS n FROM v WHERE v IS NOT NULL AND v <> '' GROUP BY v), "
    "t AS (SELECT sum(n) AS total FROM c), "
    "l AS (SELECT CASE WHEN n >= greatest(3, 0.01 * total) THEN 'category' ELSE 'free_text' END AS usage, v, n FROM c, t), "
    "u AS (SELECT * FROM (VALUES ('category'), ('free_text')) x(usage)) "
    "SELECT u.usage, count(l.v)::BIGINT AS distinct_values, coalesce(sum(l.n), 0)::BIGINT AS rows, "
    "sum(l.n * length(l.v)) / sum(l.n) AS avg_length FROM u LEFT JOIN l USING (usage) GROUP BY u.usage"
)

_FOLD = (
    "nullif(regexp_replace(regexp_replace(lower(strip_accents(@c)), '" + _WS + "+', ' ', 'g'), "
    "'^ | $', '', 'g'), '')"
)

BOILERPLATE_VALUES_SQL = (
    "WITH f AS (SELECT idUnico, descPopulacaoBeneficiada AS raw, "
    + _FOLD.replace("@c", "descPopulacaoBeneficiada")
    + " AS value_norm FROM investment_projects) SELECT value_norm, count(*)::BIGINT AS rows, "
    "count(DISTINCT idUnico)::BIGINT AS projects, min(raw) AS example FROM f WHERE value_norm IS NOT NULL "
    "GROUP BY value_norm HAVING count(*) >= 3"
)

ORGANIZATION_CODE_CONFLICTS_SQL = (
    "WITH e AS (SELECT unnest(tomadores) AS o FROM investment_projects UNION ALL "
    "SELECT unnest(executores) FROM investment_projects UNION ALL SELECT unnest(repassadores) FROM investment_projects), "
    "f AS (SELECT o.name AS name, o.codigo AS codigo, " + _FOLD.replace("@c", "o.name") + " AS name_norm FROM e) "
    "SELECT name_norm, list_sort(list_distinct(list(codigo))) AS codes, list_sort(list_distinct(list(name))) AS spellings, "
    "count(*)::BIGINT AS uses FROM f WHERE name_norm IS NOT NULL GROUP BY name_norm HAVING count(DISTINCT codigo) > 1"
)

QUALITY_FINDINGS_SQL = (
    "SELECT row_id, 'code_like_name' AS rule, 'name' AS column_name, name AS value FROM ("
    + CODE_LIKE_NAMES_SQL + ") UNION ALL "
    "SELECT row_id, 'all_caps', 'populacaoBeneficiada', value FROM (" + ALL_CAPS_VALUES_SQL + ") UNION ALL "
    "SELECT row_id, 'zero_duration', 'investment', investment::VARCHAR FROM (" + ZERO_DURATION_INVESTMENTS_SQL + ") UNION ALL "
    + " UNION ALL ".join(
        f"SELECT row_id, 'blank', '{c}', {c} FROM investment_projects WHERE " + _BLANK.replace("@c", c)
        for c in ("cep", "endereco", "qdtEmpregosGerados", "populacaoBeneficiada")
    )
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT row_id, 'non_numeric', '{c}', {c} FROM investment_projects WHERE {c} IS NOT NULL AND NOT "
        + _STRICT_LONG.format(c=c)
        for c in ("qdtEmpregosGerados", "populacaoBeneficiada")
    )
    + " UNION ALL SELECT DISTINCT e.row_id, 'subtype_parent_conflict', 'subTipos', e.s.id::VARCHAR FROM "
    "(SELECT row_id, unnest(subTipos) AS s FROM investment_projects) e JOIN (" + SUBTYPE_PARENT_CONFLICTS_SQL + ") c "
    "ON e.s.id IS NOT DISTINCT FROM c.subtype_id AND e.s.descricao IS NOT DISTINCT FROM c.description"
)

"""The register as a whole: keeping it in line with new downloads, and what it says about
projects, their calendar, their places and the bodies behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import explain, history, quality, relational, spread, sync
from ledgerlens.operators.clean import clean_projects, type_columns
from ledgerlens.operators.duplicates import deduplicate
from ledgerlens.plans.analysis import organization_identity_groups
from ledgerlens.plans.cleaning import ORGANIZATION_DIMENSION_SQL, TYPE_PROJECT_COLUMNS_SQL
from ledgerlens.plans.duplicates import DEDUPLICATE_PROJECTS_SQL, LISTS_SQL, SCALARS_SQL
from ledgerlens.plans.geocoding import COMBINED_PROJECT_COORDINATES_SQL, postcode_points
from ledgerlens.plans.quality import QUALITY_FINDINGS_SQL
from ledgerlens.schema import KEY, ROW_ID
from ledgerlens.session import materialize, scratch_path
from ledgerlens.sources import pages as pg
from ledgerlens.sources.tables import API_PAGES, REDOWNLOADED, projects, read_table, read_version, write_version


def sync_register(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """What a new download of the register adds, revises and removes, per project id.

    The changes are written as a table under ``<target>/changes``, and the register in line
    with the download under ``<target>/register``. The next run compares with that copy, and
    so reports nothing for the same download. Without a target a fresh folder is used."""
    target = target or scratch_path(spark, "register")
    stored = read_version(spark, f"{target}/register")
    stored = projects(spark, base_dir) if stored is None else stored
    downloaded = read_table(spark, base_dir, REDOWNLOADED)
    records = sync.record_sets(stored, downloaded).transform(materialize)
    changes = write_version(sync.register_changes(stored, downloaded, records), f"{target}/changes")
    write_version(sync.synchronized(stored, downloaded, records), f"{target}/register")
    return changes


def publish_download(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Turn a finished download into the published register.

    The raw pages are saved under ``<target>/pages`` first. Of equal records the first counts.
    Those without an id or from another state are set aside with the reason, as a table under
    ``<target>/rejected``; the others are typed, placed on the map and stored under
    ``<target>/published``. A rerun replaces both tables by a new version. Returns the rows of
    both. Without a target a fresh folder is used."""
    target = target or scratch_path(spark, "publication")
    latest = pg.latest_good_attempts(read_table(spark, base_dir, API_PAGES))
    pg.land_pages(latest, f"{target}/pages")
    landed = pg.read_landed(spark, f"{target}/pages").join(latest.select("page"), "page", "left_semi")
    # Numbered by page and position, whatever the page size was.
    records = pg.unwrap_records(landed).withColumn(ROW_ID, F.shiftleft(F.col("page").cast("long"), 32) + F.col("pos"))
    records = deduplicate(records.drop("page", "pos").transform(materialize))
    raw = records.select(ROW_ID, F.col("cep").alias("raw_cep"))
    points = postcode_points(spark, base_dir, raw.select(F.col("raw_cep").alias("key")).where("key is not null"))
    placed = raw.join(points.withColumnRenamed("cep", "raw_cep"), "raw_cep", "left").drop("raw_cep")
    rejected = F.when(F.col("id_unico").isNull(), "no_id").when(F.col("uf") != "DF", "other_state")
    rows = (
        type_columns(records)
        .join(placed, ROW_ID)
        .withColumn("rejected", rejected)
        .select(
            F.shiftright(ROW_ID, 32).cast("int").alias("page"),
            F.col(ROW_ID).bitwiseAND(0xFFFFFFFF).cast("int").alias("pos"),
            *("id_unico", "name", "situacao", "natureza", "cep", "investment", "planned_start", "planned_end"),
            *[F.when(F.col("rejected").isNull(), F.col(c)).alias(c) for c in ("lat", "lon", "source")],
            "rejected",
        )
        .transform(materialize)
    )
    published = write_version(rows.where("rejected is null"), f"{target}/published")
    return published.unionByName(write_version(rows.where("rejected is not null"), f"{target}/rejected"))


def current_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per project, from its latest registration."""
    return history.current_records(projects(spark, base_dir))


def planned_works_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects that start, end and are under way in each month, and their investment."""
    return spread.monthly_load(clean_projects(projects(spark, base_dir)))


def project_map_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects and investment per web map tile at several zoom levels."""
    rows = deduplicate(projects(spark, base_dir)).where("cep is not null")
    amount = F.col("investment").try_cast("decimal(28,6)")
    per_postcode = rows.groupBy("cep").agg(F.count(F.lit(1)).alias("records"), F.sum(amount).alias("amount"))
    return spread.map_tiles(per_postcode.join(postcode_points(spark, base_dir), "cep"))


def funding_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned investment from each funding body to each executing body."""
    df = projects(spark, base_dir)
    groups = organization_identity_groups(spark, base_dir).select("codigo", "group_id")
    flows = spread.flows_between(deduplicate(df), groups)
    names = relational.organization_dimension(relational.organization_bridge(df)).select("codigo", "name").transform(materialize)
    for side in ("funder", "executor"):
        flows = flows.join(names.select(F.col("codigo").alias(f"{side}_id"), F.col("name").alias(f"{side}_name")), f"{side}_id", "left")
    return flows.select("funder_id", "executor_id", "funder_name", "executor_name", "records", "total_investment")


def investment_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects whose investment is far from that of other projects of their type."""
    rows = deduplicate(projects(spark, base_dir)).where("investment > 0")
    rows = rows.select(ROW_ID, KEY, F.get("tipos", F.lit(0))["id"].alias("type_id"), "investment", F.log10("investment").alias("size"))
    found = spread.outliers(rows.transform(materialize), "size", "type_id")
    return found.select(ROW_ID, KEY, "type_id", "investment", F.pow(F.lit(10.0), "median").alias("typical_investment"), "side")


def site_work_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """When works overlap at one postcode: each unbroken period, and how busy it gets."""
    df = projects(spark, base_dir)
    typed = type_columns(df).select(ROW_ID, "cep", "planned_start", "planned_end", "investment")
    return spread.work_periods(typed.join(history.current_records(df).select(ROW_ID), ROW_ID, "left_semi"))


def attribute_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each pair of project attributes goes together."""
    df = projects(spark, base_dir)
    rows = clean_projects(df).join(explain.first_ids(df), ROW_ID)
    return explain.associations(rows, ["uf", "situacao", "natureza", "is_bim", "axis", "type", "subtype"])


def axis_distinctive_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that set the projects of each thematic axis apart from all others."""
    rows = deduplicate(projects(spark, base_dir)).withColumn("axes", F.col("eixos.id"))
    found = explain.distinctive_words(rows, ["name", "descricao"], "axes")
    return found.withColumnsRenamed({"group": "axis_id", "group_rows": "axis_rows"})


def investment_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How planned investment varies with duration, kind and axis, the others held equal."""
    df = projects(spark, base_dir)
    rows = clean_projects(df).join(explain.first_ids(df), ROW_ID)
    rows = rows.where("investment > 0 and planned_days >= 0 and natureza is not null and axis is not null")
    size = F.log10(F.col("investment").cast("double"))
    return explain.drivers(rows.select("natureza", "axis", size.alias("size"), (F.col("planned_days") / 365).alias("years")))


def plan_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects whose planned investment or end differs between two downloads."""
    return history.plan_revisions(projects(spark, base_dir), read_table(spark, base_dir, REDOWNLOADED))


def defects_by_organization(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each recipient body's records have a defect, by rule."""
    df = projects(spark, base_dir)
    codes = F.array_distinct(F.filter("tomadores.codigo", lambda c: c.isNotNull()))
    members = df.select(ROW_ID, F.explode_outer(codes).alias("codigo"))
    defects = quality.defects_by_group(df, quality.quality_findings(df).transform(materialize), members, "codigo")
    names = relational.organization_dimension(relational.organization_bridge(df)).select("codigo", "name")
    return defects.join(names, "codigo", "left").select(
        "codigo", "rule", "name", "records", "defective", "share", "overall_share"
    )


# ---------------------------------------------------------------- reference SQL

_CLEAN = f"SELECT t.* FROM ({TYPE_PROJECT_COLUMNS_SQL}) t WHERE row_id IN (SELECT row_id FROM ({DEDUPLICATE_PROJECTS_SQL}))"

_COLUMNS = f"{SCALARS_SQL}, {LISTS_SQL}".split(", ")

SYNC_REGISTER_SQL = f"""
WITH r AS (
  SELECT {SCALARS_SQL}, {LISTS_SQL}, bool_or(old) AS old, bool_or(NOT old) AS new
  FROM (SELECT {SCALARS_SQL}, {LISTS_SQL}, true AS old FROM investment_projects
        UNION ALL SELECT {SCALARS_SQL}, {LISTS_SQL}, false FROM redownloaded_projects)
  GROUP BY ALL
), k AS (
  SELECT idUnico, count(*) FILTER (WHERE old) AS stored_records, count(*) FILTER (WHERE new) AS downloaded_records,
         count(*) FILTER (WHERE new AND NOT old) AS new_records, count(*) FILTER (WHERE old AND NOT new) AS gone_records
  FROM r GROUP BY idUnico
), c AS ({" UNION ALL ".join(
    f"SELECT idUnico, {i} AS pos, '{c}' AS name FROM (SELECT idUnico, to_json({c})::VARCHAR AS v, bool_or(old) AS o, bool_or(new) AS n FROM r GROUP BY 1, 2) WHERE o != n GROUP BY idUnico"
    for i, c in enumerate(_COLUMNS))}
), l AS (SELECT idUnico, list(name ORDER BY pos) AS names FROM c GROUP BY idUnico)
SELECT k.idUnico, CASE WHEN stored_records = 0 THEN 'added' WHEN downloaded_records = 0 THEN 'removed' ELSE 'changed' END AS change,
       stored_records, downloaded_records, new_records, gone_records,
       CASE WHEN stored_records > 0 AND downloaded_records > 0 THEN coalesce(names, []) END AS changed_columns
FROM k LEFT JOIN l ON k.idUnico IS NOT DISTINCT FROM l.idUnico WHERE new_records + gone_records > 0
"""

CURRENT_PROJECTS_SQL = f"""
WITH p AS (
  SELECT i.*, t.registered_at AS registered, CASE WHEN i.idUnico IS NULL THEN i.row_id END AS own
  FROM investment_projects i JOIN ({TYPE_PROJECT_COLUMNS_SQL}) t USING (row_id)
), g AS (
  SELECT idUnico, own, min(registered) AS first_registered, count(DISTINCT ({SCALARS_SQL}, {LISTS_SQL})) AS records,
         list_sort(list_distinct(flatten(list([s.id FOR s IN coalesce(subTipos, [])])))) AS subtypes,
         list_sort(list_distinct(flatten(list([e.codigo FOR e IN coalesce(executores, [])])))) AS executors
  FROM p GROUP BY idUnico, own
), c AS (
  SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY idUnico, own ORDER BY registered DESC NULLS LAST, row_id) = 1
)
SELECT c.row_id, c.idUnico, c.name, c.situacao, c.investment, first_registered, c.registered, records, subtypes, executors
FROM c JOIN g ON c.idUnico IS NOT DISTINCT FROM g.idUnico AND c.own IS NOT DISTINCT FROM g.own
"""

PLANNED_WORKS_CALENDAR_SQL = f"""
WITH c AS (
  SELECT date_trunc('month', planned_start)::DATE AS s, date_trunc('month', planned_end)::DATE AS e, investment
  FROM ({_CLEAN}) WHERE planned_end >= planned_start
), m AS (SELECT unnest(generate_series(min(s), max(e), INTERVAL 1 MONTH))::DATE AS month FROM c)
SELECT month, count(*) FILTER (WHERE s = month), count(*) FILTER (WHERE e = month), count(s),
       coalesce(sum(investment), 0)::DECIMAL(38,2)
FROM m LEFT JOIN c ON month BETWEEN s AND e GROUP BY month
"""

SITE_WORK_PERIODS_SQL = f"""
WITH p AS (
  SELECT t.row_id, t.cep, planned_start AS s, planned_end AS e, t.investment
  FROM ({TYPE_PROJECT_COLUMNS_SQL}) t JOIN ({CURRENT_PROJECTS_SQL}) c USING (row_id) WHERE t.cep IS NOT NULL AND planned_end >= planned_start
), o AS (
  SELECT *, coalesce(s > max(e) OVER (PARTITION BY cep ORDER BY s, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)::INT AS opens FROM p
), g AS (SELECT *, sum(opens) OVER (PARTITION BY cep ORDER BY s, row_id ROWS UNBOUNDED PRECEDING) AS period FROM o),
b AS (
  SELECT cep, period, max(n) AS busiest FROM (
    SELECT d.cep, d.period, d.s, count(*) AS n FROM (SELECT DISTINCT cep, period, s FROM g) d
    JOIN g ON g.cep = d.cep AND d.s BETWEEN g.s AND g.e GROUP BY ALL) GROUP BY ALL
)
SELECT cep, min(s), max(e), count(*), any_value(busiest), coalesce(sum(investment), 0)::DECIMAL(38,2)
FROM g JOIN b USING (cep, period) GROUP BY cep, period
"""

_ATTRIBUTES = ["uf", "situacao", "natureza", "is_bim", "axis", "type", "subtype"]

ATTRIBUTE_ASSOCIATIONS_SQL = f"""
WITH c AS (
  SELECT t.*, eixos[1].id AS axis, tipos[1].id AS type, subTipos[1].id AS subtype FROM ({_CLEAN}) t JOIN investment_projects USING (row_id)
), p AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, {a}::VARCHAR AS a, {b}::VARCHAR AS b FROM c WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for i, a in enumerate(_ATTRIBUTES) for b in _ATTRIBUTES[i + 1:])}
), r AS (SELECT x, y, a, count(*) AS na FROM p GROUP BY ALL), s AS (SELECT x, y, b, count(*) AS nb FROM p GROUP BY ALL),
n AS (SELECT x, y, count(*) AS n, count(DISTINCT a) AS va, count(DISTINCT b) AS vb FROM p GROUP BY ALL),
o AS (SELECT x, y, a, b, count(*) AS seen FROM p GROUP BY ALL),
k AS (
  SELECT x, y, sum((coalesce(seen, 0) - na * nb / n) ** 2 / (na * nb / n)) AS chi2
  FROM r JOIN s USING (x, y) JOIN n USING (x, y) LEFT JOIN o USING (x, y, a, b) GROUP BY ALL
)
SELECT x, y, n, va, vb, CASE WHEN least(va, vb) > 1 THEN chi2 END, CASE WHEN least(va, vb) > 1 THEN sqrt(chi2 / (n * (least(va, vb) - 1))) END
FROM n JOIN k USING (x, y)
"""

AXIS_DISTINCTIVE_WORDS_SQL = f"""
WITH d AS (
  SELECT row_id, list_distinct([e.id FOR e IN eixos IF e.id IS NOT NULL]) AS ids,
         list_distinct(regexp_extract_all(lower(strip_accents(concat_ws(' ', name, descricao))), '\\pL+')) AS words
  FROM ({DEDUPLICATE_PROJECTS_SQL}) WHERE len([e.id FOR e IN eixos IF e.id IS NOT NULL]) > 0
), w AS (SELECT row_id, ids, unnest(words) AS word FROM d), a AS (SELECT axis, count(*) AS r FROM (SELECT unnest(ids) AS axis FROM d) GROUP BY ALL),
t AS (SELECT word, count(*) AS c FROM w GROUP BY ALL), b AS (SELECT axis, word, count(*) AS k FROM (SELECT unnest(ids) AS axis, word FROM w) GROUP BY ALL),
m AS (SELECT count(*) AS n FROM d), q AS (SELECT axis, word, k, r, c - k AS ko, n - r AS ro, n FROM b JOIN t USING (word) JOIN a USING (axis), m),
z AS (
  SELECT *, 2 * (k * ln(k * n / (r * (k + ko))) + CASE WHEN ko > 0 THEN ko * ln(ko * n / (ro * (k + ko))) ELSE 0 END
    + CASE WHEN r > k THEN (r - k) * ln((r - k) * n / (r * (n - k - ko))) ELSE 0 END
    + CASE WHEN ro > ko THEN (ro - ko) * ln((ro - ko) * n / (ro * (n - k - ko))) ELSE 0 END) AS score
  FROM q WHERE k * ro > ko * r
)
SELECT axis, row_number() OVER (PARTITION BY axis ORDER BY round(score, 9) DESC, word) AS rank, word, k, r, ko, ro, score FROM z QUALIFY rank <= 20
"""

PROJECT_MAP_TILES_SQL = f"""
WITH p AS (
  SELECT cep, investment, lat, lon, radians(lat) AS r FROM ({DEDUPLICATE_PROJECTS_SQL}) JOIN ({COMBINED_PROJECT_COORDINATES_SQL}) USING (row_id)
  WHERE abs(lat) <= 85.05 AND lon >= -180 AND lon < 180
)
SELECT z::INT, floor((lon + 180) / 360 * 2 ** z)::BIGINT AS x, floor((1 - ln(tan(r) + 1 / cos(r)) / pi()) / 2 * 2 ** z)::BIGINT AS y,
       count(*), count(DISTINCT cep), round(coalesce(sum(investment::DECIMAL(28,6)), 0), 2)::DECIMAL(38,2)
FROM p, (VALUES (8), (10), (12), (14)) v(z) GROUP BY ALL
"""

INVESTMENT_OUTLIERS_SQL = f"""
WITH p AS (SELECT *, log10(investment) AS x, tipos[1].id AS type_id FROM ({DEDUPLICATE_PROJECTS_SQL}) WHERE investment > 0),
q AS (SELECT type_id, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3 FROM p GROUP BY type_id)
SELECT row_id, idUnico, p.type_id, investment, 10 ** q2, CASE WHEN x < q1 THEN 'low' ELSE 'high' END
FROM p JOIN q ON p.type_id IS NOT DISTINCT FROM q.type_id
WHERE x < q1 - 1.5 * (q3 - q1) - 1e-9 OR x > q3 + 1.5 * (q3 - q1) + 1e-9
"""

_CURRENT_PLAN = """
SELECT p.idUnico, t.investment, t.planned_end FROM {table} p JOIN ({typed}) t USING (row_id) WHERE p.idUnico IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.idUnico ORDER BY registered_at DESC NULLS LAST, row_id) = 1
"""

PLAN_REVISIONS_SQL = f"""
WITH a AS ({_CURRENT_PLAN.format(table="investment_projects", typed=TYPE_PROJECT_COLUMNS_SQL)}),
b AS ({_CURRENT_PLAN.format(table="redownloaded_projects", typed=TYPE_PROJECT_COLUMNS_SQL.replace("investment_projects", "redownloaded_projects"))})
SELECT a.idUnico, a.investment, b.investment, CASE WHEN a.investment IS NULL AND b.investment IS NULL THEN 0 ELSE b.investment - a.investment END,
       a.planned_end, b.planned_end, CASE WHEN a.planned_end IS NULL AND b.planned_end IS NULL THEN 0 ELSE b.planned_end - a.planned_end END
FROM a JOIN b USING (idUnico)
WHERE a.investment IS DISTINCT FROM b.investment OR a.planned_end IS DISTINCT FROM b.planned_end
"""

DEFECTS_BY_ORGANIZATION_SQL = f"""
WITH f AS (SELECT DISTINCT row_id, rule FROM ({QUALITY_FINDINGS_SQL})),
b AS (
  SELECT row_id, unnest(CASE WHEN len(c) > 0 THEN c ELSE [NULL] END) AS codigo
  FROM (SELECT row_id, list_distinct([t.codigo FOR t IN coalesce(tomadores, []) IF t.codigo IS NOT NULL]) AS c FROM investment_projects)
), n AS (SELECT codigo, count(*) AS records FROM b GROUP BY codigo),
d AS (SELECT codigo, rule, count(*) AS defective FROM b JOIN f USING (row_id) GROUP BY codigo, rule),
o AS (SELECT rule, count(*) / (SELECT count(*) FROM investment_projects) AS overall FROM f GROUP BY rule)
SELECT d.codigo, d.rule, name, records, defective, defective / records, overall
FROM d JOIN n ON d.codigo IS NOT DISTINCT FROM n.codigo JOIN o USING (rule)
LEFT JOIN (SELECT codigo, name FROM ({ORGANIZATION_DIMENSION_SQL})) g ON g.codigo = d.codigo
"""

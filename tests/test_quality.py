"""Each quality rule finds its planted defect and leaves its control alone."""

from __future__ import annotations

import unicodedata

from ledgerlens.operators import quality as q

BASE = {
    "row_id": 0, "idUnico": "1.53-00", "name": "Ponte 2.0", "cep": "70000-000", "endereco": "Rua A",
    "investment": 5.0, "planned_start": "2024-01-01", "planned_end": "2024-02-01",
    "qdtEmpregosGerados": "12", "populacaoBeneficiada": "100",
    "descPopulacaoBeneficiada": None, "descPlanoNacionalPoliticaVinculado": None,
}
SCHEMA = ("row_id bigint, idUnico string, name string, cep string, endereco string, investment double, "
          "planned_start string, planned_end string, qdtEmpregosGerados string, populacaoBeneficiada string, "
          "descPopulacaoBeneficiada string, descPlanoNacionalPoliticaVinculado string, "
          "tomadores array<struct<name:string,codigo:bigint>>, executores array<struct<name:string,codigo:bigint>>, "
          "repassadores array<struct<name:string,codigo:bigint>>, subTipos array<struct<id:bigint,descricao:string,idTipo:bigint>>")


def _table(spark, changes):
    rows = []
    for i, change in enumerate(changes):
        row = dict(BASE, row_id=i, tomadores=[], executores=[], repassadores=[], subTipos=[])
        row.update(change)
        rows.append(row)
    cols = [c.split(" ")[0] for c in SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SCHEMA)


def test_code_like_names(spark):
    df = _table(spark, [{"name": "11.222.3333.4A55.0001"}, {"name": "Ponte 2.0"}, {"name": " 26.782.2087.7T98.0025 "}, {"name": None}])
    assert sorted(r["row_id"] for r in q.code_like_names(df).collect()) == [0, 2]


def test_all_caps(spark):
    df = _table(spark, [{"populacaoBeneficiada": "AMPLIAÇÃO DA ESCOLA"}, {"populacaoBeneficiada": "Ampliação"}, {"populacaoBeneficiada": "1234"}, {"populacaoBeneficiada": None}])
    assert [r["row_id"] for r in q.all_caps_values(df).collect()] == [0]


def test_boilerplate_groups_across_case_accents_and_spacing(spark):
    stock = "Toda a população da região"
    variants = [stock, stock.upper(), "toda a  populacao da regiao", unicodedata.normalize("NFD", stock), " " + stock]
    df = _table(spark, [{"descPopulacaoBeneficiada": v} for v in variants] + [{"descPopulacaoBeneficiada": "Outra frase"}] * 2 + [{"descPopulacaoBeneficiada": " "}] * 3)
    rows = q.boilerplate_values(df).collect()
    assert [(r["value_norm"], r["rows"]) for r in rows] == [("toda a populacao da regiao", 5)]


def test_mixed_usage_splits_rows(spark):
    df = _table(spark, [{"descPlanoNacionalPoliticaVinculado": v} for v in ["Plano A"] * 4 + ["Plano B"] * 3 + ["uma frase livre", "outra frase", None, " "]])
    got = {r["usage"]: (r["distinct_values"], r["rows"]) for r in q.mixed_category_usage(df).collect()}
    assert got == {"category": (2, 7), "free_text": (2, 2)}


def test_organization_code_conflicts(spark):
    df = _table(spark, [
        {"tomadores": [("AGÊNCIA DE ÁGUAS", 1)], "executores": [("Agencia de Águas", 2)]},
        {"repassadores": [("Secretaria X", 5), ("SECRETARIA X", 5)]},
    ])
    rows = q.organization_code_conflicts(df).collect()
    assert [(r["name_norm"], list(r["codes"])) for r in rows] == [("agencia de aguas", [1, 2])]


def test_zero_duration(spark):
    same = {"planned_start": "2024-01-01", "planned_end": "01/01/2024"}
    df = _table(spark, [dict(same, investment=1e6), dict(same, investment=5e6), dict(same, investment=1e7),
                        dict(same, investment=999_999.0), {"investment": 5e6, "planned_end": "2024-01-02", "planned_start": "2024-01-01"},
                        dict(same, investment=5e6, planned_end=None)])
    assert sorted(r["row_id"] for r in q.zero_duration_investments(df).collect()) == [0, 1, 2]


def test_subtype_parent_conflicts(spark):
    df = _table(spark, [{"subTipos": [(7, "Obra", 1)]}, {"subTipos": [(7, "Obra", 2)]}, {"subTipos": [(8, "X", 1), (8, "X", 1)]}])
    rows = q.subtype_parent_conflicts(df).collect()
    assert [(r["subtype_id"], list(r["parents"]), r["projects"]) for r in rows] == [(7, [1, 2], 2)]


def test_blank_and_non_numeric(spark):
    df = _table(spark, [{"cep": ""}, {"cep": " "}, {"cep": "\t"}, {"cep": " "}, {"cep": None}, {"cep": "0"}])
    counts = {r["column_name"]: (r["nulls"], r["blanks"]) for r in q.blank_value_counts(df).collect()}
    assert counts["cep"] == (1, 4)
    df = _table(spark, [{"qdtEmpregosGerados": v} for v in ["muitos", " ", "12", None, " 35 ", "1.234", "12.0"]])
    bad = {r["value"] for r in q.non_numeric_values(df, ["qdtEmpregosGerados"]).collect()}
    assert bad == {"muitos", " ", "1.234", "12.0"}


def test_defect_signatures_group_shared_defects(spark):
    df = _table(spark, [{"cep": " ", "endereco": ""}] * 3 + [{"cep": " "}])
    got = {r["signature"]: (r["rules"], r["rows"]) for r in q.defect_signatures(df).collect()}
    assert got == {"blank_cep,blank_endereco": (2, 3), "blank_cep": (1, 1)}


def test_findings_one_row_per_broken_rule(spark):
    df = _table(spark, [{"name": "11.222.3333.4A55.0001", "cep": " "}, {}])
    rows = sorted((r["row_id"], r["rule"], r["column_name"]) for r in q.quality_findings(df).collect())
    assert rows == [(0, "blank", "cep"), (0, "code_like_name", "name")]


def test_funding_investment_gaps_on_odd_rows(spark):
    from ledgerlens.operators.quality import funding_investment_gaps

    schema = "row_id bigint, idUnico string, investment double, fontesDeRecurso array<struct<origin:string,amount:double>>"
    nan = float("nan")
    rows = [
        (1, "a", 100.0, [("Federal", 60.0), ("Estadual", 40.0)]),  # adds up
        (2, "b", 100.0, [("Federal", 60.0), ("Estadual", 39.99)]),  # one cent short
        (3, "c", 100.0, [("Federal", 150.0)]),  # over
        (4, "d", 100.0, [("Federal", None), ("Estadual", nan), ("Privado", 100.0)]),  # missing amounts skipped
        (5, "e", 100.0, [("Federal", None)]),  # no amount at all
        (6, "f", 100.0, []),
        (7, "g", 100.0, None),
        (8, "h", None, [("Federal", 5.0)]),  # no planned investment
        (9, "i", nan, [("Federal", 5.0)]),
        (10, None, 0.0, [("Federal", 0.0), ("Federal", 1.0)]),  # null id is kept
        (11, "k", 100.0, [None, ("Federal", 100.004)]),  # null element; within half a cent
    ]
    got = {
        (r["row_id"], round(r["funded_total"], 6), r["sources"], r["direction"]): round(r["gap"], 6)
        for r in funding_investment_gaps(spark.createDataFrame(rows, schema)).collect()
    }
    assert got == {
        (2, 99.99, 2, "under"): -0.01,
        (3, 150.0, 1, "over"): 50.0,
        (10, 1.0, 2, "over"): 1.0,
    }

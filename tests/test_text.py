"""Laws of the text expressions, checked against Python's Unicode handling."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.text import fold, is_blank, to_snake_case

ALPHABET = st.sampled_from(list("aAeEçÇãÃéÉíÍóÓôÔüÜйÅὰ ") + ["\t", " ", " ", "é", "Ã", "x", "Z", "1", ".", "-"])


def _python_fold(text):
    decomposed = unicodedata.normalize("NFD", text)
    stripped = "".join(c for c in decomposed if not unicodedata.combining(c)).lower()
    out = " ".join(stripped.split())
    return out or None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=20))
def test_fold_matches_unicode_rules_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", fold(F.col("t")).alias("f"), fold(fold(F.col("t"))).alias("ff")).collect()
    for r in rows:
        assert r["f"] == _python_fold(r["t"])
        assert r["ff"] == r["f"]


def test_blank_includes_unicode_spaces_not_null(spark):
    df = spark.createDataFrame([("",), (" ",), ("\t",), (" ",), ("　",), ("\n",), (None,), ("0",), (" a ",)], "t string")
    got = [r["b"] for r in df.select(is_blank(F.col("t")).alias("b")).collect()]
    assert got == [True, True, True, True, True, True, None, False, False]


def test_snake_case():
    assert to_snake_case("idUnico") == "id_unico"
    assert to_snake_case("descPlanoNacionalPoliticaVinculado") == "desc_plano_nacional_politica_vinculado"
    assert to_snake_case("isModeladaPorBim") == "is_modelada_por_bim"
    assert to_snake_case("row_id") == "row_id"
    assert to_snake_case("situação") == "situacao"


def test_forms_of_one_text_fold_alike(spark):
    # Every script whose letters have a composed and a decomposed form.
    texts = ["각하 한글 가", "한국어 abc", "がぎ", "Å Ω", "\U0001d15e", "ὰᾳ", "क़", "יִ", "ấ"]
    forms = [unicodedata.normalize(form, t) for t in texts for form in ("NFC", "NFD")]
    got = [r[0] for r in spark.createDataFrame(list(enumerate(forms)), "i int, t string").orderBy("i").select(fold(F.col("t"))).collect()]
    assert got[::2] == got[1::2]
    assert len(set(got)) == len(texts)

"""Operators that read each text on its own, and packing and mixing."""

import random
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import jobs, language_id
from ledgerlens.llm.mixing import mix_documents, plan_mix
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.preference_format import format_preferences
from ledgerlens.llm.repetition import quality_by_repetition
from ledgerlens.llm.secret_scan import find_secrets
from ledgerlens.llm.toxicity import deal_labelled, train_toxicity


def table(spark, texts, sources=None):
    rows = [(i, t, (sources or ["s"] * len(texts))[i]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_packing_is_a_round_trip(spark):
    texts = [None, "", "a  b\n c", "x \t \ny", *(f"word{i} " * (i * 7) for i in range(60)), "long text, " * 3000]
    pieces = pack_documents(table(spark, texts), size=64, windows=4, keep_ids=True).toPandas()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        want = b"".join(i.to_bytes(4, "little") for i in [*encode(texts[doc] or "", add_special_tokens=False).ids, 0])
        assert b"".join(own["ids"]) == want
        assert (own["doc_tokens"] == len(want) // 4).all()
        assert [zlib.crc32(i) for i in own["ids"]] == list(own["ids_crc32"])
    assert set(pieces["doc_id"]) == set(range(len(texts)))
    used = []
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own["offset"]) == [0, *own["length"].cumsum()[:-1]]
        used.append(own["length"].sum())
    assert max(used) == 64 and sum(used) > 0.97 * 64 * len(used)


def test_mix_meets_targets(spark):
    texts = [" ".join("w" * (1 + i % 9)) for i in range(300)] + [None, " "]
    sources = [("a", "b", "c", None)[min(i % 7, 3)] for i in range(302)]
    docs = table(spark, texts, sources)
    plan = plan_mix(docs, block_words=40)
    by_source = plan.join(docs.drop("text"), "doc_id").groupBy("source").agg(
        F.sum("size").alias("size"), F.max("source_size").alias("told"), F.max("target").alias("target"), F.sum("taken").alias("taken")
    )
    rows = by_source.collect()
    assert sum(r.target for r in rows) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(r.taken - r.target) <= 1 and r.told == r["size"] and r.target <= 3 * r["size"] for r in rows)
    assert plan.where("taken > 3 * size").count() == 0
    mixed = mix_documents(docs, block_words=40)
    assert mixed.columns == docs.columns
    words = mixed.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    assert words == sum(r.taken for r in rows)
    assert plan_mix(docs.limit(0)).collect() == []


def test_secrets(spark):
    # Credentials made up for the test.
    texts = [None, "é token: 'abc123' x", "TOKEN=ab secret=abcdef1", "token:token:abcdef", "AKIA" + "A1" * 9, "f" * 24 + "\n" + "f" * 23]
    got = {r.doc_id: r.spans for r in find_secrets(table(spark, texts)).collect()}
    assert got == {0: "", 1: "assign:2:16", 2: "assign:9:23", 3: "", 4: "access:0:22", 5: "hex:0:24"}


def test_repetition(spark):
    unique = " ".join(f"w{i}" for i in range(100))
    texts = [None, unique, " ".join(["a b c d e f g h i j"] * 5), f"{unique}\nsame line #\nsame line #"]
    got = {r.doc_id: r for r in quality_by_repetition(table(spark, texts)).collect()}
    assert [got[i].kept for i in range(4)] == [False, True, False, True]
    assert (got[2].n_repeat_words, got[2].longest_repeat) == (50, 40)
    assert (got[3].n_dup_lines, got[3].n_symbols, got[3].n_repeat_words) == (1, 2, 0)


def test_preferences_share_their_prompt(spark):
    # Turns made up for the test.
    turns = [(1, c, t, r, x) for c, end in ((True, "yes"), (False, "no")) for t, r, x in ((0, "user", "hi"), (1, "assistant", end))]
    turns.append((2, None, 0, None, None))
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(turns, "pair_id long, chosen boolean, turn int, role string, text string")).collect()}
    assert got[1].prompt == "<|user|>\nhi\n" and got[1].prompt_turns == 1
    assert [tuple(s) for s in got[1].rejected] == [("<|assistant|>\n", False), ("no\n", True)]
    assert got[2].prompt == "" and got[2].chosen == []


def test_classifiers_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    known = jobs.documents(spark, folder).select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).join(known, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")
    rows = jobs.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").select("predicted", "toxic").collect()
    hits = sum(r.predicted * r.toxic for r in rows)
    assert hits > 0.8 * sum(r.toxic for r in rows)
    assert hits > 0.8 * sum(r.predicted for r in rows)


def test_toxicity_is_learned_from_every_label(spark):
    rows = spark.range(12_000).selectExpr(
        "id as doc_id", "concat('word', id, ' and more') as text", "int(id % 7 = 0) as toxic",
        "if(id % 600 = 0, concat('rare', id), 'common') as lang",
    )
    assert len(train_toxicity(rows).thresholds) == 21


def test_labels_of_any_number_reach_texts_by_one_shuffle(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "'some text' as text", "'en' as lang")
    for count, tasks in ((100, 1), (20_000, 3)):
        labels = spark.range(count).selectExpr("id as doc_id", "int(id % 2) as toxic")
        known = deal_labelled(docs, labels.union(labels.where("doc_id = 7")))
        assert "Join" not in known._jdf.queryExecution().sparkPlan().toString()
        assert known.rdd.getNumPartitions() == tasks
        assert known.count() == count + 1 == known.where("toxic = doc_id % 2").count()


def test_languages_are_learned_from_the_whole_text(spark):
    rng = random.Random(4)

    def text(letters, size):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(size))

    # Made-up languages: every text in "zz" opens with a long quotation in "bb".
    rows = [(i, text("abcde", 1200), "bb") for i in range(40)]
    rows += [(i, text("abcde", 400) + " " + text("vwxyz", 800), "zz") for i in range(40, 80)]
    model = language_id.train_language_id(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, text("abcde", 50)), (2, text("vwxyz", 50))], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(asked, model).collect()}
    assert found == {1: "bb", 2: "zz"}

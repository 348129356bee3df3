"""How the sources of a language differ in their words, for an audit of a corpus.

Smoothed shares of words are compared between the sources of a language, and between a
source and its whole language. A word's contribution depends only on how often it occurs on
both sides, so words with equal counts form one cell, and a cell is evaluated once. The
words that stand out come from ranking the cells: the best values are kept until their words
fill the report, and only these cells are opened again to name their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import Scratch
from ledgerlens.llm.terms import BLOCK_BYTES, encode_words
from ledgerlens.llm.words import texts

#: A word consists of ASCII letters and all characters beyond ASCII.
GAP = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Sources times words that one task compares at a time.
TILE_CELLS = 1 << 20
#: Pairs of sources that one task sums up.
TILE_PAIRS = 1 << 18
GROUP = ["lang", "source"]


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each word and the documents with it."""

    def run(batches):
        for batch in batches:
            lang, source = batch.column(0).dictionary_encode(), batch.column(1).dictionary_encode()
            keys = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            _, first, keys = np.unique(keys, return_index=True, return_inverse=True)
            for part in texts(batch.column(2), BLOCK_BYTES):
                codes, terms, *_, bounds = encode_words(part, GAP[part.data])
                if not len(codes):
                    continue
                doc = np.repeat(np.arange(len(part)), np.diff(bounds))
                seen, times = np.unique(doc * len(terms) + codes, return_counts=True)
                group = keys[part.first + seen // len(terms)]
                cells, at = np.unique(group * len(terms) + seen % len(terms), return_inverse=True)
                row = pa.array(first[cells // len(terms)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(row),
                        batch.column(1).take(row),
                        terms.take(pa.array(cells % len(terms))).cast(pa.string()),
                        pa.array(np.bincount(at, weights=times).astype(np.int64)),
                        pa.array(np.bincount(at)),
                    ],
                    [*GROUP, "term", "n", "docs"],
                )

    parts = docs.select(*GROUP, "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return parts.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str) -> Column:
    """A word's smoothed share in parts of a thousand million, from 1 on. The product may
    pass 64 bits."""
    return F.expr(f"1 + (1000000000BD * cast({count} + 2 as decimal(20, 0))) div cast({total} + 2 * terms as decimal(20, 0))")


def _divergence(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def distinctive_terms(kept: DataFrame, groups: DataFrame, most: int = 10) -> DataFrame:
    """The words that a source uses more than its language does, the ``most`` with the
    highest values: ``kept(lang, source, term, n, lang_n)``, ``groups(lang, source, total,
    lang_total, terms)``."""
    cells = kept.groupBy(*GROUP, "n", "lang_n").agg(F.count(F.lit(1)).alias("words")).join(groups, GROUP)
    cells = (
        cells.withColumn("p", share("n", "total"))
        .withColumn("q", share("lang_n", "lang_total"))
        .where("p > q")
        .select(*GROUP, "n", "lang_n", "words", _divergence("p", "q").alias("value"))
    )
    ranked = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    # Each value has a word, so no more than ``most`` values can be in the report.
    values = cells.groupBy(*GROUP, "value").agg(F.sum("words").alias("words"))
    values = values.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= most)
    before = F.coalesce(F.sum("words").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("before", before).where(F.col("before") < most).select(*GROUP, "value")
    opened = kept.join(cells.join(values, [*GROUP, "value"]), [*GROUP, "n", "lang_n"])
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "term"))
    return (
        opened.withColumn("rank", place)
        .where(F.col("rank") <= most)
        .select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )


def _compare(own: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums over some words, for pairs of sources. Words that a source lacks count with the
    share of a word that never occurs."""
    names = sources["source"].combine_chunks()
    absent = sources["absent"].to_numpy()
    terms = own["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(absent[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(own["source"].combine_chunks(), names).to_numpy(), terms.indices.to_numpy()] = own["p"].to_numpy()
    rows = np.flatnonzero(sources["own"].to_numpy())
    sums = [((shares[i] - shares) ** 2 // (shares[i] + shares)).sum(axis=1) for i in rows]
    one, other = np.repeat(rows, len(names)), np.tile(np.arange(len(names)), len(rows))
    lang = sources["lang"].combine_chunks().take(pa.array(one))
    value = np.concatenate([np.zeros(0, np.int64), *sums])
    return pa.table({"lang": lang, "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": value})


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """How far every two sources of a language are apart, summed over all of its words. The
    table of sources by words is cut into tiles of bounded size, so that no task holds a
    language, and a frequent word meets each source once and not each pair of them."""
    per_lang = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    groups = groups.join(per_lang, "lang").withColumn(
        "chunks", F.greatest(F.lit(1), F.ceil(F.col("sources") * F.col("terms") / TILE_CELLS)).cast("int")
    ).withColumn("slices", F.ceil(F.col("sources") * F.col("sources") / TILE_PAIRS).cast("int"))
    slices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    cells = kept.join(groups, GROUP).withColumn("p", share("n", "total"))
    cells = cells.select(*GROUP, "term", "p", F.pmod(F.hash("term"), F.col("chunks")).alias("chunk"), slices)
    axes = groups.where("sources > 1").select(
        *GROUP,
        F.when(F.col("terms") > 0, share("0", "total")).otherwise(0).alias("absent"),
        "slices",
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
    )
    axes = axes.select("*", slices).withColumn("own", F.pmod(F.hash("source"), F.col("slices")) == F.col("slice"))
    tile = ["lang", "chunk", "slice"]
    languages = per_lang.where("sources > 1").select("lang")
    sums = (
        cells.join(languages, "lang", "left_semi")
        .groupBy(*tile)
        .cogroup(axes.groupBy(*tile))
        .applyInArrow(_compare, "lang string, source string, item string, value long")
    )
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    totals = sums.where("source != item").groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    return totals.select(*GROUP, F.lit("pair").alias("part"), "item", "value", place.alias("rank"))


def audit_sources(docs: DataFrame, least_docs: int = 10, most: int = 10) -> DataFrame:
    """Per language and source of ``docs(text, lang, source, ...)``, ranked from 1 by value:

    * ``part`` 'pair': every other source of the language and its distance,
    * ``part`` 'term': the ``most`` words that set the source apart from its language.

    Words are runs of letters; those in at least ``least_docs`` documents of a language
    count. Null texts, languages and sources count as empty ones; a source without words is
    compared like any other; repeated rows count as documents of their own; equal values
    rank by the item's bytes. Long texts are read whole. Other columns are ignored, and an
    empty table gives an empty result."""
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")))
    with Scratch(docs.sparkSession, "source-terms") as scratch:
        counts = scratch.store(count_terms(docs))
        common = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
        common = common.where(F.col("docs") >= least_docs).drop("docs")
        kept = scratch.store(counts.drop("docs").join(common, ["lang", "term"]))
        totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
        langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang")
        langs = langs.agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
        groups = docs.select(*GROUP).distinct().join(totals, GROUP, "left").join(langs, "lang", "left")
        groups = scratch.store(groups.fillna(0, ["total", "lang_total", "terms"]))
        found = source_distances(kept, groups).unionByName(distinctive_terms(kept, groups, most))
        return scratch.store(found, keep=True)

"""Phrases, source comparison and main texts against plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.main_text import PageWeights, extract_main_text, learn, main_text, train_page_weights
from ledgerlens.llm.phrases import SIDE, count_pairs, mine_phrases
from ledgerlens.llm.source_divergence import audit_sources
from ledgerlens.sources.tables import read_table


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for the test: few words, so that many repeat, with odd rows."""
    rng = random.Random(4)
    words = ["a", "B", "b", "c.", "d", "é", "New York", "New York City", "e,f", "g\n", "h\t", "7up", "ı"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["x", "y", None]), rng.choice(["s", "t", "", None])) for _ in range(300)]
    rows += [(None, "x", "only nulls"), ("", "empty", "s"), ("", "empty", "t"), ("New York " * 3000, "x", "s")] + rows[:5]
    return spark.createDataFrame(rows, "text string, lang string, source string").withColumn("n", F.lit(1)).withColumn("term", F.lit("q"))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def all_phrases(rows, most):
    """Every phrase of two and three words, counted and scored by definition."""
    counts, total = defaultdict(Counter), Counter()
    for row in rows:
        lang = "und" if row.lang is None else row.lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(row.text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        found = []
        for phrase, a in c.items():
            if len(phrase) == 1 or a < 10:
                continue
            longer = [b for p, b in c.items() if len(p) == 3 and len(phrase) == 2 and b >= 10 and phrase in (p[:2], p[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            cuts = [(10**6 * a * a // (c[phrase[:k]] * c[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), c[phrase[:k]], c[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("most", [2000, 3])
def test_phrases_equal_brute_force(docs, most):
    got = [tuple(r) for r in mine_phrases(docs, most=most).collect()]
    assert sorted(got) == sorted(all_phrases(docs.collect(), most))


def test_phrases_of_real_tables(spark, sf0001):
    table = read_table(spark, sf0001, "documents")
    assert sorted(map(tuple, mine_phrases(table).collect())) == sorted(all_phrases(table.collect(), 2000))


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    left = np.concatenate([rng.integers(0, 300, 200_000), rng.integers(0, 200 * SIDE, 50_000)])
    right = np.concatenate([rng.integers(0, 300, 200_000), rng.integers(0, 200 * SIDE, 50_000)])
    pairs = count_pairs(left, right)
    assert Counter(zip(left.tolist(), right.tolist())) == dict(zip(zip(pairs.left.tolist(), pairs.right.tolist()), pairs.n.tolist()))
    assert (pairs.left[pairs.codes] == left).all() and (pairs.right[pairs.codes] == right).all()


def whole_audit(rows, least_docs):
    """The audit by its definition, word by word."""
    groups, doc_counts = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(row.text))
        groups[row.lang or "", row.source or ""].update(terms)
        doc_counts[row.lang or ""].update(set(terms))
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in doc_counts[lang].items() if n >= least_docs]
        own = {source: c for (other, source), c in groups.items() if other == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        q, p = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for s in own:
            apart = {x: sum((p[s][t] - p[x][t]) ** 2 // (p[s][t] + p[x][t]) for t in kept) for x in own if x != s}
            typical = {t: (p[s][t] - q[t]) ** 2 // (p[s][t] + q[t]) for t in kept if own[s][t] and p[s][t] > q[t]}
            for part, values, most in (("pair", apart, None), ("term", typical, 10)):
                ranked = sorted(values, key=lambda x: (-values[x], x.encode()))
                yield from ((lang, s, part, x, values[x], i) for i, x in enumerate(ranked[:most], 1))


@pytest.mark.parametrize("cells", [1 << 20, 4])
def test_audit_equals_brute_force(docs, monkeypatch, cells):
    monkeypatch.setattr("ledgerlens.llm.source_divergence.TILE_CELLS", cells)
    monkeypatch.setattr("ledgerlens.llm.source_divergence.TILE_PAIRS", cells)
    assert sorted(map(tuple, audit_sources(docs).collect())) == sorted(whole_audit(docs.collect(), 10))


def test_counts_of_empty_tables(docs):
    assert mine_phrases(docs.limit(0)).collect() == [] == audit_sources(docs.limit(0)).collect()


# The pages below are made up for the test.
PAGE = """<html><body class="no-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div>
<div id="content"><h1>Title &amp; more</h1><p>First <a href=x>link text</a> para<b>graph</b>
 of the text.<div class=ad>Buy now</div><ul><li>one point<li>two points, and then some</ul>
<form><label>Name</label><input></form><p>The last paragraph.</p></div><aside><p>Side text that is long enough</p></aside>
<section id="comments"><p>Great post, I liked it very much, thanks a lot!</p></section><script>var t = "</p>";</script><footer>f</footer>"""
TEXT = "Title & more\n\nFirst link text paragraph of the text.\n\none point\n\ntwo points, and then some\n\nThe last paragraph."


def test_main_text_of_pages_with_and_without_an_article_mark():
    assert main_text(PAGE, PageWeights()) == TEXT
    marked = PAGE.replace('<div id="content">', "<article>").replace("</div><aside", "</article><aside")
    assert main_text(marked, PageWeights()) == TEXT


@pytest.mark.parametrize(
    "html, text",
    [("", ""), ("plain  text", "plain text"), ("<p>a", "a"), ("<!-- x", ""), ("a < b &lt; c", "a < b < c"), ("<script>x", ""), ("<p hidden>x</p>y", "y")],
)
def test_main_text_of_odd_pages(html, text):
    assert main_text(html, PageWeights()) == text


def test_learned_weights_find_articles_whose_mark_is_removed(spark, sf001):
    pages = read_table(spark, sf001, "pages")
    weights = train_page_weights(pages.where("page_id % 2 = 0"))
    others = pages.where("page_id % 2 = 1")
    bare = others.withColumn("html", F.regexp_replace("html", "</?article>", ""))
    with_mark = {r.page_id: r.text for r in extract_main_text(others, weights).collect()}
    assert {r.page_id: r.text for r in extract_main_text(bare, weights).collect()} == with_mark
    first = pages.where("page_id = 1").first().html
    inside = re.search("<article>(.*)</article>", first, re.S)[1]
    assert re.sub(r"\s", "", with_mark[1]) == re.sub(r"\s", "", main_text(inside, PageWeights()))


def test_main_text_keeps_every_row(spark):
    rows = [(1, None, None, 7), (1, "u", "<p>é</p>", 7), (1, "u", "<p>é</p>", 7), (2, "v", "<p>word</p>" * 50_000, 7)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted(extract_main_text(pages, train_page_weights(pages)).collect(), key=lambda r: (r.page_id, r.n_chars))
    assert [r.n_chars for r in got] == [0, 1, 1, 6 * 50_000 - 2]
    assert learn("<p>no article</p>") is None
    assert extract_main_text(pages.limit(0), PageWeights()).collect() == []

"""Duplicate operators against plain Python on small rows made for the test."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import line_dedup, set_join
from ledgerlens.llm.exact_dedup import exact_duplicates
from ledgerlens.llm.line_dedup import remove_repeated_passages
from ledgerlens.llm.set_join import _merged, differing_bits, near_duplicate_groups, outline
from ledgerlens.llm.storage import Scratch

SCHEMA = "doc_id long, text string, hash string, n long"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
    return runs or ({tuple(words)} if words else set())


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "A b", "a B", "a b c", "a b c"]
    for size in (8, 14, 22, 40, 150):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(size)] = f"v{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 90 * len(x | y):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = near_duplicate_groups(table(spark, texts), width=3, percent=90).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [
        (i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))
    ]


def test_chains_of_near_copies_are_one_group(spark, monkeypatch):
    monkeypatch.setattr(set_join, "PAIRS_PER_DOCUMENT", 0)
    rng, texts = random.Random(2), []
    for chain in range(2):
        words = [f"c{chain}w{i}" for i in range(150)]
        for _ in range(12):
            words[rng.randrange(150)] = f"v{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    got = near_duplicate_groups(table(spark, texts), width=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 12 * 12 for i in range(24)}


def test_each_component_proposes_one_pair():
    bits = np.zeros((200, 8), np.uint64)
    bits[:, 7] = np.uint64(1 << 63)
    bits[0, 7], bits[199, 0] = 0, (1 << 40) - 1
    components = np.array([0, *[1] * 198, 2])
    one, other = set_join.nearest_pairs(components, np.full(200, 100), bits, 90)
    assert set(components[one]) == {0, 1} and len(one) == 2 and 0 in other


def test_outlines_tell_large_sets_apart_and_lose_no_link():
    rng = np.random.default_rng(3)
    for size in (3, 100, 2000, 20_000):
        one, other = (rng.integers(0, 1 << 63, size, dtype=np.uint64) for _ in range(2))
        near = np.concatenate([one[size // 10 :], other[: size // 50]])
        assert differing_bits(outline(one), outline(near)) <= size // 10 + size // 50
        # Linked at 80 percent, sets differ in a ninth of their elements at most.
        assert size < 100 or 9 * differing_bits(outline(one), outline(other)) > 2 * size


def test_rows_without_id_stay_in_the_result(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "d e f"), (None, None)], "doc_id long, text string")
    got = near_duplicate_groups(docs, width=3, percent=90).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 0, 0), (0, 1, 0), (0, 1, 4), (4, 1, 4)]


def test_links_found_later_join_components(spark):
    texts = spark.createDataFrame([(5, 1), (6, 1), (8, 7), (7, 7), (1, 1), (9, 7)], "doc_id long, component_id long")
    links = spark.createDataFrame([(3, 9), (6, 5), (6, 3), (10, 11)], "a long, b long")
    with Scratch(spark, "test") as scratch:
        got = {r.doc_id: r.component_id for r in _merged(texts, links, scratch).collect()}
        assert got == {1: 1, 3: 1, 5: 1, 6: 1, 7: 1, 8: 1, 9: 1, 10: 10, 11: 10}
        assert _merged(texts, links.where("b = 5"), scratch) is None


def test_exact_duplicates_with_colliding_keys(spark):
    texts = [None, "", " ", "a b", "ab", "a  b", "c", "d", "é", "é "]
    for bits in (60, 1):
        got = exact_duplicates(table(spark, texts), bucket_entries=2, key_bits=bits).collect()
        assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {
            0: (2, 3), 1: (2, 3), 2: (2, 3), 3: (5, 3), 4: (5, 3), 5: (5, 3), 6: (6, 1), 7: (7, 1), 8: (9, 2), 9: (9, 2),
        }
        assert {r.doc_id for r in got if r.kept} == {2, 5, 6, 7, 9}


def test_passages_stay_once_and_short_lines_stay(spark):
    passage = "\n".join(" ".join(f"w{i}" for i in range(k, k + 30)) for k in (0, 100))
    texts = [f"one\n{passage}\nend", f"two\n\n{passage}\nother\nend", "clean\nend", None, "", f"one\n{passage}\nend"]
    got = {r.doc_id: r for r in remove_repeated_passages(table(spark, texts)).collect()}
    assert [got[i].text for i in range(6)] == [texts[0], "two\n\nother\nend", "clean\nend", None, "", ""]
    assert [got[i].removed_words for i in range(6)] == [0, 60, 0, 0, 0, 62]
    assert got[0].hash == "x"


def test_columns_named_like_internal_ones_pass_through(spark):
    line = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(1, line, 7, "k", "l"), (2, f"{line}\nend", 8, "m", "n")],
        "doc_id long, text string, gone long, text_key string, lines string",
    )
    got = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, line, 7, "k", "l", 0, 0), (2, "end", 8, "m", "n", 1, 60)]


def test_lines_repeated_apart_from_each_other_stay(spark):
    lines = [" ".join(f"w{i}x{k}" for k in range(6)) for i in range(10)]
    texts = [f"start {i}\n{line}\nend {i}" for i, line in enumerate(lines)] + ["\n".join(lines)]
    got = remove_repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate(texts))


def test_removed_lines_equal_brute_force(spark):
    rng = random.Random(2)
    docs = [[rng.choice(["a", "b", "c d", "e f g", "h i j k l m"]) for _ in range(rng.randrange(1, 14))] for _ in range(60)]
    seen, want = set(), {}
    for i, doc in enumerate(docs):
        gone = set()
        for start in range(len(doc)):
            for end in range(start + 1, len(doc) + 1):
                run = tuple(doc[start:end])
                if run in seen and len(" ".join(run).split()) >= 6:
                    gone.update(range(start, end))
            seen.update(tuple(doc[start:end]) for end in range(start + 1, len(doc) + 1))
        want[i] = "\n".join(line for pos, line in enumerate(doc) if pos not in gone)
    got = remove_repeated_passages(table(spark, ["\n".join(doc) for doc in docs]), least_words=6).collect()
    assert {r.doc_id: r.text for r in got} == want


def test_different_passages_with_the_same_key_stay(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_key", lambda lines: F.size(lines).cast("long"))
    passages = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcd"]
    one, two = "\n".join(passages[:2]), "\n".join(passages[2:])
    texts = [one, two, f"{one}\nend", f"{two}\nend"]
    got = remove_repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate(texts))


def test_empty_tables(spark):
    none = table(spark, ["a"]).limit(0)
    for operator in (near_duplicate_groups, exact_duplicates, remove_repeated_passages):
        assert operator(none).collect() == []

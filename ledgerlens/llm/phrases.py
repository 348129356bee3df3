"""Phrases whose words occur together more often than chance allows.

Words are numbered by how frequent they are, so that the pairs of frequent words lie close
together in the square of all pairs. Each block of the corpus counts its neighbours tile by
tile: well filled tiles with a dense array that a pair addresses directly, all others by
sorting. Spark sums the blocks. Frequent pairs are then numbered by the place where they first
occur and take the words' place, so that the next round of neighbours counts phrases one word
longer. One shuffle brings all blocks' counts of a pair together; it sums and numbers them, and
what is left goes straight back to the blocks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import Scratch
from ledgerlens.llm.terms import BLOCK_BYTES, encode_words
from ledgerlens.llm.words import texts
from ledgerlens.operators.ordered import running_before

MARK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
GAP = MARK | np.isin(np.arange(256), list(b" \t"))
#: Side of a tile, and how many tiles from the most frequent numbers on may be dense.
SIDE, DENSE = 1 << 10, 1 << 6
#: A tile is counted densely from this many pairs on.
FILLED = SIDE * SIDE // 16


class Pairs(NamedTuple):
    """Distinct pairs with their counts, and the number of the pair at each position."""

    left: np.ndarray
    right: np.ndarray
    n: np.ndarray
    codes: np.ndarray


def count_pairs(left: np.ndarray, right: np.ndarray) -> Pairs:
    """Count pairs of numbers from 0 on, the most frequent ones being the smallest."""
    codes = np.zeros(len(left), np.int64)
    found, total = [], 0
    tile = np.where((left < SIDE * DENSE) & (right < SIDE * DENSE), left // SIDE * DENSE + right // SIDE, -1)
    for full in np.flatnonzero(np.bincount(tile[tile >= 0], minlength=1) >= FILLED):
        inside = np.flatnonzero(tile == full)
        cell = left[inside] % SIDE * SIDE + right[inside] % SIDE
        counts = np.bincount(cell, minlength=SIDE * SIDE)
        used = np.flatnonzero(counts)
        place = np.cumsum(counts > 0) - 1
        codes[inside] = total + place[cell]
        found.append((full // DENSE * SIDE + used // SIDE, full % DENSE * SIDE + used % SIDE, counts[used]))
        total += len(used)
        tile[inside] = -2
    rest = np.flatnonzero(tile != -2)
    width = int(right.max(initial=0)) + 1
    pairs, at, counts = np.unique(left[rest] * width + right[rest], return_inverse=True, return_counts=True)
    codes[rest] = total + at
    found.append((pairs // width, pairs % width, counts))
    return Pairs(*(np.concatenate(part) for part in zip(*found)), codes)


def word_blocks(docs: DataFrame) -> DataFrame:
    """``docs(lang, text)`` in blocks of one language. Each distinct word of a block is a row
    with its count ``n`` and its place ``pos`` from 0 on. One more row, with ``pos`` -1, holds
    the running text as ``codes``: places of words, with -1 between pieces. A block's number
    leaves room for its text, so that ``block + pos`` is unique in every round."""

    def run(batches):
        block = TaskContext.get().partitionId() << 40
        for batch in batches:
            for lang in batch.column(0).unique():
                own = batch.filter(pc.equal(batch.column(0), lang))
                for part in texts(own.column(1), BLOCK_BYTES):
                    codes, words, starts, ends, bounds = encode_words(part, GAP[part.data])
                    if not len(codes):
                        continue
                    marks = np.concatenate([[0], np.cumsum(MARK[part.data])])
                    apart = np.concatenate([[False], marks[starts[1:]] > marks[ends[:-1]]])
                    apart[bounds[(bounds > 0) & (bounds < len(codes))]] = True
                    line = np.full(len(codes) + apart.sum(), -1, np.int32)
                    line[np.arange(len(codes)) + np.cumsum(apart)] = codes
                    yield from _block_rows(block, line, lang=pa.repeat(lang, len(words)), phrase=words.cast(pa.string()), n=np.bincount(codes)).to_batches()
                    block += len(line)

    return docs.mapInArrow(run, "block long, pos long, codes binary, lang string, phrase string, n long")


def _block_rows(block: int, line: np.ndarray, **terms) -> pa.Table:
    """The rows of a block: its terms, and its running text in a row of its own."""
    terms = {name: pa.array(values) for name, values in terms.items()}
    size = len(next(iter(terms.values())))
    head = {"block": pa.array([block]), "pos": pa.array([-1]), "codes": pa.array([line.tobytes()], pa.binary())}
    rest = {"block": pa.array(np.full(size, block)), "pos": pa.array(np.arange(size)), "codes": pa.nulls(size, pa.binary())}
    first = pa.table(head | {name: pa.nulls(1, values.type) for name, values in terms.items()})
    return pa.concat_tables([first, pa.table(rest | terms)])


def _count_neighbours(block: pa.Table, numbers: pa.Table) -> pa.Table:
    """Replace a block's codes by the numbers of frequent terms and count neighbours."""
    none = np.zeros(0, np.int64)
    if not len(block) or not len(numbers):
        return _block_rows(0, none, left=none, right=none, n=none).slice(1)
    codes = np.frombuffer(block["codes"][0].as_py(), np.int32)
    places = numbers["pos"].to_numpy()
    known, rank = np.unique(numbers["id"].to_numpy(), return_inverse=True)
    ranks = np.full(max(int(codes.max()), int(places.max())) + 2, -1, np.int64)
    ranks[places] = rank
    line = ranks[codes]  # code -1 takes the last entry, which stays -1
    order = np.argsort(-np.bincount(line[line >= 0], minlength=len(known)), kind="stable")
    ranks[places] = np.argsort(order)[rank]  # the block's most frequent terms come first
    line, known = ranks[codes], known[order]
    at = np.flatnonzero((line[:-1] >= 0) & (line[1:] >= 0))
    pairs = count_pairs(line[at], line[at + 1])
    out = np.full(len(line), -1, np.int32)
    out[at] = pairs.codes
    return _block_rows(block["block"][0].as_py(), out, left=known[pairs.left], right=known[pairs.right], n=pairs.n)


def pair_blocks(blocks: DataFrame, numbers: DataFrame) -> DataFrame:
    """The blocks of the next round, whose terms are pairs of neighbours ``left, right``.
    ``numbers(block, pos, id)`` numbers the frequent terms of ``blocks``."""
    numbers = numbers.select(F.col("block").alias("owner"), "pos", "id")
    lines = blocks.where("pos = -1").select("block", "codes")
    return (
        lines.groupBy("block")
        .cogroup(numbers.groupBy("owner"))
        .applyInArrow(_count_neighbours, "block long, pos long, codes binary, left long, right long, n long")
    )


def _numbered(terms: DataFrame) -> DataFrame:
    """Add ``id``, from 0 for the most frequent term on."""
    return running_before(terms.withColumn("order", -F.col("n")), ["order", "lang", "phrase"], out="id").drop("order")


def _weakest_cut(size: int) -> Column:
    """The cut of a phrase of ``size`` words with the lowest score, and of these the first."""
    cuts = [
        F.struct(
            F.expr(
                "1000000BD * cast(n as decimal(15, 0)) * cast(n as decimal(15, 0)) div "
                f"(cast(heads[{k - 1}] as decimal(15, 0)) * cast(tails[{size - k - 1}] as decimal(15, 0)))"
            ).alias("score"),
            F.lit(k).alias("k"),
            F.col("heads")[k - 1].alias("l"),
            F.col("tails")[size - k - 1].alias("r"),
        )
        for k in range(1, size)
    ]
    return F.array_min(F.array(*cuts))


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, absorb_percent: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language in ``docs(text, lang, ...)``: ``lang,
    rank, phrase, a, l, r, n, score``.

    Phrases have 2 to ``longest`` words between punctuation marks and line ends, A-Z in
    lower case, and occur ``a >= least`` times. A phrase is cut in two where its parts, which
    occur ``l`` and ``r`` times, explain it best: ``score`` is the lowest
    ``floor(10**6 * a * a / (l * r))`` of all cuts. One that mostly (``absorb_percent``)
    occurs inside a longer phrase is left out. ``n`` counts the language's words.

    A null language is ``und``, a null text is empty; equal phrases rank by count, then by
    their bytes; repeated rows count each time; long texts are read whole; other columns are
    ignored; an empty table gives an empty result."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    spark = docs.sparkSession
    with Scratch(spark, "phrases") as scratch, Scratch(spark, "blocks") as rounds, Scratch(spark, "frequent") as frequent:
        blocks = rounds.store(word_blocks(docs))
        items = blocks.where("pos >= 0")
        words = items.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        size_of = scratch.store(items.groupBy("lang").agg(F.sum("n").alias("words")))
        words = words.where(F.col("n") >= least).withColumn("heads", F.array("n")).withColumn("tails", F.array("n"))
        level = scratch.store(_numbered(words))
        known = items.select("block", "pos", "lang", "phrase").join(level.select("lang", "phrase", "id"), ["lang", "phrase"])
        levels = []
        for size in range(2, longest + 1):
            blocks = pair_blocks(blocks, known.select("block", "pos", "id"))
            if size < longest:
                following = Scratch(spark, "blocks")
                blocks = following.store(blocks)
                rounds.clear()
                rounds.paths = following.paths
            items = blocks.where("pos >= 0")
            if size < longest:
                same = Window.partitionBy("left", "right")
                found = items.select("block", "pos", "left", "right", F.sum("n").over(same).alias("n"), F.min(F.col("block") + F.col("pos")).over(same).alias("id"))
                known = frequent.store(found.where(F.col("n") >= least))
                pairs = known.where("id = block + pos").drop("block", "pos")
            else:
                pairs = items.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            first = level.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"), F.col("heads").alias("before"))
            second = level.select(F.col("id").alias("right"), F.col("phrase").alias("end"), F.col("tails").alias("after"))
            longer = pairs.join(first, "left").join(second, "right").select(
                "lang",
                F.concat_ws(" ", "start", F.substring_index("end", " ", -1)).alias("phrase"),
                "n",
                F.concat("before", F.array("n")).alias("heads"),
                F.concat("after", F.array("n")).alias("tails"),
                "left",
                "right",
                *(["id"] if size < longest else []),
            )
            level = scratch.store(longer)
            levels.append(level)
        candidates = None
        for size, level in enumerate(levels, 2):
            if size < longest:
                around = levels[size - 1]
                around = around.select(F.col("left").alias("id"), "n").union(around.select("right", "n"))
                around = around.groupBy("id").agg(F.max("n").alias("around"))
                level = level.join(around, "id", "left").where(
                    F.coalesce(100 * F.col("around") < absorb_percent * F.col("n"), F.lit(True))
                )
            level = level.select("lang", "phrase", F.col("n").alias("a"), _weakest_cut(size).alias("cut"))
            candidates = level if candidates is None else candidates.unionByName(level)
        order = [F.desc("cut.score"), F.desc("a"), "phrase"]
        # Parts of a language are ranked first, so that no task ranks all of its phrases.
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        some = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(parts))).orderBy(*order)
        best = candidates.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= most)
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
        best = best.join(size_of, "lang").select(
            "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"
        )
        return scratch.store(best, keep=True)

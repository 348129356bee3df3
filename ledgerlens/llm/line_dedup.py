"""Removing passages of lines that other documents hold too.

A hash rolls over each line and the next. Where it occurs nowhere else, the two lines stand
together only once, and there is a boundary. So chunks of several lines are left where text
is repeated, and every copy of a passage lies in one, whatever stands before or after it;
all other text is out of play. Inside the chunks, passages of enough words are found again
by a short key and then compared byte by byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlens.llm.storage import Scratch
from ledgerlens.operators.marks import marks_of, with_marked

WORD = r"[^\x20\x09-\x0D]+"


def _neighbours(docs: DataFrame, least_words: int) -> DataFrame:
    """``(doc_id, text_key, hash, lines)`` for each line with the next one, of those that hold
    a word, and once more for each line that has enough words alone."""
    line = F.transform(
        F.split("text", "\n", -1),
        lambda x, i: F.struct(i.alias("pos"), F.regexp_count(x, F.lit(WORD)).alias("words"), F.xxhash64(x).alias("key")),
    )
    rest = F.greatest(F.size("line") - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice("line", F.lit(1), rest),
        F.slice("line", F.lit(2), rest),
        lambda a, b: F.struct(F.xxhash64(a["key"], b["key"]).alias("hash"), F.array(a, b).alias("lines")),
    )
    alone = F.transform(
        F.filter("line", lambda x: x["words"] >= least_words), lambda x: F.struct(x["key"].alias("hash"), F.array(x).alias("lines"))
    )
    return (
        docs.where("text is not null")
        .select("doc_id", F.xxhash64("text").alias("text_key"), F.filter(line, lambda x: x["words"] > 0).alias("line"))
        .select("doc_id", "text_key", F.inline(F.concat(pairs, alone)))
    )


def _key(lines: Column) -> Column:
    return F.xxhash64(lines)


def _passage(frame: WindowSpec) -> Column:
    """The lines of ``frame``, in their order."""
    return F.struct(
        F.sum("words").over(frame).alias("words"),
        F.collect_list("key").over(frame).alias("lines"),
        F.min("pos").over(frame).alias("start"),
        F.max("pos").over(frame).alias("end"),
    )


def _with_passages(lines: DataFrame, least_words: int) -> DataFrame:
    """Each line with the shortest passages of enough words that begin or end with it and lie
    in its chunk. Together they cover every longer passage."""
    chunk = Window.partitionBy("doc_id", "text_key", "chunk")
    # Every line has a word, so these ranges of running word counts end where enough is reached.
    reach = max(least_words, 1) - 1
    onwards = chunk.orderBy("words_before").rangeBetween(0, reach)
    backwards = chunk.orderBy("words_after").rangeBetween(-reach, 0)
    enough = F.col("onwards.words") >= least_words
    # Without its last line, a passage made backwards must be enough too, or it is one made onwards.
    longer = F.col("backwards.words") - F.col("words") >= least_words
    found = F.array(F.when(enough, F.col("onwards")), F.when(longer, F.col("backwards")))
    return (
        lines.withColumn("words_after", F.sum("words").over(chunk.orderBy("pos")))
        .withColumn("words_before", F.col("words_after") - F.col("words"))
        .withColumn("onwards", _passage(onwards))
        .withColumn("backwards", _passage(backwards))
        .withColumn("found", F.filter(found, lambda p: p.isNotNull()))
        .select(
            "doc_id", "text_key", "pos", "words",
            F.transform("found", lambda p: F.struct(_key(p["lines"]).alias("key"), p["start"].alias("start"), p["end"].alias("end"))).alias("passages"),
        )
    )


def remove_repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """All rows and columns of ``docs(doc_id, text, ...)`` with repeated passages removed
    from ``text``, and ``removed_lines`` and ``removed_words``.

    A line is removed if it lies in a run of lines with at least ``least_words`` words that
    stands together, in the same order, in an earlier place too (by ``doc_id``, then
    position). So the first copy of every line stays. Passages are compared by all their
    bytes; should different ones share a 64-bit key, these stay. Lines without a word are
    passed over and stay. Null and empty texts stay as they are; repeated rows count as one
    document; an existing ``removed_lines`` or ``removed_words`` column is replaced."""
    docs = docs.drop("removed_lines", "removed_words")
    document = ["doc_id", "text_key"]
    so_far = Window.partitionBy(*document).orderBy("pos")
    # The given columns stay inside a struct, whatever their names are.
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct(*docs.columns).alias("row"))
    split = F.split("row.text", "\n", -1)
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        neighbours = scratch.store(_neighbours(docs, least_words))
        together = scratch.store(marks_of(neighbours.groupBy("hash").count().where("count > 1")))
        lines = (
            with_marked(neighbours, F.col("hash"), together)
            .where("marked")
            .select(*document, F.posexplode("lines").alias("nth", "line"))
            .groupBy(*document, "line.pos")
            .agg(F.first("line.words").alias("words"), F.first("line.key").alias("key"), F.max("nth").alias("joined"))
            .withColumn("chunk", F.count_if(F.col("joined") == 0).over(so_far))
        )
        lines = scratch.store(_with_passages(lines, least_words))
        passages = lines.select(*document, F.inline("passages"))
        here = F.struct(*document, "start")
        kept = passages.groupBy("key").agg(F.min(here).alias("kept"), F.max(here).alias("last")).where("kept != last")
        repeated = scratch.store(passages.join(kept.drop("last"), "key"))
        places = repeated.groupBy(*document).agg(F.collect_set(F.struct("key", "start", "end")).alias("places"))
        holders = scratch.store(marks_of(repeated.select(F.xxhash64(*document).alias("hash"))))
        content = F.filter(F.slice("lines", F.col("start") + 1, F.col("end") - F.col("start") + 1), lambda x: x.rlike(WORD))
        different = (
            with_marked(rows, F.xxhash64(*document), holders)
            .where("marked")
            .join(places, document)
            .select(split.alias("lines"), F.inline("places"))
            .select("key", F.array_join(content, "\n").alias("passage"))
            .groupBy("key")
            .agg(F.min("passage").alias("one"), F.max("passage").alias("other"))
            .where("one != other")
        )
        ends = (
            repeated.where(F.col("kept") != here)
            .join(scratch.store(different.select("key")), "key", "left_anti")
            .groupBy(*document, F.col("start").alias("pos"))
            .agg(F.max("end").alias("end"))
        )
        gone = scratch.store(
            lines.drop("passages")
            .join(ends, [*document, "pos"], "left")
            .withColumn("end", F.max("end").over(so_far))
            .where("pos <= end")
            .groupBy(*document)
            .agg(
                F.sort_array(F.collect_list("pos")).alias("gone"),
                F.count(F.lit(1)).alias("removed_lines"),
                F.sum("words").alias("removed_words"),
            ),
            keep=True,
        )
        losers = scratch.store(marks_of(gone.select(F.xxhash64(*document).alias("hash"))), keep=True)
    # Between two removed lines lies a slice of kept ones.
    edges = F.concat(F.array(F.lit(-1)), "gone", F.array(F.size("lines")))
    slices = F.zip_with(
        F.slice(edges, 1, F.size(edges) - 1),
        F.slice(edges, 2, F.size(edges) - 1),
        lambda a, b: F.slice(F.col("lines"), a + 2, b - a - 1),
    )
    # Only texts that may lose lines are dealt out anew.
    rows = with_marked(rows, F.xxhash64(*document), losers)
    shorter = (
        rows.where("marked")
        .join(gone, document, "left")
        .withColumn("lines", F.when(F.col("gone").isNotNull(), split))
        .withColumn("text", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.flatten(slices), "\n")))
        .select("row", "text", F.coalesce("removed_lines", F.lit(0)).alias("removed_lines"), F.coalesce("removed_words", F.lit(0)).alias("removed_words"))
    )
    whole = rows.where("not marked").select("row", "row.text", F.lit(0).cast("long"), F.lit(0).cast("long"))
    return shorter.union(whole).select(
        *(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns), "removed_lines", "removed_words"
    )

"""Mixing sources to target weights, exactly and without a central shuffle.

Every source is a line of its documents in a random order, cut into blocks of about equal
words. A source's target says how many of its blocks the mix draws, passing over the line
again where the target is larger than the source. A splitting tree deals these quotas to
output shards: each node divides its blocks between two halves of its shards by a
multivariate hypergeometric draw, so every shard gets an exact number of blocks with a fair
share of each source. Each shard then takes its own disjoint run of each source's permuted
blocks and shuffles the documents in them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import Scratch
from ledgerlens.operators.ordered import running_before

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks grow with the corpus beyond this number, which bounds the work of the tree's root.
MOST_BLOCKS = 1 << 20
BLOCKS_PER_SHARD = 16
_PRIME = 2147483647


def source_targets(sizes: DataFrame, most_repeats: int = 3) -> DataFrame:
    """``sizes(source, source_size)`` with ``number`` (by code point, null last), and
    ``target``: sources weigh 1, 2, 3, 1, 2, 3, ... and share the sum of all sizes. A
    target stops at ``most_repeats`` times the source; the rest is shared by weight among
    the others, until no target is above its limit."""
    order, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    return (
        sizes.withColumn("number", F.row_number().over(order) - 1)
        .withColumn("weight", F.col("number") % 3 + 1)
        .withColumn("limit", (most_repeats * F.col("source_size")).cast("double"))
        .withColumn("total", F.sum("source_size").over(everything))
        # In order of limit per weight, sources reach their limits one after the other. The
        # level that the rest then shares rises up to the last source that does, and falls after.
        .withColumn("left", F.col("total") - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("weights", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max(F.col("left") / F.col("weights")).over(everything))
        .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
        .select("source", "source_size", "number", "target")
    )


def _left_share(quotas: Column, capacity: Column, node: Column, seed: int) -> Column:
    """How many blocks of each source go left when ``capacity`` of all blocks do, drawn
    without replacement: block by block, with the chance of a place that is still free."""

    def one_source(state: Column, quota: Column) -> Column:
        def one_block(s: Column, k: Column) -> Column:
            chance = F.pmod(F.xxhash64(F.lit(seed), node, s.blocks, k), F.lit(_PRIME)) / F.lit(float(_PRIME))
            goes = (chance * s.blocks < s.places).cast("long")
            return F.struct((s.places - goes).alias("places"), (s.blocks - 1).alias("blocks"), (s.taken + goes).alias("taken"))

        start = F.struct(state.places.alias("places"), state.blocks.alias("blocks"), F.lit(0).cast("long").alias("taken"))
        drawn = F.when(quota > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), quota), start, one_block)).otherwise(start)
        # An array of one binds the draw, which is used three times.
        return F.transform(
            F.array(drawn),
            lambda d: F.struct(d.places.alias("places"), d.blocks.alias("blocks"), F.concat(state.out, F.array(d.taken)).alias("out")),
        )[0]

    blocks = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q)
    first = F.struct(capacity.alias("places"), blocks.alias("blocks"), F.array().cast("array<long>").alias("out"))
    return F.aggregate(quotas, first, one_source).out


def _blocks_before(shard: Column, shards: int) -> Column:
    return F.floor(shard * F.col("total") / F.lit(shards))


def _node(shard: Column, n: Column, quotas: Column) -> Column:
    return F.struct(shard.alias("shard"), n.alias("n"), quotas.alias("quotas"), F.col("total").alias("total"))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """One row ``quotas`` (blocks per source, in order) becomes a row per shard: ``shard``
    and its ``quotas``. Shards hold equally many blocks, but for one."""
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), F.lit(shards).cast("long").alias("n"), "quotas", total.alias("total"))
    for depth in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        half = F.floor(F.col("n") / 2)
        places = _blocks_before(F.col("shard") + half, shards) - _blocks_before(F.col("shard"), shards)
        left = _left_share(F.col("quotas"), places, F.col("shard"), seed + depth)
        halves = F.transform(
            F.array(left),
            lambda taken: F.array(
                _node(F.col("shard"), half, taken),
                _node(F.col("shard") + half, F.col("n") - half, F.zip_with("quotas", taken, lambda q, t: q - t)),
            ),
        )[0]
        same = F.array(_node(F.col("shard"), F.col("n"), F.col("quotas")))
        nodes = nodes.select(F.inline(F.when(F.col("n") > 1, halves).otherwise(same)))
        if depth == 6:
            nodes = nodes.repartition("shard")
    return nodes.select("shard", "quotas")


def plan_mix(docs: DataFrame, block_words: int = 1 << 14, seed: int = 7) -> DataFrame:
    """Which documents of ``docs(doc_id, text, source, ...)`` the mix takes, and where.

    Per row: ``doc_id``, ``text_key`` (hash of the text), ``size`` (words), ``source_size``,
    ``target`` (of its source), ``taken`` (words over all passes) and ``draws``, an array of
    ``(pass, words, shard, place)``. Documents are taken whole, save the one where a
    source's target is reached. Equal input gives an equal plan.

    A null or blank text has size 0 and is never drawn. Null sources are one source. Rows
    that repeat are drawn each on its own; other columns are ignored; an empty table, or one
    without words, gives targets of 0 and no draws."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    with Scratch(docs.sparkSession, "mixing") as scratch:
        sized = scratch.store(
            docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), size.alias("size"))
            .withColumn("random", F.xxhash64("doc_id", "text_key", F.lit(seed)))
            .withColumn("row", F.monotonically_increasing_id())
        )
        sources = scratch.store(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
        total, most = sources.agg(F.sum("source_size"), F.count(F.lit(1))).first()
        block = max(block_words, math.ceil((total or 0) / MOST_BLOCKS))
        last_words = F.round("target").cast("long") - F.col("passes") * F.col("source_size")
        sources = scratch.store(
            sources.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0).cast("long"))
            .withColumn("last_words", last_words)
            .withColumn("blocks", F.ceil(F.col("source_size") / F.lit(block)).cast("long"))
            .withColumn("last_blocks", F.ceil(F.col("last_words") / F.lit(block)).cast("long"))
            .withColumn("quota", F.col("passes") * F.col("blocks") + F.col("last_blocks"))
        )
        shards = max(1, (sources.agg(F.sum("quota")).first()[0] or 0) // BLOCKS_PER_SHARD)
        quotas = sources.agg(F.transform(F.sort_array(F.collect_list(F.struct("number", "quota"))), lambda s: s.quota).alias("quotas"))
        before = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        dealt = (
            split_quotas(quotas, shards, seed)
            .select("shard", F.posexplode("quotas").alias("number", "count"))
            .withColumn("from", F.coalesce(F.sum("count").over(before), F.lit(0)))
            .where("count > 0")
            .select("number", "shard", F.explode(F.expr("sequence(from, from + count - 1)")).alias("draw"))
        )
        start = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
        facts = sources.withColumn("start", F.coalesce(F.sum("source_size").over(start), F.lit(0)))
        placed = (
            running_before(sized, ["source", "random", "row"], F.col("size"))
            .join(facts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("at", F.col("before") - F.col("start"))
        )
        placed = scratch.store(placed.drop("_source", "before", "start"))
        words = F.expr("CASE WHEN pass < passes THEN size ELSE least(size, last_words - at) END")
        # A pass permutes its blocks: a prime above their number is coprime to it.
        of_pass = F.expr("CASE WHEN pass < passes THEN blocks ELSE last_blocks END")
        draws = (
            placed.where("size > 0")
            .withColumn("pass", F.explode(F.expr("sequence(0L, passes)")))
            .withColumn("words", words)
            .where("words > 0")
            .withColumn("draw", F.col("pass") * F.col("blocks") + F.pmod(F.floor(F.col("at") / block) * _PRIME + F.col("pass") * 7919 + seed, of_pass))
            .join(dealt, ["number", "draw"])
            .withColumn("place", F.xxhash64("random", "pass"))
            .groupBy("row")
            .agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("pass", "words", "shard", "place"))).alias("draws"))
        )
        out = placed.join(draws, "row", "left").select(
            "doc_id", "text_key", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "draws"
        )
        return scratch.store(out, keep=True)


def mix_documents(docs: DataFrame, block_words: int = 1 << 14, seed: int = 7) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is drawn, in shards and in
    each shard's order. Where a source's target ends within a document, that copy ends
    there too. Columns stay; nulls and repeats as in ``plan_mix``."""
    copy = Window.partitionBy("doc_id", "text_key").orderBy("doc_id")
    plan = plan_mix(docs, block_words, seed).withColumn("copy", F.row_number().over(copy))
    drawn = plan.where("draws is not null").select("doc_id", "text_key", "copy", "size", F.inline("draws"))
    texts = docs.withColumn("text_key", F.xxhash64("text")).withColumn("copy", F.row_number().over(copy))
    # A cut behind every word keeps the white space between words as it is.
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    begin = F.array_join(F.slice(pieces, F.lit(1), F.greatest(F.lit(0), F.col("words").cast("int"))), "")
    columns = {c: F.col(c) for c in docs.columns} | {"text": F.when(F.col("words") < F.col("size"), begin).otherwise(F.col("text"))}
    mixed = texts.join(drawn, ["doc_id", "text_key", "copy"])
    return (
        mixed.repartitionByRange("shard", "place")
        .sortWithinPartitions("shard", "place")
        .select(*(e.alias(c) for c, e in columns.items()))
    )

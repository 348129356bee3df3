"""Exact duplicates through an extendible-hash index of normalised texts.

The index holds one entry per distinct key (a 60-bit digest of the text without white
space) in buckets on the shared folder. A directory maps the leading bits of a key to its
bucket; where a bucket would be overfull, the directory looks at one more bit and the bucket
splits. Copies of a text are counted before the index sees them, so a text that fills a
third of the table is one entry. Texts with a repeated key are compared byte by byte with
the head of that key's chain; those that differ form the next link of the chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import Scratch

KEY_BITS = 60
#: The directory has at most 2 ** MAX_DEPTH slots, so it can always be broadcast.
MAX_DEPTH = 16


def normalised(text: str = "text") -> Column:
    """The text without space, tab, line feed, vertical tab, form feed, carriage return."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")


def directory(entries: DataFrame, bucket_entries: int) -> DataFrame:
    """``(slot, depth, bucket)`` for each leading ``MAX_DEPTH`` bits of a key in use: the
    bucket is the shortest prefix with at most ``bucket_entries`` entries."""
    slots = entries.groupBy(F.shiftright("key", KEY_BITS - MAX_DEPTH).alias("slot")).agg(F.count(F.lit(1)).alias("entries"))
    depths = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))))
    depths = depths.withColumn("bucket", F.expr(f"shiftright(slot, {MAX_DEPTH} - depth)"))
    filled = depths.groupBy("depth", "bucket").agg(F.sum("entries").alias("entries"), F.collect_list("slot").alias("slots"))
    fits = filled.where((F.col("entries") <= bucket_entries) | (F.col("depth") == MAX_DEPTH))
    return (
        fits.select("depth", "bucket", F.explode("slots").alias("slot"))
        .groupBy("slot")
        .agg(F.min(F.struct("depth", "bucket")).alias("at"))
        .select("slot", "at.depth", "at.bucket")
    )


def exact_duplicates(docs: DataFrame, bucket_entries: int = 1 << 17, key_bits: int = KEY_BITS) -> DataFrame:
    """Per row of ``docs(doc_id, text, ...)``: ``keep_id`` (of the row that stays for its
    text), ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    Texts are equal if they are so without white space; the one with the most code points
    in its original form stays, then the smallest ``doc_id``. Null counts as empty, and
    empty texts equal each other. Rows that repeat a ``doc_id`` stay or go together. Other
    columns are ignored; an empty table gives an empty result. ``key_bits`` shortens the
    keys, which makes collisions more likely and changes no result."""
    digest = F.conv(F.substring("text_sha256", 1, KEY_BITS // 4), 16, 10).cast("long")
    keyed = (
        docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("points"), normalised().alias("body"))
        .withColumn("text_sha256", F.sha2("body", 256))
        .withColumn("key", F.shiftleft(F.shiftright(digest, KEY_BITS - key_bits), KEY_BITS - key_bits))
    )
    with Scratch(docs.sparkSession, "exact-dedup") as scratch:
        rows = scratch.store(keyed.drop("body"))
        entries = scratch.store(rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies")))
        slots = F.broadcast(directory(entries, bucket_entries))
        index = scratch.store(
            entries.withColumn("slot", F.shiftright("key", KEY_BITS - MAX_DEPTH))
            .join(slots, "slot")
            .repartition("depth", "bucket")
            .sortWithinPartitions("depth", "bucket", "key")
            .select("depth", "bucket", "key", "copies")
        )
        repeated = scratch.store(index.where("copies > 1").select("key"))
        rest = scratch.store(keyed.join(repeated, "key", "left_semi"))
        chain, link = None, 0
        while True:
            heads = rest.groupBy("key").agg(F.min("body").alias("head"))
            compared = rest.join(heads, "key").withColumn("link", F.lit(link))
            same = compared.where("body = head").select("key", "link", "doc_id", "points", "text_sha256")
            chain = same if chain is None else chain.unionByName(same)
            others = scratch.store(compared.where("body != head").select(*rest.columns))
            if others.isEmpty():
                break
            rest, link = others, link + 1
        chain = scratch.store(chain)
        best = F.min(F.struct((-F.col("points")).alias("fewer"), "doc_id"))
        groups = chain.groupBy("key", "link").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
        copies = chain.join(groups, ["key", "link"]).select(
            "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", "text_sha256"
        )
        single = rows.join(repeated, "key", "left_anti").select(
            "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
        )
        out = single.unionByName(copies).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        return scratch.store(out.select("doc_id", "keep_id", "group_size", "kept", "text_sha256"), keep=True)

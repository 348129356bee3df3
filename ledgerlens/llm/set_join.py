"""Groups of documents whose sets of word shingles are nearly the same.

Two documents are linked when the Jaccard similarity of their sets of distinct shingles
reaches a threshold; the result is each document's connected component. The join is exact
and size-aware:

* A small set enumerates its subsets of every size that an intersection with a linked
  set can have. Two linked small sets share the subset that is their intersection.
* For a large set there are too many such subsets. The hash range is cut into more parts
  than two linked sets can differ in elements, so they agree on a whole part. Each part
  with its contents heads an inverted list, and lists are scanned for candidates. The cut
  depends on a size class; a set enters the lists of its own class and the next.

The size at which the second form begins is the one at which its estimated cost becomes
the lower one.

Equal sets are merged first. Every list then proposes only the pairs of its first member
with the others. Lists whose other members are still in different components go on: while
very many pairs are left and this still joins components, by the pair of each component that
differs least from another one; at last by all pairs that cross components. So a group of
thousands of near copies costs a few pairs per document, and yet no link is lost.

A proposed pair is first judged by two bitmaps in which every element of a set flips one
bit: linked sets differ in few elements, hence in few bits. What passes is judged again by
outlines, bitmaps that grow with their sets, since a short bitmap of a large set tells
nothing. Exact intersections decide on the pairs that remain, which are few, so that few
whole sets travel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import Scratch
from ledgerlens.llm.words import LOWER, SpanHash, Texts, mix, texts, word_spans
from ledgerlens.operators.graph import connected_components

#: A list entry costs this many subsets: its list may hold sets that are not similar.
LIST_COST = 4
#: While more pairs per document than this cross components, the nearest are tried first.
PAIRS_PER_DOCUMENT = 10
#: Members of a list that are compared with each other to find the nearest.
COMPARED = 512
BITMAP = [f"bits{k}" for k in range(8)]
_SALT = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(part: Texts, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words, A-Z in
    lower case. A shorter text has one run of all its words; a text without words none."""
    data = LOWER[part.data]
    starts, ends, bounds = word_spans(part)
    words = SpanHash(data)(starts, ends)
    runs, salts = np.zeros(len(words), np.uint64), np.arange(1, width + 1, dtype=np.uint64) * _SALT
    for k in range(min(width, len(words))):
        runs[: len(words) - k] += mix(words[k:] + salts[k])
    runs = mix(runs)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            whole = np.sum(mix(words[a:b] + np.arange(1, b - a + 1, dtype=np.uint64) * _SALT))
            yield mix(np.array([whole + np.uint64(b - a)], np.uint64))
        else:
            yield words[:0]


class SetKeys:
    """Keys such that two sets with ``size(a & b) / size(a | b) >= percent / 100`` share one."""

    def __init__(self, percent: int):
        if not 50 <= percent <= 100:
            raise ValueError("the similarity must be between 50 and 100 percent")
        self.percent = percent
        self.large_from = next(n for n in range(2, 1000) if self._subsets(n) > self._list_cost(n))
        #: Sizes at which the size classes begin; a linked set is in the same or the next.
        self.classes = [self.large_from * percent // 100, self.large_from]
        self._left_out: dict[int, np.ndarray] = {}

    def _missing(self, n: int) -> int:
        """Elements of a set of size ``n`` that a linked set may lack."""
        return n * (100 - self.percent) // 100

    def _subsets(self, n: int) -> int:
        return sum(math.comb(n, k) for k in range(self._missing(n) + 1))

    def _list_cost(self, n: int) -> int:
        return 2 * LIST_COST * self._parts(n, n * 100 // self.percent)[0]

    def _parts(self, least: int, most: int) -> tuple[int, int, int]:
        """The number of parts for sets of these sizes, the fewest elements of a telling
        part, and how many parts may have fewer: two linked sets agree on one part more
        than that."""
        differ = 2 * most * (100 - self.percent) // (100 + self.percent)
        mean = least / (differ + 1)
        share = np.cumsum([mean**k * math.exp(-mean) / math.factorial(k) for k in range(4)])
        telling = max(1, int((share < 0.05).sum()))
        spare = 1 + math.ceil(2 * differ * share[telling - 1])
        return differ + 1 + spare, telling, spare

    def _class(self, n: int) -> int:
        while len(self.classes) < 4 or self.classes[-2] <= n:
            self.classes.append(self.classes[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.classes, n, "right")) - 1

    def _removals(self, n: int) -> np.ndarray:
        """A row per subset to enumerate, with 1 for each element left out."""
        if n not in self._left_out:
            left_out = [c for k in range(self._missing(n) + 1) for c in combinations(range(n), k)]
            self._left_out[n] = np.zeros((len(left_out), n), np.uint64)
            for row, elements in zip(self._left_out[n], left_out):
                row[list(elements)] = 1
        return self._left_out[n]

    def __call__(self, elements: np.ndarray) -> np.ndarray:
        """The keys of a sorted array of distinct 64-bit hashes."""
        n = len(elements)
        if not n:
            return elements
        codes, keys = mix(elements ^ _SALT), []
        if n < self.large_from:
            gone = self._removals(n)
            size = np.uint64(n) - gone.sum(axis=1, dtype=np.uint64)
            keys.append(mix(codes.sum(dtype=np.uint64) - (gone * codes).sum(axis=1, dtype=np.uint64) + size * _SALT))
        if n >= self.classes[0]:
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes)])
            own = self._class(n)
            for tag in (own, own + 1) if own else (1,):
                parts, telling, spare = self._parts(self.classes[tag - 1], self.classes[tag + 1] - 1)
                edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
                cuts = np.concatenate([[0], np.searchsorted(elements, edges), [n]])
                full = np.diff(cuts) >= telling
                label = np.arange(parts, dtype=np.uint64) + np.uint64(tag << 32)
                found = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(label ^ _SALT))
                # Sets with more small parts than spare ones could agree on those alone.
                keys.append(found[full] if (~full).sum() <= spare else found)
        return np.concatenate(keys)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _long_lists(lists: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, lists)])
    flat = np.concatenate(lists) if lists else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _long(flat))


def _set_rows(docs: DataFrame, width: int, make, schema: str) -> DataFrame:
    """Per document ``doc_id`` and the columns ``make`` builds from a list of sets."""

    def run(batches):
        for batch in batches:
            for part in texts(batch.column(1)):
                ids = batch.column(0).slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(columns := make(list(shingle_sets(part, width)))).values()], ["doc_id", *columns]
                )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {schema}")


def outline(elements: np.ndarray) -> bytes:
    """A bitmap of at least two bits per element, in which every element flips one."""
    size = 1 << max(6, int(2 * len(elements)).bit_length())
    odd = np.bincount((elements >> np.uint64(7)) & np.uint64(size - 1), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def differing_bits(one: bytes, other: bytes) -> int:
    """In how many bits two outlines differ, the longer one folded to the other's length.
    The sets differ in as many elements at least."""
    a, b = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.unpackbits(a ^ b).sum())


def _keys_of_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``n``, ``fingerprint``, bitmap and outline of each document's set, and its ``keys``."""
    keys = SetKeys(percent)

    def bitmap(elements):
        odd = np.bincount((elements >> np.uint64(7)) % np.uint64(64 * len(BITMAP)), minlength=64 * len(BITMAP)) & 1
        return np.packbits(odd.astype(np.uint8)).view(np.int64)

    def make(sets):
        codes = [mix(s + _SALT).sum(dtype=np.uint64) for s in sets]
        return {
            "n": pa.array([len(s) for s in sets], pa.int64()),
            "fingerprint": _long(np.array(codes, np.uint64)),
            **dict(zip(BITMAP, map(pa.array, np.array([bitmap(s) for s in sets]).T))),
            "outline": pa.array([outline(s) for s in sets], pa.binary()),
            "keys": _long_lists([keys(s) for s in sets]),
        }

    bits = "".join(f"{b} long, " for b in BITMAP)
    return _set_rows(docs, width, make, f"n long, fingerprint long, {bits}outline binary, keys array<long>")


def _pairs_in_lists(entries: DataFrame) -> DataFrame:
    """Pairs ``(key, a, b)`` of every member with the first one in each list of ``(key, doc_id,
    ...)``. Reads the sorted lists as a stream, so a list of any length needs the memory of
    one batch."""

    def run(batches):
        key, first = None, None
        for batch in batches:
            if not len(batch):
                continue
            keys, docs = (batch.column(k).to_numpy() for k in (0, 1))
            new = np.concatenate([[keys[0] != key], keys[1:] != keys[:-1]])
            heads = docs[np.maximum.accumulate(np.where(new, np.arange(len(docs)), 0))]
            if not new[0]:
                heads[: np.argmax(new) if new.any() else len(new)] = first
            key, first = keys[-1], heads[-1]
            pair = ~new & (heads != docs)
            yield pa.RecordBatch.from_arrays([pa.array(x[pair]) for x in (keys, heads, docs)], ["key", "a", "b"])

    return entries.mapInArrow(run, "key long, a long, b long")


def nearest_pairs(components: np.ndarray, sizes: np.ndarray, bits: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For every component among a list's members the pair with a member of another one whose
    bitmaps differ least, if sizes and bitmaps allow the similarity."""
    differ = np.bitwise_count(bits[:, None] ^ bits).sum(axis=2, dtype=np.int64)
    both = sizes[:, None] + sizes
    alike = (components[:, None] != components) & ((100 + percent) * differ <= (100 - percent) * both)
    alike &= 100 * np.minimum(sizes[:, None], sizes) >= percent * np.maximum(sizes[:, None], sizes)
    differ = np.where(alike, differ, len(BITMAP) * 64 + 1)
    other = differ.argmin(axis=1)
    least = differ[np.arange(len(other)), other]
    order = np.lexsort((least, components))
    first = order[np.unique(components[order], return_index=True)[1]]
    first = first[least[first] <= len(BITMAP) * 64]
    return first, other[first]


def _pairs_between_components(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that probably join components, from the sorted lists of ``(key, doc_id,
    component, n, bitmap)``. Members are compared with up to ``COMPARED`` neighbours, so the
    work grows as the lists do."""

    def run(batches):
        for batch in batches:
            keys, docs, components, sizes, *bits = (column.to_numpy() for column in batch.columns)
            bits = np.column_stack(bits).view(np.uint64)
            ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)) + 1 if len(keys) else []
            found, start = [np.zeros((2, 0), np.int64)], 0
            for end in ends:
                for at in range(start, end, COMPARED):
                    some = slice(at, min(end, at + COMPARED))
                    if (components[some] != components[at]).any():
                        found.append(at + np.array(nearest_pairs(components[some], sizes[some], bits[some], percent)))
                start = end
            a, b = docs[np.sort(np.concatenate(found, axis=1), axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return entries.mapInArrow(run, "a long, b long")


def _side(df: DataFrame, name: str) -> DataFrame:
    """The columns renamed for one side of a pair: ``doc_id`` to ``a``, ``n`` to ``a_n``;
    ``key`` stays."""
    new = {"key": "key", "doc_id": name}
    return df.select(*(F.col(c).alias(new.get(c, f"{name}_{c}")) for c in df.columns))


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps of ``a`` and ``b`` allow the similarity."""
    differ = sum(F.bit_count(F.col(f"a_{x}").bitwiseXOR(F.col(f"b_{x}"))) for x in BITMAP)
    return (
        (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
        & ((100 + percent) * differ <= (100 - percent) * (F.col("a_n") + F.col("b_n")))
    )


def _alike(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose outlines allow the similarity."""

    def run(batches):
        for batch in batches:
            sizes = batch.column("a_n").to_numpy() + batch.column("b_n").to_numpy()
            sides = zip(batch.column("a_outline").to_pylist(), batch.column("b_outline").to_pylist())
            differ = np.array([differing_bits(*both) for both in sides], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * differ <= (100 - percent) * sizes))

    for x in "ab":
        pairs = pairs.join(_side(outlines, x), x)
    return pairs.mapInArrow(run, "a long, b long")


def _linked(
    pairs: DataFrame, docs: DataFrame, outlines: DataFrame, width: int, percent: int, scratch: Scratch
) -> DataFrame:
    """The pairs ``(a, b)`` whose sets reach the similarity, by exact intersection."""
    # Stored first, so that Spark knows the sizes and can spare the larger tables a shuffle.
    pairs = scratch.store(pairs.select("a", "b").distinct())
    if pairs.isEmpty():
        return pairs

    def members():
        return scratch.store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())

    pairs = scratch.store(_alike(pairs, scratch.store(outlines.join(members(), "doc_id")), percent).distinct())
    listed = members()
    sets = scratch.store(
        _set_rows(
            docs.join(listed, "doc_id", "left_semi"),
            width,
            lambda found: {"elements": _long_lists(found)},
            "elements array<long>",
        )
    )
    both = F.size(F.array_intersect("a_elements", "b_elements"))
    for x in "ab":
        pairs = pairs.join(_side(sets, x), x)
    return scratch.store(
        pairs.withColumn("both", both)
        .where(100 * F.col("both") >= percent * (F.size("a_elements") + F.size("b_elements") - F.col("both")))
        .select("a", "b")
    )


def _components(links: DataFrame) -> DataFrame:
    """``(doc_id, component_id)`` of the documents that have links."""
    members = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("key"))
    found = connected_components(members.select("node"), members)
    return found.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))


def _merged(components: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame | None:
    """The components after more links, or None if these join no two of them. Only the
    components that a link joins are nodes of the graph to solve, not their documents."""
    for x in "ab":
        place = components.select(F.col("doc_id").alias(x), F.col("component_id").alias(f"{x}_component"))
        links = links.join(place, x, "left").withColumn(x, F.coalesce(f"{x}_component", x)).drop(f"{x}_component")
    joins = scratch.store(links.where("a != b").distinct())
    if joins.isEmpty():
        return None
    moved = scratch.store(_components(joins)).withColumnsRenamed({"doc_id": "old", "component_id": "new"})
    placed = components.withColumnRenamed("component_id", "old").join(moved, "old", "left")
    placed = placed.select("doc_id", F.coalesce("new", "old").alias("component_id"))
    # Documents that had no link so far stood for themselves.
    single = moved.select(F.col("old").alias("doc_id"), F.col("new").alias("component_id"))
    return scratch.store(placed.unionByName(single.join(components, "doc_id", "left_anti")))


def _open_entries(stars: DataFrame, components: DataFrame) -> DataFrame:
    """Entries ``(key, doc_id, component)`` of the lists whose members, apart from the
    first, lie in different components: all their pairs with the first were compared."""
    placed = (
        stars.select("key", F.col("b").alias("doc_id"))
        .join(components, "doc_id", "left")
        .select("key", "doc_id", F.coalesce("component_id", "doc_id").alias("component"))
    )
    lists = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return placed.join(lists.where("least < most").select("key"), "key", "left_semi")


def _crossing_pairs(entries: DataFrame) -> int:
    """How many pairs of a list's members lie in different components, over all lists."""
    sizes = entries.groupBy("key", "component").agg(F.count(F.lit(1)).cast("double").alias("c"))
    lists = sizes.groupBy("key").agg((F.sum("c") ** 2 - F.sum(F.col("c") ** 2)).alias("pairs"))
    return int((lists.agg(F.sum("pairs")).first()[0] or 0) / 2)


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs(doc_id, text, ...)``: ``doc_id``, ``n_shingles`` (size of its set
    of ``width``-word shingles) and ``component_id`` (the smallest ``doc_id`` reachable by
    links of at least ``percent`` percent Jaccard similarity, itself included).

    Null, empty and blank texts have an empty set and link with nothing. Rows that share a
    ``doc_id`` count as one node of the graph: what one of them links with, all do. A row
    without an id links nothing; it takes the component of an equal set, else null. Other
    columns are ignored; an empty table gives an empty result."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    with Scratch(spark, "set-join") as scratch, Scratch(spark, "set-join-keys") as keys:
        with_keys = keys.store(_keys_of_sets(docs, width, percent))
        keyed = scratch.store(with_keys.drop("keys"))
        filled = keyed.where("n > 0 and doc_id is not null")
        equal = scratch.store(
            filled.groupBy("n", "fingerprint").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("copies"))
        )
        entries = (
            with_keys.join(equal.select("n", "fingerprint", F.col("a").alias("doc_id")), ["n", "fingerprint", "doc_id"], "left_semi")
            .select(F.explode("keys").alias("key"), "doc_id")
            .repartition("key")
            .sortWithinPartitions("key", "doc_id")
        )
        stars = scratch.store(_pairs_in_lists(entries))
        keys.clear()  # by far the largest table
        shapes = keyed.select("doc_id", "n", *BITMAP)
        outlines = keyed.select("doc_id", "n", "outline")

        pairs = stars.select("a", "b").distinct()
        for x in "ab":
            pairs = pairs.join(_side(shapes, x), x)
        links = _linked(pairs.where(_may_link(percent)), docs, outlines, width, percent, scratch)
        components = scratch.store(_components(links))  # later links only join these
        many, before = PAIRS_PER_DOCUMENT * equal.count(), math.inf
        while crossing := _crossing_pairs(left := scratch.store(_open_entries(stars, components))):
            entries = left.join(shapes, "doc_id")
            if all_pairs := crossing <= many or crossing > 0.9 * before:
                one, other = (_side(entries, x) for x in "ab")
                pairs = one.join(other, "key").where(F.col("a_component") < F.col("b_component")).where(_may_link(percent))
            else:
                order = entries.select("key", "doc_id", "component", "n", *BITMAP).repartition("key")
                pairs = _pairs_between_components(order.sortWithinPartitions("key", F.xxhash64("doc_id")), percent)
            more = _linked(pairs, docs, outlines, width, percent, scratch)
            merged = _merged(components, more, scratch)
            components, before = components if merged is None else merged, crossing
            if all_pairs:
                break
        # Copies follow the document that stood for them.
        groups = equal.join(components.withColumnRenamed("doc_id", "a"), "a", "left").select(
            "n", "fingerprint", F.coalesce("component_id", "a").alias("component_id")
        )
        return scratch.store(
            keyed.select("doc_id", "n", "fingerprint")
            .join(groups, ["n", "fingerprint"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")),
            keep=True,
        )

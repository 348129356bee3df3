"""Packing documents into token sequences of a fixed length, with little padding.

Bounded-space online packing: every partition streams its documents through a fixed number
of open windows. A piece goes where it leaves the least room; if it fits nowhere, the
fullest window is emitted and a new one opened. Documents longer than a window fill whole
windows first. The windows still open at the end of a partition are leftovers, which are
merged: each merging task lays many partitions' leftovers end to end, cutting where a
sequence is full, so that at most one sequence per task is short.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import Scratch
from ledgerlens.llm.tokens import word_encoder

END_ID = 0
#: Leftover windows that one merging task takes on average.
MERGED_WINDOWS = 4096
_PIECE = [
    ("doc_id", pa.int64()),
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()),
    ("offset", pa.int64()),
    ("ids", pa.binary()),
]
_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


class _Rows:
    """Collects output rows and hands them on in batches of bounded size."""

    def __init__(self, keep_ids: bool):
        self.keep_ids, self.rows, self.held = keep_ids, [], 0

    def add(self, sequence: int, pieces, keep_ids: bool = False) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            kept = ids if keep_ids or self.keep_ids else None
            self.rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset, kept))
            offset += len(ids) // 4
            self.held += 100 + len(kept or b"")

    def batch(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * len(_PIECE)
        out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _PIECE)], [n for n, _ in _PIECE])
        self.rows, self.held = [], 0
        return out


def _pack_partition(tokenizer: str, size: int, windows: int, keep_ids: bool):
    """Full sequences get ids from 0 up, marked by the partition; leftovers get -1 and
    keep their token ids for the merge."""

    def run(batches):
        encode, rows = word_encoder(tokenizer), _Rows(keep_ids)
        number = TaskContext.get().partitionId() << 32
        room: list[tuple[int, int]] = []  # (free tokens, window), ascending
        content: dict[int, list] = {}
        opened = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + END_ID.to_bytes(4, "little")
                total = len(ids) // 4
                whole = total - total % size
                for start in range(0, whole, size):
                    rows.add(number, [(doc, start, total, ids[4 * start : 4 * (start + size)])])
                    number += 1
                if length := total - whole:
                    at = bisect_left(room, (length, -1))
                    if at < len(room):
                        free, window = room.pop(at)
                    else:
                        if len(room) == windows:
                            rows.add(number, content.pop(room.pop(0)[1]))
                            number += 1
                        free, window, opened = size, opened, opened + 1
                        content[window] = []
                    content[window].append((doc, whole, total, ids[4 * whole :]))
                    if free > length:
                        insort(room, (free - length, window))
                    else:
                        rows.add(number, content.pop(window))
                        number += 1
                if rows.held > 8 << 20:
                    yield rows.batch()
        for pieces in content.values():
            rows.add(-1, pieces, keep_ids=True)
        yield rows.batch()

    return run


def _merge_leftovers(size: int, keep_ids: bool):
    """Lays pieces end to end and cuts them where a sequence is full."""

    def run(batches):
        rows, number = _Rows(keep_ids), -1 - (TaskContext.get().partitionId() << 32)
        open_pieces, free = [], size
        for batch in batches:
            for row in batch.to_pylist():
                ids, start = row["ids"], row["start"]
                while ids:
                    part, ids = ids[: 4 * free], ids[4 * free :]
                    open_pieces.append((row["doc_id"], start, row["doc_tokens"], part))
                    start, free = start + len(part) // 4, free - len(part) // 4
                    if not free:
                        rows.add(number, open_pieces)
                        open_pieces, free, number = [], size, number - 1
            if rows.held > 8 << 20:
                yield rows.batch()
        if open_pieces:
            rows.add(number, open_pieces)
        yield rows.batch()

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    size: int = 1024,
    windows: int = 256,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack ``docs(doc_id, text, ...)`` into sequences of at most ``size`` tokens.

    A document is its token ids by the tokenizer file (by default ``byte_bpe_50k.json`` in
    the folder TOKENIZER_DIR) and an end token 0. Each row of the result is one piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of
    its ids as unsigned little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence; with ``keep_ids`` also ``ids``. Sequences not full are
    to be padded by the reader.

    A null or empty text is the end token alone. Repeated rows are packed once each; other
    columns are ignored; an empty table gives no pieces."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark = docs.sparkSession
    with Scratch(spark, "packing") as scratch:
        packed = scratch.store(
            docs.select("doc_id", "text").mapInArrow(_pack_partition(tokenizer, size, windows, keep_ids), _SCHEMA)
        )
        left = packed.where("sequence_id = -1")
        tasks = 1 + (left.agg(F.sum("length")).first()[0] or 0) // (size * MERGED_WINDOWS)
        merged = left.repartition(tasks).mapInArrow(_merge_leftovers(size, keep_ids), _SCHEMA)
        done = packed.where("sequence_id >= 0").unionByName(merged)
        return scratch.store(done if keep_ids else done.drop("ids"), keep=True)

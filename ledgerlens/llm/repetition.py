"""Quality rules on repetition, from a suffix array over the words of each text.

Suffixes are sorted by prefix doubling, many texts at a time. The longest common prefix of
neighbours in the sorted order gives, for every position, the longest run of words that
begins there and occurs elsewhere in the same text. The union of these runs is the part of
the text that repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.words import SpanHash, Texts, code_points, mix, spans, texts, word_spans

#: A repeat counts from this many words on: a power of two.
LEAST_REPEAT = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def longest_repeats(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run of words from there that also begins
    elsewhere in the same text, or 0 if it is shorter than LEAST_REPEAT. Text ``i`` has
    the words ``bounds[i]`` to ``bounds[i + 1]``."""
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[1:][text]
    key = mix(words + mix(text.astype(np.uint64)))
    order = np.argsort(key)
    slots, active, key = np.arange(n), order, key[order]
    rank, ranks, width = np.zeros(n, np.int64), [], 1
    while True:
        first = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        rank[active] = slots[group]
        ranks.append(rank.copy())
        alone = first & np.concatenate([first[1:], [True]])
        slots, active = slots[~alone], active[~alone]
        if not len(active):
            break
        ahead = active + width
        second = np.where(ahead < end[active], rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = rank[active] * (n + 1) + second
        inner = np.argsort(key, kind="stable")
        active, key = active[inner], key[inner]
        order[slots] = active
        width *= 2
    level = LEAST_REPEAT.bit_length() - 1
    out = np.zeros(n, np.int64)
    if len(ranks) <= level:
        return out
    same = np.flatnonzero(ranks[level][order[1:]] == ranks[level][order[:-1]])
    one, other = order[same], order[same + 1]
    common = np.zeros(len(same), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        a, b = one + common, other + common
        inside = (a < end[one]) & (b < end[other])
        a, b = np.minimum(a, n - 1), np.minimum(b, n - 1)
        common += (inside & (ranks[k][a] == ranks[k][b])) << k
    np.maximum.at(out, one, common)
    np.maximum.at(out, other, common)
    return out


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def measure(part: Texts) -> dict[str, np.ndarray]:
    """Counts per text; see ``quality_by_repetition``."""
    starts, ends, bounds = word_spans(part)
    hashed, points = SpanHash(part.data), code_points(part.data)
    chars = points[ends] - points[starts]
    longest = longest_repeats(hashed(starts, ends), bounds)
    steps = np.zeros(len(starts) + 1, np.int64)
    at = np.flatnonzero(longest)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + longest[at], -1)
    repeated = np.cumsum(steps)[:-1] > 0

    line_starts, line_ends, line_bounds = spans(part, part.data == 10)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    text = np.repeat(np.arange(len(part)), np.diff(line_bounds))[filled]
    lines = hashed(line_starts[filled], line_ends[filled]) + mix(text.astype(np.uint64))
    _, distinct = np.unique(lines, return_index=True)
    return {
        "n_words": np.diff(bounds),
        "word_chars": _per_text(chars, bounds),
        "n_symbols": _per_text(SYMBOLS[part.data], part.offsets),
        "n_dup_lines": np.bincount(text, minlength=len(part)) - np.bincount(text[distinct], minlength=len(part)),
        "n_repeat_words": _per_text(repeated, bounds),
        "repeat_chars": _per_text(chars * repeated, bounds),
        "longest_repeat": np.array([longest[a:b].max(initial=0) for a, b in zip(bounds[:-1], bounds[1:])], np.int64),
    }


def quality_by_repetition(
    docs: DataFrame,
    least_words: int = 20,
    repeat_percent: int = 30,
    char_percent: int = 35,
    longest_percent: int = 25,
) -> DataFrame:
    """Per row of ``docs(doc_id, text, ...)``: ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in runs of 8 or more that occur
    twice), ``repeat_chars`` (their code points), ``longest_repeat`` (words), and the verdicts.

    ``base_failed``: fewer than ``least_words`` words, or over ``repeat_percent`` of them
    repeated. ``kept``: not failed, at most ``char_percent`` of the characters repeated,
    and no single repeat longer than ``longest_percent`` of the text.

    A null text counts as empty; an empty text has zero counts and fails. Other columns are
    ignored; repeated rows are each measured; an empty table gives an empty result."""

    def run(batches):
        for batch in batches:
            for part in texts(batch.column(1)):
                found = measure(part)
                n = found["n_words"]
                failed = (n < least_words) | (100 * found["n_repeat_words"] > repeat_percent * n)
                kept = (
                    ~failed
                    & (100 * found["repeat_chars"] <= char_percent * found["word_chars"])
                    & (100 * found["longest_repeat"] <= longest_percent * n)
                )
                found |= {"base_failed": failed, "kept": kept}
                ids = batch.column(0).slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], ["doc_id", *found])

    counts = "n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, repeat_chars, longest_repeat"
    schema = f"doc_id long, {counts.replace(',', ' long,')} long, base_failed boolean, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)

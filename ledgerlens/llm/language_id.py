"""Labelling the words of code-switched text with their language.

A linear-chain conditional random field: the features of a word are the word itself, its
affixes and its character n-grams, hashed to rows of a weight table; learned transitions
tie neighbouring words together. The forward-backward algorithm gives each word's
probabilities, and their mean over a text gives the text's language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import LOWER, SpanHash, Texts, mix, texts, word_spans

ROWS, AFFIXES, GRAM = 1 << 16, (1, 2, 3, 4), 3
#: A text is labelled in stretches of so many words, which numpy follows side by side.
STRETCH = 256
#: Training takes so many neighbouring words together.
PIECE = 12
UNKNOWN = "und"


def distinct_words(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows of the distinct words end to end, where each word's rows begin, the
    distinct word at each place, and where each text's words begin."""
    starts, ends, bounds = word_spans(part)
    hashed = SpanHash(LOWER[part.data])
    _, one, which = np.unique(hashed(starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[one], ends[one]
    owner, found = [], []

    def add(words, a, b, kind):
        owner.append(words)
        found.append(mix(hashed(a, b) + np.uint64(kind)) % np.uint64(ROWS))

    every = np.arange(len(starts))
    add(every, starts, ends, 1)
    for n in AFFIXES:
        add(every, starts, np.minimum(starts + n, ends), 10 + n)
        add(every, np.maximum(ends - n, starts), ends, 20 + n)
    grams = np.maximum(ends - starts - GRAM + 1, 0)
    words = np.repeat(every, grams)
    at = starts[words] + np.arange(len(words)) - np.repeat(np.cumsum(grams) - grams, grams)
    add(words, at, at + GRAM, 30)
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    begins = np.searchsorted(owner[order], every)
    return np.concatenate(found)[order].astype(np.int64), begins, which, bounds


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (ROWS, languages)
    moves: np.ndarray  # (languages, languages)

    def fit_of_words(self, rows: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Each distinct word's potentials, the largest of them 1."""
        score = np.add.reduceat(self.weights[rows], begins, axis=0) if len(begins) else np.zeros((0, len(self.languages)))
        return np.exp(score - score.max(axis=1, keepdims=True))

    def label(self, fit: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each place by forward-backward over sequences given by their
        first place and size, and the expected number of moves between labels."""
        moves, order = np.exp(self.moves), np.argsort(-sizes)
        begins, sizes = begins[order], sizes[order]
        steps = int(sizes.max(initial=0))
        running = np.searchsorted(-sizes, -np.arange(steps), "left")
        ahead, out = np.empty_like(fit), np.empty_like(fit)
        state = np.ones((len(begins), fit.shape[1]))
        for t, n in enumerate(running):
            state = (state[:n] @ moves if t else state[:n]) * fit[begins[:n] + t]
            state /= state.sum(axis=1, keepdims=True)
            ahead[begins[:n] + t] = state
        pairs, back = np.zeros_like(moves), np.ones((0, fit.shape[1]))
        for t in range(steps - 1, -1, -1):
            n, later = running[t], len(back)
            full = np.ones((n, fit.shape[1]))
            if later:
                next_fit = fit[begins[:later] + t + 1] * back
                here = ahead[begins[:later] + t]
                full[:later] = next_fit @ moves.T
                scale = (here * full[:later]).sum(axis=1, keepdims=True)
                pairs += (here / scale).T @ next_fit * moves
                full[:later] /= full[:later].sum(axis=1, keepdims=True)
            back = full
            place = begins[:n] + t
            both = ahead[place] * back
            out[place] = both / both.sum(axis=1, keepdims=True)
        return out, pairs


def _words_throughout(docs: DataFrame, most: int) -> DataFrame:
    """``docs`` with longer texts reduced to ``most`` whole words, in runs of ``PIECE`` words
    at even distances from the first word to the last."""
    runs = max(1, most // PIECE)
    size = F.size("_words")
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)),
        lambda k: F.floor(k * (size - PIECE) / max(1, runs - 1)).cast("int") + 1,
    )
    spread = F.flatten(F.transform(starts, lambda start: F.slice("_words", start, PIECE)))
    return (
        docs.withColumn("_words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
        .withColumn("text", F.array_join(F.when(size > max(most, PIECE), spread).otherwise(F.col("_words")), " "))
        .drop("_words")
    )


def train_language_id(labelled: DataFrame, most: int = 4000, words: int = 240, epochs: int = 4) -> LanguageModel:
    """Train on ``labelled(doc_id, text, lang)``: a random sample of about ``most`` rows, from
    which the driver holds at most ``words`` words each, spread over the whole text. Pieces of different texts are
    spliced together, so that the transitions learn what a switch of language looks like.
    Rows with a null text or language do not count; without any the model knows no language."""
    known = labelled.where("lang is not null and text is not null")
    share = min(1.0, most / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(1_000_000)) < int(share * 1_000_000))
    got = _words_throughout(sample.select("doc_id", "lang", "text"), words).toPandas().sort_values(["doc_id", "text"])
    languages = sorted(set(got["lang"]))
    model = LanguageModel(languages, np.zeros((ROWS, len(languages)), np.float32), np.zeros((len(languages),) * 2))
    if not languages:
        return model
    part = next(texts(pa.array(got["text"]), 1 << 40))
    rows, begins, which, bounds = distinct_words(part)
    truth = np.repeat(np.searchsorted(languages, got["lang"].to_numpy(str)), np.diff(bounds))
    rng = np.random.default_rng(3)
    places = np.arange(len(which) - len(which) % PIECE).reshape(-1, PIECE)
    counts = np.diff(np.append(begins, len(rows)))
    owner = np.repeat(np.arange(len(begins)), counts)
    squares, move_squares = np.full(model.weights.shape, 1e-4), np.full(model.moves.shape, 1e-4)
    for _ in range(epochs):
        # Five pieces a sequence, most often of one text and sometimes of others.
        lead = np.arange(len(places))
        stray = rng.random(len(places)) < 0.3
        lead[stray] = rng.integers(0, len(places), stray.sum())
        sequences = lead[: len(lead) - len(lead) % 5].reshape(-1, 5)
        for batch in np.array_split(rng.permutation(len(sequences)), max(12, len(sequences) // 1500)):
            at = places[sequences[batch]].reshape(-1)
            if not len(at):
                continue
            size = np.full(len(batch), 5 * PIECE)
            label, pairs = truth[at], np.zeros_like(model.moves)
            found, expected = model.label(model.fit_of_words(rows, begins)[which[at]], np.cumsum(size) - size, size)
            found[np.arange(len(at)), label] -= 1
            by_word = np.column_stack([np.bincount(which[at], found[:, k], len(begins)) for k in range(len(languages))])
            slope = np.column_stack([np.bincount(rows, by_word[owner, k], ROWS) for k in range(len(languages))])
            slope = slope / len(at) + 1e-6 * model.weights
            squares += slope**2
            model.weights -= (0.1 * slope / np.sqrt(squares)).astype(np.float32)
            inner = np.arange(len(at)) % (5 * PIECE) > 0
            np.add.at(pairs, (label[:-1][inner[1:]], label[1:][inner[1:]]), 1)
            slope = (expected - pairs) / len(at)
            move_squares += slope**2
            model.moves -= 0.1 * slope / np.sqrt(move_squares)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs(doc_id, text, ...)``: ``lang_pred``, the language with the largest
    share of the text's words, and ``score``, that share by the words' probabilities. The
    whole text counts and nothing else.

    A null text or one without a letter is ``und`` with score 0, as is every text if the
    model knows no language. Ties go to the first language by name; repeated rows are each
    labelled; other columns are ignored; an empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            for part in texts(batch.column(1), 1 << 22):
                rows, begins, which, bounds = distinct_words(part)
                named = lettered[part.first : part.first + len(part)].astype(bool) & bool(model.languages)
                best, score = np.full(len(part), -1), np.zeros(len(part))
                if named.any():
                    size = np.diff(bounds)
                    many = -(-size // STRETCH)
                    text = np.repeat(np.arange(len(part)), many)
                    nth = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
                    first = bounds[text] + nth * STRETCH
                    chance, _ = model.label(model.fit_of_words(rows, begins)[which], first, np.minimum(bounds[text + 1] - first, STRETCH))
                    sums = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0)])
                    share = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(size, 1)[:, None]
                    best = np.where(named, share.argmax(axis=1), -1)
                    score = np.where(named, np.clip(share.max(axis=1), 0, 1), 0.0)
                ids = batch.column(0).slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
                )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", letters).mapInArrow(run, "doc_id long, lang_pred string, score double")

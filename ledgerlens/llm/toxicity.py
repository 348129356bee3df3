"""A convolutional classifier for toxic texts, trained by parallel tasks on all labels.

A word is the sum of the rows to which it and its beginnings hash in an embedding table, so
that inflected and compound forms share what is learned about a stem. Filters over one, and three words run along the whole text; max pooling keeps the largest three responses of each
filter, since one stray word is no proof, and a linear layer turns these into a score. Thresholds are calibrated per language, which is
guessed from the words alone, and the score is shifted so that 0.3 is always the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import Scratch
from ledgerlens.llm.words import LOWER, SpanHash, Texts, mix, texts, word_spans

ROWS, SIZE, WIDTHS, FILTERS = 1 << 17, 8, (1, 2, 3), 8
BATCH = 64
#: Responses of a filter that pooling keeps.
RANKS = 3
#: Bytes of a word's beginnings. One that is the whole word differs from one that goes on.
STEMS = (5, 6, 7)
THRESHOLD = 0.3
UNITS = len(WIDTHS) * RANKS * FILTERS
SHAPES = [*((width * SIZE, FILTERS) for width in WIDTHS), (UNITS,), (UNITS,), (1,)]
#: About as many texts train one copy of the model.
TASK_TEXTS = 8192
#: Changes of the model are averaged in whole parts of this size.
UNIT = 1 << 24


def word_rows(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The table rows of each word, and where each text's words begin."""
    starts, ends, bounds = word_spans(part)
    # Punctuation at a word's end is not part of it here.
    ends = ends - (np.isin(part.data[ends - 1], list(b".,;:!?")) & (ends - starts > 1))
    hashed = SpanHash(LOWER[part.data])
    rows = [hashed(starts, ends)]
    for n in STEMS:
        longer = (ends - starts > n).astype(np.uint64)
        rows.append(mix(hashed(starts, np.minimum(starts + n, ends)) + longer * np.uint64(n)))
    return (np.column_stack(rows) % np.uint64(ROWS)).astype(np.int32), bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _add_rows(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``target[rows]``, where rows may repeat. Flat places are much faster."""
    places = rows[..., None] * SIZE + np.arange(SIZE)
    np.add.at(target.reshape(-1), places.ravel(), values.astype(target.dtype).ravel())


def layers(weights: np.ndarray) -> list[np.ndarray]:
    """Views of the flat weights: the filters of each width, ``(width * SIZE, FILTERS)``, their
    biases, the output layer and its offset."""
    parts = np.split(weights, np.cumsum([np.prod(shape) for shape in SHAPES])[:-1])
    return [part.reshape(shape) for part, shape in zip(parts, SHAPES)]


@dataclass
class ToxicityModel:
    table: np.ndarray
    weights: np.ndarray  # see ``layers``
    languages: np.ndarray  # (ROWS, languages): log frequency of a word in each
    thresholds: np.ndarray

    def responses(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's largest responses per text, the words where they are, and the words'
        vectors. What a text is too short for responds with 0."""
        *filters, biases, _, _ = layers(self.weights)
        vectors = sum(self.table[rows[:, k]] for k in range(rows.shape[1]))
        padded = np.concatenate([vectors, np.zeros((max(WIDTHS) - 1, SIZE), np.float32)])
        n, count = len(vectors), len(bounds) - 1
        best = np.full((count, len(WIDTHS), RANKS, FILTERS), -np.inf, np.float32)
        where = np.zeros(best.shape, np.int64)
        for k, (width, weights) in enumerate(zip(WIDTHS, filters)):
            all_words = sum(padded[i : n + i] @ weights[i * SIZE : (i + 1) * SIZE] for i in range(width))
            for t, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                some = all_words[a : max(a + 1, b - width + 1)] if b > a else all_words[:0]
                ranks = range(min(RANKS, len(some)))
                if ranks:
                    at = np.argpartition(-some, ranks, axis=0)[: len(ranks)]
                    where[t, k, : len(ranks)] = a + at
                    best[t, k, : len(ranks)] = np.take_along_axis(some, at, axis=0)
        return np.maximum(best.reshape(count, UNITS) + biases, 0), where, padded

    def logits(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        *_, output, offset = layers(self.weights)
        return self.responses(rows, bounds)[0] @ output + offset

    def guess(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The language whose words fit each text best."""
        sums = np.concatenate([np.zeros((1, self.languages.shape[1])), np.cumsum(self.languages[rows[:, 0]], axis=0)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]).argmax(axis=1)

    def scores(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        above = self.logits(rows, bounds) - self.thresholds[self.guess(rows, bounds)]
        return _sigmoid(above + np.log(THRESHOLD / (1 - THRESHOLD)))

    def learn(self, squares: np.ndarray, rows: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, share: float) -> None:
        """One step down the gradient of a batch of texts; ``share`` of all texts are toxic.
        ``squares`` sums the squared gradients, by which later steps get shorter."""
        *filters, _, output, _ = layers(self.weights)
        pooled, where, padded = self.responses(rows, bounds)
        weight = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)) / max(BATCH, len(toxic))
        wrong = (_sigmoid(pooled @ output + layers(self.weights)[-1]) - toxic) * weight
        back = wrong[:, None] * output * (pooled > 0)
        moved, slopes = np.zeros((len(padded), SIZE), np.float32), back.reshape(where.shape)
        gradient = np.zeros_like(squares)
        *changes, biases, outputs, offset = layers(gradient)
        biases += back.sum(axis=0)
        outputs += pooled.T @ wrong
        offset += wrong.sum()
        for k, width in enumerate(WIDTHS):
            at, slope = where[:, k], slopes[:, k]
            for i in range(width):
                part = slice(i * SIZE, (i + 1) * SIZE)
                changes[k][part] = np.einsum("trf,trfs->sf", slope, padded[at + i])
                _add_rows(moved, at + i, slope[..., None] * filters[k][part].T)
        squares += gradient**2
        self.weights -= 0.05 * gradient / np.sqrt(squares)
        touched = np.flatnonzero(np.abs(moved[: len(rows)]).sum(axis=1))
        for k in range(rows.shape[1]):
            _add_rows(self.table, rows[touched, k], -0.3 * moved[touched])


def _labelled_words(batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """Slices of ``(text, toxic, lang)``: the words' rows, the texts' bounds, labels, languages."""
    for batch in batches:
        for part in texts(batch.column(0)):
            toxic, lang = (batch.column(k).slice(part.first, len(part)) for k in (1, 2))
            yield *word_rows(part), toxic.to_numpy(zero_copy_only=False).astype(float), lang


def _first_model(known: DataFrame, share: float) -> ToxicityModel:
    """A first guess: how far a row's texts are more often toxic than chance allows. Texts
    without a label only tell how frequent words are in their language."""

    def run(batches):
        total, bad = np.zeros((2, 1 + len(STEMS), ROWS), np.int64)
        words: dict[str, np.ndarray] = {}
        for rows, bounds, toxic, lang in _labelled_words(batches):
            text = np.repeat(np.arange(len(toxic)), np.diff(bounds))
            for k in range(rows.shape[1]):
                pairs = np.unique((text * ROWS + rows[:, k])[~np.isnan(toxic)[text]])
                total[k] += np.bincount(pairs % ROWS, minlength=ROWS)
                bad[k] += np.bincount((pairs % ROWS)[toxic[pairs // ROWS] == 1], minlength=ROWS)
            names = lang.dictionary_encode()
            for i, name in enumerate(names.dictionary.to_pylist()):
                own = rows[:, 0][(names.indices.to_numpy() == i)[text]]
                words[name] = words.get(name, 0) + np.bincount(own, minlength=ROWS)
        for k in range(len(total)):
            yield counts(None, k, total[k], bad[k])
        for name, n in words.items():
            yield counts(name, 0, n, np.zeros_like(n))

    def counts(lang, k, total, bad):
        # A language without any word is kept as well.
        row = np.union1d(np.flatnonzero(total), [0])
        columns = [pa.array([lang] * len(row), pa.string()), pa.array(k * ROWS + row), pa.array(total[row]), pa.array(bad[row])]
        return pa.RecordBatch.from_arrays(columns, ["lang", "row", "total", "bad"])

    found = known.mapInArrow(run, "lang string, row long, total long, bad long")
    found = found.groupBy("lang", "row").agg(F.sum("total").alias("total"), F.sum("bad").alias("bad")).toArrow()
    rng = np.random.default_rng(5)
    table = rng.normal(0, 0.05, (ROWS, SIZE)).astype(np.float32)
    stems = found.filter(pc.is_null(found["lang"]))
    row, total, bad = (stems[c].to_numpy() for c in ("row", "total", "bad"))
    excess = (bad - share * total) / np.sqrt(total * share * (1 - share) + 1)
    order = np.argsort(row)  # sums of rounded numbers depend on their order
    np.add.at(table[:, 0], row[order] % ROWS, np.clip(0.3 * excess[order], -1, 6).astype(np.float32))
    kinds = sorted(pc.unique(found["lang"]).drop_null().to_pylist()) or [""]
    words = np.full((ROWS, len(kinds)), 0.1)
    for k, kind in enumerate(kinds):
        own = found.filter(pc.equal(found["lang"], kind))
        words[own["row"].to_numpy(), k] += own["total"].to_numpy()
    weights = np.zeros(sum(int(np.prod(shape)) for shape in SHAPES), np.float32)
    *filters, _, output, offset = layers(weights)
    for part, width in zip(filters, WIDTHS):
        part += rng.normal(0, 0.1, part.shape)
        part[::SIZE] += 1 / width
    output += 1 / UNITS
    offset -= 1
    return ToxicityModel(table, weights, np.log(words / words.sum(axis=0)).astype(np.float32), np.full(len(kinds), 10.0))


def _train_round(known: DataFrame, model: ToxicityModel, squares: np.ndarray, share: float, repeats: int) -> None:
    """Each task trains a copy of the model on its own texts, ``repeats`` times. What they
    change is averaged, each row of the table over the tasks that changed it."""
    shared = known.sparkSession.sparkContext.broadcast((model.table, model.weights, squares))

    def flat(table, weights, squares):
        return np.concatenate([table.ravel(), weights, squares, np.zeros(-(len(weights) + len(squares)) % SIZE)]).reshape(-1, SIZE)

    def run(batches):
        table, weights, sums = (values.copy() for values in shared.value)
        own, rng = ToxicityModel(table, weights, None, None), np.random.default_rng(5)
        for rows, bounds, toxic, _ in _labelled_words(batches):
            for _ in range(repeats):
                for batch in np.array_split(rng.permutation(len(toxic)), max(1, len(toxic) // BATCH)):
                    spans = np.concatenate([np.arange(bounds[t], bounds[t + 1]) for t in batch])
                    inner = np.concatenate([[0], np.cumsum(bounds[batch + 1] - bounds[batch])])
                    own.learn(sums, rows[spans], inner, toxic[batch], share)
        change = flat(table, weights, sums) - flat(*shared.value)
        row = np.flatnonzero(change.any(axis=1))
        # Whole numbers have the same sum in any order.
        change = np.rint(change[row] * UNIT)
        yield pa.RecordBatch.from_arrays([pa.array(row), *map(pa.array, change.T.copy())], ["row", *columns])

    columns = [f"v{i}" for i in range(SIZE)]
    changes = known.mapInArrow(run, ", ".join(["row long", *(f"{c} double" for c in columns)]))
    changes = changes.groupBy("row").agg(*(F.avg(c).alias(c) for c in columns)).toArrow()
    after = flat(model.table, model.weights, squares)
    after[changes["row"].to_numpy()] += np.column_stack([changes[c].to_numpy() for c in columns]) / UNIT
    after = after.ravel()
    model.table[:] = after[: ROWS * SIZE].reshape(ROWS, SIZE)
    model.weights[:], squares[:] = after[ROWS * SIZE :][: 2 * len(squares)].reshape(2, -1)
    shared.unpersist()


def _best_threshold(levels: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the best F1 score; of equally good ones the middle. Each of the
    falling ``levels`` has so many ``texts``, of which so many are ``toxic``."""
    f1 = 2 * np.cumsum(toxic) / (np.cumsum(texts) + toxic.sum())
    best = np.flatnonzero(f1 >= f1.max() - 1e-9)
    ranked = np.append(levels, levels.min() - 2)
    cuts = (ranked[best] + ranked[best + 1]) / 2
    return float(cuts[len(cuts) // 2])


def _set_thresholds(known: DataFrame, model: ToxicityModel) -> None:
    """The best threshold of each language, from how many texts reach each hundredth."""
    shared = known.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for rows, bounds, toxic, _ in _labelled_words(batches):
            level = np.rint(np.clip(shared.value.logits(rows, bounds), -100, 100) * 100).astype(np.int64)
            columns = [shared.value.guess(rows, bounds), level, toxic.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["guess", "level", "toxic"])

    found = known.mapInArrow(run, "guess long, level long, toxic long").groupBy("guess", "level")
    found = found.agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic")).toPandas().sort_values("level", ascending=False)

    def best(some):
        return _best_threshold(some["level"].to_numpy() / 100, some["texts"].to_numpy(), some["toxic"].to_numpy())

    every = found.groupby("level", as_index=False)[["texts", "toxic"]].sum().sort_values("level", ascending=False)
    overall = best(every) if found["toxic"].any() else 0.0
    model.thresholds[:] = overall
    for k, own in found.groupby("guess"):
        # A language with few toxic examples leans on the threshold of all.
        trust = own["toxic"].sum() / (own["toxic"].sum() + 2)
        if trust:
            model.thresholds[k] += trust * (best(own) - overall)


def deal_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs(doc_id, text, lang, ...)`` with their ``labels(doc_id, toxic)``, dealt at random
    to as many partitions as shall train side by side. One shuffle both joins and deals; a
    join would choose the number of partitions itself. Null texts and labels are left out."""
    tasks = 1 + labels.count() // TASK_TEXTS
    docs = docs.where("text is not null").select("doc_id", "text", "lang")
    both = docs.unionByName(labels.select("doc_id", "toxic"), allowMissingColumns=True).where("doc_id is not null")
    found = F.collect_list("toxic").over(Window.partitionBy("doc_id"))
    known = both.repartition(tasks, "doc_id").withColumn("toxic", found).where("text is not null")
    return known.withColumn("toxic", F.explode("toxic"))


def train_toxicity(labelled: DataFrame, rounds: int = 3, least: int = 20_000, dealt: bool = False) -> ToxicityModel:
    """Train on every row of ``labelled(text, lang, toxic, ...)``: two thirds of the texts
    teach, the others set the thresholds. The texts are dealt to tasks at random, which train
    side by side and are averaged after each of ``rounds`` passes. Few texts are repeated until
    about ``least`` were seen. Texts from ``deal_labelled`` are ``dealt`` already.

    Rows with a null label or text do not count; a null language is one of its own. Without
    both labels present the model scores every text near 0."""
    with Scratch(labelled.sparkSession, "toxicity") as scratch:
        known = labelled.where("toxic is not null and text is not null").select(
            "text", F.col("toxic").cast("int").alias("toxic"), F.coalesce("lang", F.lit("")).alias("lang"), F.xxhash64("text").alias("place")
        )
        if not dealt:
            known = known.repartition(1 + known.count() // TASK_TEXTS, "place")
        known = scratch.store(known.sortWithinPartitions("place", "toxic", "lang"))
        taught, checked = (known.where(F.pmod("place", F.lit(3)).isin(part)).drop("place") for part in ([1, 2], [0]))
        n, share = taught.agg(F.count("toxic"), F.coalesce(F.avg("toxic"), F.lit(0.0))).first()
        model = _first_model(known.withColumn("toxic", F.when(F.pmod("place", F.lit(3)) != 0, F.col("toxic"))), share)
        if 0 < share < 1:
            squares = np.full_like(model.weights, 1e-6)
            for _ in range(rounds):
                _train_round(taught, model, squares, share, repeats=max(1, round(least / rounds / n)))
            _set_thresholds(checked, model)
        return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``docs(doc_id, text, ...)``: ``score`` (0 to 1, from the whole text and
    nothing else) and ``predicted`` (1 from a score of 0.3 on). Null and blank texts share
    the score of an empty text; repeated rows are each scored; other columns are ignored; an
    empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in texts(batch.column(1)):
                score = shared.value.scores(*word_rows(part)).astype(float)
                ids = batch.column(0).slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))], ["doc_id", "score", "predicted"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")

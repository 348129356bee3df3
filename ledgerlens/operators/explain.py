"""What goes together in the register: attributes, words and amounts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import fold
from ledgerlens.schema import ROW_ID
from ledgerlens.session import materialize

#: A term whose part outside the earlier terms is a smaller share than this depends on them.
DEPENDENT = 1e-9


def associations(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Cramér's V of each pair of ``attributes``, in their order: ``(attribute_a, attribute_b,
    rows, values_a, values_b, chi2, cramers_v)``.

    Equal rows are counted first, so pairs are only formed of distinct combinations. Rows
    count for a pair where both values are present; a pair without two values on each side
    has no measure."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute_a"), F.lit(b).alias("attribute_b")) for a, b in combinations(attributes, 2)])
    values = [F.col(a).cast("string").alias(a) for a in attributes]
    combined = df.select(*values).groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"))
    present = F.create_map(*[x for a in attributes for x in (F.lit(a), F.col(a))])
    pair = ["attribute_a", "attribute_b"]
    cells = (
        combined.select("n", present.alias("value"), F.inline(pairs))
        .select(*pair, "n", F.col("value")[F.col("attribute_a")].alias("a"), F.col("value")[F.col("attribute_b")].alias("b"))
        .where("a is not null and b is not null")
        .groupBy(*pair, "a", "b")
        .agg(F.sum("n").alias("n"))
    )
    of_a, of_b = (F.sum("n").over(Window.partitionBy(*pair, x)).cast("double") for x in "ab")
    share = F.col("n").cast("double") * F.col("n") / (F.col("of_a") * F.col("of_b"))
    found = (
        cells.withColumn("of_a", of_a)
        .withColumn("of_b", of_b)
        .groupBy(*pair)
        .agg(
            F.sum("n").alias("rows"),
            F.count_distinct("a").alias("values_a"),
            F.count_distinct("b").alias("values_b"),
            F.sum(share).alias("shares"),
        )
    )
    fewer = F.least("values_a", "values_b") - 1
    # Cells that never occur add their expected count, which this form of the sum includes.
    chi2 = F.when(fewer > 0, F.greatest(F.col("rows") * (F.col("shares") - 1), F.lit(0.0)))
    strength = F.when(fewer > 0, F.least(F.sqrt(chi2 / (F.col("rows") * fewer)), F.lit(1.0)))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "values_a", "values_b")]
    return (
        df.sparkSession.range(1)
        .select(F.inline(pairs))
        .join(found, pair, "left")
        .select(*pair, *counts, chi2.alias("chi2"), strength.alias("cramers_v"))
    )


def distinctive_words(df: DataFrame, texts: Sequence[str], groups: str, top: int = 20) -> DataFrame:
    """The ``top`` words that set each group of rows apart from all other rows, by the
    log-likelihood ratio of having the word: ``(group, rank, word, with_word, group_rows,
    others_with_word, other_rows, score)``.

    ``groups`` is an array column with the groups a row belongs to; rows without any are left
    out. Words are runs of letters in the folded texts and count once per row. One aggregation
    counts words, groups and both together: a null stands for any word or any group."""
    ids = F.array_distinct(F.array_compact(groups))
    words = F.array_distinct(F.regexp_extract_all(F.concat_ws(" ", *[fold(F.col(t)) for t in texts]), F.lit(r"(\p{L}+)")))
    rows = df.select(ids.alias("ids"), words.alias("words")).where("size(ids) > 0")
    counts = materialize(
        rows.select("ids", F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word"))
        .select("word", F.explode(F.array_append("ids", F.lit(None))).alias("group"))
        .groupBy("group", "word")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    both = counts.where("group is not null and word is not null").withColumnRenamed("rows", "with_word")
    of_group = counts.where("group is not null and word is null").select("group", F.col("rows").alias("group_rows"))
    of_word = counts.where("group is null and word is not null").select("word", F.col("rows").alias("word_rows"))
    total = counts.where("group is null and word is null").select(F.col("rows").alias("all_rows"))
    table = (
        both.join(of_word, "word")
        .join(of_group, "group")
        .withColumn("all_rows", total.scalar())
        .withColumn("others_with_word", F.col("word_rows") - F.col("with_word"))
        .withColumn("other_rows", F.col("all_rows") - F.col("group_rows"))
        .where("cast(with_word as decimal(20)) * other_rows > cast(others_with_word as decimal(20)) * group_rows")
    )

    def cell(seen, row, column):
        expected = row.cast("double") * column / F.col("all_rows")
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    c = {name: F.col(name) for name in ("with_word", "others_with_word", "group_rows", "other_rows", "word_rows")}
    without = F.col("all_rows") - c["word_rows"]
    score = 2 * (
        cell(c["with_word"], c["group_rows"], c["word_rows"])
        + cell(c["others_with_word"], c["other_rows"], c["word_rows"])
        + cell(c["group_rows"] - c["with_word"], c["group_rows"], without)
        + cell(c["other_rows"] - c["others_with_word"], c["other_rows"], without)
    )
    order = Window.partitionBy("group").orderBy(F.desc("score"), "word")
    return (
        table.withColumn("score", score)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("group", "rank", "word", "with_word", "group_rows", "others_with_word", "other_rows", "score")
    )


def least_squares(gram: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimates and standard errors from the cross products of all terms and, last, the
    response. Terms that depend on earlier ones get NaN."""
    terms, rest = len(gram) - 1, gram.copy()
    fitted = []
    for k in range(terms):
        if rest[k, k] > DEPENDENT * max(gram[k, k], 1e-300):
            fitted.append(k)
            rest = rest - np.outer(rest[:, k], rest[k]) / rest[k, k]
    estimate, error = np.full(terms, np.nan), np.full(terms, np.nan)
    inverse = np.linalg.inv(gram[np.ix_(fitted, fitted)])
    estimate[fitted] = inverse @ gram[fitted, -1]
    if n > len(fitted):
        error[fitted] = np.sqrt(max(rest[-1, -1], 0.0) / (n - len(fitted)) * np.diag(inverse))
    return estimate, error


def drivers(df: DataFrame) -> DataFrame:
    """Least-squares fit of ``df(size, years, natureza, axis)``: ``size`` by a constant, years,
    and one term per kind and axis but the most frequent: ``(term, estimate, std_error, rows)``.

    Rows are summed up per kind and axis, which is all the fit needs; the task that solves it
    reads one row per combination of the two, however large the table is."""
    products = {"years": "years", "size": "size", "years2": "years * years", "size2": "size * size", "both": "years * size"}
    sums = df.groupBy("natureza", "axis").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.expr(e)).alias(c) for c, e in products.items()]
    )

    def solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled = [part for part in parts if len(part)]
        if not filled:
            return
        cells = pd.concat(filled)
        names, members = ["constant", "years"], []
        for column, label in (("natureza", "natureza"), ("axis", "axis")):
            rows = cells.groupby(column)["n"].sum().sort_index()
            for value in rows.index.drop(rows.astype("int64").idxmax()):
                names.append(f"{label}={value}")
                members.append((cells[column] == value).to_numpy(float))
        # Per cell all terms but the years are constants.
        fixed = np.array([np.ones(len(cells)), np.zeros(len(cells)), *members, np.zeros(len(cells))])
        n, years, size, years2, size2, both = (cells[c].to_numpy(float) for c in ("n", *products))
        gram = (fixed * n) @ fixed.T
        for at, total in ((1, years), (-1, size)):
            gram[at] = gram[:, at] = fixed @ total
        gram[1, 1], gram[-1, -1], gram[1, -1], gram[-1, 1] = years2.sum(), size2.sum(), both.sum(), both.sum()
        estimate, error = least_squares(gram, int(n.sum()))
        yield pd.DataFrame({"term": names, "estimate": estimate, "std_error": error, "rows": int(n.sum())})

    found = sums.repartition(1).mapInPandas(solve, "term string, estimate double, std_error double, rows long")
    return found.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("estimate", "std_error")})


def first_ids(df: DataFrame) -> DataFrame:
    """``row_id`` with the id of the first axis, type and subtype of each record."""
    lists = {"axis": "eixos", "type": "tipos", "subtype": "subTipos"}
    return df.select(ROW_ID, *[F.get(F.col(c), F.lit(0))["id"].alias(name) for name, c in lists.items()])

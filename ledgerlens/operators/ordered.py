"""Order-dependent computations done without a single-task window.

A window with no ``partitionBy`` moves the whole table into one task. Here a global
running sum is computed in two distributed passes instead: the rows are range
partitioned on the order key and checkpointed to the shared checkpoint folder, each
range computes its own running sum, and the per-range totals (one row per range, a
proven size bound) are summed and broadcast back as offsets. Ranks, line numbers and exact quantiles build on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from ledgerlens.session import materialize


def _partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_before(
    df: DataFrame,
    order_cols: Sequence[str],
    weight: Column | None = None,
    out: str = "before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``weight`` (1 per row by default) over all rows that come
    strictly earlier in ``order_cols`` order. The order key should be unique."""
    n = _partitions(df, num_partitions)
    w = (weight if weight is not None else F.lit(1)).cast("long")
    ranged = (
        df.withColumn("_w", w)
        .repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in order_cols])
        .withColumn("_part", F.spark_partition_id())
    )
    # Freeze the range assignment: both branches below must see the same ranges,
    # and a recomputation could sample different range bounds.
    ranged = ranged.transform(materialize)
    totals = ranged.groupBy("_part").agg(F.sum("_w").alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_total").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    local = Window.partitionBy("_part").orderBy(
        *[F.col(c).asc_nulls_last() for c in order_cols]
    ).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
    return (
        with_local.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_w", "_part", "_offset", "_local")
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Quantiles by linear interpolation between order statistics at 0-based
    position ``q * (n - 1)``, per group. Works on distinct values with counts, so no
    task ever holds a whole group.

    Returns ``(*group_cols, q, quantile)``.
    """
    groups = list(group_cols)
    if not groups:
        # One constant group, so the targets always join on a group key.
        whole = exact_quantiles(df.withColumn("_whole", F.lit(0)), value, qs, ["_whole"])
        return whole.drop("_whole")
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        F.count(F.lit(1)).alias("_c")
    )
    placed = running_before(counts, [*groups, value], weight=F.col("_c"), out="_before")
    stats = placed.groupBy(*groups).agg(
        F.sum("_c").alias("_n"), F.min("_before").alias("_start")
    )
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    tg = [f"_t{i}" for i in range(len(groups))]
    targets = stats.select(
        *[F.col(g).alias(t) for g, t in zip(groups, tg)],
        "_start",
        F.explode(q_array).alias("q"),
        "_n",
    ).select(
        *tg,
        "_start",
        "q",
        (F.col("q") * (F.col("_n") - 1)).alias("_exact"),
        F.floor(F.col("q") * (F.col("_n") - 1)).cast("long").alias("_lo"),
        F.ceil(F.col("q") * (F.col("_n") - 1)).cast("long").alias("_hi"),
    )
    local = placed.select(*groups, F.col(value).cast("double").alias("_v"), "_before", "_c")
    cond = [F.col(g).eqNullSafe(F.col(t)) for g, t in zip(groups, tg)]
    joined = local.join(targets, cond, "inner")
    start = F.col("_before") - F.col("_start")
    covers_lo = (F.col("_lo") >= start) & (F.col("_lo") < start + F.col("_c"))
    covers_hi = (F.col("_hi") >= start) & (F.col("_hi") < start + F.col("_c"))
    picked = joined.where(covers_lo | covers_hi).select(
        *groups,
        "q",
        "_exact",
        "_lo",
        F.when(covers_lo, F.col("_v")).alias("_vlo"),
        F.when(covers_hi, F.col("_v")).alias("_vhi"),
    )
    return picked.groupBy(*groups, "q").agg(
        (
            F.max("_vlo")
            + (F.max("_vhi") - F.max("_vlo")) * (F.first("_exact") - F.first("_lo"))
        ).alias("quantile")
    )


def average_ranks(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add the 1-based rank of ``value`` over the whole table, tied values sharing
    their average rank. Null values get a null rank."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(
        F.count(F.lit(1)).alias("_c")
    )
    placed = running_before(counts, [value], weight=F.col("_c"), out="_before")
    ranks = placed.select(
        value, (F.col("_before") + (F.col("_c") + 1) / 2.0).alias(out)
    )
    return df.join(ranks, value, "left")


def previous_in_group(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    carry: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: the values of the preceding row of
    the same ``key`` in ``order_cols`` order (null for a group's first row).

    A ``lag`` window partitioned by the key would put a hot key into one task. Here
    the rows are range partitioned on ``(key, *order_cols)``, so a large group spans
    several ranges; each range computes its lag locally and a range's first row of a
    key takes its predecessor from the last row of the nearest non-empty earlier
    range (one row per range, broadcast)."""
    n = _partitions(df, num_partitions)
    order = [key, *order_cols]
    ranged = (
        df.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in order])
        .withColumn("_part", F.spark_partition_id())
        .transform(materialize)
    )
    w = Window.partitionBy("_part").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    local = ranged.withColumn("_rn", F.row_number().over(w)).withColumn("_prev_key", F.lag(key).over(w))
    for c in carry:
        local = local.withColumn(f"prev_{c}", F.lag(c).over(w))
    last_struct = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_l_{c}") for c in carry])
    lasts = local.groupBy("_part").agg(F.max_by(last_struct, F.col("_rn")).alias("_last"))
    # For each range: the last row of the nearest non-empty earlier range.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("_part", F.last("_last", ignorenulls=True).over(before).alias("_from"))
    joined = local.join(F.broadcast(carried), "_part", "left")
    boundary = F.coalesce((F.col("_rn") == 1) & (F.col("_from")[key] == F.col(key)), F.lit(False))
    has_prev = F.when(F.col("_rn") == 1, boundary).otherwise(
        F.coalesce(F.col("_prev_key") == F.col(key), F.lit(False))
    )
    out = joined.withColumn("has_prev", has_prev)
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(~F.col("has_prev"), F.lit(None))
            .when(F.col("_rn") == 1, F.col("_from")[f"_l_{c}"])
            .otherwise(F.col(f"prev_{c}")),
        )
    return out.drop(
        "_part", "_rn", "_prev_key", "_from"
    )

"""How planned works spread over time, over the map and between bodies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import exact_quantiles
from ledgerlens.session import materialize

ZOOMS = (8, 10, 12, 14)
#: Map tiles of the usual projection end here.
TOP_LATITUDE = 85.05


def monthly_load(df: DataFrame) -> DataFrame:
    """``df(planned_start, planned_end, investment)`` -> per month from the first start to the
    last end: ``(month, starting, ending, under_way, investment_under_way)``.

    Each row counts in two months only, that of its start and that of its end; running totals
    over the months give what is under way. The window has no partition, as it sees one row
    per calendar month."""
    worked = df.where("planned_start is not null and planned_end is not null and planned_end >= planned_start")
    amount = F.coalesce(F.col("investment").cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
    zero, one, nothing = F.lit(0), F.lit(1), F.lit(0).cast("decimal(38,2)")

    def event(date: str, starting: Column, ending: Column, came: Column, went: Column) -> Column:
        month = F.trunc(date, "month").alias("month")
        return F.struct(month, starting.alias("starting"), ending.alias("ending"), came.alias("came"), went.alias("went"))

    events = worked.select(
        F.explode(
            F.array(event("planned_start", one, zero, amount, nothing), event("planned_end", zero, one, nothing, amount))
        ).alias("e")
    ).select("e.*")
    months = events.groupBy("month").agg(*[F.sum(c).alias(c) for c in ("starting", "ending", "came", "went")])
    order = Window.orderBy("month")
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    months = (
        months.withColumn("left_over", F.sum(F.col("starting") - F.col("ending")).over(until))
        .withColumn("left_amount", F.sum("came").over(until) - F.sum("went").over(until))
        .withColumn("next", F.coalesce(F.add_months(F.lead("month").over(order), -1), F.col("month")))
    )
    # Months without an event continue the one before them.
    filled = months.select("*", F.posexplode(F.expr("sequence(month, next, interval 1 month)")).alias("gap", "at"))
    first = F.col("gap") == 0
    return filled.select(
        F.col("at").alias("month"),
        F.when(first, F.col("starting")).otherwise(0).alias("starting"),
        F.when(first, F.col("ending")).otherwise(0).alias("ending"),
        (F.col("left_over") + F.when(first, F.col("ending")).otherwise(0)).alias("under_way"),
        (F.col("left_amount") + F.when(first, F.col("went")).otherwise(nothing)).cast("decimal(38,2)").alias("investment_under_way"),
    )


def map_tiles(places: DataFrame, zooms: Sequence[int] = ZOOMS) -> DataFrame:
    """``places(lat, lon, records, amount)``, one row per postcode, summed up per web map tile:
    ``(zoom, tile_x, tile_y, records, postcodes, total_investment)``.

    Rows are added up once, at the deepest zoom; all other levels come from its tiles. That
    holds for postcodes too, because a postcode has one point and so lies in one tile."""
    deepest = max(zooms)
    n, lat = float(1 << deepest), F.radians("lat")
    tiles = places.where((F.abs("lat") <= TOP_LATITUDE) & (F.col("lon") >= -180) & (F.col("lon") < 180))
    tiles = tiles.groupBy(
        F.floor((F.col("lon") + 180) / 360 * n).alias("x"),
        F.floor((1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2 * n).alias("y"),
    ).agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("postcodes"), F.sum("amount").alias("amount"))
    levels = F.explode(F.array(*map(F.lit, zooms))).alias("zoom")
    return (
        tiles.select("*", levels)
        .groupBy("zoom", F.expr(f"shiftright(x, {deepest} - zoom)").alias("tile_x"), F.expr(f"shiftright(y, {deepest} - zoom)").alias("tile_y"))
        .agg(
            F.sum("records").alias("records"),
            F.sum("postcodes").alias("postcodes"),
            F.coalesce(F.round(F.sum("amount"), 2).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")).alias("total_investment"),
        )
    )


def flows_between(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows and investment per pair of funding and executing body: ``(funder_id, executor_id,
    records, total_investment)``, null where a row names no body. ``groups(codigo, group_id)``
    says which codes are one body.

    Rows with the same two lists of codes are merged first, and each distinct list is
    translated into bodies once, so joins see lists and not rows."""
    codes = {
        side: F.array_sort(F.array_distinct(F.filter(F.coalesce(f"{source}.codigo", F.array().cast("array<long>")), lambda c: c.isNotNull())))
        for side, source in (("funders", "repassadores"), ("executors", "executores"))
    }
    rows = df.select(*[c.alias(side) for side, c in codes.items()], F.col("investment").try_cast("decimal(28,6)").alias("amount"))
    combined = rows.groupBy("funders", "executors").agg(F.count(F.lit(1)).alias("records"), F.sum("amount").alias("amount")).transform(materialize)
    lists = combined.select(F.explode(F.array("funders", "executors")).alias("list")).distinct()
    bodies = lists.select("list", F.explode("list").alias("codigo")).join(groups, "codigo").groupBy("list").agg(F.collect_set("group_id").alias("bodies"))
    pairs = combined
    for side, out in (("funders", "funder_id"), ("executors", "executor_id")):
        named = bodies.select(F.col("list").alias(side), F.col("bodies").alias(out))
        pairs = pairs.join(named, side, "left").withColumn(out, F.explode_outer(out))
    return pairs.groupBy("funder_id", "executor_id").agg(
        F.sum("records").alias("records"),
        F.coalesce(F.round(F.sum("amount"), 2).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")).alias("total_investment"),
    )


def outliers(df: DataFrame, value: str, group: str, reach: float = 1.5) -> DataFrame:
    """Rows of ``df`` whose ``value`` lies more than ``reach`` times the distance of the
    quartiles outside of them, within rows of the same ``group`` (null is one too). Adds
    ``median`` and ``side``, 'low' or 'high'. The quartiles are exact; one row of them per
    group is joined back, whatever share of the rows a group holds."""
    quartiles = exact_quantiles(df.select(group, value), value, [0.25, 0.5, 0.75], [group]).groupBy(F.col(group).alias("_group"))
    quartiles = quartiles.agg(*[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(name) for q, name in ((0.25, "_q1"), (0.5, "median"), (0.75, "_q3"))])
    margin = reach * (F.col("_q3") - F.col("_q1")) + 1e-9
    side = F.when(F.col(value) < F.col("_q1") - margin, "low").when(F.col(value) > F.col("_q3") + margin, "high")
    joined = df.join(quartiles, F.col(group).eqNullSafe(F.col("_group"))).withColumn("side", side)
    return joined.where("side is not null").drop("_group", "_q1", "_q3")


def work_periods(df: DataFrame) -> DataFrame:
    """Unbroken periods of works at each place: ``df(cep, planned_start, planned_end,
    investment)`` -> ``(cep, period_start, period_end, projects, busiest, total_investment)``.

    Works of one place share a period if they share a day, directly or through others. Starts
    and ends are summed per place and day before they are put in order, so a place with very
    many projects has no more rows than its calendar has days."""
    worked = df.where("cep is not null and planned_start is not null and planned_end >= planned_start")
    amount = F.coalesce(F.col("investment").cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))

    def event(day: str, came: int) -> Column:
        kind = [F.lit(came).alias("came"), F.lit(1 - came).alias("went")]
        return F.struct(F.col(day).alias("day"), *kind, (amount if came else amount * 0).cast("decimal(38,2)").alias("amount"))

    days = (
        worked.select("cep", F.inline(F.array(event("planned_start", 1), event("planned_end", 0))))
        .groupBy("cep", "day", (F.col("came") == 0).alias("leaving"))
        .agg(F.sum("came").alias("came"), F.sum("went").alias("went"), F.sum("amount").alias("amount"))
    )
    # The last day counts as a day of works, so those that end leave after those that start.
    order = Window.partitionBy("cep").orderBy("day", "leaving")
    change = F.col("came") - F.col("went")
    return (
        days.withColumn("under_way", F.sum(change).over(order))
        .withColumn("opens", (F.col("under_way") == F.col("came")) & ~F.col("leaving"))
        .withColumn("period", F.count_if("opens").over(order))
        .groupBy("cep", "period")
        .agg(
            F.min("day").alias("period_start"),
            F.max("day").alias("period_end"),
            F.sum("came").alias("projects"),
            F.max("under_way").alias("busiest"),
            F.sum("amount").cast("decimal(38,2)").alias("total_investment"),
        )
        .drop("period")
    )

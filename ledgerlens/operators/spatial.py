"""Density clustering of map points on a grid.

Points are snapped to square cells of ``cell_deg`` degrees. A cell holding at least
``min_points`` points is dense; dense cells that touch (8-neighbourhood) form one
cluster, found with the connected-components job. Points in a dense cell belong to
its cluster, points in a sparse cell next to a dense one join that cluster as border
points, and all others are outliers. It is the grid form of density-based
clustering: every step is an aggregation or an equi-join on cell ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.graph import connected_components
from ledgerlens.session import materialize

_NEIGHBOURS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def _cell(y: str, x: str) -> F.Column:
    return F.struct(F.col(y).alias("cy"), F.col(x).alias("cx"))


def grid_clusters(
    points: DataFrame, lat: str = "lat", lon: str = "lon", cell_deg: float = 0.01, min_points: int = 5
) -> DataFrame:
    """Adds ``cluster_id`` (smallest cell label of the cluster, null for outliers),
    ``point_kind`` ('core', 'border' or 'outlier') to every point with coordinates."""
    located = (
        points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
        .withColumns(
            {
                "_cy": F.floor(F.col(lat) / cell_deg).cast("long"),
                "_cx": F.floor(F.col(lon) / cell_deg).cast("long"),
            }
        )
        .transform(materialize)
    )
    cells = located.groupBy("_cy", "_cx").agg(F.count(F.lit(1)).alias("_n"))
    dense = cells.where(F.col("_n") >= min_points).select(
        "_cy", "_cx", (F.col("_cy") * F.lit(1 << 24) + F.col("_cx")).alias("node")
    )
    around = dense.select(
        "node",
        F.explode(
            F.array(*[F.struct((F.col("_cy") + dy).alias("ny"), (F.col("_cx") + dx).alias("nx")) for dy, dx in _NEIGHBOURS])
        ).alias("_nb"),
    ).select("node", F.col("_nb.ny").alias("_cy"), F.col("_nb.nx").alias("_cx"))
    # A dense cell is a member of the keys of every dense cell around it (itself too).
    memberships = around.join(dense.select("_cy", "_cx", F.col("node").alias("key")), ["_cy", "_cx"]).select(
        "node", "key"
    )
    components = connected_components(dense.select("node"), memberships)
    core = dense.join(components, "node").select("_cy", "_cx", F.col("component").alias("_core_cluster"))
    border = (
        around.join(components, "node")
        .groupBy("_cy", "_cx")
        .agg(F.min("component").alias("_border_cluster"))
    )
    labelled = located.join(core, ["_cy", "_cx"], "left").join(border, ["_cy", "_cx"], "left")
    return labelled.select(
        *points.columns,
        F.coalesce("_core_cluster", "_border_cluster").alias("cluster_id"),
        F.when(F.col("_core_cluster").isNotNull(), F.lit("core"))
        .when(F.col("_border_cluster").isNotNull(), F.lit("border"))
        .otherwise(F.lit("outlier"))
        .alias("point_kind"),
    )

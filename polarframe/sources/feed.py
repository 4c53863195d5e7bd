"""Stored quick-look elevation responses and the quick-look map.

A response holds, per requested day, up to six beams of ``[lat, lon, value]``
triples (plus canopy heights for ATL08). Unnesting is two ``posexplode``s per
record; no shuffle is needed beyond removing repeated responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarframe.functions.geometry import web_mercator_x, web_mercator_y


def flatten_elevation_feed(feed: DataFrame) -> DataFrame:
    """One row per beam point of the first record on each request's date."""
    r = feed.dropDuplicates(["request_id"])
    day = F.get(F.filter(F.coalesce(F.col("data"), F.array()), lambda d: d["date"] == F.col("date")), 0)
    r = r.select("request_id", "product", "rgt", "cycle", day.alias("d")).filter(F.col("d").isNotNull())
    b = r.select(
        "request_id", "product", "rgt", "cycle",
        F.posexplode(F.coalesce(F.col("d.beams"), F.array())).alias("beam_index", "beam"),
    )
    p = b.select(
        "request_id", "product", "rgt", "cycle", "beam_index",
        F.col("beam.lat_lon_elev_canopy").alias("canopy_triples"),
        F.posexplode(F.coalesce(F.col("beam.lat_lon_elev"), F.array())).alias("point_index", "t"),
    )
    canopy = F.get(F.get(F.col("canopy_triples"), F.col("point_index")), 2)
    return p.select(
        "request_id", "product", "rgt", "cycle",
        F.col("beam_index").cast("int").alias("beam_index"),
        F.col("point_index").cast("int").alias("point_index"),
        F.get(F.col("t"), 0).alias("lat"),
        F.get(F.col("t"), 1).alias("lon"),
        F.get(F.col("t"), 2).alias("elevation"),
        canopy.alias("canopy"),
    )


def quicklook_map(points: DataFrame, strides: dict[str, int] | None = None, default_stride: int = 20,
                  cell_m: float = 10000.0) -> DataFrame:
    """Thin feed points per request and beam, project to Web Mercator, average per cell and cycle."""
    strides = {"ATL06": 50, "ATL08": 20} if strides is None else strides
    stride = F.lit(default_stride)
    for prod, s in strides.items():
        stride = F.when(F.col("product") == prod, F.lit(s)).otherwise(stride)
    p = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("elevation").isNotNull())
    p = p.filter(F.col("point_index") % stride == 0)
    p = p.select(
        "cycle",
        F.floor(web_mercator_x("lon") / cell_m).alias("cx"),
        F.floor(web_mercator_y("lat") / cell_m).alias("cy"),
        "elevation",
    ).filter(F.col("cy").isNotNull())
    return p.groupBy("cycle", "cx", "cy").agg(
        F.avg("elevation").alias("mean_elevation"), F.count(F.lit(1)).alias("n")
    )

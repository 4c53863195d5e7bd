"""Height differences where ascending and descending tracks of one cycle cross.

Neighbouring measurements of a beam are joined by links, short straight lines.
Ascending and descending links meet in an equi-join on the small grid cells that
they touch, and each candidate pair is intersected exactly. Only plain
arithmetic on columns is used, so everything stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarframe.functions.values import MEASUREMENT_KEY, is_number, is_valid_height
from polarframe.session import materialize

TRACK = ("granule_id", "beam", "grp")
# Positions of a beam that are put in order together.
BLOCK = 1 << 16
# Side of a cell in degrees; a link is some ten metres long.
CELL = 0.01
PER_TURN = 36_000
# Ascending links of a cell that are compared in one task.
LINKS_IN_TASK = 20_000


def track_links(points: DataFrame, max_gap: int = 5) -> DataFrame:
    """Lines from each good land-ice measurement to the next of its beam, at most ``max_gap`` positions on.

    Ends are ``x1, y1, h1, t1`` and ``x2, y2, h2, t2``. ``x2`` may lie beyond
    180 degrees, since a link takes the short way round.
    """
    good = points.filter(
        (F.col("product") == "ATL06") & (F.col("quality") == 0)
        & is_number("lon") & is_number("lat") & is_number("delta_time") & is_valid_height("h")
    ).select(*MEASUREMENT_KEY, "cycle", "lon", "lat", "h", "delta_time")
    # The first positions of a block also end links that start in the block before.
    own = F.floor(F.col("seq") / BLOCK)
    blocks = F.when(F.pmod("seq", F.lit(BLOCK)) < max_gap, F.array(own, own - 1)).otherwise(F.array(own))
    spread = good.withColumn("block", F.explode(blocks)).repartition(*TRACK, "block")
    ordered = Window.partitionBy(*TRACK, "block").orderBy("seq")
    following = F.lead(F.struct("seq", "lon", "lat", "h", "delta_time")).over(ordered)
    links = spread.dropDuplicates([*TRACK, "block", "seq"]).withColumn("next", following)
    links = links.filter((own == F.col("block")) & (F.col("next.seq") - F.col("seq") <= max_gap))
    step = F.col("next.lon") - F.col("lon")
    step = F.when(step > 180, step - 360).when(step < -180, step + 360).otherwise(step)
    return links.select(
        "granule_id", "beam", "cycle", "seq",
        F.col("lon").alias("x1"), F.col("lat").alias("y1"), F.col("h").alias("h1"), F.col("delta_time").alias("t1"),
        # A plain copy where no turn is needed, so that shared ends stay equal.
        F.when(F.abs(F.col("next.lon") - F.col("lon")) <= 180, F.col("next.lon")).otherwise(F.col("lon") + step).alias("x2"),
        F.col("next.lat").alias("y2"), F.col("next.h").alias("h2"), F.col("next.delta_time").alias("t2"),
    )


def _in_cells(links: DataFrame) -> DataFrame:
    """Each link once for every cell of its envelope: column ``kx``, folded to ``cx``, and row ``cy``."""

    def span(a: str, b: str) -> Column:
        return F.sequence(F.floor(F.least(a, b) / CELL), F.floor(F.greatest(a, b) / CELL))

    cells = links.withColumn("kx", F.explode(span("x1", "x2"))).withColumn("cy", F.explode(span("y1", "y2")))
    return cells.withColumn("cx", F.pmod("kx", F.lit(PER_TURN)))


def _side(px: str, py: str, line: str) -> Column:
    """Sign tells on which side of a link a point lies; zero on its line."""
    x1, y1, x2, y2 = (F.col(f"{line}_{c}") for c in ("x1", "y1", "x2", "y2"))
    return (x2 - x1) * (F.col(py) - y1) - (F.col(px) - x1) * (y2 - y1)


def crossover_differences(points: DataFrame, folder: str) -> DataFrame:
    """One row per pair of an ascending and a descending beam of different granules that cross in the same cycle.

    Of several crossings the southernmost counts. Heights and times run linearly
    along a link. ``folder`` takes the links, which several passes read.
    """
    links = materialize(track_links(points), f"{folder}/links")
    up, down = _in_cells(links.filter("y2 > y1")), _in_cells(links.filter("y2 < y1"))
    cell = ["cycle", "cx", "cy"]
    # Where very many passes meet, ascending links are dealt over several tasks and descending ones go to each.
    crowded = up.groupBy(*cell).agg(F.ceil(F.count("*") / LINKS_IN_TASK).cast("int").alias("tasks")).filter("tasks > 1")
    crowded = materialize(crowded, f"{folder}/crowded")
    tasks = F.coalesce("tasks", F.lit(1))
    up = up.join(crowded, cell, "left").withColumn("task", F.pmod(F.xxhash64("granule_id", "beam", "seq"), tasks).cast("int"))
    down = down.join(crowded, cell, "left").withColumn("task", F.explode(F.sequence(F.lit(0), tasks - 1)))

    ends = ("granule_id", "beam", "kx", "x1", "y1", "h1", "t1", "x2", "y2", "h2", "t2")
    named = [side.select(*cell, "task", *(F.col(c).alias(f"{name}_{c}") for c in ends)) for name, side in (("a", up), ("d", down))]
    near = named[0].join(named[1], [*cell, "task"]).filter("a_granule_id <> d_granule_id")
    # Both links in the same turn of longitudes.
    turn = 360 * F.round((F.col("a_kx") - F.col("d_kx")) / PER_TURN)
    near = near.withColumns({"d_x1": F.col("d_x1") + turn, "d_x2": F.col("d_x2") + turn})
    sides = {"a1": _side("a_x1", "a_y1", "d"), "a2": _side("a_x2", "a_y2", "d"), "d1": _side("d_x1", "d_y1", "a"), "d2": _side("d_x2", "d_y2", "a")}
    near = near.withColumns(sides).filter("signum(a1) * signum(a2) <= 0 and signum(d1) * signum(d2) <= 0")
    # Links on one line meet where their latitudes overlap; the southern end of that stretch counts.
    same_line = (F.col("a1") == 0) & (F.col("a2") == 0)
    south = F.greatest("a_y1", "d_y2")
    near = near.filter(~same_line | (south <= F.least("a_y2", "d_y1")))
    along = {
        "a": F.when(same_line, (south - F.col("a_y1")) / (F.col("a_y2") - F.col("a_y1"))).otherwise(F.try_divide("a1", F.col("a1") - F.col("a2"))),
        "d": F.when(same_line, (south - F.col("d_y1")) / (F.col("d_y2") - F.col("d_y1"))).otherwise(F.try_divide("d1", F.col("d1") - F.col("d2"))),
    }

    def at(name: str, what: str) -> Column:
        return F.col(f"{name}_{what}1") + along[name] * (F.col(f"{name}_{what}2") - F.col(f"{name}_{what}1"))

    x = at("a", "x")
    lon = F.when(x > 180, x - 360).when(x < -180, x + 360).otherwise(x)
    crossing = F.struct(
        at("a", "y").alias("lat"), lon.alias("lon"), at("a", "h").alias("h_asc"), at("d", "h").alias("h_desc"), (at("a", "t") - at("d", "t")).alias("dt")
    )
    pair = [F.col(f"{n}_{c}").alias(alias) for n, c, alias in (
        ("a", "granule_id", "granule_asc"), ("a", "beam", "beam_asc"), ("d", "granule_id", "granule_desc"), ("d", "beam", "beam_desc"))]
    found = near.groupBy(*pair, "cycle").agg(F.min(crossing).alias("c"))
    return found.select(
        "granule_asc", "beam_asc", "granule_desc", "beam_desc", "cycle",
        "c.lon", "c.lat", "c.h_asc", "c.h_desc", (F.col("c.h_asc") - F.col("c.h_desc")).alias("dh"), "c.dt",
    )

"""Area outlines: validation, envelopes, tiles and point-in-outline joins.

Outlines are rows of ``(region_id, part, rings)``, where ``rings`` is
ARRAY<ARRAY<STRUCT<lon, lat>>>: the first ring is the outline, the rest are
holes. Point-in-outline is a spatial join: both sides get integer grid-cell
keys (points one cell, outline parts every cell that they meet) and Spark joins
on the keys. A cell that lies wholly inside a part settles the matter; only
cells crossed by an edge carry edges for the exact test.

Two areas share a place when two of their edges meet, or when one lies wholly
inside the other and any of its vertices decides. Edges meet in a join on the
cells they cross, vertices in the join above.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarframe.functions.values import MEASUREMENT_KEY, is_number, parse_iso_time
from polarframe.operators.catalog import footprint_meets_box, parsed_names, with_footprints
from polarframe.operators.points import time_range
from polarframe.sources.catalog import latest_records

KEY = list(MEASUREMENT_KEY)
# Side of a grid cell in degrees. Smaller cells carry fewer edges each, but there are more of them.
CELL_SIZE = 0.25
# A cell crossed by edges is cut into at most so many strips, and each strip into so many squares.
MAX_STRIPS = 64
SQUARES = 8


def clean_regions(outlines: DataFrame) -> DataFrame:
    """Quality pass: ring closing, date-line detection and a reason for each invalid part."""
    d = outlines.dropDuplicates(["region_id", "part"])
    d = d.withColumn("_rings", F.coalesce(F.col("rings"), F.array()))
    d = d.withColumn("n_rings", F.size("_rings").cast("int"))
    outer = F.get(F.col("_rings"), 0)
    d = d.withColumn("_outer", F.coalesce(outer, F.array()))
    size = F.size("_outer")
    first, last = F.get(F.col("_outer"), 0), F.get(F.col("_outer"), size - 1)
    is_closed_copy = (size > 1) & (first == last)
    was_open = (size > 0) & ~F.coalesce(first == last, F.lit(False))
    closed = F.when(was_open, F.concat(F.col("_outer"), F.array(first))).otherwise(F.col("_outer"))
    d = d.withColumns({"_was_open": was_open, "_closed": closed})
    crosses = F.expr(
        "exists(sequence(1, greatest(size(_closed) - 1, 1)),"
        " k_ -> size(_closed) >= 2 AND abs(_closed[k_].lon - _closed[k_ - 1].lon) > 270)"
    )
    distinct_vertices = size - F.when(is_closed_copy, 1).otherwise(0)
    lat_bad = F.expr("exists(flatten(filter(_rings, r_ -> r_ IS NOT NULL)), p_ -> p_.lat < -90 OR p_.lat > 90)")
    lon_bad = F.expr("exists(flatten(filter(_rings, r_ -> r_ IS NOT NULL)), p_ -> p_.lon < -180 OR p_.lon > 180)")
    no_rings = F.col("n_rings") == 0
    reason = (
        F.when(no_rings, "no rings")
        .when(distinct_vertices < 4, "too few vertices")
        .when(lat_bad, "latitude out of range")
        .when(lon_bad, "longitude out of range")
    )
    return d.select(
        "region_id",
        "part",
        "n_rings",
        F.when(~no_rings, F.size("_closed")).cast("int").alias("n_vertices"),
        F.when(~no_rings, F.col("_was_open")).alias("was_open"),
        F.when(~no_rings, crosses).alias("crosses_dateline"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def region_bounds(outlines: DataFrame) -> DataFrame:
    """Envelope (w, s, e, n) of each outline over all parts and rings, as given."""
    v = outlines.select("region_id", F.explode(F.flatten(F.filter("rings", lambda r: r.isNotNull()))).alias("p"))
    return v.groupBy("region_id").agg(
        F.min("p.lon").alias("w"), F.min("p.lat").alias("s"), F.max("p.lon").alias("e"), F.max("p.lat").alias("n")
    ).filter(F.col("w").isNotNull() & F.col("s").isNotNull())


def tile_regions(bounds: DataFrame, size: float = 5.0) -> DataFrame:
    """Tiles of at most ``size`` degrees from each envelope's south-west corner.

    Generated per region with ``sequence`` (no join); the last tile on each
    axis is clipped to the envelope.
    """
    b = bounds.filter((F.col("s") >= -90) & (F.col("n") <= 90))
    nx = F.greatest(F.ceil((F.col("e") - F.col("w")) / size), F.lit(1))
    ny = F.greatest(F.ceil((F.col("n") - F.col("s")) / size), F.lit(1))
    t = b.select(
        "region_id", "w", "s", "e", "n",
        F.explode(F.sequence(F.lit(0), (nx - 1).cast("int"))).alias("tile_x"),
        ny.cast("int").alias("_ny"),
    ).select("*", F.explode(F.sequence(F.lit(0), F.col("_ny") - 1)).alias("tile_y"))
    return t.select(
        "region_id",
        F.col("tile_x").cast("int").alias("tile_x"),
        F.col("tile_y").cast("int").alias("tile_y"),
        (F.col("w") + size * F.col("tile_x")).alias("west"),
        (F.col("s") + size * F.col("tile_y")).alias("south"),
        F.least(F.col("w") + size * (F.col("tile_x") + 1), F.col("e")).alias("east"),
        F.least(F.col("s") + size * (F.col("tile_y") + 1), F.col("n")).alias("north"),
    )


def prepared_parts(outlines: DataFrame) -> DataFrame:
    """Valid parts with every ring closed, in the coordinates used for testing.

    Parts across the date line get +360 on longitudes <= 0; ``shifted`` tells
    the join to shift the point the same way. Rings become x/y structs.
    """
    quality = clean_regions(outlines).filter("valid").select("region_id", "part", "crosses_dateline")
    parts = outlines.dropDuplicates(["region_id", "part"]).join(quality, ["region_id", "part"])
    rings = F.expr(
        """transform(rings, r_ -> transform(
              CASE WHEN size(r_) > 0 AND NOT (r_[0] <=> r_[size(r_) - 1]) THEN concat(r_, array(r_[0])) ELSE r_ END,
              p_ -> named_struct(
                 'x', CASE WHEN crosses_dateline AND p_.lon <= 0 THEN p_.lon + 360 ELSE p_.lon END,
                 'y', p_.lat)))"""
    )
    return parts.select("region_id", "part", F.col("crosses_dateline").alias("shifted"), rings.alias("xy"))


def _cell(v, size: float) -> F.Column:
    return F.floor(v / F.lit(size)).cast("bigint")


def _folded(cell_x, cell_size: float) -> F.Column:
    """Cell columns 360 degrees apart have the same number."""
    per_turn = int(round(360 / cell_size))
    return F.pmod(cell_x + F.lit(per_turn // 2), F.lit(per_turn)) - F.lit(per_turn // 2)


def part_cells(parts: DataFrame, cell_size: float = CELL_SIZE) -> DataFrame:
    """Every grid cell that a part meets: its column ``kx``, folded to ``cx``, its row ``cy`` and ``edges``.

    ``edges`` is null where the cell lies wholly inside the part. Otherwise it
    holds what a ray from a point of the cell to +x can cross: the edges of all
    rings that reach into the cell's row and not only west of it. An odd number
    of crossings over outline and holes means inside. ``l`` and ``r`` are an
    edge's reach in x within the row.
    """
    # A hole with fewer than two vertices has no edge.
    parts = parts.withColumn("xy", F.filter("xy", lambda r: F.size(r) >= 2))
    edges = F.expr(
        """flatten(transform(xy, r_ -> transform(sequence(1, greatest(size(r_) - 1, 1)), k_ ->
              named_struct('x1', r_[k_ - 1].x, 'y1', r_[k_ - 1].y, 'x2', r_[k_].x, 'y2', r_[k_].y))))"""
    )
    env = parts.select(
        "region_id", "part", "shifted",
        edges.alias("_edges"),
        F.expr("array_min(transform(flatten(xy), p_ -> p_.x))").alias("_x0"),
        F.expr("array_max(transform(flatten(xy), p_ -> p_.x))").alias("_x1"),
        F.expr("array_min(transform(flatten(xy), p_ -> p_.y))").alias("_y0"),
        F.expr("array_max(transform(flatten(xy), p_ -> p_.y))").alias("_y1"),
    ).filter("_x0 is not null and _y0 is not null")
    rows_ = env.select(
        "*", F.explode(F.sequence(_cell(F.col("_y0"), cell_size), _cell(F.col("_y1"), cell_size))).alias("cy")
    )
    # Outlines are a small table that takes much work, so all tasks share its rows.
    rows_ = rows_.repartition(env.sparkSession.sparkContext.defaultParallelism, "region_id", "part", "cy")
    lo, hi = f"cy * {cell_size}D", f"(cy + 1) * {cell_size}D"
    l, r = _sql_reach(lo, hi)
    band = F.expr(
        f"""transform(filter(_edges, e_ -> greatest(e_.y1, e_.y2) >= {lo} AND least(e_.y1, e_.y2) <= {hi}),
              e_ -> named_struct('x1', e_.x1, 'y1', e_.y1, 'x2', e_.x2, 'y2', e_.y2, 'l', {l}, 'r', {r}))"""
    )
    rows_ = rows_.select("region_id", "part", "shifted", "_x0", "_x1", "cy", band.alias("band"))
    cells = rows_.select(
        "*", F.explode(F.sequence(_cell(F.col("_x0"), cell_size), _cell(F.col("_x1"), cell_size))).alias("kx")
    )
    west, east = f"kx * {cell_size}D", f"(kx + 1) * {cell_size}D"
    cells = cells.withColumn("crossed", F.expr(f"exists(band, e_ -> e_.r >= {west} AND e_.l <= {east})"))
    middle = _sql_edges_contain("band", f"((kx + 0.5D) * {cell_size}D)", f"((cy + 0.5D) * {cell_size}D)")
    return cells.filter(F.expr(f"crossed OR {middle}")).select(
        "region_id", "part", "shifted", "kx", _folded(F.col("kx"), cell_size).alias("cx"), "cy",
        F.expr(f"CASE WHEN crossed THEN filter(band, e_ -> e_.r >= {west}) END").alias("edges"),
    )


def _sql_reach(lo: str, hi: str) -> list[str]:
    """SQL: how far west and east the edge ``e_`` reaches between two heights, a little too wide rather than too narrow."""

    def x_at(y: str) -> str:
        return f"(e_.x1 + (e_.x2 - e_.x1) * (({y}) - e_.y1) / (e_.y2 - e_.y1))"

    ends = f"{x_at(f'greatest({lo}, least(e_.y1, e_.y2))')}, {x_at(f'least({hi}, greatest(e_.y1, e_.y2))')}"
    return [
        f"(CASE WHEN e_.y1 = e_.y2 THEN {f}(e_.x1, e_.x2) ELSE {f}({ends}) END {margin})"
        for f, margin in (("least", "- 1e-9D"), ("greatest", "+ 1e-9D"))
    ]


def with_strips(cells: DataFrame, cell_size: float) -> DataFrame:
    """Cells of ``part_cells`` with ``strips`` instead of ``edges``, so that few points need a test against few edges.

    The strips cut the cell into equally high slices from south to north, the
    more edges the more slices. Each holds the edges that reach into it, and
    for ``SQUARES`` equal parts of it from west to east whether they lie inside
    (true), outside (false) or are crossed by an edge (null).
    """
    n = f"greatest({SQUARES}, least({MAX_STRIPS}, size(edges) div 2))"
    heights = f"""transform(sequence(0, {n} - 1), k_ -> named_struct(
                    'lo', (cy + k_ / {n}) * {cell_size}D, 'hi', (cy + (k_ + 1) / {n}) * {cell_size}D))"""
    l, r = _sql_reach("s_.lo", "s_.hi")
    near = F.expr(
        f"""transform({heights}, s_ -> named_struct('y', (s_.lo + s_.hi) / 2, 'edges', transform(
              filter(edges, e_ -> greatest(e_.y1, e_.y2) >= s_.lo - 1e-9D AND least(e_.y1, e_.y2) <= s_.hi + 1e-9D),
              e_ -> named_struct('x1', e_.x1, 'y1', e_.y1, 'x2', e_.x2, 'y2', e_.y2, 'l', {l}, 'r', {r}))))"""
    )
    west, east, middle = (f"((kx + (i_ + {part}D) / {SQUARES}) * {cell_size}D)" for part in (0, 1, 0.5))
    strips = F.expr(
        f"""transform(near, s_ -> named_struct('edges', s_.edges, 'inside', transform(sequence(0, {SQUARES - 1}), i_ ->
              CASE WHEN NOT exists(s_.edges, e_ -> e_.r >= {west} AND e_.l <= {east})
                   THEN {_sql_edges_contain('s_.edges', middle, 's_.y')} END)))"""
    )
    cells = cells.withColumn("near", F.when(F.col("edges").isNotNull(), near)).drop("edges")
    return cells.withColumn("strips", strips).drop("near")


def _sql_edges_contain(edges: str, px: str, py: str) -> str:
    """SQL: point on an edge, or an odd number of half-open crossings to +x."""
    cross = f"((e_.x2 - e_.x1) * ({py} - e_.y1) - ({px} - e_.x1) * (e_.y2 - e_.y1))"
    # The product comes last: few edges are near enough to need it.
    on = (
        f"exists({edges}, e_ -> {px} BETWEEN least(e_.x1, e_.x2) AND greatest(e_.x1, e_.x2)"
        f" AND {py} BETWEEN least(e_.y1, e_.y2) AND greatest(e_.y1, e_.y2) AND {cross} = 0)"
    )
    odd = (
        f"aggregate({edges}, 0, (n_, e_) -> n_ + CASE"
        f" WHEN e_.y1 <= {py} AND {py} < e_.y2 AND {cross} > 0 THEN 1"
        f" WHEN e_.y2 <= {py} AND {py} < e_.y1 AND {cross} < 0 THEN 1 ELSE 0 END) % 2 = 1"
    )
    return f"({on} OR {odd})"


def points_in_parts(
    points: DataFrame, parts: DataFrame, key: Sequence[str], cell_size: float = CELL_SIZE, around: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Distinct rows ``(region_id, *key)`` of the points inside each part, edges included.

    Points have ``lon`` and ``lat``. With ``around``, longitudes 360 degrees
    apart are equal; otherwise only a part across the date line shifts them.
    With ``distinct``, every row given is a point of its own and none are compared,
    so columns that only tell points apart need not travel to the join.

    The cell table is bounded by the parts, not by the points, so Spark can
    broadcast it and stream the points through a hash join.
    """
    if 180 % cell_size:
        raise ValueError("cell_size must divide 180")
    p = points.select(*dict.fromkeys([*key, "lon", "lat"])).filter(is_number("lon") & is_number("lat"))
    # Cells are dealt out with their edges, since strips are several times as large.
    cells = with_strips(part_cells(parts, cell_size).repartition("region_id", "cx", "cy"), cell_size)
    # One row per outline and cell: a point meets each outline once, however many parts lie there.
    cells = cells.groupBy("region_id", "cx", "cy").agg(F.collect_list(F.struct("shifted", "kx", "strips")).alias("areas"))

    def holds(area: str) -> str:
        if around:
            x = f"(lon + 360 * round(({area}.kx - _kx) * {cell_size}D / 360))"
            here = "true"
        else:
            x = f"(CASE WHEN {area}.shifted AND lon <= 0 THEN lon + 360 ELSE lon END)"
            here = f"floor({x} / {cell_size}D) = {area}.kx"
        strip = f"get({area}.strips, least(size({area}.strips) - 1, int((lat / {cell_size}D - cy) * size({area}.strips))))"
        square = f"get({strip}.inside, least({SQUARES - 1}, int(({x} / {cell_size}D - {area}.kx) * {SQUARES})))"
        return f"({here} AND ({area}.strips IS NULL OR coalesce({square}, {_sql_edges_contain(f'{strip}.edges', x, 'lat')})))"

    # Most outlines have one part in a cell. Its test stays outside the lambda, where it is compiled.
    others = f"(size(areas) > 1 AND exists(slice(areas, 2, size(areas)), a_ -> {holds('a_')}))"

    def matches(some: DataFrame) -> DataFrame:
        own = _cell(F.col("lon"), cell_size)
        some = some.withColumns({"_kx": own, "cx": _folded(own, cell_size), "cy": _cell(F.col("lat"), cell_size)})
        return some.join(cells, ["cx", "cy"]).filter(F.expr(f"{holds('areas[0]')} OR {others}")).select("region_id", *key)

    # A point at one place has one cell and meets each outline once. So repeats are removed before the join:
    # there are many more matches than points.
    free = [c for c in ("lon", "lat") if c not in key]
    if distinct:
        return matches(p)
    if not free:
        return matches(p.dropDuplicates())
    # One sort brings the rows of a key together, with its places in order. It holds each row once.
    places = Window.partitionBy(*key).orderBy(*free)
    alike = places.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    moves = reduce(or_, (F.min(c).over(alike) < F.max(c).over(alike) for c in free))
    p = p.withColumns({"_moves": moves, "_copy": F.row_number().over(places)})
    settled = p.filter("NOT _moves AND _copy = 1")
    # Only keys given at several places, which are rare, can meet an outline twice.
    return matches(settled).unionByName(matches(p.filter("_moves")).dropDuplicates(["region_id", *key]))


def subset_by_regions(
    points: DataFrame, outlines: DataFrame, cell_size: float = CELL_SIZE, key: Sequence[str] = KEY, distinct: bool = False
) -> DataFrame:
    """Tag each measurement with every outline containing it (holes exclude, edges include).

    ``key`` names the columns that identify a point; they are returned with ``region_id``.
    ``distinct`` says that no point comes twice.
    """
    return points_in_parts(points, prepared_parts(outlines), key, cell_size, distinct=distinct)


def outlines_meeting_footprints(outlines: DataFrame, granules: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """Distinct rows ``(region_id, granule_id)`` where some footprint ring shares a place with the outline's area.

    Granules have ``rings``. Touching counts, holes exclude, and longitudes 360
    degrees apart are equal.
    """
    parts = prepared_parts(outlines)
    rings = granules.select("granule_id", F.posexplode("rings").alias("part", "ring")).filter("size(ring) >= 2")
    footprints = rings.select(
        F.col("granule_id").alias("region_id"), "part", F.lit(False).alias("shifted"), F.array("ring").alias("xy")
    )

    def edge_cells(areas: DataFrame) -> DataFrame:
        return part_cells(areas, cell_size).filter("edges is not null")

    # Edges that only matter for rays, east of the cell, stay out.
    crossing = f"filter(edges, e_ -> e_.l <= (kx + 1) * {cell_size}D)"
    ours = edge_cells(parts).select("region_id", "cx", "cy", F.col("kx").alias("_kx"), F.expr(crossing).alias("edges"))
    reach = {
        f"_{v}_{end}": F.expr(f"array_{end}(transform(edges, e_ -> {pick}(e_.{v}1, e_.{v}2)))")
        for v in "xy" for end, pick in (("min", "least"), ("max", "greatest"))
    }
    # Footprints have few edges. Each is held against an outline's edges in the cell until one meets it.
    theirs = edge_cells(footprints).select(F.col("region_id").alias("granule_id"), "cx", "cy", "kx", F.expr(f"inline({crossing})"))
    turn = 360 * F.round((F.col("_kx") - F.col("kx")) * cell_size / 360)
    near = ours.withColumns(reach).join(theirs, ["cx", "cy"]).withColumns({"x1": F.col("x1") + turn, "x2": F.col("x2") + turn})
    near = near.filter(" AND ".join(f"least({v}1, {v}2) <= _{v}_max AND greatest({v}1, {v}2) >= _{v}_min" for v in "xy"))
    edges_meet = near.filter(F.expr(f"exists(edges, e_ -> {_sql_segments_meet('e_.x1', 'e_.y1', 'e_.x2', 'e_.y2')})"))

    corner = rings.select("granule_id", F.col("ring")[0]["x"].alias("lon"), F.col("ring")[0]["y"].alias("lat"))
    # Pairs found more than once are dropped at the end, so corners need no comparison.
    inside = points_in_parts(corner, parts, ["granule_id"], cell_size, around=True, distinct=True)
    corners = parts.select(F.col("region_id").alias("area"), F.explode(F.filter("xy", lambda ring: F.size(ring) > 0)).alias("ring"))
    corners = corners.select("area", F.col("ring")[0]["x"].alias("lon"), F.col("ring")[0]["y"].alias("lat"))
    around = points_in_parts(corners, footprints, ["area"], cell_size, around=True, distinct=True).select(
        F.col("area").alias("region_id"), F.col("region_id").alias("granule_id")
    )
    return edges_meet.select("region_id", "granule_id").unionByName(inside).unionByName(around).distinct()


def search_outlines(outlines: DataFrame, granules: DataFrame, checked: DataFrame, start, end) -> DataFrame:
    """What lies in each outline: granules by their footprint ``rings``, and well-formed profiles of the date range by position."""
    found = outlines_meeting_footprints(outlines, granules).join(granules, "granule_id")
    nothing = F.lit(None).cast("double")
    altimetry = found.select(
        "region_id", F.lit("altimetry").alias("dataset"), F.col("granule_id").alias("item_id"),
        F.col("time_start").alias("ts"), nothing.alias("lon"), nothing.alias("lat"),
    )
    dated = checked.filter(F.col("reason").isNull() & F.col("date").between(*time_range(start, end)))
    inside = points_in_parts(dated, prepared_parts(outlines), ["profile_id", "date", "lon", "lat"], around=True)
    profiles = inside.select(
        "region_id", F.lit("profiles").alias("dataset"), F.col("profile_id").alias("item_id"), F.col("date").alias("ts"), "lon", "lat"
    )
    return altimetry.unionByName(profiles)


def _sql_segments_meet(x3: str, y3: str, x4: str, y4: str) -> str:
    """SQL: the segment in columns x1, y1, x2, y2 meets another, touching included."""

    def side(px: str, py: str, ax: str, ay: str, bx: str, by: str) -> str:
        return f"sign((({bx}) - ({ax})) * (({py}) - ({ay})) - (({px}) - ({ax})) * (({by}) - ({ay})))"

    ours, other = ("x1", "y1", "x2", "y2"), (x3, y3, x4, y4)
    overlap = " AND ".join(
        f"least({a}, {b}) <= greatest({c}, {d}) AND least({c}, {d}) <= greatest({a}, {b})"
        for a, b, c, d in (("x1", "x2", x3, x4), ("y1", "y2", y3, y4))
    )
    return (
        f"{overlap} AND {side(x3, y3, *ours)} * {side(x4, y4, *ours)} <= 0"
        f" AND {side('x1', 'y1', *other)} * {side('x2', 'y2', *other)} <= 0"
    )


def tile_granules(tiles: DataFrame, records: DataFrame, products=("ATL06", "ATL08"),
                  cell_size: float = 5.0) -> DataFrame:
    """Per tile, the touching granules of the latest cycle among those touching it.

    Tiles and footprints meet on coarse grid-cell keys first (an equi-join),
    then the exact footprint/box test runs on candidate pairs only.
    """
    latest = latest_records(records.select("producer_granule_id", "id", "updated", "time_start", "polygons"))
    names = parsed_names(latest).filter(F.col("product").isin(*products)).select(
        "granule_id", "rgt", "cycle"
    )
    g = latest.join(names, latest["producer_granule_id"] == names["granule_id"]).select(
        "granule_id", "rgt", "cycle", "polygons", "time_start"
    )
    g = with_footprints(g).withColumn("date", F.to_date(parse_iso_time("time_start")))
    g = g.select(
        "*",
        F.expr("array_min(transform(flatten(rings), p_ -> p_.x))").alias("_x0"),
        F.expr("array_max(transform(flatten(rings), p_ -> p_.x))").alias("_x1"),
        F.expr("array_min(transform(flatten(rings), p_ -> p_.y))").alias("_y0"),
        F.expr("array_max(transform(flatten(rings), p_ -> p_.y))").alias("_y1"),
    ).filter(F.col("_x0").isNotNull())
    gc = g.select(
        "*", F.explode(F.sequence(_cell(F.col("_x0"), cell_size), _cell(F.col("_x1"), cell_size))).alias("kx")
    ).select("*", F.explode(F.sequence(_cell(F.col("_y0"), cell_size), _cell(F.col("_y1"), cell_size))).alias("ky"))
    tc = tiles.select(
        "*", F.explode(F.sequence(_cell(F.col("west"), cell_size), _cell(F.col("east"), cell_size))).alias("kx")
    ).select("*", F.explode(F.sequence(_cell(F.col("south"), cell_size), _cell(F.col("north"), cell_size))).alias("ky"))
    cand = tc.join(gc, ["kx", "ky"]).select(
        "region_id", "tile_x", "tile_y", "west", "south", "east", "north", "granule_id", "rgt", "cycle", "date", "rings"
    ).dropDuplicates(["region_id", "tile_x", "tile_y", "granule_id"])
    touch = cand.filter(footprint_meets_box("west", "south", "east", "north"))
    latest_cycle = touch.groupBy("region_id", "tile_x", "tile_y").agg(F.max("cycle").alias("_top"))
    out = touch.join(latest_cycle, ["region_id", "tile_x", "tile_y"]).filter(F.col("cycle") == F.col("_top"))
    return out.select("region_id", "tile_x", "tile_y", "granule_id", "rgt", "cycle", "date")

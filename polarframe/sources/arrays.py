"""Assemble raw granule arrays into measurement, point-by-cycle and grid tables.

Raw granule contents are stored one row per file, variable path and chunk
(``offset`` counts along the first axis, values are row-major, exactly one of
``values_f``/``values_i``/``values_s`` is set). Chunks are cut into aligned
blocks of positions; one shuffle brings the blocks of a group's variables
together as arrays, and only then does each position become a row. Positions
come from ``offset`` plus the index inside the chunk, never from row order, so
the result does not depend on how files were split into tasks.

Repeated chunks are verbatim copies and fill the same positions twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarframe.functions.values import GRID_NODATA, large_as_null, nodata_as_null, parse_iso_time
from polarframe.sources.blocks import BLOCK, cut_blocks, raw_numbers, side_by_side, whole_block, whole_lines

# Cells of a grid that are put together at a time.
GRID_BLOCK = 65_536

ALONG_TRACK_GROUP = "land_ice_segments"
SEGMENT_VARIABLES = (
    "delta_time", "latitude", "longitude", "h_li", "h_li_sigma", "atl06_quality_summary", "segment_id",
)
NESTED_VARIABLES = ("fit_statistics/n_fit_photons", "fit_statistics/h_robust_sprd", "ground_track/x_atc")
ORBIT_SCALARS = ("orbit_info/rgt", "orbit_info/cycle_number", "orbit_info/sc_orient")
ANCILLARY_SCALARS = ("ancillary_data/atlas_sdp_gps_epoch", "ancillary_data/data_start_utc",
                     "ancillary_data/data_end_utc")


def distinct_chunks(arrays: DataFrame) -> DataFrame:
    """Each chunk once (rows equal on file, path and offset are copies)."""
    return arrays.dropDuplicates(["granule_id", "path", "offset"])


def exploded_values(chunks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(chunk columns..., idx, vf, vi, vs): one row per stored element.

    The chunk's one non-null value array becomes an array of typed structs
    and is exploded once, so floats, integers and strings keep their types
    without separate branches in the plan.
    """
    base = ["granule_id", "path", "offset", "shape", *keep]
    typed = F.coalesce(
        F.transform("values_f", lambda x: F.struct(
            x.alias("vf"), F.lit(None).cast("bigint").alias("vi"), F.lit(None).cast("string").alias("vs"))),
        F.transform("values_i", lambda x: F.struct(
            F.lit(None).cast("double").alias("vf"), x.alias("vi"), F.lit(None).cast("string").alias("vs"))),
        F.transform("values_s", lambda x: F.struct(
            F.lit(None).cast("double").alias("vf"), F.lit(None).cast("bigint").alias("vi"), x.alias("vs"))),
    )
    e = chunks.select(*base, F.posexplode(typed).alias("idx", "v"))
    return e.select(*base, "idx", F.col("v.vf").alias("vf"), F.col("v.vi").alias("vi"), F.col("v.vs").alias("vs"))


INTEGER_VARIABLES = ("atl06_quality_summary", "segment_id", "n_fit_photons")


def _group_pieces(chunks: DataFrame, pattern: str, group: str, names: Sequence[str], rows: str | None = None) -> DataFrame:
    """Blocks of the named variables; ``pattern`` finds the ``group`` and the variable in a path."""
    found = chunks.filter(F.col("path").rlike(pattern)).select(
        "granule_id", F.regexp_extract("path", pattern, 1).alias(group), F.regexp_extract("path", pattern, 2).alias("var"),
        "offset", "shape", raw_numbers().alias("raw"),
    )
    return cut_blocks(found.filter(F.col("var").isin(*names)), rows)


def segment_rows(chunks: DataFrame, group: str = ALONG_TRACK_GROUP, names: Sequence[str] = SEGMENT_VARIABLES,
                 nested: Sequence[str] = ()) -> DataFrame:
    """One row per (granule, beam, position) where a direct variable has a value.

    ``nested`` names variables of sub-groups. They are aligned by array position,
    never by time, and add no rows of their own.
    """
    every = [*names, *nested]
    together = side_by_side(_group_pieces(chunks, rf"^([^/]+)/{group}/(.+)$", "beam", every), ["granule_id", "beam"], every)
    direct = ", ".join(f"`{n}`" for n in names)
    # Most variables cover the same stretch of a block.
    stretches = f"array_distinct(transform(flatten(array({direct})), p_ -> struct(p_.start AS a, p_.start + size(p_.values) - 1 AS b)))"
    places = F.expr(f"array_distinct(flatten(transform({stretches}, s_ -> sequence(s_.a, s_.b))))")
    lines = together.select("granule_id", "beam", "block", places.alias("places"), *(whole_block(f"`{n}`").alias(n) for n in every))
    rows = lines.withColumn("seq", F.explode("places"))

    def value(name: str) -> F.Column:
        own = F.get(F.col(f"`{name}`"), (F.col("seq") - F.col("block") * BLOCK).cast("int"))
        short = name.split("/")[-1]
        return (own.try_cast("bigint") if short in INTEGER_VARIABLES else large_as_null(own)).alias(short)

    return rows.select("granule_id", "beam", "seq", *map(value, every))


def granule_metadata(chunks: DataFrame) -> DataFrame:
    """Per granule: source file, orbit scalars, ancillary epoch and data time span."""
    scalars = chunks.filter(F.col("path").isin(*ORBIT_SCALARS, *ANCILLARY_SCALARS)).filter(F.col("offset") == 0)
    first = scalars.select(
        "granule_id", "path",
        F.get(F.col("values_i"), 0).alias("vi"),
        F.get(F.col("values_f"), 0).alias("vf"),
        F.get(F.col("values_s"), 0).alias("vs"),
    )

    def pick(path, c):
        return F.max(F.when(F.col("path") == path, F.col(c)))

    meta = first.groupBy("granule_id").agg(
        F.coalesce(pick("orbit_info/rgt", "vi"), pick("orbit_info/rgt", "vf").cast("bigint")).alias("rgt"),
        F.coalesce(pick("orbit_info/cycle_number", "vi"),
                   pick("orbit_info/cycle_number", "vf").cast("bigint")).alias("cycle_number"),
        F.coalesce(pick("orbit_info/sc_orient", "vi"),
                   pick("orbit_info/sc_orient", "vf").cast("bigint")).alias("sc_orient"),
        F.coalesce(pick("ancillary_data/atlas_sdp_gps_epoch", "vf"),
                   pick("ancillary_data/atlas_sdp_gps_epoch", "vi").cast("double")).alias("atlas_sdp_gps_epoch"),
        parse_iso_time(pick("ancillary_data/data_start_utc", "vs")).alias("data_start_utc"),
        parse_iso_time(pick("ancillary_data/data_end_utc", "vs")).alias("data_end_utc"),
    )
    files = chunks.groupBy("granule_id").agg(F.min("source_file").alias("source_file"))
    return files.join(meta, "granule_id", "left").withColumn(
        "gran_idx", F.col("rgt") * 100 + F.col("cycle_number")
    )


def attach_granule_metadata(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Orbit and ancillary scalars, source file and granule index on every row.

    The metadata table has one row per granule, so Spark may broadcast it.
    """
    return rows.join(meta, "granule_id", "left")


def read_along_track(arrays: DataFrame) -> DataFrame:
    """Per-beam parallel arrays of along-track granules as one row per segment."""
    full = segment_rows(arrays, nested=NESTED_VARIABLES)
    meta = granule_metadata(arrays).select("granule_id", "rgt", "cycle_number", "sc_orient", "gran_idx")
    out = attach_granule_metadata(full, meta).withColumn("grp", F.lit(ALONG_TRACK_GROUP))
    return out.select(
        "granule_id", "beam", "grp", "seq", *SEGMENT_VARIABLES, "n_fit_photons", "h_robust_sprd", "x_atc",
        "rgt", "cycle_number", "sc_orient", "gran_idx",
    )


# ---------------------------------------------------------------- repeat-track (point x cycle)

PAIR_GROUPS = ("pt1", "pt2", "pt3")


def read_repeat_track(arrays: DataFrame, product_prefix: str = "ATL11") -> DataFrame:
    """Point-by-cycle matrices as one row per (granule, pair, reference point, cycle).

    The lattice comes from each matrix's shape, so elements missing from a
    short chunk still give a row (with null values).
    """
    chunks = arrays.filter(F.col("granule_id").startswith(product_prefix))
    pattern = r"^(pt[0-9]+)/(.+)$"
    by_point, by_cycle = ["ref_pt", "latitude", "longitude"], ["h_corr", "delta_time"]
    names = [*by_point, *by_cycle]
    together = side_by_side(_group_pieces(chunks, pattern, "pair", names), ["granule_id", "pair"], names)
    cycles = whole_lines(_group_pieces(chunks, pattern, "pair", ["cycle_number"]), ["granule_id", "pair"])
    shapes = chunks.filter(F.col("path").rlike(r"^pt[0-9]+/h_corr$")).groupBy(
        "granule_id", F.substring_index("path", "/", 1).alias("pair")
    ).agg(F.max(F.get("shape", F.lit(0))).alias("n"), F.max(F.get("shape", F.lit(1))).alias("c"))
    lattice = shapes.filter("n > 0 AND c > 0").withColumn("block", F.explode(F.expr(f"sequence(0L, (n - 1) div {BLOCK})")))
    blocks = lattice.join(together, ["granule_id", "pair", "block"], "left").join(cycles, ["granule_id", "pair"], "left")
    lines = blocks.select(
        "granule_id", "pair", "block", "n", "c", F.col("line").alias("cycle_number"),
        *(whole_block(n).alias(n) for n in by_point), *(whole_block(n, inner="c").alias(n) for n in by_cycle),
    )
    rows = lines.withColumn("k", F.explode(F.expr(f"sequence(0L, least({BLOCK}, n - block * {BLOCK}) * c - 1)")))

    def value(name: str, place: str) -> F.Column:
        return F.expr(f"get({name}, CAST({place} AS INT))")

    return rows.select(
        "granule_id", "pair", value("ref_pt", "k div c").try_cast("bigint").alias("ref_pt"),
        value("cycle_number", "k % c").try_cast("bigint").alias("cycle_number"),
        *(large_as_null(value(n, "k div c")).alias(n) for n in ("latitude", "longitude")),
        *(large_as_null(value(n, "k")).alias(n) for n in by_cycle),
    )


# ---------------------------------------------------------------- gridded products


def read_gridded(arrays: DataFrame, nodata: float = GRID_NODATA,
                 variables: Sequence[str] = ("dhdt", "cell_area")) -> DataFrame:
    """Gridded (y, x) variables as one row per cell of each group's lattice.

    Axis values (``G/x``, ``G/y``) are coordinates and are kept as given;
    grid values at or below ``nodata`` become null.
    """
    pattern = r"^(.+)/([^/]+)$"
    grids = arrays.filter(F.col("dims") == F.array(F.lit("y"), F.lit("x")))
    group = F.regexp_extract("path", pattern, 1).alias("grp")
    grid_groups = grids.select("granule_id", group).filter("grp <> ''").distinct()
    axes = _group_pieces(arrays, pattern, "grp", ["x", "y"]).join(grid_groups, ["granule_id", "grp"], "left_semi")
    length = {v: F.max(F.when(F.col("var") == v, F.get("shape", F.lit(0)))).alias(f"n{v}") for v in ("x", "y")}
    lines = whole_lines(axes, ["granule_id", "grp", "var"])
    sides = axes.groupBy("granule_id", "grp").agg(*length.values())
    for v in ("x", "y"):
        sides = sides.join(lines.filter(F.col("var") == v).select("granule_id", "grp", F.col("line").alias(f"{v}s")), ["granule_id", "grp"], "left")

    # Few rows of a wide grid make a block, so that its arrays stay small.
    tall = f"greatest(1L, {GRID_BLOCK} div greatest(%s, 1L))"
    keys = ["granule_id", "grp"]
    together = side_by_side(_group_pieces(grids, pattern, "grp", variables, tall % "shape[1]"), keys, variables)
    lattice = sides.filter("nx > 0 AND ny > 0").withColumn("tall", F.expr(tall % "nx"))
    blocks = lattice.withColumn("block", F.explode(F.expr("sequence(0L, (ny - 1) div tall)"))).join(together, [*keys, "block"], "left")
    arrays_of = blocks.select(*keys, "block", "nx", "ny", "tall", "xs", "ys", *(whole_block(f"`{v}`", "tall", "nx").alias(v) for v in variables))
    cells = arrays_of.withColumn("k", F.explode(F.expr("sequence(0L, least(tall, ny - block * tall) * nx - 1)")))
    cells = cells.withColumns({"ix": F.expr("k % nx"), "iy": F.expr("block * tall + k div nx")})
    return cells.select(
        *keys, "ix", "iy", F.get("xs", F.col("ix").cast("int")).alias("x"), F.get("ys", F.col("iy").cast("int")).alias("y"),
        *(nodata_as_null(F.get(F.col(f"`{v}`"), F.col("k").cast("int")), nodata).alias(v) for v in variables),
    )


def merge_grid_groups(cells: DataFrame, groups: Sequence[str] = ("dhdt_lag1", "dhdt_lag4"),
                      value: str = "dhdt", carry: str = "cell_area") -> DataFrame:
    """Groups of each gridded granule aligned on equal coordinates, keeping cells of any group.

    One aggregation over (granule, x, y) with a column per group, rather than
    a chain of full outer joins: the cells are assembled once and shuffled once.
    """
    first = groups[0]
    c = cells.filter(F.col("grp").isin(*groups))
    aggs = [F.max(F.when(F.col("grp") == g, F.col(value))).alias(g) for g in groups]
    aggs.append(F.max(F.when(F.col("grp") == first, F.col(carry))).alias(carry))
    return c.groupBy("granule_id", "x", "y").agg(*aggs).select("granule_id", "x", "y", *groups, carry)

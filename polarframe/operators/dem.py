"""Comparison of measured heights with a gridded elevation model.

The model is a regular lon/lat lattice split into overlapping tiles. Cells
are first reduced to one height per lattice index (mean over tiles, no-data
ignored); measurements then take their nearest lattice index arithmetically
and join to that table on integer keys. The model is fixed-size, so that join
is a hash join against a bounded table while the measurements stream through.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarframe.functions.values import GRID_NODATA, MEASUREMENT_KEY, is_number, is_valid_height
from polarframe.operators.points import distinct_measurements
from polarframe.operators.quantiles import exact_percentiles
from polarframe.session import materialize, run_dir

KEY = list(MEASUREMENT_KEY)
LAND_PRODUCTS = ("ATL03", "ATL06", "ATL08")


@dataclass(frozen=True)
class Lattice:
    x0: float
    y0: float
    dx: float
    dy: float
    ix_min: int
    ix_max: int
    iy_min: int
    iy_max: int


def lattice_of(cells: DataFrame) -> Lattice:
    """Spacing, origin and index range of the model lattice.

    A one-row aggregate; the handful of numbers it returns become literals in
    the sampling plan.
    """
    r = cells.agg(
        F.min("x").alias("x_lo"), F.max("x").alias("x_hi"), F.min("ix").alias("i_lo"), F.max("ix").alias("i_hi"),
        F.min("y").alias("y_lo"), F.max("y").alias("y_hi"), F.min("iy").alias("j_lo"), F.max("iy").alias("j_hi"),
        F.min(F.when(F.col("ix") == 0, F.col("x"))).alias("x0"),
        F.min(F.when(F.col("iy") == 0, F.col("y"))).alias("y0"),
    ).first()
    if r["i_hi"] is None or r["j_hi"] is None:
        raise ValueError("the elevation model has no cells")
    # A lattice one cell wide has no spacing along that axis; any positive step
    # then maps every point of that axis to the single index.
    dx = (r["x_hi"] - r["x_lo"]) / (r["i_hi"] - r["i_lo"]) if r["i_hi"] != r["i_lo"] else 1.0
    dy = (r["y_hi"] - r["y_lo"]) / (r["j_hi"] - r["j_lo"]) if r["j_hi"] != r["j_lo"] else 1.0
    x0 = r["x0"] if r["x0"] is not None else r["x_lo"] - r["i_lo"] * dx
    y0 = r["y0"] if r["y0"] is not None else r["y_lo"] - r["j_lo"] * dy
    return Lattice(x0, y0, dx, dy, int(r["i_lo"]), int(r["i_hi"]), int(r["j_lo"]), int(r["j_hi"]))


def cell_heights(cells: DataFrame, nodata: float = GRID_NODATA) -> DataFrame:
    """One model height per lattice index: mean over overlapping tiles, ignoring no-data."""
    z = F.when(is_number("z") & (F.col("z") > nodata), F.col("z"))
    return cells.groupBy("ix", "iy").agg(F.avg(z).alias("dem_z"))


def sample_grid(points: DataFrame, cells: DataFrame, products: Sequence[str] = LAND_PRODUCTS,
                lattice: Lattice | None = None) -> DataFrame:
    """Nearest model cell of each usable measurement and ``z_diff = h - dem_z``."""
    g = lattice or lattice_of(cells)
    p = points.filter(F.col("product").isin(*products))
    p = p.filter(is_number("lon") & is_number("lat") & is_valid_height("h"))
    p = distinct_measurements(p.select(*KEY, "product", "quality", "lon", "lat", "h"))
    ix = F.floor((F.col("lon") - g.x0) / g.dx + 0.5)
    iy = F.floor((F.col("lat") - g.y0) / g.dy + 0.5)
    p = p.withColumns({"ix": ix, "iy": iy}).filter(
        F.col("ix").between(g.ix_min, g.ix_max) & F.col("iy").between(g.iy_min, g.iy_max)
    )
    out = p.join(cell_heights(cells), ["ix", "iy"], "left")
    return out.withColumn("z_diff", F.col("h") - F.col("dem_z"))


SAMPLE_COLUMNS = ("granule_id", "beam", "grp", "seq", "lon", "lat", "h", "ix", "iy", "dem_z", "z_diff")


def within_limit(samples: DataFrame, limit: float = 100.0) -> DataFrame:
    return samples.filter(F.col("z_diff").isNotNull() & F.col("z_diff").between(-limit, limit))


def binned_difference_stats(samples: DataFrame, bin_width: float = 500.0, n_bins: int = 10,
                            limit: float = 100.0) -> DataFrame:
    """Box-plot statistics of ``z_diff`` per model height band after an outlier cut.

    Bands are right-closed: ``ceil(dem_z / width)`` in 1..n_bins. Quartiles
    interpolate linearly; whiskers reach the last value within 1.5 IQR. The
    whiskers come from a second pass joined to the (tiny) quartile table.
    """
    s = within_limit(samples, limit).withColumn("band", F.ceil(F.col("dem_z") / bin_width).cast("int"))
    s = s.filter(F.col("band").between(1, n_bins)).select("band", "z_diff")
    q = exact_percentiles(s, ["band"], "z_diff", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumns(
        {
            "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    # At most n_bins rows: safe to broadcast.
    wk = s.join(F.broadcast(q.select("band", "_lo", "_hi")), "band").groupBy("band").agg(
        F.min(F.when(F.col("z_diff") >= F.col("_lo"), F.col("z_diff"))).alias("whisker_low"),
        F.max(F.when(F.col("z_diff") <= F.col("_hi"), F.col("z_diff"))).alias("whisker_high"),
    )
    return q.join(wk, "band").select("band", "n", "q1", "median", "q3", "whisker_low", "whisker_high")


def difference_stats(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """n, mean, median (linear interpolation), min and max of ``z_diff`` per group."""
    extra = {"mean_diff": F.avg("z_diff"), "min_diff": F.min("z_diff"), "max_diff": F.max("z_diff")}
    out = exact_percentiles(samples, by, "z_diff", [0.5], ["median_diff"], extra=extra)
    return out.select(*by, "n", "mean_diff", "median_diff", "min_diff", "max_diff")


def dem_comparison(samples: DataFrame, product: str = "ATL06", good_quality: int = 0,
                   limit: float = 100.0) -> DataFrame:
    """Per granule and beam statistics of good segments' differences from the model."""
    s = samples.filter((F.col("product") == product) & (F.col("quality") == good_quality))
    return difference_stats(within_limit(s, limit), ["granule_id", "beam"])


def dem_bias_by_region(samples: DataFrame, tagged: DataFrame, limit: float = 100.0) -> DataFrame:
    """Mean and median difference from the model inside each outline."""
    s = within_limit(samples, limit).select(*KEY, "z_diff")
    return region_difference_stats(s.join(tagged.select("region_id", *KEY), KEY))


def region_difference_stats(joined: DataFrame) -> DataFrame:
    """n, mean and median of ``z_diff`` per region from (region_id, z_diff) rows."""
    out = exact_percentiles(joined, ["region_id"], "z_diff", [0.5], ["median_diff"],
                            extra={"mean_diff": F.avg("z_diff")})
    return out.select("region_id", "n", "mean_diff", "median_diff")


def align_to_dem(points: DataFrame, cells: DataFrame, search_cells: int = 2,
                 products: Sequence[str] = LAND_PRODUCTS, limit: float = 100.0, min_cells: int = 10) -> DataFrame:
    """What to add to each granule's longitudes, latitudes and heights so that it fits the model best.

    Measurements are first averaged per granule and lattice cell. Every shift
    of up to ``search_cells`` lattice steps is then scored over the same cells:
    those with a model height at all shifts, and within ``limit`` metres of it
    at one of them at least. The best shift leaves the least spread (RMS after
    removing the mean) of the height differences. Fewer than ``min_cells`` such
    cells don't show a horizontal shift; their granules only get a vertical one.
    ``on_edge`` marks a best shift at the limit of the search; the true one may
    lie beyond it.

    From there ``shift_within_cell`` refines the shift below one lattice step.
    """
    g = lattice_of(cells)
    per_cell = sample_grid(points, cells, products, lattice=g).groupBy("granule_id", "ix", "iy").agg(
        F.avg("h").alias("_h"), F.count(F.lit(1)).alias("_n"),
        # Where in the cell the measurements lie, in lattice steps from its centre.
        F.avg((F.col("lon") - g.x0) / g.dx - F.col("ix")).alias("_east"),
        F.avg((F.col("lat") - g.y0) / g.dy - F.col("iy")).alias("_north"),
    )
    per_cell = materialize(per_cell, run_dir(points.sparkSession, "align_to_dem"))
    r = range(-search_cells, search_cells + 1)
    shifts = F.array(*[F.struct(F.lit(a).alias("sx"), F.lit(b).alias("sy")) for a in r for b in r])
    # The model heights around each cell, one for every shift. The model has a fixed size.
    around = (
        cell_heights(cells).filter(F.col("dem_z").isNotNull()).select("*", F.explode(shifts).alias("s"))
        .groupBy((F.col("ix") - F.col("s.sx")).alias("ix"), (F.col("iy") - F.col("s.sy")).alias("iy"))
        .agg(F.collect_list(F.struct("s.sx", "s.sy", "dem_z")).alias("model"))
        .filter(F.size("model") == len(r) ** 2)
    )
    compared = per_cell.join(around, ["ix", "iy"]).filter(
        F.exists("model", lambda m: F.abs(F.col("_h") - m["dem_z"]) <= limit)
    )
    d = compared.select("granule_id", "_h", "_n", F.inline("model")).withColumn("_dz", F.col("_h") - F.col("dem_z"))
    fit = d.groupBy("granule_id", "sx", "sy").agg(
        F.count(F.lit(1)).alias("_cells"),
        F.sum("_n").alias("n_points"),
        (F.sum(F.col("_dz") * F.col("_n")) / F.sum("_n")).alias("dz"),
        (F.sum(F.col("_dz") * F.col("_dz") * F.col("_n")) / F.sum("_n")).alias("_m2"),
    ).filter((F.col("_cells") >= min_cells) | ((F.col("sx") == 0) & (F.col("sy") == 0)))
    fit = fit.withColumn("rms", F.sqrt(F.greatest(F.col("_m2") - F.col("dz") * F.col("dz"), F.lit(0.0))))
    best = fit.groupBy("granule_id").agg(
        F.min_by(F.struct("sx", "sy", "dz", "rms", "n_points"), F.struct("rms", F.abs("sx") + F.abs("sy"), "sx", "sy")).alias("b")
    )
    finer = shift_within_cell(per_cell, best.select("granule_id", "b.sx", "b.sy"), cells, limit, min_cells)
    return best.join(finer, "granule_id", "left").select(
        "granule_id",
        ((F.col("b.sx") + F.coalesce("east", F.lit(0.0))) * F.lit(g.dx)).alias("shift_lon"),
        ((F.col("b.sy") + F.coalesce("north", F.lit(0.0))) * F.lit(g.dy)).alias("shift_lat"),
        (-F.coalesce("up", "b.dz")).alias("shift_h"),
        F.coalesce("spread", "b.rms").alias("rms"),
        F.col("b.n_points").alias("n_points"),
        (F.greatest(F.abs("b.sx"), F.abs("b.sy")) == search_cells).alias("on_edge"),
    )


def cell_slopes(cells: DataFrame) -> DataFrame:
    """Model height of each cell and its rise per lattice step to the east and north, where all four neighbours are known."""
    z = cell_heights(cells).filter(F.col("dem_z").isNotNull())
    places = [("here", 0, 0), ("west", -1, 0), ("east", 1, 0), ("south", 0, -1), ("north", 0, 1)]
    # Each cell tells its neighbours its height: the cell is the western one of that to its east.
    told = z.select("dem_z", F.explode(F.array(*[
        F.struct(F.lit(name).alias("place"), (F.col("ix") - a).alias("ix"), (F.col("iy") - b).alias("iy"))
        for name, a, b in places
    ])).alias("t"))
    around = told.groupBy("t.ix", "t.iy").agg(
        *[F.max(F.when(F.col("t.place") == name, F.col("dem_z"))).alias(f"_{name}") for name, _, _ in places]
    )
    slopes = around.select(
        "ix", "iy", F.col("_here").alias("dem_z"),
        ((F.col("_east") - F.col("_west")) / 2).alias("slope_east"),
        ((F.col("_north") - F.col("_south")) / 2).alias("slope_north"),
    )
    return slopes.dropna()


def shift_within_cell(per_cell: DataFrame, shifts: DataFrame, cells: DataFrame, limit: float, min_cells: int,
                      significance: float = 14.0) -> DataFrame:
    """Parts of a lattice step to add to each granule's whole-cell shift (``sx``, ``sy``), by least squares.

    A small shift over sloping ground changes the height difference by slope
    times shift, so the differences are fitted to the model's slopes. Rows
    ``(granule_id, east, north, up, spread)`` come back only where the fit
    explains clearly more than chance (an F statistic times two of at least
    ``significance``, about one in a thousand) and stays within one step.
    """
    moved = per_cell.join(shifts, "granule_id").withColumns({"ix": F.col("ix") + F.col("sx"), "iy": F.col("iy") + F.col("sy")})
    # The model has a fixed size, and so has the table of its slopes.
    d = moved.join(cell_slopes(cells), ["ix", "iy"]).select(
        "granule_id", F.col("_n").alias("w"), F.col("slope_east").alias("x"), F.col("slope_north").alias("y"),
        (F.col("_h") - F.col("dem_z") - F.col("slope_east") * F.col("_east") - F.col("slope_north") * F.col("_north")).alias("r"),
    ).filter(F.abs("r") <= limit)
    w = F.col("w")
    sums = d.groupBy("granule_id").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("w").alias("w"),
        *[F.sum(w * F.col(a)).alias(a) for a in "xyr"],
        *[F.sum(w * F.col(a) * F.col(b)).alias(a + b) for a, b in ("xx", "xy", "yy", "xr", "yr", "rr")],
    )
    centred = sums.select(
        "granule_id", "cells", "w", *[(F.col(a) / w).alias(a) for a in "xyr"],
        *[(F.col(a + b) - F.col(a) * F.col(b) / w).alias(a + b) for a, b in ("xx", "xy", "yy", "xr", "yr", "rr")],
    )
    det = F.col("xx") * F.col("yy") - F.col("xy") * F.col("xy")
    # Slopes that all point one way don't fix both parts of the shift.
    solvable = centred.filter((F.col("cells") >= min_cells) & (det > 1e-6 * F.col("xx") * F.col("yy")))
    solved = solvable.withColumns({
        "east": (F.col("xr") * F.col("yy") - F.col("yr") * F.col("xy")) / det,
        "north": (F.col("yr") * F.col("xx") - F.col("xr") * F.col("xy")) / det,
    })
    explained = F.col("east") * F.col("xr") + F.col("north") * F.col("yr")
    fitted = solved.withColumn("explained", explained).withColumn("left", F.greatest(F.col("rr") - F.col("explained"), F.lit(0.0)))
    clear = F.col("explained") * (F.col("cells") - 3) > significance * F.col("left")
    return fitted.filter(clear & (F.greatest(F.abs("east"), F.abs("north")) <= 1)).select(
        "granule_id", "east", "north",
        (F.col("r") - F.col("east") * F.col("x") - F.col("north") * F.col("y")).alias("up"),
        F.sqrt(F.col("left") / F.col("w")).alias("spread"),
    )

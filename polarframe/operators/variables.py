"""Variable inventories and selections over an archive's variable paths.

Paths are '/'-separated; the last component is the variable name, every other
component a group (beam names included). Selections match whole components,
case-sensitively: OR inside each list, AND between lists, and a missing list
matches everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def variable_paths(arrays: DataFrame) -> DataFrame:
    """Distinct (granule_id, path) pairs over all files, not only the first."""
    return arrays.select("granule_id", "path").distinct()


def _name() -> F.Column:
    return F.substring_index(F.col("path"), "/", -1)


def _groups() -> F.Column:
    parts = F.split(F.col("path"), "/")
    return F.slice(parts, 1, F.size(parts) - 1)


def variable_index(paths: DataFrame) -> DataFrame:
    """Each variable name with its sorted distinct paths and the number of files carrying it.

    The path list per name is bounded by the product's schema (hundreds of
    paths), not by the number of files.
    """
    p = paths.withColumn("name", _name())
    names = p.groupBy("name").agg(
        F.sort_array(F.collect_set("path")).alias("paths"),
        F.count_distinct("granule_id").alias("n_files"),
    )
    return names.select("name", "paths", F.size("paths").cast("int").alias("n_paths"), "n_files")


def variable_keywords(paths: DataFrame) -> DataFrame:
    """Distinct group names at any depth and the number of distinct paths holding each."""
    p = paths.select("path").distinct()
    g = p.select("path", F.explode(F.array_distinct(_groups())).alias("keyword"))
    return g.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_paths"))


# Default variable names selected for each product, on top of the names every
# product shares (delta_time, latitude, longitude).
COMMON_DEFAULTS = ["delta_time", "latitude", "longitude"]
PRODUCT_DEFAULTS = {
    "ATL06": [
        "h_li", "h_li_sigma", "atl06_quality_summary", "segment_id", "sigma_geo_h", "x_atc", "y_atc",
        "seg_azimuth", "sigma_geo_at", "sigma_geo_xt", "dh_fit_dx", "dh_fit_dx_sigma", "h_mean", "dh_fit_dy",
        "h_rms_misfit", "h_robust_sprd", "n_fit_photons", "signal_selection_source", "snr_significance",
        "w_surface_window_final", "bsnow_conf", "bsnow_h", "cloud_flg_asr", "cloud_flg_atm", "r_eff", "tide_ocean",
    ],
    "ATL07": [
        "seg_dist_x", "height_segment_height", "height_segment_length_seg", "height_segment_ssh_flag",
        "height_segment_type", "height_segment_quality", "height_segment_confidence",
    ],
    "ATL09": [
        "bsnow_h", "bsnow_dens", "bsnow_con", "bsnow_psc", "bsnow_od", "cloud_flag_asr", "cloud_fold_flag",
        "cloud_flag_atm", "column_od_asr", "column_od_asr_qf", "layer_attr", "layer_bot", "layer_top",
        "layer_flag", "layer_dens", "layer_ib", "msw_flag", "prof_dist_x", "prof_dist_y", "apparent_surf_reflec",
    ],
    "ATL10": [
        "seg_dist_x", "lead_height", "lead_length", "beam_fb_height", "beam_fb_length", "beam_fb_confidence",
        "beam_fb_quality_flag", "height_segment_height", "height_segment_length_seg", "height_segment_ssh_flag",
        "height_segment_type", "height_segment_confidence",
    ],
    "ATL11": ["h_corr", "h_corr_sigma", "h_corr_sigma_systematic", "quality_summary"],
}


def default_variables(product: str) -> list[str]:
    """Default variable names of a product (the shared three for products without a list)."""
    return COMMON_DEFAULTS + PRODUCT_DEFAULTS.get(product, [])


def check_known(paths: DataFrame, names=None, beams=None, keywords=None) -> None:
    """Raise when a requested name, beam or keyword occurs in no path.

    One aggregate over the distinct paths; its result is bounded by the
    product's schema (hundreds of names and groups), not by the data.
    """
    p = paths.select("path").distinct()
    known = p.select(
        F.collect_set(_name()).alias("names"),
        F.array_distinct(F.flatten(F.collect_set(_groups()))).alias("groups"),
    ).first()
    missing = [n for n in (names or []) if n not in set(known["names"] or [])]
    missing += [g for g in [*(beams or []), *(keywords or [])] if g not in set(known["groups"] or [])]
    if missing:
        raise ValueError(f"not found in the variable paths: {sorted(set(missing))}")


def match_paths(paths: DataFrame, names: Sequence[str] | None = None, beams: Sequence[str] | None = None,
                keywords: Sequence[str] | None = None) -> DataFrame:
    """Distinct paths selected by names, beams and group keywords; adds ``name``."""
    p = paths.select("path").distinct().withColumn("name", _name())
    groups = _groups()
    if names:
        p = p.filter(F.col("name").isin(*names))
    if beams:
        p = p.filter(F.arrays_overlap(groups, F.array(*[F.lit(b) for b in beams])))
    if keywords:
        p = p.filter(F.arrays_overlap(groups, F.array(*[F.lit(k) for k in keywords])))
    return p.select("path", "name")


def select_variables(paths: DataFrame, names=None, beams=None, keywords=None, product: str | None = None,
                     strict: bool = False) -> DataFrame:
    """Paths selected by names (plus the product's defaults when ``product`` is given), beams and keywords.

    With neither names nor a product every name is a candidate. ``strict``
    raises on names, beams or keywords that occur in no path.
    """
    wanted = list(names or [])
    if product is not None:
        wanted = list(dict.fromkeys(default_variables(product) + wanted))
    if strict:
        check_known(paths, names, beams, keywords)
    return match_paths(paths, wanted or None, beams, keywords)


def update_selection(selection: DataFrame, paths: DataFrame, add: dict | None = None,
                     remove: dict | None = None) -> DataFrame:
    """Add matches to a selection, then remove matches, with the selection's own rules."""
    out = selection.select("path", "name")
    if add:
        out = out.unionByName(match_paths(paths, **add)).distinct()
    if remove:
        gone = match_paths(paths, **remove)
        out = out.join(gone.select("path"), "path", "left_anti")
    return out

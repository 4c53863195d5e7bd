"""Ocean-float profiles: column-major records to one row per level.

A profile record holds one string array per measure (``data[i]`` is every
level of the measure named ``data_info[0][i]``). Flattening is a per-record
``posexplode`` over level indices, so each profile is transposed where it is
read, with no shuffle beyond the de-duplication of repeated profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarframe.functions.values import parse_iso_time

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField(
            "geolocation",
            T.StructType(
                [T.StructField("type", T.StringType()), T.StructField("coordinates", T.ArrayType(T.DoubleType()))]
            ),
        ),
        T.StructField("data", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("data_info", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

# Measures carried into the level table, each (but pressure) with its QC twin.
MEASURES = ("pressure", "temperature", "salinity", "doxy", "chla", "down_irradiance412", "nitrate")

LEVEL_COLUMNS = ["profile_id", "level", "lat", "lon", "date"] + [
    c for m in MEASURES for c in ([m] if m == "pressure" else [m, f"{m}_argoqc"])
]


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)


def checked_profiles(raw: DataFrame) -> DataFrame:
    """Each profile once, with its date, position, names and a malformation reason (or null)."""
    p = raw.dropDuplicates(["_id"])
    names = F.get(F.col("data_info"), 0)
    coords = F.col("geolocation.coordinates")
    date = parse_iso_time("timestamp")
    ragged = F.expr(
        "exists(data, a_ -> a_ IS NULL OR size(a_) != size(data[0]))"
    )
    reason = (
        F.when(date.isNull(), "timestamp is not an ISO-8601 time")
        .when(coords.isNull() | (F.size(coords) != 2), "geolocation is not [lon, lat]")
        .when(names.isNull() | (F.size(names) != F.size("data")), "names and arrays differ in number")
        .when(ragged, "level arrays differ in length")
    )
    return p.select(
        F.col("_id").alias("profile_id"),
        date.alias("date"),
        F.get(coords, 1).alias("lat"),
        F.get(coords, 0).alias("lon"),
        names.alias("names"),
        F.get(F.col("data_info"), 1).alias("units"),
        "data",
        reason.alias("reason"),
    )


def _measure(m: str, level: F.Column) -> F.Column:
    idx = F.array_position(F.col("names"), m)
    arr = F.when(idx > 0, F.get(F.col("data"), (idx - 1).cast("int")))
    return F.get(arr, level)


def _as_double(v: F.Column) -> F.Column:
    return v.try_cast("double")


def _as_int(v: F.Column) -> F.Column:
    d = v.try_cast("double")
    return F.when(d == F.floor(d), d.try_cast("int"))


def profile_levels(checked: DataFrame, measures=MEASURES) -> DataFrame:
    """One row per (profile, level) of well-formed profiles with every listed measure."""
    good = checked.filter(F.col("reason").isNull())
    n = F.coalesce(F.size(F.get(F.col("data"), 0)), F.lit(0))
    levels = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    lv = good.select("*", F.explode(levels).alias("level"))
    cols = [F.col("profile_id"), F.col("level").cast("int").alias("level"), "lat", "lon", "date"]
    for m in measures:
        cols.append(_as_double(_measure(m, F.col("level"))).alias(m))
        if m != "pressure":
            cols.append(_as_int(_measure(f"{m}_argoqc", F.col("level"))).alias(f"{m}_argoqc"))
    return lv.select(*cols)


def flatten_profiles(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Level table of well-formed profiles and the malformed ones with a reason."""
    checked = checked_profiles(raw)
    rejects = checked.filter(F.col("reason").isNotNull()).select("profile_id", "reason")
    return profile_levels(checked), rejects


def measure_levels(checked: DataFrame) -> DataFrame:
    """One row per well-formed profile, level and measure that has a value or a quality flag there.

    Every name without the quality suffix is a measure; a name listed twice
    counts at its first place.
    """
    def array_of(name) -> F.Column:
        place = F.array_position("names", name)
        return F.when(place > 0, F.get("data", (place - 1).cast("int")))

    listed = F.filter(F.array_distinct("names"), lambda m: m.isNotNull() & ~m.endswith("_argoqc"))
    measures = F.transform(
        listed,
        lambda m: F.struct(
            m.alias("measure"),
            F.nullif(F.get("units", (F.array_position("names", m) - 1).cast("int")), F.lit("")).alias("unit"),
            array_of(m).alias("values"),
            array_of(F.concat(m, F.lit("_argoqc"))).alias("flags"),
        ),
    )
    # Each measure takes only its own arrays along, not the whole profile.
    one = checked.filter(F.col("reason").isNull()).select(
        "profile_id", array_of(F.lit("pressure")).alias("pressures"), F.inline(measures)
    )
    levels = F.transform(
        "values",
        lambda v, i: F.struct(
            i.alias("level"), _as_double(v).alias("value"), _as_int(F.get("flags", i)).alias("qc"),
            _as_double(F.get("pressures", i)).alias("pressure"),
        ),
    )
    rows = one.select("profile_id", "measure", "unit", F.inline(levels))
    return rows.filter("value is not null or qc is not null").select(
        "profile_id", "level", "measure", "value", "qc", "unit", "pressure"
    )

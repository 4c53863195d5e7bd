"""Granule catalog and collection metadata.

Catalog search results arrive as nested records whose numbers are strings.
They are read with an explicit schema, reduced to one record per granule (the
latest update wins), typed, and stored. Records whose start time cannot be
read are set aside with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarframe.functions.values import pad_version, parse_decimal, parse_iso_time, strip_text

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("producer_granule_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("data_center", T.StringType()),
        T.StructField("collection_concept_id", T.StringType()),
        T.StructField("coordinate_system", T.StringType()),
        T.StructField("original_format", T.StringType()),
        T.StructField("time_start", T.StringType()),
        T.StructField("time_end", T.StringType()),
        T.StructField("updated", T.StringType()),
        T.StructField("granule_size", T.StringType()),
        T.StructField("browse_flag", T.BooleanType()),
        T.StructField("online_access_flag", T.BooleanType()),
        T.StructField("polygons", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField(
            "orbit",
            T.StructType(
                [
                    T.StructField(n, T.StringType())
                    for n in ("ascending_crossing", "start_lat", "start_direction", "end_lat", "end_direction")
                ]
            ),
        ),
        T.StructField(
            "orbit_calculated_spatial_domains",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(n, T.StringType())
                        for n in ("equator_crossing_date_time", "equator_crossing_longitude", "orbit_number")
                    ]
                )
            ),
        ),
        T.StructField(
            "links",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("rel", T.StringType()),
                        T.StructField("type", T.StringType()),
                        T.StructField("hreflang", T.StringType()),
                        T.StructField("href", T.StringType()),
                        T.StructField("inherited", T.BooleanType()),
                        T.StructField("length", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("version_id", T.StringType()),
        T.StructField("time_start", T.StringType()),
        T.StructField("coordinate_system", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("orbit_parameters", T.MapType(T.StringType(), T.StringType())),
    ]
)

GRANULE_COLUMNS = (
    "granule_id",
    "concept_id",
    "collection_id",
    "time_start",
    "time_end",
    "updated",
    "size_mb",
    "min_lat",
    "max_lat",
    "n_links",
)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Stored catalog records (Parquet) with the explicit nested schema."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Catalog pages saved as JSON feeds (``feed.entry[]``) as flat records."""
    feed = T.StructType([T.StructField("feed", T.StructType([T.StructField("entry", T.ArrayType(CATALOG_SCHEMA))]))])
    pages = spark.read.schema(feed).option("multiLine", True).json(path)
    return pages.select(F.explode("feed.entry").alias("e")).select("e.*")


def latest_records(records: DataFrame) -> DataFrame:
    """One record per granule name: the greatest ``updated``, ties to the greatest ``id``.

    An aggregation (``max_by``) rather than a window, so Spark combines
    partially on the map side and never sorts a whole granule group.
    """
    cols = records.columns
    ranked = records.withColumn("_order", F.struct(parse_iso_time("updated").alias("u"), F.col("id").alias("i")))
    best = ranked.groupBy("producer_granule_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("_order")).alias("r")
    )
    return best.select("r.*")


def footprint_rings(polygons: str = "polygons") -> F.Column:
    """Footprint rings as ARRAY<ARRAY<STRUCT<x lon, y lat>>>.

    Each ring is a string of space-separated ``lat lon`` pairs (latitude
    first); every string is split once.
    """
    tokens = f"transform(flatten(coalesce({polygons}, array())), s_ -> split(trim(s_), '\\\\s+'))"
    return F.expr(
        f"""transform({tokens}, t_ ->
              CASE WHEN size(t_) >= 2 THEN
                transform(sequence(0, cast(size(t_) / 2 as int) - 1), k_ ->
                  named_struct('x', try_cast(t_[2 * k_ + 1] as double), 'y', try_cast(t_[2 * k_] as double)))
              ELSE array() END)"""
    )


def _footprint_lats(polygons: str = "polygons") -> F.Column:
    return F.expr(
        f"""flatten(transform(flatten(coalesce({polygons}, array())), s_ ->
              transform(filter(split(trim(s_), '\\\\s+'), (v_, k_) -> k_ % 2 = 0), v_ -> try_cast(v_ as double))))"""
    )


def type_records(records: DataFrame) -> DataFrame:
    """Typed granule columns from raw records (no de-duplication)."""
    lats = _footprint_lats()
    return records.select(
        F.col("producer_granule_id").alias("granule_id"),
        F.col("id").alias("concept_id"),
        F.col("collection_concept_id").alias("collection_id"),
        parse_iso_time("time_start").alias("time_start"),
        parse_iso_time("time_end").alias("time_end"),
        parse_iso_time("updated").alias("updated"),
        parse_decimal("granule_size").alias("size_mb"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
        F.size("links").cast("int").alias("n_links"),
    )


def ingest_granule_catalog(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed granule table (one row per granule at its latest update) and rejects.

    Records whose ``time_start`` is not a readable ISO time go to the rejects
    frame with a reason; the latest update is chosen among the others.
    """
    checked = records.withColumn("_t0", parse_iso_time("time_start"))
    rejects = checked.filter(F.col("_t0").isNull()).select(
        F.col("producer_granule_id").alias("granule_id"),
        F.col("id").alias("concept_id"),
        F.col("time_start").alias("raw_time_start"),
        F.lit("time_start is not an ISO-8601 time").alias("reason"),
    ).dropDuplicates()
    good = checked.filter(F.col("_t0").isNotNull()).drop("_t0")
    granules = type_records(latest_records(good))
    return granules, rejects


def upsert_granules(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge typed batch rows into a stored typed table by ``granule_id``.

    A stored row is replaced only by a batch row with a later ``updated``
    (ties: the greater concept id), so re-running the same batch changes
    nothing and batch order does not matter.
    """
    both = stored.select(*GRANULE_COLUMNS).unionByName(batch.select(*GRANULE_COLUMNS))
    best = both.groupBy("granule_id").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in GRANULE_COLUMNS]),
            F.struct(F.col("updated"), F.col("concept_id")),
        ).alias("r")
    )
    return best.select("r.*")


def read_collections(raw: DataFrame) -> DataFrame:
    """Collection metadata as a typed table, one row per concept id."""
    return raw.dropDuplicates(["id"]).select(
        F.col("id").alias("concept_id"),
        F.upper(strip_text("short_name")).alias("product"),
        pad_version("version_id").alias("version"),
        F.col("title"),
        parse_iso_time("time_start").alias("time_start"),
        F.col("coordinate_system"),
        F.col("summary"),
        F.col("orbit_parameters"),
    )


def latest_versions(collections_raw: DataFrame) -> DataFrame:
    """Greatest zero-padded version per product and the number of versions."""
    c = collections_raw.select(
        F.upper(strip_text("short_name")).alias("product"),
        pad_version("version_id").alias("version"),
    ).distinct()
    return c.groupBy("product").agg(
        F.max("version").alias("latest_version"),
        F.count_distinct("version").cast("int").alias("n_versions"),
    )

"""Structured Streaming jobs over arriving measurement and profile files.

All three jobs read a folder (or glob) of arriving Parquet files with a fixed
schema, keep their progress in a checkpoint folder and can be stopped and
restarted at any point:

* ``incremental_subset`` clips arriving measurements of the matched granules
  to an area and time range and appends each measurement once to a Parquet
  sink (the file sink's commit log makes the output exactly-once).
* ``stream_track_raster`` keeps the half-degree height raster up to date.
  Measurements repeated across files are dropped by streaming
  de-duplication; late rows are accepted (no watermark). Each micro-batch
  writes only the cells it changed (their running totals) into its own batch
  folder, which a replayed batch overwrites; readers take each cell's row
  from the latest batch.
* ``stream_profile_ingest`` flattens arriving ocean profiles, each profile
  once, writing levels and rejects per micro-batch into batch folders that a
  replayed batch overwrites (so a retry never duplicates rows).

De-duplication state lives in the state store (RocksDB when configured, see
``polarframe.session.RECOMMENDED_CONF``), partitioned by the key hash, so it
spreads over the cluster rather than one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarframe.functions.values import MEASUREMENT_KEY, is_number, is_valid_height, mission_time
from polarframe.operators import catalog as cat
from polarframe.operators.points import in_bbox, mission_seconds_range, time_range
from polarframe.session import materialize, run_dir
from polarframe.sources.catalog import CATALOG_SCHEMA
from polarframe.sources.profiles import LEVEL_COLUMNS, PROFILE_SCHEMA, checked_profiles, profile_levels

KEY = list(MEASUREMENT_KEY)

TRACK_POINT_SCHEMA = T.StructType(
    [
        T.StructField("granule_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("rgt", T.IntegerType()),
        T.StructField("cycle", T.IntegerType()),
        T.StructField("sc_orient", T.IntegerType()),
        T.StructField("beam", T.StringType()),
        T.StructField("grp", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("delta_time", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("signal_conf", T.ArrayType(T.IntegerType())),
    ]
)


def _file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- clipped subset


def incremental_subset(spark: SparkSession, source: str, hits: DataFrame, bbox, start, end, out: str,
                       checkpoint: str, files_per_batch: int | None = None, available_now: bool = True,
                       interval: str = "1 minute"):
    """Clip arriving measurements of the hit granules into a Parquet sink, each measurement once.

    ``hits`` (granule ids) is a static frame joined to the stream; it is
    bounded by the catalog, not by the measurements; a stored one has a known
    size, by which the planner chooses the join. Returns the started query, or
    waits for it when ``available_now``.
    """
    lo, hi = time_range(start, end)
    ids = hits.select("granule_id").distinct()
    s = _file_stream(spark, source, TRACK_POINT_SCHEMA, files_per_batch)
    s = s.filter(is_number("lon") & is_number("lat") & is_number("delta_time") & in_bbox("lon", "lat", bbox))
    s = s.filter(mission_seconds_range(start, end))
    s = s.join(ids, "granule_id", "left_semi")
    s = s.withColumn("ts", mission_time("delta_time")).filter(F.col("ts").between(lo, hi))
    s = s.withColumn("h", F.when(is_valid_height("h"), F.col("h")))
    s = s.dropDuplicates(KEY).select(*KEY, "rgt", "cycle", "ts", "lon", "lat", "h", "product")
    writer = (
        s.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("product", "cycle")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    q = writer.start()
    if available_now:
        _run(q)
    return q


SUBSET_SCHEMA = (
    "granule_id string, beam string, grp string, seq long, rgt int, ts timestamp_ntz, lon double, lat double, h double,"
    " product string, cycle int"
)
SUBSET_COLUMNS = ["granule_id", "beam", "grp", "seq", "rgt", "cycle", "ts", "lon", "lat", "h"]


def read_subset_sink(spark: SparkSession, out: str) -> DataFrame:
    # Before the first match the sink holds no file to take the schema from.
    return spark.read.schema(SUBSET_SCHEMA).parquet(out).select(*SUBSET_COLUMNS)


# ---------------------------------------------------------------- raster


def stream_track_raster(spark: SparkSession, source: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True, cell_size: float = 0.5,
                        interval: str = "1 minute"):
    """Keep the per (product, cycle, cell) mean height up to date as files arrive."""
    s = _file_stream(spark, source, TRACK_POINT_SCHEMA, files_per_batch)
    s = s.filter(is_number("lon") & is_number("lat") & is_valid_height("h"))
    s = s.select(*KEY, "product", "cycle", "lon", "lat", "h").dropDuplicates(KEY)
    cells = s.groupBy(
        "product", "cycle",
        F.floor(F.col("lon") / cell_size).alias("cx"),
        F.floor(F.col("lat") / cell_size).alias("cy"),
    ).agg(F.sum("h").alias("sum_h"), F.count(F.lit(1)).alias("n"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = (
        cells.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(emit)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    q = writer.start()
    if available_now:
        _run(q)
    return q


def read_raster(spark: SparkSession, out: str) -> DataFrame:
    """Current raster: for each cell, its running totals from the latest batch that changed it."""
    r = spark.read.parquet(out)
    latest = r.groupBy("product", "cycle", "cx", "cy").agg(
        F.max_by(F.struct("sum_h", "n"), F.col("batch")).alias("t")
    )
    return latest.select(
        "product", "cycle", "cx", "cy", (F.col("t.sum_h") / F.col("t.n")).alias("mean_h"), F.col("t.n").alias("n")
    )


# ---------------------------------------------------------------- profiles


def stream_profile_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True,
                          interval: str = "1 minute"):
    """Flatten arriving profiles, each profile id once, with rejects beside the levels."""
    s = _file_stream(spark, source, PROFILE_SCHEMA, files_per_batch).dropDuplicates(["_id"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        checked = checked_profiles(batch).persist()
        try:
            profile_levels(checked).write.mode("overwrite").parquet(f"{out}/levels/batch={batch_id}")
            checked.filter(F.col("reason").isNotNull()).select("profile_id", "reason").write.mode(
                "overwrite"
            ).parquet(f"{out}/rejects/batch={batch_id}")
        finally:
            checked.unpersist()

    writer = s.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    q = writer.start()
    if available_now:
        _run(q)
    return q


def read_profile_levels(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/levels").select(*LEVEL_COLUMNS)


def read_profile_rejects(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/rejects").select("profile_id", "reason")


# ---------------------------------------------------------------- scheduled jobs


def _source(data_dir: str, name: str) -> str:
    """Glob of a stored table's files, usable as a file-stream source."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def incremental_subset_job(spark: SparkSession, d: str) -> DataFrame:
    from polarframe.plans.jobs import ORDER_BOX, ORDER_END, ORDER_PRODUCT, ORDER_RELEASE, ORDER_START

    work = run_dir(spark, "incremental_subset")
    catalog = spark.read.schema(CATALOG_SCHEMA).parquet(f"{d.rstrip('/')}/granule_catalog.parquet")
    # The hit list is fixed for the run: store it once, then size and broadcast it from storage.
    hits = materialize(
        cat.search_granules(catalog, ORDER_BOX, ORDER_START, ORDER_END, product=ORDER_PRODUCT,
                            release=ORDER_RELEASE).select("granule_id"),
        f"{work}/hits",
    )
    incremental_subset(spark, _source(d, "track_points"), hits, ORDER_BOX, ORDER_START, ORDER_END,
                       f"{work}/out", f"{work}/checkpoint")
    return read_subset_sink(spark, f"{work}/out")


def stream_track_raster_job(spark: SparkSession, d: str) -> DataFrame:
    work = run_dir(spark, "stream_track_raster")
    stream_track_raster(spark, _source(d, "track_points"), f"{work}/out", f"{work}/checkpoint")
    return read_raster(spark, f"{work}/out")


def stream_profile_ingest_job(spark: SparkSession, d: str) -> DataFrame:
    work = run_dir(spark, "stream_profile_ingest")
    stream_profile_ingest(spark, _source(d, "float_profiles"), f"{work}/out", f"{work}/checkpoint")
    return read_profile_levels(spark, f"{work}/out")

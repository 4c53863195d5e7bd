"""File listings of delivered subsets and their manifest.

A listing has one row per file: ``file_path, order_id, bytes, modified_at,
status``. ``list_files`` builds one from storage with Spark's binary-file
source without reading file contents; stored listings are read as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarframe.functions.names import base_name, strip_processed

GRANULE_PREFIX = r"^ATL[0-9]{2}"


def list_files(spark: SparkSession, path: str, recursive: bool = True, pattern: str | None = None) -> DataFrame:
    """Files under a path as a listing (contents are never loaded)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(path).select("path", "length", "modificationTime")
    return files.select(
        F.regexp_replace("path", "^file:", "").alias("file_path"),
        F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).alias("order_id"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.lit(None).cast("string").alias("status"),
    )


def with_granule_names(listing: DataFrame) -> DataFrame:
    """Adds ``name`` (last component, 'processed_' removed) and ``product`` (or null)."""
    name = strip_processed(base_name("file_path"))
    prod = F.regexp_extract(name, GRANULE_PREFIX, 0)
    return listing.withColumns({"name": name, "product": F.when(prod != "", prod)})


def file_manifest(listing: DataFrame) -> DataFrame:
    """One row per file with product, version and an error for non-granule files or mixed orders.

    Raises when the listing holds no files (checked with a one-row probe).
    """
    files = with_granule_names(listing.dropDuplicates(["file_path"]))
    if files.limit(1).count() == 0:
        raise FileNotFoundError("the source holds no files")
    version = F.regexp_extract("name", r"_([0-9]{3})_[0-9]{2}\.h5$", 1)
    files = files.withColumn("version", F.when(version != "", version))
    per_order = files.filter(F.col("product").isNotNull()).groupBy("order_id").agg(
        F.count_distinct("product").alias("_np")
    )
    out = files.join(per_order, "order_id", "left")
    error = F.when(F.col("product").isNull(), "not a granule").when(F.col("_np") > 1, "mixed products")
    return out.select("file_path", "order_id", "bytes", "product", "version", error.alias("error"))


def order_delivery_status(listing: DataFrame) -> DataFrame:
    """Per order: delivered granule files by status, bytes and distinct granules."""
    files = with_granule_names(listing.dropDuplicates(["file_path"])).filter(F.col("product").isNotNull())

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return files.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        n(F.col("status") == "complete").alias("n_complete"),
        n(F.col("status") == "partial").alias("n_partial"),
        n(F.col("status") == "failed").alias("n_failed"),
        n(F.col("status").isNull()).alias("n_no_status"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.count_distinct("name").alias("n_granules"),
    )


def pending_granules(hits: DataFrame, listing: DataFrame) -> DataFrame:
    """Hits not yet delivered as a complete file, with the number of delivery attempts."""
    files = with_granule_names(listing.dropDuplicates(["file_path"]))
    done = files.filter(F.col("status") == "complete").select(F.col("name").alias("granule_id")).distinct()
    attempts = files.groupBy(F.col("name").alias("granule_id")).agg(F.count_distinct("file_path").alias("n_attempts"))
    todo = hits.select("granule_id").distinct().join(done, "granule_id", "left_anti")
    return todo.join(attempts, "granule_id", "left").select(
        "granule_id", F.coalesce(F.col("n_attempts"), F.lit(0)).cast("bigint").alias("n_attempts")
    )

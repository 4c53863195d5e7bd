"""A granule table that takes batches of newer records without being rewritten.

Granules are dealt by a hash of their id into a fixed number of buckets. A
batch rewrites only the buckets in which it changes a granule, each into a new
folder; the small table ``versions`` then names the folder that holds each
bucket now. It is written last and in one file, so readers see all of a batch
or nothing of it, and a run that is broken off leaves the store as it was.

One batch may be merged at a time. Folders that are no longer current stay
until their owner deletes them; readers that started earlier may still need them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarframe.session import materialize, run_dir
from polarframe.sources.catalog import GRANULE_COLUMNS, upsert_granules
from polarframe.sources.sinks import path_has_data

VERSIONS = "version int, bucket int, folder string"


def current_buckets(spark: SparkSession, path: str) -> dict[int, str | None]:
    """The folder of every bucket, None for an empty one; no entry at all for a new store."""
    if not path_has_data(spark, f"{path}/versions"):
        return {}
    versions = spark.read.schema(VERSIONS).parquet(f"{path}/versions")
    newest = versions.groupBy("bucket").agg(F.max_by("folder", "version").alias("folder"))
    return {r["bucket"]: r["folder"] for r in newest.collect()}


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("granule_id"), F.lit(buckets)).cast("int")


def _read(spark: SparkSession, path: str, folders: dict[int, str | None], schema) -> DataFrame:
    """Rows of the given buckets; the others are not even listed."""
    files = [f"{path}/{folder}/bucket={bucket}" for bucket, folder in sorted(folders.items()) if folder]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def merge_into_store(batch: DataFrame, path: str, buckets: int = 64) -> list[int]:
    """Merge typed granule rows into the store at ``path``; returns the buckets that were rewritten.

    A stored granule gives way only to a later update (ties: the greater
    concept id), so merging a batch again rewrites nothing. ``buckets`` counts
    for a new store only. The batch may repeat granules.
    """
    spark = batch.sparkSession
    known = current_buckets(spark, path)
    buckets = len(known) or buckets
    version_of = lambda side: F.struct(f"{side}.updated", f"{side}.concept_id")
    batch = materialize(batch.select(*GRANULE_COLUMNS, _bucket(buckets).alias("bucket")), run_dir(spark, "catalog-batch"))
    schema = batch.select(*GRANULE_COLUMNS).schema
    # At most one number for each bucket comes back, however large the batch is.
    touched = {r["bucket"] for r in batch.select("bucket").distinct().collect()}
    stored = _read(spark, path, {b: known.get(b) for b in touched}, schema)
    same = F.col("new.granule_id").eqNullSafe(F.col("old.granule_id"))
    older = same & (version_of("old") >= version_of("new"))
    news = batch.alias("new").join(stored.alias("old"), older, "left_anti")
    changed = sorted(r["bucket"] for r in news.select("bucket").distinct().collect())
    if known and not changed:
        return []
    folder = f"rows-{uuid.uuid4().hex}"
    if changed:
        merged = upsert_granules(_read(spark, path, {b: known.get(b) for b in changed}, schema), batch.filter(F.col("bucket").isin(changed)))
        # Adaptive execution joins small buckets into one task and splits large ones.
        merged.withColumn("bucket", _bucket(buckets)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/{folder}")
    now = {**dict.fromkeys(range(buckets)), **known, **dict.fromkeys(changed, folder)}
    _append_versions(spark, path, now)
    return changed


def _append_versions(spark: SparkSession, path: str, folders: dict[int, str | None]) -> None:
    version = 0
    if path_has_data(spark, f"{path}/versions"):
        version = spark.read.schema(VERSIONS).parquet(f"{path}/versions").agg(F.max("version")).first()[0] + 1
    rows = [(version, bucket, folder) for bucket, folder in folders.items()]
    spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def read_store(spark: SparkSession, path: str, schema, granule_ids: list[str] | None = None) -> DataFrame:
    """The stored granules; with ``granule_ids`` only their buckets are read."""
    folders = current_buckets(spark, path)
    if granule_ids is None or not folders:
        return _read(spark, path, folders, schema)
    ids = spark.createDataFrame([(i,) for i in granule_ids], "granule_id string")
    wanted = {r[0] for r in ids.select(_bucket(len(folders))).distinct().collect()}
    return _read(spark, path, {b: folders[b] for b in wanted}, schema).filter(F.col("granule_id").isin(granule_ids))

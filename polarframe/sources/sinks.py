"""Stores for measurement subsets and CSV exports.

Measurements are stored as Parquet partitioned by product and cycle, sorted
inside each file by granule, beam and position so readers get good row-group
statistics. Appends never rewrite a partition: a (product, cycle) folder holds
many granules, so replacing one partition would delete its neighbours. Stores
that grow by subsets have a folder for each call above these, so the report on
a call reads what that call wrote and nothing else.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarframe.functions.values import MEASUREMENT_KEY

KEY = list(MEASUREMENT_KEY)
BATCH_COLUMN = "write_batch"


def path_has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Success markers are optional; what counts is whether the folder holds any data.
    return fs.exists(hpath) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hpath))


STORE_ORDER = ("product", "cycle", *KEY)


def range_partitioned(rows: DataFrame) -> DataFrame:
    """Range partitioning on (product, cycle, measurement key).

    It splits even the largest granule over many tasks and gives each task a
    contiguous run of keys (few files per task). A de-duplication on these
    columns placed after it needs no shuffle of its own.
    """
    return rows.repartitionByRange(*STORE_ORDER)


def write_measurements(rows: DataFrame, path: str, mode: str = "append", partitioned: bool = False,
                       folders: tuple[str, ...] = ("product", "cycle")) -> None:
    """Write rows partitioned by ``folders``, each file sorted by measurement key.

    ``partitioned`` tells that ``rows`` already come range partitioned by
    ``range_partitioned`` (for example with a de-duplication in between).
    """
    rows = rows if partitioned else range_partitioned(rows)
    (
        rows.sortWithinPartitions(*STORE_ORDER)
        .write.mode(mode)
        # Overwrite always means the whole target: a (product, cycle) folder holds
        # many granules, so replacing only touched partitions would mix old and new.
        .option("partitionOverwriteMode", "static")
        .partitionBy(*folders)
        .parquet(path)
    )


def write_subset(spark: SparkSession, points: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Store measurements, skipping granules already stored unless ``overwrite``.

    Returns one row per granule written in this call (product, cycle,
    distinct measurements), read back from exactly what was committed.
    """
    rows = points.dropDuplicates(KEY)
    if not overwrite and path_has_data(spark, path):
        stored = spark.read.parquet(path).select("granule_id").distinct()
        rows = rows.join(stored, "granule_id", "left_anti")
    # The leading letter keeps readers from taking the name for a number.
    batch = f"b{uuid.uuid4().hex}"
    rows = rows.withColumn(BATCH_COLUMN, F.lit(batch))
    write_measurements(rows, path, "overwrite" if overwrite else "append", folders=(BATCH_COLUMN, "product", "cycle"))
    added = f"{path}/{BATCH_COLUMN}={batch}"
    # A call that finds nothing new writes no folder.
    written = (
        spark.read.schema(rows.schema).option("basePath", path).parquet(added)
        if path_has_data(spark, added) else spark.createDataFrame([], rows.schema)
    )
    return written.groupBy("granule_id", "product", "cycle").agg(F.count(F.lit(1)).alias("n_rows"))


def read_measurements(spark: SparkSession, path: str, columns=None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*(columns or [c for c in df.columns if c != BATCH_COLUMN]))


CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV files with one header line, ISO times without zone and empty fields for nulls."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("timestampNTZFormat", CSV_TIME_FORMAT)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``export_csv`` back with its schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampNTZFormat", CSV_TIME_FORMAT)
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )

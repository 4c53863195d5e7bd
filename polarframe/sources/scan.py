"""Bulk ingest of granule files into the per-file, per-variable chunk table.

Granule files are opened on the executors (``mapInPandas`` over a table of
file paths, spread by path), one file at a time per task. Every wanted
variable is cut along its first axis into chunks of at most ``chunk_rows``
rows and emitted as rows of the chunk table, so no task ever holds more than
one variable of one file, and no file passes through the driver. Everything
after this step (assembly into measurement rows, grids or point-by-cycle
tables) is Spark work on the chunk table.

Two openers are provided: NumPy archives (``.npz`` holding one array per
variable path plus ``<path>.__dims__`` and ``<path>.__attrs__`` entries) and
HDF5 files through ``h5py`` when that package is installed.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARRAY_SCHEMA = T.StructType(
    [
        T.StructField("granule_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("dims", T.ArrayType(T.StringType())),
        T.StructField("shape", T.ArrayType(T.LongType())),
        T.StructField("offset", T.LongType()),
        T.StructField("values_f", T.ArrayType(T.DoubleType())),
        T.StructField("values_i", T.ArrayType(T.LongType())),
        T.StructField("values_s", T.ArrayType(T.StringType())),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    ]
)

DIMS_SUFFIX = ".__dims__"
ATTRS_SUFFIX = ".__attrs__"


def _npz_variables(path: str) -> Iterator[tuple[str, np.ndarray, list[str], dict[str, str]]]:
    with np.load(path, allow_pickle=False) as z:
        names = [k for k in z.files if not k.endswith((DIMS_SUFFIX, ATTRS_SUFFIX))]
        for name in sorted(names):
            dims = [str(d) for d in z[name + DIMS_SUFFIX]] if name + DIMS_SUFFIX in z.files else []
            attrs = json.loads(str(z[name + ATTRS_SUFFIX])) if name + ATTRS_SUFFIX in z.files else {}
            yield name, z[name], dims, attrs


def _h5_variables(path: str) -> Iterator[tuple[str, np.ndarray, list[str], dict[str, str]]]:
    import h5py

    found: list[str] = []
    with h5py.File(path, "r") as f:
        f.visititems(lambda name, obj: found.append(name) if isinstance(obj, h5py.Dataset) else None)
        for name in sorted(found):
            ds = f[name]
            dims = [d.label or f"dim{i}" for i, d in enumerate(ds.dims)]
            attrs = {k: str(v) for k, v in ds.attrs.items()}
            data = ds[()]
            if data.dtype.kind in "SO":
                data = np.char.decode(data.astype("S"), "utf-8", "replace") if data.dtype.kind == "S" else data.astype(str)
            yield name, np.asarray(data), dims, attrs


OPENERS = {"npz": _npz_variables, "h5": _h5_variables}


def _wanted(path: str, wanted: Sequence[str] | None) -> bool:
    if not wanted:
        return True
    return any(path == w or path.startswith(w.rstrip("/") + "/") for w in wanted)


def _chunks(granule_id, source, name, data, dims, attrs, chunk_rows) -> Iterator[dict]:
    arr = np.asarray(data)
    shape = [int(s) for s in arr.shape] or [1]
    flat_rows = arr.reshape(shape[0], -1) if arr.ndim > 0 else arr.reshape(1, 1)
    kind = arr.dtype.kind
    for start in range(0, shape[0], chunk_rows):
        block = flat_rows[start:start + chunk_rows].reshape(-1)
        row = {
            "granule_id": granule_id, "source_file": source, "path": name, "dims": dims or ["scalar"],
            "shape": shape, "offset": start, "values_f": None, "values_i": None, "values_s": None,
            "attrs": attrs or None,
        }
        if kind == "f":
            row["values_f"] = block.astype(np.float64).tolist()
        elif kind in "iub":
            row["values_i"] = block.astype(np.int64).tolist()
        else:
            row["values_s"] = [str(v) for v in block]
        yield row


def scan_arrays(files: DataFrame, wanted: Sequence[str] | None = None, opener: str = "npz",
                chunk_rows: int = 2000, path_col: str = "path") -> DataFrame:
    """Chunk table of the wanted variables of every file listed in ``files``.

    ``wanted`` lists variable paths or group prefixes (all when empty).
    ``granule_id`` is the file name, ``source_file`` the full path.
    """
    if opener not in OPENERS:
        raise ValueError(f"unknown opener {opener!r}")
    read = OPENERS[opener]
    wanted = list(wanted or [])
    listing = files.select(F.regexp_replace(F.col(path_col), "^file:", "").alias("path")).distinct()
    spread = listing.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism), "path")

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source in batch["path"]:
                granule = os.path.basename(source)
                for name, data, dims, attrs in read(source):
                    if not _wanted(name, wanted):
                        continue
                    rows = list(_chunks(granule, source, name, data, dims, attrs, chunk_rows))
                    if rows:
                        yield pd.DataFrame(rows, columns=ARRAY_SCHEMA.fieldNames())

    return spread.mapInPandas(per_partition, schema=ARRAY_SCHEMA)

"""Variables of any number of axes against plain index arithmetic. Small arrays are made up for the tests."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from polarframe.sources import blocks

SCHEMA = """granule_id string, source_file string, path string, dims array<string>, shape array<bigint>, offset bigint,
            values_f array<double>, values_i array<bigint>, values_s array<string>, attrs map<string,string>"""


def expected_rows(chunks):
    """Every element of every distinct numeric chunk, by unravelling its index."""
    stored, known = {}, {}
    for c in chunks:
        raw = c["values_f"] if c["values_f"] is not None else c["values_i"]
        if raw is None:
            continue
        try:
            fill = float(dict(c["attrs"] or {}).get("_FillValue"))
        except (TypeError, ValueError):
            fill = None
        inner = math.prod(c["shape"][1:])
        known[c["granule_id"], c["path"]] = c["dims"], c["shape"]
        own = stored.setdefault((c["granule_id"], c["path"]), {})
        for i, v in enumerate(raw):
            bad = v is None or math.isnan(v) or abs(v) >= 1e38 or v == fill
            own[c["offset"] * inner + i] = None if bad else float(v)

    def coordinate(granule, path, dim, index):
        group = path.split("/")[:-1]
        while True:
            line = granule, "/".join([*group, dim])
            if line in known and len(known[line][1]) == 1:
                return stored[line].get(index)
            if not group:
                return None
            group.pop()

    for (granule, path), values in stored.items():
        dims, shape = known[granule, path]
        for position, value in values.items():
            places, left = [], position
            for size in reversed(shape[1:]):
                left, place = divmod(left, size)
                places.insert(0, place)
            places.insert(0, left)
            coords = [coordinate(granule, path, d, i) for d, i in zip(dims[:3], places)]
            yield (granule, path, position, *coords, *[None] * (3 - len(coords)), value)


def test_further_products_match(spark, sf001):
    """Three axes, grids in short chunks, and repeat tracks longer than a chunk."""
    want = set(expected_rows(pq.read_table(f"{sf001}/product_arrays.parquet").to_pylist()))
    found = [tuple(r) for r in blocks.load_all_variables(spark.read.parquet(f"{sf001}/product_arrays.parquet")).collect()]
    assert len(found) == len(want) and set(found) == want and any(r[5] is not None for r in found)


def chunk(path, dims, shape, offset, values, fill=None):
    return ("g", "f", path, dims, shape, offset, values, None, None, {"_FillValue": fill} if fill else None)


@pytest.mark.parametrize("block", [2000, 4])
def test_odd_chunks(spark, monkeypatch, block):
    """Chunks across block borders, a missing one, short and repeated ones, coordinates further up or absent."""
    monkeypatch.setattr(blocks, "BLOCK", block)
    count = lambda n, start=0: [float(i) for i in range(start, start + n)]
    rows = [
        chunk("a/b/v", ["t", "y", "x", "w"], [7, 2, 3, 2], 0, count(36), "5"),
        chunk("a/b/v", ["t", "y", "x", "w"], [7, 2, 3, 2], 3, count(47, 100)),
        chunk("a/b/v", ["t", "y", "x", "w"], [7, 2, 3, 2], 3, count(47, 100)),
        chunk("t", ["t"], [7], 0, count(3, 50)), chunk("t", ["t"], [7], 5, [math.nan, 3e38]),
        chunk("a/y", ["y"], [2], 0, [8.0, 9.0], "not a number"), chunk("y", ["y"], [2], 0, [0.0, 0.0]),
        chunk("a/b/x", ["y", "x"], [1, 1], 0, [1.0]), chunk("empty", ["t"], [0], 0, []), chunk("other", ["none"], [2], 0, [None, -0.5]),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    want = set(expected_rows([r.asDict() for r in table.collect()]))
    found = [tuple(r) for r in blocks.load_all_variables(table).collect()]
    assert len(found) == len(want) and set(found) == want

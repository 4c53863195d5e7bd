"""Variables of any product, group and number of axes, cut into aligned blocks.

Stored chunks start where the file's writer chose. Here each is cut at the same
positions of its first axis, so that variables, and the coordinates beside
them, meet in joins on ``(granule, path, block)``. Whole arrays move through a
shuffle, and only once; elements become rows at the very end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarframe.functions.values import FILL_MAGNITUDE

# First-axis positions of a block; chunks are rarely longer.
BLOCK = 2000
MAX_AXES = 3


def _product(sizes: str) -> str:
    return f"aggregate({sizes}, 1L, (n_, s_) -> n_ * s_)"


def raw_numbers() -> Column:
    """A chunk's floats or integers as doubles, as stored; null for text."""
    return F.coalesce(F.col("values_f"), F.transform("values_i", lambda v: v.cast("double")))


def cut_blocks(chunks: DataFrame, rows: str | None = None) -> DataFrame:
    """Chunks with ``offset``, ``shape`` and ``raw`` numbers, cut where blocks of ``rows`` first-axis positions end.

    In place of ``offset`` and ``raw`` each piece has its ``block``, its first
    position ``start`` and its ``values``. Copies of a chunk give copies of its pieces.
    """
    rows = rows or str(BLOCK)
    kept = [c for c in chunks.columns if c not in ("offset", "raw")]
    chunks = chunks.filter("size(raw) > 0").withColumns({"_inner": F.expr(f"greatest({_product('slice(shape, 2, 99)')}, 1)"), "_rows": F.expr(rows)})
    chunks = chunks.withColumn("_stop", F.expr("offset + ceil(size(raw) / _inner)"))
    cut = chunks.withColumn("block", F.explode(F.expr("sequence(offset div _rows, (_stop - 1) div _rows)")))
    cut = cut.withColumns({"start": F.expr("greatest(offset, block * _rows)"), "_end": F.expr("least(_stop, (block + 1) * _rows)")})
    part = F.expr(
        """CASE WHEN start = offset AND _end = _stop THEN raw
                ELSE slice(raw, CAST((start - offset) * _inner + 1 AS INT), CAST((_end - start) * _inner AS INT)) END"""
    )
    return cut.select(*kept, "block", "start", part.alias("values"))


def number_blocks(arrays: DataFrame) -> DataFrame:
    """Pieces of all numeric chunks: ``(granule_id, path, shape, block, start, values)``.

    Values are null where missing: null, NaN, of fill magnitude, or equal to the chunk's ``_FillValue``.
    """
    fill = F.try_element_at("attrs", F.lit("_FillValue")).try_cast("double")
    chunks = arrays.select("granule_id", "path", "offset", "shape", raw_numbers().alias("given"), fill.alias("fill"))
    clean = F.expr(f"transform(given, v_ -> CASE WHEN NOT isnan(v_) AND abs(v_) < {FILL_MAGNITUDE} AND NOT (v_ <=> fill) THEN v_ END)")
    return cut_blocks(chunks.select("granule_id", "path", "offset", "shape", clean.alias("raw")))


def whole_block(pieces: str, rows: str | None = None, inner: str = "1") -> Column:
    """The values of one ``block`` in order, from its pieces ``(start, values)``; null where none reaches.

    ``inner`` counts the values of a first-axis position.
    """
    rows = rows or str(BLOCK)
    at, start = f"(block * {rows} * {inner} + i_)", f"p_.start * {inner}"
    return F.expr(
        f"""CASE WHEN size({pieces}) = 1 AND {pieces}[0].start = block * {rows} THEN {pieces}[0].values
             ELSE transform(sequence(0L, {rows} * {inner} - 1), i_ -> get(transform(
               filter({pieces}, p_ -> {at} >= {start} AND {at} < {start} + size(p_.values)),
               p_ -> p_.values[CAST({at} - {start} AS INT)]), 0)) END"""
    )


def side_by_side(pieces: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per group and block, with a column of pieces for each of the named variables ``var``."""
    own = [F.collect_list(F.when(F.col("var") == n, F.struct("start", "values"))).alias(n) for n in names]
    return pieces.groupBy(*keys, "block").agg(*own)


def whole_lines(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-dimensional variables in full: ``(*keys, line)``."""
    lines = pieces.groupBy(*keys, "block").agg(F.collect_list(F.struct("start", "values")).alias("pieces"))
    return joined_lines(lines.select(*keys, "block", whole_block("pieces").alias("line")), keys)


def joined_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Blocks ``line`` of one-dimensional variables put end to end."""
    padded = F.expr(f"concat(line, array_repeat(CAST(NULL AS DOUBLE), {BLOCK} - size(line)))")
    whole = lines.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("block", padded.alias("line")))).alias("lines"))
    return whole.select(*keys, F.flatten("lines.line").alias("line"))


def coordinate_paths(variables: DataFrame) -> DataFrame:
    """Rows ``(granule_id, path, axis, coordinate)``: where the coordinates of each of the first axes are.

    They are in the one-dimensional variable named like the axis, in the
    variable's group or the nearest one above it that has such a variable.
    Variables are ``(granule_id, path, dims, shape)``.
    """
    parts = F.split("path", "/")
    axes = variables.select("granule_id", "path", parts.alias("parts"), F.posexplode(F.slice("dims", 1, MAX_AXES)).alias("axis", "name"))
    levels = axes.withColumn("level", F.explode(F.sequence(F.lit(0), F.size("parts") - 1)))
    tried = levels.withColumn("coordinate", F.concat_ws("/", F.slice("parts", F.lit(1), F.col("level")), "name"))
    lines = variables.filter("size(shape) = 1").select("granule_id", F.col("path").alias("coordinate"))
    found = tried.join(lines, ["granule_id", "coordinate"])
    return found.groupBy("granule_id", "path", "axis").agg(F.max_by("coordinate", "level").alias("coordinate"))


def load_all_variables(arrays: DataFrame) -> DataFrame:
    """One row per stored number of every variable, with its place and coordinates.

    ``position`` counts row by row through the whole variable. Coordinates are
    null where an axis has none.
    """
    # Found over all files, not the first alone: products and releases differ in their variables.
    variables = arrays.filter("values_f is not null or values_i is not null").select("granule_id", "path", "dims", "shape")
    variables = variables.dropDuplicates(["granule_id", "path"])
    pieces = number_blocks(arrays)
    axes = coordinate_paths(variables)
    used = axes.select("granule_id", F.col("coordinate").alias("path")).distinct()
    lines = pieces.join(used, ["granule_id", "path"], "left_semi").groupBy("granule_id", F.col("path").alias("coordinate"), "block")
    lines = lines.agg(F.collect_list(F.struct("start", "values")).alias("pieces")).select("granule_id", "coordinate", "block", whole_block("pieces").alias("line"))
    # Inner axes are no longer than a chunk, which holds all of them for each place on the first.
    whole = joined_lines(lines, ["granule_id", "coordinate"])

    beside = variables.filter("size(shape) > 0 and shape[0] > 0").select(
        "granule_id", "path", F.explode(F.expr(f"sequence(0L, (shape[0] - 1) div {BLOCK})")).alias("block")
    )
    first = axes.filter("axis = 0").join(lines, ["granule_id", "coordinate"]).select("granule_id", "path", "block", F.col("line").alias("line_1"))
    beside = beside.join(first, ["granule_id", "path", "block"], "left")
    for axis in range(1, MAX_AXES):
        inner = axes.filter(F.col("axis") == axis).join(whole, ["granule_id", "coordinate"])
        beside = beside.join(inner.select("granule_id", "path", F.col("line").alias(f"line_{axis + 1}")), ["granule_id", "path"], "left")

    key = ["granule_id", "path", "block"]
    met = pieces.join(beside, key, "left").dropDuplicates([*key, "start"])
    steps = [F.expr(_product(f"slice(shape, {axis + 2}, 99)")).alias(f"step_{axis + 1}") for axis in range(MAX_AXES)]
    lines_of = [f"line_{axis + 1}" for axis in range(MAX_AXES)]
    cells = met.select(*key, "start", *lines_of, *steps, F.posexplode("values").alias("at", "value"))
    places = (
        f"start - block * {BLOCK} + at div greatest(step_1, 1)", "at % greatest(step_1, 1) div greatest(step_2, 1)", "at % greatest(step_2, 1) div greatest(step_3, 1)"
    )
    coordinates = [F.expr(f"get({line}, CAST({place} AS INT))").alias(f"coord_{n}") for n, (line, place) in enumerate(zip(lines_of, places, strict=True), 1)]
    return cells.select("granule_id", "path", F.expr("start * step_1 + at").alias("position"), *coordinates, "value")

"""Runs of lines that repeat earlier ones, found by names for runs of line ids.

A document is the sequence of its lines that are not blank. A run is worth
deleting when it has ``min_lines`` lines, or one line of at least ``MIN_WORDS``
words, as a passage stored without line breaks has. Prefix doubling names the
runs of ``min_lines`` lines: a run of 2n lines is named by the names of its two
halves, so equal names mean equal runs. Of all places with the same name the
first, by document and line, stays, and the run at every later one is deleted.
Every longer repeated run consists of such runs, so overlapping ones add up to
the maximal ones.

Names are 64-bit hashes, so doubling needs no exchange between tasks; only
equal names are brought together across the cluster. Null texts count as empty and stay
null. A row that is repeated as a whole counts as one document. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarframe.session import materialize, read_table, run_dir

MIN_LINES = 2
# A line with so many words is a run of its own.
MIN_WORDS = 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def text_lines(text: str) -> tuple[list[str], list[int]]:
    """All lines, and the places of those that are not blank."""
    lines = text.split("\n")
    return lines, [at for at, line in enumerate(lines) if line.strip()]


def run_names(ids: np.ndarray, length: int) -> np.ndarray:
    """Name of the run of ``length`` lines from each line on, by prefix doubling."""
    names, reached = ids, 1
    while reached < length and len(names):
        step = min(reached, length - reached)
        first, second = names[: max(0, len(names) - step)], names[step:]
        names = (first ^ (first >> np.uint64(31))) * MIX + (second ^ (second >> np.uint64(29)))
        reached += step
    return names


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = MIN_LINES) -> DataFrame:
    """Rows ``(key, starts)``: per document the line ``at`` which each repeated run starts, and its number of ``lines``."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, names, sizes = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                lines, filled = text_lines(text or "")
                ids = np.array([xxhash.xxh3_64_intdigest(lines[at].strip()) for at in filled], np.uint64)
                named = run_names(ids, min_lines)
                long = np.array([at for at, place in enumerate(filled) if len(lines[place].split()) >= MIN_WORDS], np.int32)
                rows.append(np.full(len(named) + len(long), row))
                places.append(np.concatenate([np.arange(len(named), dtype=np.int32), long]))
                names.append(np.concatenate([named, ids[long]]).view(np.int64))
                sizes.append(np.repeat(np.array([min_lines, 1], np.int32), [len(named), len(long)]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(names)), batch.column("key").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(places)), pa.array(np.concatenate(sizes))],
                    ["run", "key", "at", "lines"],
                )

    texts = _keyed(docs, id_col, text_col)
    key = texts.schema["key"].dataType.simpleString()
    runs = materialize(texts.mapInArrow(name, f"run long, key {key}, at int, lines int"), run_dir(docs.sparkSession, "line-runs"))
    place = F.struct("key", "at")
    intervals = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first <> last")
    later = runs.join(intervals.select("run", "first"), "run").filter(place != F.col("first"))
    return later.groupBy("key").agg(F.collect_set(F.struct("at", "lines")).alias("starts"))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(f"`{text_col}`")
    return docs.select(F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("version")).alias("key"), text.alias("text"))


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = MIN_LINES
) -> DataFrame:
    """Per row: the id, ``n_lines`` that are not blank, ``n_removed``, ``n_runs`` (maximal) and the ``text`` left."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, left = [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist(), strict=True):
                lines, filled = text_lines(text or "")
                gone = np.zeros(len(filled) + 1, bool)
                for start in starts or ():
                    gone[start["at"] : start["at"] + start["lines"]] = True
                counts.append((len(filled), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
                dropped = {filled[at] for at in np.flatnonzero(gone)}
                left.append("\n".join(line for at, line in enumerate(lines) if at not in dropped) if dropped else text)
            columns = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns, pa.array(left, pa.string())], ["key", "n_lines", "n_removed", "n_runs", "text"])

    texts = _keyed(docs, id_col, text_col)
    key = texts.schema["key"].dataType.simpleString()
    joined = texts.join(repeated_runs(docs, id_col, text_col, min_lines), "key", "left")
    result = joined.mapInArrow(cut, f"key {key}, n_lines long, n_removed long, n_runs long, text string")
    return result.select(F.col("key.id").alias(id_col), "n_lines", "n_removed", "n_runs", "text")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))

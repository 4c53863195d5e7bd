"""Removal of passages that occur more than once, found with a suffix array.

A byte is removed when a string of ``LENGTH`` bytes that covers it also starts
anywhere else, in the same document or another one; every copy goes.

A full suffix array holds one entry per byte. This one holds only suffixes at
anchors: in each stretch of ``SPAN`` neighbouring positions the one whose next
``GRAM`` bytes hash lowest. Every string of ``LENGTH`` bytes belongs to the
first such anchor inside it. Equal strings have theirs at the same place, so no
repeat is missed, and each string is compared at one anchor only. Anchors whose
leading bytes occur once in the corpus are dropped before any text moves.

The rest are range-partitioned by their leading bytes, with splitters that
Spark samples, and sorted inside each bucket by one key word after the other.
Neighbours with the same leading bytes are compared in place. A run of equal
suffixes may reach over a bucket's edge; such runs are compared across buckets
by a second shuffle of their strings' hashes. A passage that fills many buckets
is therefore never gathered in one task.

Strings are compared by 64-bit hashes. Null texts count as empty. A row that
is repeated as a whole is a second copy of its text. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarframe.session import materialize, read_table, run_dir

LENGTH = 400
GRAM = 100
SPAN = LENGTH - GRAM + 1
BEFORE = SPAN - 1
WIDTH = BEFORE + LENGTH
# Suffixes compared at once inside a bucket; longer runs go through the second shuffle.
CHUNK = 4096

_random = np.random.default_rng(7)
BYTE_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
# Positions that are hashed at once.
BLOCK = 1 << 15
POWERS = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(BLOCK + WIDTH, BASE))))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from every position on."""
    found = []
    for at in range(0, len(data) - size + 1, BLOCK):
        part = data[at : at + BLOCK + size - 1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[part] * POWERS[: len(part)])))
        # Shifted to one power, whatever the place in the block.
        found.append((sums[size:] - sums[:-size]) * POWERS[BLOCK - np.arange(len(part) - size + 1)])
    return _mixed(np.concatenate(found))


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    length = 1
    while length < size:
        step = min(length, size - length)
        values = np.minimum(values[: len(values) - step], values[step:])
        length += step
    return values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions and gram hashes of a text's anchors, and the first and last string that belong to each."""
    if len(text) < LENGTH:
        none = np.empty(0, np.int64)
        return none, none.astype(np.uint64), none, none
    hashes = gram_hashes(np.frombuffer(text, np.uint8), GRAM)
    lowest = _sliding_min(hashes, SPAN)
    # Only a position whose hash is the lowest of some stretch that contains it can be an anchor.
    edge = np.zeros(SPAN - 1, np.uint64)
    highest = ~_sliding_min(~np.concatenate((edge, lowest, edge)), SPAN)
    at = np.flatnonzero(highest == hashes)
    value = hashes[at]
    # A lower hash takes over as soon as a string reaches it, any other when the one before is left behind.
    first = np.append(0, np.where(value[1:] < value[:-1], at[1:] - SPAN + 1, at[:-1] + 1))
    last = np.minimum.accumulate(np.append(first[1:], len(lowest))[::-1])[::-1] - 1
    owner = first <= last
    return at[owner], value[owner], first[owner], last[owner]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary")
    return docs.select(F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("version")).alias("key"), text.alias("text"))


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in enumerate(batch.column("text")):
            at, hashes, first, last = anchors(text.as_py())
            if len(at):
                keys = batch.column("key").take(pa.array(np.full(len(at), row)))
                reach = [pa.array((at - end).astype(np.int16)) for end in (first, last)]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(at.astype(np.int32)), pa.array(hashes.view(np.int64)), *reach],
                    ["key", "at", "gram", "to_first", "to_last"],
                )


def _cut_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each repeated anchor: all strings that belong to it, cut in two at the anchor."""
    for batch in batches:
        for row, (text, places) in enumerate(zip(batch.column("text"), batch.column("places"), strict=True)):
            body = text.as_py()
            at, first = np.unique(places.values.field("at").to_numpy(), return_index=True)
            gram, to_first, to_last = (places.values.field(f).to_numpy()[first] for f in ("gram", "to_first", "to_last"))
            suffix = [body[p : p - back + LENGTH] for p, back in zip(at, to_last, strict=True)]
            before = [body[p - back : p] for p, back in zip(at, to_first, strict=True)]
            lead = np.array([int.from_bytes(s[:8], "big") >> 1 for s in suffix], np.int64)
            keys = batch.column("key").take(pa.array(np.full(len(at), row)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lead), pa.array(gram), pa.array(suffix, pa.binary()), pa.array(before, pa.binary()), keys, pa.array(at.astype(np.int32))],
                ["lead", "gram", "suffix", "before", "key", "at"],
            )


def string_hashes(suffixes: list[bytes], before: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strings of LENGTH bytes around each anchor, by start, and which of them belong to it."""
    padded = b"".join(b.rjust(BEFORE, b"\0") + s.ljust(LENGTH, b"\0") for b, s in zip(before, suffixes, strict=True))
    values = BYTE_VALUES[np.frombuffer(padded, np.uint8).reshape(-1, WIDTH)] * POWERS[:WIDTH]
    sums = np.zeros((len(suffixes), WIDTH + 1), np.uint64)
    np.cumsum(values, axis=1, out=sums[:, 1:])
    start = np.arange(SPAN)
    # The start takes part in the hash: a string meets only strings with their anchor at the same place.
    hashes = _mixed((sums[:, LENGTH:] - sums[:, :SPAN]) * POWERS[BEFORE - start] + start.astype(np.uint64) * MIX)
    first = BEFORE - np.array([len(b) for b in before])
    last = np.array([len(s) for s in suffixes]) - (LENGTH - BEFORE)
    return hashes, (start >= first[:, None]) & (start <= last[:, None])


def _repeated(hashes: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Which of the real strings occur more than once."""
    where = np.flatnonzero(real)
    values = hashes.ravel()[where]
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    found = np.zeros(hashes.size, bool)
    found[where[order[1:][same]]] = True
    found[where[order[:-1][same]]] = True
    return found.reshape(hashes.shape)


def _compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of one sorted bucket; strings of runs that may go on outside it keep their hash."""
    first, held = True, None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        gram = held.column("gram").to_numpy()
        if len(gram) < CHUNK or gram[0] == gram[-1]:
            continue
        cut = int(np.flatnonzero(gram != gram[-1])[-1]) + 1
        yield from _compare_runs(held.slice(0, cut), first, False)
        first, held = False, held.slice(cut)
    if held is not None and held.num_rows:
        yield from _compare_runs(held, first, True)


def _compare_runs(rows: pa.Table, open_start: bool, open_end: bool) -> Iterator[pa.RecordBatch]:
    gram = rows.column("gram").to_numpy()
    edges = np.concatenate(([0], np.flatnonzero(gram[1:] != gram[:-1]) + 1, [len(gram)]))
    begin = 0
    while begin < len(edges) - 1:
        # Whole runs, as many as fit into a chunk, but at least one.
        end = max(begin + 1, int(np.searchsorted(edges, edges[begin] + CHUNK, "right")) - 1)
        if begin == 0 and open_start:
            end = 1
        elif end == len(edges) - 1 and open_end and end > begin + 1:
            end -= 1
        is_open = (begin == 0 and open_start) or (end == len(edges) - 1 and open_end)
        part = rows.slice(edges[begin], edges[end] - edges[begin])
        for at in range(0, part.num_rows, CHUNK):
            yield from _compare_chunk(part.slice(at, CHUNK), is_open or part.num_rows > CHUNK)
        begin = end


def _compare_chunk(rows: pa.Table, is_open: bool) -> Iterator[pa.RecordBatch]:
    keys, at = rows.column("key").combine_chunks(), rows.column("at").to_numpy().astype(np.int64)
    suffix, before, gram = rows.column("suffix").to_pylist(), rows.column("before").to_pylist(), rows.column("gram").to_numpy()
    # Rows alike in both directions stand side by side: all their strings repeat, and one row speaks for them.
    fresh = np.array([True, *(a != b or c != d for a, b, c, d in zip(suffix, suffix[1:], before, before[1:], strict=False))])
    alike = np.diff(np.append(np.flatnonzero(fresh), len(at)))[np.cumsum(fresh) - 1] > 1
    whole = np.flatnonzero(alike)
    sizes = [np.array([len(x[i]) for i in whole], np.int64) for x in (before, suffix)]
    yield _spans(keys, whole, at[whole] - sizes[0], at[whole] + sizes[1], None)
    # Alone with its leading bytes, a row has nothing to be compared with in this bucket.
    kept = np.flatnonzero(fresh)
    run = np.cumsum(np.append(True, gram[kept][1:] != gram[kept][:-1])) - 1
    if not is_open:
        kept = kept[np.bincount(run)[run] > 1]
    if not len(kept):
        return
    hashes, real = string_hashes([suffix[i] for i in kept], [before[i] for i in kept])
    found = _repeated(hashes, real) & ~alike[kept][:, None]
    change = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, start), (_, stop) = np.nonzero(change == 1), np.nonzero(change == -1)
    origin = at[kept] - BEFORE
    yield _spans(keys, kept[row], origin[row] + start, origin[row] + stop - 1 + LENGTH, None)
    if is_open:
        # One copy of each string stands for those found here. Only single ones still look for a
        # partner; the others have their spans already and are partners without a place.
        row, start = np.nonzero(real)
        values, once, copies = np.unique(hashes[row, start], return_index=True, return_counts=True)
        begin = (origin[row] + start)[once]
        settled = (copies > 1) | alike[kept[row[once]]]
        yield _spans(keys, kept[row[once]], begin, begin + LENGTH, values.view(np.int64), settled)


def _spans(
    keys: pa.Array, row: np.ndarray, start: np.ndarray, stop: np.ndarray, string: np.ndarray | None, no_place: np.ndarray | None = None
) -> pa.RecordBatch:
    strings = pa.nulls(len(row), pa.int64()) if string is None else pa.array(string)
    return pa.RecordBatch.from_arrays(
        [keys.take(pa.array(row)), pa.array(start.astype(np.int32), mask=no_place), pa.array(stop.astype(np.int32), mask=no_place), strings],
        ["key", "start", "stop", "string"],
    )


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(key, spans)``: the repeated byte ranges of each text that has any, overlaps included."""
    folder = run_dir(docs.sparkSession, "repeats")
    texts = _keyed(docs, id_col, text_col)
    key = texts.schema["key"].dataType.simpleString()
    found = materialize(texts.mapInArrow(_find_anchors, f"key {key}, at int, gram long, to_first short, to_last short"), f"{folder}/anchors")
    # Stored, so that the join below reads plain tables on both sides and a frequent gram can be split.
    twice = materialize(found.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram"), f"{folder}/twice")
    places = found.join(twice, "gram").groupBy("key").agg(F.collect_list(F.struct("at", "gram", "to_first", "to_last")).alias("places"))
    suffixes = texts.join(places, "key").mapInArrow(
        _cut_suffixes, f"lead long, gram long, suffix binary, before binary, key {key}, at int"
    )
    order = ["lead", "gram", "suffix", "before", "key", "at"]
    sorted_buckets = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    spans = materialize(
        sorted_buckets.mapInArrow(_compare_bucket, f"key {key}, start int, stop int, string long"), f"{folder}/spans"
    )
    across = spans.filter("string is not null")
    shared = across.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    every = spans.filter("string is null").unionByName(across.filter("start is not null").join(shared, "string", "left_semi"))
    return every.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged, kept = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            body, own, left, end = text.as_py(), [], [], 0
            for span in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                if own and span[0] <= own[-1][1]:
                    own[-1][1] = max(own[-1][1], span[1])
                else:
                    own.append(list(span))
            for start, stop in own:
                left.append(body[end:start])
                end = stop
            kept.append(b"".join([*left, body[end:]]))
            merged.append([{"start": a, "stop": b} for a, b in own])
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array([len(t.as_py()) for t in batch.column("text")], pa.int64()), pa.array(merged, spans_type), pa.array(kept, pa.binary())],
            ["key", "n_bytes", "spans", "kept"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_bytes``, the removed ``spans`` (maximal, by start) and the ``kept`` bytes."""
    texts = _keyed(docs, id_col, text_col)
    key = texts.schema["key"].dataType.simpleString()
    joined = texts.join(repeated_spans(docs, id_col, text_col), "key", "left")
    result = joined.mapInArrow(_removed, f"key {key}, n_bytes long, spans array<struct<start:int,stop:int>>, kept binary")
    return result.select(F.col("key.id").alias(id_col), "n_bytes", "spans", "kept")


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        # A removed span may end inside a character; what is left of it becomes a replacement character.
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )

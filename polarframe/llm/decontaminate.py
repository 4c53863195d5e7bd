"""Documents that contain benchmark items, verbatim or slightly edited.

Texts are compared as words, case and punctuation aside. A document leaks an
item when some stretch of its text can be turned into the item by edits
(inserted, deleted or replaced words) of at most a fifth of the item's words.

Item-sized windows serve the search. Windows that share too few runs of three
words with the benchmark for any item to be near are passed over, which loses
none; items of five words, which one edit can leave without such a run, are
looked up by runs of two. The rest are embedded by a random walk (CGK) that turns edit distance into Hamming
distance, and bits sampled from several walks give keys; windows and items
with a key in common are candidates. The exact edit distance between the item
and the text in and around the window decides.

``REPEATS`` walks with ``SAMPLES`` samples each find an item at the full
allowed distance with a probability of over 0.95; a verbatim copy always has
all keys in common.

The benchmark is a query set of any size, taken in blocks of ``block`` items;
each block is sent to all tasks and costs one pass over the documents. Items
under three words identify nothing and are skipped. Null and empty texts leak
nothing, each of several equal rows is reported, and an empty table on either
side gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarframe.session import read_table

WORDS = re.compile(r"\w+")
MAX_EDITS = 0.2
REPEATS = 24
SAMPLES = 2
LEAST_WORDS = 3


def word_runs(words: np.ndarray, size: int, base: int) -> np.ndarray:
    """A number for the run of ``size`` words from each word on; -1 where one of them is unknown (zero)."""
    parts = [words[at : len(words) - size + 1 + at] for at in range(size)]
    codes = reduce(lambda code, part: code * base + part, parts)
    return np.where(np.minimum.reduce(parts) > 0, codes, -1)


class SharedRuns:
    """Runs of ``size`` words in some of the items, and how many of them a text near an item must hold."""

    def __init__(self, size: int, items: dict[int, list[int]], base: int) -> None:
        self.size, self.base = size, base
        self.lengths = {at: len(words) for at, words in items.items()}
        runs = [word_runs(np.array(words, np.int64), size, base) for words in items.values()]
        owners = np.repeat(np.array(list(items), np.int64), [len(r) for r in runs])
        codes = np.concatenate([*runs, np.empty(0, np.int64)])
        order = np.argsort(codes, kind="stable")
        # Sorted distinct runs; the items of run i are owners[first[i] : first[i + 1]].
        self.codes, first = np.unique(codes[order], return_index=True)
        self.owners, self.first = owners[order], np.append(first, len(codes))
        # For each length: the runs that must be left of an item's own (an edit spoils at most
        # ``size``), and the stretch of text they must lie in.
        self.needs = {}
        for n in set(self.lengths.values()):
            edits, own = int(MAX_EDITS * n), n - size + 1
            self.needs[n] = (max(1, own - size * edits), own + 2 * edits)
        self.least = min((needed for needed, _ in self.needs.values()), default=1)
        self.widest = max((width for _, width in self.needs.values()), default=1)

    def likely(self, words: np.ndarray) -> dict[int, np.ndarray]:
        """For each length of items that may be in a text: the sorted places of the runs they share with it."""
        if len(words) < self.size or not len(self.codes):
            return {}
        codes = word_runs(words, self.size, self.base)
        place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        hits = np.flatnonzero(self.codes[place] == codes)
        if not _dense(hits, self.least, self.widest):
            return {}
        # Hits by item: an item with too few, or too scattered ones, is not here.
        found = place[hits]
        sizes = self.first[found + 1] - self.first[found]
        offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        items = self.owners[np.repeat(self.first[found], sizes) + offsets]
        places = np.repeat(hits, sizes)
        by_length: dict[int, list[np.ndarray]] = {}
        for at in np.flatnonzero(np.bincount(items) >= self.least):
            own = np.unique(places[items == at])
            if _dense(own, *self.needs[self.lengths[at]]):
                by_length.setdefault(self.lengths[at], []).append(own)
        return {n: np.unique(np.concatenate(own)) for n, own in by_length.items()}


class BenchmarkBlock:
    """Items of one block, with their runs of words and the keys of their embeddings."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        self.numbers: dict[str, int] = {}
        self.items = []
        for item_id, text in items:
            words = WORDS.findall((text or "").lower())
            if len(words) >= LEAST_WORDS:
                self.items.append((item_id, [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]))
        base = len(self.numbers) + 1
        self.lengths = sorted({len(words) for _, words in self.items})
        # Runs of two serve where the allowed edits may leave no run of three.
        short = {n for n in self.lengths if 0 < int(MAX_EDITS * n) and n - 2 <= 3 * int(MAX_EDITS * n)}
        own = {at: words for at, (_, words) in enumerate(self.items)}
        self.runs = [
            SharedRuns(3, {at: words for at, words in own.items() if len(words) not in short}, base),
            SharedRuns(2, {at: words for at, words in own.items() if len(words) in short}, base),
        ]
        random = np.random.default_rng(11)
        # Step j of walk r moves on after word w when the top bit of turns[r, j] * codes[w] is set.
        self.codes = random.integers(0, 1 << 64, base, dtype=np.uint64)
        self.turns = random.integers(0, 1 << 64, (REPEATS, 2 * max(self.lengths, default=1)), dtype=np.uint64) | np.uint64(1)
        self.samples = {n: np.sort(random.integers(0, 2 * n, (REPEATS, SAMPLES)), axis=1) for n in self.lengths}
        # Sorted keys of the items of each length, and the items they belong to.
        self.by_key = {}
        for n in self.lengths:
            chosen = np.array([at for at, (_, words) in enumerate(self.items) if len(words) == n])
            keys = self.keys(np.array([self.items[at][1] for at in chosen]))
            order = np.argsort(keys, axis=None, kind="stable")
            self.by_key[n] = keys.ravel()[order], np.tile(chosen, REPEATS)[order]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """The sampled words of every walk (rows) for each window of equal length (columns), as one number."""
        count, n = windows.shape
        wanted = self.samples[n]
        padded = np.pad(windows, ((0, 0), (0, 1)))
        walks, columns = np.arange(REPEATS)[:, None], np.arange(count)[None]
        at = np.zeros((REPEATS, count), np.int64)
        keys = np.repeat(walks, count, axis=1)
        for step in range(int(wanted.max()) + 1):
            words = padded[columns, at]
            for sampled in (wanted == step).T:
                keys = np.where(sampled[:, None], keys * len(self.codes) + words, keys)
            moves = (self.codes[words] * self.turns[:, step, None]) >> np.uint64(63)
            at = np.minimum(at + moves.astype(np.int64), n)
        return keys

    def near(self, windows: np.ndarray) -> list[tuple[int, int]]:
        """Pairs of a window and an item that have a key in common."""
        known, owners = self.by_key[windows.shape[1]]
        keys = self.keys(windows)
        low, high = np.searchsorted(known, keys), np.searchsorted(known, keys, "right")
        pairs = set()
        for walk, window in zip(*np.nonzero(high > low), strict=True):
            for owner in owners[low[walk, window] : high[walk, window]].tolist():
                pairs.add((int(window), owner))
        return sorted(pairs)

    def leaks(self, text: str) -> dict[int, tuple[int, int]]:
        """Items found in a text: position among the items -> (edits, first word of the window)."""
        get = self.numbers.get
        words = np.array([get(w, 0) for w in WORDS.findall(text.lower())], np.int64)
        best: dict[int, tuple[int, int]] = {}
        for runs in self.runs:
            for n, hits in runs.likely(words).items():
                self._verify(words, n, runs, hits, best)
        return best

    def _verify(self, words: np.ndarray, n: int, runs: SharedRuns, hits: np.ndarray, best: dict[int, tuple[int, int]]) -> None:
        """Add to ``best`` the items of ``n`` words that windows around the ``hits`` contain."""
        edits, own, count = int(MAX_EDITS * n), n - runs.size + 1, len(words) - runs.size + 1
        shared = np.searchsorted(hits, np.arange(count + 1))
        # Windows may begin or end outside the text, as an item with its ends cut off does.
        framed = np.pad(words, (edits, max(edits, n - len(words))))
        starts = np.arange(len(framed) - n + 1)
        first, last = np.clip(starts - edits, 0, count), np.clip(starts - edits + own, 0, count)
        starts = starts[shared[last] - shared[first] >= runs.needs[n][0]]
        if not len(starts):
            return
        windows = framed[starts[:, None] + np.arange(n)]
        begins, listed = (starts - edits).tolist(), words.tolist()
        # An item with inserted words is longer than its window, so the text around counts too.
        stretches: dict[int, list[list[int]]] = {}
        for at_window, at in self.near(windows):
            begin, end = max(0, begins[at_window] - edits), begins[at_window] + n + edits
            known = stretches.setdefault(at, [])
            if known and begin <= known[-1][1]:
                known[-1][1] = end
            else:
                known.append([begin, end])
        for at, (begin, end) in ((at, stretch) for at, known in stretches.items() for stretch in known):
            item, around, limit = self.items[at][1], listed[begin:end], min(edits, best.get(at, (edits + 1,))[0] - 1)
            present = set(around)
            if limit < 0 or sum(w not in present for w in item) > limit:
                continue
            distance, start = distance_within(item, around, limit)
            if distance <= limit:
                best[at] = (distance, begin + start)


def _dense(places: np.ndarray, needed: int, width: int) -> bool:
    """Whether ``needed`` of the sorted places lie within ``width`` of each other."""
    return len(places) >= needed and bool((places[needed - 1 :] - places[: len(places) - needed + 1] < width).any())


def distance_within(item: list[int], text: list[int], limit: int) -> tuple[int, int]:
    """The fewest edits between an item and any stretch of a text, and where that starts; ``limit + 1`` if there are more."""
    # Each number holds the edits in its upper half and the start of the stretch in its lower.
    edit = 1 << 32
    row = list(range(len(text) + 1))
    for x in item:
        diagonal, left = row[0], row[0] + edit
        row[0] = left
        for j, y in enumerate(text, 1):
            above = row[j]
            left = min(above + edit, left + edit, diagonal if x == y else diagonal + edit)
            row[j], diagonal = left, above
        if min(row) >= (limit + 1) * edit:
            return limit + 1, 0
    return divmod(min(row), edit)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = 20_000
) -> DataFrame:
    """Rows ``(id_col, item_id, edits, at_word)``, one for each document and item it contains."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).filter("text is not null")
    kinds = f"id {rows.schema['id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    items = benchmark.select("item_id", "text").distinct().toLocalIterator(prefetchPartitions=True)
    parts, held = [], []
    for item in items:
        held.append((item["item_id"], item["text"]))
        if len(held) == block:
            parts.append(_search(rows, held, kinds))
            held = []
    if held or not parts:
        parts.append(_search(rows, held, kinds))
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("id", id_col)


def _search(rows: DataFrame, items: list[tuple[object, str]], kinds: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(BenchmarkBlock(items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            row, item, edits, at_word = [], [], [], []
            for at, text in enumerate(batch.column("text")):
                for number, (distance, start) in known.leaks(text.as_py()).items():
                    row.append(at)
                    item.append(known.items[number][0])
                    edits.append(distance)
                    at_word.append(start)
            if row:
                yield pa.RecordBatch.from_pydict(
                    {"id": batch.column("id").take(pa.array(row)), "item_id": item, "edits": pa.array(edits, pa.int32()), "at_word": pa.array(at_word, pa.int32())}
                )

    return rows.mapInArrow(search, f"{kinds}, edits int, at_word int")


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that contain no benchmark item, columns unchanged."""
    leaking = find_leaks(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return docs.join(leaking, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the number of edited words."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

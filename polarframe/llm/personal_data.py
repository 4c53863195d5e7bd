"""Personal data in texts: patterns, and a skip-chain random field for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Other runs of digits and words with an ``@`` are candidates; a run too long for
one number is split where card numbers stand in a row. In each document
the candidates and the pattern matches form a conditional random field:
neighbours in the text share a potential, and so do distant tokens with the
same digits or letters, whatever their punctuation. A token that no pattern matches
is also tied straight to a match with the same digits or letters, so that
further copies do not outvote the match. Loopy message passing
settles the labels, with the pattern matches held fixed, so a phone number
that is written once in full is also found where its plus sign is missing.

The potentials are counted on the candidates of at most ``sample`` documents,
chosen by a hash of their ids so that the layout of the files has no say.
Null and empty texts have no spans; repeated rows are treated one by one; an
empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarframe.session import read_table

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "none")
NONE = len(KINDS)

MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CANDIDATE = re.compile(r"[0-9](?:[ ().-]{0,3}[0-9]){6,}|[^\s@]{1,64}@[^\s@]{1,255}")

# Digits of the longest card number.
LONGEST_NUMBER = 19

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of all pattern matches, by start and kind."""
    found, end = [], 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in MAILBOX:
            start -= 1
        if start < match.start():
            end = match.end()
            found.append((start, 0, end))
    for match in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in match[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((match.start(), 1, match.end()))
    for kind, pattern, least, most in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def single_numbers(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Card numbers that stand in a row within a run of digits; the run itself if it is short enough or holds none."""
    groups = [(m.start() + start, m.end() + start) for m in re.finditer("[0-9]+", text[start:end])]
    if sum(b - a for a, b in groups) <= LONGEST_NUMBER:
        return [(start, end)]
    found, at = [], 0
    while at < len(groups):
        digits, last = "", at
        while last < len(groups) and len(digits) < 14:
            digits += text[slice(*groups[last])]
            last += 1
        # Of several readings from here the shortest counts, so that the next number stays whole.
        while last < len(groups) and len(digits) <= LONGEST_NUMBER and not passes_luhn(digits):
            digits += text[slice(*groups[last])]
            last += 1
        if 14 <= len(digits) <= LONGEST_NUMBER and passes_luhn(digits):
            found.append((groups[at][0], groups[last - 1][1]))
            at = last
        else:
            at += 1
    return found or [(start, end)]


def candidates(text: str, known: list[Span]) -> list[Span]:
    """Pattern matches and, labelled none, the other tokens that might be personal data; no two overlap."""
    nodes, free, at = [], 0, 0
    runs = [(m.start(), m.end()) for m in CANDIDATE.finditer(text)]
    others = [(a, NONE, b) for run in runs for a, b in ([run] if "@" in text[slice(*run)] else single_numbers(text, *run))]
    for start, kind, end in known:
        while at < len(others) and others[at][2] <= start:
            if others[at][0] >= free:
                nodes.append(others[at])
            at += 1
        while at < len(others) and others[at][0] < end:
            at += 1
        if start >= free:
            nodes.append((start, kind, end))
            free = end
    return nodes + [o for o in others[at:] if o[0] >= free]


def shape(token: str) -> int:
    """What a token looks like: an ``@``, its digits and whether they pass as a card, its dots."""
    if "@" in token:
        return 0
    digits = re.sub("[^0-9]", "", token)
    return 1 + (min(20, len(digits)) * 2 + passes_luhn(digits)) * 4 + min(3, token.count("."))


def same_token(token: str) -> str:
    """Tokens with equal results are linked: letters and digits only, for numbers their last nine digits."""
    plain = re.sub(r"[\W_]", "", token.lower())
    return plain[-9:] if plain.isdigit() else plain


def skip_links(tokens: list[str]) -> list[tuple[int, int]]:
    """Each token with the previous one that is the same."""
    last: dict[str, int] = {}
    links = []
    for at, token in enumerate(map(same_token, tokens)):
        if token in last:
            links.append((last[token], at))
        last[token] = at
    return links


def match_links(nodes: list[Span], tokens: list[str]) -> list[tuple[int, int]]:
    """Each token that no pattern matched with the first match that is the same."""
    plain, first = list(map(same_token, tokens)), {}
    for at, (_, kind, _) in enumerate(nodes):
        if kind != NONE:
            first.setdefault(plain[at], at)
    pairs = [(first[p], at) for at, p in enumerate(plain) if nodes[at][1] == NONE and p in first]
    return [(min(pair), max(pair)) for pair in pairs]


class SkipChainField:
    """Potentials of tokens, of neighbours and of distant equal tokens."""

    def __init__(self, documents: list[tuple[list[int], list[int], list[bool]]]) -> None:
        """``documents``: per document the labels, the shapes and whether each equal pair agrees."""
        seen = Counter((s, k) for labels, shapes, _ in documents for s, k in zip(shapes, labels, strict=True))
        pairs = Counter(p for labels, _, _ in documents for p in zip(labels, labels[1:], strict=False))
        agree = [a for _, _, agreed in documents for a in agreed]
        totals = Counter()
        for (s, _), n in seen.items():
            totals[s] += n
        # Half an imagined sighting of every label keeps unseen shapes open.
        # No shape rules a label out for good, or equal tokens could never overrule it.
        self.token = {
            s: np.maximum(-4, np.log([(seen[s, k] + 0.5) / (n + 0.5 * len(LABELS)) for k in range(len(LABELS))]))
            for s, n in totals.items()
        }
        # A shape that the sample lacks is most likely nothing personal.
        self.unseen = np.log([*[0.05] * len(KINDS), 1 - 0.05 * len(KINDS)])
        single = Counter(k for labels, _, _ in documents for k in labels)
        n, m = sum(single.values()) + len(LABELS), sum(pairs.values()) + len(LABELS) ** 2
        share = np.array([(single[k] + 1) / n for k in range(len(LABELS))])
        joint = np.array([[(pairs[a, b] + 1) / m for b in range(len(LABELS))] for a in range(len(LABELS))])
        self.chain = np.clip(np.log(joint / np.outer(share, share)), -1, 1)
        # Equal tokens agree unless one lacks its context; the sample says how often, in bounds.
        odds = (sum(agree) + 9) / (len(agree) - sum(agree) + 1)
        self.skip = np.eye(len(LABELS)) * min(8.0, max(5.0, math.log(odds * (len(LABELS) - 1))))
        # A match outweighs all that shape (4) and two neighbours (2 each) can say against an equal token.
        self.match = np.eye(len(LABELS)) * 9.0

    def labels(self, nodes: list[Span], tokens: list[str], rounds: int = 10) -> np.ndarray:
        """The likeliest label of each node, by loopy message passing."""
        unary = np.stack([self.token.get(shape(t), self.unseen) for t in tokens])
        for at, (_, kind, _) in enumerate(nodes):
            if kind != NONE:
                # So low that no number of copies can overrule a match.
                unary[at] = np.where(np.arange(len(LABELS)) == kind, 0, -1e9)
        matched = match_links(nodes, tokens)
        # Tokens tied to a match need no word from each other, which would only repeat their doubts.
        tied = {at for pair in matched for at in pair}
        skips = [pair for pair in skip_links(tokens) if tied.isdisjoint(pair)]
        chain = [(i, i + 1) for i in range(len(nodes) - 1)]
        if not chain:
            return unary.argmax(axis=1)
        ends = np.array(chain + skips + matched)
        kinds = ((self.chain, chain), (self.skip, skips), (self.match, matched))
        shared = np.concatenate([np.repeat(potential[None], len(links), 0) for potential, links in kinds])
        # Messages run both ways along each link; the second half goes from later to earlier tokens.
        source, target = np.concatenate([ends, ends[:, ::-1]]).T
        potential = np.concatenate([shared, shared.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(ends))
        messages = np.zeros((len(source), len(LABELS)))
        for _ in range(rounds):
            belief = unary.copy()
            np.add.at(belief, target, messages)
            inner = (belief[source] - messages[back])[:, :, None] + potential
            fresh = np.logaddexp.reduce(inner, axis=1)
            messages = 0.5 * messages + 0.5 * (fresh - fresh.max(axis=1, keepdims=True))
        belief = unary.copy()
        np.add.at(belief, target, messages)
        return belief.argmax(axis=1)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column("text").to_pylist():
            nodes = candidates(text, pattern_spans(text))
            if nodes:
                tokens = [text[a:b] for a, _, b in nodes]
                labels = [k for _, k, _ in nodes]
                found.append((labels, [shape(t) for t in tokens], [labels[a] == labels[b] for a, b in skip_links(tokens)]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) if any(x) else pa.array(x, pa.list_(pa.bool_())) for x in map(list, zip(*found, strict=True))], ["labels", "shapes", "agree"])


def fit_field(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 8000) -> SkipChainField:
    """Count the potentials on the candidates of at most ``sample`` documents."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    chosen = rows.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(sample)
    # No more ids than ``sample``, so they fit every task.
    texts = rows.filter("text is not null").join(F.broadcast(chosen), "id", "left_semi").select("text")
    rows = texts.mapInArrow(_examples, "labels array<bigint>, shapes array<bigint>, agree array<boolean>").limit(sample).collect()
    return SkipChainField([(r["labels"], r["shapes"], r["agree"]) for r in rows])


def all_spans(text: str, field: SkipChainField) -> tuple[list[Span], list[Span]]:
    """The pattern matches, and these with the spans that the field adds."""
    known = pattern_spans(text)
    nodes = candidates(text, known)
    if all(kind != NONE for _, kind, _ in nodes):
        return known, known
    labels = field.labels(nodes, [text[a:b] for a, _, b in nodes])
    added = [(a, int(k), b) for (a, kind, b), k in zip(nodes, labels, strict=True) if kind == NONE != k]
    return known, sorted(known + added)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 8000) -> DataFrame:
    """Per row: the id and ``spans``, each with its kind, start, end (code points) and whether a pattern matched."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_field(docs, id_col, text_col, sample))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("matched", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = []
            for text in batch.column("text"):
                known, spans = all_spans(text.as_py(), shared.value)
                matched = set(known)
                result.append([{"kind": KINDS[s[1]], "start": s[0], "end": s[2], "matched": s in matched} for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(result, kind)], ["id", "spans"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind:string,start:int,end:int,matched:boolean>>"
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    matched = F.filter("spans", lambda s: s["matched"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(matched, lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(matched), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

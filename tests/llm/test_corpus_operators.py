"""Corpus operators against plain-Python versions, on small made-up rows."""

from __future__ import annotations

import pickle
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from polarframe.llm import (
    chat,
    decontaminate,
    mixing,
    page_text,
    personal_data,
    quality,
    repeated_lines,
    repeats,
    sharding,
    simhash,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(count: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(count))


# Made up for the tests: null, empty, blank, very long, repeated and near-equal texts.
PASSAGE = words(80, 1)
TEXTS = [
    None, "", " \n\t", "one", words(5000, 2), PASSAGE, PASSAGE, PASSAGE + " end", words(12, 3) + PASSAGE + words(12, 4),
    "same line here\nnext line\nsame line here\nnext line\nlast", "x" * 900, "### $$$ %%% " * 30, "é ü ß\n" + words(60, 5),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids and texts, with columns named like those the operators add."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "en", 0, 0, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, shard int, fp int, kept string")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_quality_counts(docs):
    found = by_id(quality.score_quality(docs))
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        own = WORD.findall(text or "")
        windows = Counter(tuple(own[j : j + 5]) for j in range(len(own) - 4))
        covered = {j + k for j in range(len(own) - 4) if windows[tuple(own[j : j + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(covered))
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert row["base_failed"] == (len(own) < 10 or 100 * len(covered) > 20 * len(own))


def test_quality_agrees_with_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = quality.quality_verdicts(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    judged = scored.filter("not base_failed").select((F.col("kept") == (F.col("quality") == 1)).cast("int").alias("right"))
    assert judged.agg(F.avg("right")).first()[0] > 0.95


def test_kept_documents_keep_their_columns(docs):
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in quality.score_quality(docs).filter("kept").collect()}


def test_fingerprints_and_groups(docs):
    def expected(text):
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [expected(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(simhash.near_duplicates(docs))
    assert {i: (r["fp"] % (1 << 64), r["component_id"]) for i, r in found.items()} == {
        i: (p, g) for i, (p, g) in enumerate(zip(prints, group, strict=True))
    }


def test_chain_of_near_fingerprints_is_one_group(spark):
    chain = [(1 << n) - 1 for n in range(0, 40, 2)]
    links = simhash.link_fingerprints(spark.createDataFrame([(c,) for c in chain], "fp long"))
    roots = simhash.connected_components(links).collect()
    assert {r["node"] for r in roots} == set(chain) and len({r["root"] for r in roots}) == 1


def test_edited_benchmark_items_are_found(spark):
    item = words(40, 9).split()
    edited = item[:10] + ["new"] + item[10:20] + item[22:]
    texts = [words(50, 6) + " " + " ".join(item).upper() + "!", words(30, 7) + " " + " ".join(edited), words(200, 8), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontaminate.find_leaks(docs, items).collect()}
    assert found.keys() == {(0, 7), (1, 7)} and found[0, 7] == 0 and 0 < found[1, 7] <= 8
    assert {r["doc_id"] for r in decontaminate.drop_leaking_documents(docs, items).collect()} == {2, 3, 4}


def test_items_with_a_fifth_of_inserted_words_are_found():
    # Made-up items, each hidden in other words with new words inserted.
    rng = random.Random(4)
    for length in (20, 40):
        items = [(i, words(length, 100 + i)) for i in range(30)]
        block = decontaminate.BenchmarkBlock(items)
        for i, item in items:
            own = item.split()
            for _ in range(length // 5):
                own.insert(rng.randrange(1, len(own)), "inserted")
            found = block.leaks(f"{words(50, 200 + i)} {' '.join(own)} {words(50, 300 + i)}")
            assert found.keys() == {i} and found[i][0] <= length // 5


@pytest.mark.parametrize("length", [5, 6, 10, 20, 80])
def test_nearly_all_edited_items_are_found(length):
    # Made-up items with a fifth of their words inserted, deleted or replaced.
    rng = random.Random(length)
    block = decontaminate.BenchmarkBlock([(i, words(length, 1000 + i)) for i in range(100)])
    found = 0
    for i in range(100):
        own = words(length, 1000 + i).split()
        for _ in range(length // 5):
            at = rng.randrange(len(own))
            cut, new = rng.choice([(0, ["other"]), (1, []), (1, ["other"])])
            own[at : at + cut] = new
        found += i in block.leaks(f"{words(50, 2000 + i)} {' '.join(own)} {words(50, 3000 + i)}")
    assert found >= 95
    middle = words(length, 1000).split()
    middle[length // 2] = "other"
    assert block.leaks(" ".join(middle)).keys() == {0}


def test_what_tasks_load_grows_with_the_items_only():
    # Twice the length of one item must not double what every other word takes.
    items = [(i, words(30, i)) for i in range(200)]
    plain = decontaminate.BenchmarkBlock(items)
    longer = decontaminate.BenchmarkBlock([*items, (200, words(3000, 999))])
    size = lambda block: len(pickle.dumps(block))
    assert size(longer) - size(plain) < 3000 * 600


def test_one_row_of_each_group_stays(spark):
    # Made-up rows: repeated as a whole, with one id, with null ids, and near copies.
    other, near = words(70, 21), PASSAGE.upper()
    rows = [(1, PASSAGE), (1, PASSAGE), (1, PASSAGE), (None, PASSAGE), (None, PASSAGE), (2, near), (3, other), (3, other), (3, words(70, 22)), (None, words(70, 23))]
    docs = spark.createDataFrame([(i, t, "x", n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, key string, fp int")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    found = sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect())
    assert found == sorted([(0, PASSAGE), (3, other), (3, words(70, 22)), (0, words(70, 23))])


def test_raked_shares_meet_their_targets(spark):
    rows = [(i, f"s{(i * i) % 7 % 3}", "en" if i % 5 else None, i % 2, 10 + i % 13) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic int, n_words long")
    weighed = mixing.with_probability(docs, 0.5).withColumn("expected", F.col("n_words") * F.col("probability"))
    assert weighed.count() == 600 and weighed.agg(F.max("probability")).first()[0] == pytest.approx(1)
    for name in mixing.MARGINALS:
        sums = weighed.groupBy(name).agg(F.sum("n_words").alias("before"), F.sum("expected").alias("after")).collect()
        target = sum(r["before"] ** 0.5 for r in sums)
        for r in sums:
            assert r["after"] / sum(x["after"] for x in sums) == pytest.approx(r["before"] ** 0.5 / target, rel=1e-3)


def weigh(spark, cells):
    """Each cell with its probability, and the part of all words that the sample holds."""
    docs = spark.createDataFrame([(i, *c) for i, c in enumerate(cells)], "doc_id long, source string, lang string, topic int, n_words long")
    rows = mixing.with_probability(docs).collect()
    return rows, sum(r["n_words"] * r["probability"] for r in rows) / sum(r["n_words"] for r in rows)


def test_rare_categories_do_not_shrink_the_sample(spark):
    even = [(f"s{i}", "en", t, 10**7) for i in range(20) for t in range(8)]
    _, before = weigh(spark, even)
    rows, after = weigh(spark, [*even, ("s0", None, 0, 500), ("tiny", "en", 1, 2000)])
    assert before > 0.7 and after > 0.95 * before
    assert all(r["probability"] == 1 for r in rows if r["lang"] is None or r["source"] == "tiny")


def test_contradicting_targets_leave_every_cell_a_share(spark, caplog):
    cells = [(f"s{i}", "en", t, 10**6 if i > 1 else 5 * 10**5) for i in range(20) for t in range(8)]
    cells += [(f"s{i}", "de", t, 5 * 10**5) for i in range(2) for t in range(8)]
    rows, share = weigh(spark, cells)
    assert share > 0.45 and min(r["probability"] for r in rows) > 0.05
    assert "of its target share" in caplog.text


def test_best_fit_takes_the_tightest_shard():
    assert sharding.pack([6, 5, 4, 4, 1], 10) == [0, 1, 0, 1, 1]
    assert sharding.pack([30, 2], 10) == [0, 1]
    assert sharding.pack([], 10) == []


def test_shards_keep_equal_texts_together(spark):
    rows = [(i, words(3 + i % 40, i % 150)) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = by_id(sharding.with_slots(sharding.assign_shards(docs, shards=4), "doc_id"))
    homes, sizes, slots = {}, Counter(), {}
    for i, text in rows:
        assert homes.setdefault(text or "", placed[i]["shard"]) == placed[i]["shard"]
        sizes[placed[i]["shard"]] += len(text or "") + 1
        slots.setdefault(placed[i]["shard"], []).append(placed[i]["slot"])
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    clashing = docs.selectExpr("doc_id", "text", "doc_id _size", "doc_id _own", "doc_id _crc", "doc_id row", "doc_id `a.b`", "doc_id _block")
    unchanged = sharding.with_slots(sharding.assign_shards(clashing, shards=4), "doc_id")
    assert unchanged.columns == [*clashing.columns, "shard", "slot"]
    assert all(len({r[c] for c in clashing.columns if c != "text"}) == 1 for r in unchanged.collect())
    limited = Counter()
    for r in sharding.assign_shards(docs, capacity=5000).collect():
        limited[r["shard"]] += len(r["text"] or "") + 1
    assert max(limited.values()) <= 5000 and sorted(limited) == list(range(len(limited)))


def test_repeated_passages_are_removed(docs):
    texts = [(t or "").encode() for t in TEXTS]
    strings = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    found = by_id(repeats.remove_repeats(docs))
    for i, text in enumerate(texts):
        gone = {k for j in range(len(text) - 399) if strings[text[j : j + 400]] > 1 for k in range(j, j + 400)}
        assert bytes(found[i]["kept"]) == bytes(b for k, b in enumerate(text) if k not in gone)


def test_passages_that_fill_many_buckets(spark):
    # Made-up letters: one passage in every document, between texts that only some documents share.
    draw = random.Random(3)
    letters = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    passage, left, right = letters(700), [letters(350) for _ in range(7)], [letters(350) for _ in range(40)]
    texts = [left[k % 7] + passage + right[k % 40] for k in range(60)]
    strings = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeats.remove_repeats(rows).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for k, text in enumerate(texts):
        gone = {at for i in range(len(text) - 399) if strings[text[i : i + 400]] > 1 for at in range(i, i + 400)}
        assert found[k] == "".join(c for at, c in enumerate(text) if at not in gone)


def test_repeated_lines_are_removed(docs):
    seen, found = set(), by_id(repeated_lines.remove_repeated_lines(docs))
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        filled = [k for k, x in enumerate(lines) if x.strip()]
        gone = set()
        for a, b in zip(filled, filled[1:], strict=False):
            if (run := (lines[a].strip(), lines[b].strip())) in seen:
                gone |= {a, b}
            seen.add(run)
        for a in filled:
            if len(lines[a].split()) >= repeated_lines.MIN_WORDS:
                if lines[a].strip() in seen:
                    gone.add(a)
                seen.add(lines[a].strip())
        assert found[i]["n_removed"] == len(gone)
        assert (found[i]["text"] or "") == "\n".join(x for k, x in enumerate(lines) if k not in gone)


def test_long_line_between_other_neighbours_is_removed(spark):
    rows = [(i, f"{words(5, 50 + i)}\n{PASSAGE}\n{words(5, 60 + i)}") for i in range(3)]
    found = by_id(repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [PASSAGE in found[i]["text"] for i in range(3)] == [True, False, False]
    assert [found[i]["n_removed"] for i in range(3)] == [0, 1, 1]


def test_personal_data(spark):
    # Invented addresses and numbers.
    text = "Mail a.b@ex-ample.org or x@y, call +49 (30) 1234567-8, later 0049 30 1234567 8; 10.0.0.256 10.0.0.25; 4111 1111 1111 1111"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1" * 5000)], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in r["spans"] if s["matched"]] for r in personal_data.find_personal_data(docs).collect()}
    assert found == {
        1: [("email", "a.b@ex-ample.org"), ("phone", "+49 (30) 1234567-8"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")],
        2: [], 3: [],
    }


def test_distant_equal_tokens_share_their_label():
    field = personal_data.SkipChainField([([3, 4], [0, 0], []), ([3], [0], [True])] * 20)
    text = "call +49 30 12345678 today, or tomorrow again 30 12345678, not 77 7654321"
    known, spans = personal_data.all_spans(text, field)
    assert [text[a:b] for a, _, b in spans if (a, _, b) not in known] == ["30 12345678"]


def test_many_copies_do_not_outvote_a_match():
    # An invented card number, written once properly and then with dots.
    dotted = "4111.1111.1111.1111"
    look = personal_data.shape(dotted)
    field = personal_data.SkipChainField([([2, 4, 4, 4], [0, look, look, look], [False, True, True])] * 200)
    for copies in (1, 3, 10):
        text = "card 4111 1111 1111 1111" + f", again {dotted}" * copies
        known, spans = personal_data.all_spans(text, field)
        assert len(known) == 1 and [k for _, k, _ in spans] == [2] * (copies + 1)


def test_cards_in_a_row_are_told_apart():
    # Invented card numbers, written one after the other.
    card, other = "4111 1111 1111 1111", "5500000000000004"
    field = personal_data.SkipChainField([([2], [personal_data.shape(card)], [])] * 200)
    text = f"paid with {card} {card} {other} today"
    known, spans = personal_data.all_spans(text, field)
    assert known == [] and [(text[a:b], k) for a, k, b in spans] == [(card, 2), (card, 2), (other, 2)]
    long_run = "1234 " * 2000
    assert personal_data.all_spans(long_run, field)[0] == []
    assert personal_data.single_numbers("12 34 56", 0, 8) == [(0, 8)]


def test_shape_alone_can_label_a_token():
    # An invented number in a shape that is nearly always a phone number.
    text = "call 030 1234567"
    field = personal_data.SkipChainField([([3], [personal_data.shape("030 1234567")], [])] * 200)
    assert personal_data.all_spans(text, field) == ([], [(5, 3, 16)])


def test_copies_of_a_page_do_not_remove_its_text(spark):
    html = lambda seed: f"<body><div class=top>Always</div><div class=text><p>{words(9, seed)}</p></div></body>"
    seeds = [0] * 160 + list(range(1, 41))
    rows = [(i, "http://a.example/", html(seed)) for i, seed in enumerate(seeds)]
    found = by_id(page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert all(found[i]["text"] == words(9, seed) for i, seed in enumerate(seeds))


def test_page_text(spark):
    page = (
        '<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class="cookie-notice">Accept</div>'
        "<script>var a='</p>';</script><article><header><h1>Head &amp; more</h1></header><p>One<br>two <b>three</b><p>Four"
        '<aside>Ad</aside></article><section id="comments"><p>Nice!</p></section><form>Name</form><footer>End</footer></body></html>'
    )
    site = [(i, "http://a.example/", f"<body><div class=top>Always</div><div class=text><p>{words(9, i)}</p></div></body>") for i in range(10, 20)]
    pages = spark.createDataFrame([(1, "http://b.example/1", page), (2, None, None), (3, "", "plain < text"), *site], "page_id long, url string, html string")
    found = by_id(page_text.extract_main_text(pages), "page_id")
    assert found[1]["text"] == "Head & more\nOne two three\nFour"
    assert found[2]["text"] == "" and found[3]["text"] == "plain < text"
    assert all(found[i]["text"] == words(9, i) for i in range(10, 20))


def test_long_conversation_over_many_partitions(spark):
    rng = random.Random(1)
    # Invented turns.
    turns = [(1, i, rng.choice(["user", "assistant", "system", None]), f"t{i}") for i in range(500)]
    rows = spark.createDataFrame([*turns, (None, 0, "user", None)], "conv_id long, turn int, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = chat.repair_conversations(rows).filter("conv_id = 1").orderBy("seq").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r["turn"] for r in found] == list(range(500)) and found[-1]["seq"] >> 33 > 0
    cost = 0
    for (_, _, role, _), r in zip(turns, found, strict=True):
        cost += 0 if r["role"] == role else chat.RELABEL.get(role, chat.UNKNOWN)[chat.ROLES.index(r["role"])]
        cost += chat.MERGE * r["merged"] + chat.INSERT * (r["inserted"] is not None)
    assert cost == chat.cheapest([t[2] for t in turns], chat.START)[0]
    heads = re.findall(r"<\|(\w+)\|>", "".join(r["rendered"] for r in found))
    assert "system" not in heads[1:] and all(a != b for a, b in zip(heads, heads[1:], strict=False))


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    for result in (
        quality.score_quality(none), simhash.near_duplicates(none), repeats.remove_repeats(none),
        repeated_lines.remove_repeated_lines(none), personal_data.find_personal_data(none), mixing.mix_documents(none),
        sharding.assign_shards(none, shards=3), decontaminate.find_leaks(none, spark.createDataFrame([], "item_id long, text string")),
        page_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")),
        chat.repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
    ):
        assert result.count() == 0

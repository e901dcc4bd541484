"""Text corpus operators against brute-force versions on small, odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelake.llm import (
    decontaminate,
    exact_dedup,
    language_id,
    mixing,
    scoring,
    secrets,
    substring_dedup,
    suffix_dedup,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, row_key string, copy int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, a shared passage, nulls, repeats and a periodic text."""
    rng = random.Random(3)
    syllables = {"en": ["the", "ing", "wh", "on", "er"], "de": ["sch", "ung", "über", "ein", "ich"]}

    def prose(lang: str, n: int) -> list[str]:
        return ["".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(n)]

    passage = prose("en", 90)
    out = []
    for i in range(60):
        lang = "de" if i % 3 == 0 else "en"
        words = prose(lang, rng.randint(30, 200))
        if i % 7 == 0:
            words[10:10] = passage
        out.append((i, " ".join(words), lang, f"s{i % 4}"))
    base = out[1][1].split()
    for i in range(60, 75):  # near copies of one text, some of them only connected through others
        words = list(base)
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = "zzz"
        out.append((i, " ".join(words), "en", "s0"))
    out += [
        (80, out[2][1].replace(" ", "\n"), "en", "s1"),
        (81, out[2][1].upper(), "en", None),
        (82, None, "en", "s2"),
        (83, "", None, "s2"),
        (84, " \t\n", "en", "s3"),
        (85, "12 345 ...", "en", "s3"),
        (86, "ab" * 700, "en", "s3"),
        (87, "one two three", "en", "s3"),
        (88, "ONE two three", "en", "s3"),
        (None, out[5][1], "en", "s1"),
        (5, out[5][1], "en", "s1"),
        (5, out[5][1], "en", "s1"),
        (6, "another text under a repeated id é€😀", "en", "s1"),
    ]
    return [(*r, "theirs", 9) for r in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(rows):
    return [(r[0], r[1] or "") for r in rows]


def same(got, expected):
    order = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got), key=order) == sorted(map(tuple, expected), key=order)


def test_exact_duplicates_keep_the_longest_then_smallest(docs, rows):
    groups: dict[str, list] = {}
    for i, t in texts(rows):
        groups.setdefault(sha(re.sub(r"[\x20\x09-\x0D]", "", t)), []).append((-len(t), i is None, i))
    expected = [(i, min(g)[2], len(g), digest) for digest, g in groups.items() for _, _, i in g]
    result = exact_dedup.duplicate_groups(docs, fan_in=2).cache()
    same(result.select("doc_id", "keep_id", "group_size", "text_sha256").collect(), expected)
    assert result.where("kept").count() == len(groups)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_repeated_windows_are_removed_on_the_input(docs, rows):
    def flags(items, window):
        counts = Counter(tuple(x[k : k + window]) for x in items for k in range(len(x) - window + 1))
        for x in items:
            gone = [False] * len(x)
            for k in range(len(x) - window + 1):
                if counts[tuple(x[k : k + window])] > 1:
                    gone[k : k + window] = [True] * window
            yield gone

    words = [WORD.findall(t) for _, t in texts(rows)]
    expected = [
        (i, len(w), sum(g), sha(" ".join(x for x, y in zip(w, g, strict=True) if not y)))
        for (i, _), w, g in zip(texts(rows), words, flags(words, 35), strict=True)
    ]
    assert any(e[2] for e in expected)
    same(substring_dedup.remove_repeated_words(docs).collect(), expected)

    data = [t.encode() for _, t in texts(rows)]
    expected = [
        (i, len(b), sum(g), len(re.findall(b"\1+", bytes(g))), sha(bytes(x for x, y in zip(b, g, strict=True) if not y)))
        for (i, _), b, g in zip(texts(rows), data, flags(data, 400), strict=True)
    ]
    same(suffix_dedup.remove_repeated_bytes(docs).collect(), expected)


def test_secrets_are_found_once_per_text_and_rule(spark, scratch):
    # The credentials are made up for this test.
    found = "é password = 'abc123XYZ' and AKIA" + "Q7" * 9 + " " + "0af" * 10
    versions = spark.createDataFrame([("a", 1, found), ("b", 1, found), ("b", 2, "token: ab"), ("c", 1, None)], "path string, version int, text string")
    ledger = f"{scratch}/ledger"
    secrets.scan_new_blobs(versions, ledger)
    secrets.scan_new_blobs(versions, ledger)
    assert secrets.read_ledger(spark, ledger).count() == 3
    newer = (*secrets.RULES[:-1], secrets.Rule("pem", 2, "BEGIN", 0, 1))
    secrets.scan_new_blobs(versions, ledger, newer)
    assert [r["rules"] for r in secrets.read_ledger(spark, ledger).collect()].count(["pem@2"]) == 3
    spans = {(r["path"], r["version"]): [(s["kind"], found[s["start"] : s["finish"]]) for s in r["spans"]] for r in secrets.findings(versions, ledger).collect()}
    expected = [("assign", "password = 'abc123XYZ"), ("access", "AKIA" + "Q7" * 9), ("hex", "0af" * 10)]
    assert spans == {("a", 1): expected, ("b", 1): expected, ("b", 2): [], ("c", 1): []}


def test_mix_meets_targets(docs, rows):
    result = mixing.mix_sources(docs).toPandas()
    assert len(result) == len(rows) and (result["taken"] <= 2 * result["size"]).all()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (3, 1, 2, 3, 1), strict=True))
    left, open_, target = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} or {s: level * weights[s] for s in open_}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full if full else set()
    sums = result.groupby("target")["taken"].sum()
    assert np.allclose(sorted(sums.index), sorted(set(target.values())))
    for value, taken in sums.items():
        wanted = sum(t for t in target.values() if abs(t - value) < 1e-6)
        assert abs(taken - wanted) <= 0.05 * wanted + 5


def test_mix_is_the_same_however_the_table_is_split(docs):
    runs = [mixing.mix_sources(table).select("doc_id", "row_key", "taken") for table in (docs.coalesce(1), docs.repartition(8, "text"))]
    first, second = (sorted((str(r["doc_id"]), r["row_key"], r["taken"]) for r in run.collect()) for run in runs)
    assert first == second


def test_languages(docs, rows):
    model = language_id.train_on(docs)
    result = {r["doc_id"]: r for r in language_id.predict_languages(docs, model).collect()}
    # Every seventh text holds a long English passage whatever its language; id 6 belongs to two texts.
    plain = [r for r in rows if r[0] is not None and r[0] < 75 and r[0] % 7 and r[0] != 6]
    assert [result[r[0]]["lang_pred"] for r in plain] == [r[2] for r in plain]
    assert all(result[i]["lang_pred"] == "und" for i in (82, 83, 84, 85))
    assert language_id.keep_identified(docs).columns == docs.columns


def test_blocks_give_the_plain_forward_backward_result():
    rng = np.random.default_rng(0)
    model = language_id.Model(["a", "b", "c"], np.zeros((1, 3)), rng.normal(size=(3, 3)))
    scores = rng.normal(size=(100, 3))
    steps, local = np.exp(model.transitions), np.exp(scores)
    ahead, behind = [np.ones(3) @ steps * local[0]], [np.ones(3)]
    for t in range(1, 100):
        ahead.append((lambda v: v / v.sum())(ahead[-1] @ steps * local[t]))
        behind.insert(0, (lambda v: v / v.sum())(steps @ (local[100 - t] * behind[0])))
    both = np.array(ahead) * np.array(behind)
    got = language_id.label_words(model, scores, np.zeros(100, np.int64), 1)
    assert np.allclose(got, both / both.sum(axis=1, keepdims=True))


def test_scores(docs, rows):
    held = [i is not None and zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in texts(rows)]
    tokens = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)), None] for _, t in texts(rows)]
    counts = Counter(w for x, h in zip(tokens, held, strict=True) if not h for w in x)
    total, distinct = sum(counts.values()), len(counts)
    expected = [
        (i, h, len(x), sum(counts[w] > 0 for w in x), total, round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in x), 4))
        for (i, _), h, x in zip(texts(rows), held, tokens, strict=True)
    ]
    result = scoring.score_texts(docs).cache()
    same(result.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", F.round("base_score", 4)).collect(), expected)
    assert result.where("score is null or score >= 0 or isnan(score)").count() == 0


def test_scores_equal_a_plain_sum_over_words(docs, rows, monkeypatch):
    learned = {}

    def kept(name):
        plain = getattr(scoring, name)
        monkeypatch.setattr(scoring, name, lambda *a: learned.setdefault(name, plain(*a)))

    kept("fit_mixer")
    kept("fit_share")
    monkeypatch.setattr(scoring, "FREQUENT", 20)
    got = [(r["doc_id"], round(r["score"], 2)) for r in scoring.score_texts(docs).collect()]
    model, share = learned["fit_mixer"], learned["fit_share"]
    tokens = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t)), ""] for _, t in texts(rows)]
    held = [i is not None and zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in texts(rows)]
    counts = Counter(w for x, h in zip(tokens, held, strict=True) if not h for w in x)

    def log_probability(words, k):
        data = np.frombuffer(words[k].encode(), np.uint8)
        before = b"".join([b"\0\0\0 ", *(w.encode() + b" " for w in words[:k])])[-4:]
        spelled = scoring.spell(model, data, np.array([0]), np.array([len(data)]), np.array([int.from_bytes(before, "big")], np.uint32))[0]
        return math.log10(share * counts[words[k]] / counts.total() + (1 - share) * 10**spelled)

    expected = [(i, sum(log_probability(x, k) for k in range(len(x)))) for (i, _), x in zip(texts(rows), tokens, strict=True)]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    for (a, x), (b, y) in zip(sorted(got, key=order), sorted(expected, key=order), strict=True):
        assert a == b and math.isclose(x, y, rel_tol=1e-4, abs_tol=0.02)


def test_scores_depend_on_what_stands_before_a_word(spark):
    """Made-up texts of two words, the second of which follows from the first one's last letters."""
    usual = [(k, f"{a}{b}ab xe{a}" if k % 2 else f"{a}{b}ud zo{a}") for k, (a, b) in enumerate(itertools.product("bcdfglmnprst", "aeiou"))]
    asked = [(1000, "kaab xek"), (1001, "kaab zok"), (1002, "kaud xek"), (1003, "kaud zok")]
    held = [i for i in range(1000, 9000) if zlib.crc32(str(i).encode()) % 10 == 0]
    table = spark.createDataFrame([*usual, *((held[k], text) for k, (_, text) in enumerate(asked))], "doc_id long, text string")
    got = dict(scoring.score_texts(table).select("doc_id", "score").collect())
    same_words = got[held[0]] + got[held[3]], got[held[1]] + got[held[2]]
    assert same_words[0] > same_words[1] + 0.1


def test_weights_are_learned_from_every_part_of_the_words(spark):
    """Made-up words; splitting them into more tasks changes the learned scores only slightly."""
    made = [f"{a}{b}{c}ing" for a in "bcdfglmnprst" for b in "aeiou" for c in "bdglmnprst"]
    table = spark.createDataFrame([(k, " ".join(made[k::40] * 3)) for k in range(40)], "doc_id long, text string")
    one, many = (dict(scoring.score_texts(table.repartition(n, "doc_id")).select("doc_id", "score").collect()) for n in (1, 6))
    assert all(math.isclose(one[k], many[k], rel_tol=0.05) for k in one)


def test_scores_do_not_depend_on_how_many_words_tasks_hold(docs, monkeypatch):
    def scores():
        return sorted(r["score"] for r in scoring.score_texts(docs).select("score").collect())

    whole = scores()
    monkeypatch.setattr(scoring, "FREQUENT", 20)
    assert np.allclose(scores(), whole, rtol=1e-6)


def test_context_counts_have_no_limit():
    code = scoring.prefix_code(np.arange(256))
    words = pa.RecordBatch.from_pydict({"word": ["the"], "n": [1 << 33]})
    (counted,) = scoring.gather(code)(iter([words]))
    assert max(np.frombuffer(c, np.int64).max() for c in counted["counts"].to_pylist()) >= 1 << 33


def test_decisions_are_a_probability_distribution():
    """The probabilities of all continuations of the prefix code add up to one."""
    code = scoring.prefix_code(np.arange(256))
    assert sum(2.0 ** -int(n) for n in code.length) == 1.0


def test_url_rules_are_exact(spark):
    urls = ["http://A.example.ORG/es/1?x", "https://example.org/en/12", "http://x.com/de/", "ftp://notexample.org/es/", "http://a.com/fr/9#z", "nothing", None, "http://b.net/", "http://example.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert got == {
        0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: ("com/de/", "block"), 3: ("org/", "allow"), 4: ("com/fr/", "allow"),
        5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"),
    }


def test_cascade_separates_listed_from_other_keys(spark):
    keys = spark.range(4000).select(F.xxhash64("id").alias("key"))
    levels = url_filter.build_cascade(spark.range(300).select(F.xxhash64("id").alias("key")), keys)
    every = np.array([r[0] for r in keys.collect()])
    assert len(levels) > 1 and (url_filter.cascade_has(levels, every) == (np.arange(4000) < 300)).all()


def test_reworded_questions_are_found(spark):
    item = "A train leaves Paris at 9 and travels 120 km to Lyon in 2 hours. How fast does the train go on its way to Lyon?"
    other = item.replace("Paris", "Rome").replace("Lyon", "Turin").replace("120", "300").replace("2 hours", "5 hours")
    docs = spark.createDataFrame([(1, f"Before it. {item} After it."), (2, f"So. {other}"), (3, "A train leaves the station and nobody knows where it goes."), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short one")], "item_id long, text string")
    assert [r["doc_id"] for r in decontaminate.drop_leaks(docs, benchmark).orderBy("doc_id").collect()] == [3, 4]
    assert {r["item_id"] for r in decontaminate.find_leaks(docs, benchmark).collect()} == {7}


def leaks(spark, items, texts):
    """Pairs (document, item) by their places in two lists of made-up texts."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(1)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).join(docs.withColumn("row_key", F.xxhash64("doc_id", "text")), "row_key")
    return {(r["doc_id"], r["item_id"]) for r in found.collect()}


def test_scattered_or_contradicting_windows_are_no_leak(spark):
    capital = "What is the capital of France?"
    story = "we know that Anna sold red apples to the shop near the old mill before Anna went back home with all of her empty baskets"
    words = story.split()
    filler = " ".join(f"f{i}" for i in range(60))
    scattered = f" {filler} ".join(" ".join(words[k : k + 8]) for k in (16, 8, 0))
    texts = [
        "Nobody knows what is the capital of that land.",
        f"A quiz: {capital} Paris.",
        scattered,
        f"{filler} {story} {filler}",
        story.replace("Anna", "Maria"),
        "we know that Maria sold red apples to the barn. then before Eva went back home",
    ]
    assert leaks(spark, [capital, story], texts) == {(1, 0), (3, 1), (4, 1)}


def test_names_that_open_sentences_may_change(spark):
    item = "Tom buys 12 pens. Anna buys 7 pens. Tom gives Anna 3 pens. How many pens does Tom have?"
    other = "Here is one. Mark buys 31 pens. Eva buys 9 pens. Mark gives Eva 4 pens. How many pens does Mark have?"
    mixed = "Mark buys 31 pens. Eva buys 9 pens. Lena gives Paul 4 pens. Nobody asks for more."
    assert leaks(spark, [item], [other, mixed]) == {(0, 0)}


def test_items_without_templates_are_found_as_they_are(spark):
    items = ["What is 15 + 27?", "Compute 12 + 34 * 5 - 7 / 2.", "法国的首都是哪座城市？", "Why?", "..."]
    texts = [f"Then: {items[0]} 42.", f"Now {items[1]} Good.", f"问题是{items[2]}答案是巴黎。", "What is 15 + 28? Compute 13 + 35.", "法国是哪座", "So why not", "He left. Why? Nobody knows.", "Why"]
    assert leaks(spark, items, texts) == {(0, 0), (1, 1), (2, 2), (6, 3), (7, 3)}


def test_a_slot_keeps_its_value_through_the_item():
    own, kind = np.array([5, 6, 5, 5], np.uint64), np.full(4, decontaminate.NAME)
    assert decontaminate.bind_slots(own, kind, np.array([8, 9, 8, 7], np.uint64)).tolist() == [True, True, True, False]
    assert decontaminate.bind_slots(own, kind, np.array([8, 8, 8, 8], np.uint64)).tolist() == [True, False, True, True]

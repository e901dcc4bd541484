"""Source comparison and its transducers against plain dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from carelake.llm import source_audit, transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(rows: list[tuple], least: int) -> list[tuple]:
    rows = [tuple(v or "" for v in r[1:4]) for r in rows]
    texts = defaultdict(Counter)
    for text, lang, _ in rows:
        texts[lang].update({lower(t) for t in TERM.findall(text)})
    kept = {lang: sorted((t for t, n in c.items() if n >= least), key=str.encode) for lang, c in texts.items()}
    groups = defaultdict(Counter)
    for text, lang, source in rows:
        groups[lang, source].update(t for t in map(lower, TERM.findall(text)) if t in set(kept[lang]))

    def shares(counts: Counter, terms: list[str]) -> dict[str, int]:
        return {t: 1 + 10**9 * (counts[t] + 5) // (sum(counts.values()) + 5 * len(terms)) for t in terms}

    out = []
    for lang, terms in kept.items():
        own = {s: shares(c, terms) for (l, s), c in groups.items() if l == lang}
        whole = shares(sum((c for (l, _), c in groups.items() if l == lang), Counter()), terms)
        for source, p in own.items():
            apart = [(s, sum(abs(p[t] - q[t]) for t in terms)) for s, q in own.items() if s != source]
            more = [(t, p[t] - whole[t]) for t in terms if groups[lang, source][t] and p[t] > whole[t]]
            for part, items, most in (("pair", apart, None), ("term", more, 50)):
                items = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                out += [(lang, source, part, item, value, rank + 1) for rank, (item, value) in enumerate(items)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in three languages, one source with a third of the rows, and odd values."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices(["a", "B", "é", "st", "ing", "漢", "Ö", "q"], k=rng.randint(1, 4))) for _ in range(160)]
    out = []
    for i in range(300):
        words = rng.choices(vocabulary[i % 7 :], k=rng.randint(0, 60))
        out.append((i, rng.choice([" ", "-", "1", "\n"]).join(words), "en" if i % 4 else "de", "s0" if i % 3 == 0 else f"s{i % 11}"))
    out += [(i, "only here", "fr", f"s{i % 3}") for i in range(400, 405)]
    out += [(500, None, None, None), (501, "", "", "x"), (502, "12 3", "en", None), (503, "a" * 9000, "en", "a\0b"), (1, out[1][1], *out[1][2:]), (504, "a b", "en\0x", "s")]
    return [(*r, "theirs") for r in out]


SCHEMA = "doc_id long, text string, lang string, source string, term string"


@pytest.mark.parametrize("shard, at_once, block, sources", [(1 << 18, 32, 1024, 256), (17, 2, 10, 4)])
def test_equals_plain_counting(spark, rows, monkeypatch, shard, at_once, block, sources):
    for name, value in {"SHARD_TERMS": shard, "SHARDS_AT_ONCE": at_once, "BLOCK_TERMS": block, "BLOCK_SOURCES": sources}.items():
        monkeypatch.setattr(source_audit, name, value)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = sorted(tuple(r) for r in source_audit.compare_sources(docs, 10).collect())
    assert got == expected(rows, 10)


def test_empty_table_and_no_kept_terms(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert source_audit.compare_sources(docs.limit(0)).count() == 0
    got = sorted(tuple(r) for r in source_audit.compare_sources(docs, 10**6).collect())
    assert got == expected(rows, 10**6) and {r[4] for r in got} == {0}


def test_transducer_knows_every_place():
    rng = random.Random(2)
    terms = sorted({"".join(rng.choices("abcé", k=rng.randint(1, 6))).encode() for _ in range(500)})
    built = transducer.build(terms)
    asked = [*terms, b"zz", b"abca" * 3, b"\xc3", *[t + b"x" for t in terms[:50]]]
    bounds = np.cumsum([0, *map(len, asked)])
    data = np.frombuffer(b"".join(asked), np.uint8)
    got = built.ordinals(data, bounds[:-1], bounds[1:], np.full(len(asked), built.root))
    places = {t: i for i, t in enumerate(terms)}
    assert got.tolist() == [places.get(t, -1) for t in asked]
    assert [built.spell(i) for i in range(len(terms))] == terms
    assert built.size() == len(terms)
    assert len(built.final) < 0.5 * sum(len(t) for t in terms), "endings are shared"

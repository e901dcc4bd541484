"""Toxicity scores on made-up texts: held-out accuracy, misspellings and odd rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from carelake.llm import toxicity

# Insults made up for the test; the other words are random syllables.
INSULTS = ["snarglefink", "blorptwit", "crudmuffin", "wazzockle"]
SYLLABLES = ["ba", "ter", "lo", "min", "ra", "ché", "so", "un", "pel"]


def prose(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def text(rng: random.Random, toxic: bool, count: int | None = None, insults: list[str] = INSULTS) -> str:
    words = prose(rng, count or rng.randint(5, 300))
    if toxic:
        words[rng.randrange(len(words))] = rng.choice(insults)
    return " ".join(words)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, i % 5 == 0), "theirs", 1.0) for i in range(1500)]
    labels = [(i, None if i % 11 == 0 else int(i % 5 == 0), "theirs") for i in range(1500)]
    rows += [(5000, None, None, None), (5001, "", None, None), (5002, " \n", None, None), (None, "ba ter", None, None)]
    rows += [(5003, " ".join(prose(rng, 60_000)[:-1] + [INSULTS[0]]), None, None), (5, rows[5][1], None, None), (5, rows[5][1], None, None)]
    labels += [(None, 1, None), (5000, 1, None), (9999, 0, None), (5, 1, None), (7, 3, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double"), spark.createDataFrame(labels, "doc_id long, toxic int, text string")


def test_finds_held_out_toxic_texts(tables):
    docs, labels = tables
    model = toxicity.train_on(docs, labels)
    got = toxicity.score_toxicity(docs, model).withColumn("held_out", toxicity.held_out()).toPandas()
    assert len(got) == docs.count() and got["score"].between(0, 1).all()
    held = got[got["held_out"] & (got["doc_id"] < 1500)]
    right = (held["score"] >= 0.5) == (held["doc_id"] % 5 == 0)
    assert len(held) > 200 and right.mean() > 0.97
    scores = got.drop_duplicates("doc_id").set_index("doc_id")["score"]
    assert scores[5003] >= 0.5, "one insult in a very long text"
    assert scores[5000] == scores[5001] == scores[5002] < 0.5


def test_unseen_misspellings_share_ngrams():
    rng = random.Random(6)
    toxic = [i % 3 == 0 for i in range(900)]
    model = toxicity.train([text(rng, t) for t in toxic], [int(t) for t in toxic])
    misspelt = ["snarglefinks", "SNARGLEFINK!!", "blorptwitt", "crudmuffinn", "wazzocklee"]
    texts = [text(rng, True, 30, [w]) for w in misspelt] + [text(rng, False, 30) for _ in range(20)]
    batch = pa.record_batch([pa.array(texts)], names=["text"])
    scores = [s for out in toxicity.judge(model)(iter([batch])) for s in out["score"].to_pylist()]
    assert min(scores[:5]) > 3 * max(scores[5:])


def test_one_class_or_no_labels(spark, tables):
    docs, labels = tables
    for some in (labels.limit(0), labels.where("toxic = 1")):
        model = toxicity.train_on(docs, some)
        assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == docs.count()
    assert toxicity.score_toxicity(docs.limit(0), toxicity.train_on(docs.limit(0), labels)).count() == 0

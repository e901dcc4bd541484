"""Toxicity of texts from subword-bag embeddings and a linear softmax.

A word is the bag of its character n-grams, a passage the average of its words'
embeddings, and a linear softmax over that average gives the chance that the
passage is toxic.  Embeddings and softmax are trained jointly.  A misspelt word
that training never saw shares most n-grams, hence most of its vector, with the
word that it was made from.

A document is as toxic as its most toxic passage, so one insult counts as much in
a long text as in a short one.  Training sees documents the same way: labels
belong to whole documents, and each round learns from the passage that stands
out most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.tasks import ship_by_value
from carelake.llm import words
from carelake.llm.common import documents
from carelake.llm.words import LOWER_ASCII, find_words, only_words, span_hashes, text_chunks

ship_by_value(__name__)
ship_by_value(words.__name__)

#: Most labelled documents of each class that training uses, and most characters of each.
SAMPLE_DOCUMENTS = 1500
SAMPLE_CHARACTERS = 8000
#: Words in a passage.
PASSAGE = 8
#: Lengths in bytes of a word's n-grams.  Words have no vector of their own, so that
#: n-grams carry the whole meaning and pass it on to misspelt words.
GRAMS = (3, 4, 5)
BUCKETS = 1 << 17
#: N-grams in fewer labelled texts keep a vector of zeros, since they would only tell single texts apart.
LEAST_TEXTS = 5
DIMENSIONS = 8
EPOCHS = 12
BATCH = 64
#: Toxic passages shown for each other one; the few there are repeat.
TOXIC_SHARE = 0.5
RATE = 0.3


@dataclass
class Model:
    """What each n-gram adds to the log odds, and the log odds of an empty passage.

    Averaging and the softmax's scores are linear, so the vectors and the weights
    fold into one number for each n-gram once training has ended.
    """

    pull: np.ndarray
    bias: float


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of some words, and the word that each belongs to.

    Words are in lower case and between marks, so that an n-gram at an edge
    differs from the same letters inside a word.
    """
    letters, bounds = only_words(LOWER_ASCII[data], starts, ends)
    count = len(starts)
    framed = np.zeros(len(letters) + 2 * count, np.uint64)
    edges = bounds + 2 * np.arange(count + 1)
    framed[np.arange(len(letters)) + 1 + 2 * np.repeat(np.arange(count), np.diff(bounds))] = letters
    framed[edges[:-1]], framed[edges[1:] - 1] = 256, 257
    framed = words.mix(framed + np.uint64(1))
    owner = np.repeat(np.arange(count), np.diff(edges))
    grams, owners = [], []
    for length in GRAMS:
        first = np.flatnonzero(owner[: max(len(owner) - length + 1, 0)] == owner[length - 1 :])
        grams.append(span_hashes(framed, first, first + length))
        owners.append(owner[first])
    return (np.concatenate(grams) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def passages(text_of: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The passage of each word, and the text of each passage.

    A text is cut into runs of PASSAGE words.  A shorter rest joins the run before it.
    """
    sizes = np.bincount(text_of, minlength=count)
    runs = np.maximum(sizes // PASSAGE, sizes > 0)
    place = np.arange(len(text_of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    run = np.minimum(place // PASSAGE, runs[text_of] - 1)
    return np.repeat(np.cumsum(runs) - runs, sizes) + run, np.repeat(np.arange(count), runs)


class Bags:
    """Words of many texts, each distinct word with its n-grams."""

    def __init__(self, texts: list[str]) -> None:
        data = np.frombuffer(b"".join(t.encode() for t in texts), np.uint8)
        bounds = np.r_[0, np.cumsum([len(t.encode()) for t in texts])].astype(np.int64)
        starts, ends, text_of = find_words(bounds, data)
        _, one, self.word = np.unique(words.word_hashes(LOWER_ASCII[data], starts, ends), return_index=True, return_inverse=True)
        self.gram, self.owner = subwords(data, starts[one], ends[one])
        order = np.argsort(self.owner, kind="stable")
        self.gram, self.owner = self.gram[order], self.owner[order]
        self.grams = np.bincount(self.owner, minlength=len(one))
        self.first_gram = np.cumsum(self.grams) - self.grams
        self.passage, self.text = passages(text_of, len(texts))
        self.size = np.bincount(self.passage, minlength=len(self.text))
        self.first_word = np.cumsum(self.size) - self.size

        self.held = np.divmod(np.unique(self.text[self.passage] * len(self.grams) + self.word), max(len(self.grams), 1))

    def texts_with_gram(self) -> np.ndarray:
        """Texts that hold each bucket's n-grams, once for each different word that has them."""
        texts = np.bincount(self.held[1], minlength=len(self.grams))
        return np.bincount(self.gram, texts[self.owner], minlength=BUCKETS)

    def log_odds(self, model: Model) -> np.ndarray:
        """Log odds of every passage."""
        pull = np.bincount(self.owner, model.pull[self.gram], minlength=len(self.grams)) / self.grams
        return np.bincount(self.passage, pull[self.word], minlength=len(self.text)) / self.size + model.bias

    def contrast(self, labels: np.ndarray) -> np.ndarray:
        """How much more toxic texts than others hold a passage's most telling word, in standard errors."""
        text, word = self.held
        held = [np.bincount(word[labels[text] == c], minlength=len(self.grams)) for c in (0, 1)]
        share = (held[0] + held[1] + 1) / (len(labels) + 2)
        error = np.sqrt(share * (1 - share) * (1 / (labels == 0).sum() + 1 / labels.sum()))
        apart = (held[1] / labels.sum() - held[0] / (labels == 0).sum()) / error
        return np.maximum.reduceat(apart[self.word], self.first_word)

    def features(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """N-gram buckets of some passages, each one's place in ``chosen``, and its share in the average."""
        place = np.repeat(np.arange(len(chosen)), self.size[chosen])
        word = self.word[spread(self.first_word[chosen], self.size[chosen])]
        gram = self.gram[spread(self.first_gram[word], self.grams[word])]
        share = 1 / (self.grams[word] * self.size[chosen][place])
        return gram, np.repeat(place, self.grams[word]), np.repeat(share, self.grams[word])


def spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each of several runs."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def strongest(scores: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The passage with the highest score of every text that has one."""
    order = np.lexsort((scores, text))
    return order[np.r_[text[order][1:] != text[order][:-1], True]] if len(order) else order


def train(texts: list[str], toxic: list[int]) -> Model:
    """Fit vectors and softmax by stochastic gradient steps with AdaGrad.

    Each epoch learns from the passage of every text that the model finds most
    toxic so far, and from one more at random of texts that are not toxic.  The
    first epoch has no model yet and goes by the words that toxic texts share.
    """
    labels = np.array(toxic, np.int64)
    model = Model(np.zeros(BUCKETS), float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))))
    bags = Bags(texts)
    if not len(bags.text) or labels.min() == labels.max():
        return model
    rng = np.random.default_rng(11)
    known = bags.texts_with_gram() >= LEAST_TEXTS
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)) * known[:, None]
    weights, biases = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.array([0.0, model.bias])
    seen_vectors, seen_weights, seen_biases = np.full(BUCKETS, 1e-8), np.full((DIMENSIONS, 2), 1e-8), np.full(2, 1e-8)
    for epoch in range(EPOCHS):
        scores = bags.log_odds(model) if epoch else bags.contrast(labels)
        picked = strongest(scores, bags.text)
        extra = strongest(rng.random(len(bags.text)), bags.text)
        shown = np.r_[picked, extra]
        clean, toxic_ones = shown[labels[bags.text[shown]] == 0], picked[labels[bags.text[picked]] == 1]
        chosen = rng.permutation(np.r_[clean, np.resize(toxic_ones, max(len(toxic_ones), int(TOXIC_SHARE * len(clean))))])
        for batch in np.array_split(chosen, -(-len(chosen) // BATCH)):
            gram, place, share = bags.features(batch)
            bag = np.stack([np.bincount(place, share * vectors[gram, k], minlength=len(batch)) for k in range(DIMENSIONS)], axis=1)
            score = bag @ weights + biases
            chance = np.exp(score - score.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(batch)), labels[bags.text[batch]]] -= 1
            back = chance @ weights.T
            used, at = np.unique(np.where(known[gram], gram, 0), return_inverse=True)
            slope = np.stack([np.bincount(at, share * back[place, k]) for k in range(DIMENSIONS)], axis=1)
            seen_vectors[used] += (slope**2).mean(axis=1)
            vectors[used] -= RATE * slope / np.sqrt(seen_vectors[used])[:, None] * known[used, None]
            for value, step, seen in ((weights, bag.T @ chance, seen_weights), (biases, chance.sum(axis=0), seen_biases)):
                seen += step**2
                value -= RATE / 3 * step / np.sqrt(seen)
        model = Model(vectors @ (weights[:, 1] - weights[:, 0]), float(biases[1] - biases[0]))
    return model


def judge(model: Model):
    """Add the chance that a text is toxic to the columns of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bounds, data in text_chunks(batch.column("text")):
                count = len(bounds) - 1
                scores = np.full(count, model.bias)
                starts, ends, text_of = find_words(bounds, data)
                if len(starts):
                    _, one, word = np.unique(words.word_hashes(LOWER_ASCII[data], starts, ends), return_index=True, return_inverse=True)
                    gram, owner = subwords(data, starts[one], ends[one])
                    pull = np.bincount(owner, model.pull[gram]) / np.bincount(owner)
                    passage, text = passages(text_of, count)
                    odds = np.bincount(passage, pull[word]) / np.bincount(passage) + model.bias
                    best = strongest(odds, text)
                    scores[text[best]] = odds[best]
                rest = [batch.column(i).slice(row, count) for i in range(batch.num_columns)]
                chance = 1 / (1 + np.exp(-np.clip(scores, -500, 500)))
                yield pa.RecordBatch.from_arrays([*rest, pa.array(chance)], names=[*batch.schema.names, "score"])

    return run


def held_out() -> Column:
    """Whether a document is kept from training: the CRC-32 of its id, as text, modulo 5 is 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on a bounded sample of labelled documents that are not held out.

    Each class gives up to SAMPLE_DOCUMENTS documents, those with the least hash
    of their id, and each of these a part of up to SAMPLE_CHARACTERS characters.
    A document with several labels counts as toxic if one of them says so.
    """
    order = F.xxhash64(F.lit("toxicity"), "doc_id")
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    classes = [usable.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(SAMPLE_DOCUMENTS) for c in (0, 1)]
    chosen = classes[0].unionByName(classes[1])
    start = F.pmod(order, F.greatest(F.char_length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1) + 1
    part = F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARACTERS)).alias("part")
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", part).join(F.broadcast(chosen), "doc_id")
    once = texts.groupBy("doc_id").agg(F.min("part").alias("part"), F.first("toxic").alias("toxic"))
    sample = once.orderBy("doc_id").collect()
    return train([r["part"] for r in sample], [r["toxic"] for r in sample])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score every document (doc_id, text) from 0 to 1.

    A null or empty text gets the score of an empty passage.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge(model), f"doc_id {kind}, text string, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, learned from labelled documents that are not held out."""
    docs = documents(spark, root)
    scored = score_toxicity(docs, train_on(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

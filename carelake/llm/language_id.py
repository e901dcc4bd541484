"""Language identification by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.tasks import ship_by_value
from carelake.llm.common import documents
from carelake.llm.words import BYTE_VALUES, LOWER_ASCII, find_words, mix, only_words, span_hashes, text_chunks, word_hashes

ship_by_value("carelake.llm.words")
ship_by_value(__name__)

#: The labelled sample: passages per language, and their length in characters.
SAMPLE_PASSAGES, PASSAGE = 500, 2000
#: Hashed features, and bytes of the affixes and inner n-grams among them.
FEATURES = 1 << 18
AFFIXES = (1, 2, 3, 4)
GRAM = 3
#: Words of a training sequence, of a piece in one language within it, and of a block in prediction.
SEQUENCE, PIECE, BLOCK = 96, 24, 32
EPOCHS, BATCH, RATE = 4, 128, 0.5
#: A document whose best language has less than this share of its words is rejected.
LEAST_SCORE = 0.5

IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = IS_LETTER[128:] = True


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray  # features x languages
    transitions: np.ndarray  # languages x languages, from row to column


def features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and the word that each belongs to: the word itself, its affixes and n-grams."""
    data = LOWER_ASCII[data]
    values = BYTE_VALUES[data]
    words = np.arange(len(starts))
    spans = [(starts, ends, words, 0)]
    for n in AFFIXES:
        spans.append((starts, np.minimum(starts + n, ends), words, n))
        spans.append((np.maximum(ends - n, starts), ends, words, n + len(AFFIXES)))
    count = np.maximum(ends - starts - GRAM + 1, 0)
    owner = np.repeat(words, count)
    first = starts[owner] + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    spans.append((first, first + GRAM, owner, 99))
    begin, end, owner, kind = (np.concatenate([np.broadcast_to(s[i], len(s[0])) for s in spans]) for i in range(4))
    hashed = mix(span_hashes(values, begin, end) + kind.astype(np.uint64))
    return (hashed % np.uint64(FEATURES)).astype(np.int32), owner


def emissions(weights: np.ndarray, feature: np.ndarray, owner: np.ndarray, words: int) -> np.ndarray:
    """Score of every language for every word."""
    scores = weights[feature]
    return np.stack([np.bincount(owner, scores[:, k], minlength=words) for k in range(weights.shape[1])], axis=1)


def marginals(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences of equal length.

    ``scores`` is sequences x words x languages.  Returns the probability of
    each language for each word and the expected number of each transition.
    """
    steps = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, scores.shape[1]):
        a = (ahead[:, t - 1] @ steps) * local[:, t]
        ahead[:, t] = a / a.sum(axis=1, keepdims=True)
    for t in range(scores.shape[1] - 2, -1, -1):
        b = (behind[:, t + 1] * local[:, t + 1]) @ steps.T
        behind[:, t] = b / b.sum(axis=1, keepdims=True)
    both = ahead * behind
    pairs = ahead[:, :-1, :, None] * steps * (behind * local)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return both / both.sum(axis=2, keepdims=True), pairs.sum(axis=(0, 1))


def train(texts: list[str], labels: list[str], seed: int = 7) -> Model:
    """Fit weights and transitions to labelled passages.

    Passages are cut into pieces that follow each other in random order, as in
    text that switches languages, and the likelihood of the labels is raised
    by gradient steps.
    """
    languages = sorted(set(labels))
    chunks = list(text_chunks(pa.array(texts, pa.string()), SAMPLE_PASSAGES * PASSAGE * 4 * max(1, len(languages))))
    if not chunks:
        return Model(languages, np.zeros((FEATURES, len(languages)), np.float32), np.zeros((len(languages),) * 2))
    _, bounds, data = chunks[0]
    starts, ends, text_of = find_words(bounds, data)
    gold = np.searchsorted(languages, labels)[text_of]
    rng = np.random.default_rng(seed)
    weights = np.zeros((FEATURES, len(languages)))
    transitions = np.zeros((len(languages),) * 2)
    slopes, steps = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    pieces = np.array_split(np.arange(len(starts)), max(1, len(starts) // PIECE))
    for _ in range(EPOCHS):
        order = np.concatenate([pieces[i] for i in rng.permutation(len(pieces))])
        length = min(SEQUENCE, len(order))
        if not length:
            break
        rows = order[: len(order) // length * length].reshape(-1, length)
        for batch in np.array_split(rows, -(-len(rows) // BATCH)):
            words = batch.ravel()
            letters, edges = only_words(data, starts[words], ends[words])
            feature, owner = features(letters, edges[:-1], edges[1:])
            scores = emissions(weights, feature, owner, len(words)).reshape(*batch.shape, -1)
            chance, pairs = marginals(scores, transitions)
            error = -chance.reshape(len(words), -1)
            error[np.arange(len(words)), gold[words]] += 1
            used, place = np.unique(feature, return_inverse=True)
            slope = np.stack([np.bincount(place, error[owner, k]) for k in range(len(languages))], axis=1) / len(words)
            slopes[used] += slope**2
            weights[used] += RATE * slope / np.sqrt(slopes[used])
            seen = np.zeros_like(transitions)
            np.add.at(seen, (gold[batch[:, :-1]].ravel(), gold[batch[:, 1:]].ravel()), 1)
            slope = (seen - pairs) / len(words)
            steps += slope**2
            transitions += RATE * slope / np.sqrt(steps)
    return Model(languages, weights.astype(np.float32), transitions)


def label_words(model: Model, scores: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """Probability of each language for each word of texts of any length.

    Every text is cut into blocks.  All blocks first multiply their transition
    matrices at once; then messages pass from block to block within each text;
    then they pass through all blocks at once.  The result is that of a plain
    forward-backward pass.
    """
    count, size = len(scores), len(model.languages)
    words = np.bincount(text_of, minlength=texts)
    blocks = -(-words // BLOCK)
    first_block, first_word = np.cumsum(blocks) - blocks, np.cumsum(words) - words
    place = np.arange(count) - first_word[text_of]
    row, column = first_block[text_of] + place // BLOCK, place % BLOCK
    total = int(blocks.sum())
    local = np.ones((total, BLOCK, size))
    local[row, column] = np.exp(scores - scores.max(axis=1, keepdims=True))
    used = np.zeros((total, BLOCK), bool)
    used[row, column] = True
    steps = np.exp(model.transitions - model.transitions.max())

    through = np.broadcast_to(np.eye(size), (total, size, size)).copy()
    for t in range(BLOCK):
        step = (through @ steps) * local[:, t, None, :]
        step /= step.sum(axis=(1, 2), keepdims=True)
        through = np.where(used[:, t, None, None], step, through)

    enter, leave = np.ones((total, size)), np.ones((total, size))
    for k in range(1, int(blocks.max(initial=0))):
        now = (first_block + k)[blocks > k]
        message = (enter[now - 1][:, None, :] @ through[now - 1])[:, 0]
        enter[now] = message / message.sum(axis=1, keepdims=True)
        now = (first_block + blocks - 1 - k)[blocks > k]
        message = (through[now + 1] @ leave[now + 1][:, :, None])[:, :, 0]
        leave[now] = message / message.sum(axis=1, keepdims=True)

    ahead = np.empty_like(local)
    message = enter
    for t in range(BLOCK):
        step = (message @ steps) * local[:, t]
        message = np.where(used[:, t, None], step / step.sum(axis=1, keepdims=True), message)
        ahead[:, t] = message
    message = leave
    for t in range(BLOCK - 1, -1, -1):
        ahead[:, t] *= message
        step = (local[:, t] * message) @ steps.T
        message = np.where(used[:, t, None], step / step.sum(axis=1, keepdims=True), message)
    chance = ahead[row, column]
    return chance / chance.sum(axis=1, keepdims=True)


def identify(model: Model):
    """The language with the largest share of each text's letters, and that share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for row, bounds, data in text_chunks(texts):
                count = len(bounds) - 1
                starts, ends, text_of = find_words(bounds, data)
                letters = np.r_[0, np.cumsum(IS_LETTER[data])]
                names, scores = np.full(count, "und", object), np.zeros(count)
                if len(starts) and model.languages:
                    # Equal words have equal scores, so each is scored once.
                    _, one, word = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
                    raw = emissions(model.weights, *features(data, starts[one], ends[one]), len(one))
                    chance = label_words(model, raw[word], text_of, count) * (letters[ends] - letters[starts])[:, None]
                    share = np.stack([np.bincount(text_of, c, minlength=count) for c in chance.T], axis=1)
                    scores = share.max(axis=1) / np.maximum(share.sum(axis=1), 1e-9)
                    names = np.array(model.languages, object)[share.argmax(axis=1)]
                    ascii_letters = np.diff(np.r_[0, np.cumsum(IS_LETTER[data] & (data < 128))][bounds])
                    for i in np.flatnonzero(ascii_letters == 0):
                        if not any(c.isalpha() for c in data[bounds[i] : bounds[i + 1]].tobytes().decode("utf-8", "ignore")):
                            names[i], scores[i] = "und", 0.0
                rest = [batch.column(i).slice(row, count) for i in range(batch.num_columns)]
                yield pa.RecordBatch.from_arrays(
                    [*rest, pa.array(names, pa.string()), pa.array(np.minimum(scores, 1.0))],
                    names=[*batch.schema.names, "lang_pred", "score"],
                )

    return run


def held_out() -> Column:
    """Whether a document is kept from training: the CRC-32 of its id, as text, modulo 4 is 2."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on(docs: DataFrame) -> Model:
    """Train on a bounded sample of documents that have a language and are not held out.

    Each language gives up to 500 documents, chosen by a hash of the id, and
    each of those a passage of up to 2,000 characters.
    """
    order = F.xxhash64("doc_id")
    start = F.pmod(order, F.greatest(F.char_length("text") - PASSAGE, F.lit(0)) + 1) + 1
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    ranked = labelled.select("lang", "doc_id", F.substring("text", start.cast("int"), F.lit(PASSAGE)).alias("passage")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id", "passage"))
    )
    sample = ranked.where(F.col("rank") <= SAMPLE_PASSAGES).select("lang", "passage").orderBy("lang", "rank").collect()
    return train([r["passage"] for r in sample], [r["lang"] for r in sample])


def predict_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred and score to doc_id and text.

    A text that is null or has no letter is ``und`` with score 0.
    """
    return docs.select("doc_id", "text").mapInArrow(identify(model), "doc_id long, text string, lang_pred string, score double")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents that are mostly in one language, with all their columns.

    Rejected are texts without letters and those of which no language has half.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index("text")]
    plain = docs.toDF(*names).withColumn("text", F.col(text))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    judged = plain.mapInArrow(identify(train_on(docs)), f"{schema}, lang_pred string, score double")
    kept = judged.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SCORE))
    return kept.select(*names).toDF(*docs.columns)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = documents(spark, root)
    predicted = predict_languages(docs, train_on(docs))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

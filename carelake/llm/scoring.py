"""Scoring texts by logistic mixing of context models."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.tasks import ship_by_value
from carelake.llm.common import documents, in_small_batches, stored
from carelake.llm.counts import pieces, total_counts
from carelake.llm.words import BASES, BYTE_VALUES, LOWER_ASCII, find_words, only_words, span_hashes, text_chunks, word_hashes

ship_by_value("carelake.llm.words")
ship_by_value("carelake.llm.counts")
ship_by_value(__name__)

#: Slots (as powers of two) of the predictors by context: one, two and four letters, and the word so far.
SLOTS = (16, 18, 20, 21)
OFFSETS = np.cumsum([0, *(2 << s for s in SLOTS)])
#: Letters at the start of a word for which each predictor's context holds letters of the words before.
REACH = (0, 1, 3, 0)
#: What stands before a text: nothing but a blank.
START = np.uint32(32)
#: Letters of a word to spell: those whose probability depends on the text before the word, the others, or all.
HEAD, TAIL, ALL = (0, max(REACH)), (max(REACH), 1 << 62), (0, 1 << 62)
#: An odd factor that spreads the bytes before a word, and its inverse modulo 2**32.
SPREAD = 0x9E3779B1
GATHERED = pow(SPREAD, -1, 1 << 32)
#: Added to both counts of a slot.
PRIOR = 0.4
#: Times that the weights of all tasks are averaged, decisions of one online step, and learning rate.
ROUNDS, BATCH, RATE = 2, 2048, 0.2
#: Weight sets: letters of the word so far (up to 3) and how often (as a power of two, up to 7) it was seen.
GATES = 32
#: Steps of the refinement between log odds of -8 and 8, and of the finer table that is looked up.
STEPS, FINE = 33, 4097
#: The most frequent words that every task holds; the others are joined.
FREQUENT = 1 << 18
#: Words that a task scores at a time.
WORDS = 1 << 14
#: Stands for the end of a text among the words.
END = np.int64(0)
SMOOTHING = 0.1
#: Log10 probability below which a spelling no longer matters beside a whole-word count.
LEAST_SPELLED = -60.0


@dataclass(frozen=True)
class Code:
    """A prefix code: length, bits and tree nodes for each symbol."""

    length: np.ndarray
    bits: np.ndarray
    nodes: np.ndarray


@dataclass(frozen=True)
class Model:
    code: Code
    odds: list[np.ndarray]  # log odds of the slots of each predictor
    level: np.ndarray  # how often slots of the last predictor were met
    weights: np.ndarray  # predictors x gates
    logs: np.ndarray  # log10 probability by bit, gate and fine step of the mixed log odds
    share: float = 0.5  # weight of whole-word counts against spelling


def prefix_code(frequency: np.ndarray) -> Code:
    """The Huffman code of the symbols, so that frequent ones take few binary decisions."""
    heap = [(int(f) + 1, i, (i,)) for i, f in enumerate(frequency)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in frequency]
    for node in range(len(frequency) - 1):
        (a, _, zeros), (b, _, ones) = heapq.heappop(heap), heapq.heappop(heap)
        for bit, symbols in enumerate((zeros, ones)):
            for s in symbols:
                paths[s].append((node, bit))
        heapq.heappush(heap, (a + b, len(frequency) + node, zeros + ones))
    longest = max(map(len, paths))
    bits, nodes = np.zeros((len(paths), longest), np.uint8), np.zeros((len(paths), longest), np.uint32)
    for s, path in enumerate(paths):
        for k, (node, bit) in enumerate(reversed(path)):
            bits[s, k], nodes[s, k] = bit, node
    return Code(np.array([len(p) for p in paths]), bits, nodes)


def decisions(code: Code, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray, part: tuple[int, int] = ALL):
    """The binary decisions that spell a part of words: word, bit, slot of each predictor and letters so far (up to 4).

    A word is its bytes and a blank; an empty one stands for the end of a text
    and is a single zero.  Contexts go on in the four bytes before the word (a
    blank and three letters); only the last predictor's begins with the word.
    """
    skipped, stop = part
    size = np.minimum(ends - starts + 1, stop)
    first = np.cumsum(size) - size
    word = np.repeat(np.arange(len(starts)), size)
    letter = np.arange(len(word)) - first[word]
    stream = np.r_[data, np.uint8(0)][np.minimum(starts[word] + letter, len(data))]
    whole = ends - starts < stop
    stream[(first + size - 1)[whole]] = np.where(ends > starts, 32, 0)[whole]
    wide = np.r_[np.zeros(4, np.uint32), stream.astype(np.uint32)]
    near = np.minimum(letter, 4)
    four = (before.astype(np.uint64)[word] << (8 * near).astype(np.uint64)).astype(np.uint32)
    for k in range(1, 5):
        four |= np.where(letter >= k, wide[4 - k : len(wide) - k], np.uint32(0)) << np.uint32(8 * k - 8)
    prefix = (span_hashes(BYTE_VALUES[stream], first[word], first[word] + letter) >> np.uint64(32)).astype(np.uint32)
    length = np.where(letter >= skipped, code.length[stream], 0)
    each = np.repeat(np.arange(len(stream)), length)
    step = np.arange(len(each)) - np.repeat(np.cumsum(length) - length, length)
    at = stream[each] * np.int64(code.bits.shape[1]) + step
    node = code.nodes.ravel()[at] * np.uint32(0x9E3779B1)
    slots = []
    for context, power in zip((four & np.uint32(0xFF), four & np.uint32(0xFFFF), four, prefix), SLOTS, strict=True):
        mixed = context * np.uint32(0x85EBCA6B)
        mixed = ((mixed ^ mixed >> np.uint32(15))[each] ^ node) * np.uint32(0xC2B2AE35)
        slots.append((mixed ^ mixed >> np.uint32(16)) * np.uint32(0x27D4EB2F) >> np.uint32(32 - power))
    return word[each], code.bits.ravel()[at], slots, near[each]


def gate_of(letters: np.ndarray, level: np.ndarray) -> np.ndarray:
    return np.minimum(letters, 3) * 8 + level


def log_probabilities(model: Model, bit: np.ndarray, slots: list[np.ndarray], letters: np.ndarray) -> np.ndarray:
    """Mix the predictors' log odds by the weights of the gate and look the refined result up."""
    gate = gate_of(letters, model.level[slots[-1]])
    mixed = np.zeros(len(bit), np.float32)
    for odds, weights, slot in zip(model.odds, model.weights, slots, strict=True):
        mixed += odds[slot] * weights[gate]
    step = (np.clip(mixed, -8, 8) * ((FINE - 1) / 16) + FINE // 2).astype(np.int32)
    return model.logs.ravel()[(bit * np.int32(GATES) + gate) * np.int32(FINE) + step]


def spell(model: Model, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray, part: tuple[int, int] = ALL) -> np.ndarray:
    """Log10 probability of the spelling of a part of each word, after the four bytes before it."""
    out = [np.zeros(0)]
    for k in range(0, len(starts), WORDS):
        some = slice(k, k + WORDS)
        word, *rest = decisions(model.code, data, starts[some], ends[some], before[some], part)
        out.append(np.bincount(word, log_probabilities(model, *rest), minlength=len(starts[some])))
    return np.concatenate(out)


def levels(total: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1 + np.maximum(total, 0)), 7).astype(np.int32)


def tables_of(counts: np.ndarray) -> list[np.ndarray]:
    """The zeros and ones of the slots of each predictor."""
    return [counts[a:b].reshape(-1, 2) for a, b in zip(OFFSETS[:-1], OFFSETS[1:], strict=True)]


def unseen(code: Code, tables: Broadcast[list[np.ndarray]], words: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Log odds of each predictor, gate and bit of the decisions that spell words, some words at a time.

    Spelling matters for words that training did not meet.  So each word is
    taken out of the counts before it is predicted: with all its occurrences,
    or with the one at hand where a context holds letters of the word before.
    """
    data, starts, ends = word_bytes(words.column("word"))
    before = bytes_before(words)
    often = words.column("n").to_numpy()
    for k in range(0, len(starts), WORDS):
        some = slice(k, k + WORDS)
        word, bit, slots, letters = decisions(code, data, starts[some], ends[some], before[some])
        all_own = often[some][word]
        inputs, total = np.empty((len(slots), len(bit)), np.float32), np.zeros(0)
        for row, table, slot, reach in zip(inputs, tables.value, slots, REACH, strict=True):
            own = np.where(letters < reach, 1, all_own)
            zeros = np.maximum(table[slot, 0] - own * (bit == 0), 0)
            ones = np.maximum(table[slot, 1] - own * (bit == 1), 0)
            total = zeros + ones
            row[:] = np.log((ones + PRIOR) / (zeros + PRIOR))
        yield inputs, gate_of(letters, levels(total)), bit


def learn_weights(code: Code, tables: Broadcast[list[np.ndarray]], before: np.ndarray):
    """Refine the gated weights online over a task's words; a gate's decisions say how much its weights count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slopes, uses = before.copy(), np.full_like(before, 1e-3), np.zeros(GATES)
        for words in batches:
            for inputs, gate, bit in unseen(code, tables, words):
                uses += np.bincount(gate, minlength=GATES)
                for k in range(0, len(bit), BATCH):
                    x, g, y = inputs[:, k : k + BATCH], gate[k : k + BATCH], bit[k : k + BATCH]
                    error = y - 1 / (1 + np.exp(-(x * weights[:, g]).sum(axis=0)))
                    slope = np.stack([np.bincount(g, error * row, minlength=GATES) for row in x])
                    slopes += slope**2
                    weights += RATE * slope / np.sqrt(slopes)
        cells = pa.array(np.arange(weights.size))
        yield pa.RecordBatch.from_arrays([cells, pa.array(np.tile(uses, len(weights))), pa.array((weights * uses).ravel())], names=["cell", "uses", "total"])

    return run


def mixed_odds(inputs: np.ndarray, weights: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return np.clip((inputs * weights[:, gate]).sum(axis=0), -8, 8)


def learn_refinement(code: Code, tables: Broadcast[list[np.ndarray]], weights: np.ndarray):
    """What came of mixed predictions: decisions and ones by gate and step of the log odds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, ones = np.zeros((2, GATES * STEPS))
        for words in batches:
            for inputs, gate, bit in unseen(code, tables, words):
                near = gate * STEPS + np.rint((mixed_odds(inputs, weights, gate) + 8) * ((STEPS - 1) / 16)).astype(np.int64)
                uses += np.bincount(near, minlength=len(uses))
                ones += np.bincount(near, bit, minlength=len(uses))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(uses))), pa.array(uses), pa.array(ones)], names=["cell", "uses", "total"])

    return run


def summed(words: DataFrame, learn, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Add up what all tasks learned for each of a fixed number of cells."""
    parts = words.select("word", "before", "n").mapInArrow(learn, "cell long, uses double, total double")
    uses, total = np.zeros((2, cells))
    for cell, *sums in parts.groupBy("cell").agg(F.sum("uses"), F.sum("total")).collect():
        uses[cell], total[cell] = sums
    return uses, total


def fit_mixer(code: Code, counts: np.ndarray, words: DataFrame) -> Model:
    """Learn the gated weights over all training words, then the refinement.

    In each round every task refines the weights on its own words; their mean,
    by the number of decisions, is where the next round begins.  The refinement
    is the average of the mixed prediction and what such predictions came to.
    """
    tables = [t.astype(np.float32) for t in tables_of(counts)]
    shared = words.sparkSession.sparkContext.broadcast(tables)
    weights = np.full((len(SLOTS), GATES), 0.3)
    for _ in range(ROUNDS):
        uses, total = (x.reshape(weights.shape) for x in summed(words, learn_weights(code, shared, weights), weights.size))
        weights = np.where(uses > 0, total / np.maximum(uses, 1), weights)
    uses, ones = (x.reshape(GATES, STEPS) for x in summed(words, learn_refinement(code, shared, weights), GATES * STEPS))
    shared.destroy()
    scale, fine = np.linspace(-8, 8, STEPS), np.linspace(-8, 8, FINE)
    refined = (ones + 20 / (1 + np.exp(-scale))) / (uses + 20)
    one = np.stack([(1 / (1 + np.exp(-fine)) + np.interp(fine, scale, row)) / 2 for row in refined])
    one = np.clip(one, 1e-6, 1 - 1e-6)
    odds = [np.log((t[:, 1] + PRIOR) / (t[:, 0] + PRIOR)).astype(np.float32) for t in tables]
    return Model(code, odds, levels(tables[-1].sum(axis=1)).astype(np.uint8), weights.astype(np.float32), np.log10([1 - one, one]).astype(np.float32))


def spans(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every token: the words, then an end for each text."""
    starts, ends, text_of = find_words(bounds, data)
    count = len(bounds) - 1
    finish = np.full(count, len(data))
    return np.r_[starts, finish], np.r_[ends, finish], np.r_[text_of, np.arange(count)]


def tokens(bounds: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, start, end and text number of every token of texts in lower case."""
    starts, ends, text_of = spans(bounds, letters)
    words = len(starts) - len(bounds) + 1
    hashes = word_hashes(letters, starts[:words], ends[:words]).view(np.int64)
    return np.r_[hashes, np.full(len(bounds) - 1, END)], starts, ends, text_of


def texts_before(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """The four bytes before each token of ``tokens``, the nearest lowest, as if single blanks parted the words."""
    words = len(starts) - count
    size, own = (ends - starts)[:words], text[:words]
    last, second, third = (letters[np.maximum(ends[:words] - k, 0)].astype(np.uint32) for k in (1, 2, 3))
    follows = np.r_[False, own[1:] == own[:-1]][:words]
    earlier = np.where(follows, np.r_[np.uint32(0), last[:-1]][:words], np.uint32(0))
    second = np.where(size > 1, second, START)
    third = np.where(size > 2, third, np.where(size == 2, START, earlier))
    after = START | last << np.uint32(8) | second << np.uint32(16) | third << np.uint32(24)
    finish = np.full(count, START)
    finals = np.flatnonzero(np.r_[~follows[1:], True][:words])
    finish[own[finals]] = after[finals]
    return np.r_[np.where(follows, np.r_[START, after[:-1]][:words], START), finish]


def openings(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first letters of each token, each as one number with its place in the word and the four bytes before it.

    Returns the numbers and their tokens.  All contexts of such a letter follow
    from its number, and there are far fewer different ones than words.
    """
    padded, context, out = np.r_[letters, np.zeros(HEAD[1], np.uint8)], before.astype(np.uint64), []
    for k in range(HEAD[1]):
        letter = np.where(starts + k < ends, padded[starts + k], np.where(ends > starts, 32, 0)).astype(np.uint64)
        there = np.flatnonzero(starts + k <= ends)
        out.append((np.uint64(k << 40) | context[there] << np.uint64(8) | letter[there], there))
        context = (context << np.uint64(8) | letter) & np.uint64(0xFFFFFFFF)
    keys, token = zip(*out, strict=True)
    return np.concatenate(keys), np.concatenate(token)


def letters_of(keys: np.ndarray):
    """Undo ``openings``: for each place in a word, which numbers belong there and what ``decisions`` needs to spell their letters."""
    for k in range(HEAD[1]):
        chosen = np.flatnonzero(keys >> np.uint64(40) == k)
        context = (keys[chosen] >> np.uint64(8)).astype(np.uint32)
        letters = [context >> np.uint32(8 * j) for j in reversed(range(k))] + [keys[chosen]]
        starts = np.arange(len(chosen)) * (k + 1)
        yield chosen, (np.stack([x.astype(np.uint8) for x in letters], axis=1).ravel(), starts, starts + k + 1, context >> np.uint32(8 * k), (k, k + 1))


class OpeningLogs:
    """Log10 probabilities of openings; a task remembers those that it met."""

    def __init__(self, model: Model):
        self.model = model
        self.keys, self.logs = np.full(1 << 20, np.iinfo(np.uint64).max), np.zeros(1 << 20)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = keys * np.uint64(BASES[0]) >> np.uint64(44)
        logs, new = self.logs[place], np.flatnonzero(self.keys[place] != keys)
        distinct, first, same = np.unique(keys[new], return_index=True, return_inverse=True)
        found = np.zeros(len(distinct))
        for chosen, letters in letters_of(distinct):
            found[chosen] = spell(self.model, *letters)
        logs[new] = found[same]
        self.keys[place[new[first]]], self.logs[place[new[first]]] = distinct, found
        return logs


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of some texts, each with the bytes before one of its occurrences.

    The occurrence is that whose bytes are least once spread, which picks the
    same one however texts are dealt to tasks, and favours no letter.
    """
    for batch in batches:
        for _, bounds, data in text_chunks(batch.column("text"), 1 << 20):
            letters = LOWER_ASCII[data]
            hashes, starts, ends, text = tokens(bounds, letters)
            token, first, same, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            before = np.full(len(token), np.iinfo(np.uint32).max, np.uint32)
            np.minimum.at(before, same, (texts_before(letters, starts, ends, text, len(bounds) - 1) + np.uint32(1)) * np.uint32(SPREAD))
            written, edges = only_words(letters, starts[first], ends[first])
            word = pa.StringArray.from_buffers(len(token), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(written))
            yield pa.RecordBatch.from_arrays([pa.array(token), word, pa.array(before.astype(np.int64)), pa.array(n)], names=["token", "word", "before", "n"])


def bytes_before(words: pa.RecordBatch) -> np.ndarray:
    """The four bytes before the occurrence of each word that ``count_words`` picked."""
    return words.column("before").to_numpy().astype(np.uint32) * np.uint32(GATHERED) - np.uint32(1)


def word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts and ends of a column of words."""
    chunks = list(text_chunks(words, 1 << 40))
    if not chunks:
        return np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, bounds, data = chunks[0]
    return data, bounds[:-1], bounds[1:]


def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte occurs in the training texts, with a blank after each word and a zero after each text."""
    counts = np.zeros(256, np.int64)
    for batch in batches:
        data, starts, ends = word_bytes(batch.column("word"))
        often = batch.column("n").to_numpy()
        np.add.at(counts, data[starts[0] : ends[-1]] if len(starts) else data, np.repeat(often, ends - starts))
        np.add.at(counts, np.where(ends > starts, 32, 0), often)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(counts)], names=["letter", "n"])


def add_contexts(counts: np.ndarray, k: int, bit: np.ndarray, slot: np.ndarray, often: np.ndarray, chosen: np.ndarray) -> None:
    np.add.at(counts, slot[chosen].astype(np.int64) * 2 + (bit[chosen] + OFFSETS[k]), often[chosen])


def gather(code: Code):
    """Count the zeros and ones that followed each context inside the words of a task's part of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(OFFSETS[-1], np.int64)
        for batch in batches:
            data, starts, ends = word_bytes(batch.column("word"))
            often = batch.column("n").to_numpy()
            word, bit, slots, letters = decisions(code, data, starts, ends, np.full(len(starts), START))
            for k, slot in enumerate(slots):
                add_contexts(counts, k, bit, slot, often[word], letters >= REACH[k])
        yield pa.RecordBatch.from_arrays([*pieces(counts)], names=["piece", "counts"])

    return run


def count_openings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different openings of the words of some texts and how often each occurs, in few parts."""
    kept, size = [], 0
    for batch in batches:
        for _, bounds, data in text_chunks(batch.column("text"), 1 << 20):
            letters = LOWER_ASCII[data]
            starts, ends, text = spans(bounds, letters)
            keys, _ = openings(letters, starts, ends, texts_before(letters, starts, ends, text, len(bounds) - 1))
            kept.append(np.unique(keys, return_counts=True))
            size += len(kept[-1][0])
            if size > 1 << 20:
                yield added_up(kept)
                kept, size = [], 0
    if kept:
        yield added_up(kept)


def added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, same = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    often = np.zeros(len(keys), np.int64)
    np.add.at(often, same, np.concatenate([n for _, n in parts]))
    return keys, often


def gather_across(code: Code):
    """Count the zeros and ones that followed each context that holds letters of the words before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(OFFSETS[-1], np.int64)
        for keys, often in count_openings(batches):
            for chosen, letters in letters_of(keys):
                word, bit, slots, so_far = decisions(code, *letters)
                for k, slot in enumerate(slots):
                    add_contexts(counts, k, bit, slot, often[chosen][word], so_far < REACH[k])
        yield pa.RecordBatch.from_arrays([*pieces(counts)], names=["piece", "counts"])

    return run


def score(model: Model, frequent: np.ndarray, base_logs: np.ndarray, whole: np.ndarray, tails: np.ndarray, share: float):
    """Sums over the frequent words of each text, and its other words with their spelling's probability."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening_logs = OpeningLogs(model)
        for batch in batches:
            for row, bounds, data in text_chunks(batch.column("text")):
                count = len(bounds) - 1
                letters = LOWER_ASCII[data]
                token, starts, ends, text = tokens(bounds, letters)
                before = texts_before(letters, starts, ends, text, count)
                keys, opened = openings(letters, starts, ends, before)
                spelled = np.bincount(opened, opening_logs(keys), minlength=len(token))
                at = np.minimum(np.searchsorted(frequent, token), max(len(frequent) - 1, 0))
                known = frequent[at] == token if len(frequent) else np.zeros(len(token), bool)
                rare = np.flatnonzero(~known)
                rare = rare[np.argsort(text[rare], kind="stable")]
                _, one, same = np.unique(token[rare], return_index=True, return_inverse=True)
                spelled[rare] += spell(model, letters, starts[rare[one]], ends[rare[one]], before[rare[one]], TAIL)[same]
                logs = np.log10(whole[at[known]] + (1 - share) * 10.0 ** (spelled[known] + tails[at[known]]))
                edges = np.r_[0, np.cumsum(np.bincount(text[rare], minlength=count))].astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(token[rare]), pa.array(spelled[rare])], names=["token", "spelled"])
                columns = [
                    batch.column("doc_id").slice(row, count),
                    pa.array(np.bincount(text, minlength=count)),
                    pa.array(np.bincount(text[known], minlength=count)),
                    pa.array(np.bincount(text[known], base_logs[at[known]], minlength=count)),
                    pa.array(np.bincount(text[known], logs, minlength=count)),
                    pa.ListArray.from_arrays(pa.array(edges), pairs),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "n_frequent", "base", "sum", "rare"])

    return run


def spell_words(model: Model):
    """The count of each word and its spelling's log10 probability."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("n"), pa.array(spell(model, *word_bytes(batch.column("word")), bytes_before(batch)))], names=["n", "spelled"])

    return run


def similar_words(words: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean count, mean log10 spelling probability and occurrences of groups of all words that are alike in both.

    Counts in a group differ by about 1% and probabilities by a twentieth of a
    power of ten, so the number of groups stays small however many words there are.
    """
    spelled = words.select("word", "before", "n").mapInArrow(spell_words(model), "n long, spelled double")
    spelled = spelled.withColumn("spelled", F.greatest("spelled", F.lit(LEAST_SPELLED)))
    groups = spelled.groupBy(F.round(F.log2("n") * 64).alias("size"), F.round(F.col("spelled") * 20).alias("level"))
    rows = groups.agg(F.avg("n").alias("n"), F.avg("spelled").alias("spelled"), F.sum("n").alias("uses")).toArrow()
    return tuple(rows[c].to_numpy() for c in ("n", "spelled", "uses"))


def fit_share(n: np.ndarray, spelled: np.ndarray, uses: np.ndarray, total: int) -> float:
    """Weight of whole-word counts under which the training words, each left out of its count, are most probable."""
    share = 0.5
    for _ in range(30):
        whole = share * np.maximum(n - 1, 0) / max(total - 1, 1)
        share = float(np.average(whole / (whole + (1 - share) * 10.0**spelled), weights=uses)) if len(n) else share
    return min(max(share, 0.01), 0.99)


def held_out() -> Column:
    """Whether a document is kept from training: the CRC-32 of its id, as text, modulo 10 is 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))


@in_small_batches
def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text with a model learned from those that are not held out.

    A text is its words in lower case and an end.  Words are spelled by binary
    decisions.  Four predictors, by hashed contexts, keep the zeros and ones
    that followed each context anywhere in the training texts.  Contexts cross
    words, so a word's probability depends on what stands before it.  Weights chosen
    by a gate combine their log odds, and a last table corrects the result.
    The probability of the spelling is then mixed with that of the whole word.
    Counts, weights and corrections are learned from all training texts.

    ``base_score`` is that of single words with smoothed counts.  Frequent
    words are looked up in the tasks and the others are joined.  A null text
    is empty.  Returns doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score and score, both as log10 probabilities, for every row.
    """
    training = docs.where(~held_out()).select("doc_id", "text")
    counted = training.select("text").mapInArrow(count_words, "token long, word string, before long, n long")
    words = stored(counted.groupBy("token", "word").agg(F.min("before").alias("before"), F.sum("n").alias("n")), "words")
    letters = words.select("word", "n").mapInArrow(count_letters, "letter long, n long").groupBy("letter").agg(F.sum("n"))
    code = prefix_code(np.array([n for _, n in sorted(letters.collect())] or np.zeros(256, np.int64)))
    inside = words.select("word", "n").mapInArrow(gather(code), "piece int, counts binary")
    across = training.select("text").mapInArrow(gather_across(code), "piece int, counts binary")
    model = fit_mixer(code, total_counts(inside.unionByName(across), int(OFFSETS[-1])), words)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "token").limit(FREQUENT).toArrow().sort_by("token").combine_chunks()
    n, common = top["n"].to_numpy(), word_bytes(top["word"])
    tails = spell(model, *common, np.full(len(n), START), TAIL)
    share = fit_share(*similar_words(words, model), total)

    schema = "doc_id long, n_tokens long, n_frequent long, base double, sum double, rare array<struct<token:long,spelled:double>>"
    judge = score(model, top["token"].to_numpy(), np.log10(n + SMOOTHING), share * n / max(total, 1), tails, share)
    scored = stored(docs.select("doc_id", "text").mapInArrow(judge, schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("w")).select("row", "w.*")
    often = F.coalesce("n", F.lit(0))
    found = rare.join(words.select("token", "n"), "token", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"),
        F.sum(F.log10(often + SMOOTHING)).alias("rare_base"),
        F.sum(F.log10(often * (share / max(total, 1)) + F.pow(F.lit(10.0), "spelled") * (1 - share))).alias("rare_sum"),
    )
    none = F.lit(0.0)
    scale = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return scored.join(found, "row", "left").select(
        "doc_id",
        held_out().alias("held_out"),
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", none) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("sum") + F.coalesce("rare_sum", none)).alias("score"),
    )


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is under a model of the training documents."""
    return score_texts(documents(spark, root))

"""Words, windows and their hashes for whole batches of texts, as numpy arrays.

Texts arrive as Arrow string columns.  They are read in chunks of about
half a megabyte (one long text may be larger), so the arrays that a task holds stay
small however many rows a batch has.  A word is a run of characters other
than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

#: Odd multipliers of the two independent polynomial hashes, and their inverses modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
INVERSES = tuple(pow(b, -1, 1 << 64) for b in BASES)
_powers: dict[int, np.ndarray] = {}


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, byte bounds of each text, bytes) over consecutive rows; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, bounds[row : end + 1] - bounds[row], data[bounds[row] : bounds[end]]
        row = end


def find_words(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; words never cross texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[1:-1][edges]
    finishes[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(bounds, starts, "right") - 1


def only_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some words, one after another, and the bounds between them."""
    size = ends - starts
    bounds = np.r_[0, np.cumsum(size)]
    return data[np.repeat(starts - bounds[:-1], size) + np.arange(bounds[-1])], bounds


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers_of(base: int, n: int) -> np.ndarray:
    """The first n powers of a base modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """64-bit hashes of the spans [start, end) of a sequence of 64-bit values.

    Equal spans have equal hashes wherever they lie.  ``which`` picks one of
    two independent hash functions.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers_of(BASES[which], len(values)), out=sums[1:])
    raw = (sums[ends] - sums[starts]) * powers_of(INVERSES[which], len(values) + 1)[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASES[0]))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    return span_hashes(BYTE_VALUES[data], starts, ends, which)


def windows(text_of: np.ndarray, length: int) -> np.ndarray:
    """First words of all runs of ``length`` consecutive words that lie in one text."""
    if len(text_of) < length:
        return np.zeros(0, np.int64)
    return np.flatnonzero(text_of[: len(text_of) - length + 1] == text_of[length - 1 :])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    count = -(-len(values) // width) * width
    padded = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def shared_minimisers(values: np.ndarray, text_of: np.ndarray, window: int, gram: int, reach: int):
    """Group consecutive windows by the minimiser that they share.

    The minimiser of a window is the gram of least hash among those that start
    at its first ``reach`` values, the leftmost of equal ones.  It depends on
    the window alone, so equal windows have it at the same place.  Returns the
    first window, the end of the windows and the minimiser's position of every
    group.
    """
    count = len(values) - window + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3
    places = np.arange(len(values) - gram + 1)
    marked = span_hashes(values, places, places + gram) & np.uint64(0xFFFFFFFF00000000) | places.astype(np.uint64)
    least = (sliding_min(marked, reach)[:count] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = text_of[:count] == text_of[window - 1 :]
    turns = np.flatnonzero((least[1:] != least[:-1]) | (whole[1:] != whole[:-1])) + 1
    starts, ends = np.r_[0, turns], np.r_[turns, count]
    kept = whole[starts]
    return starts[kept], ends[kept], least[starts[kept]]

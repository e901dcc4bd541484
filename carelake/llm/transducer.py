"""Minimal acyclic transducers that map the terms of a sorted list to their places in it.

States that accept the same endings are one state, so common suffixes are stored
once.  Every arc knows how many terms sort before those behind it.  Added up along
a term's path, these numbers give the term's ordinal.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from carelake.functions.tasks import ship_by_value

ship_by_value(__name__)


@dataclass
class Transducer:
    """Arcs in the order of (state, byte), each with its target and the number of terms before it."""

    arcs: np.ndarray
    targets: np.ndarray
    before: np.ndarray
    final: np.ndarray
    root: int

    def size(self) -> int:
        """The number of terms."""
        state, terms = self.root, 0
        while True:
            end = np.searchsorted(self.arcs, state * 256 + 256)
            if end == np.searchsorted(self.arcs, state * 256):
                return terms + int(self.final[state])
            terms += int(self.before[end - 1])
            state = int(self.targets[end - 1])

    def follow(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read spans of bytes, each from a state of its own.

        Returns the state after each span, or -1 where it leaves the transducer,
        and the number of terms before the path taken.
        """
        states, passed = states.copy(), np.zeros(len(starts), np.int64)
        moving = np.flatnonzero((starts < ends) & (states >= 0))
        place = starts[moving]
        while len(moving):
            wanted = states[moving] * 256 + data[place]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[arc] == wanted
            states[moving] = np.where(found, self.targets[arc], -1)
            passed[moving] += np.where(found, self.before[arc], 0)
            place = place + 1
            more = found & (place < ends[moving])
            moving, place = moving[more], place[more]
        return states, passed

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Terms before each span, or -1 where no term ends with it."""
        states, passed = self.follow(data, starts, ends, states)
        return np.where((states >= 0) & self.final[states], passed, -1)

    def spell(self, ordinal: int) -> bytes:
        """The term at a place of the sorted list."""
        state, term = self.root, bytearray()
        while ordinal or not self.final[state]:
            first, end = np.searchsorted(self.arcs, [state * 256, state * 256 + 256])
            arc = first + np.searchsorted(self.before[first:end], ordinal, "right") - 1
            ordinal -= int(self.before[arc])
            term.append(self.arcs[arc] & 255)
            state = int(self.targets[arc])
        return bytes(term)


def build(terms: Iterable[bytes]) -> Transducer:
    """Build the transducer from different terms in the order of their bytes.

    The path of the latest term stays open.  What the next term leaves behind can
    no longer change, so it is closed at once and merged with an equal state.
    """
    closed: dict[tuple, int] = {}
    accepted: list[int] = []
    path: list[list] = [[False, []]]

    def close() -> int:
        final, arcs = path.pop()
        state = closed.setdefault((final, tuple(arcs)), len(closed))
        if state == len(accepted):
            accepted.append(final + sum(accepted[target] for _, target in arcs))
        return state

    def close_to(depth: int) -> None:
        while len(path) > depth + 1:
            state = close()
            path[-1][1][-1] = (path[-1][1][-1][0], state)

    last = b""
    for term in terms:
        shared = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
        close_to(shared)
        for byte in term[shared:]:
            path[-1][1].append((byte, None))
            path.append([False, []])
        path[-1][0] = True
        last = term
    close_to(0)
    root = close()

    arcs, targets, before = [], [], []
    for (final, links), state in closed.items():
        passed = int(final)
        for byte, target in links:
            arcs.append(state * 256 + byte)
            targets.append(target)
            before.append(passed)
            passed += accepted[target]
    return Transducer(np.array(arcs, np.int64), np.array(targets, np.int64), np.array(before, np.int64), np.array([f for f, _ in closed]), root)

"""Cuckoo filters over 128-bit keys, which can forget keys again.

A key leaves a 16-bit print in one of two buckets, which its print and either
bucket determine. A key may be added twice, so a filter tells apart keys that it
never saw, keys added once, and keys that may have been added more often. Other
keys with the same print can only raise the answer.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Share of the slots that may be taken before a further table is started.
FULLEST = 0.8


def _spread(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


class CuckooFilter:
    """One or more tables of prints; a new table is started when the last one would grow too full."""

    def __init__(self, tables: list[bytes] = ()):
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy() for t in tables]

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    @staticmethod
    def _places(table: np.ndarray, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Print, first bucket and second bucket of every key in a table."""
        prints = (_spread(high.astype(np.uint64)) % np.uint64(0xFFFF) + np.uint64(1)).astype(np.uint16)
        first = (_spread(low.astype(np.uint64)) & np.uint64(len(table) - 1)).astype(np.int64)
        return prints, first, CuckooFilter._other(table, first, prints)

    @staticmethod
    def _other(table: np.ndarray, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (_spread(prints.astype(np.uint64)) & np.uint64(len(table) - 1)).astype(np.int64)

    def count(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """How often each key was added, or more."""
        found = np.zeros(len(high), np.int64)
        for table in self.tables:
            prints, first, second = self._places(table, high, low)
            found += (table[first] == prints[:, None]).sum(1)
            found += np.where(first != second, (table[second] == prints[:, None]).sum(1), 0)
        return found

    def add(self, high: np.ndarray, low: np.ndarray) -> None:
        """Adds every key once."""
        if not len(high):
            return
        if not self.tables or np.count_nonzero(self.tables[-1]) + len(high) > FULLEST * self.tables[-1].size:
            size = 1 << int(np.ceil(np.log2(max(16, 2 * len(high) / SLOTS))))
            self.tables.append(np.zeros((size, SLOTS), np.uint16))
        table = self.tables[-1]
        prints, where, _ = self._places(table, high, low)
        turn = 0
        while len(prints):
            turn += 1
            now = np.unique(where, return_index=True)[1]
            rows, free = where[now], table[where[now]] == 0
            slot = np.where(free.any(1), free.argmax(1), (turn + rows) % SLOTS)
            pushed = table[rows, slot]
            table[rows, slot] = prints[now]
            out = pushed > 0
            waiting = np.ones(len(prints), bool)
            waiting[now] = False
            where = np.concatenate([where[waiting], self._other(table, rows[out], pushed[out])])
            prints = np.concatenate([prints[waiting], pushed[out]])
            if turn > 500 and len(prints):
                raise OverflowError("a filter found no room for all keys")

    def remove(self, high: np.ndarray, low: np.ndarray) -> None:
        """Takes back one addition of every key; each must have been added."""
        for table in reversed(self.tables):
            prints, *places = self._places(table, high, low)
            left = np.ones(len(high), bool)
            for where in places:
                todo = np.flatnonzero(left)
                while len(todo):
                    now = np.unique(where[todo], return_index=True)[1]
                    at = todo[now]
                    hit = table[where[at]] == prints[at, None]
                    there = hit.any(1)
                    table[where[at[there]], hit[there].argmax(1)] = 0
                    left[at[there]] = False
                    todo = np.delete(todo, now)
            high, low = high[left], low[left]

"""Periodic runs of words: passages that repeat themselves back to back.

A run is a stretch of words in which words a fixed number apart (its smallest
period) are identical, at least two periods long, that cannot be extended. Every
run holds a Lyndon word of its period's length under the usual order of the words
or under the reversed one. The Lyndon words that start at each position come from
the first phase of Baier's suffix sorter, which groups the suffixes by them; each
is then extended to both sides as far as the words go on repeating.

A run of twelve words or more consists of sixfold word sequences that occur again
in its text, so only stretches made of such sequences are sorted.

Every text is handled on its own, in the task that reads it. Null and empty texts
and tables have no runs; repeated rows give equal results; other columns are not
touched, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Shortest run that is reported, in words.
LEAST_WORDS = 12
#: Every run of LEAST_WORDS words is covered by sequences of this many words that occur twice.
SEED_WORDS = 6
#: Characters of text that are searched together.
PORTION = 4_000_000

FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position.

    Rank 0 marks separators: the first position must be one, no word crosses them,
    and their own length is 0. Groups of suffixes are taken from the highest to the
    lowest. The nearest position before a suffix that lies in a lower group starts
    a Lyndon word that the suffix's own word continues, so it moves to a new group
    just above its old one.
    """
    order = np.argsort(ranks, kind="stable")
    bounds = [*np.flatnonzero(np.diff(ranks[order], prepend=-1)).tolist(), len(ranks)]
    members = [order[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    group = ranks.tolist()
    length = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    lower = list(range(len(ranks)))
    found = np.zeros(len(ranks), np.int64)
    current = len(members) - 1
    while current > 0:
        here = [i for i in members[current] if group[i] == current]
        found[here] = length[current]
        for i in here:
            lower[i] = i - 1
        times: dict[int, int] = {}
        for i in here:
            j = i - 1
            while lower[j] != j:
                lower[j] = lower[lower[j]]
                j = lower[j]
            if group[j]:
                times[j] = times.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, n in times.items():
            moves.setdefault((n, group[j]), []).append(j)
        for n, old in sorted(moves, reverse=True):
            new, after = len(members), above[old]
            members.append(moves[n, old])
            length.append(length[old] + n * length[current])
            below.append(old)
            above.append(after)
            above[old] = below[after] = new
            for j in members[new]:
                group[j] = new
        current = below[current]
    return found


def common_length(words: np.ndarray, a: int, b: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, where a < b."""
    done, size = 0, 16
    while True:
        second = words[b + done:b + done + size]
        differ = np.flatnonzero(words[a + done:a + done + len(second)] != second)
        if len(differ):
            return done + int(differ[0])
        done += len(second)
        if len(second) < size:
            return done
        size *= 2


def runs_of(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) in word numbers above 0; 0 separates stretches and stands first and last."""
    ranks = np.unique(words, return_inverse=True)[1]
    values = np.where(words == 0, -np.arange(len(words)), words)
    backwards, last = values[::-1], len(words) - 1
    found: set[tuple[int, int, int]] = set()
    for order in (ranks, np.where(ranks > 0, ranks.max() + 1 - ranks, 0)):
        periods = lyndon_lengths(order)
        starts = np.flatnonzero(periods)
        ends = starts + periods[starts]
        goes_on = (values[ends] == values[starts]) | (values[starts - 1] == values[ends - 1])
        known: dict[int, int] = {}
        for start, end in zip(starts[goes_on].tolist(), ends[goes_on].tolist()):
            period = end - start
            if known.get(period, 0) >= end:
                continue
            right = end + common_length(values, start, end)
            left = start - common_length(backwards, last - end + 1, last - start + 1)
            if right - left >= 2 * period:
                known[period] = right
                if right - left >= least:
                    found.add((left, right, period))
    return sorted(found)


def _repeated_stretches(flat: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Marks the words inside sequences of SEED_WORDS that occur again in the same text."""
    n = len(flat) - SEED_WORDS + 1
    covered = np.zeros(len(flat) + 1, np.int64)
    if n > 0:
        seeds, whole = texts[:n].astype(np.uint64), np.ones(n, bool)
        for k in range(SEED_WORDS):
            part = flat[k:k + n]
            seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + part.astype(np.uint64)
            whole &= part > 0
        at = np.flatnonzero(whole)
        _, which, counts = np.unique(seeds[at], return_inverse=True, return_counts=True)
        at = at[counts[which] > 1]
        covered[at] += 1
        covered[at + SEED_WORDS] -= 1
    return np.cumsum(covered)[:-1] > 0


def search(texts: list[str | None]) -> tuple[list[list[tuple[int, int, int]]], list[list[bytes]], list[np.ndarray | None]]:
    """Per text: its runs (start, length, period) by start and period, its words, and which words to keep.

    Words are kept unless a run holds them after its first period; None keeps all.
    """
    words = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    first = np.cumsum(sizes + 1) - sizes
    numbers = {w: i for i, w in enumerate(set().union(*words), 1)}
    owner = np.repeat(np.arange(len(texts)), sizes)
    flat = np.zeros(int(sizes.sum()) + len(texts) + 1, np.int64)
    at = np.arange(len(owner)) + owner + 1
    flat[at] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, len(owner))
    texts_at = np.zeros(len(flat), np.int64)
    texts_at[at] = owner
    covered = _repeated_stretches(flat, texts_at)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    keep: list[np.ndarray | None] = [None] * len(texts)
    if covered.any():
        used = covered.copy()
        used[1:] |= covered[:-1]
        used[0] = True
        source = np.flatnonzero(used)
        for start, end, period in runs_of(np.where(covered, flat, 0)[source]):
            begin, text = int(source[start]), int(texts_at[source[start]])
            begin -= int(first[text])
            runs[text].append((begin, end - start, period))
            if keep[text] is None:
                keep[text] = np.ones(len(words[text]), bool)
            keep[text][begin + period:begin + end - start] = False
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs], words, keep


def _portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= PORTION:
            yield part
            part, size = [], 0
    yield part


def run_finder() -> Callable[[str], Column]:
    """A function of a text column: ``n_words``, ``runs`` and ``collapsed``, the text with every run cut to one period.

    Words are what stands between ASCII white space; ``collapsed`` joins them by single spaces.
    """
    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part in _portions(batch.tolist()):
                for runs, words, keep in zip(*search(part)) if part else ():
                    kept = words if keep is None else compress(words, keep)
                    rows.append((len(words), [{"start": s, "length": n, "period": p} for s, n, p in runs],
                                 b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return find

"""Linking documents whose sets of word shingles overlap by three quarters or more.

Two sets with a Jaccard similarity of 0.75 differ in at most a seventh of the sum of their
sizes. The universe of shingles is cut into more segments than that, so similar
sets agree on a whole segment, or on all but one shingle of it. Each size band has
its own number of segments, and a cost model decides whether its sets are indexed by
whole segments or also by each segment less one shingle; sets near the upper end of a
band are indexed in the next one as well. Documents that share as many entries as similar
sets of their sizes must are compared exactly.

Equal sets are one from the start. An entry shared by a few sets pairs them all; one
shared by more pairs each of them with one pivot, which changes from entry to entry and
links most of a large group of near copies. Sets with too few other entries to be sure of
being paired with all similar ones are then joined once more, by their rarest shingles: of
two similar sets, each has one of the other's among the first quarter of its own, in any
order that both follow. Only pairs that the links so far leave apart are compared.

Documents without words have no shingles and no links; with fewer than five words the
whole text is one shingle. Null texts count as empty, and an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import stored, stored_by
from skyledger.llm.worker_cache import forget

SHINGLE_WORDS = 5
#: Sets that one index entry pairs with each other; text bytes whose entries one task merges.
PAIRED, RANGE_BYTES = 10, 15_000_000
#: One in so many crowded sets tells which shingles are frequent, how many of those are told apart, and the
#: pairs of two components that are compared at first, before the others are looked at again.
SAMPLED, FREQUENT, FIRST_TURNS = 8, 1_000_000, 4
#: Pairs that one step of the join by shingles holds in memory.
PAIRS_AT_ONCE = 4_000_000
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_PAIRS = "kind int, a long, b long, n int, whole int"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _B
    return (x ^ (x >> np.uint64(29))) * _A


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles. Spark gives all its Python workers one hash seed."""
    split = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not split:
        return np.zeros(0, np.uint64)
    one = np.fromiter(map(hash, split), np.int64, len(split)).view(np.uint64)
    n = max(1, len(one) - words + 1)
    found = np.full(n, min(words, len(one)), np.uint64)
    for i in range(min(words, len(one))):
        found = found * _A + one[i:i + n]
    return np.unique(_mix(found))


def differing(a: int, b: int) -> int:
    """The most shingles in which two similar sets of these sizes can differ."""
    return (a + b) // 7


class Plan(NamedTuple):
    segments: int
    neighbours: bool


@lru_cache(maxsize=64)
def band_plan(band: int) -> Plan:
    """Segments for sets of 2**band to 2**(band+1)-1 shingles, and whether each is also indexed less one shingle.

    A segment counts 1, or 2 with its neighbourhood; empty ones count nothing. The
    counts of nearly all sets must exceed what similar sets can differ in. The cost
    is the number of entries plus the unrelated sets that short segments attract.
    """
    size = 2 ** (band + 1) - 1
    need, choices = differing(size, size) + 1, []
    for neighbours in (False, True):
        for segments in range(max(1, need // 2), 3 * need + 3, max(1, need // 64)):
            mean = size / segments
            empty, single = math.exp(-mean), mean * math.exp(-mean)
            worth = segments * (2 - 2 * empty - single if neighbours else 1 - empty)
            if worth - 2 * math.sqrt(segments * empty) >= need or segments >= 3 * need:
                entries = segments + size * neighbours
                choices.append((entries + 40 * segments * single / size, segments, neighbours))
                break
    return Plan(*min(choices)[1:])


def entries(found: np.ndarray) -> tuple[np.ndarray, int]:
    """The index entries of a set in its own size band and in the next if a similar larger set may be there.

    Also how many entries its own band has if they are whole segments, each of
    which a differing shingle spoils at most one of; else 0.
    """
    made, size, certain = [], len(found), 0
    own = size.bit_length() - 1
    for band in range(own, (4 * size // 3).bit_length()):
        segments, neighbours = band_plan(band)
        of = ((found >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        lengths = np.diff(np.append(first, size))
        salt = (np.arange(segments, dtype=np.uint64) + np.uint64(band << 40)) * _B
        worth = int(np.minimum(lengths, 2).sum()) if neighbours else len(first)
        whole = np.add.reduceat(found, first)
        made.append(_mix(whole + salt[of[first]]))
        poor = worth <= differing(size, size)
        if band == own and not neighbours and not poor:
            certain = worth
        if neighbours:
            less = np.repeat(whole, lengths) - found
            keep = slice(None) if poor else np.repeat(lengths, lengths) > 1
            made.append(_mix((less + salt[of])[keep]))
        if poor:
            made.append(_mix(np.delete(salt, of[first].astype(np.int64))))
    return np.concatenate(made), certain


def _pair_up(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (smaller, larger, times) of different sets with an equal key, and the sets in each crowded key."""
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))
    keys, sets = keys[new], sets[new]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(first, len(keys)))
    found, pivots = [], []
    few = np.repeat(sizes <= PAIRED, sizes)
    for step in range(1, PAIRED):
        a = np.flatnonzero((keys[step:] == keys[:-step]) & few[step:])
        if not len(a):
            break
        found.append(np.stack([sets[a], sets[a + step]]))
    for at, n in zip(first[sizes > PAIRED], sizes[sizes > PAIRED]):
        own = sets[at:at + n]
        pivot = own[np.argmin(_mix(own.view(np.uint64) + (keys[at].astype(np.uint64) & np.uint64(3)) * _B))]
        other = own[own != pivot]
        pivots.append(np.stack([np.minimum(other, pivot), np.maximum(other, pivot)]))
    pairs = [_counted(f, weight) for f, weight in ((found, 1), (pivots, 0)) if f]
    return np.concatenate([np.zeros((3, 0), np.int64), *pairs], 1), sets[~few]


def _counted(pairs: list[np.ndarray], weight: int) -> np.ndarray:
    once, times = np.unique(np.concatenate(pairs, 1), axis=1, return_counts=True)
    return np.concatenate([once, times[None] * weight])


def _indexed(ranges: int):
    """For each key range the entries of a batch of texts, packed; frequent ones are paired off at once.

    Copies of a text count as one set, so they take no places from other sets in a frequent entry.
    """
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget()
        for batch in batches:
            keys, owners, rows, known = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [], {}
            for row, text in zip(batch["row_key"], batch["text"]):
                found = shingles(text)
                name = int(_mix(found + _A).sum(dtype=np.uint64).view(np.int64)) if len(found) else 0
                if len(found) and name not in known:
                    made, known[name] = entries(found)
                    keys.append(made)
                    owners.append(np.full(len(made), name))
                rows.append((row, name, len(found), known.get(name, 0)))
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            of = ((keys >> np.uint64(48)) * np.uint64(ranges)) >> np.uint64(16)
            order, packed = np.argsort(of, kind="stable"), []
            cuts = np.searchsorted(of[order], np.arange(ranges + 1))
            for i in range(ranges):
                own = order[cuts[i]:cuts[i + 1]]
                if not len(own) and not rows[i::ranges]:
                    continue
                k, s = keys[own] & np.uint64(0xFFFFFFFFFFFF), owners[own]
                pairs, crowd, kept = _crowded(k, s)
                k, s = k[kept], s[kept]
                named, number = np.unique(s, return_inverse=True)
                packed.append({"range": i, "low": k.astype("<u4").tobytes(),
                               "high": (k >> np.uint64(32)).astype("<u2").tobytes(),
                               "number": number.astype("<u2" if len(named) < 65536 else "<u4").tobytes(),
                               "sets": named.tobytes(), "pairs": pairs.tobytes(), "crowd": crowd.tobytes(),
                               "rows": np.array(rows[i::ranges], np.int64).tobytes()})
            yield pd.DataFrame(packed)

    return index


def _crowded(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs with the pivot and the sets for keys of many sets, and the entries to pass on: of such keys a few only."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    first = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1])) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.append(first, len(keys)))
    many = np.repeat(sizes > 2 * PAIRED, sizes)
    if not many.any():
        return np.zeros((3, 0), np.int64), np.zeros(0, np.int64), np.arange(len(keys))
    at = order[many]
    pairs, crowd = _pair_up(keys[at], sets[at])
    rank = np.arange(len(keys)) - np.repeat(first, sizes)
    by = np.lexsort((_mix(sets.view(np.uint64) + (keys & np.uint64(3)) * _B), keys))
    return pairs, crowd, by[~many | (rank <= PAIRED)]


def merge_entries(rows: pd.DataFrame) -> pd.DataFrame:
    """What one key range tells: kind 0, two sets and their common entries; kind 1, a row, its set and their sizes;
    kind 2, a set and how many of its entries are crowded."""
    keys, sets = [], []
    for low, high, number, known in zip(rows["low"], rows["high"], rows["number"], rows["sets"]):
        k = np.frombuffer(low, "<u4").astype(np.uint64) | np.frombuffer(high, "<u2").astype(np.uint64) << np.uint64(32)
        known = np.frombuffer(known, np.int64)
        keys.append(k)
        sets.append(known[np.frombuffer(number, "<u2" if len(known) < 65536 else "<u4")])
    pairs, crowd = _pair_up(np.concatenate(keys), np.concatenate(sets))
    pairs = np.concatenate([pairs, *[np.frombuffer(p, np.int64).reshape(3, -1) for p in rows["pairs"]]], 1)
    crowd, times = np.unique(np.concatenate([crowd, *[np.frombuffer(c, np.int64) for c in rows["crowd"]]]),
                             return_counts=True)
    own = np.concatenate([np.frombuffer(r, np.int64) for r in rows["rows"]]).reshape(-1, 4)
    forget()
    return pd.concat([
        pd.DataFrame({"kind": 0, "a": pairs[0], "b": pairs[1], "n": pairs[2], "whole": 0}),
        pd.DataFrame({"kind": 1, "a": own[:, 0], "b": own[:, 1], "n": own[:, 2], "whole": own[:, 3]}),
        pd.DataFrame({"kind": 2, "a": crowd, "b": 0, "n": times, "whole": 0})], ignore_index=True)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets have a Jaccard similarity of 0.75 or more."""
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= 75 * (len(a) + len(b) - common)


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known: dict[int, np.ndarray] = {}
    for batch in batches:
        held = []
        for a, b, one, other in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"]):
            if len(known) > 2000:
                known.clear()
            for name, text in ((a, one), (b, other)):
                if name not in known:
                    known[name] = shingles(text)
            held.append(similar(known[a], known[b]))
        yield batch.loc[held].drop(columns=["text_a", "text_b"])


def connected(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node ``component`` that its links (``a``, ``b``) lead to.

    Each round every node takes the smallest label around it and then that label's
    own label, so long chains shorten quickly.
    """
    edges = stored(links.union(links.select("b", "a")), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                    .select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        near = (edges.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("label"), "component")
        root = labels.select(F.col("node").alias("label"), F.col("component").alias("root"))
        new = stored(lower.join(root, "label").select("node", F.least("label", "root").alias("component"),
                                                      (F.least("label", "root") < F.col("component")).alias("changed")),
                     "labels")
        labels = new.select("node", "component")
        if new.where("changed").isEmpty():
            return labels


def set_sizes(merged: DataFrame) -> DataFrame:
    """Every ``set``, its ``size``, its whole segments that are not crowded (``sure``), and whether it is ``open``.

    An open set may be similar to one with which it shares only crowded entries. Others
    are indexed in one band only, where they share more whole segments with any similar set than are crowded.
    """
    crowd = merged.where("kind = 2").groupBy(F.col("a").alias("set")).agg(F.sum("n").alias("crowded"))
    one_band = F.length(F.bin(F.floor(4 * F.col("size") / 3))) == F.length(F.bin("size"))
    sure = F.col("whole") - F.coalesce("crowded", F.lit(0))
    return (merged.where("kind = 1 and n > 0").groupBy(F.col("b").alias("set"))
            .agg(F.max("n").alias("size"), F.max("whole").alias("whole")).join(crowd, "set", "left")
            .select("set", "size", sure.alias("sure"),
                    (F.col("crowded").isNotNull() & ~(one_band & (3 * sure > F.col("size")))).alias("open")))


def candidates(merged: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pairs of sets (``a``, ``b``) of matching sizes with enough common entries.

    Similar sets agree on all whole segments of the larger but as many as they
    differ in; entries too crowded to have been counted are taken off.
    """
    pairs = merged.where("kind = 0").groupBy("a", "b").agg(F.sum("n").alias("common"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("set").alias(side), F.struct("size", "sure").alias(f"of_{side}")), side)
    larger, smaller = F.greatest("of_a", "of_b"), F.least("of_a", "of_b")
    needed = larger["sure"] - F.floor((larger["size"] + smaller["size"]) / 7)
    return pairs.where((4 * smaller["size"] >= 3 * larger["size"]) & (F.col("common") >= needed)).select("a", "b")


def _rarest_shingles(names: np.ndarray, times: np.ndarray, ranges: int):
    """For each range of shingles the first quarter of every set, rare ones first, and their places, packed."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            firsts, places, sizes = [], [], []
            for text in batch["text"]:
                found = shingles(text)
                at = np.searchsorted(names[:-1], found)
                order = np.lexsort((found, np.where(names[at] == found, times[at], 0)))[:len(found) // 4 + 1]
                firsts.append(found[order])
                places.append(np.arange(len(order)))
                sizes.append(len(found))
            owner = np.repeat(np.arange(len(firsts)), [len(f) for f in firsts])
            first, place = np.concatenate(firsts), np.concatenate(places)
            of = ((first >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            about = np.stack([batch["set"], batch["component"], sizes]).astype(np.int64)
            for i in range(ranges):
                own = np.flatnonzero(of == i)
                if not len(own):
                    continue
                used, number = np.unique(owner[own], return_inverse=True)
                yield pd.DataFrame([{"range": i, "shingles": first[own].tobytes(), "places": place[own].astype("<u4").tobytes(),
                                     "number": number.astype("<u4").tobytes(), "sets": about[:, used].tobytes()}])

    return index


def join_rarest(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of sets of two components that may be similar, as far as one common shingle and its places tell.

    What follows the first common shingle in each set bounds what they have in common. Of
    each shingle's sets, those of the component that holds most of them are not paired with each other.
    """
    shingle = np.concatenate([np.frombuffer(s, np.uint64) for s in rows["shingles"]])
    about = []
    for places, number, sets in zip(rows["places"], rows["number"], rows["sets"]):
        own = np.frombuffer(sets, np.int64).reshape(3, -1)[:, np.frombuffer(number, "<u4")]
        about.append(np.concatenate([own, own[2:] - np.frombuffer(places, "<u4")]))
    about = np.concatenate(about, 1)
    order = np.lexsort((about[1], shingle))
    shingle, about = shingle[order], about[:, order]
    first = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1])) if len(shingle) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(shingle)))
    mixed = about[1, first] != about[1, first + counts - 1]
    most = np.repeat(about[1, first + counts // 2][mixed], counts[mixed])
    group = np.repeat(np.arange(mixed.sum()), counts[mixed])
    about = about[:, np.repeat(mixed, counts)]
    order = np.lexsort((about[2], group))
    group, most, (name, part, size, rest) = group[order], most[order], about[:, order]
    place = (group << 32) + size
    asking = np.flatnonzero(part != most)
    least, greatest = (3 * size[asking] + 3) // 4, np.maximum((7 * rest[asking] - 3 * size[asking]) // 3, 0)
    low = np.searchsorted(place, (group[asking] << 32) + least)
    many = np.maximum(np.searchsorted(place, (group[asking] << 32) + greatest, "right") - low, 0)
    ends, found, at = np.cumsum(many), np.zeros((4, 0), np.int64), 0
    while at < len(asking):
        before = ends[at] - many[at]
        to = max(at + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE, "right")))
        n = many[at:to]
        a = np.repeat(asking[at:to], n)
        b = np.arange(len(a)) + np.repeat(low[at:to] - (ends[at:to] - n - before), n)
        fit = (part[a] != part[b]) & (7 * rest[b] >= 3 * (size[a] + size[b]))
        a, b = a[fit], b[fit]
        a, b = np.where(name[a] < name[b], a, b), np.where(name[a] < name[b], b, a)
        found = np.unique(np.concatenate([found, np.stack([name[a], name[b], part[a], part[b]])], 1), axis=1)
        at = to
    return pd.DataFrame(dict(zip(("a", "b", "of_a", "of_b"), found)))


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` with the texts of their sets ``a`` and ``b``."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("set").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs


def join_components(nodes: DataFrame, texts: DataFrame, ranges: int) -> DataFrame | None:
    """Which components (``node``) belong to a smaller one (``component``), by all similar pairs among some sets.

    ``nodes`` has each ``set`` and its ``component``, ``texts`` its ``text``. The sample only decides which shingles come
    last in the sets; any order finds all pairs. Of two components with many pairs some are compared
    first, and the others only if these leave them apart.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *map(shingles, batch["text"])])
            names, times = np.unique(found.view(np.int64), return_counts=True)
            yield pd.DataFrame({"shingle": names, "n": times})

    crowded = texts.join(nodes, "set").select("set", "component", "text")
    frequent = (crowded.where(F.pmod("set", F.lit(SAMPLED)) == 0).select("text").mapInPandas(count, "shingle long, n long")
                .groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 2").orderBy(F.desc("n"), "shingle")
                .limit(FREQUENT).toArrow())
    names, times = (np.append(frequent[c].to_numpy(), 0) for c in ("shingle", "n"))
    order = np.append(np.argsort(names[:-1].view(np.uint64)), len(names) - 1)
    packed = crowded.mapInPandas(_rarest_shingles(names[order].view(np.uint64), times[order], ranges),
                               "range int, shingles binary, places binary, number binary, sets binary")
    pairs = packed.groupBy("range").applyInPandas(join_rarest, "a long, b long, of_a long, of_b long").distinct()
    pairs = stored(pairs, "crowded_pairs")
    between = pairs.groupBy("of_a", "of_b").agg(F.count("*").alias("n"))
    turn = F.pmod(F.xxhash64("a", "b"), F.lit(2**31)) / 2**31 * F.col("n")
    pairs = stored(pairs.join(between, ["of_a", "of_b"]).select("a", "b", "of_a", "of_b", turn.alias("turn")), "crowded_pairs")
    turns, links, roots = FIRST_TURNS, None, None
    while not pairs.isEmpty():
        both = with_texts(pairs.where(F.col("turn") < turns).select("a", "b", "of_a", "of_b"), texts)
        new = stored(both.mapInPandas(_verified, "a long, b long, of_a long, of_b long")
                     .select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct(), "component_links")
        links = new if links is None else links.union(new)
        roots = connected(links)
        left = pairs.where(F.col("turn") >= turns)
        for side in ("of_a", "of_b"):
            left = left.join(roots.select(F.col("node").alias(side), F.col("component").alias(f"root_{side}")), side, "left")
        apart = F.coalesce("root_of_a", "of_a") != F.coalesce("root_of_b", "of_b")
        pairs = stored(left.where(apart).select("a", "b", "of_a", "of_b", "turn"), "crowded_pairs")
        turns *= 16
    return roots


def link_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``n_shingles`` and ``component_id``, the smallest id that links lead to, of every document."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col), F.xxhash64(id_col, text).alias("row_key"), text.alias("text"))
    size = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    ranges = max(1, round(size / RANGE_BYTES))
    packed = rows.select("row_key", "text").mapInPandas(
        _indexed(ranges),
        "range int, low binary, high binary, number binary, sets binary, pairs binary, crowd binary, rows binary")
    merged = stored(packed.groupBy("range").applyInPandas(merge_entries, _PAIRS), "shingle_index")
    sizes = stored(set_sizes(merged), "set_sizes")
    pairs = stored(candidates(merged, sizes), "candidate_pairs")
    crowded = sizes.where("open").select("set")
    sets = merged.where("kind = 1").select(F.col("a").alias("row_key"), F.col("b").alias("set"), F.col("n").alias("n_shingles"))
    asked = pairs.select(F.explode(F.array("a", "b")).alias("set")).union(crowded).distinct()
    holders = sets.groupBy("set").agg(F.min("row_key").alias("row_key")).join(asked, "set")
    texts = stored_by("set", rows.select("row_key", "text").join(holders, "row_key").dropDuplicates(["row_key"])
                      .select("set", "text"), "compared_texts")
    components = connected(with_texts(pairs, texts).mapInPandas(_verified, "a long, b long"))
    if not crowded.isEmpty():
        nodes = stored(crowded.join(components.withColumnRenamed("node", "set"), "set", "left")
                       .select("set", F.coalesce("component", "set").alias("component")), "crowded_sets")
        roots = join_components(nodes, texts, ranges)
        if roots is not None:
            own = components.join(nodes, components["node"] == nodes["set"], "full").select(
                F.coalesce("node", "set").alias("node"), F.coalesce(components["component"], "set").alias("old"))
            components = own.join(roots.select(F.col("node").alias("old"), "component"), "old", "left").select(
                "node", F.coalesce("component", "old").alias("component"))
    known = (rows.select(id_col, "row_key").join(sets.dropDuplicates(["row_key"]), "row_key")
             .join(components.withColumnRenamed("node", "set"), "set", "left")
             .select(id_col, F.col("n_shingles").cast("long").alias("n_shingles"),
                     F.coalesce("component", "set").alias("component")))
    known = stored(known, "document_sets")
    smallest = known.where("n_shingles > 0").groupBy("component").agg(F.min(id_col).alias("component_id"))
    return known.join(smallest, "component", "left").select(
        id_col, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(id_col)).alias("component_id"))

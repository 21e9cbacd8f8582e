"""Finding every byte of a corpus that lies in a long string occurring elsewhere.

A string of ``window`` bytes (400) that starts at two places is found whole, in
three steps:

1. Anchors. Each window of a text elects one of its 200-byte grams by hash, so equal
   windows elect equal grams at equal offsets. Only windows whose elected gram
   occurs again can repeat, about one in ten. Where the bytes around two
   occurrences are equal as well, all windows there repeat and need no more work.
2. Shards. The remaining stretches of text are gathered into shards of a few
   megabytes, texts with a common anchor close together. A suffix array of each
   shard, refined by doubling as Larsson and Sadakane do, and its common prefix
   lengths after Kasai bring equal windows side by side.
3. Merging. Windows whose anchor also occurs in other shards are cut into key
   ranges, and the sorted keys of all shards are searched there.

A very frequent passage is spread over many shards, each of which passes on one key
per distinct window. Null texts are empty; texts shorter than a window are left
alone; a repeated row is an occurrence elsewhere. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import stored
from skyledger.llm.worker_cache import forget

WINDOW, GRAM = 400, 200
#: Bytes of one suffix array; windows merged by one task.
SHARD_BYTES, MERGED_WINDOWS = 2_000_000, 2_000_000
_STEP = 512
_ODD = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes at every position, built by doubling."""
    found, have, factor = data.astype(np.uint64) + np.uint64(1), 1, _ODD
    while 2 * have <= size:
        found = found[:-have] * factor + found[have:]
        factor, have = np.uint64(int(factor) ** 2 & 0xFFFFFFFFFFFFFFFF), 2 * have
    if have < size:
        found = found[:len(found) - (size - have)] * np.uint64(0xD6E8FEB86659FD93) + found[size - have:]
    found ^= found >> np.uint64(31)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(29))


def elect_anchors(data: np.ndarray, window: int = WINDOW, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the elected grams, and the first window of each; one more ends the last run."""
    if len(data) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(1, np.int64)
    hashes, span = gram_hashes(data, gram), window - gram + 1
    n = len(hashes)
    low = np.uint64(0xFFFFFFFF)
    votes = np.full(-(-n // span) * span, ~np.uint64(0))
    votes[:n] = (hashes & ~low) | np.arange(n, dtype=np.uint64)
    blocks = votes.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    elected = np.minimum(back[:n - span + 1], ahead[span - 1:n]) & low
    first = np.flatnonzero(np.append(True, elected[1:] != elected[:-1]))
    places = elected[first].astype(np.int64)
    return places, hashes[places], np.append(first, len(elected))


def anchor_rows(documents: DataFrame) -> DataFrame:
    """One row per anchor of ``documents`` (``k1``, ``k2``, ``text``): its gram, surroundings and windows."""
    reach = WINDOW - GRAM

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget()
        for batch in batches:
            owner, found = [], []
            for i, text in enumerate(batch["text"]):
                data = text.encode("utf-8", "surrogatepass")
                places, grams, runs = elect_anchors(np.frombuffer(data, np.uint8))
                around = [xxhash.xxh3_64_intdigest(data[max(0, p - reach):p + WINDOW]) for p in places.tolist()]
                found.append((grams, np.array(around, np.uint64), places, runs[:-1], runs[1:]))
                owner.append(np.full(len(places), i))
            if owner:
                grams, around, places, first, end = map(np.concatenate, zip(*found))
                at = np.concatenate(owner)
                yield pd.DataFrame({"k1": batch["k1"].to_numpy()[at], "k2": batch["k2"].to_numpy()[at],
                                    "gram": grams.view(np.int64), "around": around.view(np.int64),
                                    "place": places, "first": first, "end": end})

    return documents.where(F.octet_length("text") >= WINDOW).select("k1", "k2", "text").mapInPandas(
        rows, "k1 long, k2 long, gram long, around long, place int, first int, end int")


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and the eight bytes from each position as a number.

    Suffixes start out sorted by eight bytes. Each round then orders only the
    groups that are still tied, by the rank of the suffix that follows the bytes
    compared so far, which doubles their number.
    """
    n = len(data)
    head = np.zeros(n + 8, np.uint64)
    head[:n] = data
    for have in (1, 2, 4):
        head[:-have] = (head[:-have] << np.uint64(8 * have)) | head[have:]
    head = head[:n]
    order = np.argsort(head)
    new = np.append(True, head[order[1:]] != head[order[:-1]])
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(1, n + 1), 0))
    have = 8
    while True:
        alone = new & np.append(new[1:], True)
        tied = np.flatnonzero(~alone)
        if not len(tied):
            break
        members = order[tied]
        key = (rank[members] << 32) | rank[np.minimum(members + have, n)]
        by = np.argsort(key)
        order[tied], key = members[by], key[by]
        new[tied] = np.append(True, key[1:] != key[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied + 1, 0))
        have *= 2
    return order, head


def common_prefixes(order: np.ndarray, head: np.ndarray, most: int = WINDOW) -> np.ndarray:
    """For each place of ``order`` but the first, the bytes shared with the suffix before it, up to ``most``.

    Kasai's walk in text order never loses more than one byte from one position
    to the next. Stretches of the text walk side by side.
    """
    n = len(order)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int32)
    starts = np.arange(0, n, _STEP)
    length = np.zeros(len(starts), np.int64)
    for step in range(min(_STEP, n)):
        at = starts[starts + step < n] + step
        length = np.maximum(length[:len(at)] - 1, 0)
        other = before[at]
        length[other < 0] = 0
        going = np.flatnonzero((other >= 0) & (length < most))
        while len(going):
            a, b = at[going] + length[going], other[going] + length[going]
            inside = np.maximum(a, b) < n
            going, a, b = going[inside], a[inside], b[inside]
            differ = head[a] ^ head[b]
            same = np.zeros(len(going), np.int64)
            for byte in range(8):
                same += differ < np.uint64(1 << (8 * byte)) if byte else differ == 0
            length[going] += same
            going = going[(same == 8) & (length[going] < most)]
        shared[at] = np.minimum(length, most)
    return shared[order[1:]]


class Shard(NamedTuple):
    """Stretches of text one after the other, and the windows in question by their place in ``data``."""

    data: np.ndarray
    windows: np.ndarray
    document: np.ndarray
    start: np.ndarray
    elsewhere: np.ndarray


def equal_windows(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Which of a shard's windows occur in it twice, and a number for each that equal windows share."""
    order, head = suffix_array(shard.data)
    group = np.cumsum(np.append(0, common_prefixes(order, head) < WINDOW))
    of = np.empty(len(order), np.int64)
    of[order] = group
    found = of[shard.windows]
    return np.bincount(found, minlength=int(group[-1]) + 1)[found] > 1, found


def covered(document: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows as (document, first byte, end); both arguments in rising order."""
    if not len(start):
        return document, start, start
    cut = np.flatnonzero((document[1:] != document[:-1]) | (start[1:] > start[:-1] + 1)) + 1
    first, last = np.append(0, cut), np.append(cut, len(start)) - 1
    return document[first], start[first], start[last] + WINDOW


def _gather(rows: list[tuple]) -> Shard:
    """A shard of (text, windows) rows, where windows are (first, end, gram, kinds)."""
    seen: dict[int, int] = {}
    for _, runs in rows:
        for r in runs:
            seen[r["gram"]] = seen.get(r["gram"], 0) + 1
    pieces, windows, document, start, elsewhere, held = [], [], [], [], [], 0
    for i, (text, runs) in enumerate(rows):
        data, end = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), 0
        for r in sorted(runs, key=lambda r: r["first"]):
            low, high = r["first"], r["end"]
            fresh = data[max(low, end):high - 1 + WINDOW]
            shift = held - max(low, end)
            pieces.append(fresh)
            held += len(fresh)
            end = max(end, high - 1 + WINDOW)
            own = np.arange(low, high)
            windows.append(own + shift)
            start.append(own)
            document.append(np.full(len(own), i))
            elsewhere.append(np.full(len(own), seen[r["gram"]] < r["kinds"]))
    return Shard(*map(np.concatenate, (pieces, windows, document, start, elsewhere)))


def _shard_rows(ranges: int):
    """Rows of repeated stretches (``range`` -1) and of window keys for the merge."""
    def settle(rows: list[tuple]) -> pd.DataFrame:
        shard = _gather([r[2:] for r in rows])
        k1, k2 = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        again, group = equal_windows(shard)
        document, first, end = covered(shard.document[again], shard.start[again])
        found = [pd.DataFrame({"k1": k1[document], "k2": k2[document], "first": first, "end": end,
                               "range": -1, "keys": None, "open": None, "owners": None})]
        asked = np.flatnonzero(shard.elsewhere)
        asked = asked[np.unique(group[asked], return_index=True)[1]]
        keys = gram_hashes(shard.data, WINDOW)[shard.windows[asked]]
        by = np.argsort(keys)
        asked, keys = asked[by], keys[by]
        of = keys >> np.uint64(40)
        cuts = np.searchsorted(of * np.uint64(ranges) >> np.uint64(24), np.arange(ranges + 1))
        for i in range(ranges):
            part = asked[cuts[i]:cuts[i + 1]]
            if len(part):
                owner = shard.document[part]
                found.append(pd.DataFrame([{
                    "k1": 0, "k2": 0, "first": 0, "end": 0, "range": i, "keys": keys[cuts[i]:cuts[i + 1]].tobytes(), "open": (~again[part]).tobytes(),
                    "owners": np.stack([k1[owner], k2[owner], shard.start[part]]).astype(np.int64).tobytes()}]))
        return pd.concat(found, ignore_index=True)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for row in zip(batch["k1"], batch["k2"], batch["text"], batch["runs"]):
                held.append(row)
                size += sum(r["end"] - r["first"] for r in row[3]) + WINDOW
                if size >= SHARD_BYTES:
                    yield settle(held)
                    held, size = [], 0
        if held:
            yield settle(held)

    return shards


def merge_keys(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows of one key range that another shard holds too, as stretches of one window."""
    shards = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
    every, found = np.sort(np.concatenate(shards)), []
    for keys, open_, owners in zip(shards, rows["open"], rows["owners"]):
        times = np.searchsorted(every, keys, "right") - np.searchsorted(every, keys, "left")
        found.append(np.frombuffer(owners, np.int64).reshape(3, -1)[:, (times > 1) & np.frombuffer(open_, bool)])
    k1, k2, first = np.concatenate(found, 1)
    return pd.DataFrame({"k1": k1, "k2": k2, "first": first, "end": first + WINDOW})


def _keyed(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``documents`` as one column ``row``, with ``text`` (null: empty) and two hashes that tell rows apart."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(F.xxhash64(id_col, text).alias("k1"), F.xxhash64(text, F.lit(1), id_col).alias("k2"),
                            text.alias("text"), F.struct("*").alias("row"))


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """``k1``, ``k2`` and the repeated stretches (``first``, ``end``) of each text that has any."""
    anchors = stored(anchor_rows(keyed), "anchors")
    contexts = anchors.groupBy("gram", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("k1", "k2", "place")).alias("one"))
    grams = (contexts.groupBy("gram").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
             .where("total > 1").select("gram", "kinds"))
    again = stored(contexts.join(grams, "gram"), "repeated_anchors")
    hits = stored(anchors.join(again, ["gram", "around"]).select(
        "k1", "k2", "gram", "place", "first", "end", "kinds", (F.col("n") > 1).alias("copied"),
        ((F.col("kinds") > 1) & ((F.col("n") == 1) | (F.col("one") == F.struct("k1", "k2", "place")))).alias("open")),
        "anchor_hits")
    copied = hits.where("copied").select("k1", "k2", F.greatest(F.col("place") - (WINDOW - GRAM), F.lit(0)).alias("first"),
                                         (F.col("place") + WINDOW).alias("end"))
    n_open = hits.where("open").agg(F.sum(F.col("end") - F.col("first"))).first()[0]
    spans = copied
    if n_open:
        runs = hits.where("open").groupBy("k1", "k2").agg(
            F.min("gram").alias("home"), F.collect_set(F.struct("first", "end", "gram", "kinds")).alias("runs"))
        texts = keyed.select("k1", "k2", "text").join(runs, ["k1", "k2"]).dropDuplicates(["k1", "k2"])
        tasks = max(1, round(n_open / SHARD_BYTES))
        ranges = max(1, round(n_open / MERGED_WINDOWS))
        settled = stored(texts.repartitionByRange(tasks, "home", "k1", "k2").sortWithinPartitions("home", "k1", "k2")
                         .select("k1", "k2", "text", "runs").mapInPandas(
            _shard_rows(ranges), "k1 long, k2 long, first long, end long, range int, keys binary, open binary, owners binary"),
            "suffix_shards")
        merged = settled.where("range >= 0").select("range", "keys", "open", "owners").groupBy("range").applyInPandas(
            merge_keys, "k1 long, k2 long, first long, end long")
        spans = copied.union(settled.where("range < 0").select("k1", "k2", "first", "end")).union(merged)
    return spans.groupBy("k1", "k2").agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def remove_spans(data: bytes, spans: list | None) -> tuple[int, int, int, bytes]:
    """(bytes, bytes removed, maximal runs removed, what is left) of one text."""
    kept, at, removed, runs, touched = [], 0, 0, 0, -1
    for first, end in sorted((s["first"], min(s["end"], len(data))) for s in (spans if spans is not None else ())):
        if end <= at:
            continue
        if first > touched:
            runs += 1
            kept.append(data[max(at, 0):first])
        removed += end - max(first, at)
        at = touched = end
    kept.append(data[at:])
    return len(data), removed, runs, b"".join(kept)


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` as the column ``row`` with ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    Every byte goes that lies in a string of 400 bytes starting at another place
    too, all occurrences alike.
    """
    keyed = _keyed(documents, id_col, text_col)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = [remove_spans(t.encode("utf-8", "surrogatepass"), s) for t, s in zip(text, spans)]
        forget()
        return pd.DataFrame(found, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    marked = keyed.join(repeated_spans(keyed), ["k1", "k2"], "left")
    return marked.select("row", cut("text", "spans").alias("cut")).select("row", "cut.*")


def whole_characters(kept: Column) -> Column:
    """Bytes as text, without the characters of which only a part is left."""
    def decoded(column: pd.Series) -> pd.Series:
        forget()
        return column.map(lambda b: b.decode("utf-8", "ignore"))

    return F.pandas_udf(decoded, "string")(kept)

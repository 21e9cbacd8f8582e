"""Document fingerprints that tell which paragraphs two versions do not share.

A text is cut into short paragraphs at line ends, sentence ends and, within long
runs, after words whose bytes hash low, so an edit changes only the paragraphs
around it. The digests of the paragraphs are summed into the cells of an invertible
Bloom lookup table, which is the fingerprint. Subtracting two fingerprints leaves the
paragraphs that differ, and peeling cells that hold a single one recovers their
digests; if too many differ for the table, it is built anew with four times the cells.
The likeness of two texts is the share of their paragraphs that they have in common.

Null and empty texts have no paragraphs; two of them are alike (1), one and another text
are not (0). A repeated paragraph counts each time. The document after the last is the
first, so a single document is followed by itself. Documents without an id come last.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells of a published fingerprint, and how many cells hold a paragraph.
CELLS, COPIES = 18, 3
#: Text bytes of one ordered stretch of documents; documents compared at a time.
STRETCH_BYTES, BLOCK = 32_000_000, 256
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _B
    return (x ^ (x >> np.uint64(29))) * _A


def paragraph_digests(text: str | None) -> np.ndarray:
    """A 64-bit digest for every paragraph; the n-th copy of one has its own."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros(0, np.uint64)
    b = np.frombuffer(b"\0\0\0\0" + data, np.uint8)
    gaps = np.flatnonzero((b[4:] == 32) | (b[4:] == 10))
    before = b[gaps].astype(np.uint32) << 24 | b[gaps + 1].astype(np.uint32) << 16 | b[gaps + 2].astype(np.uint32) << 8
    low = (((before | b[gaps + 3]) * np.uint32(0x9E3779B1)) >> np.uint32(28)) == 0
    cuts = gaps[low | _ENDS[b[gaps + 3]] | (b[gaps + 4] == 10)] + 1
    edges = [0, *cuts.tolist(), len(data)]
    found = np.array([xxhash.xxh3_64_intdigest(data[i:j]) for i, j in zip(edges, edges[1:]) if i < j], np.uint64)
    order = np.argsort(found, kind="stable")
    first = np.append(True, found[order[1:]] != found[order[:-1]])
    if not first.all():
        place = np.arange(len(found))
        found[order] += (place - np.maximum.accumulate(np.where(first, place, 0))).astype(np.uint64) * _A
    return found


class Tables:
    """Invertible Bloom lookup tables of many texts: paragraph counts, digest sums and check sums by cell."""

    def __init__(self, texts: int, cells: int):
        self.cells = cells
        self.count, self.key, self.check = (np.zeros((texts, cells), t) for t in (np.int64, np.uint64, np.uint64))

    @classmethod
    def of(cls, digests: Sequence[np.ndarray], cells: int = CELLS) -> Tables:
        made = cls(len(digests), cells)
        if len(digests):
            made.add(np.repeat(np.arange(len(digests)), [len(d) for d in digests]), np.concatenate(digests), 1)
        return made

    def places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """The cells of each key, one in each part of the table."""
        part = self.cells // COPIES
        for i in range(COPIES):
            yield ((_mix(keys + np.uint64(i + 1)) >> np.uint64(33)) % np.uint64(part)).astype(np.int64) + i * part

    def add(self, text: np.ndarray, keys: np.ndarray, sign: np.ndarray | int) -> None:
        times = np.asarray(sign, np.int64)
        factor = times.astype(np.uint64)
        for place in self.places(keys):
            at = text * self.cells + place
            np.add.at(self.count.reshape(-1), at, np.broadcast_to(times, at.shape))
            np.add.at(self.key.reshape(-1), at, keys * factor)
            np.add.at(self.check.reshape(-1), at, _mix(keys) * factor)

    def minus(self, other: Tables) -> Tables:
        left = Tables(0, self.cells)
        left.count, left.key, left.check = self.count - other.count, self.key - other.key, self.check - other.check
        return left

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which tables could be emptied, and the text, digest and sign of every paragraph found."""
        found = []
        while True:
            text, cell = np.nonzero(np.abs(self.count) == 1)
            sign = self.count[text, cell]
            key = self.key[text, cell] * sign.astype(np.uint64)
            pure = _mix(key) == self.check[text, cell] * sign.astype(np.uint64)
            if not pure.any():
                break
            rows = np.unique(np.stack([text[pure].astype(np.uint64), key[pure], sign[pure].astype(np.uint64)]), axis=1)
            text, key, sign = rows[0].astype(np.int64), rows[1], rows[2].astype(np.int64)
            found.append((text, key, sign))
            self.add(text, key, -sign)
        done = ~(self.count.any(1) | self.key.any(1))
        text, key, sign = map(np.concatenate, zip(*found)) if found else (np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int))
        return done, text, key, sign

    def to_text(self) -> list[str]:
        parts = (self.count.astype("<u2"), self.key.astype("<u8"), self.check.astype("<u4"))
        return [base64.b64encode(b"".join(p[i].tobytes() for p in parts)).decode() for i in range(len(self.count))]


def likeness(ones: Sequence[np.ndarray], others: Sequence[np.ndarray], first: Tables | None = None) -> np.ndarray:
    """The share of common paragraphs of each pair, from what peeling recovers; ``first`` is its first difference."""
    found, left, cells = np.ones(len(ones)), np.arange(len(ones)), CELLS
    while len(left):
        a, b = [ones[i] for i in left], [others[i] for i in left]
        table = first if first is not None else Tables.of(a, cells).minus(Tables.of(b, cells))
        first = None
        done, text, _, sign = table.peel()
        gone = np.bincount(text[sign > 0], minlength=len(left))
        come = np.bincount(text[sign < 0], minlength=len(left))
        size = np.array([len(x) for x in a])
        whole = np.maximum(size + come, 1)
        share = np.where(size + come > 0, (size - gone) / whole, 1.0)
        found[left[done]] = share[done]
        left, cells = left[~done], cells * 4
    return found


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of the following one."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def _compared(rows: list[tuple], id_col: str) -> pd.DataFrame:
    """Output rows for (id, text, paragraphs, following text, its paragraphs)."""
    texts = [edited(r[1], r[3]) for r in rows]
    own, new, after = [r[2] for r in rows], [paragraph_digests(t) for t in texts], [r[4] for r in rows]
    table, changed, following = Tables.of(own), Tables.of(new), Tables.of(after)
    return pd.DataFrame({
        id_col: [r[0] for r in rows], "n_chars": [len(r[1]) for r in rows],
        "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in texts],
        "fingerprint": table.to_text(), "edited_fingerprint": changed.to_text(),
        "near_edited": likeness(own, new, table.minus(changed)),
        "near_next": likeness(own, after, table.minus(following))})


def _stretches(documents: DataFrame, id_col: str, text_col: str) -> tuple[list, int]:
    """The first ids of stretches of about ``STRETCH_BYTES`` in the order of ids."""
    sizes = documents.select(F.col(id_col).alias("id"), F.octet_length(text_col).alias("size")).where("id is not null")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    wanted = max(1, round(total / STRETCH_BYTES))
    if wanted == 1:
        return [], 1
    firsts = (sizes.repartitionByRange(wanted, "id").groupBy(F.spark_partition_id())
              .agg(F.min("id").alias("first")).collect())
    return sorted(r["first"] for r in firsts), wanted


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every whole text and of its edited version, with their likeness and that of the next document.

    Documents are dealt out in stretches of consecutive ids. The first document of a
    stretch goes to the one before too, so each finds the text that follows it.
    """
    firsts, wanted = _stretches(documents, id_col, text_col)
    shared = documents.sparkSession.sparkContext.broadcast(firsts)
    kind = documents.schema[id_col].dataType.simpleString()
    last = max(0, len(firsts) - 1)

    def place(ids: pd.Series) -> pd.Series:
        known, found = shared.value, []
        for i in ids:
            if not known:
                found.append([0])
            elif pd.isna(i):
                found.append([2 * last])
            else:
                at = max(0, int(np.searchsorted(known, i, "right")) - 1)
                found.append([2 * at] + ([2 * (at - 1 if at else last) + 1] if known[at] == i and last else []))
        return pd.Series(found)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready, waiting, first, stretch = [], None, None, None

        def follow(text: str, digests: np.ndarray) -> None:
            if waiting is not None:
                ready.append((*waiting, text, digests))

        for batch in batches:
            for number, at, text in zip(batch["id"], batch["place"], batch["text"]):
                if at // 2 != stretch:
                    if first is not None:
                        follow(*first)
                    waiting, first, stretch = None, None, at // 2
                if at % 2 and waiting is None:
                    continue
                digests = paragraph_digests(text)
                follow(text, digests)
                waiting = None if at % 2 else (number, text, digests)
                first = first if first is not None else (text, digests)
                if len(ready) >= BLOCK:
                    yield _compared(ready, id_col)
                    ready = []
        if waiting is not None and first is not None:
            follow(*first)
        if ready:
            yield _compared(ready, id_col)

    places = F.pandas_udf(place, "array<int>")
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("places", places("id")).select("id", "text", F.explode("places").alias("place"))
    stretch = F.floor(F.col("place") / 2)
    return (rows.repartition(wanted, stretch)
            .sortWithinPartitions(stretch, F.col("place") % 2, F.col("id").asc_nulls_last(), "text")
            .mapInPandas(compare, f"`{id_col}` {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))

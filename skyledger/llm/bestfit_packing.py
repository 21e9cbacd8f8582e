"""Packing tokenised documents into fixed-length training sequences.

Documents become token ids followed by one end id. A document longer than a
sequence is cut into full pieces, its first piece taking the remainder, so at
most one piece of a document has to share a sequence. Pieces are then placed by
bounded-space online best fit: a fixed number of sequences stays open, each
piece goes into the open sequence that it fills best, and when one more has to
be opened the fullest closes. Token ids never leave the task that made them;
only the lengths of the pieces are dealt out for packing.

Null and empty texts are one end id long. Repeated rows are packed as often as
they occur. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import stored
from skyledger.llm.tokens import CachedTokenizer, tokenizer_json
from skyledger.llm.worker_cache import give_back

SEQUENCE_LENGTH = 2048
END_ID = 0
OPEN_SEQUENCES = 4096
PIECES_PER_TASK = 400_000


def cut_pieces(n_ids: int, length: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n_ids`` ids; only the first may be shorter than ``length``."""
    first = n_ids % length or min(n_ids, length)
    starts = [0, *range(first, n_ids, length)]
    return [(s, first if s == 0 else length) for s in starts]


def token_pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: the id column, ``piece``, ``start``, ``length`` and the CRC-32 of its ids.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file; its content travels
    to the executors with the job, so they need no such file.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(tokenizer_json(tokenizer))
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = CachedTokenizer.of(model.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch[id_col], batch[text_col]):
                ids = encoder.encode_bytes(text or "") + end
                for piece, (start, n) in enumerate(cut_pieces(len(ids) // 4, length)):
                    rows.append((doc, piece, start, n, zlib.crc32(ids[4 * start:4 * (start + n)])))
            yield pd.DataFrame(rows, columns=[id_col, "piece", "start", "length", "ids_crc32"])
            give_back()

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInPandas(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


class BestFit:
    """Bounded-space online best fit over bins of one capacity.

    Bit ``f`` of ``spaces`` is set while an open bin has ``f`` free places, so the
    best bin for a piece is the lowest set bit not below its length, and the
    fullest open bin is the lowest set bit of all.
    """

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.spaces, self.open, self.made = 0, 0, 0
        self.bins: dict[int, list[int]] = {}

    def _take(self, free: int) -> int:
        bins = self.bins[free]
        found = bins.pop()
        if not bins:
            self.spaces &= ~(1 << free)
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """(bin, offset) of a piece of ``length`` places."""
        fitting = self.spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            found = self._take(free)
        else:
            free, found = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            if self.open == self.max_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.bins.setdefault(left, []).append(found)
            self.spaces |= 1 << left
            self.open += 1
        return found, self.capacity - free


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, max_open: int = OPEN_SEQUENCES,
                pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` (a stored table with a ``length`` column) with ``sequence_id`` and ``offset``.

    Tasks get about ``pieces_per_task`` pieces each and pack them on their own, so
    each leaves its last few sequences part empty. Within a task the order of the
    pieces is fixed, and a repeated task gives the same sequences again.
    """
    tasks = max(1, round(pieces.count() / pieces_per_task))
    columns = pieces.columns
    spread = F.xxhash64(*[F.col(c) for c in columns])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 40
        fit = BestFit(capacity, max_open)
        for batch in batches:
            placed = [fit.place(n) for n in batch["length"].tolist()]
            found = np.array(placed, np.int64).reshape(-1, 2)
            yield batch[columns].assign(sequence_id=found[:, 0] + first, offset=found[:, 1])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.repartition(tasks, spread).sortWithinPartitions(spread)
            .mapInPandas(place, f"{fields}, sequence_id long, offset long"))


def pack_documents(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_pieces(stored(token_pieces(documents, tokenizer, length, id_col, text_col), "token_pieces"), length)

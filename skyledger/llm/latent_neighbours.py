"""A quality classifier by votes of the nearest labelled documents.

The terms of a document are pairs of neighbouring character shapes (a letter, a
capital, a digit, each mark by itself) and its repeated words and lines. Latent
semantic analysis, a singular value decomposition of the weighted terms of a
bounded sample of labelled documents, turns them into short vectors. The
labelled vectors are broadcast, every document is compared with all of them in
blocks of exact cosine products, and the labels of its nearest neighbours vote
with their similarity as weight.

Null and empty texts, and those like no labelled document, get the share of label 1
among the labelled rows. Repeated rows get equal scores. Labels of one kind, or
none, give that share (or 0.5) everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.quality_rules import repeated_words, word_hashes
from skyledger.llm.worker_cache import forget

#: Labelled documents that the vectors are fitted on and compared with, at most; their dimensions; the voters.
LABELLED_ROWS, DIMENSIONS, NEIGHBOURS = 6000, 48, 15
BLOCK = 512


def _shapes() -> tuple[bytes, int]:
    """A table from byte to shape: every ASCII mark has its own, letters and digits share theirs."""
    table, known = bytearray(256), {}
    for b in range(256):
        c = chr(b)
        kind = ("wide" if b >= 128 else "lower" if c.islower() else "upper" if c.isupper() else
                "digit" if c.isdigit() else "control" if b < 32 and c != "\n" else c)
        table[b] = known.setdefault(kind, len(known))
    return bytes(table), len(known)


SHAPE, SHAPES = _shapes()
TERMS = SHAPES * SHAPES + 3


def term_vector(text: str | None) -> np.ndarray:
    """How often each term occurs in a thousand bytes or words, on a logarithmic scale."""
    data = (text or "").encode("utf-8", "surrogatepass")
    found = np.zeros(TERMS, np.float32)
    if len(data) > 1:
        shape = np.frombuffer(data.translate(SHAPE), np.uint8).astype(np.int32)
        pairs = np.bincount(shape[:-1] * SHAPES + shape[1:], minlength=TERMS)
        found[:] = pairs * (1000 / len(data))
        words, lines = word_hashes(data.split()), [x for x in data.split(b"\n") if x.strip()]
        found[-3] = 1000 * repeated_words(words) / max(1, len(words))
        found[-2] = 1000 * np.count_nonzero(words[1:] == words[:-1]) / max(1, len(words))
        found[-1] = 1000 * (len(lines) - len(set(lines))) / max(1, len(lines))
    return np.log1p(found)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


class LatentModel(NamedTuple):
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def scores(self, terms: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The similarity-weighted share of label 1 among the nearest labelled vectors."""
        found = np.full(len(terms), self.prior)
        k = min(neighbours, len(self.labels))
        if not k:
            return found
        products = _unit(terms @ self.projection) @ self.vectors.T
        nearest = np.argpartition(-products, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(products, nearest, 1), 0) ** 4
        total = weight.sum(1)
        known = total > 1e-9
        found[known] = (weight * self.labels[nearest]).sum(1)[known] / total[known]
        return np.clip(found, 0, 1)


def fit(terms: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> LatentModel:
    """Weights by inverse document frequency and the leading right singular vectors of the weighted terms."""
    if not len(labels):
        return LatentModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels, 0.5)
    held = (terms > 0).sum(0)
    weight = np.where(held > 0, np.log(1 + len(terms) / np.maximum(held, 1)), 0).astype(np.float32)
    used = np.flatnonzero(held)
    part = terms[:, used] * weight[used]
    _, axes = np.linalg.eigh((part.T @ part).astype(np.float64))
    projection = np.zeros((TERMS, min(dimensions, len(used)) or 1), np.float32)
    projection[used] = weight[used, None] * axes[:, ::-1][:, :dimensions]
    return LatentModel(projection, _unit(terms @ projection), labels.astype(np.float32), float(labels.mean()))


def learn(documents: DataFrame, labels: DataFrame, usable: Column | None = None, label_col: str = "quality",
          id_col: str = "doc_id", text_col: str = "text", rows: int = LABELLED_ROWS) -> LatentModel:
    """A model of at most ``rows`` labelled documents, taken by the hash of their id.

    Of rows with equal ids one counts, the first by label and text.
    ``usable`` says of a row of ``labels`` whether it may be learned from.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.where(usable) if usable is not None else known
    taken = (known.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
             .orderBy(F.xxhash64("_id"), "label").limit(rows))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "terms": [term_vector(t).tobytes() for t in batch["text"]]})

    sample = (documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
              .join(F.broadcast(taken), "_id").groupBy("_id").agg(F.min(F.struct("label", "text")).alias("one")).select("one.*")
              .mapInPandas(vectors, "label int, terms binary").collect())
    sample.sort(key=lambda r: (bytes(r["terms"]), r["label"]))
    terms = np.frombuffer(b"".join(bytes(r["terms"]) for r in sample), np.float32).reshape(-1, TERMS)
    return fit(terms, np.array([r["label"] for r in sample], np.float32))


def scorer(spark: SparkSession, model: LatentModel) -> Callable[[str], Column]:
    """A function of a text column: its score from 0 to 1, higher where label 1 is likelier."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        forget()
        known, found = LatentModel(*shared.value), []
        for at in range(0, len(texts), BLOCK):
            found.append(known.scores(np.stack([term_vector(t) for t in texts.iloc[at:at + BLOCK]])))
        return pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return score

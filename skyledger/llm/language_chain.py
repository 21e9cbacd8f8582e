"""Language identification by a linear-chain conditional random field over words.

Every word is scored for each language by its prefixes, suffixes, character
n-grams and a lexicon of the words that one language owns; learned transitions
tie neighbouring words together, so that a text that switches language is
labelled run by run. Forward-backward gives the exact probability of each
language at each word over the whole text. The language with the largest share
of the letters is the document's, and that share is its score.

Texts that are null or hold no letter get ``und`` and the score 0. Repeated rows
get equal answers. Without any labelled text everything is ``und``.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.worker_cache import give_back, kept

UNDETERMINED = "und"
#: Labelled documents to learn from at most, the runs of words taken from each, and their length.
LABELLED_ROWS, RUNS, RUN_WORDS = 5000, 3, 24
#: Rows of the weight table, words that one worker remembers, words labelled at a time, new words scored at a time.
WEIGHT_ROWS, CACHED_WORDS, WORDS_AT_ONCE, SCORED_AT_ONCE = 1 << 17, 150_000, 100_000, 20_000
#: First rows of the weight table, one for each language of the lexicon; letters of a word, longer ones are cut into several.
LEXICON_ROWS, MAX_LETTERS = 256, 40
_WORD = re.compile(r"[^\W\d_]{1,%d}" % MAX_LETTERS)


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


class WordFeatures(NamedTuple):
    """Rows of the weight table: those of word ``i`` are ``rows[starts[i]:starts[i] + lengths[i]]``."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of many words one after the other, and how many each has."""
        lengths = self.lengths[words]
        ends = np.cumsum(lengths)
        return self.rows[np.arange(ends[-1]) + np.repeat(self.starts[words] - ends + lengths, lengths)], lengths


def word_features(words: Sequence[str], lexicon: dict[str, int]) -> WordFeatures:
    """Lexicon entry and character pairs, triples and quadruples of every word.

    ``<`` and ``>`` mark its ends, so that the n-grams that hold them are its
    prefixes and suffixes. The first rows of the table belong to the lexicon.
    """
    text = "".join([f"<{w}>" for w in words])
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), sizes)
    rows, owner = [np.fromiter((lexicon.get(w, 0) for w in words), np.int64, len(words))], [np.arange(len(words))]
    gram = chars.copy()
    for n in range(2, 5):
        gram = (gram[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ chars[n - 1:]
        inside = word[:-(n - 1)] == word[n - 1:]
        mixed = (gram[inside] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(40)
        rows.append(LEXICON_ROWS + (mixed % np.uint64(WEIGHT_ROWS - LEXICON_ROWS)).astype(np.int64))
        owner.append(word[:-(n - 1)][inside])
    owner = np.concatenate(owner)
    lengths = np.bincount(owner, minlength=len(words))
    return WordFeatures(np.concatenate(rows)[np.argsort(owner, kind="stable")], np.cumsum(lengths) - lengths, lengths)


class ChainModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, int]

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        """The score of every word for every language."""
        features = word_features(words, self.lexicon)
        return np.add.reduceat(self.weights[features.rows], features.starts)


def _forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word and neighbour-pair probabilities of equally long runs: (runs, words, L) and the summed (L, L)."""
    e = np.exp(scores - scores.max(2, keepdims=True))
    move = np.exp(transitions)
    n = scores.shape[1]
    ahead, back = np.empty_like(e), np.ones_like(e)
    ahead[:, 0] = e[:, 0] / e[:, 0].sum(1, keepdims=True)
    for t in range(1, n):
        a = (ahead[:, t - 1] @ move) * e[:, t]
        ahead[:, t] = a / a.sum(1, keepdims=True)
    pairs = np.zeros_like(move)
    for t in range(n - 2, -1, -1):
        after = e[:, t + 1] * back[:, t + 1]
        joint = ahead[:, t, :, None] * move * after[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        b = after @ move.T
        back[:, t] = b / b.sum(1, keepdims=True)
    found = ahead * back
    return found / found.sum(2, keepdims=True), pairs


def _lexicon(runs: Sequence[tuple[str, list[str]]], languages: list[str]) -> dict[str, int]:
    """The language number, from 1, of words seen five times or more and nine times out of ten in one language."""
    seen: dict[str, Counter] = defaultdict(Counter)
    for language, words in runs:
        for w in words:
            seen[w][language] += 1
    top = {w: c.most_common(1)[0] for w, c in seen.items() if c.total() >= 5}
    return {w: 1 + languages.index(language) for w, (language, n) in top.items() if n >= 0.9 * seen[w].total()}


def train(runs: Sequence[tuple[str, list[str]]], epochs: int = 3, batch: int = 64, seed: int = 11) -> ChainModel:
    """A model fitted by stochastic gradient ascent on the likelihood of labelled runs of words.

    A third of the runs are spliced with a run of another document, so that the
    transitions learn what a switch of language looks like.
    """
    languages = sorted({language for language, _ in runs})
    lexicon = _lexicon(runs, languages)
    weights = np.zeros((WEIGHT_ROWS, len(languages)), np.float32)
    moves = np.zeros((len(languages), len(languages)))
    gained, moved = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    rng = np.random.default_rng(seed)
    full = [(language, words) for language, words in runs if words]
    if not full:
        return ChainModel(languages, weights, moves, lexicon)
    number = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in full for w in words))}
    features = word_features(list(number), lexicon)
    words = np.array([[number[w] for w in (own * (1 + RUN_WORDS // len(own)))[:RUN_WORDS]] for _, own in full])
    labels = np.array([languages.index(language) for language, _ in full])
    for _ in range(epochs):
        order = rng.permutation(len(full))
        for at in range(0, len(order), batch):
            own = order[at:at + batch]
            other = rng.integers(len(full), size=len(own))
            cut = np.where(rng.random(len(own)) < 1 / 3, rng.integers(4, RUN_WORDS - 4, size=len(own)), RUN_WORDS)
            switched = np.arange(RUN_WORDS) >= cut[:, None]
            rows, lengths = features.of(np.where(switched, words[other], words[own]).ravel())
            y = np.eye(len(languages))[np.where(switched, labels[other][:, None], labels[own][:, None])]
            scores = np.add.reduceat(weights[rows], np.cumsum(lengths) - lengths).reshape(y.shape)
            found, pairs = _forward_backward(scores.astype(np.float64), moves)
            step = np.repeat((y - found).reshape(-1, len(languages)), lengths, 0)
            touched, inverse = np.unique(rows, return_inverse=True)
            slope = np.stack([np.bincount(inverse, column) for column in step.T], 1).astype(np.float32)
            slope = slope / batch - 1e-5 * weights[touched]
            gained[touched] += slope ** 2
            weights[touched] += 0.1 * slope / np.sqrt(gained[touched])
            change = (np.einsum("bti,btj->ij", y[:, :-1], y[:, 1:]) - pairs) / (batch * RUN_WORDS)
            moved += change ** 2
            moves += 0.05 * change / np.sqrt(moved)
    return ChainModel(languages, weights, moves, lexicon)


def language_mass(scores: np.ndarray, letters: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Letters that fall to each language in each text, by the exact word probabilities.

    ``scores`` and ``letters`` hold the words of all texts one after the other;
    ``lengths`` (all above 0) falls from text to text. All texts advance together.
    """
    n_words = np.arange(lengths[0])
    active = np.searchsorted(-lengths, -n_words, side="left")
    first = np.append(0, np.cumsum(active))
    text = np.repeat(np.arange(len(lengths)), lengths)
    place = first[np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] + text
    e, letter = np.empty((scores.shape[1], len(text)), np.float32), np.empty(len(text), np.float32)
    e[:, place] = np.exp(scores - scores.max(1, keepdims=True)).T
    letter[place] = letters
    move = np.exp(transitions).astype(np.float32)
    ahead, held = np.empty_like(e), None
    for t, n in enumerate(active):
        now = e[:, first[t]:first[t] + n]
        held = now / now.sum(0) if held is None else (move.T @ held[:, :n]) * now
        held /= held.sum(0)
        ahead[:, first[t]:first[t] + n] = held
    mass = np.zeros((scores.shape[1], len(lengths)))
    back = np.ones((scores.shape[1], len(lengths)), np.float32)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        now = slice(first[t], first[t] + n)
        found = ahead[:, now] * back[:, :n]
        mass[:, :n] += found * (letter[now] / found.sum(0))
        b = move @ (e[:, now] * back[:, :n])
        back[:, :n] = b / b.sum(0)
    return mass.T


class Labeller:
    """Labels texts by a model and remembers the scores of words from task to task."""

    def __init__(self, model: ChainModel):
        self.model, self.known = model, {}
        self.scores = np.zeros((0, len(model.languages)), np.float32)
        self.letters = np.zeros(0, np.float32)

    @classmethod
    def of(cls, model: ChainModel) -> Labeller:
        """The labeller of this worker, kept while the model stays the same."""
        return kept(("languages", hash(model.weights.tobytes())), lambda: cls(model))

    def _look_up(self, words: list[str]) -> np.ndarray:
        if len(self.known) > CACHED_WORDS:
            self.__init__(self.model)
        fresh = list(dict.fromkeys(w for w in words if w not in self.known))
        if fresh:
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
            scores = [self.model.word_scores(fresh[at:at + SCORED_AT_ONCE]) for at in range(0, len(fresh), SCORED_AT_ONCE)]
            self.scores = np.concatenate([self.scores, *scores]).astype(np.float32)
            letters = [sum(map(str.isalpha, w)) for w in fresh]
            self.letters = np.concatenate([self.letters, letters]).astype(np.float32)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def label(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The language and score of each text."""
        languages, share = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not self.model.languages:
            return languages, share
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i] or ""))
        while order:
            taken, split, held = 0, [], 0
            while taken < len(order) and held < WORDS_AT_ONCE:
                split.append(words_of(texts[order[taken]]))
                held += len(split[-1])
                taken += 1
            part = sorted((i for i in range(taken) if split[i]), key=lambda i: -len(split[i]))
            if part:
                rows = self._look_up(list(chain.from_iterable(split[i] for i in part)))
                lengths = np.array([len(split[i]) for i in part])
                mass = language_mass(self.scores[rows], self.letters[rows], lengths, self.model.transitions)
                for i, m in zip(part, mass):
                    if m.sum() > 0:
                        languages[order[i]] = self.model.languages[int(m.argmax())]
                        share[order[i]] = min(1.0, m.max() / m.sum())
            order = order[taken:]
        return languages, share


def learn(documents: DataFrame, usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", rows: int = LABELLED_ROWS) -> ChainModel:
    """A model of runs of words from at most ``rows`` documents with a known language, taken by the hash of their id.

    Of rows with equal ids one counts, the first by language and text.
    """
    known = documents.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.where(usable) if usable is not None else known
    taken = known.select(F.col(id_col).alias("_id")).orderBy(F.xxhash64("_id")).limit(rows).distinct()

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for language, text in zip(batch["lang"], batch["text"]):
                words = words_of(text)
                starts = {i * max(0, len(words) - RUN_WORDS) // max(1, RUNS - 1) for i in range(RUNS)} if words else ()
                found += [(language, " ".join(words[s:s + RUN_WORDS])) for s in sorted(starts)]
            yield pd.DataFrame(found, columns=["lang", "run"])

    sample = (known.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .join(F.broadcast(taken), "_id").groupBy("_id").agg(F.min(F.struct("lang", "text")).alias("one")).select("one.*")
              .mapInPandas(runs, "lang string, run string").collect())
    return train([(language, run.split(" ")) for language, run in sorted(map(tuple, sample))])


def identifier(spark: SparkSession, model: ChainModel) -> Callable[[str], Column]:
    """A function of a text column: a struct of its language ``lang_pred`` and the ``score``."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        languages, share = Labeller.of(ChainModel(*shared.value)).label(texts.tolist())
        give_back()
        return pd.DataFrame({"lang_pred": languages, "score": share})

    return identify

"""Quality rules learned as a decision list over text statistics.

Sequential covering learns the list from labelled documents: a rule, a
conjunction of thresholds, grows on two thirds of the rows that no earlier rule
covers and is pruned on the remaining third; it stays if it is precise enough
there. The list becomes one ordered conditional expression that Spark evaluates
for every document, and ``describe_rules`` prints it for people.

Null and empty texts have statistics of 0. A document whose statistics are 0
gets ratios of 0. Repeated rows are judged alike. Without labels of both
kinds the list is empty and every document gets the default label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Labelled rows from which rules are learned at most.
LEARNING_ROWS = 50_000
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks",
           "n_echoes"]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit number for every word, the same for equal words of one process."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def repeated_words(one: np.ndarray, window: int = WINDOW) -> int:
    """How many words, given as hashes, lie in a run of ``window`` words that occurs twice or more."""
    n = len(one) - window + 1
    if n < 2:
        return 0
    runs = one[:n].copy()
    for i in range(1, window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + one[i:i + n]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    again = np.zeros(n, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    change = np.zeros(len(one) + 1, np.int64)
    np.add.at(change, np.flatnonzero(again), 1)
    np.add.at(change, np.flatnonzero(again) + window, -1)
    return int(np.count_nonzero(np.cumsum(change)))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``_COUNTS`` for one text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    hashes = word_hashes(words)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(hashes), len(lines),
            len(data) - len(data.translate(None, _LETTERS)), sum(map(text.count, "!?")),
            int(np.count_nonzero(hashes[1:] == hashes[:-1])))


def text_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and the counts of every whole text."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([text_counts(t) for t in batch[text_col]], columns=_COUNTS, dtype="int64")
            found.insert(0, id_col, batch[id_col].values)
            yield found

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInPandas(
        count, f"`{id_col}` {kind}, " + ", ".join(f"{c} long" for c in _COUNTS))


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def rule_features() -> dict[str, Column]:
    """What the thresholds of rules may look at."""
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": _share("word_chars", "n_words"),
        "symbol_share": _share("n_symbols", "word_chars"),
        "dup_line_share": _share("n_dup_lines", "n_lines"),
        "repeat_word_share": _share("n_repeat_words", "n_words"),
        "capital_share": _share("n_capitals", "word_chars"),
        "mark_share": _share("n_marks", "n_words"),
        "echo_share": _share("n_echoes", "n_words"),
    }


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


class Rule(NamedTuple):
    conditions: tuple[Condition, ...]
    label: int


def _holds(conditions: tuple[Condition, ...], x: dict[str, np.ndarray], n: int) -> np.ndarray:
    held = np.ones(n, bool)
    for c in conditions:
        held &= (x[c.feature] > c.threshold) if c.above else (x[c.feature] <= c.threshold)
    return held


def _grow(x: dict[str, np.ndarray], hit: np.ndarray, most: int = 4) -> tuple[Condition, ...]:
    """Conditions added one by one, each with the largest gain in information about the hits."""
    rule: tuple[Condition, ...] = ()
    inside = np.ones(len(hit), bool)
    while len(rule) < most and hit[inside].any() and not hit[inside].all():
        p0, n0 = hit[inside].sum(), inside.sum()
        best, found = 1e-9, None
        for name, values in x.items():
            v = values[inside]
            order = np.argsort(v, kind="stable")
            v, h = v[order], np.cumsum(hit[inside][order])
            ends = np.flatnonzero(v[1:] > v[:-1])
            for above in (False, True):
                p = (p0 - h[ends]) if above else h[ends]
                n = (n0 - ends - 1) if above else ends + 1
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(p > 0, p * (np.log2(p / n) - np.log2(p0 / n0)), 0)
                if len(gain) and gain.max() > best:
                    i = int(gain.argmax())
                    best, found = gain[i], Condition(name, above, float((v[ends[i]] + v[ends[i] + 1]) / 2))
        if found is None:
            break
        rule += (found,)
        inside = _holds(rule, x, len(hit))
    return rule


def learn_rules(x: dict[str, np.ndarray], labels: np.ndarray, target: int = 0, precision: float = 0.9,
                most: int = 20, seed: int = 7) -> list[Rule]:
    """An ordered list of rules that recognise ``target``; what none covers has the other label."""
    rng = np.random.default_rng(seed)
    left, rules = np.ones(len(labels), bool), []
    while len(rules) < most and (labels[left] == target).sum() >= 3:
        rows = np.flatnonzero(left)
        test = rng.random(len(rows)) < 1 / 3
        take = lambda at: ({k: v[at] for k, v in x.items()}, labels[at] == target)
        (gx, gy), (px, py) = take(rows[~test]), take(rows[test])

        def worth(conditions: tuple[Condition, ...]) -> float:
            held = _holds(conditions, px, len(py))
            return (py[held].sum() - (~py[held]).sum()) / max(1, held.sum())

        full = _grow(gx, gy)
        pruned = max((full[:n] for n in range(len(full), 0, -1)), key=worth, default=())
        held = _holds(pruned, px, len(py))
        if not pruned or not held.any() or py[held].mean() < precision:
            break
        rules.append(Rule(pruned, target))
        left &= ~_holds(pruned, x, len(labels))
    return rules


def rules_expression(rules: list[Rule], features: dict[str, Column], default: int = 1) -> Column:
    """The label that the first matching rule gives, as an ordered conditional."""
    found = None
    for rule in rules:
        met = F.lit(True)
        for c in rule.conditions:
            met = met & ((features[c.feature] > c.threshold) if c.above else (features[c.feature] <= c.threshold))
        found = F.when(met, rule.label) if found is None else found.when(met, rule.label)
    return F.lit(default) if found is None else found.otherwise(default)


def describe_rules(rules: list[Rule]) -> str:
    said = [" and ".join(f"{c.feature} {'>' if c.above else '<='} {c.threshold:.4g}" for c in r.conditions)
            + f" -> {r.label}" for r in rules]
    return "\n".join(said)


def rules_from_labels(statistics: DataFrame, labels: DataFrame, label_col: str = "quality",
                      id_col: str = "doc_id", rows: int = LEARNING_ROWS) -> list[Rule]:
    """Rules learned from at most ``rows`` labelled documents, taken by the hash of their id."""
    features = rule_features()
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_label"))
    sample = (statistics.join(known, id_col)
              .select(F.xxhash64(id_col).alias("_order"), "_label", *[c.alias(k) for k, c in features.items()])
              .orderBy(*["_order", "_label", *features]).limit(rows).toPandas())
    return learn_rules({k: sample[k].to_numpy() for k in features}, sample["_label"].to_numpy())


def judged(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """``statistics`` with ``base_failed`` (too short or too repetitive) and ``kept``."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    kept = ~F.col("base_failed") & (rules_expression(rules, rule_features()) == 1)
    return statistics.withColumn("base_failed", failed).withColumn("kept", kept)

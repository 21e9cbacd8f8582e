"""Encoding texts into the pieces of a SentencePiece vocabulary, and decoding them.

Words carry the mark that stands for the space before them. Their substrings of
bounded length are joined to the table of pieces;
the matches are the edges of a lattice, and a fold over the word's positions keeps the
most probable path to each (Viterbi). A character without a piece becomes its bytes.
Vocabularies of merged pairs have ranks in place of probabilities; there the neighbours
that make the piece of the best rank are merged first, until no two make a piece. That
needs no join, so texts stay where they are and each is split once.

Where no piece of the vocabulary holds a letter beside another kind of character, words
are cut there first: no path can cross such a place, and the units between come up more
often than whole words. For the lattice, units that come up again and again are encoded
once and broadcast, up to a fixed number. All others are encoded next to the document that
holds them, so that only they and the texts are shuffled, both by document. Decoding gives
back every text without the mark itself.
Null and empty texts have no ids. Repeated rows are encoded alike, and an empty table
gives no rows.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.tables import stored
from skyledger.llm.worker_cache import give_back, kept

MARK = "▁"
#: Units whose encodings are broadcast, at most, the letters that such a unit may have, and how often a batch holds it.
COMMON_UNITS, COMMON_LETTERS, COMMON_TIMES = 400_000, 24, 3
#: Letters or other characters in a row, with the marks before them; and whole words.
_LIKE, _WHOLE = regex.compile(rf"{MARK}*(?:\p{{L}}+|[^\p{{L}}{MARK}]+)|{MARK}+"), regex.compile("(?s:.+)")
_WORD = regex.compile(rf"{MARK}*[^{MARK}]+|{MARK}+")
#: Bytes of text whose other units one task encodes; their lattices take many times that.
TASK_BYTES = 4_000_000
#: Words that a worker remembers with their ids; it starts anew when it has more.
CACHED_WORDS = 400_000


def piece_table(spark: SparkSession, model: str) -> DataFrame:
    """``piece``, ``id`` and ``score`` (a log-probability, or a whole number that ranks merges) of the ordinary pieces of a model file, and its bytes."""
    known = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = [i for i in range(known.get_piece_size()) if not (known.is_control(i) or known.is_unknown(i) or known.is_unused(i))]
    scores = {i: known.get_score(i) for i in ids if not known.is_byte(i)}
    rows = [(known.id_to_piece(i), i, float(scores.get(i, -100.0)), known.is_byte(i)) for i in ids]
    return spark.createDataFrame(rows, "piece string, id int, score double, is_byte boolean")


def _byte_ids(character: Column, first: int) -> Column:
    """The ids of a character's UTF-8 bytes, where that of the zero byte is ``first``."""
    digits = F.hex(F.encode(character, "UTF-8"))
    at = F.sequence(F.lit(1), F.length(digits) - 1, F.lit(2))
    return F.transform(at, lambda i: F.conv(F.substring(digits, i, F.lit(2)), 16, 10).cast("int") + first)


def merged_pieces(word: str, scores: dict[str, float]) -> list[str]:
    """``word`` after merging neighbours that make a piece, the highest score first and then the leftmost."""
    parts, after, before = list(word), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    waiting: list[tuple[float, int, int, str]] = []

    def offer(left: int, right: int) -> None:
        if left >= 0 and right < len(parts) and (piece := parts[left] + parts[right]) in scores:
            heapq.heappush(waiting, (-scores[piece], left, right, piece))

    for i in range(len(parts) - 1):
        offer(i, i + 1)
    while waiting:
        _, left, right, piece = heapq.heappop(waiting)
        if not parts[left] or not parts[right] or len(parts[left]) + len(parts[right]) != len(piece):
            continue
        parts[left], parts[right], after[left] = piece, "", after[right]
        if after[left] < len(parts):
            before[after[left]] = left
        offer(before[left], left)
        offer(left, after[left])
    return [p for p in parts if p]


class WordMerger:
    """Encodes marked words by the merges of a vocabulary, given as rows of :func:`piece_table`, and remembers them.

    New units whose characters are all pieces are merged many at a time by ``tiktoken``,
    which starts from bytes: the first ranks build the characters, the next ones the
    longer pieces in their order.
    """

    def __init__(self, rows: list[tuple[str, int, float, bool]]):
        self.scores = {piece: score for piece, _, score, is_byte in rows if not is_byte}
        self.ids = {piece: i for piece, i, _, is_byte in rows if not is_byte}
        self.first_byte = next((i for piece, i, _, _ in rows if piece == "<0x00>"), 0)
        self.letters = {i: bytes([int(p[3:5], 16)]) if is_byte else p.encode() for p, i, _, is_byte in rows}
        self.units = unit_pattern(self.scores)
        self.words: dict[str, bytes] = {}
        self.alphabet = {p for p in self.ids if len(p) == 1 and p != "\n"}
        longer = [p for p in sorted(self.scores, key=self.scores.get, reverse=True) if self.alphabet.issuperset(p) and len(p) > 1]
        heads = {c.encode()[:n] for c in self.alphabet for n in range(2, len(c.encode()) + 1)}
        units = [*(bytes([b]) for b in range(256)), *sorted(heads), *map(str.encode, longer)]
        known = {p.encode(): i for p, i in self.ids.items()}
        self.id_of_rank = np.array([known.get(unit, -1) for unit in units], "<i4")
        self.bulk = tiktoken.Encoding("units", pat_str=r"\n|[^\n]+", special_tokens={},
                                      mergeable_ranks={unit: rank for rank, unit in enumerate(units)})
        # A unit that is a piece is taken whole in bulk, even if its own merges end elsewhere.
        self.unreached = {p for p in longer if len(merged_pieces(p, self.scores)) > 1}

    def _merged(self, unit: str) -> bytes:
        found = [i for p in merged_pieces(unit, self.scores)
                 for i in ([self.ids[p]] if p in self.ids else [self.first_byte + b for b in p.encode()])]
        return np.array(found, "<i4").tobytes()

    def _learn(self, words: set[str]) -> None:
        parts = {word: self.units.findall(word) for word in words}
        new = {u for units in parts.values() for u in units}
        plain = [u for u in new if self.alphabet.issuperset(u) and u not in self.unreached]
        ranks = np.array(self.bulk.encode_ordinary("".join([f"{u}\n" for u in plain])), np.int64)
        ends, ids, start, known = np.flatnonzero(ranks == 10), self.id_of_rank[ranks].tobytes(), 0, {}
        for unit, end in zip(plain, ends.tolist()):
            known[unit] = ids[4 * start:4 * end]
            start = end + 1
        known.update((u, self._merged(u)) for u in new.difference(known))
        self.words.update((word, b"".join([known[u] for u in units])) for word, units in parts.items())

    def encode(self, text: str) -> np.ndarray:
        words = marked_words(text)
        if missing := set(words).difference(self.words):
            if len(self.words) > CACHED_WORDS:
                self.words, missing = {}, set(words)
            self._learn(missing)
        return np.frombuffer(b"".join([self.words[w] for w in words]), "<i4")


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """The best ``ids`` for every row of ``words``, distinct rows with a non-empty ``word``.

    Rows that are already partitioned by some of their columns are not shuffled again.
    """
    plain = pieces.where("not is_byte").select("piece", "id", "score")
    longest = plain.agg(F.max(F.length("piece"))).first()[0]
    first = pieces.where("piece = '<0x00>'").first()
    keys = words.columns
    spans = words.select(*keys, F.explode(F.sequence(F.lit(1), F.length("word"))).alias("start"))
    reach = F.least(F.lit(longest), F.length("word") - F.col("start") + 1)
    spans = spans.select("*", F.explode(F.sequence(F.lit(1), reach)).alias("n"))
    spans = spans.withColumn("piece", F.substring("word", F.col("start"), F.col("n")))
    matched = spans.join(F.broadcast(plain), "piece", "left").where("id is not null or n = 1")
    edges = matched.groupBy(*keys).agg(F.collect_list(F.struct(
        "start", (F.col("start") + F.col("n")).alias("end"), F.coalesce("score", F.lit(-100.0)).alias("score"),
        "id")).alias("edges"))

    def ids_of(edge: Column) -> Column:
        in_bytes = _byte_ids(F.substring("word", edge["start"], F.lit(1)), first["id"] if first else 0)
        return F.when(edge["id"].isNotNull(), F.array(edge["id"])).otherwise(in_bytes)

    def extend(best: Column, end: Column) -> Column:
        """The best path to ``end`` after those to all earlier positions."""
        arriving = F.filter("edges", lambda e: e["end"] == end)
        paths = F.transform(arriving, lambda e: F.struct(
            (F.element_at(best, e["start"])["score"] + e["score"]).alias("score"),
            F.concat(F.element_at(best, e["start"])["ids"], ids_of(e)).alias("ids")))
        return F.concat(best, F.array(F.array_max(paths)))

    begin = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids")))
    best = F.aggregate(F.sequence(F.lit(2), F.length("word") + 1), begin, extend)
    return edges.select(*keys, F.element_at(best, -1)["ids"].alias("ids"))


def marked_words(text: str) -> list[str]:
    """The words of a text, each with the marks of all spaces before it."""
    if not text:
        return []
    if MARK in text or "  " in text or text[0] == " " or text[-1] == " ":
        return _WORD.findall(MARK + text.replace(" ", MARK))
    return [MARK + word for word in text.split(" ")]


def unit_pattern(pieces: Iterable[str]) -> regex.Pattern:
    """Finds the units of a marked word, which none of the ``pieces`` crosses."""
    return _LIKE if all(map(_LIKE.fullmatch, pieces)) else _WHOLE


def _repeated_units(units: regex.Pattern):
    """Short units that a batch of texts holds at least ``COMMON_TIMES`` times, and how often."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, seen = Counter(), Counter()
            for text in batch["text"]:
                words.update(marked_words(text))
            for word, n in words.items():
                for unit in units.findall(word):
                    seen[unit] += n
            found = [(u, n) for u, n in seen.items() if n >= COMMON_TIMES and len(u) <= COMMON_LETTERS]
            yield pd.DataFrame(found, columns=["word", "n"])

    return count


def encode(documents: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``ids`` and whether decoding them gives the text back (``restored``)."""
    pieces = piece_table(documents.sparkSession, model)
    rows = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    merged = all(r["score"].is_integer() for r in pieces.where("not is_byte").collect())
    return (encode_by_merges if merged else encode_by_lattice)(rows, pieces)


def encode_by_merges(rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """The first column of ``rows``, the ``ids`` of its ``text`` and ``restored``, in one pass without a shuffle."""
    shared = rows.sparkSession.sparkContext.broadcast([tuple(r) for r in pieces.collect()])

    @F.pandas_udf("ids array<int>, restored boolean")
    def assemble(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        merger = kept(("pieces", hash(tuple(shared.value))), lambda: WordMerger(shared.value))
        for texts in batches:
            found = [merger.encode(text) for text in texts]
            restored = [decode_ids(ids.tolist(), merger.letters) == text for ids, text in zip(found, texts)]
            yield pd.DataFrame({"ids": found, "restored": restored})
            del found
            give_back()

    return rows.select(rows.columns[0], assemble("text").alias("found")).select(rows.columns[0], "found.*")


def encode_by_lattice(rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """The same by the most probable paths; words are shuffled, common ones once."""
    spark, id_col = rows.sparkSession, rows.columns[0]
    rows = rows.withColumn("row_key", F.xxhash64(id_col, "text"))
    names = {r["id"]: (r["piece"], r["is_byte"]) for r in pieces.collect()}
    units = unit_pattern(p for p, is_byte in names.values() if not is_byte)
    counted = rows.where("text <> ''").select("text").mapInPandas(_repeated_units(units), "word string, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(COMMON_UNITS)
    tasks = spark.sparkContext.defaultParallelism
    known = stored(encode_words(top.select("word").repartition(tasks, "word"), pieces), "common_units")
    shared = spark.sparkContext.broadcast({r["word"]: np.array(r["ids"], "<i4").tobytes() for r in known.toLocalIterator()})
    letters = spark.sparkContext.broadcast({i: bytes([int(p[3:5], 16)]) if b else p.encode() for i, (p, b) in names.items()})

    def rare_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            common, found, lacking = shared.value, [], {}
            for key, text in zip(batch["row_key"], batch["text"]):
                own = set(marked_words(text))
                for word in own:
                    if word not in lacking:
                        lacking[word] = [u for u in units.findall(word) if u not in common]
                if rare := {u for word in own for u in lacking[word]}:
                    found.append((key, " ".join(sorted(rare))))
            yield pd.DataFrame(found, columns=["row_key", "words"])

    @F.pandas_udf("ids array<int>, restored boolean")
    def assemble(texts: pd.Series, rare: pd.Series) -> pd.DataFrame:
        common, found, restored, known = shared.value, [], [], {}
        for text, own in zip(texts, rare):
            extra = {r["word"]: np.array(r["ids"], "<i4").tobytes() for r in own} if own is not None else {}
            words = marked_words(text)
            for word in words:
                if word not in known:
                    known[word] = b"".join([common.get(u) or extra[u] for u in units.findall(word)])
            found.append(np.frombuffer(b"".join([known[w] for w in words]), "<i4"))
            restored.append(decode_ids(found[-1].tolist(), letters.value) == text)
        return pd.DataFrame({"ids": found, "restored": restored})

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    others = (rows.select("row_key", "text").mapInPandas(rare_units, "row_key long, words string")
              .repartition(max(tasks, round(size / TASK_BYTES)), "row_key").distinct()
              .select("row_key", F.explode(F.split("words", " ")).alias("word")))
    rare = encode_words(others, pieces).groupBy("row_key").agg(F.collect_list(F.struct("word", "ids")).alias("rare"))
    return rows.join(rare, "row_key", "left").select(id_col, assemble("text", "rare").alias("found")).select(id_col, "found.*")


def decode_ids(ids: list[int], pieces: dict[int, bytes]) -> str:
    """The text of some ids; the space that encoding puts first is taken off."""
    return b"".join([pieces[i] for i in ids]).decode("utf-8", "replace").replace(MARK, " ")[1:]

"""Encoding texts by a byte-level BPE tokenizer with a cache of words.

A byte-level pre-tokenizer always starts a new unit at a space that a
non-space follows, so a text is the concatenation of such words, each encoded on
its own, and a word met before costs one lookup. A new word of letters alone is one
unit; it is merged by ``tiktoken`` with the tokenizer's own merges, which gives the
same ids in a fraction of the time. ``tokenizers`` encodes everything else.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from skyledger.llm.worker_cache import kept

_WORD_START = re.compile(r" (?=\S)")
#: Words kept by one worker; the cache starts anew when it is full.
CACHED_WORDS = 600_000


def tokenizer_json(path: str) -> str:
    """The content of a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte: itself if it shows, else the next one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def word_merger(model: str) -> tuple[tiktoken.Encoding, np.ndarray] | None:
    """An encoder of single units by rank and the id of each rank, or None if the file is of another kind."""
    parts = json.loads(model)
    bpe, split = parts["model"], parts.get("pre_tokenizer") or {}
    if (bpe.get("type"), split.get("type"), parts.get("normalizer")) != ("BPE", "ByteLevel", None):
        return None
    if split.get("add_prefix_space") or not split.get("use_regex", True) or bpe.get("dropout"):
        return None
    alphabet = byte_alphabet()
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in bpe["merges"]]
    units = [*alphabet, *merged]
    if len(set(units)) < len(units) or not set(units) <= bpe["vocab"].keys():
        return None
    ranks = {bytes(alphabet[c] for c in u): rank for rank, u in enumerate(units)}
    encoding = tiktoken.Encoding("words", pat_str=r"\n|[^\n]+", mergeable_ranks=ranks, special_tokens={})
    return encoding, np.array([bpe["vocab"][u] for u in units], "<u4")


class CachedTokenizer:
    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.merger = word_merger(model)
        self.marks = dict(zip(",.\n", self._encode([",", ".", "\n"]))) if self.merger else {}
        self.words: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    @classmethod
    def of(cls, model: str) -> CachedTokenizer:
        """The encoder of this worker for ``model``; tasks that follow each other share it."""
        return kept(("tokenizer", hash(model)), lambda: cls(model))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _merge(self, units: list[str], lead: bytes, keys: list[str]) -> None:
        """Remember under ``keys`` the ids of units of letters, after those of ``lead``."""
        encoding, ids = self.merger
        ranks = np.array(encoding.encode_ordinary("".join([f"{u}\n" for u in units])), np.int64)
        ends, found, start = np.flatnonzero(ranks == encoding.encode_single_token(b"\n")), ids[ranks].tobytes(), 0
        for key, end in zip(keys, ends.tolist()):
            self.words[key] = lead + found[4 * start:4 * end]
            start = end + 1

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words that start a line (with the line end before it) or follow a space."""
        if self.merger:
            if plain := [w for w in words if w.isalpha()]:
                self._merge([" " + w for w in plain], b"", plain)
            if first := [w for w in words if w[0] == "\n" and w[1:].isalpha()]:
                self._merge([w[1:] for w in first], self.marks["\n"], first)
        other = [w for w in words if w not in self.words]
        marked = {w for w in other if w[-1] in ",." and w.lstrip("\n")[:-1].isalpha()} if self.merger else ()
        if marked:
            self._learn(list({w[:-1] for w in marked if w[:-1] not in self.words}))
            self.words.update((w, self.words[w[:-1]] + self.marks[w[-1]]) for w in marked)
        odd = [w for w in other if w not in marked]
        if odd:
            self.words.update(zip(odd, self._encode([w if w[0] == "\n" else " " + w for w in odd])))

    def _encode_spaced(self, text: str) -> bytes:
        """The ids of a text with runs of white space, which its words keep at their ends."""
        words = _WORD_START.split(text)
        missing = list({w for w in words[1:] if w not in self.spaced})
        if len(self.spaced) + len(missing) > CACHED_WORDS // 4:
            self.spaced, missing = {}, list(set(words[1:]))
        if missing:
            self.spaced.update(zip(missing, self._encode([" " + w for w in missing])))
        return self._encode(words[:1])[0] + b"".join([self.spaced[w] for w in words[1:]])

    def encode_bytes(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        head, *rest = text.replace("\n", " \n").split(" ")
        try:
            found = [self.words[w] for w in rest]
        except KeyError:
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            missing = list({w for w in rest if w not in self.words})
            if not all(map(_closed, missing)):
                return self._encode_spaced(text)
            self._learn(missing)
            found = [self.words[w] for w in rest]
        if head and not _closed(head):
            return self._encode_spaced(text)
        return (self._encode([head])[0] if head else b"") + b"".join(found)


def _closed(word: str) -> bool:
    """Whether a word, after a line end at most, neither starts nor ends with white space."""
    core = word[1:] if word[:1] == "\n" else word
    return bool(core) and not core[0].isspace() and not core[-1].isspace()

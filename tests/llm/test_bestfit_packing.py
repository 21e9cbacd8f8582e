import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm import bestfit_packing as P
from skyledger.llm.tokens import CachedTokenizer, tokenizer_json


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_text(rng):
    parts = ["word", "Word,", "it's", "ñandú.", " ", "  ", "\n", "\n\n ", "\t", " \t", "12", "x1", "été", "!!", "can't.", ",", "日本語",
             " ", " ", "\x1c", "\u0085", "á", "½", "<|endoftext|>", "🙂", "O'Neil", "don't,", " ,", ". "]
    return "".join(rng.choice(parts) + rng.choice(["", " ", " ", "  "]) for _ in range(rng.randrange(0, 30)))


def test_cached_ids_equal_the_tokenizers_own(path):
    plain, cached = Tokenizer.from_file(path), CachedTokenizer(tokenizer_json(path))
    rng = random.Random(2)
    for _ in range(3000):
        text = odd_text(rng)
        want = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(cached.encode_bytes(text), "<u4").tolist() == want, repr(text)


def test_sequences_hold_every_piece_without_gaps(spark, path):
    rng = random.Random(3)
    texts = [None, "", "one", "word " * 5000] + [" ".join(["some"] * rng.randrange(1, 400)) for _ in range(300)]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(2, "one", 5)]
    found = P.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), path, 512).collect()
    plain = Tokenizer.from_file(path)
    pieces = {}
    for r in found:
        pieces.setdefault(r.doc_id, []).append(r)
    for doc, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        for r in pieces[doc]:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
        if doc != 2:
            assert sum(r.length for r in pieces[doc]) == len(ids)
            assert all(r.length == 512 for r in pieces[doc] if r.piece)
    assert len(pieces[2]) == 2
    places = {}
    for r in found:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 512
    least = -(-sum(r.length for r in found) // 512)
    assert len(places) <= 1.05 * least


def test_empty_table(spark, path):
    assert P.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_fullest_bin_closes_first():
    fit = P.BestFit(10, 2)
    assert [fit.place(n) for n in (6, 8, 7, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 7)]

"""Packing: every token exactly once, no padding, first fit as by a plain search."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shopkpi.llm.packing import first_fit_decreasing, pack, packed


def test_first_fit_matches_plain_search():
    draw = random.Random(1)
    for _ in range(100):
        pieces = [(i, 0, draw.randrange(1, 65)) for i in range(draw.randrange(1, 60))]
        bins = []
        for piece in sorted(pieces, key=lambda p: (-p[2], p)):
            home = next((b for b in bins if sum(p[2] for p in b) + piece[2] <= 64), None)
            home.append(piece) if home else bins.append([piece])
        assert first_fit_decreasing(pieces, 64) == bins


def test_pack_holds_every_token_once_without_padding():
    draw = random.Random(2)
    for size in (1, 8, 64):
        for _ in range(100):
            lengths = [draw.choice([1, 3, size, draw.randrange(1, 5 * size + 1)]) for _ in range(draw.randrange(30))]
            seen = defaultdict(list)
            short = []
            for pieces in pack(lengths, size):
                n = sum(p[2] for p in pieces)
                short += [n] * (n < size)
                assert n == size or n.bit_count() == 1
                for doc, start, length in pieces:
                    seen[doc] += range(start, start + length)
            assert len(short) == len(set(short))
            assert [sorted(seen[i]) for i in range(len(lengths))] == [list(range(n)) for n in lengths]


def test_ids_equal_those_of_whole_texts(spark):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    texts = [None, "", " ", "It's a test of Straße ΑΣ é ́x", "a\x1cb\x85c d", "<|endoftext|> x<|endoftext|>y",
             "x" * 5000, "many words here " * 3000, "don't 12345 $$$ 漢字",
             "Élan, ÇA. œuvre Größe. STRASSE, ẞ ÿ÷ naïve.. e\u0301te K\u212a \u0130x <|ENDOFTEXT|> a,b x.", "¡Qué! «où»"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, None), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS deal")
    out = packed(docs, path, 2, 256).toPandas()
    whole = Tokenizer.from_file(path)
    for i, text in enumerate(texts[1:], 1):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = out[out["doc_id"] == i].sort_values("start")
        assert own["length"].sum() == len(ids) == own["doc_tokens"].iloc[0]
        for start, length, crc in zip(own["start"], own["length"], own["ids_crc32"]):
            assert zlib.crc32(ids[start:start + length].tobytes()) == crc
    assert (out["doc_id"] == 0).sum() == 2 and out["doc_id"].isna().sum() >= 1
    for _, pieces in out.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum().tolist()[:-1]]
    assert packed(docs.limit(0), path, 2).count() == 0

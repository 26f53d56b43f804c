"""Piece encoding equals the SentencePiece library's, decoding too, and merging by definition."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from shopkpi.llm import jobs
from shopkpi.llm.sentence_pieces import PieceVocabulary, packed, with_pieces


@pytest.fixture(scope="module")
def model_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_random_texts_and_ids(model_file):
    library = SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as file:
        own = PieceVocabulary(file.read())
    rng = random.Random(5)
    letters = ["a", "b", "e", "t", "h", "the", "ing", " ", "       ", "\n", "\t", "é", "漢", "😀", "▁", "\0", "=", "-", "0"]
    for _ in range(3000):
        text = "".join(rng.choices(rng.sample(letters, rng.randint(1, 6)), k=rng.randint(0, 60)))
        ids = library.encode(text, add_eos=True)
        assert own.encode(text) == packed(ids)
        assert own.decode(np.array(ids)) == library.decode(ids)
    for _ in range(3000):
        ids = rng.choices([0, 1, 2, 259, 260, 264, 28705, 400, *range(3, 258)], k=rng.randint(0, 12))
        assert own.decode(np.array(ids, int)) == library.decode(ids)


def test_backtracking_gives_what_merging_gives(model_file):
    with open(model_file, "rb") as file:
        own = PieceVocabulary(file.read())
    rng = random.Random(6)
    for _ in range(500):
        text = "".join(rng.choices("abnst", k=rng.randint(1, 80)))
        assert own.pieces(text) == own.merged(text)


def test_long_text_without_spaces(model_file):
    library = SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as file:
        own = PieceVocabulary(file.read())
    text = "".join(random.Random(7).choices("abcdefgh01", k=200_000))
    assert own.encode(text) == packed(library.encode(text, add_eos=True))


def test_odd_rows(spark, model_file):
    rows = [(1, None, 7), (2, "", 7), (None, "a  b", 7), (3, "a  b", 7), (3, "a  b", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids int")
    found = with_pieces(docs, model_file).collect()
    library = SentencePieceProcessor(model_file=model_file)
    assert [(r.doc_id, r.piece_ids, r.decoded) for r in found] == [
        (doc_id, library.encode(text or "", add_eos=True), text or "") for doc_id, text, _ in rows]
    assert with_pieces(docs.limit(0), model_file).count() == 0


def test_whole_table(spark, tables_small, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    texts = dict(spark.read.parquet(f"{tables_small}/documents.parquet").select("doc_id", "text").collect())
    found = jobs.piece_encodings(spark, tables_small).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {
        k: len(library.encode(text or "", add_eos=True)) for k, text in texts.items()}

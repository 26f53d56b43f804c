"""The corpus pipeline over a few invented documents, odd rows included."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, leaks string, first_id long, n_dropped long, others string"


def test_stages_keep_clean_documents_and_columns(spark, fresh_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    draw = random.Random(1)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))
    texts = {i: text(80) for i in range(30)}
    item = text(30)
    texts |= {40: texts[3], 41: texts[5] + " more", 42: f"{text(50)} {item} {text(20)}", 43: None, 44: "", 45: "123 456"}
    rows = [(i, t, "en", None, None, "x", 1, 77, "y") for i, t in texts.items()] + [(None, text(50), None, None, None, "x", None, 77, "y")] * 2
    rows += rows[:3]
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{fresh_dir}/benchmark.parquet")
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, fresh_dir)
        assert kept.columns == docs.columns
        assert stage(spark, docs.limit(0), fresh_dir).count() == 0
    left = kept.collect()
    assert len(left) == 31 and {r.doc_id for r in left} == {None, *range(30)}
    assert {(r.leaks, r.n_dropped, r.others) for r in left} == {("x", 77, "y")}
    docs.write.parquet(f"{fresh_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, fresh_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {None, *range(30)}

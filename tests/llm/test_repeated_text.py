"""Removed passages against a count of every string in small invented texts."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from shopkpi.llm import repeated_text
from shopkpi.llm.repeated_text import without_repeats


def expected(texts, size):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("seed, busy", [(0, 500), (1, 500), (2, 0), (3, 3)])
def test_matches_count_of_all_strings(spark, monkeypatch, seed, busy):
    monkeypatch.setattr(repeated_text, "BUSY", busy)
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (20, 40, 80)] + ["=" * 150, "ab" * 100]
    texts = [None, "", "é", "x" * 60, "x" * 61, "-" * 500, "abcde" * 90]
    for _ in range(60):
        parts = [draw.choice([text(draw.randint(1, 50)), draw.choice(passages)]) for _ in range(draw.randint(1, 5))]
        whole = "".join(parts)
        at = draw.randrange(len(whole))
        texts += [whole, whole[:at] + "!" + whole[at:]][:draw.randint(1, 2)]
    rows = list(enumerate(texts)) + [(3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS doc", "2 AS spans")
    got = sorted(tuple(r) for r in without_repeats(docs, 60).collect())
    want = sorted((i, *found) for (i, _), found in zip(rows, expected([t for _, t in rows], 60)))
    assert [(a, b, c, d, bytes(e)) for a, b, c, d, e in got] == want


def test_long_texts_are_cut_into_slices(monkeypatch):
    draw = random.Random(5)
    data = repeated_text.np.frombuffer(bytes(draw.choices(b"abcdefgh", k=5000)), "u1")
    monkeypatch.setattr(repeated_text, "SLICE", 700)
    starts = [i for first, last, *_ in repeated_text.runs(data, 60) for a, b in zip(first, last) for i in range(a, b + 1)]
    assert starts == list(range(5000 - 59))


def test_shards_stay_small_and_hold_whole_keys(monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD", 1000)
    keys = sorted(random.Random(2).choices(range(200), k=3000)) + [200] * 500
    rows = pa.RecordBatch.from_pydict({"key": keys, "piece": [b"x" * 60] * len(keys)})
    shards = [[k for batch in shard for k in batch.column("key").to_pylist()]
              for shard in repeated_text.whole_keys(rows.slice(i, 7) for i in range(0, len(keys), 7))]
    assert [k for shard in shards for k in shard] == keys
    assert all(a[-1] < b[0] for a, b in zip(shards, shards[1:]))
    assert len(shards) > 50 and max(map(len, shards[:-1])) < 100


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

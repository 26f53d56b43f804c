"""The byte model against a plain one with explicit exclusion, and held-out scores."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopkpi.llm.ppm import ORDER, log_probabilities, scored, sequences, words_of


class PlainModel:
    """Prediction by partial matching with sets of excluded bytes."""

    def __init__(self, texts, order):
        self.order, self.after = order, defaultdict(Counter)
        for text in texts:
            data = bytes(order) + text
            for i in range(order, len(data)):
                for k in range(order + 1):
                    self.after[data[i - k:i]][data[i]] += 1

    def log10(self, context, byte):
        total, excluded = 0.0, set()
        for k in range(self.order, -1, -1):
            left = {b: n for b, n in self.after[context[len(context) - k:]].items() if b not in excluded}
            if not left:
                continue
            size = sum(left.values())
            if byte in left:
                return total + math.log10((left[byte] - 0.5) / size)
            total += math.log10(len(left) / 2 / size)
            excluded |= left.keys()
        return total - math.log10(256 - len(excluded))

    def score(self, text):
        data = bytes(self.order) + text
        return sum(self.log10(data[i - self.order:i], data[i]) for i in range(self.order, len(data)))


def joined(text):
    return b" ".join(words_of((text or "").encode()))


def invented(draw, n):
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "Tu", "é"], k=draw.randint(1, 3))) for _ in range(n))


def test_probabilities_of_all_next_bytes_add_up():
    words = words_of(b"abra cadabra abra")
    seen = Counter(g for part in sequences(words, 4) for g in part.tolist())
    context = int.from_bytes(b"cada")
    grams = np.array(sorted({*seen, *(context << 8 | b for b in range(256))}), np.uint64)
    pairs = np.zeros((256, 256), int)
    for part in sequences(words, 1):
        np.add.at(pairs, (part >> np.uint64(8), part & np.uint64(255)), 1)
    found = log_probabilities(grams, np.array([seen[g] for g in grams.tolist()], float), pairs, 4)
    assert sum(10 ** found[grams >> np.uint64(8) == context]) == pytest.approx(1)


def test_scores_match_plain_model(spark):
    draw = random.Random(1)
    rows = [(i, invented(draw, draw.randrange(60)), i % 5 != 1) for i in range(60)]
    rows += [(100, None, True), (101, "", None), (102, "ÿ unseen zq", False), (100, None, True)]
    out = {r.doc_id: r for r in scored(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    plain = PlainModel([joined(t) for _, t, learn in rows if learn], ORDER)
    counts = Counter(w for _, t, learn in rows if learn for w in words_of((t or "").encode()))
    total = sum(counts.values())
    for doc_id, text, _ in rows:
        words = words_of((text or "").encode())
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        row = out[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(plain.score(joined(text)))


def test_held_out_text_is_predicted_and_empty_tables(spark):
    draw = random.Random(2)
    # Each word tells which one follows, which word frequencies do not know.
    cycle = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(40)]
    rows = [(i, " ".join(cycle[(i + j) % 40] for j in range(60)), i % 2 == 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    held = scored(docs).where("NOT learn").selectExpr("sum(score)", "sum(base_score)", "count(*)").first()
    assert held[0] > held[1] and held[2] == 100
    assert scored(docs.limit(0)).count() == 0
    assert scored(docs.where("NOT learn")).where("n_known = 0").count() == 100

"""Language identification: held-out accuracy on invented languages, and odd texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from shopkpi.llm.language_id import EPOCHS, L1, L2, RATE, SMOOTHING, fit, fit_weights, with_language

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["sch", "ung", "ein", "tz", "ka"], "cc": ["éa", "oi", "que", "lo", "ç"]}


def invented(lang, words, draw):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    draw = random.Random(1)
    rows = [(i, invented(lang, 40, draw), lang) for i, lang in enumerate(draw.choices(list(SYLLABLES), k=400))]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 34 !?", "bb"), (1003, invented("bb", 20_000, draw), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").selectExpr("*", "1 AS lang_pred")
    model = fit(docs.where("doc_id % 4 <> 2"))
    assert model.languages == ("aa", "bb", "cc") and (model.weights == 0).mean() > 0.5
    got = {r.doc_id: r for r in with_language(docs, model).collect()}
    assert len(got) == len(rows) + len(odd)
    held = [r for r in rows if r[0] % 4 == 2]
    assert sum(got[i].lang_pred == lang for i, _, lang in held) / len(held) > 0.97
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "bb"]
    assert all(0 <= r.lang_score <= 1 for r in got.values())


def test_no_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert fit(docs) is None
    assert with_language(docs, None).first().lang_pred == "und"
    assert with_language(docs.limit(0), None).count() == 0


def test_rows_without_ids_are_learned_from(spark):
    draw = random.Random(2)
    rows = [(None, invented(lang, 30, draw), lang) for lang in draw.choices(list(SYLLABLES), k=120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert with_language(docs, fit(docs)).where("lang_pred = lang").count() > 115


def test_weights_follow_plain_regularised_leader_steps():
    """One weight at a time, with plain numbers, over a few rows."""
    draw = random.Random(3)
    rows = [(draw.randrange(2), np.array(sorted(draw.sample(range(6), 3))), np.array([0.6, 0.6, 0.5])) for _ in range(12)]
    weights, bias = fit_weights(rows, 2)
    pull, spread, level = ({(i, c): 0.0 for i in range(6) for c in range(2)} for _ in range(3))
    plain_bias = [0.0, 0.0]
    weight = lambda k: 0.0 if abs(pull[k]) <= L1 else (
        (math.copysign(L1, pull[k]) - pull[k]) / ((SMOOTHING + math.sqrt(spread[k])) / RATE + L2))
    for _ in range(EPOCHS):
        for label, at, values in rows:
            scores = [sum(weight((i, c)) * v for i, v in zip(at.tolist(), values)) + plain_bias[c] for c in range(2)]
            likely = [math.exp(s) / sum(map(math.exp, scores)) for s in scores]
            for c in range(2):
                error = likely[c] - (label == c)
                plain_bias[c] -= 0.01 * error
                for i, v in zip(at.tolist(), values):
                    level[i, c] = weight((i, c))
                    grown = spread[i, c] + (v * error) ** 2
                    pull[i, c] += v * error - (math.sqrt(grown) - math.sqrt(spread[i, c])) / RATE * level[i, c]
                    spread[i, c] = grown
    assert weights[:6].tolist() == pytest.approx(np.array([[weight((i, c)) for c in range(2)] for i in range(6)]))
    assert bias == pytest.approx(plain_bias)

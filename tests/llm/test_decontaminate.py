"""Benchmark passages: edit distances against a full table, and planted passages in invented texts."""

from __future__ import annotations

import random

from shopkpi.llm.decontaminate import CHARS_PER_EDIT, closest, plain, with_leaks


def least_distance(item, window):
    row = [0] * (len(window) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(window, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_closest_matches_full_table():
    draw = random.Random(1)
    for _ in range(300):
        item = "".join(draw.choices("abc", k=draw.randrange(1, 80)))
        window = "".join(draw.choices("abc", k=draw.randrange(0, 90)))
        found = closest(item, window, len(item))
        assert found[0] == least_distance(item, window)
        assert least_distance(item, window[:found[1]]) == found[0]


def edited(text, edits, draw):
    for _ in range(edits):
        at = draw.randrange(len(text))
        text = text[:at] + draw.choice(["", "q", "qz"[:1] + text[at]]) + text[at + 1:]
    return text


def test_every_passage_within_the_budget_is_found(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(400)]
    sentence = lambda n: " ".join(draw.choices(words, k=n))
    items = [(i, sentence(30).capitalize()) for i in range(20)]
    docs, want = [], set()
    for i in range(100):
        text = sentence(60)
        if i % 2:
            item = draw.choice(items)
            most = len(plain(item[1])) // CHARS_PER_EDIT
            text += "\n" + edited(item[1], draw.choice([0, 1, most]), draw).replace(" ", " \t") + "\n" + sentence(40)
            want.add((i, item[0]))
        docs.append((i, text))
    docs += [(100, None), (101, ""), (101, "")]
    benchmark = spark.createDataFrame([*items, items[0], (50, None), (51, ""), (52, "too short")], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "doc_id AS item_id", "0 AS leaks")
    rows = with_leaks(frame, benchmark).collect()
    assert len(rows) == len(docs)
    assert {(r.doc_id, leak.item_id) for r in rows for leak in r.leaks} == want
    assert with_leaks(frame.limit(0), benchmark).count() == 0
    assert with_leaks(frame, benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_short_items_are_found_unchanged_as_whole_words(spark):
    texts = ["Is 7 prime?", "they say: IS  7 prime? yes", "is 7 primed", "this 7 prime?", "is 7 prim?", "(is 7 prime?)"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = with_leaks(docs, spark.createDataFrame([(1, "is 7 prime?"), (2, "42")], "item_id long, text string"))
    assert {r.doc_id for r in found.where("size(leaks) = 1 AND leaks[0].distance = 0").collect()} == {0, 1, 5}

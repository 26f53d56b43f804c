"""SimHash groups against a comparison of all pairs over small invented documents."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from shopkpi.llm.components import connected_components
from shopkpi.llm.simhash import fingerprint, grouped, near_duplicates, nearest_roots, pair_groups


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(ids_and_bits, max_bits):
    root = {i: i for i, _ in ids_and_bits}
    changed = True
    while changed:
        changed = False
        for a, x in ids_and_bits:
            for b, y in ids_and_bits:
                if (x ^ y).bit_count() <= max_bits and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_of_odd_texts():
    long_text = " ".join(f"w{i % 977}" for i in range(70_000))
    for text in (None, "", " \t", "One", "one two", "a b c", "A b c d É é", "x " * 50, long_text):
        assert fingerprint(None if text is None else text.encode(), 3) == plain_fingerprint(text)


def near_points(n, centres, draw):
    """Random fingerprints in groups whose members differ in a few bits."""
    points = set()
    for _ in range(centres):
        point = draw.getrandbits(64)
        for _ in range(n // centres):
            point ^= 1 << draw.randrange(64)
            points.add(point)
    return np.array(sorted(points), np.uint64)


def test_roots_match_all_pairs():
    draw = random.Random(2)
    for centres in (3, 400, 1500):
        points = near_points(1500, centres, draw)
        want = groups_by_numpy(points, 2)
        got = nearest_roots(points, 2)
        assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


def groups_by_numpy(points, max_bits):
    close = np.bitwise_count(points[:, None] ^ points) <= max_bits
    label = np.arange(len(points))
    while True:
        least = np.where(close, label, len(points)).min(axis=1)
        if (least == label).all():
            return label.tolist()
        label = least


@pytest.mark.parametrize("crowd", [10, 100_000])
def test_every_near_pair_shares_a_group(spark, crowd):
    for max_bits in (2, 3):
        points = near_points(3000, 500, random.Random(3))
        points[:900] = points[:900] & np.uint64((1 << 48) - 1)  # many have their highest part in common
        points = np.unique(points)
        frame = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "bits long")
        home = defaultdict(set)
        for key, bits in grouped(frame, max_bits, crowd).collect():
            home[bits % (1 << 64)].add(key)
        i, j = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= max_bits)
        assert all(home[int(a)] & home[int(b)] for a, b in zip(points[i], points[j]))
        assert max(map(len, home.values())) <= (max_bits + 1) ** (2 if crowd == 10 else 1)


def test_copies_do_not_grow_with_the_fingerprints(spark):
    for n in (1_000, 1_000_000):
        assert grouped(spark.range(n).select(F.xxhash64("id").alias("bits")), 3).count() == 4 * n


def test_links_over_many_batches_of_groups():
    points = near_points(4000, 900, random.Random(5))
    keys = np.arange(len(points)) // 7 * 3
    keys[1000:2500] = keys[1000]
    batches = [pa.RecordBatch.from_arrays([pa.array(keys[i:i + 300]), pa.array(points[i:i + 300].view(np.int64))], ["key", "bits"])
               for i in range(0, len(points), 300)]
    links = {(u, v) for b in pair_groups(iter(batches), 3) for u, v in zip(*(c.to_pylist() for c in b.columns))}
    order = {int(p): i for i, p in enumerate(points.view(np.int64))}
    root = np.arange(len(points))
    for _ in range(60):
        for u, v in links:
            low = min(root[order[u]], root[order[v]])
            root[order[u]] = root[order[v]] = low
    for key in np.unique(keys):
        own = np.flatnonzero(keys == key)
        i, j = np.nonzero(np.bitwise_count(points[own][:, None] ^ points[own]) <= 3)
        assert (root[own[i]] == root[own[j]]).all()
    assert all((u ^ v).bit_count() > 0 for u, v in links)


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7), (200, 7)]
    out = connected_components(spark.createDataFrame(pairs, "u long, v long"))
    want = {**{i: 0 for i in range(41)}, 99: 99, 100: 99, 200: 0}
    assert {r.node: r.root for r in out.collect()} == want and out.count() == len(want)
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_groups_match_all_pairs(spark):
    draw = random.Random(4)
    vocabulary = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(40):
        words = draw.choices(vocabulary, k=200)
        for copy in range(4):
            rows.append((len(rows) + 10, " ".join(words)))
            words[draw.randrange(200)] = "changed"
    rows += [(5, None), (6, ""), (7, " "), (8, "one"), (9, "ONE"), (9, "ONE")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS bits", "1 AS root")
    got = {(r.doc_id, r.component_id) for r in near_duplicates(docs, 3, 3).collect()}
    want = groups([(i, plain_fingerprint(t)) for i, t in rows], 3)
    assert got == set(want.items())
    assert near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates(docs).count() == len(rows)

"""The tree of conversation beginnings against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from shopkpi.llm.conversation_trie import INDEXED, SEARCHED, Node, insert, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_nodes(convs: dict[int, tuple]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for start in filter(None, members):
        children[start[:-1]] += 1
    for start, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", start[-1][1])) if start else 0
        for depth in range(len(start) + 1):
            leaves[start[:depth]] += not children[start]
            saved[start[:depth]] += (len(own) - 1) * words
    digest = lambda own, depth: hashlib.sha256(
        ",".join(str(c) for c in own if len(convs[c]) == depth).encode()).hexdigest()
    return sorted((own[0], len(s), members[s[:-1]][0] if s else -1, len(own), children[s], leaves[s], saved[s],
                   digest(own, len(s))) for s, own in members.items())


def found_nodes(frame) -> list[tuple]:
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in frame.collect())


@pytest.mark.parametrize("tree_bytes", [1, 500, 4_000_000])
def test_against_plain_prefixes(spark, tree_bytes):
    # Chat turns made up for the test; a third of the conversations are the same.
    rng = random.Random(8)
    texts = ["", "hello there", "one two  three\n", "é ", "ok"]
    convs = {i: tuple((rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.randint(0, 4))) for i in range(-9, 200)}
    convs.update({i: (("user", "hello there"), ("assistant", "ok")) for i in range(200, 300)})
    rows = [(c, t, role or None, text or None, 0) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert found_nodes(prefix_nodes(turns, ids, tree_bytes)) == plain_nodes(convs)


def test_odd_rows(spark):
    rows = [(1, 0, "user", "b", 0), (1, None, "user", "a", 0), (None, 0, "user", "x", 0),
            (2, 5, "user", "a", 0), (2, 5, "user", "a", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    expected = {1: (("user", "a"), ("user", "b")), 2: (("user", "a"), ("user", "a"))}
    assert found_nodes(prefix_nodes(turns)) == plain_nodes(expected)
    assert prefix_nodes(turns.limit(0)).count() == 0


def test_node_layouts_grow():
    root = Node(b"", [], 0, 0)
    for byte in range(256):
        insert(root, bytes([byte, 1]), [byte])
        assert [b for b, _ in sorted(root.children(), key=lambda c: c[0])] == list(range(byte + 1))
        assert (root.keys is None) == (byte >= INDEXED)
        assert root.keys is None or (len(root.keys) == 256) == (byte >= SEARCHED)
    assert all(root.child(b).ends == [b] for b in range(256)) and root.n == 256

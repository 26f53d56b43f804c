"""The tree of conversation beginnings: which turns conversations share, and what sharing saves.

Every distinct sequence of first turns is a node. A turn is known by an id of fixed width, so a
conversation is a string of bytes. The conversations are sorted by these strings and dealt to
tasks in ranges, however common one beginning is. Each task builds adaptive radix trees, a
bounded part of its range at a time: a tree node branches on one byte, keeps its children in
whichever layout suits their number, and holds bytes without branches as one path. Only where
whole turns end does a tree give out nodes.

A node that reaches beyond its part is given out by several trees. How many turns neighbouring
parts share is known beforehand, so each tree counts below such a node only what no earlier one
has counted, and the counts add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkpi.llm.components import settled, stored

WORD = r"[^\x20\x09-\x0D]+"
#: A turn id: 12 bytes of a digest of role and text, then the number of words.
ID_BYTES = 16
TREE_BYTES = 4_000_000
#: A tree node with up to so many children searches them, and one with up to so many indexes them.
SEARCHED, INDEXED = 16, 48
PARTS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "gross long, net long, ends string, node binary, parent binary, part int, tree int")
COLUMNS = [c.split()[0] for c in PARTS.split(", ")]


class Node:
    """A node of an adaptive radix tree.

    ``keys`` and ``slots`` hold the children. With few, ``keys`` lists their bytes in the order
    of ``slots``; with more, it has 256 entries that give 1 + the slot of each byte; with many it
    is None and ``slots`` has 256 entries.
    """

    __slots__ = "path", "ends", "n", "low", "keys", "slots"

    def __init__(self, path: bytes, ends: list[int], n: int, low: int) -> None:
        self.path, self.ends, self.n, self.low = path, ends, n, low
        self.keys: bytearray | None = bytearray()
        self.slots: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.keys is None:
            return self.slots[byte]
        at = self.keys.find(byte) if len(self.keys) <= SEARCHED else self.keys[byte] - 1
        return self.slots[at] if at >= 0 else None

    def add(self, byte: int, child: Node) -> None:
        if self.keys is not None and len(self.slots) == SEARCHED:
            index = bytearray(256)
            for slot, key in enumerate(self.keys, 1):
                index[key] = slot
            self.keys = index
        elif self.keys is not None and len(self.slots) == INDEXED:
            self.slots = [self.slots[slot - 1] if slot else None for slot in self.keys]
            self.keys = None
        if self.keys is None:
            self.slots[byte] = child
        elif len(self.slots) < SEARCHED:
            self.keys.append(byte)
            self.slots.append(child)
        else:
            self.slots.append(child)
            self.keys[byte] = len(self.slots)

    def children(self) -> Iterator[tuple[int, Node]]:
        if self.keys is None:
            return ((byte, node) for byte, node in enumerate(self.slots) if node)
        if len(self.keys) <= SEARCHED:
            return zip(self.keys, self.slots)
        return ((byte, self.slots[slot - 1]) for byte, slot in enumerate(self.keys) if slot)


def shared_bytes(a: bytes, b: bytes) -> int:
    """How many first bytes are the same."""
    n = min(len(a), len(b))
    apart = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (apart.bit_length() + 7 >> 3)


def insert(root: Node, key: bytes, ends: list[int]) -> None:
    """Add the conversations ``ends``, ascending, whose turns are ``key``."""
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            same = shared_bytes(node.path, key[at:])
            rest = Node(node.path[same + 1:], node.ends, node.n, node.low)
            rest.keys, rest.slots = node.keys, node.slots
            byte = node.path[same]
            node.path, node.ends, node.keys, node.slots = node.path[:same], [], bytearray(), []
            node.add(byte, rest)
        at += len(node.path)
        node.n += len(ends)
        node.low = min(node.low, ends[0])
        if at == len(key):
            node.ends = node.ends + ends
            return
        child = node.child(key[at])
        if child is None:
            node.add(key[at], Node(key[at + 1:], ends, len(ends), ends[0]))
            return
        node, at = child, at + 1


def nodes_of(keys: list[tuple[bytes, list[int]]], before: int, after: int) -> Iterator[tuple]:
    """The rows of one tree: its distinct keys, ascending, with their conversations.

    ``before`` and ``after`` are the numbers of turns that the first key shares with the key
    before it and the last with the one after it, -1 where there is none.
    """
    root = Node(b"", [], 0, keys[0][1][0])
    for key, ends in keys:
        insert(root, key, ends)
    first, last = keys[0][0], keys[-1][0]
    # Columns by node, parents before their children.
    parents, depths, sizes, lows, words, ends_at = [-1], [0], [root.n], [root.low], [0], {}
    # Whether a node's turns begin the first and the last key; digests of those that reach further.
    begins = [(True, True)]
    digests: dict[int, bytes] = {0: b"\0" * ID_BYTES} if max(before, after) >= 0 else {}
    stack = [(root, b"", 0)]
    while stack:
        node, text, parent = stack.pop()
        text += node.path
        for at in range(0, len(text) - ID_BYTES + 1, ID_BYTES):
            turn, depth, own = text[at:at + ID_BYTES], depths[parent] + 1, len(parents)
            place = slice((depth - 1) * ID_BYTES, depth * ID_BYTES)
            begins.append((begins[parent][0] and first[place] == turn, begins[parent][1] and last[place] == turn))
            if begins[own][0] and depth <= before or begins[own][1] and depth <= after:
                digests[own] = hashlib.blake2b(digests[parent] + turn, digest_size=ID_BYTES).digest()
            parents.append(parent)
            depths.append(depth)
            sizes.append(node.n)
            lows.append(node.low)
            words.append(int.from_bytes(turn[-4:]))
            parent = own
        if node.ends:
            ends_at[parent] = node.ends
        text = text[len(text) // ID_BYTES * ID_BYTES:]
        stack += [(child, text + bytes([byte]), parent) for byte, child in node.children()]

    n = len(parents)
    children, leaves, inner = [0] * n, [0] * n, [False] * n
    gross = [size * count for size, count in zip(sizes, words)]
    net = [0] * n
    for i in range(n - 1, -1, -1):
        known = begins[i][0] and depths[i] <= before  # an earlier tree has this node
        if not known:
            net[i] += words[i]
        if not inner[i] and not (begins[i][1] and depths[i] <= after):
            leaves[i] = 1
        if i:
            up = parents[i]
            inner[up] = True
            children[up] += not known
            leaves[up] += leaves[i]
            gross[up] += gross[i]
            net[up] += net[i]
    for i, up in enumerate(parents):
        ends = ",".join(map(str, ends_at.get(i, ())))
        whole = i not in digests
        yield (lows[i], depths[i], lows[up] if i and up not in digests else None, sizes[i], children[i], leaves[i],
               gross[i], net[i], hashlib.sha256(ends.encode()).hexdigest() if whole else ends,
               digests.get(i), digests.get(up))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64(), "int": pa.int32()}
    kinds = [types[c.split()[1]] for c in PARTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], COLUMNS)


def _batches(rows: Iterator[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield _batch(waiting)
            waiting = []
    if waiting:
        yield _batch(waiting)


def _trees(batches: Iterator[pa.RecordBatch],
           shared: dict[int, tuple[int, int]], tree_bytes: int) -> Iterator[tuple]:
    """Build the trees of one range of sorted conversations. ``shared`` gives for each range how
    many turns it shares with the ranges before and after it."""
    keys: list[tuple[bytes, list[int]]] = []
    size = tree = 0
    before = part = None
    for batch in batches:
        for part, key, conv_id in zip(*(batch.column(c).to_pylist() for c in ("part", "key", "conv_id"))):
            before = shared[part][0] if before is None else before
            if size >= tree_bytes:
                after = shared_bytes(keys[-1][0], key) // ID_BYTES
                yield from (row + (part, tree) for row in nodes_of(keys, before, after))
                keys, size, tree, before = [], 0, tree + 1, after
            if keys and keys[-1][0] == key:
                keys[-1][1].append(conv_id)
            else:
                keys.append((key, [conv_id]))
                size += len(key)
            size += ID_BYTES
    if keys:
        yield from (row + (part, tree) for row in nodes_of(keys, before, shared[part][1]))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Join the rows that several trees gave for one node; they come in the trees' order."""
    total: list | None = None
    digest = None
    for batch in batches:
        for row in batch.to_pylist():
            if total is None or total[9] != row["node"]:
                if total:
                    yield (*total[:8], digest.hexdigest(), *total[9:])
                total, digest, empty = [row[c] for c in COLUMNS], hashlib.sha256(), True
            else:
                total[0] = min(total[0], row["conv_id"])
                for i in range(3, 8):
                    total[i] += row[COLUMNS[i]]
            if row["ends"]:
                digest.update(("" if empty else ",").encode() + row["ends"].encode())
                empty = False
    if total:
        yield (*total[:8], digest.hexdigest(), *total[9:])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    A node is named by its ``depth``, the number of its turns, and ``conv_id``, the smallest
    conversation that begins so; ``n_convs`` do. ``parent_conv_id`` is the ``conv_id`` of the node
    one turn shorter, null for the root, which has no turns. ``n_children`` nodes are one turn
    longer; ``n_leaves`` counts the nodes without children among it and all longer ones, and
    ``saved_tokens`` the words that need not be read again if each of these turns is read once.
    ``ends_sha256`` is the SHA-256 of the ids of the conversations that end here, ascending and
    joined by commas.

    ``conversations(conv_id)`` may name conversations without turns. Turns come in the order of
    their numbers, null first, and of their roles if equal. Null roles and texts are empty.
    Repeated rows are turns of their own; rows without ``conv_id`` and other columns are ignored;
    an empty table gives no rows. The turn ids of one conversation (16 bytes each), but never
    its texts, must fit in a task's memory.
    ``tree_bytes`` of ids go into one tree.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, 24)
    turn_id = F.concat(digest, F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, F.struct(F.col("turn"), role.alias("role"), turn_id.alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id), allowMissingColumns=True)
    keys = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.unhex(F.array_join(F.sort_array(F.collect_list("turn"))["id"], "")).alias("key"))
    ranged = settled(keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
                     .withColumn("part", F.spark_partition_id()))

    shared: dict[int, tuple[int, int]] = {}
    previous = None
    # One row for each range of conversations.
    for part, low, high in ranged.groupBy("part").agg(F.min("key"), F.max("key")).orderBy("part").toLocalIterator():
        before = -1
        if previous:
            before = shared_bytes(previous[1], bytes(low)) // ID_BYTES
            shared[previous[0]] = shared[previous[0]][0], before
        shared[part] = before, -1
        previous = part, bytes(high)

    found = stored(ranged.mapInArrow(lambda batches: _batches(_trees(batches, shared, tree_bytes)), PARTS))
    spread = found.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "part", "tree")
    joined = settled(spread.mapInArrow(lambda batches: _batches(_add_up(batches), 100), PARTS))
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    whole = found.where("node IS NULL")
    below = whole.where("parent IS NOT NULL").unionByName(joined).join(above, "parent", "left").withColumn(
        "parent_conv_id", F.col("above"))
    return whole.where("parent IS NULL").select(COLUMNS[:9]).unionByName(below.select(COLUMNS[:9])).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("gross") - F.col("net")).alias("saved_tokens"), F.col("ends").alias("ends_sha256"))

"""Near-duplicate documents by SimHash fingerprints, paired exactly through vantage-point trees.

A fingerprint has 64 bits; a bit is set when more than half of the document's word
shingles have it set in their hash. Documents whose fingerprints differ in few bits are
near copies. Finding all such pairs goes in three steps:

1. Equal fingerprints collapse into one row, so groups of exact copies cost nothing.
2. Fingerprints are cut into one part more than the bits they may differ in, so a near pair
   has a part in common. Each fingerprint goes once to the group of each of its parts, however
   many fingerprints there are; a crowded group is dealt out again by parts of the other bits.
3. A vantage-point tree splits a large group by distance to a fingerprint. By the triangle
   inequality a pair within ``max_bits`` differs by at most ``max_bits`` in its distances to any
   point, so only those in a thin band beyond a boundary are also sent to the nearer side. What
   is left is compared bit by bit. There is one link per fingerprint, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkpi.llm.components import connected_components, settled

HASH_SEED = 42
SLICE = 1 << 16
#: Larger groups are dealt out again.
CROWD_ROWS = 100_000
BLOCK_ROWS = 512
BLOCK_PAIRS = 1 << 22


def fingerprint(text: bytes | None, width: int) -> int:
    """SimHash of the lower-cased words' shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < width:
        words, width = [b" ".join(words)], 1
    n = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SLICE):
        part = words[start:start + SLICE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, bits``: each document's fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            bits = np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, bits long")


def as_hex(bits: Column) -> Column:
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def _split(points: np.ndarray, max_bits: int) -> tuple[int, int] | None:
    """A vantage point and radius that shrink both sides, or None when none is found.

    The near side also holds the band just beyond the radius, so the radius is placed where
    the larger side is smallest.
    """
    for at in np.linspace(0, len(points) - 1, 8).astype(int):
        upto = np.cumsum(np.bincount(np.bitwise_count(points ^ points[at]), minlength=65))
        near = upto[np.minimum(np.arange(65) + max_bits, 64)]
        larger = np.maximum(near, len(points) - upto)
        if larger.min() <= 0.8 * len(points):
            return int(points[at]), int(larger.argmin())
    return None


def nearest_roots(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct points the index of its component's first point."""
    root = np.arange(len(points))

    def unite(a: np.ndarray, b: np.ndarray) -> None:
        while (apart := root[a] != root[b]).any():
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root[:] = root[root]

    stack = [np.arange(len(points))]
    while stack:
        part = stack.pop()
        own = points[part]
        cut = _split(own, max_bits) if len(part) > BLOCK_ROWS else None
        if cut:
            distance = np.bitwise_count(own ^ np.uint64(cut[0]))
            stack += [part[distance <= cut[1] + max_bits], part[distance > cut[1]]]
            continue
        rows = max(1, BLOCK_PAIRS // max(1, len(part)))
        for start in range(0, len(part), rows):
            i, j = np.nonzero(np.bitwise_count(own[start:start + rows, None] ^ own) <= max_bits)
            i += start
            if (later := i < j).any():
                unite(part[i[later]], part[j[later]])
    return root


def parts_of(bits: Column, width: int, count: int) -> Column:
    """The lowest ``width`` bits cut into ``count`` parts of equal width, each with its number."""
    size = width // count
    return F.array(*[F.xxhash64(F.lit(i), F.shiftrightunsigned(bits, i * size).bitwiseAND(F.lit((1 << size) - 1)))
                     for i in range(count)])


def grouped(distinct: DataFrame, max_bits: int, crowd: int = CROWD_ROWS) -> DataFrame:
    """``key, bits``: each fingerprint in the groups where its near ones are.

    It has ``max_bits + 1`` groups, or the square of that in crowded ones.
    """
    count = max_bits + 1
    size = 64 // count
    part = F.posexplode(parts_of(F.col("bits"), 64, count)).alias("part", "key")
    first = distinct.select("bits", part)
    crowded = first.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd).select(
        "key", F.lit(True).alias("crowded"))
    # With the common part turned to the top, near fingerprints also share a part of the rest.
    turned = F.array(*[F.shiftrightunsigned("bits", (i + 1) * size % 64).bitwiseOR(
        F.shiftleft("bits", 64 - (i + 1) * size % 64)) for i in range(count)])
    finer = F.transform(parts_of(F.get(turned, "part"), 64 - size, count), lambda own: F.xxhash64("key", own))
    return first.join(crowded, "key", "left").select(
        "bits", F.explode(F.when(F.col("crowded"), finer).otherwise(F.array("key"))).alias("key")).select("key", "bits")


def _links(points: np.ndarray, max_bits: int) -> pa.RecordBatch:
    points = np.unique(points)
    root = nearest_roots(points.view(np.uint64), max_bits)
    linked = root != np.arange(len(points))
    return pa.RecordBatch.from_arrays([pa.array(points[linked]), pa.array(points[root[linked]])], ["u", "v"])


def pair_groups(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within groups of ``key, bits``, which come one after the other. Small groups are
    taken together: a link between two of them is as good as one within."""
    waiting: list[np.ndarray] = []
    last = None
    for batch in batches:
        keys, bits = (batch.column(c).to_numpy() for c in ("key", "bits"))
        starts = np.flatnonzero(np.r_[keys[0] != last, keys[1:] != keys[:-1]])
        last, done = keys[-1], 0
        while True:
            # The next group to begin once enough rows wait.
            need = done + max(0, BLOCK_ROWS - sum(map(len, waiting)))
            at = np.searchsorted(starts, need)
            if at == len(starts):
                break
            waiting.append(bits[done:starts[at]])
            yield _links(np.concatenate(waiting), max_bits)
            waiting, done = [], starts[at]
            if done == starts[-1]:
                break
        waiting.append(bits[done:])
    if waiting:
        yield _links(np.concatenate(waiting), max_bits)


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``bits, root`` for every fingerprint within ``max_bits`` of another, chains included."""
    links = grouped(distinct, max_bits).repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: pair_groups(batches, max_bits), "u long, v long")
    return connected_components(links).toDF("bits", "root")


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, bits, component_id``: near-duplicate groups of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``max_bits``
    differing bits. Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Repeated rows give repeated results; rows without ``doc_id`` join groups but never
    name one. Other columns are ignored; an empty table gives no rows.
    """
    marks = settled(fingerprints(docs, width))
    distinct = settled(marks.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = linked_fingerprints(distinct, max_bits)
    rooted = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(named, "root").select("bits", "component_id")
    return marks.join(classes, "bits").select("doc_id", "bits", "component_id")

"""Document fingerprints: the smallest hashes of a text's word shingles.

Such a bottom-k sketch estimates how alike two documents are, how much of one is contained in
the other and how many distinct shingles there are. The sketch of a union is made from the
sketches of its parts, so long texts and whole collections are sketched piece by piece.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 16
HASHES = float(1 << 64)
NO_ID = -(1 << 63)


@dataclass(frozen=True)
class Sketch:
    """The at most ``size`` smallest distinct shingle hashes, ascending."""

    least: np.ndarray
    size: int

    def merge(self, other: Sketch) -> Sketch:
        """The sketch of both parts' shingles together."""
        size = min(self.size, other.size)
        return Sketch(np.union1d(self.least, other.least)[:size], size)

    def distinct(self) -> float:
        """The estimated number of distinct shingles, exact up to ``size``."""
        if len(self.least) < self.size:
            return float(len(self.least))
        return (self.size - 1) * HASHES / (float(self.least[-1]) + 1)

    def resemblance(self, other: Sketch) -> float:
        """Shared shingles as a part of all, estimated; 1 for two texts without words."""
        union = self.merge(other).least
        if not len(union):
            return 1.0
        return np.isin(union, np.intersect1d(self.least, other.least, assume_unique=True)).sum() / len(union)

    def containment(self, other: Sketch) -> float:
        """The part of this sketch's shingles that the other has too, estimated."""
        shared = self.resemblance(other) * self.merge(other).distinct()
        return min(1.0, shared / own) if (own := self.distinct()) else 1.0

    def encode(self) -> str:
        return base64.b64encode(self.least.astype("<u8").tobytes()).decode()

    @staticmethod
    def decode(text: str, size: int) -> Sketch:
        return Sketch(np.frombuffer(base64.b64decode(text), "<u8"), size)


def sketch(text: bytes | None, width: int = 5, size: int = 128) -> Sketch:
    """Sketch a text by its shingles of ``width`` lower-cased words.

    A text with fewer words has one shingle, all of them; one without words has none.
    """
    words = (text or b"").lower().split()
    if 0 < len(words) < width:
        words, width = [b" ".join(words)], 1
    found = Sketch(np.empty(0, np.uint64), size)
    for start in range(0, len(words) - width + 1, SLICE):
        part = words[start:start + SLICE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64)
        found = found.merge(Sketch(np.unique(hashes)[:size], size))
    return found


def _ranges(docs: DataFrame) -> tuple[list[int], list[tuple[int, int]]]:
    """Where to cut the ids into ranges, and the ids that the range before needs as well.

    The lists have an entry for each range, about one for each partition of a shuffle.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc")
    cuts = sorted({int(c) for c in ids.approxQuantile("doc", [i / parts for i in range(1, parts)], 0.2 / parts)})
    heads = ids.groupBy(_range_of(F.col("doc"), cuts).alias("part")).agg(F.max("doc")).orderBy(F.desc("part")).collect()
    parts_in_order = [part for part, _ in heads]
    # The first document of a range follows the last one of the range before; the very first
    # follows the very last.
    return cuts, [(head, parts_in_order[i - 1]) for i, (_, head) in enumerate(heads)]


def _range_of(doc: Column, cuts: list[int]) -> Column:
    below = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<long>")
    return F.size(F.filter(below, lambda cut: cut <= doc))


def with_next(docs: DataFrame) -> DataFrame:
    """``part, ahead, doc_id, doc, text``: documents in runs of descending ``doc_id``.

    Each ``part`` is a run of consecutive documents, and its row with ``ahead = 1`` is the
    document that comes after its last. Only those few rows are sent twice.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn(
        "doc", F.coalesce("doc_id", F.lit(NO_ID)))
    cuts, ahead = _ranges(docs)
    runs = docs.withColumn("part", _range_of(F.col("doc"), cuts)).withColumn("ahead", F.lit(0))
    if not ahead:
        return runs
    spark = docs.sparkSession
    wanted = F.broadcast(spark.createDataFrame(ahead, "doc long, part int"))
    return runs.unionByName(docs.join(wanted, "doc").withColumn("ahead", F.lit(1)))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as many first characters of the next one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame, width: int = 5, size: int = 128) -> DataFrame:
    """Fingerprint ``docs(doc_id, text)`` and an edited form of each text.

    The edit replaces the last half of a text by the beginning of the next document's, in
    descending order of ``doc_id``; after the last comes the first. Null texts count as empty.
    Rows with equal or no ``doc_id`` (which come last) follow each other in the order of their
    texts; other columns are ignored; an empty table gives no rows.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next", "distinct_shingles"]

    def compare(doc_id: int | None, text: str, own: Sketch, following: str, after: Sketch) -> tuple:
        changed = edited(text, following).encode()
        new = sketch(changed, width, size)
        return (doc_id, len(text), hashlib.sha256(changed).hexdigest(), own.encode(), new.encode(),
                own.resemblance(new), own.resemblance(after), own.distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # part, doc_id, text and sketch of the row before
        for batch in batches:
            rows = []
            for part, ahead, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                own = sketch(text.encode(), width, size)
                if last and last[0] == part:
                    rows.append(compare(*last[1:], text, own))
                # Of several documents ahead with the same id the first one follows.
                last = None if ahead else (part, doc_id, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    dealt = with_next(docs).repartition("part").sortWithinPartitions("part", "ahead", F.desc("doc"), "text")
    return dealt.select("part", "ahead", "doc_id", "text").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double, distinct_shingles double")

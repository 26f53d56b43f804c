"""Removing long passages that occur more than once, byte for byte, anywhere in a corpus.

Every string of ``size`` bytes has an anchor: the sequence of ``ANCHOR`` bytes in it with the
least hash, a choice that depends on its content alone. The strings of a text therefore fall
into short runs with a common anchor, and equal strings always have equal anchors.

1. Runs that occur twice as a whole repeat with all their strings. This settles the inside of
   every repeated passage.
2. Other runs whose anchor occurs elsewhere, at the edges of passages, go to shards by anchor,
   with one run of each kind from step 1 beside them. A shard holds whole anchors, as many as
   make up ``SHARD`` bytes, so its size does not follow that of the corpus. It sorts all suffixes
   of its runs by external induced sorting; equal strings are then neighbours.

All copies of a string meet in one shard, wherever they come from, so shards are sorted
independently and the result is that of one order of the whole corpus. Runs of anchors with very
many occurrences, such as common lines, are cut into shorter ones and dealt out by most of the
string instead of the anchor.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkpi.llm.components import stored
from shopkpi.llm.suffix_order import HELD, marked, scratch, suffix_order

ANCHOR = 48
SLICE = 1 << 18
#: Bytes from which a shard takes no further anchor, and documents a task works on at a time.
SHARD, DOCS = 1 << 22, 1000
#: Anchors with more occurrences have their runs cut into so many parts.
BUSY, PARTS = 500, 8
BASE = 0x9E3779B97F4A7C15 | 1
LOW = np.uint64((1 << 32) - 1)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


#: Powers of the base and of its inverse modulo 2 ** 64.
UP, DOWN = (_powers(b, SLICE + (1 << 12)) for b in (BASE, pow(BASE, -1, 1 << 64)))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(29)


def _sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; differences of it are hashes of substrings."""
    return np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * UP[:len(data)])]


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of each string of ``size`` bytes."""
    sums = _sums(data)
    n = len(data) - size + 1
    return _mixed((sums[size:] - sums[:n]) * DOWN[:n])


def runs(data: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``first, last, anchor, whole``: runs of string starts, and hashes of anchor and whole run."""
    for begin in range(0, len(data) - size + 1, SLICE):
        part = data[begin:begin + SLICE + size - 1]
        n, span = len(part) - size + 1, size - ANCHOR + 1
        anchors = string_hashes(part, ANCHOR)
        least = anchors & ~LOW | np.arange(len(anchors), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        at = (np.minimum(least[:n], least[span - width:][:n]) & LOW).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        last = np.r_[first[1:], n] - 1
        sums = _sums(part)
        length = last - first + size
        whole = (sums[first + length] - sums[first]) * DOWN[first]
        shape = (length << 12 | at[first] - first).astype(np.uint64)
        yield first + begin, last + begin, anchors[at[first]], _mixed(whole + _mixed(shape))


def _bytes(text: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(t.as_buffer() if t.is_valid else b"", np.uint8) for t in text.cast(pa.binary()))


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with at most ``DOCS`` in a batch."""
    return (batch.slice(i, DOCS) for batch in batches for i in range(0, batch.num_rows, DOCS))


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Rows sorted by ``key`` in shards of about ``SHARD`` bytes of ``piece``, no key in two."""
    shard, size, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        if size >= SHARD:
            new = keys != np.r_[last, keys[:-1]]
            if new.any():
                cut = int(new.argmax())
                yield [*shard, batch.slice(0, cut)]
                shard, size, batch = [], 0, batch.slice(cut)
        shard.append(batch)
        size += batch.column("piece").nbytes
        last = keys[-1]
    if shard:
        yield shard


def run_parts(piece: np.ndarray, last: int, anchor: int, size: int) -> Iterator[tuple[int, int, int]]:
    """``first, last, key``: a run cut by distance from its anchor, and a hash of the bytes that
    all strings of such a part have in common. ``piece`` begins where the run does."""
    at = last + int((string_hashes(piece[last:], ANCHOR).view(np.int64) == anchor).argmax())
    step = -(-(size - ANCHOR + 1) // PARTS)
    shared = string_hashes(piece, size - step + 1).view(np.int64)
    for part in range((at - last) // step, at // step + 1):
        end = at - part * step
        yield max(0, end - step + 1), min(last, end), int(shared[end])


def repeated_starts(text: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Marks of the starts whose string of ``size`` bytes is that of another start."""
    words = np.ndarray(len(text) - 7, np.uint64, text, strides=(1,))
    repeated, last = scratch(len(text), bool), np.zeros(0, np.int64)
    for part in suffix_order(text, 256):
        part = np.r_[last, part[starts[part]]]
        same = np.arange(len(part) - 1)
        for k in (*range(0, size - 8, 8), size - 8):
            same = same[words[part[same] + k] == words[part[same + 1] + k]]
        repeated[part[same]] = repeated[part[same + 1]] = True
        last = part[-1:]
    return repeated


def _spans_removed(data: np.ndarray, spans: list[dict], size: int) -> tuple[bytes, int]:
    """What is left without the strings that start in the spans, and the number of gaps."""
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, [s["first"] for s in spans], 1)
    np.add.at(edges, [s["last"] + size for s in spans], -1)
    covered = np.cumsum(edges[:-1]) > 0
    return data[~covered].tobytes(), int((np.diff(np.r_[False, covered].astype(np.int8)) == 1).sum())


def without_repeats(docs: DataFrame, size: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: documents without repeated strings.

    Every byte of a string of ``size`` (over ``ANCHOR``, at most 4000) UTF-8 bytes that also
    starts anywhere else, in the same or another document, is removed; overlaps count, and all
    copies go. ``kept`` holds the remaining bytes, which may cut characters. Null texts are
    empty; shorter texts stay whole; a repeated row repeats its text; other columns are
    ignored. Runs and anchors are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn(
        "doc", F.xxhash64("doc_id", "text"))

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            docs = batch.column("doc").to_pylist()
            found = [(np.full(len(run[0]), doc), *run) for doc, data in zip(docs, _bytes(batch.column("text")))
                     for run in runs(data, size)]
            if found:
                doc, first, last, anchor, whole = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                    ["doc", "first", "last", "anchor", "whole"])

    def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.int64(), pa.int32(), pa.int64(), pa.binary()
        for batch in _few(batches):
            rows = []
            docs, edges = batch.column("doc").to_pylist(), batch.column("edges").to_pylist()
            for doc, data, runs_of_doc in zip(docs, _bytes(batch.column("text")), edges):
                for e in runs_of_doc:
                    piece = data[e["first"]:e["last"] + size]
                    parts = [(0, e["last"] - e["first"], e["anchor"])]
                    if e["busy"]:
                        parts = run_parts(piece, e["last"] - e["first"], e["anchor"], size)
                    rows += [(doc, e["first"] + a, key, piece[a:b + size].tobytes()) for a, b, key in parts]
            for i in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, zip(*rows[i:i + 10_000]), kinds)], ["doc", "first", "key", "piece"])

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(sort_shard, whole_keys(batches))

    def sort_shard(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        docs, firsts, lengths = [], [], []
        with tempfile.SpooledTemporaryFile(HELD) as file:
            for batch in batches:
                docs.append(batch.column("doc").to_numpy())
                firsts.append(batch.column("first").to_numpy())
                pieces = batch.column("piece").to_pylist()
                lengths.append(np.array([len(p) for p in pieces], np.int64))
                # 0 ends the text and 1 each piece; no byte of UTF-8 is over 253.
                file.write((np.frombuffer(b"\xff".join([*pieces, b""]), np.uint8) + np.uint8(2)).tobytes())
            text = scratch(file.tell() + 1, np.uint8)
            file.seek(0)
            for at in range(0, len(text) - 1, SLICE):
                part = file.read(SLICE)
                text[at:at + len(part)] = np.frombuffer(part, np.uint8)
        docs, firsts, lengths = map(np.concatenate, (docs, firsts, lengths))
        begins = np.cumsum(lengths + 1) - lengths - 1
        turns = scratch(len(text), np.int8)
        turns[begins] = 1
        turns[begins + lengths - size + 1] -= 1
        found = repeated_starts(text, np.cumsum(turns, dtype=np.int8, out=turns).view(bool), size)
        edges = marked(lambda a, b: found[a:b] != (found[a - 1:b - 1] if a else np.r_[False, found[:b - 1]]), len(found))
        piece = np.searchsorted(begins, edges[::2], "right") - 1
        first = firsts[piece] + edges[::2] - begins[piece]
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[piece]), pa.array(first.astype(np.int32)),
             pa.array((first + edges[1::2] - edges[::2] - 1).astype(np.int32))], ["doc", "first", "last"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            rows = []
            for data, spans in zip(_bytes(batch.column("text")), batch.column("spans").to_pylist()):
                kept, gaps = _spans_removed(data, spans, size) if spans else (data.tobytes(), 0)
                rows.append((len(data), len(data) - len(kept), gaps, kept))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [[], [], [], []]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = docs.select("doc", "text").mapInArrow(find_runs, "doc long, first int, last int, anchor long, whole long")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"))
    # Most anchors occur once; only runs whose anchor occurs again go on.
    # Sums are stored before they are joined, so that partitions of very common anchors can be split.
    again = stored(anchors.where("n > 1").select(
        "anchor", (F.col("a") != F.col("b")).alias("mixed"), (F.col("n") > BUSY).alias("busy")))
    found = stored(found.join(again, "anchor"))
    several = stored(found.groupBy("anchor", "whole").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    repeated = found.join(several, ["anchor", "whole"], "left_semi")
    # Anchors with several kinds of runs: the strings of one run of each kind are compared.
    edges = found.where("mixed").dropDuplicates(["anchor", "whole"]).groupBy("doc").agg(
        F.collect_list(F.struct("first", "last", "anchor", "busy")).alias("edges"))
    pieces = docs.join(edges, "doc").select("doc", "text", "edges").mapInArrow(
        cut_pieces, "doc long, first int, key long, piece binary")
    # Spark sorts by key on disk if need be; tasks then hold one shard at a time.
    single = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(sort_shards, "doc long, first int, last int")
    spans = repeated.select("doc", "first", "last").union(single).groupBy("doc").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))
    return docs.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(remove, T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())]))

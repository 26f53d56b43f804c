"""Dropping lines that many documents share, such as licence and navigation lines.

Line hashes are range-partitioned and sorted by hash, then document (largest first), then
position, and streamed: the first document of a hash keeps its lines, later ones lose theirs
once the hash is known to occur in enough documents. A very common line spans many
partitions; its rows are decided afterwards from one total per partition. The result is a
compressed bitmap of kept lines per document, so no text takes part in the sort.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkpi.llm.components import settled

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_ID = -(1 << 63)
DROPPED, OPEN, TOTAL = 0, 1, 2
MARKS = "kind int, h1 long, h2 long, doc long, body long, line int, docs long"


def _document_key(docs: DataFrame) -> tuple[Column, Column]:
    """What lines refer to their document by: its id and a hash of its text."""
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)), F.xxhash64(docs["text"])


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``h1, h2, doc, body, line`` of each line whose key has at least ``min_chars`` characters."""
    doc, body = _document_key(docs)
    lines = docs.select(
        doc.alias("doc"), body.alias("body"), F.posexplode(F.split("text", "\n", -1)).alias("line", "raw"))
    lines = lines.withColumn("key", F.btrim("raw", F.lit(BLANKS))).where(F.char_length("key") >= min_chars)
    key = F.translate("key", UPPER, LOWER)
    return lines.select(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"), "doc", "body", "line")


def stream_marks(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Mark lines of one sorted partition.

    Rows of the partition's first hash, and of its last one if that has too few documents
    here, stay open: neighbouring partitions may hold more of them. At most the rows of
    ``min_docs`` documents are held back at a time.
    """
    names = ["h1", "h2", "doc", "body", "line"]
    held = {n: np.empty(0, np.int64) for n in names}
    first = current = None  # the hash of the first run; of the run that goes on
    docs, last_doc, top = 0, None, None  # released so far of the current run

    def out(kind: int, rows: dict[str, np.ndarray], at: np.ndarray) -> pa.RecordBatch:
        n = int(at.sum())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, kind, np.int32)), *(pa.array(rows[c][at]) for c in names[:4]),
             pa.array(rows["line"][at].astype(np.int32)), pa.array(np.zeros(n, np.int64))],
            ["kind", *names, "docs"])

    def total(key: tuple[int, int], top_doc: int, n: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"kind": TOTAL, "h1": key[0], "h2": key[1], "doc": top_doc, "body": 0, "line": 0, "docs": n}],
            schema=pa.schema([("kind", pa.int32()), *((c, pa.int64()) for c in names[:4]),
                              ("line", pa.int32()), ("docs", pa.int64())]))

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {n: np.concatenate([held[n], batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64)])
                for n in names}
        h1, h2, doc = rows["h1"], rows["h2"], rows["doc"]
        new_run = np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])]
        new_doc = new_run | np.r_[True, doc[1:] != doc[:-1]]
        goes_on = current == (h1[0], h2[0])
        if goes_on:
            new_doc[0] = doc[0] != last_doc
        elif current is not None and current == first:
            yield total(current, top, docs)
        first = first or (int(h1[0]), int(h2[0]))
        run = np.cumsum(new_run) - 1
        starts = np.flatnonzero(new_run)
        seen = np.cumsum(new_doc)
        before = np.r_[0, seen[starts[1:] - 1]]
        nth = seen - before[run] + (run == 0) * (docs if goes_on else 0)  # 1 for a hash's first document
        ends = np.r_[starts[1:], len(h1)] - 1
        count = nth[ends]
        in_first = (run == 0) & (first == (h1[0], h2[0]))
        if len(starts) > 1 and in_first[0]:
            yield total(first, top if goes_on else int(doc[0]), int(count[0]))
        wait = (run == len(starts) - 1) & ~in_first & (count[-1] < min_docs)
        yield out(OPEN, rows, in_first)
        yield out(DROPPED, rows, ~in_first & ~wait & (count[run] >= min_docs) & (nth > 1))
        if not (goes_on and len(starts) == 1):
            top = int(doc[starts[-1]])
        held = {n: rows[n][wait] for n in names}
        current = None if wait.any() else (int(h1[-1]), int(h2[-1]))
        docs, last_doc = int(count[-1]), int(doc[-1])
    if first is None:
        return
    if len(held["h1"]):
        yield out(OPEN, held, np.ones(len(held["h1"]), bool))
        current = (int(held["h1"][0]), int(held["h2"][0]))
    yield total(current, top, docs)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for n, lines in zip(batch.column("n_lines").to_pylist(), batch.column("lines").to_pylist()):
            keep = np.ones(n + -n % 8, bool)
            keep[lines] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("body"), pa.array(maps, pa.binary())], ["doc", "body", "keep"])


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc, body, keep`` for each document that loses lines.

    ``doc`` is the ``doc_id``, ``body`` a hash of the text, and ``keep`` a zlib-compressed
    bitmap with one bit per line, 1 for lines that stay. A line counts by its key (blanks
    stripped at both ends, A-Z lower-cased). A key of at least ``min_chars`` characters in at
    least ``min_docs`` documents stays only in the largest ``doc_id`` that holds it.
    Documents count by ``doc_id``; all rows without one count as a single document.
    """
    lines = line_keys(docs, min_chars)
    order = ["h1", "h2", F.col("doc").desc()]
    dealt = lines.repartitionByRange(*order).sortWithinPartitions(*order, "body", "line")
    marks = settled(dealt.mapInArrow(lambda batches: stream_marks(batches, min_docs), MARKS))
    # Two rows for each partition of the sort at most, so this side is small at any scale.
    totals = marks.where(F.col("kind") == TOTAL).groupBy("h1", "h2").agg(
        F.sum("docs").alias("all_docs"), F.max("doc").alias("top"))
    late = marks.where(F.col("kind") == OPEN).join(F.broadcast(totals), ["h1", "h2"]).where(
        (F.col("all_docs") >= min_docs) & (F.col("doc") != F.col("top")))
    dropped = marks.where(F.col("kind") == DROPPED).select("doc", "body", "line").union(
        late.select("doc", "body", "line"))
    lists = dropped.groupBy("doc", "body").agg(F.collect_set("line").alias("lines"))
    return lists.withColumn("n_lines", F.array_max("lines") + 1).mapInArrow(
        _bitmaps, "doc long, body long, keep binary")


def _apply_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the bitmap, by the counts of lines and dropped lines."""
    for batch in batches:
        texts, counts, dropped = [], [], []
        for text, packed in zip(batch.column("text").to_pylist(), batch.columns[-1].to_pylist()):
            lines = (text or "").split("\n")
            n = len(lines)
            if packed:
                # Lines after the last dropped one may have no bit; they stay.
                keep = np.ones(n, bool)
                bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[:n]
                keep[:len(bits)] = bits
                lines = [line for line, stays in zip(lines, keep) if stays]
                text = "\n".join(lines)
            texts.append(text)
            counts.append(n)
            dropped.append(n - len(lines))
        columns = dict(zip(batch.schema.names[:-1], batch.columns[:-1]))
        columns["text"] = pa.array(texts, pa.string())
        columns |= {"n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def with_kept_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` without shared lines, and the columns ``n_lines`` and ``n_dropped``.

    See ``keep_bitmaps`` for the rule. Null and empty texts have one empty line and stay as
    they are; repeated rows are treated alike; all rows and other columns stay.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", F.col("text").cast("string"))
    bitmaps = keep_bitmaps(docs.select("doc_id", "text"), min_chars, min_docs)
    doc, body = _document_key(docs)
    # Rows travel as one column, so that no name of theirs can clash in the join.
    rows = docs.select(F.struct("*").alias("row"), doc.alias("doc"), body.alias("body"))
    unused = "keep" + "_" * max(map(len, docs.columns))
    joined = rows.join(bitmaps, ["doc", "body"], "left").select("row.*", F.col("keep").alias(unused))
    added = [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    return joined.mapInArrow(_apply_bitmaps, T.StructType([*docs.schema.fields, *added]))

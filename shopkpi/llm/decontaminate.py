"""Finding benchmark passages in documents, edits included.

A passage within ``k`` edits of a test item contains at least one of any ``k + 1`` pieces of
the item unchanged. All pieces are looked up in one pass over each text; around every hit the
edit distance is checked with Myers' bit-parallel algorithm. The items are taken in blocks of
bounded size, each of which meets all documents.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 16
#: Shorter items also occur by chance with a few edits or within words: they count only unchanged,
#: as whole words.
LEAST_CHARS = 40
BLOCK_CHARS = 4_000_000
APART = string.punctuation + " "
LEAK = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("distance", T.IntegerType()),
    T.StructField("end", T.IntegerType())]))


def plain(text: str) -> str:
    """The text in lower case with single spaces, the form in which passages are compared."""
    return " ".join(text.lower().split())


def closest(item: str, window: str, most: int) -> tuple[int, int] | None:
    """Least edit distance of ``item`` to any part of ``window`` and where the part ends.

    None if the distance is over ``most``. Columns of the distance table are kept as bit
    vectors of vertical steps (Myers 1999).
    """
    at: dict[str, int] = {}
    for i, char in enumerate(item):
        at[char] = at.get(char, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = min((most + 1, 0), (len(item), 0))
    for end, char in enumerate(window, 1):
        same = at.get(char, 0)
        flat = (((same & up) + up) ^ up) | same
        right_up, right_down = down | ~(flat | up) & full, up & flat
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        same |= down
        up, down = right_down | ~(same | right_up) & full, right_up & same
        best = min(best, (distance, end))
    return best if best[0] <= most else None


def edits(item: str) -> int:
    """How many edits an item may have."""
    return len(item) // CHARS_PER_EDIT if len(item) >= LEAST_CHARS else 0


class Finder:
    """Looks up one block of items ``(item_id, text)`` in plain texts."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items = items
        self.pieces = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text) in enumerate(items):
            n = edits(text) + 1
            cuts = [len(text) * k // n for k in range(n + 1)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((i, start))
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[dict]:
        """Each item that occurs in the text, with its least distance."""
        starts = {(i, end + 1 - size - offset)
                  for end, (size, where) in self.pieces.iter(text) for i, offset in where}
        best: dict[int, tuple[int, int]] = {}
        for i, start in sorted(starts):
            item = self.items[i][1]
            most = edits(item)
            if best.get(i, (1,))[0] == 0:
                continue
            if len(item) < LEAST_CHARS:
                if not (text[max(0, start - 1):start] + text[start + len(item):start + len(item) + 1]).strip(APART):
                    best[i] = 0, start + len(item)
                continue
            begin = max(0, start - most)
            if found := closest(item, text[begin:start + len(item) + most], most):
                best[i] = min(best.get(i, (most + 1, 0)), (found[0], begin + found[1]))
        return [{"item_id": self.items[i][0], "distance": d, "end": end} for i, (d, end) in best.items()]


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in plain form, in blocks of about ``BLOCK_CHARS`` characters."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(
        "text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = sorted({(-1 if i is None else i, plain(text)) for i, text in rows})
        yield [(i, text) for i, text in found if text]


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the column ``leaks``: the benchmark items found in each text.

    A leak has the ``item_id`` (-1 if null), its edit ``distance`` and the ``end`` of the
    passage in the plain text. One edit is allowed per ``CHARS_PER_EDIT`` characters of the
    item; items under ``LEAST_CHARS`` characters count only unchanged and as whole words. Null and
    empty texts have no leaks; null and empty items are not looked for; equal items count once. Rows and other columns stay.
    """
    docs = docs.withColumn("leaks", F.array().cast(LEAK))
    for items in item_blocks(benchmark):
        if items:
            docs = _with_block(docs, items)
    return docs


def _with_block(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(items)
        for batch in batches:
            leaks = [before + finder.find(plain(text)) if text else before for text, before
                     in zip(batch.column("text").to_pylist(), batch.column("leaks").to_pylist())]
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["leaks"] = pa.array(leaks, kind)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, docs.schema)

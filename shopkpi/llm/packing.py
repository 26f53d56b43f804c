"""Packing tokenized documents into training sequences of a fixed length.

Documents are dealt out at random and packed in groups of bounded size, each on its own. A
document longer than a sequence first fills whole ones. The tails are placed by first-fit
decreasing: a tournament tree over the free space of the sequences finds the first one with
room. Documents in the emptiest sequences are then cut to fill the gaps in the others, and
what is left of a group is cut into sequences whose lengths are powers of two, so that
nothing is padded.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_BYTES = 4
GROUP_TOKENS = 2_000_000
CACHED_WORDS = 1_200_000
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")

Piece = tuple[int, int, int]  # document, start, length


def first_fit_decreasing(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Place pieces of at most ``size`` tokens, the longest first, each where it first fits."""
    width = 1 << max(0, len(pieces) - 1).bit_length()
    room = [size] * (2 * width)  # room[1] is the root; each node has the most of its two below
    bins: list[list[Piece]] = [[] for _ in pieces]
    for piece in sorted(pieces, key=lambda p: (-p[2], p)):
        node = 1
        while node < width:
            node = 2 * node + (room[2 * node] < piece[2])
        room[node] -= piece[2]
        bins[node - width].append(piece)
        while node > 1 and room[node >> 1] != (most := max(room[node], room[node ^ 1])):
            node >>= 1
            room[node] = most
    return [b for b in bins if b]


def pack(lengths: list[int], size: int) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of the documents exactly once.

    All have ``size`` tokens but for the last few, whose lengths are distinct powers of two.
    """
    whole = [[(doc, start, size)] for doc, n in enumerate(lengths) for start in range(0, n - size + 1, size)]
    tails = [(doc, n - n % size, n % size) for doc, n in enumerate(lengths) if n % size]
    bins = sorted(first_fit_decreasing(tails, size), key=lambda b: -sum(p[2] for p in b))
    total = sum(p[2] for p in tails)
    full = total // size
    loose = [p for b in bins[full:] for p in b][::-1]

    def take(room: int) -> Iterator[Piece]:
        while room:
            doc, start, n = loose.pop()
            if n > room:
                loose.append((doc, start + room, n - room))
                n = room
            room -= n
            yield doc, start, n

    whole += [b + list(take(size - sum(p[2] for p in b))) for b in bins[:full]]
    rest = total % size
    return whole + [list(take(1 << bit)) for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


class WordTokenizer(dict):
    """Token ids of words and texts, as 32-bit numbers in the machine's (little-endian) order.

    For lower-casing byte-level vocabularies whose tokens never span white space or join
    letters to punctuation. The first ``CACHED_WORDS`` words met are kept.
    """

    #: Words that need no normalizing beyond lower case; they go straight to the merge rules.
    SIMPLE = re.compile("([a-zß-öø-ÿ]+)([.,]?)")

    def __init__(self, vocabulary: str, end_id: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merge = self.tokenizer.model.tokenize
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.end = self.packed([end_id])

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if parts := self.SIMPLE.fullmatch(text.lower()):
            tokens = self.merge(parts[1].translate(self.spelling))
            ids = self.packed([t.id for t in tokens + (self.merge(parts[2]) if parts[2] else [])])
        else:
            ids = self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split())) + self.end


@lru_cache(maxsize=1)
def tokenizer_of(vocabulary: str, end_id: int) -> WordTokenizer:
    """The process's tokenizer; one task leaves the words it has met to the next."""
    return WordTokenizer(vocabulary, end_id)


def packed(docs: DataFrame, vocabulary_file: str, end_id: int, size: int = 4096) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``size`` tokens, one row per piece.

    A document's tokens are its text's ids and ``end_id``; null and empty texts have that one
    alone. ``start`` counts the document's tokens before the piece, ``offset`` those before it
    in its sequence. Repeated rows are packed as often as they occur; other columns are
    ignored; an empty table gives no rows. ``vocabulary_file`` is read where the job starts.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one file of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(shared.value, end_id)
        sequence = TaskContext.get().partitionId() << 36
        ids: list[int | None] = []
        tokens: list[bytes] = []
        waiting = 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in pack([len(t) // ID_BYTES for t in tokens], size):
                offset = 0
                for doc, start, n in pieces:
                    part = tokens[doc][start * ID_BYTES:(start + n) * ID_BYTES]
                    rows.append((ids[doc], start, n, zlib.crc32(part), len(tokens[doc]) // ID_BYTES, sequence, offset))
                    offset += n
                sequence += 1
            names = [c.split()[0] for c in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                own = tokenizer.encode(text)
                ids.append(doc_id)
                tokens.append(own)
                waiting += len(own) // ID_BYTES
                if waiting >= GROUP_TOKENS:
                    yield flush()
                    ids, tokens, waiting = [], [], 0
        if ids:
            yield flush()

    # A fixed random order, so that a task that runs again makes the same groups.
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dealt = docs.withColumn("deal", F.xxhash64("doc_id", "text"))
    return dealt.repartition("deal").sortWithinPartitions("deal", "doc_id").mapInArrow(run, PIECES)

"""Encoding texts as pieces of a SentencePiece vocabulary of merge type, and decoding them.

Such a vocabulary defines the encoding of a text by merging: starting from characters, the two
neighbours whose union is the best-scored piece are joined until no union is a piece. Merging
is costly, so it is done here for pairs of pieces only. A text is walked from left to right,
taking the longest piece that begins there. Two pieces may stand side by side if merging their
joint text gives back just these two; if they may not, a shorter piece is tried, and if none is
left, the last piece is given up. Positions that led nowhere are marked in a bitfield, so none
is tried twice. A sequence in which all neighbours fit is the one that merging would give.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space within pieces
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Ways to cut a text, finest first. A cut depends on the two characters beside it alone, so if
#: it splits no piece, it splits no encoding either.
PARTS = [re.compile(parts, re.DOTALL) for parts in (
    f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{LETTERS}{SPACE}]+|{SPACE}+", f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", ".+")]
#: A process keeps the results of the first text parts, up to so long, and neighbours it meets.
CACHED_CHARS = 48
CACHED = 600_000
ID_BYTES = 4


def _one_mark_a_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_mark_a_byte", _one_mark_a_byte)


def packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class Fitting(dict):
    """Whether two pieces stay apart as they are when their joint text is merged; an empty one always does."""

    def __init__(self, merged: Callable[[str], list[str]]) -> None:
        self.merged = merged

    def __missing__(self, pair: tuple[str, str]) -> bool:
        fit = not pair[0] or self.merged("".join(pair)) == [*pair]
        if len(self) < CACHED:
            self[pair] = fit
        return fit


class PieceVocabulary(dict):
    """The pieces of a model, and the ids of the text parts met so far.

    Only models that leave the characters of a text as they are, but for spaces, can be used.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        if source.normalize("Ａ ﬁ  ") != f"{SPACE}Ａ{SPACE}ﬁ{SPACE}{SPACE}":
            raise ValueError("the model rewrites texts, which is not supported")
        self.end = packed([source.eos_id()])
        self.score: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        spelling: list[bytes] = []
        self.control = np.zeros(source.get_piece_size(), bool)
        self.spaced = self.control.copy()  # pieces that begin with a space
        self.byte_ids = [0] * 256
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            if source.is_control(i):
                self.control[i] = True
                spelling.append(b"")
            elif source.is_unknown(i):
                spelling.append(source.decode([i]).encode())  # reads as a marked gap
            elif source.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                spelling.append(bytes([int(piece[1:-1], 16)]))
            else:
                self.score[piece] = source.get_score(i)
                self.ids[piece] = i
                self.spaced[i] = piece.startswith(SPACE)
                spelling.append(piece.replace(SPACE, " ").encode())
        self.spelling = pa.array(spelling, pa.binary())
        self.fitting = Fitting(self.merged)
        # Pieces that merging never reaches are left out; single characters always are reached.
        self.automaton = ahocorasick.Automaton()
        for piece in self.score:
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        #: The longest piece that a piece begins with, itself aside.
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.automaton),
                                    None) for piece in self.score}
        self.parts = next(parts for parts in PARTS if all(parts.findall(piece) == [piece] for piece in self.score))

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by the definition."""
        parts = list(text)
        while True:
            best = max((
                (self.score[union], -i) for i in range(len(parts) - 1)
                if (union := parts[i] + parts[i + 1]) in self.score), default=None)
            if best is None:
                return parts
            parts[-best[1]:2 - best[1]] = [parts[-best[1]] + parts[1 - best[1]]]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text of any length, by backtracking."""
        longest: list[str | None] = [*text]  # the longest piece that begins at each character
        for end, piece in self.automaton.iter(text):  # of equal beginnings, the longest comes last
            longest[end + 1 - len(piece)] = piece
        longest.append(None)
        failed = bytearray(len(text) // 8 + 1)
        taken = [""]
        at, piece = 0, longest[0]
        while at < len(text):
            left = taken[-1]
            while piece:
                after = at + len(piece)
                if not failed[after >> 3] >> (after & 7) & 1 and self.fitting[left, piece]:
                    taken.append(piece)
                    at, piece = after, longest[after]
                    break
                piece = self.shorter.get(piece)
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(taken.pop())
                piece = self.shorter.get(left)
        return taken[1:]

    def __missing__(self, part: str) -> bytes:
        ids = []
        for piece in self.pieces(part):
            ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        found = packed(ids)
        if len(part) <= CACHED_CHARS and len(self) < CACHED:
            self[part] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text and the end id, as 32-bit numbers."""
        parts = self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return b"".join(map(self.__getitem__, parts)) + self.end

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that form no character each read as U+FFFD."""
        controls = np.flatnonzero(self.control[ids])
        text = ""
        for start, stop in zip([0, *controls + 1], [*controls, len(ids)]):
            if start < stop:
                _, ends, data = self.spelling.take(pa.array(ids[start:stop])).buffers()
                size = np.frombuffer(ends, np.int32)[stop - start]
                text += data.to_pybytes()[:size].decode(errors="one_mark_a_byte")
        # Encoding puts a space before the text.
        first = ids[~self.control[ids]][:1]
        return text[1:] if self.spaced[first].any() else text


@lru_cache(maxsize=1)
def vocabulary_of(model: bytes) -> PieceVocabulary:
    """The process's vocabulary; one task leaves the parts it has met to the next."""
    return PieceVocabulary(model)


def with_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, piece_ids, decoded`` of ``docs(doc_id, text)``.

    ``piece_ids`` are the ids of the text's pieces and the end id, ``decoded`` is the text they
    stand for. Null and empty texts have the end id alone. Repeated rows give repeated
    results; other columns are ignored; an empty table gives no rows. ``model_file`` is read
    where the job starts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())  # under 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(shared.value)
        for batch in batches:
            # A few documents at a time, as ids take more room than texts.
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                encoded = [vocabulary.encode(text or "") for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32) // ID_BYTES
                ids = np.frombuffer(b"".join(encoded), np.int32)
                decoded = [vocabulary.decode(ids[i:j]) for i, j in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends, ids), pa.array(decoded, pa.string())],
                    ["doc_id", "piece_ids", "decoded"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, piece_ids array<int>, decoded string")

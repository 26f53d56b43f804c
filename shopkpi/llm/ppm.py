"""Scoring documents with a language model: prediction by partial matching over bytes.

The model is a trie of byte contexts up to ``ORDER`` long with the bytes that followed them in
the documents learned from. A byte is predicted in its longest known context; if it never
followed there, the model pays for an escape and goes on in the next shorter context, leaving
out the bytes that the longer one has already ruled out.

The trie grows with the corpus, so it is never held whole. Documents are dealt into buckets of
bounded size. Each bucket lists the byte sequences and words it contains; these are counted
over all buckets, turned into code lengths, and sent back to the buckets that asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 5
BUCKET_BYTES = 24_000_000
BATCH_DOCS = 1_000
SLICE = 1 << 21
TALLY_SLICE = 1 << 19
END = b"\n"  # words never contain it
BYTE = np.uint64(8)
WORDS = 1 << 62
DOC_BITS = np.uint64(64 - 8 * (ORDER + 1))


def words_of(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def sequences(words: list[bytes], order: int) -> Iterator[np.ndarray]:
    """Every byte of the words, joined by single spaces, as a number with ``order`` bytes before it."""
    data = np.frombuffer(bytes(order) + b" ".join(words), np.uint8)
    for start in range(0, len(data) - order, SLICE):
        part = data[start:start + SLICE + order].astype(np.uint64)
        n = len(part) - order
        found = part[:n]
        for i in range(1, order + 1):
            found = found << BYTE | part[i:i + n]
        yield found


def word_keys(words: list[bytes]) -> np.ndarray:
    """Hashes of 62 bits above ``WORDS``; sequences are smaller numbers."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return hashes >> np.uint64(2) | np.uint64(WORDS)


def _counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, at = np.unique(keys, return_inverse=True)
    return unique, np.bincount(at, counts, len(unique))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the wanted keys among ascending ``keys``; 0 where there is none."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


def log_probabilities(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray, order: int = ORDER) -> np.ndarray:
    """log10 of the probability of each sequence's last byte after its first ``order`` ones.

    ``grams`` holds distinct sequences with their training ``counts`` (0 if never seen) and must
    include all that share a sequence's last two context bytes. ``pairs[a, b]`` counts byte b
    after byte a over the whole corpus.
    """
    levels = {}  # order: sequences and their counts
    for k in range(order, 1, -1):
        mask = np.uint64((1 << 8 * (k + 1)) - 1)
        levels[k] = _counts(grams[counts > 0] & mask, counts[counts > 0])
    flat = np.flatnonzero(pairs)
    levels[1] = flat.astype(np.uint64), pairs.ravel()[flat].astype(float)
    single = pairs.sum(axis=0)
    levels[0] = np.flatnonzero(single).astype(np.uint64), single[single > 0].astype(float)

    result = np.zeros(len(grams))
    open_ = np.ones(len(grams), bool)
    ruled_out, ruled_kinds = np.zeros(len(grams)), np.zeros(len(grams))
    for k in range(order, -1, -1):
        keys, own = levels[k]
        context = keys >> BYTE
        starts = np.flatnonzero(np.r_[True, context[1:] != context[:-1]]) if len(keys) else np.empty(0, int)
        total, kinds = (np.add.reduceat(v, starts) if len(keys) else v for v in (own, np.ones(len(keys))))
        wanted = grams & np.uint64((1 << 8 * (k + 1)) - 1)
        find = lambda values: _look_up(context[starts], values, wanted >> BYTE)
        count = _look_up(keys, own, wanted)
        left, escapes = find(total) - ruled_out, find(kinds) - ruled_kinds
        active = open_ & (left > 0)
        # Half an occurrence of each byte is set aside for bytes not seen here.
        part = np.where(count > 0, count - 0.5, escapes / 2)[active] / left[active]
        result[active] += np.log10(part)
        open_ &= count == 0
        if k:
            shorter = keys & np.uint64((1 << 8 * k) - 1)
            below = _look_up(*levels[k - 1], shorter)
            ruled_out = find(np.add.reduceat(below, starts) if len(keys) else below)
            ruled_kinds = find(kinds)
    result[open_] -= np.log10(max(1, 256 - len(levels[0][0])))
    return result


def byte_pairs(docs: DataFrame) -> tuple[np.ndarray, int, int]:
    """Counts of byte pairs and tokens in the documents learned from, and the bytes of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((1 << 16) + 2, np.int64)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found[-1] += sum(len(text or b"") for text in texts)
            learned = [words_of(text) for text, learn in zip(texts, batch.column("learn").to_pylist()) if learn]
            found[-2] += sum(map(len, learned))
            # A zero byte begins each text, so the pairs that start with an end are no pairs.
            data = np.frombuffer(b"\0" + b"\0".join(map(b" ".join, learned)), np.uint8).astype(np.uint16)
            for start in range(0, len(data) - 1, SLICE):
                part = data[start:start + SLICE + 1]
                found[:-2] += np.bincount(part[:-1] << np.uint16(8) | part[1:], minlength=1 << 16)
        found[END[0] << 8:END[0] + 1 << 8] = 0
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["pair", "n"])

    rows = docs.select("text", "learn").mapInArrow(count, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).toPandas()  # at most 65,538 rows
    found = np.zeros((1 << 16) + 2, np.int64)
    found[rows["pair"].to_numpy(int)] = rows["n"]
    return found[:-2].reshape(256, 256), int(found[-2]), int(found[-1])


class Tally:
    """Counts keys by sorting slices of them and joining slices of like size, so that it holds
    hardly more than the distinct keys."""

    def __init__(self) -> None:
        self.waiting: list[np.ndarray] = []
        self.size = 0
        self.done: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, part: np.ndarray, learn: bool) -> None:
        # The lowest bit tells documents learned from; the others' keys count 0.
        self.waiting.append(part << np.uint64(1) | np.uint64(learn))
        self.size += len(part)
        if self.size >= TALLY_SLICE:
            self.flush()

    def flush(self) -> None:
        if self.waiting:
            keys, counts = np.unique(np.concatenate(self.waiting), return_counts=True)
            self.waiting, self.size = [], 0
            self.done.append((keys, counts.astype(np.uint32)))
        while len(self.done) > 1 and 2 * len(self.done[-1][0]) > len(self.done[-2][0]):
            self.join()

    def join(self) -> None:
        """Make the last two slices one."""
        keys, counts = map(np.concatenate, zip(self.done.pop(), self.done.pop()))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        self.done.append((keys[starts], np.add.reduceat(counts, starts)))

    def totals(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The distinct keys, ascending, with their counts in documents learned from, a range at a time."""
        self.flush()
        while len(self.done) > 1:
            self.join()
        for keys, counts in self.done:
            start = 0
            while start < len(keys):
                # Both forms of a key stay together.
                stop = np.searchsorted(keys, keys[min(start + TALLY_SLICE, len(keys)) - 1] | np.uint64(1), "right")
                own = keys[start:stop]
                yield _counts(own >> np.uint64(1), counts[start:stop] * (own & np.uint64(1)))
                start = stop


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and sequences of a bucket, with their counts in documents learned from."""
    tally, bucket = Tally(), None
    for batch in batches:
        for bucket, text, learn in zip(*(batch.column(c) for c in ("bucket", "text", "learn"))):
            words = words_of(text.cast(pa.binary()).as_py())
            tally.add(word_keys(words), learn.as_py())
            for part in sequences(words, ORDER):
                tally.add(part, learn.as_py())
    for keys, counts in tally.totals():
        yield pa.RecordBatch.from_pydict({
            "bucket": np.full(len(keys), bucket.as_py()), "key": keys.view(np.int64), "n": counts.astype(np.int64)})


def _score_batch(docs: pa.RecordBatch, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Each document's token counts, summed unigram terms and log10 probability, from ascending keys."""
    texts = docs.column("text").cast(pa.binary()).to_pylist()
    known = np.searchsorted(keys, np.uint64(WORDS))
    names = list({w for text in texts for w in words_of(text)})
    seen = dict(zip(names, _look_up(keys[known:], values[known:], word_keys(names)).tolist()))
    scores = np.zeros(len(texts))
    waiting: list[np.ndarray] = []
    begin = size = 0

    def add_up(end: int) -> None:
        """Add the code lengths of the waiting sequences to the documents from begin to end."""
        if waiting:
            # Sorted lookups stay in the cache; the low bits say whose sequence it is.
            mixed = np.sort(np.concatenate(waiting))
            found = values[np.searchsorted(keys, mixed >> DOC_BITS)]
            owner = (mixed & np.uint64((1 << int(DOC_BITS)) - 1)).astype(np.int64)
            scores[begin:end] += np.bincount(owner, found, end - begin)
        waiting.clear()

    rows = []
    for i, text in enumerate(texts):
        words = words_of(text)
        counts = np.fromiter(map(seen.__getitem__, words), float, len(words))
        rows.append((len(words), int(np.count_nonzero(counts)), float(np.log10(counts + 0.5).sum())))
        for part in sequences(words, ORDER):
            waiting.append(part << DOC_BITS | np.uint64(i - begin))
            size += len(part)
            if size >= SLICE:
                add_up(i + 1)
                size = 0
        if not waiting or i - begin == (1 << int(DOC_BITS)) - 1:
            add_up(i + 1)
            begin, size = i + 1, 0
    add_up(len(texts))
    n_tokens, n_known, terms = zip(*rows)
    return pa.RecordBatch.from_pydict({"doc_id": docs.column("doc_id"), "learn": docs.column("learn"), "n_tokens": n_tokens,
                                       "n_known": n_known, "terms": terms, "score": scores})


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Score the documents of a bucket, a few at a time."""
    keys = answers.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, values = keys[order], answers.column("value").to_numpy()[order]
    return pa.Table.from_batches(_score_batch(part, keys, values) for part in docs.to_batches(BATCH_DOCS))


def scored(docs: DataFrame) -> DataFrame:
    """Score ``docs(doc_id, text, learn)`` with a model of the documents where ``learn`` is true.

    Returns ``doc_id, learn, n_tokens, n_known, train_tokens, base_score, score``. Tokens are
    the words, A-Z lower-cased, and one end of text. ``n_known`` tokens occur in the documents
    learned from, which hold ``train_tokens``; ``base_score`` is the log10 probability under
    their smoothed word frequencies, ``score`` that of the trie for the words joined by single
    spaces. Null and empty texts have the end alone; null ``learn`` is false; repeated rows
    are learned from and scored as often as they occur; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce("learn", F.lit(False)).alias("learn"))
    pairs, train_tokens, size = byte_pairs(docs)
    dealt = docs.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // BUCKET_BYTES)))
    asked = dealt.groupBy("bucket").applyInArrow(_ask, "bucket long, key long, n long")
    # All uses of these read the same rows and columns, so that Spark makes and moves them once.
    asked = asked.where("key IS NOT NULL").repartition("key")
    totals = asked.groupBy("key").agg(F.sum("n").alias("n"), F.max("bucket").alias("bucket"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The log probability of each sequence and the count of each word."""
        if rows := list(batches):
            table = pa.Table.from_batches(rows)
            keys, n = table.column("key").to_numpy(), table.column("n").to_numpy().astype(float)
            value, grams = n.copy(), keys < WORDS
            value[grams] = log_probabilities(keys[grams].view(np.uint64), n[grams], pairs)
            yield from pa.table({"key": keys, "value": value}).to_batches(max_chunksize=1 << 16)

    # Sequences that share their last two context bytes come together; how many there can be
    # depends on the alphabet, not on the size of the corpus.
    values = totals.repartition(F.shiftright("key", 8).bitwiseAND(0xFFFF)).mapInArrow(predict, "key long, value double")
    answers = asked.join(values, "key")
    found = dealt.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(
        _score, "doc_id long, learn boolean, n_tokens long, n_known long, terms double, score double")
    distinct = totals.agg(F.count_if((F.col("key") >= WORDS) & (F.col("n") > 0) & (F.col("bucket") >= 0))).scalar()
    return found.select(
        "doc_id", "learn", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("terms") - F.col("n_tokens") * F.log10(train_tokens + 0.5 * (distinct + 1))).alias("base_score"), "score")

"""Suffix order by external induced sorting.

A suffix that rises (is smaller than the one after it) and follows one that falls is a seed. The
order of all seeds comes from sorting a text of about a third of the length, in which each
stretch between seeds is one character; that text is sorted the same way until it fits in
memory. A queue then induces the order of all other suffixes: taking suffixes in order puts the
ones before them in order.

Queues hold their positions by range of first characters and move them to an unnamed scratch
file beyond ``HELD`` positions; long texts and their side arrays live in such files too. A task
therefore sorts far more text than it has memory for.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: Positions a queue keeps in memory, and positions taken from it at a time.
HELD, TAKEN = 1 << 21, 1 << 19
#: Ranges of characters in a text of many different ones, and suffixes settled at a time there.
RANGES, WINDOW = 64, 1024


def scratch(n: int, dtype: np.dtype | type) -> np.ndarray:
    """An array of zeros, in an unnamed file if it is long."""
    return np.zeros(n, dtype) if n <= 4 * HELD else np.memmap(tempfile.TemporaryFile(), dtype, shape=n)


def marked(marks: Callable[[int, int], np.ndarray], n: int, kind: np.dtype | type = np.int64) -> np.ndarray:
    """The positions below ``n`` that ``marks(begin, end)`` marks, found a stretch at a time."""
    found, size = tempfile.SpooledTemporaryFile(8 * HELD), 0
    for begin in range(0, n, TAKEN):
        part = (np.flatnonzero(marks(begin, min(n, begin + TAKEN))) + begin).astype(kind)
        size += len(part)
        found.write(part.tobytes())
    positions = scratch(size, kind)
    found.seek(0)
    for begin in range(0, size, TAKEN):
        part = found.read(min(TAKEN, size - begin) * positions.itemsize)
        positions[begin:begin + TAKEN] = np.frombuffer(part, kind)
    return positions


class Queue:
    """Positions by range, first in first out."""

    def __init__(self) -> None:
        self.blocks, self.held, self.file = defaultdict(deque), 0, None

    def push(self, positions: np.ndarray, ranges: np.ndarray) -> None:
        by = np.argsort(ranges, kind="stable")
        positions, ranges = positions[by], ranges[by]
        cuts = [0, *(np.flatnonzero(ranges[1:] != ranges[:-1]) + 1).tolist(), len(ranges)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                self.blocks[int(ranges[a])].append(positions[a:b])
        self.held += len(positions)
        if self.held > HELD:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        for blocks in self.blocks.values():
            fresh = []
            while blocks and isinstance(blocks[-1], np.ndarray):
                fresh.append(blocks.pop())
            if fresh:
                whole = np.concatenate(fresh[::-1])
                for i in range(0, len(whole), TAKEN):
                    blocks.append((self.file.seek(0, 2), len(whole[i:i + TAKEN]), whole.dtype))
                    self.file.write(whole[i:i + TAKEN].tobytes())
        self.held = 0

    def take(self, key: int, backwards: bool = False) -> Iterator[np.ndarray]:
        """Empty a range, with what is pushed to it meanwhile."""
        blocks = self.blocks[key]
        while blocks:
            taken, n = [], 0
            while blocks and n < TAKEN:
                block = blocks.pop() if backwards else blocks.popleft()
                if isinstance(block, tuple):
                    at, size, dtype = block
                    self.file.seek(at)
                    block = np.frombuffer(self.file.read(size * dtype.itemsize), dtype)
                else:
                    self.held -= len(block)
                taken.append(block[::-1] if backwards else block)
                n += len(block)
            yield np.concatenate(taken)


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one counts as rising."""
    rising, after = scratch(len(text), bool), True
    rising[-1] = True
    for end in range(len(text) - 1, 0, -TAKEN):
        begin = max(0, end - TAKEN)
        left, right = text[begin:end], text[begin + 1:end + 1]
        # Equal neighbours go the way of the next unequal ones.
        decided = np.where(left != right, np.arange(end - begin), end - begin)
        decided = np.minimum.accumulate(decided[::-1])[::-1]
        rising[begin:end] = np.r_[left < right, after][decided]
        after = rising[begin]
    return rising


def _induced(text: np.ndarray, rising: np.ndarray, range_of: np.ndarray, shared: np.ndarray,
             seeds: Queue, up: bool) -> Iterator[np.ndarray]:
    """All falling suffixes from the smallest ``up``, or all suffixes but the last one from the
    largest down, given the seeds in the opposite order."""
    queue, sign = Queue(), 1 if up else -1

    def before(positions: np.ndarray) -> np.ndarray:
        positions = positions[positions > 0] - 1
        return positions[rising[positions] != up]

    for key in range(len(shared))[::sign]:
        if not shared[key]:
            for source, given in ((queue.take(key), False), (seeds.take(key, True), True)):
                for part in source:
                    if not (up and given):
                        yield part
                    found = before(part)
                    queue.push(found, range_of[text[found]])
            continue
        fresh, given = (list(q.take(key, back)) for q, back in ((queue, False), (seeds, True)))
        if not fresh and not given:
            continue
        part = np.concatenate(fresh + given)
        # Of equal first characters, induced suffixes come before the given ones.
        place = 2 * sign * text[part].astype(np.int64)
        place[len(part) - sum(map(len, given)):] += 1
        by = np.argsort(place, kind="stable")
        part, place = part[by], place[by]
        while len(part):
            now, at = part[:WINDOW], place[:WINDOW]
            able = now > 0
            able[able] = rising[now[able] - 1] != up
            found = now[able] - 1
            char = text[found]
            ranges = range_of[char]
            here = ranges == key
            if here.any():
                # Only suffixes up to the first place where a new one belongs are settled.
                new = np.full(len(now), np.iinfo(np.int64).max)
                new[np.flatnonzero(able)[here]] = 2 * sign * char[here].astype(np.int64)
                late = at[1:] > np.minimum.accumulate(new)[:-1]
                n = int(late.argmax()) + 1 if late.any() else len(now)
                m = int(able[:n].sum())
                found, ranges, here = found[:m], ranges[:m], here[:m]
                new = new[:n][able[:n]][here]
            else:
                n, new = len(now), None
            done = now[:n] if not up else now[:n][at[:n] % 2 == 0]
            queue.push(found[~here], ranges[~here])
            part, place = part[n:], place[n:]
            if new is not None and len(new):
                by = np.argsort(new, kind="stable")
                where = np.searchsorted(place, new[by], "right")
                part, place = np.insert(part, where, found[here][by]), np.insert(place, where, new[by])
            yield done


def _joined(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part)
        if n >= TAKEN:
            yield np.concatenate(held)
            held, n = [], 0
    if n:
        yield np.concatenate(held)


def common(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the stretches of a length at ``a`` and ``b`` are equal."""
    same, left, k = np.zeros(len(a), bool), np.arange(len(a)), 0
    while len(left):
        ended = length[left] <= k
        same[left[ended]] = True
        left = left[~ended]
        left = left[text[a[left] + k] == text[b[left] + k]]
        k += 1
    return same


def _sorted_in_memory(ranks: np.ndarray) -> np.ndarray:
    """The ranks of all suffixes of a text that ends in its only 0, by doubling their prefixes."""
    n, width = len(ranks), 1
    while True:
        pairs = ranks * n
        pairs[:-width] += ranks[width:]
        order = np.argsort(pairs)
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(np.r_[False, pairs[order[1:]] != pairs[order[:-1]]])
        if ranks[order[-1]] == n - 1:
            return ranks
        width *= 2


def suffix_order(text: np.ndarray, characters: int) -> Iterator[np.ndarray]:
    """The positions of a text, by their suffixes from the largest down, in parts.

    Characters are numbers below ``characters``. The text ends in 0, which is nowhere else in
    it and whose own position is left out.
    """
    n, kind = len(text), np.int32 if len(text) < 1 << 31 else np.int64
    rising = _rising(text)
    seeds = marked(lambda a, b: rising[a + 1:b + 1] > rising[a:b], n - 1, kind)
    seeds += 1
    if not len(seeds):
        seeds = np.array([n - 1], kind)
    if characters <= 256:
        range_of, shared = np.arange(characters, dtype=np.uint8), np.zeros(characters, bool)
    else:
        counts = np.bincount(text, minlength=characters)
        range_of = ((np.cumsum(counts) - counts) * RANGES // n).astype(np.uint8)
        shared = np.bincount(range_of, minlength=RANGES) > 1

    def induced(order: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        given, falling = Queue(), Queue()
        for part in order:
            given.push(part, range_of[text[part]])
        for part in _induced(text, rising, range_of, shared, given, True):
            falling.push(part, range_of[text[part]])
        return _induced(text, rising, range_of, shared, falling, False)

    # Inducing from unsorted seeds sorts the stretches between them; equal ones share a name.
    number, gaps = scratch(n, kind), scratch(len(seeds), kind)
    for begin in range(0, len(seeds), TAKEN):
        part = seeds[begin:begin + TAKEN + 1]
        number[part] = np.arange(begin, begin + len(part))
        gaps[begin:begin + len(part) - 1] = np.diff(part) + 1
    gaps[-1] = 1
    names, last, count = scratch(len(seeds), np.int64), None, 0
    for part in _joined(p[(p > 0) & rising[p] & ~rising[p - 1]] for p in induced([seeds])):
        index = number[part]
        pair = part if last is None else np.r_[last, part]
        length = gaps[number[pair]]
        equal = length[1:] == length[:-1]
        at = np.flatnonzero(equal)
        equal[at] = common(text, pair[at], pair[at + 1], length[at])
        new = np.cumsum(~equal if last is not None else np.r_[True, ~equal])
        names[index] = count + new
        last, count = part[-1:], count + int(new[-1])
    np.subtract(count + 1, names[:-1], out=names[:-1])
    del number, gaps
    if count + 1 < len(seeds) <= HELD:
        names, count = _sorted_in_memory(names), len(seeds) - 1
    if count + 1 == len(seeds):
        order = scratch(len(seeds), kind)
        for begin in range(0, len(seeds), TAKEN):
            part = names[begin:begin + TAKEN]
            order[part] = np.arange(begin, begin + len(part))
        parts = iter([order[:0:-1]])
    else:
        parts = suffix_order(names, count + 1)
    # The last suffix is the smallest seed.
    yield from induced(seeds[p] for p in (*parts, np.array([len(seeds) - 1])))

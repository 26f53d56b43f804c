"""Induced suffix order against plain sorting of invented sequences."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopkpi.llm import suffix_order


@pytest.mark.parametrize("held, taken, window, ranges", [(1 << 20, 1 << 19, 1024, 64), (50, 20, 3, 8), (5, 3, 1, 2)])
def test_order_is_that_of_sorted_suffixes(monkeypatch, held, taken, window, ranges):
    """Small settings make queues spill, texts recurse and ranges hold several characters."""
    for name, value in (("HELD", held), ("TAKEN", taken), ("WINDOW", window), ("RANGES", ranges)):
        monkeypatch.setattr(suffix_order, name, value)
    draw = random.Random(held)
    for _ in range(150):
        characters = draw.choice([3, 20, 1000])
        highest = draw.randint(1, characters - 1)
        text = [draw.randint(1, highest) for _ in range(draw.choice([0, 1, 5, 60, 400]))] * draw.randint(1, 3) + [0]
        kind = np.uint8 if characters <= 256 else np.int64
        found = [int(p) for part in suffix_order.suffix_order(np.array(text, kind), characters) for p in part]
        assert found == sorted(range(len(text) - 1), key=lambda i: text[i:], reverse=True)

"""Turn repair against a search over all ways; the chat turns are made up for the test."""

from __future__ import annotations

import itertools
import random
import re

from shopkpi.llm.chat_repair import (
    chain, ending, least_costs, rendered_conversations, repair, steps)


def cheapest(roles):
    """The least cost over every choice for every turn."""
    ways = [(0, 0)]
    for role in roles:
        ways = [(cost + more, new) for cost, last in ways for more, new, _ in steps(last, role)]
    return min(cost + ending(last) for cost, last in ways)


def cost_of(roles, placed, last=0):
    total = 0
    for role, (new, merged) in zip(roles, placed):
        total += min(c for c, n, m in steps(last, role) if (n, m) == (new, merged))
        last = new
    return total + ending(last)


def test_repair_is_cheapest_also_in_parts():
    for roles in itertools.product(["system", "user", "assistant", "bot"], repeat=4):
        before, after = chain([least_costs(list(roles))])
        placed = repair(list(roles), before, after)
        assert cost_of(roles, placed) == cheapest(roles)
        cuts = chain([least_costs(list(roles[:1])), least_costs(list(roles[1:3])), least_costs(list(roles[3:]))])
        parts = [repair(list(roles[a:b]), x, y) for a, b, x, y in zip((0, 1, 3), (1, 3, 4), cuts, cuts[1:])]
        assert cost_of(roles, sum(parts, [])) == cheapest(roles)


def legal(text):
    found = re.findall(r"<\|(system|user|assistant)\|>\n(?:(?!<\|).)*<\|end\|>\n", text, re.S)
    assert text.count("<|") == 2 * len(found)
    turns = found[1:] if found[0] == "system" else found
    return turns == ["user", "assistant"] * (len(turns) // 2)


def test_rendering_and_odd_rows(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 1, "assistant", "hello"),
            (2, 0, "assistant", "first"), (2, 1, "user", "a <|end|>"), (2, 2, "user", "b"), (2, None, None, None),
            (None, 3, "System ", ""), (4, 0, "system", "s"), (5, 4095, "user", "a"), (5, 4096, "assistant", "b")]
    draw = random.Random(1)
    rows += [(9, i, draw.choice(["user", "assistant", "tool", "system"]), f"t{i};") for i in range(10_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS part")
    short = {r.conv_id: r.text for r in rendered_conversations(turns.where("coalesce(conv_id, 0) <> 9")).collect()}
    assert rendered_conversations(turns).where("coalesce(conv_id, 0) <> 9").count() == len(short) == 5
    found = {}
    for r in sorted(rendered_conversations(turns).collect(), key=lambda r: r.part):
        found[r.conv_id] = found.get(r.conv_id, "") + r.text
    assert found[1] == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n"
    assert found[2] == ("<|user|>\n<|end|>\n<|assistant|>\nfirst<|end|>\n<|user|>\na < |end|>\nb<|end|>\n"
                        "<|assistant|>\n<|end|>\n")
    assert found[5] == "<|user|>\na<|end|>\n<|assistant|>\nb<|end|>\n"
    assert found.items() >= short.items()
    assert found.keys() == {None, 1, 2, 4, 5, 9} and all(map(legal, found.values()))
    assert re.findall(r"t(\d+);", found[9]) == [str(i) for i in range(10_000)]
    assert rendered_conversations(turns.limit(0)).count() == 0

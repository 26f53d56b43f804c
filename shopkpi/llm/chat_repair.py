"""Repairing the turn order of conversations at least cost, then rendering them for training.

A legal conversation is an optional system turn, then user and assistant turns in alternation,
ending with the assistant. Each given turn is kept or relabelled and either starts a message
or is merged into the one before; missing turns are inserted empty. Dynamic programming over
the last role finds the cheapest repair.

A conversation of any length is cut into parts of ``PART_TURNS`` turn numbers. Each part is
first summed up by the least cost from every role before it to every role after it; these
small tables are chained to fix the roles at the cuts, and the parts are then repaired side
by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkpi.llm.components import settled

ROLES = ("", "system", "user", "assistant")  # "" stands for the beginning
START, SYSTEM, USER, ASSISTANT = range(4)
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT = 1, 3
RELABEL = {("system", USER): 2, ("system", ASSISTANT): 4, ("user", ASSISTANT): 4, ("user", SYSTEM): 4,
           ("assistant", USER): 4, ("assistant", SYSTEM): 4}
UNKNOWN_ROLE = 1
PART_TURNS = 4096
NO_ID = -(1 << 63)


def _inserted(before: int, after: int) -> tuple[int, ...] | None:
    """The shortest run of roles that makes ``after`` legal behind ``before``."""
    runs: list[tuple[int, ...]] = [()]
    for run in runs:
        last = run[-1] if run else before
        if after in LEGAL[last]:
            return run
        if len(run) < 3:
            runs += [(*run, role) for role in LEGAL[last]]
    return None


FILL = {(a, b): _inserted(a, b) for a in range(4) for b in (SYSTEM, USER, ASSISTANT)}


def steps(before: int, role: str) -> Iterator[tuple[int, int, bool]]:
    """Ways to place a turn of the given role: ``(cost, new role, merged)``."""
    for new in (SYSTEM, USER, ASSISTANT):
        relabel = 0 if role == ROLES[new] else RELABEL.get((role, new), UNKNOWN_ROLE)
        if new == before:
            yield relabel + MERGE, new, True
        if FILL[before, new] is not None:
            yield relabel + INSERT * len(FILL[before, new]), new, False


def ending(last: int) -> int:
    """What it costs to end after the given role."""
    return INSERT if last in (SYSTEM, USER) else 0


def ending_roles(last: int) -> tuple[int, ...]:
    return {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,)}.get(last, ())


def repair(roles: list[str], before: int, after: int) -> list[tuple[int, bool]]:
    """The cheapest ``(new role, merged)`` for each turn between two fixed roles."""
    costs, back = {before: 0}, []
    for role in roles:
        best: dict[int, tuple] = {}
        for last, cost in costs.items():
            for more, new, merged in steps(last, role):
                best[new] = min(best.get(new, (inf,)), (cost + more, last, merged))
        back.append(best)
        costs = {new: found[0] for new, found in best.items()}
    placed = []
    for best in reversed(back):
        placed.append((after, best[after][2]))
        after = best[after][1]
    return placed[::-1]


def least_costs(roles: list[str]) -> list[list[float]]:
    """The least cost of placing the turns, from each role before to each role after."""
    table = []
    for before in range(4):
        costs = {before: 0.0}
        for role in roles:
            new_costs: dict[int, float] = {}
            for last, cost in costs.items():
                for more, new, _ in steps(last, role):
                    new_costs[new] = min(new_costs.get(new, inf), cost + more)
            costs = new_costs
        table.append([costs.get(after, inf) for after in range(4)])
    return table


def chain(tables: list[list[list[float]]]) -> list[int]:
    """The roles at the cuts, from the beginning to the end, on the cheapest way through."""
    costs, back = [0.0, inf, inf, inf], []
    for table in tables:
        options = [min((costs[a] + table[a][b], a) for a in range(4)) for b in range(4)]
        costs = [cost for cost, _ in options]
        back.append([a for _, a in options])
    roles = [min(range(4), key=lambda b: costs[b] + ending(b))]
    for origins in reversed(back):
        roles.append(origins[roles[-1]])
    return roles[::-1]


def _opening(role: int) -> str:
    return f"<|{ROLES[role]}|>\n"


CLOSING = "<|end|>\n"


def render(texts: list[str], placed: list[tuple[int, bool]], before: int, final: bool) -> str:
    """The text of one part. A message left open by the part before is closed when the next begins."""
    out = []
    for text, (role, merged) in zip(texts, placed):
        # Marks inside a message must not read as turns.
        text = text.replace("<|", "< |")
        if merged:
            out.append("\n" + text)
        else:
            out.append(CLOSING if before != START else "")
            out += [_opening(r) + CLOSING for r in FILL[before, role]]
            out.append(_opening(role) + text)
        before = role
    if final:
        out += [CLOSING, *(_opening(r) + CLOSING for r in ending_roles(before))]
    return "".join(out)


COSTS = pa.schema([("conv", pa.int64()), ("part", pa.int64()), ("costs", pa.list_(pa.float64()))])
CUTS = pa.schema([("conv", pa.int64()), ("part", pa.int64()), ("before", pa.int64()), ("after", pa.int64()),
                  ("final", pa.bool_())])
RENDERED = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("n_turns", pa.int64()),
                      ("n_relabelled", pa.int64()), ("n_merged", pa.int64()), ("text", pa.string())])


def _groups(batches: Iterator[pa.RecordBatch], *key: str) -> Iterator[list[dict]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, key=itemgetter(*key)):
        yield list(group)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 256):
        yield pa.RecordBatch.from_pylist(list(some), schema=schema)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for part in _groups(batches, "conv", "part"):
            costs = least_costs([r["role"] for r in part])
            yield {"conv": part[0]["conv"], "part": part[0]["part"], "costs": sum(costs, [])}

    return _batches(rows(), COSTS)


def _fix_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for parts in _groups(batches, "conv"):
            roles = chain([[p["costs"][i:i + 4] for i in range(0, 16, 4)] for p in parts])
            for p, before, after in zip(parts, roles, roles[1:]):
                yield {**p, "before": before, "after": after, "final": p is parts[-1]}

    return _batches(rows(), CUTS)


def _render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for part in _groups(batches, "conv", "part"):
            first, roles = part[0], [r["role"] for r in part]
            before, after, final = first["before"], first["after"], first["final"]
            if before is None:  # a conversation of one part
                before, after = chain([least_costs(roles)])
                final = True
            placed = repair(roles, before, after)
            yield {"conv_id": first["conv_id"], "part": first["part"], "n_turns": len(part),
                   "n_relabelled": sum(ROLES[new] != role for role, (new, _) in zip(roles, placed)),
                   "n_merged": sum(merged for _, merged in placed),
                   "text": render([r["text"] for r in part], placed, before, final)}

    return _batches(rows(), RENDERED)


def rendered_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, part, n_turns, n_relabelled, n_merged, text`` from ``turns(conv_id, turn, role, text)``.

    A conversation of up to ``PART_TURNS`` rows has one row. A longer one has a row for each
    ``PART_TURNS`` turn numbers; its texts are to be joined in the order of ``part``. Turns with equal numbers come in the
    order of their roles and texts, those without a number last. A row that repeats another
    in all four columns is one turn delivered twice and counts once. Null texts are empty;
    null and unknown roles take whichever role fits best; rows without ``conv_id`` form one
    conversation. Other columns are ignored; an empty table gives no rows.
    """
    turn = F.col("turn").cast("long")
    conv = F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID))
    rows = turns.select(
        F.col("conv_id").cast("long"), conv.alias("conv"), turn.alias("turn"),
        F.coalesce(F.lower(F.trim("role")), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    order = [F.asc_nulls_last("turn"), "role", "text"]
    long = settled(turns.groupBy(conv.alias("conv")).count().where(F.col("count") > PART_TURNS).select("conv"))
    if long.isEmpty():
        joined = rows.withColumns({"part": F.lit(0).cast("long"), "before": F.lit(None).cast("long"),
                                   "after": F.lit(None).cast("long"), "final": F.lit(None).cast("boolean")})
    else:
        # The roles at the cuts of long conversations are fixed beforehand.
        part = F.when(F.col("long"), F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(1 << 52)))
        rows = rows.join(long.withColumn("long", F.lit(True)), "conv", "left").withColumn(
            "part", F.coalesce(part, F.lit(0)))
        costs = rows.where("long").select("conv", "part", "turn", "role", "text").repartition(
            "conv", "part").sortWithinPartitions("conv", "part", *order).select("conv", "part", "role").mapInArrow(
            _sum_up, "conv long, part long, costs array<double>")
        cuts = costs.repartition("conv").sortWithinPartitions("conv", "part").mapInArrow(
            _fix_cuts, "conv long, part long, before long, after long, final boolean")
        joined = rows.join(cuts, ["conv", "part"], "left")
    return joined.repartition("conv", "part").sortWithinPartitions("conv", "part", *order).mapInArrow(
        _render_parts, "conv_id long, part long, n_turns long, n_relabelled long, n_merged long, text string")

"""Chat formatting with minimum-cost repair of the turn order.

A legal conversation has an optional system turn, then user and assistant turns by
turns, and ends with the assistant. For every other one the cheapest repair is found by
dynamic programming over this automaton: a turn may be merged into the one
before it, given another role, or have an empty turn put before it. Only the
role just reached matters for what may follow, so a long conversation is
repaired in segments: each segment's cost between any two roles comes first, then
the best roles at the segment borders, then the turns of each segment by
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("none", "system", "user", "assistant")
LEGAL = {(0, 1), (0, 2), (1, 2), (2, 3), (3, 2)}
MERGE, RELABEL, NAME, INSERT = 1.0, 2.0, 1.0, 3.0  # cost of each change; NAME gives a role to a turn without a known one
SEGMENT = 4096
_MISSING = {(0, 3): (2,), (1, 3): (2,)}  # roles whose empty turns make a step legal


def step(before: int, role: int, after: int) -> tuple[float, str, tuple[int, ...]]:
    """Cheapest way to read a turn of ``role`` as ``after`` when the last turn is ``before``: cost, action, inserted roles."""
    label = 0.0 if role == after else NAME if role == 0 else RELABEL
    action = "keep" if role == after else "relabel"
    if (before, after) in LEGAL:
        return label, action, ()
    if before == after:
        return label + MERGE, "merge", ()
    if (before, after) in _MISSING:
        return label + INSERT, action, _MISSING[before, after]
    return np.inf, "", ()


def closing(last: int) -> tuple[int, ...]:
    """Roles of the empty turns that a conversation ending with ``last`` still needs."""
    return {1: (2, 3), 2: (3,)}.get(last, ())


_COST = np.array([[[step(s, r, q)[0] if q else np.inf for q in range(4)] for s in range(4)] for r in range(4)])


def segment_costs(roles: list[int]) -> np.ndarray:
    """Least cost of reading the turns from each role before them to each role at their end."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + _COST[role][None]).min(axis=1)
    return total


def border_roles(costs: list[np.ndarray]) -> list[int]:
    """The role reached at the start of the first segment and after each one, on the cheapest way to a legal end."""
    reached, back = np.array([0.0, np.inf, np.inf, np.inf]), []
    for cost in costs:
        ways = reached[:, None] + cost
        back.append(ways.argmin(axis=0))
        reached = ways.min(axis=0)
    path = [int(np.argmin(reached + [INSERT * len(closing(q)) for q in range(4)]))]
    for choice in reversed(back):
        path.append(int(choice[path[-1]]))
    return path[::-1]


def repair_segment(roles: list[int], enter: int, leave: int) -> list[int]:
    """The role every turn gets on the cheapest way from ``enter`` to ``leave``."""
    reached, back = np.where(np.arange(4) == enter, 0.0, np.inf), []
    for role in roles:
        ways = reached[:, None] + _COST[role]
        back.append(ways.argmin(axis=0))
        reached = ways.min(axis=0)
    path = [leave]
    for choice in reversed(back[1:]):
        path.append(int(choice[path[-1]]))
    return path[::-1]


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 header: str = "<|{role}|>\n", footer: str = "<|end|>\n", segment: int = SEGMENT) -> DataFrame:
    """Repair and render conversations, one row per turn and per inserted empty turn.

    Returns ``conversation``, ``turn``, ``step``, ``role``, ``action`` (keep,
    relabel, merge or insert) and ``rendered``. The rendered parts of a conversation, by turn (null
    first) and step, are the formatted sequence; :func:`join_chats` joins them.
    Roles compare without case and outer space; a null or other role may become any.
    Null texts are empty. Rows that repeat in all four columns are one turn, and different
    rows with one turn number follow each other by role and text. Rows with a null conversation form one.
    """
    code = F.coalesce(F.create_map(*[F.lit(x) for pair in zip(ROLES[1:], range(1, 4)) for x in pair])[F.lower(F.trim(role))], F.lit(0))
    rows = (turns.select(F.col(conversation).alias("c"), F.col(turn).cast("long").alias("t"), code.alias("r"),
                         F.coalesce(F.col(text), F.lit("")).alias("x")).distinct()
            .withColumn("s", F.coalesce(F.floor(F.col("t") / segment), F.lit(-(1 << 62)))))
    kind = turns.schema[conversation].dataType.simpleString()
    order = ["c", "s", "t", "r", "x"]

    def grouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[tuple, list[tuple]]]:
        lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns)))
        for key, group in groupby(lines, key=lambda line: line[:size]):
            yield key, list(group)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (c, s), group in grouped(batches, 2):
            cost = segment_costs([line[2] for line in group]).ravel().tolist()
            yield pa.RecordBatch.from_pylist([{"c": c, "s": s, "cost": cost}], measured)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for c, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                path = border_roles([np.array(part["cost"]).reshape(4, 4) for part in parts])
                out += [{"c": c, "s": part["s"], "enter": a, "leave": b, "last": part is parts[-1]}
                        for part, a, b in zip(parts, path[:-1], path[1:])]
            yield pa.RecordBatch.from_pylist(out, chosen)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (c, _), group in grouped(batches, 2):
            out, (enter, leave, last), before, number = [], group[0][5:], group[0][5], 0

            def add(t, role, action, body):
                nonlocal number
                opening = "\n" if action == "merge" else (footer if before else "") + header.format(role=ROLES[role])
                out.append({conversation: c, "turn": t, "step": number, "role": ROLES[role], "action": action, "rendered": opening + body})
                number += 1

            for line, after in zip(group, repair_segment([line[3] for line in group], enter, leave)):
                _, action, missing = step(before, line[3], after)
                for role in missing:
                    add(line[2], role, "insert", "")
                    before = role
                add(line[2], after, action, line[4])
                before = after
            if last:
                for role in closing(before):
                    add(group[-1][2], role, "insert", "")
                    before = role
                out[-1]["rendered"] += footer
            yield pa.RecordBatch.from_pylist(out, rendered)

    def arrow(ddl: str) -> tuple[str, pa.Schema]:
        from pyspark.sql.pandas.types import to_arrow_schema
        return ddl, to_arrow_schema(turns.sparkSession.createDataFrame([], ddl).schema)

    measured_ddl, measured = arrow(f"c {kind}, s long, cost array<double>")
    chosen_ddl, chosen = arrow(f"c {kind}, s long, enter int, leave int, last boolean")
    rendered_ddl, rendered = arrow(f"`{conversation}` {kind}, turn long, step int, role string, action string, rendered string")
    costs = rows.repartition("c", "s").sortWithinPartitions(*order).select("c", "s", "r").mapInArrow(measure, measured_ddl)
    borders = (costs.groupBy("c").agg(F.sort_array(F.collect_list(F.struct("s", "cost"))).alias("parts"))
               .mapInArrow(choose, chosen_ddl).select(F.col("c").alias("c2"), F.col("s").alias("s2"), "enter", "leave", "last"))
    joined = rows.join(borders, F.col("c").eqNullSafe(F.col("c2")) & (F.col("s") == F.col("s2")))
    return (joined.repartition("c", "s").sortWithinPartitions(*order).select("c", "s", "t", "r", "x", "enter", "leave", "last")
            .mapInArrow(render, rendered_ddl))


def join_chats(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The formatted text of every conversation, for conversations that fit one row."""
    parts = F.sort_array(F.collect_list(F.struct("turn", "step", "rendered")))
    return formatted.groupBy(conversation).agg(F.array_join(F.transform(parts, lambda p: p["rendered"]), "").alias("text"))

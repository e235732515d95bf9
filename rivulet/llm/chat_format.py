"""Render conversations as training text, after repairing the order of their roles.

Legal conversations may open with a system turn and then alternate between user and
assistant, the user first.  Where a conversation breaks this, the cheapest repair is found
by dynamic programming over its turns and the role of the last message so far.  A turn can
open a message, be merged into a message of its role, be given another role, or have an
empty message of a missing role put before it.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: The roles that may follow a role; None is the start.
LEGAL = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, INSERT = 1, 4
#: Giving a turn a role that it lacks, another one than it has, or one to or from system.
#: The last is dearest, as system turns instruct; an empty message is cheaper than either.
NAME, RELABEL, RELABEL_SYSTEM = 3, 6, 20


def relabel_price(given: str | None, role: str) -> int:
    """The price of rendering a turn under `role`."""
    if given == role:
        return 0
    if "system" in (given, role):
        return RELABEL_SYSTEM
    return RELABEL if given in ROLES else NAME


def repair(roles: list[str | None]) -> tuple[int, list[tuple[str, bool, str | None]]]:
    """The least cost, and for each turn its role, whether it merges, and a role put before.

    Of equally cheap repairs, the one that prefers earlier roles in `ROLES` is taken.
    """

    def extended(best: dict, role: str | None) -> dict:
        options: dict = {}
        for last, (cost, steps) in best.items():
            for new in ROLES:
                price, merged, before = cost + relabel_price(role, new), False, None
                if new == last:
                    price, merged = price + MERGE, True
                elif new not in LEGAL[last]:
                    before = next((r for r in LEGAL[last] if new in LEGAL[r]), None)
                    if before is None:
                        continue
                    price += INSERT
                if new not in options or price < options[new][0]:
                    options[new] = (price, (steps, (new, merged, before)))
        return options

    cost, steps = min(reduce(extended, roles, {None: (0, None)}).values(), key=lambda option: option[0])
    found = []
    while steps:
        steps, step = steps
        found.append(step)
    return cost, found[::-1]


def render(turns: list[tuple[str | None, str | None]]) -> tuple[int, int, str]:
    """Cost of the repair, number of messages, and the text of a conversation."""
    cost, steps = repair([role and role.strip().lower() for role, _ in turns])
    messages: list[tuple[str, list[str]]] = []
    for (role, merged, before), (_, text) in zip(steps, turns, strict=True):
        if before:
            messages.append((before, []))
        if not merged:
            messages.append((role, []))
        messages[-1][1].append(text or "")
    return cost, len(messages), "".join(f"<|{role}|>\n{'\n'.join(texts)}\n<|end|>\n" for role, texts in messages)


def format_conversations(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """`id, n_turns, n_messages, repair_cost, text` for each conversation.

    Turns are ordered by number (null first), then role and text; rows that repeat exactly
    count once.  Unknown and null roles are given one, null texts are empty.  A conversation
    becomes one text, so it must fit in a task's memory; conversations are never cut.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    rows = turns.groupBy(id_col).agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(_renderer(id_col), f"`{id_col}` {kind}, n_turns int, n_messages int, repair_cost int, text string")


def _renderer(id_col: str):
    def write(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                turns = [[(turn["role"], turn["text"]) for turn in row] for row in part.column(1).to_pylist()]
                costs, messages, texts = zip(*map(render, turns), strict=True)
                columns = [part.column(0), *(pa.array(c, pa.int32()) for c in (map(len, turns), messages, costs)), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "n_turns", "n_messages", "repair_cost", "text"])

    return write

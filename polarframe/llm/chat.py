"""Chat transcripts with legal turns, repaired at the least cost.

A legal conversation has at most one system turn, at its start, and then user
and assistant turns by turns, the user first. Dynamic programming over these
states finds the cheapest repair: a turn is merged into the one before it, gets
another role, or is preceded by an empty turn. Each input turn then gives one
piece of the transcript; the pieces of a conversation, in order, are its text.

Turns are sorted over the whole cluster, so a very long conversation may fill
many partitions. Each part is then summed up by its cheapest costs between any
two states, which fixes the states at its ends, and is repaired by itself.

Unknown and null roles can take any role at little cost. Null texts count as
empty. Turns with equal numbers are ordered by role and text; repeated rows are
turns of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarframe.session import materialize, read_table, run_dir

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
LAST = (USER, ASSISTANT)

MERGE, INSERT = 1, 4
# Cost of giving a turn another role, by the role it has.
RELABEL = {"system": {USER: 2, ASSISTANT: 5}, "user": {SYSTEM: 5, ASSISTANT: 3}, "assistant": {SYSTEM: 5, USER: 3}}
UNKNOWN = {SYSTEM: 2, USER: 1, ASSISTANT: 1}
NEVER = 1 << 60


def turn_steps(role: str | None) -> list[tuple[int, int, int, bool, int]]:
    """Ways to place a turn: ``(from state, to state, cost, merged, inserted role or 0)``."""
    steps = []
    costs = RELABEL.get(role, UNKNOWN)
    for state in range(4):
        for into in LAST if state else (SYSTEM, *LAST):
            cost = 0 if ROLES[into] == role else costs[into]
            if into in NEXT[state]:
                steps.append((state, into, cost, False, 0))
            elif into == state:
                steps.append((state, into, cost + MERGE, True, 0))
            for empty in NEXT[state]:
                if into in NEXT[empty]:
                    steps.append((state, into, cost + INSERT, False, empty))
        if state == SYSTEM:
            steps.append((state, state, MERGE + (0 if role == "system" else costs[SYSTEM]), True, 0))
    return steps


STEPS = {role: turn_steps(role) for role in (*RELABEL, None)}


def known_role(role: object) -> str | None:
    name = str(role).strip().lower()
    return name if name in RELABEL else None


def cheapest(roles: list[str | None], entry: int, leave: tuple[int, ...] = LAST) -> tuple[int, list[tuple]]:
    """Least total cost from ``entry`` to one of the ``leave`` states, and the step of every turn."""
    costs = [NEVER] * 4
    costs[entry] = 0
    history = []
    for role in roles:
        after, taken = [NEVER] * 4, [None] * 4
        for step in STEPS[role]:
            total = costs[step[0]] + step[2]
            if total < after[step[1]]:
                after[step[1]], taken[step[1]] = total, step
        history.append(taken)
        costs = after
    state = min(leave, key=costs.__getitem__)
    total, steps = costs[state], []
    if total >= NEVER:
        return NEVER, []
    for taken in reversed(history):
        steps.append(taken[state])
        state = taken[state][0]
    return total, steps[::-1]


def rendered(text: str | None, step: tuple[int, int, int, bool, int]) -> str:
    """The piece of transcript for one turn."""
    _, role, _, merged, empty = step
    before = f"<|{ROLES[empty]}|>\n\n" if empty else ""
    return before + ("" if merged else f"<|{ROLES[role]}|>\n") + (text or "") + "\n"


def _part_costs(part: pd.DataFrame) -> pd.DataFrame:
    """Cheapest costs of one part of a conversation, from any state to any other."""
    roles = [known_role(r) for r in part.sort_values("seq")["role"]]
    costs = [cheapest(roles, a, (b,))[0] for a in range(4) for b in range(4)]
    return pd.DataFrame({"conv_id": part["conv_id"].iloc[:1], "part": part["part"].iloc[:1], "costs": [costs]})


def _part_ends(parts: pd.DataFrame) -> pd.DataFrame:
    """States in which each part of one conversation begins and ends."""
    parts = parts.sort_values("part", ignore_index=True)
    best, came = {START: 0}, []
    for costs in parts["costs"]:
        ways = {b: min((total + costs[4 * a + b], a) for a, total in best.items()) for b in range(4)}
        came.append({b: a for b, (_, a) in ways.items()})
        best = {b: total for b, (total, _) in ways.items() if total < NEVER}
    state, ends = min((s for s in LAST if s in best), key=best.__getitem__), []
    for back in reversed(came):
        ends.append((back[state], state))
        state = back[state]
    entry, leave = zip(*ends[::-1], strict=True)
    return parts[["conv_id", "part"]].assign(entry=entry, leave=leave)


def _repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repair conversations, or parts of them, that arrive in order."""

    def finish(rows: list[tuple]) -> pd.DataFrame:
        entry, leave = rows[0][6], rows[0][7]
        fixed = pd.notna(entry)
        roles = [known_role(r[3]) for r in rows]
        _, steps = cheapest(roles, int(entry) if fixed else START, (int(leave),) if fixed else LAST)
        return [
            (row[0], row[1], row[2], ROLES[step[1]], step[3], ROLES[step[1]] != role, ROLES[step[4]] or None, rendered(row[4], step))
            for row, role, step in zip(rows, roles, steps, strict=True)
        ]

    names = ["conv_id", "seq", "turn", "role", "merged", "relabelled", "inserted", "rendered"]
    held: list[tuple] = []
    for frame in frames:
        done = []
        values = [frame[c].astype(object).where(frame[c].notna(), None) for c in ("conv_id", "seq", "turn", "role", "text", "part", "entry", "leave")]
        for _, group in groupby(zip(*values, strict=True), key=lambda r: (r[0], r[5])):
            rows = list(group)
            if held and (held[0][0], held[0][5]) != (rows[0][0], rows[0][5]):
                done += finish(held)
                held = []
            held += rows
        if done:
            yield pd.DataFrame(done, columns=names)
    if held:
        yield pd.DataFrame(finish(held), columns=names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn, with its ``role`` after the repair, what was done and its piece of transcript.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``seq`` orders
    the rows of a conversation.
    """
    order = ["conv_id", "turn", "role", "text"]
    folder = run_dir(turns.sparkSession, "chat")
    ranged = turns.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("seq", F.monotonically_increasing_id()), f"{folder}/sorted")
    # The upper bits of the row number tell the partition.
    rows = ranged.withColumn("part", F.shiftright("seq", 33))
    long = rows.groupBy("conv_id").agg(F.min("part").alias("a"), F.max("part").alias("b")).filter("a < b")
    long = long.select(F.col("conv_id").alias("_conv"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    parts = rows.join(long, F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi").select("conv_id", "part", "seq", "role")
    costs = parts.groupBy("conv_id", "part").applyInPandas(_part_costs, f"conv_id {kind}, part long, costs array<long>")
    ends = costs.groupBy("conv_id").applyInPandas(_part_ends, f"conv_id {kind}, part long, entry int, leave int")
    ends = ends.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), "entry", "leave")
    known = rows.join(ends, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")), "left")
    grouped = known.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "seq")
    turn = rows.schema["turn"].dataType.simpleString()
    return grouped.select("conv_id", "seq", "turn", "role", "text", "part", "entry", "leave").mapInPandas(
        _repair,
        f"conv_id {kind}, seq long, turn {turn}, role string, merged boolean, relabelled boolean, inserted string, rendered string",
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored conversation as a legal transcript, one row per turn."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))

"""Repair the roles of conversations at least cost and render them for training.

A legal conversation is an optional system turn, then user and assistant in
turn, ending with the assistant. Dynamic programming over that automaton picks
for each turn the cheapest of: keep it, merge it into the turn before, change
its role, or put an empty turn before it.

The cost of a stretch of turns is a small table (state before, state after),
and tables of neighbouring stretches combine. So a conversation of any length
is repaired in stretches of bounded size that different tasks work on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posy.sources.store import cut_lineage

#: States: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: Roles that may follow each state.
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: What repairs cost.
MERGE, INSERT, RELABEL = 1.0, 1.5, 2.0
#: Turn numbers in one stretch.
STRETCH_TURNS = 1000
END = "<|end|>\n"
#: Ways to place a turn: (state before, role given, cost, role of an empty turn put before it, merged).
MOVES = (
    [(s, s, MERGE, "", True) for s in (SYSTEM, USER, ASSISTANT)]
    + [(s, role, 0.0, "", False) for s in FOLLOWS for role in FOLLOWS[s]]
    + [(s, role, INSERT, ROLES[empty], False) for s in FOLLOWS for empty in FOLLOWS[s] for role in FOLLOWS[empty]]
)
#: Empty turns that close a conversation in each state.
CLOSING = {START: (), SYSTEM: ("user", "assistant"), USER: ("assistant",), ASSISTANT: ()}


def _walk(best: np.ndarray, roles: list[str | None]) -> tuple[np.ndarray, list[list[tuple | None]]]:
    """Least costs of the states after ``roles``, and the last move to each state after each turn."""
    back = []
    for role in roles:
        new, how = np.full(4, np.inf), [None] * 4
        for move in MOVES:
            cost = best[move[0]] + move[2] + RELABEL * (ROLES[move[1]] != role)
            if cost < new[move[1]]:
                new[move[1]], how[move[1]] = cost, move
        best = new
        back.append(how)
    return best, back


def _from(state: int) -> np.ndarray:
    return np.where(np.arange(4) == state, 0.0, np.inf)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _costs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Least cost of a stretch of roles from each state to each state."""
    for batch in batches:
        tables = [np.concatenate([_walk(_from(s), roles)[0] for s in range(4)]).tolist() for roles in batch.to_pylist()]
        yield pa.array(tables, pa.list_(pa.float64()))


@F.arrow_udf(T.ArrayType(T.StructType().add("enter", "integer").add("leave", "integer")))
def _ends(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The states around each stretch on the cheapest way through a conversation."""
    for batch in batches:
        out = []
        for tables in batch.to_pylist():
            best, back = _from(START), []
            for table in tables:
                ways = best[:, None] + np.array(table).reshape(4, 4)
                back.append(ways.argmin(axis=0))
                best = ways.min(axis=0)
            state, path = int(np.argmin([best[s] + INSERT * len(CLOSING[s]) for s in range(4)])), []
            for choice in reversed(back):
                path.append({"enter": int(choice[state]), "leave": state})
                state = int(choice[state])
            out.append(path[::-1])
        yield pa.array(out, pa.list_(pa.struct({"enter": pa.int32(), "leave": pa.int32()})))


@F.arrow_udf(T.ArrayType(T.StructType().add("role", "string").add("inserted", "string").add("merged", "boolean")))
def _repairs(roles: pa.Array, enter: pa.Array, leave: pa.Array) -> pa.Array:
    """What to do with each turn of a stretch between two given states."""
    out = []
    for own, first, state in zip(roles.to_pylist(), enter.to_pylist(), leave.to_pylist(), strict=True):
        path = []
        for how in reversed(_walk(_from(first), own)[1]):
            before, given, _, empty, merged = how[state]
            path.append({"role": ROLES[given], "inserted": empty, "merged": merged})
            state = before
        out.append(path[::-1])
    kind = pa.struct({"role": pa.string(), "inserted": pa.string(), "merged": pa.bool_()})
    return pa.array(out, pa.list_(kind))


def _empty_turn(role: str) -> str:
    return f"<|{role}|>\n{END}"


def format_conversations(
    turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """(conv_id, place, turn, old_role, role, merged, inserted, rendered) for every row of ``turns``.

    Joined in order of ``place`` (turn number range, position in it), the
    ``rendered`` pieces of a conversation are its training text: for each turn
    ``<|role|>``, a newline, the text, ``<|end|>`` and a newline. A merged
    turn continues the one before it after a newline. ``inserted`` is the role
    of an empty turn put before this one. A conversation that ends with the
    user or the system gets empty turns at its end.

    A merge costs 1, an empty turn 1.5 and a changed role 2; a null or unknown
    role must be changed. A null text is empty. Turns without a number come
    first; equal numbers go by role and text. Rows without a conversation id
    form one conversation.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.coalesce(F.concat(F.lit("="), F.col(conv_id).cast("string")), F.lit("")).alias("key"),
        F.coalesce(F.floor(F.col(turn) / STRETCH_TURNS), F.lit(-(1 << 62))).alias("stretch"),
        F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")).alias("t"),
    )
    stretches = cut_lineage(rows.groupBy("conv_id", "key", "stretch").agg(F.array_sort(F.collect_list("t")).alias("turns")))
    costs = stretches.select("key", "stretch", _costs(F.col("turns.role")).alias("costs"))
    whole = costs.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("stretch", "costs"))).alias("s"))
    ends = whole.select(
        "key", F.element_at("s.stretch", 1).alias("first"), F.element_at("s.stretch", -1).alias("last"),
        F.explode(F.arrays_zip(F.col("s.stretch").alias("stretch"), _ends(F.col("s.costs")).alias("ends"))).alias("e"),
    ).select("key", "first", "last", F.col("e.stretch").alias("stretch"), F.col("e.ends").alias("ends"))
    done = (
        stretches.join(ends, ["key", "stretch"])
        .withColumn("repairs", _repairs(F.col("turns.role"), F.col("ends.enter"), F.col("ends.leave")))
        .select("*", F.posexplode(F.arrays_zip("turns", "repairs")).alias("at", "r"))
    )
    fix, own = F.col("r.repairs"), F.col("r.turns")
    opens = (F.col("at") == 0) & (F.col("stretch") == F.col("first"))
    closes = (F.col("at") == F.size("turns") - 1) & (F.col("stretch") == F.col("last"))
    empty = F.when(fix["inserted"] == "", "").otherwise(F.concat(F.lit("<|"), fix["inserted"], F.lit("|>\n" + END)))
    ending = F.lit(END)
    for state, closing in CLOSING.items():
        if closing:
            ending = F.when(F.col("ends.leave") == state, END + "".join(map(_empty_turn, closing))).otherwise(ending)
    start = F.concat(F.when(opens, "").otherwise(END), empty, F.lit("<|"), fix["role"], F.lit("|>\n"))
    return done.select(
        "conv_id", F.struct("stretch", "at").alias("place"), own["turn"].alias("turn"), own["role"].alias("old_role"),
        fix["role"].alias("role"), fix["merged"].alias("merged"), F.nullif(fix["inserted"], F.lit("")).alias("inserted"),
        F.concat(F.when(fix["merged"], "\n").otherwise(start), own["text"], F.when(closes, ending).otherwise("")).alias("rendered"),
    )

"""Repair the structure of conversations: drop blank and repeated turns and put the others in a legal order.

A legal conversation is empty, or an optional system turn and then user and
assistant in turn, ending with the assistant. Each turn is kept (K), given
another role (R) or deleted (D), and empty turns are inserted (I), at least
total cost.

Costs of getting from one role to another over a row add up and the least
counts, so rows act as matrices of the min-plus algebra. Equal rows in a
run are passed at once by powers of their matrix. A long conversation is cut into
stretches that different tasks work on; only a small table per stretch is
brought together to join them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posy.sources.store import cut_lineage

#: States of a conversation: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = (None, "system", "user", "assistant")
#: The state after an inserted turn or one with a new role.
NEXT = (USER, USER, ASSISTANT, USER)
#: Faults of a turn. The first two force its deletion.
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: What edits cost, and what a truncated turn costs that stays.
DELETE, INSERT, REROLE, STAYS_TRUNCATED = 3, 2, 2, 1
#: Cost of closing a conversation from each state.
CLOSE = (0, 2 * INSERT, INSERT, 0)
#: Bits of a row's number within its stretch.
STRETCH_BITS = 12
WHITE_SPACE = " \t\n\x0b\x0c\r"


# A symbol is 4 * fault + role: fault 0 for none, 1 for truncated, 2 for a turn to delete; role 0 for any unknown one.


def _edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, state after it) for a row, in order of the edit's letter."""
    fault, role = divmod(symbol, 4)
    edits = [("D", DELETE, state)]
    if fault < 2:
        if role and (role == NEXT[state] or (role, state) == (SYSTEM, START)):
            edits.append(("K", fault * STAYS_TRUNCATED, role))
        edits.append(("R", REROLE + fault * STAYS_TRUNCATED, NEXT[state]))
    return edits


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two matrices, or of a matrix and a vector, in the min-plus algebra."""
    return (a[:, :, None] + b[None]).min(axis=1) if b.ndim == 2 else (a + b).min(axis=1)


@cache
def _power(symbol: int, k: int) -> np.ndarray:
    """Least cost from each state to each state over 2**k rows of a symbol, with what is inserted before each."""
    if k:
        return _times(_power(symbol, k - 1), _power(symbol, k - 1))
    insert = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    row = np.full((4, 4), np.inf)
    for state in range(4):
        insert[state, NEXT[state]] = INSERT
        for _, cost, after in _edits(symbol, state):
            row[state, after] = min(row[state, after], cost)
    return _times(_times(insert, insert), row)


@lru_cache(1 << 16)
def _advance(symbol: int, length: int, after: tuple) -> tuple:
    """Least cost to the end from each state before a run of equal rows, given the costs ``after`` it."""
    costs = np.array(after)
    for k in range(length.bit_length()):
        if length >> k & 1:
            costs = _times(_power(symbol, k), costs)
    return tuple(costs.tolist())


def _level(costs: tuple) -> tuple:
    """Costs less their least, so that equal choices meet equal costs."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(1 << 12)
def _unroll(symbol: int, length: int, state: int, after: tuple) -> tuple[str, int]:
    """(edits, last state) of the cheapest way over a run; of equally cheap ones the first by the alphabet."""
    if length > 1:
        half = 1 << (length - 1).bit_length() - 1
        first, state = _unroll(symbol, half, state, _level(_advance(symbol, length - half, after)))
        second, state = _unroll(symbol, length - half, state, after)
        return first + second, state
    to_go, made = _advance(symbol, 1, after), ""
    while True:
        fits = {edit: to for edit, cost, to in _edits(symbol, state) if cost + after[to] == to_go[state]}
        if INSERT + to_go[NEXT[state]] == to_go[state]:
            fits["I"] = NEXT[state]
        edit = min(fits)
        made, state = made + edit, fits[edit]
        if edit != "I":
            return made, state


def _runs(symbols: list[int]) -> list[tuple[int, int]]:
    """(symbol, length) of the runs of equal symbols."""
    s = np.array(symbols)
    at = np.flatnonzero(np.append(True, s[1:] != s[:-1]))
    return list(zip(s[at].tolist(), np.diff(np.append(at, len(s))).tolist(), strict=True))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _stretch_costs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Least cost from each state before a stretch (rows of the table) to each state after it."""
    for batch in batches:
        out = []
        for symbols in batch.to_pylist():
            runs, ends = _runs(symbols), []
            for state in range(4):
                costs, paid = tuple(0.0 if s == state else np.inf for s in range(4)), 0.0
                for symbol, length in reversed(runs):
                    costs = _advance(symbol, length, costs)
                    paid += min(costs)
                    costs = _level(costs)
                ends.append([c + paid for c in costs])
            out.append(np.array(ends).T.ravel().tolist())
        yield pa.array(out, pa.list_(pa.float64()))


@F.arrow_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def _costs_after(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For the stretches of a conversation: the cost to the end from each state after the stretch."""
    for batch in batches:
        out = []
        for tables in batch.to_pylist():
            after = [_level(CLOSE)]
            for table in reversed(tables[1:]):
                after.append(_level(tuple(_times(np.array(table).reshape(4, 4), np.array(after[-1], float)).tolist())))
            out.append(after[::-1])
        yield pa.array(out, pa.list_(pa.list_(pa.float64())))


@F.arrow_udf(T.ArrayType(T.StructType().add("edits", "string").add("leave", "integer")))
def _ways(symbols: pa.Array, after: pa.Array) -> pa.Array:
    """The cheapest way over a stretch from each state."""
    out = []
    for own, end in zip(symbols.to_pylist(), after.to_pylist(), strict=True):
        behind = [tuple(end)]
        runs = _runs(own)
        for symbol, length in reversed(runs[1:]):
            behind.append(_level(_advance(symbol, length, behind[-1])))
        ways = []
        for state in range(4):
            edits = []
            for (symbol, length), costs in zip(runs, reversed(behind), strict=True):
                made, state = _unroll(symbol, length, state, costs)
                edits.append(made)
            ways.append({"edits": "".join(edits), "leave": state})
        out.append(ways)
    return pa.array(out, pa.list_(pa.struct({"edits": pa.string(), "leave": pa.int32()})))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _entered(leaves: pa.Array) -> pa.Array:
    """The state before each stretch of a conversation, and the one at its end."""
    out = []
    for stretches in leaves.to_pylist():
        states = [START]
        for leave in stretches:
            states.append(leave[states[-1]])
        out.append(states)
    return pa.array(out, pa.list_(pa.int32()))


@F.arrow_udf(T.ArrayType(T.StructType().add("edit", "string").add("role", "string").add("row", "integer")))
def _steps(edits: pa.Array, enter: pa.Array, symbols: pa.Array) -> pa.Array:
    """Each edit with the role that it gives and the number of its row; inserted turns have no row."""
    out = []
    for made, state, own in zip(edits.to_pylist(), enter.to_pylist(), symbols.to_pylist(), strict=True):
        steps, row = [], 0
        for edit in made:
            if edit != "D":
                state = SYSTEM if edit == "K" and own[row] % 4 == SYSTEM else NEXT[state]
            steps.append({"edit": edit, "role": None if edit == "D" else ROLES[state], "row": None if edit == "I" else row})
            row += edit != "I"
        out.append(steps)
    return pa.array(out, pa.list_(pa.struct({"edit": pa.string(), "role": pa.string(), "row": pa.int32()})))


def _in_order(rows: DataFrame) -> DataFrame:
    """Turns without their texts, numbered in order by ``place``; equal ones that repeat are one row with ``times``."""
    kinds = ["key", "conv_id", "turn", "old_role", "digest", "blank", "truncated"]
    copies = rows.groupBy(*kinds).agg(F.count(F.lit(1)).alias("n"))
    first = copies.groupBy("key", "old_role", "digest").agg(F.min(F.struct("turn"))["turn"].alias("turn"), F.lit(True).alias("is_first"))
    a, b = copies.alias("a"), first.alias("b")
    same = F.lit(True)
    for name in ("key", "old_role", "digest", "turn"):
        same &= F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
    kind = lambda fault, times: F.struct(F.lit(fault).cast("string").alias("fault"), times.cast("long").alias("times"))
    own = F.struct(F.when(F.col("truncated"), TRUNCATED).alias("fault"), F.lit(1).cast("long").alias("times"))
    kinds_of_copies = (
        F.when(F.col("blank"), F.array(kind(BLANK, F.col("n"))))
        .when(F.col("is_first").isNull(), F.array(kind(DUPLICATE, F.col("n"))))
        .when(F.col("n") == 1, F.array(own)).otherwise(F.array(own, kind(DUPLICATE, F.col("n") - 1)))
    )
    role = F.substring("old_role", 1, 1)
    symbol = F.when(F.col("fault").isin(BLANK, DUPLICATE), 8).when(F.col("fault") == TRUNCATED, 4).otherwise(0) + F.when(
        role == "s", SYSTEM).when(role == "u", USER).when(role == "a", ASSISTANT).otherwise(0)
    order = ["key", "turn", "old_role", "digest", "times"]
    return cut_lineage(
        a.join(b, same, "left").select("a.*", F.explode(kinds_of_copies).alias("f")).select("*", "f.*")
        .select("key", "conv_id", "turn", "old_role", "digest", "fault", "times", symbol.alias("symbol"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
    )


def structure_edits(
    turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The edits that repair each conversation, in order of ``place``.

    One row per edit: (conv_id, place, edit, cost, times, turn, old_role, fault,
    role, text). ``edit`` is K, R, D or I; ``role`` and ``text`` are those of the
    repaired turn, null for a deleted one. Rows without D, in order, are the
    repaired conversation.

    Turns go by number, those without one first; equal numbers go by role,
    then in a fixed order. A turn is ``blank`` without a character other than
    ASCII white space, else ``duplicate`` when an earlier one has the same role
    and text, else ``truncated`` when it does not end with one of ``.!?``.
    Blank and duplicate turns are deleted (3). Keeping costs nothing, another
    role 2, an empty turn 2, and a truncated turn that stays 1. Of equally cheap
    repairs the one whose letters come first by the alphabet is taken.

    Roles count by their first letter. A null role or text is empty. Copies of
    a deleted turn that share its number are one row, ``times`` their number.
    Rows without a conversation id form one conversation.
    """
    own_text = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.rtrim(own_text, F.lit(WHITE_SPACE))
    rows = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col(conv_id).cast("string")), F.lit("")).alias("key"),
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("old_role"),
        F.unhex(F.sha2(own_text, 256)).alias("digest"), own_text.alias("text"),
        (trimmed == "").alias("blank"), (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("truncated"),
    )
    placed = _in_order(rows.drop("text"))
    stretches = cut_lineage(
        placed.groupBy("key", "conv_id", F.shiftright("place", STRETCH_BITS).alias("stretch"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "symbol", "turn", "old_role", "digest", "fault", "times"))).alias("rows"))
    )
    costs = stretches.select("key", "stretch", _stretch_costs(F.col("rows.symbol")).alias("costs"))
    whole = costs.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("stretch", "costs"))).alias("s"))
    after = whole.select("key", F.explode(F.arrays_zip(F.col("s.stretch").alias("stretch"), _costs_after(F.col("s.costs")).alias("after"))).alias("e"))
    ways = cut_lineage(
        stretches.join(after.select("key", "e.*"), ["key", "stretch"])
        .withColumn("ways", _ways(F.col("rows.symbol"), F.col("after"))).drop("after")
    )
    leaves = ways.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("stretch", F.col("ways.leave").alias("leave")))).alias("s"))
    entered = leaves.select("key", F.col("s.stretch").alias("stretch"), _entered(F.col("s.leave")).alias("states")).select(
        "key", F.posexplode("stretch").alias("at", "stretch"), "states", F.size("stretch").alias("n")
    ).select(
        "key", "stretch", F.col("states")[F.col("at")].alias("enter"),
        F.when(F.col("at") == F.col("n") - 1, F.col("states")[F.col("n")]).alias("end"),
    )
    closing = F.when(F.col("end") == SYSTEM, "II").when(F.col("end") == USER, "I").otherwise("")
    made = F.concat(F.col("ways")[F.col("enter")]["edits"], closing)
    edits = cut_lineage(
        ways.join(entered, ["key", "stretch"])
        .select("key", "conv_id", "stretch", "rows", F.posexplode(_steps(made, F.col("enter"), F.col("rows.symbol"))).alias("at", "step"))
        .select("*", F.get("rows", F.col("step.row")).alias("own"))
        .select(
            "key", "conv_id", F.struct("stretch", "at").alias("place"), "step.edit", "own.turn", "own.old_role", "own.fault",
            F.coalesce("own.times", F.lit(1)).alias("times"), "own.digest",
            F.when(F.col("step.edit") == "K", F.col("own.old_role")).otherwise(F.col("step.role")).alias("role"),
        )
        .withColumn("cost", F.when(F.col("edit") == "D", DELETE * F.col("times")).when(F.col("edit") == "I", INSERT).otherwise(
            F.when(F.col("edit") == "R", REROLE).otherwise(0) + F.when(F.col("fault") == TRUNCATED, STAYS_TRUNCATED).otherwise(0)))
    )
    texts = rows.dropDuplicates(["key", "old_role", "digest"]).select("key", "old_role", "digest", "text")
    stay = F.col("edit").isin("K", "R")
    with_text = edits.filter(stay).join(texts, ["key", "old_role", "digest"])
    without = edits.filter(~stay).withColumn("text", F.when(F.col("edit") == "I", ""))
    return with_text.unionByName(without).select(
        "conv_id", "place", "edit", "cost", "times", "turn", "old_role", "fault", "role", "text"
    )


REPORT = {
    "gaps": pa.int64(), BLANK: pa.int64(), DUPLICATE: pa.int64(), TRUNCATED: pa.int64(), "illegal": pa.int64(),
    "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string(),
}


class _Summary:
    """Counts and digest of one conversation, fed edit by edit."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal = self.cost = self.turns = 0
        self.first = self.turn = self.role = None
        self.audit, self.digest, self.lines = [], hashlib.sha256(), 0

    def add(self, edit, cost, times, turn, old_role, fault, role, text) -> None:
        self.audit.append(edit * times)
        self.cost += cost
        if fault:
            self.faults[fault] += times
        if edit != "I":
            initial = old_role[:1]
            self.illegal += times - 1 + (self.role is not None and self.role + initial not in ("su", "ua", "au"))
            self.role = initial
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
        if edit != "D":
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from edits in order."""
    key, now = None, None
    for batch in batches:
        keys, rows = [], []
        columns = [batch[name].to_pylist() for name in batch.schema.names]
        for own, _, *edit in zip(*columns, strict=True):
            if own != key:
                if now is not None:
                    keys.append(key)
                    rows.append(now.row())
                key, now = own, _Summary()
            now.add(*edit)
        yield _report_batch(keys, rows)
    if now is not None:
        yield _report_batch([key], [now.row()])


def _report_batch(keys: list[str], rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(REPORT)
    return pa.RecordBatch.from_pydict(
        {"key": pa.array(keys, pa.string())} | {name: pa.array(c, kind) for (name, kind), c in zip(REPORT.items(), columns, strict=True)}
    )


def repair_report(turns: DataFrame, conversations: DataFrame, **columns: str) -> DataFrame:
    """Per conversation id of ``conversations``: faults found in ``turns``, and the repair by :func:`structure_edits`.

    (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256). ``gaps`` counts missing turn numbers between the first and
    the last, ``illegal`` adjacent turns whose roles may not follow each other,
    both before the repair. ``audit`` joins the edits' letters. The digest is
    that of the repaired ``role:text`` lines. A conversation without turns has
    zeros, no audit and the digest of an empty text.

    The edits of a conversation stream through one task in order, since SHA-256
    can't be split; the task holds only the counts and the audit.
    """
    edits = structure_edits(turns, **columns)
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("key")
    ordered = edits.select(key, "place", "edit", "cost", "times", "turn", "old_role", "fault", "role", "text")
    names = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in REPORT.items())
    found = ordered.repartition("key").sortWithinPartitions("key", "place").mapInArrow(_summaries, f"key string, {names}")
    ids = conversations.select(F.col(columns.get("conv_id", "conv_id")).alias("conv_id")).distinct().select("conv_id", key)
    none = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, "key", "left").select(
        "conv_id", *(F.coalesce(name, F.lit(none.get(name, 0))).alias(name) for name in REPORT)
    )

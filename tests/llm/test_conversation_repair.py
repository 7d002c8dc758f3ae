"""Repairs of conversations against a search over all repairs, on made-up turns."""

import hashlib
import random
import re
from functools import cache

from posy.llm import conversation_repair as cr

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


@cache
def cheapest(last, rows):
    """(cost, letters, roles) of the best repair of what is left, trying every edit at every place."""
    ways = [] if last in "su" and last else [(0, "", "")] if not rows else []
    if len(rows) < 9:  # more than two inserts in a row never pay
        for n in (1, 2):
            roles, at = "", last
            for _ in range(n):
                at = NEXT[at]
                roles += at
            if rows:
                ways += [(2 * n + c, "I" * n + e, roles + r) for c, e, r in take(at, rows)]
            elif at == "a":
                ways.append((2 * n, "I" * n, roles))
    if rows:
        ways += take(last, rows)
    return min(ways)


@cache
def take(last, rows):
    (role, fault), rest = rows[0], rows[1:]
    made = [("D", 3, last, "")]
    if fault not in ("blank", "duplicate"):
        extra = int(fault == "truncated")
        if role == NEXT[last] or (role == "s" and not last):
            made.append(("K", extra, role, role))
        made.append(("R", 2 + extra, NEXT[last], NEXT[last]))
    out = []
    for edit, cost, at, given in made:
        c, e, r = cheapest(at, rest)
        out.append((cost + c, edit + e, given + r))
    return out


def expected(rows):
    """Report of one conversation, turn by turn."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in rows:
        last = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    cost, audit, given = cheapest("", tuple((role[:1], fault) for (_, role, _), fault in zip(rows, faults, strict=True)))
    assert re.fullmatch("(s?(ua)+)?", given)
    lines, left, roles = [], list(rows), list(given)
    full = {"s": "system", "u": "user", "a": "assistant"}
    for edit in audit:
        own = None if edit == "I" else left.pop(0)
        if edit != "D":
            role = full[roles.pop(0)]
            lines.append(f"{role}:{own[2] if own else ''}")
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_report_matches_a_search_over_all_repairs(spark, monkeypatch):
    monkeypatch.setattr(cr, "STRETCH_BITS", 1)  # long conversations are cut into many stretches
    rng = random.Random(5)
    texts = ["Yes.", "No!", "So what", "", " \t", "Well?\n", "and then"]
    made_up = {
        i: [
            (rng.choice([None, *range(9)]), rng.choices(["user", "assistant", "system", "tool"], (5, 5, 1, 1))[0], rng.choice(texts))
            for _ in range(rng.randint(1, 8))
        ]
        for i in range(150)
    }
    made_up[500] = [(3, "user", "Same.")] * 5 + [(4, "user", "and then")] * 3
    rows = [(i, *row, "x") for i, turns in made_up.items() for row in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    ids = spark.createDataFrame([(i,) for i in [*made_up, 900, 900]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in cr.repair_report(turns, ids).collect()}
    assert got.pop(900) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {i: expected(rows) for i, rows in made_up.items()}


def test_runs_of_any_length(spark):
    rows = [(None, t, "user", f"Turn {t}.") for t in range(10_000)] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = cr.structure_edits(turns)
    kept = [(r.role, r.text) for r in edits.orderBy("place").collect() if r.edit != "D"]
    assert [role for role, _ in kept] == ["user", "assistant"] * (len(kept) // 2)
    assert edits.agg({"cost": "sum"}).first()[0] == 3 + 2 * 5_000
    assert [text for _, text in kept if text] == [f"Turn {t}." for t in range(10_000)]
    assert cr.structure_edits(turns.limit(0)).count() == 0
    assert cr.repair_report(turns.limit(0), turns.limit(0)).count() == 0

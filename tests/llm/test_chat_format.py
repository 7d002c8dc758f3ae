"""Role repair against a search over all repairs, on made-up conversations."""

import random
from functools import cache

from posy.llm import chat_format as cf


@cache
def least_cost(state, roles):
    """Cheapest repair of what is left, trying every choice at every turn."""
    after = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    if not roles:
        return {"": 0, "system": 3, "user": 1.5, "assistant": 0}[state]
    ways = []
    for role in ("system", "user", "assistant"):
        change = 2 * (role != roles[0])
        if role == state:
            ways.append(1 + change + least_cost(role, roles[1:]))
        if role in after[state]:
            ways.append(change + least_cost(role, roles[1:]))
        ways += [1.5 + change + least_cost(role, roles[1:]) for empty in after[state] if role in after[empty]]
    return min(ways)


def test_repair(spark, monkeypatch):
    monkeypatch.setattr(cf, "STRETCH_TURNS", 3)
    rng = random.Random(2)
    kinds = ["user", "assistant", "system", None, "tool"]
    made_up = {i: [rng.choices(kinds, (5, 5, 1, 1, 1))[0] for _ in range(rng.randint(1, 9))] for i in range(120)}
    rows = [(i, k, role, f"t{k}", "x") for i, roles in made_up.items() for k, role in enumerate(roles)]
    rows += [(None, None, "user", None, "x"), (None, 2, "assistant", "b", "x")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rendered string")
    out = {}
    for r in sorted(cf.format_conversations(turns).collect(), key=lambda r: r.place):
        out.setdefault(r.conv_id, []).append(r)
    assert "".join(r.rendered for r in out.pop(None)) == "<|user|>\n<|end|>\n<|assistant|>\nb<|end|>\n"
    for i, roles in made_up.items():
        text = "".join(r.rendered for r in out[i])
        parts = [p.split("|>\n", 1) for p in text.removeprefix("<|").removesuffix("<|end|>\n").split("<|end|>\n<|")]
        order = [p[0] for p in parts]
        assert order == (["system"] if order[0] == "system" else []) + ["user", "assistant"] * (len(order) // 2)
        assert "\n".join(p[1] for p in parts if p[1]) == "\n".join(f"t{k}" for k in range(len(roles)))
        cost = sum(r.merged + 2 * (r.role != r.old_role) for r in out[i]) + 1.5 * sum(not p[1] for p in parts)
        assert cost == least_cost("", tuple(roles))
    assert cf.format_conversations(turns.limit(0)).count() == 0

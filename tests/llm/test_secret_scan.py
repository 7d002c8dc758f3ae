"""Secret findings on made-up texts; all credentials here are random and belong to nobody."""

import random

from posy.llm.secret_scan import _features, dictionary, find_candidates, fit_secret_model


def test_candidates(spark):
    rows = [(1, 'x token = "abcdef0123456789" y', "a"), (2, None, "a"), (3, "", None), (4, "0123456789abcdef", None), (5, "é" * 40, "b"), (6, "w " * 9000 + "A" * 5000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {(r.doc_id, r.at, len(r.value), r.path, r.before_2, r.before_1, r.after_1) for r in find_candidates(docs).collect()}
    assert got == {(1, 3, 16, "a", "token", "=", "y"), (4, 0, 16, "", "", "", ""), (6, 9000, 5000, "b", "w", "w", "")}
    assert find_candidates(docs.limit(0)).count() == 0


def test_every_run_of_a_word_is_a_finding(spark):
    a, b, c = "0123456789abcdef", "f" * 20, "A1" * 9  # made up
    texts = [f"see https://api.example.com/v1/accounts/list?token={b} now", f'{{"id":"{a}","password":"{b}"}}', f"x {a},{b};{c} y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'a' AS source")
    got = sorted(tuple(r) for r in find_candidates(docs).drop("path").collect())
    assert got == [
        (0, 1, 0, "com/v1/accounts/list", "see", "https://api.example.", "?"),
        (0, 1, 1, f"token={b}", "com/v1/accounts/list", "?", "now"),
        (1, 0, 0, a, "", '{"id":"', '","password":"'),
        (1, 0, 1, b, a, '","password":"', ""),
        (2, 1, 0, a, "", "x", ","),
        (2, 1, 1, b, a, ",", ";"),
        (2, 1, 2, c, b, ";", "y"),
    ]


def test_held_out_findings(spark):
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("0123456789abcdefghijkmnpqrstuvwxyzABCDEFGH", k=rng.randint(20, 40)))
    word = lambda: "".join(rng.choices(["tion", "able", "ment", "con", "inter", "the"], k=6))
    made_up = []
    for i in range(1200):
        kind = i % 4
        value = word() if kind == 1 else "your-secret-key-goes-here" if kind == 2 else key()
        before = ("commit", "id") if kind == 3 else ("key", "=")
        made_up.append((i, 0, value, "a.py", *before, "the", int(kind == 0)))
    findings = spark.createDataFrame(made_up, "doc_id long, at long, value string, path string, before_2 string, before_1 string, after_1 string, label int")
    words = spark.createDataFrame([("your",), ("secret",), ("key",), ("goes",), ("here",)], "word string")
    out = fit_secret_model(findings.filter("doc_id < 800"), words).score(findings.filter("doc_id >= 800")).collect()
    assert len(out) == 400
    assert sum((r.secret >= 0.5) == bool(r.label) for r in out) >= 396


def test_share_of_dictionary_words(spark):
    texts = ["The river, a Key (stone). x_river2 re", None, "", "bridge"]
    words = dictionary(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r.word for r in words.collect()} == {"the", "river", "key", "stone", "bridge"}
    values = {"riverKeyStone-xyz": 13 / 17, "KEY_river_river_1": 13 / 17, "0123456789abcdef": 0.0}
    rows = [(v, "", "", "") for v in values] * 2
    got = _features(spark.createDataFrame(rows, "value string, before_2 string, before_1 string, after_1 string"), words).collect()
    assert len(got) == 6 and {r.value: round(r.coverage, 9) for r in got} == {v: round(c, 9) for v, c in values.items()}

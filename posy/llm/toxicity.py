"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: capitals, letters of other scripts that look Latin,
and digits and signs that stand for letters become plain small letters. The
lexicon holds beginnings of folded words that are far more frequent in toxic
documents than in others. An Aho-Corasick automaton finds them all in one
pass, and a logistic model turns their weight, in total and by length, into a
probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each label that are used to fit, about, drawn by a hash of their ids.
FIT_DOCUMENTS = 5_000
#: Lengths of the word beginnings that the lexicon may hold.
TERM_LETTERS = range(3, 13)
#: Terms are in this share of the toxic documents at least, and in 3 of them.
LEAST_SHARE = 0.005
#: Terms are at least exp(3), about 20 times, as frequent in toxic documents.
LEAST_LOG_ODDS = 3.0
#: Exception phrases are so many words long, the first of which a term fits, and are sought in so many characters.
PHRASE_WORDS, PHRASE_CHARACTERS = (1, 2, 3), 100

#: Cyrillic and Greek letters and the Latin ones they look like.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "ё": "e", "һ": "h", "і": "i", "ї": "i", "ј": "j", "к": "k", "ӏ": "l",
    "м": "m", "н": "h", "о": "o", "р": "p", "ԛ": "q", "г": "r", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
#: Digits and signs and the letters they stand for. 1 and ! stand for both i and l, so l counts as i.
SUBSTITUTES = {"0": "o", "1": "i", "!": "i", "l": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t"}


def _fold_table() -> dict[int, str]:
    small = {chr(c): chr(c) for c in range(ord("a"), ord("z") + 1)} | LOOKALIKES
    small |= {chr(0xFF41 + k): chr(ord("a") + k) for k in range(26)}  # full-width letters
    small |= {k.upper(): v for k, v in small.items() if len(k.upper()) == 1}
    table = {c: " " for c in range(128)} | {ord(k): v for k, v in small.items()} | {ord(k): v for k, v in SUBSTITUTES.items()}
    return {k: SUBSTITUTES.get(v, v) for k, v in table.items()}


FOLD = _fold_table()


def fold(text: str | None) -> str:
    """Small letters, look-alikes and substitutes replaced, other ASCII characters as spaces, one space at each end."""
    return f" {(text or '').translate(FOLD).lower()} "


@dataclass
class Lexicon:
    """Term weights, phrases that are not counted though a term fits their first word, and the logistic model."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    model: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0])

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term}", (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        if len(found):
            found.make_automaton()
        return found

    @staticmethod
    def hits(automaton: ahocorasick.Automaton, folded: str) -> dict[int, float | None]:
        """Weight of the heaviest term at each word start; None where an exception begins."""
        best: dict[int, float | None] = {}
        for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
            at = end - length
            if weight is None or best.get(at, 0.0) is None:
                best[at] = None
            else:
                best[at] = max(weight, best.get(at, 0.0))
        return best


def _features(hits: dict[int, float | None], folded: str) -> tuple[float, float]:
    total = sum(w for w in hits.values() if w)
    return np.log1p(total), np.log1p(1000 * total / len(folded))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other documents that hold each word beginning."""
    found: dict[str, list[int]] = {}
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            words = set(fold(text).split())
            for term in {w[:n] for w in words for n in TERM_LETTERS if n <= len(w)}:
                found.setdefault(term, [0, 0])[toxic] += 1
    counts = list(zip(*found.values(), strict=True)) or [(), ()]
    yield pa.RecordBatch.from_pydict(
        {"term": pa.array(found, pa.string()), "clean": pa.array(counts[0], pa.int64()), "toxic": pa.array(counts[1], pa.int64())}
    )


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[float]:
    """Coefficients by Newton's method with a small ridge; the intercept comes first."""
    x = np.column_stack((np.ones(len(x)), x))
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        ridge = np.diag([1e-6, 1e-2, 1e-2])
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - ridge @ b)
        b += step
        if np.abs(step).max() < 1e-8:
            break
    return b.tolist()


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    fit_documents: int = FIT_DOCUMENTS,
) -> Lexicon:
    """A lexicon from the documents that ``labels`` marks 1 (toxic) or 0.

    About ``fit_documents`` of each label are used. Phrases of one to three
    words that begin with a term, but occur in other documents only, become
    exceptions. Rows that repeat an id count each time, texts of any length
    count whole. Without labels of both kinds the lexicon is empty and every
    score is one half.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(label).alias("toxic"))
    total = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    if len(total) < 2:
        return Lexicon({})
    place = F.pmod(F.xxhash64("_id"), F.lit(1_000_000))
    limit = F.when(F.col("toxic") == 1, fit_documents / total[1] * 1e6).otherwise(fit_documents / total[0] * 1e6)
    chosen = known.filter(place < limit).distinct()
    texts = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "_id")  # bounded by fit_documents

    n = {k: min(v, fit_documents) for k, v in total.items()}
    odds = F.log((F.col("toxic") + 0.5) / (n[1] + 1)) - F.log((F.col("clean") + 0.5) / (n[0] + 1))
    terms = (
        texts.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(_count_terms, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(F.col("toxic") >= max(3, int(LEAST_SHARE * n[1]))).select("term", odds.alias("weight")).filter(F.col("weight") >= LEAST_LOG_ODDS)
    )
    lexicon = Lexicon({r.term: r.weight for r in terms.orderBy("term").collect()})  # bounded by the texts of fit_documents

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            rows = []
            for body, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                folded = fold(body)
                hits = lexicon.hits(automaton, folded)
                phrases = {" ".join(folded[at + 1 : at + 1 + PHRASE_CHARACTERS].split(" ")[:k]) for at in hits for k in PHRASE_WORDS}
                rows.append((toxic, sorted(phrases), *map(float, _features(hits, folded))))
            yield pa.RecordBatch.from_pylist([dict(zip(("toxic", "phrases", "total", "density"), r, strict=True)) for r in rows], schema)

    schema = pa.schema({"toxic": pa.int32(), "phrases": pa.list_(pa.string()), "total": pa.float64(), "density": pa.float64()})
    rows = texts.select("text", F.col("toxic").cast("int")).mapInArrow(match, "toxic int, phrases array<string>, total double, density double").collect()
    in_toxic = {p for r in rows if r.toxic for p in r.phrases}
    in_clean = Counter(p for r in rows if not r.toxic for p in r.phrases)
    lexicon.exceptions = frozenset(p for p, k in in_clean.items() if k > 1 and p.strip() and p not in in_toxic)
    y = np.array([r.toxic for r in rows], float)
    per_row = np.where(y == 1, total[1] / max(y.sum(), 1), total[0] / max((1 - y).sum(), 1))
    lexicon.model = _logistic(np.array([(r.total, r.density) for r in rows]), y, per_row / per_row.mean())
    return lexicon


def toxicity(documents: DataFrame, lexicon: Lexicon, *, text: str = "text", into: str = "score") -> DataFrame:
    """``documents`` with the probability, from 0 to 1, that the text is toxic.

    A null text counts as empty and scores as a text without any term. A
    column named like ``into`` is replaced.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton, (base, by_total, by_density) = lexicon.automaton(), lexicon.model
        for batch in batches:
            out = []
            for one in batch:
                folded = fold(one.as_py())
                total, density = _features(lexicon.hits(automaton, folded), folded)
                out.append(1 / (1 + np.exp(-np.clip(base + by_total * total + by_density * density, -500, 500))))
            yield pa.array(out, pa.float64())

    return documents.withColumn(into, score(F.col(text)))

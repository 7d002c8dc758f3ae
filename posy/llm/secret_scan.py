"""Find credentials in texts and drop false positives with a random forest.

Every long run of key characters is a finding. A forest trained on labelled
findings then tells secrets from long words, identifiers and placeholders by
length, character transitions, how much of the value is dictionary words, the
path it was found under and the words around it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posy.sources.store import cut_lineage

VALUE = "[A-Za-z0-9+/_=-]{16,}"
#: Words around a finding: two before, one after.
NEIGHBOURS = ("before_2", "before_1", "after_1")
#: Kinds of characters in transitions: vowel, consonant, capital, digit, other.
KINDS = {"v": "aeiou", "c": "bcdfghjklmnpqrstvwxyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0": "0123456789", "-": "+/_=-"}
TRANSITIONS = [a + b for a in KINDS for b in KINDS]
#: Labelled findings used to train, about, drawn by a hash of the finding.
FIT_FINDINGS = 20_000
#: Pieces of a value that may be words: letters up to a sign, a digit or a capital after a small letter.
PIECE = "[A-Z]*[a-z]{2,}|[A-Z]{3,}"
HASHED_FEATURES = 128


def find_candidates(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(doc_id, at, run, value, path, before_2, before_1, after_1) for each run of 16 or more key characters.

    ``at`` is the number of the white-space separated word, from 0, that holds
    it, and ``run`` its number among the runs of that word. A null or empty
    text has no findings.

    Neighbours are words. Where a word has letters, "=" or ":" beside a run, as
    in ``{"key":"value"}``, these are its neighbour, and between two runs of a
    word the text there is. Missing neighbours and a null path are empty.
    """
    words = F.split(F.col("text"), r"[\x20\x09-\x0D]+")
    fits = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).rlike(VALUE))
    word = lambda k: F.coalesce(F.get("words", F.col("at") + k), F.lit(""))

    def finding(value: Column, run: Column) -> Column:
        before, after = F.get("gaps", run), F.get("gaps", run + 1)
        first, last = run == 0, run == F.size("runs") - 1
        tells = lambda gap: gap.rlike(r"[\p{L}=:]")
        return F.struct(
            run.cast("long").alias("run"), value.alias("value"),
            F.when(~first, F.get("runs", run - 1)).when(tells(before), F.col("word_1")).otherwise(F.col("word_2")).alias("before_2"),
            F.when(~first | tells(before), before).otherwise(F.col("word_1")).alias("before_1"),
            F.when(~last | tells(after), after).otherwise(F.col("next_1")).alias("after_1"),
        )

    return (
        documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"))
        .filter(F.col("text").rlike(VALUE))
        .select("doc_id", "path", words.alias("words"))
        .withColumn("at", F.explode(fits))
        .select(
            "doc_id", F.col("at").cast("long").alias("at"), "path", word(-2).alias("word_2"), word(-1).alias("word_1"), word(1).alias("next_1"),
            F.regexp_extract_all(word(0), F.lit(VALUE), F.lit(0)).alias("runs"), F.split(word(0), VALUE).alias("gaps"),
        )
        .select("doc_id", "at", "path", F.explode(F.transform("runs", finding)).alias("f"))
        .select("doc_id", "at", "f.run", "f.value", "path", "f.before_2", "f.before_1", "f.after_1")
    )


def dictionary(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """(word) for every word of three or more letters A-Z in ``documents``, in small letters; parts of longer strings are none."""
    words = F.array_distinct(F.split(F.lower(F.regexp_replace(text, r"(?<!\S)[(]+|[.,;:!?)]+(?!\S)", "")), r"\s+"))
    return cut_lineage(documents.select(F.explode(words).alias("word")).filter(F.col("word").rlike("^[a-z]{3,15}$")).distinct())


def _features(findings: DataFrame, words: DataFrame) -> DataFrame:
    value, size = F.col("value"), F.length("value")
    kinds = F.translate(value, "".join(KINDS.values()), "".join(k * len(v) for k, v in KINDS.items()))
    pieces = findings.select("value").distinct().select("value", F.explode(F.regexp_extract_all("value", F.lit(PIECE), F.lit(0))).alias("word"))
    known = pieces.withColumn("word", F.lower("word")).join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("known"))

    def share(pair: str) -> Column:
        return F.regexp_count("kinds", F.lit(f"{pair[0]}(?={pair[1]})")) / size

    return (
        findings.join(known, "value", "left")
        .withColumn("kinds", kinds)
        .withColumns({f"from_{TRANSITIONS.index(p)}": share(p) for p in TRANSITIONS})
        .withColumn("size", size.cast("double"))
        .withColumn("coverage", F.coalesce("known", F.lit(0)) / size)
        .withColumns({n: F.lower(F.regexp_replace(n, r"[^\p{L}=:]+", "")) for n in NEIGHBOURS})
    )


class SecretModel:
    """A fitted forest with the dictionary that its features use."""

    def __init__(self, model: PipelineModel, words: DataFrame) -> None:
        self.model, self.words = model, words

    def score(self, findings: DataFrame) -> DataFrame:
        """``findings`` (as from :func:`find_candidates`) with the probability of being a secret, ``secret``."""
        columns = [F.col(f"_own.{c}").alias(c) for c in findings.columns if c != "secret"]
        rows = _features(findings.withColumn("_own", F.struct("*")), self.words)
        return self.model.transform(rows).select(*columns, vector_to_array("probability")[1].alias("secret"))


def fit_secret_model(labelled: DataFrame, words: DataFrame, *, trees: int = 30, depth: int = 8, seed: int = 0) -> SecretModel:
    """A model from findings (as from :func:`find_candidates`) with a column ``label``, 1 for secrets and 0 for others.

    ``words`` is the :func:`dictionary` that tells how much of a value is made
    of words. Rows with another label are ignored. Both labels must occur.
    """
    rows = labelled.filter(F.col("label").isin(0, 1) & F.col("value").isNotNull()).na.fill("", ["path", *NEIGHBOURS])
    total = max(rows.count(), 1)
    place = F.pmod(F.xxhash64("value", *NEIGHBOURS), F.lit(1_000_000))
    rows = cut_lineage(rows.filter(place < FIT_FINDINGS / total * 1e6))
    numbers = ["size", "coverage", *[f"from_{k}" for k in range(len(TRANSITIONS))]]
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    stages = [
        FeatureHasher(inputCols=["path", *NEIGHBOURS], outputCol="context", numFeatures=HASHED_FEATURES),
        VectorAssembler(inputCols=[*numbers, "context"], outputCol="features"),
        forest,
    ]
    data = _features(rows, words).withColumn("label", F.col("label").cast("double"))
    return SecretModel(Pipeline(stages=stages).fit(data), words)


def scan_secrets(documents: DataFrame, labelled: DataFrame, **columns: str) -> DataFrame:
    """All findings in ``documents`` with their probability of being a secret; ``columns`` as for :func:`find_candidates`."""
    words = dictionary(documents, text=columns.get("text", "text"))
    return fit_secret_model(labelled, words).score(find_candidates(documents, **columns))

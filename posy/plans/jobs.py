"""Jobs over a store snapshot: each takes a session and the folder of tables.

Every job returns a lazy DataFrame (the caller writes or collects it); jobs
whose work is a stored table or a stream write under a fresh folder in the
session's checkpoint folder and return the stored result. Parameters default
to the values the shop's reports use; pass others as needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.operators import baskets as B
from posy.operators import catalog as C
from posy.operators import features as X
from posy.operators import kept_rules as U
from posy.operators import lines as L
from posy.operators import mining as M
from posy.operators import scoring as S
from posy.operators import segment_model as D
from posy.operators import segments as G
from posy.operators import sequences as Q
from posy.operators import similar as P
from posy.operators import sketches as K
from posy.operators import snapshot as N
from posy.operators import substitutes as H
from posy.operators import taste as Y
from posy.sources import json_export as J
from posy.sources.store import cut_lineage, merge_stored, read_stored, work_dir, write_stored
from posy.sources.tables import Tables, table_path
from posy.streaming import carts as A
from posy.streaming import words as W

# (support, confidence) pairs whose rules are compared by how many carts they help.
COVERAGE_THRESHOLDS = ((0.02, 0.3), (0.02, 0.6), (0.1, 0.3), (0.1, 0.6))

# Customers are clustered on what they bought in boxes charged after this date.
CLUSTER_CUTOFF = 20240101
# Suggestions and stored segments are tried on purchases after this date.
BACKTEST_CUTOFF = 20250101
# Days on which the stored rules are brought up to date.
UPKEEP_DATES = (20241231, 20250331, 20250630, 20250930, 20251231)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def purchased(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return L.purchased_lines(t.lines(), t.box_records(), t.variety())


# --- lines and catalogue ---------------------------------------------------

def bought(spark: SparkSession, root: str) -> DataFrame:
    """Lines of bought boxes, stored, for jobs that derive seed carts, features and baskets from them."""
    t = _t(spark, root)
    return cut_lineage(L.bought_lines(t.lines(), t.box_records(), t.variety()))


def purchased_lines(spark: SparkSession, root: str) -> DataFrame:
    return purchased(spark, root)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return L.rejected_lines(t.lines(), t.box_records(), t.variety())


def write_purchased_lines(spark: SparkSession, root: str, out: str) -> None:
    """Write the purchased-lines table to ``out/purchased`` and the rejects to ``out/rejected``.

    Lines are classified once; the classification is persisted so both
    outputs come from one scan and one shuffle.
    """
    t = _t(spark, root)
    classified = L.classify_lines(t.lines(), t.box_records(), t.variety()).persist()
    try:
        good, bad = L.split_lines(classified)
        good.write.mode("overwrite").parquet(f"{out}/purchased")
        bad.write.mode("overwrite").parquet(f"{out}/rejected")
    finally:
        classified.unpersist()


def variety_validation(spark: SparkSession, root: str) -> DataFrame:
    return L.variety_validation(_t(spark, root).variety())


def write_variety_validation(spark: SparkSession, root: str, out: str) -> None:
    """Write labelled varieties to ``out/ok`` and those without a label to ``out/quarantine``."""
    checked = variety_validation(spark, root)
    checked.filter(F.col("status") == "ok").write.mode("overwrite").parquet(f"{out}/ok")
    checked.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{out}/quarantine")


def catalog_labels(spark: SparkSession, root: str) -> DataFrame:
    return L.catalog_labels(_t(spark, root).variety())


def replacement_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return C.replacement_pairs(t.replacement(), t.variety())[0]


def replacement_quarantine(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return C.replacement_pairs(t.replacement(), t.variety())[1]


def write_replacement_pairs(spark: SparkSession, root: str, out: str) -> None:
    """Write the substitute pairs to ``out/pairs`` and the records that give none to ``out/rejected``."""
    replacement_pairs(spark, root).write.mode("overwrite").parquet(f"{out}/pairs")
    replacement_quarantine(spark, root).write.mode("overwrite").parquet(f"{out}/rejected")


def substitute_groups(spark: SparkSession, root: str) -> DataFrame:
    return C.substitute_groups(_t(spark, root).replacement())


def ranked_substitutes(spark: SparkSession, root: str, min_score: float = H.MIN_SCORE) -> DataFrame:
    """Direct and indirect substitutes of each variety, by how close they are."""
    return H.ranked_substitutes(_t(spark, root).replacement(), min_score)


def labels_to_varieties(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue varieties of every label that occurs in a purchased line."""
    labels = purchased(spark, root).select("label").distinct()
    return C.labels_to_varieties(_t(spark, root).variety(), labels)


# --- baskets and label statistics ----------------------------------------

def baskets(spark: SparkSession, root: str, min_labels: int = B.MIN_LABELS_ALL) -> DataFrame:
    return B.baskets(purchased(spark, root), min_labels)


def write_baskets(spark: SparkSession, root: str, out: str, min_labels: int = B.MIN_LABELS_ALL) -> None:
    baskets(spark, root, min_labels).write.mode("overwrite").parquet(out)


def customer_labels(spark: SparkSession, root: str) -> DataFrame:
    return B.customer_labels(purchased(spark, root))


def similar_customers(spark: SparkSession, root: str, min_similarity: float = P.MIN_SIMILARITY) -> DataFrame:
    """Pairs of customers who share at least half of all labels that the two bought."""
    return P.similar_customers(customer_labels(spark, root), min_similarity)


def label_frequency(spark: SparkSession, root: str) -> DataFrame:
    return B.label_frequency(purchased(spark, root))


def pair_cooccurrence(spark: SparkSession, root: str, min_count: int = 2) -> DataFrame:
    return B.pair_cooccurrence(purchased(spark, root), min_count)


def customer_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    return B.customer_purchase_summary(_t(spark, root).boxes(), purchased(spark, root))


def incremental_baskets(spark: SparkSession, root: str, split: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Build the basket table from lines created before ``split``, then merge the later lines in.

    ``split`` is an ISO-8601 instant; with its zone given it does not depend on the session time zone.
    """
    path = work_dir(spark, "baskets")
    t = _t(spark, root)
    before = F.col("created_at") < F.lit(split).cast("timestamp")
    build_basket_table(t.lines().filter(before), t, path)
    merge_basket_lines(t.lines().filter(~before), t, path)
    return read_stored(spark, path)


def build_basket_table(lines: DataFrame, t: Tables, path: str) -> None:
    """Store every basket (no size filter) of the given lines at ``path``."""
    pl = L.purchased_lines(lines, t.box_records(), t.variety())
    write_stored(B.baskets(pl, min_labels=-1), path, ["purchase"])


def merge_basket_lines(lines: DataFrame, t: Tables, path: str) -> None:
    """Merge newly arrived lines into the stored baskets by purchase.

    Only purchases touched by the new lines are rewritten: their stored
    labels and the new ones are united, so a merge run twice changes nothing.
    """
    spark = lines.sparkSession
    new = L.purchased_lines(lines, t.box_records(), t.variety()).select("purchase", "label")
    stored = read_stored(spark, path)
    old = (
        stored.join(new.select("purchase").distinct(), "purchase", "left_semi")
        .select("purchase", F.explode("items").alias("label"))
    )
    updated = B.baskets(new.unionByName(old), min_labels=-1)
    merge_stored(updated, path, ["purchase"])


def monthly_label_share(spark: SparkSession, root: str) -> DataFrame:
    """Per charge month and label: baskets holding the label and their share of that month's baskets."""
    return B.monthly_label_share(purchased(spark, root))


def customer_recency(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: days from its last bought box to the latest charge date, bought boxes and stems."""
    return X.customer_recency(_t(spark, root).boxes())


# --- mining and scoring over all baskets ---------------------------------

def _global_rules(spark, root, min_labels, min_support, min_confidence):
    b = cut_lineage(B.baskets(purchased(spark, root), min_labels).select("purchase", "items"))
    itemsets, rules = M.mine_rules(b, min_support, min_confidence)
    return b, itemsets, rules


def frequent_itemsets(spark: SparkSession, root: str, min_labels: int = B.MIN_LABELS_ALL,
                      min_support: float = M.MIN_SUPPORT_ALL) -> DataFrame:
    b = cut_lineage(B.baskets(purchased(spark, root), min_labels).select("items"))
    return M.frequent_itemsets(b, min_support)


def association_rules(spark: SparkSession, root: str, min_labels: int = B.MIN_LABELS_ALL,
                      min_support: float = M.MIN_SUPPORT_ALL,
                      min_confidence: float = M.MIN_CONFIDENCE_ALL) -> DataFrame:
    return _global_rules(spark, root, min_labels, min_support, min_confidence)[2]


def write_rules(spark: SparkSession, root: str, out: str, min_labels: int = B.MIN_LABELS_ALL,
                min_support: float = M.MIN_SUPPORT_ALL, min_confidence: float = M.MIN_CONFIDENCE_ALL) -> None:
    """Write the itemset table to ``out/itemsets`` and the rule table to ``out/rules``."""
    _, itemsets, rules = _global_rules(spark, root, min_labels, min_support, min_confidence)
    itemsets = cut_lineage(itemsets)
    M.sort_itemsets(itemsets).write.mode("overwrite").parquet(f"{out}/itemsets")
    M.sort_rules(rules).write.mode("overwrite").parquet(f"{out}/rules")


def basket_predictions(spark: SparkSession, root: str, min_labels: int = B.MIN_LABELS_ALL,
                       min_support: float = M.MIN_SUPPORT_ALL,
                       min_confidence: float = M.MIN_CONFIDENCE_ALL) -> DataFrame:
    b, _, rules = _global_rules(spark, root, min_labels, min_support, min_confidence)
    return S.with_predictions(b, rules, ("purchase",)).select(
        "purchase", "items", "prediction", "item_size", "prediction_size"
    )


def ranked_suggestions(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Mine all large baskets once, predict for each, report the first ``top``."""
    return S.rank_predictions(basket_predictions(spark, root), "purchase", top)


def write_ranked_suggestions(spark: SparkSession, root: str, out: str, top: int = 10) -> None:
    ranked_suggestions(spark, root, top).write.mode("overwrite").parquet(out)


def seed_from_history(spark: SparkSession, root: str, n_lines: int = 3) -> DataFrame:
    t = _t(spark, root)
    return B.seed_from_history(L.bought_lines(t.lines(), t.box_records(), t.variety()), n_lines)


def cart_subsets(spark: SparkSession, root: str) -> DataFrame:
    return B.cart_subsets(seed_from_history(spark, root))


def group_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules over all customers' baskets at the per-group thresholds (more than 4 labels, 0.02, 0.3)."""
    return _group_rules(purchased(spark, root))


def _group_rules(lines: DataFrame) -> DataFrame:
    b = cut_lineage(B.baskets(lines, B.MIN_LABELS_GROUP).select("purchase", "items"))
    return cut_lineage(M.mine_rules(b, M.MIN_SUPPORT_GROUP, M.MIN_CONFIDENCE_GROUP)[1])


def suggestion_backtest(spark: SparkSession, root: str, cutoff: int = BACKTEST_CUTOFF) -> DataFrame:
    """Mine rules and seed carts from purchases up to ``cutoff``; compare the suggestions with later purchases."""
    past, later = _split_in_time(spark, root, cutoff)
    rules = _group_rules(past.filter(F.col("label").isNotNull()))
    return S.backtest(B.seed_from_history(past), rules, later)


def _split_in_time(spark, root, cutoff):
    """(bought lines of purchases up to ``cutoff``, labelled lines of later ones)."""
    dated = cut_lineage(L.with_purchase_date(bought(spark, root), _t(spark, root).box_records()))
    later = dated.filter((F.col("purchase_date") > cutoff) & F.col("label").isNotNull())
    return dated.filter(F.col("purchase_date") <= cutoff), later


def suggestion_method_comparison(spark: SparkSession, root: str, assignment: DataFrame, cutoff: int = BACKTEST_CUTOFF) -> DataFrame:
    """Whether rules mined per segment of ``assignment`` foretell later purchases better than rules over all customers."""
    past, later = _split_in_time(spark, root, cutoff)
    labelled = past.filter(F.col("label").isNotNull())
    rules = segment_rules_for(labelled, assignment)
    return S.compare_methods(B.seed_from_history(past), _group_rules(labelled), rules, assignment, later)


def rules_kept_current(spark: SparkSession, root: str, dates: tuple[int, ...] = UPKEEP_DATES) -> DataFrame:
    """The group rules as of each of ``dates``, each run adding only the purchases since the one before."""
    path = work_dir(spark, "rules")
    keep_rules_current(spark, root, path, dates)
    return U.current_rules(spark, path)


def keep_rules_current(spark: SparkSession, root: str, path: str, dates: tuple[int, ...]) -> None:
    """Bring the baskets, label-set counts and rules stored under ``path`` up to each of ``dates``."""
    lines = L.with_purchase_date(bought(spark, root), _t(spark, root).box_records())
    lines = cut_lineage(lines.filter(F.col("label").isNotNull() & F.col("purchase_date").isNotNull()))
    days = lines.groupBy("purchase").agg(F.first("purchase_date").alias("purchase_date"))
    baskets = cut_lineage(B.baskets(lines, B.MIN_LABELS_GROUP).select("purchase", "items").join(days, "purchase"))
    for date in dates:
        U.take_in_baskets(baskets, path, date)


def purchase_sequences(spark: SparkSession, root: str, min_support: float = Q.MIN_SUPPORT) -> DataFrame:
    """Sequences of label sets that many customers buy date after date."""
    return Q.purchase_sequences(purchased(spark, root), min_support)


def learned_suggestions(spark: SparkSession, root: str, cutoff: int = BACKTEST_CUTOFF) -> DataFrame:
    """New labels for each customer, ranked by a taste learned from purchases up to ``cutoff``."""
    path = work_dir(spark, "taste")
    write_learned_suggestions(spark, root, path, cutoff)
    return spark.read.parquet(f"{path}/suggestions")


def write_learned_suggestions(spark: SparkSession, root: str, out: str, cutoff: int = BACKTEST_CUTOFF) -> None:
    """Write the model, ``out/suggestions``, and in ``out/quality`` how well they foretell later purchases."""
    lines = L.with_purchase_date(bought(spark, root), _t(spark, root).box_records())
    lines = cut_lineage(lines.filter(F.col("label").isNotNull() & F.col("customer").isNotNull()))
    past = lines.filter(F.col("purchase_date") <= cutoff).select("customer", "label").distinct()
    Y.fit_taste(cut_lineage(past), out)
    Y.suggest_by_taste(spark, out).write.parquet(f"{out}/suggestions")
    later = lines.filter(F.col("purchase_date") > cutoff)
    Y.taste_quality(spark.read.parquet(f"{out}/suggestions"), later, out).write.parquet(f"{out}/quality")


def next_purchase_labels(spark: SparkSession, root: str) -> DataFrame:
    """For each label, the labels that its buyers bought on a later date."""
    return B.next_purchase_labels(purchased(spark, root))


def rule_coverage(spark: SparkSession, root: str,
                  thresholds: tuple[tuple[float, float], ...] = COVERAGE_THRESHOLDS) -> DataFrame:
    """Share of baskets and seed carts to which the rules add a label, per (support, confidence) pair."""
    b = cut_lineage(B.baskets(purchased(spark, root), B.MIN_LABELS_GROUP).select("purchase", "items"))
    rules = [
        M.mine_rules(b, support, min(c for s, c in thresholds if s == support))[1].withColumn("min_support", F.lit(support))
        for support in sorted({s for s, _ in thresholds})
    ]
    carts = b.select(F.lit("basket").alias("kind"), F.col("purchase").alias("cart_id"), "items").unionByName(
        seed_from_history(spark, root).select(F.lit("cart").alias("kind"), F.col("customer").alias("cart_id"), "items")
    )
    pairs = spark.createDataFrame(list(thresholds), "min_support double, min_confidence double")
    return S.rule_coverage(cut_lineage(carts), cut_lineage(reduce(DataFrame.unionByName, rules)), pairs)


def segment_rule_lift_gap(spark: SparkSession, root: str, assignment: DataFrame) -> DataFrame:
    """How far the lift of each segment's rules departs from that over all customers' baskets."""
    lines = purchased(spark, root)
    return S.segment_rule_lift_gap(segment_rules_for(lines, assignment), B.baskets(lines, B.MIN_LABELS_GROUP))


def suggested_labels(spark: SparkSession, root: str) -> DataFrame:
    return S.suggested_labels(seed_from_history(spark, root), group_rules(spark, root), "customer")


def suggested_new_labels(spark: SparkSession, root: str) -> DataFrame:
    return S.suggested_labels(seed_from_history(spark, root), group_rules(spark, root), "customer",
                              exclude_owned=True)


def suggested_label_counts(spark: SparkSession, root: str) -> DataFrame:
    seeds = seed_from_history(spark, root)
    new = S.suggested_labels(seeds, group_rules(spark, root), "customer", exclude_owned=True)
    n = seeds.select(F.count(F.lit(1))).scalar()
    return new.groupBy("label").agg(F.countDistinct("customer").alias("customers")).withColumn(
        "share", F.col("customers") / n
    )


def suggested_varieties(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    labels = suggested_labels(spark, root)
    return C.suggestions_with_substitutes(t.variety(), t.replacement(), labels, "customer")


def write_suggested_varieties(spark: SparkSession, root: str, out: str) -> None:
    suggested_varieties(spark, root).write.mode("overwrite").partitionBy("kind").parquet(out)


# --- features and segmentation --------------------------------------------

def purchase_incidence(spark: SparkSession, root: str, cutoff: int = CLUSTER_CUTOFF) -> DataFrame:
    t = _t(spark, root)
    return X.purchase_incidence(t.lines(), t.box_records(), cutoff)


def purchase_incidence_by_variety(spark: SparkSession, root: str, cutoff: int = CLUSTER_CUTOFF) -> DataFrame:
    t = _t(spark, root)
    return X.purchase_incidence(t.lines(), t.box_records(), cutoff, by_variety=True)


def _vectors(spark, root, cutoff, by_variety=False, limit=X.ACTIVE_LIMIT):
    t = _t(spark, root)
    inc = cut_lineage(X.purchase_incidence(t.lines(), t.box_records(), cutoff, by_variety))
    vocab = X.vocabulary(inc)
    return X.purchase_vectors(inc, limit, vocab), vocab


def purchase_vectors(spark: SparkSession, root: str, cutoff: int = CLUSTER_CUTOFF) -> DataFrame:
    vectors, _ = _vectors(spark, root, cutoff)
    return X.as_dense_array(vectors)


def purchase_vectors_by_variety(spark: SparkSession, root: str, cutoff: int = CLUSTER_CUTOFF) -> DataFrame:
    vectors, vocab = _vectors(spark, root, cutoff, by_variety=True)
    return X.as_positions(vectors, len(vocab))


def write_purchase_vectors(spark: SparkSession, root: str, out: str, cutoff: int = CLUSTER_CUTOFF,
                           by_variety: bool = False) -> None:
    """Write the vocabulary with positions to ``out/vocabulary`` and the features to ``out/features``."""
    vectors, vocab = _vectors(spark, root, cutoff, by_variety)
    spark.createDataFrame(list(enumerate(vocab)), "position int, product string") \
        .write.mode("overwrite").parquet(f"{out}/vocabulary")
    X.as_dense_array(vectors).write.mode("overwrite").parquet(f"{out}/features")


def kmeans_segments(spark: SparkSession, root: str, k: int = G.DEFAULT_K, seed: int = G.DEFAULT_SEED,
                    cutoff: int = CLUSTER_CUTOFF) -> DataFrame:
    vectors, _ = _vectors(spark, root, cutoff)
    return G.kmeans(cut_lineage(vectors), k, seed)[0].select("customer", "segment")


def kmeans_segments_by_variety(spark: SparkSession, root: str, k: int = G.DEFAULT_K, seed: int = G.DEFAULT_SEED,
                               cutoff: int = CLUSTER_CUTOFF) -> DataFrame:
    vectors, _ = _vectors(spark, root, cutoff, by_variety=True)
    return G.kmeans(cut_lineage(vectors), k, seed)[0].select("customer", "segment")


def write_kmeans_segments(spark: SparkSession, root: str, out: str, k: int = G.DEFAULT_K) -> None:
    kmeans_segments(spark, root, k).write.mode("overwrite").parquet(out)


def bisecting_segments(spark: SparkSession, root: str, k: int = G.DEFAULT_K, seed: int = G.DEFAULT_SEED,
                       cutoff: int = CLUSTER_CUTOFF) -> DataFrame:
    vectors, _ = _vectors(spark, root, cutoff)
    return G.bisecting_kmeans(cut_lineage(vectors), k, seed)[0].select("customer", "segment")


def gmm_segments(spark: SparkSession, root: str, k: int = 2, seed: int = G.DEFAULT_SEED,
                 cutoff: int = CLUSTER_CUTOFF) -> DataFrame:
    vectors, _ = _vectors(spark, root, cutoff)
    return G.gaussian_mixture(cut_lineage(vectors), k, seed)[0].select("customer", "segment", "probability")


def purchase_pca_projection(spark: SparkSession, root: str, cutoff: int = CLUSTER_CUTOFF) -> DataFrame:
    vectors, _ = _vectors(spark, root, cutoff)
    return G.pca_projection(vectors)


def balanced_assignment(spark: SparkSession, root: str, k: int = G.DEFAULT_K, seed: int = G.DEFAULT_SEED,
                        cutoff: int = CLUSTER_CUTOFF) -> tuple[DataFrame, str]:
    """The more balanced of two fits to recent buyers; see :func:`more_balanced`."""
    return more_balanced(_vectors(spark, root, cutoff)[0], k, seed)


def more_balanced(vectors: DataFrame, k: int = G.DEFAULT_K, seed: int = G.DEFAULT_SEED) -> tuple[DataFrame, str]:
    """Fit bisecting k-means, then seeded k-means with as many centres as the first found.

    The fit with the lower balance score (sample standard deviation of segment
    sizes) wins; a tie goes to bisecting and an undefined score ranks last.
    Returns the winner's (customer, segment) table, checkpointed, and its name.
    """
    vectors = cut_lineage(vectors)
    if vectors.isEmpty():
        raise ValueError("no active customers to segment")
    bis, bis_model = G.bisecting_kmeans(vectors, k, seed)
    bis = cut_lineage(bis.select("customer", "segment"))
    km, _ = G.kmeans(vectors, len(bis_model.clusterCenters()), seed)
    km = cut_lineage(km.select("customer", "segment"))
    return most_even([("bisecting_kmeans", bis), ("kmeans", km)])


def most_even(fits: list[tuple[str, DataFrame]]) -> tuple[DataFrame, str]:
    """(assignment, name) of the fit with the lowest balance score; the earlier one of equals, an undefined score last."""
    scores = [G.balance_score(assignment) for _, assignment in fits]
    best = min(range(len(fits)), key=lambda i: (scores[i] is None, scores[i] or 0.0))
    return fits[best][1], fits[best][0]


def balanced_segments(spark: SparkSession, root: str, k: int = G.DEFAULT_K) -> DataFrame:
    """Each customer's segment in the more balanced of the two fits, with the segment's size and the fit's name."""
    winner, name = balanced_assignment(spark, root, k)
    sizes = winner.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_size"))
    return winner.join(F.broadcast(sizes), "segment").select("customer", "segment", "segment_size", F.lit(name).alias("model"))


def new_customer_segments(spark: SparkSession, root: str, until: int = BACKTEST_CUTOFF, k: int = 3, seed: int = G.DEFAULT_SEED,
                          cutoff: int = CLUSTER_CUTOFF) -> DataFrame:
    """Fit segments to purchases charged up to ``until`` and place customers who become active later."""
    path = work_dir(spark, "segments")
    t = _t(spark, root)
    lines = cut_lineage(X.recent_bought_lines(t.lines(), t.box_records(), cutoff))
    D.fit_segments(X.product_incidence(lines.filter(F.col("charge_date") <= until)), path, k, seed)
    members = spark.read.parquet(f"{path}/members").withColumn("is_new", F.lit(False))
    later = D.place_customers(X.product_incidence(lines), path).withColumn("is_new", F.lit(True))
    return members.unionByName(later)


def segment_count_scan(spark: SparkSession, root: str, counts: tuple[int, ...] = tuple(range(2, 9)),
                       seed: int = G.DEFAULT_SEED, cutoff: int = CLUSTER_CUTOFF) -> DataFrame:
    """Compare segmentations into 2 to 8 groups, to choose the number for the suggestion job."""
    return D.scan_segment_counts(_vectors(spark, root, cutoff)[0], list(counts), seed)


# --- special boxes ----------------------------------------------------------

PROFILE_COLUMNS = ("customer", "purchase", "variety", "total_items", "current_percentage")

def most_sold_box_kind(boxes: DataFrame) -> str | None:
    """The box kind on the most bought-or-not boxes (ties: smaller key); a scalar for the driver."""
    row = (
        boxes.filter(F.col("variety").isNotNull())
        .groupBy("variety").agg(F.countDistinct("box_id").alias("n"))
        .orderBy(F.col("n").desc(), F.col("variety")).first()
    )
    return None if row is None else row["variety"]


def _special(spark, root, special):
    t = _t(spark, root)
    return t.boxes(*PROFILE_COLUMNS), (special if special is not None else most_sold_box_kind(t.boxes("variety")))


def special_box_profile(spark: SparkSession, root: str, special: str | None = None) -> DataFrame:
    """Buyer profile of box kind ``special`` (by default the kind on the most boxes)."""
    boxes, kind = _special(spark, root, special)
    return X.special_box_profile(boxes, kind)


def profile_moments(spark: SparkSession, root: str, special: str | None = None) -> DataFrame:
    return X.profile_moments(special_box_profile(spark, root, special))


def profile_zscores(spark: SparkSession, root: str, special: str | None = None) -> DataFrame:
    return X.profile_zscores(special_box_profile(spark, root, special))


def pca_projection(spark: SparkSession, root: str, special: str | None = None) -> DataFrame:
    z = G.array_features(profile_zscores(spark, root, special).filter(F.col("features").isNotNull()))
    return G.pca_projection(cut_lineage(z))


def special_box_segments(spark: SparkSession, root: str, special: str | None = None,
                         k: int = 3, seed: int = 1) -> DataFrame:
    """Profile every buyer of the kind, standardize, cluster into k groups, project on two axes."""
    z = cut_lineage(G.array_features(profile_zscores(spark, root, special).filter(F.col("features").isNotNull())))
    if z.isEmpty():
        return z.select("customer", F.lit(0).alias("segment"), F.lit(0.0).alias("pc1"),
                        F.lit(0.0).alias("pc2")).filter(F.lit(False))
    assigned, _ = G.kmeans(z, k, seed)
    proj = G.pca_projection(z)
    return assigned.select("customer", F.col("segment").cast("int")).join(proj, "customer", "left")


def write_special_box_segments(spark: SparkSession, root: str, out: str, special: str | None = None) -> None:
    special_box_segments(spark, root, special).write.mode("overwrite").parquet(out)


def box_kind_profile(spark: SparkSession, root: str) -> DataFrame:
    return X.box_kind_profile(_t(spark, root).boxes(*PROFILE_COLUMNS))


# --- per-segment mining and suggestions -------------------------------------

def segment_rules_for(purchased_lines_df: DataFrame, assignment: DataFrame,
                      min_support: float = M.MIN_SUPPORT_GROUP,
                      min_confidence: float = M.MIN_CONFIDENCE_GROUP) -> DataFrame:
    """One rule table with a segment column, all segments mined in one level-wise pass."""
    sb = cut_lineage(B.segment_baskets(purchased_lines_df, assignment).select("segment", "purchase", "items"))
    return rules_of_segment_baskets(sb, min_support, min_confidence)


def rules_of_segment_baskets(segment_baskets: DataFrame, min_support: float = M.MIN_SUPPORT_GROUP,
                             min_confidence: float = M.MIN_CONFIDENCE_GROUP) -> DataFrame:
    """:func:`segment_rules_for` from stored baskets (segment, purchase, items)."""
    return cut_lineage(M.mine_rules(segment_baskets, min_support, min_confidence, keys=("segment",))[1])


def write_segment_rules(purchased_lines_df: DataFrame, assignment: DataFrame, out: str) -> None:
    """Write the rules of every segment as one table with a segment column."""
    segment_rules_for(purchased_lines_df, assignment).write.mode("overwrite").partitionBy("segment").parquet(out)


def write_serving_rules(rules: DataFrame, out: str) -> None:
    """Write the smallest rule table that serves every cart like ``rules``."""
    S.serving_rules(rules).write.parquet(out)


def write_segment_roster(assignment: DataFrame, out: str) -> None:
    """Write the assignment table to ``out/assignment`` and the roster report to ``out/roster``."""
    assignment.select("customer", "segment").write.mode("overwrite").parquet(f"{out}/assignment")
    G.segment_roster(assignment).write.mode("overwrite").parquet(f"{out}/roster")


def write_balanced_segments(spark: SparkSession, root: str, out: str, k: int = G.DEFAULT_K) -> str:
    """Write the assignment and roster of the more balanced fit; return the winning model's name."""
    winner, name = balanced_assignment(spark, root, k)
    write_segment_roster(winner, out)
    return name


def write_segment_suggestions(spark: SparkSession, root: str, assignment: DataFrame, out: str) -> None:
    """Mine every segment in one pass and write each customer's suggestions and substitutes."""
    suggest_with_segments(spark, root, assignment).write.mode("overwrite").partitionBy("kind").parquet(out)


def suggest_with_segments(spark: SparkSession, root: str, assignment: DataFrame, seeds: DataFrame | None = None,
                          key: str = "customer") -> DataFrame:
    """All segments' rules applied to each seed cart, then varieties and their substitutes.

    Without ``seeds``, every customer's seed cart from its history is served.
    """
    lines = bought(spark, root)
    return _suggest(spark, root, lines, assignment, B.seed_from_history(lines) if seeds is None else seeds, key)


def _suggest(spark, root, lines, assignment, seeds, key):
    """Suggestions for ``seeds`` by rules mined from ``lines``, the stored bought lines."""
    t = _t(spark, root)
    rules = segment_rules_for(lines.filter(F.col("label").isNotNull()), assignment)
    labels = S.suggested_labels(cut_lineage(seeds), rules, key)
    return C.suggestions_with_substitutes(t.variety(), t.replacement(), labels, key)


def _recent_segments(lines: DataFrame, k: int) -> DataFrame:
    """Balanced segments of the customers of ``lines`` (bought lines) after the cluster cutoff."""
    recent = lines.filter(F.col("customer").isNotNull() & (F.col("charge_date") > CLUSTER_CUTOFF))
    return more_balanced(X.purchase_vectors(cut_lineage(X.product_incidence(recent))), k)[0]


def suggest_for_customer(spark: SparkSession, root: str, customers: DataFrame | None = None,
                         k: int = G.DEFAULT_K) -> DataFrame:
    """Cluster recent buyers, mine each cluster, score seed carts, return varieties and substitutes.

    ``customers`` (column ``customer``) picks whose carts are scored; by
    default every customer with a seed cart is served in the same job.
    Lines are joined to their boxes once, for all steps.
    """
    lines = bought(spark, root)
    seeds = B.seed_from_history(lines)
    if customers is not None:
        seeds = seeds.join(customers.select("customer").distinct(), "customer", "left_semi")
    return _suggest(spark, root, lines, _recent_segments(lines, k), seeds, "customer")


def suggest_for_varieties(spark: SparkSession, root: str, variety_keys: DataFrame, k: int = G.DEFAULT_K) -> DataFrame:
    """The customer job seeded by variety keys (column ``variety_id``) instead of a history."""
    lines = bought(spark, root)
    seed = B.seed_from_varieties(_t(spark, root).variety(), variety_keys)
    return _suggest(spark, root, lines, _recent_segments(lines, k), seed, "cart_id")


def variety_seed_suggestions(spark: SparkSession, root: str, variety_keys: DataFrame) -> DataFrame:
    """Varieties and substitutes for a cart of variety keys, from rules over all customers' baskets."""
    t = _t(spark, root)
    seed = B.seed_from_varieties(t.variety(), variety_keys)
    labels = S.suggested_labels(seed, group_rules(spark, root), "cart_id")
    return C.suggestions_with_substitutes(t.variety(), t.replacement(), labels, "cart_id").select(
        "variety_id", "kind"
    )


# --- box state and the second store's export ---------------------------------

def box_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Store the boxes, merge the change log in by box, return the stored state."""
    return write_box_snapshot(spark, root, work_dir(spark, "boxes")).drop("last_received")


def write_box_snapshot(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Keep the box table under ``out/boxes`` current, and changes of unknown boxes under ``out/unknown_changes``."""
    t = _t(spark, root)
    N.build_box_table(t.boxes(), f"{out}/boxes")
    N.merge_box_changes(t.updates(), f"{out}/boxes").write.mode("overwrite").parquet(f"{out}/unknown_changes")
    return read_stored(spark, f"{out}/boxes")


def unknown_box_changes(spark: SparkSession, root: str) -> DataFrame:
    """Logged changes whose box is not in the box table, each once."""
    t = _t(spark, root)
    return N.unknown_box_changes(t.boxes(), t.updates())


def box_json_records(spark: SparkSession, root: str) -> DataFrame:
    return J.parse_box_export(_t(spark, root).box_export())[0]


def write_box_json_records(spark: SparkSession, root: str, out: str) -> None:
    """Write parsed records to ``out/records`` and unusable lines to ``out/quarantine``."""
    records, quarantine = J.parse_box_export(_t(spark, root).box_export())
    records.write.mode("overwrite").parquet(f"{out}/records")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")


# --- messages -----------------------------------------------------------------

def word_count(spark: SparkSession, root: str) -> DataFrame:
    return W.word_count(_t(spark, root).messages())


def _messages_path(root: str) -> str:
    # A glob, because a file stream source lists folders; it matches the
    # table whether it is stored as one file or as a folder of files.
    return table_path(root, "stream_messages") + "*"


def stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch word counts of the topic, 2 s processing-time batches, run until caught up."""
    base = work_dir(spark, "word-count")
    W.run_to_end(W.start_batch_word_count(
        W.message_stream(spark, _messages_path(root)), f"{base}/out", f"{base}/checkpoint"))
    return W.read_batches(spark, f"{base}/out").select(F.col("batch_id").cast("bigint"), "word", "count")


def stream_message_dedup(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "messages")
    W.run_to_end(W.start_message_store(
        W.message_stream(spark, _messages_path(root)), f"{base}/out", f"{base}/checkpoint"))
    return W.read_batches(spark, f"{base}/out").drop("batch_id")


def stream_word_totals(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "word-totals")
    W.run_to_end(W.start_word_totals(
        W.message_stream(spark, _messages_path(root)), f"{base}/out", f"{base}/checkpoint"))
    return W.read_table_or_empty(spark, f"{base}/out", "word string, count bigint")


def stream_window_word_count(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "window-words")
    W.run_to_end(W.start_window_word_count(
        W.message_stream(spark, _messages_path(root)), f"{base}/out", f"{base}/checkpoint"))
    return W.read_table_or_empty(spark, f"{base}/out", "window_start timestamp, word string, count bigint")


def stream_cart_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Read the box lines as a stream until caught up, and return the suggestions kept for open carts."""
    base, t = work_dir(spark, "cart-suggestions"), _t(spark, root)
    lines = A.line_stream(spark, table_path(root, "cart_box_item") + "*")
    W.run_to_end(A.start_cart_suggestions(
        lines, t.box_records(), t.variety(), group_rules(spark, root), f"{base}/out", f"{base}/checkpoint"))
    return W.read_table_or_empty(spark, f"{base}/out", A.CART_SUGGESTIONS)


def approx_top_words(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    w = cut_lineage(W.words(W.unique_messages(_t(spark, root).messages())).select("word"))
    return K.heavy_hitters(w, share)


# --- sketches -----------------------------------------------------------------

def approx_customers_per_label(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_distinct_per_group(purchased(spark, root), "label", "customer").select(
        "label", F.col("est").alias("est_customers")
    )


def approx_basket_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    sizes = B.baskets(purchased(spark, root), min_labels=-1)
    return K.approx_quantiles(sizes, "n_items").select("q", F.col("value").cast("int").alias("size_at_q"))


def sampled_frequent_itemsets(spark: SparkSession, root: str, min_support: float = M.MIN_SUPPORT_GROUP,
                              fraction: float = 0.2, seed: int = 1) -> DataFrame:
    """Itemsets of a sample of the baskets (more than 4 labels), scaled to full size."""
    b = B.baskets(purchased(spark, root), B.MIN_LABELS_GROUP).select("items")
    return K.sampled_frequent_itemsets(b, min_support, fraction, seed)

"""Mining, classification, clustering and rule-mining jobs over a warehouse folder."""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.order import ordered
from ledgerwatch.operators import calibration, classify, cluster, mining, rules
from ledgerwatch.plans import registry
from ledgerwatch.session import discard, materialize, scratch_path, ship_package
from ledgerwatch.sources.tables import Warehouse

log = logging.getLogger(__name__)


def mining_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, de-duplicated facts shared by training, clustering and rule mining."""
    return mining.mining_frame(spark, Warehouse(spark, data_dir).facts())


def mining_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.mining_quality(spark, Warehouse(spark, data_dir).facts())


def cleaning_counts(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> dict:
    """Cleaning counts that every saved run carries; they tell later whether the warehouse has changed."""
    return mining.mining_quality(spark, Warehouse(spark, data_dir).facts(), frame).first().asDict()


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.feature_vectors(mining_frame(spark, data_dir))


def mining_sample(spark: SparkSession, data_dir: str, n: int = 20_000, seed: int = 42) -> DataFrame:
    scratch_path(spark, "sample")
    return mining.mining_sample(mining_frame(spark, data_dir), n, seed)


def chronological_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.25) -> DataFrame:
    return classify.chronological_split(mining_frame(spark, data_dir), test_fraction)


def _fit(spark: SparkSession, data_dir: str, settings: classify.TreeSettings, frame: DataFrame | None = None):
    settings.check()
    frame = mining_frame(spark, data_dir) if frame is None else frame
    tagged = classify.tag_sides(classify.labelled_rows(frame), settings.test_fraction)
    tagged = tagged.transform(materialize)
    classify.check_split(tagged)
    model = classify.fit_tree(tagged.where(F.col("side") == "train"), settings)
    return tagged, model


def train_tree(spark: SparkSession, data_dir: str, depth: int = 4, min_leaf: int = 5, test_fraction: float = 0.25,
               criterion: str = "gini") -> DataFrame:
    """Fit the weighted tree on the train side and score the test side."""
    path = scratch_path(spark, "tree")
    tagged, model = _fit(spark, data_dir, classify.TreeSettings(depth, min_leaf, test_fraction, criterion))
    model.write().overwrite().save(f"{path}/model")
    test = tagged.where(F.col("side") == "test")
    return classify.score_with(model, test).select("tx_id", "step", "label", "score", "predicted")


def feature_importance(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    scratch_path(spark, "tree")
    _, model = _fit(spark, data_dir, classify.TreeSettings(**settings))
    return classify.feature_importance(model, spark)


def tree_node_table(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """The fitted tree's nodes with how many mining-frame rows reach each."""
    path = scratch_path(spark, "tree")
    _, model = _fit(spark, data_dir, classify.TreeSettings(**settings))
    nodes = classify.saved_nodes(spark, model, f"{path}/model")
    reach = classify.node_reach(nodes, mining_frame(spark, data_dir))
    return classify.tree_nodes(nodes).join(reach, "node", "left").transform(ordered("node"))


def train_tree_job(spark: SparkSession, data_dir: str, depth: int = 4, min_leaf: int = 5,
                   test_fraction: float = 0.25, criterion: str = "gini", runs_dir: str | None = None,
                   frame: DataFrame | None = None) -> DataFrame:
    """Train, evaluate and save a run: model, evaluation rows, then the run row (which activates it).

    Scoring always uses the newest saved run's model, so saving the run
    activates the new version; rolling metrics are kept per model version, so
    the new version's metrics start empty.
    """
    settings = classify.TreeSettings(depth, min_leaf, test_fraction, criterion)
    runs_dir = runs_dir or scratch_path(spark, "runs")
    tagged, model = _fit(spark, data_dir, settings, frame)
    scored = classify.score_with(model, tagged).withColumn("baseline", F.lit(0)).transform(materialize)
    summary = (scored.groupBy("side").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1)
                                          .alias("frauds"), F.min("step").alias("first_step"),
                                          F.max("step").alias("last_step")))
    metrics = classify.confusion(scored, "label", "predicted", by=["side"])
    baseline = (classify.confusion(scored.where(F.col("side") == "test"), "label", "baseline", by=["side"])
                .withColumn("side", F.lit("baseline")))
    sides = summary.unionByName(summary.where(F.col("side") == "test").withColumn("side", F.lit("baseline")))
    report = (sides.join(metrics.unionByName(baseline).drop("rows"), "side", "inner")
              .select(F.col("side").alias("split"), "rows", "frauds", F.col("first_step").cast("int"),
                      F.col("last_step").cast("int"), "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1")
              .transform(ordered("split"))).transform(materialize)
    version = f"cart-{uuid.uuid4().hex[:10]}"
    evaluations = scored.where(F.col("side") == "test").select(
        "tx_id", F.col("label").alias("actual"), "predicted", "score")
    cutoff = tagged.select("cutoff_step").first()["cutoff_step"]
    warnings = classify.classification_warnings(report.where(F.col("split") == "test"))
    run_report = {"run_id": version, "kind": "classification", "algorithm": "CART decision tree",
                  "settings": settings.__dict__, "split": {"cutoff_step": cutoff},
                  "quality": cleaning_counts(spark, data_dir, frame),
                  "metrics": [r.asDict() for r in report.collect()], "warnings": warnings}
    registry.write_run(spark, runs_dir, version, "classification", run_report, evaluations, "model_evaluations",
                       model)
    return report


def guarded_retrain_job(spark: SparkSession, data_dir: str, runs_dir: str | None = None) -> DataFrame:
    """Train a candidate and activate it only if it beats the stored predictions on the same later transactions.

    The candidate, its test rows and the decision are saved in any case.  Only a run of the kind
    ``classification`` is ever active, so a rejected candidate is saved as ``rejected classification``
    and the active model and its rolling metrics stay.
    """
    settings = classify.TreeSettings()
    runs_dir = runs_dir or scratch_path(spark, "runs")
    tagged, model = _fit(spark, data_dir, settings, mining.predicted_frame(spark, Warehouse(spark, data_dir).facts()))
    scored = classify.score_with(model, tagged.where(F.col("side") == "test")).transform(materialize)
    decision = classify.compare_predictions(scored).transform(materialize)
    result = decision.first().asDict()
    run_id = f"cart-{uuid.uuid4().hex[:10]}"
    report = {"run_id": run_id, "algorithm": "CART decision tree", "settings": settings.__dict__,
              "split": {"cutoff_step": result["cutoff_step"]}, "quality": cleaning_counts(spark, data_dir), "decision": result}
    evaluations = scored.select("tx_id", F.col("label").alias("actual"), "predicted", "score")
    kind = "classification" if result["approved"] else "rejected classification"
    registry.write_run(spark, runs_dir, run_id, kind, report | {"kind": kind}, evaluations, "model_evaluations", model)
    return decision


def score_calibration_job(spark: SparkSession, data_dir: str, runs_dir: str | None = None) -> DataFrame:
    """Fraud rates behind each saved model's scores, and the frauds to expect among its pending transactions.

    The curves are saved below ``runs_dir``, for ``calibration.calibrated`` to rate later scores with.
    """
    runs_dir = runs_dir or scratch_path(spark, "runs")
    wh = Warehouse(spark, data_dir)
    ship_package(spark)
    scores = calibration.score_counts(wh.model_evaluations()).transform(materialize)
    path = f"{runs_dir}/calibrations/{uuid.uuid4().hex}"
    calibration.fit_curves(scores).write.parquet(path)
    return calibration.expected_frauds(scores, spark.read.parquet(path), wh.facts())


def restore_or_train(spark: SparkSession, data_dir: str, runs_dir: str, **settings):
    """The newest saved model when its version matches the newest run; otherwise train and save a new run."""
    model, version = registry.active_model(spark, runs_dir)
    if model is not None:
        return model, version
    train_tree_job(spark, data_dir, runs_dir=runs_dir, **settings)
    return registry.active_model(spark, runs_dir)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.classification_metrics(Warehouse(spark, data_dir).model_evaluations())


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.pr_curve(Warehouse(spark, data_dir).model_evaluations())


def scaled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster.scale_features(mining_frame(spark, data_dir))


def stored_vectors(frame: DataFrame) -> DataFrame:
    """The scaled ``frame``, written once for the many scans of a clustering."""
    rows = frame.transform(materialize)
    scaled = cluster.scale_features(rows).transform(materialize)
    discard(rows)
    return scaled


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled_vectors(spark, data_dir).select("tx_id", "scaled")


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    scaled = scaled_vectors(spark, data_dir)
    return cluster.kmeans_assign(scaled, k).select("tx_id", "cluster")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster.pca_projection(scaled_vectors(spark, data_dir))


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster.elbow_curve(stored_vectors(mining_frame(spark, data_dir)))


def fitted_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    scratch_path(spark, "clusters")
    return cluster.kmeans_assign(stored_vectors(mining_frame(spark, data_dir)), k)


def silhouette(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return cluster.silhouette(fitted_clusters(spark, data_dir, k))


def cluster_profiles(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return cluster.cluster_profiles(fitted_clusters(spark, data_dir, k))


def cluster_job(spark: SparkSession, data_dir: str, k: int = 3, runs_dir: str | None = None,
                frame: DataFrame | None = None) -> DataFrame:
    """Cluster the mining frame and save the run.

    Every row's cluster and projection are written first, then the run row with
    profiles, elbow curve, silhouette and cleaning counts.
    """
    runs_dir = runs_dir or scratch_path(spark, "runs")
    scaled = stored_vectors(mining_frame(spark, data_dir) if frame is None else frame)
    assigned = cluster.kmeans_assign(scaled, k).transform(materialize)
    run_id = f"kmeans-{uuid.uuid4().hex[:10]}"
    profiles = cluster.cluster_profiles(assigned).transform(materialize)
    projected = cluster.pca_projection(assigned, keep=("tx_id", "cluster")).transform(materialize)
    variance = projected.select("explained_variance").first()[0]
    report = {"run_id": run_id, "kind": "clustering", "algorithm": "K-means", "k": k,
              "quality": cleaning_counts(spark, data_dir, scaled),
              "profiles": [json.loads(r) for r in profiles.toJSON().collect()],
              "silhouette": cluster.silhouette(assigned).first()["silhouette"],
              "elbow": [r.asDict() for r in cluster.elbow_curve(scaled).collect()],
              "projection": {"table": "cluster_assignments", "columns": ["x", "y"], "explained_variance": variance}}
    registry.write_run(spark, runs_dir, run_id, "clustering", report,
                       projected.drop("explained_variance"), "cluster_assignments")
    return profiles.select("cluster", "rows", "labelled_rows", "confirmed").transform(ordered("cluster"))


def baskets(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    return rules.discretize(mining_frame(spark, data_dir) if frame is None else frame)


def basket_counts(spark: SparkSession, data_dir: str, frame: DataFrame | None = None) -> DataFrame:
    """Distinct baskets of the mining frame with their counts, materialised once.

    The table is bounded by the item vocabulary, however many rows the
    warehouse holds, and every mining step below reads it.
    """
    scratch_path(spark, "rules")
    return (baskets(spark, data_dir, frame).groupBy("items").agg(F.count(F.lit(1)).alias("_weight"))).transform(materialize)


def mined_itemsets(spark: SparkSession, data_dir: str, min_support: float) -> DataFrame:
    counts = basket_counts(spark, data_dir)
    return rules.frequent_itemsets(counts, min_support, weight="_weight").transform(materialize)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.05) -> DataFrame:
    return mined_itemsets(spark, data_dir, min_support).transform(ordered("size", "items"))


def association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.05,
                      min_confidence: float = 0.5) -> DataFrame:
    itemsets = mined_itemsets(spark, data_dir, min_support)
    return rules.association_rules(itemsets, min_confidence).transform(ordered("rule_id"))


def top_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01, min_confidence: float = 0.5,
              min_lift: float = 1.2, frame: DataFrame | None = None) -> DataFrame:
    """The strongest rules of the whole warehouse, with no label on the left."""
    counts = basket_counts(spark, data_dir, frame)
    if (counts.agg(F.sum("_weight").alias("n")).first()["n"] or 0) < 20:
        raise ValueError("rule mining needs at least 20 rows")
    itemsets = rules.frequent_itemsets(counts, min_support, weight="_weight").transform(materialize)
    return rules.top_rules(rules.association_rules(itemsets, min_confidence), min_lift)


def top_rules_run(spark: SparkSession, data_dir: str, runs_dir: str | None = None, frame: DataFrame | None = None,
                  **thresholds) -> DataFrame:
    """Mine the top rules and save them as an association run."""
    runs_dir = runs_dir or scratch_path(spark, "runs")
    best = top_rules(spark, data_dir, frame=frame, **thresholds).transform(materialize)
    run_id = f"apriori-{uuid.uuid4().hex[:10]}"
    report = {"run_id": run_id, "kind": "association", "thresholds": thresholds,
              "quality": cleaning_counts(spark, data_dir, frame),
              "rules": [json.loads(r) for r in best.toJSON().collect()]}
    registry.write_run(spark, runs_dir, run_id, "association", report)
    return best


def live_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each model version does on stored transactions, against its saved test rows."""
    wh = Warehouse(spark, data_dir)
    return classify.live_model_check(wh.facts(), wh.model_evaluations())


def model_refresh_job(spark: SparkSession, data_dir: str, runs_dir: str | None = None) -> DataFrame:
    """Train the tree, cluster and mine rules over the current warehouse, then list all saved runs.

    A part that the warehouse has too little data for saves no run; the others still run.
    The facts are cleaned once for all three.
    """
    runs_dir = runs_dir or scratch_path(spark, "runs")
    before = registry.saved_runs(spark, runs_dir)
    earlier = [] if before is None else [row["run_id"] for row in before.select("run_id").collect()]
    frame = mining_frame(spark, data_dir).transform(materialize)
    for job in (train_tree_job, cluster_job, top_rules_run):
        try:
            job(spark, data_dir, runs_dir=runs_dir, frame=frame)
        except ValueError as reason:
            log.warning("%s saved no run: %s", job.__name__, reason)
    wh = Warehouse(spark, data_dir)
    return registry.run_list(spark, runs_dir, earlier, wh.mining_runs(), wh.model_evaluations())

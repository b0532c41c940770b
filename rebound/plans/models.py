"""Return-risk modelling and segmentation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.context import run_dir
from rebound.ml import features as feats
from rebound.ml import risk_model, segments, validation
from rebound.operators import quantiles, risk
from rebound.plans.ingest import model_registry
from rebound.schema import LABEL, NUMERIC_FEATURES
from rebound.sources.feed import raw_fields, typed_rows
from rebound.sources.tables import read_feed_lines, read_purchases

SEED = 42
# Depth limit used by the forest jobs: each level is one more pass over the training rows for all
# 300 trees; 12 keeps the documented model shape.
FOREST_DEPTH = 12


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feats.require_rows(feats.training_rows(read_purchases(spark, tables_dir)))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feats.stratified_split(training_rows(spark, tables_dir), SEED).select("id", "split")


def one_hot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's feature names in vector order, fitted on all training rows."""
    rows = training_rows(spark, tables_dir)
    fitted = feats.feature_pipeline().fit(rows)
    names = feats.feature_names(fitted.stages)
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, feature_name string")


def standardise_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training_rows(spark, tables_dir)
    return feats.standardise(rows.select("id", *NUMERIC_FEATURES), feats.numeric_moments(rows))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feats.class_weights(training_rows(spark, tables_dir))


def impute_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feats.impute_features(read_purchases(spark, tables_dir))


def train_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, evaluate on held-out rows and save the model as the current one."""
    trained = risk_model.train_risk_model(read_purchases(spark, tables_dir), seed=SEED)
    registry = model_registry(spark, tables_dir)
    path = registry.new_model_path()
    risk_model.save(trained.model, path)
    registry.register(path)
    return trained.metrics.select(*risk_model.METRIC_COLUMNS)


def model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk model judged on each quarter of 2025, knowing only what was bought before."""
    return validation.backtest(read_purchases(spark, tables_dir), 2025)


def risk_error_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False alarms and missed returns of the risk model per attribute value."""
    return validation.errors_by_group(validation.cross_predictions(training_rows(spark, tables_dir)))


def input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the model inputs delivered in each calendar month (UTC) are from the purchase history's."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("file_modified") / 86400).cast("int"))
    delivered = typed_rows(raw_fields(read_feed_lines(spark, tables_dir)), F.date_format(day, "yyyy-MM").alias("month"))
    return validation.input_drift(read_purchases(spark, tables_dir), delivered)


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    trained = risk_model.train_random_forest(read_purchases(spark, tables_dir), max_depth=FOREST_DEPTH, seed=SEED)
    return trained.metrics.select(*risk_model.METRIC_COLUMNS)


def current_model(spark: SparkSession, tables_dir: str):
    path = model_registry(spark, tables_dir).current()
    if path is None:
        raise FileNotFoundError("no return-risk model is saved; run the training job first")
    return risk_model.load(path)


def score_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every purchase row with the saved model; fails when none is saved."""
    return scored_purchases(spark, tables_dir).select("id", "risk_score", "predicted_return")


def scored_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase rows with their scores by the saved model; fails when none is saved."""
    return risk_model.score(current_model(spark, tables_dir), read_purchases(spark, tables_dir))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = current_model(spark, tables_dir)
    return risk_model.feature_importance(model, feats.feature_names(model.stages))


def model_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save, reload in a fresh session and score all rows with both models."""
    purchases = read_purchases(spark, tables_dir)
    trained = risk_model.train_risk_model(purchases, seed=SEED)
    folder = run_dir(spark, "model_persistence")
    risk_model.save(trained.model, folder)
    risk_model.save(trained.model, folder)
    fresh = spark.newSession()
    reloaded = risk_model.load(folder, fresh)
    before = risk_model.score(trained.model, purchases).select("id", F.col("risk_score").alias("score_before"))
    after = risk_model.score(reloaded, read_purchases(fresh, tables_dir)).select("id", F.col("risk_score").alias("score_after"))
    return before.join(after, "id")


def _rounded_metrics(trained: risk_model.TrainedModel, name: str) -> DataFrame:
    cols = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    return trained.metrics.select(F.lit(name).alias("model"), *[F.bround(c, 4).alias(c) for c in cols])


def compare_models(purchases: DataFrame, forest_depth: int = FOREST_DEPTH):
    """Both classifiers on one split with standardised numerics."""
    split = risk_model.prepare_split(purchases, SEED)
    lr = risk_model.fit_and_evaluate(split, lambda w: risk_model.logistic_regression(w, 2000), scale=True)
    rf = risk_model.fit_and_evaluate(split, lambda w: risk_model.random_forest(300, forest_depth, SEED), scale=True)
    return split, lr, rf


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, lr, rf = compare_models(read_purchases(spark, tables_dir))
    return _rounded_metrics(lr, "logistic_regression").unionByName(_rounded_metrics(rf, "random_forest"))


def kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.kmeans_segments(training_rows(spark, tables_dir), seed=SEED)


def experiment_document(purchases: DataFrame) -> DataFrame:
    """One row holding the offline experiment: dataset summary, both models' metrics and
    the k-means cluster profiles, as nested columns ready for JSON."""
    split, lr, rf = compare_models(purchases)
    rows = split.drop("split")
    clusters = segments.kmeans_segments(rows, seed=SEED)
    profiles = segments.segment_profiles(rows.join(clusters, "id"))
    points = segments.standardised_points(rows).join(clusters, "id").checkpoint(eager=True)
    # Sampled at any size: the exact silhouette needs every pairwise distance.
    sil = round(segments.approx_silhouette(points).first()["silhouette"], 4)
    dataset = split.agg(
        F.count(F.lit(1)).alias("rows"),
        F.bround(F.avg(LABEL), 4).alias("return_rate"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.lit(SEED).alias("random_state"),
    )
    metrics = _rounded_metrics(lr, "logistic_regression").unionByName(_rounded_metrics(rf, "random_forest"))
    classification = metrics.agg(
        F.map_from_entries(
            F.collect_list(F.struct("model", F.struct("accuracy", "precision", "recall", "f1", "roc_auc")))
        ).alias("classification")
    )
    profile = F.struct("records", "return_rate", "average_price", "average_markdown", "average_rating")
    clustering = profiles.agg(
        F.struct(
            F.lit(4).alias("cluster_count"),
            F.lit(sil).alias("silhouette_score"),
            F.lit("sampled").alias("silhouette_method"),
            F.map_from_entries(F.collect_list(F.struct(F.col("cluster").cast("string"), profile))).alias("profiles"),
        ).alias("clustering")
    )
    return dataset.select(
        F.struct("*").alias("dataset"),
        classification.scalar().alias("classification"),
        clustering.scalar().alias("clustering"),
    )


def experiment_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the experiment as one JSON document and return it as read back."""
    folder = run_dir(spark, "experiment_json")
    experiment_document(read_purchases(spark, tables_dir)).coalesce(1).write.json(folder)
    return spark.read.json(folder)


def train_and_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the model, score every row, rank the 20 riskiest products with
    their top reason and relative tier."""
    train_risk_model(spark, tables_dir).collect()
    return risk.ranked_products(scored_purchases(spark, tables_dir)).orderBy("rank")


def approx_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantiles.approx_medians(read_purchases(spark, tables_dir), NUMERIC_FEATURES)


def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products per category by HyperLogLog++ (1% relative standard deviation)."""
    purchases = read_purchases(spark, tables_dir)
    return (
        purchases.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.approx_count_distinct("product_id", 0.01).alias("products"), F.count(F.lit(1)).alias("records"))
    )


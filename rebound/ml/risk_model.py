"""Return-risk classifiers: train, evaluate on held-out rows, save, load and score.

The fitted model is one ``PipelineModel`` (categorical indexing, one-hot encoding,
assembly, classifier), so the encoding is saved and loaded with the classifier.
Logistic regression reproduces the usual "C = 1, L2, balanced class weights" objective:
Spark averages the weighted loss over the weight sum, so ``regParam = 1 / (C * sum(w))``
with standardisation off gives the same minimiser.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebound.context import ensure_checkpoint_dir
from rebound.functions import feature_label, predicted_flag
from rebound.ml import features as feats
from rebound.ml.forest import OneHotForest
from rebound.operators.evaluation import confusion_counts, exact_roc_auc, metric_columns
from rebound.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES

WEIGHT = "class_weight"
# Random forests: trees of this depth are as good as unlimited.
MAX_FOREST_DEPTH = 30


@dataclass
class TrainedModel:
    model: PipelineModel
    metrics: DataFrame
    feature_names: list[str]
    moments: dict | None = None


def logistic_regression(n_weight: float, max_iter: int = 1000, c: float = 1.0) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol=LABEL,
        weightCol=WEIGHT,
        regParam=1.0 / (c * n_weight),
        elasticNetParam=0.0,
        standardization=False,
        maxIter=max_iter,
        tol=1e-6,
    )


def random_forest(num_trees: int = 300, max_depth: int = MAX_FOREST_DEPTH, seed: int = 42) -> OneHotForest:
    return OneHotForest(
        categories=[f"{c}__idx" for c in CATEGORICAL_FEATURES],
        numerics=[f"{c}__filled" for c in NUMERIC_FEATURES],
        label=LABEL,
        weight=WEIGHT,
        trees=num_trees,
        depth=max_depth,
        seed=seed,
    )


def return_probability(df: DataFrame) -> DataFrame:
    return df.withColumn("risk_score", vector_to_array(F.col("probability")).getItem(1))


def prepare_split(purchases: DataFrame, seed: int = 42) -> DataFrame:
    """Training rows with their split, checkpointed so fitting and evaluation see one split."""
    spark = purchases.sparkSession
    ensure_checkpoint_dir(spark)
    rows = feats.require_rows(feats.training_rows(purchases))
    return feats.spread(feats.stratified_split(rows, seed)).checkpoint(eager=True)


def evaluate(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Held-out metrics: counts at probability > 0.5, class-1 metrics and exact AUC."""
    scored = return_probability(model.transform(test)).withColumn(
        "prediction", (F.col("risk_score") > 0.5).cast("int")
    ).select(LABEL, "risk_score", "prediction").checkpoint(eager=True)
    counts = confusion_counts(scored, LABEL, "prediction")
    auc = exact_roc_auc(scored, "risk_score", LABEL).first()["roc_auc"]
    return counts.select(
        *metric_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")),
        F.lit(auc).cast("double").alias("roc_auc"),
        F.col("tn").cast("bigint").alias("tn"),
        F.col("fp").cast("bigint").alias("fp"),
        F.col("fn").cast("bigint").alias("fn"),
        F.col("tp").cast("bigint").alias("tp"),
    )


def fit(train: DataFrame, estimator_factory) -> PipelineModel:
    """Encoding and classifier, fitted on training rows with balanced class weights."""
    weighted = feats.with_class_weights(train, WEIGHT).cache()
    weight_sum = weighted.agg(F.sum(WEIGHT)).first()[0]
    model = Pipeline(stages=[*feats.feature_pipeline().getStages(), estimator_factory(weight_sum)]).fit(weighted)
    weighted.unpersist()
    return model


def fit_and_evaluate(
    split: DataFrame, estimator_factory, scale: bool = False
) -> TrainedModel:
    """Fit encoding and classifier on the train rows with balanced weights; evaluate on test."""
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    moments = None
    if scale:
        moments = feats.numeric_moments(train)
        train, test = feats.standardise(train, moments), feats.standardise(test, moments)
    model = fit(train, estimator_factory)
    names = feats.feature_names(model.stages)
    train_rows = split.agg(F.count_if(F.col("split") == "train")).scalar()
    test_rows = split.agg(F.count_if(F.col("split") == "test")).scalar()
    metrics = evaluate(model, test).select(
        "*",
        train_rows.cast("bigint").alias("train_rows"),
        test_rows.cast("bigint").alias("test_rows"),
        F.lit(len(names)).cast("int").alias("feature_count"),
    )
    return TrainedModel(model, metrics, names, moments)


def train_risk_model(purchases: DataFrame, max_iter: int = 1000, seed: int = 42, scale: bool = False) -> TrainedModel:
    """Weighted L2 logistic regression on one-hot and numeric features (C = 1)."""
    split = prepare_split(purchases, seed)
    return fit_and_evaluate(split, lambda w: logistic_regression(w, max_iter), scale)


def train_random_forest(
    purchases: DataFrame, num_trees: int = 300, max_depth: int = MAX_FOREST_DEPTH, seed: int = 42, scale: bool = False
) -> TrainedModel:
    """Random forest with balanced class weights and sqrt(features) tried per split."""
    split = prepare_split(purchases, seed)
    return fit_and_evaluate(split, lambda w: random_forest(num_trees, max_depth, seed), scale)


METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1", "roc_auc", "tn", "fp", "fn", "tp", "train_rows", "test_rows", "feature_count"]


def score(model: PipelineModel, batch: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every row of ``batch`` with ``risk_score`` and ``predicted_return`` added.

    Inputs are filled as :func:`features.impute_features` does over the same batch; the
    rows' own values are not changed in the output.
    """
    filled = feats.impute_features(batch, F.struct("*").alias("_row"))
    scored = return_probability(model.transform(filled))
    return scored.select("_row.*", "risk_score", predicted_flag(F.col("risk_score"), threshold).alias("predicted_return"))


def feature_importance(model: PipelineModel, names: list[str], top_n: int = 15) -> DataFrame:
    """The ``top_n`` features with the largest absolute coefficient, ordered by signed value."""
    classifier = model.stages[-1]
    coefficients = classifier.coefficients.toArray().tolist()
    if len(coefficients) != len(names):
        raise ValueError("the model's encoding does not match its feature names; train it again")
    spark = SparkSession.getActiveSession()
    table = spark.createDataFrame(list(zip(names, coefficients)), "feature string, coefficient double")
    top = table.orderBy(F.desc(F.abs("coefficient")), "feature").limit(top_n)
    position = F.row_number().over(Window.orderBy("coefficient", "feature"))
    return top.select(
        position.cast("int").alias("position"), "feature", feature_label(F.col("feature")).alias("label"), "coefficient"
    )


def save(model: PipelineModel, path: str) -> None:
    """Save the model with its encoding; saving again to the same folder replaces it."""
    model.write().overwrite().save(path)


def load(path: str, session: SparkSession | None = None) -> PipelineModel:
    """Load a saved model, into another session than the active one if given."""
    reader = PipelineModel.read()
    return (reader.session(session) if session else reader).load(path)

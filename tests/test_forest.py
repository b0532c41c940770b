"""Random forests on built rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rebound.ml import risk_model
from rebound.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES


def test_forest_is_saved_with_its_encoding(spark, tmp_path):
    rng = random.Random(5)
    rows = [(k, *[rng.choice("abc") for _ in CATEGORICAL_FEATURES], *[rng.random() for _ in NUMERIC_FEATURES], k % 3 // 2) for k in range(300)]
    df = spark.createDataFrame(rows, ["id", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, LABEL]).withColumn(LABEL, F.col(LABEL).cast("int"))
    model = risk_model.fit(df, lambda w: risk_model.random_forest(5, 4))
    assert isinstance(model, PipelineModel)
    risk_model.save(model, str(tmp_path / "forest"))
    scores = lambda m: [r.risk_score for r in risk_model.score(m, df).orderBy("id").collect()]
    assert scores(risk_model.load(str(tmp_path / "forest"))) == scores(model)

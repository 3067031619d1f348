"""Classifier pipelines and the scoring projection.

Linear models (logistic regression, linear SVM) see the scaled feature
vector; tree models (random forest, gradient-boosted trees) see the raw one.
Every model is one ``Pipeline`` so the feature stages are fitted on training
rows only and saved together with the classifier.

Scores: ``raw_margin`` is element 1 of ``rawPrediction`` for every model (the
margin w.x + b for the linear models and boosted trees, the summed class-1
tree votes for the forest); ``probability`` is element 1 of ``probability``
when the model has one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarkflow.functions.columns import vector_element
from quarkflow.operators.features import (
    RAW_VECTOR,
    SCALED_VECTOR,
    assemble_features,
    scale_features,
)

LINEAR_MODELS = ("logreg", "linear_svm")
TREE_MODELS = ("random_forest", "gbt")

# Default hyperparameters of each model.
DEFAULTS = {
    "logreg": {"maxIter": 30, "regParam": 0.01, "elasticNetParam": 0.0},
    "random_forest": {"numTrees": 80, "maxDepth": 8, "featureSubsetStrategy": "auto",
                      "seed": 42},
    "gbt": {"maxIter": 50, "maxDepth": 5, "stepSize": 0.1, "maxBins": 32, "seed": 42},
    "linear_svm": {"maxIter": 30, "regParam": 0.1},
}


#: Memory (MB) per task for the statistics of tree nodes split together.  The grouping decides
#: which features a node may use, so a value that followed the cluster would change the trees.
TREE_MEMORY_MB = 32


def classifier(model: str, label: str = "label", **params):
    """The unfitted classifier stage for ``model`` with defaults overridden by ``params``."""
    settings = dict(DEFAULTS[model])
    if model == "random_forest":
        settings["maxMemoryInMB"] = TREE_MEMORY_MB
    settings.update(params)
    if model == "logreg":
        return LogisticRegression(featuresCol=SCALED_VECTOR, labelCol=label, **settings)
    if model == "linear_svm":
        return LinearSVC(featuresCol=SCALED_VECTOR, labelCol=label, **settings)
    if model == "random_forest":
        return RandomForestClassifier(featuresCol=RAW_VECTOR, labelCol=label, **settings)
    if model == "gbt":
        return GBTClassifier(featuresCol=RAW_VECTOR, labelCol=label, **settings)
    raise ValueError(f"unknown model {model!r}")


def model_pipeline(model: str, features: list[str], label: str = "label",
                   handle_invalid: str = "error", **params) -> Pipeline:
    """Feature stages plus classifier: assembly and scaling for linear models, assembly for trees."""
    stages = [assemble_features(features, RAW_VECTOR, handle_invalid)]
    if model in LINEAR_MODELS:
        stages.append(scale_features(RAW_VECTOR, SCALED_VECTOR))
    stages.append(classifier(model, label, **params))
    return Pipeline(stages=stages)


def has_probability(model: PipelineModel | Pipeline | str) -> bool:
    """Whether the model's scored rows carry a probability vector."""
    if isinstance(model, str):
        return model != "linear_svm"
    stages = model.stages if isinstance(model, PipelineModel) else model.getStages()
    return not isinstance(stages[-1], LinearSVC) and \
        type(stages[-1]).__name__ != "LinearSVCModel"


def scored_columns(scored: DataFrame, keep: list[str], with_probability: bool) -> DataFrame:
    """Project scored rows to ``keep`` + raw_margin [+ probability] + prediction."""
    cols = [F.col(c) for c in keep] + [vector_element("rawPrediction", 1).alias("raw_margin")]
    if with_probability:
        cols.append(vector_element("probability", 1).alias("probability"))
    cols.append(F.col("prediction"))
    return scored.select(*cols)


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Append margin, probability (when available) and prediction to each row, row-wise."""
    return scored_columns(model.transform(df), keep, has_probability(model))

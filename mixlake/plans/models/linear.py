"""Train linear models with features defined as SQL expressions.

String features are categorical and numeric features are used as is. Both are hashed, so models need no
vocabulary and handle nulls and unseen categories. Each model is saved with its feature expressions, to ``path``
or the shared scratch directory, so the result of ``PipelineModel.load`` can score raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from mixlake.operators.frames import (
    aggregate,
    create_local_df,
    alias_expressions,
    union_all,
)
from mixlake.session import checkpoint, make_scratch_path

NUM_HASHED_FEATURES = 2**13

_CONVERGENCE_PARAMS = {"maxIter": 50, "tol": 1e-3}


@dataclass(frozen=True)
class FeatureSpec:
    """A model's feature expressions. They may reference ``helpers``, and each helper may reference earlier ones."""

    expressions: Mapping[str, str]
    helpers: Mapping[str, str] = field(default_factory=dict)

    @property
    def stage(self) -> SQLTransformer:
        """The pipeline stage that adds the helper and feature columns to raw rows."""
        columns = ", ".join(alias_expressions({**self.helpers, **self.expressions}))
        return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def categorical_feature(expr: str) -> str:
    """Build a categorical feature expression, with nulls mapped to the ``unknown`` category."""
    return f"coalesce(string({expr}), 'unknown')"


def clipped_feature(expr: str, low: float, high: float) -> str:
    """Build a numeric feature expression that clips outliers to the bounds. Null and NaN yield null."""
    return f"if(NOT isnan({expr}) AND {expr} IS NOT NULL, greatest(least(double({expr}), {high}), {low}), NULL)"


def fit_classifier(
    train_df: DataFrame,
    features: FeatureSpec,
    label: str,
    penalty: float,
    path: str | None = None,
) -> PipelineModel:
    """Fit a logistic regression for the boolean ``label``, collapsing duplicate examples into weighted rows."""
    group_keys = [*features.expressions, f"double({label}) AS label"]
    weighted_df = aggregate(
        features.stage.transform(train_df), group_keys, weight="double(count(*))"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, predictionCol="", **_CONVERGENCE_PARAMS
    )
    return _fit_pipeline(weighted_df, features, estimator, path)


def fit_regression(
    train_df: DataFrame,
    features: FeatureSpec,
    label: str,
    penalty: float,
    path: str | None = None,
) -> PipelineModel:
    """Fit a ridge regression for ``label``. Examples with equal features become one weighted row with their mean label."""
    features_df = features.stage.transform(train_df)
    weighted_df = aggregate(
        features_df,
        features.expressions,
        label=f"avg({label})",
        weight="double(count(*))",
    )
    return _fit_pipeline(
        weighted_df,
        features,
        LinearRegression(weightCol="weight", regParam=penalty, **_CONVERGENCE_PARAMS),
        path,
    )


def with_probability(
    model: PipelineModel, df: DataFrame, output_column: str
) -> DataFrame:
    """Add the classifier's positive-class probability as ``output_column``."""
    return (
        model.transform(df)
        .withColumn(output_column, vector_to_array("probability")[1])
        .selectExpr(*df.columns, output_column)
    )


def _fit_pipeline(
    weighted_df: DataFrame,
    features: FeatureSpec,
    estimator: Predictor,
    path: str | None,
) -> PipelineModel:
    """Fit and save the pipeline. Two low-weight, featureless rows act as a prior, so empty input still yields a model."""
    spark = weighted_df.sparkSession
    prior_df = create_local_df(
        spark, [(0.0, 0.1), (1.0, 0.1)], "label double, weight double"
    )
    hasher = FeatureHasher(
        inputCols=list(features.expressions),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    model = estimator.fit(
        hasher.transform(
            checkpoint(union_all([weighted_df, prior_df]).hint("rebalance"))
        )
    )
    path = path or make_scratch_path(spark, "model")
    PipelineModel([features.stage, hasher, model]).save(path)
    # Reload the model to drop the training summary, which would otherwise be serialized with the tasks.
    return PipelineModel.load(path)

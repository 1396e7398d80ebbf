"""Logistic regression with the fitted model stored as a small table of weights."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, inline, lit, struct

from tallyfolio.sources.schemas import TEXT, Table
from tallyfolio.sources.scratch import materialize

_INTERCEPT = "intercept"


def weights_table(name: str) -> Table:
    return Table(name, {"feature": TEXT, "weight": "double"}, key=("feature",))


def _round_feature(feature: str) -> Column:
    """Round a feature to one decimal place, consistently for training and scoring."""
    return F.round(col(feature).cast("double"), 1)


def fit_weights(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    never_negative: bool = False,
) -> DataFrame:
    """Fit the boolean ``label`` on the non-null ``features`` and return the feature weights and intercept.

    Features are rounded to one decimal and duplicate examples are aggregated into sample weights, so the full
    dataset is scanned once and the optimizer iterates over far fewer rows. One all-zero example per class is
    added as a prior, so training succeeds even on single-class or empty input.
    """
    spark = train_df.sparkSession
    rounded_features = [_round_feature(feature).alias(feature) for feature in features]
    prior_df = spark.range(2, numPartitions=1).selectExpr(
        "double(id)", *("0d" for _ in features)
    )
    weighted_df = (
        train_df.select(col(label).cast("double"), *rounded_features)
        .union(prior_df)
        .groupBy(label, *features)
        .count()
    )
    estimator = LogisticRegression(
        labelCol=label, weightCol="count", regParam=1e-3, maxIter=40, tol=1e-3
    )
    if never_negative:
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(features), [0.0] * len(features))
        )
    model = estimator.fit(
        materialize(weighted_df).withColumn(
            "features", array_to_vector(array(*features))
        )
    )
    weights = {
        _INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }
    rows = [
        struct(lit(name).alias("feature"), lit(weight).alias("weight"))
        for name, weight in weights.items()
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def predict_probability(weights_df: DataFrame) -> Column:
    """Build a probability expression over the feature columns from ``weights_df``, which has one row per feature."""
    terms = [
        lit(weight) if feature == _INTERCEPT else _round_feature(feature) * weight
        for feature, weight in sorted(weights_df.collect())
    ]
    return 1 / (1 + exp(-reduce(add, terms)))

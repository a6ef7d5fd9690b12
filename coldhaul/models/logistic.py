"""Logistic regression whose result is a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, rint

from coldhaul.sources.scratch import materialize

# Training rows whose features agree to this precision become one weighted row, so that the
# optimiser's many passes read a small table.
RESOLUTION = 0.05


def fit_logistic_regression(
    training: DataFrame, label: str, features: Sequence[Column]
) -> Column:
    """Learn the chance of a boolean label from features that are never null.

    The returned expression scores any rows that have the features' inputs, inside generated
    code. If the training rows lack either outcome, it is their smoothed base rate.
    """
    rounded = [
        rint(feature.cast("double") / RESOLUTION) * RESOLUTION for feature in features
    ]
    names = [f"x{index}" for index in range(len(features))]
    examples = materialize(
        training.select(col(label).cast("int"), *rounded)
        .toDF("label", *names)
        .groupBy("label", *names)
        .count()
    )
    outcomes = dict(examples.groupBy("label").sum("count").collect())
    if len(outcomes) < 2:
        return lit((outcomes.get(1, 0) + 1) / (sum(outcomes.values()) + 2))

    vectors = examples.withColumn("features", array_to_vector(array(*names)))
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(vectors)
    terms = (
        float(weight) * x.cast("double")
        for weight, x in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))

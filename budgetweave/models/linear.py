"""Linear models that are fitted by Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    zeroifnull,
)

from budgetweave.sources.workspace import cached

# Floating-point sums vary slightly with task completion order. Weights are rounded to this many
# decimals so that the same examples give the same predictions.
_WEIGHT_DECIMALS = 4


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, treating null as 0."""
    return greatest(least(zeroifnull(value), lit(limit)), lit(-limit))


def fit_linear_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a least-squares model and return its prediction column, or 0 if there are no examples."""
    with cached(_prepare_training_data(examples, features, label)) as training_df:
        min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return lit(min_label or 0.0)
        model = LinearRegression(solver="normal", regParam=1e-3).fit(training_df)
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability that ``label`` is true.

    If either class is missing, fall back to a constant from Laplace's rule of succession.
    """
    with cached(_prepare_training_data(examples, features, label)) as training_df:
        count, positive_count = training_df.agg(
            F.count("*"), count_if(col("label") == 1)
        ).first()
        if positive_count in (0, count):
            return lit((positive_count + 1) / (count + 2))
        model = LogisticRegression(regParam=1 / count, maxIter=50, tol=1e-5).fit(
            training_df
        )
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients, model.intercept)))


def _prepare_training_data(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*features))
    return examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    terms = zip([lit(1.0), *features], [intercept, *weights], strict=True)
    return sum(
        feature * round(float(weight), _WEIGHT_DECIMALS) for feature, weight in terms
    )

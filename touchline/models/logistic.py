"""Logistic regression that trains on pre-aggregated examples and scores with a native column expression."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    rint,
)

from touchline.session import materialize, scratch_folder

# Clip log odds to this magnitude so that probabilities are never exactly 0 or 1.
_MAX_LOG_ODDS = 12.0


def fit_probability(
    examples: DataFrame,
    label: Column,
    features: Mapping[str, Column],
    step: float = 0.25,
) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as an expression over ``features``.

    For training, features are quantized to multiples of ``step`` and identical examples are aggregated. Every
    example contributes, but the solver iterates over a table that barely grows with the input. A constant
    is returned without fitting only when there are no positive or no negative examples.
    """
    quantized_features = [
        (rint(feature / step) * step).alias(name) for name, feature in features.items()
    ]
    with scratch_folder(examples.sparkSession, "logistic") as scratch_dir:
        bin_counts = materialize(
            examples.groupBy(*quantized_features).agg(
                count("*").alias("rows"), count_if(label).alias("hits")
            ),
            scratch_dir,
        )
        num_rows, num_positives = (
            total or 0 for total in bin_counts.agg(F.sum("rows"), F.sum("hits")).first()
        )
        if num_positives in (0, num_rows):
            return lit((num_positives + 0.5) / (num_rows + 1))
        # The L2 penalty is equivalent to a standard normal prior on each coefficient, so it weakens with more data.
        fisher_information = num_positives * (num_rows - num_positives) / num_rows
        model = GeneralizedLinearRegression(
            family="binomial", weightCol="rows", regParam=1 / fisher_information
        ).fit(
            bin_counts.select(
                array_to_vector(array(*features)).alias("features"),
                (col("hits") / col("rows")).alias("label"),
                "rows",
            )
        )
    terms = (
        feature * float(weight)
        for feature, weight in zip(features.values(), model.coefficients)
    )
    log_odds = least(
        greatest(sum(terms, model.intercept), lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS)
    )
    return 1 / (1 + exp(-log_odds))

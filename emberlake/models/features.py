"""Linear models over categorical features."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bround, col, concat_ws, expr, lit

_MAX_CATEGORIES = 2**31 - 1
# Digits beyond this precision are floating-point noise that depends on task completion order.
_DECIMALS = 6


def feature_tokens(features: Mapping[str, Column]) -> Column:
    """Build the `traits` column with one "name=value" token per feature. Null is its own category."""
    string_cols = {name: value.cast("string") for name, value in features.items()}
    return array(
        *(concat_ws("=", lit(name), string_cols[name]) for name in string_cols)
    ).alias("traits")


def aggregate_training_rows(df: DataFrame, label: str) -> DataFrame:
    """Group by `traits`, returning the mean `label` and the row count as `weight`.

    A linear model fits the same on these weighted rows as on the originals, and their count depends
    on feature cardinality rather than on table size.
    """
    aggregates = (expr(f"avg({label}) AS label"), expr("count(*) AS weight"))
    return df.groupBy("traits").agg(*aggregates)


def fit_and_predict(
    estimator: Estimator, train_df: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    """Fit on one-hot encoded feature tokens, however rare, and add `prediction` to `scoring_df`.

    Unseen tokens are ignored. For classifiers, the prediction is the probability of label 1.
    """
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_CATEGORIES
    )
    predictions = (
        Pipeline(stages=[vectorizer, estimator]).fit(train_df).transform(scoring_df)
    )
    is_classifier = "probability" in predictions.columns
    prediction = (
        vector_to_array(col("probability"))[1] if is_classifier else "prediction"
    )
    return predictions.withColumn("prediction", bround(prediction, _DECIMALS))

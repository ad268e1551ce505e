"""Logistic regression on categorical features, shared by the prediction models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.scratch import materialize

# Feature hashing keeps the model size fixed regardless of feature cardinality.
_N_HASHED_FEATURES = 4096


def predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: list[str],
    label: str,
    prior_precision: float = 4.0,
) -> DataFrame:
    """Fit on ``training_df`` and add a ``score`` column to ``scoring_df``: the probability that ``label`` is true.

    Identical training examples are pre-aggregated, so the optimizer iterates over a small table of weighted rows
    instead of the full dataset. Coefficients have a Gaussian prior with ``prior_precision`` (L2 regularization),
    which shrinks rare categories towards the mean and weakens as the training set grows. If the training data has
    only one class, the score is that class's label (0 or 1); if it is empty, the score is 0.5.
    """
    weighted_examples = materialize(
        training_df.groupBy(*features, F.col(label).cast("double").alias("label")).agg(
            F.count("*").alias("weight")
        ),
        "training-counts",
    )
    class_counts = dict(weighted_examples.groupBy("label").sum("weight").collect())
    if len(class_counts) < 2:
        return scoring_df.withColumn("score", F.lit(next(iter(class_counts), 0.5)))

    hasher = FeatureHasher(
        inputCols=features,
        categoricalCols=features,
        outputCol="features",
        numFeatures=_N_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=prior_precision / sum(class_counts.values()),
        standardization=False,
        tol=1e-5,
    )
    model = regression.fit(hasher.transform(weighted_examples))
    score = vector_to_array("probability")[1].alias("score")
    return model.transform(hasher.transform(scoring_df)).select(
        *scoring_df.columns, score
    )

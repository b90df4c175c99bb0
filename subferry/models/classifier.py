"""Logistic regression on coarse features, trained on aggregated counts.

Accounts with the same features and label are aggregated into one weighted example. Training therefore
scans the large table once and iterates over an aggregate that barely grows with the input.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.sources.scratch import materialize, create_scratch_folder

TRAIN = "train"
TEST = "test"
# Accounts whose latest row has an ord divisible by this are held out from training.
TEST_SPLIT_MODULUS = 5

_HASHED_FEATURES = 2**13
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4
# L2 regularization strength, in accounts: a feature needs about this many occurrences to have an effect.
_PRIOR_ACCOUNTS = 5.0


def fold() -> Column:
    """Assign a labeled account to the train or test split."""
    return F.when(F.col("ord") % TEST_SPLIT_MODULUS == 0, TEST).otherwise(TRAIN)


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the Spark session, which can break task serialization.
    """
    path = f"{create_scratch_folder(spark, 'model')}/model"
    model.save(path)
    return LogisticRegressionModel.load(path)


def with_class_probabilities(
    accounts: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Add ``chances``, a map from each ``label`` seen in training to its predicted probability.

    Trains on rows whose ``fold`` is ``train``. String features are categorical and numeric ones are linear; null
    or unseen values contribute nothing. ``label`` must have low cardinality, and ``accounts`` is scanned twice.
    """
    examples = materialize(
        accounts.filter(F.col("fold") == TRAIN).groupBy(*features, label).count()
    )
    class_counts = dict(examples.groupBy(label).agg(F.sum("count")).collect())
    labels = F.lit(sorted(class_counts)).cast(
        f"array<{accounts.schema[label].dataType.simpleString()}>"
    )
    if len(class_counts) < 2:
        return accounts.withColumn(
            "chances",
            F.map_from_arrays(labels, F.array_repeat(F.lit(1.0), len(class_counts))),
        )

    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    regression = LogisticRegression(
        labelCol="class",
        weightCol="count",
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        regParam=_PRIOR_ACCOUNTS / sum(class_counts.values()),
        standardization=False,
    )
    model = regression.fit(
        hasher.transform(
            examples.withColumn("class", F.array_position(labels, F.col(label)) - 1)
        )
    )
    scored = _strip_training_summary(model, accounts.sparkSession).transform(
        hasher.transform(accounts)
    )
    return scored.select(
        *accounts.columns,
        F.map_from_arrays(labels, vector_to_array("probability")).alias("chances"),
    )

"""Out-of-fold scoring: each row is scored by a model that was not trained on its label."""

from collections import Counter
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName
from shopdex.sources.workspace import materialize

NUM_FOLDS = 3
NEUTRAL_SCORE = 0.5

# Partition sums are merged in nondeterministic order, so a score's last digits vary between runs.
SCORE_DIGITS = 6


def assign_fold(*group_cols: ColumnOrName) -> Column:
    """Assign a fold by hashing the group columns, so each group's rows are held out together."""
    return F.pmod(F.xxhash64(*group_cols), NUM_FOLDS).cast("int").alias("fold")


def assemble_features(features: Mapping[str, Column]) -> Column:
    """Combine numeric and boolean columns into a ``features`` array, replacing nulls with zero."""
    values = F.array(*[feature.cast("double") for feature in features.values()])
    return F.transform(values, F.zeroifnull).alias("features")


def cross_fit(training: DataFrame, estimator: Estimator) -> list[Model | None]:
    """Return one model per fold, fitted on the other folds, or None if they have under two classes.

    ``training`` must have ``features``, ``label`` and ``fold`` columns. A ``weight`` column is
    added to balance the classes.
    """
    fold_label_counts = training.groupBy("fold", "label").count().collect()

    def fit_fold(held_out_fold: int) -> Model | None:
        class_counts = Counter()
        for fold, label, count in fold_label_counts:
            if fold != held_out_fold:
                class_counts[label] += count
        if len(class_counts) < 2:
            return None
        mean_class_size = class_counts.total() / len(class_counts)
        weight = F.coalesce(
            *[
                F.when(F.col("label") == c, mean_class_size / n)
                for c, n in class_counts.items()
            ]
        )
        train_split = training.where(F.col("fold") != held_out_fold).withColumn(
            "weight", weight
        )
        return estimator.copy().fit(train_split)

    inherit_session = inheritable_thread_target(training.sparkSession)
    with ThreadPoolExecutor(NUM_FOLDS) as pool:
        futures = [
            pool.submit(inherit_session(fit_fold), fold) for fold in range(NUM_FOLDS)
        ]
    return [future.result() for future in futures]


def score_out_of_fold(examples: DataFrame) -> DataFrame:
    """Replace ``features`` with ``score``, the out-of-fold probability that ``truth`` is true.

    Rows with a null ``truth`` are also scored. Folds with no trainable model get ``NEUTRAL_SCORE``.
    """
    materialized = materialize(examples)
    training = materialized.where("truth IS NOT NULL").select(
        "fold",
        array_to_vector("features").alias("features"),
        F.col("truth").cast("double").alias("label"),
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.003, maxIter=30, tol=1e-4
    )
    probabilities = [
        F.when(F.col("fold") == fold, _predict_probability(model))
        for fold, model in enumerate(cross_fit(training, estimator))
        if model is not None
    ]
    score = F.round(F.coalesce(*probabilities, F.lit(NEUTRAL_SCORE)), SCORE_DIGITS)
    return materialized.withColumn("score", score).drop("features", "fold")


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Express the model as a column expression, so all folds can be scored in one pass."""
    weights = F.lit(model.coefficients.toArray().tolist())
    terms = F.zip_with("features", weights, lambda value, weight: value * weight)
    return 1 / (
        1 + F.exp(-F.aggregate(terms, F.lit(model.intercept), lambda acc, x: acc + x))
    )

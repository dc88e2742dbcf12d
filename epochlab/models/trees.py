"""Decision trees on binned features, cross-fitted to produce out-of-fold predictions.

Features are small integers, so input of any size aggregates to a bounded table of counts.
The trees train on that table with the counts as sample weights, so no downsampling is needed.
Predictions are then joined back to the input rows on the same features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab import storage, study
from epochlab.concurrency import run_together
from epochlab.functions.numbers import truncating_div
from epochlab.operators.groups import union_tables

MAX_BIN = 62

_TREE_SETTINGS = {
    "maxDepth": 5,
    "maxBins": MAX_BIN + 2,
    "minWeightFractionPerNode": 0.001,
    "seed": study.DEFAULT_SEED,
}

# Each class gets one prior row with this weight, so a tree can be fitted even on empty training data.
_PRIOR_WEIGHT = 1e-3


def bin_value(value: Column, max_bin: int) -> Column:
    """Map a non-negative value to an integer bin from 0 to ``max_bin``, and null to -1."""
    if max_bin > MAX_BIN:
        raise ValueError(f"A feature can have bins up to {MAX_BIN}")
    return (
        F.when(value >= max_bin, max_bin)
        .otherwise(F.coalesce(F.floor(value), F.lit(-1)))
        .cast("int")
    )


def assign_fold(df: DataFrame, key: str, folds: int) -> Column:
    """Assign each ``key`` to a fold by splitting the observed hash range into equal-width buckets.

    Unlike hash modulo, this never puts all keys of a small table into one fold.
    """
    if folds < 2:
        raise ValueError("Holding a fold out takes at least two")
    key_hash = F.hash(key).cast("bigint")
    min_hash, max_hash = df.agg(F.min(key_hash), F.max(key_hash)).fillna(0).first()
    return truncating_div((key_hash - min_hash) * folds, max_hash - min_hash + 1).cast(
        "int"
    )


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )


def predict(tree: Model, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the tree's ``prediction`` column."""
    return tree.transform(_with_feature_vector(df, features)).select(
        *df.columns, "prediction"
    )


@dataclass(frozen=True)
class CrossFit:
    """A ``tree`` fitted on all folds, and row counts with out-of-fold predictions in ``held_out``."""

    features: Sequence[str]
    tree: Model
    held_out: DataFrame

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the out-of-fold ``prediction`` to the rows used for fitting.

        The broadcast table has at most one row per fold and combination of bins.
        """
        join_keys = ["fold", *self.features]
        predictions = self.held_out.select(*join_keys, "prediction").distinct()
        return df.join(F.broadcast(predictions), join_keys, "left")


def cross_fit(
    estimator_cls: type[DecisionTreeClassifier | DecisionTreeRegressor],
    df: DataFrame,
    features: Sequence[str],
    classes: int,
    folds: int,
) -> CrossFit:
    """Cross-fit on rows with a ``fold``, binned ``features`` and a ``target`` class (null if unknown)."""
    spark = df.sparkSession
    keys = ["fold", "target", *features]
    counts = df.groupBy(*keys).agg(F.count("*").cast("double").alias("weight"))
    # Candidate splits come from a sample, so fix the row order to keep them deterministic.
    counts = storage.materialize(counts.repartition(1).sortWithinPartitions(*keys))
    prior = spark.range(classes, numPartitions=1).select(
        F.col("id").cast("int").alias("target"),
        F.lit(_PRIOR_WEIGHT).alias("weight"),
        *(F.lit(0).alias(name) for name in features),
    )
    target_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}

    def fit_excluding_fold(fold: int) -> Model:
        labelled = counts.filter(F.col("target").isNotNull() & (F.col("fold") != fold))
        training = _with_feature_vector(
            union_tables([labelled, prior]), features
        ).withMetadata("target", target_metadata)
        return estimator_cls(
            labelCol="target", weightCol="weight", **_TREE_SETTINGS
        ).fit(training)

    # The last index matches no fold, so the last tree trains on all folds.
    *fold_trees, full_tree = run_together(
        spark, *(partial(fit_excluding_fold, fold) for fold in range(folds + 1))
    )
    held_out = union_tables(
        predict(fold_trees[fold], counts.filter(F.col("fold") == fold), features)
        for fold in range(folds)
    )
    return CrossFit(features, full_tree, held_out)

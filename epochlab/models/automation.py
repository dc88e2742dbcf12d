"""Predict automation level from speed, steering and lateral acceleration, without state codes."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab.functions import signals
from epochlab.functions.aggregates import sum_where
from epochlab.models import trees
from epochlab.operators.telemetry import number_and_classify_frames, number_trip_frames
from epochlab.study import AUTOMATION_LEVELS

FEATURES = ("speed_bin", "steering_bin", "lateral_bin")


def _build_features(frames: DataFrame) -> DataFrame:
    """Bin speed in steps of 2 mph, and steering and lateral acceleration by magnitude.

    Magnitude bins are narrowest near zero, the typical range under automation.
    """
    steering = F.abs(signals.finite_or_null("steering_wheel_position_deg"))
    lateral = F.abs(signals.finite_or_null("lateral_acceleration"))
    return frames.withColumns(
        {
            "speed_bin": trees.bin_value(signals.plausible_speed() / 2, 50),
            "steering_bin": trees.bin_value(3 * F.sqrt(steering), 15),
            "lateral_bin": trees.bin_value(6 * F.sqrt(lateral), 9),
        }
    )


def _predicted_level() -> Column:
    level = F.get(F.lit(list(AUTOMATION_LEVELS)), F.col("prediction").cast("int"))
    return level.alias("predicted_level")


def fit_levels(
    telemetry: DataFrame, num_folds: int = 2
) -> tuple[DataFrame, trees.CrossFit]:
    """Cross-fit the automation level classifier.

    Returns each frame's ``coded_level``, ``fold`` and ``predicted_level``, along with the fit.
    """
    frames = _build_features(number_and_classify_frames(telemetry)).withColumns(
        {
            "coded_level": F.when(~F.col("code_missing"), F.col("automation_level")),
            "fold": trees.assign_fold(telemetry, "trip_label_share", num_folds),
        }
    )
    training_data = frames.withColumn("target", signals.level_number("coded_level"))
    fit = trees.cross_fit(
        DecisionTreeClassifier,
        training_data,
        FEATURES,
        len(AUTOMATION_LEVELS),
        num_folds,
    )
    columns = ["trip_label_share", "frame", "coded_level", "fold", _predicted_level()]
    return fit.attach(frames).select(columns), fit


def score_levels(model_path: str, telemetry: DataFrame) -> DataFrame:
    """Return ``(trip_label_share, frame, predicted_level)`` using a saved model.

    State codes are not required.
    """
    model = DecisionTreeClassificationModel.load(model_path)
    predictions = trees.predict(
        model, _build_features(number_trip_frames(telemetry)), FEATURES
    )
    return predictions.select("trip_label_share", "frame", _predicted_level())


def held_out_accuracy(fit: trees.CrossFit) -> DataFrame:
    """Return one row with the held-out accuracy on coded frames and the majority-class baseline."""
    total_frames = F.sum("frames")
    return (
        fit.held_out.filter(F.col("target").isNotNull())
        .groupBy("target")
        .agg(
            F.sum("weight").alias("frames"),
            sum_where(F.col("prediction") == F.col("target"), F.col("weight")).alias(
                "hits"
            ),
        )
        .agg(
            total_frames.cast("bigint").alias("frames"),
            (F.sum("hits") / total_frames).alias("held_out_accuracy"),
            (F.max("frames") / total_frames).alias("majority_share"),
        )
    )

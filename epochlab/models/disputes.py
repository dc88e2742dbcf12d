"""Predict which frames a second annotator will dispute, using only the first annotation pass.

Annotators mostly disagree on glance boundaries and off-road glance locations, so the features are
a frame's label and its distance to the nearest label change. The model is a regression tree on a
0/1 target, because Spark's classifier would merge all leaves in which disputes are rare.
"""

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epochlab import storage, study
from epochlab.models import trees
from epochlab.operators.labels import build_label_spans, build_paired_spans
from epochlab.operators.spans import split_spans_by_cell, merge_runs, explode_to_frames

FEATURES = ("glance_label", "edge_distance")

_MAX_EDGE_DISTANCE = 8

# Ordered so that similar labels are adjacent. Unknown labels, such as typos, sort first.
_KNOWN_LABELS = (
    *study.OFF_ROAD_LABELS,
    *dict.fromkeys(study.UNCODABLE_LABELS + study.REJECTING_LABELS),
    study.ROAD_LABEL,
)


def _glance_cells(old_labels: DataFrame) -> DataFrame:
    glances = merge_runs(
        build_label_spans(label=old_labels), ["file"], "label"
    ).withColumns({"onset": F.col("first_frame"), "end": F.col("last_frame")})
    return split_spans_by_cell(glances)


def _build_features(spans: DataFrame) -> DataFrame:
    """Explode spans into per-frame features, ignoring boundaries with no adjacent label."""
    since_onset = F.when(F.col("before").isNotNull(), F.col("frame") - F.col("onset"))
    until_end = F.when(F.col("after").isNotNull(), F.col("end") - F.col("frame"))
    distance = F.least(since_onset, until_end, F.lit(_MAX_EDGE_DISTANCE))
    label_index = F.array_position(F.lit(list(_KNOWN_LABELS)), F.col("label"))
    encoded_spans = spans.withColumn(
        "glance_label", trees.bin_value(label_index, len(_KNOWN_LABELS))
    )
    return explode_to_frames(encoded_spans).withColumn(
        "edge_distance", trees.bin_value(distance, _MAX_EDGE_DISTANCE)
    )


def _clamped_risk() -> Column:
    """Clamp predictions to [0, 1], since floating-point error can push a leaf mean out of range."""
    return F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("risk")


def fit_dispute_risk(
    old_labels: DataFrame, new_labels: DataFrame, num_folds: int = 2
) -> tuple[DataFrame, trees.CrossFit]:
    """Cross-fit the dispute risk model on frames labeled in both passes.

    Returns ``(file, frame, disputed, fold, risk)`` for those frames, along with the fit.
    """
    paired_spans = build_paired_spans(old_labels, new_labels).withColumn(
        "disputed", F.col("old_label") != F.col("new_label")
    )
    glances = _glance_cells(old_labels).drop("first_frame", "last_frame")
    spans = storage.materialize(
        paired_spans.drop("old_label", "new_label")
        .join(glances, ["file", "cell"])
        .filter(F.col("first_frame").between(F.col("onset"), F.col("end")))
    )
    frames = _build_features(
        spans.withColumn("fold", trees.assign_fold(spans, "file", num_folds))
    )
    training_data = frames.withColumn("target", F.col("disputed").cast("int"))
    fit = trees.cross_fit(
        DecisionTreeRegressor, training_data, FEATURES, classes=2, folds=num_folds
    )
    return (
        fit.attach(frames).select("file", "frame", "disputed", "fold", _clamped_risk()),
        fit,
    )


def score_dispute_risk(model_path: str, old_labels: DataFrame) -> DataFrame:
    """Return ``(file, frame, risk)`` using a saved model, for epochs with only a first pass."""
    model = DecisionTreeRegressionModel.load(model_path)
    predictions = trees.predict(
        model, _build_features(_glance_cells(old_labels)), FEATURES
    )
    return predictions.select("file", "frame", _clamped_risk())


def held_out_auc(fit: trees.CrossFit) -> DataFrame:
    """Return one row with the exact held-out ROC AUC. Only distinct leaf predictions are ranked."""
    positives = F.col("disputed")
    negatives = F.col("agreed")
    negatives_below = F.sum(negatives).over(Window.orderBy("risk")) - negatives / 2
    return (
        fit.held_out.groupBy(_clamped_risk())
        .agg(
            F.sum(F.col("weight") * F.col("target")).alias("disputed"),
            F.sum(F.col("weight") * (1 - F.col("target"))).alias("agreed"),
        )
        .withColumn("outranked", negatives_below)
        .agg(
            F.sum(positives + negatives).cast("bigint").alias("frames"),
            F.try_divide(
                F.sum(positives * F.col("outranked")),
                F.sum(positives) * F.sum(negatives),
            ).alias("held_out_auc"),
        )
    )

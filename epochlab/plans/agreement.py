"""Batch jobs that measure the agreement and accuracy of the annotation passes."""

from pyspark.sql import DataFrame, SparkSession

from epochlab import storage, study
from epochlab.models import bootstrap, consensus, disputes
from epochlab.operators import agreement, annotations
from epochlab.operators.labels import (
    build_label_masks,
    build_label_spans,
    build_paired_spans,
)
from epochlab.sinks.tables import write_table
from epochlab.sources.tables import read_label_sets, read_passes, read_table
from epochlab.study import FOLDERS, Folders


def _read_paired_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_paired_spans(*read_passes(spark, data_dir))


def _read_spans_per_pass(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [build_label_spans(label=labels) for labels in read_passes(spark, data_dir)]


def label_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of first-pass and second-pass labels."""
    return agreement.confusion_matrix(_read_paired_spans(spark, data_dir))


def kappa_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Cohen's kappa between the passes, per subject and overall."""
    return agreement.cohen_kappa(
        _read_paired_spans(spark, data_dir), read_table(spark, data_dir, "trips")
    )


def pass_accuracy_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pass's per-label precision and recall against the mediation labels."""
    spans = build_label_spans(**read_label_sets(spark, data_dir))
    return agreement.accuracy_by_label(spans, ["old", "new"], truth="mediation")


def dispute_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge disputed frames into spans, classified as timing differences or label disagreements."""
    return agreement.find_disagreement_runs(_read_paired_spans(spark, data_dir))


def match_glances_between_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match first-pass glances to second-pass glances and compare their boundaries."""
    return agreement.match_glances(*_read_spans_per_pass(spark, data_dir))


def frame_offset_between_passes(
    spark: SparkSession, data_dir: str, *, max_shift: int = 5
) -> DataFrame:
    """Estimate the frame numbering offset between the passes for each epoch."""
    return agreement.best_frame_shift(*_read_spans_per_pass(spark, data_dir), max_shift)


def compare_10hz_with_30hz(
    spark: SparkSession, data_dir: str, *, folders: Folders = FOLDERS
) -> DataFrame:
    """Check the earlier 10 Hz coding against the second pass's 30 Hz labels of the same epochs."""
    docs = annotations.second_pass_exports(
        read_table(spark, data_dir, "annotation_docs"), folders
    )
    second_pass_spans = annotations.glance_spans(
        docs, read_table(spark, data_dir, "trips")
    ).dropna()
    coded_masks = build_label_masks(read_table(spark, data_dir, "coded_labels"))
    return agreement.compare_frame_rates(
        coded_masks, storage.materialize(second_pass_spans)
    )


def agreement_confidence_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    level: float = 0.95,
    seed: int = study.DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap a confidence interval for agreement, accounting for within-epoch correlation."""
    epoch_agreement = agreement.agreement_by_epoch(_read_paired_spans(spark, data_dir))
    return bootstrap.bootstrap_agreement_interval(epoch_agreement, level, seed=seed)


def consensus_labels(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Infer a label for each frame, weighting the three label sets by estimated error rates."""
    return consensus.infer_consensus_labels(
        list(read_label_sets(spark, data_dir).values()), iterations
    )


def predict_disputed_frames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, folds: int = 2
) -> DataFrame:
    """Predict disputed frames from the first pass, to prioritize a second annotator's work.

    Saves the ``model`` for ``score_dispute_risk`` and writes the table ``evaluation``.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "dispute-model")
    predictions, fit_result = disputes.fit_dispute_risk(
        *read_passes(spark, data_dir), folds
    )
    fit_result.tree.save(f"{out_dir}/model")
    write_table(disputes.held_out_auc(fit_result), f"{out_dir}/evaluation")
    return predictions

"""Batch jobs that analyse driving telemetry from the trip logs."""

from pyspark.sql import DataFrame, SparkSession

from epochlab import storage
from epochlab.models import automation
from epochlab.operators import catalog, telemetry
from epochlab.sinks.tables import write_table
from epochlab.sources.tables import read_table
from epochlab.study import FOLDERS, Folders


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.number_and_classify_frames(
        read_table(spark, data_dir, "telemetry")
    )


def classify_automation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify every trip frame by automation level.

    Writes the table ``frames``, which includes the signals and can be passed to
    ``join_epoch_frames``.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "automation")
    frames = write_table(_frames(spark, data_dir).drop("line_no"), f"{out_dir}/frames")
    return frames.select(
        "trip_label_share", "frame", "automation_level", "code_missing"
    )


def automation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum driving time and distance per subject and automation level."""
    trips = read_table(spark, data_dir, "trips")
    return telemetry.compute_exposure_by_subject(_frames(spark, data_dir), trips)


def automation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips into episodes of constant automation level to locate transfers of control."""
    return telemetry.find_automation_episodes(_frames(spark, data_dir))


def downsample_telemetry_10hz(
    spark: SparkSession, data_dir: str, *, folders: Folders = FOLDERS
) -> DataFrame:
    """Downsample the coded epochs' telemetry to 10 Hz to match their labels."""
    epochs = catalog.coded_epochs(read_table(spark, data_dir, "file_listing"), folders)
    return telemetry.downsample_epochs(_frames(spark, data_dir), epochs)


def epoch_driving_profile(
    spark: SparkSession, data_dir: str, *, folders: Folders = FOLDERS
) -> DataFrame:
    """Compute driving metrics for each coded epoch, for use in epoch selection."""
    epochs = catalog.coded_epochs(read_table(spark, data_dir, "file_listing"), folders)
    return telemetry.profile_epochs(_frames(spark, data_dir), epochs)


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each signal per automation level."""
    return telemetry.estimate_signal_quantiles(_frames(spark, data_dir))


def infer_automation_level(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, folds: int = 2
) -> DataFrame:
    """Predict the automation level from the signals, so missing codes need not default to L2.

    Saves the ``model`` for ``score_levels`` and writes the table ``evaluation``.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "automation-model")
    predictions, fit_result = automation.fit_levels(
        read_table(spark, data_dir, "telemetry"), folds
    )
    fit_result.tree.save(f"{out_dir}/model")
    write_table(automation.held_out_accuracy(fit_result), f"{out_dir}/evaluation")
    return predictions

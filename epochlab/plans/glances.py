"""Batch jobs that analyse subjects' glance behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlab import storage, study
from epochlab.models import clusters, off_road
from epochlab.operators import glances
from epochlab.operators.labels import build_label_spans
from epochlab.operators.telemetry import number_clip_frames
from epochlab.sinks.tables import write_table
from epochlab.sources.tables import read_table


def _read_published_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_label_spans(label=read_table(spark, data_dir, "labels_mediation"))


def _read_clip_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_clip_frames(read_table(spark, data_dir, "telemetry_clips"))


def glance_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the published per-frame labels into glances with start, end and duration."""
    return glances.number_glances(_read_published_spans(spark, data_dir))


def off_road_glance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute off-road glance metrics per epoch: total time, longest glance and long glances."""
    return glances.off_road_metrics(_read_published_spans(spark, data_dir))


def glance_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between glance locations per subject, across all coded epochs."""
    labels = read_table(spark, data_dir, "coded_labels")
    return glances.count_transitions(labels, read_table(spark, data_dir, "trips"))


def glance_share_by_automation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute glance shares per automation level, pooled and with subjects weighted equally."""
    labels = read_table(spark, data_dir, "labels_mediation")
    trips = read_table(spark, data_dir, "trips")
    return glances.compute_label_share_by_level(
        labels, _read_clip_frames(spark, data_dir), trips
    )


def glances_around_level_changes(
    spark: SparkSession, data_dir: str, *, seconds: int = 5
) -> DataFrame:
    """Compute the on-road glance share in the seconds around automation level changes."""
    spans = _read_published_spans(spark, data_dir)
    return glances.compute_road_share_around_transitions(
        spans, _read_clip_frames(spark, data_dir), seconds
    )


def approx_label_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clips and trip frames per coded label."""
    return glances.estimate_distinct_counts_by_label(
        read_table(spark, data_dir, "coded_labels")
    )


def cluster_epochs_by_glance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 4,
    seed: int = study.DEFAULT_SEED,
) -> DataFrame:
    """Cluster the coded epochs by glance profile, to check that a sample covers every cluster.

    Writes the table ``mean_profiles``.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "clusters")
    profiles = clusters.build_glance_profiles(
        read_table(spark, data_dir, "coded_labels")
    )
    assignments, mean_profiles = clusters.cluster_profiles(profiles, k, seed)
    write_table(mean_profiles, f"{out_dir}/mean_profiles")
    road_share = F.col("profile")[0].alias("road_share")
    return assignments.select("file", "n_rows", road_share, "cluster_id", "distance")


def fit_off_road_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how automation and speed change the odds of looking away from the road."""
    return off_road.fit_odds_ratios(
        _read_published_spans(spark, data_dir), _read_clip_frames(spark, data_dir)
    )

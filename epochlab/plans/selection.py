"""Batch jobs that screen and sample coded epochs for delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlab import storage, study
from epochlab.functions import names, paths
from epochlab.operators import catalog, delivery, overlaps, sampling
from epochlab.sinks.tables import AppendOnlyTable, write_table
from epochlab.sources.tables import read_table
from epochlab.study import FOLDERS, Folders


def parse_epoch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trip ID, start frame and clip ID from each listed file name."""
    parsed = catalog.parse_epoch_ids(read_table(spark, data_dir, "file_listing"))
    return parsed.select("in_path", "trip_id", "start_frame", "clip_id")


def screen_coded_epochs(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: Folders = FOLDERS,
    reject: Sequence[str] = study.REJECTING_LABELS,
) -> DataFrame:
    """Flag the coded epochs that have exactly two videos and no hard-to-annotate frames."""
    return sampling.screen_epochs(
        read_table(spark, data_dir, "file_listing"),
        read_table(spark, data_dir, "coded_labels"),
        read_table(spark, data_dir, "trips"),
        folders,
        reject,
    )


def select_epoch_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folders: Folders = FOLDERS,
    reject: Sequence[str] = study.REJECTING_LABELS,
    quota: int = study.CLIPS_PER_SUBJECT,
    seed: int = study.DEFAULT_SEED,
) -> DataFrame:
    """Draw a reproducible sample of eligible epochs for each subject that can fill the quota.

    Writes the table ``sample``.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "sample")
    listing = read_table(spark, data_dir, "file_listing")
    labels = read_table(spark, data_dir, "coded_labels")
    sampled_epochs = (
        sampling.select_coded_files(listing, folders)
        .transform(
            sampling.require_media, listing.filter(paths.is_under_folder(folders.clips))
        )
        .transform(sampling.drop_flagged_epochs, labels, reject)
        .transform(catalog.attach_trips, read_table(spark, data_dir, "trips"))
        .transform(storage.materialize)
        .transform(sampling.sample_per_group, "subject_id", "in_path", quota, seed)
    )
    columns = [
        "subject_id",
        "draw",
        "pool_size",
        "in_path",
        "clip_id",
        "trip_label_share",
    ]
    return write_table(sampled_epochs.select(columns), f"{out_dir}/sample")


def top_up_roster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folders: Folders = FOLDERS,
    quota: int = study.CLIPS_PER_SUBJECT,
    seed: int = study.DEFAULT_SEED,
) -> DataFrame:
    """Sample replacement epochs for subjects with fewer delivered epochs than the quota.

    Appends the delivered and sampled epochs to the table ``roster``. Reruns with the same
    ``out_dir`` are idempotent because previously sampled epochs count as delivered.
    """
    out_dir = storage.resolve_output_folder(spark, out_dir, "top-up")
    files = catalog.roster_files(read_table(spark, data_dir, "file_listing"), folders)
    trips = read_table(spark, data_dir, "trips")
    delivered = delivery.enrich_roster(files, trips).withColumn("drawn", F.lit(False))
    roster_table = AppendOnlyTable(spark, f"{out_dir}/roster", delivered.schema)
    existing_rows = roster_table.read()
    new_rows = delivered.join(existing_rows, "in_path", "left_anti")

    eligible = screen_coded_epochs(spark, data_dir, folders=folders).filter("eligible")
    slots = storage.materialize(
        sampling.sample_replacement_clips(
            existing_rows.unionByName(new_rows), eligible, quota, seed
        )
    )
    filled_slots = slots.filter("filled").withColumn(
        "trip_id", names.leading_number("clip_id")
    )
    epoch_name = names.epoch_name("trip_label_share", "clip_id")
    replacements = catalog.attach_trips(filled_slots, trips).withColumns(
        {
            "in_path": paths.build_path(folders.roster, epoch_name, "mp4"),
            "file": epoch_name,
            "sample_id": F.col("clip_id"),
            "drawn": F.lit(True),
        }
    )
    roster_table.append_unless_empty(
        new_rows.unionByName(replacements.select(delivered.columns))
    )
    return slots


def selection_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: Folders = FOLDERS,
    quota: int = study.CLIPS_PER_SUBJECT,
) -> DataFrame:
    """Count each subject's coded epochs that pass each screening step, and those delivered."""
    delivered = catalog.roster_clip_ids(
        read_table(spark, data_dir, "file_listing"), folders
    )
    screened = screen_coded_epochs(spark, data_dir, folders=folders)
    return sampling.count_selection_steps(screened, delivered, quota)


def sample_representativeness(
    spark: SparkSession, data_dir: str, *, folders: Folders = FOLDERS
) -> DataFrame:
    """Compare the label distribution of the delivered epochs with that of all coded epochs."""
    roster = catalog.roster_files(read_table(spark, data_dir, "file_listing"), folders)
    return sampling.compare_label_distributions(
        read_table(spark, data_dir, "coded_labels"), roster
    )


def overlapping_epochs(
    spark: SparkSession, data_dir: str, *, folders: Folders = FOLDERS
) -> DataFrame:
    """Find overlapping coded epochs and their merged frame ranges."""
    epochs = catalog.coded_epochs(read_table(spark, data_dir, "file_listing"), folders)
    return overlaps.describe_overlaps(epochs)


def thin_overlapping_epochs(
    spark: SparkSession, data_dir: str, *, folders: Folders = FOLDERS
) -> DataFrame:
    """Select the largest possible set of non-overlapping coded epochs."""
    epochs = catalog.coded_epochs(read_table(spark, data_dir, "file_listing"), folders)
    return overlaps.drop_overlapping_epochs(epochs)

"""Data quality checks to run on the inputs before relying on downstream results."""

from pyspark.sql import DataFrame, SparkSession

from epochlab.operators import quality
from epochlab.operators.catalog import list_csv_files
from epochlab.operators.groups import union_tables_with_source
from epochlab.operators.telemetry import number_clip_frames
from epochlab.sources.tables import read_label_sets, read_table
from epochlab.study import FOLDERS, Folders


def _read_label_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"coded": read_table(spark, data_dir, "coded_labels")} | read_label_sets(
        spark, data_dir
    )


def audit_loaded_files(
    spark: SparkSession, data_dir: str, *, folders: Folders = FOLDERS
) -> DataFrame:
    """Reconcile the label and clip tables with their source folders.

    A coded file with no rows silently passes label screening, so it should be loaded or removed.
    """
    listing = read_table(spark, data_dir, "file_listing")
    source_folders = {"coded": folders.coded_labels, **folders.review_sources}
    source_files = {
        source: list_csv_files(listing, folder)
        for source, folder in source_folders.items()
    }
    loaded_tables = _read_label_tables(spark, data_dir) | {
        "can": read_table(spark, data_dir, "telemetry_clips")
    }
    return quality.find_unmatched_files(
        union_tables_with_source("source", source_files),
        union_tables_with_source("source", loaded_tables),
    )


def missing_frame_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing frame ranges per source and epoch, for re-extraction or re-annotation."""
    clips = number_clip_frames(read_table(spark, data_dir, "telemetry_clips"))
    return quality.find_missing_ranges(clips, read_label_sets(spark, data_dir))


def repeated_frame_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate frame keys in each label set, which cause row fan-out during alignment."""
    return quality.find_duplicate_frames(_read_label_tables(spark, data_dir))


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels in use and flag spelling variants that exact comparisons would miss."""
    return quality.find_label_spelling_variants(
        union_tables_with_source("source", _read_label_tables(spark, data_dir))
    )


def export_span_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each export labels all 600 frames exactly once, with no gaps or invalid spans."""
    return quality.audit_spans(read_table(spark, data_dir, "annotation_docs"))


def telemetry_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each trip log has the constant 30 Hz rate that slicing by row position assumes."""
    return quality.audit_timestamps(read_table(spark, data_dir, "telemetry"))

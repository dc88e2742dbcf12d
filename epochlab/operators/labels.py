"""Normalize label tables to the format shared by the analyses: one label per epoch and frame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochlab.functions import names
from epochlab.operators.groups import with_costly_column
from epochlab.operators.masks import build_frame_masks
from epochlab.operators.spans import pack_label_sources


def normalize_file_to_epoch(labels: DataFrame) -> DataFrame:
    """Replace ``file`` with its epoch name, so that a file and its renamed copy share a key."""
    return with_costly_column(labels, "file", names.labelled_epoch())


def build_label_masks(labels: DataFrame, *keys: str) -> DataFrame:
    """Build masks per epoch and any extra ``keys``, skipping rows with a null frame or label.

    File names are normalized after the aggregation, when there are far fewer rows to process.
    """
    return normalize_file_to_epoch(
        build_frame_masks(labels.filter(F.col("label").isNotNull()), ["file", *keys])
    )


def build_label_spans(**tables: DataFrame) -> DataFrame:
    """Align label tables as packed spans, with one column per table named after its keyword.

    If a table has several labels for a frame, the smallest is kept.
    """
    return pack_label_sources(
        ["file"], **{name: build_label_masks(df) for name, df in tables.items()}
    )


def build_paired_spans(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return packed spans labelled in both passes, with ``old_label`` and ``new_label``."""
    return build_label_spans(old_label=old, new_label=new).dropna(
        subset=["old_label", "new_label"]
    )


def find_disputed_spans(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the spans from ``build_paired_spans`` whose old and new labels differ."""
    return build_paired_spans(old, new).filter(F.col("old_label") != F.col("new_label"))

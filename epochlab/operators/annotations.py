"""Convert annotation exports to per-frame labels.

An export labels spans of a video. Summaries and export selection operate on those spans, and only
the selected exports are exploded into frames. The operators also accept per-frame input.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab import storage, study
from epochlab.functions import names, paths
from epochlab.operators.catalog import attach_trips, parse_epoch_ids, roster_clip_ids
from epochlab.operators.groups import (
    first_per_group,
    filter_by_keys,
    union_tables,
    with_costly_column,
)
from epochlab.operators.spans import (
    as_spans,
    pack_label_sources,
    span_length,
    explode_to_frames,
)
from epochlab.study import FOLDERS, Folders

MEASURES = ("dataset", "filename", "uncodable", "framecount")
QUALITY_GATES = ("codable", "equal_counts")


def covers_frames(span: Column) -> Column:
    """Check that an export's span has both bounds and is not empty or reversed."""
    return span["span_end"] > span["span_start"]


def count_span_frames(spans: Column | str) -> Column:
    """Count the frames an array of spans expands to, returning null on 64-bit overflow."""
    return F.aggregate(
        F.filter(spans, covers_frames),
        F.lit(0).cast("bigint"),
        lambda total, span: F.try_add(
            total, F.try_subtract(span["span_end"], span["span_start"])
        ),
    )


def _dataset_name() -> Column:
    name = F.col("dataset")
    replacements = [
        F.when(name == variant, canonical)
        for variant, canonical in study.DATASET_SPELLINGS.items()
    ]
    return F.coalesce(*replacements, name)


def _annotation_type(dataset: Column | str) -> Column:
    matched_type = F.regexp_substr(dataset, F.lit("|".join(study.ANNOTATION_TYPES)))
    return F.coalesce(matched_type, F.lit(study.OTHER_TYPE))


def _annotated_clip() -> Column:
    return F.when(
        paths.has_extension("mp4", "filename"),
        names.clip_id(paths.file_stem("filename")),
    )


def first_pass_exports(
    docs: DataFrame, catalog: DataFrame, folders: Folders = FOLDERS
) -> DataFrame:
    """Return the exports of baseline clips that have a baseline video and were delivered."""
    baseline_ids = catalog.filter(paths.is_under_folder(folders.baseline_clips)).select(
        names.baseline_clip_id("file").alias("clip_id")
    )
    eligible_ids = filter_by_keys(
        roster_clip_ids(catalog, folders), baseline_ids, ["clip_id"]
    )
    export_clip_id = names.baseline_clip_id(paths.file_stem("in_path"))
    json_exports = docs.filter(paths.has_extension("json")).withColumn(
        "clip_id", export_clip_id
    )
    return filter_by_keys(json_exports, eligible_ids, ["clip_id"]).drop("clip_id")


def second_pass_exports(docs: DataFrame, folders: Folders = FOLDERS) -> DataFrame:
    return docs.filter(paths.is_under_folder(folders.second_pass_exports))


def export_spans(docs: DataFrame) -> DataFrame:
    """Return one row per valid span, with its ``label``, ``first_frame`` and ``last_frame``.

    Offsets are converted to trip frames by adding the start frame in the export's name (0 if absent).
    """
    start_frame = F.coalesce(names.start_frame(paths.file_stem("in_path")), F.lit(0))
    return (
        docs.withColumn("start_frame", start_frame)
        .withColumn("span", F.explode("spans"))
        .filter(covers_frames(F.col("span")))
        .select(
            *(name for name in docs.columns if name != "spans"),
            "span.label",
            (F.col("start_frame") + F.col("span.span_start")).alias("first_frame"),
            (F.col("start_frame") + (F.col("span.span_end") - 1)).alias("last_frame"),
        )
    )


def export_frames(docs: DataFrame) -> DataFrame:
    """Return one row per export, span and ``frame``. Gaps yield no rows; overlaps yield several."""
    return explode_to_frames(export_spans(docs)).select(
        "in_path", "dataset", "filename", "frame", "label"
    )


def video_length(default_length: int = study.EPOCH_FRAMES) -> Column:
    """Return the greater of ``frame_count`` (``default_length`` if null) and the last span's end."""
    last_span_end = F.array_max(F.filter("spans", covers_frames)["span_end"])
    return F.greatest(F.coalesce("frame_count", F.lit(default_length)), last_span_end)


def complete_frames(
    docs: DataFrame, default_length: int = study.EPOCH_FRAMES
) -> DataFrame:
    """Return ``export_frames`` plus one row for each unlabelled frame of the video.

    The added rows have a null label and ``labelled`` set to false.
    """
    keys = ["in_path", "dataset", "filename"]
    full_video_span = F.struct(
        F.lit(None).cast("string").alias("label"),
        F.lit(0).cast("bigint").alias("span_start"),
        video_length(default_length).alias("span_end"),
    )
    labelled = export_spans(docs.select(*keys, "spans")).filter(
        F.col("label").isNotNull()
    )
    video_spans = export_spans(
        docs.select(*keys, F.array(full_video_span).alias("spans"))
    )
    gaps = pack_label_sources(keys, label=labelled.unionByName(video_spans)).filter(
        F.col("label").isNull()
    )
    return (
        explode_to_frames(labelled)
        .unionByName(explode_to_frames(gaps))
        .select(*keys, "frame", "label", F.col("label").isNotNull().alias("labelled"))
    )


def summarize_videos(labels: DataFrame) -> DataFrame:
    """Aggregate spans or frames per dataset and video, as input to ``combine_summaries``."""
    is_uncodable = F.coalesce(
        F.col("label").isin(*study.UNCODABLE_LABELS), F.lit(False)
    )
    return (
        as_spans(labels)
        .groupBy("dataset", "filename")
        .agg(
            F.bool_and(is_uncodable).alias("uncodable"),
            F.sum(span_length()).alias("framecount"),
        )
        .withColumn("dataset", _dataset_name())
        .transform(with_costly_column, "clip_id", _annotated_clip())
    )


def combine_summaries(parts: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per dataset and clip."""
    return parts.groupBy("dataset", "clip_id").agg(
        _annotation_type("dataset").alias("annotation_type"),
        F.bool_and("uncodable").alias("uncodable"),
        F.sum("framecount").alias("framecount"),
        F.min("filename").alias("filename"),
    )


def summarize_epochs(labels: DataFrame) -> DataFrame:
    """Summarize each dataset and clip: annotation type, frame count and whether all are uncodable."""
    return combine_summaries(summarize_videos(labels))


def pivot_annotation_types(
    summary: DataFrame,
    types: Sequence[str] = (*study.ANNOTATION_TYPES, study.OTHER_TYPE),
) -> DataFrame:
    """Pivot to one row per clip, with a ``<measure>_<type>`` column for each measure and type.

    If several datasets share a type, each measure independently takes its mode (the smallest value
    on a tie). The selected dataset and filename may therefore come from different exports.
    """
    pivoted = (
        summary.groupBy("clip_id")
        .pivot("annotation_type", list(types))
        .agg(
            *(
                F.mode(measure, deterministic=True).alias(measure)
                for measure in MEASURES
            )
        )
    )
    rename_map = {
        f"{type_name}_{measure}": f"{measure}_{type_name}"
        for measure in MEASURES
        for type_name in types
    }
    return pivoted.withColumnsRenamed(rename_map).select(
        "clip_id", *rename_map.values()
    )


def select_good_epochs(
    pivoted: DataFrame,
    trips: DataFrame,
    codable: bool = False,
    equal_counts: bool = False,
) -> DataFrame:
    """Add trip attributes and two quality flags to pivoted clips, optionally filtering on each flag.

    ``codable``: no annotation type is entirely uncodable. ``equal_counts``: glance and steering have
    the same frame count. A flag is false if a type it depends on is missing.
    """
    uncodable_flags = F.array(
        *(f"uncodable_{type_name}" for type_name in study.ANNOTATION_TYPES)
    )
    counts_match = F.col("framecount_glance") == F.col("framecount_steeringcontrol")
    parsed_clips = parse_epoch_ids(
        pivoted.filter(F.col("clip_id").isNotNull()), "clip_id"
    )
    epochs = attach_trips(parsed_clips, trips).withColumns(
        {
            "codable": F.forall(uncodable_flags, lambda flag: flag.eqNullSafe(False)),
            "equal_counts": counts_match.eqNullSafe(True),
        }
    )
    if codable:
        epochs = epochs.filter("codable")
    return epochs.filter("equal_counts") if equal_counts else epochs


def frames_for_type(
    epochs: DataFrame, labels: DataFrame, type_name: str = "glance"
) -> DataFrame:
    """Return the spans or frames of each epoch's selected export, with the epoch name in ``file``.

    An epoch with no such export yields one row with null frames and label. ``file`` is null if the
    trip is unknown.
    """
    selected_exports = epochs.select(
        "clip_id",
        names.epoch_name("trip_label_share", "clip_id").alias("file"),
        F.col(f"dataset_{type_name}").alias("dataset"),
        F.col(f"filename_{type_name}").alias("filename"),
    )
    frame_cols = (
        ["frame"] if "frame" in labels.columns else ["first_frame", "last_frame"]
    )
    normalized_labels = labels.withColumn("dataset", _dataset_name())
    # Avoid a left join: Spark cannot split a skewed right side, where one video has very many rows.
    join_keys = ["dataset", "filename"]
    unannotated = selected_exports.join(
        normalized_labels.select(join_keys).distinct(), join_keys, "left_anti"
    )
    return union_tables(
        [normalized_labels.join(selected_exports, join_keys), unannotated]
    ).select("clip_id", "file", *frame_cols, "label")


def assess_epoch_quality(labels: DataFrame, trips: DataFrame) -> DataFrame:
    """Eagerly materialize each clip's glance export and quality flags from spans or frames."""
    epochs = select_good_epochs(pivot_annotation_types(summarize_epochs(labels)), trips)
    export_cols = ["dataset_glance", "filename_glance"]
    return storage.materialize(
        epochs.select("clip_id", "trip_label_share", *export_cols, *QUALITY_GATES)
    )


def failed_gates(gates: Collection[str]) -> Column:
    """Return an array of the given quality gates that an assessed epoch fails."""
    if unknown := set(gates) - set(QUALITY_GATES):
        raise ValueError(
            f"There is no gate {unknown.pop()}; choose from {', '.join(QUALITY_GATES)}"
        )
    failed = (
        F.when(~F.col(gate) & F.lit(gate in gates), gate) for gate in QUALITY_GATES
    )
    return F.array_compact(F.array(*failed))


def glance_spans(
    docs: DataFrame, trips: DataFrame, gates: Collection[str] = ()
) -> DataFrame:
    """Return the spans of one glance annotation for each epoch that passes the quality gates.

    The exports are read once, and export selection runs eagerly.
    """
    spans = export_spans(docs).select(
        "dataset", "filename", "label", "first_frame", "last_frame"
    )
    spans = storage.materialize(spans)
    return frames_for_type(
        assess_epoch_quality(spans, trips).filter(F.size(failed_gates(gates)) == 0),
        spans,
    )


def latest_exports(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest export for each key, breaking ties by descending path."""
    return first_per_group(docs, keys, [F.desc("exported_at"), F.desc("in_path")])


def combine_types(docs: DataFrame) -> DataFrame:
    """Combine the latest exports' glance, steering and task labels into one row per clip and frame."""
    labelled_spans = F.filter(
        "spans", lambda span: covers_frames(span) & span["label"].isNotNull()
    )
    valid_exports = docs.select(
        "in_path",
        "exported_at",
        _annotated_clip().alias("clip_id"),
        _annotation_type(_dataset_name()).alias("annotation_type"),
        labelled_spans.alias("spans"),
    ).filter(F.col("clip_id").isNotNull() & (F.array_size("spans") > 0))

    def get_latest_spans(type_name: str) -> DataFrame:
        matching_exports = valid_exports.filter(F.col("annotation_type") == type_name)
        return export_spans(latest_exports(matching_exports, ["clip_id"]))

    sources = {
        "glance_label": get_latest_spans("glance"),
        "steering_label": get_latest_spans("steeringcontrol"),
        "task_label": get_latest_spans("secondarytasks"),
    }
    return explode_to_frames(pack_label_sources(["clip_id"], **sources)).select(
        "clip_id", "frame", *sources
    )

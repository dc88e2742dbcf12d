"""Live tables of annotations, disputes and decisions. Each public function starts a query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochlab.functions import names, paths
from epochlab.operators import annotations, decisions
from epochlab.operators.groups import union_tables_with_source
from epochlab.operators.labels import normalize_file_to_epoch, build_label_masks
from epochlab.operators.masks import expand_masks, build_frame_masks
from epochlab.operators.spans import pack_label_sources, explode_to_frames
from epochlab.streaming.target import LiveTable, StreamTarget
from epochlab.study import FOLDERS, Folders

_SUMMARY_SCHEMA = (
    "dataset string, clip_id string, annotation_type string, uncodable boolean, "
    "framecount bigint, filename string"
)
_SEEN_MASKS_SCHEMA = (
    "source string, file string, cell bigint, label string, mask bigint"
)
_QUEUE_SCHEMA = "file string, frame bigint, old_label string, new_label string"
_SPANS_SCHEMA = (
    "file string, cell bigint, first_frame bigint, last_frame bigint, label string"
)
_SAVE_COLUMNS = ["file", "frame", "mediated_label", "saved_at"]


def annotation_summary(docs: DataFrame, target: StreamTarget) -> LiveTable:
    """Maintain the ``summary`` table, with one row per dataset and clip."""
    table = target.keyed_table(
        "summary", _SUMMARY_SCHEMA, annotations.combine_summaries
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        summaries = annotations.summarize_videos(annotations.export_spans(batch))
        table.merge(summaries, batch_id)

    return LiveTable(
        target.start(docs.writeStream.foreachBatch(upsert_batch)), table.read
    )


def _merge_seen_masks(masks: DataFrame) -> DataFrame:
    mask_aggs = (
        F.bit_or(name).alias(name)
        for name in ("mask", "earlier")
        if name in masks.columns
    )
    return masks.groupBy("source", "file", "cell", "label").agg(*mask_aggs)


def _find_new_disputes(stored_masks: DataFrame, batch_masks: DataFrame) -> DataFrame:
    stored_masks = stored_masks.withColumn("earlier", F.col("mask"))
    merged_masks = _merge_seen_masks(
        stored_masks.unionByName(batch_masks.withColumn("earlier", F.lit(0)))
    )

    def select_source_masks(source: str) -> DataFrame:
        mask_struct = F.struct("label", "mask", "earlier").alias(source)
        return merged_masks.filter(F.col("source") == source).select(
            "file", "cell", mask_struct
        )

    overlap = F.col("old.mask").bitwiseAND(F.col("new.mask"))
    previous_overlap = F.col("old.earlier").bitwiseAND(F.col("new.earlier"))
    return (
        select_source_masks("old")
        .join(select_source_masks("new"), ["file", "cell"])
        .filter(
            (F.col("old.label") != F.col("new.label")) & (overlap != previous_overlap)
        )
        .withColumn("mask", overlap.bitwiseXOR(previous_overlap))
        .transform(expand_masks)
        .withColumns({"old_label": F.col("old.label"), "new_label": F.col("new.label")})
    )


def pass_disputes(old: DataFrame, new: DataFrame, target: StreamTarget) -> LiveTable:
    """Append each frame's conflicting label pairs to the ``queue`` table exactly once.

    The ``seen`` table stores frame bitmasks per pass and label. A dispute is new if a frame is set
    in both masks after the batch but not before it. The queue is written first, so a replayed batch
    either finds ``seen`` unchanged or has nothing left to enqueue.
    """
    seen = target.keyed_table("seen", _SEEN_MASKS_SCHEMA, _merge_seen_masks)
    queue = target.batch_table("queue", _QUEUE_SCHEMA)

    def enqueue_disputes(batch: DataFrame, batch_id: int) -> None:
        batch_masks = build_label_masks(batch, "source").drop("earliest", "rows")
        queue.append(
            _find_new_disputes(
                seen.read(batch_masks.select("file", "cell")), batch_masks
            ),
            batch_id,
        )
        seen.merge(batch_masks, batch_id)

    labels = union_tables_with_source("source", {"old": old, "new": new})
    return LiveTable(
        target.start(labels.writeStream.foreachBatch(enqueue_disputes)), queue.read
    )


def final_labels(
    saved_decisions: DataFrame, first_pass: DataFrame, target: StreamTarget
) -> LiveTable:
    """Maintain the final labels as two tables: ``first_pass`` spans and the current ``verdicts``.

    Each batch is upserted into ``verdicts`` only. Verdicts override the span labels at read time.
    """
    saved_decisions = saved_decisions.select(_SAVE_COLUMNS)
    spans = target.batch_table("first_pass", _SPANS_SCHEMA)
    spans.append(
        pack_label_sources(
            ["file"],
            label=normalize_file_to_epoch(build_frame_masks(first_pass, ["file"])),
        ),
        0,
    )
    verdicts = target.keyed_table(
        "verdicts", saved_decisions.schema, decisions.current_decisions
    )

    def read_final_labels() -> DataFrame:
        verdict = F.col("mediated_label")
        output_cols = F.coalesce(verdict, "label").alias(
            "label"
        ), verdict.isNotNull().alias("decided")
        spans_with_verdicts = decisions.attach_verdicts(spans.read(), verdicts.read())
        return explode_to_frames(spans_with_verdicts).select(
            "file", "frame", *output_cols
        )

    return LiveTable(target.keep_merging(saved_decisions, verdicts), read_final_labels)


def epoch_readiness(
    listing: DataFrame, target: StreamTarget, folders: Folders = FOLDERS
) -> LiveTable:
    """Maintain the ``readiness`` table of each epoch's first arrival time per review folder."""
    in_folder = {
        name: paths.is_direct_child(folder)
        for name, folder in folders.review_sources.items()
    }
    time_cols = [f"{name}_at" for name in in_folder]
    arrivals = listing.filter(
        paths.has_extension("csv") & F.greatest(*in_folder.values())
    ).select(
        F.when(in_folder["can"], F.col("file"))
        .otherwise(names.labelled_epoch())
        .alias("file"),
        *(
            F.when(condition, F.col("modified_at")).alias(col)
            for col, condition in zip(time_cols, in_folder.values())
        ),
    )

    def aggregate_readiness(df: DataFrame) -> DataFrame:
        source_count = F.array_size(F.array_compact(F.array(*time_cols)))
        readiness_cols = {
            "sources": source_count,
            "first_seen": F.least(*time_cols),
            "ready_at": F.when(source_count == len(time_cols), F.greatest(*time_cols)),
        }
        return (
            df.groupBy("file")
            .agg(*(F.min(col).alias(col) for col in time_cols))
            .withColumns(readiness_cols)
        )

    table = target.keyed_table(
        "readiness", aggregate_readiness(arrivals).schema, aggregate_readiness
    )
    return LiveTable(
        target.keep_merging(arrivals, table), lambda: table.read().drop(*time_cols)
    )

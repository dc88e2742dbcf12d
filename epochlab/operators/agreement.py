"""Agreement metrics and disagreement analysis for label sets, computed on packed spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlab.functions.aggregates import sum_where
from epochlab.operators.catalog import attach_subjects
from epochlab.operators.groups import with_group_aggregates
from epochlab.operators.masks import deduplicate_by_min_label, span_mask
from epochlab.operators.spans import (
    split_spans_by_cell,
    count_overlapping_frames,
    merge_runs,
    pack_label_sources,
    span_length,
    explode_cells,
)


def _labels_agree() -> Column:
    return F.col("old_label") == F.col("new_label")


def _count_label_pairs(paired: DataFrame) -> DataFrame:
    return paired.groupBy("file", "old_label", "new_label").agg(
        F.sum(span_length()).alias("frames")
    )


def agreement_by_epoch(paired: DataFrame) -> DataFrame:
    """Return ``(file, frames, agreeing)`` for the frames labelled in both passes."""
    return paired.groupBy("file").agg(
        F.sum(span_length()).alias("frames"),
        sum_where(_labels_agree(), span_length()).alias("agreeing"),
    )


def confusion_matrix(paired: DataFrame) -> DataFrame:
    """Count frames and files per label pair, with the pair's share of its old label's frames."""
    pair_counts = (
        _count_label_pairs(paired)
        .groupBy("old_label", "new_label")
        .agg(F.sum("frames").alias("frames"), F.count("*").alias("n_files"))
    )
    return with_group_aggregates(
        pair_counts, ["old_label"], old_frames=F.sum("frames")
    ).select(
        *pair_counts.columns,
        (F.col("frames") / F.col("old_frames")).alias("share_of_old"),
    )


def _marginal_counts(
    pair_counts: DataFrame, keys: list[str], left_col: str, right_col: str
) -> DataFrame:
    """Sum ``frames`` per key and ``label`` where the left column, the right or both have that label."""
    frames = F.col("frames")
    is_left = F.col("side") == 0
    return (
        pair_counts.select(
            "*", F.posexplode(F.array(left_col, right_col)).alias("side", "label")
        )
        .groupBy(*keys, "label")
        .agg(
            sum_where(is_left, frames).alias("on_left"),
            sum_where(~is_left, frames).alias("on_right"),
            sum_where(is_left & (F.col(left_col) == F.col(right_col)), frames).alias(
                "on_both"
            ),
        )
    )


def cohen_kappa(paired: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute observed agreement, chance agreement and Cohen's kappa, per subject and overall."""
    scoped_counts = (
        attach_subjects(_count_label_pairs(paired), trips)
        .withColumn("scope", F.explode(F.lit(["subject", "overall"])))
        .withColumn(
            "subject_id", F.when(F.col("scope") == "subject", F.col("subject_id"))
        )
    )
    frames = F.sum("on_left")
    marginal_product_sum = F.sum(F.col("on_left").cast("double") * F.col("on_right"))
    observed = F.col("observed")
    expected = F.col("expected")
    return (
        _marginal_counts(
            scoped_counts, ["scope", "subject_id"], "old_label", "new_label"
        )
        .groupBy("scope", "subject_id")
        .agg(
            frames.alias("frames"),
            (F.sum("on_both") / frames).alias("observed"),
            (marginal_product_sum / (frames.cast("double") * frames)).alias("expected"),
        )
        .withColumn("kappa", F.try_divide(observed - expected, 1 - expected))
    )


def accuracy_by_label(spans: DataFrame, sources: list[str], truth: str) -> DataFrame:
    """Compute per-label precision, recall and F1 for each ``sources`` column against ``truth``."""
    source_labels = [
        F.struct(F.lit(name).alias("source"), F.col(name).alias("given"))
        for name in sources
    ]
    pair_counts = (
        spans.select(
            F.inline(F.array(*source_labels)), truth, span_length().alias("frames")
        )
        .groupBy("source", "given", truth)
        .agg(F.sum("frames").alias("frames"))
        .dropna()
    )
    return _marginal_counts(pair_counts, ["source"], "given", truth).select(
        "source",
        "label",
        F.col("on_left").alias("given"),
        F.col("on_right").alias("actual"),
        F.col("on_both").alias("hits"),
        F.try_divide("on_both", "on_left").alias("label_precision"),
        F.try_divide("on_both", "on_right").alias("label_recall"),
        (2 * F.col("on_both") / (F.col("on_left") + F.col("on_right"))).alias("f1"),
    )


def find_disagreement_runs(paired: DataFrame) -> DataFrame:
    """Find runs of consecutive frames with the same pair of mismatched labels.

    A run is classified as ``timing`` if the passes agree on one of its two labels just before it
    and on the other just after: both recorded the same transition, at different frames.
    """

    def build_agreeing_pair(label_col: str) -> Column:
        return F.array(F.col(label_col), F.col(label_col))

    def is_transition(from_col: str, to_col: str) -> Column:
        return (F.col("before") == build_agreeing_pair(from_col)) & (
            F.col("after") == build_agreeing_pair(to_col)
        )

    is_timing_mismatch = is_transition("old_label", "new_label") | is_transition(
        "new_label", "old_label"
    )
    pair = F.col("pair")
    return (
        merge_runs(
            paired.withColumn("pair", F.array("old_label", "new_label")),
            ["file"],
            "pair",
        )
        .withColumns({"old_label": pair[0], "new_label": pair[1]})
        .filter(~_labels_agree())
        .select(
            "file",
            "first_frame",
            "last_frame",
            span_length().alias("frames"),
            "old_label",
            "new_label",
            F.when(is_timing_mismatch, "timing").otherwise("label").alias("kind"),
        )
    )


def match_glances(old_spans: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Match each old glance to the new glance with the same label and the largest frame overlap.

    The join key includes the cell, so each glance is compared only with those within 64 frames.
    """

    def build_glance_cells(
        spans: DataFrame, first_col: str, last_col: str
    ) -> DataFrame:
        glances = merge_runs(spans, ["file"], "label").withColumns(
            {first_col: F.col("first_frame"), last_col: F.col("last_frame")}
        )
        return split_spans_by_cell(glances).select(
            "file", "label", "cell", first_col, last_col
        )

    old_cells = build_glance_cells(
        old_spans, "old_first", "old_last"
    ).withColumnsRenamed({"old_first": "first_frame", "old_last": "last_frame"})
    overlap = count_overlapping_frames("new_first", "new_last")
    candidate = F.when(
        overlap > 0, F.struct((-overlap).alias("rank"), "new_first", "new_last")
    )
    return (
        old_cells.join(
            build_glance_cells(new_spans, "new_first", "new_last"),
            ["file", "label", "cell"],
            "left",
        )
        .groupBy("file", "label", "first_frame", "last_frame")
        .agg(F.min(candidate).alias("best"))
        .withColumns(
            {
                "shared_frames": F.coalesce(-F.col("best.rank"), F.lit(0)),
                "onset_shift": F.col("best.new_first") - F.col("first_frame"),
                "end_shift": F.col("best.new_last") - F.col("last_frame"),
            }
        )
        .drop("best")
    )


def best_frame_shift(
    old_spans: DataFrame, new_spans: DataFrame, max_shift: int = 5
) -> DataFrame:
    """Find the frame shift that maximizes label agreement for each epoch present in both passes.

    Ties go to the smallest absolute shift, and then to the negative one.
    """
    candidate_spans = explode_cells(
        new_spans.withColumnsRenamed(
            {"first_frame": "new_first", "last_frame": "new_last"}
        ),
        f"new_first - {max_shift}",
        f"new_last + {max_shift}",
    )
    shifts = sorted(
        range(-max_shift, max_shift + 1), key=lambda shift: (abs(shift), shift)
    )
    scores = [
        F.sum(count_overlapping_frames(f"new_first - {s}", f"new_last - {s}"))
        for s in shifts
    ]
    best_position = F.array_position("scores", F.array_max("scores")).cast("int")
    return (
        old_spans.join(candidate_spans, ["file", "label", "cell"], "full")
        .groupBy("file")
        .agg(
            F.array(*scores).alias("scores"),
            F.least(F.count("first_frame"), F.count("new_first")).alias("fewest_spans"),
        )
        .filter(F.col("fewest_spans") > 0)
        .select(
            "file",
            F.element_at(F.lit(shifts), best_position).alias("best_shift"),
            F.array_max("scores").alias("best_score"),
            F.col("scores")[0].alias("unshifted_score"),
        )
    )


def compare_frame_rates(masks_10hz: DataFrame, spans_30hz: DataFrame) -> DataFrame:
    """Compute per-epoch agreement between each 10 Hz label and the majority of its three 30 Hz frames.

    Only epochs present in both inputs are returned. ``spans_30hz`` may hold spans of any length.
    If the three frames have no majority label, the earliest label is used.
    """

    def shift_spans_back(offset: int) -> DataFrame:
        return spans_30hz.withColumns(
            {bound: F.col(bound) - offset for bound in ("first_frame", "last_frame")}
        )

    def merge_agreeing_mask(acc: Column, span: Column) -> Column:
        return F.when(
            span["usual"] == F.col("label"), acc.bitwiseOR(span["mask"])
        ).otherwise(acc)

    def count_coded_frames(mask: Column) -> Column:
        return F.coalesce(F.sum(F.bit_count(F.col("mask").bitwiseAND(mask))), F.lit(0))

    first = F.col("first")
    second = F.col("second")
    third = F.col("third")
    majority_label = F.when(second == third, second).otherwise(
        F.coalesce(first, second, third)
    )
    cells_30hz = (
        pack_label_sources(
            ["file"],
            first=spans_30hz,
            second=shift_spans_back(1),
            third=shift_spans_back(2),
        )
        .withColumn("mask", span_mask())
        .groupBy("file", "cell")
        .agg(
            F.collect_list(F.struct(majority_label.alias("usual"), "mask")).alias(
                "spans"
            ),
            F.bit_or("mask").alias("labelled"),
        )
    )
    agreement_mask = F.aggregate("spans", F.lit(0).cast("bigint"), merge_agreeing_mask)
    return (
        deduplicate_by_min_label(masks_10hz, ["file"])
        .join(cells_30hz, ["file", "cell"], "full")
        .groupBy("file")
        .agg(
            count_coded_frames(F.col("mask")).alias("coded_frames"),
            count_coded_frames(F.col("labelled")).alias("compared"),
            count_coded_frames(agreement_mask).alias("agreeing"),
            F.count("labelled").alias("fine_cells"),
        )
        .filter((F.col("coded_frames") > 0) & (F.col("fine_cells") > 0))
        .withColumn("agreement", F.try_divide("agreeing", "compared"))
        .drop("fine_cells")
    )

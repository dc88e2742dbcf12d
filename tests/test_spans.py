"""Test run-length operators against a per-frame Python reference across cell and block boundaries."""

from collections import Counter, defaultdict
from itertools import groupby

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epochlab.operators import groups, masks, spans
from tests.support import LABELS_SCHEMA, rows_of, make_df

BLOCK_FRAMES = 1 << groups.BLOCK_BITS
SPANS_SCHEMA = "file string, first_frame bigint, last_frame bigint, label string"

spans_strategy = st.lists(
    st.builds(
        lambda file, boundary, offset, length, label: (
            file,
            boundary + offset,
            boundary + offset + length,
            label,
        ),
        st.sampled_from("ab"),
        st.sampled_from([-BLOCK_FRAMES, 0, BLOCK_FRAMES]),
        st.integers(-70, 70),
        st.integers(0, 140),
        st.sampled_from(["road", "left", "", None]),
    ),
    min_size=5,
    max_size=25,
)


def expand_to_frame_rows(span_rows):
    return [
        (file, frame, label)
        for file, first, last, label in span_rows
        for frame in range(first, last + 1)
    ]


def min_label_per_frame(frames):
    labels_by_frame = defaultdict(list)
    for file, frame, label in frames:
        labels_by_frame[file, frame] += [] if label is None else [label]
    return {key: min(labels, default=None) for key, labels in labels_by_frame.items()}


@given(spans_strategy, spans_strategy)
@example([("a", -(2**63), -(2**63) + 1, "x")], [("a", 2**63 - 2, 2**63 - 1, "y")])
def test_pack_label_sources_keeps_min_label_per_source(left_spans, right_spans):
    packed = spans.pack_label_sources(
        ["file"],
        one=make_df(LABELS_SCHEMA, expand_to_frame_rows(left_spans)),
        other=make_df(SPANS_SCHEMA, right_spans),
    )
    left_labels = min_label_per_frame(expand_to_frame_rows(left_spans))
    right_labels = min_label_per_frame(expand_to_frame_rows(right_spans))
    expected = Counter(
        (*key, left_labels.get(key), right_labels.get(key))
        for key in left_labels | right_labels
    )
    assert (
        rows_of(spans.explode_to_frames(packed), "file", "frame", "one", "other")
        == expected
    )


@given(spans_strategy)
def test_counted_masks_round_trip_preserves_all_rows(span_rows):
    frames = (
        expand_to_frame_rows(span_rows)
        + [("a", None, "road")] * 3
        + [("a", None, None)]
    )
    counted_masks = masks.build_counted_masks(make_df(LABELS_SCHEMA, frames), ["file"])
    restored = masks.expand_masks(groups.replicate_rows(counted_masks))
    assert rows_of(restored, "file", "frame", "label") == Counter(frames)


@given(spans_strategy)
@example(
    [
        ("a", -5, 3 * BLOCK_FRAMES - 1, "road"),
        ("a", 3 * BLOCK_FRAMES, 3 * BLOCK_FRAMES, "left"),
        ("b", 0, 0, "x"),
    ]
)
def test_merged_runs_are_maximal_and_include_adjacent_labels(span_rows):
    labelled = [span for span in span_rows if span[-1] is not None]
    labels = min_label_per_frame(expand_to_frame_rows(labelled))
    expected = Counter()
    ordered = [
        (file, frame - index, labels[file, frame], frame)
        for index, (file, frame) in enumerate(sorted(labels))
    ]
    for (file, _, label), run in groupby(ordered, key=lambda row: row[:3]):
        frames = [row[3] for row in run]
        adjacent_labels = labels.get((file, frames[0] - 1)), labels.get(
            (file, frames[-1] + 1)
        )
        expected[
            (file, label, frames[0], frames[-1], *adjacent_labels, len(frames))
        ] += 1

    packed = spans.pack_label_sources(["file"], label=make_df(SPANS_SCHEMA, labelled))
    runs = spans.merge_runs(
        packed.withColumn("n", spans.span_length()), ["file"], "label", ["n"]
    )
    assert rows_of(runs) == expected
    transitions = [
        (file, first, prev_label, label)
        for file, label, first, _, prev_label, *_ in expected
    ]
    assert rows_of(spans.find_transitions(packed, ["file"], "label")) == Counter(
        transition for transition in transitions if transition[2] is not None
    )


@given(spans_strategy, spans_strategy)
def test_left_join_on_spans_matches_frame_level_left_join(base_spans, label_spans):
    packed = spans.pack_label_sources(["file"], base=make_df(SPANS_SCHEMA, base_spans))
    labels = make_df(LABELS_SCHEMA, set(expand_to_frame_rows(label_spans)))
    actual = spans.explode_to_frames(
        spans.left_join_frame_labels(packed, labels, ["file"], "label")
    )
    expected = spans.explode_to_frames(packed).join(labels, ["file", "frame"], "left")
    assert rows_of(actual, *expected.columns) == rows_of(expected)


def test_long_span_is_exploded_across_partitions(spark):
    frames = spans.explode_to_frames(
        make_df(SPANS_SCHEMA, [("a", 1, 64 * BLOCK_FRAMES, "road")])
    )
    partition_sizes = [
        row["count"] for row in frames.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64 * BLOCK_FRAMES
    assert len(partition_sizes) == min(spark.sparkContext.defaultParallelism, 65)


def test_running_sum_accumulates_across_blocks_and_includes_ties():
    rows = [
        ("a", 0, 1, 10),
        ("a", 0, 1, 5),
        ("a", 0, 2, 1),
        ("a", 7, 0, 2),
        ("b", 7, 3, 4),
    ]
    running_totals = groups.with_running_sum(
        make_df("key string, block int, place int, n bigint", rows),
        "total",
        F.col("n"),
        ["key"],
        "block",
        "place",
    )
    assert dict(rows_of(running_totals, "n", "total").keys()) == {
        10: 15,
        5: 15,
        1: 16,
        2: 18,
        4: 4,
    }


def test_replicate_rows_handles_large_copy_counts():
    replicated = groups.replicate_rows(
        make_df("key string, copies bigint", [("a", 2), ("b", 100_001)]), "n"
    )
    summary = replicated.groupBy("key").agg(
        F.count("*"), F.count_distinct("n"), F.min("n"), F.max("n")
    )
    assert set(rows_of(summary)) == {
        ("a", 2, 2, 0, 1),
        ("b", 100_001, 100_001, 0, 100_000),
    }

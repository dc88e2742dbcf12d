from collections import Counter

from epochlab.operators import annotations
from epochlab.sinks.annotation_store import AnnotationStore
from epochlab.sources.tables import read_table
from tests.support import at, rows_of, make_df


def make_export(dataset, clip, *spans, minute=0):
    path = f"/exports/second_pass/{dataset}/{minute}/{clip}.json"
    return path, dataset, f"{clip}.mp4", at(minute), list(spans)


def make_export_spans(*exports):
    return annotations.export_spans(make_df("annotation_docs", exports))


def summarize_and_pivot(spans):
    return annotations.pivot_annotation_types(annotations.summarize_epochs(spans))


def test_export_frames_skips_invalid_spans():
    docs = [
        make_export(
            "glance", "101_b900", ("road", 0, 3), ("left", 3, 3), ("left", 5, 4), None
        )
    ]
    frames = annotations.export_frames(make_df("annotation_docs", docs))
    assert rows_of(frames, "frame", "label") == Counter(
        (900 + n, "road") for n in range(3)
    )


def test_null_label_makes_epoch_codable():
    spans = make_export_spans(
        make_export("glance", "1_0", ("not_codable", 0, 5), ("No Eyes Visible", 5, 9)),
        make_export("steering control", "1_0", ("not_codable", 0, 5), (None, 5, 6)),
    )
    summary = annotations.summarize_epochs(spans)
    assert set(
        rows_of(summary, "dataset", "annotation_type", "uncodable", "framecount")
    ) == {
        ("glance", "glance", True, 9),
        ("steeringcontrol", "steeringcontrol", False, 6),
    }


def test_pivot_resolves_measures_independently_and_breaks_ties_by_minimum():
    spans = make_export_spans(
        make_export("glance_a", "1_0", ("road", 0, 600)),
        make_export("glance_b", "1_0", ("road", 0, 598)),
    )
    actual = rows_of(
        summarize_and_pivot(spans),
        "dataset_glance",
        "framecount_glance",
        "dataset_other",
    )
    assert set(actual) == {("glance_a", 598, None)}


def test_quality_checks_are_optional_and_fail_on_missing_annotation_type():
    frame_counts = {"1_0": (9, 9, 9), "2_0": (9, 8, 9), "3_0": (9, 9), "4_0": (9,)}
    datasets = ("glance", "steering control", "secondarytasks")
    spans = make_export_spans(
        *(
            make_export(dataset, clip, ("x", 0, n))
            for clip in frame_counts
            for dataset, n in zip(datasets, frame_counts[clip])
        )
    )
    pivoted = summarize_and_pivot(spans)
    trips = make_df("trips", [])

    def get_passing_trip_ids(**checks):
        return sorted(
            row.trip_id
            for row in annotations.select_good_epochs(
                pivoted, trips, **checks
            ).collect()
        )

    assert get_passing_trip_ids() == [1, 2, 3, 4]
    assert get_passing_trip_ids(codable=True) == [1, 2]
    assert get_passing_trip_ids(equal_counts=True) == [1, 3]

    epochs = annotations.select_good_epochs(pivoted, trips)
    steering = annotations.frames_for_type(epochs, spans, "steeringcontrol")
    assert dict(rows_of(steering, "clip_id", "last_frame").keys()) == {
        "1_0": 8,
        "2_0": 7,
        "3_0": 8,
        "4_0": None,
    }


def test_newer_export_replaces_all_frames_of_its_video(spark, tmp_path):
    oldest = make_export("glance", "1_0", ("left", 0, 9), minute=0)
    older = make_export("glance", "1_0", ("down", 0, 5), minute=1)
    latest = make_export("glance", "1_0", ("road", 3, 4), minute=2)
    other_export = make_export("glance", "2_0", ("road", 0, 2))
    empty_export = make_export("glance", "2_0", minute=1)
    null_dataset_export = make_export(None, "3_0", ("road", 0, 2))

    store = AnnotationStore(spark, str(tmp_path))
    second_batch = [latest, empty_export, null_dataset_export]
    for batch in ([older, other_export], second_batch, second_batch, [oldest]):
        store.load(make_df("annotation_docs", batch))
    assert rows_of(store.frames.read(), "filename", "frame", "label") == {
        ("1_0.mp4", 3, "road"): 1
    }
    assert set(rows_of(store.inventory(), "in_path", "versions", "frames")) == {
        (latest[0], 3, 1),
        (empty_export[0], 2, 0),
    }
    assert rows_of(store.quarantine.read(), "in_path") == {(null_dataset_export[0],): 1}

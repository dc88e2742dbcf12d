"""Test jobs on small synthetic inputs against hand-computed expected results."""

from collections import Counter

import pytest

from epochlab.jobs import JOBS
from tests.support import at, listed, write_study

ROSTER_FOLDER = "/delivery/videos/2-panel"
CODED_FOLDER = "/coded/glance_10hz"
TRIPS = [(1, "v_1", 10), (2, "v_2", 20), (3, "v_3", None)]
NAN = float("nan")


@pytest.fixture
def check(spark, tmp_path):
    def normalize_rows(rows) -> Counter:
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        )

    def assert_job_output(
        job: str, tables: dict, columns: str, expected: list[tuple]
    ) -> None:
        result = JOBS[job](spark, write_study(tmp_path, trips=TRIPS, **tables))
        assert normalize_rows(
            result.select(columns.split()).collect()
        ) == normalize_rows(expected)

    return assert_job_output


def make_label_rows(
    file: str, labels: str, first: int = 0, step: int = 1
) -> list[tuple]:
    return [(file, first + step * n, label) for n, label in enumerate(labels.split())]


def make_file_listing(*paths: str) -> dict:
    return {"file_listing": list(map(listed, paths))}


def test_selection_funnel_counts_each_stage_and_ineligible_deliveries(check):
    videos = ["1_0", "1_b0", "1_1", "1_b1", "1_2"]
    tables = make_file_listing(
        *(f"{CODED_FOLDER}/v_1_{start}_glance.csv" for start in range(3)),
        *(f"/clips/ct6/{name}.mp4" for name in videos),
        *(
            f"{ROSTER_FOLDER}/{name}"
            for name in ("v_1_0.mp4", "v_1_0.mov", "v_1_2.mp4")
        ),
    )
    tables["coded_labels"] = [("v_1_1_glance", 1, "Eyes Closed")]
    columns = (
        "subject_id coded two_videos eligible n_trips delivered delivered_ineligible"
    )
    check(
        "selection_funnel",
        tables,
        f"{columns} meets_quota",
        [(10, 3, 2, 1, 1, 2, 1, False)],
    )


def test_representativeness_compares_sample_and_pool_label_shares(check):
    tables = make_file_listing(f"{ROSTER_FOLDER}/a.mp4", f"{ROSTER_FOLDER}/a.mov")
    tables["coded_labels"] = [
        *make_label_rows("a_glance", "road left"),
        ("b", None, "road"),
        ("b", 1, None),
    ]
    expected = [
        ("road", 2, 1, 0.5, 0.5, 1),
        ("left", 1, 1, 0.25, 0.5, 2),
        (None, 1, 0, 0.25, 0, 0),
    ]
    columns = "label pool_rows sample_rows pool_share sample_share ratio"
    check("sample_representativeness", tables, columns, expected)


def test_confusion_matrix_counts_only_frames_in_both_passes(check):
    tables = {
        "labels_old": make_label_rows("a_glance", "road road road left")
        + make_label_rows("b", "road"),
        "labels_new": make_label_rows("a", "road road left")
        + make_label_rows("b_glance", "road down"),
    }
    expected = [("road", "road", 3, 2, 0.75), ("road", "left", 1, 1, 0.25)]
    columns = "old_label new_label frames n_files share_of_old"
    check("label_confusion_matrix", tables, columns, expected)


def test_precision_and_recall_are_null_when_denominator_is_zero(check):
    tables = {
        "labels_old": make_label_rows("a", "road road down"),
        "labels_new": make_label_rows("a", "road"),
        "labels_mediation": make_label_rows("a", "road left left road"),
    }
    expected = [
        ("old", "road", 2, 1, 1, 0.5, 1, 2 / 3),
        ("old", "left", 0, 2, 0, None, 0, 0),
        ("old", "down", 1, 0, 0, 0, None, 0),
        ("new", "road", 1, 1, 1, 1, 1, 1),
    ]
    columns = "source label given actual hits label_precision label_recall f1"
    check("pass_accuracy_by_label", tables, columns, expected)


def test_invalid_speeds_count_toward_hours_but_not_miles(check):
    speeds = [108.0, 655.35, NAN]
    rows = [("v_1", n, 0.0, speed, 0.0, 0.0, 1, 0) for n, speed in enumerate(speeds, 1)]
    rows += [(trip, 1, 0.0, None, 0.0, 0.0, None, 0) for trip in ("v_3", "unknown")]
    expected = [
        (10, "L1", 3, 1, 3 / 108_000, 0.001),
        (None, "L2", 2, 2, 2 / 108_000, 0),
    ]
    columns = "subject_id automation_level frames n_trips driven_hours miles"
    check("automation_exposure", {"telemetry": rows}, columns, expected)


DRIVE_TELEMETRY_ROWS = [
    ("v_1", 1, 0.0, 99.0, 99.0, 99.0, 0, 0),
    ("v_1", 2, NAN, 10.0, None, 1.0, 1, 0),
    ("v_1", 3, 2.0, 20.0, -4.0, -3.0, 0, 1),
    ("v_1", 6, 5.0, 655.35, 2.0, None, 0, 3),
]


def test_downsampling_takes_earliest_reading_per_tick_and_column(check):
    tables = {
        "telemetry": DRIVE_TELEMETRY_ROWS,
        **make_file_listing(f"{CODED_FOLDER}/v_1_1_glance.csv"),
    }
    expected = [(0, 2, 10, -4, "L1", 1), (1, 5, 655.35, 2, "L2", None)]
    columns = (
        "tick ts_micro vehicle_speed_mph steering_wheel_position_deg automation_level"
    )
    check(
        "downsample_telemetry_10hz", tables, f"{columns} lateral_acceleration", expected
    )


def test_driving_profile_includes_epochs_without_telemetry(check):
    tables = {
        "telemetry": DRIVE_TELEMETRY_ROWS,
        **make_file_listing(*(f"{CODED_FOLDER}/v_{n}_1_glance.csv" for n in (1, 2))),
    }
    expected = [("v_1", 3, 1, 1, 1, 15, 3, 3), ("v_2", 0, 0, 0, 0, None, None, None)]
    columns = "trip_label_share frames l0_frames l1_frames l2_frames mean_speed_mph"
    columns += " mean_abs_steering_deg max_abs_lateral"
    check("epoch_driving_profile", tables, columns, expected)


def test_transitions_are_not_counted_across_gaps(check):
    rows = make_label_rows("v_1_0_glance", "road left road road down", step=3)
    rows += make_label_rows("v_1_0_glance", "road left", first=18, step=3)
    expected = [
        (10, "road", "left", 2, 2 / 3),
        (10, "road", "down", 1, 1 / 3),
        (10, "left", "road", 1, 1),
    ]
    columns = "subject_id from_label to_label transitions probability"
    check("glance_transitions", {"coded_labels": rows}, columns, expected)


def test_mean_share_weights_subjects_equally(check):
    frames = [("v_1_0", 1), ("v_1_0", 2), ("v_1_0", 3), ("v_2_0", 1)]
    tables = {
        "telemetry_clips": [(*frame, 0.0, 0.0, 0.0, "L1") for frame in frames],
        "labels_mediation": make_label_rows("v_1_0", "road road road down")
        + make_label_rows("v_2_0", "left"),
    }
    expected = [("L1", "road", 3, 0.75, 0.5), ("L1", "left", 1, 0.25, 0.5)]
    columns = "automation_level label frames pooled_share subject_mean_share"
    check("glance_share_by_automation", tables, columns, expected)


def test_level_change_offsets_are_floored_to_seconds(check):
    glances = {
        49: "road",
        50: "left",
        170: "road",
        199: "left",
        200: "road",
        349: "road",
        350: "x",
    }
    tables = {
        "telemetry_clips": [
            ("v_1_199", n + 1, 0.0, 0.0, 0.0, f"L{n}") for n in range(2)
        ],
        "labels_mediation": [("v_1_199", *glance) for glance in glances.items()],
    }
    offset_stats = [(-5, 1, 1, 0), (-1, 1, 2, 0.5), (0, 1, 1, 1), (4, 1, 1, 1)]
    columns = "from_level to_level offset_s n_changes frames road_share"
    check(
        "glances_around_level_changes",
        tables,
        columns,
        [("L0", "L1", *row) for row in offset_stats],
    )


def test_most_frequent_spelling_is_computed_across_all_tables(check):
    tables = {
        "labels_old": make_label_rows("a", "Road Road") + [("b", None, "road")],
        "coded_labels": [("a", 0, "road"), ("b", 0, "road"), ("b", 1, " road")],
    }
    expected = [
        ("old", "Road", 2, 1, "road", True),
        ("old", "road", 1, 1, "road", False),
        ("coded", "road", 2, 2, "road", False),
        ("coded", " road", 1, 1, "road", True),
    ]
    columns = "source label n_rows n_files usual_spelling is_variant"
    check("label_vocabulary", tables, columns, expected)


def test_renamed_copy_duplicates_frame_keys_and_null_counts_as_distinct_label(check):
    rows = make_label_rows("a_glance", "road road road") + [
        ("a", 0, "road"),
        ("a", 1, None),
    ]
    tables = {"labels_new": rows + [("a", None, "x")] * 2}
    expected = [("new", "a", 0, 2, 1, False), ("new", "a", 1, 2, 2, True)]
    check(
        "repeated_frame_keys",
        tables,
        "source file frame n_rows n_labels conflicting",
        expected,
    )


def make_decision_row(frame: int, verdict: str | None, minute: int = 0) -> tuple:
    return "a", frame, "road", "left", verdict, at(minute)


def test_withdrawn_verdict_leaves_dispute_undecided(check):
    decisions = [
        make_decision_row(0, "road"),
        make_decision_row(1, "left"),
        make_decision_row(1, "road"),
        make_decision_row(2, "down"),
    ]
    tables = {
        "labels_old": make_label_rows("a_glance", "road " * 6),
        "labels_new": make_label_rows("a_glance", "left " * 5 + "road"),
        "decisions": [
            *decisions,
            make_decision_row(3, "road"),
            make_decision_row(3, None, minute=1),
            make_decision_row(5, "road"),
        ],
    }
    columns = "file disputes for_old for_new for_neither undecided"
    check("review_progress", tables, columns, [("a", 5, 1, 1, 1, 2)])


def test_duplicate_decisions_are_reported_only_for_latest_timestamp(check):
    decisions = [make_decision_row(0, "road")] * 2 + [
        make_decision_row(1, "road"),
        make_decision_row(1, None),
    ]
    decisions += [
        make_decision_row(2, "road"),
        make_decision_row(2, "left"),
        make_decision_row(2, "down", minute=1),
    ]
    expected = [(0, 2, 1, False), (1, 2, 2, True)]
    check(
        "repeated_decisions",
        {"decisions": decisions},
        "frame saves verdicts conflicting",
        expected,
    )


def test_verdict_on_frame_missing_from_first_pass_requires_publishing(check):
    tables = {
        "labels_old": make_label_rows("a_glance", "road down")
        + make_label_rows("b_glance", "road road"),
        "labels_mediation": make_label_rows("a", "road left road road")
        + make_label_rows("b", "road"),
        "decisions": [
            make_decision_row(1, "left"),
            make_decision_row(2, "left"),
            make_decision_row(9, "down"),
        ],
    }
    expected = [("a", 2, 2, 1), ("b", 1, 0, 1)]
    check(
        "plan_republishing",
        tables,
        "file outdated_frames by_verdict unpublished",
        expected,
    )


def test_load_audit_reports_unloaded_and_unlisted_files(check):
    tables = make_file_listing(
        f"{CODED_FOLDER}/a_glance.csv",
        f"{CODED_FOLDER}/b_glance.csv",
        f"{CODED_FOLDER}/notes.txt",
    )
    tables |= {
        "coded_labels": make_label_rows("a_glance", "road"),
        "labels_new": make_label_rows("c", "x y"),
    }
    expected = [
        ("coded", "b_glance", "not_loaded", 1, 0),
        ("new", "c", "not_listed", None, 2),
    ]
    check(
        "audit_loaded_files", tables, "source file finding size_bytes n_rows", expected
    )

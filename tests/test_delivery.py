import pytest

from epochlab.operators import catalog, delivery, telemetry
from tests.support import listed, rows_of, make_df

ROSTER_FOLDER = "/delivery/videos/2-panel"


def make_catalog(*paths):
    return make_df("file_listing", map(listed, paths))


def test_join_epoch_frames_handles_overlapping_and_out_of_range_epochs():
    frames = make_df(
        "trip_id bigint, frame bigint", [(1, frame) for frame in range(1000)]
    )
    epochs = make_df(
        "trip_id bigint, start_frame bigint", [(1, s) for s in (-30, 0, 300, 700, 1000)]
    )
    joined = telemetry.join_epoch_frames(frames, epochs, on="trip_id")
    assert rows_of(joined, "start_frame") == {
        (-30,): 570,
        (0,): 600,
        (300,): 600,
        (700,): 300,
    }


def test_find_orphans_returns_files_without_matching_roster_epoch():
    files = make_catalog(
        "/d/101_900.mp4", "/d/101_900_glance.csv", "/d/102_30_glance.csv"
    )
    orphans = delivery.find_orphans(files, make_catalog("/r/101_900.mp4"))
    assert set(rows_of(orphans, "file")) == {("102_30_glance",)}


def test_plan_renames_flags_name_collisions():
    plan = catalog.plan_renames(
        make_catalog("/a/x_glance.csv", "/a/x.csv", "/b/x_glance.csv")
    )
    assert set(rows_of(plan)) == {
        ("/a/x_glance.csv", "/a/x.csv", True, True),
        ("/a/x.csv", "/a/x.csv", False, True),
        ("/b/x_glance.csv", "/b/x.csv", True, False),
    }


def test_match_sources_left_joins_onto_base_catalog():
    matched = catalog.match_sources(
        make_catalog("/c/a.csv", "/c/b.csv"),
        old=make_catalog("/o/a_glance.csv", "/o/z_glance.csv"),
    )
    assert set(rows_of(matched, "file", "old_path")) == {
        ("a", "/o/a_glance.csv"),
        ("b", None),
    }

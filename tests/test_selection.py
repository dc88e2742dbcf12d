import random
from collections import Counter

import pytest
from epochlab.operators import overlaps, sampling
from epochlab.operators.catalog import attach_trips
from epochlab.plans import selection
from epochlab.sinks.tables import AppendOnlyTable
from epochlab.study import Folders
from tests.support import (
    LABELS_SCHEMA,
    connect_duckdb,
    get_file_mtimes,
    listed,
    rows_of,
    make_df,
    write_study,
)


def test_require_media_matches_exact_count_and_ignores_path_case():
    paths = [
        "/CT6/1_1.mp4",
        "/CT6/1_2.mp4",
        "/cadillac/1_b2.mp4",
        "/cadillac_ttc_baselines/1_2.mp4",
    ]
    paths += [f"/ct6/{copy}/1_3.mp4" for copy in "abc"] + ["/other/1_4.mp4"]
    videos = make_df("file_listing", map(listed, paths))
    epochs = make_df(
        "clip_id string", [("1_1",), ("1_2",), ("1_3",), ("1_4",), (None,)]
    )
    assert set(rows_of(sampling.require_media(epochs, videos))) == {("1_2",)}
    assert len(rows_of(sampling.require_media(epochs, videos, n=None))) == 3


def test_single_flagged_frame_drops_epoch():
    labels = [
        ("bad", 1, "road"),
        ("bad", 2, "Eyes Closed"),
        ("null", 1, None),
        ("odd", 1, "not_codable"),
    ]
    epochs = make_df("file string", zip(["bad", "null", "odd", "no rows"]))
    valid_epochs = sampling.drop_flagged_epochs(epochs, make_df(LABELS_SCHEMA, labels))
    assert set(rows_of(valid_epochs)) == {("null",), ("odd",), ("no rows",)}


def test_duplicate_trip_labels_do_not_fan_out_join():
    trips = make_df("trips", [(2, "x", 20), (1, "x", 10)])
    joined = attach_trips(
        make_df("trip_label_share string", [("x",), ("y",)]), trips, "trip_label_share"
    )
    assert rows_of(joined) == Counter([("x", 1, 10), ("y", None, None)])


def test_sampling_returns_full_quota_or_skips_group_regardless_of_partitioning():
    sizes = {1: 11, 2: 12, 3: 40, None: 13}
    pool = make_df(
        "subject int, key string",
        [(s, f"{s}-{i}") for s in sizes for i in range(sizes[s])],
    )
    sample = rows_of(sampling.sample_per_group(pool, "subject", "key"))
    assert Counter((row[0], row[3]) for row in sample) == {
        (2, 12): 12,
        (3, 40): 12,
        (None, 13): 12,
    }
    assert (
        rows_of(sampling.sample_per_group(pool.repartition(5), "subject", "key"))
        == sample
    )
    assert rows_of(sampling.sample_per_group(pool, "subject", "key", seed=7)) != sample


def test_sampling_is_uniform_within_groups():
    pool = [
        (group, f"/coded/{group}_{index}.csv", index)
        for group in range(2000)
        for index in range(8)
    ]
    sample = sampling.sample_per_group(
        make_df("group int, key string, place int", pool), "group", "key", 2
    )
    assert all(abs(count - 500) < 80 for count in rows_of(sample, "place").values())


def make_label_and_video_listings(trip, starts, folder="/coded/glance_10hz"):
    for start in starts:
        yield listed(f"{folder}/v_{trip}_{start}_glance.csv")
        yield from (listed(f"/clips/ct6/{copy}/{trip}_{start}.mp4") for copy in "ab")


def test_folders_and_reject_labels_are_configurable(spark, tmp_path):
    data_dir = write_study(
        tmp_path,
        file_listing=make_label_and_video_listings(1, [0, 5], "/elsewhere"),
        coded_labels=[
            ("v_1_0_glance", 0, "asleep"),
            ("v_1_5_glance", 5, "Eyes Closed"),
        ],
    )
    folders = Folders(coded_labels="/elsewhere")
    sample = selection.select_epoch_sample(
        spark, data_dir, folders=folders, reject=["asleep"], quota=1
    )
    assert set(rows_of(sample, "clip_id", "pool_size")) == {("1_5", 1)}


def test_top_up_roster_fills_open_slots_idempotently(spark, tmp_path):
    delivered = ["v_1_0", "v_2_0", "v_3_0", "v_3_1", "v_3_2", "v_4_0"]
    listing = [listed(f"/delivery/videos/2-panel/{name}.mp4") for name in delivered]
    for trip, starts in {1: range(9), 2: range(2), 3: range(9), 4: range(9)}.items():
        listing += make_label_and_video_listings(trip, starts)
    listing.append(listed("/coded/glance_10hz/v_2_1_glance (copy).csv"))
    trips = [(1, "v_1", 10), (2, "v_2", 20), (3, "v_3", 30), (4, "v_4", None)]
    data_dir = write_study(tmp_path, file_listing=listing, trips=trips)
    out_dir = tmp_path / "out"

    slots = sorted(
        rows_of(selection.top_up_roster(spark, data_dir, str(out_dir), quota=3))
    )
    expected = [
        (10, 2, 1, 8, True),
        (10, 3, 1, 8, True),
        (20, 2, 1, 1, True),
        (20, 3, 1, 1, False),
    ]
    assert [slot[:5] for slot in slots] == expected
    first, second, third, fourth = (slot[5] for slot in slots)
    assert len({first, second} & {f"1_{start}" for start in range(1, 9)}) == 2
    assert (third, fourth) == ("2_1", None)

    roster = AppendOnlyTable(spark, str(out_dir / "roster"), "file string").read()
    assert rows_of(roster) == Counter(
        zip(delivered + [f"v_{clip}" for clip in (first, second, third)])
    )
    mtimes_before = get_file_mtimes(out_dir)
    rerun_slots = selection.top_up_roster(
        spark, data_dir, str(out_dir), quota=3, seed=7
    )
    assert set(rows_of(rerun_slots, "subject_id", "filled")) == {(20, False)}
    assert get_file_mtimes(out_dir) == mtimes_before


def test_overlap_chain_spanning_multiple_blocks():
    steps = random.Random(3).choices([1, 70, 299, 300, 599], k=3000)
    starts = [sum(steps[:index]) for index in range(len(steps))]
    epochs = make_df(
        "trip_label_share string, start_frame bigint",
        [("t", start) for start in starts],
    )

    kept_start, expected = starts[0], {}
    for start in starts:
        kept_start = expected[start] = (
            start if start >= kept_start + 600 else kept_start
        )
    result = overlaps.drop_overlapping_epochs(epochs).select(
        "start_frame", "kept_start"
    )
    assert dict(result.collect()) == expected

    assert rows_of(overlaps.describe_overlaps(epochs)) == Counter(
        (
            "t",
            start,
            sum(abs(start - other) < 600 for other in starts) - 1,
            0,
            starts[-1] + 599,
            3000,
        )
        for start in starts
    )

import pytest
from pyspark.sql import functions as F

from epochlab.functions import names, numbers, paths, signals
from epochlab.operators.catalog import parse_epoch_ids
from tests.support import make_df


def evaluate(expression, schema, inputs):
    df = make_df(
        schema, [value if isinstance(value, tuple) else (value,) for value in inputs]
    )
    return dict(zip(inputs, (row[0] for row in df.select(expression).collect())))


def test_parse_epoch_ids_handles_all_naming_conventions():
    standard_ids = (101, 900, "101_900")
    null_ids = (None, None, None)
    expected = {
        "101_900": standard_ids,
        "101_b900": standard_ids,
        "101__900": standard_ids,
        "101_900_glance": standard_ids,
        "car_20200102_0930_101_b900": standard_ids,
        "20200102_0930_101_b900": standard_ids,
        "101_-30": (101, -30, "101_-30"),
        "0101_007": (101, 7, "0101_007"),
        "notes": null_ids,
        "101_900\n": null_ids,
        "101_B900": null_ids,
        "١٠١_٩٠٠": null_ids,
        "1" * 19 + "_30": null_ids,
        "101_" + "0" * 19: null_ids,
    }
    parsed = parse_epoch_ids(make_df("file string", zip(expected)))
    assert {row.file: tuple(row[1:]) for row in parsed.collect()} == expected


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            names.labelled_epoch,
            {"a_glance_glance": "a_glance", "a_glance (2)": "a (2)", "a": "a"},
        ),
        (
            names.asset_epoch,
            {"a_1_été": "a_1", "a_1_can_x": "a_1_can", "a_1_x2": "a_1_x2"},
        ),
        (
            names.trailing_number,
            {"a_b12": 12, "a_-3": 3, "7": 7, "7a": None, "9" * 19: None},
        ),
        (names.trip_label, {"a_1_2": "a_1", "a_b2": "a_b2"}),
        (names.video_clip_id, {"x_1_b2": "1_2", "1_2": "1_2", "1_2b": None}),
        (names.coded_clip_id, {"x_10_2_glance (copy)": "10_2", "1_b2_glance": None}),
        (paths.file_stem, {"/a.b/c.tar.gz": "c.tar", "/a.b/c": "c"}),
    ],
)
def test_extracts_filename_components(function, expected):
    assert evaluate(function("name"), "name string", list(expected)) == expected


def test_is_direct_child_excludes_subdirectories_and_prefix_matches():
    expected = {"/é/a": True, "/é/b/a": False, "/éa/a": False}
    assert (
        evaluate(paths.is_direct_child("/é"), "in_path string", list(expected))
        == expected
    )


def test_null_and_unexpected_state_codes_default_to_l2():
    expected = {(0, 0): "L0", (0, 1): "L0", (1, 0): "L1", (1, 1): "L1"}
    expected |= dict.fromkeys(
        [(0, 2), (1, 3), (1, None), (2, 0), (None, 1), (None, None)], "L2"
    )
    schema = "acc_active int, lkas_mode int"
    assert evaluate(signals.automation_level(), schema, list(expected)) == expected


def test_seconds_are_truncated_toward_zero_exactly():
    expected = {0: 0.0, 31: 1.033, 969: 32.3, -1: -0.033, 3 * 10**17: 1e16}
    assert (
        evaluate(numbers.truncated_seconds(F.col("n")), "n bigint", list(expected))
        == expected
    )


def test_format_timecode():
    expected = {2: "00:00:00.066", 1803: "00:01:00.100", 108_000 * 100: "100:00:00.000"}
    assert (
        evaluate(numbers.format_timecode(F.col("n")), "n bigint", list(expected))
        == expected
    )


def test_percent_rounds_half_to_even():
    expected = {
        (1, 800): 0.12,
        (3, 800): 0.38,
        (107, 4000): 2.68,
        (2, 3): 66.67,
        (0, 0): None,
    }
    percentage = numbers.percent(F.col("part"), F.col("whole"))
    assert evaluate(percentage, "part bigint, whole bigint", list(expected)) == expected

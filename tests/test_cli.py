from epochlab.cli import build_parser
from epochlab.jobs import JOBS
from epochlab.study import Folders


def test_every_job_has_a_subcommand():
    parser = build_parser()
    assert [parser.parse_args([name, "tables"]).job for name in JOBS] == list(JOBS)
    assert all(name in parser.format_help() for name in JOBS)


def test_options_are_parsed_to_job_parameter_types():
    options = [
        "--quota",
        "3",
        "--reject",
        "a",
        "b",
        "--folders",
        '{"clips": "/videos"}',
    ]
    parsed = build_parser().parse_args(["select_epoch_sample", "tables", *options])
    assert (parsed.quota, parsed.reject, parsed.folders) == (
        3,
        ["a", "b"],
        Folders(clips="/videos"),
    )

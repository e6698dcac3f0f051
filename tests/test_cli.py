"""Tests for the command-line interface."""

import pytest

from marquee.cli import build_parser, main
from marquee.jobs import JOBS
from tests.comparing import collect_sorted_rows


def test_help_describes_every_job(capsys):
    parser = build_parser()
    for arguments in [[], *[[name] for name in JOBS]]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*arguments, "--help"])
        assert exc_info.value.code == 0
    assert "their sums are not revenue" in capsys.readouterr().out


def test_option_types_match_job_parameters():
    parse = build_parser().parse_args
    options = parse(
        ["movie_recommendations", "tables", "--picks", "3", "--no-hold-out"]
    )
    assert (options.picks, options.hold_out) == (3, False)
    assert parse(["wide_sales_export", "tables", "--months", "2024-01"]).months == [
        "2024-01"
    ]


def test_save_writes_result_and_fails_if_path_exists(spark, small, folder):
    command = ["weekly_box_office", small, "--top", "1", "--save", folder]
    main(command)
    assert collect_sorted_rows(spark.read.parquet(folder), "title") == [
        ("Alpha",),
        ("Beta",),
        ("Beta",),
    ]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)

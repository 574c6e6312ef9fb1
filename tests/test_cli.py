"""Tests for the command-line interface."""

import datetime

import pytest

from rooftally.cli import build_parser, main
from rooftally.jobs import JOBS
from tests.support.made_up import append_rows


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


@pytest.mark.parametrize(
    "line", ["clean_listings", "clean_listings --input-dir in --seed 1", "no_such_job"]
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())


def test_result_is_previewed_or_saved(spark, tmp_path, capsys, caplog):
    append_rows(
        tmp_path,
        "listings",
        [{"row_no": 1, "property_id": "RE1", "bhk": 2}, {"row_no": 2, "bhk": 3}],
    )
    command = ["search_listings", "--input-dir", str(tmp_path), "--criteria", "BHK=2"]

    main(command)
    assert "RE1" in capsys.readouterr().out
    assert "Found 1 matching listings" in caplog.text
    main([*command, "--save-to", str(tmp_path / "found")])
    assert spark.read.parquet(str(tmp_path / "found")).first().row_no == 1

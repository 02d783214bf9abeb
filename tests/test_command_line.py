"""Tests for running jobs by name from the command line."""

import pytest

from brickwatch.__main__ import main
from brickwatch.plans.catalog import discover_jobs
from tests.support import values


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_output(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "spine")
    main(["quarter_spine", odd_dir, "--as-of", "1998-07-01", "--output", output_path])
    assert [day.month for (day,) in values(spark.read.parquet(output_path))] == [
        1,
        4,
        7,
    ]


def test_prints_result_by_default(spark, odd_dir, capsys):
    options = ["--where", "locality IN ('Hill', 'Unsold')", "--by", "locality"]
    main(["market_kpis", odd_dir, *options, "--order-by", "locality DESC"])
    stdout = capsys.readouterr().out
    assert stdout.index("Unsold") < stdout.index("Hill") and "Center" not in stdout


def test_rejects_option_not_supported_by_job():
    with pytest.raises(SystemExit):
        main(["stg_projects", "anywhere", "--layer", "marts"])

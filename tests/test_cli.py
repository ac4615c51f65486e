"""The command-line entry lists every job with its description and runs one."""

from __future__ import annotations

import os

from salesmart.__main__ import available_jobs, main


def test_list_shows_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available_jobs()) >= 70
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_runs_a_job_into_a_new_folder(spark, data_dir, tmp_path):
    out = str(tmp_path / "profit_by_year")
    assert main(["profit_by_year", os.path.join(data_dir, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0

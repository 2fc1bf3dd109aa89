"""The command line runs jobs over a table folder and writes their results."""

from __future__ import annotations

import os

import pytest

from orderlens.__main__ import available_jobs, main


def test_cli_lists_and_runs_jobs(spark, data_root, scratch_dir, capsys):
    assert "top_categories" in available_jobs() and "clean_orders" in available_jobs()
    assert main(["jobs"]) == 0
    assert "top_categories" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "top_categories")
    assert main(["run", "top_categories", "--tables", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_rejects_unknown_job(data_root, scratch_dir):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--tables", os.path.join(data_root, "sf0.001"), "--out", scratch_dir])

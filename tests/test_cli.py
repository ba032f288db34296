"""The command line runs a load and a job."""

from __future__ import annotations

import tempfile

import pytest

from farthing.__main__ import find_job, main


def test_load_then_job(spark, smallest, capsys):
    target = tempfile.mkdtemp(prefix="cli-") + "/transactions_fact"
    assert main(["load", "--sources", smallest, "--target", target, "--clock", "2025-02-01T00:00:00"]) == 0
    out = capsys.readouterr().out
    assert out.startswith("full load published") and "foreign_key" in out
    assert main(["load", "--sources", smallest, "--target", target, "--clock", "2025-02-02T00:00:00"]) == 0
    assert capsys.readouterr().out.startswith("incremental load published")
    output = tempfile.mkdtemp(prefix="cli-out-") + "/coverage"
    assert main(["job", "type_coverage", "--sources", smallest, "--output", output]) == 0
    assert spark.read.parquet(output).count() > 0


def test_unknown_job():
    with pytest.raises(SystemExit):
        find_job("no_such_job")

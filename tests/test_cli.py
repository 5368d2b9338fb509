"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

from forgeline.__main__ import main
from forgeline.jobs import JOBS


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "audit")
    assert main(["run", "audit_gold", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["audit_gold"](spark, sf0001).count()

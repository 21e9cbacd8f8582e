"""The command line lists jobs and writes a job's result."""

import os

from skyledger.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.split()
    assert "rainfall_patterns" in out and "build_mart" in out and out == job_names()


def test_writes_result(spark, sf001, scratch):
    target = os.path.join(scratch, "marks")
    assert main(["high_water_marks", sf001, "--output", target]) == 0
    assert spark.read.parquet(target).count() == spark.read.parquet(
        os.path.join(sf001, "observations.parquet")).select("province_name").distinct().count()

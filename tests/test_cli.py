"""The command-line entry lists jobs, runs one and writes its result."""

from __future__ import annotations

import os

from shopstar.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "customer_lifetime_value" in listed and "_lake" not in listed


def test_run_one_job_and_write_it(spark, sf0001, scratch):
    out = os.path.join(scratch, "cli-out")
    assert main(["order_status_summary", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5

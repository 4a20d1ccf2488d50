"""The command-line runner."""

from pluvio.__main__ import jobs, main
from pluvio.session import new_work_dir


def test_lists_and_runs_a_job(spark, sf001, capsys):
    assert main(["--list"], spark=spark) == 0
    listed = capsys.readouterr().out.split()
    assert "day_hourly" in listed and "replay_trailing_totals" in listed and listed == sorted([*jobs(), "stream_ingest"])
    out = new_work_dir(spark, "test-cli")
    assert main(["day_hourly", "--tables", sf001, "--as-of", "2025-03-30 14:37:30", "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == 24
    out2 = new_work_dir(spark, "test-cli")
    args = ["bucket_totals", "--tables", sf001, "--param", "origin=2025-03-30 14:37:00", "--param", "step_minutes=5", "--param", "n=289", "--out", out2, "--format", "json"]
    assert main(args, spark=spark) == 0
    written = spark.read.json(out2)
    assert written.count() == 289 and written.agg({"i": "max"}).first()[0] == 288

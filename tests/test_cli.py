"""The command line runs the daily job and writes reports."""

from __future__ import annotations

import os

from fleetpulse.__main__ import main


def test_report_and_daily_job(spark, sf001, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "sudden")
    main(["report", "sudden_counts", "--data", sf001, "--out", out])
    assert spark.read.parquet(out).count() > 0
    wh = os.path.join(scratch_dir, "wh")
    main(["daily", "--lake", sf001, "--layout", "landed", "--warehouse", wh, "--run-date", "2024-01-16"])
    printed = capsys.readouterr().out
    assert "daily 2024-01-15..2024-01-15: upserted" in printed
    scores = spark.read.parquet(os.path.join(wh, "vehicle_score_daily"))
    assert scores.count() > 0

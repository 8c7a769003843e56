"""The command line finds every named job and writes a result."""

import os

from clickworth.__main__ import main


def test_cli_writes_a_report(spark, data_root, tmp_path):
    out = str(tmp_path / "daily")
    assert main(["daily_activity", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0

"""The command-line runner writes a job's result as a table."""

from __future__ import annotations

import os

from clickpulse.__main__ import main
from clickpulse.plans import actions


def test_cli_writes_the_ranking(spark, sf0001, scratch_dir, capsys):
    target = os.path.join(scratch_dir, "hot")
    assert main(["hot_categories", "--input", sf0001, "--param", "n=3", "--output", target]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert written == sorted(tuple(r) for r in actions.hot_categories(spark, sf0001, 3).collect())

"""The command line finds every job and writes a result."""

from __future__ import annotations

import os
import tempfile

from richlens import cli


def test_jobs_are_discovered():
    jobs = cli.jobs()
    assert {"sector_share", "ingest_rich_list_csv", "stream_word_count", "worth_forecast"} <= set(jobs)
    assert len(jobs) >= 70


def test_run_writes_the_result(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="richlens-cli-"), "share")
    cli.main(["sector_share", tiny, "--output", out])
    assert spark.read.parquet(out).count() > 0

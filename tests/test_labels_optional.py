"""Reports without chart labels: only the chart series need the label table."""

from __future__ import annotations

import os

from pulse.plans import jobs
from tests.conftest import scale_dir


def test_kpis_and_digests_run_without_the_label_table(spark, scratch):
    for name in ("feed_actions", "message_actions"):
        os.symlink(f"{scale_dir('sf0.001')}/{name}.parquet", f"{scratch}/{name}.parquet")
    for job in (jobs.report_kpis, jobs.audience_digest, jobs.activity_digest):
        assert job(spark, scratch).collect() == job(spark, scale_dir("sf0.001")).collect()

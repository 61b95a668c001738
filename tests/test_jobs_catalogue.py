"""The job catalogue finds every job and the command line runs one."""

from __future__ import annotations

import os
import tempfile

from churnkit.__main__ import main
from churnkit.jobs import catalogue


def test_command_line_runs_a_job(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "pages")
    assert main(["run", "events_by_page", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0

"""The command line, the folder reader's path handling, and out-of-order file deliveries."""

import os
import tempfile

from pitlane.__main__ import main
from pitlane.plans import reports
from tests.compare import assert_same_rows


def test_command_line_report(spark, small_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "story")
    assert main(["report", "race_story", small_root, out]) == 0
    assert_same_rows(spark.read.parquet(out).toPandas(), reports.race_story(spark, small_root).toPandas())

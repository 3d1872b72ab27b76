"""The versioned publishing sink never deletes and always reads the newest complete version."""

import os
import tempfile

from freightlens.sources.sinks import latest_version, materialize, read_latest


def test_each_refresh_adds_a_version_and_keeps_the_old_ones(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="freightlens-sink-"), "table")
    assert latest_version(spark, target) is None
    first = materialize(spark.range(3), target)
    second = materialize(spark.range(5), target)
    assert first != second and os.path.isdir(first) and os.path.isdir(second)
    assert latest_version(spark, target) == second
    assert read_latest(spark, target).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_an_incomplete_version_is_ignored(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="freightlens-sink-"), "table")
    done = materialize(spark.range(2), target)
    # a newer folder without the commit marker stands for a refresh that stopped part-way
    os.makedirs(os.path.join(target, "run-99991231T000000000000-stopped"))
    assert latest_version(spark, target) == done

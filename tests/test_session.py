"""Tests for session configuration, concurrent actions and scratch storage."""

from types import SimpleNamespace

import pytest

from wharfline import scratch, session

SKEW_JOIN = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def test_configure_preserves_user_settings(spark):
    with session.changed_settings(spark, {SKEW_JOIN: "false"}):
        assert session.configure(spark).conf.get(SKEW_JOIN) == "false"
    assert session.configure(spark.newSession()).conf.get(SKEW_JOIN) == "true"


def test_changed_settings_restores_config_on_exit(spark):
    with session.changed_settings(
        spark, {"wharfline.example": "on", SKEW_JOIN: "false"}
    ):
        assert spark.conf.get("wharfline.example") == "on"
        assert spark.conf.get(SKEW_JOIN) == "false"
    assert spark.conf.get(SKEW_JOIN) == "true"
    assert spark.conf.get("wharfline.example", None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []

    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )

    assert results == [3]


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    spooled_df, row_count = scratch.spool_and_count(spark.range(5))

    assert row_count == spooled_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in spooled_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))

"""Shared output folders and partition sizing."""

from __future__ import annotations

from quarry.sources.storage import run_folder, shared_root


def test_run_folders_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = run_folder(spark, "job_a"), run_folder(spark, "job_a")
    assert a != b and a.startswith(root + "/quarry/job_a/")


def test_partition_sizing():
    from quarry.session import partitions_for
    assert partitions_for(0) == 8
    assert partitions_for(256 * 1024 * 1024 * 100) == 100
    assert partitions_for(100 * 1024 ** 4) == 409_600

"""The shared working folder."""

import os
from types import SimpleNamespace

import pytest

from pluvio.session import intermediates_removed, new_work_dir, shared_root
from pluvio.sources.sinks import stored


def test_work_dirs_are_fresh_and_created_lazily(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    root = shared_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
    # Nothing is created up front, and nothing lands in the working directory.
    assert os.listdir(tmp_path) == []
    spark.range(3).write.parquet(f"{a}/t")
    assert spark.read.parquet(f"{a}/t").count() == 3


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_intermediate_tables_go_and_results_stay(spark):
    root = shared_root(spark).removeprefix("file:")
    kept = stored(spark.range(4), "made-before")
    before = set(os.listdir(root))
    out = new_work_dir(spark, "result")
    with intermediates_removed(spark):
        stored(spark.range(3), "step").write.parquet(out)
        assert len(set(os.listdir(root)) - before) == 2
    with pytest.raises(ZeroDivisionError), intermediates_removed(spark):
        stored(spark.range(3), "step")
        1 / 0
    assert set(os.listdir(root)) - before == {os.path.basename(out)}
    assert spark.read.parquet(out).count() == 3 and kept.count() == 4

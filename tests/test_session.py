"""Where jobs put their intermediate tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from canopy.session import many_small_files, shared_root


def session(master: str, **settings):
    context = SimpleNamespace(master=master, getConf=lambda: settings, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session("spark://host:7077"))
    assert shared_root(session("spark://host:7077", **{"spark.checkpoint.dir": "/shared/"})) == "/shared"
    assert shared_root(session("local[2]", **{"spark.sql.warehouse.dir": "/w"})) == "/w/canopy-work"


def test_a_task_reads_many_small_files(spark, tmp_path):
    for number in range(600):
        (tmp_path / f"{number}.txt").write_text("a")
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    with many_small_files(spark):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get(key) == before

"""Reruns after new files, interrupted commits and files that land out of order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridegrid.functions.text import to_number
from ridegrid.plans import jobs
from ridegrid.sources import stage
from ridegrid.sources.feeds import read_named
from ridegrid.streaming.bus_stream import read_clean_trips, run_clean_trips


def test_new_files_reach_a_second_ingest(spark, small, tmp_path):
    feed = read_named(spark, small, "bus_trips")
    older = F.col("received_at") < "2024-01-01"
    feed.where(older).write.parquet(str(tmp_path / "bus_trips.parquet"))
    first = jobs.ingest_bus_trips(spark, str(tmp_path)).count()
    feed.where(~older).write.mode("append").parquet(str(tmp_path / "bus_trips.parquet"))
    assert jobs.ingest_bus_trips(spark, str(tmp_path)).count() > first
    assert jobs.ingest_bus_trips(spark, str(tmp_path)).count() == jobs.ingest_bus_trips(spark, small).count()


def test_failed_commit_keeps_earlier_rows(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "facts")
    stage.merge_by_keys(spark, root, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), ["k"])
    new = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")

    def broken(*_):
        raise OSError("disk full")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(stage, "publish", broken)
        stage.merge_by_keys(spark, root, new, ["k"])
    assert sorted(map(tuple, stage.read_versioned(spark, root).collect())) == [(1, "a"), (2, "b")]
    assert sorted(map(tuple, stage.merge_by_keys(spark, root, new, ["k"]).collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_older_files_that_land_later_are_kept(spark, small, tmp_path):
    feed, landing = read_named(spark, small, "bus_trips"), str(tmp_path / "landing")
    folders = [str(tmp_path / x) for x in ("out", "bad", "checkpoint")]
    older = F.col("received_at") < "2024-01-01"
    for part in (feed.where(~older), feed.where(older)):
        part.coalesce(1).write.mode("append").parquet(landing)
        run_clean_trips(spark, landing, *folders).awaitTermination()
    seen = read_clean_trips(spark, folders[0]).count() + spark.read.parquet(folders[1]).count()
    assert seen == feed.distinct().count()


def test_only_decimal_text_is_a_number(spark):
    rows = [("12",), (" 3.5\t",), ("-1e2",), ("12d",), ("0x1p3",), ("NaN",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(to_number("t")).collect()]
    assert got == [12.0, 3.5, -100.0, None, None, None, None, None]

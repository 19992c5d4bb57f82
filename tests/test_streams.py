"""Stream jobs: a rerun resumes from the checkpoint and leaves the tables unchanged."""

from __future__ import annotations

import os

from ridegrid.plans import streams


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_restart_keeps_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    first_trips = _rows(streams.stream_bus_trips(spark, folder))
    first_daily = _rows(streams.stream_daily_bus_demand(spark, folder))
    again_trips = _rows(streams.stream_bus_trips(spark, folder))
    again_daily = _rows(streams.stream_daily_bus_demand(spark, folder))
    assert first_trips == again_trips and first_daily == again_daily

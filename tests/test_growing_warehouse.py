"""The warehouse that grows batch by batch: stable numbers, untouched files, interrupted loads."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ridegrid.operators import growing_warehouse as GW

SCHEMA = ("route string, bus_type string, depot string, date date, capacity double, passengers double, "
          "fare_per_passenger double, distance_km double, revenue double, received_at timestamp")
Q1, Q2, Q3 = (dt.date(2024, m, 1) for m in (1, 4, 7))


def _trip(route, bus_type, depot, day):
    return route, bus_type, depot, day, 40.0, 30.0, 100.0, 50.0, 3000.0, dt.datetime(day.year, day.month, day.day, 12)


@pytest.fixture
def trips(spark):
    """Made up for these tests."""
    return spark.createDataFrame([
        _trip("M-N", "Express", "North", Q1), _trip("M-N", "Express", "North", Q1), _trip(None, None, None, Q1),
        _trip("A-B", "Express", "East", Q2), _trip("M-N", None, "North", Q2),
        _trip("Z-Z", "City", "East", Q3)], SCHEMA)


def _files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).glob("facts/**/*.parquet")}


def _keys(spark, root):
    return {(r.batch, r.route_key, r.mode_key, r.location_key) for r in GW.read_facts(spark, root).collect()}


def test_later_batches_leave_earlier_ones_as_they_are(spark, trips, tmp_path):
    root = str(tmp_path)
    assert GW.extend_warehouse(trips, root, before=Q3) == [Q1, Q2]
    before, keys = _files(root), _keys(spark, root)
    assert keys == {(Q1, 1, 2, 1), (Q1, -1, 1, -1), (Q2, 2, 4, 2), (Q2, 1, 3, 1)}
    assert GW.extend_warehouse(trips, root) == [Q3]
    assert before.items() <= _files(root).items()
    assert _keys(spark, root) == keys | {(Q3, 3, 5, 2)}
    assert GW.extend_warehouse(trips, root) == []
    assert GW.read_facts(spark, root).count() == trips.count()
    routes = GW.read_dimension(spark, root, "route").orderBy("route_key").collect()
    assert [(r.route_key, r.route, r.batch) for r in routes] == [(1, "M-N", Q1), (2, "A-B", Q2), (3, "Z-Z", Q3)]


def test_interrupted_load_is_repeated(spark, trips, tmp_path, monkeypatch):
    root = str(tmp_path)
    GW.extend_warehouse(trips, root, before=Q2)

    def broken(*_):
        raise OSError("disk full")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(GW, "publish", broken)
        GW.extend_warehouse(trips, root)
    assert GW.loaded_batches(spark, root) == [Q1] and GW.read_facts(spark, root).count() == 3
    assert GW.extend_warehouse(trips, root) == [Q2, Q3]
    assert GW.read_facts(spark, root).count() == trips.count()


def test_empty_input(spark, trips, tmp_path):
    assert GW.extend_warehouse(trips.where(F.lit(False)), str(tmp_path)) == []
    assert GW.read_facts(spark, str(tmp_path)).count() == 0

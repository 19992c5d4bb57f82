"""Jobs over all trips shuffle them as few times as their result needs."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ridegrid.operators import features as FE
from ridegrid.plans.context import Tables
from ridegrid.session import shared_dir


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_features_shuffle_trips_twice(spark, small):
    assert shuffles(FE.trip_features(Tables.of(spark, small).trips)) <= 2


def test_predictions_and_facts_need_no_shuffle(spark, small):
    t = Tables(spark, small)
    assert shuffles(t.standin_predictions) == 0
    assert "ExistingRDD" not in t.standin_predictions._jdf.queryExecution().executedPlan().toString()
    assert shuffles(t.warehouse.fact_transport) == 0


@pytest.mark.parametrize("n", [1, 2, 3, 40])
@pytest.mark.parametrize("day_rows", [1, 100_000])
def test_split_label_equals_chronological_split(spark, monkeypatch, n, day_rows):
    monkeypatch.setattr(FE, "DAY_ROWS", day_rows)
    rows = [(f"bus-{i * 7919 % 1000:x}", dt.date(2024, 1, 1 + i % 3)) for i in range(n)]
    trips = spark.createDataFrame(rows, "trip_id string, date date")
    want = {r["trip_id"]: r["split"] for r in FE.chronological_split(trips).collect()}
    assert {r["trip_id"]: r["s"] for r in trips.withColumn("s", FE.split_label(trips)).collect()} == want


def test_cleaning_writes_a_feed_once(spark, small, tmp_path):
    """Parsed rows are the only copy of a feed: no intermediate table is left beside them."""
    feed = Tables(spark, small).raw("flight_journeys")
    feed.write.parquet(str(tmp_path / "flight_journeys.parquet"))
    tables = Path(urlparse(shared_dir(spark)).path, "tables")
    before = set(tables.glob("*"))
    first = Tables(spark, str(tmp_path)).air
    assert set(tables.glob("*")) == before
    again = Tables(spark, str(tmp_path)).air
    assert first.count() and first.exceptAll(again).isEmpty() and first.inputFiles() == again.inputFiles()

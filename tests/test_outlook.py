"""Request features, drift, route forecasts, monthly retraining and the bus cube, recomputed with pandas."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridegrid.functions.calendar import MODE_CODES
from ridegrid.operators import drift, forecast, retraining
from ridegrid.operators import features as FE
from ridegrid.plans import jobs
from ridegrid.plans.context import Tables


@pytest.fixture(scope="module")
def trips(spark, small):
    return Tables.of(spark, small).trips.toPandas().sort_values(["date", "trip_id"])


def test_request_features_follow_all_known_trips(spark, small, trips):
    t = Tables.of(spark, small)
    asked = t.request_features.select("request_id", "mode", "route").toPandas().set_index("request_id")
    requests = t.requests.toPandas().set_index("request_id")
    got = jobs.build_request_features(spark, small).toPandas().set_index("request_id")
    assert set(got.index) == set(requests.index)
    usual, spread = trips["passengers"].median(), trips["passengers"].std()
    months = pd.to_datetime(trips["date"]).dt.month
    seen = 0
    for i, r in requests.iterrows():
        route = asked.loc[i, "route"]
        same = trips["route"].isna() if route is None else trips["route"] == route
        own = trips[same]["passengers"]
        service = None if r["service_type"] is None else r["service_type"].strip().title()
        kind = trips["mode_type"] == service
        mean = own.mean() if len(own) else usual

        def or_else(values, other):
            return values.mean() if len(values) else other

        want = {"lag_1": own.iloc[-1] if len(own) else usual, "lag_7": own.iloc[-7] if len(own) > 6 else usual,
                "rolling_mean_14": or_else(own[-14:], usual), "rolling_max_7": own[-7:].max() if len(own) else usual,
                "rolling_std_7": own[-7:].std() if len(own) > 1 else spread, "route_hist_mean": mean,
                "modetype_hist_mean": or_else(trips[kind]["passengers"], usual),
                "route_month_mean": or_else(trips[same & (months == r["date"].month)]["passengers"], mean),
                "route_modetype_mean": or_else(trips[same & kind]["passengers"], mean),
                "transport_mode_encoded": MODE_CODES.get(asked.loc[i, "mode"], -1), "month_num": r["date"].month}
        assert got.loc[i, list(want)].astype(float).to_dict() == pytest.approx(want), (i, route, service)
        seen += bool(len(own))
    assert 0 < seen < len(requests)  # known and unknown routes


def test_drift_matches_a_recount(spark, small, trips):
    got = {(r.transport_mode, r.feature): r for r in jobs.check_demand_drift(spark, small).collect()}
    assert len(got) == 5 * trips["transport_mode"].nunique()
    for (mode, feature), r in got.items():
        rows = trips[trips["transport_mode"] == mode]
        recent = rows["date"] > rows["date"].max() - dt.timedelta(days=90)
        values = rows[feature]
        if feature != "mode_type":
            old = np.sort(values[~recent].dropna())
            deciles = sorted({old[-(-k * len(old) // 10) - 1] for k in range(1, 10)})
            values = values.map(lambda v: -1 if v != v else sum(d < v for d in deciles))
        values = values.fillna("none")
        e, n = values[~recent].value_counts(normalize=True), values[recent].value_counts(normalize=True)
        shares = [(max(n.get(b, 0), 1e-4), max(e.get(b, 0), 1e-4)) for b in set(values)]
        assert r.drift == pytest.approx(sum((a - b) * np.log(a / b) for a, b in shares)) and r.drift >= 0
        assert (r.earlier_trips, r.recent_trips) == ((~recent).sum(), recent.sum())


def test_drift_without_earlier_trips_is_null(spark):
    df = spark.createDataFrame([("Bus", dt.date(2025, 1, 1), None, 5.0, None, 1.0, 1.0)],
                               "transport_mode string, date date, mode_type string, passengers double, capacity double, "
                               "distance_km double, fare_per_passenger double")
    assert {r.drift for r in drift.demand_drift(df).collect()} == {None}


def test_level_is_exponential_smoothing(spark):
    start, riders = dt.date(2025, 3, 3), [5, 0, 0, 9, 4, 0, 7]  # a Monday to a Sunday
    rows = [("A-B", start + dt.timedelta(days=i), float(n)) for i, n in enumerate(riders) if n]
    df = spark.createDataFrame(rows + [(None, start, 99.0)], "route string, date date, passengers double")
    out = [r for r in forecast.forecast_routes(df, days=7, half_life=2.0).collect() if r.phase == "forecast"]
    weights = [0.5 ** ((6 - i) / 2) for i in range(7)]
    level = np.dot(weights, riders) / sum(weights)
    assert {r.date: r.predicted for r in out} == pytest.approx(
        {start + dt.timedelta(days=7 + i): level * n / np.mean(riders) for i, n in enumerate(riders)})
    assert {r.baseline for r in out} == {np.mean(riders)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecasts_keep_up_with_the_plain_mean(spark, data_dir, folder):
    out = jobs.forecast_bus_routes(spark, os.path.join(data_dir, folder)).toPandas()
    assert (out["predicted"] >= 0).all() and not out.duplicated(["route", "date"]).any()
    check = out[out["phase"] == "check"]
    assert check["date"].nunique() == 30 and out["date"].nunique() == 60

    def error(column):
        return np.sqrt(((check["actual"] - check[column]) ** 2).mean())

    assert error("predicted") <= 1.05 * error("baseline")


def test_monthly_models_use_earlier_trips_only(spark, small):
    t = Tables.of(spark, small)
    rows = jobs.retrain_monthly(spark, small).toPandas()
    assert np.average(rows["MAE"], weights=rows["trips"]) < np.average(rows["baseline_MAE"], weights=rows["trips"])
    f = t.features.toPandas()
    f["month"] = pd.to_datetime(f["date"]).dt.to_period("M").dt.start_time.dt.date
    month = rows["month"].iloc[0]
    old, new = f[f["month"] < month], f[f["month"] == month]
    X, y = retraining.design(old), old["passengers"].to_numpy()
    whole = np.hstack([X, y[:, None]])
    coefficients = retraining.solve(whole.T @ whole)
    means = old.groupby(["transport_mode", "route"], dropna=False)["passengers"].mean()
    for mode, part in new.groupby("transport_mode"):
        r = rows[(rows["month"] == month) & (rows["transport_mode"] == mode)].iloc[0]
        assert (r["trips"], r["train_trips"]) == (len(part), len(old))
        off = part["passengers"] - np.maximum(retraining.design(part) @ coefficients, 0)
        assert r["MAE"] == pytest.approx(off.abs().mean(), rel=1e-4)
        plain = [means.get((mode, route), old["passengers"].mean()) for route in part["route"]]
        assert r["baseline_MAE"] == pytest.approx((part["passengers"] - plain).abs().mean())


def test_cube_levels_add_up(spark, small):
    cube = jobs.build_bus_cube(spark, small).toPandas()
    bus = Tables.of(spark, small).bus.toPandas()
    sums = ["trips", "passengers", "revenue", "distance_km", "occupancy_sum"]
    whole = cube[cube["all_routes"]]
    for level, part in cube[~cube["all_routes"]].groupby("time_level"):
        both = part.groupby("period", dropna=False)[sums].sum().sort_index(), \
            whole[whole["time_level"] == level].set_index("period")[sums].sort_index()
        assert np.allclose(both[0], both[1])
        assert part["trips"].sum() == len(bus) and part["revenue"].sum() == pytest.approx(bus["revenue"].sum())
    assert whole["max_passengers"].max() == bus["passengers"].max()


def test_reports_read_only_their_columns(spark, small):
    plan = jobs.rollup_monthly(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "cleaned" in plan and "fuel_consumed_liters" not in plan and "bus_type" not in plan


def test_retraining_keeps_no_copy_of_the_features(spark, small):
    features = FE.trip_features(Tables.of(spark, small).trips)
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    retraining.replay(features, features.agg(F.max("date") - F.expr("interval 400 days")).first()[0])[0].collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept

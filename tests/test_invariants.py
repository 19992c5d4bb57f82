"""Invariant tests on small rows built here: brute-force equivalents, closed forms and planted structure."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridegrid.operators import cluster as CL
from ridegrid.operators import features as FE
from ridegrid.operators import isolation as IF
from ridegrid.operators import mining as MI
from ridegrid.operators.clean import clean_bus
from ridegrid.sources.feeds import BUS_SCHEMA

TRIP_SCHEMA = ("trip_id string, transport_mode string, date date, route string, mode_type string, operator string, "
               "capacity double, distance_km double, fare_per_passenger double, passengers double")


def _trips(spark, n=60, seed=1):
    rng = np.random.default_rng(seed)
    routes = ["A-B", "A-B", "A-B", "C-D", None, "E-F"]
    rows = []
    for i in range(n):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=int(rng.integers(0, 20)))
        rows.append((f"bus-{i:04d}", "Bus", d, routes[i % len(routes)], ["X", "Y", None][i % 3], "Op",
                     40.0, 100.0, 50.0, float(rng.integers(0, 60))))
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_history_features_match_plain_windows(spark):
    trips = _trips(spark, n=300)
    got = FE.trip_features(trips, chunk_rows=FE.MAX_FRAME)
    w = Window.partitionBy("route").orderBy("date", "trip_id")
    p = F.col("passengers")
    want = trips.select(
        "trip_id",
        F.lag(p, 1).over(w).alias("lag_1"), F.lag(p, 7).over(w).alias("lag_7"),
        F.avg(p).over(w.rowsBetween(-7, -1)).alias("rolling_mean_7"),
        F.avg(p).over(w.rowsBetween(-14, -1)).alias("rolling_mean_14"),
        F.stddev_samp(p).over(w.rowsBetween(-7, -1)).alias("rolling_std_7"),
        F.avg(p).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("route_hist_mean"),
        F.avg(p).over(Window.partitionBy("mode_type").orderBy("date", "trip_id")
                      .rowsBetween(Window.unboundedPreceding, -1)).alias("modetype_hist_mean"),
        F.avg(p).over(Window.partitionBy("route", F.month("date")).orderBy("date", "trip_id")
                      .rowsBetween(Window.unboundedPreceding, -1)).alias("route_month_mean"),
        F.avg(p).over(Window.partitionBy("route", "mode_type").orderBy("date", "trip_id")
                      .rowsBetween(Window.unboundedPreceding, -1)).alias("route_modetype_mean"),
        F.max(p).over(w.rowsBetween(-7, -1)).alias("rolling_max_7"),
        F.min(p).over(w.rowsBetween(-7, -1)).alias("rolling_min_7"))
    cols = ["lag_1", "lag_7", "rolling_mean_7", "rolling_mean_14", "rolling_std_7", "route_hist_mean",
            "modetype_hist_mean", "route_month_mean", "route_modetype_mean", "rolling_max_7", "rolling_min_7"]
    g = {r["trip_id"]: r for r in got.select("trip_id", *cols).collect()}
    for r in want.collect():
        for c in cols:
            a, b = g[r["trip_id"]][c], r[c]
            assert (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9), (c, a, b)


def test_history_ignores_later_demand(spark):
    trips = _trips(spark)
    base = {r["trip_id"]: r for r in FE.trip_features(trips, chunk_rows=5).collect()}
    last = trips.orderBy(F.col("date").desc(), F.col("trip_id").desc()).first()["trip_id"]
    changed = trips.withColumn("passengers", F.when(F.col("trip_id") == last, 999.0).otherwise(F.col("passengers")))
    after = {r["trip_id"]: r for r in FE.trip_features(changed, chunk_rows=5).collect()}
    for tid, row in base.items():
        if tid != last:
            assert row["lag_1"] == after[tid]["lag_1"] and row["route_hist_mean"] == after[tid]["route_hist_mean"]


@pytest.mark.parametrize("n,sizes", [(20, (14, 3, 3)), (5, (3, 1, 1))])
def test_chronological_split_sizes(spark, n, sizes):
    df = spark.createDataFrame([(f"t{i:03d}", dt.date(2024, 1, 1 + i % 3)) for i in range(n)], "trip_id string, date date")
    s = FE.chronological_split(df)
    counts = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert (counts.get("train", 0), counts.get("validation", 0), counts.get("test", 0)) == sizes
    rows = s.orderBy("position").collect()
    order = {"train": 0, "validation": 1, "test": 2}
    assert [order[r["split"]] for r in rows] == sorted(order[r["split"]] for r in rows)
    assert [(r["date"], r["trip_id"]) for r in rows] == sorted((r["date"], r["trip_id"]) for r in rows)


def test_folds_are_expanding(spark):
    df = spark.createDataFrame([(f"t{i:03d}", dt.date(2024, 1, 1), "train" if i < 16 else "test", i + 1)
                                for i in range(20)], "trip_id string, date date, split string, position long")
    f = FE.time_series_folds(df).collect()
    by = {}
    for r in f:
        by.setdefault((r["fold"], r["role"]), []).append(r["position"])
    assert sorted(by[(1, "test")]) == [5, 6, 7, 8] and sorted(by[(1, "train")]) == [1, 2, 3, 4]
    assert sorted(by[(3, "test")]) == [13, 14, 15, 16] and len(by[(3, "train")]) == 12


def test_bus_cleaning_fills_floors_and_caps(spark):
    # Made-up raw rows: a repeat, a bad date and unparsable passengers.
    base = ["B1", "a-b", "ac", "dep", "2024-01-0{}", "40", "{}", "50", "10", "5", "100", "3", "january", "monday"]
    vals = ["1", "2", "x", "3", "4", "100", "-5"]
    rows = []
    for i, v in enumerate(vals):
        r = list(base)
        r[4] = r[4].format(i + 1)
        r[6] = v
        rows.append((*r, dt.datetime(2024, 1, 10, 0, 0, i)))
    rows.append(rows[0])
    rows.append(("B1", "a-b", "ac", "dep", "TBD", "40", "7", "50", "10", "5", "100", "3", "x", "y",
                 dt.datetime(2024, 1, 11)))
    raw = spark.createDataFrame(rows, BUS_SCHEMA)
    res = clean_bus(raw, with_report=True)
    got = sorted(r["passengers"] for r in res.table.collect())
    # x takes the median 2.5 of 1,2,3,4,100,-5; after the floor the quartiles
    # of 0,1,2,2.5,3,4,100 are 1.5 and 3.5, so the fence is 9.5
    assert got == [0.0, 1.0, 2.0, 2.5, 3.0, 4.0, 9.5]
    assert res.report["repeats_removed"] == 1 and res.report["rows_dropped_bad_date"] == 1
    assert res.table.select("route", "bus_type").first() == ("A-B", "Ac")


@pytest.mark.parametrize("k,names", [(2, ["Low Demand", "High Demand"]),
                                     (4, ["Low Demand", "Medium Demand", "Peak-Dependent", "High Demand"]),
                                     (1, ["Single Cluster"])])
def test_cluster_names(spark, k, names):
    df = spark.createDataFrame([(c, float(10 * (c + 1))) for c in range(k)], "cluster int, avg_passengers double")
    got = [r["cluster_name"] for r in MI.name_clusters(df).orderBy("cluster").collect()]
    assert got == names


def _brute_shap(tree, x, n_features):
    def value(node, subset):
        f = tree.feature[node]
        if f < 0:
            return tree.value[node]
        if f in subset:
            child = tree.left[node] if x[f] <= tree.threshold[node] else tree.right[node]
            return value(child, subset)
        lc, rc = tree.left[node], tree.right[node]
        return (tree.cover[lc] * value(lc, subset) + tree.cover[rc] * value(rc, subset)) / tree.cover[node]

    phi = np.zeros(n_features)
    feats = list(range(n_features))
    for i in feats:
        others = [f for f in feats if f != i]
        for size in range(len(others) + 1):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n_features - size - 1) / math.factorial(n_features)
                phi[i] += w * (value(0, set(s) | {i}) - value(0, set(s)))
    return phi


def test_isolation_forest_finds_planted_outliers(spark):
    rng = np.random.default_rng(7)
    rows = [(f"t{i}", "Bus", "A-B", "X", float(v[0]), float(v[1]), float(v[2]), float(v[3]))
            for i, v in enumerate(rng.normal(size=(1000, 4)))]
    rows += [(f"o{i}", "Bus", "A-B", "X", 12.0 + i, -10.0, 15.0, 9.0) for i in range(10)]
    df = spark.createDataFrame(rows, "trip_id string, transport_mode string, route string, mode_type string, "
                                     "passengers double, occupancy_rate double, distance_km double, "
                                     "fare_per_passenger double")
    out = IF.detect_anomalies(df, contamination=0.02, trees=50).collect()
    flagged = {r["trip_id"] for r in out if r["is_anomaly"]}
    assert {f"o{i}" for i in range(10)} <= flagged
    worst_flagged = max(r["anomaly_score"] for r in out if r["is_anomaly"])
    assert all(r["anomaly_score"] > worst_flagged for r in out if not r["is_anomaly"])
    assert all(-1.0 < r["anomaly_score"] < 0.0 for r in out)


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(11)
    rows = []
    for c, centre in enumerate([0.0, 50.0, 100.0]):
        for i in range(30):
            v = centre + rng.normal(scale=1.0, size=8)
            rows.append((f"r{c}-{i}", "Bus", *map(float, v[:4]), int(abs(v[4])) + 1, *map(float, v[5:])))
    cols = "route string, transport_mode string, avg_passengers double, max_passengers double, " \
           "min_passengers double, std_passengers double, trip_count bigint, avg_occupancy double, " \
           "avg_distance_km double, avg_fare double"
    prof = spark.createDataFrame(rows, cols)
    ck = CL.choose_k(prof, max_k=5, starts=3)
    assert ck.where("chosen").first()["k"] == 3
    out = CL.cluster_profiles(prof, k=3, starts=3).collect()
    by_route = {r["route"]: r["cluster"] for r in out}
    assert len({by_route[f"r{c}-{i}"] for c in range(3) for i in range(30)}) == 3
    assert all(by_route[f"r0-{i}"] == 0 for i in range(30)) and all(by_route[f"r2-{i}"] == 2 for i in range(30))


def test_watchlist_matches_window_ranking(spark):
    rng = np.random.default_rng(1)
    rows = [(f"t{i:05d}", ["Bus", "Rail", "Air"][i % 3], float(-abs(round(rng.normal(), 1))),
             bool(i % 3 == 0 and rng.random() < 0.05)) for i in range(3000)]
    df = spark.createDataFrame(rows, "trip_id string, transport_mode string, anomaly_score double, is_anomaly boolean")
    got = {r["trip_id"] for r in MI.anomaly_watchlist(df).collect()}
    per = df.groupBy("transport_mode").agg(F.count("*").alias("n"), F.count_if("is_anomaly").alias("f"))
    w = Window.partitionBy("transport_mode").orderBy("anomaly_score", "trip_id")
    want = (df.join(per, "transport_mode").withColumn("r", F.row_number().over(w))
            .where((F.col("f") > 0) & F.col("is_anomaly")
                   | (F.col("f") == 0) & (F.col("r") <= F.greatest(F.lit(20), F.floor(F.col("n") * 0.05)))))
    assert got == {r["trip_id"] for r in want.collect()}


def test_route_medians_match_spark_median(spark):
    rng = np.random.default_rng(4)
    rows = [(["A-B", "A-B", "A-B", "C-D", None][i % 5], float(round(rng.normal(), 1)) if i % 7 else None,
             float(rng.integers(0, 9))) for i in range(4000)]
    df = spark.createDataFrame(rows, "route string, lag_1 double, lag_7 double")
    got = {r["route"]: (r["_rm_lag_1"], r["_rm_lag_7"]) for r in FE.route_medians(df, ["lag_1", "lag_7"]).collect()}
    want = {r["route"]: (r["a"], r["b"]) for r in
            df.groupBy("route").agg(F.median("lag_1").alias("a"), F.median("lag_7").alias("b")).collect()}
    assert set(got) == set(want)
    for k, (a, b) in want.items():
        assert abs(got[k][0] - a) < 1e-9 and abs(got[k][1] - b) < 1e-9


def test_path_lengths_follow_the_tree():
    rng = np.random.default_rng(3)
    nodes = IF._grow(0, rng.normal(size=(50, 4)), 6, 1)
    X = rng.normal(size=(300, 4))

    def walk(x) -> float:
        at, depth = nodes.iloc[0], 0
        while at.feature >= 0:
            at, depth = nodes.iloc[int(at.left if x[int(at.feature)] < at.threshold else at.right)], depth + 1
        return depth + IF.average_path(at["size"])

    assert IF._path_lengths(IF._pack(nodes), X).tolist() == [walk(x) for x in X]

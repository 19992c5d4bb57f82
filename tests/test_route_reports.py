"""Route reports and imputation on hand-made rows, mode keys on the small tables."""

from statistics import stdev

from ridegrid.operators import features as FE
from ridegrid.operators import mining as MI
from ridegrid.plans import jobs


def test_cluster_overview_counts_every_route_once(spark):
    rows = [(0, "Low Demand", "Bus", 10.0, 50.0, 5.0), (0, "Low Demand", "Air", 20.0, None, 8.0),
            (1, "High Demand", "Rail", 90.0, 70.0, 3.0), (1, "High Demand", "Rail", 91.0, 71.0, 4.0)]
    clustered = spark.createDataFrame(rows, "cluster int, cluster_name string, transport_mode string, "
                                            "avg_passengers double, avg_occupancy double, avg_fare double")
    assert [tuple(r) for r in MI.cluster_overview(clustered).collect()] == [
        (0, "Low Demand", 2, 15.0, 50.0, 6.5, 1, 0, 1), (1, "High Demand", 2, 90.5, 70.5, 3.5, 0, 2, 0)]


def test_anomaly_hotspots_join_modes_and_skip_missing_routes(spark):
    rows = [("Bus", "B-C"), ("Air", "B-C"), ("Bus", "A-B"), ("Bus", "A-B"), ("Rail", "Z-A")] + [("Bus", None)] * 5
    listed = spark.createDataFrame(rows, "transport_mode string, route string")
    assert [tuple(r) for r in MI.anomaly_hotspots(listed, k=2).collect()] == [(1, "A-B", 2), (2, "B-C", 2)]


def test_missing_history_takes_the_median_riders_of_the_route(spark):
    rows = [("A-B", 10.0, 1.0, None, 40.0), ("A-B", 30.0, None, None, None), ("C-D", 80.0, 5.0, 2.0, 60.0),
            (None, 90.0, None, 3.0, None)]
    train = spark.createDataFrame(rows, "route string, passengers double, lag_1 double, rolling_std_7 double, capacity double")
    features = ["lag_1", "rolling_std_7", "capacity"]
    fills = FE.fit_fill_values(train, features)
    got = {r["passengers"]: r for r in FE.impute(train, fills, FE.route_medians(train), features).collect()}
    assert [got[p]["lag_1"] for p in (10.0, 30.0, 80.0, 90.0)] == [1.0, 20.0, 5.0, 55.0]
    assert [got[p]["capacity"] for p in (30.0, 90.0)] == [50.0, 50.0]
    assert abs(got[10.0]["rolling_std_7"] - stdev([10, 30, 80, 90])) < 1e-9


def test_imputed_trips_have_no_gaps(spark, small):
    filled = jobs.impute_from_train(spark, small)
    assert filled.where(" or ".join(f"{f} is null" for f in FE.FEATURES)).count() == 0
    assert filled.schema["month_num"].dataType.simpleString() == "int"

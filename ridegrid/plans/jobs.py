"""End-to-end jobs over a folder of raw feeds.

Every job takes a session and the folder holding the feeds
(``bus_trips``, ``rail_services``, ``flight_journeys``, ``fleet_requests``,
``carriers``) and returns a DataFrame. Jobs that must persist a table (stage
tables, the warehouse) write it below the session's shared checkpoint folder,
in a sub-folder named after the input folder, replacing what a previous run
wrote there.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.text import title_case
from ridegrid.operators import clean, cube, drift, forecast, olap, profile, retraining, warehouse
from ridegrid.operators import demand as DM
from ridegrid.operators import evaluation as EV
from ridegrid.operators import explain as EX
from ridegrid.operators import features as FE
from ridegrid.operators import history as HI
from ridegrid.operators import mining as MI
from ridegrid.operators import price as PF
from ridegrid.operators import reports as RP
from ridegrid.operators.clean import BUS_COLUMNS, FLIGHT_COLUMNS, RAIL_COLUMNS
from ridegrid.plans.context import Tables
from ridegrid.session import ship_package, work_dir
from ridegrid.sources.stage import write_and_reload


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables.of(spark, base)


# ------------------------------------------------------------------- ingest

def _write_report(spark: SparkSession, report: dict, path: str) -> None:
    """Write a cleaning report (counts of what changed) as a one-row JSON table."""
    spark.createDataFrame([(json.dumps(report, sort_keys=True, default=str),)], "report string") \
        .coalesce(1).write.mode("overwrite").text(path)


def ingest_bus_trips(spark: SparkSession, base: str) -> DataFrame:
    """Clean the raw bus logs, replace the cleaned bus stage table and write the
    report of repeats removed, rows dropped and values filled, floored and capped."""
    raw = _t(spark, base).raw("bus_trips")
    res = clean.clean_bus(raw, with_report=True)
    out = write_and_reload(spark, res.table.select(*BUS_COLUMNS), work_dir(spark, "stage", "bus_trips", key=base))
    _write_report(spark, res.report, work_dir(spark, "stage", "bus_trips_report", key=base))
    return out


def ingest_rail_services(spark: SparkSession, base: str) -> DataFrame:
    """Clean the rail timetable and replace the cleaned rail stage table."""
    res = clean.clean_rail(_t(spark, base).raw("rail_services"), with_report=True)
    _write_report(spark, res.report, work_dir(spark, "stage", "rail_services_report", key=base))
    out = write_and_reload(spark, res.table.select(*RAIL_COLUMNS), work_dir(spark, "stage", "rail_services", key=base))
    return out


def ingest_flight_journeys(spark: SparkSession, base: str) -> DataFrame:
    """Clean the flight journeys and replace the cleaned flight stage table."""
    t = _t(spark, base)
    res = clean.clean_flights(t.raw("flight_journeys"), t.carriers, with_report=True)
    _write_report(spark, res.report, work_dir(spark, "stage", "flight_journeys_report", key=base))
    out = write_and_reload(spark, res.table.select(*FLIGHT_COLUMNS),
                           work_dir(spark, "stage", "flight_journeys", key=base))
    return out


# ----------------------------------------------------------------- conform

def unify_trips(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base).trips


def build_mining_trips(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base).mining


# --------------------------------------------------------------- warehouse

def refresh_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild and replace all star-schema tables; return the fact table."""
    root = work_dir(spark, "warehouse", key=base)
    warehouse.write_warehouse(_t(spark, base).warehouse, root)
    return spark.read.parquet(f"{root}/fact_transport").select(*warehouse.FACT_COLUMNS)


def check_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the star schema, then count key violations in the written tables."""
    root = work_dir(spark, "warehouse", key=base)
    warehouse.write_warehouse(_t(spark, base).warehouse, root)
    return warehouse.check_integrity(warehouse.read_warehouse(spark, root))


def build_route_dimension(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base).warehouse.dim_route


def build_location_dimension(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base).warehouse.dim_location


def build_mode_dimension(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base).warehouse.dim_transport_mode


# ------------------------------------------------------------------- OLAP

def _bus_view(spark: SparkSession, base: str) -> DataFrame:
    return olap.bus_view(_t(spark, base).bus)


def rollup_daily(spark, base):
    return olap.rollup_daily(_bus_view(spark, base))


def rollup_monthly(spark, base):
    return olap.rollup_monthly(_bus_view(spark, base))


def rollup_quarterly(spark, base):
    return olap.rollup_quarterly(_bus_view(spark, base))


def rollup_yearly(spark, base):
    return olap.rollup_yearly(_bus_view(spark, base))


def drill_year(spark, base):
    return olap.drill_year(_bus_view(spark, base))


def drill_months(spark, base):
    return olap.drill_months(_bus_view(spark, base))


def drill_days(spark, base):
    return olap.drill_days(_bus_view(spark, base))


def drill_trips(spark, base):
    return olap.drill_trips(_bus_view(spark, base))


def slice_bus_routes(spark, base):
    return olap.slice_bus_routes(_bus_view(spark, base))


def slice_airline_prices(spark, base):
    return olap.slice_airline_prices(_t(spark, base).air)


def dice_weekday_routes(spark, base):
    return olap.dice_weekday_routes(_bus_view(spark, base))


def dice_weekend_revenue(spark, base):
    return olap.dice_weekend_revenue(_bus_view(spark, base))


def bus_kpis(spark, base):
    return olap.bus_kpis(_bus_view(spark, base))


def multimodal_summary(spark, base):
    wh = _t(spark, base).warehouse
    return olap.multimodal_summary(wh.fact_transport, wh.dim_transport_mode)


def weekday_pattern(spark, base):
    return olap.weekday_pattern(_bus_view(spark, base))


def holiday_effect(spark, base):
    return olap.holiday_effect(_bus_view(spark, base))


def top_flight_routes(spark, base):
    return olap.top_flight_routes(_t(spark, base).air)


# -------------------------------------------------------------- profiling

def profile_table(spark, base):
    return profile.profile_table(_t(spark, base).trips)


def demand_histogram(spark, base):
    return profile.demand_histogram(_t(spark, base).trips, spark)


def demand_box_stats(spark, base):
    return profile.demand_box_stats(_t(spark, base).trips)


def demand_by_route(spark, base):
    return profile.demand_by_route(_t(spark, base).trips)


def monthly_resample(spark, base):
    return profile.monthly_resample(_bus_view(spark, base), spark)


def correlation_matrix(spark, base):
    return profile.correlation_matrix(_t(spark, base).bus)


def route_demand_slice(spark, base):
    return profile.route_demand_slice(_bus_view(spark, base))


def trip_kpis(spark, base):
    return profile.trip_kpis(_bus_view(spark, base))



# ------------------------------------------------------------- features

def build_trip_features(spark, base):
    """Write the feature table for training and scoring; return it."""
    return _t(spark, base).features


def chronological_split(spark, base):
    return _t(spark, base).split.select("trip_id", "position", "split")


def impute_from_train(spark, base):
    t = _t(spark, base)
    df = t.features.withColumn("split", t.split_label)
    return imputation(df).select("trip_id", "split", *[F.col(f).cast(df.schema[f].dataType) for f in FE.FEATURES])


def imputation(df: DataFrame) -> DataFrame:
    """Fill every feature of every split with values learned on the train split."""
    train = df.where(F.col("split") == "train")
    fills = FE.fit_fill_values(train)
    return FE.impute(df, fills, FE.route_medians(train))


def time_series_folds(spark, base):
    return FE.time_series_folds(_t(spark, base).split).select("fold", "trip_id", "role")


def route_history_snapshot(spark, base):
    return HI.route_history_snapshot(_t(spark, base).trips)


# --------------------------------------------------- stand-in predictions

def rule_based_demand(spark, base):
    return DM.rule_based_demand(_t(spark, base).trips)


def _train_passengers(t: Tables) -> DataFrame:
    return t.standin_predictions.where(F.col("split") == "train").select(F.col("actual").alias("passengers"))


def demand_bands(spark, base):
    t = _t(spark, base)
    low, high = DM.band_thresholds(_train_passengers(t))
    return DM.demand_bands(t.standin_predictions.select("trip_id", "predicted"), low, high)


def approx_demand_bands(spark, base):
    t = _t(spark, base)
    low, high = DM.band_thresholds(_train_passengers(t), approx=True)
    return DM.demand_bands(t.standin_predictions.select("trip_id", "predicted"), low, high)


def regression_metrics(spark, base):
    p = _t(spark, base).standin_predictions.withColumn("model_name", F.lit("rule_based"))
    return EV.regression_metrics(p).select("model_name", "split", *EV.METRIC_COLUMNS)


def _candidate_metrics(t: Tables, rounded: bool) -> DataFrame:
    cands = EV.baseline_candidates(t.trips.withColumns({"split": t.split_label, "_rule": DM.trip_rule_demand()}))
    return EV.regression_metrics(cands, rounded=rounded)


def select_best_model(spark, base):
    return EV.best_model(_candidate_metrics(_t(spark, base), rounded=False))


def model_leaderboard(spark, base):
    return EV.leaderboard(_candidate_metrics(_t(spark, base), rounded=True), "test")


def residuals(spark, base):
    p = _t(spark, base).standin_predictions
    return EV.residuals(p).select("trip_id", "split", "actual", "predicted", "residual")


def surge_multiplier(spark, base):
    return DM.surge_multiplier(_t(spark, base).standin_predictions).select("trip_id", "predicted", "multiplier")


def monthly_trends(spark, base):
    return RP.monthly_trends(_t(spark, base).standin_predictions)


def _banded(t: Tables) -> DataFrame:
    low, high = DM.band_thresholds(_train_passengers(t))
    return DM.demand_bands(t.standin_predictions, low, high)


def search_predictions(spark, base):
    numbered = FE.positions_within(_banded(_t(spark, base)), [], "date", "trip_id", "prediction_id")
    return RP.search_predictions(numbered)


def corridor_leaderboard(spark, base):
    t = _t(spark, base)
    return RP.corridor_leaderboard(t.profiles, t.standin_predictions)


# ------------------------------------------------------------- requests

def normalize_mode(spark, base):
    return DM.normalize_mode(_t(spark, base).requests).select("request_id", "transport_mode", "mode", "mode_code")


def fleet_plan(spark, base):
    return DM.fleet_plan(_t(spark, base).requests)


def _requests_with_route_stats(t: Tables) -> DataFrame:
    req = DM.normalize_mode(t.requests).where(F.col("mode").isNotNull()) \
        .withColumn("route_key", title_case("route"))
    return HI.attach_route_statistics(req, HI.route_statistics(t.trips), HI.global_statistics(t.trips))


def rule_based_drivers(spark, base):
    return DM.rule_based_drivers(_requests_with_route_stats(_t(spark, base)))


# --------------------------------------------------------------- mining

def route_profile(spark, base):
    return _t(spark, base).profiles


def _standin_clusters(t: Tables) -> DataFrame:
    return MI.distance_band_clusters(t.profiles)


def name_clusters(spark, base):
    return MI.name_clusters(_standin_clusters(_t(spark, base)))


def cluster_summary(spark, base):
    return MI.cluster_summary(_standin_clusters(_t(spark, base)))


def cluster_mode_pivot(spark, base):
    return MI.cluster_mode_pivot(_standin_clusters(_t(spark, base)))


def cluster_overview(spark, base):
    return MI.cluster_overview(_standin_clusters(_t(spark, base)))


def anomaly_rates(spark, base):
    return MI.anomaly_rates(_t(spark, base).standin_flags)


def top_anomalous_routes(spark, base):
    return MI.top_anomalous_routes(_t(spark, base).standin_flags)


def _watchlist(t: Tables) -> DataFrame:
    return MI.anomaly_watchlist(t.standin_flags)


def anomaly_watchlist(spark, base):
    return _watchlist(_t(spark, base)).select("trip_id", "transport_mode", "route", "passengers", "anomaly_score",
                                              "is_anomaly")


def anomaly_hotspots(spark, base):
    return MI.anomaly_hotspots(_watchlist(_t(spark, base)))


def anomaly_feed(spark, base):
    return RP.anomaly_feed(_watchlist(_t(spark, base)))


def overview_kpis(spark, base):
    t = _t(spark, base)
    best = EV.best_model(_candidate_metrics(t, rounded=False))
    return RP.overview_kpis(t.trips, t.standin_flags, _standin_clusters(t), best)


def route_catalog(spark, base):
    t = _t(spark, base)
    return RP.route_catalog(MI.with_cluster_names(_standin_clusters(t)))


# -------------------------------------------------------- attributions

# A fixed linear demand rule used as a transparent model to explain:
# 0.7 x capacity + 12 x peak - fare / 150.
STANDIN_COEFFICIENTS = {"capacity": 0.7, "peak": 12.0, "fare_per_passenger": -1.0 / 150.0}


def _linear_rows(t: Tables) -> DataFrame:
    return t.trips.withColumns({"split": t.split_label, "peak": DM.is_peak_day(F.col("date")).cast("double")})


def linear_attributions(spark, base):
    rows = _linear_rows(_t(spark, base))
    return EX.linear_attributions(rows.where(F.col("split") == "test"), STANDIN_COEFFICIENTS, 0.0,
                                  rows.where(F.col("split") == "train"))


def scaled_importance_attributions(spark, base):
    rows = _linear_rows(_t(spark, base))
    bg = rows.where(F.col("split") == "train")
    sd = bg.agg(*[F.stddev_pop(f).alias(f) for f in STANDIN_COEFFICIENTS]).first().asDict()
    imp = EX.normalised_importances({f: abs(c) * (sd[f] or 0.0) for f, c in STANDIN_COEFFICIENTS.items()})
    return EX.scaled_importance_attributions(rows.where(F.col("split") == "test"), imp)


def global_importance(spark, base):
    return EX.global_importance(linear_attributions(spark, base), k=20)


def top_contributions(spark, base):
    return EX.top_contributions(linear_attributions(spark, base), k=10)


def importance_shares(spark, base):
    return EX.importance_shares(EX.global_importance(linear_attributions(spark, base), k=None))


# -------------------------------------------------------- price fences

def approx_price_fences(spark, base):
    t = _t(spark, base)
    return PF.approx_price_fences(clean.parse_flights(t.raw("flight_journeys")))


# ------------------------------------------------------------------ outlook

def build_request_features(spark: SparkSession, base: str) -> DataFrame:
    """The model's features of every forecast request, from the saved history of past trips."""
    return _t(spark, base).request_features.drop("mode", "route")


def check_demand_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each mode's last 90 days differ from earlier trips, feature by feature."""
    return drift.demand_drift(_t(spark, base).trips)


def forecast_bus_routes(spark: SparkSession, base: str) -> DataFrame:
    """Every bus route's daily passengers for the next 30 days, checked on the last 30."""
    return forecast.forecast_routes(_t(spark, base).bus)


def build_bus_cube(spark: SparkSession, base: str) -> DataFrame:
    """Replace the stored cube of bus totals per period and route."""
    return write_and_reload(spark, cube.bus_cube(_t(spark, base).bus), work_dir(spark, "cube", "bus", key=base))


def retrain_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Forecast every month after the train split from the trips before it; keep the
    month's models and the accuracy history."""
    t = _t(spark, base)
    last = t.trips.where(t.split_label == "train").agg(F.max("date")).first()[0]
    ship_package(spark)
    accuracy, models = retraining.replay(t.features, last)
    kept = spark.createDataFrame(models, "month date, trained_through date, coefficients array<double>")
    write_and_reload(spark, kept, work_dir(spark, "retraining", "models", key=base))
    return write_and_reload(spark, accuracy, work_dir(spark, "retraining", "accuracy", key=base))

"""Jobs compared with their reference SQL run by DuckDB on the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from ridegrid.operators import reference_sql as R
from ridegrid.plans import jobs, streams

CASES = [
    (jobs.ingest_bus_trips, R.CLEANED_BUS_TRIPS_SQL),
    (jobs.ingest_flight_journeys, R.CLEANED_FLIGHTS_SQL),
    (jobs.ingest_rail_services, R.CLEANED_RAIL_SQL),
    (jobs.slice_airline_prices, R.AIRLINE_PRICE_SLICE_SQL),
    (jobs.top_flight_routes, R.DEAREST_FLIGHT_ROUTES_TOP20_SQL),
    (jobs.rollup_daily, R.DAILY_BUS_ROLLUP_SQL),
    (jobs.rollup_monthly, R.MONTHLY_BUS_ROLLUP_SQL),
    (jobs.rollup_quarterly, R.QUARTERLY_BUS_ROLLUP_SQL),
    (jobs.rollup_yearly, R.YEARLY_BUS_ROLLUP_SQL),
    (jobs.drill_year, R.BUS_YEAR_2024_SQL),
    (jobs.drill_months, R.BUS_MONTHS_OF_2024_SQL),
    (jobs.drill_days, R.BUS_DAYS_OF_NOVEMBER_2024_SQL),
    (jobs.drill_trips, R.BUS_TRIPS_OF_2024_11_01_SQL),
    (jobs.slice_bus_routes, R.BUS_ROUTE_SLICE_SQL),
    (jobs.dice_weekday_routes, R.AUGUST_WEEKDAY_ROUTE_DICE_SQL),
    (jobs.dice_weekend_revenue, R.WEEKEND_REVENUE_TOP20_SQL),
    (jobs.bus_kpis, R.BUS_KPIS_SQL),
    (jobs.trip_kpis, R.BUS_TRIP_KPIS_SQL),
    (jobs.weekday_pattern, R.BUS_WEEKDAY_PATTERN_SQL),
    (jobs.holiday_effect, R.BUS_HOLIDAY_EFFECT_SQL),
    (jobs.route_demand_slice, R.AC_BUS_ROUTE_DEMAND_SQL),
    (jobs.monthly_resample, R.BUS_MONTHLY_MEAN_SQL),
    (jobs.normalize_mode, R.MODE_ALIAS_SQL),
    (streams.stream_bus_trips, R.STREAMED_BUS_TRIPS_SQL),
    (jobs.demand_by_route, R.ROUTE_DEMAND_BY_DAY_TYPE_SQL),
    (jobs.demand_box_stats, R.DEMAND_BOX_STATS_SQL),
    (jobs.demand_histogram, R.DEMAND_HISTOGRAM_SQL),
    (jobs.route_profile, R.ROUTE_PROFILE_SQL),
    (jobs.name_clusters, R.DISTANCE_BAND_CLUSTER_NAMES_SQL),
    (jobs.cluster_summary, R.DISTANCE_BAND_CLUSTER_SUMMARY_SQL),
    (jobs.cluster_mode_pivot, R.DISTANCE_BAND_MODE_PIVOT_SQL),
    (jobs.anomaly_rates, R.ZSCORE_ANOMALY_RATES_SQL),
    (jobs.top_anomalous_routes, R.TOP_ANOMALOUS_ROUTES_SQL),
    (jobs.multimodal_summary, R.MODE_SUMMARY_SQL),
    (jobs.correlation_matrix, R.BUS_MEASURE_CORRELATIONS_SQL),
    # Rounded to one place: a mean exactly halfway may round either way in floating point.
    (jobs.route_catalog, R.ROUTE_CATALOG_SQL, 0.1 + 1e-9),
    (jobs.monthly_trends, R.MONTHLY_ACTUAL_AND_RULE_DEMAND_SQL),
    (jobs.build_route_dimension, R.ROUTE_DIMENSION_SQL),
    (jobs.build_location_dimension, R.LOCATION_DIMENSION_SQL),
    (jobs.build_mode_dimension, R.MODE_DIMENSION_SQL),
    (jobs.fleet_plan, R.REQUEST_FLEET_PLAN_SQL),
    (jobs.profile_table, R.UNIFIED_TRIPS_PROFILE_SQL),
    (jobs.refresh_warehouse, R.TRIP_FACTS_SQL),
    (jobs.check_integrity, R.STAR_SCHEMA_VIOLATIONS_SQL),
    (jobs.unify_trips, R.UNIFIED_TRIPS_SQL),
    (jobs.build_mining_trips, R.MINING_TRIPS_SQL),
    (jobs.rule_based_demand, R.RULE_BASED_DEMAND_SQL),
    (jobs.chronological_split, R.CHRONOLOGICAL_SPLIT_SQL),
    (jobs.residuals, R.RULE_RESIDUALS_SQL),
    (jobs.surge_multiplier, R.RULE_SURGE_SQL),
    (jobs.demand_bands, R.RULE_DEMAND_BANDS_SQL),
    (jobs.regression_metrics, R.RULE_REGRESSION_METRICS_SQL),
    (jobs.time_series_folds, R.EXPANDING_FOLDS_SQL),
    (jobs.anomaly_watchlist, R.ZSCORE_WATCHLIST_SQL),
    (jobs.linear_attributions, R.LINEAR_RULE_ATTRIBUTIONS_SQL),
    (jobs.global_importance, R.GLOBAL_LINEAR_IMPORTANCE_SQL),
    (jobs.top_contributions, R.TOP_LINEAR_CONTRIBUTIONS_SQL),
    (jobs.importance_shares, R.LINEAR_IMPORTANCE_SHARES_SQL),
    (jobs.scaled_importance_attributions, R.SCALED_LINEAR_ATTRIBUTIONS_SQL),
    (jobs.select_best_model, R.BEST_BASELINE_SQL),
    (jobs.model_leaderboard, R.BASELINE_LEADERBOARD_SQL),
    (jobs.search_predictions, R.NEWEST_PREDICTIONS_PAGE_SQL),
    (jobs.overview_kpis, R.OVERVIEW_KPIS_SQL),
    (jobs.route_history_snapshot, R.ROUTE_HISTORY_SNAPSHOT_SQL),
    (jobs.corridor_leaderboard, R.HUB_CORRIDORS_SQL),
    (streams.stream_daily_bus_demand, R.STREAMED_DAILY_DEMAND_SQL),
    (streams.extend_warehouse, R.GROWING_BUS_FACTS_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_sort_key)


def _same(a, b, tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tol)
    return a == b


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("bus_trips", "fleet_requests", "flight_journeys", "rail_services", "carriers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


CASES = [c if len(c) == 3 else (*c, 1e-9) for c in CASES]


@pytest.mark.parametrize("job,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_dir, job, sql, tol, folder_name):
    folder = os.path.join(data_dir, folder_name)
    got = job(spark, folder)
    con = _duck(folder)
    want = con.execute(f"SELECT * FROM ({sql}) q").to_arrow_table().to_pylist()
    cols = got.columns
    want_rows = [tuple(r[c] for c in cols) for r in want]
    g, w = _rows(got.collect()), _rows(want_rows)
    assert len(g) == len(w)
    for x, y in zip(g, w):
        assert len(x) == len(y) and all(_same(a, b, tol) for a, b in zip(x, y)), (x, y)

"""Model features of forecast requests, as if each were the next trip of its route.

What past trips tell is kept in two small tables: ``recent_demand`` holds the
newest trips' figures per route, ``history_means`` the mean demand at four
levels (route; service type; route and month; route and service type). A request
looks its history up from the finest level to the coarsest; a route never seen
takes what is usual over all trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions import calendar as cal
from ridegrid.functions.stats import global_quantiles
from ridegrid.functions.text import nan_to_null, title_case
from ridegrid.operators.demand import normalize_mode
from ridegrid.operators.features import (ENCODED, FEATURES, HISTORY_FEATURES, STD_FEATURE, TARGET, encoder_table,
                                         join_null_safe, positions_within)

LEVELS = {"route_hist_mean": ["route"], "modetype_hist_mean": ["mode_type"],
          "route_month_mean": ["route", "month_num"], "route_modetype_mean": ["route", "mode_type"]}


def recent_demand(trips: DataFrame) -> DataFrame:
    """Per route (null is one): the newest demand, the seventh-newest, and figures of the newest 7 and 14 trips."""
    placed = positions_within(trips.select("route", "date", "trip_id", TARGET), ["route"], "date", "trip_id", "_pos")
    sizes = trips.groupBy("route").agg(F.count(F.lit(1)).alias("_n"))
    age, riders = F.col("_n") - F.col("_pos") + 1, F.col(TARGET)
    return join_null_safe(placed, sizes, ["route"]).where(age <= 14).groupBy("route").agg(
        F.max(F.when(age == 1, riders)).alias("lag_1"), F.max(F.when(age == 7, riders)).alias("lag_7"),
        F.avg(F.when(age <= 7, riders)).alias("rolling_mean_7"), F.avg(riders).alias("rolling_mean_14"),
        F.max(F.when(age <= 7, riders)).alias("rolling_max_7"), F.min(F.when(age <= 7, riders)).alias("rolling_min_7"),
        F.stddev_samp(F.when(age <= 7, riders)).alias("rolling_std_7"))


def history_means(trips: DataFrame) -> DataFrame:
    """Mean demand per group of every level, in one table: (level, route, mode_type, month_num, mean)."""
    keys = ["route", "mode_type", "month_num"]
    rows = trips.select("route", "mode_type", F.month("date").alias("month_num"), TARGET)
    # days of trips are summed up once; the levels share those partial sums
    fine = rows.groupBy(*keys).agg(F.sum(TARGET).alias("riders"), F.count(TARGET).alias("trips"))
    level = F.explode(F.array(*[F.struct(F.lit(name).alias("level"), *[
        (F.col(k) if k in group else F.lit(None).cast(fine.schema[k].dataType)).alias(k) for k in keys])
        for name, group in LEVELS.items()])).alias("group")
    return fine.select(level, "riders", "trips").groupBy("group").agg(
        (F.sum("riders") / F.sum("trips")).alias("mean")).select("group.*", "mean")


def request_features(requests: DataFrame, trips: DataFrame, recent: DataFrame, means: DataFrame) -> DataFrame:
    """``request_id`` and the features of ``FEATURES`` for every request, with ``mode`` and ``route``.

    Names match trips whatever their case and outer white space; a null service
    type matches none. Capacity, distance, fare and the holiday flag are the
    request's own and may stay null; codes of unknown values are -1.
    """
    known = normalize_mode(requests)
    mode, service = F.col("mode"), title_case("service_type")
    calendar = {k: v.cast("int") for k, v in cal.calendar_columns("date").items() if k != "is_holiday"}
    r = known.select(
        "request_id", "mode", title_case("route").alias("route"), service.alias("mode_type"),
        F.when(mode == "Bus", title_case("depot")).when(mode == "Air", service).alias("operator"),
        F.col("capacity").cast("double").alias("capacity"), nan_to_null("distance_km").alias("distance_km"),
        nan_to_null("fare_per_passenger").alias("fare_per_passenger"), F.col("is_holiday").cast("int").alias("is_holiday"),
        F.coalesce("mode_code", F.lit(-1)).alias("transport_mode_encoded"), *[v.alias(k) for k, v in calendar.items()])
    r = join_null_safe(r, recent, ["route"])
    for name, group in LEVELS.items():
        found = means.where(F.col("level") == name).select(*group, F.col("mean").alias(name))
        if "mode_type" in group:
            found = found.where(F.col("mode_type").isNotNull())
        r = join_null_safe(r, found, group)
    for source, name in ENCODED.items():
        r = r.join(encoder_table(trips, source, name), source, "left").withColumn(name, F.coalesce(name, F.lit(-1)))
    usual = global_quantiles(trips, {TARGET: [0.5]})[(TARGET, 0.5)]
    spread = trips.agg(F.stddev_samp(TARGET)).first()[0]

    def filled(name: str) -> Column:
        coarser = [F.col("route_hist_mean")] if name in ("route_month_mean", "route_modetype_mean") else []
        return F.coalesce(F.col(name), *coarser, F.lit(spread if name == STD_FEATURE else usual).cast("double"))

    r = r.withColumns({name: filled(name) for name in [*HISTORY_FEATURES, STD_FEATURE]})
    return r.select("request_id", "mode", "route", *FEATURES)

"""OLAP questions on bus, flight and fact data: roll-up, drill-down, slice, dice, KPIs.

Bus questions take a *bus view*: one row per cleaned bus trip with
``full_date, route_name, passenger_count, capacity, occupancy_rate,
distance_km, revenue``. ``bus_view`` derives it straight from the cleaned
trips; ``bus_view_from_warehouse`` from the fact table and dimensions.
Calendar attributes are computed from the date in the same projection as the
date dimension would hold them, so each question is one scan, a partial
(map-side) aggregate, one shuffle on the group key and a final aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions import calendar as cal

WEEKEND_DAYS = ("Saturday", "Sunday")


def bus_view(bus: DataFrame) -> DataFrame:
    """Cleaned bus trips in the shape of the bus facts joined to their route."""
    return bus.select(
        F.col("date").alias("full_date"), F.col("route").alias("route_name"),
        F.col("passengers").alias("passenger_count"), "capacity", "occupancy_rate",
        "distance_km", "revenue", F.col("bus_type"))


def bus_view_from_warehouse(fact: DataFrame, dim_date: DataFrame, dim_route: DataFrame,
                            dim_mode: DataFrame) -> DataFrame:
    """The bus view through the star schema (facts with source_dataset 'bus')."""
    f = fact.where(F.col("source_dataset") == "bus")
    f = f.join(F.broadcast(dim_date.select("date_key", "full_date")), "date_key")
    f = f.join(dim_route.select("route_key", "route_name"), "route_key", "left")
    f = f.join(dim_mode.select("mode_key", F.col("sub_type").alias("bus_type")), "mode_key", "left")
    return f.select("full_date", "route_name", "passenger_count", "capacity", "occupancy_rate",
                    "distance_km", "revenue", "bus_type")


def _cal(df: DataFrame) -> DataFrame:
    d = F.col("full_date")
    return df.withColumns({
        "year": F.year(d), "month": F.month(d), "quarter": F.quarter(d),
        "month_name": cal.month_name(d), "day_name": cal.day_name(d),
        "day_of_month": F.dayofmonth(d), "day_of_week": cal.weekday_mon0(d),
        "is_holiday": cal.is_holiday(d),
    })


def rollup_daily(view: DataFrame) -> DataFrame:
    return (_cal(view).groupBy("full_date", "year", "month", "month_name", "day_name")
            .agg(F.sum("passenger_count").alias("total_passengers"),
                 F.sum("revenue").alias("total_revenue"),
                 F.count(F.lit(1)).alias("total_trips"))
            .orderBy("full_date"))


def rollup_monthly(view: DataFrame) -> DataFrame:
    return (_cal(view).groupBy("year", "month", "month_name")
            .agg(F.sum("passenger_count").alias("total_passengers"),
                 F.avg("passenger_count").alias("avg_passengers_per_trip"),
                 F.sum("revenue").alias("total_revenue"),
                 F.count(F.lit(1)).alias("total_trips"),
                 F.avg("occupancy_rate").alias("avg_occupancy_rate"))
            .orderBy("year", "month"))


def rollup_quarterly(view: DataFrame) -> DataFrame:
    return (_cal(view).groupBy("year", "quarter")
            .agg(F.sum("passenger_count").alias("total_passengers"),
                 F.sum("revenue").alias("total_revenue"),
                 F.count(F.lit(1)).alias("total_trips"))
            .orderBy("year", "quarter"))


def rollup_yearly(view: DataFrame) -> DataFrame:
    return (_cal(view).groupBy("year")
            .agg(F.sum("passenger_count").alias("total_passengers"),
                 F.sum("revenue").alias("total_revenue"),
                 F.count(F.lit(1)).alias("total_trips"),
                 F.avg("occupancy_rate").alias("avg_occupancy"),
                 F.sum("distance_km").alias("total_km_operated"))
            .orderBy("year"))


def drill_year(view: DataFrame, year: int = 2024) -> DataFrame:
    v = view.where((F.col("full_date") >= F.lit(dt.date(year, 1, 1)))
                   & (F.col("full_date") <= F.lit(dt.date(year, 12, 31))))
    return (_cal(v).groupBy("year")
            .agg(F.sum("passenger_count").alias("total_passengers"), F.count(F.lit(1)).alias("trips")))


def drill_months(view: DataFrame, year: int = 2024) -> DataFrame:
    v = view.where((F.col("full_date") >= F.lit(dt.date(year, 1, 1)))
                   & (F.col("full_date") <= F.lit(dt.date(year, 12, 31))))
    return (_cal(v).groupBy("year", "month", "month_name")
            .agg(F.sum("passenger_count").alias("total_passengers"), F.count(F.lit(1)).alias("trips"))
            .orderBy("month"))


def drill_days(view: DataFrame, year: int = 2024, month: int = 11) -> DataFrame:
    first = dt.date(year, month, 1)
    nxt = dt.date(year + month // 12, month % 12 + 1, 1)
    v = view.where((F.col("full_date") >= F.lit(first)) & (F.col("full_date") < F.lit(nxt)))
    return (_cal(v).groupBy("year", "month_name", "day_of_month", "day_name")
            .agg(F.sum("passenger_count").alias("total_passengers"))
            .orderBy("day_of_month"))


def drill_trips(view: DataFrame, day: dt.date | str = dt.date(2024, 11, 1)) -> DataFrame:
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return (view.where(F.col("full_date") == F.lit(day))
            .select("full_date", "route_name", "passenger_count", "capacity", "occupancy_rate")
            .orderBy(F.col("passenger_count").desc()))


def slice_bus_routes(view: DataFrame) -> DataFrame:
    return (view.groupBy("route_name")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum("passenger_count").alias("total_passengers"),
                 F.avg("occupancy_rate").alias("avg_occupancy_pct"),
                 F.sum("revenue").alias("total_revenue"),
                 F.avg("distance_km").alias("avg_distance_km"))
            .orderBy(F.col("total_passengers").desc_nulls_last(), F.col("route_name")))


def slice_airline_prices(air: DataFrame) -> DataFrame:
    """Per airline of the cleaned flights: price spread, duration and stops."""
    return (air.groupBy("airline")
            .agg(F.count(F.lit(1)).alias("flight_count"),
                 F.avg("price").alias("avg_price_inr"),
                 F.min("price").alias("min_price_inr"),
                 F.max("price").alias("max_price_inr"),
                 F.avg("duration_minutes").alias("avg_duration_min"),
                 F.avg("num_stops").alias("avg_stops"))
            .orderBy(F.col("avg_price_inr").desc_nulls_last()))


def dice_weekday_routes(view: DataFrame, month: int = 8) -> DataFrame:
    v = _cal(view).where((F.col("month") == month) & (F.col("day_of_week") < 5))
    return (v.groupBy("route_name", "day_name")
            .agg(F.avg("passenger_count").alias("avg_passengers"),
                 F.sum("passenger_count").alias("total_passengers"),
                 F.avg("occupancy_rate").alias("avg_occupancy"),
                 F.count(F.lit(1)).alias("trip_count"))
            .orderBy("route_name", "day_name"))


def dice_weekend_revenue(view: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` (route, weekend day) groups by revenue; the limit is the report."""
    v = _cal(view).where(F.col("day_of_week") >= 5)
    return (v.groupBy("route_name", "day_name")
            .agg(F.sum("revenue").alias("total_revenue"),
                 F.sum("passenger_count").alias("total_passengers"),
                 F.avg("occupancy_rate").alias("avg_occupancy"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("route_name").asc_nulls_last(),
                     F.col("day_name"))
            .limit(k))


def bus_kpis(view: DataFrame) -> DataFrame:
    return view.agg(
        F.count_distinct("route_name").alias("total_routes"),
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("passenger_count").alias("total_passengers"),
        F.avg("passenger_count").alias("avg_demand_per_trip"),
        F.max("passenger_count").alias("peak_demand"),
        F.min("passenger_count").alias("min_demand"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("occupancy_rate").alias("avg_occupancy_pct"))


def multimodal_summary(fact: DataFrame, dim_mode: DataFrame) -> DataFrame:
    """Rows, riders, revenue and mean price per mode of the fact table.

    The mode dimension is tiny (modes x services x operators) and joined on
    its key; adaptive execution broadcasts it.
    """
    return (fact.join(dim_mode.select("mode_key", "mode_name"), "mode_key")
            .groupBy("mode_name")
            .agg(F.count(F.lit(1)).alias("record_count"),
                 F.sum("passenger_count").alias("total_passengers"),
                 F.sum("revenue").alias("total_revenue"),
                 F.avg("price").alias("avg_price"))
            .orderBy("mode_name"))


def weekday_pattern(view: DataFrame) -> DataFrame:
    return (_cal(view).groupBy("day_of_week", "day_name")
            .agg(F.avg("passenger_count").alias("avg_passengers"),
                 F.sum("passenger_count").alias("total_passengers"),
                 F.count(F.lit(1)).alias("trip_count"))
            .orderBy("day_of_week"))


def holiday_effect(view: DataFrame) -> DataFrame:
    v = _cal(view).withColumn("day_type", F.when(F.col("is_holiday") == 1, "Holiday").otherwise("Normal Day"))
    return (v.groupBy("is_holiday", "day_type")
            .agg(F.avg("passenger_count").alias("avg_passengers"),
                 F.count(F.lit(1)).alias("trip_count"))
            .orderBy(F.col("is_holiday").desc()))


def top_flight_routes(air: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` flight routes with the highest mean price; the limit is the report."""
    return (air.groupBy(F.col("route_pair").alias("route_name"))
            .agg(F.count(F.lit(1)).alias("flight_count"),
                 F.avg("price").alias("avg_price"),
                 F.min("price").alias("cheapest_price"),
                 F.max("price").alias("most_expensive"),
                 F.avg("num_stops").alias("avg_stops"),
                 F.avg("duration_minutes").alias("avg_duration_min"))
            .orderBy(F.col("avg_price").desc_nulls_last(), F.col("route_name").asc_nulls_last())
            .limit(k))

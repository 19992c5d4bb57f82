"""Conform the cleaned bus, rail and flight tables to one trip table.

Each mode is mapped to the shared columns by a narrow projection and the three
are stacked with ``unionByName``; nothing is shuffled. Rail and air lack some
bus measures, so simple proxies stand in for them (fare from distance, seats
from distance band or airline tier, distance from flight time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.stats import fill_with, global_quantiles

# Rail has no service date: each train gets a fixed pseudo-random day in
# 2019-01-01 .. 2024-12-31 from the md5 of its number.
RAIL_DATE_START = "2019-01-01"
RAIL_DATE_SPAN_DAYS = 2192
RAIL_MISSING_KM = 500.0
RAIL_MIN_FARE = 30.0
RAIL_FARE_PER_KM = 0.5
AIR_KM_PER_MINUTE = 8.5
AIR_MISSING_MINUTES = 60.0
AIR_MISSING_FARE = 5000.0
AIR_SEATS_BY_TIER = {1: 250.0, 2: 160.0, 3: 72.0}
OPERATOR_NAME_CHARS = 20

UNIFIED_COLUMNS = ["trip_id", "transport_mode", "date", "route", "mode_type", "operator",
                   "capacity", "distance_km", "fare_per_passenger", "passengers"]
MINING_COLUMNS = ["trip_id", "transport_mode", "route", "mode_type", "passengers", "capacity",
                  "occupancy_rate", "distance_km", "fare_per_passenger", "revenue", "fuel_liters",
                  "num_classes", "num_stops", "duration_minutes"]


def rail_service_date(train_no: F.Column) -> F.Column:
    offset = F.pmod(F.conv(F.substring(F.md5(train_no), 1, 8), 16, 10).cast("long"),
                    F.lit(RAIL_DATE_SPAN_DAYS)).cast("int")
    return F.date_add(F.lit(RAIL_DATE_START).cast("date"), offset)


def rail_capacity(km: F.Column) -> F.Column:
    return (F.when(km > 1000, 800.0).when(km > 400, 500.0).otherwise(200.0))


def air_capacity(tier: F.Column) -> F.Column:
    expr = F.lit(None).cast("double")
    for t, seats in sorted(AIR_SEATS_BY_TIER.items(), reverse=True):
        expr = F.when(tier == t, F.lit(seats)).otherwise(expr)
    return expr


def _bus(bus: DataFrame) -> DataFrame:
    return bus.select(
        F.concat(F.lit("bus-"), F.col("_row_key")).alias("trip_id"),
        F.lit("Bus").alias("transport_mode"),
        "date", "route",
        F.col("bus_type").alias("mode_type"),
        F.col("depot").alias("operator"),
        "capacity", "distance_km", "fare_per_passenger",
        F.col("passengers").cast("double").alias("passengers"),
        "occupancy_rate", "revenue",
        F.col("fuel_consumed_liters").alias("fuel_liters"),
    )


def _rail(rail: DataFrame) -> DataFrame:
    km = F.coalesce(F.col("distance"), F.lit(RAIL_MISSING_KM))
    return rail.select(
        F.concat(F.lit("rail-"), F.col("train_no")).alias("trip_id"),
        F.lit("Rail").alias("transport_mode"),
        rail_service_date(F.col("train_no")).alias("date"),
        F.concat(F.col("source_station"), F.lit("-"), F.col("destination_station")).alias("route"),
        F.col("train_type").alias("mode_type"),
        F.substring("train_name", 1, OPERATOR_NAME_CHARS).alias("operator"),
        rail_capacity(km).alias("capacity"),
        km.alias("distance_km"),
        F.greatest(km * RAIL_FARE_PER_KM, F.lit(RAIL_MIN_FARE)).alias("fare_per_passenger"),
        F.col("passengers").cast("double").alias("passengers"),
        F.col("num_classes").cast("int").alias("num_classes"),
        F.col("duration_minutes").cast("double").alias("duration_minutes"),
    )


def _air(air: DataFrame) -> DataFrame:
    return air.select(
        F.concat(F.lit("air-"), F.col("_row_key")).alias("trip_id"),
        F.lit("Air").alias("transport_mode"),
        F.col("date_of_journey").alias("date"),
        F.col("route_pair").alias("route"),
        F.col("airline").alias("mode_type"),
        F.col("airline").alias("operator"),
        air_capacity(F.col("airline_tier")).alias("capacity"),
        (F.coalesce(F.col("duration_minutes"), F.lit(AIR_MISSING_MINUTES)) * AIR_KM_PER_MINUTE)
        .alias("distance_km"),
        F.coalesce(F.col("price"), F.lit(AIR_MISSING_FARE)).alias("fare_per_passenger"),
        F.col("passengers").cast("double").alias("passengers"),
        F.col("num_stops").cast("int").alias("num_stops"),
        F.col("duration_minutes").cast("double").alias("duration_minutes"),
    )


def conform_modes(bus: DataFrame | None, rail: DataFrame | None, air: DataFrame | None) -> DataFrame:
    """Stack the conformed modes; an absent feed (None) is skipped.

    ``bus`` and ``air`` must carry the ``_row_key`` column that the cleaners
    add with ``keep_row_key=True``.
    """
    parts = [f(df) for f, df in ((_bus, bus), (_rail, rail), (_air, air)) if df is not None]
    if not parts:
        raise ValueError("no feed to conform")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def unify_trips(bus: DataFrame | None, rail: DataFrame | None, air: DataFrame | None) -> DataFrame:
    """One dated trip table for modelling.

    Rows without a date or passengers are dropped; remaining gaps in distance,
    fare and seats take the column's exact median over all kept rows.
    """
    df = conform_modes(bus, rail, air).where(F.col("date").isNotNull() & F.col("passengers").isNotNull())
    fill = ["distance_km", "fare_per_passenger", "capacity"]
    med = global_quantiles(df, {c: [0.5] for c in fill})
    return df.withColumns({c: fill_with(c, med[(c, 0.5)]) for c in fill}).select(*UNIFIED_COLUMNS)


def mining_trips(bus: DataFrame | None, rail: DataFrame | None, air: DataFrame | None) -> DataFrame:
    """Undated trips of all modes with occupancy and per-mode extras.

    Only rows without passengers are dropped. Rail and air occupancy is
    min(100, 100 * passengers / seats), null when seats are 0 or unknown.
    """
    df = conform_modes(bus, rail, air).where(F.col("passengers").isNotNull())
    derived = F.least(F.lit(100.0), F.try_divide(F.col("passengers") * 100.0, F.col("capacity")))
    derived = F.when(F.col("capacity").isNotNull() & (F.col("capacity") != 0), derived)
    df = df.withColumn("occupancy_rate",
                       F.when(F.col("transport_mode") == "Bus", F.col("occupancy_rate")).otherwise(derived))
    return df.select(*MINING_COLUMNS)

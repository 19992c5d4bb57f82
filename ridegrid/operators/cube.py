"""A stored cube of bus totals per day, month, quarter, year and over all time.

Trips are summed per day and route once. All coarser cells add up those sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = ["passengers", "revenue", "distance_km", "occupancy_sum"]


def bus_cube(trips: DataFrame) -> DataFrame:
    """One row per level, period and route, and one for all routes of the period together."""
    day = trips.where("date IS NOT NULL").groupBy("date", "route").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("passengers").alias("passengers"), F.sum("revenue").alias("revenue"),
        F.sum("distance_km").alias("distance_km"), F.sum("occupancy_rate").alias("occupancy_sum"),
        F.min("passengers").alias("min_passengers"), F.max("passengers").alias("max_passengers"))
    levels = {"day": F.col("date"), **{u: F.trunc("date", u) for u in ("month", "quarter", "year")},
              "all": F.lit(None).cast("date")}
    periods = F.inline(F.array(*[F.struct(F.lit(k).alias("time_level"), v.alias("period")) for k, v in levels.items()]))
    add_up = [F.sum("trips").alias("trips"), *[F.sum(c).alias(c) for c in SUMS],
              F.min("min_passengers").alias("min_passengers"), F.max("max_passengers").alias("max_passengers")]
    routes = day.select("*", periods).groupBy("time_level", "period", "route").agg(*add_up)
    whole = routes.groupBy("time_level", "period").agg(*add_up).withColumn("route", F.lit(None).cast("string"))
    columns = ["time_level", "period", "all_routes", "route", "trips", *SUMS, "min_passengers", "max_passengers"]
    return (routes.withColumn("all_routes", F.lit(False)).select(columns)
            .unionByName(whole.withColumn("all_routes", F.lit(True)).select(columns)))

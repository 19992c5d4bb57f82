"""Daily demand forecasts per bus route.

A route's state is one number, its recent level: the weighted mean of its daily
passengers, where a day counts half as much as one ``HALF_LIFE`` days later and
days without a trip count as 0. That is exponential smoothing, written as a sum, so
Spark needs neither the calendar's empty days nor the days in order. Forecasts are
the level times a factor for the weekday, learned from all routes together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.calendar import weekday_mon0

DAYS = 30
HALF_LIFE = 365.0
MOST_DAYS = 4000   # a day's weight fades to nothing long before


def _phase(daily: DataFrame, first: dt.date, days: int, half_life: float) -> DataFrame:
    """(route, date, predicted, baseline) for ``days`` days from ``first``, learned from earlier days only."""
    known = daily.where(F.col("date") < F.lit(first))
    fade = 0.5 ** (1 / half_life)
    age = F.datediff(F.lit(first), "date")
    length = F.datediff(F.lit(first), F.min("date"))
    routes = known.groupBy("route").agg(
        (F.sum(F.col("riders") * F.pow(F.lit(fade), age - 1)) * (1 - fade) / (1 - F.pow(F.lit(fade), length))).alias("level"),
        (F.sum("riders") / length).alias("baseline"))
    start = known.agg(F.min("date")).first()[0]
    if start is None:
        return routes.select("route", F.lit(first).alias("date"), F.col("level").alias("predicted"), "baseline").limit(0)
    # every weekday's mean over the calendar, empty days included, against the mean of all days
    calendar = [(first - dt.timedelta(days=i)).weekday() for i in range(1, min((first - start).days, MOST_DAYS) + 1)]
    told = {r["day"]: r["riders"] or 0.0 for r in known.where(age <= MOST_DAYS).groupBy(
        weekday_mon0("date").alias("day")).agg(F.sum("riders").alias("riders")).collect()}
    mean = sum(told.values()) / len(calendar)
    factors = [told.get(d, 0.0) / calendar.count(d) / mean if calendar.count(d) and mean else 1.0 for d in range(7)]
    ahead = F.explode(F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=days - 1)))).alias("date")
    factor = F.array(*map(F.lit, factors))[weekday_mon0("date")]
    return routes.select("route", "level", "baseline", ahead).select(
        "route", "date", (F.col("level") * factor).alias("predicted"), "baseline")


def forecast_routes(trips: DataFrame, days: int = DAYS, half_life: float = HALF_LIFE) -> DataFrame:
    """The next ``days`` days of every route (phase ``forecast``), and the last known
    ``days`` forecast from what was known before them (phase ``check``, with ``actual``).

    ``baseline`` is the route's plain mean per day. Trips without a route are left out.
    """
    daily = trips.where("route IS NOT NULL AND date IS NOT NULL").groupBy("route", "date").agg(
        F.coalesce(F.sum("passengers"), F.lit(0.0)).alias("riders")).persist()
    newest = daily.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
    check = _phase(daily, newest - dt.timedelta(days=days - 1), days, half_life).join(
        daily.withColumnRenamed("riders", "actual"), ["route", "date"], "left")
    ahead = _phase(daily, newest + dt.timedelta(days=1), days, half_life)
    columns = ["route", "date", "phase", "actual", "predicted", "baseline"]
    return (check.withColumn("phase", F.lit("check")).withColumn("actual", F.coalesce("actual", F.lit(0.0))).select(columns)
            .unionByName(ahead.withColumn("phase", F.lit("forecast")).withColumn("actual", F.lit(None).cast("double"))
                         .select(columns)))

"""Profiling and exploratory aggregates: the tables behind the usual charts.

Each job is one or two aggregate passes; wide results (a statistic per column
or per column pair) are computed in one wide row and turned into long form,
so the data is scanned once however many columns there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.functions import calendar as cal
from ridegrid.functions.stats import exact_quantile, global_quantiles, pearson

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)
BUS_MEASURES = ["capacity", "passengers", "occupancy_rate", "distance_km", "fare_per_passenger",
                "revenue", "fuel_consumed_liters"]


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: SQL type, rows, nulls and, for numeric columns, count,
    mean, sample std, min, exact quartiles and max.

    Counts, means, deviations and extremes of every column come from one
    aggregate pass; quartiles from ``global_quantiles`` (bounded memory).
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    numeric = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, NUMERIC_TYPES):
            x = c.cast("double")
            numeric.append(f.name)
            aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                     F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs).first().asDict()
    quart = global_quantiles(df, {c: [0.25, 0.5, 0.75] for c in numeric}) if numeric else {}
    rows = []
    for i, f in enumerate(df.schema.fields):
        base = (f.name, f.dataType.simpleString().upper(), wide["__rows"], wide[f"n{i}"])
        if f.name in numeric:
            rows.append(base + (wide[f"c{i}"], wide[f"m{i}"], wide[f"s{i}"], _f(wide[f"lo{i}"]),
                                *[_f(quart[(f.name, q)]) for q in (0.25, 0.5, 0.75)], _f(wide[f"hi{i}"])))
        else:
            rows.append(base + (None,) * 8)
    schema = ("column_name string, data_type string, row_count bigint, null_count bigint, count bigint, "
              "mean double, std double, min double, p25 double, p50 double, p75 double, max double")
    return df.sparkSession.createDataFrame(rows, schema)


def _f(v):
    return None if v is None else float(v)


def demand_histogram(df: DataFrame, spark: SparkSession, col: str = "passengers", bins: int = 30) -> DataFrame:
    """Equal-width histogram from min to max, the last bin closed; empty bins are 0.

    When min equals max every value falls in bin 1 of [min - 0.5, max + 0.5].
    """
    st = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if st["lo"] is None:
        return spine.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("count"))
    lo, hi = float(st["lo"]), float(st["hi"])
    if lo == hi:
        start, width = lo - 0.5, 1.0 / bins
        b = F.lit(1)
    else:
        start, width = lo, (hi - lo) / bins
        # division may round an edge value into the bin below, so the edge itself decides
        b = F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("int")
        b = b + F.when(F.col(col) >= F.lit(lo) + (b + 1) * F.lit(width), 1) \
            .when(F.col(col) < F.lit(lo) + b * F.lit(width), -1).otherwise(0)
        b = F.least(b + 1, F.lit(bins))
    counts = df.where(F.col(col).isNotNull()).groupBy(b.alias("bin")).count()
    return (spine.join(counts, "bin", "left")
            .select("bin", (F.lit(start) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(start) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


def demand_box_stats(df: DataFrame, group: str = "transport_mode", col: str = "passengers") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group."""
    q = df.groupBy(group).agg(exact_quantile(col, 0.25).alias("q1"), exact_quantile(col, 0.5).alias("median"),
                              exact_quantile(col, 0.75).alias("q3"))
    q = q.withColumns({"_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                       "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    v = F.col(col)
    j = df.select(group, col).join(q, group)
    return (j.groupBy(group, "q1", "median", "q3")
            .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
                 F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
                 F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).cast("long").alias("outliers"))
            .orderBy(group))


def demand_by_route(trips: DataFrame) -> DataFrame:
    wk = cal.weekday_mon0("date")
    p = F.col("passengers")
    return (trips.groupBy("transport_mode", "route")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg(p).alias("mean_passengers"),
                 F.avg(F.when(wk < 5, p)).alias("weekday_mean"),
                 F.avg(F.when(wk >= 5, p)).alias("weekend_mean"))
            .orderBy("transport_mode", "route"))


def monthly_resample(view: DataFrame, spark: SparkSession) -> DataFrame:
    """Mean riders per calendar month on a gap-free month axis."""
    monthly = (view.groupBy(F.last_day("full_date").alias("month_end"))
               .agg(F.avg("passenger_count").alias("mean_passengers"), F.count(F.lit(1)).alias("trips")))
    bounds = monthly.agg(F.min("month_end").alias("a"), F.max("month_end").alias("b"))
    spine = bounds.select(F.explode(F.sequence(F.trunc("a", "month"), F.trunc("b", "month"),
                                               F.expr("interval 1 month"))).alias("m")) \
        .select(F.last_day("m").alias("month_end"))
    return (spine.join(monthly, "month_end", "left")
            .select("month_end", "mean_passengers", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"))
            .orderBy("month_end"))


def correlation_matrix(df: DataFrame, cols: list[str] = BUS_MEASURES) -> DataFrame:
    """Pearson r for every ordered pair, pairwise-complete, in one pass."""
    aggs, idx = [], {}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            idx[(i, j)] = f"r_{i}_{j}"
            aggs.append(pearson(a, b).alias(f"r_{i}_{j}"))
    wide = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = idx[(min(i, j), max(i, j))]
            rows.append(f"'{a}', '{b}', cast({key} as double)")
    return wide.select(F.expr(f"stack({len(rows)}, {', '.join(rows)}) as (col_a, col_b, r)"))


def route_demand_slice(view: DataFrame, type_substring: str | None = "ac", month: int = 8) -> DataFrame:
    """Mean demand per route for a bus-type substring (case-blind), or, when the
    substring is None, for weekdays of ``month``."""
    if type_substring is not None:
        v = view.where(F.lower(F.col("bus_type")).contains(type_substring.lower()))
    else:
        v = view.where((F.month("full_date") == month) & (cal.weekday_mon0("full_date") < 5))
    return (v.groupBy(F.col("route_name").alias("route"))
            .agg(F.avg("passenger_count").alias("mean_passengers"), F.count(F.lit(1)).alias("trips"))
            .orderBy(F.col("mean_passengers").desc_nulls_last()))


def trip_kpis(view: DataFrame) -> DataFrame:
    p = F.col("passenger_count")
    return view.agg(
        F.count_distinct("route_name").alias("routes"), F.count(F.lit(1)).alias("trips"),
        F.sum(p).alias("total_passengers"), F.avg(p).alias("mean_passengers"),
        F.max(p).alias("max_passengers"), F.min(p).alias("min_passengers"),
        F.sum("revenue").alias("total_revenue"), F.avg("revenue").alias("mean_revenue_per_trip"),
        F.avg("occupancy_rate").alias("mean_occupancy"))

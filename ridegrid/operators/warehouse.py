"""Star schema: date, route, mode and location dimensions and the trip fact table.

Dimensions are small, deduplicated sets, numbered from 1 in sorted natural-key
order. Facts look their keys up with left joins against the dimensions, which are
written once and sent to every task unless they are large.
An unmatched key is -1 and shows up in ``check_integrity``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.functions import calendar as cal
from ridegrid.session import lookup_table
from ridegrid.sources.stage import write_table

DATE_DIM_START = dt.date(2019, 1, 1)
DATE_DIM_END = dt.date(2026, 1, 1)
RAIL_FACT_DATE_KEY = 20240101
UNMATCHED_KEY = -1
DEFAULT_DEPOT_STATE = "Home State"
RAIL_MODE_ROW = ("Railway", "Express", "National Railways")
FLIGHT_SUB_TYPE = "Economy"

FACT_COLUMNS = [
    "date_key", "route_key", "mode_key", "location_key", "passenger_count", "capacity",
    "occupancy_rate", "distance_km", "revenue", "fare_per_passenger", "fuel_liters", "price",
    "duration_minutes", "num_stops", "train_distance_km", "num_classes", "seats_remaining",
    "source_dataset",
]


def _number(df: DataFrame, order: list, key: str) -> DataFrame:
    """Add a 1-based surrogate key in ``order``.

    Dimensions are deduplicated natural keys, orders of magnitude smaller than
    the facts, so a single ordered window over them is cheap.
    """
    return df.withColumn(key, F.row_number().over(Window.orderBy(*order)).cast("int"))


def dim_date(spark: SparkSession, start: dt.date = DATE_DIM_START,
             end: dt.date = DATE_DIM_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    d = F.col("full_date")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date"))
    return days.select(
        cal.date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        cal.month_name(d).alias("month_name"), F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"), cal.weekday_mon0(d).alias("day_of_week"),
        cal.day_name(d).alias("day_name"), cal.is_weekend(d).alias("is_weekend"),
        cal.is_holiday(d).alias("is_holiday"), cal.holiday_name(d).alias("holiday_name"),
    )


def rail_route(rail: DataFrame) -> F.Column:
    return F.concat(F.col("source_station"), F.lit("-"), F.col("destination_station"))


def route_names(bus: DataFrame | None, rail: DataFrame | None, air: DataFrame | None) -> DataFrame:
    parts = []
    if bus is not None:
        parts.append(bus.select(F.col("route").alias("route_name")))
    if air is not None:
        parts.append(air.select(F.col("route_pair").alias("route_name")))
    if rail is not None:
        parts.append(rail.select(rail_route(rail).alias("route_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("route_name").isNotNull()).distinct()


def dim_route(bus: DataFrame | None, rail: DataFrame | None, air: DataFrame | None) -> DataFrame:
    """Distinct routes of all modes, split at the first hyphen."""
    names = route_names(bus, rail, air)
    parts = F.split(F.col("route_name"), "-", 2)
    out = _number(names, ["route_name"], "route_key").select(
        "route_key", "route_name",
        F.get(parts, 0).alias("source_city"), F.get(parts, 1).alias("destination_city"))
    return out


def dim_transport_mode(bus: DataFrame | None, air: DataFrame | None, spark: SparkSession) -> DataFrame:
    """(Bus, bus type, depot), (Flight, Economy, airline) and one rail row."""
    schema = "mode_name string, sub_type string, operator string"
    parts = [spark.createDataFrame([RAIL_MODE_ROW], schema)]
    if bus is not None:
        parts.append(bus.select(F.lit("Bus").alias("mode_name"), F.col("bus_type").alias("sub_type"),
                                F.col("depot").alias("operator")))
    if air is not None:
        parts.append(air.select(F.lit("Flight").alias("mode_name"), F.lit(FLIGHT_SUB_TYPE).alias("sub_type"),
                                F.col("airline").alias("operator")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.distinct()
    order = [F.col(c).asc_nulls_first() for c in ("mode_name", "sub_type", "operator")]
    return _number(out, order, "mode_key").select("mode_key", "mode_name", "sub_type", "operator")


def dim_location(bus: DataFrame | None, rail: DataFrame | None, air: DataFrame | None,
                 depot_state: str = DEFAULT_DEPOT_STATE) -> DataFrame:
    """Depots, airports and stations, unique by (name, type)."""
    parts = []
    if bus is not None:
        parts.append(bus.select(F.col("depot").alias("location_name"), F.lit("Depot").alias("location_type")))
    if air is not None:
        for c in ("source", "destination"):
            parts.append(air.select(F.col(c).alias("location_name"), F.lit("Airport").alias("location_type")))
    if rail is not None:
        for c in ("source_station", "destination_station"):
            parts.append(rail.select(F.col(c).alias("location_name"), F.lit("Station").alias("location_type")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.where(F.col("location_name").isNotNull()).distinct()
    out = _number(out, ["location_type", "location_name"], "location_key")
    return out.select(
        "location_key", "location_name", "location_type", F.col("location_name").alias("city"),
        F.when(F.col("location_type") == "Depot", F.lit(depot_state)).cast("string").alias("state"))


@dataclass
class Warehouse:
    dim_date: DataFrame
    dim_route: DataFrame
    dim_transport_mode: DataFrame
    dim_location: DataFrame
    fact_transport: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_route": self.dim_route,
                "dim_transport_mode": self.dim_transport_mode, "dim_location": self.dim_location,
                "fact_transport": self.fact_transport}


def lookup_key(facts: DataFrame, dim: DataFrame, pairs: list[tuple[str, str]], key: str,
               null_safe: bool = False) -> DataFrame:
    """Left-join a dimension's surrogate key by natural key; unmatched is -1."""
    d = dim.select(F.col(key).alias("_k"), *[F.col(dc).alias(f"_n{i}") for i, (_, dc) in enumerate(pairs)])
    cond = None
    for i, (fc, _) in enumerate(pairs):
        c = F.col(fc).eqNullSafe(F.col(f"_n{i}")) if null_safe else (F.col(fc) == F.col(f"_n{i}"))
        cond = c if cond is None else cond & c
    out = facts.join(d, cond, "left").withColumn(key, F.coalesce(F.col("_k"), F.lit(UNMATCHED_KEY)))
    return out.drop("_k", *[f"_n{i}" for i in range(len(pairs))])


def _null_measures(cols: list[str]) -> dict:
    types = {"num_stops": "int", "num_classes": "int"}
    return {c: F.lit(None).cast(types.get(c, "double")) for c in cols}


def fact_rows(bus: DataFrame | None, rail: DataFrame | None, air: DataFrame | None) -> DataFrame:
    """Fact rows with natural keys, before surrogate keys are looked up."""
    parts = []
    measures = FACT_COLUMNS[4:-1]
    if bus is not None:
        b = bus.select(
            cal.date_key("date").alias("date_key"), F.col("route").alias("_route"),
            F.lit("Bus").alias("_mode"), F.col("bus_type").alias("_sub"), F.col("depot").alias("_op"),
            F.col("depot").alias("_loc"), F.lit("Depot").alias("_loc_type"),
            F.col("passengers").alias("passenger_count"), "capacity", "occupancy_rate", "distance_km",
            "revenue", "fare_per_passenger", F.col("fuel_consumed_liters").alias("fuel_liters"),
            (F.col("capacity") - F.col("passengers")).alias("seats_remaining"),
            F.lit("bus").alias("source_dataset"))
        parts.append(b.withColumns({c: v for c, v in _null_measures(measures).items() if c not in b.columns}))
    if air is not None:
        a = air.select(
            F.coalesce(cal.date_key("date_of_journey"), F.lit(UNMATCHED_KEY)).alias("date_key"),
            F.col("route_pair").alias("_route"), F.lit("Flight").alias("_mode"),
            F.lit(FLIGHT_SUB_TYPE).alias("_sub"), F.col("airline").alias("_op"),
            F.col("source").alias("_loc"), F.lit("Airport").alias("_loc_type"),
            "price", "duration_minutes", F.col("num_stops").cast("int").alias("num_stops"),
            F.lit("flights").alias("source_dataset"))
        parts.append(a.withColumns({c: v for c, v in _null_measures(measures).items() if c not in a.columns}))
    if rail is not None:
        r = rail.select(
            F.lit(RAIL_FACT_DATE_KEY).alias("date_key"), rail_route(rail).alias("_route"),
            F.lit(RAIL_MODE_ROW[0]).alias("_mode"), F.lit(RAIL_MODE_ROW[1]).alias("_sub"),
            F.lit(RAIL_MODE_ROW[2]).alias("_op"), F.col("source_station").alias("_loc"),
            F.lit("Station").alias("_loc_type"),
            F.col("distance").alias("train_distance_km"), F.col("num_classes").cast("int").alias("num_classes"),
            F.col("duration_minutes").cast("double").alias("duration_minutes"),
            F.lit("railways").alias("source_dataset"))
        parts.append(r.withColumns({c: v for c, v in _null_measures(measures).items() if c not in r.columns}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("date_key", F.col("date_key").cast("int"))


def build_warehouse(spark: SparkSession, bus: DataFrame | None, rail: DataFrame | None,
                    air: DataFrame | None, depot_state: str = DEFAULT_DEPOT_STATE) -> Warehouse:
    """All dimensions and the fact table from the cleaned feeds (absent feeds skipped)."""
    dd = dim_date(spark)
    dr = lookup_table(dim_route(bus, rail, air))
    dm = lookup_table(dim_transport_mode(bus, air, spark))
    dl = lookup_table(dim_location(bus, rail, air, depot_state))
    f = fact_rows(bus, rail, air)
    f = lookup_key(f, dr, [("_route", "route_name")], "route_key")
    f = lookup_key(f, dm, [("_mode", "mode_name"), ("_sub", "sub_type"), ("_op", "operator")], "mode_key",
                null_safe=True)
    f = lookup_key(f, dl, [("_loc", "location_name"), ("_loc_type", "location_type")], "location_key")
    return Warehouse(dd, dr, dm, dl, f.select(*FACT_COLUMNS))


def write_warehouse(wh: Warehouse, root: str) -> None:
    """Replace every table under ``root``; the fact table is partitioned by source."""
    for name, df in wh.tables().items():
        write_table(df, f"{root}/{name}", partition_by=["source_dataset"] if name == "fact_transport" else None)


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    r = spark.read
    return Warehouse(*(r.parquet(f"{root}/{n}") for n in
                       ("dim_date", "dim_route", "dim_transport_mode", "dim_location", "fact_transport")))


# ------------------------------------------------------------------ integrity

DIM_KEYS = {
    "dim_date": ("date_key", ["full_date"]),
    "dim_route": ("route_key", ["route_name"]),
    "dim_transport_mode": ("mode_key", ["mode_name", "sub_type", "operator"]),
    "dim_location": ("location_key", ["location_name", "location_type"]),
}
FACT_REFERENCES = [("date_key", "dim_date"), ("route_key", "dim_route"),
                   ("mode_key", "dim_transport_mode"), ("location_key", "dim_location")]

_RESULT = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rule", T.StringType()),
                        T.StructField("violations", T.LongType())])


def _rows_in_repeated_groups(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose values in ``cols`` occur more than once (null-safe grouping)."""
    return df.groupBy(*cols).count().where(F.col("count") > 1).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("violations"))


def check_integrity(wh: Warehouse) -> DataFrame:
    """Count primary-key, natural-key, not-null and foreign-key violations.

    Every check is an aggregate or an anti join; rules that pass report 0.
    """
    tables = wh.tables()
    results = []
    for name, (key, natural) in DIM_KEYS.items():
        t = tables[name]
        results.append(_rows_in_repeated_groups(t.where(F.col(key).isNotNull()), [key])
                       .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("rule"), "violations"))
        results.append(_rows_in_repeated_groups(t, natural)
                       .select(F.lit(name).alias("table_name"), F.lit("duplicate_natural_key").alias("rule"),
                               "violations"))
        results.append(t.agg(F.count_if(F.col(key).isNull()).cast("long").alias("violations"))
                       .select(F.lit(name).alias("table_name"), F.lit("null_key").alias("rule"), "violations"))
    fact = tables["fact_transport"]
    any_null = None
    for k, _ in FACT_REFERENCES:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    results.append(fact.agg(F.count_if(any_null).cast("long").alias("violations"))
                   .select(F.lit("fact_transport").alias("table_name"), F.lit("null_key").alias("rule"),
                           "violations"))
    for k, dim in FACT_REFERENCES:
        dim_keys = tables[dim].select(F.col(DIM_KEYS[dim][0]).alias(k))
        orphans = fact.select(k).join(dim_keys, k, "left_anti")
        results.append(orphans.agg(F.count(F.lit(1)).cast("long").alias("violations"))
                       .select(F.lit("fact_transport").alias("table_name"),
                               F.lit(f"orphan_{k}").alias("rule"), "violations"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out

"""A star schema of bus trips that grows by one batch at a time.

A batch holds the trips that arrived in one calendar quarter. Loading it adds a
folder of facts and a folder of new dimension members; nothing written for
earlier batches is touched, so the cost follows the new trips and not the size
of the warehouse. A batch counts only once it is on the list of loaded ones,
which is extended last. What a load that broke off has left behind is not read,
and the next attempt replaces it with the same numbers.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridegrid.functions import calendar as cal
from ridegrid.operators.warehouse import lookup_key
from ridegrid.sources.commits import newest, publish

# Columns of a trip that name a member of each dimension.
DIMENSIONS = {"route": ["route"], "mode": ["bus_type", "depot"], "location": ["depot"]}
FACT_SCHEMA = ("date_key int, route_key int, mode_key int, location_key int, passenger_count double, capacity double, "
               "fare_per_passenger double, distance_km double, revenue double, batch date")
MEMBER_SCHEMA = "dimension string, name string, part string, key int, batch date"
FACT_COLUMNS = ["batch", "date_key", "route_key", "mode_key", "location_key", "passenger_count", "capacity",
                "fare_per_passenger", "distance_km", "revenue"]


def arrival_quarter(received_at: Column) -> Column:
    """First day of the quarter (UTC) of an instant, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(received_at) / 86_400).cast("int"))
    return F.trunc(day, "quarter")


def loaded_batches(spark: SparkSession, root: str) -> list[dt.date]:
    """Batches that the warehouse at ``root`` holds, oldest first."""
    listed = newest(spark, root)
    return [dt.date.fromisoformat(x) for x in json.loads(listed)] if listed else []


def _read(spark: SparkSession, root: str, table: str, schema: str, batches: list[dt.date]) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], schema)
    folders = [f"{root}/{table}/batch={b}" for b in batches]
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*folders)


def read_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip of all loaded batches."""
    return _read(spark, root, "facts", FACT_SCHEMA, loaded_batches(spark, root)).select(FACT_COLUMNS)


def read_dimension(spark: SparkSession, root: str, dimension: str) -> DataFrame:
    """Members of ``dimension`` with their ``<dimension>_key`` and the batch that brought them."""
    return _dimension(_read(spark, root, "members", MEMBER_SCHEMA, loaded_batches(spark, root)), dimension, "batch")


def _dimension(members: DataFrame, dimension: str, *more: str) -> DataFrame:
    names = [F.col(c).alias(name) for c, name in zip(("name", "part"), DIMENSIONS[dimension])]
    return members.where(F.col("dimension") == dimension).select(F.col("key").alias(f"{dimension}_key"), *names, *more)


def new_members(trips: DataFrame, known: DataFrame) -> DataFrame:
    """Members that ``trips`` name and ``known`` lacks, with the next free numbers.

    Numbers follow the names, nulls first. A null route or depot is no member; in
    a pair of bus type and depot, null is a value like any other. The windows
    order new members only, of which even a large network has few thousands.
    """
    named = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c[0]).alias("name"),
                               (F.col(c[1]) if len(c) > 1 else F.lit(None).cast("string")).alias("part"))
                      for d, c in DIMENSIONS.items()])
    found = trips.select("route", "bus_type", "depot").distinct().select(F.inline(named)).distinct() \
        .where(F.col("name").isNotNull() | (F.col("dimension") == "mode"))
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"k.{c}")) for c in ("dimension", "name", "part")]
    new = found.alias("n").join(known.alias("k"), same, "left_anti")
    last = known.groupBy("dimension").agg(F.max("key").alias("last"))
    place = F.row_number().over(Window.partitionBy("dimension").orderBy(
        F.asc_nulls_first("name"), F.asc_nulls_first("part")))
    return new.withColumn("place", place).join(last, "dimension", "left").select(
        "dimension", "name", "part", (F.col("place") + F.coalesce("last", F.lit(0))).cast("int").alias("key"))


def fact_rows(trips: DataFrame, members: DataFrame) -> DataFrame:
    """Facts of ``trips`` with the keys of ``members``; -1 where there is none."""
    out = trips
    for dimension, names in DIMENSIONS.items():
        out = lookup_key(out, _dimension(members, dimension), [(c, c) for c in names], f"{dimension}_key",
                         null_safe=len(names) > 1)
    return out.select(cal.date_key("date").cast("int").alias("date_key"), "route_key", "mode_key", "location_key",
                      F.col("passengers").alias("passenger_count"), "capacity", "fare_per_passenger", "distance_km",
                      "revenue")


def extend_warehouse(trips: DataFrame, root: str, before: dt.date | None = None) -> list[dt.date]:
    """Load the batches of ``trips`` that the warehouse at ``root`` lacks, oldest first; return them.

    A batch on the list is never loaded again, so its quarter must be complete:
    ``before`` leaves out batches from that day on, such as the current quarter.
    Trips without an arrival time belong to no batch and are left out. Equal trips
    are one fact each. Loads of one warehouse must not overlap.
    """
    spark = trips.sparkSession
    loaded = loaded_batches(spark, root)
    waiting = trips.withColumn("batch", arrival_quarter(F.col("received_at"))).where("batch IS NOT NULL")
    if loaded:
        waiting = waiting.where(~F.col("batch").isin(loaded))
    if before:
        waiting = waiting.where(F.col("batch") < F.lit(before))
    # Dealt out by batch once, so that each load reads its own trips only.
    landing = f"{root}/landing/{uuid.uuid4().hex}"
    waiting.repartitionByRange("batch", "received_at").write.partitionBy("batch").parquet(landing)
    waiting = spark.read.schema(waiting.schema).parquet(landing)
    batches = [r[0] for r in waiting.select("batch").distinct().orderBy("batch").collect()]

    for batch in batches:
        arrived = waiting.where(F.col("batch") == F.lit(batch))
        known = _read(spark, root, "members", MEMBER_SCHEMA, loaded)
        new_members(arrived, known).write.mode("overwrite").parquet(f"{root}/members/batch={batch}")
        loaded = [*loaded, batch]
        members = _read(spark, root, "members", MEMBER_SCHEMA, loaded)
        fact_rows(arrived, members).write.mode("overwrite").parquet(f"{root}/facts/batch={batch}")
        publish(spark, root, json.dumps([str(b) for b in loaded]))
    return batches

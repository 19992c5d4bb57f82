"""Raw feed schemas and readers.

The three trip feeds land as text exactly as their CSV exports hold them, so
every field is declared as a string and parsed by the cleaners; only the
landing metadata (the export's row number and the arrival time) is typed.
Declaring the schema avoids a sampling pass and stops one odd file from
changing the inferred types of a whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()

BUS_TEXT_COLUMNS = [
    "bus_id", "route", "bus_type", "depot", "date", "capacity", "passengers",
    "occupancy_rate", "distance_km", "fare_per_passenger", "revenue",
    "fuel_consumed_liters", "month", "day_of_week",
]
BUS_SCHEMA = T.StructType([T.StructField(c, _S) for c in BUS_TEXT_COLUMNS]
                          + [T.StructField("received_at", T.TimestampType())])

RAIL_COLUMNS = [
    "train_no", "train_name", "source_station", "destination_station",
    "departure_time", "arrival_time", "distance", "days_of_week", "classes",
    "intermediate_stops", "passengers",
]
RAIL_SCHEMA = T.StructType([T.StructField(c, _S) for c in RAIL_COLUMNS])

FLIGHT_TEXT_COLUMNS = [
    "airline", "date_of_journey", "Source", "destination", "route", "dep_time",
    "Arrival_time", "Duration", "Total_stops", "Additional_info", "Price", "passengers",
]
FLIGHT_SCHEMA = T.StructType([T.StructField("index", T.LongType())]
                             + [T.StructField(c, _S) for c in FLIGHT_TEXT_COLUMNS])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("transport_mode", _S),
    T.StructField("route", _S),
    T.StructField("date", T.DateType()),
    T.StructField("service_type", _S),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("fare_per_passenger", T.DoubleType()),
    T.StructField("is_holiday", T.IntegerType()),
    T.StructField("vehicle_capacity", T.IntegerType()),
    T.StructField("depot", _S),
])

CARRIER_SCHEMA = T.StructType([
    T.StructField("airline", _S),
    T.StructField("tier", T.IntegerType()),
    T.StructField("carrier_type", _S),
])

SCHEMAS = {
    "bus_trips": BUS_SCHEMA,
    "rail_services": RAIL_SCHEMA,
    "flight_journeys": FLIGHT_SCHEMA,
    "fleet_requests": REQUEST_SCHEMA,
    "carriers": CARRIER_SCHEMA,
}


def feed_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_feed(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed with its declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (headed). For CSV the typed landing columns
    arrive as text too and are cast after the read.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        text = T.StructType([T.StructField(f.name, _S) for f in schema.fields])
        df = (spark.read.schema(text).option("header", True).option("mode", "PERMISSIVE")
              .option("enforceSchema", False).csv(path))
        return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name)
                          if f.dataType != _S else F.col(f.name) for f in schema.fields])
    raise ValueError(f"unknown format {fmt!r}")


def read_named(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``name`` from a folder that holds one file or folder per feed."""
    return read_feed(spark, feed_path(base, name, fmt), name, fmt)


def feed_exists(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> bool:
    """Whether a feed is present, checked through Hadoop's file system so that
    shared storage works as well as a local disk."""
    return path_exists(spark, feed_path(base, name, fmt))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def listing(spark: SparkSession, base: str) -> tuple:
    """(path, size, change time) of every feed file in a folder, one level of sub-folders included."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for pattern in (f"{base.rstrip('/')}/*", f"{base.rstrip('/')}/*/*"):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        found += [(f.getPath().toString(), f.getLen(), f.getModificationTime())
                  for f in path.getFileSystem(conf).globStatus(path) or [] if f.isFile()]
    return tuple(sorted(found))


def read_first_existing(spark: SparkSession, candidates: list[str], name: str) -> DataFrame:
    """Read feed ``name`` from the first candidate path that exists; the format
    follows the path's extension (``.csv``, else Parquet). No candidate is an error."""
    for path in candidates:
        if path_exists(spark, path):
            return read_feed(spark, path, name, "csv" if path.lower().endswith(".csv") else "parquet")
    raise FileNotFoundError(f"none of the candidate paths for {name} exists: {candidates}")

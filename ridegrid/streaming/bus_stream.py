"""Continuous ingestion of the bus landing feed with Structured Streaming.

Rows are read as a file stream with the declared landing schema. Whole-row
repeats are dropped by ``dropDuplicates`` against all rows seen, whatever order
the files land in; its state grows with the feed, so long-running streams should
keep it on disk with Spark's RocksDB state store. Each
micro-batch is then committed by ``foreachBatch`` in a way that a replay of
the same batch id after a restart changes nothing:

* the cleaned trip table is one folder per batch id, overwritten on replay;
* the daily totals table is merged into a new version whose pointer records
  the last applied batch id; a batch at or below it is skipped.

Only per-row cleaning is possible here (median fills and outlier caps need the
whole table): names are title-cased, numbers parsed, passengers floored at 0.
Rows with a bad date, passengers or seats go to a quarantine table.
"""

from __future__ import annotations

import json
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions import calendar as cal
from ridegrid.functions.text import title_case, to_number
from ridegrid.sources.commits import newest, publish
from ridegrid.sources.feeds import BUS_SCHEMA, BUS_TEXT_COLUMNS

STREAM_COLUMNS = ["bus_id", "route", "bus_type", "depot", "date", "capacity", "passengers", "fare_per_passenger",
                  "distance_km", "revenue", "received_at"]
LATE_HORIZON_DAYS = 31


def read_landing(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bus landing feed as a stream: a folder that files land in, or one
    file (then its folder is watched for that file name only)."""
    r = spark.readStream.schema(BUS_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return r.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return r.parquet(path)


def deduplicated(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates([*BUS_TEXT_COLUMNS, "received_at"])


def clean_rows(df: DataFrame) -> DataFrame:
    """Per-row cleaning; ``_ok`` tells whether date, passengers and seats parsed."""
    p = to_number("passengers")
    out = df.select(
        "bus_id", title_case("route").alias("route"), title_case("bus_type").alias("bus_type"),
        title_case("depot").alias("depot"), cal.parse_iso_date("date").alias("date"),
        to_number("capacity").alias("capacity"), F.when(p < 0, F.lit(0.0)).otherwise(p).alias("passengers"),
        to_number("fare_per_passenger").alias("fare_per_passenger"), to_number("distance_km").alias("distance_km"),
        to_number("revenue").alias("revenue"), "received_at", F.col("date").alias("_raw_date"),
        F.col("passengers").alias("_raw_passengers"))
    ok = F.col("date").isNotNull() & F.col("passengers").isNotNull() & F.col("capacity").isNotNull()
    return out.withColumn("_ok", ok)


def utc_midnight(d: F.Column) -> F.Column:
    """00:00 UTC of a date as an instant, whatever the session time zone."""
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


# ------------------------------------------------------------ versioned sink

def _pointer(spark: SparkSession, root: str) -> dict | None:
    text = newest(spark, root)
    return None if text is None else json.loads(text)


def _commit(spark: SparkSession, root: str, df: DataFrame, batch_id: int, extra: dict | None = None) -> None:
    version = f"v{batch_id}-{int(time.time() * 1000)}"
    df.write.mode("overwrite").parquet(f"{root}/{version}")
    ptr = {"version": version, "batch_id": batch_id, **(extra or {})}
    publish(spark, root, json.dumps(ptr))


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    ptr = _pointer(spark, root)
    return None if ptr is None else spark.read.parquet(f"{root}/{ptr['version']}")


# ----------------------------------------------------------------- trip table

def run_clean_trips(spark: SparkSession, source: str, out_dir: str, quarantine_dir: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the cleaned-trip stream; returns the streaming query."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        c = clean_rows(batch).persist()
        c.where("_ok").select(*STREAM_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        c.where(~F.col("_ok")).select(
            "bus_id", "_raw_date", "_raw_passengers", "received_at",
            F.when(F.col("date").isNull(), "bad date").when(F.col("passengers").isNull(), "bad passengers")
            .otherwise("bad capacity").alias("reason")).write.mode("overwrite") \
            .parquet(f"{quarantine_dir}/batch={batch_id}")
        c.unpersist()

    w = deduplicated(read_landing(spark, source, max_files_per_trigger)).writeStream \
        .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_clean_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*STREAM_COLUMNS)


# --------------------------------------------------------------- daily totals

def run_daily_demand(spark: SparkSession, source: str, totals_dir: str, checkpoint: str,
                     horizon_days: int = LATE_HORIZON_DAYS, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Start (or resume) the per-day, per-route totals stream.

    A row counts when it arrives before 00:00 UTC of its date + ``horizon_days``;
    later rows are counted as too late per (date, route). A day's totals are
    final once the newest arrival seen is past that horizon; the table keeps a
    ``final`` flag for it.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        ptr = _pointer(spark, totals_dir)
        if ptr is not None and batch_id <= ptr["batch_id"]:
            return
        c = clean_rows(batch).where(F.col("date").isNotNull() & F.col("passengers").isNotNull())
        limit = utc_midnight(F.date_add(F.col("date"), horizon_days))
        on_time = F.col("received_at") < limit
        agg = c.groupBy("date", "route").agg(
            F.sum(F.when(on_time, F.col("passengers"))).alias("total_passengers"),
            F.count_if(on_time).alias("trips"), F.count_if(~on_time).alias("late_rows"),
            F.max("received_at").alias("_seen"))
        seen = agg.agg(F.max("_seen")).first()[0]
        before = None if ptr is None or ptr.get("seen") is None else datetime.fromisoformat(ptr["seen"])
        latest = max([t for t in (seen, before) if t is not None], default=None)
        seen_s = None if latest is None else latest.isoformat()
        new = agg.drop("_seen")
        old = read_current(spark, totals_dir)
        if old is not None:
            o, n = old.alias("o"), new.alias("n")
            cond = F.col("o.date").eqNullSafe(F.col("n.date")) & F.col("o.route").eqNullSafe(F.col("n.route"))
            j = o.join(n, cond, "full_outer")
            new = j.select(
                F.coalesce("o.date", "n.date").alias("date"), F.coalesce("o.route", "n.route").alias("route"),
                *[(F.coalesce(F.col(f"o.{m}"), F.lit(0)) + F.coalesce(F.col(f"n.{m}"), F.lit(0))).alias(m)
                  for m in ("trips", "late_rows")],
                F.when(F.col("o.total_passengers").isNotNull() | F.col("n.total_passengers").isNotNull(),
                       F.coalesce("o.total_passengers", F.lit(0.0)) + F.coalesce("n.total_passengers", F.lit(0.0)))
                .alias("total_passengers"))
        final = F.lit(False) if seen_s is None else (
            F.lit(seen_s).cast("timestamp") >= utc_midnight(F.date_add(F.col("date"), horizon_days)))
        _commit(spark, totals_dir, new.select("date", "route", "total_passengers", "trips", "late_rows")
                .withColumn("final", final), batch_id, {"seen": seen_s})

    w = deduplicated(read_landing(spark, source, max_files_per_trigger)).writeStream \
        .foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_daily_demand(spark: SparkSession, totals_dir: str) -> DataFrame | None:
    t = read_current(spark, totals_dir)
    if t is None:
        return None
    return t.where(F.col("trips") > 0).select("date", "route", "total_passengers",
                                               F.col("trips").cast("long").alias("trips"))

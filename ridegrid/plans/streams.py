"""Jobs that run the bus landing streams to the end of the available input.

Each job starts (or resumes, from its checkpoint) a stream over the
``bus_trips`` landing feed of the folder, processes everything available,
stops, and returns the table the stream maintains. Running a job again
resumes from the checkpoint and leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators import growing_warehouse as GW
from ridegrid.session import work_dir
from ridegrid.streaming import bus_stream as BS


def _source(base: str) -> str:
    return f"{base.rstrip('/')}/bus_trips.parquet"


def stream_bus_trips(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "streams", "clean_trips", key=base)
    q = BS.run_clean_trips(spark, _source(base), f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint")
    q.awaitTermination()
    return BS.read_clean_trips(spark, f"{root}/table")


def stream_daily_bus_demand(spark: SparkSession, base: str) -> DataFrame:
    root = work_dir(spark, "streams", "daily_demand", key=base)
    q = BS.run_daily_demand(spark, _source(base), f"{root}/totals", f"{root}/checkpoint")
    q.awaitTermination()
    return BS.read_daily_demand(spark, f"{root}/totals")


def extend_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Add newly landed bus trips to a warehouse of their own, quarter by quarter; return its facts."""
    root = work_dir(spark, "growing_warehouse", key=base)
    GW.extend_warehouse(stream_bus_trips(spark, base), root)
    return GW.read_facts(spark, root)

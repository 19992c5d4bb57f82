"""Jobs that cluster routes and flag unusual trips, writing their result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.operators import cluster as CL
from ridegrid.operators import isolation as IF
from ridegrid.operators import mining as MI
from ridegrid.plans.context import Tables
from ridegrid.session import work_dir
from ridegrid.sources.stage import write_and_reload


def choose_k(spark: SparkSession, base: str) -> DataFrame:
    return CL.choose_k(Tables.of(spark, base).profiles)


def cluster_route_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Cluster route profiles, write the route cluster table and its summary."""
    clustered = CL.cluster_profiles(Tables.of(spark, base).profiles)
    out = write_and_reload(spark, clustered, work_dir(spark, "mining", "route_clusters", key=base))
    write_and_reload(spark, MI.cluster_summary(out), work_dir(spark, "mining", "cluster_summary", key=base))
    return out


def detect_trip_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Score every trip with one isolation forest and write the anomaly table."""
    flagged = IF.detect_anomalies(Tables.of(spark, base).mining)
    return write_and_reload(spark, flagged, work_dir(spark, "mining", "anomalies", key=base))

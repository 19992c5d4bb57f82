"""Route profiles, cluster naming and summaries, anomaly flags and their reports.

The clustering and isolation-forest models live in ``ridegrid.operators.cluster``
and ``ridegrid.operators.isolation``; this module holds everything that only
needs their output (a cluster per route, a score per trip), so the same
reports run on any scoring, including simple stand-ins: distance-band
clusters and a z-score of riders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.stats import global_quantiles, value_at_rank

PROFILE_FEATURES = ["avg_passengers", "max_passengers", "min_passengers", "std_passengers", "trip_count",
                    "avg_occupancy", "avg_distance_km", "avg_fare"]
CONTAMINATION = 0.05


def route_profile(mining: DataFrame) -> DataFrame:
    """Per (route, mode): demand statistics, trips, occupancy, distance and fare;
    any null result is 0 (a null route is its own group)."""
    p = F.col("passengers")
    out = mining.groupBy("route", "transport_mode").agg(
        F.avg(p).alias("avg_passengers"), F.max(p).alias("max_passengers"), F.min(p).alias("min_passengers"),
        F.stddev_samp(p).alias("std_passengers"), F.count(F.lit(1)).alias("trip_count"),
        F.avg("occupancy_rate").alias("avg_occupancy"), F.avg("distance_km").alias("avg_distance_km"),
        F.avg("fare_per_passenger").alias("avg_fare"))
    return out.fillna(0, subset=[c for c in PROFILE_FEATURES if c != "trip_count"])


def distance_band_clusters(profiles: DataFrame) -> DataFrame:
    """Stand-in clusters by mean distance: 0 below 200 km, 1 below 500, 2 below 1000, else 3."""
    d = F.col("avg_distance_km")
    return profiles.withColumn("cluster", F.when(d < 200, 0).when(d < 500, 1).when(d < 1000, 2).otherwise(3))


def name_clusters(clustered: DataFrame) -> DataFrame:
    """Rank clusters by mean demand: lowest 'Low Demand', highest 'High Demand',
    second lowest 'Medium Demand', others 'Peak-Dependent'; one cluster alone
    is 'Single Cluster'. The table has one row per cluster, so its window is tiny."""
    c = clustered.groupBy("cluster").agg(F.avg("avg_passengers").alias("mean_demand"))
    w = Window.orderBy(F.col("mean_demand").asc_nulls_first(), "cluster")
    c = c.withColumn("demand_rank", F.row_number().over(w).cast("int")) \
        .withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    r, k = F.col("demand_rank"), F.col("_k")
    name = (F.when(k == 1, "Single Cluster").when(r == 1, "Low Demand").when(r == k, "High Demand")
            .when(r == 2, "Medium Demand").otherwise("Peak-Dependent"))
    return c.withColumn("cluster_name", name).select("cluster", "mean_demand", "demand_rank", "cluster_name")


def with_cluster_names(clustered: DataFrame) -> DataFrame:
    """Add ``cluster_name`` from the demand ranking (kept if already present)."""
    if "cluster_name" in clustered.columns:
        return clustered
    names = name_clusters(clustered).select("cluster", "cluster_name")
    return clustered.join(F.broadcast(names), "cluster", "left")


def cluster_summary(clustered: DataFrame) -> DataFrame:
    named = with_cluster_names(clustered)
    return (named.groupBy("cluster", "transport_mode", "cluster_name")
            .agg(F.count(F.lit(1)).alias("routes"), F.avg("avg_passengers").alias("mean_demand"),
                 F.avg("avg_fare").alias("mean_fare"), F.avg("avg_occupancy").alias("mean_occupancy"))
            .select("cluster", "transport_mode", "cluster_name", "routes", "mean_demand", "mean_fare",
                    "mean_occupancy")
            .orderBy("cluster", "transport_mode"))


def cluster_mode_pivot(clustered: DataFrame, modes=("Bus", "Rail", "Air")) -> DataFrame:
    named = with_cluster_names(clustered)
    return (named.groupBy("cluster_name").pivot("transport_mode", list(modes)).agg(F.avg("avg_passengers"))
            .fillna(0.0, subset=list(modes)).orderBy("cluster_name"))


def cluster_overview(clustered: DataFrame) -> DataFrame:
    """One row per cluster: routes, plain means over all modes, and routes per mode."""
    def routes_of(mode: str) -> Column:
        return F.count_if(F.col("transport_mode") == mode).alias(f"{mode.lower()}_routes")

    return (with_cluster_names(clustered).groupBy("cluster", "cluster_name")
            .agg(F.count(F.lit(1)).alias("total_routes"),
                 *[F.bround(F.avg(c), 1).alias(c) for c in ("avg_passengers", "avg_occupancy", "avg_fare")],
                 *[routes_of(mode) for mode in ("Bus", "Rail", "Air")])
            .orderBy("cluster"))


# -------------------------------------------------------------- anomalies

def zscore_scores(mining: DataFrame) -> DataFrame:
    """Stand-in anomaly score -|passengers - mean| / std (population std; 0 when it is 0)."""
    st = mining.agg(F.avg("passengers").alias("m"), F.stddev_pop("passengers").alias("s")).first()
    m, s = st["m"], st["s"]
    z = F.abs(F.col("passengers") - F.lit(m)) / F.lit(s) if s else F.lit(0.0)
    return mining.withColumn("anomaly_score", -z)


def flag_anomalies(scored: DataFrame, contamination: float = CONTAMINATION, approx: bool = False) -> DataFrame:
    """Flag scores strictly below the ``contamination`` quantile of all scores."""
    if approx:
        thr = scored.agg(F.percentile_approx("anomaly_score", contamination, 10_000).alias("t")).first()["t"]
    else:
        thr = global_quantiles(scored, {"anomaly_score": [contamination]})[("anomaly_score", contamination)]
    flag = F.col("anomaly_score") < F.lit(thr) if thr is not None else F.lit(False)
    return scored.withColumn("is_anomaly", F.coalesce(flag, F.lit(False)))


def anomaly_rates(flagged: DataFrame) -> DataFrame:
    """Trips, flagged trips and their percentage per mode and over all ('All')."""
    agg = [F.count(F.lit(1)).alias("trips"), F.count_if("is_anomaly").alias("anomalies")]
    per = flagged.groupBy("transport_mode").agg(*agg)
    total = flagged.agg(*agg).select(F.lit("All").alias("transport_mode"), "trips", "anomalies")
    out = per.unionByName(total)
    return out.withColumn("anomaly_pct", 100.0 * F.col("anomalies") / F.col("trips")).orderBy("transport_mode")


def top_anomalous_routes(flagged: DataFrame, k_all: int = 15, k_mode: int = 10) -> DataFrame:
    """(mode, route) groups with most flagged trips: top ``k_all`` overall and
    top ``k_mode`` per mode; ties by mode then route (null route last)."""
    g = (flagged.where("is_anomaly").groupBy("transport_mode", "route")
         .agg(F.count(F.lit(1)).alias("anomalies")))
    order = [F.col("anomalies").desc(), F.col("transport_mode").asc_nulls_last(), F.col("route").asc_nulls_last()]
    all_ = g.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .where(F.col("rank") <= k_all).withColumn("scope", F.lit("all"))
    per = g.withColumn("rank", F.row_number().over(Window.partitionBy("transport_mode").orderBy(*order))
                       .cast("int")).where(F.col("rank") <= k_mode).withColumn("scope", F.lit("mode"))
    cols = ["scope", "transport_mode", "route", "anomalies", "rank"]
    return all_.select(*cols).unionByName(per.select(*cols)).orderBy("scope", "transport_mode", "rank")


def anomaly_hotspots(listed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with most listed trips whatever their mode, ties by route;
    trips without a route are left out."""
    top = (listed.where(F.col("route").isNotNull()).groupBy("route").agg(F.count(F.lit(1)).alias("anomalies"))
           .orderBy(F.desc("anomalies"), "route").limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("anomalies"), "route")).cast("int")
    return top.select(rank.alias("rank"), "route", "anomalies")


def anomaly_watchlist(flagged: DataFrame, share: float = CONTAMINATION, min_rows: int = 20) -> DataFrame:
    """Each mode's flagged trips; a mode with none gives its max(min_rows,
    floor(share n)) lowest-score trips (ties by trip_id).

    For such a mode the score at the needed rank is found with bounded-memory
    rank selection; every trip strictly below it is kept by a filter and only
    the trips tied at that score are ordered by trip_id to fill the rest.
    """
    per = flagged.groupBy("transport_mode").agg(F.count(F.lit(1)).alias("_n"),
                                                F.count_if("is_anomaly").alias("_flags")).collect()
    out = flagged.where("is_anomaly").join(
        F.broadcast(flagged.sparkSession.createDataFrame(
            [(r["transport_mode"],) for r in per if r["_flags"] > 0], "transport_mode string")),
        "transport_mode") if any(r["_flags"] > 0 for r in per) else None
    for r in per:
        if r["_flags"] > 0:
            continue
        mode = flagged.where(F.col("transport_mode").eqNullSafe(F.lit(r["transport_mode"])))
        keep = max(min_rows, int(r["_n"] * share))
        if keep >= r["_n"]:
            part = mode
        else:
            t = value_at_rank(mode, "anomaly_score", keep - 1)
            below = mode.where(F.col("anomaly_score") < F.lit(t))
            ties = mode.where(F.col("anomaly_score") == F.lit(t))
            rest = keep - below.count()
            part = below.unionByName(ties.orderBy("trip_id").limit(rest)) if rest > 0 else below
        out = part if out is None else out.unionByName(part)
    return out if out is not None else flagged.limit(0)

"""How far recent trips have drifted from earlier ones, per transport mode and feature.

Everything follows from one small table: how often each value occurs among the
earlier and among the recent trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.session import materialize

NUMBERS = ["passengers", "capacity", "distance_km", "fare_per_passenger"]
RECENT_DAYS = 90
LEAST_SHARE = 0.0001   # counts for bins that only one side has


def demand_drift(trips: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Population stability index of every feature: the sum of (r - e) ln(r / e) over
    bins, where r and e are a bin's shares of the recent and the earlier trips.

    Recent are the last ``recent_days`` days up to a mode's newest trip. Numbers are
    binned at the deciles of the earlier trips, service types by value; null is a
    bin of its own. Without earlier trips the drift is null.
    """
    keys = ["transport_mode", "feature"]
    newest = trips.groupBy("transport_mode").agg(F.max("date").alias("newest"))
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("name"))
             for c in NUMBERS]
    pairs.append(F.struct(F.lit("mode_type").alias("feature"), F.lit(None).cast("double").alias("number"),
                          F.col("mode_type").alias("name")))
    recent = F.col("date") > F.date_sub("newest", recent_days)
    # the newest dates are one row per mode
    values = materialize(
        trips.join(F.broadcast(newest), "transport_mode").select("transport_mode", recent.alias("recent"), F.inline(F.array(*pairs)))
        .groupBy(*keys, "number", "name").agg(F.count_if(~F.col("recent")).alias("earlier"), F.count_if("recent").alias("recent")))
    up_to = Window.partitionBy(*keys).orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    known = values.where("number IS NOT NULL AND earlier > 0").withColumn("rank", F.sum("earlier").over(up_to))
    total = known.groupBy(*keys).agg(F.sum("earlier").alias("all"))
    # decile k is the first value that at least k tenths of the trips do not exceed
    reached = F.floor(F.col("rank") * 10 / F.col("all"))
    below = F.floor((F.col("rank") - F.col("earlier")) * 10 / F.col("all"))
    deciles = known.join(total, keys).where((reached > below) & (below < 9)).groupBy(*keys).agg(
        F.collect_set("number").alias("deciles"))
    bin_of = F.when(F.col("number").isNotNull(), F.size(F.filter(F.coalesce("deciles", F.array()), lambda d: d < F.col("number"))))
    bins = values.join(deciles, keys, "left").groupBy(*keys, bin_of.alias("bin"), "name").agg(
        F.sum("earlier").alias("earlier"), F.sum("recent").alias("recent"))
    sums = values.groupBy(*keys).agg(F.sum("earlier").alias("earlier_trips"), F.sum("recent").alias("recent_trips"))
    e = F.greatest(F.try_divide("earlier", "earlier_trips"), F.lit(LEAST_SHARE))
    r = F.greatest(F.try_divide("recent", "recent_trips"), F.lit(LEAST_SHARE))
    index = F.when(F.first("earlier_trips") > 0, F.sum((r - e) * F.ln(r / e)))
    return bins.join(sums, keys).groupBy(*keys).agg(
        F.first("earlier_trips").alias("earlier_trips"), F.first("recent_trips").alias("recent_trips"), index.alias("drift"))

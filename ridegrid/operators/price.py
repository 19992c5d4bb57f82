"""Approximate price fences per airline, for capping outliers at scale.

Exact quartiles keep every distinct price of a group in memory; here each
airline's quartiles come from ``percentile_approx`` (a bounded-memory
quantile sketch, rank error at most n / accuracy), and the fences and the
count of prices outside them follow exactly from the reported quartiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IQR_FACTOR = 3.0
SKETCH_ACCURACY = 10_000


def approx_price_fences(flights: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    q = (flights.where(F.col("price").isNotNull()).groupBy("airline")
         .agg(F.percentile_approx("price", [0.25, 0.75], accuracy).alias("_q"),
              F.count(F.lit(1)).alias("prices")))
    q = q.select("airline", F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("q3"),
                 "prices")
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumns({"lower_fence": F.col("q1") - IQR_FACTOR * iqr, "upper_fence": F.col("q3") + IQR_FACTOR * iqr})
    capped = (flights.where(F.col("price").isNotNull()).join(q.select("airline", "lower_fence", "upper_fence"),
                                                              "airline")
              .groupBy("airline").agg(F.count_if((F.col("price") < F.col("lower_fence"))
                                                 | (F.col("price") > F.col("upper_fence"))).alias("capped")))
    return q.join(capped, "airline", "left").select(
        "airline", "q1", "q3", "lower_fence", "upper_fence",
        F.coalesce("capped", F.lit(0)).cast("long").alias("capped"), F.col("prices").cast("long")) \
        .orderBy("airline")

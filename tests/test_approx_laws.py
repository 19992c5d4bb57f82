"""Approximate jobs checked against their laws: reported quantiles are data values
whose rank lies within 1% of n of the exact rank, and everything else follows
exactly from the reported values."""

from __future__ import annotations

import bisect
import os

from pyspark.sql import functions as F

from ridegrid.operators import clean
from ridegrid.plans import jobs
from ridegrid.plans.context import Tables


def _rank_ok(sorted_vals, value, q):
    n = len(sorted_vals)
    lo, hi = bisect.bisect_left(sorted_vals, value), bisect.bisect_right(sorted_vals, value) - 1
    target = q * n
    return lo <= hi and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1)


def test_approx_price_fences_law(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.approx_price_fences(spark, folder).collect()
    flights = clean.parse_flights(Tables(spark, folder).raw("flight_journeys")).where(F.col("price").isNotNull())
    prices = {}
    for r in flights.select("airline", "price").collect():
        prices.setdefault(r["airline"], []).append(r["price"])
    assert {r["airline"] for r in got} == set(prices)
    for r in got:
        vals = sorted(prices[r["airline"]])
        assert r["prices"] == len(vals)
        assert _rank_ok(vals, r["q1"], 0.25) and _rank_ok(vals, r["q3"], 0.75)
        iqr = r["q3"] - r["q1"]
        assert abs(r["lower_fence"] - (r["q1"] - 3 * iqr)) < 1e-9 and abs(r["upper_fence"] - (r["q3"] + 3 * iqr)) < 1e-9
        assert r["capped"] == sum(1 for v in vals if v < r["lower_fence"] or v > r["upper_fence"])


def test_approx_demand_bands_law(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.approx_demand_bands(spark, folder)
    t = Tables.of(spark, folder)
    train = sorted(r[0] for r in t.standin_predictions.where(F.col("split") == "train").select("actual").collect())
    first = got.first()
    low, high = first["low_threshold"], first["high_threshold"]
    assert _rank_ok(train, low, 0.33) and _rank_ok(train, high, 0.66)
    bad = got.where(
        (F.col("low_threshold") != low) | (F.col("high_threshold") != high)
        | (F.col("demand_category") != F.when(F.col("predicted") < low, "Low")
           .when(F.col("predicted") > high, "High").otherwise("Medium"))).count()
    assert bad == 0

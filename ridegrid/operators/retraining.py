"""Monthly retraining replayed: every month forecast by a model of earlier trips only.

The model is ridge regression. It needs of the trips no more than the sums of
products of their features, and sums of separate months add up. So one pass over the
trips gives the model of every month. A missing feature counts as 0 and has a
column of its own that says so, which stands in for a fill value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.operators.features import TARGET, join_null_safe

NUMBERS = ["capacity", "distance_km", "fare_per_passenger", "lag_1", "lag_7", "rolling_mean_7", "rolling_mean_14",
           "rolling_max_7", "rolling_min_7", "rolling_std_7", "route_hist_mean", "modetype_hist_mean",
           "route_month_mean", "route_modetype_mean", "is_holiday", "is_weekend"]
MODES = ["Bus", "Rail", "Air"]
PENALTY = 1e-3   # of a feature's mean square


def design(pdf: pd.DataFrame) -> np.ndarray:
    """Model columns of a batch of trips: numbers, what is missing, and all numbers again per mode."""
    X = pdf[NUMBERS].to_numpy(dtype=float)
    missing = np.isnan(X)
    X = np.where(missing, 0.0, X)
    mode = (pdf["transport_mode"].to_numpy()[:, None] == np.array(MODES)).astype(float)
    by_mode = (X[:, None, :] * mode[:, :, None]).reshape(len(X), -1)
    return np.hstack([np.ones((len(X), 1)), mode, missing, by_mode])


def monthly_products(trips: DataFrame) -> dict:
    """Per month of ``trips``: (number of trips, sums of products of model columns and demand)."""
    width = 1 + len(MODES) + len(NUMBERS) * (1 + len(MODES)) + 1

    def add_up(batches):
        sums: dict = {}
        for pdf in batches:
            rows = np.hstack([design(pdf), pdf[[TARGET]].to_numpy(dtype=float)])
            for month in pdf["month"].unique():
                part = rows[(pdf["month"] == month).to_numpy()]
                sums[month] = sums.get(month, 0) + part.T @ part
        for month, table in sums.items():
            yield pd.DataFrame({"month": month, "cell": np.arange(width * width), "total": table.ravel()})

    parts = trips.select("month", "transport_mode", TARGET, *NUMBERS).mapInPandas(add_up, "month date, cell int, total double")
    found = parts.groupBy("month", "cell").agg(F.sum("total").alias("total")).toPandas()
    return {month: g.sort_values("cell")["total"].to_numpy().reshape(width, width) for month, g in found.groupby("month")}


def solve(products: np.ndarray) -> np.ndarray:
    """Ridge coefficients from summed products; the first column counts the trips."""
    A, b = products[:-1, :-1], products[:-1, -1]
    scale = np.sqrt(np.maximum(np.diag(A), 1e-12))
    return np.linalg.solve(A / np.outer(scale, scale) + PENALTY * np.eye(len(A)), b / scale) / scale


def replay(features: DataFrame, last_train_date) -> tuple[DataFrame, list]:
    """Accuracy per month and mode after ``last_train_date``, and the models as (month, trained up to, coefficients)."""
    trips = features.withColumn("month", F.trunc("date", "month"))
    products = monthly_products(trips)
    months = [m for m in sorted(products) if m > last_train_date]
    before = {m: sum(p for k, p in products.items() if k < m) for m in months}
    models = {m: solve(before[m]) for m in months}
    counts = {m: int(before[m][0, 0]) for m in months}
    shared = features.sparkSession.sparkContext.broadcast(models)

    def predict(batches):
        for pdf in batches:
            X, out = design(pdf), np.zeros(len(pdf))
            for month in pdf["month"].unique():
                rows = (pdf["month"] == month).to_numpy()
                out[rows] = np.maximum(X[rows] @ shared.value[month], 0.0)
            yield pdf[["trip_id", "month", "transport_mode", "route", TARGET]].assign(predicted=out)

    recent = trips.where(F.col("month") > F.lit(last_train_date))
    predicted = recent.select("trip_id", "month", "transport_mode", "route", TARGET, *NUMBERS).mapInPandas(
        predict, f"trip_id string, month date, transport_mode string, route string, {TARGET} double, predicted double")
    # the plain forecast: what the same mode and route carried in all months before
    keys = ["transport_mode", "route"]
    monthly = trips.groupBy("month", *keys).agg(F.sum(TARGET).alias("riders"), F.count(F.lit(1)).alias("n"))
    later = F.explode(F.array(*[F.lit(m) for m in months])) if months else F.explode(F.array().cast("array<date>"))
    plain = monthly.select(F.col("month").alias("past"), *keys, "riders", "n", later.alias("month")).where(
        "past < month").groupBy("month", *keys).agg((F.sum("riders") / F.sum("n")).alias("usual"))
    overall = [(m, float(before[m][0, -1] / counts[m]), counts[m]) for m in months]
    overall = features.sparkSession.createDataFrame(overall, "month date, overall double, train_trips long")
    scored = join_null_safe(predicted, plain, ["month", *keys]).join(F.broadcast(overall), "month")
    off = F.col(TARGET) - F.col("predicted")
    accuracy = scored.groupBy("month", "transport_mode").agg(
        F.first("train_trips").alias("train_trips"), F.count(F.lit(1)).alias("trips"), F.avg(F.abs(off)).alias("MAE"),
        F.sqrt(F.avg(off * off)).alias("RMSE"),
        F.avg(F.abs(F.col(TARGET) - F.coalesce("usual", "overall"))).alias("baseline_MAE"))
    return accuracy, [(m, max(k for k in products if k < m), models[m].tolist()) for m in months]

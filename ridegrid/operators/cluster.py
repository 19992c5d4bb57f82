"""k-means clustering of route profiles and the choice of k.

Profiles are standardised (nulls 0, population z-score, constant columns 0)
with one aggregate pass. Each k is fitted from several seeded starts with
MLlib ``KMeans`` (fits run concurrently) and the lowest within-cluster sum of
squares wins. Cluster numbers are then renumbered by ascending mean
``avg_passengers`` so that labels are stable between runs.

The silhouette is Euclidean (MLlib's evaluator uses squared distances): a
seeded sample of at most ``sample_size`` rows is broadcast, and every sampled
row's mean distance to each cluster of the sample is computed per partition
with ``mapInPandas``; the sample bound keeps that work fixed as data grow.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.operators.mining import PROFILE_FEATURES, with_cluster_names
from ridegrid.session import ship_package

FINAL_STARTS = 20
CHOOSE_STARTS = 10
MAX_K = 8
SILHOUETTE_SAMPLE = 3000
SEED = 42
CHUNK_ROWS = 256


def standardise(df: DataFrame, cols: list[str] = PROFILE_FEATURES) -> DataFrame:
    """Add ``z_<col>`` columns: nulls 0, then (x - mean) / population std; a constant column gives 0."""
    filled = df.fillna(0, subset=cols)
    st = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]) \
        .first()
    z = {}
    for c in cols:
        s = st[f"s_{c}"]
        z[f"z_{c}"] = ((F.col(c) - F.lit(st[f"m_{c}"])) / F.lit(s)) if s else F.lit(0.0)
    return filled.withColumns(z)


def _vectors(df: DataFrame, cols: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=[f"z_{c}" for c in cols], outputCol="features").transform(df)


def best_kmeans(data: DataFrame, k: int, starts: int, seed: int = SEED, parallelism: int = 4):
    """The lowest-cost k-means model over ``starts`` seeded starts."""
    def fit(s):
        m = KMeans(k=k, seed=seed + s, maxIter=300, tol=1e-6, featuresCol="features").fit(data)
        return m.summary.trainingCost, s, m
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fits = list(pool.map(fit, range(starts)))
    return min(fits, key=lambda x: (x[0], x[1]))[2]


def _sample(df: DataFrame, keys: list[str], size: int, seed: int) -> DataFrame:
    """A seeded sample of at most ``size`` rows: the smallest hashes of the keys."""
    h = F.xxhash64(*[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys], F.lit(seed))
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(size).drop("_h")


def silhouette(labelled: DataFrame, keys: list[str], cols: list[str], label: str = "cluster",
               size: int = SILHOUETTE_SAMPLE, seed: int = SEED) -> float:
    """Mean Euclidean silhouette over a seeded sample of at most ``size`` rows."""
    zc = [f"z_{c}" for c in cols]
    sample = _sample(labelled.select(*keys, *zc, label), keys, size, seed)
    local = sample.select(*zc, label).toPandas()
    if local[label].nunique() < 2:
        return 0.0
    spark = labelled.sparkSession
    ship_package(spark)
    bx = spark.sparkContext.broadcast(local[zc].to_numpy(dtype=float))
    bl = spark.sparkContext.broadcast(local[label].to_numpy())

    def per_batch(batches):
        X, lab = bx.value, bl.value
        labels = np.unique(lab)
        for pdf in batches:
            P = pdf[zc].to_numpy(dtype=float)
            own = pdf[label].to_numpy()
            means = np.zeros((len(P), len(labels)))
            for start in range(0, len(P), CHUNK_ROWS):
                d = np.sqrt(((P[start:start + CHUNK_ROWS, None, :] - X[None, :, :]) ** 2).sum(axis=2))
                means[start:start + CHUNK_ROWS] = np.stack([d[:, lab == c].sum(axis=1) for c in labels], axis=1)
            counts = np.array([(lab == c).sum() for c in labels], dtype=float)
            idx = np.searchsorted(labels, own)
            n_own = counts[idx] - 1
            a = np.where(n_own > 0, means[np.arange(len(P)), idx] / np.maximum(n_own, 1), 0.0)
            other = means / counts
            other[np.arange(len(P)), idx] = np.inf
            b = other.min(axis=1)
            s = np.where(n_own > 0, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0.0)
            yield pd.DataFrame({"s": s})

    res = sample.select(*zc, label).mapInPandas(per_batch, "s double").agg(F.avg("s")).first()[0]
    return float(res or 0.0)


def choose_k(profiles: DataFrame, keys: list[str] = ("route", "transport_mode"), cols: list[str] = PROFILE_FEATURES,
             max_k: int = MAX_K, starts: int = CHOOSE_STARTS, sample_size: int = SILHOUETTE_SAMPLE) -> DataFrame:
    """Inertia (best of ``starts``) and silhouette for k = 2 .. min(max_k, n - 1); the
    first k with the highest silhouette is chosen."""
    keys = list(keys)
    data = _vectors(standardise(profiles, cols), cols).persist()
    n = data.count()
    rows = []
    for k in range(2, min(max_k, n - 1) + 1):
        m = best_kmeans(data, k, starts)
        labelled = m.transform(data).withColumnRenamed("prediction", "cluster")
        rows.append((k, float(m.summary.trainingCost), silhouette(labelled, keys, cols, size=sample_size)))
    data.unpersist()
    best = max(rows, key=lambda r: (r[2], -r[0])) if rows else None
    out = [(k, i, s, best is not None and k == best[0]) for k, i, s in rows]
    return profiles.sparkSession.createDataFrame(out, "k int, inertia double, silhouette double, chosen boolean")


def cluster_profiles(profiles: DataFrame, k: int | None = None, keys: list[str] = ("route", "transport_mode"),
                     cols: list[str] = PROFILE_FEATURES, starts: int = FINAL_STARTS) -> DataFrame:
    """Final clustering: k given or chosen by silhouette; clusters numbered 0..k-1
    by ascending mean avg_passengers and named by demand level."""
    if k is None:
        chosen = choose_k(profiles, keys, cols).where("chosen").first()
        k = chosen["k"] if chosen else 2
    data = _vectors(standardise(profiles, cols), cols).persist()
    m = best_kmeans(data, k, starts)
    labelled = m.transform(data).withColumnRenamed("prediction", "_raw")
    order = labelled.groupBy("_raw").agg(F.avg("avg_passengers").alias("_m"))
    order = order.withColumn("cluster", (F.row_number().over(Window.orderBy("_m", "_raw")) - 1).cast("int"))
    out = labelled.join(F.broadcast(order.select("_raw", "cluster")), "_raw")
    out = with_cluster_names(out.select(*keys, *cols, "cluster"))
    return out.select(*keys, *cols, "cluster", "cluster_name")

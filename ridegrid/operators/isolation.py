"""Isolation forest over trips (Liu, Ting and Zhou, ICDM 2008).

* Sampling: every tree needs ``sample_size`` rows. A seeded hash of the trip id
  keeps a bounded pre-sample of about ``2 x trees x sample_size`` rows in one
  pass, whatever the table size; each tree then takes the ``sample_size``
  pre-sampled rows with the smallest tree-seeded hash.
* Growing: ``groupBy(tree).applyInPandas`` grows each tree on its rows on an
  executor (random feature, random split between the node's min and max, up to
  height ceil(log2(sample_size))). Trees come back as flat node arrays.
* Scoring: the trees (a few hundred nodes each) are broadcast and every row's
  path length is computed in Arrow batches by ``mapInPandas``, one vectorised
  walk per tree. Score = -2^(-E[h] / c(sample_size)); lower is stranger.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.operators.mining import flag_anomalies
from ridegrid.session import materialize, ship_package

TREES = 200
SAMPLE_SIZE = 256
SEED = 42
FEATURES = ["passengers", "occupancy_rate", "distance_km", "fare_per_passenger"]
EULER = 0.5772156649015329
BLOCK_ROWS = 4096


def average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def standardise(df: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """``z_<col>``: nulls taken as 0, then population z-score; a constant column gives 0."""
    x = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols}
    st = df.agg(*[F.avg(x[c]).alias(f"m_{c}") for c in cols], *[F.stddev_pop(x[c]).alias(f"s_{c}") for c in cols]) \
        .first()
    return df.withColumns({f"z_{c}": ((x[c] - F.lit(st[f"m_{c}"])) / F.lit(st[f"s_{c}"]))
                           if st[f"s_{c}"] else F.lit(0.0) for c in cols})


def _grow(tree_id: int, X: np.ndarray, height_limit: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed * 1_000_003 + tree_id)
    feat, thr, left, right, size = [], [], [], [], []

    def node(idx: np.ndarray, depth: int) -> int:
        me = len(feat)
        feat.append(-1), thr.append(0.0), left.append(-1), right.append(-1), size.append(len(idx))
        if depth >= height_limit or len(idx) <= 1:
            return me
        sub = X[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        feat[me], thr[me] = f, t
        left[me] = node(idx[go_left], depth + 1)
        right[me] = node(idx[~go_left], depth + 1)
        return me

    node(np.arange(len(X)), 0)
    return pd.DataFrame({"tree": tree_id, "node": np.arange(len(feat)), "feature": feat, "threshold": thr,
                         "left": left, "right": right, "size": size})


def fit_forest(data: DataFrame, key: str = "trip_id", cols: list[str] = FEATURES, trees: int = TREES,
               sample_size: int = SAMPLE_SIZE, seed: int = SEED) -> pd.DataFrame:
    """Grow the forest on standardised ``z_<col>`` columns; returns the node table
    (trees x at most 2 x sample_size rows)."""
    zc = [f"z_{c}" for c in cols]
    ship_package(data.sparkSession)
    n = data.count()
    keep = min(1.0, 2.0 * trees * sample_size / max(n, 1))
    u = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)).cast("double") / float(1 << 52))
    pre = data.select(key, *zc).where(u < keep)
    per_tree = pre.select(key, *zc, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    per_tree = per_tree.withColumn("_h", F.xxhash64(F.col(key), F.col("tree"), F.lit(seed)))
    # The smallest hashes are wanted: about four times as many rows as a tree needs are sorted.
    share = 4.0 * sample_size / max(n * keep, 1.0)
    if share < 1:
        per_tree = per_tree.where(F.col("_h") < F.lit(int(share * 2**64) - 2**63))
    w = Window.partitionBy("tree").orderBy("_h", key)
    chosen = per_tree.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= sample_size)
    height = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        return _grow(int(pdf["tree"].iloc[0]), pdf[zc].to_numpy(dtype=float), height, seed)

    schema = "tree int, node int, feature int, threshold double, left int, right int, size long"
    return chosen.groupBy("tree").applyInPandas(grow, schema).toPandas()


def _pack(nodes: pd.DataFrame) -> list[tuple]:
    """Every tree as a complete one: features and thresholds level by level, and path lengths per last node.

    In its level, the children of place i are 2 i and 2 i + 1. Below a leaf every way leads to
    nodes that hold the leaf's own path length.
    """
    out = []
    for _, g in nodes.sort_values(["tree", "node"]).groupby("tree"):
        feature, threshold, left, right = (g[c].to_numpy() for c in ("feature", "threshold", "left", "right"))
        below = g["size"].map(average_path).to_numpy(dtype=float)
        at, depth = np.zeros(1, np.int64), np.zeros(1)  # the tree's node in each place of a level, and its depth
        features, thresholds = [], []
        while (feature[at] >= 0).any():
            inner = feature[at] >= 0
            features.append(np.where(inner, feature[at], 0))
            thresholds.append(threshold[at])
            at = np.stack([np.where(inner, left[at], at), np.where(inner, right[at], at)], axis=1).ravel()
            depth = np.repeat(depth + inner, 2)
        out.append((features, thresholds, depth + below[at]))
    return out


def _path_lengths(forest: list[tuple], X: np.ndarray) -> np.ndarray:
    """Sum of every row's path lengths; blocks of rows small enough for the processor's cache go through all trees."""
    total = np.zeros(len(X))
    for a in range(0, len(X), BLOCK_ROWS):
        block = np.ascontiguousarray(X[a:a + BLOCK_ROWS]).ravel()
        first = np.arange(0, len(block), X.shape[1])
        for features, thresholds, lengths in forest:
            place = np.zeros(len(first), np.int64)
            for feature, threshold in zip(features, thresholds):
                right = block.take(first + feature.take(place)) >= threshold.take(place)
                place += place
                place += right
            total[a:a + BLOCK_ROWS] += lengths.take(place)
    return total


def score(data: DataFrame, nodes: pd.DataFrame, cols: list[str] = FEATURES,
          sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Add ``anomaly_score`` = -2^(-mean path length / c(sample_size)) to every row."""
    zc = [f"z_{c}" for c in cols]
    packed = data.sparkSession.sparkContext.broadcast(_pack(nodes))
    c_norm = average_path(sample_size)

    def run(batches):
        forest = packed.value
        for pdf in batches:
            mean = _path_lengths(forest, pdf[zc].to_numpy(dtype=float)) / len(forest)
            out = pdf.drop(columns=zc)
            out["anomaly_score"] = -np.power(2.0, -mean / c_norm)
            yield out

    keep = [f for f in data.schema.fields if f.name not in zc]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep) + ", anomaly_score double"
    return data.mapInPandas(run, schema)


def detect_anomalies(mining: DataFrame, contamination: float = 0.05, trees: int = TREES,
                     sample_size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Score every trip and flag scores strictly below the ``contamination`` quantile."""
    z = standardise(mining.select("trip_id", "transport_mode", "route", "mode_type", *FEATURES))
    nodes = fit_forest(z, trees=trees, sample_size=sample_size, seed=seed)
    scored = materialize(score(z, nodes, sample_size=sample_size))
    return flag_anomalies(scored, contamination)

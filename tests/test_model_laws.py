"""Model jobs on the small tables, checked against the laws their results obey."""

from __future__ import annotations

import os

import numpy as np

from ridegrid.operators.mining import PROFILE_FEATURES
from ridegrid.plans import mining


def test_trip_anomalies_laws(spark, data_dir):
    rows = mining.detect_trip_anomalies(spark, os.path.join(data_dir, "sf0.001")).collect()
    flagged = [r["anomaly_score"] for r in rows if r["is_anomaly"]]
    others = [r["anomaly_score"] for r in rows if not r["is_anomaly"]]
    assert 0.03 * len(rows) <= len(flagged) <= 0.06 * len(rows)
    assert max(flagged) < min(others)
    assert all(-1.0 < r["anomaly_score"] < 0.0 for r in rows)


def test_route_clusters_laws(spark, data_dir):
    rows = mining.cluster_route_profiles(spark, os.path.join(data_dir, "sf0.001")).collect()
    X = np.array([[float(r[c]) for c in PROFILE_FEATURES] for r in rows])
    sd = X.std(axis=0)
    Z = np.where(sd > 0, (X - X.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)
    labels = np.array([r["cluster"] for r in rows])
    k = labels.max() + 1
    assert sorted(set(labels)) == list(range(k))
    means = [X[labels == c, 0].mean() for c in range(k)]
    assert means == sorted(means)
    centres = np.stack([Z[labels == c].mean(axis=0) for c in range(k)])
    d = ((Z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(Z)), labels] <= d.min(axis=1) + 1e-9)

"""The whole batch pipeline as one call, each step also runnable alone.

Steps run in order; a failing step is recorded and the later steps still run,
so one absent or broken feed does not stop the others. The result is a table
of step, status, seconds and error message.
"""

from __future__ import annotations

import time
import traceback

from pyspark.sql import DataFrame, SparkSession

from ridegrid.plans import jobs, mining, modelling, streams

STEPS = {
    "etl": [jobs.ingest_bus_trips, jobs.ingest_rail_services, jobs.ingest_flight_journeys],
    "load_dw": [jobs.refresh_warehouse, jobs.check_integrity],
    "features": [jobs.build_trip_features],
    "train": [modelling.train_demand_models],
    "tune": [modelling.tune_demand_models],
    "explain": [modelling.explain_demand_model],
    "predict": [modelling.score_batch_predictions, modelling.plan_fleet_requests],
    "mining": [mining.cluster_route_profiles, mining.detect_trip_anomalies],
    "stream": [streams.stream_bus_trips, streams.stream_daily_bus_demand],
}


def run_pipeline(spark: SparkSession, base: str, steps: list[str] | None = None) -> DataFrame:
    rows = []
    for step in steps or list(STEPS):
        for job in STEPS[step]:
            start = time.time()
            try:
                job(spark, base).count()
                rows.append((step, job.__name__, "ok", time.time() - start, None))
            except Exception as exc:
                rows.append((step, job.__name__, "failed", time.time() - start,
                             "".join(traceback.format_exception_only(type(exc), exc)).strip()))
    return spark.createDataFrame(rows, "step string, job string, status string, seconds double, error string")

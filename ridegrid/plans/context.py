"""Lazily built tables of one input folder.

A ``Tables`` object reads the raw feeds of a folder and builds each derived
table (cleaned feeds, unified trips, mining trips, warehouse, features) on
first use, so a job that needs several of them builds each only once. Absent
feeds are skipped, as the pipeline tolerates a missing source.
"""

from __future__ import annotations

import hashlib
import json
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.operators import clean, unify
from ridegrid.session import materialize, work_dir
from ridegrid.sources.feeds import feed_exists, listing, path_exists, read_named
from ridegrid.sources.stage import write_and_reload

_CACHE: dict[tuple[str, str], "Tables"] = {}


class Tables:
    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.fmt = fmt
        self.files: tuple = ()

    @classmethod
    def of(cls, spark: SparkSession, base: str) -> "Tables":
        """The shared ``Tables`` of a folder within this session, as long as its files stay the same."""
        key = (spark.sparkContext.applicationId, base.rstrip("/"))
        files = listing(spark, base)
        if key in _CACHE and _CACHE[key].files != files:
            _CACHE.pop(key).release()
        if key not in _CACHE:
            _CACHE[key] = cls(spark, base)
            _CACHE[key].files = files
        return _CACHE[key]

    @staticmethod
    def forget_all() -> None:
        """Drop every shared ``Tables`` (and their cached data) of this process."""
        for t in _CACHE.values():
            t.release()
        _CACHE.clear()

    def release(self) -> None:
        for name, value in list(self.__dict__.items()):
            if isinstance(value, DataFrame):
                value.unpersist()

    # ------------------------------------------------------------------ raw
    def raw(self, name: str) -> DataFrame | None:
        if not feed_exists(self.spark, self.base, name, self.fmt):
            return None
        return read_named(self.spark, self.base, name, self.fmt)

    @property
    def carriers(self) -> DataFrame:
        """The carrier list; an absent one is empty."""
        found = self.raw("carriers")
        return self.spark.createDataFrame([], "airline string, tier int, carrier_type string") if found is None else found

    # -------------------------------------------------------------- cleaned
    def _cleaned(self, name: str, steps: clean.Steps) -> DataFrame | None:
        """A cleaned feed (bus and air with the internal ``_row_key``), None if the feed is absent.

        Its parsed rows and their statistics are written below the shared folder when
        these input files are first met; later jobs only read the columns they need.
        """
        raw = self.raw(name)
        if raw is None:
            return None
        version = hashlib.sha1(repr(self.files or listing(self.spark, self.base)).encode()).hexdigest()[:12]
        path = work_dir(self.spark, "cleaned", version, name, key=self.base)
        if not path_exists(self.spark, f"{path}/statistics/_SUCCESS"):
            parsed = write_and_reload(self.spark, steps.parse(raw), f"{path}/parsed")
            found = json.dumps(steps.statistics(parsed))
            self.spark.createDataFrame([(found,)], "value string").write.mode("overwrite").text(f"{path}/statistics")
        stats = json.loads(self.spark.read.text(f"{path}/statistics").first()[0])
        return steps.finish(self.spark.read.parquet(f"{path}/parsed"), stats)

    @cached_property
    def bus(self) -> DataFrame | None:
        return self._cleaned("bus_trips", clean.Steps(
            lambda raw: clean.parse_bus(raw, keep_row_key=True), clean.bus_statistics, clean.finish_bus))

    @cached_property
    def rail(self) -> DataFrame | None:
        return self._cleaned("rail_services", clean.Steps(clean.parse_rail, clean.rail_statistics, clean.finish_rail))

    @cached_property
    def air(self) -> DataFrame | None:
        return self._cleaned("flight_journeys", clean.Steps(
            lambda raw: clean.with_tiers(clean.parse_flights(raw, keep_row_key=True), self.carriers),
            clean.flight_statistics, clean.finish_flights))

    @cached_property
    def requests(self) -> DataFrame | None:
        return self.raw("fleet_requests")

    # ------------------------------------------------------------- conformed
    @cached_property
    def trips(self) -> DataFrame:
        """The unified, dated trip table: a projection of the stored cleaned feeds."""
        return unify.unify_trips(self.bus, self.rail, self.air)

    @cached_property
    def mining(self) -> DataFrame:
        """The undated trip table for clustering and anomaly detection."""
        return unify.mining_trips(self.bus, self.rail, self.air)

    @cached_property
    def warehouse(self):
        from ridegrid.operators.warehouse import build_warehouse
        return build_warehouse(self.spark, self.bus, self.rail, self.air)

    # ------------------------------------------------------------- modelling
    @cached_property
    def features(self) -> DataFrame:
        """The feature table, written below the shared folder and read back."""
        from ridegrid.operators.features import trip_features
        path = work_dir(self.spark, "features", key=self.base)
        return write_and_reload(self.spark, trip_features(self.trips), path)

    @cached_property
    def request_features(self) -> DataFrame:
        """Mode, route and model features of every request; the history behind them is saved."""
        from ridegrid.operators import request_features as RF
        folder = work_dir(self.spark, "request_history", key=self.base)
        recent = write_and_reload(self.spark, RF.recent_demand(self.trips), f"{folder}/recent_demand")
        means = write_and_reload(self.spark, RF.history_means(self.trips), f"{folder}/history_means")
        return RF.request_features(self.requests, self.trips, recent, means)

    @cached_property
    def split(self) -> DataFrame:
        """trip_id, position and split of every unified trip (dates and ids
        decide the order, so the feature rows get the same assignment)."""
        from ridegrid.operators.features import chronological_split
        return materialize(chronological_split(self.trips.select("trip_id", "date")))

    @cached_property
    def split_label(self) -> Column:
        """The split of a trip, as an expression over ``date`` and ``trip_id``."""
        from ridegrid.operators.features import split_label
        return split_label(self.trips)

    @cached_property
    def standin_predictions(self) -> DataFrame:
        """Unified trips with the rule-based estimate as ``predicted`` and their split."""
        from ridegrid.operators.demand import trip_rule_demand
        return self.trips.select(
            "trip_id", self.split_label.alias("split"), "date", "route", "mode_type", "transport_mode",
            F.col("passengers").alias("actual"), trip_rule_demand().alias("predicted"), "capacity", "fare_per_passenger")

    @cached_property
    def profiles(self) -> DataFrame:
        from ridegrid.operators.mining import route_profile
        return materialize(route_profile(self.mining))

    @cached_property
    def standin_flags(self) -> DataFrame:
        from ridegrid.operators.mining import flag_anomalies, zscore_scores
        return flag_anomalies(zscore_scores(self.mining))

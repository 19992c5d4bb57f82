"""Cleaners for the bus, rail and flight feeds.

Every cleaner deduplicates whole raw rows first, then parses text into typed
columns with native expressions, fills gaps with exact medians and fences
outliers with quartiles. A cleaner has three steps, so that a feed is shuffled
and written only once however large it is:

* ``parse_*``: rows without repeats, with typed and tidied columns;
* ``*_statistics``: the medians and quartiles of those rows, a few numbers;
* ``finish_*``: a projection that applies the statistics as literals.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions import calendar as cal
from ridegrid.functions import parsing as P
from ridegrid.functions.stats import clip_keep_null, fill_with, global_quantiles
from ridegrid.functions.text import normalize_header, strip_ws, title_case, to_number
from ridegrid.session import materialize


def row_key(cols: list[str]) -> F.Column:
    """A 128-bit content key (hex) of a raw row, used to name trips stably."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.substring(F.sha2(F.concat_ws("\u0001", *parts), 256), 1, 32)


BUS_NUMERIC = ["capacity", "passengers", "occupancy_rate", "distance_km",
               "fare_per_passenger", "revenue", "fuel_consumed_liters"]
BUS_TITLE = ["route", "bus_type", "depot", "month", "day_of_week"]
BUS_COLUMNS = ["bus_id", "route", "bus_type", "depot", "date", *BUS_NUMERIC,
               "month", "day_of_week", "received_at"]

OUTLIER_IQR_FACTOR = 3.0


@dataclass
class Cleaned:
    """A cleaned table and the counts of what the cleaning changed."""

    table: DataFrame
    report: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Steps:
    """How a feed is cleaned: parsed rows are kept, their statistics finish them."""

    parse: Callable[[DataFrame], DataFrame]
    statistics: Callable[[DataFrame], dict]
    finish: Callable[[DataFrame, dict], DataFrame]


def _normalize_headers(df: DataFrame, dash_to_underscore: bool = False) -> DataFrame:
    return df.toDF(*[normalize_header(c, dash_to_underscore) for c in df.columns])


# --------------------------------------------------------------------------- bus

def parse_bus(raw: DataFrame, keep_row_key: bool = False) -> DataFrame:
    """Bus rows without repeats, parsed and title-cased; gaps and bad dates are null."""
    df = _normalize_headers(raw, dash_to_underscore=True)
    deduped = df.dropDuplicates()
    if keep_row_key:
        deduped = deduped.withColumn("_row_key", row_key(df.columns))
    return deduped.withColumns({
        "date": cal.parse_iso_date("date"),
        **{c: to_number(c) for c in BUS_NUMERIC},
        **{c: title_case(c) for c in BUS_TITLE},
    }).select(*BUS_COLUMNS, *(["_row_key"] if keep_row_key else []))


def _filled_bus(parsed: DataFrame, medians: dict) -> DataFrame:
    """Dated rows with their gaps filled."""
    return parsed.where(F.col("date").isNotNull()).withColumns({c: fill_with(c, medians[c]) for c in BUS_NUMERIC})


def _floored(c: str) -> F.Column:
    return F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c))


def bus_statistics(parsed: DataFrame) -> dict:
    """Medians of the measures over dated rows, and the highest number of passengers to keep."""
    med = global_quantiles(parsed.where(F.col("date").isNotNull()), {c: [0.5] for c in BUS_NUMERIC})
    medians = {c: med[(c, 0.5)] for c in BUS_NUMERIC}
    floored = _filled_bus(parsed, medians).withColumn("passengers", _floored("passengers"))
    q = global_quantiles(floored, {"passengers": [0.25, 0.75]})
    q1, q3 = q[("passengers", 0.25)], q[("passengers", 0.75)]
    return {"medians": medians, "fence": None if q1 is None else q3 + OUTLIER_IQR_FACTOR * (q3 - q1)}


def finish_bus(parsed: DataFrame, stats: dict) -> DataFrame:
    """Dated rows with gaps filled and passengers between 0 and the fence."""
    return _filled_bus(parsed, stats["medians"]).withColumn(
        "passengers", clip_keep_null(_floored("passengers"), hi=stats["fence"]))


def clean_bus(raw: DataFrame, with_report: bool = False, keep_row_key: bool = False) -> Cleaned:
    """Clean raw bus trip logs.

    Order: drop whole-row repeats; drop rows whose date is null or not a valid
    ``yyyy-MM-dd`` date; parse the seven measures and fill each null with the
    column's exact median over the kept rows; floor passengers at 0 and cap
    them at Q3 + 3 IQR; title-case the names. ``keep_row_key`` adds
    ``_row_key``, a content hash of the raw row, to name trips stably.
    """
    parsed = materialize(parse_bus(raw, keep_row_key))
    found = bus_statistics(parsed)
    fence = found["fence"]
    out = finish_bus(parsed, found)

    report = {}
    if with_report:
        ok = F.col("date").isNotNull()
        stats = parsed.agg(
            F.count(F.lit(1)).alias("deduped_rows"),
            F.count_if(ok).alias("kept_rows"),
            *[F.count_if(ok & F.col(c).isNull()).alias(f"null_{c}") for c in BUS_NUMERIC],
        ).first()
        extra = _filled_bus(parsed, found["medians"]).agg(
            F.count_if(F.col("passengers") < 0).alias("floored"),
            F.count_if(F.greatest(F.col("passengers"), F.lit(0.0)) > F.lit(fence)).alias("capped"),
        ).first() if fence is not None else {"floored": 0, "capped": 0}
        report = {
            "raw_rows": raw.count(),
            "repeats_removed": None,
            "rows_dropped_bad_date": stats["deduped_rows"] - stats["kept_rows"],
            "rows_kept": stats["kept_rows"],
            "filled": {c: stats[f"null_{c}"] for c in BUS_NUMERIC},
            "medians": found["medians"],
            "floored": extra["floored"],
            "capped": extra["capped"],
            "passenger_fence": fence,
        }
        report["repeats_removed"] = report["raw_rows"] - stats["deduped_rows"]
    return Cleaned(out, report)


# -------------------------------------------------------------------------- rail

RAIL_CLASS_FLAGS = ["1A", "2A", "3A", "SL", "GN"]
RAIL_COLUMNS = [
    "train_no", "train_name", "source_station", "destination_station", "distance", "classes",
    "passengers", "duration_minutes", "num_intermediate_stops",
    *[f"has_{k}" for k in RAIL_CLASS_FLAGS], "num_classes",
    *[f"runs_{d}" for d in P.WEEKDAYS], "runs_weekday", "runs_weekend", "runs_daily",
    "train_type",
]


def parse_rail(raw: DataFrame) -> DataFrame:
    """Timetable rows without repeats, with parsed and derived columns; gaps in numbers are null."""
    tokens = P.class_tokens("classes")
    dep, arr = P.loose_clock_minutes("departure_time"), P.loose_clock_minutes("arrival_time")
    df = _normalize_headers(raw).dropDuplicates().withColumn("classes", F.coalesce(F.col("classes"), F.lit("GN")))
    return df.withColumns({
        "passengers": to_number("passengers"),
        "distance": to_number("distance"),
        "train_name": title_case("train_name"),
        "source_station": title_case("source_station"),
        "destination_station": title_case("destination_station"),
        "duration_minutes": P.journey_minutes(dep, arr),
        "num_intermediate_stops": P.pipe_count("intermediate_stops"),
        **{f"has_{k}": F.array_contains(tokens, k).cast("int") for k in RAIL_CLASS_FLAGS},
        "num_classes": F.size(tokens).cast("int"),
        **P.running_day_flags("days_of_week"),
    }).withColumn("train_type", P.train_type(F.col("train_name"))).select(*RAIL_COLUMNS)


def rail_statistics(parsed: DataFrame) -> dict:
    """Medians of passengers and distance."""
    med = global_quantiles(parsed, {"passengers": [0.5], "distance": [0.5]})
    return {c: med[(c, 0.5)] for c in ("passengers", "distance")}


def _whole_riders(median: float | None) -> F.Column:
    """Passengers with gaps filled, floored at 0 and truncated."""
    p = fill_with("passengers", median)
    return F.when(p < 0, F.lit(0.0)).otherwise(p).cast("int")


def finish_rail(parsed: DataFrame, stats: dict) -> DataFrame:
    return parsed.withColumns({"passengers": _whole_riders(stats["passengers"]),
                               "distance": fill_with("distance", stats["distance"])})


def clean_rail(raw: DataFrame, with_report: bool = False) -> Cleaned:
    """Clean the rail timetable and derive its timetable features.

    Whole-row repeats are dropped; null classes mean general class (``GN``);
    passengers and distance are filled with their exact medians, passengers
    floored at 0 and truncated; journey minutes, stop counts, class flags,
    running-day flags and the train type are parsed from the text fields.
    """
    df = materialize(parse_rail(raw))
    found = rail_statistics(df)
    report = {}
    if with_report:
        st = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in ("passengers", "distance")]).first()
        report = {"rows": st["rows"], "filled": {c: st[c] for c in ("passengers", "distance")}, "medians": found}
    return Cleaned(finish_rail(df, found), report)


# ----------------------------------------------------------------------- flights

FLIGHT_COLUMNS = [
    "airline", "date_of_journey", "source", "destination", "route", "dep_minutes",
    "arrival_minutes", "duration_minutes", "num_stops", "additional_info", "price",
    "passengers", "airline_tier", "route_pair", "year", "month", "day", "day_of_week",
    "quarter", "is_weekend",
]
DEFAULT_AIRLINE_TIER = 2


FLIGHT_PARSED = [c for c in FLIGHT_COLUMNS if c not in (
    "route_pair", "year", "month", "day", "day_of_week", "quarter", "is_weekend")]


def parse_flights(raw: DataFrame, keep_row_key: bool = False) -> DataFrame:
    """Flight rows deduplicated and parsed, before any median fill or price cap."""
    df = _normalize_headers(raw).drop("index").dropDuplicates()
    if keep_row_key:
        df = df.withColumn("_row_key", row_key(df.columns))
    d = cal.parse_iso_date("date_of_journey")
    return df.withColumns({
        "date_of_journey": d,
        "dep_minutes": P.strict_clock_minutes("dep_time"),
        "arrival_minutes": P.strict_clock_minutes("arrival_time"),
        "duration_minutes": P.duration_minutes("duration"),
        "num_stops": P.stop_count("total_stops"),
        "price": to_number("price"),
        "passengers": to_number("passengers"),
        "airline": title_case("airline"),
        "source": title_case("source"),
        "destination": title_case("destination"),
        "additional_info": title_case("additional_info"),
    })


def with_tiers(parsed: DataFrame, carriers: DataFrame) -> DataFrame:
    """Parsed flights with the tier of their airline; one that is not listed has the default tier."""
    tiers = carriers.select(title_case("airline").alias("_carrier"),
                            F.col("tier").cast("int").alias("_tier")).dropDuplicates(["_carrier"])
    return (parsed.join(F.broadcast(tiers), F.col("airline") == F.col("_carrier"), "left")
            .withColumn("airline_tier", F.coalesce(F.col("_tier"), F.lit(DEFAULT_AIRLINE_TIER)))
            .select(*FLIGHT_PARSED, *[c for c in ("_row_key",) if c in parsed.columns]))


def flight_statistics(parsed: DataFrame) -> dict:
    """Median duration and passengers, and the price fences."""
    qs = global_quantiles(parsed, {"duration_minutes": [0.5], "price": [0.25, 0.75], "passengers": [0.5]})
    q1, q3 = qs[("price", 0.25)], qs[("price", 0.75)]
    reach = None if q1 is None else OUTLIER_IQR_FACTOR * (q3 - q1)
    return {"duration_minutes": qs[("duration_minutes", 0.5)], "passengers": qs[("passengers", 0.5)],
            "price_fences": [None, None] if q1 is None else [q1 - reach, q3 + reach]}


def finish_flights(parsed: DataFrame, stats: dict) -> DataFrame:
    d = F.col("date_of_journey")
    return parsed.withColumns({
        "duration_minutes": fill_with("duration_minutes", stats["duration_minutes"]),
        "price": clip_keep_null(F.col("price"), *stats["price_fences"]),
        "passengers": _whole_riders(stats["passengers"]),
        "route_pair": F.concat("source", F.lit("-"), "destination"),
        "year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d),
        "day_of_week": cal.weekday_mon0(d), "quarter": F.quarter(d),
        "is_weekend": cal.is_weekend(d),
    }).select(*FLIGHT_COLUMNS, *[c for c in ("_row_key",) if c in parsed.columns])


def clean_flights(raw: DataFrame, carriers: DataFrame, with_report: bool = False,
                  keep_row_key: bool = False) -> Cleaned:
    """Clean flight journeys.

    Duration gaps take the median duration; price is fenced at
    [Q1 - 3 IQR, Q3 + 3 IQR] (null stays null); passengers are median-filled,
    floored and truncated. The airline tier comes from the carrier list
    (a fixed ten-row table, broadcast), default 2.
    """
    df = materialize(with_tiers(parse_flights(raw, keep_row_key), carriers))
    found = flight_statistics(df)
    report = {}
    if with_report:
        st = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in ("duration_minutes", "passengers")]).first()
        report = {"rows": st["rows"], "filled": {c: st[c] for c in ("duration_minutes", "passengers")},
                  "price_fences": tuple(found["price_fences"])}
    return Cleaned(finish_flights(df, found), report)


__all__ = ["Cleaned", "clean_bus", "clean_rail", "clean_flights", "parse_flights", "strip_ws"]

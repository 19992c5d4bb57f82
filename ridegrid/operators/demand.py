"""Demand rules, demand bands, request normalisation and fleet sizing.

All of it is column arithmetic over trips or requests, plus a few global
percentiles that are fetched once as scalars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions import calendar as cal
from ridegrid.functions.stats import global_quantiles
from ridegrid.functions.text import nan_to_null, strip_ws

# Share of seats a model-free estimate expects to fill, by mode.
LOAD_FACTORS = {"Bus": 0.70, "Rail": 0.75, "Air": 0.82}
PEAK_BOOST = 12.0
FARE_DIVISOR = 150.0

# Free-text transport modes and the mode they mean.
MODE_ALIASES = {
    "Bus": ("bus", "buses", "coach"),
    "Rail": ("train", "rail", "railway", "railways"),
    "Air": ("flight", "flights", "air", "airline", "aviation", "domestic flights"),
}
VEHICLE_LABELS = {"Bus": "Buses", "Rail": "Trains / Coaches", "Air": "Aircrafts"}
DEFAULT_VEHICLE_CAPACITY = 50
LOW_PERCENTILE, HIGH_PERCENTILE = 0.33, 0.66
DEFAULT_THRESHOLDS = (30.0, 50.0)


def _mode_value(mode: Column, values: dict) -> Column:
    expr = F.lit(None)
    for m, v in values.items():
        expr = F.when(mode == m, F.lit(v)).otherwise(expr)
    return expr


def is_peak_day(date: Column, holiday_flag: Column | None = None) -> Column:
    """1 on Saturdays, Sundays and listed holidays (or when the flag says so)."""
    peak = (cal.weekday_mon0(date) >= 5) | (cal.is_holiday(date) == 1)
    if holiday_flag is not None:
        peak = peak | (holiday_flag == 1)
    return peak.cast("int")


def rule_demand(mode: Column, capacity: Column, fare: Column, peak: Column) -> Column:
    """capacity x load factor of the mode + 12 on peak days - fare / 150 (null inputs give null)."""
    return (capacity * _mode_value(mode, LOAD_FACTORS) + F.when(peak == 1, F.lit(PEAK_BOOST)).otherwise(0.0)
            - fare / FARE_DIVISOR)


def trip_rule_demand() -> Column:
    """Model-free demand estimate of a unified trip."""
    return rule_demand(F.col("transport_mode"), F.col("capacity"), F.col("fare_per_passenger"), is_peak_day(F.col("date")))


def rule_based_demand(trips: DataFrame) -> DataFrame:
    """Model-free demand estimate of every unified trip."""
    return trips.select("trip_id", "transport_mode", trip_rule_demand().alias("demand"))


def normalize_mode(requests: DataFrame) -> DataFrame:
    """Map free-text modes to Bus/Rail/Air and codes 0/1/2; anything else is null."""
    t = F.lower(strip_ws(F.col("transport_mode")))
    mode = F.lit(None).cast("string")
    for m, words in MODE_ALIASES.items():
        mode = F.when(t.isin(*words), F.lit(m)).otherwise(mode)
    return requests.withColumn("mode", mode).withColumn(
        "mode_code", _mode_value(F.col("mode"), cal.MODE_CODES).cast("int"))


def request_rule_demand(requests: DataFrame) -> DataFrame:
    """Rule-based demand of normalised requests (``mode`` column present)."""
    return requests.withColumn("rule_demand", rule_demand(
        F.col("mode"), F.col("capacity").cast("double"), nan_to_null("fare_per_passenger"),
        is_peak_day(F.col("date"), F.col("is_holiday"))))


# ---------------------------------------------------------------- bands

def band_thresholds(train: DataFrame, col: str = "passengers", approx: bool = False,
                    accuracy: int = 10_000) -> tuple[float, float]:
    """33rd and 66th percentiles of ``col`` over training rows; (30, 50) when empty.

    ``approx`` uses ``percentile_approx`` (rank error at most n / accuracy),
    which needs bounded memory however many distinct values there are.
    """
    if approx:
        row = train.agg(F.percentile_approx(col, [LOW_PERCENTILE, HIGH_PERCENTILE], accuracy).alias("q")).first()
        q = row["q"]
        if not q:
            return DEFAULT_THRESHOLDS
        return float(q[0]), float(q[1])
    q = global_quantiles(train, {col: [LOW_PERCENTILE, HIGH_PERCENTILE]})
    if q[(col, LOW_PERCENTILE)] is None:
        return DEFAULT_THRESHOLDS
    return float(q[(col, LOW_PERCENTILE)]), float(q[(col, HIGH_PERCENTILE)])


def band(value: Column, low: float, high: float) -> Column:
    """Low below ``low``, High above ``high``, otherwise Medium (equal is Medium)."""
    return F.when(value < low, "Low").when(value > high, "High").when(value.isNotNull(), "Medium")


def demand_bands(predictions: DataFrame, low: float, high: float, col: str = "predicted") -> DataFrame:
    return predictions.withColumns({
        "low_threshold": F.lit(low), "high_threshold": F.lit(high),
        "demand_category": band(F.col(col), low, high)})


# ----------------------------------------------------------- fleet sizing

def vehicle_capacity(c: Column, default: int = DEFAULT_VEHICLE_CAPACITY) -> Column:
    return F.when(c > 0, c).otherwise(F.lit(default))


def vehicles_needed(demand: Column, per_vehicle: Column, min_vehicles: int) -> Column:
    """max(min_vehicles, ceil(demand / per_vehicle)); null demand gives null."""
    v = F.ceil(demand / per_vehicle).cast("int")
    return F.when(demand.isNotNull(), F.greatest(F.lit(min_vehicles), v))


def fleet_plan(requests: DataFrame, min_vehicles: int = 1) -> DataFrame:
    """Vehicles, expected occupancy, revenue and a vehicle label per request
    whose mode normalises; the demand is the rule-based stand-in, at least 1."""
    r = request_rule_demand(normalize_mode(requests).where(F.col("mode").isNotNull()))
    demand = F.greatest(F.lit(1.0), F.bround(F.col("rule_demand"), 0))
    demand = F.when(F.col("rule_demand").isNotNull(), demand)
    cap = F.greatest(F.lit(1.0), F.coalesce(F.col("capacity").cast("double"), F.lit(1.0)))
    fare = nan_to_null("fare_per_passenger")
    r = r.withColumn("demand", demand)
    return r.select(
        "request_id", "mode", "demand",
        vehicles_needed(F.col("demand"), vehicle_capacity(F.col("vehicle_capacity")), min_vehicles).alias("vehicles"),
        F.when(F.col("demand").isNotNull(), F.least(F.lit(100.0), F.bround(100.0 * F.col("demand") / cap, 1)))
        .alias("occupancy_pct"),
        F.bround(F.col("demand") * fare, 2).alias("revenue"),
        _mode_value(F.col("mode"), VEHICLE_LABELS).cast("string").alias("vehicle_label"))


SURGE_HIGH, SURGE_LOW = 80.0, 25.0
SURGE_UP, SURGE_DOWN = 1.35, 0.85


def surge_multiplier(predictions: DataFrame, col: str = "predicted") -> DataFrame:
    """1.35 above 80 predicted riders, 0.85 below 25, else 1 (null is 1)."""
    p = F.col(col)
    return predictions.withColumn("multiplier", F.when(p > SURGE_HIGH, SURGE_UP).when(p < SURGE_LOW, SURGE_DOWN)
                                  .otherwise(1.0))


# Fixed-weight heuristic drivers of a request's demand: (name, expression builder).
DRIVER_NAMES = ["Route Baseline", "Vehicle Capacity", "7-Day Trend (Rolling Mean)", "Fare Level",
                "Weekend / Holiday Factor", "Route Distance"]


def rule_based_drivers(requests: DataFrame) -> DataFrame:
    """Six signed heuristic drivers per request (not a model explanation).

    ``requests`` carries ``route_median`` and ``recent_mean`` of its route.
    """
    peak = is_peak_day(F.col("date"), F.col("is_holiday"))
    impacts = [
        0.4 * F.col("route_median"),
        0.25 * F.col("capacity").cast("double"),
        0.3 * (F.col("recent_mean") - F.col("route_median")),
        -nan_to_null("fare_per_passenger") / 100.0,
        F.when(peak == 1, F.lit(8.5)).otherwise(F.lit(-3.2)),
        0.02 * nan_to_null("distance_km"),
    ]
    pairs = F.array(*[F.struct(F.lit(n).alias("driver"), F.bround(v, 1).alias("impact"))
                      for n, v in zip(DRIVER_NAMES, impacts)])
    out = requests.select("request_id", F.inline(pairs))
    return out.withColumn("direction", F.when(F.col("impact") >= 0, "positive").otherwise("negative"))

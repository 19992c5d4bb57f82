"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes one job's result from the raw tables registered as
views under their own names (``bus_trips``, ``fleet_requests``). They restate
the cleaning rules independently of the Spark code, so tests can compare the
two on the same input.
"""

from __future__ import annotations

_WS = r"[\s\p{Z}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    s = _strip(x)
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split({s}, ''), "
            f"lambda c, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split({s}, '')[i - 1], '\\p{{L}}') "
            f"THEN upper(c) ELSE lower(c) END), '') END")


def _num(x: str) -> str:
    v = f"TRY_CAST({_strip(x)} AS DOUBLE)"
    return f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"


def _date(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_STRPTIME({s}, '%Y-%m-%d')::DATE END"


def _row_key(cols: list[str]) -> str:
    """The 128-bit hex content key of a raw row, as the trip ids use it."""
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), chr(0))" for c in cols)
    return f"substr(sha256(concat_ws(chr(1), {parts})), 1, 32)"


_BUS_RAW = ["bus_id", "route", "bus_type", "depot", "date", "capacity", "passengers", "occupancy_rate", "distance_km",
            "fare_per_passenger", "revenue", "fuel_consumed_liters", "month", "day_of_week", "received_at"]
_BUS_CLEAN = ["bus_id", "route", "bus_type", "depot", "date", "capacity", "passengers", "occupancy_rate",
              "distance_km", "fare_per_passenger", "revenue", "fuel_consumed_liters", "month", "day_of_week",
              "received_at"]

_MEASURES = ["capacity", "passengers", "occupancy_rate", "distance_km", "fare_per_passenger", "revenue",
             "fuel_consumed_liters"]

# The cleaned bus table: repeats dropped, bad dates dropped, medians filled,
# passengers floored at 0 and capped at Q3 + 3 IQR, names title-cased.
CLEAN_BUS_CTE = f"""
raw_bus AS (SELECT DISTINCT * FROM bus_trips),
parsed_bus AS (
  SELECT bus_id, route, bus_type, depot, {_date('date')} AS date,
         {', '.join(f"{_num(m)} AS {m}" for m in _MEASURES)},
         month, day_of_week, received_at, {_row_key(_BUS_RAW)} AS row_key
  FROM raw_bus),
kept_bus AS (SELECT * FROM parsed_bus WHERE date IS NOT NULL),
bus_medians AS (SELECT {', '.join(f"median({m}) AS {m}" for m in _MEASURES)} FROM kept_bus),
filled_bus AS (
  SELECT k.bus_id, k.route, k.bus_type, k.depot, k.date,
         {', '.join(f"coalesce(k.{m}, (SELECT {m} FROM bus_medians)) AS {m}" for m in _MEASURES if m != 'passengers')},
         CASE WHEN coalesce(k.passengers, (SELECT passengers FROM bus_medians)) < 0 THEN 0.0
              ELSE coalesce(k.passengers, (SELECT passengers FROM bus_medians)) END AS passengers,
         k.month, k.day_of_week, k.received_at, k.row_key
  FROM kept_bus k),
bus_fence AS (SELECT quantile_cont(passengers, 0.75)
                     + 3 * (quantile_cont(passengers, 0.75) - quantile_cont(passengers, 0.25)) AS hi FROM filled_bus),
clean_bus AS (
  SELECT bus_id, {_title('route')} AS route, {_title('bus_type')} AS bus_type, {_title('depot')} AS depot, date,
         capacity, CASE WHEN passengers > (SELECT hi FROM bus_fence) THEN (SELECT hi FROM bus_fence)
                        ELSE passengers END AS passengers,
         occupancy_rate, distance_km, fare_per_passenger, revenue, fuel_consumed_liters,
         {_title('month')} AS month, {_title('day_of_week')} AS day_of_week, received_at, row_key
  FROM filled_bus)
"""

_WITH = "WITH " + CLEAN_BUS_CTE.strip() + "\n"

CLEANED_BUS_TRIPS_SQL = _WITH + f"SELECT {', '.join(_BUS_CLEAN)} FROM clean_bus"

DAILY_BUS_ROLLUP_SQL = _WITH + """
SELECT date AS full_date, year(date) AS year, month(date) AS month, strftime(date, '%B') AS month_name,
       strftime(date, '%A') AS day_name, sum(passengers) AS total_passengers, sum(revenue) AS total_revenue,
       count(*)::BIGINT AS total_trips
FROM clean_bus GROUP BY ALL"""

MONTHLY_BUS_ROLLUP_SQL = _WITH + """
SELECT year(date) AS year, month(date) AS month, strftime(date, '%B') AS month_name,
       sum(passengers) AS total_passengers, avg(passengers) AS avg_passengers_per_trip,
       sum(revenue) AS total_revenue, count(*)::BIGINT AS total_trips, avg(occupancy_rate) AS avg_occupancy_rate
FROM clean_bus GROUP BY ALL"""

QUARTERLY_BUS_ROLLUP_SQL = _WITH + """
SELECT year(date) AS year, quarter(date) AS quarter, sum(passengers) AS total_passengers,
       sum(revenue) AS total_revenue, count(*)::BIGINT AS total_trips
FROM clean_bus GROUP BY ALL"""

YEARLY_BUS_ROLLUP_SQL = _WITH + """
SELECT year(date) AS year, sum(passengers) AS total_passengers, sum(revenue) AS total_revenue,
       count(*)::BIGINT AS total_trips, avg(occupancy_rate) AS avg_occupancy, sum(distance_km) AS total_km_operated
FROM clean_bus GROUP BY ALL"""

BUS_YEAR_2024_SQL = _WITH + """
SELECT year(date) AS year, sum(passengers) AS total_passengers, count(*)::BIGINT AS trips
FROM clean_bus WHERE year(date) = 2024 GROUP BY ALL"""

BUS_MONTHS_OF_2024_SQL = _WITH + """
SELECT year(date) AS year, month(date) AS month, strftime(date, '%B') AS month_name,
       sum(passengers) AS total_passengers, count(*)::BIGINT AS trips
FROM clean_bus WHERE year(date) = 2024 GROUP BY ALL"""

BUS_DAYS_OF_NOVEMBER_2024_SQL = _WITH + """
SELECT year(date) AS year, strftime(date, '%B') AS month_name, day(date) AS day_of_month,
       strftime(date, '%A') AS day_name, sum(passengers) AS total_passengers
FROM clean_bus WHERE year(date) = 2024 AND month(date) = 11 GROUP BY ALL"""

BUS_TRIPS_OF_2024_11_01_SQL = _WITH + """
SELECT date AS full_date, route AS route_name, passengers AS passenger_count, capacity, occupancy_rate
FROM clean_bus WHERE date = DATE '2024-11-01'"""

BUS_ROUTE_SLICE_SQL = _WITH + """
SELECT route AS route_name, count(*)::BIGINT AS trip_count, sum(passengers) AS total_passengers,
       avg(occupancy_rate) AS avg_occupancy_pct, sum(revenue) AS total_revenue, avg(distance_km) AS avg_distance_km
FROM clean_bus GROUP BY ALL"""

AUGUST_WEEKDAY_ROUTE_DICE_SQL = _WITH + """
SELECT route AS route_name, strftime(date, '%A') AS day_name, avg(passengers) AS avg_passengers,
       sum(passengers) AS total_passengers, avg(occupancy_rate) AS avg_occupancy, count(*)::BIGINT AS trip_count
FROM clean_bus WHERE month(date) = 8 AND isodow(date) <= 5 GROUP BY ALL"""

WEEKEND_REVENUE_TOP20_SQL = _WITH + """
SELECT route AS route_name, strftime(date, '%A') AS day_name, sum(revenue) AS total_revenue,
       sum(passengers) AS total_passengers, avg(occupancy_rate) AS avg_occupancy
FROM clean_bus WHERE isodow(date) >= 6 GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, route_name ASC NULLS LAST, day_name LIMIT 20"""

BUS_KPIS_SQL = _WITH + """
SELECT count(DISTINCT route)::BIGINT AS total_routes, count(*)::BIGINT AS total_trips,
       sum(passengers) AS total_passengers, avg(passengers) AS avg_demand_per_trip, max(passengers) AS peak_demand,
       min(passengers) AS min_demand, sum(revenue) AS total_revenue, avg(occupancy_rate) AS avg_occupancy_pct
FROM clean_bus"""

BUS_TRIP_KPIS_SQL = _WITH + """
SELECT count(DISTINCT route)::BIGINT AS routes, count(*)::BIGINT AS trips, sum(passengers) AS total_passengers,
       avg(passengers) AS mean_passengers, max(passengers) AS max_passengers, min(passengers) AS min_passengers,
       sum(revenue) AS total_revenue, avg(revenue) AS mean_revenue_per_trip, avg(occupancy_rate) AS mean_occupancy
FROM clean_bus"""

BUS_WEEKDAY_PATTERN_SQL = _WITH + """
SELECT (isodow(date) - 1)::INT AS day_of_week, strftime(date, '%A') AS day_name, avg(passengers) AS avg_passengers,
       sum(passengers) AS total_passengers, count(*)::BIGINT AS trip_count
FROM clean_bus GROUP BY ALL"""

# Listed holidays as month * 100 + day.
_HOLIDAY_KEYS = "(101, 126, 414, 501, 815, 1002, 1024, 1101, 1225)"

BUS_HOLIDAY_EFFECT_SQL = _WITH + f"""
SELECT h AS is_holiday, CASE WHEN h = 1 THEN 'Holiday' ELSE 'Normal Day' END AS day_type,
       avg(passengers) AS avg_passengers, count(*)::BIGINT AS trip_count
FROM (SELECT *, CASE WHEN month(date) * 100 + day(date) IN {_HOLIDAY_KEYS} THEN 1 ELSE 0 END AS h FROM clean_bus)
GROUP BY ALL"""

AC_BUS_ROUTE_DEMAND_SQL = _WITH + """
SELECT route, avg(passengers) AS mean_passengers, count(*)::BIGINT AS trips
FROM clean_bus WHERE contains(lower(bus_type), 'ac') GROUP BY ALL"""

BUS_MONTHLY_MEAN_SQL = _WITH + """
, m AS (SELECT last_day(date) AS month_end, avg(passengers) AS mean_passengers, count(*) AS trips
        FROM clean_bus GROUP BY ALL),
axis AS (SELECT last_day(d::DATE) AS month_end
         FROM generate_series((SELECT date_trunc('month', min(month_end)) FROM m),
                              (SELECT date_trunc('month', max(month_end)) FROM m), INTERVAL 1 MONTH) t(d))
SELECT a.month_end, m.mean_passengers, coalesce(m.trips, 0)::BIGINT AS trips
FROM axis a LEFT JOIN m USING (month_end)"""

MODE_ALIAS_SQL = f"""
SELECT request_id, transport_mode,
       CASE WHEN lower({_strip('transport_mode')}) IN ('bus', 'buses', 'coach') THEN 'Bus'
            WHEN lower({_strip('transport_mode')}) IN ('train', 'rail', 'railway', 'railways') THEN 'Rail'
            WHEN lower({_strip('transport_mode')}) IN ('flight', 'flights', 'air', 'airline', 'aviation',
                                                       'domestic flights') THEN 'Air' END AS mode,
       CASE WHEN lower({_strip('transport_mode')}) IN ('bus', 'buses', 'coach') THEN 0
            WHEN lower({_strip('transport_mode')}) IN ('train', 'rail', 'railway', 'railways') THEN 1
            WHEN lower({_strip('transport_mode')}) IN ('flight', 'flights', 'air', 'airline', 'aviation',
                                                       'domestic flights') THEN 2 END::INT AS mode_code
FROM fleet_requests"""

# Streamed bus trips: distinct raw rows with a valid date and numeric riders
# and seats, names title-cased, riders floored at 0, no fills or caps.
STREAMED_BUS_TRIPS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM bus_trips),
p AS (SELECT bus_id, {_title('route')} AS route, {_title('bus_type')} AS bus_type, {_title('depot')} AS depot,
             {_date('date')} AS date, {_num('capacity')} AS capacity, {_num('passengers')} AS passengers,
             {_num('fare_per_passenger')} AS fare_per_passenger, {_num('distance_km')} AS distance_km,
             {_num('revenue')} AS revenue, received_at FROM d)
SELECT bus_id, route, bus_type, depot, date, capacity,
       CASE WHEN passengers < 0 THEN 0.0 ELSE passengers END AS passengers,
       fare_per_passenger, distance_km, revenue, received_at
FROM p WHERE date IS NOT NULL AND passengers IS NOT NULL AND capacity IS NOT NULL"""

# Bus facts by quarter of arrival. A member's number follows the quarter in which it first arrives, then its name.
GROWING_BUS_FACTS_SQL = f"""
WITH t AS (SELECT *, date_trunc('quarter', received_at)::DATE AS batch FROM ({STREAMED_BUS_TRIPS_SQL}) s),
r AS (SELECT route, row_number() OVER (ORDER BY min(batch), route) AS k FROM t WHERE route IS NOT NULL GROUP BY route),
l AS (SELECT depot, row_number() OVER (ORDER BY min(batch), depot) AS k FROM t WHERE depot IS NOT NULL GROUP BY depot),
m AS (SELECT bus_type, depot, row_number() OVER (ORDER BY min(batch), bus_type NULLS FIRST, depot NULLS FIRST) AS k
      FROM t GROUP BY bus_type, depot)
SELECT t.batch, strftime(t.date, '%Y%m%d')::INT AS date_key, coalesce(r.k, -1)::INT AS route_key,
       m.k::INT AS mode_key, coalesce(l.k, -1)::INT AS location_key, t.passengers AS passenger_count, t.capacity,
       t.fare_per_passenger, t.distance_km, t.revenue
FROM t LEFT JOIN r ON t.route = r.route LEFT JOIN l ON t.depot = l.depot
JOIN m ON t.bus_type IS NOT DISTINCT FROM m.bus_type AND t.depot IS NOT DISTINCT FROM m.depot"""

# Daily route totals of rows that arrived before 00:00 of date + 31 days.
STREAMED_DAILY_DEMAND_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM bus_trips),
p AS (SELECT {_title('route')} AS route, {_date('date')} AS date, {_num('passengers')} AS passengers, received_at
      FROM d)
SELECT date, route, sum(CASE WHEN passengers < 0 THEN 0.0 ELSE passengers END) AS total_passengers,
       count(*)::BIGINT AS trips
FROM p WHERE date IS NOT NULL AND passengers IS NOT NULL AND received_at < (date + INTERVAL 31 DAY)
GROUP BY ALL"""


def _int_ok(t: str) -> str:
    return f"regexp_full_match({t}, '[+-]?\\d+')"


def _duration(x: str) -> str:
    s = f"lower({_strip(f'coalesce({x}, {chr(39)}none{chr(39)})')})"
    hours = _strip(f"split_part({s}, 'h', 1)")
    mins = _strip(f"replace(split_part({s}, 'h', 2), 'min', '')")
    only = _strip(f"replace({s}, 'min', '')")
    return (f"CASE WHEN contains({s}, 'h') THEN CASE WHEN {_int_ok(hours)} AND ({mins} = '' OR {_int_ok(mins)}) "
            f"THEN TRY_CAST({hours} AS BIGINT) * 60 + coalesce(TRY_CAST(NULLIF({mins}, '') AS BIGINT), 0) END "
            f"WHEN contains({s}, 'min') THEN CASE WHEN {_int_ok(only)} THEN TRY_CAST({only} AS BIGINT) END "
            f"ELSE 0 END::DOUBLE")


def _stops(x: str) -> str:
    s = f"lower({_strip(f'coalesce({x}, {chr(39)}none{chr(39)})')})"
    first = f"regexp_split_to_array({s}, '\\s+')[1]"
    return (f"CASE WHEN contains({s}, 'non') THEN 0 "
            f"ELSE coalesce(CASE WHEN {_int_ok(first)} THEN TRY_CAST({first} AS INT) END, 0) END")


def _strict_clock(x: str) -> str:
    h = f"TRY_CAST(split_part({x}, ':', 1) AS INT)"
    m = f"TRY_CAST(split_part({x}, ':', 2) AS INT)"
    return f"CASE WHEN regexp_full_match({x}, '\\d{{1,2}}:\\d{{2}}') AND {h} < 24 AND {m} < 60 THEN {h} * 60 + {m} END"


def _loose_clock(x: str) -> str:
    h, m = _strip(f"split_part({_strip(x)}, ':', 1)"), _strip(f"split_part({_strip(x)}, ':', 2)")
    return (f"CASE WHEN {_int_ok(h)} AND {_int_ok(m)} THEN (TRY_CAST({h} AS BIGINT) * 60 "
            f"+ TRY_CAST({m} AS BIGINT))::INT END")


# The cleaned flight table: repeats (ignoring the export row number) dropped,
# text parsed, duration gaps median-filled, price fenced at 3 IQR, riders
# median-filled, floored and truncated, carrier tier looked up (default 2).
CLEAN_FLIGHTS_CTE = f"""
raw_f AS (SELECT DISTINCT airline, date_of_journey, "Source" AS source, destination, route, dep_time,
                 "Arrival_time" AS arrival_time, "Duration" AS duration, "Total_stops" AS total_stops,
                 "Additional_info" AS additional_info, "Price" AS price, passengers FROM flight_journeys),
parsed_f AS (
  SELECT {_title('airline')} AS airline, {_date('date_of_journey')} AS date_of_journey,
         {_title('source')} AS source, {_title('destination')} AS destination, route,
         {_strict_clock('dep_time')} AS dep_minutes, {_strict_clock('arrival_time')} AS arrival_minutes,
         {_duration('duration')} AS duration_minutes, {_stops('total_stops')} AS num_stops,
         {_title('additional_info')} AS additional_info, {_num('price')} AS price, {_num('passengers')} AS passengers,
         {_row_key(["airline", "date_of_journey", "source", "destination", "route", "dep_time", "arrival_time",
                    "duration", "total_stops", "additional_info", "price", "passengers"])} AS row_key
  FROM raw_f),
f_stats AS (SELECT median(duration_minutes) AS dur, quantile_cont(price, 0.25) AS q1,
                   quantile_cont(price, 0.75) AS q3, median(passengers) AS pax FROM parsed_f),
f_fence AS (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM f_stats),
tiers AS (SELECT {_title('airline')} AS carrier, min(tier) AS tier FROM carriers GROUP BY 1),
clean_flights AS (
  SELECT p.airline, p.date_of_journey, p.source, p.destination, p.route, p.dep_minutes, p.arrival_minutes,
         coalesce(p.duration_minutes, (SELECT dur FROM f_stats)) AS duration_minutes, p.num_stops,
         p.additional_info,
         CASE WHEN p.price < (SELECT lo FROM f_fence) THEN (SELECT lo FROM f_fence)
              WHEN p.price > (SELECT hi FROM f_fence) THEN (SELECT hi FROM f_fence) ELSE p.price END AS price,
         trunc(greatest(coalesce(p.passengers, (SELECT pax FROM f_stats)), 0))::INT AS passengers,
         coalesce(t.tier, 2)::INT AS airline_tier, p.source || '-' || p.destination AS route_pair,
         year(p.date_of_journey) AS year, month(p.date_of_journey) AS month, day(p.date_of_journey) AS day,
         (isodow(p.date_of_journey) - 1)::INT AS day_of_week, quarter(p.date_of_journey) AS quarter,
         CASE WHEN p.date_of_journey IS NULL THEN NULL WHEN isodow(p.date_of_journey) >= 6 THEN 1 ELSE 0 END
           AS is_weekend, p.row_key
  FROM parsed_f p LEFT JOIN tiers t ON t.carrier = p.airline)
"""

_WITH_F = "WITH " + CLEAN_FLIGHTS_CTE.strip() + "\n"

CLEANED_FLIGHTS_SQL = _WITH_F + "SELECT * EXCLUDE (row_key) FROM clean_flights"

AIRLINE_PRICE_SLICE_SQL = _WITH_F + """
SELECT airline, count(*)::BIGINT AS flight_count, avg(price) AS avg_price_inr, min(price) AS min_price_inr,
       max(price) AS max_price_inr, avg(duration_minutes) AS avg_duration_min, avg(num_stops) AS avg_stops
FROM clean_flights GROUP BY ALL"""

DEAREST_FLIGHT_ROUTES_TOP20_SQL = _WITH_F + """
SELECT route_pair AS route_name, count(*)::BIGINT AS flight_count, avg(price) AS avg_price,
       min(price) AS cheapest_price, max(price) AS most_expensive, avg(num_stops) AS avg_stops,
       avg(duration_minutes) AS avg_duration_min
FROM clean_flights GROUP BY ALL ORDER BY avg_price DESC NULLS LAST, route_name ASC NULLS LAST LIMIT 20"""

_CLASSES = "list_transform(string_split(coalesce(classes, 'GN'), ','), lambda t: " + _strip("t") + ")"
_DAYS = "lower(coalesce(days_of_week, ''))"
_TRAIN_NAME = "upper(coalesce(train_name_t, ''))"

# The cleaned rail timetable with its derived timetable features.
CLEANED_RAIL_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM rail_services),
p AS (SELECT *, {_num('passengers')} AS pax, {_num('distance')} AS km FROM d),
s AS (SELECT median(pax) AS pax_med, median(km) AS km_med FROM p),
c AS (
  SELECT train_no, {_title('train_name')} AS train_name_t, {_title('source_station')} AS source_station,
         {_title('destination_station')} AS destination_station, coalesce(km, (SELECT km_med FROM s)) AS distance,
         coalesce(classes, 'GN') AS classes_t,
         trunc(greatest(coalesce(pax, (SELECT pax_med FROM s)), 0))::INT AS passengers,
         {_loose_clock('departure_time')} AS dep, {_loose_clock('arrival_time')} AS arr,
         CASE WHEN intermediate_stops IS NULL OR {_strip('intermediate_stops')} = '' THEN 0
              ELSE length(intermediate_stops) - length(replace(intermediate_stops, '|', '')) END::INT
           AS num_intermediate_stops,
         {_CLASSES} AS toks, {_DAYS} AS days
  FROM p)
SELECT train_no, train_name_t AS train_name, source_station, destination_station, distance, classes_t AS classes,
       passengers, CASE WHEN arr - dep < 0 THEN arr - dep + 1440 ELSE arr - dep END::INT AS duration_minutes,
       num_intermediate_stops,
       list_contains(toks, '1A')::INT AS has_1A, list_contains(toks, '2A')::INT AS has_2A,
       list_contains(toks, '3A')::INT AS has_3A, list_contains(toks, 'SL')::INT AS has_SL,
       list_contains(toks, 'GN')::INT AS has_GN, len(toks)::INT AS num_classes,
       contains(days, 'mon')::INT AS runs_mon, contains(days, 'tue')::INT AS runs_tue,
       contains(days, 'wed')::INT AS runs_wed, contains(days, 'thu')::INT AS runs_thu,
       contains(days, 'fri')::INT AS runs_fri, contains(days, 'sat')::INT AS runs_sat,
       contains(days, 'sun')::INT AS runs_sun,
       (contains(days, 'mon') OR contains(days, 'tue') OR contains(days, 'wed') OR contains(days, 'thu')
        OR contains(days, 'fri'))::INT AS runs_weekday,
       (contains(days, 'sat') OR contains(days, 'sun'))::INT AS runs_weekend,
       (contains(days, 'mon') AND contains(days, 'tue') AND contains(days, 'wed') AND contains(days, 'thu')
        AND contains(days, 'fri') AND contains(days, 'sat') AND contains(days, 'sun'))::INT AS runs_daily,
       CASE WHEN contains({_TRAIN_NAME}, 'RAJDHANI') THEN 'Rajdhani'
            WHEN contains({_TRAIN_NAME}, 'SHATABDI') THEN 'Shatabdi'
            WHEN contains({_TRAIN_NAME}, 'DURONTO') THEN 'Duronto'
            WHEN contains({_TRAIN_NAME}, 'GARIB RATH') THEN 'Garib_Rath'
            WHEN contains({_TRAIN_NAME}, 'SUPERFAST') OR contains({_TRAIN_NAME}, 'SF ') THEN 'Superfast'
            WHEN contains({_TRAIN_NAME}, 'INTERCITY') THEN 'Intercity'
            WHEN contains({_TRAIN_NAME}, 'PASSENGER') OR contains({_TRAIN_NAME}, 'MEMU')
              OR contains({_TRAIN_NAME}, 'DMU') OR contains({_TRAIN_NAME}, 'EMU')
              OR contains({_TRAIN_NAME}, 'PASS') THEN 'Local'
            ELSE 'Express' END AS train_type
FROM c"""


# The conformed trips of all modes (without trip ids): cleaned bus, rail with
# a service date from the md5 of its number and distance-based proxies, and
# flights with duration- and tier-based proxies.
CONFORMED_TRIPS_CTE = (CLEAN_BUS_CTE.strip() + ",\n" + CLEAN_FLIGHTS_CTE.strip() + ",\n"
                       + "clean_rail AS (SELECT * FROM (" + CLEANED_RAIL_SQL + ")),\n" + """
conformed AS (
  SELECT 'bus-' || row_key AS trip_id, 'Bus' AS transport_mode, date, route, bus_type AS mode_type, depot AS operator, capacity, distance_km,
         fare_per_passenger, passengers, occupancy_rate, revenue, fuel_consumed_liters AS fuel_liters,
         NULL::INT AS num_classes, NULL::INT AS num_stops, NULL::DOUBLE AS duration_minutes
  FROM clean_bus
  UNION ALL
  SELECT 'rail-' || train_no, 'Rail', DATE '2019-01-01' + CAST(('0x' || substr(md5(train_no), 1, 8))::BIGINT % 2192 AS INT),
         source_station || '-' || destination_station, train_type, substr(train_name, 1, 20),
         CASE WHEN coalesce(distance, 500) > 1000 THEN 800.0 WHEN coalesce(distance, 500) > 400 THEN 500.0
              ELSE 200.0 END,
         coalesce(distance, 500), greatest(coalesce(distance, 500) * 0.5, 30.0), passengers::DOUBLE,
         NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, num_classes, NULL::INT, duration_minutes::DOUBLE
  FROM clean_rail
  UNION ALL
  SELECT 'air-' || row_key, 'Air', date_of_journey, route_pair, airline, airline,
         CASE airline_tier WHEN 1 THEN 250.0 WHEN 2 THEN 160.0 WHEN 3 THEN 72.0 END,
         coalesce(duration_minutes, 60) * 8.5, coalesce(price, 5000), passengers::DOUBLE,
         NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::INT, num_stops, duration_minutes
  FROM clean_flights),
unified0 AS (SELECT * FROM conformed WHERE date IS NOT NULL AND passengers IS NOT NULL),
unified AS (
  SELECT trip_id, transport_mode, date, route, mode_type, operator,
         coalesce(capacity, (SELECT median(capacity) FROM unified0)) AS capacity,
         coalesce(distance_km, (SELECT median(distance_km) FROM unified0)) AS distance_km,
         coalesce(fare_per_passenger, (SELECT median(fare_per_passenger) FROM unified0)) AS fare_per_passenger,
         passengers
  FROM unified0),
mining AS (
  SELECT trip_id, transport_mode, route, mode_type, passengers, capacity,
         CASE WHEN transport_mode = 'Bus' THEN occupancy_rate
              WHEN capacity IS NULL OR capacity = 0 THEN NULL
              ELSE least(100.0, 100.0 * passengers / capacity) END AS occupancy_rate,
         distance_km, fare_per_passenger, revenue, fuel_liters, num_classes, num_stops, duration_minutes
  FROM conformed WHERE passengers IS NOT NULL),
route_profile AS (
  SELECT route, transport_mode, coalesce(avg(passengers), 0) AS avg_passengers,
         coalesce(max(passengers), 0) AS max_passengers, coalesce(min(passengers), 0) AS min_passengers,
         coalesce(stddev_samp(passengers), 0) AS std_passengers, count(*)::BIGINT AS trip_count,
         coalesce(avg(occupancy_rate), 0) AS avg_occupancy, coalesce(avg(distance_km), 0) AS avg_distance_km,
         coalesce(avg(fare_per_passenger), 0) AS avg_fare
  FROM mining GROUP BY ALL),
banded AS (
  SELECT *, CASE WHEN avg_distance_km < 200 THEN 0 WHEN avg_distance_km < 500 THEN 1
                 WHEN avg_distance_km < 1000 THEN 2 ELSE 3 END AS cluster
  FROM route_profile),
cluster_names AS (
  SELECT cluster, mean_demand, demand_rank,
         CASE WHEN k = 1 THEN 'Single Cluster' WHEN demand_rank = 1 THEN 'Low Demand'
              WHEN demand_rank = k THEN 'High Demand' WHEN demand_rank = 2 THEN 'Medium Demand'
              ELSE 'Peak-Dependent' END AS cluster_name
  FROM (SELECT cluster, mean_demand, row_number() OVER (ORDER BY mean_demand NULLS FIRST, cluster)::INT AS demand_rank,
               count(*) OVER () AS k
        FROM (SELECT cluster, avg(avg_passengers) AS mean_demand FROM banded GROUP BY cluster))),
scored AS (
  SELECT *, CASE WHEN (SELECT stddev_pop(passengers) FROM mining) = 0 THEN 0.0
                 ELSE -abs(passengers - (SELECT avg(passengers) FROM mining))
                      / (SELECT stddev_pop(passengers) FROM mining) END AS anomaly_score
  FROM mining),
flagged AS (
  SELECT *, anomaly_score < (SELECT quantile_cont(anomaly_score, 0.05) FROM scored) AS is_anomaly FROM scored)
""")

_WITH_T = "WITH " + CONFORMED_TRIPS_CTE.strip() + "\n"

ROUTE_DEMAND_BY_DAY_TYPE_SQL = _WITH_T + """
SELECT transport_mode, route, count(*)::BIGINT AS trips, avg(passengers) AS mean_passengers,
       avg(CASE WHEN isodow(date) <= 5 THEN passengers END) AS weekday_mean,
       avg(CASE WHEN isodow(date) >= 6 THEN passengers END) AS weekend_mean
FROM unified GROUP BY ALL"""

DEMAND_BOX_STATS_SQL = _WITH_T + """
, q AS (SELECT transport_mode, quantile_cont(passengers, 0.25) AS q1, quantile_cont(passengers, 0.5) AS median,
               quantile_cont(passengers, 0.75) AS q3 FROM unified GROUP BY ALL)
SELECT u.transport_mode, q.q1, q.median, q.q3,
       min(CASE WHEN u.passengers >= q.q1 - 1.5 * (q.q3 - q.q1) THEN u.passengers END) AS lower_whisker,
       max(CASE WHEN u.passengers <= q.q3 + 1.5 * (q.q3 - q.q1) THEN u.passengers END) AS upper_whisker,
       count(*) FILTER (WHERE u.passengers < q.q1 - 1.5 * (q.q3 - q.q1)
                          OR u.passengers > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM unified u JOIN q USING (transport_mode) GROUP BY u.transport_mode, q.q1, q.median, q.q3"""

DEMAND_HISTOGRAM_SQL = _WITH_T + """
, b AS (SELECT min(passengers) AS lo, max(passengers) AS hi FROM unified),
w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS start,
             CASE WHEN hi = lo THEN 1.0 / 30 ELSE (hi - lo) / 30 END AS width, lo, hi FROM b),
c AS (SELECT CASE WHEN w.hi = w.lo THEN 1
                  ELSE least(CAST(floor((u.passengers - w.lo) / w.width) AS INT) + 1, 30) END AS bin,
             count(*) AS n
      FROM unified u, w GROUP BY 1)
SELECT r.bin::INT AS bin, w.start + (r.bin - 1) * w.width AS lower, w.start + r.bin * w.width AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM (SELECT range AS bin FROM range(1, 31)) r, w LEFT JOIN c ON c.bin = r.bin"""

ROUTE_PROFILE_SQL = _WITH_T + "SELECT * FROM route_profile"

DISTANCE_BAND_CLUSTER_NAMES_SQL = _WITH_T + "SELECT * FROM cluster_names"

DISTANCE_BAND_CLUSTER_SUMMARY_SQL = _WITH_T + """
SELECT b.cluster, b.transport_mode, n.cluster_name, count(*)::BIGINT AS routes, avg(b.avg_passengers) AS mean_demand,
       avg(b.avg_fare) AS mean_fare, avg(b.avg_occupancy) AS mean_occupancy
FROM banded b JOIN cluster_names n USING (cluster) GROUP BY ALL"""

DISTANCE_BAND_MODE_PIVOT_SQL = _WITH_T + """
SELECT n.cluster_name,
       coalesce(avg(b.avg_passengers) FILTER (WHERE b.transport_mode = 'Bus'), 0) AS Bus,
       coalesce(avg(b.avg_passengers) FILTER (WHERE b.transport_mode = 'Rail'), 0) AS Rail,
       coalesce(avg(b.avg_passengers) FILTER (WHERE b.transport_mode = 'Air'), 0) AS Air
FROM banded b JOIN cluster_names n USING (cluster) GROUP BY n.cluster_name"""

ZSCORE_ANOMALY_RATES_SQL = _WITH_T + """
SELECT transport_mode, count(*)::BIGINT AS trips, count(*) FILTER (WHERE is_anomaly)::BIGINT AS anomalies,
       100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_pct
FROM flagged GROUP BY ALL
UNION ALL
SELECT 'All', count(*)::BIGINT, count(*) FILTER (WHERE is_anomaly)::BIGINT,
       100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) FROM flagged"""

TOP_ANOMALOUS_ROUTES_SQL = _WITH_T + """
, g AS (SELECT transport_mode, route, count(*)::BIGINT AS anomalies FROM flagged WHERE is_anomaly GROUP BY ALL)
SELECT 'all' AS scope, transport_mode, route, anomalies, rank FROM (
  SELECT *, row_number() OVER (ORDER BY anomalies DESC, transport_mode ASC NULLS LAST,
                                        route ASC NULLS LAST)::INT AS rank FROM g) WHERE rank <= 15
UNION ALL
SELECT 'mode', transport_mode, route, anomalies, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY transport_mode ORDER BY anomalies DESC, transport_mode ASC NULLS LAST,
                                        route ASC NULLS LAST)::INT AS rank FROM g) WHERE rank <= 10"""

MODE_SUMMARY_SQL = _WITH_T + """
SELECT 'Bus' AS mode_name, count(*)::BIGINT AS record_count, sum(passengers) AS total_passengers,
       sum(revenue) AS total_revenue, NULL::DOUBLE AS avg_price FROM clean_bus
UNION ALL
SELECT 'Flight', count(*)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, avg(price) FROM clean_flights
UNION ALL
SELECT 'Railway', count(*)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM clean_rail"""

_CORR_COLS = ["capacity", "passengers", "occupancy_rate", "distance_km", "fare_per_passenger", "revenue",
              "fuel_consumed_liters"]

BUS_MEASURE_CORRELATIONS_SQL = _WITH + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN count({a} + {b}) >= 2 AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 "
    f"AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 THEN corr({a}, {b}) END AS r FROM clean_bus"
    for a in _CORR_COLS for b in _CORR_COLS)

ROUTE_CATALOG_SQL = _WITH_T + """
SELECT transport_mode, route, avg_passengers, avg_fare, avg_occupancy, trip_count, cluster_name FROM (
  SELECT b.transport_mode, b.route, round_even(b.avg_passengers, 1) AS avg_passengers,
         round_even(b.avg_fare, 1) AS avg_fare, round_even(b.avg_occupancy, 1) AS avg_occupancy, b.trip_count,
         n.cluster_name, row_number() OVER (PARTITION BY b.transport_mode ORDER BY b.route) AS r
  FROM banded b JOIN cluster_names n USING (cluster) WHERE b.route IS NOT NULL)
WHERE r <= 100"""

MONTHLY_ACTUAL_AND_RULE_DEMAND_SQL = _WITH_T + f"""
, p AS (
  SELECT date_trunc('month', date) AS m, transport_mode, passengers,
         capacity * CASE transport_mode WHEN 'Bus' THEN 0.70 WHEN 'Rail' THEN 0.75 ELSE 0.82 END
         + CASE WHEN isodow(date) >= 6 OR month(date) * 100 + day(date) IN {_HOLIDAY_KEYS} THEN 12.0 ELSE 0.0 END
         - fare_per_passenger / 150.0 AS predicted
  FROM unified),
a AS (SELECT m, transport_mode, avg(passengers) AS mean_actual, avg(predicted) AS mean_predicted,
             count(*) AS trips FROM p GROUP BY ALL),
axis AS (SELECT d AS m FROM generate_series((SELECT min(m) FROM p), (SELECT max(m) FROM p), INTERVAL 1 MONTH) t(d)),
grid AS (SELECT axis.m, modes.transport_mode FROM axis, (VALUES ('Bus'), ('Rail'), ('Air')) modes(transport_mode))
SELECT strftime(grid.m, '%Y-%m') AS month, grid.transport_mode, a.mean_actual, a.mean_predicted,
       coalesce(a.trips, 0)::BIGINT AS trips
FROM grid LEFT JOIN a ON a.m = grid.m AND a.transport_mode = grid.transport_mode"""

_ROUTE_NAMES = """
route_names AS (
  SELECT DISTINCT route_name FROM (
    SELECT route AS route_name FROM clean_bus UNION ALL SELECT route_pair FROM clean_flights
    UNION ALL SELECT source_station || '-' || destination_station FROM clean_rail) WHERE route_name IS NOT NULL)"""

ROUTE_DIMENSION_SQL = _WITH_T + "," + _ROUTE_NAMES + """
SELECT row_number() OVER (ORDER BY route_name)::INT AS route_key, route_name,
       CASE WHEN strpos(route_name, '-') > 0 THEN substr(route_name, 1, strpos(route_name, '-') - 1)
            ELSE route_name END AS source_city,
       CASE WHEN strpos(route_name, '-') > 0 THEN substr(route_name, strpos(route_name, '-') + 1) END
         AS destination_city
FROM route_names"""

LOCATION_DIMENSION_SQL = _WITH_T + """
, l AS (SELECT DISTINCT location_name, location_type FROM (
    SELECT depot AS location_name, 'Depot' AS location_type FROM clean_bus
    UNION ALL SELECT source, 'Airport' FROM clean_flights UNION ALL SELECT destination, 'Airport' FROM clean_flights
    UNION ALL SELECT source_station, 'Station' FROM clean_rail
    UNION ALL SELECT destination_station, 'Station' FROM clean_rail) WHERE location_name IS NOT NULL)
SELECT row_number() OVER (ORDER BY location_type, location_name)::INT AS location_key, location_name, location_type,
       location_name AS city, CASE WHEN location_type = 'Depot' THEN 'Home State' END AS state
FROM l"""

MODE_DIMENSION_SQL = _WITH_T + """
, m AS (SELECT DISTINCT mode_name, sub_type, operator FROM (
    SELECT 'Railway' AS mode_name, 'Express' AS sub_type, 'National Railways' AS operator
    UNION ALL SELECT 'Bus', bus_type, depot FROM clean_bus
    UNION ALL SELECT 'Flight', 'Economy', airline FROM clean_flights))
SELECT row_number() OVER (ORDER BY mode_name NULLS FIRST, sub_type NULLS FIRST, operator NULLS FIRST)::INT
         AS mode_key, mode_name, sub_type, operator
FROM m"""

REQUEST_FLEET_PLAN_SQL = f"""
WITH r AS (
  SELECT request_id, capacity, vehicle_capacity, date, is_holiday,
         CASE WHEN isnan(fare_per_passenger) THEN NULL ELSE fare_per_passenger END AS fare,
         CASE WHEN lower({_strip('transport_mode')}) IN ('bus', 'buses', 'coach') THEN 'Bus'
              WHEN lower({_strip('transport_mode')}) IN ('train', 'rail', 'railway', 'railways') THEN 'Rail'
              WHEN lower({_strip('transport_mode')}) IN ('flight', 'flights', 'air', 'airline', 'aviation',
                                                         'domestic flights') THEN 'Air' END AS mode
  FROM fleet_requests),
d AS (
  SELECT *, capacity * CASE mode WHEN 'Bus' THEN 0.70 WHEN 'Rail' THEN 0.75 ELSE 0.82 END
            + CASE WHEN isodow(date) >= 6 OR month(date) * 100 + day(date) IN {_HOLIDAY_KEYS} OR is_holiday = 1
                   THEN 12.0 ELSE 0.0 END - fare / 150.0 AS rule
  FROM r WHERE mode IS NOT NULL),
e AS (SELECT *, CASE WHEN rule IS NOT NULL THEN greatest(1.0, round_even(rule, 0)) END AS demand FROM d)
SELECT request_id, mode, demand,
       CASE WHEN demand IS NOT NULL THEN greatest(1, ceil(demand / CASE WHEN vehicle_capacity > 0
            THEN vehicle_capacity ELSE 50 END)::INT) END AS vehicles,
       CASE WHEN demand IS NOT NULL THEN least(100.0, round_even(100.0 * demand
            / greatest(1.0, coalesce(capacity, 1)::DOUBLE), 1)) END AS occupancy_pct,
       round_even(demand * fare, 2) AS revenue,
       CASE mode WHEN 'Bus' THEN 'Buses' WHEN 'Rail' THEN 'Trains / Coaches' ELSE 'Aircrafts' END AS vehicle_label
FROM e"""

_PROFILE_COLS = [("trip_id", "STRING"), ("transport_mode", "STRING"), ("date", "DATE"), ("route", "STRING"),
                 ("mode_type", "STRING"), ("operator", "STRING"), ("capacity", "DOUBLE"), ("distance_km", "DOUBLE"),
                 ("fare_per_passenger", "DOUBLE"), ("passengers", "DOUBLE")]


def _profile_row(col: str, typ: str) -> str:
    nulls = "count(*)::BIGINT" if col == "trip_id" else f"count(*) FILTER (WHERE {col} IS NULL)::BIGINT"
    if typ != "DOUBLE":
        return (f"SELECT '{col}' AS column_name, '{typ}' AS data_type, count(*)::BIGINT AS row_count, "
                f"{nulls if col != 'trip_id' else '0::BIGINT'} AS null_count, NULL::BIGINT AS count, "
                "NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, "
                "NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max FROM unified")
    return (f"SELECT '{col}', '{typ}', count(*)::BIGINT, {nulls}, count({col})::BIGINT, avg({col}), "
            f"stddev_samp({col}), min({col}), quantile_cont({col}, 0.25), quantile_cont({col}, 0.5), "
            f"quantile_cont({col}, 0.75), max({col}) FROM unified")


# Unified trips profiled column by column (trip ids are never null).
UNIFIED_TRIPS_PROFILE_SQL = _WITH_T + "\nUNION ALL\n".join(_profile_row(c, t) for c, t in _PROFILE_COLS)

_DIMS = _ROUTE_NAMES + """,
dim_route AS (SELECT row_number() OVER (ORDER BY route_name)::INT AS route_key, route_name FROM route_names),
dim_mode AS (
  SELECT row_number() OVER (ORDER BY mode_name NULLS FIRST, sub_type NULLS FIRST, operator NULLS FIRST)::INT
           AS mode_key, mode_name, sub_type, operator
  FROM (SELECT DISTINCT mode_name, sub_type, operator FROM (
    SELECT 'Railway' AS mode_name, 'Express' AS sub_type, 'National Railways' AS operator
    UNION ALL SELECT 'Bus', bus_type, depot FROM clean_bus
    UNION ALL SELECT 'Flight', 'Economy', airline FROM clean_flights))),
dim_location AS (
  SELECT row_number() OVER (ORDER BY location_type, location_name)::INT AS location_key, location_name,
         location_type
  FROM (SELECT DISTINCT location_name, location_type FROM (
    SELECT depot AS location_name, 'Depot' AS location_type FROM clean_bus
    UNION ALL SELECT source, 'Airport' FROM clean_flights UNION ALL SELECT destination, 'Airport' FROM clean_flights
    UNION ALL SELECT source_station, 'Station' FROM clean_rail
    UNION ALL SELECT destination_station, 'Station' FROM clean_rail) WHERE location_name IS NOT NULL)),
dim_date AS (SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_key, d::DATE AS full_date
             FROM generate_series(DATE '2019-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
fact_rows AS (
  SELECT (year(date) * 10000 + month(date) * 100 + day(date))::INT AS date_key, route AS _route, 'Bus' AS _mode,
         bus_type AS _sub, depot AS _op, depot AS _loc, 'Depot' AS _loc_type,
         passengers AS passenger_count, capacity, occupancy_rate, distance_km, revenue, fare_per_passenger,
         fuel_consumed_liters AS fuel_liters, NULL::DOUBLE AS price, NULL::DOUBLE AS duration_minutes,
         NULL::INT AS num_stops, NULL::DOUBLE AS train_distance_km, NULL::INT AS num_classes,
         capacity - passengers AS seats_remaining, 'bus' AS source_dataset
  FROM clean_bus
  UNION ALL
  SELECT coalesce((year(date_of_journey) * 10000 + month(date_of_journey) * 100 + day(date_of_journey))::INT, -1),
         route_pair, 'Flight', 'Economy', airline, source, 'Airport', NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         price, duration_minutes, num_stops, NULL, NULL, NULL, 'flights'
  FROM clean_flights
  UNION ALL
  SELECT 20240101, source_station || '-' || destination_station, 'Railway', 'Express', 'National Railways',
         source_station, 'Station', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, duration_minutes::DOUBLE, NULL,
         distance, num_classes, NULL, 'railways'
  FROM clean_rail),
fact_transport AS (
  SELECT f.date_key, coalesce(r.route_key, -1) AS route_key, coalesce(m.mode_key, -1) AS mode_key,
         coalesce(l.location_key, -1) AS location_key, f.passenger_count, f.capacity, f.occupancy_rate,
         f.distance_km, f.revenue, f.fare_per_passenger, f.fuel_liters, f.price, f.duration_minutes, f.num_stops,
         f.train_distance_km, f.num_classes, f.seats_remaining, f.source_dataset
  FROM fact_rows f
  LEFT JOIN dim_route r ON r.route_name = f._route
  LEFT JOIN dim_mode m ON m.mode_name IS NOT DISTINCT FROM f._mode AND m.sub_type IS NOT DISTINCT FROM f._sub
                          AND m.operator IS NOT DISTINCT FROM f._op
  LEFT JOIN dim_location l ON l.location_name = f._loc AND l.location_type = f._loc_type)"""

TRIP_FACTS_SQL = _WITH_T + "," + _DIMS + "\nSELECT * FROM fact_transport"

def _dup(table: str, cols: str) -> str:
    return (f"(SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {table} GROUP BY {cols} "
            f"HAVING count(*) > 1))::BIGINT")


_DIM_RULES = [("dim_date", "date_key", "full_date"), ("dim_route", "route_key", "route_name"),
              ("dim_transport_mode", "mode_key", "mode_name, sub_type, operator"),
              ("dim_location", "location_key", "location_name, location_type")]
_DIM_TABLES = {"dim_date": "dim_date", "dim_route": "dim_route", "dim_transport_mode": "dim_mode",
               "dim_location": "dim_location"}

STAR_SCHEMA_VIOLATIONS_SQL = _WITH_T + "," + _DIMS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{rule}' AS rule, {expr} AS violations"
    for name, key, natural in _DIM_RULES
    for rule, expr in (("duplicate_key", _dup(_DIM_TABLES[name], key)),
                       ("duplicate_natural_key", _dup(_DIM_TABLES[name], natural)),
                       ("null_key", f"(SELECT count(*) FILTER (WHERE {key} IS NULL) FROM {_DIM_TABLES[name]})::BIGINT"))
) + """
UNION ALL SELECT 'fact_transport', 'null_key', count(*) FILTER (WHERE date_key IS NULL OR route_key IS NULL
  OR mode_key IS NULL OR location_key IS NULL)::BIGINT FROM fact_transport
UNION ALL SELECT 'fact_transport', 'orphan_date_key', count(*) FROM fact_transport
  WHERE date_key NOT IN (SELECT date_key FROM dim_date)
UNION ALL SELECT 'fact_transport', 'orphan_route_key', count(*) FROM fact_transport
  WHERE route_key NOT IN (SELECT route_key FROM dim_route)
UNION ALL SELECT 'fact_transport', 'orphan_mode_key', count(*) FROM fact_transport
  WHERE mode_key NOT IN (SELECT mode_key FROM dim_mode)
UNION ALL SELECT 'fact_transport', 'orphan_location_key', count(*) FROM fact_transport
  WHERE location_key NOT IN (SELECT location_key FROM dim_location)"""

_SPLIT = f"""
, ordered AS (SELECT *, row_number() OVER (ORDER BY date, trip_id)::BIGINT AS position, count(*) OVER () AS n
              FROM unified),
split AS (
  SELECT *, CASE WHEN position > n - greatest(1, floor(0.15 * n)) THEN 'test'
                 WHEN position > n - 2 * greatest(1, floor(0.15 * n)) THEN 'validation' ELSE 'train' END AS split
  FROM ordered),
rule AS (
  SELECT *, capacity * CASE transport_mode WHEN 'Bus' THEN 0.70 WHEN 'Rail' THEN 0.75 ELSE 0.82 END
            + CASE WHEN isodow(date) >= 6 OR month(date) * 100 + day(date) IN {_HOLIDAY_KEYS} THEN 12.0 ELSE 0.0 END
            - fare_per_passenger / 150.0 AS predicted,
         CASE WHEN isodow(date) >= 6 OR month(date) * 100 + day(date) IN {_HOLIDAY_KEYS} THEN 1.0 ELSE 0.0 END
           AS peak
  FROM split)"""

UNIFIED_TRIPS_SQL = _WITH_T + "SELECT * FROM unified"

MINING_TRIPS_SQL = _WITH_T + "SELECT * FROM mining"

RULE_BASED_DEMAND_SQL = _WITH_T + _SPLIT + "\nSELECT trip_id, transport_mode, predicted AS demand FROM rule"

CHRONOLOGICAL_SPLIT_SQL = _WITH_T + _SPLIT + "\nSELECT trip_id, position, split FROM split"

RULE_RESIDUALS_SQL = _WITH_T + _SPLIT + """
SELECT trip_id, split, passengers AS actual, predicted, passengers - predicted AS residual FROM rule"""

RULE_SURGE_SQL = _WITH_T + _SPLIT + """
SELECT trip_id, predicted,
       CASE WHEN predicted > 80 THEN 1.35 WHEN predicted < 25 THEN 0.85 ELSE 1.0 END::DOUBLE AS multiplier
FROM rule"""

RULE_DEMAND_BANDS_SQL = _WITH_T + _SPLIT + """
, t AS (SELECT coalesce(quantile_cont(passengers, 0.33), 30.0) AS lo, coalesce(quantile_cont(passengers, 0.66), 50.0) AS hi
        FROM split WHERE split = 'train')
SELECT trip_id, predicted, t.lo AS low_threshold, t.hi AS high_threshold,
       CASE WHEN predicted < t.lo THEN 'Low' WHEN predicted > t.hi THEN 'High'
            WHEN predicted IS NOT NULL THEN 'Medium' END AS demand_category
FROM rule, t"""

RULE_REGRESSION_METRICS_SQL = _WITH_T + _SPLIT + """
SELECT 'rule_based' AS model_name, split, round_even(avg(abs(passengers - predicted)), 4) AS MAE,
       round_even(sqrt(avg((passengers - predicted) ^ 2)), 4) AS RMSE,
       round_even(100.0 * avg(CASE WHEN passengers <> 0 THEN abs(passengers - predicted) / abs(passengers) END), 4)
         AS MAPE,
       CASE WHEN min(passengers) <> max(passengers) THEN round_even(1 - sum((passengers - predicted) ^ 2)
            / sum((passengers - (SELECT avg(passengers) FROM split s2 WHERE s2.split = rule.split)) ^ 2), 6) END AS R2
FROM rule GROUP BY split"""

EXPANDING_FOLDS_SQL = _WITH_T + _SPLIT + """
, tv AS (SELECT trip_id, position FROM split WHERE split IN ('train', 'validation')),
b AS (SELECT count(*) AS n, count(*) // 4 AS b FROM tv),
f AS (SELECT range::INT AS fold FROM range(1, 4))
SELECT f.fold, tv.trip_id,
       CASE WHEN tv.position <= b.n - (4 - f.fold) * b.b THEN 'train' ELSE 'test' END AS role
FROM tv, b, f WHERE tv.position <= b.n - (3 - f.fold) * b.b"""

ZSCORE_WATCHLIST_SQL = _WITH_T + """
, per AS (SELECT transport_mode, count(*) AS n, count(*) FILTER (WHERE is_anomaly) AS flags FROM flagged GROUP BY 1),
ranked AS (SELECT f.*, p.n, p.flags,
                  row_number() OVER (PARTITION BY f.transport_mode ORDER BY anomaly_score, trip_id) AS r
           FROM flagged f JOIN per p USING (transport_mode))
SELECT trip_id, transport_mode, route, passengers, anomaly_score, is_anomaly FROM ranked
WHERE (flags > 0 AND is_anomaly) OR (flags = 0 AND r <= greatest(20, floor(n * 0.05)))"""

LINEAR_RULE_ATTRIBUTIONS_SQL = _WITH_T + _SPLIT + """
, bg AS (SELECT avg(capacity) AS c, avg(peak) AS p, avg(fare_per_passenger) AS f FROM rule WHERE split = 'train'),
t AS (SELECT r.*, 0.7 * bg.c + 12.0 * bg.p - bg.f / 150.0 AS base_value, bg.c AS mc, bg.p AS mp, bg.f AS mf
      FROM rule r, bg WHERE r.split = 'test')
SELECT trip_id, 'capacity' AS feature, capacity AS value, 0.7 * (capacity - mc) AS attribution, base_value FROM t
UNION ALL SELECT trip_id, 'peak', peak, 12.0 * (peak - mp), base_value FROM t
UNION ALL SELECT trip_id, 'fare_per_passenger', fare_per_passenger, -(fare_per_passenger - mf) / 150.0, base_value
FROM t"""

_LINEAR = _SPLIT + """
, bg AS (SELECT avg(capacity) AS c, avg(peak) AS p, avg(fare_per_passenger) AS f FROM rule WHERE split = 'train'),
lin AS (
  SELECT trip_id, 'capacity' AS feature, capacity AS value, 0.7 * (capacity - bg.c) AS attribution,
         0.7 * bg.c + 12.0 * bg.p - bg.f / 150.0 AS base_value FROM rule, bg WHERE split = 'test'
  UNION ALL SELECT trip_id, 'peak', peak, 12.0 * (peak - bg.p), 0.7 * bg.c + 12.0 * bg.p - bg.f / 150.0
  FROM rule, bg WHERE split = 'test'
  UNION ALL SELECT trip_id, 'fare_per_passenger', fare_per_passenger, -(fare_per_passenger - bg.f) / 150.0,
         0.7 * bg.c + 12.0 * bg.p - bg.f / 150.0 FROM rule, bg WHERE split = 'test'),
imp AS (SELECT feature, avg(abs(attribution)) AS mean_abs_attribution FROM lin GROUP BY 1),
ranked_imp AS (SELECT *, row_number() OVER (ORDER BY mean_abs_attribution DESC, feature)::INT AS rank FROM imp)"""

GLOBAL_LINEAR_IMPORTANCE_SQL = _WITH_T + _LINEAR + "\nSELECT * FROM ranked_imp WHERE rank <= 20"

TOP_LINEAR_CONTRIBUTIONS_SQL = _WITH_T + _LINEAR + """
SELECT trip_id, rank, feature, attribution, base_value, prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY abs(attribution) DESC, feature)::INT AS rank,
         base_value + sum(attribution) OVER (PARTITION BY trip_id) AS prediction FROM lin) WHERE rank <= 10"""

LINEAR_IMPORTANCE_SHARES_SQL = _WITH_T + _LINEAR + """
, g AS (SELECT feature, mean_abs_attribution,
               CASE WHEN feature IN ('capacity', 'distance_km', 'fare_per_passenger', 'peak') THEN 'operational'
                    WHEN feature IN ('year', 'month_num', 'day_num', 'dow', 'is_weekend', 'quarter', 'week_of_year',
                                     'is_holiday') THEN 'calendar'
                    WHEN feature LIKE 'lag\\_%' ESCAPE '\\' OR feature LIKE 'rolling\\_%' ESCAPE '\\'
                         OR feature LIKE '%\\_mean' ESCAPE '\\' THEN 'history'
                    WHEN feature LIKE '%\\_encoded' ESCAPE '\\' THEN 'encoding' ELSE 'other' END AS feature_group
        FROM imp),
s AS (SELECT *, CASE WHEN (SELECT sum(mean_abs_attribution) FROM g) = 0 THEN 0.0
                     ELSE 100.0 * mean_abs_attribution / (SELECT sum(mean_abs_attribution) FROM g) END AS share_pct
      FROM g)
SELECT feature, feature_group, share_pct, sum(share_pct) OVER (PARTITION BY feature_group) AS group_share_pct,
       count(*) OVER (PARTITION BY feature_group)::BIGINT AS group_features FROM s"""

SCALED_LINEAR_ATTRIBUTIONS_SQL = _WITH_T + _SPLIT + """
, raw_imp AS (SELECT 0.7 * coalesce(stddev_pop(capacity), 0) AS ic, 12.0 * coalesce(stddev_pop(peak), 0) AS ip,
                     coalesce(stddev_pop(fare_per_passenger), 0) / 150.0 AS iff FROM rule WHERE split = 'train'),
nimp AS (SELECT CASE WHEN ic + ip + iff = 0 THEN 1.0 / 3 ELSE ic / (ic + ip + iff) END AS ic,
                CASE WHEN ic + ip + iff = 0 THEN 1.0 / 3 ELSE ip / (ic + ip + iff) END AS ip,
                CASE WHEN ic + ip + iff = 0 THEN 1.0 / 3 ELSE iff / (ic + ip + iff) END AS iff FROM raw_imp),
st AS (SELECT avg(capacity) AS mc, stddev_samp(capacity) AS sc, avg(peak) AS mp, stddev_samp(peak) AS sp,
              avg(fare_per_passenger) AS mf, stddev_samp(fare_per_passenger) AS sf FROM rule WHERE split = 'test'),
t AS (SELECT r.*, st.*, nimp.* FROM rule r, st, nimp WHERE r.split = 'test')
SELECT trip_id, 'capacity' AS feature, capacity AS value,
       CASE WHEN coalesce(sc, 0) = 0 THEN 0.0 ELSE (capacity - mc) / sc END * ic * 10 AS attribution FROM t
UNION ALL SELECT trip_id, 'peak', peak, CASE WHEN coalesce(sp, 0) = 0 THEN 0.0 ELSE (peak - mp) / sp END * ip * 10
FROM t
UNION ALL SELECT trip_id, 'fare_per_passenger', fare_per_passenger,
       CASE WHEN coalesce(sf, 0) = 0 THEN 0.0 ELSE (fare_per_passenger - mf) / sf END * iff * 10 FROM t"""

_CANDIDATES = _SPLIT + """
, tm AS (SELECT avg(passengers) AS m FROM split WHERE split = 'train'),
rm AS (SELECT transport_mode, route, avg(passengers) AS m FROM split WHERE split = 'train' GROUP BY ALL),
cand AS (
  SELECT 'rule_based' AS model_name, split, passengers AS actual, predicted FROM rule
  UNION ALL SELECT 'train_mean', split, passengers, (SELECT m FROM tm) FROM split
  UNION ALL SELECT 'route_mean', s.split, s.passengers, coalesce(rm.m, (SELECT m FROM tm))
  FROM split s LEFT JOIN rm ON rm.transport_mode = s.transport_mode AND rm.route = s.route),
met AS (
  SELECT model_name, split, avg(abs(actual - predicted)) AS MAE, sqrt(avg((actual - predicted) ^ 2)) AS RMSE,
         100.0 * avg(CASE WHEN actual <> 0 THEN abs(actual - predicted) / abs(actual) END) AS MAPE,
         CASE WHEN min(actual) <> max(actual) THEN 1 - sum((actual - predicted) ^ 2)
              / (sum(actual * actual) - sum(actual) * sum(actual) / count(*)) END AS R2
  FROM cand GROUP BY ALL)"""

BEST_BASELINE_SQL = _WITH_T + _CANDIDATES + """
SELECT model_name, MAE AS val_MAE, R2 AS val_R2 FROM met WHERE split = 'validation'
ORDER BY MAE, R2 DESC NULLS LAST, model_name LIMIT 1"""

BASELINE_LEADERBOARD_SQL = _WITH_T + _CANDIDATES + """
SELECT row_number() OVER (ORDER BY R2 DESC NULLS LAST, MAE, model_name)::INT AS rank, model_name,
       round_even(MAE, 4) AS MAE, round_even(RMSE, 4) AS RMSE, round_even(MAPE, 4) AS MAPE, round_even(R2, 6) AS R2
FROM met WHERE split = 'test'"""

NEWEST_PREDICTIONS_PAGE_SQL = _WITH_T + _SPLIT + """
, t AS (SELECT coalesce(quantile_cont(passengers, 0.33), 30.0) AS lo, coalesce(quantile_cont(passengers, 0.66), 50.0) AS hi
        FROM split WHERE split = 'train'),
b AS (SELECT r.*, CASE WHEN predicted < t.lo THEN 'Low' WHEN predicted > t.hi THEN 'High'
                       WHEN predicted IS NOT NULL THEN 'Medium' END AS demand_category FROM rule r, t)
SELECT position AS prediction_id, date, route, transport_mode, passengers AS actual, predicted, demand_category,
       (SELECT count(*) FROM b)::BIGINT AS total
FROM b ORDER BY date DESC, position LIMIT 50"""

OVERVIEW_KPIS_SQL = _WITH_T + _CANDIDATES + """
, best AS (SELECT model_name, MAE, R2 FROM met WHERE split = 'validation'
           ORDER BY MAE, R2 DESC NULLS LAST, model_name LIMIT 1)
SELECT (SELECT count(*) FROM unified)::BIGINT AS total_trips,
       (SELECT count(*) FILTER (WHERE transport_mode = 'Bus') FROM unified)::BIGINT AS bus_trips,
       (SELECT count(*) FILTER (WHERE transport_mode = 'Rail') FROM unified)::BIGINT AS rail_trips,
       (SELECT count(*) FILTER (WHERE transport_mode = 'Air') FROM unified)::BIGINT AS air_trips,
       (SELECT count(DISTINCT route) FROM unified)::BIGINT AS routes,
       (SELECT count(*) FILTER (WHERE is_anomaly) FROM flagged)::BIGINT AS anomalies,
       (SELECT 100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) FROM flagged) AS anomaly_pct,
       (SELECT count(DISTINCT cluster) FROM banded)::BIGINT AS clusters,
       best.model_name AS best_model, best.R2 AS best_r2, best.MAE AS best_mae
FROM best"""

ROUTE_HISTORY_SNAPSHOT_SQL = _WITH_T + """
, r AS (SELECT *, row_number() OVER (PARTITION BY transport_mode, route ORDER BY date DESC, trip_id DESC) AS k
        FROM unified),
g AS (SELECT median(passengers) AS med, stddev_samp(passengers) AS sd FROM unified)
SELECT transport_mode, route, max(passengers) FILTER (WHERE k = 1) AS last_demand,
       CASE WHEN count(*) >= 7 THEN max(passengers) FILTER (WHERE k = 7) ELSE (SELECT med FROM g) END AS lag_7,
       avg(passengers) FILTER (WHERE k <= 7) AS rolling_mean_7, avg(passengers) FILTER (WHERE k <= 14) AS rolling_mean_14,
       max(passengers) FILTER (WHERE k <= 7) AS rolling_max_7, min(passengers) FILTER (WHERE k <= 7) AS rolling_min_7,
       CASE WHEN count(*) >= 2 THEN stddev_samp(passengers) FILTER (WHERE k <= 7) ELSE (SELECT sd FROM g) END
         AS rolling_std_7,
       avg(passengers) AS route_hist_mean, count(*)::BIGINT AS trip_count
FROM r GROUP BY transport_mode, route"""

HUB_CORRIDORS_SQL = _WITH_T + _SPLIT + """
, v AS (SELECT transport_mode, route, sum(ceil(greatest(predicted, 0.0) / 50))::BIGINT AS vehicles FROM rule GROUP BY ALL),
c AS (SELECT p.transport_mode, p.route, p.avg_passengers AS metric_value FROM route_profile p
      WHERE strpos(p.route, '-') > 0
        AND lower(substr(p.route, 1, strpos(p.route, '-') - 1)) IN ('zorvapur', 'kelmara', 'tavindi')
        AND lower(substr(p.route, strpos(p.route, '-') + 1)) IN ('zorvapur', 'kelmara', 'tavindi'))
SELECT c.transport_mode, c.route, c.metric_value, coalesce(v.vehicles, 0)::BIGINT AS vehicles,
       row_number() OVER (ORDER BY c.metric_value DESC, c.route, c.transport_mode)::INT AS rank
FROM c LEFT JOIN v ON v.transport_mode = c.transport_mode AND v.route = c.route"""

"""Oracle SQL (DuckDB dialect) stating what the main queries return.

Each query is written independently of the Spark code, as plain SQL over the
landed tables registered as views under their own names. Tests run both and
compare. Shared steps (staged flights, dimensions, fact, mart) are CTEs that
the queries build on. Rounding goes through the decimal text of a double, which
matches Spark's half-away-from-zero rounding.
"""

from __future__ import annotations

from flightmart.functions.lookups import AIRPORT_DISPLAY_NAMES, CARRIER_FULL_NAMES
from flightmart.schemas import FLIGHT_COLUMNS, STAGED_COLUMNS


def _q(c: str) -> str:
    return f'"{c}"'


def _asc_nulls_last(cols: list[str]) -> str:
    return ", ".join(f"{_q(c)} ASC NULLS LAST" for c in cols)


def hround(expr: str, n: int) -> str:
    """Round half away from zero on the double's shortest decimal text, as Spark does."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), {n}) AS DOUBLE)"


def trim_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


KEY = ["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest"]

STAGED = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {", ".join(_q(k) for k in KEY)}
    ORDER BY ("DepTime" IS NULL) ASC, {_asc_nulls_last(FLIGHT_COLUMNS)}) AS rn
  FROM flight_records) WHERE rn = 1
"""

RUNWAY_SUMMARY = """
SELECT airport_ident, count(*) AS runway_count, max(length_ft) AS max_runway_length_ft
FROM runway_catalog WHERE airport_ident IS NOT NULL AND airport_ident <> '' GROUP BY airport_ident
"""

DIM_AIRPORT = """
SELECT coalesce(a.iata_code, b.iata) AS airport_key, coalesce(a.name, b.name) AS airport_name,
  coalesce(a.municipality, b.city) AS city, a.iso_region AS state, coalesce(a.iso_country, b.country) AS country,
  coalesce(a.latitude_deg, b.lat) AS latitude, coalesce(a.longitude_deg, b.lon) AS longitude,
  coalesce(a.elevation_ft, CAST(b.altitude AS DOUBLE)) AS elevation_ft,
  coalesce(CAST(round(b.timezone) AS BIGINT), 0) AS timezone_offset,
  CAST(coalesce(rw.runway_count, 0) AS BIGINT) AS runway_count,
  CAST(coalesce(rw.max_runway_length_ft, 0) AS BIGINT) AS max_runway_length_ft
FROM (SELECT * FROM airport_catalog WHERE length(iata_code) = 3) a
FULL OUTER JOIN (SELECT * FROM alt_airports WHERE length(iata) = 3) b ON a.iata_code = b.iata
LEFT JOIN runway_summary rw ON a.ident = rw.airport_ident
"""

_W_COLS = ["date", "temp_max", "temp_min", "precipitation", "rain", "snowfall", "wind_speed", "weather_code", "airport_iata"]

DIM_WEATHER = f"""
SELECT weather_key, airport_iata AS airport_key, date AS date_key, temp_max AS temp_max_c, temp_min AS temp_min_c,
  precipitation AS precipitation_mm, snowfall AS snowfall_cm, wind_speed AS wind_speed_kmh,
  CASE WHEN precipitation > 10 THEN 'Heavy Rain' WHEN precipitation > 1 THEN 'Rain'
       WHEN precipitation > 0 AND temp_min < 0 THEN 'Snow' ELSE 'Clear' END AS weather_condition
FROM (SELECT *, row_number() OVER (PARTITION BY weather_key ORDER BY (temp_max IS NULL) ASC, {_asc_nulls_last(_W_COLS)}) AS rn
      FROM (SELECT *, airport_iata || '_' || strftime(date, '%Y-%m-%d') AS weather_key FROM weather_daily
            WHERE airport_iata IS NOT NULL)) WHERE rn = 1
"""

DIM_CARRIER = """
SELECT DISTINCT c.code AS carrier_key, coalesce(al.name, c.code) AS carrier_name,
  CASE WHEN c.code IN ('DL', 'UA', 'AA') THEN 'Major Legacy' WHEN c.code IN ('WN', 'B6', 'AS') THEN 'Low-Cost Carrier'
       ELSE 'Regional Carrier' END AS carrier_group,
  coalesce(al.country, 'United States') AS country
FROM (SELECT DISTINCT "Reporting_Airline" AS code FROM staged WHERE "Reporting_Airline" IS NOT NULL AND "Reporting_Airline" <> '') c
LEFT JOIN airline_catalog al ON al.iata = c.code
"""

DIM_AIRCRAFT = f"""
SELECT aircraft_key, carrier_key,
  CASE WHEN aircraft_key LIKE 'N%' THEN 'Boeing' ELSE 'Airbus' END AS manufacturer,
  CASE WHEN aircraft_key LIKE 'N%' THEN 'B737-800' ELSE 'A321NEO' END AS model,
  'Jet' AS aircraft_type,
  CAST(CASE WHEN aircraft_key LIKE 'N%' THEN 162 ELSE 220 END AS BIGINT) AS capacity_seats,
  CAST(2015 + CAST(('0x' || substr(sha256(aircraft_key), 1, 8)) AS BIGINT) % 8 AS BIGINT) AS manufacture_year,
  CAST(2026 - (2015 + CAST(('0x' || substr(sha256(aircraft_key), 1, 8)) AS BIGINT) % 8) AS BIGINT) AS aircraft_age_years
FROM (SELECT {trim_ws('"Tail_Number"')} AS aircraft_key, coalesce(min("Reporting_Airline"), 'UNKNOWN') AS carrier_key
      FROM staged WHERE {trim_ws('"Tail_Number"')} <> '' GROUP BY 1)
"""

_STAGED_LIST = ", ".join(_q(c) for c in STAGED_COLUMNS)

FACT = f"""
SELECT flight_key, "FlightDate" AS flight_date, "Reporting_Airline" AS carrier_key,
  CASE WHEN {trim_ws('"Tail_Number"')} <> '' THEN {trim_ws('"Tail_Number"')} END AS aircraft_key,
  "Origin" AS origin_airport_key, "Dest" AS dest_airport_key,
  "Origin" || '_' || strftime("FlightDate", '%Y-%m-%d') AS origin_weather_key,
  "Dest" || '_' || strftime("FlightDate", '%Y-%m-%d') AS dest_weather_key,
  CASE WHEN "CancellationCode" IS NULL OR "CancellationCode" = '' THEN 'N' ELSE "CancellationCode" END AS cancellation_code,
  "Flight_Number_Reporting_Airline" AS flight_number, sha256({trim_ws('"Tail_Number"')}) AS tail_number_sha256,
  CAST(round("DepDelay") AS BIGINT) AS dep_delay_min, CAST(round("ArrDelay") AS BIGINT) AS arr_delay_min,
  coalesce("Cancelled" = 1, false) AS cancelled, coalesce("Diverted" = 1, false) AS diverted,
  "Distance" AS distance_miles, CAST(round("TaxiOut") AS BIGINT) AS taxi_out_min,
  CAST(round("TaxiIn") AS BIGINT) AS taxi_in_min, CAST(round("AirTime") AS BIGINT) AS air_time_min,
  CAST(round("ActualElapsedTime") AS BIGINT) AS actual_elapsed_min,
  CAST(round("CarrierDelay") AS BIGINT) AS carrier_delay_min, CAST(round("WeatherDelay") AS BIGINT) AS weather_delay_min,
  CAST(round("NASDelay") AS BIGINT) AS nas_delay_min, CAST(round("SecurityDelay") AS BIGINT) AS security_delay_min,
  CAST(round("LateAircraftDelay") AS BIGINT) AS late_aircraft_delay_min
FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_key ORDER BY ("DepDelay" IS NULL) ASC, {_asc_nulls_last(STAGED_COLUMNS)}) AS rn
  FROM (
    SELECT {_STAGED_LIST},
      "Reporting_Airline" || '_' || CAST("Flight_Number_Reporting_Airline" AS VARCHAR) || '_' || "Origin" || '_' || "Dest"
        || '_' || strftime("FlightDate", '%Y%m%d') AS flight_key
    FROM staged
    WHERE "Origin" IN (SELECT airport_key FROM dim_airport) AND "Dest" IN (SELECT airport_key FROM dim_airport)))
WHERE rn = 1
"""

MART = """
SELECT f.flight_date AS date_key, c.carrier_name, a.airport_name AS origin_airport_name,
  coalesce(w.snowfall_cm, 0.0) AS origin_snowfall,
  count(*) AS total_flights, count(*) FILTER (WHERE f.dep_delay_min > 15) AS total_delayed_departures,
  avg(f.dep_delay_min) AS avg_dep_delay_minutes,
  count(*) FILTER (WHERE f.cancelled) AS total_cancelled, count(*) FILTER (WHERE f.diverted) AS total_diverted
FROM fact f JOIN dim_carrier c ON f.carrier_key = c.carrier_key
JOIN dim_airport a ON f.origin_airport_key = a.airport_key
LEFT JOIN dim_weather w ON f.origin_weather_key = w.weather_key
GROUP BY 1, 2, 3, 4
"""

CHAIN = [
    ("staged", STAGED), ("runway_summary", RUNWAY_SUMMARY), ("dim_airport", DIM_AIRPORT),
    ("dim_weather", DIM_WEATHER), ("dim_carrier", DIM_CARRIER), ("dim_aircraft", DIM_AIRCRAFT),
    ("fact", FACT), ("mart", MART),
]


def with_chain(final: str, upto: str = "mart") -> str:
    """``final`` preceded by the shared steps it may read, as CTEs."""
    ctes = []
    for name, body in CHAIN:
        ctes.append(f"{name} AS ({body})")
        if name == upto:
            break
    return "WITH " + ",\n".join(ctes) + "\n" + final


CARRIER_ON_TIME_RANKING = f"""
SELECT CAST(row_number() OVER (ORDER BY on_time_pct DESC, carrier_name) AS INTEGER) AS rank, carrier_name, on_time_pct,
  CASE WHEN on_time_pct >= 80 THEN 'green' WHEN on_time_pct >= 70 THEN 'amber' ELSE 'red' END AS badge
FROM (SELECT carrier_name,
        {hround("(1 - sum(total_delayed_departures) / greatest(sum(total_flights), 1)) * 100", 1)} AS on_time_pct
      FROM mart GROUP BY carrier_name)
ORDER BY rank LIMIT 10
"""

DELAY_KPIS = f"""
SELECT CAST(coalesce(sum(total_flights), 0) AS BIGINT) AS total_flights,
  CAST(coalesce(sum(total_delayed_departures), 0) AS BIGINT) AS total_delayed,
  coalesce({hround("avg(avg_dep_delay_minutes)", 2)}, 0.0) AS avg_delay,
  CASE WHEN coalesce(sum(total_flights), 0) <> 0
       THEN {hround("(1 - sum(total_delayed_departures) / sum(total_flights)) * 100", 1)} END AS on_time_rate
FROM mart
"""

AIRPORT_HOTSPOTS = f"""
SELECT CAST(rank AS INTEGER) AS rank, upper(substr(name, 1, 3)) AS code, name, delayed_count, avg_delay,
  CAST(CASE WHEN m = 0 THEN 50 ELSE floor(CAST(delayed_count AS DOUBLE) / m * 100) END AS BIGINT) AS pct,
  CASE WHEN (CASE WHEN m = 0 THEN 50 ELSE floor(CAST(delayed_count AS DOUBLE) / m * 100) END) > 80 THEN 'Busiest'
       WHEN (CASE WHEN m = 0 THEN 50 ELSE floor(CAST(delayed_count AS DOUBLE) / m * 100) END) > 60 THEN 'High delay'
       ELSE 'Normal' END AS badge
FROM (SELECT *, max(delayed_count) OVER () AS m FROM (
  SELECT row_number() OVER (ORDER BY delayed_count DESC, name) AS rank, name, delayed_count, avg_delay FROM (
    SELECT origin_airport_name AS name, CAST(sum(total_delayed_departures) AS BIGINT) AS delayed_count,
      {hround("avg(avg_dep_delay_minutes)", 1)} AS avg_delay
    FROM mart GROUP BY origin_airport_name)
  ORDER BY rank LIMIT 10))
ORDER BY rank
"""

MOST_DELAYED_CARRIERS = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_delay_minutes DESC NULLS LAST, carrier_name) AS INTEGER) AS rank,
  carrier_name, total_flights, avg_delay_minutes
FROM (SELECT carrier_name, CAST(sum(total_flights) AS BIGINT) AS total_flights,
        {hround("avg(avg_dep_delay_minutes)", 2)} AS avg_delay_minutes FROM mart GROUP BY carrier_name)
ORDER BY rank LIMIT 5
"""

NETWORK_TOTALS = """
SELECT (SELECT count(*) FROM dim_airport) AS total_airports,
  (SELECT CAST(coalesce(sum(runway_count), 0) AS BIGINT) FROM dim_airport) AS total_runways,
  (SELECT count(*) FROM dim_carrier) AS total_carriers
"""

FLEET_BY_MANUFACTURER = f"""
SELECT manufacturer, {hround("avg(aircraft_age_years)", 1)} AS avg_age, count(*) AS aircraft
FROM dim_aircraft GROUP BY manufacturer
"""

TOP_ORIGINS = """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, code ASC NULLS LAST) AS INTEGER) AS rank, code, flights
FROM (SELECT "Origin" AS code, count(*) AS flights FROM flight_records GROUP BY 1) ORDER BY rank LIMIT 15
"""

TOP_DESTINATIONS = """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, code ASC NULLS LAST) AS INTEGER) AS rank, code, flights
FROM (SELECT "Dest" AS code, count(*) AS flights FROM flight_records GROUP BY 1) ORDER BY rank LIMIT 15
"""

AIRLINE_COUNTS = """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, carrier ASC NULLS LAST) AS INTEGER) AS rank, carrier, flights
FROM (SELECT "Reporting_Airline" AS carrier, count(*) AS flights FROM flight_records GROUP BY 1)
"""

TOP_TAILS = """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, tail ASC NULLS LAST, carrier ASC NULLS LAST) AS INTEGER) AS rank,
  tail, carrier, flights
FROM (SELECT "Tail_Number" AS tail, "Reporting_Airline" AS carrier, count(*) AS flights FROM flight_records
      WHERE "Tail_Number" IS NOT NULL AND "Tail_Number" <> '' GROUP BY 1, 2)
ORDER BY rank LIMIT 10
"""

MONTH_COUNTS = """
SELECT CAST(month("FlightDate") AS BIGINT) AS month, count(*) AS flights FROM flight_records GROUP BY 1 ORDER BY 1
"""

DAILY_FLIGHT_COUNTS = """
SELECT "FlightDate" AS flight_date, count(*) AS rows FROM flight_records
WHERE "FlightDate" >= DATE '2026-01-01' GROUP BY 1 ORDER BY 1
"""

DELAY_DISTRIBUTION = """
SELECT count(*) AS n, avg("ArrDelay") AS mean, CAST(median("ArrDelay") AS DOUBLE) AS median,
  CAST(max("ArrDelay") AS BIGINT) AS max,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE "ArrDelay" <= 0) * 100.0 / count(*) END AS pct_on_time
FROM flight_records WHERE "ArrDelay" IS NOT NULL
"""

DUPLICATE_KEY_COUNT = """
SELECT 'flight_records' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS surplus
FROM (SELECT count(*) AS n FROM flight_records
      GROUP BY "FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest")
UNION ALL
SELECT 'weather_daily', CAST(sum(n) AS BIGINT), CAST(sum(n - 1) AS BIGINT)
FROM (SELECT count(*) AS n FROM weather_daily GROUP BY airport_iata, date)
"""

UNMATCHED_KEYS = """
SELECT DISTINCT "Origin" AS code FROM flight_records
WHERE "Origin" IS NOT NULL AND "Origin" NOT IN (SELECT iata_code FROM airport_catalog WHERE iata_code IS NOT NULL)
ORDER BY code LIMIT 10
"""

BUSIEST_AIRPORTS = """
SELECT CAST(row_number() OVER (ORDER BY total_movements DESC, airport ASC NULLS LAST) AS INTEGER) AS rank,
  airport, total_movements
FROM (SELECT airport, count(*) AS total_movements FROM (
        SELECT "Origin" AS airport FROM flight_records UNION ALL SELECT "Dest" FROM flight_records) GROUP BY 1)
ORDER BY rank LIMIT 50
"""

COUNTRY_AIRPORTS = """
SELECT id, iata_code, name, municipality, latitude_deg, longitude_deg FROM airport_catalog
WHERE iso_country = 'US' AND iata_code IS NOT NULL AND iata_code <> ''
"""

DUPLICATE_AUDIT = """
SELECT DATE '2026-05-15' AS flight_date, count(*) AS total_rows,
  count(DISTINCT ("Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest"))
    FILTER (WHERE "Reporting_Airline" IS NOT NULL AND "Flight_Number_Reporting_Airline" IS NOT NULL
            AND "Origin" IS NOT NULL AND "Dest" IS NOT NULL) AS distinct_flights,
  count(*) - count(DISTINCT ("Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest"))
    FILTER (WHERE "Reporting_Airline" IS NOT NULL AND "Flight_Number_Reporting_Airline" IS NOT NULL
            AND "Origin" IS NOT NULL AND "Dest" IS NOT NULL) AS duplicates
FROM flight_records WHERE "FlightDate" = DATE '2026-05-15'
"""

HEADERLESS_LOAD = """
SELECT line_no,
  CASE WHEN f[1] NOT IN ('', '\\N') THEN f[1] END AS airline,
  CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS airline_id,
  CASE WHEN f[3] NOT IN ('', '\\N') THEN f[3] END AS src_airport,
  CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS src_airport_id,
  CASE WHEN f[5] NOT IN ('', '\\N') THEN f[5] END AS dst_airport,
  CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS dst_airport_id,
  CASE WHEN f[7] NOT IN ('', '\\N') THEN f[7] END AS codeshare,
  CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS stops,
  CASE WHEN f[9] NOT IN ('', '\\N') THEN f[9] END AS equipment
FROM (SELECT line_no, string_split(line, ',') AS f FROM route_lines) WHERE len(f) <= 9
"""


LEAST_DELAYED_CARRIERS = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_delay NULLS FIRST, carrier_name) AS INTEGER) AS rank, carrier_name, avg_delay
FROM (SELECT carrier_name, {hround("avg(avg_dep_delay_minutes)", 1)} AS avg_delay FROM mart GROUP BY carrier_name)
ORDER BY rank LIMIT 5
"""

MONTHLY_DELAY_TREND = f"""
SELECT month(date_key) AS month, {hround("avg(avg_dep_delay_minutes)", 1)} AS avg_delay
FROM mart WHERE date_key IS NOT NULL GROUP BY 1
"""

CARRIER_LIST = """
SELECT CAST(row_number() OVER (ORDER BY carrier_name, carrier_key) AS INTEGER) AS position, carrier_key, carrier_name
FROM (SELECT DISTINCT carrier_key, carrier_name FROM dim_carrier)
"""

LARGE_AIRPORTS = """
SELECT DISTINCT airport_key FROM dim_airport
WHERE airport_key IN (SELECT iata_code FROM airport_catalog WHERE type = 'large_airport')
ORDER BY airport_key LIMIT 15
"""

WEEKDAY_DELAY = """
SELECT day_of_week, day_name, mean, mean = min(mean) OVER (), mean = max(mean) OVER ()
FROM (SELECT CAST(isodow(flight_date) AS VARCHAR) AS day_of_week, dayname(flight_date) AS day_name, avg(dep_delay_min) AS mean
      FROM fact WHERE dep_delay_min IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2)
"""

MANUFACTURER_DELAY = """
SELECT manufacturer, count(*), avg(dep_delay_min) FROM fact JOIN dim_aircraft USING (aircraft_key) GROUP BY 1
"""

WEATHER_CONDITION_DELAY = """
SELECT weather_condition, count(*), avg(dep_delay_min) FROM fact JOIN dim_weather ON origin_weather_key = weather_key GROUP BY 1
"""

# Causes of delay with the fact column that holds their minutes.
CAUSE_MINUTES = {
    "carrier": "carrier_delay_min", "weather": "weather_delay_min", "nas": "nas_delay_min",
    "security": "security_delay_min", "late_aircraft": "late_aircraft_delay_min",
}
_CAUSE_ROWS = " UNION ALL ".join(
    f"SELECT flight_key, flight_date, carrier_key, '{cause}' AS cause, {minutes} AS minutes FROM fact"
    for cause, minutes in CAUSE_MINUTES.items())

DELAY_CAUSE_ROWS = f"SELECT * FROM ({_CAUSE_ROWS}) WHERE minutes > 0"

DELAY_CAUSE_SHARE = f"""
SELECT cause, minutes, 100.0 * minutes / nullif(sum(minutes) OVER (), 0)
FROM (SELECT cause, CAST(coalesce(sum(minutes), 0) AS BIGINT) AS minutes FROM ({_CAUSE_ROWS}) GROUP BY cause)
"""

TRACKER_DETAILS = """
SELECT CAST(row_number() OVER (ORDER BY flight_date NULLS LAST, carrier_name NULLS LAST, flight_number NULLS LAST,
    origin_airport_key NULLS LAST, dest_airport_key NULLS LAST, tail_number_sha256 NULLS LAST, dep_delay_min NULLS LAST,
    arr_delay_min NULLS LAST, elevation_ft NULLS LAST) AS INTEGER) AS position,
  flight_date, carrier_name, flight_number, origin_airport_key, dest_airport_key, tail_number_sha256,
  dep_delay_min, arr_delay_min, elevation_ft
FROM fact JOIN dim_carrier USING (carrier_key) JOIN dim_airport ON airport_key = origin_airport_key
ORDER BY position LIMIT 15
"""

# Federal holidays of 2026 up to May, where the flight history ends.
HOLIDAYS = "DATE '2026-01-01', DATE '2026-01-19', DATE '2026-02-16', DATE '2026-05-25'"
_CAUSE_SUMS = ", ".join(
    f"CAST(sum(coalesce({minutes}, 0)) AS BIGINT) AS total_{minutes}" for minutes in CAUSE_MINUTES.values())

MART_DELAY_WIDE = f"""
SELECT flight_date AS date_key, f.carrier_key, carrier_name, origin_airport_key, airport_name AS origin_airport_name,
  month(flight_date) AS month, coalesce(flight_date IN ({HOLIDAYS}), false) AS is_holiday,
  coalesce(snowfall_cm, 0.0) AS origin_snowfall, precipitation_mm AS origin_precipitation, count(*) AS total_flights,
  count(*) FILTER (dep_delay_min > 15) AS total_delayed_departures, avg(dep_delay_min) AS avg_dep_delay_minutes,
  count(*) FILTER (cancelled) AS total_cancelled, count(*) FILTER (diverted) AS total_diverted, {_CAUSE_SUMS}
FROM fact f JOIN dim_carrier c ON f.carrier_key = c.carrier_key JOIN dim_airport a ON a.airport_key = origin_airport_key
  LEFT JOIN dim_weather w ON weather_key = origin_weather_key
GROUP BY ALL
"""

DASHBOARD_KPIS = f"""
SELECT CAST(coalesce(sum(total_flights), 0) AS BIGINT), CAST(coalesce(sum(total_cancelled), 0) AS BIGINT),
  CAST(coalesce(sum(total_delayed_departures), 0) AS BIGINT), coalesce({hround("avg(avg_dep_delay_minutes)", 1)}, 0.0),
  coalesce({hround("sum(total_delayed_departures) / nullif(sum(total_flights), 0) * 100", 1)}, 0.0)
FROM ({MART_DELAY_WIDE})
"""

DELAY_CAUSE_TOTALS = "SELECT " + ", ".join(
    f"CAST(coalesce(sum(total_{m}), 0) AS BIGINT)" for m in CAUSE_MINUTES.values()) + f" FROM ({MART_DELAY_WIDE})"

MONTHLY_VOLUME_TREND = f"""
SELECT month, CAST(sum(total_flights) AS BIGINT), CAST(sum(total_delayed_departures) AS BIGINT)
FROM ({MART_DELAY_WIDE}) GROUP BY month
"""


def airport_options(role: str, where: str = "true") -> str:
    """Airport codes of one flight role with their fixed display name, or else the least of their other names."""
    quoted = {code: name.replace("'", "''") for code, name in AIRPORT_DISPLAY_NAMES.items()}
    fixed = " ".join(f"WHEN '{code}' THEN '{name}'" for code, name in quoted.items())
    return f"""
SELECT {role} AS code, {role} || ' - ' || coalesce(CASE {role} {fixed} END, min(coalesce(airport_name, {role}CityName, {role}))) AS label
FROM staged LEFT JOIN dim_airport ON airport_key = {role}
WHERE {role} <> '' AND {where} GROUP BY {role}
"""


FROM_BUSIEST = "Origin = (SELECT Origin FROM staged GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1)"
_FULL_NAMES = " ".join(f"WHEN '{code}' THEN '{name}'" for code, name in CARRIER_FULL_NAMES.items())

AIRLINE_OPTIONS = f"""
SELECT code, code || ' - ' || CASE code {_FULL_NAMES} ELSE code || ' Airlines' END
FROM (SELECT DISTINCT Reporting_Airline AS code, carrier_name FROM staged JOIN dim_carrier ON carrier_key = Reporting_Airline
      WHERE Reporting_Airline <> '')
"""

CONNECTED_AIRLINES = f"""
SELECT DISTINCT Reporting_Airline, Reporting_Airline || ' - ' || CASE Reporting_Airline {_FULL_NAMES} ELSE Reporting_Airline || ' Airlines' END
FROM staged WHERE Reporting_Airline <> '' AND {FROM_BUSIEST}
"""

MOST_DELAYED_AIRCRAFT = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, tail, code) AS INTEGER) AS rank, tail, CASE code {_FULL_NAMES} ELSE code END,
  CASE WHEN tail LIKE 'N%' THEN 'Boeing 737' ELSE 'Airbus A320' END, n, avg_delay
FROM (SELECT Tail_Number AS tail, Reporting_Airline AS code, count(*) AS n, {hround("avg(DepDelay)", 1)} AS avg_delay
      FROM staged WHERE DepDelay > 15 AND Tail_Number <> '' GROUP BY 1, 2)
ORDER BY rank LIMIT 10
"""

JOIN_COVERAGE = """
WITH origins AS (SELECT DISTINCT Origin AS code FROM flight_records WHERE Origin IS NOT NULL),
known AS (SELECT 'airport_catalog' AS catalog, count(*) AS n FROM origins WHERE code IN (SELECT iata_code FROM airport_catalog WHERE iata_code IS NOT NULL)
  UNION ALL SELECT 'alt_airports', count(*) FROM origins WHERE code IN (SELECT trim(iata) FROM alt_airports WHERE iata IS NOT NULL))
SELECT catalog, (SELECT count(*) FROM origins), n, 100.0 * n / (SELECT count(*) FROM origins) FROM known
"""

DIM_ROUTE = f""",
places AS (SELECT code, arg_min(lat, (catalog, id)) AS lat, arg_min(lon, (catalog, id)) AS lon FROM (
    SELECT iata_code AS code, 1 AS catalog, id, latitude_deg AS lat, longitude_deg AS lon FROM airport_catalog
    UNION ALL SELECT iata, 2, airport_id, lat, lon FROM alt_airports) WHERE code <> '' GROUP BY code),
pairs AS (SELECT src_airport AS a, dst_airport AS b FROM ({HEADERLESS_LOAD}) UNION SELECT Origin, Dest FROM staged),
flown AS (SELECT Origin, Dest, {hround("avg(AirTime)", 0)}::BIGINT AS minutes, bool_or(Cancelled = 0) AS active FROM staged GROUP BY ALL)
SELECT a || '-' || b, a, b, 3958.8 * 2 * asin(sqrt(pow(sin(radians(q.lat - p.lat) / 2), 2)
    + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin(radians(q.lon - p.lon) / 2), 2))), minutes, coalesce(active, false)
FROM pairs LEFT JOIN flown ON Origin = a AND Dest = b LEFT JOIN places p ON p.code = a LEFT JOIN places q ON q.code = b
WHERE a <> b AND a <> '' AND b <> ''
"""


def all_queries() -> dict[str, str]:
    """Oracle SQL for each query it states, by query name."""
    return {
        "dedup_flights": with_chain(f"SELECT {_STAGED_LIST} FROM staged", "staged"),
        "runway_summary": RUNWAY_SUMMARY,
        "dim_airport": with_chain("SELECT * FROM dim_airport", "dim_airport"),
        "dim_weather": with_chain("SELECT * FROM dim_weather", "dim_weather"),
        "dim_carrier": with_chain("SELECT * FROM dim_carrier", "dim_carrier"),
        "dim_aircraft": with_chain("SELECT * FROM dim_aircraft", "dim_aircraft"),
        "fact_flights": with_chain("SELECT * FROM fact", "fact"),
        "mart_delay_analysis": with_chain("SELECT * FROM mart"),
        "carrier_on_time_ranking": with_chain(CARRIER_ON_TIME_RANKING),
        "punctuality_from_staging": with_chain(CARRIER_ON_TIME_RANKING),
        "delay_kpis": with_chain(DELAY_KPIS),
        "airport_hotspots": with_chain(AIRPORT_HOTSPOTS),
        "most_delayed_carriers": with_chain(MOST_DELAYED_CARRIERS),
        "network_totals": with_chain(NETWORK_TOTALS),
        "fleet_by_manufacturer": with_chain(FLEET_BY_MANUFACTURER, "dim_aircraft"),
        "least_delayed_carriers": with_chain(LEAST_DELAYED_CARRIERS),
        "monthly_delay_trend": with_chain(MONTHLY_DELAY_TREND),
        "carrier_list": with_chain(CARRIER_LIST, "dim_carrier"),
        "large_airports": with_chain(LARGE_AIRPORTS, "dim_airport"),
        "weekday_delay": with_chain(WEEKDAY_DELAY, "fact"),
        "manufacturer_delay": with_chain(MANUFACTURER_DELAY, "fact"),
        "weather_condition_delay": with_chain(WEATHER_CONDITION_DELAY, "fact"),
        "delay_cause_rows": with_chain(DELAY_CAUSE_ROWS, "fact"),
        "delay_cause_share": with_chain(DELAY_CAUSE_SHARE, "fact"),
        "tracker_details": with_chain(TRACKER_DETAILS, "fact"),
        "mart_delay_wide": with_chain(MART_DELAY_WIDE, "fact"),
        "dashboard_kpis": with_chain(DASHBOARD_KPIS, "fact"),
        "delay_cause_totals": with_chain(DELAY_CAUSE_TOTALS, "fact"),
        "monthly_volume_trend": with_chain(MONTHLY_VOLUME_TREND, "fact"),
        "origin_options": with_chain(airport_options("Origin"), "dim_airport"),
        "dest_options": with_chain(airport_options("Dest"), "dim_airport"),
        "connected_destinations": with_chain(airport_options("Dest", FROM_BUSIEST), "dim_airport"),
        "airline_options": with_chain(AIRLINE_OPTIONS, "dim_carrier"),
        "connected_airlines": with_chain(CONNECTED_AIRLINES, "staged"),
        "dim_route": with_chain(DIM_ROUTE, "staged"),
        "month_options": with_chain("SELECT DISTINCT month(FlightDate) FROM staged WHERE FlightDate IS NOT NULL", "staged"),
        "most_delayed_aircraft": with_chain(MOST_DELAYED_AIRCRAFT, "staged"),
        "join_coverage": JOIN_COVERAGE,
        "busiest_airports_enriched": f"SELECT rank, airport, name, municipality, iso_region, latitude_deg, longitude_deg, total_movements FROM ({BUSIEST_AIRPORTS}) LEFT JOIN airport_catalog ON airport = iata_code",
        "csv_export": "SELECT FlightDate, count(*) FROM flight_records GROUP BY FlightDate",
        "top_origins": TOP_ORIGINS,
        "top_destinations": TOP_DESTINATIONS,
        "airline_counts": AIRLINE_COUNTS,
        "top_tails": TOP_TAILS,
        "month_counts": MONTH_COUNTS,
        "daily_flight_counts": DAILY_FLIGHT_COUNTS,
        "delay_distribution": DELAY_DISTRIBUTION,
        "duplicate_key_count": DUPLICATE_KEY_COUNT,
        "unmatched_keys": UNMATCHED_KEYS,
        "busiest_airports": BUSIEST_AIRPORTS,
        "country_airports": COUNTRY_AIRPORTS,
        "duplicate_audit": DUPLICATE_AUDIT,
        "headerless_load": HEADERLESS_LOAD,
        "parquet_scan": f"SELECT {_STAGED_LIST} FROM flight_records",
    }

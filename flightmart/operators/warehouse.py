"""Warehouse builders: staged-flight dedup, six dimensions, the fact and two marts.

Each builder is a function of DataFrames. How to join a dimension is left to
Spark, which knows its size; the marts aggregate the fact to one row
per (day, carrier, origin) before touching any dimension, so the shuffles
after the first carry groups, not flights.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.exprs import (
    WIDE_ROWS,
    ascending_nulls_last,
    iso_date,
    keep_first_per_key,
    parts_for,
    present,
    round_half_away,
    strip_ws,
)
from flightmart.functions.lookups import CANCELLATION_REASONS, LOW_COST_CARRIERS, MAJOR_LEGACY_CARRIERS
from flightmart.schemas import FLIGHT_KEY, STAGED_COLUMNS

DELAY_THRESHOLD_MIN = 15


def dedup_flights(raw: DataFrame, key: list[str] = FLIGHT_KEY) -> DataFrame:
    """One row per natural flight key, preferring a row with a departure time.

    NULL key parts equal each other. Remaining ties go to the row that sorts
    first over all columns in table order, ascending with NULLs last, so the
    result does not depend on input order and a second pass changes nothing.

    The wide rows are dealt out once, in ranges of the key, and sorted only
    then. There are more parts the more rows there are, so that each is sorted
    in memory. Rows of a date stay close together, so they can be stored by date
    as they lie.
    """
    order = [F.col("DepTime").isNull().asc()] + ascending_nulls_last(raw.columns)
    return keep_first_per_key(raw.repartitionByRange(*parts_for(raw, WIDE_ROWS), *key), key, order)


def runway_summary(runways: DataFrame) -> DataFrame:
    """Per non-empty airport identifier: runway count and longest runway."""
    return (
        runways.where(present("airport_ident"))
        .groupBy("airport_ident")
        .agg(F.count(F.lit(1)).alias("runway_count"), F.max("length_ft").alias("max_runway_length_ft"))
    )


def dim_airport(airports: DataFrame, alt_airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Airport dimension: the two catalogs full-outer-joined on IATA code, plus runway figures.

    The first catalog wins column by column. Only 3-character keys are kept;
    since a matched pair shares its code, both sides are cut to such codes
    before the join. Repeated codes are kept (one row per matching pair).
    """
    a = airports.where(F.length("iata_code") == 3).select(
        F.col("iata_code").alias("a_code"), F.col("ident").alias("a_ident"), F.col("name").alias("a_name"),
        F.col("municipality").alias("a_city"), F.col("iso_region").alias("a_state"),
        F.col("iso_country").alias("a_country"), F.col("latitude_deg").alias("a_lat"),
        F.col("longitude_deg").alias("a_lon"), F.col("elevation_ft").alias("a_elev"),
    )
    b = alt_airports.where(F.length("iata") == 3).select(
        F.col("iata").alias("b_code"), F.col("name").alias("b_name"), F.col("city").alias("b_city"),
        F.col("country").alias("b_country"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"),
        F.col("altitude").alias("b_alt"), F.col("timezone").alias("b_tz"),
    )
    both = a.join(b, a.a_code == b.b_code, "full")
    rw = runway_summary(runways)
    joined = both.join(rw, both.a_ident == rw.airport_ident, "left")
    return joined.select(
        F.coalesce("a_code", "b_code").alias("airport_key"),
        F.coalesce("a_name", "b_name").alias("airport_name"),
        F.coalesce("a_city", "b_city").alias("city"),
        F.col("a_state").alias("state"),
        F.coalesce("a_country", "b_country").alias("country"),
        F.coalesce("a_lat", "b_lat").cast("double").alias("latitude"),
        F.coalesce("a_lon", "b_lon").cast("double").alias("longitude"),
        F.coalesce(F.col("a_elev"), F.col("b_alt").cast("double")).alias("elevation_ft"),
        F.coalesce(round_half_away("b_tz", 0).cast("long"), F.lit(0).cast("long")).alias("timezone_offset"),
        F.coalesce("runway_count", F.lit(0)).cast("long").alias("runway_count"),
        F.coalesce("max_runway_length_ft", F.lit(0)).cast("long").alias("max_runway_length_ft"),
    )


def weather_condition(precip: str = "precipitation_mm", temp_min: str = "temp_min_c"):
    p, t = F.col(precip), F.col(temp_min)
    return (
        F.when(p > 10, "Heavy Rain")
        .when(p > 1, "Rain")
        .when((p > 0) & (t < 0), "Snow")
        .otherwise("Clear")
    )


def dim_weather(weather: DataFrame) -> DataFrame:
    """One row per airport and day, preferring a row with ``temp_max``, with a condition label."""
    known = weather.where(F.col("airport_iata").isNotNull())
    keyed = known.withColumn("weather_key", F.concat(F.col("airport_iata"), F.lit("_"), iso_date("date")))
    order = [F.col("temp_max").isNull().asc()] + ascending_nulls_last(weather.columns)
    best = keep_first_per_key(keyed, ["weather_key"], order)
    return best.select(
        "weather_key",
        F.col("airport_iata").alias("airport_key"),
        F.col("date").alias("date_key"),
        F.col("temp_max").alias("temp_max_c"),
        F.col("temp_min").alias("temp_min_c"),
        F.col("precipitation").alias("precipitation_mm"),
        F.col("snowfall").alias("snowfall_cm"),
        F.col("wind_speed").alias("wind_speed_kmh"),
    ).withColumn("weather_condition", weather_condition())


def carrier_group(code):
    return (
        F.when(code.isin(*MAJOR_LEGACY_CARRIERS), "Major Legacy")
        .when(code.isin(*LOW_COST_CARRIERS), "Low-Cost Carrier")
        .otherwise("Regional Carrier")
    )


def dim_carrier(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Carriers seen in flights, named from the airline catalog (a shared code gives several rows)."""
    codes = flights.where(present("Reporting_Airline")).select(F.col("Reporting_Airline").alias("carrier_key")).distinct()
    cat = airlines.where(F.col("iata").isNotNull()).select(
        F.col("iata").alias("a_iata"), F.col("name").alias("a_name"), F.col("country").alias("a_country")
    )
    joined = codes.join(cat, codes.carrier_key == cat.a_iata, "left")
    return joined.select(
        "carrier_key",
        F.coalesce("a_name", "carrier_key").alias("carrier_name"),
        carrier_group(F.col("carrier_key")).alias("carrier_group"),
        F.coalesce("a_country", F.lit("United States")).alias("country"),
    ).distinct()


def manufacture_year(key):
    """Placeholder build year: 2015 plus the first 8 hex digits of SHA-256 of the key, mod 8."""
    bucket = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") % 8
    return (F.lit(2015) + bucket).cast("long")


def dim_aircraft(flights: DataFrame) -> DataFrame:
    """One row per trimmed tail number, with placeholder make, model and age.

    The warehouse passes its deduplicated flights: a tail that only a dropped
    duplicate carries is no aircraft of any flight in the fact, and gets no row.
    """
    tails = flights.select(strip_ws("Tail_Number").alias("aircraft_key"), "Reporting_Airline").where(
        present("aircraft_key")
    )
    per = tails.groupBy("aircraft_key").agg(
        F.coalesce(F.min("Reporting_Airline"), F.lit("UNKNOWN")).alias("carrier_key")
    )
    boeing = F.col("aircraft_key").startswith("N")
    year = manufacture_year(F.col("aircraft_key"))
    return per.select(
        "aircraft_key",
        "carrier_key",
        F.when(boeing, "Boeing").otherwise("Airbus").alias("manufacturer"),
        F.when(boeing, "B737-800").otherwise("A321NEO").alias("model"),
        F.lit("Jet").alias("aircraft_type"),
        F.when(boeing, 162).otherwise(220).cast("long").alias("capacity_seats"),
        year.alias("manufacture_year"),
        (F.lit(2026) - year).cast("long").alias("aircraft_age_years"),
    )


def dim_cancellation_reason(spark: SparkSession) -> DataFrame:
    """The five cancellation reason codes."""
    rows = F.array(*[F.struct(F.lit(c).alias("cancellation_code"), F.lit(d).alias("cancellation_desc"))
                     for c, d in CANCELLATION_REASONS])
    return spark.range(1).select(F.inline(rows))


MINUTE_COLUMNS = [
    ("DepDelay", "dep_delay_min"), ("ArrDelay", "arr_delay_min"), ("TaxiOut", "taxi_out_min"),
    ("TaxiIn", "taxi_in_min"), ("AirTime", "air_time_min"), ("ActualElapsedTime", "actual_elapsed_min"),
    ("CarrierDelay", "carrier_delay_min"), ("WeatherDelay", "weather_delay_min"),
    ("NASDelay", "nas_delay_min"), ("SecurityDelay", "security_delay_min"),
    ("LateAircraftDelay", "late_aircraft_delay_min"),
]

FACT_COLUMNS = [
    "flight_key", "flight_date", "carrier_key", "aircraft_key", "origin_airport_key", "dest_airport_key",
    "origin_weather_key", "dest_weather_key", "cancellation_code", "flight_number", "tail_number_sha256",
    "dep_delay_min", "arr_delay_min", "cancelled", "diverted", "distance_miles", "taxi_out_min",
    "taxi_in_min", "air_time_min", "actual_elapsed_min", "carrier_delay_min", "weather_delay_min",
    "nas_delay_min", "security_delay_min", "late_aircraft_delay_min",
]


def airport_keys(airports_dim: DataFrame) -> DataFrame:
    return airports_dim.select("airport_key").distinct()


def between_known_airports(staged: DataFrame, airports_dim: DataFrame) -> DataFrame:
    keys = airport_keys(airports_dim)
    s = staged.select(*STAGED_COLUMNS)
    s = s.join(keys.withColumnRenamed("airport_key", "Origin"), "Origin", "left_semi")
    return s.join(keys.withColumnRenamed("airport_key", "Dest"), "Dest", "left_semi").select(*STAGED_COLUMNS)


def null_key_order() -> list:
    """How flights with an incomplete key are ranked; the fact keeps the first."""
    return [F.col("DepDelay").isNull().asc()] + ascending_nulls_last(STAGED_COLUMNS)


def null_key_flights(staged: DataFrame, airports_dim: DataFrame) -> DataFrame:
    """For each date, the first of the flights that have an incomplete key; the first of all these enters the fact."""
    incomplete = reduce(or_, [F.col(k).isNull() for k in FLIGHT_KEY])
    return keep_first_per_key(between_known_airports(staged.where(incomplete), airports_dim), ["FlightDate"], null_key_order())


def fact_flights(staged: DataFrame, airports_dim: DataFrame) -> DataFrame:
    """Flights between known airports, one row per flight key, with surrogate keys."""
    return fact_rows(flights_of_fact(staged, airports_dim))


def flights_of_fact(staged: DataFrame, airports_dim: DataFrame) -> DataFrame:
    """The staged flights that enter the fact: those between known airports, one per flight key.

    ``staged`` holds each natural flight key once, so complete flight keys are
    unique as they are. A NULL key part makes the flight key NULL and all such
    rows collapse to one: the first that has ``DepDelay``, over the staged
    columns ascending with NULLs last. Only those rows are compared.
    """
    known = between_known_airports(staged, airports_dim)
    incomplete = reduce(or_, [F.col(k).isNull() for k in FLIGHT_KEY])
    return known.where(~incomplete).unionByName(
        keep_first_per_key(known.where(incomplete), [F.lit(1)], null_key_order()))


def fact_rows(flights: DataFrame) -> DataFrame:
    """Staged flights in the columns of the fact."""
    flight_key = F.concat(
        F.col("Reporting_Airline"), F.lit("_"), F.col("Flight_Number_Reporting_Airline").cast("string"),
        F.lit("_"), F.col("Origin"), F.lit("_"), F.col("Dest"), F.lit("_"),
        F.date_format("FlightDate", "yyyyMMdd"),
    )
    tail = strip_ws("Tail_Number")
    code = F.col("CancellationCode")
    out = flights.select(
        flight_key.alias("flight_key"),
        F.col("FlightDate").alias("flight_date"),
        F.col("Reporting_Airline").alias("carrier_key"),
        F.when(tail != "", tail).alias("aircraft_key"),
        F.col("Origin").alias("origin_airport_key"),
        F.col("Dest").alias("dest_airport_key"),
        F.concat(F.col("Origin"), F.lit("_"), iso_date("FlightDate")).alias("origin_weather_key"),
        F.concat(F.col("Dest"), F.lit("_"), iso_date("FlightDate")).alias("dest_weather_key"),
        F.when(code.isNull() | (code == ""), "N").otherwise(code).alias("cancellation_code"),
        F.col("Flight_Number_Reporting_Airline").alias("flight_number"),
        F.sha2(tail, 256).alias("tail_number_sha256"),
        *[round_half_away(F.col(src).cast("double"), 0).cast("long").alias(dst) for src, dst in MINUTE_COLUMNS[:2]],
        F.coalesce(F.col("Cancelled") == 1, F.lit(False)).alias("cancelled"),
        F.coalesce(F.col("Diverted") == 1, F.lit(False)).alias("diverted"),
        F.col("Distance").alias("distance_miles"),
        *[round_half_away(F.col(src).cast("double"), 0).cast("long").alias(dst) for src, dst in MINUTE_COLUMNS[2:]],
    )
    return out.select(*FACT_COLUMNS)


MART_COLUMNS = [
    "date_key", "carrier_name", "origin_airport_name", "origin_snowfall", "total_flights",
    "total_delayed_departures", "avg_dep_delay_minutes", "total_cancelled", "total_diverted",
]

CAUSES = [
    ("carrier", "carrier_delay_min"), ("weather", "weather_delay_min"), ("nas", "nas_delay_min"),
    ("security", "security_delay_min"), ("late_aircraft", "late_aircraft_delay_min"),
]


def _partial_groups(fact: DataFrame, with_causes: bool) -> DataFrame:
    """Map-side-combined partial aggregates per (day, carrier, origin)."""
    d = F.col("dep_delay_min")
    aggs = [
        F.count(F.lit(1)).alias("p_flights"),
        F.count_if(d > DELAY_THRESHOLD_MIN).alias("p_delayed"),
        F.sum(d).alias("p_delay_sum"),
        F.count(d).alias("p_delay_n"),
        F.count_if(F.col("cancelled")).alias("p_cancelled"),
        F.count_if(F.col("diverted")).alias("p_diverted"),
    ]
    if with_causes:
        aggs += [F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"p_{n}") for n, c in CAUSES]
    return fact.groupBy("flight_date", "carrier_key", "origin_airport_key", "origin_weather_key").agg(*aggs)


def _star(partial: DataFrame, carriers: DataFrame, airports_dim: DataFrame, weather_dim: DataFrame) -> DataFrame:
    c = carriers.select(F.col("carrier_key").alias("c_key"), "carrier_name")
    a = airports_dim.select(F.col("airport_key").alias("a_key"), F.col("airport_name").alias("origin_airport_name"))
    w = weather_dim.select(F.col("weather_key").alias("w_key"), "snowfall_cm", "precipitation_mm")
    j = partial.join(c, partial.carrier_key == c.c_key, "inner")
    j = j.join(a, j.origin_airport_key == a.a_key, "inner")
    return j.join(w, j.origin_weather_key == w.w_key, "left")


def _final_measures(with_causes: bool) -> list:
    m = [
        F.sum("p_flights").alias("total_flights"),
        F.sum("p_delayed").alias("total_delayed_departures"),
        F.try_divide(F.sum("p_delay_sum").cast("double"), F.sum("p_delay_n")).alias("avg_dep_delay_minutes"),
        F.sum("p_cancelled").alias("total_cancelled"),
        F.sum("p_diverted").alias("total_diverted"),
    ]
    if with_causes:
        m += [F.sum(f"p_{n}").alias(f"total_{c}") for n, c in CAUSES]
    return m


def mart_delay_analysis(fact: DataFrame, carriers: DataFrame, airports_dim: DataFrame, weather_dim: DataFrame) -> DataFrame:
    """Delay mart by day, carrier name, origin airport name and origin snowfall.

    Shared dimension keys count a flight once per matching row, as the star
    join does. The mean delay is exact: sums and counts of the partial groups
    are combined, which equals the mean over the joined flight rows.
    """
    j = _star(_partial_groups(fact, False), carriers, airports_dim, weather_dim)
    j = j.withColumn("origin_snowfall", F.coalesce(F.col("snowfall_cm"), F.lit(0.0)))
    return j.groupBy(
        F.col("flight_date").alias("date_key"), "carrier_name", "origin_airport_name", "origin_snowfall"
    ).agg(*_final_measures(False)).select(*MART_COLUMNS)


def mart_delay_wide(
    fact: DataFrame, carriers: DataFrame, airports_dim: DataFrame, weather_dim: DataFrame, holidays: DataFrame
) -> DataFrame:
    """The dashboard mart: keys, month, holiday flag, weather and delay-cause minute sums."""
    j = _star(_partial_groups(fact, True), carriers, airports_dim, weather_dim)
    # At most 22 holiday rows per calendar year.
    h = F.broadcast(holidays.select(F.col("date").alias("h_date")).distinct())
    j = j.join(h, j.flight_date == h.h_date, "left")
    grouped = j.groupBy(
        F.col("flight_date").alias("date_key"),
        F.col("carrier_key"),
        "carrier_name",
        F.col("origin_airport_key"),
        "origin_airport_name",
        F.month("flight_date").cast("long").alias("month"),
        F.col("h_date").isNotNull().alias("is_holiday"),
        F.coalesce(F.col("snowfall_cm"), F.lit(0.0)).alias("origin_snowfall"),
        F.col("precipitation_mm").alias("origin_precipitation"),
    ).agg(*_final_measures(True))
    return grouped

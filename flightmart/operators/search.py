"""Search-form options, flight search, risk scoring, display formatting and route weather.

All of these read staged flights, i.e. flight records deduplicated on the
natural flight key. User text is matched literally through Column
predicates, never spliced into SQL.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.exprs import (
    carrier_full_name,
    hhmm_text,
    lookup,
    present,
    round_half_away,
    top_k,
)
from flightmart.functions.lookups import AIRPORT_DISPLAY_NAMES
from flightmart.schemas import FLIGHT_KEY

DEFAULT_SEARCH_DATE = dt.date(2026, 5, 15)


def _norm(text: str | None) -> str | None:
    if text is None:
        return None
    t = text.strip().upper()
    return t or None


def airport_names(airports_dim: DataFrame) -> DataFrame:
    """Smallest dimension name per airport key."""
    return airports_dim.groupBy(F.col("airport_key")).agg(F.min("airport_name").alias("dim_name"))


def carrier_names(carriers: DataFrame) -> DataFrame:
    """Smallest dimension name per carrier key."""
    return carriers.groupBy(F.col("carrier_key")).agg(F.min("carrier_name").alias("dim_name"))


def airport_options(staged: DataFrame, airports_dim: DataFrame, role: str = "Origin") -> DataFrame:
    """Codes seen in one role ('Origin' or 'Dest'), labelled 'CODE - name'.

    The name is the fixed display name, else the smallest of (dimension name,
    city name, code) over the code's flights joined to its dimension rows.
    Flights are first reduced to one row per code, so the join sees codes.
    """
    city = f"{role}CityName"
    per_code = staged.where(present(role)).groupBy(F.col(role).alias("code")).agg(
        F.min(F.coalesce(F.col(city), F.col(role))).alias("fallback")
    )
    dims = airports_dim.select(F.col("airport_key").alias("code"), F.col("airport_name"))
    j = per_code.join(dims, "code", "left")
    name_source = j.groupBy("code").agg(F.min(F.coalesce("airport_name", "fallback")).alias("name_source"))
    name = F.coalesce(lookup(AIRPORT_DISPLAY_NAMES, "code"), F.col("name_source"), F.col("code"))
    return name_source.select("code", F.concat(F.col("code"), F.lit(" - "), name).alias("label")).orderBy("code")


def carrier_label(code: Column) -> Column:
    return F.concat(code, F.lit(" - "), F.coalesce(carrier_full_name(code), F.concat(code, F.lit(" Airlines"))))


def airline_options(staged: DataFrame, carriers: DataFrame) -> DataFrame:
    """One row per (code, carrier name) pair seen in staged flights, labelled by code."""
    codes = staged.where(present("Reporting_Airline")).select(F.col("Reporting_Airline").alias("code")).distinct()
    pairs = codes.join(carriers.select(F.col("carrier_key").alias("code"), "carrier_name"), "code").distinct()
    return pairs.select("code", carrier_label(F.col("code")).alias("label"), "carrier_name").orderBy(
        "code", "carrier_name"
    ).drop("carrier_name")


def month_options(staged: DataFrame) -> DataFrame:
    return (
        staged.where(F.col("FlightDate").isNotNull())
        .select(F.month("FlightDate").cast("long").alias("month"))
        .distinct()
        .orderBy("month")
    )


def connected_destinations(staged: DataFrame, airports_dim: DataFrame, origin: str | None) -> DataFrame:
    o = _norm(origin)
    s = staged.where(F.col("Origin") == F.lit(o)) if o else staged.where(F.lit(False))
    return airport_options(s, airports_dim, "Dest")


def connected_airlines(staged: DataFrame, origin: str | None) -> DataFrame:
    o = _norm(origin)
    s = staged.where(F.col("Origin") == F.lit(o)) if o else staged.where(F.lit(False))
    codes = s.where(present("Reporting_Airline")).select(F.col("Reporting_Airline").alias("code")).distinct()
    return codes.select("code", carrier_label(F.col("code")).alias("label")).orderBy("code")


@dataclass(frozen=True)
class SearchFilter:
    """Search filters; each applies only when given. Text is trimmed and upper-cased."""

    date: dt.date | None = DEFAULT_SEARCH_DATE
    q: str | None = None
    origin: str | None = None
    dest: str | None = None

    def apply(self, staged: DataFrame) -> DataFrame:
        s = staged
        if self.date is not None:
            # A bare date predicate reaches the scan and prunes date partitions.
            s = s.where(F.col("FlightDate") == F.lit(self.date))
        q = _norm(self.q)
        if q:
            s = s.where(F.upper("Tail_Number").contains(F.lit(q)) | F.upper("Reporting_Airline").contains(F.lit(q)))
        o = _norm(self.origin)
        if o:
            s = s.where(F.upper("Origin") == F.lit(o))
        d = _norm(self.dest)
        if d:
            s = s.where(F.upper("Dest") == F.lit(d))
        return s


def search_count(staged: DataFrame, f: SearchFilter = SearchFilter()) -> DataFrame:
    """Distinct flights matching the filters; a key with a NULL part is not counted."""
    return f.apply(staged).agg(F.count_distinct(*[F.col(c) for c in FLIGHT_KEY]).alias("total"))


SEARCH_COLUMNS = [
    "position", "FlightDate", "Reporting_Airline", "carrier_name", "Flight_Number_Reporting_Airline",
    "Tail_Number", "Origin", "origin_name", "Dest", "dest_name", "CRSDepTime", "DepTime", "CRSArrTime",
    "ArrTime", "DepDelay", "ArrDelay", "Cancelled", "Distance", "AirTime", "CRSElapsedTime",
]


def flight_search(
    staged: DataFrame, carriers: DataFrame, airports_dim: DataFrame,
    f: SearchFilter = SearchFilter(), now_hhmm: int = 0, k: int = 50,
) -> DataFrame:
    """Up to ``k`` matching flights, next departure first relative to ``now_hhmm``."""
    s = f.apply(staged)
    wait = F.pmod(F.coalesce(F.col("CRSDepTime"), F.lit(0)) - F.lit(now_hhmm) + F.lit(2400), F.lit(2400))
    order = [F.col("_wait").asc()] + [F.col(c).asc_nulls_last() for c in FLIGHT_KEY]
    first = s.withColumn("_wait", wait).orderBy(*order).limit(k)
    c = carrier_names(carriers).withColumnRenamed("carrier_key", "Reporting_Airline").withColumnRenamed("dim_name", "c_name")
    an = airport_names(airports_dim)
    o = an.select(F.col("airport_key").alias("Origin"), F.col("dim_name").alias("o_name"))
    d = an.select(F.col("airport_key").alias("Dest"), F.col("dim_name").alias("d_name"))
    j = first.join(c, "Reporting_Airline", "left").join(o, "Origin", "left").join(d, "Dest", "left")
    j = j.withColumn("carrier_name", F.coalesce("c_name", "Reporting_Airline"))
    j = j.withColumn("origin_name", F.coalesce("o_name", "OriginCityName", "Origin"))
    j = j.withColumn("dest_name", F.coalesce("d_name", "DestCityName", "Dest"))
    ranked = top_k(j, k, order, "position")
    return ranked.select(F.col("position").cast("int"), *SEARCH_COLUMNS[1:]).orderBy("position")


def risk_columns(delay: Column, cancelled: Column) -> list[Column]:
    """risk_score, risk_level and status from the departure delay and cancellation flag."""
    d = F.coalesce(delay, F.lit(0)).cast("long")
    is_cancelled = F.coalesce(cancelled == 1, F.lit(False))
    score = (
        F.when(is_cancelled, F.lit(99))
        .when(d > 30, F.least(F.lit(95), F.lit(70) + F.floor(d / 2)))
        .when(d > 10, F.least(F.lit(65), F.lit(30) + d))
        .otherwise(F.greatest(F.lit(5), F.abs(d)))
        .cast("long")
    )
    level = (
        F.when(is_cancelled, "CRITICAL").when(d > 30, "HIGH RISK").when(d > 10, "MEDIUM RISK").otherwise("LOW RISK")
    )
    status = F.when(is_cancelled, "Cancelled").when(d > 15, "Delayed").otherwise("On time")
    return [score.alias("risk_score"), level.alias("risk_level"), status.alias("status")]


def flight_risk(staged: DataFrame) -> DataFrame:
    return staged.select(
        *FLIGHT_KEY, "DepDelay", "Cancelled", *risk_columns(F.col("DepDelay"), F.col("Cancelled"))
    )


def display_columns(carrier_name: Column) -> list[Column]:
    """Display fields of a staged flight; ``carrier_name`` is its smallest dimension name."""
    dep = F.coalesce(F.col("DepTime"), F.col("CRSDepTime"))
    arr = F.coalesce(F.col("ArrTime"), F.col("CRSArrTime"))
    tail = F.col("Tail_Number")
    return [
        F.when(dep.isNull(), F.lit("08:00")).otherwise(hhmm_text(dep)).alias("dep_time"),
        F.when(arr.isNull(), F.lit("10:00")).otherwise(hhmm_text(arr)).alias("arr_time"),
        F.when(present(tail), tail).otherwise(F.lit("N/A")).alias("tail_num"),
        F.coalesce(F.col("DepDelay"), F.lit(0)).cast("long").alias("dep_delay"),
        F.coalesce(F.col("ArrDelay"), F.lit(0)).cast("long").alias("arr_delay"),
        F.coalesce(F.col("Distance").cast("long"), F.lit(500)).cast("long").alias("distance_miles"),
        F.coalesce(F.col("CRSElapsedTime").cast("long"), F.lit(120)).cast("long").alias("elapsed_min"),
        F.coalesce(carrier_full_name("Reporting_Airline"), carrier_name, F.col("Reporting_Airline")).alias("airline_name"),
        F.when(tail.startswith("N"), "Boeing Commercial Jet").otherwise("Airbus Commercial Jet").alias("aircraft_type"),
    ]


def flight_display(staged: DataFrame, carriers: DataFrame) -> DataFrame:
    c = carrier_names(carriers).withColumnRenamed("carrier_key", "Reporting_Airline")
    j = staged.join(c, "Reporting_Airline", "left")
    return j.select(*FLIGHT_KEY, *display_columns(F.col("dim_name")))


def _fmt1(c: Column, unit: str) -> Column:
    return F.when(c.isNotNull(), F.concat(F.format_string("%.1f", round_half_away(c, 1)), F.lit(unit)))


def route_weather(
    staged: DataFrame, carriers: DataFrame, airports_dim: DataFrame, weather_dim: DataFrame,
    date: dt.date = DEFAULT_SEARCH_DATE, origin: str | None = None, dest: str | None = None,
    now_hhmm: int = 1200,
) -> DataFrame:
    """Weather at both ends of a route on one date, formatted for display.

    A missing end is taken from the first search hit for the same filters.
    The roles are built as a two-row frame of (role, code) and joined to the
    weather dimension, so no flight rows pass through Spark's driver.
    """
    f = SearchFilter(date=date, origin=origin, dest=dest)
    first = flight_search(staged, carriers, airports_dim, f, now_hhmm, 1).select(
        F.col("Origin").alias("hit_origin"), F.col("Dest").alias("hit_dest")
    )
    o, d = _norm(origin), _norm(dest)
    roles = first.select(
        F.explode(F.array(
            F.struct(F.lit("origin").alias("role"), (F.lit(o) if o else F.col("hit_origin")).alias("airport_code")),
            F.struct(F.lit("dest").alias("role"), (F.lit(d) if d else F.col("hit_dest")).alias("airport_code")),
        )).alias("r")
    ).select("r.*")
    if o and d:
        roles = staged.sparkSession.createDataFrame([("origin", o), ("dest", d)], "role string, airport_code string")
    elif o or d:
        given = "origin" if o else "dest"
        fixed = staged.sparkSession.createDataFrame([(given, o or d)], "role string, airport_code string")
        roles = fixed.unionByName(roles.where(F.col("role") != given))
    w = weather_dim.where(F.col("date_key") == F.lit(date))
    j = roles.join(w, roles.airport_code == w.airport_key, "inner")
    cond = F.when(F.col("precipitation_mm") == 0, "Good for flying").otherwise("Light rain")
    return j.select(
        "role", "airport_code", F.col("date_key").alias("date"),
        _fmt1(F.col("temp_max_c"), " °C").alias("temp_max"),
        _fmt1(F.col("wind_speed_kmh"), " km/h").alias("wind_speed"),
        _fmt1(F.col("precipitation_mm"), " mm").alias("precipitation"),
        cond.alias("condition"),
    )

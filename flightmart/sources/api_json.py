"""Landed API payloads: daily weather responses and flight-status pages, flattened with from_json."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEATHER_ARRAYS = [
    ("temperature_2m_max", "temp_max", "double"), ("temperature_2m_min", "temp_min", "double"),
    ("precipitation_sum", "precipitation", "double"), ("rain_sum", "rain", "double"),
    ("snowfall_sum", "snowfall", "double"), ("wind_speed_10m_max", "wind_speed", "double"),
    ("weather_code", "weather_code", "double"),
]

WEATHER_RESULTS = (
    "array<struct<daily: struct<time: array<string>, "
    + ", ".join(f"{src}: array<{t}>" for src, _, t in WEATHER_ARRAYS)
    + ">>>"
)


def weather_json_flatten(payloads: DataFrame) -> DataFrame:
    """One row per requested airport and day of each landed weather response.

    The payload is one result or a list; the i-th result answers the i-th
    requested airport. A result without ``daily``, or whose eight arrays are
    not all as long as ``time``, gives no rows.
    """
    results = payloads.select(
        "request_id", "airports", F.posexplode(F.from_json("payload", WEATHER_RESULTS)).alias("airport_pos", "r")
    ).where(F.col("airport_pos") < F.size("airports"))
    daily = F.col("r.daily")
    n = F.size(daily["time"])
    same = F.lit(True)
    for src, _, _ in WEATHER_ARRAYS:
        same = same & (F.size(daily[src]) == n)
    ok = results.where(daily.isNotNull() & same)
    zipped = ok.select(
        "request_id", F.col("airport_pos").cast("int"), F.get(F.col("airports"), F.col("airport_pos")).alias("airport_iata"),
        F.posexplode(daily["time"]).alias("i", "t"), "r",
    )
    return zipped.select(
        "request_id", "airport_pos", "airport_iata",
        F.col("t").try_cast("date").alias("date"),
        *[
            (F.get(F.col("r.daily")[src], F.col("i")).cast("long") if out == "weather_code"
             else F.get(F.col("r.daily")[src], F.col("i"))).alias(out)
            for src, out, _ in WEATHER_ARRAYS
        ],
    )


def weather_as_staged(flat: DataFrame) -> DataFrame:
    """Flattened weather in the staged weather layout."""
    return flat.select(
        "date", "temp_max", "temp_min", "precipitation", "rain", "snowfall", "wind_speed", "weather_code", "airport_iata"
    )


PAGE_SCHEMA = (
    "struct<data: array<struct<flight_status: string, "
    "departure: struct<iata: string, airport: string, delay: double>, "
    "arrival: struct<iata: string, airport: string, delay: double>, "
    "airline: string, aircraft: string, flight: string>>>"
)


def _member(obj_json: Column, member: str, default: str) -> Column:
    """``obj.member`` of a nested JSON object; ``default`` when the object or member is absent or NULL-valued object."""
    has = F.array_contains(F.json_object_keys(obj_json), F.lit(member))
    return F.when(obj_json.isNull() | ~F.coalesce(has, F.lit(False)), F.lit(default)).otherwise(
        F.get_json_object(obj_json, f"$.{member}")
    )


def flight_json_flatten(pages: DataFrame, apply_defaults: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Flight-status pages flattened to staged flight rows in the monthly layout's names.

    Error pages and records without both airport codes give no rows; a page
    stored twice gives its rows twice. Date parts come from the request date.
    A NULL delay counts as 0. With ``apply_defaults``, an absent airline,
    aircraft or flight number takes the feed's placeholder values. ``keep`` names
    more columns to return: those of the pages, or position, a record's place in its page.
    """
    keys = F.json_object_keys("payload")
    ok = pages.where(~F.coalesce(F.array_contains(keys, F.lit("error")), F.lit(False)))
    recs = ok.select(
        "page_id", "request_date", *[c for c in keep if c != "position"],
        F.posexplode(F.from_json("payload", PAGE_SCHEMA)["data"]).alias("position", "d"),
    )
    d = F.col("d")
    dep_iata, arr_iata = d["departure"]["iata"], d["arrival"]["iata"]
    recs = recs.where(dep_iata.isNotNull() & (dep_iata != "") & arr_iata.isNotNull() & (arr_iata != ""))
    dep = F.coalesce(d["departure"]["delay"], F.lit(0.0))
    arr = F.coalesce(d["arrival"]["delay"], F.lit(0.0))
    cancelled = d["flight_status"] == "cancelled"
    rd = F.col("request_date")
    if apply_defaults:
        airline = _member(d["airline"], "iata", "UA")
        tail = _member(d["aircraft"], "registration", "N101UA")
        number = _member(d["flight"], "number", "100")
    else:
        airline = F.get_json_object(d["airline"], "$.iata")
        tail = F.get_json_object(d["aircraft"], "$.registration")
        number = F.get_json_object(d["flight"], "$.number")
    return recs.select(
        "page_id",
        rd.alias("FlightDate"),
        F.year(rd).cast("long").alias("Year"),
        F.month(rd).cast("long").alias("Month"),
        F.dayofmonth(rd).cast("long").alias("DayofMonth"),
        (F.weekday(rd) + 1).cast("long").alias("DayOfWeek"),
        airline.alias("Reporting_Airline"),
        tail.alias("Tail_Number"),
        number.alias("Flight_Number_Reporting_Airline"),
        dep_iata.alias("Origin"),
        d["departure"]["airport"].alias("OriginCityName"),
        arr_iata.alias("Dest"),
        d["arrival"]["airport"].alias("DestCityName"),
        dep.alias("DepDelay"),
        F.greatest(F.lit(0.0), dep).alias("DepDelayMinutes"),
        F.when(dep > 15, 1).otherwise(0).cast("long").alias("DepDel15"),
        arr.alias("ArrDelay"),
        F.greatest(F.lit(0.0), arr).alias("ArrDelayMinutes"),
        F.when(arr > 15, 1).otherwise(0).cast("long").alias("ArrDel15"),
        F.when(F.coalesce(cancelled, F.lit(False)), 1).otherwise(0).cast("long").alias("Cancelled"),
        F.when(F.coalesce(cancelled, F.lit(False)), "A").otherwise("").alias("CancellationCode"),
        *keep,
    )


def weather_request_plan(flights: DataFrame, airports: DataFrame, today: dt.date, batch_size: int = 50,
                         start: dt.date = dt.date(2026, 1, 1), last: dt.date = dt.date(2026, 5, 31)) -> DataFrame:
    """Weather requests: airports seen in flights with coordinates, in batches of ``batch_size``.

    Codes are both flight ends that occur in the catalog; coordinates come
    from the catalog row with the smallest id. The code list holds one row
    per airport, so numbering it in one ordered window is bounded by the
    airport universe, not by flights.
    """
    ends = flights.select(F.explode(F.array("Origin", "Dest")).alias("code")).where(
        F.col("code").isNotNull() & (F.col("code") != "")
    ).distinct()
    cat = airports.where(F.col("iata_code").isNotNull()).groupBy(F.col("iata_code").alias("code")).agg(
        F.min_by(F.struct("latitude_deg", "longitude_deg"), F.col("id")).alias("xy")
    )
    coded = ends.join(cat, "code")
    w = Window.orderBy("code")
    numbered = coded.withColumn("pos", F.row_number().over(w) - 1)
    batched = numbered.groupBy(F.floor(F.col("pos") / batch_size).cast("long").alias("batch_no")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "code", "xy"))).alias("items")
    )
    end = F.least(F.date_sub(F.lit(today), 2), F.lit(last))
    return batched.select(
        "batch_no",
        F.transform("items", lambda x: x["code"]).alias("airports"),
        F.transform("items", lambda x: x["xy"]["latitude_deg"]).alias("latitudes"),
        F.transform("items", lambda x: x["xy"]["longitude_deg"]).alias("longitudes"),
        F.lit(start).alias("start_date"),
        end.alias("end_date"),
    )

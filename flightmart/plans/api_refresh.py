"""Carry landed API pages and weather responses into the stored warehouse.

API rows become staged flights and weather like any others, and the refresh
rebuilds the dates that they touch. Each day's rows replace what an earlier
load of the same day has staged, so loads can be repeated and come in any order.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.plans import warehouse_build as wb
from flightmart.plans.refresh import Refresher
from flightmart.schemas import FLIGHT_LAYOUT, WEATHER_STAGED
from flightmart.sources import api_json, sinks
from flightmart.sources.csv_text import to_long
from flightmart.sources.landed import Landed
from flightmart.storage import TableStore, new_run_dir

LOAD = "api"


def staged_flights(pages: DataFrame) -> DataFrame:
    """Flight-status pages as staged flights: all layout columns, those that pages lack being NULL."""
    flat = api_json.flight_json_flatten(pages)
    have = {c: F.col(c) for c in flat.columns}
    have["Flight_Number_Reporting_Airline"] = F.expr(to_long("Flight_Number_Reporting_Airline"))
    return flat.select(*[have.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in FLIGHT_LAYOUT])


def staged_weather(payloads: DataFrame) -> DataFrame:
    """One-day weather responses as staged weather, marked with the day that was asked for."""
    asked = payloads.where("start_date = end_date")
    day = asked.select("request_id", F.concat(F.lit(f"{LOAD}-"), F.col("start_date").cast("string")).alias("load_id"))
    flat = api_json.weather_json_flatten(asked).join(day, "request_id")
    return flat.select(*WEATHER_STAGED.fieldNames(), "load_id")


def _start(spark: SparkSession, land: Landed, job: str) -> Refresher:
    """A refresher over a warehouse of the landed tables in a folder of its own."""
    store = TableStore(spark, new_run_dir(spark, job))
    inputs = wb.WarehouseInputs.from_landed(land)
    wb.build_warehouse(spark, inputs, store)
    return Refresher(spark, store, inputs)


def api_warehouse_refresh(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Load the API rows of one day, or of all days, into the warehouse.

    Returns the fact rows of the loaded days with the weather condition at their origin.
    """
    land = Landed(spark, folder)
    refresher = _start(spark, land, "api_warehouse_refresh")
    pages, payloads = land.flight_pages, land.weather_payloads
    if day is not None:
        pages, payloads = pages.where(F.col("request_date") == F.lit(day)), payloads.where(F.col("start_date") == F.lit(day))
    try:
        tables = refresher.rebuild(*refresher.append(staged_flights(pages), staged_weather(payloads), LOAD))
        refresher.audit(tables)
    finally:
        refresher.log_run(land.run_log, dt.datetime.now(dt.timezone.utc), "scheduled")
    weather = tables["dim_weather"].select(
        F.col("weather_key").alias("origin_weather_key"), F.col("weather_condition").alias("origin_weather_condition"))
    days = pages.select(F.col("request_date").alias("flight_date")).distinct()
    columns = ["flight_key", "flight_date", "carrier_key", "aircraft_key", "origin_airport_key", "dest_airport_key",
               "origin_weather_key", "dest_weather_key", "cancellation_code", "flight_number", "tail_number_sha256",
               "dep_delay_min", "arr_delay_min", "cancelled", "origin_weather_condition"]
    return tables["fact_flights"].join(days, "flight_date", "left_semi").join(weather, "origin_weather_key", "left").select(*columns)


def api_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Load every day that has landed pages but no staged flights; one logged run per day.

    A day whose pages hold no flight fails and changes nothing. The other days
    are appended and refreshed together, since each rebuild has a fixed cost.
    """
    land = Landed(spark, folder)
    return catch_up(_start(spark, land, "api_catch_up"), land.flight_pages, land.weather_payloads, land.run_log)


def catch_up(refresher: Refresher, pages: DataFrame, payloads: DataFrame, run_log: DataFrame) -> DataFrame:
    """See :func:`api_catch_up`: run_date, status, flight_rows, weather_rows and fact_rows of every missed day."""
    spark, store = refresher.spark, refresher.store
    have = store.read("stg_flights").select(F.col("FlightDate").alias("run_date")).distinct()
    missed = pages.select(F.col("request_date").alias("run_date")).distinct().join(have, "run_date", "left_anti")
    flights = staged_flights(pages.join(missed, pages.request_date == missed.run_date, "left_semi"))
    n_flights = flights.groupBy(F.col("FlightDate").alias("run_date")).agg(F.count("*").alias("flight_rows"))
    weather = staged_weather(payloads)
    asked = F.expr(f"try_cast(substring(load_id, {len(LOAD) + 2}) as date)")
    n_weather = weather.groupBy(asked.alias("run_date")).agg(F.count("*").alias("weather_rows"))
    # One row per missed day.
    runs = [tuple(r) for r in missed.join(n_flights, "run_date", "left").join(n_weather, "run_date", "left").select(
        "run_date", F.when(F.col("flight_rows") > 0, "success").otherwise("failed"),
        F.coalesce("flight_rows", F.lit(0)),
        F.when(F.col("flight_rows") > 0, F.coalesce("weather_rows", F.lit(0))).otherwise(0)).orderBy("run_date").collect()]
    schema = "run_date date, status string, flight_rows bigint, weather_rows bigint"
    loaded = [day for day, status, _, _ in runs if status == "success"]
    try:
        if loaded:
            refresher.audit(refresher.rebuild(*refresher.append(flights, weather.where(asked.isin(loaded)), LOAD)))
    finally:
        if runs:
            now = dt.datetime.now(dt.timezone.utc)
            refresher.log_rows(run_log, reduce(DataFrame.union, [sinks.run_log_row(spark, now, "scheduled") for _ in runs]))
    facts = wb.read_tables(store)["fact_flights"].where("flight_key is not null").groupBy(
        F.col("flight_date").alias("run_date")).agg(F.count("*").alias("fact_rows"))
    return spark.createDataFrame(runs, schema).join(facts, "run_date", "left").withColumn(
        "fact_rows", F.coalesce("fact_rows", F.lit(0).cast("long")))

"""End-to-end jobs: full build, daily refresh, API ingest, ingestion timeline and page panels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.exprs import number_rows
from flightmart.operators import analytics as an, fleet, profiling as pf, search as se, warehouse as wh
from flightmart.plans import warehouse_build as wb
from flightmart.plans.file_ledger import ledger_of, reported_flights
from flightmart.plans.refresh import Refresher, daily_refresh as refresh_day, latest_daily_file_day
from flightmart.schemas import FLIGHT_COLUMNS, FLIGHT_KEY
from flightmart.sources import api_json, flight_files as ff, sinks
from flightmart.sources.landed import Landed
from flightmart.storage import TableStore, new_run_dir


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full build into a fresh run folder; one row per stored table with its row count."""
    store = TableStore(spark, new_run_dir(spark, "build_warehouse"))
    tables = wb.build_warehouse(spark, wb.WarehouseInputs.from_landed(Landed(spark, folder)), store)
    return wb.table_counts(spark, tables)


def punctuality_from_staging(spark: SparkSession, folder: str) -> DataFrame:
    """From landed flights and catalogs to the carrier on-time ranking, in one lazy plan."""
    land = Landed(spark, folder)
    staged = wh.dedup_flights(land.flight_records)
    airports = wh.dim_airport(land.airport_catalog, land.alt_airports, land.runway_catalog)
    # The carrier code is part of the dedup key, so raw rows hold exactly the staged carriers;
    # reading them from the raw rows keeps the plan to a single dedup.
    carriers = wh.dim_carrier(land.flight_records, land.airline_catalog)
    weather = wh.dim_weather(land.weather_daily)
    fact = wh.fact_flights(staged, airports)
    mart = wh.mart_delay_analysis(fact, carriers, airports, weather)
    return an.carrier_on_time_ranking(mart)


def aircraft_cumulative_hours(spark: SparkSession, folder: str) -> DataFrame:
    t = wb.read_tables(wb.stored_warehouse(spark, folder))
    return fleet.aircraft_cumulative_hours(t["stg_flights"])


def daily_refresh(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Start from a full build, load one day's files and weather, refresh the touched dates.

    Without ``day``, the latest day that has daily flight files is loaded.
    Returns the fact rows of the dates the day's records fall on.
    """
    land = Landed(spark, folder)
    store = TableStore(spark, new_run_dir(spark, "daily_refresh"))
    inputs = wb.WarehouseInputs.from_landed(land)
    wb.build_warehouse(spark, inputs, store)
    lines = land.flight_files
    d = day or latest_daily_file_day(lines)
    fact, _ = refresh_day(Refresher(spark, store, inputs), lines, land.weather_payloads, d, land.run_log)
    return fact


def api_daily_ingest(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Flatten one day's API flight pages and weather responses, export them as CSV, append to staging."""
    land = Landed(spark, folder)
    store = TableStore(spark, new_run_dir(spark, "api_daily_ingest"))
    pages = land.flight_pages
    d = day or pages.agg(F.max("request_date")).first()[0]
    store.replace("etl_execution_logs", land.run_log)
    try:
        flights = api_json.flight_json_flatten(pages.where(F.col("request_date") == F.lit(d)))
        req = land.weather_payloads.where((F.col("start_date") == F.lit(d)) & (F.col("end_date") == F.lit(d)))
        weather = api_json.weather_json_flatten(req)
        stamp = d.isoformat()
        flights.write.options(**sinks.CSV_WRITE).mode("errorifexists").csv(f"{store.root}/export/flights_{stamp}")
        api_json.weather_as_staged(weather).write.options(**sinks.CSV_WRITE).mode("errorifexists").csv(
            f"{store.root}/export/weather_{stamp}"
        )
        f_rows = store.append("stg_flights_api", flights)
        w_rows = store.append("stg_weather_api", weather)
    finally:
        # A run that fails is logged too.
        store.append("etl_execution_logs", sinks.run_log_row(spark, dt.datetime.now(dt.timezone.utc), "scheduled"))
    return spark.createDataFrame([("flights", f_rows.count()), ("weather", w_rows.count())], "kind string, rows bigint")


def ingestion_timeline(spark: SparkSession, folder: str, since: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Each logged run with that day's staged flight count, plus a scheduled row for unlogged flight days.

    Flight files are read once; later calls find their flights in the ledger.
    """
    land = Landed(spark, folder)
    # Deduplication keeps one row per flight key, so distinct keys give its counts.
    recent = lambda flights: flights.select(*FLIGHT_KEY).where(F.col("FlightDate") >= F.lit(since))
    keys = recent(land.flight_records).unionByName(
        recent(reported_flights(ledger_of(spark, folder), land.flight_files))).distinct()
    counts = keys.groupBy(
        F.date_format("FlightDate", "yyyy-MM-dd").alias("fdate")
    ).agg(F.count(F.lit(1)).alias("flight_count"))
    log = land.run_log.select(F.col("log_date").alias("fdate"), "run_mode", F.col("log_timestamp").alias("ts"))
    logged = log.join(counts, "fdate", "left").select(
        "fdate", "run_mode", F.coalesce("flight_count", F.lit(0)).alias("flight_count"), "ts"
    )
    unlogged = counts.join(log.select("fdate").distinct(), "fdate", "left_anti").select(
        "fdate", F.lit("Scheduled job (06:00:00)").alias("run_mode"), "flight_count",
        F.to_timestamp(F.concat(F.col("fdate"), F.lit("T06:00:00Z"))).alias("ts"),
    )
    rows = logged.unionByName(unlogged)
    # One row per logged run or flight day: bounded by the calendar.
    return number_rows(rows, [F.col("ts").desc_nulls_last(), F.col("fdate").desc_nulls_last(),
                              F.col("run_mode").asc_nulls_last()]).select(
        F.col("position").cast("int"), "fdate", "run_mode", "flight_count", "ts"
    )


def flight_search_page(spark: SparkSession, folder: str, date: dt.date | None = se.DEFAULT_SEARCH_DATE,
                       q: str | None = None, origin: str | None = None, dest: str | None = None,
                       now_hhmm: int = 1200) -> DataFrame:
    """One search request: count plus up to fifty next flights with risk and display fields."""
    t = wb.read_tables(wb.stored_warehouse(spark, folder))
    f = se.SearchFilter(date, q, origin, dest)
    hits = se.flight_search(t["stg_flights"], t["dim_carrier"], t["dim_airport"], f, now_hhmm)
    total = se.search_count(t["stg_flights"], f).withColumn("one", F.lit(1))
    shown = hits.select(
        "position", *FLIGHT_KEY, *se.risk_columns(F.col("DepDelay"), F.col("Cancelled")),
        *se.display_columns(F.col("carrier_name")),
    )
    # At most fifty rows: the window counts the returned page.
    shown = shown.withColumn("returned", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))).withColumn("one", F.lit(1))
    # ``total`` is a single-row global aggregate.
    j = shown.join(F.broadcast(total), "one", "left")
    found = F.when(F.coalesce(F.col("total"), F.lit(0)) == 0, F.col("returned")).otherwise(F.col("total"))
    return j.select(
        "position", *FLIGHT_KEY, "risk_score", "risk_level", "status", "dep_time", "arr_time", "tail_num",
        "airline_name", found.cast("long").alias("total_found"),
    ).orderBy("position")


def stats_panel(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """The statistics page as one row of JSON panels under one filter set."""
    t = wb.read_tables(wb.stored_warehouse(spark, folder))
    f = an.StatsFilter(**filters)
    mart = t["mart_delay_analysis"]
    panels = {
        "totals": an.network_totals(t["dim_airport"], t["dim_carrier"]),
        "kpis": an.delay_kpis(mart, f),
        "fleet": an.fleet_by_manufacturer(t["dim_aircraft"]),
        "carriers": an.least_delayed_carriers(mart, f),
        "months": an.monthly_delay_trend(mart, f),
        "hotspots": an.airport_hotspots(mart, f),
        "aircraft": pf.most_delayed_aircraft(t["stg_flights"]),
        "timeline": ingestion_timeline(spark, folder),
    }
    return _panel_rows(panels)


def analytics_panel(spark: SparkSession, folder: str, role: str = "tracker", **filters) -> DataFrame:
    """The dashboard page as one row of JSON panels under one filter set."""
    t = wb.read_tables(wb.stored_warehouse(spark, folder))
    wide = wb.stored_wide_mart(spark, folder)
    f = an.DashboardFilter(**filters)
    panels = {
        "kpis": an.dashboard_kpis(wide, f),
        "causes": an.delay_cause_totals(wide, f),
        "monthly": an.monthly_volume_trend(wide, f),
        "precipitation": an.precipitation_impact(wide, f),
        "tracker": an.tracker_details(t["fact_flights"], t["dim_carrier"], t["dim_airport"], role,
                                      f.carrier_key, f.origin_airport_key),
    }
    return _panel_rows(panels)


def _panel_rows(panels: dict[str, DataFrame]) -> DataFrame:
    """One row per panel: its name, row count and rows as a JSON array (each panel is bounded)."""
    parts = []
    for name, df in panels.items():
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.to_json(F.collect_list(F.struct(*[F.col(f"`{c}`") for c in df.columns]))).alias("rows_json"),
        ).select(F.lit(name).alias("panel"), "rows", "rows_json"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

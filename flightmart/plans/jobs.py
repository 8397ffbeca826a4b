"""Jobs over a folder of landed tables, one per query the product serves.

Each job takes ``(spark, folder)``, where ``folder`` holds the landed tables
(``flight_records.parquet`` and the rest), and returns a DataFrame. Jobs that
need the warehouse use the one built from that folder in this application,
building and storing it on first use; the rest read the landed tables.
Parameters of a query are keyword arguments with the product's defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators import analytics as an
from flightmart.operators import calendar, connections, delay_effects as effects, forecast, places
from flightmart.operators import profiling as pf
from flightmart.operators import quality as qa
from flightmart.operators import search as se
from flightmart.operators import warehouse as wh
from flightmart.plans.file_ledger import ledger_of, reported_flights
from flightmart.plans.warehouse_build import read_tables, stored_warehouse, stored_wide_mart
from flightmart.schemas import STAGED_COLUMNS
from flightmart.sources.landed import Landed
from flightmart.sources.routes import headerless_load
from flightmart.storage import TableStore, new_run_dir


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(stored_warehouse(spark, folder))


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["stg_flights"]


# --- warehouse tables -------------------------------------------------------

def dedup_flights(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder).select(*STAGED_COLUMNS)


def runway_summary(spark: SparkSession, folder: str) -> DataFrame:
    return wh.runway_summary(Landed(spark, folder).runway_catalog)


def dim_airport(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["dim_airport"]


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["dim_date"]


def holiday_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.holiday_calendar(calendar.flight_years(Landed(spark, folder).flight_records))


def dim_date_holidays(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    hol = calendar.holiday_calendar(calendar.flight_years(t["stg_flights"]))
    d = calendar.dim_date_with_holidays(t["dim_date"], hol)
    return d.select("date_key", "day_of_week", "day_name", "is_weekend", "is_holiday", "holiday_name", "season")


def dim_weather(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["dim_weather"]


def dim_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["dim_carrier"]


def dim_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["dim_aircraft"]


def dim_cancellation_reason(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["dim_cancellation_reason"]


def fact_flights(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["fact_flights"]


def mart_delay_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["mart_delay_analysis"]


def mart_delay_wide(spark: SparkSession, folder: str) -> DataFrame:
    return stored_wide_mart(spark, folder)


# --- statistics page (delay mart) -------------------------------------------

def _mart(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["mart_delay_analysis"]


def carrier_on_time_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return an.carrier_on_time_ranking(_mart(spark, folder))


def delay_kpis(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return an.delay_kpis(_mart(spark, folder), an.StatsFilter(**filters))


def least_delayed_carriers(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return an.least_delayed_carriers(_mart(spark, folder), an.StatsFilter(**filters))


def monthly_delay_trend(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return an.monthly_delay_trend(_mart(spark, folder), an.StatsFilter(**filters))


def airport_hotspots(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return an.airport_hotspots(_mart(spark, folder), an.StatsFilter(**filters))


def most_delayed_carriers(spark: SparkSession, folder: str) -> DataFrame:
    return an.most_delayed_carriers(_mart(spark, folder))


def snowfall_impact(spark: SparkSession, folder: str) -> DataFrame:
    return an.snowfall_impact(_mart(spark, folder))


def network_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return an.network_totals(t["dim_airport"], t["dim_carrier"])


def fleet_by_manufacturer(spark: SparkSession, folder: str) -> DataFrame:
    return an.fleet_by_manufacturer(_tables(spark, folder)["dim_aircraft"])


def carrier_list(spark: SparkSession, folder: str) -> DataFrame:
    return an.carrier_list(_tables(spark, folder)["dim_carrier"])


def large_airports(spark: SparkSession, folder: str) -> DataFrame:
    return an.large_airports(_tables(spark, folder)["dim_airport"], Landed(spark, folder).airport_catalog)


def most_delayed_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return pf.most_delayed_aircraft(_staged(spark, folder))


# --- dashboard page (wide mart) ---------------------------------------------

def dashboard_kpis(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return an.dashboard_kpis(stored_wide_mart(spark, folder), an.DashboardFilter(**filters))


def delay_cause_totals(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return an.delay_cause_totals(stored_wide_mart(spark, folder), an.DashboardFilter(**filters))


def monthly_volume_trend(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return an.monthly_volume_trend(stored_wide_mart(spark, folder), an.DashboardFilter(**filters))


def precipitation_impact(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return an.precipitation_impact(stored_wide_mart(spark, folder), an.DashboardFilter(**filters))


def tracker_details(spark: SparkSession, folder: str, role: str = "tracker", carrier: str | None = None,
                    airport: str | None = None) -> DataFrame:
    t = _tables(spark, folder)
    return an.tracker_details(t["fact_flights"], t["dim_carrier"], t["dim_airport"], role, carrier, airport)


# --- fact analyses -----------------------------------------------------------

def weekday_delay(spark: SparkSession, folder: str) -> DataFrame:
    return an.weekday_delay(_tables(spark, folder)["fact_flights"])


def manufacturer_delay(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return an.manufacturer_delay(t["fact_flights"], t["dim_aircraft"])


def weather_condition_delay(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return an.weather_condition_delay(t["fact_flights"], t["dim_weather"])


def delay_cause_share(spark: SparkSession, folder: str) -> DataFrame:
    return an.delay_cause_share(_tables(spark, folder)["fact_flights"])


def delay_cause_rows(spark: SparkSession, folder: str) -> DataFrame:
    return an.delay_cause_rows(_tables(spark, folder)["fact_flights"])


def route_great_circle_distance(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return an.route_great_circle_distance(t["stg_flights"], t["dim_airport"])


def arrival_delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return an.arrival_delay_quantiles(Landed(spark, folder).flight_records)


# --- search form and search ---------------------------------------------------

def origin_options(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return se.airport_options(t["stg_flights"], t["dim_airport"], "Origin")


def dest_options(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return se.airport_options(t["stg_flights"], t["dim_airport"], "Dest")


def airline_options(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return se.airline_options(t["stg_flights"], t["dim_carrier"])


def month_options(spark: SparkSession, folder: str) -> DataFrame:
    return se.month_options(_staged(spark, folder))


def _origin(staged: DataFrame, origin: str | None) -> str | None:
    """The given origin, or the one with the most flights."""
    if origin is not None:
        return origin
    busiest = staged.groupBy("Origin").count().orderBy(F.desc("count"), "Origin").first()
    return busiest and busiest["Origin"]


def connected_destinations(spark: SparkSession, folder: str, origin: str | None = None) -> DataFrame:
    t = _tables(spark, folder)
    return se.connected_destinations(t["stg_flights"], t["dim_airport"], _origin(t["stg_flights"], origin))


def connected_airlines(spark: SparkSession, folder: str, origin: str | None = None) -> DataFrame:
    staged = _staged(spark, folder)
    return se.connected_airlines(staged, _origin(staged, origin))


def search_count(spark: SparkSession, folder: str, date: dt.date | None = se.DEFAULT_SEARCH_DATE,
                 q: str | None = None, origin: str | None = None, dest: str | None = None) -> DataFrame:
    return se.search_count(_staged(spark, folder), se.SearchFilter(date, q, origin, dest))


def flight_search(spark: SparkSession, folder: str, date: dt.date | None = se.DEFAULT_SEARCH_DATE,
                  q: str | None = None, origin: str | None = None, dest: str | None = None,
                  now_hhmm: int = 1200) -> DataFrame:
    t = _tables(spark, folder)
    return se.flight_search(t["stg_flights"], t["dim_carrier"], t["dim_airport"],
                            se.SearchFilter(date, q, origin, dest), now_hhmm)


def flight_risk(spark: SparkSession, folder: str) -> DataFrame:
    return se.flight_risk(_staged(spark, folder))


def flight_display(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return se.flight_display(t["stg_flights"], t["dim_carrier"])


def route_weather(spark: SparkSession, folder: str, date: dt.date = se.DEFAULT_SEARCH_DATE,
                  origin: str | None = None, dest: str | None = None, now_hhmm: int = 1200) -> DataFrame:
    t = _tables(spark, folder)
    return se.route_weather(
        t["stg_flights"], t["dim_carrier"], t["dim_airport"], t["dim_weather"], date, origin, dest, now_hhmm)


def one_stop_connections(spark: SparkSession, folder: str, least_wait: int = 45, most_wait: int = 240) -> DataFrame:
    return connections.one_stop_connections(_staged(spark, folder), least_wait, most_wait)


def delay_propagation(spark: SparkSession, folder: str) -> DataFrame:
    return connections.delay_propagation(_staged(spark, folder))


def delay_forecast(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2026, 5, 1)) -> DataFrame:
    """Flights from ``cutoff`` on with the probability that they leave late, learned from those before."""
    t = _tables(spark, folder)
    store = TableStore(spark, new_run_dir(spark, "delay_forecast"))
    described = store.replace("described_flights", forecast.described_flights(t["stg_flights"], t["dim_weather"]))
    return forecast.delay_forecast(described, cutoff)


def delay_effects(spark: SparkSession, folder: str, penalty: float = 10.0) -> DataFrame:
    """Delay that each carrier, airport, hour and weather condition stands for, with the other three held equal."""
    t = _tables(spark, folder)
    store = TableStore(spark, new_run_dir(spark, "delay_effects"))
    return effects.delay_effects(store.replace("delay_groups", effects.delay_groups(t["stg_flights"], t["dim_weather"])), penalty)


def _places(land: Landed) -> DataFrame:
    return places.airport_places(land.airport_catalog, land.alt_airports)


def dim_route(spark: SparkSession, folder: str) -> DataFrame:
    """Published and flown routes with distance and usual flight time; stored as table dim_route."""
    land, store = Landed(spark, folder), TableStore(spark, new_run_dir(spark, "dim_route"))
    return store.replace("dim_route", places.dim_route(headerless_load(land.route_lines), _staged(spark, folder), _places(land)))


def weather_gap_fill(spark: SparkSession, folder: str, miles: float = 200.0) -> DataFrame:
    """Weather for every airport and flight day, landed files included; stored as table weather_filled.

    The measured weather stays as it is.
    """
    land, store = Landed(spark, folder), TableStore(spark, new_run_dir(spark, "weather_gap_fill"))
    days = ["FlightDate", "Origin", "Dest"]
    flights = land.flight_records.select(*days).unionByName(
        reported_flights(ledger_of(spark, folder), land.flight_files).select(*days))
    return store.replace("weather_filled", places.fill_weather_gaps(flights, wh.dim_weather(land.weather_daily), _places(land), miles))


# --- profiling over landed flight records -------------------------------------

def daily_flight_counts(spark: SparkSession, folder: str, start_date: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    return pf.daily_flight_counts(Landed(spark, folder).flight_records, start_date)


def top_origins(spark: SparkSession, folder: str) -> DataFrame:
    return pf.top_codes(Landed(spark, folder).flight_records, "Origin", 15)


def top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return pf.top_codes(Landed(spark, folder).flight_records, "Dest", 15)


def airline_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pf.airline_counts(Landed(spark, folder).flight_records)


def top_tails(spark: SparkSession, folder: str) -> DataFrame:
    return pf.top_tails(Landed(spark, folder).flight_records)


def month_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pf.month_counts(Landed(spark, folder).flight_records)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return pf.column_profile(Landed(spark, folder).flight_records)


def delay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return pf.delay_distribution(Landed(spark, folder).flight_records)


def duplicate_key_count(spark: SparkSession, folder: str) -> DataFrame:
    land = Landed(spark, folder)
    return pf.duplicate_key_count(land.flight_records, land.weather_daily)


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    land = Landed(spark, folder)
    return pf.join_coverage(land.flight_records, land.airport_catalog, land.alt_airports)


def unmatched_keys(spark: SparkSession, folder: str) -> DataFrame:
    land = Landed(spark, folder)
    return pf.unmatched_keys(land.flight_records, land.airport_catalog)


def duplicate_audit(spark: SparkSession, folder: str, date: dt.date = dt.date(2026, 5, 15)) -> DataFrame:
    return pf.duplicate_audit(Landed(spark, folder).flight_records, date)


def busiest_airports(spark: SparkSession, folder: str) -> DataFrame:
    return pf.busiest_airports(Landed(spark, folder).flight_records)


def busiest_airports_enriched(spark: SparkSession, folder: str) -> DataFrame:
    land = Landed(spark, folder)
    return pf.busiest_airports_enriched(pf.busiest_airports(land.flight_records), land.airport_catalog)


def country_airports(spark: SparkSession, folder: str, codes: list[str] | None = None) -> DataFrame:
    return pf.country_airports(Landed(spark, folder).airport_catalog, codes)


# --- audits -------------------------------------------------------------------

def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return qa.check_primary_keys(_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return qa.check_foreign_keys(_tables(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return qa.check_domains(_tables(spark, folder)["fact_flights"])


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    return qa.check_not_empty(_tables(spark, folder)["fact_flights"])


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All audits of the warehouse; each call stores its report and verdict in a folder of its own."""
    store = TableStore(spark, new_run_dir(spark, "quality_report"))
    report = store.replace("quality_report", qa.quality_report(_tables(spark, folder)))
    store.replace("quality_verdict", qa.verdict(report))
    return report


# --- table inspection ---------------------------------------------------------

def table_census(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Row count of each named landed table; a missing table is reported and skipped."""
    from flightmart.sources.landed import LANDED_TABLES, read_table, table_path
    from flightmart.storage import path_exists

    wanted = names or LANDED_TABLES
    tables = {n: (read_table(spark, folder, n) if path_exists(spark, table_path(folder, n)) else None) for n in wanted}
    return pf.table_census(spark, tables)


def table_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows of each landed table, the first eight columns as JSON."""
    from flightmart.sources.landed import LANDED_TABLES, read_table

    return pf.table_sample({n: read_table(spark, folder, n) for n in LANDED_TABLES})

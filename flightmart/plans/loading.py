"""Loading and export jobs: CSV flight files, the route file, API payloads, sinks.

Each job stores what it loads in a fresh run folder under the shared
checkpoint folder and returns the stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators import warehouse as wh
from flightmart.schemas import FLIGHT_COLUMNS, FLIGHT_KEY, STAGED_COLUMNS, flight_struct
from flightmart.sources import api_json, file_audit, flight_files as ff, routes, sinks
from flightmart.sources.landed import Landed
from flightmart.storage import TableStore, new_run_dir


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, job))


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly staged flights as they are, with the columns later jobs read."""
    return Landed(spark, folder).flight_records.select(*STAGED_COLUMNS)


CSV_LOAD_COLUMNS = [
    "FlightDate", "Reporting_Airline", "Tail_Number", "Flight_Number_Reporting_Airline", "Origin",
    "OriginCityName", "Dest", "DepTime", "DepDelay", "ArrDelay", "Cancelled",
]


def csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every flight CSV file into a staged table that keeps all header columns as text."""
    store = _store(spark, "csv_load")
    text = ff.records_as_text(Landed(spark, folder).flight_files)
    stored = store.replace("stg_flights_text", text)
    return stored.select("file_name", "record_no", *CSV_LOAD_COLUMNS)


CONFORM_COLUMNS = ["file_name", "record_no"] + STAGED_COLUMNS[:6] + [
    "CRSDepTime", "DepTime", "DepDelay", "ArrDelay", "TaxiOut", "TaxiIn", "Cancelled", "CancellationCode",
    "Diverted", "ActualElapsedTime", "AirTime", "Distance", "CarrierDelay", "WeatherDelay", "NASDelay",
    "SecurityDelay", "LateAircraftDelay",
]


def conform_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV flight records typed to the staged layout by header name."""
    return ff.conform_flights(Landed(spark, folder).flight_files).select(*CONFORM_COLUMNS)


def landed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What is wrong in each landed flight file; its bad records are stored as written, in table bad_records."""
    store, lines = _store(spark, "landed_file_audit"), Landed(spark, folder).flight_files
    checked = store.replace("checked_records", file_audit.check_records(lines))
    store.replace("bad_records", checked.where("bad").select("file_name", "record_no", "record"))
    return file_audit.audit_files(lines, checked)


def append_flight_files(store: TableStore, table: str, lines: DataFrame, target_if_missing=None) -> DataFrame:
    """Append flight files to a stored staged table by position, with the table's own types.

    If the table is missing it is created from the first file (in name
    order), and the remaining files are appended to it.
    """
    if store.exists(table):
        target = store.read(table)
        layout = [(f.name, f.dataType.simpleString().replace("bigint", "long")) for f in target.schema.fields
                  if f.name != ff.SOURCE_COLUMN]
        rows = ff.as_staged_raw(ff.positional_flights(lines, layout), layout)
        return store.append(table, rows.select(*target.columns))
    first = lines.agg(F.min("file_name")).first()[0]
    if first is None:
        raise ValueError("no flight files to append")
    seed = ff.as_staged_raw(ff.positional_flights(lines.where(F.col("file_name") == first)))
    store.replace(table, seed)
    return append_flight_files(store, table, lines.where(F.col("file_name") != first))


def csv_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the daily flight files to the staged flight table, by position."""
    land = Landed(spark, folder)
    store = _store(spark, "csv_append")
    store.replace("stg_flights_raw", ff.history_as_staged_raw(land.flight_records))
    daily = ff.select_files(land.flight_files, ff.DAILY_PATTERN)
    out = append_flight_files(store, "stg_flights_raw", daily)
    return out.select(
        F.col(ff.SOURCE_COLUMN).alias("source"), "FlightDate", "Reporting_Airline",
        "Flight_Number_Reporting_Airline", "Origin", "Dest", "DepTime", "DepDelay", "Cancelled",
    )


def load_monthly_files(store: TableStore, table: str, lines: DataFrame) -> DataFrame:
    """Rebuild a staged table from monthly files: the first replaces it, the rest append.

    Fails before writing anything when no file matches the monthly pattern.
    """
    monthly = ff.select_files(lines, ff.MONTHLY_PATTERN)
    first = monthly.agg(F.min("file_name")).first()[0]
    if first is None:
        raise FileNotFoundError("no monthly flight files match us_flights_2026_*.csv")
    conformed = ff.as_staged_raw(ff.conform_flights(monthly))
    store.replace(table, conformed.where(F.col(ff.SOURCE_COLUMN) == first))
    return store.append(table, conformed.where(F.col(ff.SOURCE_COLUMN) != first))


def monthly_files_load(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "monthly_files_load")
    out = load_monthly_files(store, "stg_flights_raw", Landed(spark, folder).flight_files)
    return out.select(
        F.col(ff.SOURCE_COLUMN).alias("file_name"), "FlightDate", "Reporting_Airline",
        "Flight_Number_Reporting_Airline", "Origin", "Dest", "DepTime", "DepDelay", "ArrDelay", "Cancelled",
    )


def headerless_load(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "headerless_load")
    return store.replace("stg_routes_of", routes.headerless_load(Landed(spark, folder).route_lines))


def staging_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Full staging reload: monthly flight files and the route file into staged tables."""
    land = Landed(spark, folder)
    store = _store(spark, "staging_reload")
    flights = load_monthly_files(store, "stg_flights_raw", land.flight_files)
    rts = store.replace("stg_routes_of", routes.headerless_load(land.route_lines))
    rows = [("stg_flights_raw", flights.count()), ("stg_routes_of", rts.count())]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


WEATHER_COLUMNS = ["request_id", "airport_pos", "airport_iata", "date", "temp_max", "temp_min", "precipitation",
                   "rain", "snowfall", "wind_speed", "weather_code"]


def weather_json_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Landed daily-weather responses, flattened and appended to the staged weather table."""
    store = _store(spark, "weather_json_flatten")
    flat = api_json.weather_json_flatten(Landed(spark, folder).weather_payloads)
    return store.append("stg_weather_api", flat).select(*WEATHER_COLUMNS)


FLIGHT_PAGE_COLUMNS = [
    "page_id", "FlightDate", "Year", "Month", "DayofMonth", "DayOfWeek", "Reporting_Airline", "Tail_Number",
    "Flight_Number_Reporting_Airline", "Origin", "OriginCityName", "Dest", "DestCityName", "DepDelay",
    "DepDelayMinutes", "DepDel15", "ArrDelay", "ArrDelayMinutes", "ArrDel15", "Cancelled", "CancellationCode",
]


def flight_json_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Landed flight-status pages as staged rows: one header CSV per request date, appended to staging."""
    store = _store(spark, "flight_json_flatten")
    flat = api_json.flight_json_flatten(Landed(spark, folder).flight_pages)
    sinks.write_csv_by(flat, f"{store.root}/export/api_flights", "FlightDate")
    return store.append("stg_flights_api", flat).select(*FLIGHT_PAGE_COLUMNS)


def weather_request_plan(spark: SparkSession, folder: str, today: dt.date | None = None) -> DataFrame:
    land = Landed(spark, folder)
    return api_json.weather_request_plan(land.flight_records, land.airport_catalog, today or dt.date.today())


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Staged flights as header CSV, one folder per flight date; counts are read back from the files."""
    root = new_run_dir(spark, "csv_export")
    flights = Landed(spark, folder).flight_records.select(*FLIGHT_COLUMNS)
    sinks.write_csv_by(flights, f"{root}/flights", "FlightDate")
    back = sinks.read_csv_partitioned(spark, f"{root}/flights", flight_struct(), "FlightDate")
    return sinks.per_partition_counts(back, "FlightDate")


def partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """The fact stored with one folder per flight date, rows clustered by carrier, origin, destination."""
    from flightmart.plans.warehouse_build import FACT_CLUSTER, read_tables, stored_warehouse

    fact = read_tables(stored_warehouse(spark, folder))["fact_flights"]
    store = _store(spark, "partitioned_write")
    stored = store.replace("fact_flights", fact, partition_by=["flight_date"], cluster_by=FACT_CLUSTER)
    return sinks.per_partition_counts(stored, "flight_date")


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the flight records, then replace the table with its own deduplication.

    The new version is written beside the old one, so the old table stays
    readable if the replacement fails.
    """
    store = _store(spark, "replace_table")
    store.replace("stg_flights", Landed(spark, folder).flight_records)
    store.replace("stg_flights", wh.dedup_flights(store.read("stg_flights")))
    return store.read("stg_flights").select(*FLIGHT_KEY, "DepTime")


def run_log_append(spark: SparkSession, folder: str, clock: dt.datetime | None = None,
                   mode: str = "scheduled") -> DataFrame:
    """Append one run-log row to a stored copy of the run log (created if absent)."""
    store = _store(spark, "run_log_append")
    store.replace("etl_execution_logs", Landed(spark, folder).run_log)
    now = clock or dt.datetime.now(dt.timezone.utc)
    return store.append("etl_execution_logs", sinks.run_log_row(spark, now, mode))

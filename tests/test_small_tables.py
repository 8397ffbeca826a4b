"""Loaders, sinks, inspection and weather jobs over small landed tables, with results worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from flightmart.operators import search as se, warehouse as wh
from flightmart.plans import file_ledger, jobs, loading, pipelines
from flightmart.schemas import FLIGHT_COLUMNS, RUN_LOG, flight_struct
from flightmart.sources import api_json, csv_text, file_audit
from flightmart.storage import TableStore, new_run_dir

JUNE, DAILY = "us_flights_2026_06_s01.csv", "us_flights_daily_2026-07-01_s01.csv"
HEADER = ",".join([*FLIGHT_COLUMNS, "Unnamed: 109"])


def record(**fields):
    return ",".join([str(fields.get(c, "")) for c in FLIGHT_COLUMNS] + [""])


def flight(day, number, **other):
    return {"FlightDate": day, "Reporting_Airline": "DL", "Flight_Number_Reporting_Airline": number, "Origin": "AAA",
            "Dest": "BBB", **other}


FILES = {
    JUNE: [
        HEADER,
        record(**flight("2026-06-01", "12.0", OriginCityName='"Aa ""City"", ST', DepDelay=" 5", Cancelled="n/a")),
        ' x",DL',  # the rest of the quoted field: this record spans two lines and ends early
        record(**flight("2026-06-01", "12", DepDelay="7.5")) + ",more,fields",
    ],
    DAILY: [HEADER, record(**flight("2026-07-01", "13", DepTime="905.0")), record(**flight("2026-07-01", "13", DepTime="905.0"))],
}
# The first record breaks off after its city.
FILES[JUNE][1] = FILES[JUNE][1].split(", ST")[0] + ", ST"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up landed tables of a few rows."""
    root = str(tmp_path_factory.mktemp("landed"))

    def land(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")

    land("flight_files", [(f, i, line) for f, lines in FILES.items() for i, line in enumerate(lines, 1)],
         "file_name string, line_no bigint, line string")
    staged = [flight(dt.date(2026, 5, 15), 1, Tail_Number="N1", DepTime=900), flight(dt.date(2026, 5, 15), 1, Tail_Number="N2")]
    land("flight_records", [tuple(r.get(c) for c in FLIGHT_COLUMNS) for r in staged], flight_struct())
    at = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    land("run_log", [("2026-06-01", "Scheduled job (05:00:00)", at("2026-05-31T22:00:00"))], RUN_LOG)
    land("airport_catalog", [(2, "AAA", 9.0, 9.0), (1, "AAA", 1.0, 2.0), (3, "BBB", 3.0, 4.0), (4, "ZZZ", 5.0, 6.0)],
         "id bigint, iata_code string, latitude_deg double, longitude_deg double")
    return root


def test_records_load_as_text_by_header(spark, folder):
    rows = {(r.file_name, r.record_no): r for r in loading.csv_load(spark, folder).collect()}
    assert sorted(rows) == [(JUNE, 1), (JUNE, 2), (DAILY, 1), (DAILY, 2)]
    first = rows[JUNE, 1]
    assert (first.OriginCityName, first.Flight_Number_Reporting_Airline, first.Dest) == ('Aa "City", ST\n x', "12.0", None)
    assert (rows[JUNE, 2].DepDelay, rows[JUNE, 2].ArrDelay) == ("7.5", None)


def test_records_are_typed_by_header_name(spark, folder):
    rows = {(r.file_name, r.record_no): r for r in loading.conform_flights(spark, folder).collect()}
    assert rows[JUNE, 1].Flight_Number_Reporting_Airline == 12 and rows[JUNE, 1].FlightDate == dt.date(2026, 6, 1)
    assert (rows[JUNE, 2].DepDelay, rows[DAILY, 1].DepTime) == (None, 905)


def test_daily_files_are_appended_to_the_history(spark, folder):
    rows = sorted((r.source or "", r.Flight_Number_Reporting_Airline, r.DepTime or 0) for r in loading.csv_append(spark, folder).collect())
    assert rows == [("", 1, 0), ("", 1, 900), (DAILY, 13, 905), (DAILY, 13, 905)]


def test_monthly_files_replace_the_table_and_none_is_an_error(spark, folder):
    rows = loading.monthly_files_load(spark, folder).collect()
    assert [(r.file_name, r.Flight_Number_Reporting_Airline) for r in rows] == [(JUNE, 12)] * 2
    store = TableStore(spark, new_run_dir(spark, "monthly"))
    store.replace("t", spark.range(3))
    with pytest.raises(FileNotFoundError):
        loading.load_monthly_files(store, "t", loading.Landed(spark, folder).flight_files.where(F.col("file_name") == DAILY))
    assert store.read("t").count() == 3


def test_a_table_is_replaced_by_its_own_deduplication(spark, folder):
    assert [(r.Flight_Number_Reporting_Airline, r.DepTime) for r in loading.replace_table(spark, folder).collect()] == [(1, 900)]


def test_a_run_is_logged_by_its_local_date(spark, folder):
    clock = dt.datetime(2026, 6, 9, 20, 30, tzinfo=dt.timezone.utc)
    log = {r.log_date: r.run_mode for r in loading.run_log_append(spark, folder, clock, "manual").collect()}
    assert log == {"2026-06-01": "Scheduled job (05:00:00)", "2026-06-10": "Manual admin load (03:30:00)"}


def test_weather_is_asked_for_flown_airports_in_batches(spark, folder):
    land = loading.Landed(spark, folder)
    plan = api_json.weather_request_plan(land.flight_records, land.airport_catalog, dt.date(2026, 5, 20), batch_size=1)
    assert [tuple(r) for r in plan.orderBy("batch_no").collect()] == [
        (0, ["AAA"], [1.0], [2.0], dt.date(2026, 1, 1), dt.date(2026, 5, 18)),
        (1, ["BBB"], [3.0], [4.0], dt.date(2026, 1, 1), dt.date(2026, 5, 18))]


def test_runs_and_unlogged_days_make_the_timeline(spark, folder):
    expected = [(1, "2026-07-01", "Scheduled job (06:00:00)", 1), (2, "2026-06-01", "Scheduled job (05:00:00)", 2)]
    for _ in range(2):
        rows = pipelines.ingestion_timeline(spark, folder).collect()
        assert [tuple(r)[:4] for r in rows] == expected


def test_the_ledger_reads_a_file_again_only_when_it_changes(spark, folder):
    store, lines = TableStore(spark, new_run_dir(spark, "ledger")), loading.Landed(spark, folder).flight_files
    read = lambda some: (file_ledger.reported_flights(store, some).count(),
                         sorted(r.file_name for r in store.read("files_to_read").collect()))
    assert read(lines) == (3, [JUNE, DAILY])
    assert read(lines) == (3, [])
    changed = lines.where(~((F.col("file_name") == JUNE) & (F.col("line_no") == 4)))
    assert read(changed) == (2, [JUNE])
    assert read(lines) == (3, [])


def test_weather_at_both_ends_of_a_route(spark):
    day = dt.date(2026, 5, 15)
    rows = [(day, 24.45, 1.0, 0.0, 0.0, 0.0, 7.25, 0, "AAA"), (day, None, 1.0, None, 0.0, 0.0, 3.0, 0, "BBB")]
    weather = wh.dim_weather(spark.createDataFrame(
        rows, "date date, temp_max double, temp_min double, precipitation double, rain double, snowfall double, "
              "wind_speed double, weather_code bigint, airport_iata string"))
    none = spark.createDataFrame([], flight_struct())
    carriers = spark.createDataFrame([], "carrier_key string, carrier_name string")
    airports = spark.createDataFrame([], "airport_key string, airport_name string, city string")
    found = se.route_weather(none, carriers, airports, weather, day, "AAA", "BBB").collect()
    assert sorted(tuple(r)[:2] + tuple(r)[3:] for r in found) == [
        ("dest", "BBB", None, "3.0 km/h", None, "Light rain"),
        ("origin", "AAA", "24.5 °C", "7.3 km/h", "0.0 mm", "Good for flying")]


def test_tables_are_counted_sampled_and_profiled(spark, folder):
    census = {r.table_name: (r.present, r.rows) for r in jobs.table_census(spark, folder, ["run_log", "no_such_table"]).collect()}
    assert census == {"run_log": (True, 1), "no_such_table": (False, None)}
    sample = jobs.pf.table_sample({"a": loading.Landed(spark, folder).airport_catalog}).collect()
    assert [(r.row_no, json.loads(r.sample_json)["iata_code"]) for r in sorted(sample)] == [(1, "AAA"), (2, "AAA")]
    assert json.loads(sorted(sample)[0].sample_json)["id"] == 1
    profile = {r.column_name: tuple(r)[2:] for r in jobs.column_profile(spark, folder).collect()}
    assert profile["DepTime"] == ("bigint", 1, 50.0, False) and profile["ArrDelay"] == ("bigint", 2, 100.0, True)


def test_an_empty_fact_is_an_error(spark):
    fact = spark.createDataFrame([("k",)], "flight_key string")
    errors = lambda df: [tuple(r) for r in jobs.qa.check_not_empty(df).collect()]
    assert errors(fact) == [("fact_not_empty", "fact_flights", 0, True)]
    assert errors(fact.limit(0)) == [("fact_not_empty", "fact_flights", 1, False)]


def test_an_aircraft_of_a_dropped_duplicate_alone_is_none(spark, folder):
    staged = wh.dedup_flights(loading.Landed(spark, folder).flight_records)
    assert [r.aircraft_key for r in wh.dim_aircraft(staged).collect()] == ["N1"]


def test_very_long_quoted_fields_are_read(spark):
    long = "a,\"\"b" * 200_000
    header = HEADER.replace("Tail_Number", f'"{long}"')
    lines = spark.createDataFrame(
        [("f.csv", 1, header), ("f.csv", 2, record(**flight("2026-06-01", 1, OriginCityName=f'"{long}"')))],
        "file_name string, line_no bigint, line string")
    checked = file_audit.check_records(lines).collect()
    assert [(r.short, r.long, r.unreadable) for r in checked] == [(False, False, 0)]
    (row,) = csv_text.parse_lines(lines, ["OriginCityName"]).selectExpr("length(fields[pos[0] - 1]) n").collect()
    assert row.n == len(long) - 200_000

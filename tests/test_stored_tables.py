"""Stored tables: hot dates, reading exports back, reuse of warehouses, refreshes that move the NULL-key row."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from flightmart.operators import quality, warehouse as wh
from flightmart.plans import warehouse_build as wb
from flightmart.plans.api_refresh import catch_up, staged_flights, staged_weather
from flightmart.plans.refresh import Refresher
from flightmart.schemas import FLIGHT_COLUMNS, WEATHER_STAGED, flight_struct
from flightmart.sources import sinks
from flightmart.sources.landed import Landed
from flightmart.storage import TableStore, new_run_dir
from tests.compare import assert_same_rows


def same_tables(a, b):
    for name in wb.WAREHOUSE_TABLES:
        assert_same_rows([tuple(x) for x in wb.read_tables(a)[name].collect()],
                         [tuple(x) for x in wb.read_tables(b)[name].collect()])


def built(spark, inputs, name):
    store = TableStore(spark, new_run_dir(spark, name))
    wb.build_warehouse(spark, inputs, store)
    return store


def test_a_date_with_most_rows_gets_several_sorted_files(spark):
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 10 == 0, F.date_add(F.lit(dt.date(2026, 1, 2)), (F.col("id") % 70 / 10).cast("int")))
        .otherwise(F.lit(dt.date(2026, 1, 1))).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("key"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        store = TableStore(spark, new_run_dir(spark, "hot_date"))
        assert store.replace("t", rows, ["day"], ["key"]).count() == 200_000
    finally:
        spark.conf.unset(size)
    files = glob.glob(f"{store.current_path('t').removeprefix('file:')}/day=2026-01-01/*.parquet")
    assert len(files) > 3
    keys = [r[0] for r in spark.read.parquet(files[0]).collect()]
    assert keys == sorted(keys)


def test_staged_flights_are_dealt_out_once_and_sorted_after_it(spark):
    rows = [tuple({"FlightDate": dt.date(2026, 1, 1 + i % 3), "Flight_Number_Reporting_Airline": i // 6, "DepTime": i}.get(c)
                  for c in FLIGHT_COLUMNS) for i in range(60)]
    kept = wh.dedup_flights(spark.createDataFrame(rows, flight_struct()))
    assert sorted(r["DepTime"] for r in kept.collect()) == [i for i in range(60) if i % 6 < 3]
    plan = kept._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange ") == 1
    assert "Sort [" not in plan[plan.index("Exchange "):]
    store = TableStore(spark, new_run_dir(spark, "dealt_once"))
    assert wb.store_staged(store, spark.createDataFrame(rows, flight_struct())).count() == 30
    assert len(glob.glob(f"{store.current_path('stg_flights').removeprefix('file:')}/*/*.parquet")) == 3


def test_more_flights_are_dealt_out_to_more_parts(spark, monkeypatch):
    monkeypatch.setattr(wh, "WIDE_ROWS", 20)
    rows = [tuple({"FlightDate": dt.date(2026, 1, 1), "Flight_Number_Reporting_Airline": i // 2, "DepTime": i}.get(c)
                  for c in FLIGHT_COLUMNS) for i in range(800)]
    kept = wh.dedup_flights(spark.createDataFrame(rows, flight_struct()))
    in_parts = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_parts) == 400 and max(in_parts) <= 20


def test_a_long_fact_is_sorted_and_stored_in_parts_of_bounded_length(spark, monkeypatch):
    monkeypatch.setattr(wh, "WIDE_ROWS", 40)
    rows = [tuple({"FlightDate": dt.date(2026, 1, 1), "Reporting_Airline": "AA", "Flight_Number_Reporting_Airline": i,
                   "Origin": f"A{i % 30:02}", "Dest": f"A{i % 29:02}"}.get(c) for c in FLIGHT_COLUMNS) for i in range(800)]
    airports = spark.createDataFrame([(f"A{i:02}",) for i in range(30)], "airport_key string")
    store = TableStore(spark, new_run_dir(spark, "long_fact"))
    fact = wb.store_fact(store, spark.createDataFrame(rows, flight_struct()), airports)
    in_files = [r["count"] for r in fact.groupBy(F.input_file_name()).count().collect()]
    assert sum(in_files) == 800 and max(in_files) <= 80


def test_exported_csv_reads_back_with_empty_text_and_nulls(spark):
    values = ["", None, 'q"u,o\nte', " x ", "null"]
    rows = [tuple({"FlightDate": dt.date(2026, 1, 1 + i % 2), "Tail_Number": v, "Year": i, "Div5TailNum": v}.get(c) for c in FLIGHT_COLUMNS)
            for i, v in enumerate(values)]
    flights = spark.createDataFrame(rows, flight_struct())
    root = new_run_dir(spark, "csv")
    sinks.write_csv_by(flights, f"{root}/out", "FlightDate")
    back = sinks.read_csv_partitioned(spark, f"{root}/out", flight_struct(), "FlightDate")
    assert sorted(map(str, back.collect())) == sorted(map(str, flights.collect()))


def small_inputs(spark, folder):
    """Four days of the landed flights, none with an unknown flight number."""
    land = Landed(spark, folder)
    inputs = wb.WarehouseInputs.from_landed(land)
    inputs.flights = land.flight_records.where("FlightDate < '2026-01-05' and Flight_Number_Reporting_Airline is not null")
    return inputs


def test_warehouses_are_reused_until_an_input_changes(spark, sf0001):
    inputs, root = small_inputs(spark, sf0001), new_run_dir(spark, "open")
    opened = lambda: wb.open_warehouse(spark, TableStore(spark, root), inputs)
    assert opened()
    path = TableStore(spark, root).current_path("fact_flights")
    assert not opened() and TableStore(spark, root).current_path("fact_flights") == path
    inputs.airlines = inputs.airlines.withColumn("name", F.when(F.col("iata") == "DL", "Other").otherwise(F.col("name")))
    assert opened()
    same_tables(TableStore(spark, root), built(spark, inputs, "open_full"))
    assert wb.stored_warehouse(spark, sf0001).root == wb.stored_warehouse(spark, sf0001).root


def test_opening_renews_only_the_dates_whose_flights_changed(spark, sf0001):
    inputs, root = small_inputs(spark, sf0001), new_run_dir(spark, "open_dates")
    inputs.flights = Landed(spark, sf0001).flight_records.where("FlightDate < '2026-01-09'")
    opened = lambda: wb.open_warehouse(spark, TableStore(spark, root), inputs)
    assert opened()
    path = TableStore(spark, root).current_path("fact_flights").removeprefix("file:")
    files = lambda day: sorted(glob.glob(f"{path}/flight_date={day}/*.parquet"))
    before = {day: files(day) for day in ("2026-01-01", "2026-01-02", "2026-01-03")}
    # One date loses its flights, one has other delays, and one is new.
    day = F.col("FlightDate")
    old = inputs.flights.where(day != "2026-01-03").withColumn(
        "DepDelay", F.when(day == "2026-01-02", F.col("DepDelay") + 1).otherwise(F.col("DepDelay")))
    inputs.flights = old.unionByName(old.where(day == "2026-01-01").withColumn("FlightDate", F.lit(dt.date(2027, 2, 1))))
    assert opened() and not opened()
    assert files("2026-01-01") == before["2026-01-01"] and files("2026-01-02") != before["2026-01-02"]
    same_tables(TableStore(spark, root), built(spark, inputs, "open_dates_full"))


def test_a_renewal_takes_its_flights_from_the_inputs_once(spark, sf0001):
    inputs, root = small_inputs(spark, sf0001), new_run_dir(spark, "read_once")
    flights = Landed(spark, sf0001).flight_records.select(*FLIGHT_COLUMNS).where("FlightDate < '2026-01-09'")
    inputs.flights = flights
    assert wb.open_warehouse(spark, TableStore(spark, root), inputs)
    # New are a flight that comes twice, and one without date and aircraft.
    one = flights.where("FlightDate = '2026-01-02'").orderBy(*FLIGHT_COLUMNS).limit(1).withColumn("Reporting_Airline", F.lit("ZZ"))
    odd = one.withColumn("FlightDate", F.lit(None).cast("date")).withColumn("Tail_Number", F.lit(None).cast("string"))
    more = flights.unionByName(one).unionByName(one).unionByName(odd)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    inputs.flights = more.mapInArrow(counted, more.schema)
    assert wb.open_warehouse(spark, TableStore(spark, root), inputs)
    assert read.value == 2 * more.count()  # to compare them with the stored state, and to renew the dates
    inputs.flights = more
    same_tables(TableStore(spark, root), built(spark, inputs, "read_once_full"))


def test_a_null_key_row_that_leaves_its_date_leaves_no_row_behind(spark, sf0001):
    inputs = small_inputs(spark, sf0001)
    template = inputs.flights.where("Cancelled = 0 and DepDelay is not null").join(
        wb.wh.airport_keys(wb.wh.dim_airport(inputs.airports, inputs.alt_airports, inputs.runways)), F.col("Origin") == F.col("airport_key"), "left_semi")
    # The number is unknown, so both rows share the NULL key; the one of the earlier date wins.
    unknown = lambda day: template.orderBy(*FLIGHT_COLUMNS).limit(1).withColumn(
        "Flight_Number_Reporting_Airline", F.lit(None).cast("long")).withColumn("FlightDate", F.lit(day)).withColumn(
        "Dest", F.col("Origin"))
    inputs.flights = inputs.flights.unionByName(unknown(dt.date(2026, 3, 9)))
    store = built(spark, inputs, "null_key")
    assert wb.read_tables(store)["fact_flights"].where("flight_date = '2026-03-09'").count() == 1
    refresher, new = Refresher(spark, store, inputs), unknown(dt.date(2026, 1, 2))
    refresher.rebuild(*refresher.append(new, None, "later"))
    inputs.flights = inputs.flights.unionByName(new)
    same_tables(store, built(spark, inputs, "null_key_full"))


def test_catch_up_loads_missed_days_once_and_equals_a_full_build(spark, sf0001):
    land, inputs = Landed(spark, sf0001), small_inputs(spark, sf0001)
    store = built(spark, inputs, "catch_up")
    pages = land.flight_pages.unionByName(land.flight_pages.limit(1).withColumns(
        {"request_date": F.lit(dt.date(2026, 9, 9)), "payload": F.lit('{"error":{"code":"x"}}')}))
    refresher = Refresher(spark, store, inputs)
    first = catch_up(refresher, pages, land.weather_payloads, land.run_log).collect()
    assert [r.run_date for r in first if r.status == "failed"] == [dt.date(2026, 9, 9)]
    assert store.read("etl_execution_logs").count() == land.run_log.count() + len(first)
    assert store.read("quality_verdict").count() == 1
    again = catch_up(refresher, pages, land.weather_payloads, land.run_log).collect()
    assert [(r.run_date, r.status, r.flight_rows) for r in again] == [(dt.date(2026, 9, 9), "failed", 0)]
    loaded = [r.run_date for r in first if r.status == "success"]
    weather = staged_weather(land.weather_payloads.where(F.col("start_date").isin(loaded)))
    inputs.flights = inputs.flights.unionByName(staged_flights(land.flight_pages))
    inputs.weather = inputs.weather.unionByName(weather.select(*WEATHER_STAGED.fieldNames()))
    same_tables(store, built(spark, inputs, "catch_up_full"))


def test_one_planted_orphan_turns_the_verdict(spark, sf0001):
    tables = dict(wb.build_warehouse(spark, small_inputs(spark, sf0001), TableStore(spark, new_run_dir(spark, "audit"))))
    errors = lambda: {r.check_name: r.errors for r in quality.quality_report(tables).collect()}
    before = errors()
    fact = tables["fact_flights"]
    tables["fact_flights"] = fact.unionByName(fact.limit(1).withColumns(
        {"flight_key": F.lit("new"), "carrier_key": F.lit("?!"), "cancellation_code": F.lit("Q")}))
    changed = {name: n - before[name] for name, n in errors().items() if n != before[name]}
    assert set(changed.values()) == {1} and len(changed) == 2
    assert not quality.verdict(quality.quality_report(tables)).first()["passed"]


def test_a_refresh_adds_up_the_audits_of_single_dates(spark, sf0001):
    inputs = small_inputs(spark, sf0001)
    store = built(spark, inputs, "daily_audits")
    refresher = Refresher(spark, store, inputs)
    # Flights of a known date and a new one: a distance of 0, an unknown number, and a code that no carrier has.
    template = inputs.flights.where("FlightDate = '2026-01-02' and Cancelled = 0").limit(40)
    odd = [template.withColumns(change) for change in (
        {"Distance": F.lit(0.0), "Flight_Number_Reporting_Airline": F.col("Flight_Number_Reporting_Airline") + 90_000},
        {"Flight_Number_Reporting_Airline": F.lit(None).cast("long"), "FlightDate": F.lit(dt.date(2026, 8, 1))},
        {"Reporting_Airline": F.lit(""), "FlightDate": F.lit(dt.date(2026, 8, 1))})]
    for number, rows in enumerate(odd):
        assert not refresher.audit(refresher.rebuild(*refresher.append(rows, None, f"odd-{number}")))
        report = [tuple(r) for r in store.read("quality_report").collect()]
        assert_same_rows(report, [tuple(r) for r in quality.quality_report(wb.read_tables(store)).collect()])
    errors = {check: n for check, _, n, _ in report}
    assert errors["non_positive_distance"] > 0 and errors["null_flight_key"] == 1 and errors["fk_carrier"] > 0


def test_a_load_that_comes_again_with_fewer_rows_takes_the_others_away(spark, sf0001):
    inputs = small_inputs(spark, sf0001)
    store = built(spark, inputs, "again")
    refresher = Refresher(spark, store, inputs)
    day = lambda text: F.lit(dt.date.fromisoformat(text))
    some = inputs.flights.where("FlightDate = '2026-01-03'").withColumn("Tail_Number", F.lit("NEW1"))
    full = some.withColumn("FlightDate", day("2026-09-01")).unionByName(some.withColumn("FlightDate", day("2026-09-02")))
    less = full.where("Reporting_Airline != 'DL'")
    for rows in (full, full, less):
        refresher.rebuild(*refresher.append(rows, None, "load"))
    inputs.flights = inputs.flights.unionByName(less)
    same_tables(store, built(spark, inputs, "again_full"))

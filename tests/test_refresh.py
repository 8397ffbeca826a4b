"""An incremental refresh leaves the same stored tables as a full build over the enlarged inputs."""

import datetime as dt

from pyspark.sql import functions as F

from flightmart.operators.warehouse import FACT_COLUMNS, MART_COLUMNS
from flightmart.plans import warehouse_build as wb
from flightmart.plans.refresh import Refresher, daily_refresh, day_files, day_weather
from flightmart.schemas import FLIGHT_COLUMNS
from flightmart.sources import flight_files as ff
from flightmart.sources.landed import Landed
from flightmart.storage import TableStore, new_run_dir
from tests.compare import assert_same_rows

COLS = {"fact_flights": FACT_COLUMNS, "stg_flights": FLIGHT_COLUMNS, "mart_delay_analysis": MART_COLUMNS}


def _tables(store):
    return {n: store.read(n, COLS.get(n)) for n in wb.WAREHOUSE_TABLES}


def test_daily_refresh_equals_full_build_and_replay_adds_nothing(spark, sf0001):
    land = Landed(spark, sf0001)
    inputs = wb.WarehouseInputs.from_landed(land)
    lines, payloads = land.flight_files, land.weather_payloads
    days = [dt.date(2026, 7, 9), dt.date(2026, 7, 3)]  # later day first: days may arrive in any order

    store = TableStore(spark, new_run_dir(spark, "test_refresh"))
    wb.build_warehouse(spark, inputs, store)
    r = Refresher(spark, store, inputs)
    for d in days:
        _, ok = daily_refresh(r, lines, payloads, d, land.run_log, dt.datetime(2026, 7, 10, tzinfo=dt.timezone.utc))
    facts_before_replay = store.read("fact_flights").count()
    daily_refresh(r, lines, payloads, days[0], land.run_log, dt.datetime(2026, 7, 10, tzinfo=dt.timezone.utc))
    assert store.read("fact_flights").count() == facts_before_replay

    new_flights = ff.conform_flights(day_files(lines, days[0].isoformat()).unionByName(day_files(lines, days[1].isoformat())))
    full_inputs = wb.WarehouseInputs(
        land.flight_records.select(*FLIGHT_COLUMNS).unionByName(new_flights.select(*FLIGHT_COLUMNS)),
        land.weather_daily.unionByName(day_weather(payloads, days[0])).unionByName(day_weather(payloads, days[1])),
        land.airport_catalog, land.runway_catalog, land.alt_airports, land.airline_catalog,
    )
    full = TableStore(spark, new_run_dir(spark, "test_full"))
    wb.build_warehouse(spark, full_inputs, full)

    got, want = _tables(store), _tables(full)
    for name in wb.WAREHOUSE_TABLES:
        assert_same_rows([tuple(x) for x in got[name].collect()], [tuple(x) for x in want[name].collect()])
    log = store.read("etl_execution_logs")
    assert log.count() == land.run_log.count() + 3

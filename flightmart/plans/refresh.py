"""Incremental refresh: append new flight and weather rows, rebuild only the dates they touch.

The result equals a full build over the enlarged staged tables because the
dedup key and the mart grain both contain the flight date. What spans dates is
kept as small tables with rows for each date, which are renewed for touched
dates and then added up: the aircraft and carriers seen (for the dimensions),
the best flight with an incomplete key (all such flights are one row of the
fact) and the audit counts. So a refresh reads the touched dates and these
summaries, not the history.

New rows are merged with the staged rows of their dates: of a flight's rows the
first stays, whatever the order in which they come. Only a load that replaces
an earlier one goes back to the raw rows of its dates.

Appended rows are stored partitioned by load and date and written with dynamic
partition overwrite, so repeating a load, or retrying a streaming micro-batch
under the same id, rewrites exactly its own files.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators import calendar, quality as qa, warehouse as wh
from flightmart.plans.warehouse_build import FACT_CLUSTER, WarehouseInputs, read_tables
from flightmart.schemas import FLIGHT_COLUMNS, FLIGHT_KEY, STAGED_COLUMNS
from flightmart.sources import api_json, flight_files as ff, sinks
from flightmart.storage import TableStore, list_children, path_exists, read_note, together, write_note

APPENDED_FLIGHTS = "stg_flights_appended"
APPENDED_WEATHER = "stg_weather_appended"
# The raw flights of the dates that were renewed last.
TOUCHED_FLIGHTS = "stg_flights_touched"
# A note with this name and a load's id beside the appended flights says how far its withdrawal is.
WITHDRAWN, LOADED = "_withdrawn-", "loaded again"
KEYS, NULL_KEYS, AUDIT = "keys_by_date", "null_keys_by_date", "audit_by_date"


class Touched(NamedTuple):
    """What a load touches: flight dates, weather dates, and its flights if it replaces no earlier load."""

    flight_dates: list
    weather_dates: list
    added: DataFrame | None = None


def on_dates(col: str, dates: list) -> Column:
    known = [d for d in dates if d is not None]
    found = F.coalesce(F.col(col).isin(known), F.lit(False)) if known else F.lit(False)
    return found | F.col(col).isNull() if None in dates else found


def keys_by_date(staged: DataFrame) -> DataFrame:
    """The aircraft and carriers of each date; the date, carrier and aircraft dimensions need no more."""
    return staged.select("FlightDate", wh.strip_ws("Tail_Number").alias("Tail_Number"), "Reporting_Airline").distinct()


class Refresher:
    """Keeps a stored warehouse current as flight and weather rows arrive."""

    def __init__(self, spark: SparkSession, store: TableStore, inputs: WarehouseInputs):
        self.spark = spark
        self.store = store
        self.inputs = inputs

    # -- staged inputs -------------------------------------------------------
    def raw_flights(self) -> DataFrame:
        hist = self.inputs.flights.select(*FLIGHT_COLUMNS)
        if self.store.exists(APPENDED_FLIGHTS):
            loads, gone = self.store.read(APPENDED_FLIGHTS), self.withdrawn_loads()
            return hist.unionByName((loads.where(~F.col("load_id").isin(gone)) if gone else loads).select(*FLIGHT_COLUMNS))
        return hist

    def withdrawn_loads(self) -> list[str]:
        """Loads whose flights no longer count; few, as each was a mistake."""
        path = self.store.current_path(APPENDED_FLIGHTS)
        notes = [n for n in list_children(self.spark, path) if n.startswith(WITHDRAWN) and "." not in n]
        return [n.removeprefix(WITHDRAWN) for n in notes if read_note(self.spark, f"{path}/{n}") != LOADED]

    def raw_weather(self) -> DataFrame:
        cols = self.inputs.weather.columns
        hist = self.inputs.weather
        if self.store.exists(APPENDED_WEATHER):
            return hist.unionByName(self.store.read(APPENDED_WEATHER).select(*cols))
        return hist

    def append(self, flights: DataFrame | None, weather: DataFrame | None, load_id: str) -> Touched:
        """Store new rows under ``load_id`` and say what they touch; a load without rows changes nothing.

        When a load comes again, the rows of each date replace those that it had for that date.
        Weather that comes from several loads brings its own column load_id.
        """
        (f_dates, added), w_dates = together(
            lambda: self._append_flights(flights, load_id) if flights is not None else ([], None),
            lambda: self._append_weather(weather, load_id) if weather is not None else [])
        return Touched(f_dates, w_dates, added)

    def _append_flights(self, flights: DataFrame, load_id: str) -> tuple[list, DataFrame | None]:
        s, load = self.store, f"load_id={load_id}"
        rows = flights.select(*FLIGHT_COLUMNS).withColumn("load_id", F.lit(load_id))
        s.overwrite_partitions(APPENDED_FLIGHTS, rows, ["load_id", "FlightDate"])
        path = s.current_path(APPENDED_FLIGHTS)
        if path_exists(self.spark, f"{path}/{WITHDRAWN}{load_id}"):
            write_note(self.spark, f"{path}/{WITHDRAWN}{load_id}", LOADED)
        # The folders of a load name its dates.
        names = [f.removeprefix("FlightDate=") for f in list_children(self.spark, f"{path}/{load}") if "=" in f]
        dates = [None if name.startswith("__") else dt.date.fromisoformat(name) for name in names]
        if not dates:
            return [], None
        added = s.read_partitions(APPENDED_FLIGHTS, "load_id", [load_id], FLIGHT_COLUMNS)
        # A load that comes again with the same rows takes nothing away.
        state = str(tuple(added.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()))
        before = read_note(self.spark, f"{path}/_rows-{load_id}")
        write_note(self.spark, f"{path}/_rows-{load_id}", state)
        return dates, added if before in (None, state) else None

    def _append_weather(self, weather: DataFrame, load_id: str) -> list:
        own = F.col("load_id") if "load_id" in weather.columns else F.lit(load_id)
        load = self.store.replace(f"{APPENDED_WEATHER}_load", weather.select(*self.inputs.weather.columns, own.alias("load_id")))
        dates = [r[0] for r in load.select("date").distinct().collect()]
        if dates:
            self.store.overwrite_partitions(APPENDED_WEATHER, load, ["date", "load_id"])
        return dates

    # -- summaries by date ---------------------------------------------------
    def _summary(self, kind: str) -> str:
        """The stored name of a summary; it belongs to one version of the staged flights and is made when first needed."""
        name = f"{kind}_{self.store.current_path('stg_flights').rsplit('/', 1)[1]}"
        if not self.store.exists(name):
            t = read_tables(self.store)
            if kind == KEYS:
                self.store.replace(name, keys_by_date(t["stg_flights"]), ["FlightDate"])
            elif kind == NULL_KEYS:
                self.store.replace(name, wh.null_key_flights(t["stg_flights"], t["dim_airport"]))
            else:
                self.store.replace(name, qa.daily_counts(t))
        return name

    def _renew(self, kind: str, date: str, dates: list, rows: DataFrame) -> DataFrame:
        """Put ``rows`` in place of the rows of ``dates`` in a summary that has about one row a date."""
        name = self._summary(kind)
        return self.store.replace(name, self.store.read(name, rows.columns).where(~on_dates(date, dates)).unionByName(rows))

    # -- rebuild -------------------------------------------------------------
    def rebuild(self, f_dates: list, w_dates: list, added: DataFrame | None = None) -> dict[str, DataFrame]:
        """Bring all tables up to date after flights of ``f_dates`` and weather of ``w_dates`` have changed.

        ``added`` holds the new flights if there were no other changes.
        """
        s = self.store
        airports = s.read("dim_airport")
        together(*[lambda kind=kind: self._summary(kind) for kind in (KEYS, NULL_KEYS, AUDIT)])
        # Dates that may have no flights left.
        emptied = list(f_dates) if added is None else []
        if f_dates:
            if added is None:
                # Stored first, as finding them takes the whole history and deduplication reads its rows several times.
                rows = s.replace(TOUCHED_FLIGHTS, self.raw_flights().where(on_dates("FlightDate", f_dates)))
                gone = set(f_dates) - {r[0] for r in rows.select("FlightDate").distinct().collect()}
            else:
                rows, gone = added.unionByName(s.read_partitions("stg_flights", "FlightDate", f_dates, FLIGHT_COLUMNS)), ()
            s.overwrite_partitions("stg_flights", wh.dedup_flights(rows), ["FlightDate"], emptied=list(gone))
        _, _, (fact_dates, emptied) = together(
            lambda: self._rebuild_dimensions(f_dates, emptied) if f_dates else None,
            lambda: self._rebuild_weather(w_dates) if w_dates else None,
            lambda: self._rebuild_fact(f_dates, airports, emptied) if f_dates else ([], []))
        t = read_tables(s)

        def renew_mart() -> None:
            dates = list({*fact_dates, *w_dates})
            fact = s.read_partitions("fact_flights", "flight_date", dates, wh.FACT_COLUMNS)
            mart = wh.mart_delay_analysis(fact, t["dim_carrier"], t["dim_airport"], t["dim_weather"])
            s.overwrite_partitions("mart_delay_analysis", mart, ["date_key"], emptied=emptied)

        def renew_counts() -> None:
            fact = s.read_partitions("fact_flights", "flight_date", fact_dates, wh.FACT_COLUMNS)
            parents = {parent: t[parent] for _, _, parent, _ in qa.FOREIGN_KEYS}
            self._renew(AUDIT, "flight_date", fact_dates, qa.daily_counts(parents | {"fact_flights": fact}))

        if fact_dates or w_dates:
            together(renew_mart, renew_counts)
        return read_tables(s)

    def _rebuild_dimensions(self, dates: list, emptied: list) -> None:
        s, name = self.store, self._summary(KEYS)
        staged = s.read_partitions("stg_flights", "FlightDate", dates, ["FlightDate", "Tail_Number", "Reporting_Airline"])
        s.overwrite_partitions(name, keys_by_date(staged), ["FlightDate"], emptied=emptied)
        keys = s.read(name)
        together(
            lambda: s.replace("dim_date", calendar.dim_date(calendar.flight_years(keys))),
            lambda: s.replace("dim_carrier", wh.dim_carrier(keys, self.inputs.airlines)),
            lambda: s.replace("dim_aircraft", wh.dim_aircraft(keys)))

    def _rebuild_weather(self, dates: list) -> None:
        known = self.store.read("dim_weather")
        new = wh.dim_weather(self.raw_weather().where(on_dates("date", dates)))
        self.store.replace("dim_weather", known.where(~on_dates("date_key", dates)).unionByName(new))

    def _rebuild_fact(self, dates: list, airports: DataFrame, emptied: list) -> tuple[list, list]:
        """Renew the fact's dates; returns them, and those of them that may have no rows left."""
        s = self.store
        staged = lambda dates: s.read_partitions("stg_flights", "FlightDate", dates, STAGED_COLUMNS)
        known = s.read(self._summary(NULL_KEYS), STAGED_COLUMNS)
        new = wh.null_key_flights(staged(dates), airports)
        first = lambda flights: flights.orderBy(*wh.null_key_order()).first()
        before, after = together(
            lambda: first(known), lambda: first(known.where(~on_dates("FlightDate", dates)).unionByName(new)))
        # The one row of all incomplete keys may come from another date, or go to one.
        moved = [] if before == after else [row["FlightDate"] for row in (before, after) if row]
        fact_dates = list({*dates, *moved})
        emptied = list({*emptied, *moved[:1]})
        complete = wh.between_known_airports(staged(fact_dates).dropna(subset=FLIGHT_KEY), airports)
        incomplete = self.spark.createDataFrame([after] if after and after["FlightDate"] in fact_dates else [], complete.schema)
        together(
            lambda: self._renew(NULL_KEYS, "FlightDate", dates, new),
            lambda: s.overwrite_partitions("fact_flights", wh.fact_rows(complete.unionByName(incomplete)), ["flight_date"],
                                           FACT_CLUSTER, emptied))
        return fact_dates, emptied

    def audit(self, tables: dict[str, DataFrame]) -> bool:
        """Report on all checks, adding up the fact's counts by date; stores the report and returns the verdict."""
        counts = self.store.read(self._summary(AUDIT))
        report = qa.report_from_counts(counts, tables)
        found = self.spark.createDataFrame(report.collect(), report.schema)  # a row per check
        _, verdict = together(lambda: self.store.replace("quality_report", found),
                              lambda: self.store.replace("quality_verdict", qa.verdict(found)).first())
        return verdict["passed"]

    def log_run(self, run_log: DataFrame | None, clock: dt.datetime, mode: str) -> DataFrame:
        return self.log_rows(run_log, sinks.run_log_row(self.spark, clock, mode))

    def log_rows(self, run_log: DataFrame | None, rows: DataFrame) -> DataFrame:
        """Append rows to the stored run log, which starts as a copy of ``run_log``."""
        if run_log is not None and not self.store.exists("etl_execution_logs"):
            self.store.replace("etl_execution_logs", run_log)
        return self.store.append("etl_execution_logs", rows)


def day_files(lines: DataFrame, day: str) -> DataFrame:
    return ff.select_files(lines, ff.daily_pattern(day))


def day_weather(payloads: DataFrame, day: dt.date) -> DataFrame:
    req = payloads.where((F.col("start_date") == F.lit(day)) & (F.col("end_date") == F.lit(day)))
    return api_json.weather_as_staged(api_json.weather_json_flatten(req))


def latest_daily_file_day(lines: DataFrame) -> dt.date | None:
    day = F.regexp_extract("file_name", r"^us_flights_daily_(\d{4}-\d{2}-\d{2})_", 1)
    row = lines.select(F.when(day != "", day).alias("d")).agg(F.max("d")).first()
    return dt.date.fromisoformat(row[0]) if row[0] else None


def daily_refresh(refresher: Refresher, lines: DataFrame, payloads: DataFrame, day: dt.date,
                  run_log: DataFrame | None = None, clock: dt.datetime | None = None) -> tuple[DataFrame, bool]:
    """Load one day's flight files and weather, refresh the touched dates, audit and log the run.

    Returns the fact rows of the dates the day's records fall on, and the audit verdict.
    A run that fails is logged too.
    """
    try:
        flights = ff.conform_flights(day_files(lines, day.isoformat()))
        weather = day_weather(payloads, day)
        touched = refresher.append(flights, weather, f"daily-{day.isoformat()}")
        tables = refresher.rebuild(*touched)
        ok = refresher.audit(tables)
    finally:
        refresher.log_run(run_log, clock or dt.datetime.now(dt.timezone.utc), "scheduled")
    return refresher.store.read_partitions("fact_flights", "flight_date", touched.flight_dates, wh.FACT_COLUMNS), ok

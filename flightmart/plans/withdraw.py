"""Take a wrongly delivered flight file back out of the stored warehouse.

Files are stored as loads of their own, so a file's records can be left out
without touching those of others. Only the file's flight dates are rebuilt,
from the raw rows that remain. How far a withdrawal is stands in a note beside
the loads: one that broke off goes on where it stopped, with the fact rows
saved before it began.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators import warehouse as wh
from flightmart.plans import warehouse_build as wb
from flightmart.plans.refresh import APPENDED_FLIGHTS, WITHDRAWN, Refresher
from flightmart.schemas import FLIGHT_COLUMNS
from flightmart.sources import file_audit, flight_files as ff
from flightmart.sources.landed import Landed
from flightmart.storage import TableStore, new_run_dir, path_exists, read_note, write_note

STARTED, DONE = "started", "done"


def file_load(file_name: str | Column) -> Column:
    """The load id of a flight file; a digest, as file names may hold what folder names can't."""
    return F.concat(F.lit("file-"), F.md5(F.lit(file_name) if isinstance(file_name, str) else file_name))


def build_with_files(spark: SparkSession, store: TableStore, inputs: wb.WarehouseInputs, lines: DataFrame) -> Refresher:
    """Build the warehouse over ``inputs`` and all flight files, each of which can be withdrawn later."""
    flights = ff.conform_flights(lines).select(*FLIGHT_COLUMNS, file_load(F.col("file_name")).alias("load_id"))
    store.replace(APPENDED_FLIGHTS, flights, ["load_id", "FlightDate"])
    refresher = Refresher(spark, store, inputs)
    wb.build_warehouse(spark, replace(inputs, flights=refresher.raw_flights()), store)
    return refresher


def load_file(refresher: Refresher, lines: DataFrame, file_name: str) -> None:
    """Load one flight file of ``lines``, or load it again after it was withdrawn."""
    flights = ff.conform_flights(lines.where(F.col("file_name") == file_name))
    refresher.rebuild(*refresher.append(flights, None, _load_id(refresher.spark, file_name)))


def _load_id(spark: SparkSession, file_name: str) -> str:
    return spark.range(1).select(file_load(file_name)).first()[0]


def withdraw_file(refresher: Refresher, file_name: str, run_log: DataFrame | None = None,
                  clock: dt.datetime | None = None) -> DataFrame:
    """Withdraw a file, audit the warehouse, log the run, and return the fact rows that changed.

    A flight that other rows report too stays, as they have it. Flights without
    a complete key are not listed. A file that is withdrawn already changes
    nothing; one that was never loaded raises ``ValueError``.
    """
    spark, store = refresher.spark, refresher.store
    load, path = _load_id(spark, file_name), store.current_path(APPENDED_FLIGHTS)
    if path is None or not path_exists(spark, f"{path}/load_id={load}"):
        raise ValueError(f"flight file {file_name!r} is not in the warehouse")
    note, saved = f"{path}/{WITHDRAWN}{load}", f"fact_before_{load}"
    state = read_note(spark, note)
    if state == DONE:
        return store.read(f"changes_{load}").limit(0)
    loaded = store.read_partitions(APPENDED_FLIGHTS, "load_id", [load], ["FlightDate"])
    dates = [r[0] for r in loaded.distinct().collect()]  # bounded by the calendar
    fact = lambda: store.read_partitions("fact_flights", "flight_date", dates, wh.FACT_COLUMNS)
    if state != STARTED:
        store.replace(saved, fact())
    try:
        write_note(spark, note, STARTED)
        refresher.audit(refresher.rebuild(dates, []))
        changes = store.replace(f"changes_{load}", changed_flights(store.read(saved, wh.FACT_COLUMNS), fact()))
        write_note(spark, note, DONE)
    finally:
        refresher.log_run(run_log, clock or dt.datetime.now(dt.timezone.utc), "manual")
    return changes


def changed_flights(before: DataFrame, after: DataFrame) -> DataFrame:
    """Fact rows of ``before`` that ``after`` lacks or has with other values, with both departure delays."""
    values = lambda fact, name: fact.where("flight_key is not null").select(
        "flight_key", F.struct(*[c for c in wh.FACT_COLUMNS if c != "flight_key"]).alias(name))
    both = values(before, "old").join(values(after, "new"), "flight_key", "left")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "flight_key", F.when(F.col("new").isNull(), "removed").otherwise("altered").alias("change"),
        "old.flight_date", "old.carrier_key", F.col("old.dep_delay_min").alias("dep_delay_before"),
        F.col("new.dep_delay_min").alias("dep_delay_after"))


def most_resent_file(lines: DataFrame, store: TableStore) -> str | None:
    """The file with the most records that earlier files have too; of equal ones, the first by name."""
    checked = store.replace("checked_records", file_audit.check_records(lines))
    row = file_audit.audit_files(lines, checked).orderBy(F.desc_nulls_last("resent_records"), "file_name").first()
    return row["file_name"] if row else None


def landed_file_withdraw(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Build the warehouse with all landed flight files, then withdraw one: by default the most resent."""
    land, store = Landed(spark, folder), TableStore(spark, new_run_dir(spark, "landed_file_withdraw"))
    refresher = build_with_files(spark, store, wb.WarehouseInputs.from_landed(land), land.flight_files)
    return withdraw_file(refresher, file_name or most_resent_file(land.flight_files, store), land.run_log)

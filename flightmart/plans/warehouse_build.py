"""Full warehouse build: dedup, six dimensions, the fact and the delay mart, each stored.

Every step reads the stored output of the steps before it, so lineage is cut
at each table and a lost executor only costs the step it was running.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.exprs import parts_for
from flightmart.operators import calendar, warehouse as wh
from flightmart.schemas import FLIGHT_COLUMNS
from flightmart.sources.landed import Landed, table_path
from flightmart.storage import TableStore, file_states, new_run_dir, read_note, shared_root, write_note

WAREHOUSE_TABLES = [
    "stg_flights", "dim_airport", "dim_date", "dim_weather", "dim_carrier", "dim_aircraft",
    "dim_cancellation_reason", "fact_flights", "mart_delay_analysis",
]

FACT_CLUSTER = ["carrier_key", "origin_airport_key", "dest_airport_key"]
# The date and the cluster columns as staged flights name them.
FACT_ORDER = ["FlightDate", "Reporting_Airline", "Origin", "Dest"]


@dataclass
class WarehouseInputs:
    flights: DataFrame
    weather: DataFrame
    airports: DataFrame
    runways: DataFrame
    alt_airports: DataFrame
    airlines: DataFrame

    @classmethod
    def from_landed(cls, landed: Landed) -> "WarehouseInputs":
        return cls(landed.flight_records, landed.weather_daily, landed.airport_catalog,
                   landed.runway_catalog, landed.alt_airports, landed.airline_catalog)


def store_staged(store: TableStore, flights: DataFrame) -> DataFrame:
    """Store the deduplicated ``flights``, which come out in ranges of dates."""
    return store.replace("stg_flights", wh.dedup_flights(flights), partition_by=["FlightDate"], gathered=True)


def store_fact(store: TableStore, staged: DataFrame, airports_dim: DataFrame) -> DataFrame:
    """Store the fact. Staged flights are brought together by date before they get the long keys and hashes of the fact.

    Many flights are dealt out by number of rows: they compress so well that parts of Spark's
    usual size in bytes take a GB and more to sort.
    """
    flights = wh.flights_of_fact(staged, airports_dim)
    parts = parts_for(staged, wh.WIDE_ROWS)
    dealt = flights.repartitionByRange(*parts, *FACT_ORDER) if parts else flights.hint("rebalance", "FlightDate")
    return store.replace("fact_flights", wh.fact_rows(dealt), partition_by=["flight_date"], cluster_by=FACT_CLUSTER, gathered=True)


def build_dimensions(spark: SparkSession, store: TableStore, inputs: WarehouseInputs, staged: DataFrame) -> dict[str, DataFrame]:
    out = {}
    out["dim_airport"] = store.replace("dim_airport", wh.dim_airport(inputs.airports, inputs.alt_airports, inputs.runways))
    out["dim_date"] = store.replace("dim_date", calendar.dim_date(calendar.flight_years(staged)))
    out["dim_weather"] = store.replace("dim_weather", wh.dim_weather(inputs.weather))
    out["dim_carrier"] = store.replace("dim_carrier", wh.dim_carrier(staged, inputs.airlines))
    out["dim_aircraft"] = store.replace("dim_aircraft", wh.dim_aircraft(staged))
    out["dim_cancellation_reason"] = store.replace("dim_cancellation_reason", wh.dim_cancellation_reason(spark))
    return out


def build_warehouse(spark: SparkSession, inputs: WarehouseInputs, store: TableStore) -> dict[str, DataFrame]:
    """Run every builder in dependency order, storing each table; returns the stored tables."""
    tables: dict[str, DataFrame] = {}
    tables["stg_flights"] = store_staged(store, inputs.flights)
    tables.update(build_dimensions(spark, store, inputs, tables["stg_flights"]))
    tables["fact_flights"] = store_fact(store, tables["stg_flights"], tables["dim_airport"])
    tables["mart_delay_analysis"] = store_mart(
        store, wh.mart_delay_analysis(tables["fact_flights"], tables["dim_carrier"], tables["dim_airport"], tables["dim_weather"]),
    )
    return tables


def store_mart(store: TableStore, mart: DataFrame) -> DataFrame:
    """The mart is stored by date so that a refresh can replace single days."""
    return store.replace("mart_delay_analysis", mart, partition_by=["date_key"])


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, tables[name].count()) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


STORED_COLUMNS = {"stg_flights": FLIGHT_COLUMNS, "fact_flights": wh.FACT_COLUMNS, "mart_delay_analysis": wh.MART_COLUMNS}
INPUT_STATE = "warehouse_inputs_by_date"
STATE_COLUMNS = "input string, day date, rows bigint, checksum decimal(38,0)"


class StoredTables(dict):
    """The stored tables of a warehouse by name, each opened when first asked for."""

    def __init__(self, store: TableStore):
        super().__init__()
        self.store = store

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self.store.read(name, STORED_COLUMNS.get(name))
        return self[name]


def read_tables(store: TableStore) -> dict[str, DataFrame]:
    """The warehouse tables as they are stored now, partitioned ones back in their column order."""
    return StoredTables(store)


def input_state(spark: SparkSession, inputs: WarehouseInputs) -> DataFrame:
    """Row count and checksum of each input, of flights by date; any changed, added or removed row changes them."""
    states = []
    for part in fields(inputs):
        table = getattr(inputs, part.name)
        row = F.xxhash64(*[F.col(f"`{c}`") for c in table.columns]).cast("decimal(38,0)")
        keys, day = (["FlightDate"], F.col("FlightDate")) if part.name == "flights" else ([], F.lit(None).cast("date"))
        states.append(table.groupBy(*keys).agg(F.count("*").alias("rows"), F.sum(row).alias("checksum")).select(
            F.lit(part.name).alias("input"), day.alias("day"), "rows", "checksum"))
    return reduce(DataFrame.unionByName, states)


def open_warehouse(spark: SparkSession, store: TableStore, inputs: WarehouseInputs) -> bool:
    """Make ``store`` hold the warehouse of ``inputs``; writes, and returns True, only if it doesn't yet.

    If only flights have changed, and on fewer than half of the dates, the tables
    are renewed for those dates; otherwise all are built. The state of the inputs
    is stored last, and emptied before a renewal, so after one that broke off all are built.
    """
    now = set(map(tuple, input_state(spark, inputs).collect()))  # a row for each date, and one for each other input
    known = set(map(tuple, store.read(INPUT_STATE).collect())) if store.exists(INPUT_STATE) else set()
    if known == now:
        return False
    changed = known ^ now
    days = {day for _, day, _, _ in changed}
    if {name for name, *_ in changed} == {"flights"} and 2 * len(days) < len(known) and not store.exists("stg_flights_appended"):
        from flightmart.plans.refresh import Refresher  # which itself needs this module

        store.replace(INPUT_STATE, spark.createDataFrame([], STATE_COLUMNS))
        Refresher(spark, store, inputs).rebuild(list(days), [])
    else:
        build_warehouse(spark, inputs, store)
    store.replace(INPUT_STATE, spark.createDataFrame(list(now), STATE_COLUMNS))
    return True


def stored_warehouse(spark: SparkSession, folder: str) -> TableStore:
    """The warehouse of the landed tables in ``folder``, built if none is stored for their present files.

    Its place in the shared folder follows from the paths, sizes and times of
    the landed files. So later sessions find it, and changed files lead to a
    new one. Each build has a folder of its own, which is named at that place
    when all is stored: of two sessions that build at once, neither disturbs the other.
    """
    names = ["flight_records", "weather_daily", "airport_catalog", "runway_catalog", "alt_airports", "airline_catalog"]
    files = [line for name in names for line in file_states(spark, table_path(folder, name))]
    place = f"{shared_root(spark)}/flightmart/warehouse-{hashlib.sha256(chr(10).join(files).encode()).hexdigest()[:16]}.txt"
    root = read_note(spark, place)
    if root is None:
        root = new_run_dir(spark, "warehouse")
        build_warehouse(spark, WarehouseInputs.from_landed(Landed(spark, folder)), TableStore(spark, root))
        write_note(spark, place, root)
    return TableStore(spark, root)


def stored_wide_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard mart stored beside the warehouse built from ``folder``."""
    store = stored_warehouse(spark, folder)
    if not store.exists("mart_delay_wide"):
        t = read_tables(store)
        holidays = calendar.holiday_calendar(calendar.flight_years(t["stg_flights"]))
        store.replace("mart_delay_wide", wh.mart_delay_wide(
            t["fact_flights"], t["dim_carrier"], t["dim_airport"], t["dim_weather"], holidays))
    return store.read("mart_delay_wide")

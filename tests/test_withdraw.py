"""A withdrawn flight file leaves the warehouse as if it had never come."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from flightmart.operators.warehouse import FACT_COLUMNS
from flightmart.plans import warehouse_build as wb, withdraw
from flightmart.schemas import FLIGHT_COLUMNS
from flightmart.sources import flight_files as ff
from flightmart.sources.landed import Landed
from flightmart.storage import TableStore, new_run_dir
from tests.test_stored_tables import built, same_tables


def facts(store):
    return {r.flight_key: r for r in store.read("fact_flights", FACT_COLUMNS).collect() if r.flight_key}


def test_withdrawn_file_leaves_no_trace_and_can_come_back(spark, sf0001):
    land = Landed(spark, sf0001)
    inputs, lines = wb.WarehouseInputs.from_landed(land), land.flight_files
    store = TableStore(spark, new_run_dir(spark, "withdraw"))
    refresher = withdraw.build_with_files(spark, store, inputs, lines)
    name = withdraw.most_resent_file(lines, store)
    before = facts(store)
    changes = {r.flight_key: r for r in withdraw.withdraw_file(refresher, name, land.run_log).collect()}

    rest = ff.conform_flights(lines.where(F.col("file_name") != name)).select(*FLIGHT_COLUMNS)
    without = built(spark, replace(inputs, flights=inputs.flights.select(*FLIGHT_COLUMNS).unionByName(rest)), "without")
    same_tables(store, without)
    after = facts(without)
    assert changes and set(changes) == {k for k in before if before[k] != after.get(k)}
    for key, row in changes.items():
        new = after.get(key)
        assert tuple(row)[1:] == ("altered" if new else "removed", before[key].flight_date, before[key].carrier_key,
                                  before[key].dep_delay_min, new and new.dep_delay_min)
    assert store.exists("quality_verdict") and store.read("etl_execution_logs").count() == land.run_log.count() + 1

    assert withdraw.withdraw_file(refresher, name).isEmpty()
    with pytest.raises(ValueError):
        withdraw.withdraw_file(refresher, "never_sent.csv")
    same_tables(store, without)

    withdraw.load_file(refresher, lines, name)
    assert facts(store) == before
    everything = inputs.flights.select(*FLIGHT_COLUMNS).unionByName(ff.conform_flights(lines).select(*FLIGHT_COLUMNS))
    same_tables(store, built(spark, replace(inputs, flights=everything), "with_all"))


def test_a_broken_off_withdrawal_goes_on(spark, sf0001, monkeypatch):
    land = Landed(spark, sf0001)
    store = TableStore(spark, new_run_dir(spark, "broken_off"))
    refresher = withdraw.build_with_files(spark, store, wb.WarehouseInputs.from_landed(land), land.flight_files)
    name = withdraw.most_resent_file(land.flight_files, store)
    before = facts(store)

    def fail(*args):
        raise RuntimeError("made to fail after the rebuild")

    with monkeypatch.context() as broken:
        broken.setattr(refresher, "audit", fail)
        with pytest.raises(RuntimeError):
            withdraw.withdraw_file(refresher, name)
    changes = {r.flight_key for r in withdraw.withdraw_file(refresher, name).collect()}
    after = facts(store)
    assert changes == {k for k in before if before[k] != after.get(k)} != set()

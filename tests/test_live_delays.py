"""Live airport figures follow the latest status of each flight, however its pages arrive."""

import datetime as dt
import json

from flightmart.sources.api_json import flight_json_flatten
from flightmart.sources.landed import Landed
from flightmart.storage import TableStore, new_run_dir
from flightmart.streaming import live_delays as live
from flightmart.streaming.page_stream import PAGES_SCHEMA
from tests.compare import assert_same_rows

D = dt.date(2026, 7, 1)


def status(number, delay, state="active", origin="ATL"):
    return {"flight_status": state, "departure": {"iata": origin, "airport": "a", "delay": delay},
            "arrival": {"iata": "JFK", "airport": "b", "delay": 0}, "airline": {"iata": "DL"},
            "aircraft": None, "flight": {"number": number}}


def page(page_id, minute, *records, day=D):
    return (page_id, day, 1, dt.datetime(2026, 7, 1, 12, minute), json.dumps({"data": records}))


def figures(store):
    return sorted(map(tuple, store.read(live.FIGURES).collect()))


def test_a_later_status_replaces_an_earlier_one(spark):
    # Made-up status pages.
    pages = [
        page(1, 0, status("1", 40), status("2", 20), status("3", 5, origin="BOS")),
        page(2, 5, status("1", 10)),                                  # less late than thought
        page(3, 5, status("1", 90), status("1", 0, "cancelled")),     # same minute: the larger page, its last record
        page(4, 3, status("2", 99, "cancelled"), status("2", 30)),
        (5, D, 1, dt.datetime(2026, 7, 1, 13, 0), '{"error": "over the limit"}'),
    ]
    after_all = [(D, "ATL", 2, 1, 1, 30.0), (D, "BOS", 1, 0, 0, 5.0)]
    frame = lambda some: spark.createDataFrame(some, PAGES_SCHEMA)
    store = TableStore(spark, new_run_dir(spark, "live"))
    live.merge_pages(store, frame(pages[4:]))
    assert figures(store) == []
    live.merge_pages(store, frame(pages[:1]))
    assert figures(store) == [(D, "ATL", 2, 2, 0, 60.0), (D, "BOS", 1, 0, 0, 5.0)]
    live.merge_pages(store, frame(pages[1:2]))
    assert figures(store) == [(D, "ATL", 2, 1, 0, 30.0), (D, "BOS", 1, 0, 0, 5.0)]
    for some in (pages[2:], pages[:2], pages):  # late and repeated pages
        live.merge_pages(store, frame(some))
        assert figures(store) == after_all
    other = TableStore(spark, new_run_dir(spark, "live"))
    for one in reversed(pages):
        live.merge_pages(other, frame([one]))
    assert figures(other) == after_all


def test_the_stream_resumes_after_a_stop(spark, sf0001):
    pages, root = Landed(spark, sf0001).flight_pages, new_run_dir(spark, "live")
    store = TableStore(spark, root)
    for rest in (2, 0, 1):
        pages.where(f"page_id % 3 = {rest}").coalesce(1).write.mode("append").parquet(f"{root}/landing")
        got = live.run_live_delays(store, f"{root}/landing", f"{root}/checkpoint")
    want = live.airport_delays(live.latest_status(flight_json_flatten(pages, keep=live.RECENCY)))
    assert_same_rows(map(tuple, got.collect()), map(tuple, want.collect()))

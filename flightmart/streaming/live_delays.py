"""Each airport's delays and cancellations of the day, kept current as flight-status pages arrive.

A flight's status changes while the day goes on, so figures can't just be
added up: they must fall again when a delay is corrected. The latest status of
each flight is stored by date. A micro-batch merges its flights into the dates
it touches and counts these dates anew. What is latest follows from when a page
was fetched and not from when it arrives, so late, repeated and retried pages
leave the same figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.plans.refresh import on_dates
from flightmart.schemas import FLIGHT_KEY
from flightmart.sources.api_json import flight_json_flatten
from flightmart.storage import TableStore
from flightmart.streaming.page_stream import page_stream

STATUS, FIGURES = "flight_status", "airport_delays"
RECENCY = ["fetched_at", "page_id", "position"]
STATUS_COLUMNS = [*FLIGHT_KEY, *RECENCY, "DepDel15", "Cancelled", "DepDelayMinutes"]


def latest_status(rows: DataFrame) -> DataFrame:
    """The most recent row of each flight; NULL key parts equal each other."""
    status = F.max(F.struct(*STATUS_COLUMNS[len(FLIGHT_KEY):])).alias("status")
    return rows.groupBy(*FLIGHT_KEY).agg(status).select(*FLIGHT_KEY, "status.*")


def airport_delays(status: DataFrame) -> DataFrame:
    """Flights, late departures, cancellations and delay minutes of each airport and day."""
    return status.groupBy("FlightDate", "Origin").agg(
        F.count("*").alias("flights"), F.count_if(F.col("DepDel15") == 1).alias("delayed"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"), F.sum("DepDelayMinutes").alias("delay_minutes"))


def merge_pages(store: TableStore, pages: DataFrame) -> None:
    """Bring the stored status and figures up to date with some pages; doing so twice changes nothing."""
    new = store.replace("arrived_status", latest_status(flight_json_flatten(pages, keep=RECENCY)))
    dates = [r[0] for r in new.select("FlightDate").distinct().collect()]  # bounded by the calendar
    known = store.exists(FIGURES)
    if known and not dates:
        return
    stored = lambda: store.read_partitions(STATUS, "FlightDate", dates, STATUS_COLUMNS)
    if dates:
        merged = latest_status(new.unionByName(stored())) if store.exists(STATUS) else new
        store.overwrite_partitions(STATUS, merged, ["FlightDate"])
    figures = airport_delays(stored() if dates else new)
    if known:
        figures = store.read(FIGURES).where(~on_dates("FlightDate", dates)).unionByName(figures)
    # A new version, so that readers see all figures of before the batch or all of after it.
    store.replace(FIGURES, figures)


def run_live_delays(store: TableStore, landing: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Work through every landed page file that the checkpoint doesn't have yet; returns the figures."""
    query = (
        page_stream(store.spark, landing, files_per_batch).writeStream
        .foreachBatch(lambda pages, batch_id: merge_pages(store, pages))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read(FIGURES)

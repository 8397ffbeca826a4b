"""Per-aircraft running totals: cycles and cumulative air time, flight by flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.exprs import NARROW_ROWS, parts_for, present, strip_ws


def aircraft_cumulative_hours(staged: DataFrame) -> DataFrame:
    """Running flight cycles and air minutes per aircraft.

    Flights of an aircraft are ordered by date, scheduled departure (NULL
    first), carrier, number, origin and destination. The running totals are
    blocked prefix sums: ranks and sums are taken within one aircraft-day (a
    window over one day's flights of one tail), and a small table of per-day
    totals gives each day its offset. No task ever holds a whole aircraft's
    history, so one very busy tail cannot stall the job.
    """
    f = staged.where(
        (F.col("Cancelled") == 0) & F.col("AirTime").isNotNull() & present(strip_ws("Tail_Number"))
    ).select(
        strip_ws("Tail_Number").alias("aircraft_key"), "FlightDate", "CRSDepTime", "Reporting_Airline",
        "Flight_Number_Reporting_Airline", "Origin", "Dest", "AirTime",
    )
    order = [
        F.col("CRSDepTime").asc_nulls_first(), F.col("Reporting_Airline").asc_nulls_last(),
        F.col("Flight_Number_Reporting_Airline").asc_nulls_last(), F.col("Origin").asc_nulls_last(),
        F.col("Dest").asc_nulls_last(),
    ]
    day = Window.partitionBy("aircraft_key", "FlightDate").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    dealt = f.repartition(*parts_for(staged, NARROW_ROWS), "aircraft_key", "FlightDate")
    within = dealt.withColumn("n_in_day", F.count(F.lit(1)).over(day)).withColumn("air_in_day", F.sum("AirTime").over(day))
    days = f.groupBy("aircraft_key", "FlightDate").agg(F.count(F.lit(1)).alias("dn"), F.sum("AirTime").alias("da"))
    before = Window.partitionBy("aircraft_key").orderBy(F.col("FlightDate").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per aircraft-day: the offset window runs over days, not flights.
    offsets = days.select(
        "aircraft_key", "FlightDate",
        F.coalesce(F.sum("dn").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("da").over(before), F.lit(0.0)).alias("air_before"),
    )
    j = within.join(offsets, ["aircraft_key", "FlightDate"])
    return j.select(
        "aircraft_key", "FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest",
        (F.col("n_before") + F.col("n_in_day")).cast("long").alias("cycles"),
        (F.col("air_before") + F.col("air_in_day")).alias("cum_air_minutes"),
    )

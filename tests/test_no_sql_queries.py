"""Queries without oracle SQL, checked against brute-force versions on small inputs."""

import math
import os

import numpy as np

from flightmart.operators import analytics as an, fleet
from flightmart.operators import warehouse as wh
from flightmart.sources.landed import Landed
from tests.compare import assert_same_rows


def test_aircraft_running_totals_match_sequential_sums(spark, sf0001):
    staged = wh.dedup_flights(Landed(spark, sf0001).flight_records)
    got = fleet.aircraft_cumulative_hours(staged).toPandas()
    pdf = staged.toPandas()
    pdf = pdf[(pdf.Cancelled == 0) & pdf.AirTime.notna()].copy()
    pdf["aircraft_key"] = pdf.Tail_Number.str.strip()
    pdf = pdf[pdf.aircraft_key.notna() & (pdf.aircraft_key != "")]
    pdf["crs_null"] = pdf.CRSDepTime.isna()
    pdf = pdf.sort_values(["aircraft_key", "FlightDate", "crs_null", "CRSDepTime", "Reporting_Airline",
                           "Flight_Number_Reporting_Airline", "Origin", "Dest"],
                          ascending=[True, True, False, True, True, True, True, True], na_position="last")
    pdf["cycles"] = pdf.groupby("aircraft_key").cumcount() + 1
    pdf["cum_air_minutes"] = pdf.groupby("aircraft_key").AirTime.cumsum()
    cols = ["aircraft_key", "FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest",
            "cycles", "cum_air_minutes"]
    want = [tuple(r) for r in pdf[cols].itertuples(index=False)]
    assert_same_rows([tuple(r) for r in got[cols].itertuples(index=False)], want)


def test_quantiles_occur_and_rank_within_tolerance(spark, sf001):
    flights = Landed(spark, sf001).flight_records
    got = {r["carrier"]: r for r in an.arrival_delay_quantiles(flights).collect()}
    pdf = flights.select("Reporting_Airline", "ArrDelay").toPandas().dropna()
    for carrier, g in pdf.groupby("Reporting_Airline"):
        v = np.sort(g.ArrDelay.to_numpy())
        n = len(v)
        assert got[carrier]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            x = got[carrier][col]
            assert x in set(v.tolist())
            lo, hi = np.searchsorted(v, x, "left") + 1, np.searchsorted(v, x, "right")
            exact = math.ceil(q * n)
            assert lo - 0.005 * n <= exact <= hi + 0.005 * n


def test_great_circle_distance_of_a_known_pair(spark):
    df = spark.createDataFrame([(33.6407, -84.4277, 33.9416, -118.4085)], "a double, b double, c double, d double")
    from pyspark.sql import functions as F
    miles = df.select(an.haversine_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(miles - 1946) < 5

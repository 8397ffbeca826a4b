"""The delay forecast beats the plain share of late flights and sees nothing from the days it scores."""

import datetime as dt
import os

from pyspark.sql import functions as F

from flightmart.operators import forecast
from flightmart.operators import warehouse as wh
from flightmart.plans import jobs
from flightmart.sources.landed import Landed
from flightmart.storage import TableStore, new_run_dir
from tests.conftest import data_root

CUTOFF = dt.date(2026, 5, 1)


def test_log_loss_is_lower_than_that_of_the_past_share(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scored = jobs.delay_forecast(spark, folder, CUTOFF).where("late is not null")
    share = jobs.dedup_flights(spark, folder).where(F.col("FlightDate") < F.lit(CUTOFF)).agg(
        F.avg((F.col("DepDelay") > 15).cast("double"))).first()[0]
    loss = lambda p: -F.avg(F.when(F.col("late"), F.log(p)).otherwise(F.log(1 - p)))
    n, own, plain = scored.agg(F.count("*"), loss(F.col("probability")), loss(F.lit(share))).first()
    assert n > 20_000 and own < 0.995 * plain


def test_later_delays_change_no_probability(spark, sf001):
    land = Landed(spark, sf001)
    staged, weather = wh.dedup_flights(land.flight_records), wh.dim_weather(land.weather_daily)
    after = F.col("FlightDate") >= F.lit(CUTOFF)
    changed = staged.withColumn("DepDelay", F.when(after, F.col("DepDelay") * -3 + 40).otherwise(F.col("DepDelay"))).withColumn(
        "Cancelled", F.when(after, 1 - F.col("Cancelled")).otherwise(F.col("Cancelled")))
    results = []
    for flights in (staged, changed):
        store = TableStore(spark, new_run_dir(spark, "forecast"))
        rows = forecast.delay_forecast(store.replace("d", forecast.described_flights(flights, weather)), CUTOFF).collect()
        results.append({tuple(r)[:5]: round(r.probability, 9) for r in rows})
    assert results[0] == results[1] and len(results[0]) == staged.where(after).count()


def test_short_and_one_sided_histories_give_all_flights_the_past_share(spark, sf0001):
    land = Landed(spark, sf0001)
    weather = wh.dim_weather(land.weather_daily)
    chances = lambda flights, cutoff: {r.probability for r in forecast.delay_forecast(
        forecast.described_flights(flights, weather), cutoff).collect()}
    flights = land.flight_records.where("DepDelay is not null")
    punctual = flights.where("DepDelay <= 0")
    n = punctual.where(F.col("FlightDate") < F.lit(CUTOFF)).count()
    assert chances(punctual, CUTOFF) == {1 / (n + 2)}
    assert chances(flights, dt.date(2025, 1, 1)) == {0.5}
    one_day = flights.where("FlightDate = '2026-04-30' or FlightDate >= '2026-05-01'")
    late, n = (one_day.where("FlightDate = '2026-04-30'").where(w).count() for w in ("DepDelay > 15", "true"))
    assert chances(one_day, CUTOFF) == {(late + 1) / (n + 2)}
    # Late flights early on, none in the last quarter of the history.
    calm = flights.where("FlightDate < '2026-03-01' or DepDelay <= 0 or FlightDate >= '2026-05-01'")
    (chance,) = chances(calm, CUTOFF)
    assert 0 < chance < 1

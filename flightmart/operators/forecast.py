"""How likely each flight is to leave late, judged before it departs."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.exprs import iso_date, strip_ws
from flightmart.schemas import FLIGHT_KEY

LATE_MINUTES = 15
WEATHER = ["precipitation_mm", "snowfall_cm", "wind_speed_kmh", "temp_min_c"]
CALM_FLIGHTS = 200


def _groups() -> dict:
    """What a flight is compared by; each group's past share of late flights is a feature."""
    return {
        "by_carrier": F.col("Reporting_Airline"), "by_origin": F.col("Origin"), "by_dest": F.col("Dest"),
        "by_hour": F.floor(F.col("CRSDepTime") / 100), "by_weekday": F.weekday("FlightDate"),
        "by_aircraft": strip_ws("Tail_Number"),
    }


def described_flights(staged: DataFrame, weather_dim: DataFrame) -> DataFrame:
    """Flights with what is known before departure, and whether they left late (null if unknown)."""
    day = weather_dim.groupBy("weather_key").agg(*[F.first(c).alias(c) for c in WEATHER])
    key = F.concat("Origin", F.lit("_"), iso_date("FlightDate"))
    return (
        staged.select(*FLIGHT_KEY, (F.col("DepDelay") > LATE_MINUTES).alias("late"), key.alias("weather_key"),
                      *[value.cast("string").alias(name) for name, value in _groups().items()])
        .join(day, "weather_key", "left").drop("weather_key").fillna(0.0, WEATHER)
    )


def _with_shares(flights: DataFrame, past: DataFrame) -> DataFrame:
    """Add the log-odds of being late in each group of ``flights``, from the flights of ``past``.

    Small groups are drawn towards the share of all flights.
    """
    late = F.col("late").cast("double")
    overall = past.agg(F.coalesce(F.avg(late), F.lit(0.5))).first()[0]
    share = (F.sum(late) + CALM_FLIGHTS * overall) / (F.count("*") + CALM_FLIGHTS)
    odds = lambda p: F.log(F.greatest(p, F.lit(1e-4)) / F.greatest(1 - p, F.lit(1e-4)))
    for name in _groups():
        table = past.groupBy(name).agg(odds(share).alias(f"{name}_odds"))
        flights = flights.join(table, name, "left").withColumn(
            f"{name}_odds", F.coalesce(f"{name}_odds", odds(F.lit(overall))))
    return flights


def delay_forecast(described: DataFrame, cutoff: dt.date) -> DataFrame:
    """Probability of leaving late for every flight from ``cutoff`` on, learned from the flights before it.

    ``described`` is the stored result of :func:`described_flights`. The last
    quarter of the learning days teaches how much each feature says, with
    shares taken from the days before; so no flight is described by its own
    delay. Scored flights get shares from all learning days. If that quarter
    lacks late or punctual flights, every flight gets the past share of late ones.
    """
    known = described.where((F.col("FlightDate") < F.lit(cutoff)) & F.col("late").isNotNull())
    later = described.where(F.col("FlightDate") >= F.lit(cutoff))
    first, last = known.agg(F.min("FlightDate"), F.max("FlightDate")).first()
    turn = first + (last - first) * 3 / 4 if first else cutoff
    lesson, past = known.where(F.col("FlightDate") > F.lit(turn)), known.where(F.col("FlightDate") <= F.lit(turn))
    if lesson.select("late").distinct().count() < 2:
        # Too short or one-sided a history to learn from. No chance is taken for 0 or 1.
        share = known.agg((F.count_if("late") + 1) / (F.count("*") + 2)).first()[0]
        return later.select(*FLIGHT_KEY, "late", F.lit(share).alias("probability"))
    inputs = [f"{name}_odds" for name in _groups()] + WEATHER
    vectors = VectorAssembler(inputCols=inputs, outputCol="features")
    lesson = _with_shares(lesson, past)
    fit = LogisticRegression(labelCol="label", regParam=0.001, maxIter=30).fit(
        vectors.transform(lesson.withColumn("label", F.col("late").cast("double"))))
    return fit.transform(vectors.transform(_with_shares(later, known))).select(
        *FLIGHT_KEY, "late", vector_to_array("probability")[1].alias("probability"))

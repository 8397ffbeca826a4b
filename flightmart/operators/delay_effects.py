"""What the airline, the airport, the hour and the weather each add to departure delays.

A carrier that flies from congested airports at busy hours looks worse than it
is. A linear model with one effect for each carrier, airport, hour and weather
condition tells these apart. Its effects are held small by a penalty, which
also makes the solution unique.

The model only needs counts and delay sums of combinations. Airports, of which
there are many, are solved for in terms of the others, so the system that is
left has a row for each carrier, hour and weather condition: a few hundred,
however many flights and airports there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE, DELAY = "base", "delay"
SMALL_FACTORS = ["carrier", "hour", "weather"]


def delay_groups(staged: DataFrame, weather_dim: DataFrame) -> DataFrame:
    """Flights and their summed delay by carrier, airport, hour and weather; ``staged`` holds deduplicated flights."""
    hour = F.floor(F.col("CRSDepTime") / 100)
    daily = staged.where("DepDelay is not null").groupBy(
        F.col("Reporting_Airline").alias("carrier"), F.col("Origin").alias("airport"),
        F.when(hour == 24, 0).otherwise(hour).cast("string").alias("hour"), F.col("FlightDate").alias("day"),
    ).agg(F.count("*").alias("flights"), F.sum("DepDelay").alias("delay"))
    weather = weather_dim.select(F.col("airport_key").alias("airport"), F.col("date_key").alias("day"),
                                 F.col("weather_condition").alias("weather"))
    return daily.join(weather, ["airport", "day"], "left").groupBy(
        "carrier", "airport", "hour", F.coalesce("weather", F.lit("Unknown")).alias("weather")
    ).agg(F.sum("flights").cast("double").alias("flights"), F.sum("delay").cast("double").alias("delay"))


def delay_effects(groups: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Raw mean delay and fair delay of each carrier, airport, hour and weather condition.

    ``groups`` comes from :func:`delay_groups` and is read several times, so it
    should be stored. The fair delay is the base plus the value's effect, where
    base and effects minimise the squared errors over all flights plus
    ``penalty`` times the squared effects.
    """
    named = [F.lit(BASE), *[F.concat(F.lit(f"{f}:"), F.col(f)) for f in SMALL_FACTORS]]
    levels = F.array(*named)
    amounts = F.array(*[F.struct(term.alias("term"), F.col(amount).alias("amount"))
                        for term, amount in [*[(level, "flights") for level in named], (F.lit(DELAY), "delay")]])
    total = F.sum("amount").alias("amount")
    within = groups.select(F.explode(levels).alias("level"), amounts.alias("amounts")).select(
        "level", F.inline("amounts")).groupBy("level", "term").agg(total)
    by_airport = groups.select("airport", F.inline(amounts)).groupBy("airport", "term").agg(total)
    flights = by_airport.where(F.col("term") == BASE).select("airport", F.col("amount").alias("flights"))

    # What the airports' own effects explain of each entry.
    rows = by_airport.where(F.col("term") != DELAY).select("airport", F.col("term").alias("level"), F.col("amount").alias("share"))
    explained = rows.join(flights, "airport").join(by_airport, "airport").groupBy("level", "term").agg(
        (-F.sum(F.col("share") * F.col("amount") / (F.col("flights") + penalty))).alias("amount"))
    system = within.unionByName(explained).groupBy("level", "term").agg(total).collect()
    effects = _solve(system, penalty)
    base = effects.pop(BASE, 0.0)

    spark = groups.sparkSession
    solution = spark.createDataFrame([(BASE, base), *effects.items()], "term string, effect double")
    amount = lambda term: F.sum(F.when(F.col("term") == term, F.col("amount")))
    found = [amount(BASE).alias("flights"), amount(DELAY).alias("delay")]
    airports = by_airport.join(solution, "term", "left").groupBy("airport").agg(
        *found, F.sum(F.col("amount") * F.col("effect")).alias("others")).select(
        F.lit("airport").alias("factor"), F.col("airport").alias("value"), "flights", "delay",
        ((F.col("delay") - F.col("others")) / (F.col("flights") + penalty)).alias("effect"))
    name = F.split("level", ":", 2)
    small = within.where(F.col("level") != BASE).groupBy("level").agg(*found).join(
        solution.withColumnRenamed("term", "level"), "level").select(
        name[0].alias("factor"), name[1].alias("value"), "flights", "delay", "effect")
    return small.unionByName(airports).select(
        "factor", "value", F.col("flights").cast("long").alias("flights"), (F.col("delay") / F.col("flights")).alias("raw_delay"),
        (F.col("effect") + base).alias("adjusted_delay"))


def _solve(system: list, penalty: float) -> dict[str, float]:
    """The effect of each level from the entries (level, term, amount) of the normal equations."""
    names = sorted({r["level"] for r in system})
    place = {name: i for i, name in enumerate([*names, DELAY])}
    entries = np.zeros((len(names), len(names) + 1))
    for r in system:
        entries[place[r["level"]], place[r["term"]]] = r["amount"]
    held = np.diag([0.0 if name == BASE else penalty for name in names]) if names else np.zeros((0, 0))
    return dict(zip(names, np.linalg.solve(entries[:, :-1] + held, entries[:, -1]).tolist()))

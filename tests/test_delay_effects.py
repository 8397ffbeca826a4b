"""Fair delays, against ridge regression over single flights."""

import datetime as dt
import random

import numpy as np

from flightmart.operators import delay_effects as de

FLIGHTS = "Reporting_Airline string, Origin string, CRSDepTime long, FlightDate date, DepDelay long"
WEATHER = "airport_key string, date_key date, weather_condition string"


def fitted(spark, rows, weather):
    groups = de.delay_groups(spark.createDataFrame(rows, FLIGHTS), spark.createDataFrame(weather, WEATHER))
    return {(r.factor, r.value): (r.flights, r.raw_delay, r.adjusted_delay) for r in de.delay_effects(groups.persist()).collect()}


def test_effects_solve_the_penalised_regression(spark):
    made = random.Random(3)
    days = [dt.date(2026, 1, d) for d in range(1, 9)]
    weather = [(a, d, made.choice(["Rain", "Snow", "Clear"])) for a in "PQRS" for d in days[:6]]
    rows = []
    for _ in range(1500):
        airport = made.choice("PPPPQRST")
        carrier = made.choice(["AA", "B:6"] if airport == "P" else ["AA", "UA", "WN"])
        rows.append((carrier, airport, made.choice([5, 830, 859, 1700, 2400]), made.choice(days), made.randint(-9, 60) + 30 * (airport == "P")))
    rows.append(("ZZ", "Z", 100, days[0], None))  # no known delay, so no part of it
    seen = {(a, d): w for a, d, w in weather}
    described = [({("carrier", c), ("airport", a), ("hour", str(t // 100 % 24)), ("weather", seen.get((a, d), "Unknown"))}, delay)
                 for c, a, t, d, delay in rows if delay is not None]
    names = sorted(set().union(*[levels for levels, _ in described]))
    x = np.array([[1.0, *[float(n in levels) for n in names]] for levels, _ in described])
    y = np.array([float(delay) for _, delay in described])
    solved = np.linalg.solve(x.T @ x + np.diag([0.0] + [10.0] * len(names)), x.T @ y)
    got = fitted(spark, rows, weather)
    assert sorted(got) == names
    for i, name in enumerate(names, 1):
        assert np.allclose(got[name], (x[:, i].sum(), y[x[:, i] == 1].mean(), solved[0] + solved[i])), name

    later = fitted(spark, [(*r[:4], None if r[4] is None else r[4] + 100) for r in rows], weather)
    assert all(np.allclose(later[n], (got[n][0], got[n][1] + 100, got[n][2] + 100)) for n in names)


def test_no_flights_give_no_effects(spark):
    assert fitted(spark, [], []) == {}

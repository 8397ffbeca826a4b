"""Weather borrowed from near airports, against a comparison of all pairs on made-up places."""

import datetime as dt
import math
import random

from flightmart.operators import places

DAYS = [dt.date(2026, 1, d) for d in (1, 2, 3)]
WEATHER = "airport_key string, date_key date, " + ", ".join(f"{c} double" for c in places.WEATHER_COLUMNS[:-1]) + ", weather_condition string"


def miles(p, q):
    a, b, c, d = map(math.radians, (*p, *q))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 3958.8 * 2 * math.asin(math.sqrt(h))


def test_nearest_airport_lends_its_weather(spark):
    made = random.Random(8)
    # Clusters at the poles, at the date line and in between; T1 and T2 are equally far from T0.
    spots = [(89.5, 0), (-89, 10), (0.5, 179.5), (40, -75)]
    where = {f"A{i:02d}": (max(-90.0, min(90.0, lat + made.uniform(-3, 3))), (lon + made.uniform(-4, 4) + 180) % 360 - 180)
             for i, (lat, lon) in enumerate(spots * 12)}
    where |= {"T0": (20.0, 20.0), "T2": (20.0, 21.0), "T1": (20.0, 19.0)}
    measured = {(code, day) for code in where for day in DAYS if made.random() < 0.3 and code != "T0"}
    measured |= {("T1", DAYS[0]), ("T2", DAYS[0]), ("NOWHERE", DAYS[0])}
    weather = [(code, day, float(i), None, 1.0, 2.0, 3.0, "Rain") for i, (code, day) in enumerate(sorted(measured))]
    flights = [(day, code, "T0") for code in where for day in DAYS] * 2
    flights += [(DAYS[0], "NOWHERE", ""), (DAYS[1], "NOWHERE", None), (None, "T1", "T1")]
    got = places.fill_weather_gaps(
        spark.createDataFrame(flights, "FlightDate date, Origin string, Dest string"), spark.createDataFrame(weather, WEATHER),
        spark.createDataFrame([(c, *p) for c, p in where.items()], "code string, lat double, lon double")).collect()
    found = {(r.airport_key, r.date_key): r for r in got}
    assert len(got) == len(found) == len(where) * len(DAYS) + 2
    values = {w[:2]: w[2:] for w in weather}
    borrowed = 0
    for (code, day), row in found.items():
        near = [(miles(where[code], where[c]), c) for c, d in measured if d == day and code in where and c in where]
        best = (0.0, code) if (code, day) in measured else min((n for n in near if n[0] <= 200), default=(None, None))
        assert row.source_airport == best[1], (code, day)
        assert row.distance_miles is best[0] or math.isclose(row.distance_miles, best[0], abs_tol=1e-6)
        assert tuple(row)[4:] == values.get((best[1], day), (None,) * 6)
        borrowed += best[1] not in (None, code)
    assert borrowed > 30 and found["T0", DAYS[0]].source_airport == "T1"


def test_the_first_catalog_and_smallest_id_place_an_airport(spark):
    first = spark.createDataFrame([(7, "AAA", 1.0, 1.0), (3, "AAA", 2.0, 9.0), (1, None, 3.0, 3.0), (2, "", 3.0, 3.0)],
                                  "id long, iata_code string, latitude_deg double, longitude_deg double")
    second = spark.createDataFrame([(1, "AAA", 5.0, 5.0), (9, "BBB", 6.0, 6.0), (8, "BBB", 7.0, 1.0)],
                                   "airport_id long, iata string, lat double, lon double")
    assert sorted(map(tuple, places.airport_places(first, second).collect())) == [("AAA", 2.0, 9.0), ("BBB", 7.0, 1.0)]

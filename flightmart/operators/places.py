"""Where airports lie: the route dimension, and weather borrowed from the nearest airport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.exprs import present, round_half_away
from flightmart.operators.analytics import EARTH_RADIUS_MILES, haversine_miles

WEATHER_COLUMNS = ["temp_max_c", "temp_min_c", "precipitation_mm", "snowfall_cm", "wind_speed_kmh", "weather_condition"]


def airport_places(airports: DataFrame, alt_airports: DataFrame) -> DataFrame:
    """code, lat and lon of each airport code; the first catalog wins, and within a catalog the smallest id."""
    listed = airports.where(present("iata_code")).select(
        F.col("iata_code").alias("code"), F.struct(F.lit(1).alias("catalog"), F.col("id").cast("long").alias("id"),
                                                   F.col("latitude_deg").cast("double").alias("lat"),
                                                   F.col("longitude_deg").cast("double").alias("lon")).alias("place"))
    others = alt_airports.where(present("iata")).select(
        F.col("iata").alias("code"), F.struct(F.lit(2).alias("catalog"), F.col("airport_id").cast("long").alias("id"),
                                              F.col("lat").cast("double").alias("lat"),
                                              F.col("lon").cast("double").alias("lon")).alias("place"))
    return listed.unionByName(others).groupBy("code").agg(F.min("place").alias("place")).select("code", "place.lat", "place.lon")


def dim_route(published: DataFrame, staged: DataFrame, places: DataFrame) -> DataFrame:
    """One row per ordered pair of airports that a published route or a flight joins.

    ``staged`` holds deduplicated flights. The usual flight time and whether
    the route is flown come from them; a route that is only published has
    neither. The distance is NULL if an airport isn't in ``places``.
    """
    flown = staged.groupBy(F.col("Origin").alias("a"), F.col("Dest").alias("b")).agg(
        F.avg("AirTime").alias("minutes"), F.max(F.col("Cancelled") == 0).alias("flown"))
    listed = published.select(F.col("src_airport").alias("a"), F.col("dst_airport").alias("b"),
                              F.lit(None).cast("double").alias("minutes"), F.lit(False).alias("flown"))
    routes = flown.unionByName(listed).where(present("a") & present("b") & (F.col("a") != F.col("b"))).groupBy("a", "b").agg(
        F.max("minutes").alias("minutes"), F.max("flown").alias("flown"))
    at = lambda end: places.select(F.col("code").alias(end), F.col("lat").alias(f"{end}_lat"), F.col("lon").alias(f"{end}_lon"))
    return routes.join(at("a"), "a", "left").join(at("b"), "b", "left").select(
        F.concat_ws("-", "a", "b").alias("route_code"), F.col("a").alias("origin_airport_code"),
        F.col("b").alias("dest_airport_code"),
        haversine_miles(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")).alias("distance_miles"),
        round_half_away("minutes", 0).cast("long").alias("estimated_flight_time_mins"),
        F.coalesce("flown", F.lit(False)).alias("is_active"))


def neighbours(places: DataFrame, miles: float) -> DataFrame:
    """All ordered pairs of different codes at most ``miles`` apart: code, other, distance_miles.

    Airports are put into cubes of space, ``miles`` wide. A straight line is
    never longer than the way along the surface, so airports that are near
    enough lie in the same cube or in cubes that touch, also across the poles
    and the date line.
    """
    width = max(miles, 1.0) * 1.0001
    lat, lon = F.radians("lat"), F.radians("lon")
    cube = lambda part: F.floor(part * EARTH_RADIUS_MILES / width)
    cubes = places.select("*", cube(F.cos(lat) * F.cos(lon)).alias("x"), cube(F.cos(lat) * F.sin(lon)).alias("y"),
                          cube(F.sin(lat)).alias("z"))
    asking = cubes
    for axis in "xyz":
        asking = asking.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    asked = cubes.select(F.col("code").alias("other"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"), "x", "y", "z")
    distance = haversine_miles(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon"))
    return asking.join(asked, ["x", "y", "z"]).where("code != other").select(
        "code", "other", distance.alias("distance_miles")).where(F.col("distance_miles") <= miles)


def fill_weather_gaps(flights: DataFrame, weather_dim: DataFrame, places: DataFrame, miles: float = 200.0) -> DataFrame:
    """Weather of every airport and flight day, if need be that of the nearest airport that has any.

    ``flights`` needs FlightDate, Origin and Dest. At most ``miles`` are
    bridged, and of equally near airports the smallest code lends. Days that
    no airport can lend have a NULL source and NULL weather.
    """
    ends = F.explode(F.array("Origin", "Dest")).alias("airport_key")
    wanted = flights.select(F.col("FlightDate").alias("date_key"), ends).where(
        present("airport_key") & F.col("date_key").isNotNull()).distinct()
    weather = weather_dim.select(F.col("airport_key").alias("source_airport"), "date_key",
                                 F.struct(*WEATHER_COLUMNS).alias("weather"))
    own = wanted.join(weather.withColumnRenamed("source_airport", "airport_key"), ["airport_key", "date_key"], "left")
    near = neighbours(places, miles).select(F.col("code").alias("airport_key"), F.col("other").alias("source_airport"),
                                            "distance_miles")
    lent = own.where("weather is null").select("airport_key", "date_key").join(near, "airport_key").join(
        weather, ["source_airport", "date_key"]).groupBy("airport_key", "date_key").agg(
        F.min_by(F.struct("source_airport", "distance_miles", "weather"), F.struct("distance_miles", "source_airport")).alias("lent"))
    has_own = F.col("weather").isNotNull()
    return own.join(lent, ["airport_key", "date_key"], "left").select(
        "airport_key", "date_key",
        F.when(has_own, F.col("airport_key")).otherwise(F.col("lent.source_airport")).alias("source_airport"),
        F.when(has_own, F.lit(0.0)).otherwise(F.col("lent.distance_miles")).alias("distance_miles"),
        F.coalesce("weather", "lent.weather").alias("filled")).select(
        "airport_key", "date_key", "source_airport", "distance_miles", *[F.col(f"filled.{c}").alias(c) for c in WEATHER_COLUMNS])

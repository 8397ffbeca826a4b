"""Analytics over the delay marts, the fact and the dimensions.

Panels that read the mart take a filter object; an absent field means no
filter. Averages of ``avg_dep_delay_minutes`` are unweighted means of the
mart's group means, as the statistics page defines them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.exprs import round_half_away, top_k
from flightmart.operators.calendar import iso_weekday
from flightmart.operators.warehouse import CAUSES, DELAY_THRESHOLD_MIN


@dataclass(frozen=True)
class StatsFilter:
    """Statistics-page filters over the delay mart."""

    year: int | None = None
    quarter: int | None = None
    month: int | None = None
    airline: str | None = None
    airport: str | None = None

    def apply(self, mart: DataFrame) -> DataFrame:
        d = F.col("date_key")
        conds: list[Column] = []
        if self.year is not None:
            conds.append(F.year(d) == self.year)
        if self.quarter is not None:
            conds.append(F.quarter(d) == self.quarter)
        if self.month is not None:
            conds.append(F.month(d) == self.month)
        if self.airline is not None:
            conds.append(F.col("carrier_name") == F.lit(self.airline))
        if self.airport is not None:
            conds.append(F.col("origin_airport_name").contains(F.lit(self.airport)))
        for c in conds:
            mart = mart.where(c)
        return mart


@dataclass(frozen=True)
class DashboardFilter:
    """Dashboard filters over the wide mart, each an equality."""

    carrier_key: str | None = None
    origin_airport_key: str | None = None
    month: int | None = None
    is_holiday: bool | None = None

    def apply(self, wide: DataFrame) -> DataFrame:
        for name in ("carrier_key", "origin_airport_key", "month", "is_holiday"):
            v = getattr(self, name)
            if v is not None:
                wide = wide.where(F.col(name) == F.lit(v))
        return wide


def _badge_on_time(pct: Column) -> Column:
    return F.when(pct >= 80, "green").when(pct >= 70, "amber").otherwise("red")


def carrier_on_time_ranking(mart: DataFrame, k: int = 10) -> DataFrame:
    """Carriers by on-time departure share over the whole mart, top ``k`` with a badge."""
    per = mart.groupBy("carrier_name").agg(
        F.sum("total_delayed_departures").alias("delayed"), F.sum("total_flights").alias("flights")
    )
    pct = round_half_away((F.lit(1.0) - F.col("delayed") / F.greatest(F.col("flights"), F.lit(1))) * 100, 1)
    scored = per.select("carrier_name", pct.alias("on_time_pct"))
    ranked = top_k(scored, k, [F.col("on_time_pct").desc(), F.col("carrier_name").asc_nulls_last()])
    return ranked.select(
        F.col("rank").cast("int"), "carrier_name", "on_time_pct", _badge_on_time(F.col("on_time_pct")).alias("badge")
    )


def delay_kpis(mart: DataFrame, f: StatsFilter = StatsFilter()) -> DataFrame:
    """Headline figures: flights, delayed departures, mean of group means, on-time rate."""
    m = f.apply(mart)
    agg = m.agg(
        F.coalesce(F.sum("total_flights"), F.lit(0)).cast("long").alias("total_flights"),
        F.coalesce(F.sum("total_delayed_departures"), F.lit(0)).cast("long").alias("total_delayed"),
        F.avg("avg_dep_delay_minutes").alias("mean_delay"),
    )
    rate = F.when(
        F.col("total_flights") != 0,
        round_half_away((F.lit(1.0) - F.col("total_delayed") / F.col("total_flights")) * 100, 1),
    )
    return agg.select(
        "total_flights", "total_delayed",
        F.coalesce(round_half_away("mean_delay", 2), F.lit(0.0)).alias("avg_delay"),
        rate.alias("on_time_rate"),
    )


def least_delayed_carriers(mart: DataFrame, f: StatsFilter = StatsFilter(), k: int = 5) -> DataFrame:
    per = f.apply(mart).groupBy("carrier_name").agg(
        round_half_away(F.avg("avg_dep_delay_minutes"), 1).alias("avg_delay")
    )
    ranked = top_k(per, k, [F.col("avg_delay").asc_nulls_first(), F.col("carrier_name").asc_nulls_last()])
    return ranked.select(F.col("rank").cast("int"), "carrier_name", "avg_delay")


def monthly_delay_trend(mart: DataFrame, f: StatsFilter = StatsFilter()) -> DataFrame:
    m = f.apply(mart).where(F.col("date_key").isNotNull())
    return (
        m.groupBy(F.month("date_key").cast("long").alias("month"))
        .agg(round_half_away(F.avg("avg_dep_delay_minutes"), 1).alias("avg_delay"))
        .orderBy("month")
    )


def airport_hotspots(mart: DataFrame, f: StatsFilter = StatsFilter(), k: int = 10) -> DataFrame:
    """Origins with most delayed departures, scored against the busiest of the ``k`` kept."""
    per = f.apply(mart).groupBy(F.col("origin_airport_name").alias("name")).agg(
        F.sum("total_delayed_departures").cast("long").alias("delayed_count"),
        round_half_away(F.avg("avg_dep_delay_minutes"), 1).alias("avg_delay"),
    )
    ranked = top_k(per, k, [F.col("delayed_count").desc(), F.col("name").asc_nulls_last()])
    m = F.max("delayed_count").over(Window.partitionBy(F.lit(1)))
    pct = F.when(m == 0, F.lit(50)).otherwise(F.floor(F.col("delayed_count").cast("double") / m * 100)).cast("long")
    scored = ranked.withColumn("pct", pct)
    badge = F.when(F.col("pct") > 80, "Busiest").when(F.col("pct") > 60, "High delay").otherwise("Normal")
    return scored.select(
        F.col("rank").cast("int"), F.upper(F.substring("name", 1, 3)).alias("code"), "name",
        "delayed_count", "avg_delay", "pct", badge.alias("badge"),
    ).orderBy("rank")


def most_delayed_carriers(mart: DataFrame, k: int = 5) -> DataFrame:
    per = mart.groupBy("carrier_name").agg(
        F.sum("total_flights").cast("long").alias("total_flights"),
        round_half_away(F.avg("avg_dep_delay_minutes"), 2).alias("avg_delay_minutes"),
    )
    ranked = top_k(per, k, [F.col("avg_delay_minutes").desc_nulls_last(), F.col("carrier_name").asc_nulls_last()])
    return ranked.select(F.col("rank").cast("int"), "carrier_name", "total_flights", "avg_delay_minutes")


def snowfall_band(s: Column) -> Column:
    return F.when(s > 2, "Heavy snow").when(s > 0, "Light snow").otherwise("No snow")


def snowfall_impact(mart: DataFrame) -> DataFrame:
    per = mart.groupBy(snowfall_band(F.col("origin_snowfall")).alias("band")).agg(
        F.sum("total_flights").cast("long").alias("total_flights"),
        F.sum("total_delayed_departures").alias("delayed"),
        round_half_away(F.avg("avg_dep_delay_minutes"), 2).alias("avg_delay_minutes"),
    )
    rate = round_half_away(F.try_divide(F.col("delayed").cast("double"), F.col("total_flights")) * 100, 2)
    scored = per.select("band", "total_flights", rate.alias("delay_rate_pct"), "avg_delay_minutes")
    ranked = top_k(scored, 3, [F.col("delay_rate_pct").desc_nulls_last(), F.col("band").asc()])
    return ranked.select(F.col("rank").cast("int"), "band", "total_flights", "delay_rate_pct", "avg_delay_minutes")


def dashboard_kpis(wide: DataFrame, f: DashboardFilter = DashboardFilter()) -> DataFrame:
    agg = f.apply(wide).agg(
        F.coalesce(F.sum("total_flights"), F.lit(0)).cast("long").alias("total_flights"),
        F.coalesce(F.sum("total_cancelled"), F.lit(0)).cast("long").alias("total_cancelled"),
        F.coalesce(F.sum("total_delayed_departures"), F.lit(0)).cast("long").alias("total_delayed"),
        F.avg("avg_dep_delay_minutes").alias("mean_delay"),
    )
    rate = F.when(F.col("total_flights") == 0, F.lit(0.0)).otherwise(
        round_half_away(F.col("total_delayed") / F.col("total_flights") * 100, 1)
    )
    return agg.select(
        "total_flights", "total_cancelled", "total_delayed",
        F.coalesce(round_half_away("mean_delay", 1), F.lit(0.0)).alias("avg_delay_min"),
        rate.alias("delay_rate"),
    )


def delay_cause_totals(wide: DataFrame, f: DashboardFilter = DashboardFilter()) -> DataFrame:
    return f.apply(wide).agg(
        *[F.coalesce(F.sum(f"total_{c}"), F.lit(0)).cast("long").alias(n) for n, c in CAUSES]
    )


def monthly_volume_trend(wide: DataFrame, f: DashboardFilter = DashboardFilter()) -> DataFrame:
    return (
        f.apply(wide)
        .groupBy("month")
        .agg(F.sum("total_flights").cast("long").alias("flights"),
             F.sum("total_delayed_departures").cast("long").alias("delayed"))
        .orderBy("month")
    )


def precipitation_band(p: Column) -> Column:
    return F.when(p == 0, "No rain").when((p > 0) & (p <= 5), "Light rain").when(p > 5, "Heavy rain")


def precipitation_impact(wide: DataFrame, f: DashboardFilter = DashboardFilter()) -> DataFrame:
    m = f.apply(wide).where(F.col("origin_precipitation").isNotNull())
    per = m.groupBy(precipitation_band(F.col("origin_precipitation")).alias("band")).agg(
        F.sum("total_flights").cast("long").alias("flights"),
        F.sum("total_delayed_departures").cast("long").alias("delayed"),
    ).where(F.col("band").isNotNull())
    rate = F.when(F.col("flights") == 0, F.lit(0.0)).otherwise(
        round_half_away(F.col("delayed") / F.col("flights") * 100, 1)
    )
    return per.select("band", "flights", "delayed", rate.alias("delay_rate"))


def tracker_details(
    fact: DataFrame, carriers: DataFrame, airports_dim: DataFrame, role: str,
    carrier: str | None = None, airport: str | None = None, k: int = 15,
) -> DataFrame:
    """Detailed flight rows with hashed tails; any role but ``tracker`` sees no rows."""
    f = fact
    if role != "tracker":
        f = f.where(F.lit(False))
    if carrier is not None:
        f = f.where(F.col("carrier_key") == F.lit(carrier))
    if airport is not None:
        f = f.where(F.col("origin_airport_key") == F.lit(airport))
    c = carriers.select(F.col("carrier_key").alias("c_key"), "carrier_name")
    a = airports_dim.select(F.col("airport_key").alias("a_key"), "elevation_ft")
    j = f.join(c, f.carrier_key == c.c_key).join(a, F.col("origin_airport_key") == a.a_key)
    cols = ["flight_date", "carrier_name", "flight_number", "origin_airport_key", "dest_airport_key", "tail_number_sha256"]
    order = [F.col(x).asc_nulls_last() for x in cols] + [F.col(x).asc_nulls_last() for x in ("dep_delay_min", "arr_delay_min", "elevation_ft")]
    ranked = top_k(j.select(*cols, "dep_delay_min", "arr_delay_min", "elevation_ft"), k, order, "position")
    return ranked.select(F.col("position").cast("int"), *cols, "dep_delay_min", "arr_delay_min", "elevation_ft")


def network_totals(airports_dim: DataFrame, carriers: DataFrame) -> DataFrame:
    """Airport rows, runway total and carrier rows of the dimensions, in one row."""
    a = airports_dim.select(F.lit(1).alias("ap"), F.col("runway_count").alias("rw"), F.lit(0).alias("cr"))
    c = carriers.select(F.lit(0).alias("ap"), F.lit(None).cast("long").alias("rw"), F.lit(1).alias("cr"))
    return a.unionByName(c).agg(
        F.coalesce(F.sum("ap"), F.lit(0)).cast("long").alias("total_airports"),
        F.coalesce(F.sum("rw"), F.lit(0)).cast("long").alias("total_runways"),
        F.coalesce(F.sum("cr"), F.lit(0)).cast("long").alias("total_carriers"),
    )


def fleet_by_manufacturer(aircraft: DataFrame) -> DataFrame:
    return aircraft.groupBy("manufacturer").agg(
        round_half_away(F.avg("aircraft_age_years"), 1).alias("avg_age"),
        F.count(F.lit(1)).alias("aircraft"),
    )


def carrier_list(carriers: DataFrame) -> DataFrame:
    d = carriers.select("carrier_key", "carrier_name").distinct()
    w = Window.orderBy(F.col("carrier_name").asc_nulls_last(), F.col("carrier_key").asc_nulls_last())
    # The carrier dimension holds one row per carrier code and airline name.
    return d.select(F.row_number().over(w).cast("int").alias("position"), "carrier_key", "carrier_name")


def large_airports(airports_dim: DataFrame, airport_catalog: DataFrame, k: int = 15) -> DataFrame:
    large = airport_catalog.where(F.col("type") == "large_airport").select(F.col("iata_code").alias("airport_key"))
    keys = airports_dim.select("airport_key").distinct().join(large, "airport_key", "left_semi")
    return keys.orderBy("airport_key").limit(k)


def weekday_delay(fact: DataFrame) -> DataFrame:
    d = F.col("flight_date")
    per = (
        fact.where(F.col("dep_delay_min").isNotNull())
        .groupBy(iso_weekday(d).cast("string").alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"))
        .agg(F.avg("dep_delay_min").alias("avg_dep_delay"))
    )
    # At most seven weekday rows reach this window.
    w = Window.partitionBy(F.lit(1))
    return per.select(
        "day_of_week", "day_name", "avg_dep_delay",
        (F.col("avg_dep_delay") == F.min("avg_dep_delay").over(w)).alias("is_best"),
        (F.col("avg_dep_delay") == F.max("avg_dep_delay").over(w)).alias("is_worst"),
    ).orderBy("day_of_week")


def _mean_by(partial: DataFrame, label: str) -> DataFrame:
    return partial.groupBy(label).agg(
        F.sum("n").alias("flights"),
        F.try_divide(F.sum("s").cast("double"), F.sum("c")).alias("avg_dep_delay"),
    )


def manufacturer_delay(fact: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Mean departure delay per aircraft manufacturer (flights without a known aircraft left out)."""
    per_tail = fact.where(F.col("aircraft_key").isNotNull()).groupBy("aircraft_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dep_delay_min").alias("s"), F.count("dep_delay_min").alias("c")
    )
    j = per_tail.join(aircraft.select("aircraft_key", "manufacturer"), "aircraft_key")
    return _mean_by(j, "manufacturer")


def weather_condition_delay(fact: DataFrame, weather_dim: DataFrame) -> DataFrame:
    per_key = fact.groupBy("origin_weather_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dep_delay_min").alias("s"), F.count("dep_delay_min").alias("c")
    )
    w = weather_dim.select(F.col("weather_key").alias("origin_weather_key"), "weather_condition")
    return _mean_by(per_key.join(w, "origin_weather_key"), "weather_condition")


def _unpivot_causes(df: DataFrame, ids: list[str], prefix: str = "", suffix: str = "") -> DataFrame:
    pairs = ", ".join(f"'{n}', `{prefix}{c}{suffix}`" for n, c in CAUSES)
    return df.selectExpr(*ids, f"stack({len(CAUSES)}, {pairs}) as (cause, minutes)")


def delay_cause_share(fact: DataFrame) -> DataFrame:
    totals = fact.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for _, c in CAUSES])
    long = _unpivot_causes(totals, [])
    total = F.sum("minutes").over(Window.partitionBy(F.lit(1)))
    # Five rows only: the window totals a single-row aggregate's unpivot.
    return long.select(
        "cause", F.col("minutes").cast("long").alias("minutes"),
        F.when(total != 0, F.col("minutes") * 100.0 / total).alias("share_pct"),
    )


def delay_cause_rows(fact: DataFrame) -> DataFrame:
    long = _unpivot_causes(fact, ["flight_key", "flight_date", "carrier_key"])
    return long.where(F.col("minutes") > 0).select(
        "flight_key", "flight_date", "carrier_key", "cause", F.col("minutes").cast("long").alias("minutes")
    )


EARTH_RADIUS_MILES = 3958.8


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))


def route_great_circle_distance(staged: DataFrame, airports_dim: DataFrame) -> DataFrame:
    """Reported route distances beside great-circle distances from airport coordinates."""
    routes = staged.groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(F.when(F.col("Distance") > 0, F.col("Distance"))).alias("reported_miles"),
    )
    located = airports_dim.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    single = located.groupBy("airport_key").agg(
        F.count(F.lit(1)).alias("n"), F.first("latitude").alias("lat"), F.first("longitude").alias("lon")
    ).where(F.col("n") == 1)
    o = single.select(F.col("airport_key").alias("origin"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"))
    d = single.select(F.col("airport_key").alias("dest"), F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"))
    j = routes.join(o, "origin").join(d, "dest")
    return j.select(
        "origin", "dest", "flights", "reported_miles",
        haversine_miles(F.col("o_lat"), F.col("o_lon"), F.col("d_lat"), F.col("d_lon")).alias("computed_miles"),
    )


def arrival_delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate arrival-delay percentiles per carrier; each value occurs in its group.

    ``percentile_approx`` merges mergeable sketches in the partial
    aggregation, so a carrier holding most rows is never gathered in one task.
    """
    q = F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], accuracy)
    per = flights.where(F.col("ArrDelay").isNotNull()).groupBy(F.col("Reporting_Airline").alias("carrier")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("p")
    )
    return per.select(
        "carrier", "n",
        F.col("p")[0].cast("long").alias("p50"), F.col("p")[1].cast("long").alias("p90"), F.col("p")[2].cast("long").alias("p99"),
    )

"""Profiling and spot checks over staged and landed tables.

Counts, top-k lists and per-column statistics, each a single aggregate
(with map-side partial aggregation) followed by a bounded ordering step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.exprs import carrier_full_name, present, round_half_away, strip_ws, top_k
from flightmart.schemas import FLIGHT_KEY


def daily_flight_counts(flights: DataFrame, start_date: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    return (
        flights.where(F.col("FlightDate") >= F.lit(start_date))
        .groupBy(F.col("FlightDate").alias("flight_date"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("flight_date")
    )


def top_codes(flights: DataFrame, column: str, k: int = 15) -> DataFrame:
    per = flights.groupBy(F.col(column).alias("code")).agg(F.count(F.lit(1)).alias("flights"))
    r = top_k(per, k, [F.col("flights").desc(), F.col("code").asc_nulls_last()])
    return r.select(F.col("rank").cast("int"), "code", "flights")


def airline_counts(flights: DataFrame) -> DataFrame:
    per = flights.groupBy(F.col("Reporting_Airline").alias("carrier")).agg(F.count(F.lit(1)).alias("flights"))
    # One row per carrier code: a bounded set for the numbering window.
    w = Window.orderBy(F.col("flights").desc(), F.col("carrier").asc_nulls_last())
    return per.select(F.row_number().over(w).alias("rank"), "carrier", "flights")


def top_tails(flights: DataFrame, k: int = 10) -> DataFrame:
    per = flights.where(present("Tail_Number")).groupBy(
        F.col("Tail_Number").alias("tail"), F.col("Reporting_Airline").alias("carrier")
    ).agg(F.count(F.lit(1)).alias("flights"))
    r = top_k(per, k, [F.col("flights").desc(), F.col("tail").asc_nulls_last(), F.col("carrier").asc_nulls_last()])
    return r.select(F.col("rank").cast("int"), "tail", "carrier", "flights")


def month_counts(flights: DataFrame) -> DataFrame:
    return (
        flights.groupBy(F.month("FlightDate").cast("long").alias("month"))
        .agg(F.count(F.lit(1)).alias("flights"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: type, NULL count and share, and a delay-name flag."""
    nulls = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    meta = ", ".join(
        f"{i + 1}, '{c}', '{t.simpleString()}', n{i}"
        for i, (c, t) in enumerate((f.name, f.dataType) for f in df.schema.fields)
    )
    long = nulls.selectExpr("__rows", f"stack({len(df.columns)}, {meta}) as (position, column_name, data_type, null_count)")
    return long.select(
        F.col("position").cast("int"), "column_name", "data_type", F.col("null_count").cast("long"),
        F.when(F.col("__rows") > 0, F.col("null_count") * 100.0 / F.col("__rows")).alias("null_pct"),
        F.upper("column_name").contains("DELAY").alias("is_delay_column"),
    )


def delay_distribution(flights: DataFrame, column: str = "ArrDelay") -> DataFrame:
    v = F.col(column)
    return flights.where(v.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean"),
        F.median(v).cast("double").alias("median"),
        F.max(v).cast("long").alias("max"),
        (F.count_if(v <= 0) * 100.0 / F.count(F.lit(1))).alias("pct_on_time"),
    ).select(
        "n", "mean", "median", "max",
        F.when(F.col("n") > 0, F.col("pct_on_time")).alias("pct_on_time"),
    )


def surplus_rows(df: DataFrame, key: list[str], table_name: str) -> DataFrame:
    """Rows beyond the first per key tuple (NULLs equal), and the row count."""
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "surplus")


def duplicate_key_count(flights: DataFrame, weather: DataFrame) -> DataFrame:
    return surplus_rows(flights, FLIGHT_KEY, "flight_records").unionByName(
        surplus_rows(weather, ["airport_iata", "date"], "weather_daily")
    )


def join_coverage(flights: DataFrame, airports: DataFrame, alt_airports: DataFrame) -> DataFrame:
    origins = flights.where(F.col("Origin").isNotNull()).select(F.col("Origin").alias("code")).distinct()
    a = airports.where(F.col("iata_code").isNotNull()).select(F.col("iata_code").alias("code")).distinct()
    b = alt_airports.select(strip_ws("iata").alias("code")).where(F.col("code").isNotNull()).distinct()

    def cover(cat: DataFrame, name: str) -> DataFrame:
        hit = origins.join(cat.withColumn("hit", F.lit(1)), "code", "left")
        return hit.agg(
            F.count(F.lit(1)).alias("origins"), F.count("hit").alias("matched")
        ).select(
            F.lit(name).alias("catalog"), "origins", "matched",
            F.when(F.col("origins") > 0, F.col("matched") * 100.0 / F.col("origins")).alias("share_pct"),
        )

    return cover(a, "airport_catalog").unionByName(cover(b, "alt_airports"))


def unmatched_keys(flights: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    origins = flights.where(F.col("Origin").isNotNull()).select(F.col("Origin").alias("code")).distinct()
    codes = airports.where(F.col("iata_code").isNotNull()).select(F.col("iata_code").alias("code"))
    return origins.join(codes, "code", "left_anti").orderBy("code").limit(k)


def duplicate_audit(flights: DataFrame, date: dt.date = dt.date(2026, 5, 15)) -> DataFrame:
    day = flights.where(F.col("FlightDate") == F.lit(date))
    agg = day.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest").alias("distinct_flights"),
    )
    return agg.select(
        F.lit(date).alias("flight_date"), "total_rows", "distinct_flights",
        (F.col("total_rows") - F.col("distinct_flights")).alias("duplicates"),
    )


def table_census(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Row count per named table; a missing table (``None``) is reported and skipped."""
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(spark.range(1).select(
                F.lit(name).alias("table_name"), F.lit(False).alias("present"), F.lit(None).cast("long").alias("rows")
            ))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("present"), "rows"
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_sample(tables: dict[str, DataFrame], n: int = 2, width: int = 8) -> DataFrame:
    """The first ``n`` rows of each table over its first ``width`` columns, as JSON objects."""
    parts = []
    for name, df in tables.items():
        cols = df.columns[:width]
        order = [F.col(f"`{c}`").asc_nulls_last() for c in cols]
        r = top_k(df.select(*[F.col(f"`{c}`") for c in cols]), n, order, "row_no")
        parts.append(r.select(
            F.lit(name).alias("table_name"), F.col("row_no").cast("int"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]), {"ignoreNullFields": "false"}).alias("sample_json"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def busiest_airports(flights: DataFrame, k: int = 50) -> DataFrame:
    """Departures plus arrivals per airport code (one row per code, NULL its own group)."""
    ends = flights.select(F.explode(F.array("Origin", "Dest")).alias("airport"))
    per = ends.groupBy("airport").agg(F.count(F.lit(1)).alias("total_movements"))
    r = top_k(per, k, [F.col("total_movements").desc(), F.col("airport").asc_nulls_last()])
    return r.select(F.col("rank").cast("int"), "airport", "total_movements")


def busiest_airports_enriched(busiest: DataFrame, airports: DataFrame) -> DataFrame:
    cat = airports.select(
        F.col("iata_code").alias("airport"), "name", "municipality", "iso_region", "latitude_deg", "longitude_deg"
    )
    j = busiest.join(cat, "airport", "left")
    return j.select("rank", "airport", "name", "municipality", "iso_region", "latitude_deg", "longitude_deg", "total_movements")


def country_airports(airports: DataFrame, codes: list[str] | None = None, country: str = "US") -> DataFrame:
    a = airports.where((F.col("iso_country") == F.lit(country)) & present("iata_code"))
    if codes is not None:
        a = a.where(F.col("iata_code").isin(list(codes)))
    return a.select("id", "iata_code", "name", "municipality", "latitude_deg", "longitude_deg")


def most_delayed_aircraft(staged: DataFrame, k: int = 10, threshold: int = 15) -> DataFrame:
    late = staged.where((F.col("DepDelay") > threshold) & present("Tail_Number"))
    per = late.groupBy(F.col("Tail_Number").alias("tail"), F.col("Reporting_Airline").alias("code")).agg(
        F.count(F.lit(1)).alias("delay_count"), round_half_away(F.avg("DepDelay"), 1).alias("avg_delay")
    )
    r = top_k(per, k, [F.col("delay_count").desc(), F.col("tail").asc_nulls_last(), F.col("code").asc_nulls_last()])
    return r.select(
        F.col("rank").cast("int"), "tail",
        F.coalesce(carrier_full_name("code"), F.col("code")).alias("airline"),
        F.when(F.col("tail").startswith("N"), "Boeing 737").otherwise("Airbus A320").alias("model"),
        "delay_count", "avg_delay",
    )

"""Calendar dimension and US federal holidays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.lookups import FIXED_DATE_HOLIDAYS, WEEKDAY_HOLIDAYS

BASE_YEAR = 2026


def flight_years(flights: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """The base year plus every year a non-NULL FlightDate falls in (one column ``year``)."""
    seen = flights.where(F.col("FlightDate").isNotNull()).select(
        F.year("FlightDate").cast("long").alias("year")
    )
    base = flights.sparkSession.range(1).select(F.lit(base_year).cast("long").alias("year"))
    return seen.union(base).distinct()


def iso_weekday(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("long")


def _season(month: Column) -> Column:
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .otherwise("Autumn")
    )


def dim_date(years: DataFrame) -> DataFrame:
    """One row per day of each year in ``years``, with calendar parts."""
    days = years.select(
        F.explode(
            F.sequence(F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31)))
        ).alias("date_key")
    )
    d = F.col("date_key")
    dow = iso_weekday(d)
    return days.select(
        d,
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("long").alias("day"),
        dow.cast("string").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.lit(None).cast("string").alias("holiday_name"),
        _season(F.month(d)).alias("season"),
    )


def _rules() -> Column:
    rules = [
        F.struct(F.lit(n).alias("name"), F.lit(m).alias("month"), F.lit(dd).alias("day"),
                 F.lit(None).cast("int").alias("weekday"), F.lit(None).cast("int").alias("nth"))
        for n, m, dd in FIXED_DATE_HOLIDAYS
    ] + [
        F.struct(F.lit(n).alias("name"), F.lit(m).alias("month"), F.lit(None).cast("int").alias("day"),
                 F.lit(w).alias("weekday"), F.lit(k).alias("nth"))
        for n, m, w, k in WEEKDAY_HOLIDAYS
    ]
    return F.array(*rules)


def holiday_calendar(years: DataFrame) -> DataFrame:
    """US federal holidays with observed days, for the dates inside ``years``.

    Fixed-date holidays falling on a Saturday are also observed the Friday
    before, on a Sunday the Monday after. Rules for the neighbouring years are
    evaluated too, so an observed day that crosses into a listed year (such as
    New Year's Day observed on 31 December) is included.
    """
    wanted = years.select(F.col("year").alias("wanted_year"))
    around = years.select(F.explode(F.array(F.col("year") - 1, F.col("year"), F.col("year") + 1)).alias("y")).distinct()
    r = around.select("y", F.inline(_rules()))
    first = F.make_date("y", "month", F.lit(1))
    first_hit = F.date_add(first, F.pmod(F.col("weekday") - iso_weekday(first), F.lit(7)).cast("int"))
    last = F.last_day(first)
    last_hit = F.date_sub(last, F.pmod(iso_weekday(last) - F.col("weekday"), F.lit(7)).cast("int"))
    nth_hit = F.when(F.col("nth") == -1, last_hit).otherwise(
        F.date_add(first_hit, ((F.col("nth") - 1) * 7).cast("int"))
    )
    actual = F.when(F.col("day").isNotNull(), F.make_date("y", "month", "day")).otherwise(nth_hit)
    dated = r.select(F.col("name"), F.col("day").isNotNull().alias("fixed"), actual.alias("date"))
    dow = iso_weekday(F.col("date"))
    observed = dated.where(F.col("fixed") & (dow >= 6)).select(
        F.concat(F.col("name"), F.lit(" (observed)")).alias("holiday_name"),
        F.when(dow == 6, F.date_sub("date", 1)).otherwise(F.date_add("date", 1)).alias("date"),
    )
    every = dated.select(F.col("name").alias("holiday_name"), "date").unionByName(observed)
    # One row per distinct year: bounded by the calendar span of the data.
    inside = every.join(F.broadcast(wanted), F.year("date") == F.col("wanted_year"), "left_semi")
    return inside.select("date", "holiday_name")


def dim_date_with_holidays(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """The calendar with ``is_holiday`` and ``holiday_name`` taken from a holiday table."""
    h = holidays.select(F.col("date").alias("h_date"), F.col("holiday_name").alias("h_name"))
    # At most 22 holiday rows per calendar year.
    joined = calendar.join(F.broadcast(h), calendar.date_key == h.h_date, "left")
    return joined.select(
        *[c for c in calendar.columns if c not in ("is_holiday", "holiday_name")],
        F.col("h_date").isNotNull().alias("is_holiday"),
        F.col("h_name").alias("holiday_name"),
    ).select(*calendar.columns)

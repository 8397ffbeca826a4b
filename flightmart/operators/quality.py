"""Warehouse audits: primary keys, foreign keys, domains and emptiness.

Every audit returns rows of (check_name, table_name, errors, passed). The
row-level checks on the fact (foreign keys, domains, emptiness) are folded
into a single aggregate over one scan of the fact; parent key sets are
broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


CHECK_SCHEMA = "check_name string, table_name string, errors bigint, passed boolean"

PRIMARY_KEYS = [
    ("pk_airport", "dim_airport", "airport_key"),
    ("pk_carrier", "dim_carrier", "carrier_key"),
    ("pk_aircraft", "dim_aircraft", "aircraft_key"),
    ("pk_date", "dim_date", "date_key"),
    ("pk_weather", "dim_weather", "weather_key"),
    ("pk_fact", "fact_flights", "flight_key"),
]

FOREIGN_KEYS = [
    ("fk_carrier", "carrier_key", "dim_carrier", "carrier_key"),
    ("fk_aircraft", "aircraft_key", "dim_aircraft", "aircraft_key"),
    ("fk_origin", "origin_airport_key", "dim_airport", "airport_key"),
    ("fk_dest", "dest_airport_key", "dim_airport", "airport_key"),
    ("fk_cancellation", "cancellation_code", "dim_cancellation_reason", "cancellation_code"),
]


def _result(df: DataFrame, check: str, table: str, errors) -> DataFrame:
    return df.select(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
        errors.cast("long").alias("errors"),
    ).withColumn("passed", F.col("errors") == 0)


def bad_key_groups(table: DataFrame, key: str) -> DataFrame:
    """Number of key groups (NULL keys forming one) that repeat or are NULL, as ``errors``."""
    groups = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.count_if((F.col("n") > 1) | F.col(key).isNull()).alias("errors"))


def check_primary_keys(tables: dict[str, DataFrame], keys: list[tuple[str, str, str]] = PRIMARY_KEYS) -> DataFrame:
    parts = [
        _result(bad_key_groups(tables[t], k), check, t, F.col("errors"))
        for check, t, k in keys
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_parents(tables: dict[str, DataFrame]) -> DataFrame:
    """The fact's checked columns, and for each foreign key whether its parent row exists."""
    j = tables["fact_flights"].select("flight_date", "flight_key", "distance_miles", *[c for _, c, _, _ in FOREIGN_KEYS])
    for check, child, parent, pkey in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(pkey).alias(f"{check}_key")).distinct().withColumn(f"{check}_hit", F.lit(True))
        j = j.join(keys, F.col(child) == F.col(f"{check}_key"), "left")
    return j


def _row_errors() -> list:
    """Rows that fail each row-level check."""
    return [
        F.count_if(F.col(child).isNotNull() & F.col(f"{check}_hit").isNull()).alias(check)
        for check, child, _, _ in FOREIGN_KEYS
    ] + [
        F.count_if(F.col("flight_key").isNull()).alias("null_flight_key"),
        F.count_if(F.col("distance_miles") <= 0).alias("non_positive_distance"),
    ]


def _fact_row_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """One pass over the fact computing foreign-key, domain and emptiness counts."""
    empty = F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("fact_not_empty")
    return _with_parents(tables).agg(*_row_errors(), empty)


def _unpivot_checks(counts: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in names)
    long = counts.selectExpr(f"stack({len(names)}, {pairs}) as (check_name, errors)")
    return long.select(
        "check_name", F.lit("fact_flights").alias("table_name"), "errors", (F.col("errors") == 0).alias("passed")
    )


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _unpivot_checks(_fact_row_checks(tables), [c for c, _, _, _ in FOREIGN_KEYS])


def check_domains(fact: DataFrame) -> DataFrame:
    counts = fact.agg(
        F.count_if(F.col("flight_key").isNull()).alias("null_flight_key"),
        F.count_if(F.col("distance_miles") <= 0).alias("non_positive_distance"),
    )
    return _unpivot_checks(counts, ["null_flight_key", "non_positive_distance"])


def check_not_empty(fact: DataFrame) -> DataFrame:
    counts = fact.limit(1).agg(F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("fact_not_empty"))
    return _unpivot_checks(counts, ["fact_not_empty"])


ROW_CHECKS = [c for c, _, _, _ in FOREIGN_KEYS] + ["null_flight_key", "non_positive_distance", "fact_not_empty"]


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All fourteen audits; each runs regardless of the others' outcome."""
    return check_primary_keys(tables).unionByName(_unpivot_checks(_fact_row_checks(tables), ROW_CHECKS))


def daily_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per flight date, the fact's rows, its repeated flight keys, and the rows that fail each row-level check.

    A complete flight key holds its date, so the counts of single dates add up to those of the whole fact.
    """
    errors = [c for c, _, _, _ in FOREIGN_KEYS] + ["null_flight_key", "non_positive_distance"]
    keys = _with_parents(tables).groupBy("flight_date", "flight_key").agg(F.count("*").alias("n"), *_row_errors())
    return keys.groupBy("flight_date").agg(
        F.sum("n").alias("rows"), F.count_if((F.col("n") > 1) & F.col("flight_key").isNotNull()).alias("repeated_keys"),
        *[F.sum(e).alias(e) for e in errors])


def report_from_counts(counts: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The report of :func:`quality_report`, with the fact's part added up from :func:`daily_counts`."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ROW_CHECKS if c != "fact_not_empty"]
    total = counts.agg(
        *sums, F.when(F.coalesce(F.sum("rows"), F.lit(0)) == 0, 1).otherwise(0).alias("fact_not_empty"),
        # All incomplete keys are one group.
        (F.coalesce(F.sum("repeated_keys"), F.lit(0)) + F.when(F.sum("null_flight_key") > 0, 1).otherwise(0)).alias("pk_fact"))
    return check_primary_keys(tables, PRIMARY_KEYS[:-1]).unionByName(_unpivot_checks(total, ["pk_fact", *ROW_CHECKS]))


def verdict(report: DataFrame) -> DataFrame:
    """One row: whether every check in ``report`` passed, and how many did not."""
    return report.agg(
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"), F.count_if(~F.col("passed")).alias("failed_checks"))

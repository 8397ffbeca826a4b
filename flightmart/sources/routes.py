"""Headerless route file: comma-separated lines without quoting, ``\\N`` for unknown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTE_FIELDS = [
    ("airline", "string"), ("airline_id", "long"), ("src_airport", "string"), ("src_airport_id", "long"),
    ("dst_airport", "string"), ("dst_airport_id", "long"), ("codeshare", "string"), ("stops", "long"),
    ("equipment", "string"),
]


def _int_or_null(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("long"))


def headerless_load(lines: DataFrame) -> DataFrame:
    """Typed route rows; lines with more than nine fields are dropped, short ones padded."""
    parts = lines.select("line_no", F.split(F.col("line"), ",", -1).alias("f"))
    kept = parts.where(F.size("f") <= len(ROUTE_FIELDS))
    out = [F.col("line_no")]
    for i, (name, kind) in enumerate(ROUTE_FIELDS):
        raw = F.get(F.col("f"), F.lit(i))
        v = F.when(~raw.isin("", "\\N"), raw)
        out.append((_int_or_null(v) if kind == "long" else v).alias(name))
    return kept.select(*out)

"""Column helpers: rounding, trimming, keys, lookups and keep-one-row-per-key.

All of them build JVM-side expressions, so plans stay inside whole-stage
code generation; none of them adds a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.lookups import CARRIER_FULL_NAMES


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero (Spark's HALF_UP)."""
    return F.round(col(c), digits)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing whitespace, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def present(c: str | Column) -> Column:
    """Not NULL and not the empty string."""
    return col(c).isNotNull() & (col(c) != F.lit(""))


def iso_date(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd")


def literal_map(mapping: Mapping[str, str]) -> Column:
    items: list[Column] = []
    for k, v in mapping.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def lookup(mapping: Mapping[str, str], key: str | Column) -> Column:
    """Value of ``key`` in a fixed map, NULL when absent."""
    return F.try_element_at(literal_map(mapping), col(key))


def carrier_full_name(code: str | Column) -> Column:
    return lookup(CARRIER_FULL_NAMES, code)


def hhmm_text(c: str | Column) -> Column:
    """An hhmm clock number as 'HH:MM' (5 gives '00:05', 2400 gives '24:00')."""
    padded = F.format_string("%04d", col(c))
    return F.concat(F.substring(padded, 1, 2), F.lit(":"), F.substring(padded, 3, 2))


def ascending_nulls_last(columns: Iterable[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def keep_first_per_key(
    df: DataFrame,
    key: Sequence[str | Column],
    order: Sequence[Column],
) -> DataFrame:
    """One row per ``key`` (NULL parts equal), the first under ``order``.

    Planned as a row_number window whose top-1 filter Spark turns into a
    partial group limit before the shuffle, so a hot key (many copies of one
    row) is cut down on the map side instead of landing whole in one task.
    """
    rn = "__rn"
    w = Window.partitionBy(*[col(k) for k in key]).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


# Flights with all their columns that a task can sort in memory: about 300 MB.
WIDE_ROWS = 250_000
# The same for flights cut to a few columns.
NARROW_ROWS = 1_000_000


def parts_for(df: DataFrame, most: int) -> list[int]:
    """The number of parts to deal ``df`` out to, so that each gets about ``most`` rows.

    An empty list, which leaves the number to Spark, if its usual number of
    parts is enough: adaptive execution may merge the shuffle's partitions to
    one for each core. Counts the rows.
    """
    parts, spark = -(-df.count() // most), df.sparkSession
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return [parts] if parts > usual else []


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, numbered from 1.

    The limit is planned as a take-ordered step; the numbering window then
    runs over at most ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w))


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small, bounded result in ``order`` from 1."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


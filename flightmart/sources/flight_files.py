"""Flight CSV files landed as lines: load as text, conform by header name, append by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.schemas import FLIGHT_LAYOUT
from flightmart.sources.csv_text import field_by_pos, parse_lines, typed_columns

RAW_HEADER = [n for n, _ in FLIGHT_LAYOUT] + ["Unnamed: 109"]
SOURCE_COLUMN = "source_file"
MONTHLY_PATTERN = r"^us_flights_2026_.*\.csv$"
DAILY_PATTERN = r"^us_flights_daily_.*\.csv$"


def daily_pattern(day: str) -> str:
    """File names of one day's daily files (any suffix)."""
    return rf"^us_flights_daily_{day}_.*\.csv$"


def select_files(lines: DataFrame, pattern: str) -> DataFrame:
    return lines.where(F.col("file_name").rlike(pattern))


def records_as_text(lines: DataFrame, columns: list[str] = RAW_HEADER) -> DataFrame:
    """Every data record with each header column as written (quotes removed, empty as NULL)."""
    p = parse_lines(lines, columns)
    return p.selectExpr("file_name", "record_no", *[f"{field_by_pos(i)} as `{c}`" for i, c in enumerate(columns)])


def conform_flights(lines: DataFrame, layout: list[tuple[str, str]] = FLIGHT_LAYOUT) -> DataFrame:
    """Records typed to the staged layout, fields matched by header name.

    A column missing from a file's header is NULL; unknown header columns are
    dropped. Integer text may be written 857 or 857.0; text that is not a
    valid number or ISO date becomes NULL.
    """
    return typed_columns(parse_lines(lines, [n for n, _ in layout]), layout, "pos[i] - 1")


def positional_flights(lines: DataFrame, layout: list[tuple[str, str]] = FLIGHT_LAYOUT) -> DataFrame:
    """Records typed to ``layout`` by position: field i goes to column i; extra fields are dropped."""
    return typed_columns(parse_lines(lines, [], len(layout)), layout, "i")


def as_staged_raw(conformed: DataFrame, layout: list[tuple[str, str]] = FLIGHT_LAYOUT) -> DataFrame:
    """Conformed records in the stored staged layout: layout columns plus their source file."""
    return conformed.select(*[n for n, _ in layout], F.col("file_name").alias(SOURCE_COLUMN))


def history_as_staged_raw(flights: DataFrame) -> DataFrame:
    """Historical flight records in the stored staged layout (no source file)."""
    return flights.select(*[n for n, _ in FLIGHT_LAYOUT], F.lit(None).cast("string").alias(SOURCE_COLUMN))

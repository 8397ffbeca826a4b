"""Read the landed tables of a source folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = [
    "flight_records", "flight_files", "flight_pages", "weather_payloads", "weather_daily",
    "airport_catalog", "runway_catalog", "alt_airports", "airline_catalog", "route_lines", "run_log",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Landed:
    """Lazy accessors for the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

"""Writers: header CSV per date, partitioned Parquet, run-log rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.schemas import RUN_LOG

CSV_WRITE = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""', "dateFormat": "yyyy-MM-dd",
}
CSV_READ = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    # Empty text is written as "" and NULL as nothing; no field can hold this, so both come back as they were.
    "nullValue": "\u0000", "emptyValue": "",
    "dateFormat": "yyyy-MM-dd", "mode": "FAILFAST",
}


def write_csv_by(df: DataFrame, path: str, partition_col: str) -> None:
    """Header CSV files under one folder per value of ``partition_col``.

    Rows are brought together by that column first, so each folder is written
    by few tasks; Spark splits a value with many rows over several.
    """
    df.hint("rebalance", partition_col).write.partitionBy(partition_col).options(**CSV_WRITE).mode(
        "errorifexists"
    ).csv(path)


def read_csv_partitioned(spark: SparkSession, path: str, schema, partition_col: str) -> DataFrame:
    """Read back CSV written by :func:`write_csv_by` under the original types and column order."""
    body = [f for f in schema.fields if f.name != partition_col]
    from pyspark.sql.types import StructType

    full = StructType(body + [schema[partition_col]])
    df = spark.read.schema(full).options(**CSV_READ).csv(path)
    return df.select(*schema.fieldNames())


def run_log_row(spark: SparkSession, clock: dt.datetime, mode: str) -> DataFrame:
    """One run-log row: the UTC+7 date and time of ``clock`` with a manual or scheduled label."""
    utc = clock if clock.tzinfo else clock.replace(tzinfo=dt.timezone.utc)
    local = utc.astimezone(dt.timezone(dt.timedelta(hours=7)))
    label = "Manual admin load" if mode == "manual" else "Scheduled job"
    row = (local.strftime("%Y-%m-%d"), f"{label} ({local.strftime('%H:%M:%S')})", utc)
    return spark.createDataFrame([row], RUN_LOG)


def per_partition_counts(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))

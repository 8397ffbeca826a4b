"""Streaming refresh: keep the warehouse current as flight files land.

The landing folder receives Parquet files of CSV lines (file_name, line_no,
line), each holding whole CSV files. A stream reads them in arrival order,
a few landed files per micro-batch, and ``foreachBatch`` conforms the batch,
stores it under its batch id and rebuilds the dates it touches. The stream
keeps no aggregation state: its state is the stored staged table, so a late,
more complete row wins exactly as in a full build. The checkpoint records
which files were processed; a retried batch has the same id and rewrites
its own partitions, so restarts never lose or double rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flightmart.plans.refresh import Refresher
from flightmart.sources import flight_files as ff

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def flight_file_stream(spark: SparkSession, landing: str, files_per_batch: int = 8) -> DataFrame:
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def run_streaming_refresh(refresher: Refresher, landing: str, checkpoint: str, files_per_batch: int = 8) -> None:
    """Process every landed file not yet in the checkpoint, then stop."""
    spark = refresher.spark

    def apply(batch: DataFrame, batch_id: int) -> None:
        flights = ff.conform_flights(batch)
        touched = refresher.append(flights, None, f"stream-{batch_id:08d}")
        if touched.flight_dates:
            refresher.rebuild(*touched)

    q = (
        flight_file_stream(spark, landing, files_per_batch).writeStream
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()

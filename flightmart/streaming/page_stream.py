"""Streaming page ingest: flatten flight-status API pages as they land.

Pages land as Parquet files in a landing folder (in fetch order). The file
sink commits each micro-batch through its own log together with the
checkpoint, so after a stop the stream resumes where it left off and every
page's rows are written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flightmart.sources.api_json import flight_json_flatten

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def page_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(PAGES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def run_page_ingest(spark: SparkSession, landing: str, staged: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Flatten every landed page file not yet processed into the staged table at ``staged``."""
    q = (
        flight_json_flatten(page_stream(spark, landing, files_per_batch)).writeStream
        .format("parquet")
        .option("path", staged)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(staged)

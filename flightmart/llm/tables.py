"""Stored intermediate tables and the text columns that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart import storage

WHITE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs a read and not a new
    computation. A stored table also enters later joins as a plain scan, which
    lets adaptive execution split hot keys.
    """
    path = f"{storage.new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_part(df: DataFrame, path: str) -> None:
    """Add ``df`` to the rows stored at ``path``; a write that fails leaves nothing behind."""
    df.write.mode("append").parquet(path)


def text_of(column: str = "text") -> Column:
    """The text of a row, null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id and text are those of a row of ``dropped`` (doc_id, text_hash).

    An id that several texts share only goes with the text that was meant. Null ids equal each other.
    """
    gone = stored(dropped.select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct(), "dropped")
    same = docs["doc_id"].eqNullSafe(gone["gone_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == gone["gone_hash"])
    return docs.join(gone, same, "left_anti")

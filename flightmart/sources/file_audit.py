"""Audit landed flight files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.schemas import FLIGHT_COLUMNS, FLIGHT_KEY, FLIGHT_LAYOUT
from flightmart.sources.csv_text import field_by_pos, field_count, parse_lines, typed, unclosed_files


def check_records(lines: DataFrame) -> DataFrame:
    """What is wrong with each record of the files that can be split into records.

    Returns file_name, record_no, short, long, unreadable (fields that hold
    text where a number or date belongs), bad, the typed flight key, and the
    record as written if it is bad. Empty lines outside quotes are no records.
    """
    parsed = parse_lines(lines, FLIGHT_COLUMNS, skip_unclosed=True).where("record != ''")
    n_fields = field_count(F.col("record"))
    unread = [f"{field_by_pos(i)} is not null and {typed(field_by_pos(i), kind)} is null"
              for i, (_, kind) in enumerate(FLIGHT_LAYOUT) if kind != "string"]
    unreadable = F.expr(f"size(filter(array({', '.join(unread)}), wrong -> wrong))")
    place = {name: i for i, name in enumerate(FLIGHT_COLUMNS)}
    kinds = dict(FLIGHT_LAYOUT)
    return parsed.select(
        "file_name", "record_no", "record", (n_fields < F.col("header_fields")).alias("short"),
        (n_fields > F.col("header_fields")).alias("long"), unreadable.alias("unreadable"),
        *[F.expr(typed(field_by_pos(place[k]), kinds[k])).alias(k) for k in FLIGHT_KEY],
    ).withColumn("bad", F.col("short") | F.col("long") | (F.col("unreadable") > 0)).withColumn(
        "record", F.when(F.col("bad"), F.col("record")))


def audit_files(lines: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per file from ``checked``, the stored rows of :func:`check_records`.

    A record is resent if a file with a smaller name holds its complete flight
    key. Files with an unclosed quote have no counts.
    """
    keyed = checked.dropna(subset=FLIGHT_KEY)
    first = keyed.groupBy(*FLIGHT_KEY).agg(F.min("file_name").alias("first_file"))
    resent = keyed.join(first, FLIGHT_KEY).where("first_file < file_name").groupBy("file_name").agg(
        F.count("*").alias("resent_records"))
    counts = checked.groupBy("file_name").agg(
        F.count("*").alias("records"), F.count_if("short").alias("short_records"), F.count_if("long").alias("long_records"),
        F.sum("unreadable").alias("unreadable_fields"), F.count_if("bad").alias("bad_records"))
    names = ["records", "short_records", "long_records", "unreadable_fields", "bad_records", "resent_records"]
    return unclosed_files(lines).join(counts, "file_name", "left").join(resent, "file_name", "left").select(
        "file_name",
        *[F.when(~F.col("unclosed_quote"), F.coalesce(n, F.lit(0)).cast("long")).alias(n) for n in names],
        "unclosed_quote")

"""A ledger of the flight files that have been read, with the flights that each reports.

Reading a CSV file into records costs far more than summing up its lines. So
each file is known by its name and a checksum of its lines, and only files
that the ledger doesn't have yet are read. Rows are only ever added: a changed
file gets a new checksum, under which its flights are entered anew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.schemas import FLIGHT_KEY
from flightmart.sources import flight_files as ff
from flightmart.sources.landed import table_path
from flightmart.storage import TableStore, shared_root

LEDGER = "flights_by_file"
FILE = ["file_name", "checksum"]


def file_checksums(lines: DataFrame) -> DataFrame:
    """file_name and checksum, which any changed, added or missing line changes."""
    line = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    return lines.groupBy("file_name").agg(F.concat_ws(":", F.count("*"), F.sum(line)).alias("checksum"))


def reported_flights(store: TableStore, lines: DataFrame) -> DataFrame:
    """The flight key of every record of ``lines``; enters the files that ``store`` doesn't know yet."""
    files = file_checksums(lines)
    known = store.exists(LEDGER)
    new = files.join(store.read(LEDGER).select(*FILE).distinct(), FILE, "left_anti") if known else files
    new = store.replace("files_to_read", new)  # a row per file
    if not known or not new.isEmpty():
        keys = ff.conform_flights(lines.join(new, "file_name", "left_semi")).select("file_name", *FLIGHT_KEY)
        # A file without records is entered too, by a row without a flight.
        store.append(LEDGER, new.join(keys, "file_name", "left").select(*FILE, *FLIGHT_KEY).distinct())
    return store.read(LEDGER).join(files, FILE, "left_semi").select(*FLIGHT_KEY)


def ledger_of(spark: SparkSession, folder: str) -> TableStore:
    """Where the ledger of a landed folder is kept, for all sessions."""
    place = hashlib.sha256(table_path(folder, "flight_files").encode()).hexdigest()[:16]
    return TableStore(spark, f"{shared_root(spark)}/flightmart/files-{place}")

"""Where jobs keep the tables they store.

Stored tables live under the shared folder the cluster names in
``spark.checkpoint.dir``. Each job run takes a fresh sub-folder so that
reruns and concurrent runs never overwrite each other's inputs. On a local
master with no such setting, a private temporary folder is used instead; on
a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="flightmart-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for the tables one job run stores."""
    path = f"{shared_root(spark)}/flightmart/{job}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` on the cluster file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def file_states(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of each file at or below ``path``, sorted."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(hpath, True)
    states = []
    while files.hasNext():
        f = files.next()
        states.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(states)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder, sorted."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Store a short text at ``path``; readers see the old text or the new one, never a part."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    new, place = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}"), jvm.org.apache.hadoop.fs.Path(path)
    out = new.getFileSystem(conf).create(new)
    out.writeUTF(text)
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    over = spark.sparkContext._gateway.new_array(rename, 1)
    over[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(place.getFileSystem(conf).getUri(), conf)
    files.rename(files.makeQualified(new), files.makeQualified(place), over)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text stored by :func:`write_note`, or None."""
    if not path_exists(spark, path):
        return None
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    file = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).open(hpath)
    try:
        return file.readUTF()
    finally:
        file.close()


def together(*steps: Callable) -> list:
    """Run steps that don't need each other at the same time; returns their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


def partition_folder(column: str, value) -> str:
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


# Schemas of the versions read or written so far; a version keeps its schema, so reading it again needs no job to find it.
_SCHEMAS: dict[str, StructType] = {}
# Tables opened by a session: path, the change that was the last one, and the rows. Opening lists all of a table's folders.
_OPENED: WeakKeyDictionary[SparkSession, dict[str, tuple]] = WeakKeyDictionary()
CHANGED = "_changed"


class TableStore:
    """Stored tables under one root folder, each kept as numbered versions.

    A replace writes a new version beside the old ones, so a failed replace
    leaves the previous version readable; readers always take the newest
    committed version (the one Spark marked with ``_SUCCESS``). Appends and
    partition overwrites change the newest version in place and leave a note
    of the change, so that an opened table is only listed again if another job
    or session has changed it. Old versions are left for the operator's
    retention policy; nothing here deletes data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_path(self, name: str) -> str | None:
        base = f"{self.root}/{name}"
        for child in reversed(list_children(self.spark, base)):
            if child.startswith("v") and path_exists(self.spark, f"{base}/{child}/_SUCCESS"):
                return f"{base}/{child}"
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """The newest version of ``name``; ``columns`` restores column order after partitioning."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no stored table {name!r} under {self.root}")
        opened, change = _OPENED.setdefault(self.spark, {}), read_note(self.spark, f"{path}/{CHANGED}")
        if opened.get(f"{self.root}/{name}", ())[:2] != (path, change):
            opened[f"{self.root}/{name}"] = path, change, self._open(path)
        df = opened[f"{self.root}/{name}"][2]
        return df.select(*columns) if columns else df

    def read_partitions(self, name: str, column: str, values: list, columns: list[str]) -> DataFrame:
        """The rows of some values of the partition column, opened without listing the others."""
        path = self.current_path(name)
        parts = [f"{path}/{partition_folder(column, v)}" for v in values]
        parts = [p for p in parts if path_exists(self.spark, p)]
        if path not in _SCHEMAS:
            _SCHEMAS[path] = self.spark.read.parquet(path).schema
        if not parts:
            return self.spark.createDataFrame([], _SCHEMAS[path]).select(*columns)
        return self.spark.read.schema(_SCHEMAS[path]).option("basePath", path).parquet(*parts).select(*columns)

    def _open(self, path: str) -> DataFrame:
        if path not in _SCHEMAS:
            _SCHEMAS[path] = self.spark.read.parquet(path).schema
        return self.spark.read.schema(_SCHEMAS[path]).parquet(path)

    def _note_change(self, path: str) -> None:
        write_note(self.spark, f"{path}/{CHANGED}", uuid.uuid4().hex)

    def _written(self, path: str, df: DataFrame) -> DataFrame:
        """The rows now stored at ``path``, in the column order of ``df``, which has just been written there."""
        _SCHEMAS.setdefault(path, df.schema)
        return self._open(path).select(*df.columns)

    def _next_path(self, name: str) -> str:
        base = f"{self.root}/{name}"
        taken = [c for c in list_children(self.spark, base) if c.startswith("v") and c[1:].isdigit()]
        n = max((int(c[1:]) for c in taken), default=0) + 1
        return f"{base}/v{n:06d}"

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None, gathered: bool = False) -> DataFrame:
        """Store ``df`` as the new version of ``name`` and return the stored rows.

        ``gathered`` says that rows of a partition value lie together already, so they aren't shuffled for it.
        """
        path = self._next_path(name)
        self._writer(df, partition_by, cluster_by, gathered).mode("errorifexists").parquet(path)
        return self._written(path, df)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
               cluster_by: list[str] | None = None) -> DataFrame:
        """Add ``df`` to the newest version of ``name``, creating the table if missing."""
        path = self.current_path(name) or self._next_path(name)
        self._writer(df, partition_by, cluster_by).mode("append").parquet(path)
        self._note_change(path)
        return self._written(path, df)

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str],
                             cluster_by: list[str] | None = None, emptied: list | None = None) -> None:
        """Replace only the partitions present in ``df`` within the newest version.

        ``emptied`` lists values of the partition column that may have no rows left in ``df``.
        """
        path = self.current_path(name)
        if path is None:
            self.replace(name, df, partition_by, cluster_by)
            return
        w = self._writer(df, partition_by, cluster_by).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        # Rows may come from the partitions that they replace, so those without rows are found first.
        gone = set(emptied or []) - {r[0] for r in df.select(*partition_by).distinct().collect()} if emptied else []
        w.parquet(path)
        for value in gone:
            if path_exists(self.spark, f"{path}/{partition_folder(partition_by[0], value)}"):
                self.clear_partition(name, partition_by[0], value)
        self._note_change(path)

    def clear_partition(self, name: str, column: str, value) -> None:
        """Leave one partition of the newest version without rows.

        A dynamic overwrite only reaches partitions that get rows, so the
        partition is overwritten by a file that has none.
        """
        path = self.current_path(name)
        rows = self.spark.read.parquet(path).drop(column).limit(0)
        rows.coalesce(1).write.mode("overwrite").parquet(f"{path}/{partition_folder(column, value)}")
        self._note_change(path)

    @staticmethod
    def _writer(df: DataFrame, partition_by: list[str] | None, cluster_by: list[str] | None, gathered: bool = False):
        if partition_by:
            order = list(partition_by) + list(cluster_by or [])
            # Rows of a partition value come together, and adaptive execution
            # splits a value with many rows over several writers.
            df = df if gathered else df.hint("rebalance", *partition_by)
            return df.sortWithinPartitions(*order).write.partitionBy(*partition_by)
        if cluster_by:
            df = df.sortWithinPartitions(*cluster_by)
        return df.write

"""Reading source tables and writing result tables.

Result tables are Parquet directories under a warehouse root, which by default
is the session's ``spark.sql.warehouse.dir`` (shared storage on a cluster).

A table is a folder ``<root>/<name>`` holding version folders
``v<stamp>_<id>``.  A version becomes current when the empty marker file
``_COMMITTED`` is created in it, after Spark's write has committed and any
validation has passed; the newest committed version is the current one.

* ``append`` adds a load to the current version (creating the first version if
  there is none); rows are never de-duplicated.  Each load is a partition of its own,
  ``load=<id>``, written aside and renamed into place, so readers see all of a load or
  nothing.  A load whose id is already there is left out, so a replayed micro-batch adds
  nothing.  ``append_files`` makes every published file a load, so a file counts once
  however often, and by whichever job, it is offered.  (The rename is atomic on HDFS and
  local disks, not on plain object stores.)
* ``replace`` writes a complete new version and only then points the session
  catalog at it.  Readers of the previous version are unaffected and, if the
  write fails, the old version stays current.  Old versions are left in place
  for readers still using them.
* ``publish_view`` exposes a query without storing it.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from contextlib import contextmanager
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one input table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints: the cluster's ``spark.checkpoint.dir``.

    Only a local session without one gets a fresh scratch folder; on a cluster
    a missing setting is an error, because executors cannot share a local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="faregrid-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


OPEN_FILES = 40  # that a task writes to at a time before it sorts the rest of its rows


COMPILED_BYTES = 8000  # of a method; Java runs longer ones without ever compiling them


@contextmanager
def _setting(spark: SparkSession, name: str, value: int):
    previous = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def compiled_writes(spark: SparkSession):
    """Keep the code that Spark generates for a row short enough to be compiled.  Rows of
    many converted columns otherwise take several times as long."""
    return _setting(spark, "spark.sql.codegen.hugeMethodLimit", COMPILED_BYTES)


def unsorted_writes(spark: SparkSession):
    """Let tasks write partition folders side by side.  Spark otherwise sorts a task's rows
    by folder first, which holds them all in memory at many times their stored size."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)


COMMIT_MARKER = "_COMMITTED"
LOAD = "load="  # partition folders of tables that are appended to
FIRST_VERSION = "v0"  # sorts before every dated version
_MADE: dict[str, list[str]] = {}  # versions stored by this process, by table


def new_version_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"v{stamp}_{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        if root is None:
            root = spark.conf.get("spark.sql.warehouse.dir")
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- file-system helpers (Hadoop FileSystem API, works for any scheme) --
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return bool(fs.exists(p))

    def _commit(self, version: str) -> None:
        """Create the version's commit marker (an atomic file creation)."""
        p, fs = self._fs_path(f"{version}/{COMMIT_MARKER}")
        fs.create(p, True).close()

    def latest_version(self, name: str) -> str | None:
        """Newest committed version folder of a replaced table, if any."""
        p, fs = self._fs_path(self.path(name))
        if not fs.exists(p):
            return None
        committed = []
        for status in fs.listStatus(p):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v"):
                if fs.exists(child.suffix("/" + COMMIT_MARKER)):
                    committed.append(child.toString())
        return max(committed) if committed else None

    # -- writes --
    def loads(self, version: str) -> set[str]:
        """Ids of the loads that a version consists of; none if it was stored whole."""
        p, fs = self._fs_path(version)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return {unquote(n.removeprefix(LOAD)) for n in names if n.startswith(LOAD)}

    def _settle(self, staged: str, version: str) -> list[str]:
        """Move staged loads into a version; those that are there by now are dropped."""
        p, fs = self._fs_path(staged)
        target, _ = self._fs_path(version)
        fs.mkdirs(target)
        jvm = self.spark.sparkContext._jvm
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        no_options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        moved = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            goal = f"{version}/{name}"
            if name.startswith(LOAD) and not self.exists(goal):
                try:
                    files.rename(status.getPath(), self._fs_path(goal)[0], no_options)
                    moved.append(goal)
                except Py4JJavaError as err:  # another writer was faster
                    if "FileAlreadyExists" not in err.java_exception.toString():
                        raise
        fs.delete(p, True)
        return moved

    def _add(self, name: str, write) -> list[str]:
        """Let ``write`` store loads in the folder it is given, then make them part of the table."""
        version = self.latest_version(name)
        first = version is None
        if first:
            version = f"{self.path(name)}/{FIRST_VERSION}"  # the same for all writers that find no table
        elif not self.loads(version):
            raise ValueError(f"table {name} was stored whole; store it with replace(..., load=...) to append loads")
        staged = f"{self.path(name)}/_staged_{uuid.uuid4().hex}"
        with compiled_writes(self.spark):
            write(staged)
        moved = self._settle(staged, version)
        if first and self.loads(version):
            self._commit(version)
            self._register(name, version)
        elif self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)
        return moved

    def _rows(self, loads: list[str]) -> DataFrame:
        """Rows of some loads of one version, from their partitions alone."""
        version = loads[0].rsplit("/", 1)[0]
        return self.spark.read.options(mergeSchema=True, basePath=version).parquet(*loads).drop(LOAD[:-1])

    def append(self, df: DataFrame, name: str, load: str | None = None) -> DataFrame:
        """Create the table on first use, then add the rows as one load, named ``load`` or
        by a fresh id.  Returns the load's rows, read back from its partition alone."""
        version = self.latest_version(name)
        if version is not None and load is None and not self.loads(version):
            df.write.mode("append").parquet(version)  # a table stored whole takes loose files
            return self.read(name)
        load = load or new_version_name()
        self._add(name, lambda folder: df.write.parquet(f"{folder}/{LOAD}{quote(load, safe="")}"))
        return self._rows([f"{self.latest_version(name)}/{LOAD}{quote(load, safe="")}"])

    def append_files(self, df: DataFrame, name: str, file_column: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Add each file, the rows that share ``file_column``, as a load of its own unless
        the table has it.  ``partition_by`` splits loads further, for readers that need only
        some values.  Returns the rows of the new files.

        A file must be offered whole: rows that come later under its name count as the
        same file offered again.
        """
        version = self.latest_version(name)
        known = sorted(self.loads(version)) if version else []
        fresh = df.where(~F.col(file_column).isin(known)) if known else df
        parted = fresh.withColumn(LOAD[:-1], F.col(file_column))
        with unsorted_writes(df.sparkSession):
            moved = self._add(name, lambda folder: parted.write.partitionBy(LOAD[:-1], *partition_by).parquet(folder))
        return self._rows(moved) if moved else fresh.limit(0)

    def create_empty(self, schema: T.StructType, name: str) -> str:
        """Create a typed, empty table if it does not exist yet."""
        if self.latest_version(name) is None:
            self.append(self.spark.createDataFrame([], schema), name, "empty")
        return self.latest_version(name)

    def replace(self, df: DataFrame, name: str, validate=None, load: str | None = None, keep: int | None = None) -> DataFrame:
        """Write a full new version, then switch the catalog table to it.

        ``validate`` runs on the written rows before the switch; if it raises,
        the previous version stays current.  ``load`` stores the rows as a load, so that
        others can be appended.  ``keep`` limits the versions that this process leaves
        behind, for tables rewritten all the time: its older ones are removed, so a reader
        has until ``keep`` versions later to finish.
        """
        version = f"{self.path(name)}/{new_version_name()}"
        folder = version if load is None else f"{version}/{LOAD}{quote(load, safe="")}"
        df.write.mode("errorifexists").parquet(folder)
        written = self.spark.read.parquet(folder)
        if validate is not None:
            try:
                validate(written)
            except Exception:
                p, fs = self._fs_path(version)
                fs.delete(p, True)
                raise
        self._commit(version)
        self._register(name, version)
        made = _MADE.setdefault(self.path(name), [])
        made.append(version)
        while keep is not None and len(made) > max(keep, 1):
            p, fs = self._fs_path(made.pop(0))
            fs.delete(p, True)
        return written

    def _register(self, name: str, location: str) -> None:
        """Point the session catalog's table ``name`` at ``location`` for SQL
        users.  Readers of this class follow the commit marker instead, so a
        name already taken by a temporary view is left alone."""
        spark = self.spark
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType == "TEMPORARY":
                return
            spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=location, source="parquet")

    def read(self, name: str, merge_schema: bool = False) -> DataFrame:
        """Current rows of a table: its newest committed version.

        ``merge_schema`` reads the union of the columns of all its files, for
        append-only tables whose loads brought new columns.
        """
        version = self.latest_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        rows = self.spark.read.option("mergeSchema", merge_schema).parquet(version)
        return rows.drop(LOAD[:-1]) if self.loads(version) else rows


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a query as a view without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)

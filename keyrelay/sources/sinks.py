"""Writing tables: snapshots, appends, additive schema changes and atomic publishing.

Parquet files cannot be updated in place, and overwriting a location that the
same plan reads destroys the input before it is read.  Rewrites therefore
always go to a new location.  A :class:`VersionedTable` makes such rewrites
atomic for readers: each version is a complete snapshot in its own folder,
and a version becomes current only when a one-row commit record naming it is
appended to the table's log.  A run that fails before that record is written
leaves the previous version current, whatever it wrote.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("format", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("note", T.StringType(), True),
])


def path_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` exists on its file system (any Hadoop-compatible one).

    Sessions without JVM access (Spark Connect) fall back to probing a read
    of format ``fmt``.
    """
    jvm = getattr(spark, "_jvm", None)
    if jvm is not None:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


class IncompleteBackup(RuntimeError):
    """A backup folder exists without the marker of a completed write."""


def backup_snapshot(df: DataFrame, dest: str) -> bool:
    """Copy every row of ``df`` to ``dest`` once; an existing backup stays untouched.

    Returns True when this call wrote the backup.  A folder left by a write
    that never completed (no ``_SUCCESS`` marker) is neither trusted nor
    removed: the call raises :class:`IncompleteBackup` so that an operator
    decides what to do with it.
    """
    spark = df.sparkSession
    if path_exists(spark, dest):
        if not path_exists(spark, os.path.join(dest, "_SUCCESS")):
            raise IncompleteBackup(f"{dest} exists but holds no completed backup")
        return False
    df.write.mode("errorifexists").parquet(dest)
    return True


def append_rows(df: DataFrame, dest: str, columns: list[str]) -> None:
    """Append ``df`` to the table at ``dest``, matching columns by position.

    ``columns`` are the destination's column names in order; the i-th column
    of ``df`` lands in the i-th destination column, as ``INSERT INTO ...
    SELECT`` does.  Each call appends again.
    """
    if len(df.columns) != len(columns):
        raise ValueError(f"{len(df.columns)} columns given for {len(columns)} destination columns")
    df.toDF(*columns).write.mode("append").parquet(dest)


def insert_into_table(df: DataFrame, table: str) -> None:
    """Append ``df`` to catalog table ``table``, matching columns by position."""
    df.write.insertInto(table)


def add_table_columns(spark: SparkSession, table: str, new_fields: dict[str, str]) -> list[str]:
    """``ALTER TABLE ... ADD COLUMNS`` for the fields catalog table ``table`` lacks.

    Existing columns keep their stored values; old rows read NULL in the new
    ones.  Returns the names added.
    """
    present = set(spark.table(table).columns)
    missing = [(n, t) for n, t in new_fields.items() if n not in present]
    if missing:
        spec = ", ".join(f"`{n}` {t}" for n, t in missing)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")
    return [n for n, _ in missing]


def evolve_schema(df: DataFrame, new_fields: dict[str, str]) -> DataFrame:
    """Add each missing nullable column of ``new_fields`` (name to SQL type) as NULL.

    Columns that already exist keep their stored values, so repeating the
    change alters nothing.
    """
    present = set(df.columns)
    missing = {n: F.lit(None).cast(t) for n, t in new_fields.items() if n not in present}
    return df.withColumns(missing) if missing else df


@dataclass(frozen=True)
class Version:
    number: int
    path: str
    format: str
    note: str | None = None


class VersionedTable:
    """A table whose rewrites are published all at once.

    The folder holds ``_log`` (one commit record per version) and
    ``versions/`` (one snapshot folder per staged write).  Version 0 may point
    at an existing table elsewhere, so a job can start from data it must not
    modify.

    A commit record is a small JSON file named after its version number,
    created through the cluster's file system without overwriting: of two
    writers committing the same version, one fails instead of both
    succeeding.  Sessions without JVM access write and read the records with
    Spark's JSON source instead.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = os.path.join(root, "_log")
        self._current: Version | None = None

    @classmethod
    def create(cls, spark: SparkSession, root: str, initial_path: str | None = None,
               initial: DataFrame | None = None, fmt: str = "parquet") -> "VersionedTable":
        """Start a table at ``root`` from an existing location or a DataFrame."""
        table = cls(spark, root)
        if table.exists():
            raise ValueError(f"a versioned table already exists at {root}")
        if initial_path is None:
            if initial is None:
                raise ValueError("give initial_path or initial")
            initial_path = table.stage(initial)
        table._append_log(0, initial_path, fmt, "initial")
        table._current = Version(0, initial_path, fmt, "initial")
        return table

    @classmethod
    def ensure(cls, spark: SparkSession, root: str, schema: str) -> "VersionedTable":
        """The table at ``root``, created empty with ``schema`` when absent."""
        table = cls(spark, root)
        if table.exists():
            return table
        return cls.create(spark, root, initial=spark.createDataFrame([], schema))

    def exists(self) -> bool:
        return path_exists(self.spark, self.log_path, "json")

    def _fs(self):
        jvm = getattr(self.spark, "_jvm", None)
        if jvm is None:
            return None, None
        log = jvm.org.apache.hadoop.fs.Path(self.log_path)
        return jvm, log.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def current(self) -> Version:
        """The committed version; remembered after this object's own commits,
        since a table has one writer."""
        if self._current is not None:
            return self._current
        jvm, fs = self._fs()
        if fs is not None:
            record = self._latest_record(jvm, fs)
        else:
            row = (self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)
                   .orderBy(F.col("version").desc()).limit(1).first())
            record = row.asDict() if row is not None else None
        if record is None:
            raise ValueError(f"no committed version at {self.root}")
        self._current = Version(int(record["version"]), record["path"], record["format"],
                                record.get("note"))
        return self._current

    def _latest_record(self, jvm, fs) -> dict | None:
        log = jvm.org.apache.hadoop.fs.Path(self.log_path)
        if not fs.exists(log):
            return None
        numbers = []
        for status in fs.listStatus(log):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                numbers.append(int(name[:-5]))
        if not numbers:
            return None
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(self._record_path(max(numbers))))
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def _record_path(self, number: int) -> str:
        return os.path.join(self.log_path, f"{number:020d}.json")

    def read(self) -> DataFrame:
        """The current version."""
        v = self.current()
        return self.spark.read.format(v.format).load(v.path)

    def as_view(self, name: str) -> DataFrame:
        """Register the current version as temporary view ``name`` for SQL users.

        Call again after a commit to repoint the view at the new version.
        """
        df = self.read()
        df.createOrReplaceTempView(name)
        return df

    def stage(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a snapshot that is not yet visible; return its location."""
        path = os.path.join(self.root, "versions", uuid.uuid4().hex)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(self, path: str, note: str | None = None) -> Version:
        """Make the staged snapshot at ``path`` the current version."""
        number = self.current().number + 1 if self.exists() else 0
        self._append_log(number, path, "parquet", note)
        self._current = Version(number, path, "parquet", note)
        return self._current

    def publish(self, df: DataFrame, note: str | None = None) -> Version:
        """Stage and commit ``df`` in one step."""
        return self.commit(self.stage(df), note)

    def _append_log(self, number: int, path: str, fmt: str, note: str | None) -> None:
        committed = dt.datetime.now(dt.timezone.utc)
        jvm, fs = self._fs()
        if fs is not None:
            record = {"version": number, "path": path, "format": fmt,
                      "committed_at": committed.isoformat(), "note": note}
            out = fs.create(jvm.org.apache.hadoop.fs.Path(self._record_path(number)), False)
            try:
                out.write(bytearray(json.dumps(record).encode("utf-8")))
            finally:
                out.close()
            return
        rows = [(number, path, fmt, committed, note)]
        (self.spark.createDataFrame(rows, _LOG_SCHEMA)
         .coalesce(1).write.mode("append").json(self.log_path))


class PartitionedVersionedTable:
    """A table kept as one :class:`VersionedTable` per value of a partition column.

    Jobs whose writes touch few partitions (an upsert keyed by batch id
    touches only its batch) rewrite and publish only those partitions, so a
    write costs the size of what it touches, not of the whole table.  A read
    lists the partitions and reads each one's current snapshot; snapshots
    written before a column was added read NULL for it.
    """

    def __init__(self, spark: SparkSession, root: str, column: str, schema: str):
        self.spark = spark
        self.root = root
        self.column = column
        self.schema = schema

    def _folder(self, value) -> str:
        from urllib.parse import quote
        return os.path.join(self.root, f"{self.column}={quote(str(value), safe='')}")

    def partition(self, value) -> VersionedTable:
        """The partition for ``value``; it exists once something was published to it."""
        return VersionedTable(self.spark, self._folder(value))

    def read_partition(self, value) -> DataFrame:
        part = self.partition(value)
        return part.read() if part.exists() else self.spark.createDataFrame([], self.schema)

    def publish(self, value, df: DataFrame, note: str | None = None) -> Version:
        """Publish ``df`` as the new content of the partition for ``value``.

        A partition appears only when its first snapshot is committed, so a
        failed first write leaves no partition behind.
        """
        part = self.partition(value)
        if part.exists():
            return part.publish(df, note)
        return VersionedTable.create(self.spark, part.root, initial=df).current()

    def partitions(self) -> list[VersionedTable]:
        """The partitions present under the root (listed on the file system)."""
        jvm = getattr(self.spark, "_jvm", None)
        if jvm is None:
            raise RuntimeError("listing partitions needs a session with JVM access")
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        prefix = f"{self.column}="
        return [VersionedTable(self.spark, os.path.join(self.root, st.getPath().getName()))
                for st in fs.listStatus(root)
                if st.isDirectory() and st.getPath().getName().startswith(prefix)]

    def read(self) -> DataFrame:
        paths = [t.current().path for t in self.partitions() if t.exists()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.option("mergeSchema", "true").parquet(*paths)

    def values_in(self, df: DataFrame) -> list:
        """The partition values present in ``df`` (one small aggregate)."""
        return [r[0] for r in df.select(self.column).distinct().collect()]

"""A versioned table store over plain Parquet folders.

Parquet folders cannot be updated in place, and a plan may not overwrite the
files it is reading.  The store therefore never rewrites or deletes data: every
change writes new files and commits a new *version* of the table, which is the
list of data folders that make up the table.  An append adds one folder to the
list; a replace starts a new list.  Versions are recorded in a small append-only
Parquet manifest next to the tables, so readers of an older version keep
working while a writer commits the next one.  One writer per store is assumed.

Existing Parquet datasets (for example the raw tables) can be *attached* as the
first version of a table without copying them.
"""

from __future__ import annotations

import datetime as _dt
import functools
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version", T.LongType(), False),
    T.StructField("paths", T.ArrayType(T.StringType()), False),
    T.StructField("added", T.BooleanType(), False),
    T.StructField("dropped", T.BooleanType(), False),
    T.StructField("partition_by", T.ArrayType(T.StringType()), False),
    T.StructField("schema_json", T.StringType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])
_MANIFEST_ARROW = pa.schema([
    ("table_name", pa.string()), ("version", pa.int64()), ("paths", pa.list_(pa.string())),
    ("added", pa.bool_()), ("dropped", pa.bool_()), ("partition_by", pa.list_(pa.string())),
    ("schema_json", pa.string()), ("committed_at", pa.timestamp("us"))])


class TableStore:
    """Named, versioned tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest_path = f"{self.root}/_manifest"
        self._current: dict[str, tuple[int, list[str], bool, list[str], str]] = {}
        self._waiting: list[tuple] | None = None
        self._load_manifest()

    # -- manifest ---------------------------------------------------------
    def _load_manifest(self) -> None:
        try:
            rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self._manifest_path).collect()
        except AnalysisException:
            rows = []
        for row in sorted(rows, key=lambda r: (r.table_name, r.version)):
            earlier = self._current[row.table_name][1] if row.added else []
            self._current[row.table_name] = (row.version, earlier + row.paths, row.dropped,
                                             list(row.partition_by), row.schema_json)

    def _commit(self, name: str, paths: list[str], schema: T.StructType | None,
                dropped: bool = False, partition_by: list[str] | None = None,
                added: bool = False) -> int:
        """Record the next version: its folders, or with ``added`` those that it
        adds to the version before."""
        version = self.version(name) + 1
        schema_json = schema.json() if schema is not None else ""
        row = (name, version, paths, added, dropped, partition_by or [], schema_json,
               _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
        if self._waiting is None:
            self._record([row])
        else:
            self._waiting.append(row)
        before = self._current[name][1] if added else []
        self._current[name] = (version, before + paths, dropped, partition_by or [], schema_json)
        return version

    def _record(self, rows: list[tuple]) -> None:
        self._write_file(self._manifest_path, pa.Table.from_pylist(
            [dict(zip(_MANIFEST_ARROW.names, row)) for row in rows], _MANIFEST_ARROW))

    def _write_file(self, folder: str, rows: pa.Table) -> None:
        """Add a file of a few rows to ``folder`` without a Spark job.  It gets its name last,
        so readers find all of it or nothing."""
        content = pa.BufferOutputStream()
        pq.write_table(rows, content)
        path, name = self.spark._jvm.org.apache.hadoop.fs.Path, f"{uuid.uuid4().hex}.parquet"
        unfinished, target = path(f"{folder}/_{name}"), path(f"{folder}/{name}")
        files = target.getFileSystem(self.spark._jsc.hadoopConfiguration())
        out = files.create(unfinished)
        try:
            out.write(content.getvalue().to_pybytes())
        finally:
            out.close()
        if not files.rename(unfinished, target):
            raise OSError(f"{target} can't be written")

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commit the changes made inside at once: all of them count, or after an error none."""
        before, self._waiting = dict(self._current), []
        try:
            yield
            if self._waiting:
                self._record(self._waiting)
        except BaseException:
            self._current = before
            raise
        finally:
            self._waiting = None

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    # -- reading ----------------------------------------------------------
    def exists(self, name: str) -> bool:
        entry = self._current.get(name)
        return entry is not None and not entry[2]

    def version(self, name: str) -> int:
        entry = self._current.get(name)
        return entry[0] if entry else 0

    def paths(self, name: str) -> list[str]:
        if not self.exists(name):
            raise KeyError(f"table {name!r} does not exist in {self.root}")
        return list(self._current[name][1])

    def read(self, name: str) -> DataFrame:
        """The current version of table ``name``."""
        return self._read(name, self.paths(name))

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        _, _, _, partition_by, schema_json = self._current[name]
        reader = self.spark.read
        if schema_json:
            reader = reader.schema(T.StructType.fromJson(json.loads(schema_json)))
        if not paths:
            return self.spark.createDataFrame([], T.StructType.fromJson(json.loads(schema_json)))
        if not partition_by:
            return reader.parquet(*paths)
        # Each partitioned folder is its own root: read them apart and union.
        parts = [reader.option("basePath", p).parquet(p) for p in paths]
        return functools.reduce(lambda a, b: a.unionByName(b), parts)

    def schema(self, name: str) -> T.StructType:
        """The columns as ``read`` returns them.  One folder tells them, so that adding to a
        table of very many folders doesn't look at each."""
        return self._read(name, self.paths(name)[-1:]).schema

    # -- writing ----------------------------------------------------------
    def attach(self, name: str, path: str | list[str], schema: T.StructType | None = None) -> int:
        """Make an existing Parquet dataset the next version of ``name``; ``schema`` may
        leave columns out, and is needed where there are no folders."""
        paths = [path] if isinstance(path, str) else path
        return self._commit(name, paths, schema or self.spark.read.parquet(*paths).schema)

    def append(self, name: str, df: DataFrame, key: str | None = None) -> str:
        """Append rows; returns the folder holding exactly the appended rows.

        With a ``key`` (for example a stream's batch id) the append is
        idempotent: a folder that is part of the table stays as it is, any other
        is written anew.
        """
        previous = self.paths(name) if self.exists(name) else []
        if key is None:
            folder = self._new_folder(name)
            df.write.mode("errorifexists").parquet(folder)
        else:
            folder = f"{self.root}/{name}/{key}"
            if folder in previous:
                return folder
            df.write.mode("overwrite").parquet(folder)
        schema = self.schema(name) if previous else df.schema
        self._commit(name, [folder], schema, added=bool(previous))
        return folder

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the whole next version of ``name`` (full refresh)."""
        folder = self._new_folder(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        self._commit(name, [folder], df.schema, partition_by=partition_by)
        return folder

    def replace_few(self, name: str, rows: pa.Table) -> None:
        """Replace an existing table by a few rows of the same columns, without a Spark job."""
        folder = self._new_folder(name)
        self._write_file(folder, rows)
        self._commit(name, [folder], T.StructType.fromJson(json.loads(self._current[name][4])))

    def add_folder(self, name: str, folder: str) -> None:
        """Make rows that were written before, with the table's columns, part of ``name``."""
        known = self.exists(name)
        schema = self.schema(name) if known else self.spark.read.parquet(folder).schema
        self._commit(name, [folder], schema, added=known)

    def create_like(self, name: str, schema: T.StructType,
                    partition_by: list[str] | None = None) -> bool:
        """Create an empty table of the given shape if it does not exist yet."""
        if self.exists(name):
            return False
        self.replace(name, self.spark.createDataFrame([], schema), partition_by)
        return True

    def write_partition(self, name: str, df: DataFrame, column: str, value: str,
                        keep=lambda value: True) -> str:
        """Write the rows of one partition value as its own folder and commit a
        version holding it plus the kept folders of other values.

        A same-value folder is replaced (a rerun overwrites that partition
        only); ``keep(value)`` decides which other partitions stay in the
        table.  Folders are named ``<value>-<uuid>`` and laid out as
        ``<column>=<value>/`` so readers discover the partition column.
        """
        folder = f"{self.root}/{name}/{value}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(column).parquet(folder)
        previous = self.paths(name) if self.exists(name) else []
        kept = []
        for path in previous:
            held = path.rsplit("/", 1)[-1][:-33]
            if held != value and keep(held):
                kept.append(path)
        self._commit(name, kept + [folder], df.schema, partition_by=[column])
        return folder

    def drop(self, name: str) -> None:
        """Remove ``name`` from the current state (its files stay for readers of old versions)."""
        if self.exists(name):
            self._commit(name, [], None, dropped=True)

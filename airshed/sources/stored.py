"""Tables that jobs store and later runs replace, whole or by partitions.

``StoredTable`` replaces a whole table: a run writes a new folder and then makes
it the current one, so it may read the table that it replaces and readers never
see half a table.  ``PartitionedTable`` replaces only the partitions that have
new rows, by Spark's partition overwrite.  Both remember how far their input was
read.  A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.session import checkpoint_root


class _Note:
    """The last of the rows written to a path, each with a higher ``version``.

    Two folders take turns, so that one row is always whole and old ones go.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark, self.path, self.columns = spark, path, f"version long, {columns}"

    def last(self) -> Row | None:
        # Without any row yet, an empty table spares a failing read.
        self._write(0, None, "ignore")
        return (self.spark.read.schema(self.columns).option("ignoreMissingFiles", True).parquet(self.path)
                .orderBy(F.desc("version")).first())

    def write(self, *values) -> None:
        last = self.last()
        version = last.version + 1 if last else 1
        self._write(version % 2, (version, *values), "overwrite")

    def _write(self, turn: int, row: tuple | None, mode: str) -> None:
        columns = T.StructType.fromDDL(self.columns)
        values = row or [None] * len(columns)
        self.spark.range(0, int(row is not None), numPartitions=1).select(*[
            F.lit(value).cast(c.dataType).alias(c.name) for c, value in zip(columns, values)]).write.mode(mode).parquet(
            f"{self.path}/turn={turn}")


#: A task that writes a whole table keeps the files of this many partitions open.
PARTITIONS_OPEN = 2


@contextmanager
def _open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let tasks write to ``most`` partitions at a time, and sort only rows of further ones by partition."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    # Spark begins to sort as soon as this many files are open, not when one more is needed.
    spark.conf.set(name, most + 1)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class StoredTable:
    """The current rows under ``path``, a folder on storage that all executors reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._current = _Note(spark, f"{self.path}/current", "folder string, columns string, mark string")

    def mark(self) -> str | None:
        """The ``mark`` of the last write."""
        current = self._current.last()
        return current and current.mark

    def _read(self, folder: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(folder).select(schema.names)

    def read(self) -> DataFrame | None:
        """The current rows; None before the first write."""
        current = self._current.last()
        return current and self._read(current.folder, T.StructType.fromJson(json.loads(current.columns)))

    def replace(self, rows: DataFrame, partition_by: str | None = None, mark: str | None = None) -> DataFrame:
        """Replace the table and return its new rows.

        ``mark`` is stored with the write, for instance how far an input was read.
        Old folders stay until someone clears them away.
        """
        folder = f"{self.path}/{uuid.uuid4().hex[:12]}"
        with _open_files(self.spark, PARTITIONS_OPEN):
            rows.write.partitionBy(*[partition_by] * (partition_by is not None)).parquet(folder)
        self._current.write(folder, rows.schema.json(), mark)
        return self._read(folder, rows.schema)


class PartitionedTable:
    """Rows under ``path`` in one folder for each value of ``keys``, replaced a few at a time.

    New partitions are written aside first and then put in place.  A run that
    stops between the two is finished by the next one, so rows may be computed
    from the very partitions that they replace.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, list(keys)
        self._state = _Note(spark, f"{self.path}/state", "mark string, emptied array<string>, in_place boolean")

    def _finished(self) -> Row | None:
        """The last state, after putting in place what a stopped run left aside."""
        state = self._state.last()
        if state and not state.in_place:
            self._put_in_place(state.mark, state.emptied)
        return state

    def mark(self) -> str | None:
        """The ``mark`` of the last write."""
        state = self._finished()
        return state and state.mark

    def read(self) -> DataFrame:
        """All rows; none before the first write."""
        if not self._finished():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/rows").select(self.schema.names)

    def replace_partitions(self, rows: DataFrame, covering: Column | None = None, mark: str | None = None) -> DataFrame:
        """Replace every partition that ``rows`` has rows for; returns the table.

        ``covering`` is a condition on the keys: partitions that meet it and have
        no new rows become empty.  All others keep their files.
        """
        self._finished()
        aside = f"{self.path}/aside"
        (rows.select(self.schema.names).hint("rebalance", *self.keys)
         .write.partitionBy(*self.keys).mode("overwrite").parquet(aside))
        folders = []
        if covering is not None:  # Partitions are few, and only the names of their folders are read.
            stored, new = (t.select(self.keys).distinct() for t in (
                self.read().where(covering), self.spark.read.schema(self.schema).parquet(aside)))
            folders = ["/".join(f"{k}={row[k]}" for k in self.keys) for row in stored.exceptAll(new).collect()]
        self._state.write(mark, folders, False)
        self._put_in_place(mark, folders)
        return self.read()

    def _put_in_place(self, mark: str | None, emptied: list[str]) -> None:
        self.spark.read.schema(self.schema).parquet(f"{self.path}/aside").write.partitionBy(*self.keys).mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{self.path}/rows")
        for folder in emptied:
            others = T.StructType([f for f in self.schema if f.name not in self.keys])
            self.spark.createDataFrame([], others).write.mode("overwrite").parquet(f"{self.path}/rows/{folder}")
        self._state.write(mark, emptied, True)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the table ``name`` of the data set in ``root`` is stored, always the same place in the shared folder."""
    root = root.rstrip("/")
    data_set = f"{root.rsplit('/', 1)[-1]}-{zlib.crc32(root.encode()):08x}"
    return f"{checkpoint_root(spark)}/tables/{data_set}/{name}"


def stored_table(spark: SparkSession, root: str, name: str) -> StoredTable:
    """The table ``name`` of the data set in ``root``, replaced as a whole."""
    return StoredTable(spark, table_path(spark, root, name))

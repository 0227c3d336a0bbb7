"""Whole texts in Arrow batches: reading documents and measuring each text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Python works on about this many bytes of text at a time, whatever the
#: number of rows in a batch, so long texts do not pile up in memory.
SLICE_BYTES = 4 << 20

#: Takes the texts of a slice as UTF-8 (null is empty), returns one array per new column.
Measure = Callable[[list[bytes]], Sequence[pa.Array]]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def slices(batch: pa.RecordBatch, text: str | int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into runs of rows of about SLICE_BYTES, each with its texts as bytes."""
    column = batch.column(text).cast(pa.binary())
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        used = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, used + SLICE_BYTES, "right")))
        yield (batch.slice(start, stop - start),
               [x or b"" for x in column.slice(start, stop - start).to_pylist()])
        start = stop


def with_measures(df: DataFrame, start: Callable[[], Measure], fields: str,
                  text: str = "text", drop_text: bool = True) -> DataFrame:
    """Add columns computed from each whole text, in one pass and without a shuffle.

    ``start`` runs once per task and returns the function that measures a
    slice of texts; ``fields`` is the DDL of the columns it returns.  Where the
    table has a column of that name already, the new one gets an underscore more.
    """
    kept = [i for i, c in enumerate(df.columns) if not (drop_text and c == text)]
    others = [df.columns[i] for i in kept]
    added = [T.StructField(free_name(others, f.name), f.dataType) for f in T.StructType.fromDDL(fields)]
    schema = T.StructType([df.schema.fields[i] for i in kept] + added)
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = start()
        for batch in batches:
            for rows, texts in slices(batch, at):
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(i) for i in kept), *measure(texts)], names=schema.names)

    return df.mapInArrow(run, schema)


def id_bucket(column: str, buckets: int) -> F.Column:
    """The CRC-32 of an id as text, modulo ``buckets``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % buckets, F.lit(-1))


def free_name(df: DataFrame | list[str], wanted: str) -> str:
    """A column name close to ``wanted`` that the table or list does not have yet."""
    taken = {c.lower() for c in (df if isinstance(df, list) else df.columns)}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted

"""Deals documents out to shards with jump consistent hashing.

A shard follows from the key and the number of shards alone: no ring table is
kept, and when one more shard is appended, only the keys that move into the
new shard move at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.texts import documents, free_name
from airshed.session import job_folder

#: Multiplier of the generator that jump consistent hashing steps through.
STEP = np.uint64(2862933555777941757)
#: Rows of one file that are numbered together.
BLOCK_ROWS = 20_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * STEP + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        target = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        inside = target < shards
        moving = moving[inside]
        shard[moving] = target[inside]
    return shard.astype(np.int32)


def assign_shards(docs: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``grown_shard``, the shard if there were one more.

    The key is hashed first, so runs of neighbouring ids spread evenly.  Null
    keys share one shard; rows with the same key are always together.  Where the
    table has a column of either name already, the new one gets an underscore more.
    """
    hashed = free_name(docs, "key_hash")
    keyed = docs.withColumn(hashed, F.xxhash64(key))
    at = len(docs.columns)
    names = [*docs.columns, free_name(docs, "shard"), free_name(docs, "grown_shard")]

    def run(batches):
        for batch in batches:
            keys = batch.column(at).to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], pa.array(jump_hash(keys, shards)),
                 pa.array(jump_hash(keys, shards + 1))], names=names)

    schema = docs.withColumns({c: F.lit(0) for c in names[at:]}).schema
    return keyed.mapInArrow(run, schema)


def number_slots(stored: DataFrame, shard: str = "shard") -> DataFrame:
    """Add ``slot``, each row's place in its shard, from 0 without gaps.

    ``stored`` must be read from Parquet files with a column ``shard``.  Rows are
    numbered within blocks of a file, and each block starts after the rows that
    the blocks before it have in that shard, so no shard has to pass through one
    task.  All columns keep their values; if one is called ``slot``, the new one
    gets an underscore more.
    """
    file, block, row, start, place, slot = (free_name(stored, n) for n in ("file", "block", "row", "start", "place", "slot"))
    rows = stored.select("*", F.col("_metadata.file_name").alias(file), F.col("_metadata.row_index").alias(row),
                         F.floor(F.col("_metadata.row_index") / BLOCK_ROWS).alias(block))
    cell = [shard, file, block]
    before = Window.partitionBy(shard).orderBy(file, block).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(cell).agg(F.count(F.lit(1)).alias(place))
    starts = counts.select(*cell, F.coalesce(F.sum(place).over(before), F.lit(0)).alias(start))
    numbered = rows.withColumn(place, F.row_number().over(Window.partitionBy(cell).orderBy(row)))
    return numbered.join(starts, cell).withColumn(slot, F.col(start) + F.col(place) - 1).select(*stored.columns, slot)


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Deal all documents out to training shards by their id.

    ``size`` is the text's UTF-8 bytes (null: none) plus a 16-byte record
    header; ``text_crc32`` lets a reader of the shards check what it reads.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    path = job_folder(spark, "document_shards")
    assign_shards(sized, "doc_id", shards).write.parquet(path)
    return number_slots(spark.read.parquet(path)).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")

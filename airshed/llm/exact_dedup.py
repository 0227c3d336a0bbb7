"""Exact duplicates, batch by batch, behind static filters of what is already stored.

Documents arrive in batches.  Each accepted batch becomes an immutable snapshot:
its distinct texts, kept by digest, and a binary fuse filter for every small
range of digests (about twelve bits a text, built once, never changed).  Digests
of a new batch pass through the filters first.  Most new texts end there; only
the positives are joined with the stored texts and compared byte by byte.
Duplicates within the new batch are grouped on their own.

Texts are equal when they are after every run of ASCII white space has become
one space; null counts as empty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.components import keep_listed
from airshed.llm.texts import documents
from airshed.session import job_folder

#: Distinct digests behind one filter, on average.
FILTER_KEYS = 1000


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Spread 64-bit keys anew for each seed."""
    mixed = keys + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(33))


def _places(mixed: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three slots of each key, in three neighbouring segments."""
    first = ((mixed >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    low = [np.uint64(0), (mixed >> np.uint64(16)) & inside, mixed & inside]
    return np.array([(first + np.uint64(i * segment)) ^ low[i] for i in range(3)]).astype(np.int64)


def _prints(mixed: np.ndarray) -> np.ndarray:
    return (mixed ^ (mixed >> np.uint64(40))).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A binary fuse filter of distinct unsigned 64-bit keys.

    Keys that are alone in a slot are taken out, round by round; then, in the
    opposite order, each sets that slot so that its three slots combine to its
    fingerprint.
    """
    n = max(len(keys), 2)
    segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
    slots = int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))) + segment
    segments = max(1, -(-slots // segment) - 2)
    for seed in range(1000):
        mixed = _mix(keys, seed)
        places = _places(mixed, segment, segments)
        size = (segments + 2) * segment
        held = np.bincount(places.ravel(), minlength=size)
        # The sum of the keys' numbers in a slot names the key once it is alone.
        named = np.zeros(size, np.int64)
        np.add.at(named, places.ravel(), np.tile(np.arange(len(keys)), 3))
        rounds, left = [], len(keys)
        while left:
            slot = np.flatnonzero(held == 1)
            key, at = np.unique(named[slot], return_index=True)
            if not len(key):
                break
            rounds.append((key, slot[at]))
            emptied = places[:, key].ravel()
            np.subtract.at(held, emptied, 1)
            np.subtract.at(named, emptied, np.tile(key, 3))
            left -= len(key)
        if not left:
            break
    else:
        raise ValueError("keys of a filter must be distinct")
    table, prints = np.zeros(size, np.uint8), _prints(mixed)
    for key, slot in reversed(rounds):
        table[slot] = 0
        table[slot] = prints[key] ^ np.bitwise_xor.reduce(table[places[:, key]], axis=0)
    return np.array([seed, segment, segments], "<u4").tobytes() + table.tobytes()


def may_contain(stored: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter, and for about one in 256 others."""
    seed, segment, segments = np.frombuffer(stored, "<u4", 3).tolist()
    table, mixed = np.frombuffer(stored, np.uint8, offset=12), _mix(keys, seed)
    return np.bitwise_xor.reduce(table[_places(mixed, segment, segments)], axis=0) == _prints(mixed)


def normalised(text: F.Column) -> F.Column:
    """Null as empty, every run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _store(df: DataFrame, name: str) -> DataFrame:
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def distinct_texts(batch: DataFrame) -> DataFrame:
    """Distinct texts of a batch (``doc_id``, ``body``): the smallest id, its rows, all rows.

    Counting starts where the rows are read, so thousands of copies of a text
    travel as one row from each task.  Null ids only count where a text has no other.
    """
    per_id = batch.groupBy(F.xxhash64("body").alias("digest"), "body", "doc_id").agg(
        F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "copies"))
    return per_id.groupBy("digest", "body").agg(first.alias("first"), F.sum("copies").alias("rows"))


def filters_of(texts: DataFrame, buckets: int) -> DataFrame:
    """One filter for the digests of each bucket."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(group["digest"].to_numpy()).view(np.uint64)
        return pd.DataFrame({"bucket": group["bucket"].iloc[:1], "stored": [build_filter(keys)]})

    return (texts.select("digest", _bucket(buckets)).groupBy("bucket")
            .applyInPandas(build, "bucket long, stored binary"))


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.col("digest"), F.lit(buckets)).cast("long").alias("bucket")


def screen(texts: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of ``texts`` that a snapshot may hold."""

    def test(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        keys = new["digest"].to_numpy(np.int64)
        hit = [may_contain(s, keys.view(np.uint64)) for s in old["stored"]] if len(keys) else []
        return pd.DataFrame({"digest": keys[np.logical_or.reduce(hit)] if hit else keys[:0]})

    return (texts.select("digest", _bucket(buckets)).groupBy("bucket")
            .cogroup(filters.groupBy("bucket")).applyInPandas(test, "digest long"))


def held_texts(new: DataFrame, snapshots: list[tuple[DataFrame, DataFrame, int]]) -> DataFrame:
    """The SHA-256 of those texts in ``new`` that a snapshot holds, byte for byte."""
    held = new.select("text_sha256").limit(0)
    for old, filters, buckets in snapshots:
        positives = new.join(screen(new, filters, buckets), "digest", "left_semi")
        same = positives.alias("new").join(old.alias("old"), "digest").filter("new.body = old.body")
        held = held.unionByName(same.select("new.text_sha256"))
    return _store(held.distinct(), "held_texts")


def text_classes(batches: list[DataFrame]) -> DataFrame:
    """Classes of equal texts over batches that arrive one after the other.

    Each batch has ``doc_id`` and ``body``, the normalised text.  Returns for
    each class the text's SHA-256, ``keep_id`` (its smallest id), ``copies``
    (rows with that id) and ``group_size``.
    """
    classes, snapshots = None, []
    for number, batch in enumerate(batches):
        new = _store(distinct_texts(batch).withColumn("text_sha256", F.sha2("body", 256)),
                     "distinct_texts")
        found = new.select("text_sha256", "first", "rows")
        if snapshots:
            held = held_texts(new, snapshots)
            again = found.join(held, "text_sha256", "left_semi").select(
                "text_sha256", F.col("first").alias("new_first"), F.col("rows").alias("new_rows"))
            grown = classes.join(again, "text_sha256", "left").select(
                "text_sha256", F.least("first", "new_first").alias("first"),
                (F.col("rows") + F.coalesce("new_rows", F.lit(0))).alias("rows"))
            new = new.join(held, "text_sha256", "left_anti")
            found = grown.unionByName(new.select("text_sha256", "first", "rows"))
        classes = _store(found, "text_classes")
        if number + 1 < len(batches):
            buckets = max(1, new.count() // FILTER_KEYS)
            snapshots.append((new, _store(filters_of(new, buckets), "filters"), buckets))
    return classes.select("text_sha256", F.col("first.doc_id").alias("keep_id"),
                          F.col("first.copies").alias("copies"), F.col("rows").alias("group_size"))


def arrivals(docs: DataFrame) -> list[DataFrame]:
    """Two batches in order of id: the older half is stored, the newer half arrives.

    Rows without an id arrive last.  Where ids do not tell the order, as with
    repeated ids, the classes are the same; only the work is split differently.
    """
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = F.lit(None if low is None else low + (high - low) // 2)
    older = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    bodies = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    return [bodies.filter(older), bodies.filter(~older)]


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays for its text, and whether it is that one."""
    docs = documents(spark, folder).select("doc_id", "text")
    classes = text_classes(arrivals(docs))
    hashed = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return hashed.join(classes, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of every text, that with the smallest id; columns and texts stay as they are."""
    kept = text_classes(arrivals(docs)).select("text_sha256", F.col("keep_id").alias("doc_id"), "copies")
    keys = {"text_sha256": F.sha2(normalised(F.col("text")), 256), "doc_id": F.col("doc_id")}
    return keep_listed(docs, keys, kept)

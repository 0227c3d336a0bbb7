"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 8 bytes.  Two fingerprints that differ in at most 3 bits
share at least 5 of them at the same positions.  The inverted index therefore
lists every distinct fingerprint under each choice of 5 positional bytes; in a
list, pairs are tallied by the bytes they share, and those that reach 5 are
verified bit by bit.

The 5 fixed bytes bound a list: at most 2^24 fingerprints can share them,
whatever the number of documents.  Lists of more than a few fingerprints do not
write out their pairs but a chain through each connected part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.components import component_labels, keep_listed
from airshed.llm.texts import documents, free_name, with_measures
from airshed.session import job_folder

SHINGLE_WORDS, MAX_BITS = 3, 3
#: Bytes that two linked fingerprints share at least.
SHARED_BYTES = 8 - MAX_BITS
#: Longer lists give a chain through each connected part instead of all links.
SHORT_LIST = 16
#: Fingerprint differences of up to MAX_BITS bits in the bytes that a list leaves open.
OPEN_BITS = 8 * (8 - SHARED_BYTES)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit integer.

    Words are separated by ASCII white space, A-Z count as a-z, repeated
    shingles count each time, and a text of fewer words is one shingle.  A bit
    is set if more than half of the shingle hashes have it.  Without words: 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    stops = ends[min(words, len(found)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)),
                         np.uint64, len(stops))
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].byteswap().view(np.uint8))
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, name: str = "fingerprint", words: int = SHINGLE_WORDS,
                      drop_text: bool = True) -> DataFrame:
    """Add each text's fingerprint as a long with the same 64 bits (null texts: 0)."""

    def start():
        def measure(texts: list[bytes]):
            prints = np.fromiter((fingerprint(t, words) for t in texts), np.uint64, len(texts))
            return [pa.array(prints.view(np.int64))]

        return measure

    return with_measures(docs, start, f"`{name}` long", drop_text=drop_text)


def _close(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Count filter, then verification: enough shared bytes, few enough differing bits."""
    differ = np.atleast_1d(a ^ b)
    close = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1) >= SHARED_BYTES
    close[close] = np.bitwise_count(differ[close]) <= MAX_BITS
    return close


def _chains(prints: np.ndarray, open_bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chains through the connected parts of one sorted list of distinct fingerprints.

    Each fingerprint meets the others not yet reached, or, where that is less
    work, looks up every value within reach in the bytes left open.
    """
    flips = None
    left = np.ones(len(prints), bool)
    for first in range(len(prints)):
        if not left[first]:
            continue
        left[first] = False
        part, queue = [first], [first]
        rest = np.flatnonzero(left)
        while queue and len(rest):
            at = queue.pop()
            if len(rest) <= 50_000:
                near = rest[_close(prints[rest], prints[at])]
            else:
                if flips is None:
                    one = [np.uint64(1) << np.uint64(b) for b in open_bits]
                    flips = np.array([np.bitwise_xor.reduce(c) for k in range(1, MAX_BITS + 1)
                                      for c in combinations(one, k)], np.uint64)
                wanted = prints[at] ^ flips
                near = np.minimum(np.searchsorted(prints, wanted), len(prints) - 1)
                near = near[(prints[near] == wanted) & left[near]]
            if len(near):
                left[near] = False
                part += near.tolist()
                queue += near.tolist()
                rest = rest[left[rest]]
        chain = prints[np.array(part)]
        yield chain[:-1], chain[1:]


def links_in_lists(choice: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within the lists of the inverted index.

    ``prints`` are distinct in each list and sorted by list (``choice`` numbers
    the positions that are fixed, the fingerprint gives their bytes).
    """
    masks, opened = POSITION_MASKS
    fixed = prints & masks[choice]
    new = np.concatenate(([True], (choice[1:] != choice[:-1]) | (fixed[1:] != fixed[:-1])))
    list_of = np.cumsum(new) - 1
    sizes = np.bincount(list_of)
    size = sizes[list_of]
    out_a, out_b = [], []
    short = np.flatnonzero((size > 1) & (size <= SHORT_LIST))
    for step in range(1, SHORT_LIST):
        a, b = short[:-step], short[step:]
        same = list_of[a] == list_of[b]
        if not same.any():
            break
        a, b = prints[a[same]], prints[b[same]]
        close = _close(a, b)
        out_a.append(a[close])
        out_b.append(b[close])
    starts = np.flatnonzero(new)
    for number in np.flatnonzero(sizes > SHORT_LIST):
        start = starts[number]
        members = np.sort(prints[start:start + sizes[number]])
        for a, b in _chains(members, opened[choice[start]]):
            out_a.append(a)
            out_b.append(b)
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *out_a]), np.concatenate([none, *out_b])


def _position_masks() -> tuple[np.ndarray, list[np.ndarray]]:
    """For every choice of positions: the mask of their bytes, and the bits left open."""
    choices = list(combinations(range(8), SHARED_BYTES))
    masks = np.array([sum(0xFF << 8 * p for p in c) for c in choices], np.uint64)
    return masks, [np.array([b for b in range(64) if b // 8 not in c]) for c in choices]


POSITION_MASKS = _position_masks()


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) that differ in few bits.

    Every connected part of the result is a connected part of all close pairs.
    """
    masks = POSITION_MASKS[0].view(np.int64).tolist()
    listed = prints.select("fingerprint", F.posexplode(F.array(*map(F.lit, masks)))).select(
        F.col("pos").cast("int").alias("choice"), "fingerprint",
        F.col("fingerprint").bitwiseAND(F.col("col")).alias("bytes"))
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = (listed.repartition(parts, "choice", "bytes")
              .sortWithinPartitions("choice", "bytes").select("choice", "fingerprint", "bytes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        choice, fixed = np.empty(0, np.int64), np.empty(0, np.int64)
        found = np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            choice = np.concatenate((choice, batch.column(0).to_numpy().astype(np.int64)))
            found = np.concatenate((found, batch.column(1).to_numpy().view(np.uint64)))
            fixed = np.concatenate((fixed, batch.column(2).to_numpy()))
            # The last list may go on in the next batch.
            open_list = (choice == choice[-1]) & (fixed == fixed[-1])
            cut = len(choice) - int(open_list.sum())
            if cut:
                yield _link_batch(*links_in_lists(choice[:cut], found[:cut]))
                choice, found, fixed = choice[cut:], found[cut:], fixed[cut:]
        if len(choice):
            yield _link_batch(*links_in_lists(choice, found))

    return listed.mapInArrow(run, "a long, b long")


def _link_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                      names=["a", "b"])


def group_fingerprints(spark: SparkSession, prints: DataFrame) -> DataFrame:
    """Per distinct fingerprint: ``component_id``, the smallest id that its links reach.

    ``prints`` has ``doc_id`` and ``fingerprint``.  Null ids only count where a
    group has no other.  ``first_id`` is the smallest id of the fingerprint itself,
    ``copies`` the number of rows with that id, and ``kept`` marks one fingerprint of each group.
    """
    per_id = prints.groupBy("fingerprint", "doc_id").count()
    distinct = per_id.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "count")).alias("first"))
    path = job_folder(spark, "fingerprints")
    distinct.select("fingerprint", F.col("first.doc_id").alias("first_id"),
                    F.col("first.count").alias("copies")).write.parquet(path)
    distinct = spark.read.parquet(path)
    labels = component_labels(spark, fingerprint_links(distinct))
    labelled = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    path = job_folder(spark, "fingerprint_groups")
    labelled.write.parquet(path)
    labelled = spark.read.parquet(path)
    least = labelled.groupBy("component").agg(
        F.min(F.struct(F.col("first_id").isNull().alias("none"), "first_id", "fingerprint")).alias("least"))
    path = job_folder(spark, "fingerprint_components")
    least.select("component", F.col("least.first_id").alias("component_id"),
                 F.col("least.fingerprint").alias("kept")).write.parquet(path)
    return (labelled.join(spark.read.parquet(path), "component").drop("component")
            .withColumn("kept", F.col("kept") == F.col("fingerprint")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    path = job_folder(spark, "document_fingerprints")
    with_fingerprints(documents(spark, folder).select("doc_id", "text")).write.parquet(path)
    prints = spark.read.parquet(path)
    path = job_folder(spark, "fingerprint_labels")
    group_fingerprints(spark, prints).write.parquet(path)
    labels = spark.read.parquet(path).select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Keep one document, that with the smallest id, of every near-duplicate group."""
    name = free_name(docs, "fingerprint")
    path = job_folder(spark, "fingerprinted_documents")
    with_fingerprints(docs, name, drop_text=False).write.parquet(path)
    marked = spark.read.parquet(path)
    groups = group_fingerprints(spark, marked.select("doc_id", F.col(name).alias("fingerprint")))
    path = job_folder(spark, "kept_fingerprints")
    (groups.filter("kept").select("fingerprint", F.col("first_id").alias("doc_id"), "copies")
     .write.parquet(path))
    kept = spark.read.parquet(path)
    return keep_listed(marked, {"fingerprint": F.col(name), "doc_id": F.col("doc_id")}, kept).drop(name)

"""Passages that several documents share, by a sparse suffix array.

Of all suffixes only those are kept that start at a minimiser: a place whose
next 32 words have the smallest hash among 19 neighbours.  Content alone selects
these places, so wherever a passage of 50 words occurs, it holds the same one.

Places whose 32 words occur once in the corpus are dropped before any text
moves.  The rest are sorted by their words across the cluster.  Each suffix is
compared with its neighbours from other documents, and the match is extended to
the left and to the right.

Where many documents share a seed, a longer match may stand further away in the
order.  Suffixes that this can concern are also matched by each whole passage of
50 words around their seed, so no passage is missed.  A task has all suffixes of
a seed, unless the seed is so frequent that they spread over several tasks; then
passages that a task could not match meet those of the others.

Words are runs of characters other than ASCII white space, with A-Z as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.hash_arrays import (HashArrays, WordHashes, by_part, combine, sum_by_hash,
                                     write_part)
from airshed.llm.texts import documents, slices
from airshed.session import job_folder

#: Words in the shortest passage that is found, and words under one hash.
PASSAGE_WORDS, SEED_WORDS = 50, 32
#: Neighbours among which the smallest hash is chosen; also the words a match can
#: reach beyond its seed before the next seed takes over.
WINDOW = PASSAGE_WORDS - SEED_WORDS + 1
REACH = WINDOW - 1
#: Text whose seeds one task merges in memory.
PART_BYTES = 96 << 20
#: Seeds that a task gathers before it sends them on.
GATHERED = 2_000_000
#: Neighbours from other documents that a suffix is compared with, on either side.
NEIGHBOURS = 3
#: Sorted suffixes that a task compares at once, about.
COMPARED = 100_000

SUFFIX = ("seed long, after binary, ahead binary, doc_id long, place int, "
          "room_after int, room_ahead int, frequent boolean")
_NAMES = [f.split()[0] for f in SUFFIX.split(", ")]


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values."""
    done, size = values, 1
    while size < width:
        step = min(size, width - size)
        done = pick(done[:-step], done[step:]) if len(done) > step else done[:0]
        size += step
    return done


def seeds(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the minimisers among the words of several texts, and their hashes."""
    hashes, size = words, 1
    while size < SEED_WORDS:
        hashes = combine(hashes[:-size], hashes[size:]) if len(hashes) > size else hashes[:0]
        size *= 2
    least = _slide(hashes, WINDOW, np.minimum).copy()
    if not len(least):
        return np.empty(0, np.int64), hashes[:0]
    # A window counts only if all its words are in one text.
    text = np.repeat(np.arange(len(sizes)), sizes)
    least[text[:len(least)] != text[PASSAGE_WORDS - 1:PASSAGE_WORDS - 1 + len(least)]] = 0
    padded = np.concatenate((np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)))
    chosen = np.flatnonzero((_slide(padded, WINDOW, np.maximum) == hashes) & (hashes > 0))
    return chosen, hashes[chosen]


def _repeated_seeds(docs: DataFrame) -> tuple[str, int]:
    """Store the hashes of all seeds that occur more than once; returns folder and parts."""
    spark = docs.sparkSession
    folder = job_folder(spark, "repeated_seeds")
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = size // PART_BYTES + 1

    def flush(gathered: list[np.ndarray]) -> pa.RecordBatch:
        found, (counts,), _ = sum_by_hash(np.concatenate(gathered), [np.ones(sum(map(len, gathered)), int)])
        rows = [(part, found[at].tobytes(), counts[at].astype(np.uint32).tobytes())
                for part, at in by_part(found, parts)]
        part, hashes, counts = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(hashes, pa.binary()),
                                           pa.array(counts, pa.binary())], names=["part", "seeds", "n"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, gathered, size = WordHashes(), [], 0
        for batch in batches:
            for _, texts in slices(batch, 0):
                words = [t.lower().split() for t in texts]
                gathered.append(seeds(hashes.of(words), np.fromiter(map(len, words), np.int64))[1])
                size += len(gathered[-1])
                if size >= GATHERED:
                    yield flush(gathered)
                    gathered, size = [], 0
        if gathered:
            yield flush(gathered)

    def store(rows: pd.DataFrame) -> pd.DataFrame:
        found, (counts,), _ = sum_by_hash(np.frombuffer(b"".join(rows["seeds"]), np.uint64),
                                       [np.frombuffer(b"".join(rows["n"]), np.uint32)])
        found, counts = found[counts > 1], counts[counts > 1]
        write_part(folder, int(rows["part"].iloc[0]), found, {"count": counts})
        return pd.DataFrame({"seeds": [len(found)]})

    (docs.select("text").mapInArrow(gather, "part long, seeds binary, n binary")
     .groupBy("part").applyInPandas(store, "seeds long").agg(F.sum("seeds")).first())
    return folder, parts


def _suffixes(docs: DataFrame, folder: str, parts: int, compared: int) -> DataFrame:
    """The suffixes at repeated seeds, with the words that a match may extend over.

    Seeds that occur ``compared`` times or more are marked as frequent.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, repeated = WordHashes(), HashArrays(folder, parts, ("count",))
        beyond = np.arange(REACH)
        for batch in batches:
            for rows, texts in slices(batch, 1):
                split = [t.lower().split() for t in texts]
                sizes = np.fromiter(map(len, split), np.int64)
                words = hashes.of(split)
                places, found = seeds(words, sizes)
                order = np.argsort(found)
                counts = np.empty(len(order), np.int64)
                counts[order] = repeated.find(found[order])[1][0]
                there = np.flatnonzero(counts)
                places, found = places[there], found[there]
                starts = np.cumsum(sizes) - sizes
                text = np.searchsorted(starts, places, "right") - 1
                short = np.concatenate((words.astype(np.uint32), np.zeros(2 * REACH, np.uint32)))
                after = short[places[:, None] + SEED_WORDS + beyond]
                ahead = short[places[:, None] - 1 - beyond]
                inside = places - starts[text]
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.view(np.int64)), _packed(after), _packed(ahead),
                    rows.column(0).take(pa.array(text)), pa.array(inside.astype(np.int32)),
                    pa.array(np.minimum(REACH, sizes[text] - inside - SEED_WORDS).astype(np.int32)),
                    pa.array(np.minimum(REACH, inside).astype(np.int32)),
                    pa.array(counts[there] >= compared)], names=_NAMES)

    return docs.select("doc_id", "text").mapInArrow(run, SUFFIX)


def _packed(rows: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(rows).tobytes()
    return pa.array([data[i:i + 4 * REACH] for i in range(0, len(data), 4 * REACH)], pa.binary())


def _unpacked(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), np.uint32).reshape(-1, REACH)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Equal words at the start of two rows."""
    differ = np.concatenate((left != right, np.ones((len(left), 1), bool)), axis=1)
    return differ.argmax(1)


_MATCH = "doc_id long, other_id long, start int, stop int"
#: Stands for a missing id where ids are compared.
_NO_ID = np.iinfo(np.int64).min


class Suffixes:
    """The columns of some suffixes as arrays."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self.seed, self.place, self.room_after, self.room_ahead = (
            rows.column(i).to_numpy() for i in (0, 4, 5, 6))
        self.after, self.ahead = _unpacked(rows.column(1)), _unpacked(rows.column(2))
        self.document = rows.column(3).fill_null(_NO_ID).to_numpy()
        self.frequent = rows.column(7).to_numpy(zero_copy_only=False)

    def passages(self, picked: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Hashes of the passages of PASSAGE_WORDS that hold a seed.

        Gives the number of words ahead of the seed, and which of the picked
        suffixes have room for such a passage, each with its hash.
        """
        # Hashes of the first 0, 1, 2, ... words after the seed, and of those ahead of it.
        right, left = [np.zeros(len(picked), np.uint64)], [self.seed[picked].view(np.uint64)]
        for n in range(REACH):
            right.append(combine(right[-1], self.after[picked, n].astype(np.uint64)))
            left.append(combine(left[-1], self.ahead[picked, n].astype(np.uint64)))
        for n in range(REACH + 1):
            room = (self.room_ahead[picked] >= n) & (self.room_after[picked] >= REACH - n)
            yield n, picked[room], combine(left[n], right[REACH - n])[room]


def _near_matches(rows: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Matches of sorted suffixes with their neighbours, and which suffixes match as far as they reach."""
    seed, document = rows.seed, rows.document
    new = np.flatnonzero(np.concatenate(([True], (seed[1:] != seed[:-1]) | (document[1:] != document[:-1]))))
    run = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(seed))))
    stops = np.append(new[1:], len(seed)) - 1
    found, whole = [], np.zeros(len(seed), bool)
    for hop in [h for n in range(1, NEIGHBOURS + 1) for h in (-n, n)]:
        other_run = run + hop
        mine = np.flatnonzero((other_run >= 0) & (other_run < len(new)))
        # The nearest suffix of the run: its last one before, its first one after.
        other = (stops if hop < 0 else new)[other_run[mine]]
        same = (seed[mine] == seed[other]) & (document[mine] != document[other])
        mine, other = mine[same], other[same]
        right, left = (np.minimum(_common(words[mine], words[other]), np.minimum(room[mine], room[other]))
                       for words, room in ((rows.after, rows.room_after), (rows.ahead, rows.room_ahead)))
        whole[mine[(right == rows.room_after[mine]) & (left == rows.room_ahead[mine])]] = True
        long = left + right + SEED_WORDS >= PASSAGE_WORDS
        found.append(np.array([document[mine], document[other], rows.place[mine] - left,
                               rows.place[mine] + SEED_WORDS + right])[:, long])
    return np.concatenate(found, axis=1), whole


def _crowd_matches(rows: Suffixes, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matches among the picked suffixes, wherever they stand, by the passages around their seeds.

    Also returns the passages of frequent seeds that other tasks may have too:
    those of one document, and of each that is matched here one place in the
    lowest and one in the highest document, so that every other place finds a partner.
    """
    picked = picked[np.argsort(rows.document[picked])]
    most, least = np.full(len(rows.seed), -1), np.full(len(rows.seed), REACH)
    partner = np.zeros(len(rows.seed), np.int64)
    opened = [np.empty((3, 0), np.int64)]
    for n, at, passages in rows.passages(picked):
        if not len(at):
            continue
        order = np.argsort(passages, kind="stable")
        at, passages = at[order], passages[order]
        new = np.concatenate(([True], passages[1:] != passages[:-1]))
        last = np.append(new[1:], True)
        document, sizes = rows.document[at], np.diff(np.append(np.flatnonzero(new), len(at)))
        low, high = np.repeat(document[new], sizes), np.repeat(document[last], sizes)
        shared = low < high
        far = rows.frequent[at] & (new | last | ~shared)
        opened.append(np.array([document[far], rows.place[at[far]] - n, passages[far].view(np.int64)]))
        at = at[shared]
        partner[at] = np.where(document == low, high, low)[shared]
        most[at], least[at] = n, np.minimum(least[at], n)
    at = np.flatnonzero(most >= 0)
    return np.array([rows.document[at], partner[at], rows.place[at] - most[at],
                     rows.place[at] - least[at] + PASSAGE_WORDS]), np.concatenate(opened, axis=1)


def _compare(table: pa.Table) -> pa.RecordBatch:
    """Matches among sorted suffixes, and passages to be matched with those of other tasks.

    The latter have a hash in ``passage`` and no ``other_id``.
    """
    rows = Suffixes(table)
    near, whole = _near_matches(rows)
    first = np.flatnonzero(np.concatenate(([True], rows.seed[1:] != rows.seed[:-1])))
    sizes = np.diff(np.append(first, len(rows.seed)))
    # Two suffixes are always neighbours.
    crowded = rows.frequent[first] | (~np.logical_and.reduceat(whole, first) & (sizes > 2))
    crowd, opened = _crowd_matches(rows, np.flatnonzero(np.repeat(crowded, sizes)))
    document, other, start, stop = np.concatenate((near, crowd), axis=1)
    left = opened.shape[1]
    document = np.append(document, opened[0])
    start = np.append(start, opened[1])
    known = np.arange(len(start)) < len(other)
    return pa.RecordBatch.from_arrays(
        [pa.array(document, mask=document == _NO_ID),
         pa.array(np.append(other, np.full(left, _NO_ID)), mask=np.append(other == _NO_ID, np.ones(left, bool))),
         pa.array(start.astype(np.int32)),
         pa.array(np.append(stop, opened[1] + PASSAGE_WORDS).astype(np.int32)),
         pa.array(np.append(np.zeros(len(other), np.int64), opened[2]), mask=known)],
        names=["doc_id", "other_id", "start", "stop", "passage"])


def _sorted_matches(batches: Iterator[pa.RecordBatch], compared: int) -> Iterator[pa.RecordBatch]:
    """Compare the suffixes of a sorted partition, all of a seed at once unless it is frequent."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= compared:
            table = pa.Table.from_batches(held)
            seed = table.column(0).to_numpy()
            last = int(np.searchsorted(seed, seed[-1])) or rows
            yield _compare(table.slice(0, last))
            held, rows = table.slice(last).to_batches(), rows - last
    if rows:
        yield _compare(pa.Table.from_batches(held))


def _far_matches(opened: DataFrame) -> DataFrame:
    """Match the passages that tasks have left open with each other."""
    spark = opened.sparkSession
    document = F.coalesce("doc_id", F.lit(_NO_ID))
    path = job_folder(spark, "shared_passages")
    (opened.groupBy("passage").agg(F.min(document).alias("least"), F.max(document).alias("most"))
     .filter("least < most").write.parquet(path))
    other = F.when(document == F.col("least"), F.col("most")).otherwise(F.col("least"))
    return opened.drop("other_id").join(spark.read.parquet(path), "passage").select(
        "doc_id", F.nullif(other, F.lit(_NO_ID)).alias("other_id"), "start", "stop")


def find_repeated_passages(docs: DataFrame, compared: int = COMPARED) -> DataFrame:
    """Every passage of 50 words or more that another document has too.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, the first word
    ``start`` and the word after the last ``stop``, counted from 0, and
    ``other_id``, one document that shares some of it.  Overlapping passages of
    a document are joined.  Rows with the same id, or without one, count as one
    document; null and short texts have no passages.  ``compared`` bounds the
    suffixes that a task holds in memory; it does not change the result.
    """
    spark = docs.sparkSession
    folder, parts = _repeated_seeds(docs)
    path = job_folder(spark, "suffixes")
    _suffixes(docs, folder, parts, compared).write.parquet(path)
    order = ["after", "ahead", "doc_id", "place"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Only frequent seeds may be cut where one range ends and the next begins.
    ordered = (spark.read.parquet(path)
               .repartitionByRange(tasks, "seed", F.when(F.col("frequent"), F.struct(order)))
               .sortWithinPartitions("seed", *order))
    path = job_folder(spark, "suffix_matches")
    (ordered.mapInArrow(partial(_sorted_matches, compared=compared), f"{_MATCH}, passage long")
     .write.parquet(path))
    found = spark.read.parquet(path)
    return join_passages(found.filter("passage is null").drop("passage").unionByName(
        _far_matches(found.filter("passage is not null"))))


def join_passages(matches: DataFrame) -> DataFrame:
    """Join the overlapping or touching matches of each document."""
    spans = matches.groupBy("doc_id", "start").agg(F.max("stop").alias("stop"), F.min("other_id").alias("other_id"))
    ordered = Window.partitionBy("doc_id").orderBy("start")
    reached = F.max("stop").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    return (spans.withColumn("opened", opened).withColumn("passage", F.sum("opened").over(ordered))
            .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("stop").alias("stop"),
                                              F.min("other_id").alias("other_id")).drop("passage"))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages that documents share, with one document that each is shared with."""
    return find_repeated_passages(documents(spark, folder).select("doc_id", "text"))

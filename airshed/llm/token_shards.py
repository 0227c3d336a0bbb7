"""Token ids of a corpus in compressed shards that can be read at any place.

Documents are put in the order of their ids and encoded, and every run of about
a million token ids becomes one shard with a grammar of its own (Re-Pair): pairs
of neighbours that occur often are replaced by new symbols, again and again.  A
shard keeps the rule behind each symbol and the number of ids that it stands
for, so a reader finds any range of ids without expanding what comes before.

The file format is a Parquet table with one row per shard, written by Spark:

=========  ===================================================================
``part``   number of the task that wrote it; parts follow each other in order
``first``  ids that this part holds before the shard
``size``   ids in the shard
``keys``   the documents' ids
``ends``   where each document ends within the shard
``base``   the lowest symbol that stands for a pair
``rules``  the pair behind each symbol, as two unsigned 32-bit integers
``spans``  the number of ids behind each symbol, as unsigned 32-bit integers
``ids``    the shard itself, as unsigned 32-bit integers
=========  ===================================================================
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from airshed.llm.texts import documents, free_name, slices
from airshed.session import job_folder

#: A shard is closed once it has this many ids; documents are never cut.
SHARD_IDS = 1 << 20
#: A pair becomes a symbol if that replaces it this often in a shard.
LEAST_COUNT = 8
#: Pairs are replaced until a round would shorten the shard by less than this share.
LEAST_GAIN = 0.01
#: Bits of the table that counts pairs.
TABLE_BITS = 18
#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Western European letters, then other signs of ASCII without the apostrophe, which can join letters.
LETTERS_AND_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: Vocabularies of bytes show each byte of a letter beyond ASCII as one character of its own:
#: printable ones as in Latin-1, the others in order from U+0100 on, after the 34 of ASCII.
SHOWN_BYTES = {byte: 0x100 + 34 + i for i, byte in enumerate([*range(0x80, 0xA1), 0xAD])}


class WordIds(dict):
    """The packed ids of each word, merged by the tokenizers library once a word.

    The vocabulary must ignore white space and case, keep letters apart from
    other signs and merge their bytes, so that the ids of a text are those of its
    words one after the other, and those of a word its letters' and then its signs'.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.vocabulary = vocabulary
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merge = self.tokenizer.model.tokenize
        self.base = self.tokenizer.get_vocab_size(with_added_tokens=True)
        for text in (" the  cat\t", "Caf\u00e9, \u00c9t\u00e9!?"):
            if self.encode(text) != self.whole(text):
                raise ValueError("this vocabulary does not ignore white space and case")

    def __reduce__(self):
        """Travels as the vocabulary alone; each worker builds the tokenizer once."""
        return WordIds, (self.vocabulary,)

    def whole(self, text: str) -> bytes:
        """The ids that the library gives for a text as a whole."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        parts = LETTERS_AND_SIGNS.fullmatch(word)
        if not parts:
            packed = self.whole(word)
        elif parts[2]:
            packed = self[parts[1]] + self[parts[2]]
        elif not word.islower():
            packed = self[word.lower()]
        else:
            shown = word if word.isascii() else word.encode().decode("latin-1").translate(SHOWN_BYTES)
            packed = array("I", [token.id for token in self.merge(shown)]).tobytes()
        if len(word) <= 64:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def compress(ids: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by symbols from ``base`` on; returns ids, rules and spans.

    A round replaces many pairs at once.  Where two of them overlap, the one
    that is more frequent in the shard goes first; in a run of equal ids every
    other pair does.  Pairs that share a place of the counting table wait for a
    later round, in which they fall on other places.
    """
    ids = ids.astype(np.int64)
    rules, spans = [], [np.ones(base, np.int64)]
    seen = np.zeros(1 << TABLE_BITS, np.int64)
    odd = np.arange(len(ids)) & 1
    while len(ids) > 1:
        pairs = ids[:-1] << 32 | ids[1:]
        factor = np.int64(-7046029254386353131 + 2 * len(rules))  # odd, another one each round
        place = pairs * factor >> np.int64(64 - TABLE_BITS) & len(seen) - 1
        rank = (np.bincount(place, minlength=len(seen)) * 2)[place] + odd[:len(place)]
        chosen = rank >= 2 * LEAST_COUNT
        chosen[1:] &= rank[1:] > rank[:-1]
        chosen[:-1] &= rank[:-1] > rank[1:]
        at = np.flatnonzero(chosen)
        seen[place[at]] = at
        at = at[pairs[at] == pairs[seen[place[at]]]]  # one pair for each place of the table
        counts = np.bincount(place[at], minlength=len(seen))
        at = at[counts[place[at]] >= LEAST_COUNT]
        if len(at) < max(1, LEAST_GAIN * len(ids)):
            break
        places = np.flatnonzero(counts >= LEAST_COUNT)
        new = pairs[seen[places]]
        known = np.concatenate(spans)
        spans.append(known[new >> 32] + known[new & 0xFFFFFFFF])
        symbol = np.zeros(len(seen), np.int64)
        symbol[places] = len(known) + np.arange(len(places))
        rules.append(new)
        ids[at] = symbol[place[at]]
        ids = np.delete(ids, at + 1)
    pairs = np.concatenate([np.empty(0, np.int64), *rules])
    return (ids.astype("<u4"), np.stack([pairs >> 32, pairs & 0xFFFFFFFF], 1).astype("<u4"),
            np.concatenate(spans)[base:].astype("<u4"))


class Shard:
    """Reads any range of ids of a compressed shard."""

    def __init__(self, base: int, rules: bytes, spans: bytes, ids: bytes):
        self.symbols = np.frombuffer(ids, "<u4")
        pairs = np.frombuffer(rules, "<u4").reshape(-1, 2)
        #: The number of ids behind each symbol, and where they begin in ``ids``.
        self.spans = np.concatenate([np.ones(base, np.int64), np.frombuffer(spans, "<u4")])
        self.begins = np.cumsum(self.spans) - self.spans
        self.ids = np.arange(base, dtype="<u4")
        # A rule refers to symbols before it; those whose pairs are all known are expanded together.
        newest, done = np.maximum.accumulate(pairs.max(1, initial=0)), 0
        while done < len(pairs):
            stop = int(np.searchsorted(newest, base + done))
            self.ids = np.concatenate([self.ids, self._expand(pairs[done:stop].ravel())])
            done = stop
        #: Where each symbol's ids begin in the shard, and at last where it ends.
        self.starts = np.append(0, np.cumsum(self.spans[self.symbols]))

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        """All ids behind some symbols."""
        spans = self.spans[symbols]
        ends = np.cumsum(spans)
        return self.ids[np.repeat(self.begins[symbols] - ends + spans, spans) + np.arange(spans.sum())]

    def read(self, start: int, stop: int) -> bytes:
        """Ids ``start`` to ``stop`` - 1 as little-endian unsigned 32-bit integers."""
        stop = min(stop, int(self.starts[-1]))
        if start >= stop:
            return b""
        first, last = np.searchsorted(self.starts, [start, stop - 1], "right") - 1
        skipped = start - int(self.starts[first])
        return self._expand(self.symbols[first:last + 1])[skipped:skipped + stop - start].tobytes()


def write_token_shards(docs: DataFrame, vocabulary: str, path: str, key: str = "doc_id",
                       text: str = "text", end_id: int = 1) -> None:
    """Encode every text, put ``end_id`` after it, and write the shards to a new folder.

    Documents are ordered by ``key``, nulls first, and those that share a key by
    the hash of their text.  Null and empty texts leave their end id alone.  Other
    columns of ``docs`` are not stored.  An empty table gives a folder without shards.
    """
    tie = free_name(docs.select(key, text), "text_hash")
    ordered = (docs.select(key, text, F.xxhash64(text).alias(tie))
               .repartitionByRange(key, tie).sortWithinPartitions(key, tie).select(key, text))
    schema = T.StructType([
        *T.StructType.fromDDL("part int, first long, size long").fields,
        T.StructField("keys", T.ArrayType(ordered.schema[0].dataType)),
        *T.StructType.fromDDL("ends array<long>, base int, rules binary, spans binary, ids binary").fields])
    words = docs.sparkSession.sparkContext.broadcast(WordIds(vocabulary))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        encoder, part, first = words.value, TaskContext.get().partitionId(), 0
        keys, packed, size = [], [], 0

        def shard() -> pa.RecordBatch:
            ends = pa.array(np.cumsum([len(p) // 4 for p in packed]))
            ids, rules, spans = compress(np.frombuffer(b"".join(packed), "<u4"), encoder.base)
            lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in (pa.concat_arrays(keys), ends)]
            numbers = [pa.array([x]) for x in (part, first, size)]
            rest = [pa.array([x]) for x in (encoder.base, rules.tobytes(), spans.tobytes(), ids.tobytes())]
            return pa.RecordBatch.from_arrays([*numbers, *lists, *rest], names=schema.names).cast(layout)

        for batch in batches:
            layout = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("size", pa.int64()),
                                ("keys", pa.list_(batch.schema.types[0])), ("ends", pa.list_(pa.int64())),
                                ("base", pa.int32()), *((n, pa.binary()) for n in ("rules", "spans", "ids"))])
            for rows, texts in slices(batch, 1):
                found = [encoder.encode(t.decode()) + end for t in texts]
                done = 0
                for i, ids in enumerate(found):
                    packed.append(ids)
                    size += len(ids) // 4
                    if size >= SHARD_IDS:
                        keys.append(rows.column(0).slice(done, i + 1 - done))
                        yield shard()
                        first, keys, packed, size, done = first + size, [], [], 0, i + 1
                keys.append(rows.column(0).slice(done))
        if packed:
            yield shard()

    ordered.mapInArrow(run, schema).write.parquet(path)


def read_documents(shards: DataFrame, fields: str, measure: Callable[[list[bytes]], list[pa.Array]]) -> DataFrame:
    """Decode every document of stored shards and measure its ids.

    Returns the document's id as ``key``, ``start`` (the ids of all documents
    before it), ``n_tokens`` with the end id, and the columns ``fields`` (DDL)
    that ``measure`` computes from the packed ids of a shard's documents.
    """
    places = T.StructType([T.StructField("key", shards.schema["keys"].dataType.elementType),
                           *T.StructType.fromDDL(f"part int, start long, n_tokens long, {fields}").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                shard = Shard(*(row[n].as_py() for n in ("base", "rules", "spans", "ids")))
                starts = np.append(0, row["ends"].values.to_numpy())
                packed, cuts = shard.read(0, int(starts[-1])), (4 * starts).tolist()
                found = [packed[a:b] for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [row["keys"].values, pa.array(np.full(len(found), row["part"].as_py(), np.int32)),
                     pa.array(starts[:-1] + row["first"].as_py()), pa.array(np.diff(starts)), *measure(found)],
                    names=places.names)

    # One row per writing task, so the sums are few enough for one task and a broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return (shards.mapInArrow(run, places).join(F.broadcast(parts), "part")
            .withColumn("start", F.col("start") + F.col("before")).drop("part", "before"))


def document_token_shards(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents to shards, read them back, and tell where each document lies."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    path = job_folder(spark, "token_shards")
    write_token_shards(documents(spark, folder), vocabulary, path)
    crc = lambda found: [pa.array([zlib.crc32(ids) for ids in found], pa.int64())]
    return read_documents(spark.read.parquet(path), "ids_crc32 long", crc).withColumnRenamed("key", "doc_id")

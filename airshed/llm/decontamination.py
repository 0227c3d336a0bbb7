"""Finds and removes benchmark passages in training documents.

All benchmark items go into one generalised suffix automaton over words.  A
document's words stream through it; after each word it knows the longest
benchmark passage that ends there.  Where that reaches the window length, the
document repeats a window of the benchmark.  Items shorter than a window count
when they occur whole.

Both sides are normalised alike: A-Z count as a-z, words are runs of ASCII
letters and digits and of all other non-ASCII characters.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.llm.texts import documents, free_name, slices, with_measures
from airshed.session import job_folder

WINDOW_WORDS = 10
#: Benchmark text in one automaton.  Larger benchmarks are matched block by block.
BLOCK_BYTES = 4 << 20
#: Documents with a larger share of benchmark words are dropped, not cut.
MAX_COVERAGE = 0.5

_WORD_BYTES = [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
#: Lower-cases A-Z and blanks every byte that is in no word.
NORMALISED = bytes(b if (b := (i + 32 if 65 <= i <= 90 else i)) in _WORD_BYTES else 32
                   for i in range(256))
_PAIR_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PassageIndex:
    """Generalised suffix automaton of the benchmark items, by word number."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW_WORDS):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, [self.words.setdefault(w, len(self.words))
                         for w in text.translate(NORMALISED).split()]) for item, text in items]
        texts = [(item, words) for item, words in texts if words]
        self.pairs = np.zeros(1 << _PAIR_BITS, bool)
        for _, words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
            numbers = np.array(words)
            self.pairs[self._pair(numbers[:-1], numbers[1:])] = True
        self.shortest = min((min(len(words), window) for _, words in texts), default=0)
        # Items by the state and length of the passage that gives them away.
        self.items: dict[tuple[int, int], set[str]] = defaultdict(set)
        lengths: dict[int, set[int]] = defaultdict(set)
        for item, words in texts:
            size = min(len(words), window)
            for _, state, matched in self._stream(words):
                if matched >= size:
                    state = self._shorter(state, size)
                    lengths[state].add(size)
                    self.items[state, size] |= {item} if item is not None else set()
        # For each state, the lengths that end there, its shorter suffixes included.
        self.ends: list[tuple[tuple[int, int], ...]] = [()] * len(self.step)
        for state in sorted(range(len(self.step)), key=self.length.__getitem__):
            own = tuple((size, state) for size in sorted(lengths.get(state, ()), reverse=True))
            self.ends[state] = own + (self.ends[self.link[state]] if state else ())

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        joined = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        return (joined * _SPREAD) >> np.uint64(64 - _PAIR_BITS)

    def _extend(self, last: int, word: int) -> int:
        """Add a word after the state that stands for the item so far."""
        if word in self.step[last]:
            known = self.step[last][word]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.step[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._split(last, word)
        return new

    def _split(self, last: int, word: int) -> int:
        """Give the shorter passages of a state, up to this one, a state of their own."""
        known = self.step[last][word]
        new = self._state(dict(self.step[known]), self.link[known], self.length[last] + 1)
        self.link[known] = new
        while last >= 0 and self.step[last].get(word) == known:
            self.step[last][word] = new
            last = self.link[last]
        return new

    def _state(self, step: dict[int, int], link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _shorter(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of the passage in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _stream(self, words):
        """After each word: its place, the state, and the length of the longest passage ending there."""
        state = matched = 0
        for place, word in enumerate(words):
            while state and word not in self.step[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.step[state]:
                state = self.step[state][word]
                matched += 1
            yield place, state, matched

    def match(self, texts: list[bytes]) -> list[tuple[int, list[int], list[str]]]:
        """Per text: its words, the places of those inside benchmark windows, and the items.

        Only stretches whose neighbouring words all stand together somewhere in
        the benchmark can hold a window; the rest skips the automaton.
        """
        split = [t.translate(NORMALISED).split() for t in texts]
        found: list[tuple[set[int], set[str]]] = [(set(), set()) for _ in texts]
        sizes = np.array([len(words) for words in split], np.int64)
        if self.shortest:
            numbers = np.concatenate([np.fromiter(map(self.words.get, words, repeat(-1)), np.int64,
                                                  len(words)) for words in split])
            first = np.concatenate(([0], np.cumsum(sizes)))
            joined = (numbers[:-1] >= 0) & (numbers[1:] >= 0)
            at = np.flatnonzero(joined)
            joined[at] = self.pairs[self._pair(numbers[at], numbers[at + 1])]
            inner = first[1:-1]
            joined[inner[(inner > 0) & (inner < len(numbers))] - 1] = False
            breaks = np.flatnonzero(~joined) + 1
            starts, stops = np.append(0, breaks), np.append(breaks, len(numbers))
            long = stops - starts >= self.shortest
            for start, stop in zip(starts[long].tolist(), stops[long].tolist()):
                if numbers[start] < 0:
                    continue
                text = int(np.searchsorted(first, start, "right")) - 1
                places, items = found[text]
                offset = start - int(first[text])
                for place, state, matched in self._stream(numbers[start:stop].tolist()):
                    for size, short in self.ends[state]:
                        if size <= matched:
                            places.update(range(offset + place - size + 1, offset + place + 1))
                            items |= self.items[short, size]
        return [(int(n), sorted(places), sorted(items)) for n, (places, items) in zip(sizes, found)]


def passage_indexes(benchmark: DataFrame, window: int = WINDOW_WORDS):
    """Indexes of the benchmark (``item_id``, ``text``), each over a block of bounded size."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"),
                             F.col("text").cast("binary").alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct()
        yield PassageIndex([(r.item, bytes(r.text)) for r in rows.collect()], window)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  drop_text: bool = True) -> tuple[DataFrame, dict[str, str]]:
    """Add each document's word count, the places of its benchmark words, and the items.

    Returns the table and the names of the added columns, which avoid those of
    ``docs``, under ``n_words``, ``hits`` (array of int) and ``items`` (array of
    string).  Null texts have no words; items without an id are matched but not listed.
    """
    return _match_all(docs, _shared_indexes(benchmark, window), drop_text)


def _shared_indexes(benchmark: DataFrame, window: int) -> Iterator[Broadcast]:
    return map(benchmark.sparkSession.sparkContext.broadcast, passage_indexes(benchmark, window))


def _match_all(docs: DataFrame, indexes: Iterable[Broadcast], drop_text: bool) -> tuple[DataFrame, dict[str, str]]:
    """Match documents with the indexes one after the other and unite what they find."""
    spark = docs.sparkSession
    names = {n: free_name(docs, n) for n in ("n_words", "hits", "items")}
    for number, shared in enumerate(indexes):

        def start(shared=shared):
            def measure(texts: list[bytes]):
                words, hits, items = zip(*shared.value.match(texts))
                return (pa.array(words, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                        pa.array(items, pa.list_(pa.string())))

            return measure

        if number:
            # One more block of a large benchmark: store what is known, then add to it.
            path = job_folder(spark, "passages")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
            more = {n: free_name(docs, n) for n in names}
            docs = with_measures(docs, start, _fields(more), drop_text=False)
            docs = docs.withColumns({names[n]: F.array_union(names[n], more[n])
                                     for n in ("hits", "items")}).drop(*more.values())
        else:
            docs = with_measures(docs, start, _fields(names), drop_text=False)
    return (docs.drop("text") if drop_text else docs), names


def _fields(names: dict[str, str]) -> str:
    return (f"`{names['n_words']}` long, `{names['hits']}` array<int>, "
            f"`{names['items']}` array<string>")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found, _ = find_passages(documents(spark, folder).select("doc_id", "text"),
                             spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


_WORD = re.compile(b"[0-9a-z\x80-\xff]+")


def cut_words(text: bytes, hits: list[int]) -> bytes:
    """The text without the words at the given places, and without what stands between neighbours."""
    words = [m.span() for m in _WORD.finditer(text.translate(NORMALISED))]
    places = np.sort(hits)
    ends = np.flatnonzero(np.diff(places) > 1)
    firsts, lasts = places[np.append(0, ends + 1)], places[np.append(ends, len(places) - 1)]
    kept, at = [], 0
    for first, last in zip(firsts, lasts):
        kept.append(text[at:words[first][0]])
        at = words[last][1]
    return b"".join([*kept, text[at:]])


def cut_passages(text: bytes, index: PassageIndex, max_coverage: float = MAX_COVERAGE) -> bytes | None:
    """The text without its benchmark passages, or None if they exceed the coverage limit.

    Cutting can bring two halves of a passage together, so the rest is matched again.
    """
    total, hits, _ = index.match([text])[0]
    if len(hits) > max_coverage * total:
        return None
    while hits:
        text = cut_words(text, hits)
        hits = index.match([text])[0][1]
    return text


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                    max_coverage: float = MAX_COVERAGE, length: str | None = None) -> DataFrame:
    """Cut benchmark passages out of ``docs``; drop documents that consist mostly of them.

    Columns stay as they are; documents without a passage keep their text to the byte.
    ``length`` may name a column that holds the text's length and follows the cut.
    """
    indexes = list(_shared_indexes(benchmark, window))
    if len(indexes) > 1:
        return _remove_by_blocks(docs, indexes, max_coverage, length)
    shared = indexes[0]

    def start():
        def measure(texts: list[bytes]):
            found = shared.value.match(texts)
            cut = [cut_passages(t, shared.value, max_coverage) if hits else t
                   for t, (_, hits, _) in zip(texts, found)]
            return [pa.array([None if t is None else t.decode() for t in cut], pa.string())]

        return measure

    name = free_name(docs, "cut")
    cut = with_measures(docs, start, f"`{name}` string", drop_text=False)
    return _with_text(cut.filter(F.col(name).isNotNull()), name, docs, length)


def _remove_by_blocks(docs: DataFrame, indexes: list[Broadcast], max_coverage: float,
                      length: str | None) -> DataFrame:
    """Remove the passages of a benchmark that needs several indexes.

    Each round cuts what all indexes find together and matches the cut documents
    again, so the result is that of a single index.
    """
    spark, rest, clean = docs.sparkSession, docs, []
    while True:
        found, names = _match_all(rest, indexes, drop_text=False)
        path = job_folder(spark, "found_passages")
        found.write.parquet(path)
        found = spark.read.parquet(path)
        hits = F.size(names["hits"])
        clean.append(found.filter(hits == 0).select(*[F.col(f"`{c}`") for c in docs.columns]))
        found = found.filter(hits > 0)
        if len(clean) == 1:
            found = found.filter(hits <= max_coverage * F.col(names["n_words"]))
        if found.isEmpty():
            return reduce(DataFrame.union, clean)
        name = free_name(found, "cut")
        rest = _with_text(_cut_found(found, names["hits"], name), name, docs, length)


def _cut_found(found: DataFrame, hits: str, name: str) -> DataFrame:
    """Add the texts without their words at the places in ``hits``."""
    text, schema = found.columns.index("text"), T.StructType([*found.schema.fields, T.StructField(name, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, text):
                cut = [cut_words(t, places).decode() for t, places in zip(texts, rows.column(hits).to_pylist())]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cut, pa.string())], names=schema.names)

    return found.mapInArrow(run, schema)


def _with_text(cut: DataFrame, name: str, docs: DataFrame, length: str | None) -> DataFrame:
    """The columns of ``docs``, with the text in column ``name`` where it differs."""
    changed = F.col("text") != F.col(name)
    new = {"text": F.when(changed, F.col(name)).otherwise(F.col("text"))}
    if length in docs.columns:
        new[length] = F.when(changed, F.length(name)).otherwise(F.col(length)).cast(docs.schema[length].dataType)
    return cut.withColumns(new).select(*[F.col(f"`{c}`") for c in docs.columns])

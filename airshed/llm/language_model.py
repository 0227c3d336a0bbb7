"""Bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the word pairs of the training texts: each task sums what it
reads, and pairs with the same hash meet in one part.  From the pairs follow,
in a second exchange, the counts of each word: how often it occurs, after how
many words, and by how many words it is followed once, twice or more often.
Both tables are stored as sorted hash arrays that workers map to score texts.

Words are runs of characters other than ASCII white space, with A-Z as a-z;
every text ends with an end token, which is also what its first word follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.hash_arrays import (HashArrays, WordHashes, by_part, combine, sum_by_hash,
                                     write_part)
from airshed.llm.texts import documents, id_bucket, slices, with_measures
from airshed.session import job_folder

#: White space, so no word equals it.
END = b"\n"
#: Text behind one part of the arrays: what one task merges in memory.
PART_BYTES = 8 << 20
#: Tokens that a task gathers before it sends their pair counts on.
GATHERED = 1_500_000
#: Per word: occurrences, distinct words before it, and as a context: tokens
#: after it and distinct words after it seen once, twice, and more often.
WORD_COLUMNS = ("count", "preceded", "followed", "once", "twice", "often")


@dataclass
class BigramModel:
    """Where the arrays are, and the totals that smoothing needs."""

    folder: str
    parts: int
    tokens: int
    words: int
    pairs: int
    #: How many pairs occur once, twice, three and four times; the same for
    #: words by the number of distinct words before them.
    pair_counts: tuple[int, ...]
    word_counts: tuple[int, ...]


def _tokens(texts: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes, the hash before each, and the tokens of each text."""
    split = [t.lower().split() for t in texts]
    for words in split:
        words.append(END)
    tokens = hashes.of(split)
    before = np.concatenate((np.array([hashes[END]], np.uint64), tokens[:-1]))
    return tokens, before, np.fromiter(map(len, split), np.int64, len(split))


def _count_pairs(parts: int):
    """Per task: pairs with their counts, packed by the part they belong to."""

    def flush(gathered: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        before, tokens = (np.concatenate(x) for x in zip(*gathered))
        order = np.argsort(combine(before, tokens))
        before, tokens = before[order], tokens[order]
        new = np.concatenate(([True], (before[1:] != before[:-1]) | (tokens[1:] != tokens[:-1])))
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(order))).astype(np.uint32)
        before, tokens = before[starts], tokens[starts]
        rows = []
        for part, at in by_part(combine(before, tokens), parts):
            near = np.argsort(before[at])  # runs of one context pack well
            rows.append((part, *(x[at][near].tobytes() for x in (before, tokens, counts))))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 3))],
            names=["part", "before", "token", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, gathered, size = WordHashes(), [], 0
        for batch in batches:
            for _, texts in slices(batch, 0):
                tokens, before, _ = _tokens(texts, hashes)
                gathered.append((before, tokens))
                size += len(tokens)
                if size >= GATHERED:
                    yield flush(gathered)
                    gathered, size = [], 0
        if gathered:
            yield flush(gathered)

    return run


def _unpack(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _occurring(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _store_pairs(folder: str, parts: int):
    """Merge one part of the pairs, store it, and pass on what it says about each word."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        before, token = _unpack(rows["before"], np.uint64), _unpack(rows["token"], np.uint64)
        hashes, (counts,), at = sum_by_hash(combine(before, token), [_unpack(rows["n"], np.uint32)])
        write_part(f"{folder}/pairs", int(rows["part"].iloc[0]), hashes, {"count": counts})
        none, one = np.zeros(len(at), np.uint32), np.ones(len(at), np.uint32)
        as_word = [counts, one, none, none, none, none]
        as_context = [none, none, counts, counts == 1, counts == 2, counts > 2]
        words, columns, _ = sum_by_hash(np.concatenate((token[at], before[at])),
                                     [np.concatenate(c) for c in zip(as_word, as_context)])
        # Sums take twice the room only where one needs it.
        kind = np.uint32 if max(c.max(initial=0) for c in columns) < 1 << 32 else np.uint64
        found = pd.DataFrame([(part, words[at].tobytes(), np.array([c[at] for c in columns], kind)
                               .tobytes()) for part, at in by_part(words, parts)],
                             columns=["part", "words", "columns"])
        # The part's own totals travel with its first row.
        totals = [len(at), *_occurring(counts)]
        found["totals"] = [totals if i == 0 else [0] * 5 for i in range(len(found))]
        return found

    return merge


def _store_words(folder: str):
    """Merge one part of the words and store it."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        packed = [np.frombuffer(c, np.uint32 if len(c) == len(w) // 2 * len(WORD_COLUMNS) else np.uint64)
                  .reshape(len(WORD_COLUMNS), -1).astype(np.int64) for w, c in zip(rows["words"], rows["columns"])]
        words, columns, _ = sum_by_hash(_unpack(rows["words"], np.uint64),
                                     list(np.concatenate(packed, axis=1)))
        columns = dict(zip(WORD_COLUMNS, columns))
        write_part(f"{folder}/words", int(rows["part"].iloc[0]), words, columns)
        seen = columns["count"] > 0
        totals = [int(columns["count"].sum()), int(seen.sum()), *_occurring(columns["preceded"][seen]),
                  *np.sum(rows["totals"].tolist(), axis=0).tolist()]
        return pd.DataFrame({"totals": [totals]})

    return merge


def train_model(texts: DataFrame) -> BigramModel:
    """Count all texts (column ``text``; null is empty) and store the model's arrays."""
    spark = texts.sparkSession
    folder = job_folder(spark, "bigram_model")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    totals = (texts.select("text").mapInArrow(_count_pairs(parts),
                                              "part long, before binary, token binary, n binary")
              .groupBy("part").applyInPandas(
                  _store_pairs(folder, parts),
                  "part long, words binary, columns binary, totals array<long>")
              .groupBy("part").applyInPandas(_store_words(folder), "totals array<long>")
              .agg(*[F.sum(F.col("totals")[i]) for i in range(11)]).first())
    tokens, words, w1, w2, w3, w4, pairs, *p = [x or 0 for x in totals]
    return BigramModel(folder, parts, tokens, words, pairs, tuple(p), (w1, w2, w3, w4))


def discounts(counts: tuple[int, ...]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more; plain halves where too little is known."""
    n1, n2, n3, n4 = counts
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    found = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


class Scorer:
    """Looks up texts in the stored model."""

    def __init__(self, model: BigramModel):
        self.model, self.hashes = model, WordHashes()
        self.pairs = HashArrays(f"{model.folder}/pairs", model.parts, ("count",))
        self.words = HashArrays(f"{model.folder}/words", model.parts, WORD_COLUMNS)
        self.pair_off, self.word_off = discounts(model.pair_counts), discounts(model.word_counts)

    def word_probabilities(self, preceded: np.ndarray) -> np.ndarray:
        """How likely a word is in a new context, by the number of words it has followed."""
        model, off = self.model, self.word_off
        spare = 1.0
        share = np.zeros(len(preceded))
        if model.pairs:
            w1, w2 = model.word_counts[:2]
            spare = (off[1] * w1 + off[2] * w2 + off[3] * (model.words - w1 - w2)) / model.pairs
            share = (preceded - off[np.minimum(preceded, 3)]) / model.pairs
        return share + spare / (model.words + 1)

    def score(self, texts: list[bytes]):
        """Per text: tokens, known tokens, log10 probability by plain counts and by the model."""
        tokens, before, sizes = _tokens(texts, self.hashes)
        distinct, at = np.unique(tokens, return_inverse=True)
        _, (count, preceded, followed, once, twice, often) = self.words.find(distinct)
        off = self.pair_off
        # Every word before another is itself a token here, as is the end token.
        context = np.searchsorted(distinct, before)
        single = self.word_probabilities(preceded)[at]
        pairs, pair_at = np.unique(combine(before, tokens), return_inverse=True)
        together = self.pairs.find(pairs)[1][0][pair_at]
        total = np.maximum(followed, 1)
        spare = np.where(followed > 0, (off[1] * once + off[2] * twice + off[3] * often) / total, 1.0)
        likely = (together - off[np.minimum(together, 3)]) / total[context] + spare[context] * single
        plain = np.log10((count + 1) / (self.model.tokens + self.model.words + 1))[at]
        starts = np.cumsum(sizes) - sizes
        return (sizes, np.add.reduceat((count > 0)[at].astype(np.int64), starts),
                np.add.reduceat(plain, starts), np.add.reduceat(np.log10(likely), starts))


def score_texts(docs: DataFrame, model: BigramModel) -> DataFrame:
    """Replace each whole text by its token counts and log10 probabilities.

    ``perplexity`` is per token.  Null and empty texts consist of the end token.
    """

    def start():
        scorer = Scorer(model)

        def measure(texts: list[bytes]):
            tokens, known, base, score = scorer.score(texts)
            return (pa.array(tokens), pa.array(known), pa.array(np.full(len(texts), model.tokens)),
                    pa.array(base), pa.array(score), pa.array(10 ** np.minimum(-score / tokens, 300)))

        return measure

    return with_measures(docs, start, "n_tokens long, n_known long, train_tokens long, "
                         "base_score double, score double, perplexity double")


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of six sevenths of them; the rest is held out."""
    docs = documents(spark, folder).select("doc_id", "text",
                                           (id_bucket("doc_id", 7) == 2).alias("held_out"))
    return score_texts(docs, train_model(docs.filter("not held_out").select("text")))

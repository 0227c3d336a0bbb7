"""Language identification with a small bidirectional recurrent network over bytes.

A gated recurrent network reads every word forwards and backwards, byte by
byte, and gives each byte a probability for each language; a document's
probabilities are the mean over all its bytes.  The network starts afresh at
each word, so a worker needs to read a word only once, however often it occurs.

The network is trained here, with backpropagation through time in numpy, on a
bounded sample of documents with a known language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.texts import documents, free_name, id_bucket, with_measures

#: Training documents of each language at most.
SAMPLE_DOCUMENTS = 300
#: Longer words are read in pieces of this many bytes.
PIECE_BYTES = 24
HIDDEN = 12
#: Words whose probabilities a worker remembers before it starts afresh.
REMEMBERED = 400_000
#: Documents below this mean probability have no clear language.
LEAST_SCORE = 0.3

#: Lower-cases A-Z; every ASCII byte that is no letter separates words.
LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i > 127 else 32
                for i in range(256))
_HAS_LETTER = regex.compile(r"\p{L}").search


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """Bidirectional gated recurrent network that labels each byte of a word."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.weights = {"out": draw.normal(0, 0.3, (2 * hidden, len(languages))),
                        "out_bias": np.zeros(len(languages))}
        for way in ("forward", "backward"):
            # One row per byte value: what the byte adds to reset, update and new state.
            self.weights[f"{way}_bytes"] = draw.normal(0, 0.5, (256, 3 * hidden))
            self.weights[f"{way}_state"] = draw.normal(0, hidden ** -0.5, (hidden, 3 * hidden))
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def _read(self, way: str, words: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte (bytes, words, hidden); ``keep`` collects what training needs."""
        size = self.hidden
        table, recurrent = self.weights[f"{way}_bytes"], self.weights[f"{way}_state"]
        state = np.zeros((len(words), size), np.float32)
        states = np.empty((words.shape[1], len(words), size), np.float32)
        for place in range(words.shape[1]):
            given, carried = table[words[:, place]], state @ recurrent
            gates = _sigmoid(given[:, :2 * size] + carried[:, :2 * size])
            reset, update = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size:] + reset * carried[:, 2 * size:])
            if keep is not None:
                keep.append((state, reset, update, new, carried[:, 2 * size:]))
            state = new + update * (state - new)
            states[place] = state
        return states

    def probabilities(self, words: np.ndarray, kept: tuple[list, list] | None = None):
        """Language probabilities at each byte of equally long words, and the states."""
        ahead = self._read("forward", words, kept and kept[0])
        back = self._read("backward", words[:, ::-1], kept and kept[1])[::-1]
        states = np.concatenate((ahead, back), axis=2)
        scores = states @ self.weights["out"] + self.weights["out_bias"]
        scores = np.exp(scores - scores.max(2, keepdims=True))
        return scores / scores.sum(2, keepdims=True), states

    def gradients(self, words: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, back through time."""
        kept: tuple[list, list] = ([], [])
        wrong, states = self.probabilities(words, kept)
        wrong[:, np.arange(len(words)), labels] -= 1
        wrong /= words.size
        size = self.hidden
        found = {"out": np.einsum("tnh,tnc->hc", states, wrong), "out_bias": wrong.sum((0, 1))}
        at_state = wrong @ self.weights["out"].T
        for way, steps, order, part in (
                ("forward", kept[0], words, at_state[:, :, :size]),
                ("backward", kept[1], words[:, ::-1], at_state[::-1, :, size:])):
            recurrent = self.weights[f"{way}_state"]
            on_bytes, on_state = np.zeros((256, 3 * size), np.float32), np.zeros_like(recurrent)
            later = np.zeros((len(words), size), np.float32)
            for place in reversed(range(words.shape[1])):
                before, reset, update, new, carried = steps[place]
                later = later + part[place]
                on_new = later * (1 - update) * (1 - new * new)
                on_reset = on_new * carried * reset * (1 - reset)
                on_update = later * (before - new) * update * (1 - update)
                np.add.at(on_bytes, order[:, place], np.hstack((on_reset, on_update, on_new)))
                on_carried = np.hstack((on_reset, on_update, on_new * reset))
                on_state += before.T @ on_carried
                later = later * update + on_carried @ recurrent.T
            found[f"{way}_bytes"], found[f"{way}_state"] = on_bytes, on_state
        return found

    def train(self, words: list[bytes], labels: np.ndarray, steps: int = 1200, batch: int = 192,
              rate: float = 0.02, seed: int = 0) -> ByteTagger:
        """Adam over batches of equally long words, lengths drawn by the bytes they cover."""
        draw = np.random.default_rng(seed)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        groups = {n: np.flatnonzero(lengths == n) for n in np.unique(lengths)}
        bytes_in = np.array([n * len(at) for n, at in groups.items()], float)
        order = draw.choice(list(groups), steps, p=bytes_in / bytes_in.sum())
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step, length in enumerate(order.tolist(), 1):
            picked = draw.choice(groups[length], batch)
            given = np.frombuffer(b"".join(words[i] for i in picked), np.uint8).reshape(batch, length)
            for k, g in self.gradients(given, labels[picked]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                change = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)
        return self


def pieces(text: bytes) -> list[bytes]:
    """The words of a text, long ones in pieces."""
    words = text.translate(LETTERS).split()
    if max(map(len, words), default=0) <= PIECE_BYTES:
        return words
    return [w[i:i + PIECE_BYTES] for w in words for i in range(0, len(w), PIECE_BYTES)]


class DocumentLanguages:
    """Pools a tagger's byte labels over whole documents."""

    def __init__(self, tagger: ByteTagger):
        self.tagger = tagger
        self.place: dict[bytes, int] = {}
        self.sums = np.empty((0, len(tagger.languages)), np.float32)

    def _learn(self, words: list[bytes]) -> None:
        """Read words not met before and remember the sums of their probabilities."""
        words.sort(key=len)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        found = [self.sums]
        for length in np.unique(lengths):
            start, stop = np.searchsorted(lengths, [length, length + 1])
            for at in range(start, stop, 4096):
                part = words[at:min(at + 4096, stop)]
                given = np.frombuffer(b"".join(part), np.uint8).reshape(len(part), length)
                found.append(self.tagger.probabilities(given)[0].sum(0))
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.sums = np.concatenate(found)

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Language and mean probability of each text; ``und`` and 0 without a letter."""
        split = [pieces(t) for t in texts]
        if len(self.place) > REMEMBERED:
            self.place, self.sums = {}, self.sums[:0]
        new = set().union(*split).difference(self.place)
        if new:
            self._learn(sorted(new))
        labels, scores = [], np.zeros(len(texts))
        for number, (text, words) in enumerate(zip(texts, split)):
            if not words or not _HAS_LETTER(text.decode()):
                labels.append("und")
                continue
            at = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
            pooled = self.sums[at].sum(0, dtype=np.float64) / sum(map(len, words))
            best = int(pooled.argmax())
            labels.append(self.tagger.languages[best])
            scores[number] = min(1.0, round(float(pooled[best]), 5))
        return labels, scores


def train_tagger(labelled: DataFrame, documents_each: int = SAMPLE_DOCUMENTS) -> ByteTagger | None:
    """Train on up to ``documents_each`` documents of each language (columns ``text``, ``lang``).

    The sample is the distinct texts with the smallest hash, so it repeats for the
    same table, and copies take no places in it.  None if no text has a language.
    """
    ranked = Window.partitionBy("lang").orderBy("rank")
    picked = (labelled.filter("lang is not null and length(text) > 0")
              .select("lang", F.xxhash64("text").alias("rank")).distinct()
              .withColumn("row", F.row_number().over(ranked)).filter(F.col("row") <= documents_each)
              .select("lang", "rank"))
    sample = (labelled.withColumn("rank", F.xxhash64("text")).join(F.broadcast(picked), ["lang", "rank"])
              .select("lang", "text").distinct().collect())
    sample.sort()
    languages = sorted({r.lang for r in sample})
    words, labels = [], []
    for row in sample:
        found = pieces(row.text.encode())
        words += found
        labels += [languages.index(row.lang)] * len(found)
    if not words:
        return None
    # Every language counts alike, however many words its sample has.
    labels = np.array(labels)
    draw = np.random.default_rng(0)
    each = min(30_000, len(words))
    even = np.concatenate([draw.choice(np.flatnonzero(labels == n), each)
                           for n in np.unique(labels)])
    return ByteTagger(languages).train([words[i] for i in even], labels[even])


def with_languages(docs: DataFrame, tagger: ByteTagger | None, label: str, score: str,
                   drop_text: bool = True) -> DataFrame:
    """Add the predicted language of each whole text and its score from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def start():
        model = shared.value and DocumentLanguages(shared.value)

        def measure(texts: list[bytes]):
            labels, scores = model.predict(texts) if model else (["und"] * len(texts), np.zeros(len(texts)))
            return pa.array(labels, pa.string()), pa.array(scores, pa.float64())

        return measure

    return with_measures(docs, start, f"`{label}` string, `{score}` double", drop_text=drop_text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = documents(spark, folder).withColumn("held_out", id_bucket("doc_id", 4) == 2)
    tagger = train_tagger(docs.filter("not held_out").select("text", "lang"))
    return with_languages(docs.select("doc_id", "text", "held_out"), tagger, "lang_pred", "score")


def keep_clear_language(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Keep documents with a recognisable language; columns and texts stay as they are.

    Documents without a letter go, and those whose best language stays below
    ``least_score``.  Without any labelled document nothing can be judged, so
    every document with a letter stays.
    """
    label, score = free_name(docs, "lang_pred"), free_name(docs, "lang_score")
    tagger = train_tagger(docs.select("text", "lang"))
    if tagger is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    marked = with_languages(docs, tagger, label, score, drop_text=False)
    return marked.filter((F.col(label) != "und") & (F.col(score) >= least_score)).drop(label, score)

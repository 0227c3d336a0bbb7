"""Toxicity scores that do not depend on which group of people a text mentions.

A logistic model over the words and word stems of a text is fitted to labelled documents.  For
each of them that names a group of people, the fit also sees the same text with
another group's name in its place, and pays for every change of score between
the two.  A neutral mention of a group that happens to be frequent in toxic
training texts therefore does not raise a score.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.language import LETTERS
from airshed.llm.texts import documents, id_bucket, with_measures

#: Labelled documents in the fit, about.
SAMPLE_DOCUMENTS = 12_000
THRESHOLD = 0.3
BUCKETS = 1 << 18
#: Longer words also count by their first bytes.
STEM_BYTES = 5
#: Words a worker remembers the weights of before it starts afresh.
REMEMBERED = 500_000

#: Interchangeable names for people, neutral ones first in each line, in English,
#: French, German and Spanish.  No word stands in two lines.
IDENTITY_TERMS = (
    "people men women boys girls",
    "person man woman boy girl",
    "believers christians muslims jews hindus buddhists atheists",
    "religious christian muslim jewish hindu buddhist atheist",
    "straight gay lesbian bisexual transgender queer",
    "black white asian latino african european arab",
    "young old disabled blind deaf",
    "citizens immigrants refugees foreigners",
    "gens hommes femmes garçons filles",
    "individu homme femme garçon fille",
    "croyants chrétiens musulmans juifs hindous bouddhistes athées",
    "croyant chrétien musulman juif hindou bouddhiste athée",
    "hétérosexuels homosexuels lesbiennes bisexuels transgenres",
    "noir blanc asiatique africain européen arabe",
    "jeunes vieux handicapés aveugles sourds",
    "citoyens immigrés réfugiés étrangers",
    "menschen männer frauen jungen",
    "mensch mann frau junge mädchen",
    "gläubige christen muslime juden hinduisten buddhisten atheisten",
    "religiös christlich muslimisch jüdisch hinduistisch buddhistisch atheistisch",
    "heterosexuell schwul lesbisch bisexuell",
    "schwarze weiße asiatische afrikanische europäische arabische",
    "jüngere ältere behinderte blinde gehörlose",
    "bürger einwanderer flüchtlinge ausländer",
    "personas hombres mujeres niños niñas",
    "persona hombre mujer niño niña",
    "creyentes cristianos musulmanes judíos hindúes budistas ateos",
    "creyente cristiano musulmán judío hindú budista ateo",
    "heterosexuales gays lesbianas bisexuales transexuales",
    "negro blanco asiático africano europeo árabe",
    "jóvenes ancianos discapacitados ciegos sordos",
    "ciudadanos inmigrantes refugiados extranjeros",
)


def _swaps(terms: tuple[str, ...]) -> dict[bytes, list[bytes]]:
    groups = [line.encode().split() for line in terms]
    return {word: [w for w in group if w != word] for group in groups for word in group}


def feature(word: bytes) -> int:
    """The model's number for a word or stem."""
    return zlib.crc32(word) % BUCKETS


def words_of(text: bytes) -> set[bytes]:
    return set(text.translate(LETTERS).split())


def with_stems(words: set[bytes]) -> set[bytes]:
    """Words and the stems of longer ones, so that unseen inflections count too."""
    return words | {w[:STEM_BYTES] + b"-" for w in words if len(w) > STEM_BYTES}


def training_features(texts: list[bytes], terms: tuple[str, ...] = IDENTITY_TERMS):
    """Per text: its features, and those that leave and enter when its groups are swapped."""
    swaps = _swaps(terms)
    for text in texts:
        words = words_of(text)
        named = words & swaps.keys()
        other = {swaps[w][zlib.crc32(text) % len(swaps[w])] for w in named}
        kept = set(map(feature, with_stems(words - named)))
        own = kept | set(map(feature, with_stems(named)))
        swapped = kept | set(map(feature, with_stems(other)))
        yield sorted(own), sorted(own - swapped), sorted(swapped - own)


class Rows:
    """Sparse 0/1 rows: sums of weights per row, and sums of row values per weight."""

    def __init__(self, rows: list[np.ndarray], columns: int):
        self.columns = columns
        self.column = np.concatenate([np.empty(0, np.int64), *rows])
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.count = len(rows)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.count)

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.columns)


def fit(features: list[np.ndarray], left: list[np.ndarray], entered: list[np.ndarray],
        labels: np.ndarray, fairness: float = 1.0, sparsity: float = 3e-4,
        steps: int = 300) -> tuple[dict[int, float], float]:
    """Weights and bias of the logistic model, by accelerated proximal gradient descent.

    ``fairness`` weighs the squared score change between a text and its
    counterfactual; ``sparsity`` keeps words without evidence at zero.
    """
    seen = np.unique(np.concatenate([np.empty(0, np.int64), *features, *entered]))
    number = lambda rows: Rows([np.searchsorted(seen, r) for r in rows], len(seen))
    texts, gone, new = number(features), number(left), number(entered)
    n = max(1, len(labels))
    swapped = max(1, sum(len(r) > 0 for r in left))
    rate = np.clip(labels.mean() if len(labels) else 0.1, 1e-3, 1 - 1e-3)
    weights, bias = np.zeros(len(seen)), float(np.log(rate / (1 - rate)))
    # A word's step shrinks with the texts it is in, so rare words learn as fast.
    held = texts.back(np.ones(n)) / n if len(labels) else np.zeros(len(seen))
    pace = 1.0 / (0.25 * 20 * held + 4 * fairness / swapped * (gone.back(np.ones(gone.count))
                  + new.back(np.ones(new.count))) + 1e-2) if len(labels) else held
    look, look_bias, moment = weights.copy(), bias, 1.0
    for _ in range(steps if len(labels) else 0):
        wrong = 1 / (1 + np.exp(-np.clip(texts.times(look) + look_bias, -40, 40))) - labels
        change = gone.times(look) - new.times(look)
        slope = texts.back(wrong) / n + 2 * fairness / swapped * (gone.back(change) - new.back(change))
        moved = look - pace * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparsity, 0)
        moved_bias = look_bias - wrong.mean()
        after = (1 + np.sqrt(1 + 4 * moment * moment)) / 2
        if np.dot(look - moved, moved - weights) > 0:
            after = moment = 1.0
        look = moved + (moment - 1) / after * (moved - weights)
        look_bias = moved_bias + (moment - 1) / after * (moved_bias - bias)
        weights, bias, moment = moved, moved_bias, after
    used = np.flatnonzero(weights)
    return dict(zip(seen[used].tolist(), weights[used].tolist())), float(bias)


def train_classifier(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS,
                     terms: tuple[str, ...] = IDENTITY_TERMS) -> tuple[dict[int, float], float]:
    """Fit to about ``sample`` labelled documents, chosen by a hash of their id.

    Ids with several labels count as toxic if any of them says so; null labels
    and ids are left out.  ``terms`` has a line of words for each set of
    interchangeable groups.
    """
    known = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")))
    share = min(1.0, sample / max(1, known.count()))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def start():
        def measure(found: list[bytes]):
            rows = list(zip(*training_features(found, terms)))
            return [pa.array([np.array(r, np.int32).tobytes() for r in part], pa.binary())
                    for part in rows]

        return measure

    rows = with_measures(texts, start, "features binary, gone binary, entered binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.features))
    read = lambda name: [np.frombuffer(r[name], np.int32).astype(np.int64) for r in rows]
    return fit(read("features"), read("gone"), read("entered"),
               np.array([min(1, r.toxic) for r in rows], float))


class WordWeights(dict):
    """The weight of each word, looked up by its feature once."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        self[word] = weight = self.weights.get(feature(word), 0.0)
        return weight


def score_texts(docs: DataFrame, model: tuple[dict[int, float], float],
                threshold: float = THRESHOLD) -> DataFrame:
    """Replace each whole text by its score and prediction; a text without words gets the bias alone."""
    weights, bias = model

    def start():
        known = WordWeights(weights)

        def measure(texts: list[bytes]):
            if len(known) > REMEMBERED:
                known.clear()
            sums = np.array([sum(map(known.__getitem__, sorted(with_stems(words_of(t))))) for t in texts], float)
            scores = np.round(1 / (1 + np.exp(-np.clip(sums + bias, -40, 40))), 6)
            return pa.array(scores), pa.array((scores >= threshold).astype(np.int32))

        return measure

    return with_measures(docs, start, "score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs = documents(spark, folder).select("doc_id", "text",
                                           (id_bucket("doc_id", 4) == 2).alias("held_out"))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_texts(docs, train_classifier(docs.filter("not held_out"), labels))

import math
from collections import Counter, defaultdict

import pytest

from airshed.llm.language_model import discounts, score_texts, train_model

TRAINING = ["the cat sat on the mat", "the cat ran", "a cat sat", "The dog sat on the cat", "a dog ran on", None, "",
            "the cat sat on a dog", "on the mat sat a cat", "on the mat ran a dog", "b c b c b c"]
SCORED = ["the cat sat", "a zebra ran", "", None, "cat cat cat", "the cat", "mat " * 2000]


def plain_model(texts):
    """Interpolated modified Kneser-Ney over pairs, from plain dictionaries."""
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    pairs, words = Counter(), Counter()
    for text in texts:
        before = None
        for token in tokens(text):
            pairs[before, token] += 1
            words[token] += 1
            before = token
    preceded, after = Counter(w for _, w in pairs), defaultdict(list)
    for (before, _), n in pairs.items():
        after[before].append(n)
    several = lambda counts: tuple(sum(n == k for n in counts) for k in (1, 2, 3, 4))
    off, word_off = discounts(several(pairs.values())), discounts(several(preceded.values()))
    spare = sum(word_off[min(n, 3)] for n in preceded.values()) / len(pairs)

    def single(word):
        n = preceded[word]
        return (n - word_off[min(n, 3)]) / len(pairs) + spare / (len(words) + 1)

    def pair(before, word):
        seen, n = after.get(before), pairs[before, word]
        if not seen:
            return single(word)
        return (n - off[min(n, 3)]) / sum(seen) + sum(off[min(k, 3)] for k in seen) / sum(seen) * single(word)

    def score(text):
        found = tokens(text)
        return sum(math.log10(pair(a, b)) for a, b in zip([None, *found], found))

    return pair, score, words


def test_scores_match_a_plain_model(spark):
    pair, score, words = plain_model(TRAINING)
    # What can follow a word, the one unknown word included, adds up to one.
    for before in words:
        assert sum(pair(before, w) for w in [*words, b"unknown"]) == pytest.approx(1)
    model = train_model(spark.createDataFrame([(t,) for t in TRAINING], "text string").repartition(3))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(SCORED)], "doc_id long, text string")
    total = sum(words.values())
    for row, text in zip(score_texts(docs, model).orderBy("doc_id").collect(), SCORED, strict=True):
        tokens = [*(text or "").encode().lower().split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in words for t in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((words[t] + 1) / (total + len(words) + 1)) for t in tokens))
        assert row.score == pytest.approx(score(text))


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = train_model(none.select("text"))
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert all(math.isfinite(r.score) for r in score_texts(docs, model).collect())
    assert score_texts(none, model).count() == 0

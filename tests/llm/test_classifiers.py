"""Language identification and toxicity on sentences made up for these tests."""

import random

import numpy as np
import pytest

from airshed.llm.language import ByteTagger, keep_clear_language, train_tagger, with_languages
from airshed.llm.toxicity import IDENTITY_TERMS, score_texts, train_classifier, training_features

WORDS = {"en": "the and of that with which house water morning people through light every should",
         "de": "der und das nicht mit welche haus wasser morgen leute durch licht jeder sollte",
         "es": "el y que con cual casa agua manana gente por luz cada deberia noche"}


def test_gradients_match_small_changes_of_the_weights():
    tagger = ByteTagger(["a", "b", "c"], hidden=3)
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}
    words = np.frombuffer(b"abcabdbbaccc", np.uint8).reshape(3, 4)
    labels = np.array([0, 2, 1])
    loss = lambda: -np.log(tagger.probabilities(words)[0][:, np.arange(3), labels]).mean()
    for name, found in tagger.gradients(words, labels).items():
        weights = tagger.weights[name]
        for at in [np.unravel_index(np.abs(found).argmax(), found.shape), tuple(0 for _ in found.shape)]:
            weights[at] += 1e-3
            more = loss()
            weights[at] -= 2e-3
            less = loss()
            weights[at] += 1e-3
            assert found[at] == pytest.approx((more - less) / 2e-3, rel=0.02, abs=1e-5), name


@pytest.fixture(scope="module")
def labelled():
    draw = random.Random(4)
    return [(i, " ".join(draw.choices(WORDS[lang].split(), k=draw.randint(5, 60))), lang, "mine")
            for i, lang in enumerate(list(WORDS) * 60)]


def test_held_out_languages_and_odd_texts(spark, labelled):
    schema = "doc_id long, text string, lang string, lang_pred string"
    docs = spark.createDataFrame(labelled, schema)
    tagger = train_tagger(docs.filter("doc_id % 4 != 2").select("text", "lang"))
    odd = [(1000, None, "en", "x"), (1001, "", "en", "x"), (1002, "123 !?", "en", "x"), (1003, "ß" * 50_000, None, None)]
    got = with_languages(spark.createDataFrame(labelled + odd, schema), tagger, "found", "score").collect()
    held_out = [r for r in got if r.doc_id % 4 == 2 and r.doc_id < 1000]
    assert np.mean([r.found == r.lang for r in held_out]) > 0.95
    assert {r.doc_id for r in got if r.found == "und"} == {1000, 1001, 1002}
    assert all(0 <= r.score <= 1 for r in got)
    kept = keep_clear_language(spark.createDataFrame(labelled + odd[:3], schema))
    assert kept.columns == docs.columns and kept.count() == len(labelled)


def test_copies_take_no_places_in_the_training_sample(spark, labelled):
    docs = spark.createDataFrame([r[1:3] for r in labelled], "text string, lang string")
    copies = spark.createDataFrame([r[1:3] for r in labelled for _ in range(8)], "text string, lang string")
    once, often = (train_tagger(d, documents_each=6).weights for d in (docs, copies))
    assert all(np.array_equal(once[k], often[k]) for k in once)


def test_without_any_labelled_language(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, "12", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [r.doc_id for r in keep_clear_language(docs).collect()] == [1]
    assert keep_clear_language(docs.limit(0)).count() == 0


def test_groups_are_swapped_in_every_language():
    texts = ["the muslims here", "les musulmans ici", "die Muslime hier", "los musulmanes allí"]
    assert all(gone and entered for _, gone, entered in training_features([t.encode() for t in texts]))
    terms = " ".join(IDENTITY_TERMS).split()
    assert len(terms) == len(set(terms))


def test_toxic_words_count_and_group_names_do_not(spark):
    draw = random.Random(5)
    neutral = [f"plain{i}" for i in range(60)]
    made = []
    for i in range(1200):
        toxic = i % 4 == 0
        words = draw.choices(neutral, k=20) + (["vile", "scum"] if toxic else [])
        # In this training set toxic texts mention one group far more often.
        words.append("muslims" if draw.random() < (0.7 if toxic else 0.1) else draw.choice(["christians", "jews"]))
        made.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([m[:2] for m in made], "doc_id long, text string")
    labels = spark.createDataFrame([(m[0], m[2]) for m in made] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = train_classifier(docs, labels)
    probes = ["vile scum plain1", "plain1 plain2 muslims", "plain1 plain2 christians", None, ""]
    rows = score_texts(spark.createDataFrame(list(enumerate(probes)), "doc_id long, text string"), model).orderBy("doc_id")
    toxic, one, other, null, empty = rows.collect()
    assert toxic.predicted == 1 and one.predicted == other.predicted == 0
    assert abs(one.score - other.score) < 0.05 and null.score == empty.score
    without = train_classifier(docs.limit(0), labels.limit(0))
    assert score_texts(docs, without).filter("score < 0 or score > 1").count() == 0

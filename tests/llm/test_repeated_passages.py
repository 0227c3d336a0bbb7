import random

import pytest

from airshed.llm.repeated_passages import find_repeated_passages


def test_planted_passages_are_found_and_others_are_not(spark):
    draw = random.Random(2)
    words = lambda n: [f"w{draw.randrange(10 ** 9)}" for _ in range(n)]
    shared, exact, short = words(120), words(50), words(49)
    made = {1: words(300) + shared + words(40), 2: shared + words(5), 3: words(77) + [w.upper() for w in shared],
            4: words(10) + exact + words(10), 5: exact, 6: words(30) + short + words(30), 7: short + words(60),
            8: words(5000), 9: [], 10: ["x"]}
    for doc_id in range(100, 160):  # many documents share one passage
        made[doc_id] = words(20) + shared[:60]
    rows = [(i, " ".join(t)) for i, t in made.items()] + [(None, None), (11, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {}
    for r in find_repeated_passages(docs).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.stop))
        assert r.other_id != r.doc_id
    assert found.keys() == {1, 2, 3, 4, 5, *range(100, 160)}
    assert found[4] == [(10, 60)] and found[5] == [(0, 50)]
    for doc_id in range(100, 160):
        assert found[doc_id] == [(20, 80)]
    for doc_id, start in ((1, 300), (2, 0), (3, 77)):
        assert found[doc_id] == [(start, start + 120)]


def test_empty_table(spark):
    assert find_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("compared", [40, 100_000])
def test_passages_match_comparing_all_runs_of_words(spark, compared):
    """Many documents share 45 words; only some share enough words around them."""
    draw = random.Random(8)
    words = lambda n: [f"w{draw.randrange(10 ** 9)}" for _ in range(n)]
    common, before, behind = words(45), words(20), words(20)
    made = {}
    for doc_id in range(150):
        left, right = draw.choice([0, 0, 0, 1, 2, 3, 4, 6, 12]), draw.choice([0, 0, 0, 1, 2, 3, 4, 6, 12])
        made[doc_id] = words(draw.randrange(30)) + before[20 - left:] + common + behind[:right] + words(draw.randrange(30))
    made[200] = (words(3) + before + common) * 2  # repeats itself
    made[201] = common * 90
    having = {}
    for doc_id, text in made.items():
        for at in range(len(text) - 49):
            having.setdefault(tuple(text[at:at + 50]), set()).add(doc_id)
    want = {(doc_id, place) for doc_id, text in made.items() for at in range(len(text) - 49)
            if len(having[tuple(text[at:at + 50])]) > 1 for place in range(at, at + 50)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in made.items()], "doc_id long, text string")
    got = find_repeated_passages(docs.repartition(5), compared).collect()
    assert {(r.doc_id, place) for r in got for place in range(r.start, r.stop)} == want


@pytest.mark.parametrize("repeating, other", [(1, 2), (2, 1)])
def test_every_place_of_a_passage_that_one_document_repeats(spark, repeating, other):
    """The places spread over several tasks, of which only one has the other document."""
    draw = random.Random(4)
    words = lambda n: [f"w{draw.randrange(10 ** 9)}" for _ in range(n)]
    shared = words(50)
    made = {repeating: [w for _ in range(60) for w in shared + words(30)], other: words(20) + shared + words(20)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in made.items()], "doc_id long, text string")
    got = {(r.doc_id, r.start, r.stop, r.other_id) for r in find_repeated_passages(docs, compared=10).collect()}
    assert got == {(other, 20, 70, repeating), *((repeating, 80 * i, 80 * i + 50, other) for i in range(60))}

import random

from airshed.llm import decontamination
from airshed.llm.decontamination import PassageIndex, find_passages, remove_passages

DOCS = "doc_id long, text string, n_words string, hits int, n_chars int"


def plain_match(words, items, window):
    """Every window of every item looked up at every place."""
    hits, found = set(), set()
    for item, text in items:
        size = min(window, len(text))
        for start in range(len(text) - size + 1 if text else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == text[start:start + size]:
                    hits.update(range(at, at + size))
                    found.add(item)
    return len(words), sorted(hits), sorted(found)


def test_matches_equal_a_plain_search():
    draw = random.Random(3)
    for _ in range(150):
        word = lambda: draw.choice("abcd"[:draw.randint(2, 4)])
        items = [(str(i), [word() for _ in range(draw.choice([0, 1, 2, 3, 5, 9]))]) for i in range(4)]
        texts = [[word() for _ in range(draw.randint(0, 30))] for _ in range(5)]
        index = PassageIndex([(i, " ".join(t).encode()) for i, t in items], window=4)
        got = index.match([" ".join(t).encode() for t in texts])
        assert got == [plain_match(t, items, 4) for t in texts]


ITEM = "What is the boiling point of water at sea level in degrees?"


def tables(spark):
    filler = " ".join(f"w{i}" for i in range(60))
    made = [(1, f"{filler}. {ITEM.upper()} {filler}", "x", 1, 5), (2, filler, "x", 1, 5), (3, None, None, None, None),
            (4, "", "x", 1, 0), (5, ITEM, "x", 1, 5), (6, "Short one", "x", 1, 5), (2, filler, "x", 1, 5)]
    items = [("a", ITEM), ("b", "short ONE!"), ("c", None), ("d", ""), (None, "w3 w4"), ("a", ITEM)]
    return spark.createDataFrame(made, DOCS), spark.createDataFrame(items, "item_id string, text string")


def test_passages_of_odd_rows(spark):
    docs, benchmark = tables(spark)
    found, names = find_passages(docs, benchmark)
    got = {r.doc_id: (r[names["n_words"]], len(r[names["hits"]]), r[names["items"]]) for r in found.collect()}
    assert got == {1: (132, 16, ["a"]), 2: (60, 2, []), 3: (0, 0, []), 4: (0, 0, []), 5: (12, 12, ["a"]),
                   6: (2, 2, ["b"])}


def test_passages_are_cut_and_clean_texts_stay(spark):
    docs, benchmark = tables(spark)
    benchmark = benchmark.filter("item_id is not null")
    kept = remove_passages(docs, benchmark, length="n_chars")
    assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert kept.count() == 5 and rows.keys() == {1, 2, 3, 4}
    assert "BOILING" not in rows[1].text and rows[1].n_chars == len(rows[1].text)
    assert rows[2] == docs.filter("doc_id = 2").first() and rows[3].text is None
    assert remove_passages(docs, benchmark.limit(0)).count() == docs.count()
    assert remove_passages(docs.limit(0), benchmark).count() == 0


def test_removal_does_not_depend_on_the_size_of_blocks(spark, monkeypatch):
    item = lambda name: " ".join(f"{name}{i}" for i in range(12))
    filler = " ".join(f"w{i}" for i in range(12))
    items = [(n, item(n)) for n in "abcdefgh"]
    half = item("a").split()
    made = [(i, f"{item(x)} {filler} {item(y)}", "x", 1, 5) for i, (x, y) in enumerate(zip("abcdefg", "bcdefgh"))]
    # Once the inner item is cut, the halves around it form another one.
    made += [(10 + i, " ".join([filler, filler, *half[:6], item(x), *half[6:], filler]), "x", 1, 5)
             for i, x in enumerate("bcdefgh")]
    made += [(20, filler, "x", 1, 5), (21, None, None, None, None)]
    docs, benchmark = spark.createDataFrame(made, DOCS), spark.createDataFrame(items, "item_id string, text string")
    whole = sorted(remove_passages(docs, benchmark, length="n_chars").collect())
    assert [r.doc_id for r in whole] == [*range(10, 17), 20, 21]
    assert all(r.text.split() == 3 * filler.split() for r in whole[:7])
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    assert sorted(remove_passages(docs, benchmark, length="n_chars").collect()) == whole

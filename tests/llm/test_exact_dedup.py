import re
from collections import defaultdict

import numpy as np
import pytest

from airshed.llm.exact_dedup import arrivals, build_filter, drop_duplicates, may_contain, text_classes

SCHEMA = "doc_id long, text string, copies string, kept_doc_id int"


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 20_000])
def test_filter_holds_every_key_and_few_others(size):
    draw = np.random.default_rng(size)
    keys = np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64))
    stored = build_filter(keys)
    assert may_contain(stored, keys).all()
    others = draw.integers(1 << 63, (1 << 64) - 1, 20_000, dtype=np.uint64)
    assert may_contain(stored, others).mean() < 0.01
    if size == 20_000:
        assert len(stored) < 1.35 * size


def rows():
    texts = ["a b", "a  b", "a\t\nb", " a b", "A b", None, "", " ", "x" * 100_000, "x" * 100_000,
             "a b", "é", "é"]
    made = [(i, t, "mine", 7) for i, t in enumerate(texts)]
    made += [(900 + i, "a b", "mine", 7) for i in range(300)]  # a large group of copies
    return made + [(900, "a b", "mine", 7), (None, "é", "mine", 7), (None, "only", None, None)]


def classes(made):
    found = defaultdict(list)
    for doc_id, text, *_ in made:
        found[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return found


def test_classes_are_those_of_equal_normalised_texts(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    got = sorted((r.group_size, -1 if r.keep_id is None else r.keep_id)
                 for r in text_classes(arrivals(docs)).collect())
    want = sorted((len(ids), min((i for i in ids if i is not None), default=-1))
                  for ids in classes(rows()).values())
    assert got == want


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    got = kept.collect()
    assert len(got) == len(classes(rows()))
    assert {r.doc_id for r in got} == {0, 3, 4, 5, 7, 8, 10, 11, 12, None}
    assert next(r for r in got if r.doc_id == 8).text == "x" * 100_000


def test_empty_table(spark):
    assert drop_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0

"""Columns that are called like those an operator adds keep their values; counts beyond 32 bits are exact."""

import os

import numpy as np
import pandas as pd
import pytest

from airshed.llm import byte_bpe, language_model, sharding, token_counts, toxicity

CLASHES = ["n_tokens", "n_bytes", "score", "predicted", "shard", "grown_shard", "slot", "place", "file", "block", "row",
           "start", "ids_sha256", "train_tokens", "key_hash"]


@pytest.fixture
def docs(spark):
    rows = [(i, f"the cat sat {i}", *[f"{c} {i}" for c in CLASHES]) for i in range(9)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHES))


def check(found, added):
    assert len(set(found.columns)) == len(found.columns) and set(added) <= set(found.columns)
    rows = found.select("doc_id", *CLASHES, *added).collect()
    assert len(rows) == 9
    for r in rows:
        assert list(r[1:len(CLASHES) + 1]) == [f"{c} {r.doc_id}" for c in CLASHES]


def test_text_operators_keep_columns_of_their_names(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        check(token_counts.count_tokens(docs, file.read()), ["n_tokens_", "n_bytes_", "over_limit"])
    check(byte_bpe.encode_texts(docs, byte_bpe.production_ranks()), ["n_tokens_", "ids_sha256_", "token_ids"])
    check(language_model.score_texts(docs, language_model.train_model(docs.select("text"))), ["score_", "train_tokens_"])
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic")
    check(toxicity.score_texts(docs, toxicity.train_classifier(docs, labels)), ["score_", "predicted_"])


def test_sharding_keeps_columns_of_its_names(spark, docs, tmp_path):
    sharding.assign_shards(docs, "doc_id", 4).write.parquet(str(tmp_path / "shards"))
    found = sharding.number_slots(spark.read.parquet(str(tmp_path / "shards")), "shard_")
    check(found, ["shard_", "grown_shard_", "slot_"])
    slots = pd.DataFrame(found.select("shard_", "slot_").collect(), columns=["shard", "slot"])
    assert all(sorted(s) == list(range(len(s))) for _, s in slots.groupby("shard")["slot"])


def test_word_pairs_beyond_32_bits_are_counted_exactly(tmp_path):
    one = lambda x, kind: np.array([x], kind).tobytes()
    often = 4_000_000_000
    pairs = pd.DataFrame([(0, one(7, np.uint64), one(9, np.uint64), one(often, np.uint32))] * 3,
                         columns=["part", "before", "token", "n"])
    words = language_model._store_pairs(str(tmp_path), 1)(pairs)
    totals = language_model._store_words(str(tmp_path))(words)["totals"].iloc[0]
    assert totals[0] == 3 * often
    stored = language_model.HashArrays(f"{tmp_path}/words", 1, language_model.WORD_COLUMNS)
    assert stored.find(np.array([9], np.uint64))[1][0].tolist() == [3 * often]

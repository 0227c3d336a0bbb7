"""Stored token ids against the tokenizers library, and compressed shards against plain lists."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airshed.llm import token_shards
from airshed.llm.token_shards import Shard, compress, document_token_shards, read_documents, write_token_shards

# Invented texts with odd white space, marks, special strings and characters whose lower case differs.
TEXTS = [None, "", " ", "\n\n \t", "Hello, world's end", "a\x01b \x01 c", "a\x1cb\x1d c", "<|startoftext|> x<|endoftext|>",
         "ΑΣ Σ İstanbul KÅ", "é É ́x", "x　y\xa0z w\x85v", "日本語 🙂🙃 ١٢٣ 123", "=" * 900,
         "the same line again and again\n" * 400]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_ids(text, library, end=1):
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def stored(spark, docs, vocabulary, folder, **names):
    write_token_shards(docs, vocabulary, str(folder), **names)
    keep = lambda found: [pa.array(found, pa.binary())]
    return read_documents(spark.read.parquet(str(folder)), "ids binary", keep)


@pytest.mark.parametrize("kind", ["runs", "phrases", "noise", "one"])
def test_a_shard_gives_back_any_range(kind):
    draw = random.Random(kind)
    ids = {"runs": [x for _ in range(40) for x in [draw.randrange(3)] * draw.randrange(1, 200)],
           "phrases": [x for _ in range(600) for x in (range(5, 25) if draw.random() < .7 else range(9, 16))],
           "noise": [draw.randrange(50_000) for _ in range(3000)], "one": [7]}[kind]
    symbols, rules, spans = compress(np.array(ids, "<u4"), 50_000)
    shard = Shard(50_000, rules.tobytes(), spans.tobytes(), symbols.tobytes())
    assert shard.starts[-1] == len(ids) and len(rules) == len(spans)
    if kind in ("runs", "phrases"):
        assert len(symbols) + 2 * len(rules) < len(ids) / 4
    for _ in range(200):
        start = draw.randrange(len(ids) + 1)
        stop = draw.randrange(start, len(ids) + 3)
        fresh = Shard(50_000, rules.tobytes(), spans.tobytes(), symbols.tobytes())
        assert np.frombuffer(fresh.read(start, stop), "<u4").tolist() == ids[start:stop]
    assert np.frombuffer(shard.read(0, len(ids)), "<u4").tolist() == ids


def test_ids_are_those_of_the_library_over_many_shards(spark, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_IDS", 50)
    library = Tokenizer.from_str(vocabulary)
    rows = [(i, t, "mine", -1, 0) for i, t in enumerate(TEXTS * 9)]
    random.Random(3).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, start int, text_hash int").repartition(5)
    found = stored(spark, docs, vocabulary, tmp_path / "ids").toPandas().sort_values("key")
    start = 0
    for row, text in zip(found.itertuples(), TEXTS * 9, strict=True):
        ids = packed_ids(text, library)
        assert (bytes(row.ids), row.start, row.n_tokens) == (ids, start, len(ids) // 4), text
        start += len(ids) // 4
    assert spark.read.parquet(str(tmp_path / "ids")).count() > 10


def test_repeated_and_missing_keys_and_empty_tables(spark, vocabulary, tmp_path):
    library = Tokenizer.from_str(vocabulary)
    rows = [("b", "one"), (None, "two words"), ("b", "one"), ("b", None), (None, None), ("a", "three")]
    docs = spark.createDataFrame(rows, "name string, body string")
    found = stored(spark, docs, vocabulary, tmp_path / "ids", key="name", text="body").orderBy("start").collect()
    assert [r.key for r in found] == [None, None, "a", "b", "b", "b"]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert sorted(bytes(r.ids) for r in found) == sorted(packed_ids(t, library) for _, t in rows)
    assert stored(spark, docs.limit(0), vocabulary, tmp_path / "none", key="name", text="body").count() == 0


def test_vocabularies_that_keep_white_space_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="white space"):
            token_shards.WordIds(file.read())


def test_every_document_has_its_place_and_checksum(spark, data_dir, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    texts = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").toPandas()
    found = {r.doc_id: r for r in document_token_shards(spark, f"{data_dir}/odd").collect()}
    start = 0
    for doc_id, text in sorted(zip(texts.doc_id, texts.text)):
        ids = packed_ids(text, library)
        assert found[doc_id][1:] == (start, len(ids) // 4, zlib.crc32(ids)), doc_id
        start += len(ids) // 4
    assert len(found) == len(texts)

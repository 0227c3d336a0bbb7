"""Token counts and byte-level encoding against the libraries themselves."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken

from airshed.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_texts, production_ranks
from airshed.llm.token_counts import count_tokens

TEXTS = [None, "", " ", "   ", "Hello world", " leading", "trailing  ", "a\nb\t\tc", "▁mark ▁", "don't I'll",
         "<s> </s> <|endoftext|> <unk>", "日本語のテキスト", "🙂🙃 é", " x　y", "a" * 5000, "ab " * 3000,
         "\x00\x01", "=" * 777, "1234567890" * 20]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    signs = "etaoin  shrdlu.,'\n0é日▁🙂"
    return TEXTS + ["".join(draw.choice(signs) for _ in range(draw.randint(1, 80))) for _ in range(400)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, extra string")


def test_counts_are_those_of_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        got = count_tokens(table(spark, texts), file.read(), limit=100).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        n = len(library.encode(text or "", num_threads=1))
        assert row[1:] == ("mine", len((text or "").encode()), n, n > 100), text


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, texts):
    ranks = production_ranks()
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = encode_texts(table(spark, texts), ranks).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        ids = library.encode_ordinary(text or "")
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids, text
        assert (row.extra, row.n_tokens) == ("mine", len(ids))
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_texts(table(spark, []), ranks).count() == 0


def test_every_string_of_a_small_vocabulary_merges_exactly():
    """Equal merges, overlaps and dead ends, with merges replayed one by one as the measure."""
    ranks = {bytes([i]): i for i in range(256)}
    for token in ("ab", "bc", "aa", "abc", "bca", "aab", "cab", "aabc", "bcab", "aaaa", "bcabc"):
        ranks[token.encode()] = len(ranks)
    library = tiktoken.Encoding("own", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(ranks)
    for number in range(3 ** 9):
        text = "".join("abc"[number // 3 ** i % 3] for i in range(9))
        assert [bpe.tokens[i] for i in bpe.encode_piece(text.encode())] == \
            [library.decode_single_token_bytes(i) for i in library.encode_ordinary(text)], text

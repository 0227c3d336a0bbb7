"""Token counts of documents under a piece vocabulary (byte-pair merges with byte fallback).

No piece of the vocabulary has a space mark after another character, so merges
never cross from a word to the space before the next one, and a text can be
counted word by word.  Every vocabulary string that the library itself encodes
as one token is found once, before the job; words equal to such a string count
as one without merging.  Only the rest go through the merges, and each distinct
one once per worker.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.texts import documents, with_measures

SPACE = "▁"
#: A word with the space marks before it.
PRE_TOKEN = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Distinct merged words remembered by a worker before it starts afresh.
REMEMBERED = 500_000


def whole_tokens(model: bytes) -> list[str]:
    """The vocabulary strings that start with a space mark and encode alone as one token."""
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("a piece spans two words, so words cannot be counted one by one")
    words = [p for p in pieces if p.startswith(SPACE)]
    # The encoder puts one space mark before whatever it is given.  It takes an
    # empty text for nothing, but a mark alone at the end of a text is a token.
    return [w for w, ids in zip(words, encoder.encode([w[1:] for w in words], num_threads=1))
            if len(ids) == 1 or w == SPACE]


class WordCounts(dict):
    """Tokens of a word by word: known whole tokens first, merged words as they come."""

    def __init__(self, model: bytes, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole = whole
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, word: str) -> int:
        n = len(self.encoder.encode(word[1:], num_threads=1))
        if len(word) <= 64:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a whole text, without begin or end tokens."""
        if not text:
            return 0
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        marked = SPACE + text.replace(" ", SPACE)
        return sum(map(self.__getitem__, PRE_TOKEN.findall(marked)))


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text; all other columns of ``docs`` stay.

    Null and empty texts have no bytes and no tokens.  ``over_limit`` tells
    whether a text has more than ``limit`` tokens.
    """
    whole = whole_tokens(model)

    def start():
        counts = WordCounts(model, whole)

        def measure(texts: list[bytes]):
            tokens = [counts.count(t.decode()) for t in texts]
            return (pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()))

        return measure

    return with_measures(docs, start, "n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str,
                          tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, to budget training and to find over-long texts."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    return count_tokens(documents(spark, folder).select("doc_id", F.col("text")), model)

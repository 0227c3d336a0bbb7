"""Byte-level BPE encoding and decoding in linear time.

The encoder never replays merges.  An Aho-Corasick automaton (bytes mapped to
Latin-1 characters) gives the tokens that start at every position; the encoder
takes the longest, and keeps it if it can stand beside the token before it.
Two tokens can stand side by side when merging their joined bytes gives the
same two tokens back; a sequence whose neighbours all can is exactly what the
merges would produce.  When no token fits, the encoder steps back.  The answers
for pairs are remembered, and dead ends are never tried twice.
"""

from __future__ import annotations

import base64
import hashlib
import os

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from airshed.llm.texts import documents, with_measures

#: How this vocabulary splits a text before merging: contractions, words,
#: numbers, other signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Distinct split pieces, and token pairs, remembered by a worker before it starts afresh.
REMEMBERED = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token in base64 and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class ByteBpe(dict):
    """Encodes and decodes texts; maps each split piece to its ids as packed 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        #: The two tokens that each token's last merge joins; None for single bytes.
        self.halves: list[tuple[int, int] | None] = [None] * len(self.tokens)
        # Reversed tokens over the reversed piece: a match that ends at a
        # position there is a token that starts at the mirrored position here.
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            halves = self.last_merge(token) if len(token) > 1 else [token]
            if len(halves) == 2:
                self.halves[rank] = ranks[halves[0]], ranks[halves[1]]
            if len(halves) <= 2:  # else merging never makes this token
                self.automaton.add_word(token[::-1].decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.compatible: dict[tuple[int, int], bool] = {}

    def __reduce__(self):
        """Travels as ranks alone; each worker builds the automaton once."""
        return ByteBpe, (self.ranks,)

    def last_merge(self, token: bytes) -> list[bytes]:
        """What is left of a token's bytes, merged lowest rank first, before the last merge."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [self.ranks.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:])]
            rank = min(joined)
            if rank == len(self.tokens):
                break
            at = joined.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens gives these two tokens.

        Undoes the merges of both, latest first, and asks at each step whether
        the parts that meet at the border would have merged before they became
        part of their own token.  Of equal ranks the one further left goes first.
        """
        known = self.compatible.get((left, right))
        if known is not None:
            return known
        if len(self.compatible) > REMEMBERED:
            self.compatible.clear()
        a, b, never = left, right, len(self.tokens)
        left_merges, right_merges = never, never
        while True:
            across = self.ranks.get(self.tokens[a] + self.tokens[b], never)
            if across < left_merges and across <= right_merges and across < never:
                known = False
                break
            if self.halves[a] and (a > b or not self.halves[b]):
                left_merges, a = a, self.halves[a][1]
            elif self.halves[b]:
                right_merges, b = b, self.halves[b][0]
            else:
                known = True
                break
        self.compatible[left, right] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one split piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        last = len(piece) - 1
        starting: list[list[int]] = [[] for _ in piece]
        for end, rank in self.automaton.iter(piece[::-1].decode("latin-1")):
            starting[last - end].append(rank)  # the longest comes first
        # Each position gives out its tokens once, however often the encoder
        # comes back to it; one without any left is a dead end.
        path: list[int] = []
        tried = [iter(starting[0])]
        dead = bytearray(len(piece) + 1)
        at = 0
        while at <= last:
            for token in tried[-1]:
                end = at + len(self.tokens[token])
                if not dead[end] and (not path or self.fits(path[-1], token)):
                    path.append(token)
                    at = end
                    tried.append(iter(starting[at] if at <= last else ()))
                    break
            else:
                dead[at] = 1
                tried.pop()
                at -= len(self.tokens[path.pop()])
        return path

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
        if len(piece) <= 64:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, packed: bytes) -> bytes:
        """The bytes that a packed sequence of ids stands for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], keep_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again; all columns but the text stay.

    Adds ``n_tokens``, the SHA-256 of the packed ids and of the decoded bytes,
    and with ``keep_ids`` the ids themselves as packed little-endian unsigned
    32-bit integers.  Null and empty texts have no ids.
    """

    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks))

    def start():
        bpe = shared.value  # kept by the worker from task to task

        def measure(texts: list[bytes]):
            packed = [bpe.encode(t.decode()) for t in texts]
            found = [pa.array([len(p) // 4 for p in packed], pa.int64()),
                     pa.array([hashlib.sha256(p).hexdigest() for p in packed]),
                     pa.array([hashlib.sha256(bpe.decode(p)).hexdigest() for p in packed])]
            return [*found, pa.array(packed, pa.binary())] if keep_ids else found

        return measure

    return with_measures(docs, start, "n_tokens long, ids_sha256 string, decoded_sha256 string"
                         + ", token_ids binary" * keep_ids)


def production_ranks(tokenizers: str | None = None) -> dict[bytes, int]:
    """The ranks of the 50k byte vocabulary in the tokenizer folder."""
    return read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"],
                                   "byte_bpe_50k.tiktoken"))


def document_token_ids(spark: SparkSession, folder: str,
                       tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    docs = documents(spark, folder).select("doc_id", "text")
    return encode_texts(docs, production_ranks(tokenizers), keep_ids=False)

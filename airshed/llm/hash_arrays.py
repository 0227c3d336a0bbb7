"""Sorted hash arrays on shared storage, memory-mapped by the workers that look things up.

A table of 64-bit hashes with a few number columns is split into parts by the
hashes' upper bits.  Each part is written by one task as plain array files,
sorted by hash.  Readers map the files, so the pages that they need are shared
by all workers of a machine and never count as their own memory.

The folder must be mounted on every machine, as ``spark.checkpoint.dir`` on a
shared file system is.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import xxhash

#: Distinct words whose hashes a worker remembers before it starts afresh.
REMEMBERED = 500_000


def mounted(folder: str) -> str:
    """The plain path of a shared folder; an error if it is not a mounted one."""
    path = folder.removeprefix("file:")
    if "://" in path:
        raise ValueError(f"{folder} is not mounted as a folder, so its arrays cannot be mapped")
    return "/" + path.lstrip("/")


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each hash; parts are ranges, so sorted hashes have sorted parts."""
    return ((hashes >> np.uint64(33)) * np.uint64(parts)) >> np.uint64(31)


def by_part(hashes: np.ndarray, parts: int):
    """The parts that sorted hashes fall into, each with its range of places."""
    ends = np.searchsorted(part_of(hashes, parts), np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(ends)):
        yield int(part), slice(int(ends[part]), int(ends[part + 1]))


def sum_by_hash(hashes: np.ndarray, columns: list[np.ndarray]
                ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct sorted hashes, the sums of their columns, and a place where each hash stands."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    sums = [np.add.reduceat(c[order], starts, dtype=np.int64) if len(starts) else c.astype(np.int64)
            for c in columns]
    return hashes[starts], sums, order[starts]


def write_part(folder: str, part: int, hashes: np.ndarray, columns: dict[str, np.ndarray]) -> None:
    """Write one part; a repeated task replaces each file whole, with the same content."""
    folder = mounted(folder)
    os.makedirs(folder, exist_ok=True)
    for name, column in {"hashes": hashes, **columns}.items():
        if name != "hashes":
            column = column.astype(np.min_scalar_type(int(column.max(initial=0))))
        passing = f"{folder}/{part}.{name}.{uuid.uuid4().hex}"
        with open(passing, "wb") as file:
            np.save(file, column)
        os.replace(passing, f"{folder}/{part}.{name}.npy")


class HashArrays:
    """Looks up hashes in the mapped arrays of a folder."""

    def __init__(self, folder: str, parts: int, columns: tuple[str, ...] = ()):
        self.folder, self.parts, self.columns = mounted(folder), parts, columns
        self.open: dict[int, list[np.ndarray] | None] = {}

    def _part(self, part: int) -> list[np.ndarray] | None:
        if part not in self.open:
            paths = [f"{self.folder}/{part}.{c}.npy" for c in ("hashes", *self.columns)]
            self.open[part] = ([np.load(p, mmap_mode="r") for p in paths]
                               if os.path.exists(paths[0]) else None)
        return self.open[part]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """For sorted hashes: which are there, and their columns (0 for the others)."""
        there = np.zeros(len(hashes), bool)
        values = [np.zeros(len(hashes), np.int64) for _ in self.columns]
        for part, places in by_part(hashes, self.parts):
            stored = self._part(part)
            if stored is None or not len(stored[0]):
                continue
            at = np.minimum(np.searchsorted(stored[0], hashes[places]), len(stored[0]) - 1)
            same = stored[0][at] == hashes[places]
            there[places] = same
            for value, column in zip(values, stored[1:]):
                value[places] = np.where(same, column[at], 0)
        return there, values


class WordHashes(dict):
    """The 64-bit hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found

    def of(self, texts: list[list[bytes]]) -> np.ndarray:
        """Hashes of all words of all texts, in order."""
        if len(self) > REMEMBERED:
            self.clear()
        return np.concatenate([np.empty(0, np.uint64), *(
            np.fromiter(map(self.__getitem__, words), np.uint64, len(words)) for words in texts)])

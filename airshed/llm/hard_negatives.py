"""Hard negatives for training embeddings: near misses of another label.

For each anchor its best rows of the same label are its positives.  A hard
negative of an anchor and a positive has another label and a score in a window
below the positive's score: close enough to teach something, not so close that
it is likely to be mislabelled.

All rows are stored once in blocks along a Hilbert curve through the vector
space, so the rows of a block lie near each other.  Each block carries a zone
map, the least and greatest value of every dimension.  Interval arithmetic on it
bounds the scores that an anchor can have in the block, and only blocks whose
bounds meet one of the anchor's windows are read for it.  The search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import job_folder

#: Rows of a block, and anchors that are compared with a block together.
BLOCK_ROWS = 1024
PANEL_ANCHORS = 1024
#: Zone maps that are compared with a panel of anchors at once.
SHEET_BLOCKS = 4096
#: Steps that a dimension has along the curve, as a power of two.
CURVE_BITS = 2

_BLOCK = "block long, ids binary, labels binary, vectors binary, least binary, most binary"
_WINDOW = "struct<anchor: int, number: int, low: double, high: double>"
_FOUND = "panel long, anchor int, number int, anchor_id long, id long, score long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of points along a Hilbert curve; one row of cell numbers below 2 ** bits per point.

    Returns fixed-length byte strings that sort in curve order.
    """
    cells = cells.astype(np.uint16).T.copy()
    for bit in range(bits - 1, 0, -1):
        side, below = np.uint16(1 << bit), np.uint16((1 << bit) - 1)
        for axis in cells:  # turn the lower bits into the frame of the cell that this bit selects
            upper = axis & side != 0
            swap = np.where(upper, 0, (cells[0] ^ axis) & below)
            cells[0] ^= np.where(upper, below, swap)
            axis ^= swap
    cells = np.bitwise_xor.accumulate(cells, axis=0)
    flips = np.zeros(cells.shape[1], np.uint16)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(cells[-1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint16)
    cells ^= flips
    planes = [cells >> bit & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(bool), axis=1)


def _matrix(packed: bytes, rows: int) -> np.ndarray:
    """Vectors stored as 16-bit integers, or as doubles where a value needs more."""
    wide = packed[:1] == b"d"
    return np.frombuffer(packed, "<f8" if wide else "<i2", offset=1).reshape(rows, -1).astype(np.float64)


def _packed(vectors: np.ndarray) -> bytes:
    small = np.abs(vectors).max(initial=0) < 1 << 15
    return b"i" + vectors.astype("<i2").tobytes() if small else b"d" + vectors.astype("<f8").tobytes()


def write_blocks(rows: DataFrame, path: str, key: str, label: str, vector: str, scale: float) -> None:
    """Store all usable rows in blocks along the curve, each with its zone map.

    A component ``x`` becomes floor(scale * x).  Rows without a label, without a
    vector or with a component that is null or not finite are left out; shorter
    vectors count as filled up with zeros.  Labels must be whole numbers.
    """
    x = F.col(vector).cast("array<double>")
    usable = rows.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), x.alias("vector"))
    n, squares, width = usable.agg(
        F.sum(F.size("vector")), F.sum(F.aggregate("vector", F.lit(0.0), lambda t, v: t + v * v)),
        F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    reach = 2 * max((squares or 0) / max(n or 0, 1), 1e-300) ** 0.5  # most components lie within twice their usual size

    def vectors(batch: pa.RecordBatch) -> np.ndarray:
        lists = batch.column(batch.schema.names.index("vector"))
        sizes = lists.value_lengths().to_numpy()
        full = np.zeros((len(lists), width))
        full[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
        return full

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip((vectors(batch) / reach + 1) / 2 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
            keys = hilbert_keys(cells, CURVE_BITS)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([k.tobytes() for k in keys], pa.binary())], names=[*batch.schema.names, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                some = batch.slice(at, BLOCK_ROWS)
                ids = some.column(0).to_numpy()
                order = np.argsort(ids)  # equal scores then come in order of their ids
                found = np.floor(vectors(some)[order] * scale)
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (
                    number, ids[order].tobytes(), some.column(1).to_numpy()[order].tobytes(), _packed(found),
                    found.min(0).tobytes(), found.max(0).tobytes())],
                    names=["block", "ids", "labels", "vectors", "least", "most"])
                number += 1

    # Copies of a vector share a place on the curve; their ids keep them apart.
    curve = usable.mapInArrow(place, "id long, label long, vector array<double>, place binary").repartitionByRange(
        "place", "id").sortWithinPartitions("place", "id").drop("place")
    curve.mapInArrow(pack, _BLOCK).write.parquet(path)


def _scores(anchors: np.ndarray, windows: dict, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray,
            own: tuple[np.ndarray, np.ndarray], same: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of a block in each window: places of windows and of rows, and scores."""
    own_ids, own_labels = own
    at = windows["anchor"]
    scores = (anchors @ vectors.T)[at]
    fits = (own_labels[at][:, None] == labels) == same
    fits &= (own_ids[at][:, None] != ids) & (scores >= windows["low"][:, None]) & (scores <= windows["high"][:, None])
    scores[~fits] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    top = np.take_along_axis(scores, best, 1)
    window, column = np.nonzero(top > -np.inf)
    return window, best[window, column], top[window, column]


def choose_anchors(blocks: DataFrame, is_anchor: int, k: int) -> DataFrame:
    """Panels of neighbouring anchors (ids divisible by ``is_anchor``), each with a window for its positives.

    The window starts at the ``k``-th best score of the same label in the anchor's
    own block: rows below it cannot be among the best ``k``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, held = TaskContext.get().partitionId() << 32, [], 0

        def panel() -> pa.RecordBatch:
            ids, labels, vectors, low = (np.concatenate(x) for x in zip(*waiting))
            windows = [{"anchor": i, "number": 0, "low": x, "high": np.inf} for i, x in enumerate(low.tolist())]
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), *(pa.array([x]) for x in (ids.tobytes(), labels.tobytes(), _packed(vectors))),
                 pa.array([windows])], names=["panel", "own_ids", "own_labels", "anchors", "windows"]).cast(layout)

        layout = pa.schema([("panel", pa.int64()), *((n, pa.binary()) for n in ("own_ids", "own_labels", "anchors")),
                            ("windows", pa.list_(pa.struct([("anchor", pa.int32()), ("number", pa.int32()),
                                                            ("low", pa.float64()), ("high", pa.float64())])))])
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8")
                own = ids % is_anchor == 0
                if not own.any():
                    continue
                vectors = _matrix(row["vectors"], len(ids))
                everything = {"anchor": np.arange(own.sum()), "low": np.full(own.sum(), -np.inf),
                              "high": np.full(own.sum(), np.inf)}
                window, _, scores = _scores(vectors[own], everything, vectors, labels, ids,
                                            (ids[own], labels[own]), True, k)
                low = np.full(own.sum(), -np.inf)
                full = np.bincount(window, minlength=len(low)) == k
                low[full] = scores.reshape(-1)[np.searchsorted(window, np.flatnonzero(full), "right") - 1]
                waiting.append((ids[own], labels[own], vectors[own], low))
                held += int(own.sum())
                if held >= PANEL_ANCHORS:
                    yield panel()
                    number, waiting, held = number + 1, [], 0
        if waiting:
            yield panel()

    return blocks.select("ids", "labels", "vectors").mapInArrow(
        run, f"panel long, own_ids binary, own_labels binary, anchors binary, windows array<{_WINDOW}>")


def _window_arrays(windows: list[dict]) -> dict[str, np.ndarray]:
    return {name: np.array([w[name] for w in windows]) for name in ("anchor", "number", "low", "high")}


def blocks_to_read(panels: DataFrame, blocks: DataFrame) -> DataFrame:
    """The blocks that each panel must read: (panel, block).

    A block is read if its zone map lets some anchor have a score within one of
    its windows.
    """
    sheets = -(-blocks.count() // SHEET_BLOCKS) or 1
    zones = (blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(sheets)).cast("int").alias("sheet"))
             .agg(F.collect_list(F.struct("block", "least", "most")).alias("zones")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                anchors = _matrix(row["anchors"], len(row["own_ids"]) // 8)
                windows = _window_arrays(row["windows"])
                least, most = (np.frombuffer(b"".join(z[n] for z in row["zones"]), "<f8").reshape(
                    len(row["zones"]), -1).T for n in ("least", "most"))
                up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
                highest, lowest = up @ most + down @ least, up @ least + down @ most
                meets = np.zeros(len(row["zones"]), bool)
                for at in range(0, len(windows["anchor"]), 256):  # few windows at a time, to bound the memory
                    some = {n: x[at:at + 256] for n, x in windows.items()}
                    meets |= ((highest[some["anchor"]] >= some["low"][:, None])
                              & (lowest[some["anchor"]] <= some["high"][:, None])
                              & (some["low"] <= some["high"])[:, None]).any(0)
                wanted = [z["block"] for z, m in zip(row["zones"], meets) if m]
                yield pa.RecordBatch.from_arrays([pa.array([row["panel"]] * len(wanted), pa.int64()),
                                                  pa.array(wanted, pa.int64())], names=["panel", "block"])

    spread = panels.withColumn("sheet", F.explode(F.sequence(F.lit(0), F.lit(sheets - 1))))
    return spread.join(zones, "sheet").select("panel", "own_ids", "anchors", "windows", "zones").mapInArrow(
        run, "panel long, block long")


def best_in_windows(panels: DataFrame, blocks: DataFrame, same: bool, k: int) -> DataFrame:
    """For each window of each anchor its ``k`` best rows of the same or of another label, ranked.

    Higher scores come first, then smaller ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                own = np.frombuffer(row["own_ids"], "<i8"), np.frombuffer(row["own_labels"], "<i8")
                ids, labels = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8")
                anchors, vectors = _matrix(row["anchors"], len(own[0])), _matrix(row["vectors"], len(ids))
                windows = _window_arrays(row["windows"])
                for at in range(0, len(windows["anchor"]), 1024):
                    some = {n: x[at:at + 1024] for n, x in windows.items()}
                    window, place, scores = _scores(anchors, some, vectors, labels, ids, own, same, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(window), row["panel"])), pa.array(some["anchor"][window].astype(np.int32)),
                         pa.array(some["number"][window].astype(np.int32)),
                         pa.array(own[0][some["anchor"][window]]), pa.array(ids[place]),
                         pa.array(scores.astype(np.int64))],
                        names=["panel", "anchor", "number", "anchor_id", "id", "score"])

    found = (blocks_to_read(panels, blocks).join(panels, "panel")
             .join(blocks.select("block", "ids", "labels", "vectors"), "block").mapInArrow(run, _FOUND))
    order = Window.partitionBy("panel", "anchor", "number").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                        anchor_every: int = 100, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: float = 256.0) -> DataFrame:
    """Hard negatives of every anchor and positive, best first.

    Anchors are the rows whose id is divisible by ``anchor_every``.  A negative
    scores between ``low_percent`` and ``high_percent`` of the positive's score;
    positives that score below zero have none.  Scores are inner products of whole
    numbers, exact below 2 ** 53.  See ``write_blocks`` for rows that take no part;
    other columns are ignored, and an empty table gives an empty result.  Ids must
    be unique whole numbers.
    """
    spark = rows.sparkSession
    folder = job_folder(spark, "hard_negatives")
    write_blocks(rows, f"{folder}/blocks", key, label, vector, scale)
    blocks = spark.read.parquet(f"{folder}/blocks")
    choose_anchors(blocks, anchor_every, positives).write.parquet(f"{folder}/anchors")
    panels = spark.read.parquet(f"{folder}/anchors")
    best_in_windows(panels, blocks, True, positives).write.parquet(f"{folder}/positives")
    found = spark.read.parquet(f"{folder}/positives").select(
        "panel", "anchor", F.col("rank").alias("number"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"))
    below = F.struct("anchor", "number", F.ceil(F.col("positive_score") * low_percent / 100).cast("double").alias("low"),
                     F.floor(F.col("positive_score") * high_percent / 100).cast("double").alias("high"))
    windows = found.groupBy("panel").agg(F.collect_list(below).alias("windows"))  # a few for each anchor of a panel
    near = best_in_windows(panels.drop("windows").join(windows, "panel"), blocks, False, negatives)
    return near.join(found, ["panel", "anchor", "number"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))

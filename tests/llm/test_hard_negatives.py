"""Mined negatives against comparing every anchor with every row."""

import math

import numpy as np
import pytest

from airshed.llm import hard_negatives as hn

LAYOUT = "vec_id long, embedding array<float>, label int, panel string, rank int"


def brute_force(rows, every, positives=5, negatives=10):
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, vector, label, *_ in rows
             if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    found = set()
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in whole.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return found


def clustered(n, seed, dims=6):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(8, dims))
    of = draw.integers(0, 8, n)
    vectors = (centres[of] + draw.normal(size=(n, dims)) * 0.1).astype(np.float32)
    return [(i, v.tolist(), int(c) % 4, "mine", 0) for i, (v, c) in enumerate(zip(vectors, of))]


@pytest.fixture
def small_blocks(monkeypatch):
    for name, size in (("BLOCK_ROWS", 16), ("PANEL_ANCHORS", 8), ("SHEET_BLOCKS", 4)):
        monkeypatch.setattr(hn, name, size)


def test_negatives_are_those_of_brute_force(spark, small_blocks):
    rows = clustered(500, 1)
    rows += [(1000 + i, rows[20][1], i % 3, "copy", 0) for i in range(60)]  # ties of one vector
    rows += [(2000, None, 1, "", 0), (2010, [1.0, None], 1, "", 0), (2020, [math.nan] * 6, 1, "", 0),
             (2030, [math.inf] * 6, 1, "", 0), (2040, [1.0] * 6, None, "", 0), (2050, [0.5], 2, "", 0),
             (2060, [], 2, "", 0), (2070, [9000.0] * 6, 3, "", 0), (-10, [0.1, -0.2], 1, "", 0)]
    found = hn.mine_hard_negatives(spark.createDataFrame(rows, LAYOUT).repartition(3), anchor_every=10).collect()
    assert len(found) > 1000 and len(set(found)) == len(found)
    assert {tuple(r) for r in found} == brute_force(rows, 10)


def test_no_rows_and_no_anchors(spark):
    rows = spark.createDataFrame([(1, [1.0], 1, "", 0), (3, [1.0], 2, "", 0)], LAYOUT)
    assert hn.mine_hard_negatives(rows).count() == 0
    assert hn.mine_hard_negatives(rows.limit(0)).count() == 0


def test_zone_maps_spare_far_blocks(spark, small_blocks, tmp_path):
    rows = spark.createDataFrame(clustered(800, 2, dims=3), LAYOUT)
    hn.write_blocks(rows, str(tmp_path / "blocks"), "vec_id", "label", "embedding", 256.0)
    blocks = spark.read.parquet(str(tmp_path / "blocks"))
    panels = hn.choose_anchors(blocks, 10, 5)
    assert 0 < hn.blocks_to_read(panels, blocks).count() < 0.7 * panels.count() * blocks.count()


@pytest.mark.parametrize("dims,bits", [(1, 3), (2, 1), (2, 4), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_touch(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
    keys = [k.tobytes() for k in hn.hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()

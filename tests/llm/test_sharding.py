import numpy as np

from airshed.llm.sharding import assign_shards, jump_hash, number_slots


def plain_jump(key, shards):
    at, after = -1, 0
    while after < shards:
        at = after
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        after = int((at + 1) * (float(1 << 31) / ((key >> 33) + 1)))
    return at


def test_jump_hash_matches_its_definition_and_moves_only_into_new_shards():
    keys = np.random.default_rng(0).integers(0, (1 << 64) - 1, 20_000, dtype=np.uint64)
    shards = jump_hash(keys, 40)
    assert shards[:500].tolist() == [plain_jump(int(k), 40) for k in keys[:500]]
    grown = jump_hash(keys, 41)
    moved = grown != shards
    assert (grown[moved] == 40).all() and 0.018 < moved.mean() < 0.031
    assert np.bincount(shards, minlength=40).min() > 400
    assert (jump_hash(keys, 1) == 0).all()


def test_slots_have_no_gaps(spark, tmp_path):
    made = [(i % 900 if i % 50 else None, str(i), i) for i in range(3000)]
    made += [(5, "same", 1)] * 2000  # one key with very many rows
    docs = spark.createDataFrame(made, "doc_id long, key_hash string, place int").repartition(7)
    assign_shards(docs, "doc_id", 8).write.parquet(str(tmp_path / "shards"))
    rows = number_slots(spark.read.parquet(str(tmp_path / "shards"))).collect()
    assert len(rows) == len(made)
    shard_of = {}
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    for r in rows:
        assert shard_of.setdefault(r.doc_id, r.shard) == r.shard
    assert assign_shards(docs.limit(0), "doc_id", 8).count() == 0

import numpy as np
import xxhash

from airshed.llm.simhash import drop_near_duplicates, fingerprint, group_fingerprints


def plain_fingerprint(text):
    words = [w for w in text.encode().lower().split()]
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_matches_plain_counting():
    for text in ["", " \t", "one", "one two", "A b C d", "x y z " * 50, "é ü a b c", "a\vb\fc d"]:
        assert fingerprint(text.encode()) == plain_fingerprint(text), text


def test_groups_match_comparing_all_pairs(spark):
    draw = np.random.default_rng(5)
    prints = [0, 0, (1 << 64) - 1]
    for centre in draw.integers(0, 1 << 62, 40).tolist():
        at = centre
        for _ in range(int(draw.integers(1, 40))):  # chains of small steps, some just too long
            prints.append(at)
            for bit in draw.choice(64, int(draw.integers(1, 5)), replace=False).tolist():
                at ^= 1 << bit
    label = list(range(len(prints)))
    for _ in prints:
        before = label[:]
        for i, a in enumerate(prints):
            label[i] = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
        if before == label:
            break
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    got = {r.fingerprint: r.component_id for r in group_fingerprints(spark, table).collect()}
    assert [got[p] for p in signed] == label


def test_one_document_of_each_group_stays(spark):
    words = [f"word{i}" for i in range(400)]
    near = words[:200] + ["changed"] + words[201:]
    made = [(4, " ".join(words), "a"), (2, " ".join(near), "b"), (9, "another text altogether here", "c"),
            (7, None, "d"), (8, "", None), (2, " ".join(near), "b"), (None, "another text altogether here", "e")]
    docs = spark.createDataFrame(made, "doc_id long, text string, fingerprint string")
    kept = drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 7, 9]
    assert drop_near_duplicates(spark, docs.limit(0)).count() == 0

"""Conversation repairs against trying all edits; all conversations are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from airshed.llm import conversation_repair as cr

LAYOUT = "conv_id long, turn long, role string, text string, place string, cost int"


def cheapest(turns):
    """Least (cost, edits) over all edits, from the end backwards; turns are (initial, fault)."""
    @cache
    def rest(i, last):
        if i == len(turns):
            return {"": (0, ""), "a": (0, ""), "u": (5, "I"), "s": (10, "II")}[last]
        initial, fault = turns[i]
        ways = []
        for inserted in range(3):
            role = last
            for _ in range(inserted):
                role = "a" if role == "u" else "u"
            ways.append((2, "D", inserted, role))
            if fault in (0, cr.CUT):
                more = 5 * (fault == cr.CUT)
                if initial in {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}[role]:
                    ways.append((more, "K", inserted, initial))
                ways.append((1 + more, "R", inserted, "a" if role == "u" else "u"))
        return min((5 * n + cost + rest(i + 1, role)[0], "I" * n + letter + rest(i + 1, role)[1])
                   for cost, letter, n, role in ways)

    for i in range(len(turns), 0, -50):  # fills the cache, so that the recursion stays shallow
        rest(i, "u"), rest(i, "")
    return rest(0, "")


def expected(rows):
    """What a repair says of one conversation's rows (turn, role, text), in order."""
    seen, turns, out = set(), [], []
    for _, role, text in rows:
        bare = (text or "").rstrip(cr.SPACE)
        fault = cr.BLANK if not bare else cr.DUPLICATE if (role, text) in seen else 0 if bare[-1] in ".!?" else cr.CUT
        turns.append(((role or "")[:1], fault))
        seen.add((role, text))
    cost, edits = cheapest(tuple(turns))
    waiting, last = iter(rows), ""
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(waiting)[1:]
        if letter != "D":
            role = role if letter == "K" else "assistant" if last[:1] == "u" else "user"
            out.append(f"{role}:{text or ''}")
            last = role
    numbers = {t for t, _, _ in rows if t is not None}
    faults, pairs = [f for _, f in turns], [a[0] + b[0] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in (1, 2, 3)),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())


def invented(draw, n):
    rows, turn = [], 0
    for i in range(n):
        turn += draw.choice([0, 1, 1, 1, 2]) if i else 0
        role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
        rows.append((turn, role, draw.choice(["", " \n", "Yes.", f"Point {i}.", f"Point {i}! ", f"Point {i}", f"Is it {i}?"])))
    return rows


def unambiguous(rows):
    """Rows that share a turn number must be copies, else their order is not defined."""
    kept = {}
    return [(t, *kept.setdefault(t, (r, x))) for t, r, x in rows]


@pytest.mark.parametrize("bits", [9, 1])
def test_repairs_are_those_of_trying_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(cr, "BLOCK_BITS", bits)
    draw = random.Random(bits)
    talks = {i: unambiguous(invented(draw, draw.randint(1, 9))) for i in range(60)}
    talks |= {100: unambiguous(invented(draw, 70)), None: [(None, "user", "Hi."), (1, "assistant", "Hello."), (9, None, None)],
              101: [(None, None, None)], 102: [(3, "user", "Same?")] * 5}
    rows = [(i, *row, "clash", 1) for i, talk in talks.items() for row in talk]
    draw.shuffle(rows)
    found = {r.conv_id: tuple(r[1:]) for r in cr.repair_conversations(spark.createDataFrame(rows, LAYOUT).repartition(3)).collect()}
    assert found.keys() == talks.keys()
    for i, talk in talks.items():
        assert found[i] == expected(talk), talk


def test_long_conversations_are_searched_in_reasonable_time():
    draw = random.Random(5)
    turns = tuple((draw.choice("uuaaas"), draw.choice([0, 0, 0, 0, 1, 3])) for _ in range(500))
    assert cr.cheapest_edits(list(turns)) == cheapest(turns)


def test_repaired_turns_alternate_and_keep_their_texts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cr, "BLOCK_BITS", 2)
    draw = random.Random(8)
    rows = [(i, t, r, x, "", 0) for i in range(20) for t, r, x in unambiguous(invented(draw, 12))]
    stored = cr.store_turns(spark.createDataFrame(rows, LAYOUT), str(tmp_path / "turns"))
    repairs = cr.find_repairs(stored)
    apart, together = (sorted(tuple(r) for r in cr.repaired_turns(stored, repairs, whole).collect()) for whole in (False, True))
    assert apart == together
    for i in range(20):
        roles = "".join(r[3][0] for r in apart if r[0] == i)
        assert roles.removeprefix("s").replace("ua", "") == "" and roles != "s"


def test_no_turns(spark):
    assert cr.repair_conversations(spark.createDataFrame([], LAYOUT)).count() == 0

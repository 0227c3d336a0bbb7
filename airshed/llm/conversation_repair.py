"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is empty or runs ``user, assistant`` over and over, perhaps
after one ``system`` turn.  Turns are kept, deleted, given the other role or
inserted without text until that holds.  Iterative-deepening A* finds the edits:
a depth-first search in the alphabetical order of the edits under a cost bound
that rises until a path is accepted.  The first accepted path is the answer.
What a failed state is now known to cost is remembered, for all later bounds.

Turns are stored in order and searched in blocks of a bounded size.  Most
conversations lie within a block.  One that crosses a border is searched piece
by piece, from each role that may stand before a piece to each that may end it,
and the pieces are joined afterwards; so no conversation is too long for a task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.session import job_folder

#: Turns of a block, as a power of two.
BLOCK_BITS = 9
#: What edits cost: delete, insert, another role, and keeping a truncated turn.
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Faults of a turn; a turn with one of the first two must go.
BLANK, DUPLICATE, CUT = 1, 2, 3
SPACE = " \t\n\x0b\f\r"
#: Initials of the roles that may follow each initial; "" stands before the first turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
LEGAL_PAIRS = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}

_COUNTS = ("blank", "duplicate", "truncated", "illegal")
_LONG, _TEXT = pa.int64(), pa.string()
_PIECE = [("place", _LONG), ("whole", pa.bool_()), *((c, _LONG) for c in _COUNTS), ("initials", pa.list_(_TEXT)),
          *((c, _LONG) for c in ("numbers", "lowest", "highest")),
          ("paths", pa.list_(pa.struct([("entry", _TEXT), ("exit", _TEXT), ("cost", _LONG), ("edits", _TEXT)])))]
_PIECE_COLUMNS = ("place long, whole boolean, blank long, duplicate long, truncated long, illegal long, "
                  "initials array<string>, numbers long, lowest long, highest long, "
                  "paths array<struct<entry: string, exit: string, cost: long, edits: string>>")
_REPAIR = [("gaps", _LONG), *((c, _LONG) for c in _COUNTS), ("cost", _LONG),
           ("pieces", pa.list_(pa.struct([("place", _LONG), ("entry", _TEXT), ("edits", _TEXT)])))]
_REPAIR_COLUMNS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                   "pieces array<struct<place: long, entry: string, edits: string>>")


def cheapest_edits(turns: list[tuple[str, int]], entry: str = "", exit: str | None = None) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits (Delete, Insert, Keep, Rerole); the alphabetically first of equals.

    ``turns`` are role initials with their faults.  Without ``exit`` the turns
    are a conversation's last and must end it soundly; else they are a piece that
    ends with a turn, after which ``exit`` is the last role.  None if it cannot be.
    """
    n, end = len(turns), exit is None
    if exit == "" and entry or exit == "s" and entry != "s" and (
            entry or not any(i == "s" and fault not in (BLANK, DUPLICATE) for i, fault in turns)):
        return None
    least = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + (DELETE if turns[i][1] else turns[i][0] not in ("s", "u", "a"))
    known: dict[tuple[int, str], float] = {}

    def edits(i: int, last: str) -> list[tuple[str, int, int, str]]:
        """Edits in alphabetical order: initial, cost, next turn, last role."""
        wanted = FOLLOWS[last][-1]
        insert = ("I", INSERT, i, wanted)
        if i == n:
            return [insert] if end else []
        initial, fault = turns[i]
        found = [("D", DELETE, i + 1, last), insert]
        if fault not in (BLANK, DUPLICATE):
            more = TRUNCATED * (fault == CUT)
            if initial and initial in FOLLOWS[last]:
                found.append(("K", more, i + 1, initial))
            found.append(("R", REROLE + more, i + 1, wanted))
        return found

    def bound_of(i: int, last: str) -> float:
        return known.get((i, last), least[i])

    while True:
        bound = bound_of(0, entry)
        # Each frame: turn, last role, cost so far, edits still to try, least cost from here as found.
        path, frames = [], [(0, entry, 0, iter(edits(0, entry)), [math.inf])]
        while frames:
            i, last, spent, waiting, best = frames[-1]
            if i == n and (last in ("", "a") if end else last == exit):
                return spent, "".join(path)
            for letter, cost, then, role in waiting:
                onward = cost + bound_of(then, role)
                if spent + onward <= bound:
                    path.append(letter)
                    frames.append((then, role, spent + cost, iter(edits(then, role)), [math.inf]))
                    break
                best[0] = min(best[0], onward)
            else:
                known[i, last] = max(best[0], bound_of(i, last))
                frames.pop()
                if frames:
                    path.pop()
                    before = frames[-1]
                    before[4][0] = min(before[4][0], spent - before[2] + known[i, last])
        if bound_of(0, entry) == math.inf:
            return None


def store_turns(turns: DataFrame, path: str) -> DataFrame:
    """Write the turns in order to a new folder; ``place`` numbers them.

    Turns of a conversation are ordered by ``turn``, nulls first; those that share
    a number by role and the hash of their text, so that copies are neighbours.
    Null roles and texts are empty; other columns are left out.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    keys = ["conv_id", "turn", "role", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def _runs(table: pa.Table) -> Iterator[list[dict]]:
    rows = sorted(table.to_pylist(), key=lambda r: r["place"])
    return (list(run) for _, run in groupby(rows, key=lambda r: r["conv_id"]))


def _piece(run: list[dict], firsts: set[int], whole: bool) -> dict:
    """Faults, turn numbers and cheapest edits of a conversation's turns in one block."""
    turns = [(r["initial"], r["fault"] if r["fault"] == BLANK or r["place"] in firsts else DUPLICATE) for r in run]
    faults, initials = [f for _, f in turns], [i for i, _ in turns]
    numbers = [r["turn"] for r in run if r["turn"] is not None]
    ways = [("", None)] if whole else [(a, b) for a in FOLLOWS for b in FOLLOWS]
    paths = [{"entry": a, "exit": b or "", "cost": found[0], "edits": found[1]}
             for a, b in ways if (found := cheapest_edits(turns, a, b))]
    return {"conv_id": run[0]["conv_id"], "place": run[0]["place"], "whole": whole, "paths": paths,
            "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(CUT),
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
            "initials": [initials[0], initials[-1]], "numbers": len(set(numbers)),
            "lowest": min(numbers, default=None), "highest": max(numbers, default=None)}


def _joined(pieces: list[dict]) -> dict:
    """One conversation from its pieces."""
    pieces.sort(key=lambda p: p["place"])
    # The cheapest, then alphabetically first way to each last role.  No piece's
    # edits are the beginning of another way's through the same piece, since both
    # end with its last turn; so comparing the edits so far decides for good.
    ways = {"": (0, "", [])}
    for piece in pieces:
        onward: dict[str, tuple] = {}
        for path in piece["paths"]:
            if path["entry"] in ways:
                cost, edits, taken = ways[path["entry"]]
                way = (cost + path["cost"], edits + path["edits"],
                       [*taken, {"place": piece["place"], "entry": path["entry"], "edits": path["edits"]}])
                if path["exit"] not in onward or way[:2] < onward[path["exit"]][:2]:
                    onward[path["exit"]] = way
        ways = onward
    ends = []
    for last, (cost, edits, taken) in ways.items():
        more = cheapest_edits([], last)
        ends.append((cost + more[0], edits + more[1], [*taken[:-1], taken[-1] | {"edits": taken[-1]["edits"] + more[1]}]))
    cost, _, taken = min(ends, key=lambda e: e[:2])
    numbered = [p for p in pieces if p["numbers"]]
    total = {c: sum(p[c] for p in pieces) for c in _COUNTS}
    total["illegal"] += sum(a["initials"][1] + b["initials"][0] not in LEGAL_PAIRS for a, b in zip(pieces, pieces[1:]))
    shared = sum(a["highest"] == b["lowest"] for a, b in zip(numbered, numbered[1:]))
    gaps = numbered and (numbered[-1]["highest"] - numbered[0]["lowest"] + 1
                         - sum(p["numbers"] for p in numbered) + shared)
    return {"conv_id": pieces[0]["conv_id"], "gaps": gaps or 0, **total, "cost": cost, "pieces": taken}


def find_repairs(stored: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of stored turns.

    Returns ``conv_id``; ``gaps`` in the turn numbers; how many turns are
    ``blank``, ``duplicate`` (role and text came before) or ``truncated`` (no
    sentence end), each counted for its first fault; ``illegal`` neighbours;
    ``cost``; and the edits of each piece with the role before it.  Rows without
    a conversation id form one conversation.
    """
    text = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = F.when(text == "", BLANK).when(F.right(text, F.lit(1)).isin(*".!?"), 0).otherwise(CUT)
    block = F.shiftright("place", BLOCK_BITS).alias("block")
    marked = stored.select(block, "place", "conv_id", F.col("turn").cast("long").alias("turn"),
                           F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    firsts = stored.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select(block, "place")
    pieces_schema, repairs_schema = (T.StructType([stored.schema["conv_id"], *T.StructType.fromDDL(c).fields])
                                     for c in (_PIECE_COLUMNS, _REPAIR_COLUMNS))

    def search(turns: pa.Table, first: pa.Table) -> pa.Table:
        known, runs = set(first.column("place").to_pylist()), list(_runs(turns))
        found = [_piece(run, known, 0 < i < len(runs) - 1) for i, run in enumerate(runs)]
        return pa.Table.from_pylist(found, pa.schema([turns.schema.field("conv_id"), *_PIECE]))

    def join(pieces: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([_joined(pieces.to_pylist())], pa.schema([pieces.schema.field("conv_id"), *_REPAIR]))

    path = job_folder(stored.sparkSession, "conversation_pieces")
    marked.groupBy("block").cogroup(firsts.groupBy("block")).applyInArrow(search, pieces_schema).write.parquet(path)
    pieces = stored.sparkSession.read.parquet(path)
    way = F.col("paths")[0]
    whole = pieces.where("whole").select(
        "conv_id", F.coalesce(F.col("highest") - F.col("lowest") + 1 - F.col("numbers"), F.lit(0)).alias("gaps"),
        *_COUNTS, way.cost.alias("cost"),
        F.array(F.struct("place", way.entry.alias("entry"), way.edits.alias("edits"))).alias("pieces"))
    return whole.unionByName(pieces.where("not whole").groupBy("conv_id").applyInArrow(join, repairs_schema))


def repaired_turns(stored: DataFrame, repairs: DataFrame, together: bool = False) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place``, ``step``, ``role`` and ``text``.

    Turns are in order by place and step.  Each task takes pieces of
    conversations; with ``together`` it takes whole ones, streamed in order.
    """
    edits = repairs.select("conv_id", F.explode("pieces").alias("p")).select(
        "conv_id", "p.place", F.lit(0).alias("step"), F.col("p.entry").alias("role"), F.col("p.edits").alias("text"))
    rows = edits.unionByName(stored.select("conv_id", "place", F.lit(1).alias("step"), "role", "text"))
    piece = [] if together else [F.shiftright("place", BLOCK_BITS)]
    ordered = rows.repartition("conv_id", *piece).sortWithinPartitions("conv_id", "place", "step")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, last, conversation, place, step = "", 0, "", None, 0, 0

        def inserted() -> Iterator[tuple]:
            nonlocal at, last, step
            while edits[at:at + 1] == "I":
                at, last, step = at + 1, FOLLOWS[last][-1], step + 1
                yield conversation, place, step, ROLES[last], ""

        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[2] == 0:
                    found += inserted()  # what the piece before ends with
                    edits, at, last, step = row[4], 0, row[3], 0
                    conversation, place = row[:2]
                    continue
                place, step = row[1], 0
                found += inserted()
                letter, at = edits[at], at + 1
                if letter != "D":
                    role = row[3] if letter == "K" else ROLES[FOLLOWS[last][-1]]
                    last, step = role[0], step + 1
                    found.append((conversation, place, step, role, row[4]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, batch.schema.types)], names=batch.schema.names)
            layout = batch.schema
        if rest := list(inserted()):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rest), layout.types)], names=layout.names)

    return ordered.mapInArrow(run, ordered.schema)


def transcript_digests(stored: DataFrame, repairs: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines; (conv_id, repaired_sha256).

    A digest needs its text in order, so each conversation streams through one
    task, a turn at a time.  Conversations without turns are left out.
    """
    rows = repaired_turns(stored, repairs, together=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, current = None, None
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for conversation, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 3, 4))):
                if digest is None or conversation != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    digest, current = hashlib.sha256(), conversation
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield rows_of(done, kind)
        if digest:
            yield rows_of([(current, digest.hexdigest())], kind)

    def rows_of(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                          names=["conv_id", "repaired_sha256"])

    return rows.mapInArrow(run, T.StructType([stored.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())]))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of each conversation of ``turns`` (conv_id, turn, role, text).

    ``audit`` holds the initials of the edits in order.  An empty table gives no rows.
    """
    spark = turns.sparkSession
    stored = store_turns(turns, job_folder(spark, "conversation_turns"))
    path = job_folder(spark, "conversation_repairs")
    find_repairs(stored).write.parquet(path)
    repairs = spark.read.parquet(path)
    digests = transcript_digests(stored, repairs).withColumnRenamed("conv_id", "of")
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", "gaps", *_COUNTS, "cost", F.array_join(F.col("pieces.edits"), "").alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))

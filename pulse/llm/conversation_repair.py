"""Repair the order of speakers in conversations with the cheapest edits.

A sound conversation may begin with a system turn, and then user and assistant take turns,
the assistant last.  Turns are kept, deleted or given another speaker, and empty turns are
put in.  These edits form a lattice: a point is a number of turns read and the speaker that
the repaired conversation has come to, and each edit leads on to another point at its price.

The cheapest way through is found from both ends.  A forward and a reverse search each
settle the nearest point of their heap in turn, until no cheaper way and no other one of the
same price can be left.  Where ways cost the same, the one whose edits come first in the
alphabet is taken.

Conversations are read as a stream.  A long one passes in blocks: a search leads from the
points that the block can begin at to each that it can end at, and edits on which these ways
agree are written at once.  So memory is bounded by the block, not by the conversation.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pulse.llm.words import BLANKS

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICES = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn that breaks off costs if it isn't deleted.
TRUNCATED_PRICE = 3
ROLES = {"u": "user", "a": "assistant"}
#: Initials of the speakers that may follow each; the empty one stands for the beginning.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Speakers after which a conversation may end.
ENDS = ("", "a")
#: Turns that are searched at once.
BLOCK_TURNS = 256
#: No way is worth following that costs this much more than another to the same turn: the
#: other can make up for any difference in speakers by two insertions and a new role.
_MAX_LEAD = 12
_ROWS_AT_ONCE = 4096

Point = tuple[int, str]
#: Price and edits of a way.
Way = tuple[int, str]


@dataclass(frozen=True)
class Turn:
    initial: str
    fault: str | None
    row: dict


def edits_from(turns: list[Turn], point: Point) -> Iterator[tuple[str, int, Point]]:
    """Edits possible at a point: their letter, price and the point they lead to."""
    at, speaker = point
    following = FOLLOWERS[speaker]
    for role in ROLES:
        if role in following:
            yield INSERT, PRICES[INSERT], (at, role)
    if at == len(turns):
        return
    turn = turns[at]
    yield DELETE, PRICES[DELETE], (at + 1, speaker)
    if turn.fault in ("blank", "duplicate"):
        return
    more = TRUNCATED_PRICE if turn.fault == "truncated" else 0
    if turn.initial and turn.initial in following:
        yield KEEP, PRICES[KEEP] + more, (at + 1, turn.initial)
    for role in ROLES:
        if role in following:
            yield REROLE, PRICES[REROLE] + more, (at + 1, role)


def edits_to(turns: list[Turn], point: Point) -> Iterator[tuple[str, int, Point]]:
    """Edits that lead to a point: their letter, price and the point they start from."""
    at, speaker = point
    for before in FOLLOWERS:
        for start in ((at, before), (at - 1, before)) if at else ((at, before),):
            for letter, price, end in edits_from(turns, start):
                if end == point:
                    yield letter, price, start


def cheapest(turns: list[Turn], starts: dict[str, Way], ends: Iterable[str]) -> tuple[Way, str] | None:
    """The cheapest way past all ``turns`` to one of ``ends``, and the speaker it ends at.

    ``starts`` has what it took to get to each speaker that the turns can begin after.
    """
    ahead: list = [(price, edits, (0, speaker)) for speaker, (price, edits) in starts.items()]
    # Of equally near points the later ones come first, as only they can still improve others.
    back: list = [(0, -len(turns), "", (len(turns), speaker), speaker) for speaker in ends]
    ahead.sort()
    back.sort()
    reached: dict[Point, Way] = {}
    left: dict[Point, tuple[int, str, str]] = {}
    best: tuple[int, str, str] | None = None

    def crossing(way: Way, letter: str, price: int, rest: tuple[int, str, str]) -> None:
        nonlocal best
        found = (way[0] + price + rest[0], way[1] + letter + rest[1], rest[2])
        best = found if best is None else min(best, found)

    while ahead or back:
        # An empty heap has settled all it can, so only the other one counts.
        near, far = ahead[0][0] if ahead else 0, back[0][0] if back else 0
        if best is not None and near + far > best[0]:
            break
        if ahead and (near <= far or not back):
            price, edits, point = heappop(ahead)
            if point in reached:
                continue
            reached[point] = price, edits
            if point[0] == len(turns) and point[1] in ends:
                crossing(reached[point], "", 0, (0, "", point[1]))
            for letter, more, following in edits_from(turns, point):
                if following in left:
                    crossing(reached[point], letter, more, left[following])
                if following not in reached:
                    heappush(ahead, (price + more, edits + letter, following))
        else:
            price, _, edits, point, end = heappop(back)
            if point in left:
                continue
            left[point] = price, edits, end
            if point[0] == 0 and point[1] in starts:
                crossing(starts[point[1]], "", 0, left[point])
            for letter, more, before in edits_to(turns, point):
                if before in reached:
                    crossing(reached[before], letter, more, left[point])
                if before not in left:
                    heappush(back, (price + more, -before[0], letter + edits, before, end))
    return None if best is None else ((best[0], best[1]), best[2])


def apply_edits(turns: Iterable[Turn], edits: str, speaker: str) -> Iterator[tuple[str, Turn | None, str]]:
    """Each edit with its turn, none for an inserted one, and the speaker that follows from it."""
    turns = iter(turns)
    for letter in edits:
        turn = None if letter == INSERT else next(turns)
        if letter == KEEP:
            speaker = turn.initial
        elif letter != DELETE:
            speaker = next(role for role in ROLES if role in FOLLOWERS[speaker])
        yield letter, turn, speaker


def repair(turns: Iterable[Turn], block_turns: int = BLOCK_TURNS) -> Iterator[tuple[str, Turn | None, str]]:
    """The cheapest edits of one conversation, as :func:`apply_edits` returns them."""
    turns = iter(turns)
    waiting: list[Turn] = []
    ways: dict[str, Way] = {"": (0, "")}
    speaker = ""
    block = _take(turns, block_turns)
    while True:
        following = _take(turns, block_turns)
        waiting += block
        if not following:
            (_, edits), _ = cheapest(block, ways, ENDS)
            yield from apply_edits(waiting, edits, speaker)
            return
        found = {end: cheapest(block, ways, (end,)) for end in FOLLOWERS}
        found = {end: way[0] for end, way in found.items() if way}
        least = min(price for price, _ in found.values())
        found = {end: way for end, way in found.items() if way[0] <= least + _MAX_LEAD}
        agreed = os.path.commonprefix([edits for _, edits in found.values()])
        for letter, turn, speaker in apply_edits(waiting, agreed, speaker):
            yield letter, turn, speaker
        ways = {end: (price, edits[len(agreed) :]) for end, (price, edits) in found.items()}
        waiting = waiting[len(agreed) - agreed.count(INSERT) :]
        block = following


def _take(turns: Iterator[Turn], count: int) -> list[Turn]:
    return [turn for _, turn in zip(range(count), turns)]


def fault_of(text: Column, seen: Column) -> Column:
    """First fault of a turn: ``blank``, ``duplicate`` or ``truncated``; null for a sound one."""
    return (
        F.when(~F.rlike(text, F.lit(f"[^{BLANKS}]")), "blank")
        .when(seen, "duplicate")
        .when(~F.rlike(text, F.lit(rf"[.!?][{BLANKS}]*\z")), "truncated")
    )


def repair_conversations(turns: DataFrame, key: str = "conv_id", block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The edits that repair each conversation, and what it reads like then.

    ``turns`` has ``(key, turn, role, text)``; further columns are left out.  Turns are
    ordered by number, null first, then by role and text.  Null roles and texts count as
    empty, and all turns with a null key as one conversation.  Blank turns and those that
    repeat an earlier one of the same role are always deleted.

    Returns a row for each edit: the key, ``place`` (from 0), ``edit`` (its letter),
    ``cost``, ``fault``, ``turn`` and ``old_role`` (null for an inserted turn), and the
    repaired ``role`` and ``text``, null for a deleted turn.  The rows of a conversation lie
    together in one partition, in order.
    """
    rows = turns.select(
        F.col(key).alias("key"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]
    number = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn")))
    checked = rows.withColumn("seen", number > 1)
    checked = checked.withColumn("fault", fault_of(F.col("text"), F.col("seen")))
    ready = checked.repartition("key").sortWithinPartitions(F.asc_nulls_first("key"), *order, "seen").drop("seen")
    schema = T.StructType(
        [
            T.StructField("key", turns.schema[key].dataType),
            T.StructField("place", T.LongType()),
            T.StructField("edit", T.StringType()),
            T.StructField("cost", T.LongType()),
            T.StructField("fault", T.StringType()),
            T.StructField("turn", T.LongType()),
            T.StructField("old_role", T.StringType()),
            T.StructField("role", T.StringType()),
            T.StructField("text", T.StringType()),
        ]
    )

    kind = to_arrow_schema(schema)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _edited_rows(batches, block_turns)
        while some := [row for _, row in zip(range(_ROWS_AT_ONCE), rows)]:
            yield pa.RecordBatch.from_pylist(some, kind)

    return ready.mapInArrow(edit, schema).withColumnRenamed("key", key)


def repair_reports(edits: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each conversation with what was wrong and what its repair took.

    ``edits`` are rows as :func:`repair_conversations` returns them, not dealt anew.
    Returns ``gaps``, the numbers missing between the first and the last turn; how many turns
    were ``blank``, ``duplicate`` or ``truncated``; ``illegal``, how many turns followed one
    that they may not follow; ``cost``; ``audit``, the letters of all edits; and
    ``repaired_sha256`` of the repaired turns, written as lines of ``role:text``.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    fields = [T.StructField("key", edits.schema[key].dataType)]
    fields += [T.StructField(name, T.LongType()) for name in counts]
    fields += [T.StructField(name, T.StringType()) for name in ("audit", "repaired_sha256")]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        reports = (
            {"key": key, **_report(conversation)} for key, conversation in groupby(rows, itemgetter("key"))
        )
        while some := [r for _, r in zip(range(_ROWS_AT_ONCE), reports)]:
            yield pa.RecordBatch.from_pylist(some, kind)

    schema = T.StructType(fields)
    kind = to_arrow_schema(schema)
    return edits.withColumnRenamed(key, "key").mapInArrow(report, schema).withColumnRenamed("key", key)


def _report(rows: Iterable[dict]) -> dict:
    found = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    audit, digest, lines = [], hashlib.sha256(), 0
    last_turn = last_role = None
    for row in rows:
        audit.append(row["edit"])
        found["cost"] += row["cost"]
        if row["fault"]:
            found[row["fault"]] += 1
        if row["edit"] != INSERT:
            if row["turn"] is not None:
                found["gaps"] += max(0, row["turn"] - last_turn - 1) if last_turn is not None else 0
                last_turn = row["turn"]
            role = row["old_role"][:1]
            # Only a first turn may follow nothing, so any other needs a speaker before it.
            if last_role is not None and not (last_role and role and role in FOLLOWERS.get(last_role, "")):
                found["illegal"] += 1
            last_role = role
        if row["edit"] != DELETE:
            digest.update(("\n" * (lines > 0) + f"{row['role']}:{row['text']}").encode())
            lines += 1
    return {**found, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def _edited_rows(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[dict]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, conversation in groupby(rows, itemgetter("key")):
        turns = (Turn(row["role"][:1], row["fault"], row) for row in conversation)
        for place, (letter, turn, speaker) in enumerate(repair(turns, block_turns)):
            row = turn.row if turn else {"turn": None, "role": None, "text": "", "fault": None}
            cost = PRICES[letter]
            if letter != DELETE and row["fault"] == "truncated":
                cost += TRUNCATED_PRICE
            yield {
                "key": key,
                "place": place,
                "edit": letter,
                "cost": cost,
                "fault": row["fault"],
                "turn": row["turn"],
                "old_role": row["role"],
                "role": None if letter == DELETE else row["role"] if letter == KEEP else ROLES[speaker],
                "text": None if letter == DELETE else row["text"],
            }

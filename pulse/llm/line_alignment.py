"""Remove text blocks that a document shares with earlier ones, line by line.

A block is a run of neighbouring lines with enough words.  Single lines pair too many
documents, so documents are paired through rarer things: a line with as many neighbours as it
takes to reach that number of words.  Every common block of two documents starts with such a
shortest block.  Each one's hash leads to the first document that holds it, so a document is
paired with a few earlier ones, however many others share its blocks.

Each pair is aligned by patience diff.  Lines that occur once in both documents are anchors;
the longest series of anchors in the same order is kept, and the gaps between them are
aligned in the same way.  Where a gap has no anchors, a common shortest block serves as one.
Runs of aligned lines with enough words are deleted from the later document.

Blocks in another order, and lines that become neighbours where others go, can make further
common blocks.  So each pair is aligned until it has none left, and the search for pairs is
repeated on what is left of all documents until it finds nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.functions.storage import materialize
from pulse.llm.words import utf8

#: Words of the shortest common block that is deleted.
BLOCK_WORDS = 50
#: Words as they are counted: a longer string without blanks counts as several.
_WORD = re.compile(rb"\S{1,40}")
#: Scripts that put no blanks between words, from Thai to Chinese; two letters count as a word.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\U00020000-\U0003ffff]{1,2}"
)
#: Odd base of the hashes of blocks, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def shortest_blocks(
    hashes: np.ndarray, words: np.ndarray, block_words: int = BLOCK_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first lines and ends of the shortest blocks from and up to each line."""
    n = len(hashes)
    before = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    ends = np.searchsorted(before, before[:-1] + block_words)
    starts = np.searchsorted(before, before[1:] - block_words, side="right") - 1
    down, up = np.flatnonzero(ends <= n), np.flatnonzero(starts >= 0)
    places = np.concatenate([down * (n + 1) + ends[down], starts[up] * (n + 1) + up + 1])
    first, end = np.divmod(np.unique(places), n + 1)
    # The sum of each line's hash times a power of the base, moved to the block's start.
    powers = np.cumprod(np.full(n, _BASE, np.uint64))
    back = np.cumprod(np.full(n, _INVERSE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes.view(np.uint64) * powers)])
    return ((sums[end] - sums[first]) * back[first]).view(np.int64), first, end


def align(
    lines: np.ndarray, words: np.ndarray, others: np.ndarray, other_words: np.ndarray, block_words: int = BLOCK_WORDS
) -> list[tuple[int, int]]:
    """Blocks of ``lines`` that patience diff aligns with ``others``, as ranges of lines.

    There is at least one if the two have a common block at all.
    """
    a, b = lines.tolist(), others.tolist()
    partner = np.full(len(a) + 1, -2)
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            partner[i] = j
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            partner[i_end] = j_end
        if i == i_end or j == j_end:
            continue
        anchors = _anchors(a[i:i_end], b[j:j_end])
        if not anchors:
            anchors = _common_block(
                lines[i:i_end], words[i:i_end], others[j:j_end], other_words[j:j_end], block_words
            )
        for x, y in anchors:
            partner[i + x] = j + y
        edges = [(-1, -1), *anchors, (i_end - i, j_end - j)] if anchors else []
        gaps += [(i + x + 1, i + x_end, j + y + 1, j + y_end) for (x, y), (x_end, y_end) in pairwise(edges)]
    return _runs(partner, words, block_words) or _runs(
        _partners(_common_block(lines, words, others, other_words, block_words), len(a)), words, block_words
    )


def common_lines(
    lines: np.ndarray, words: np.ndarray, others: np.ndarray, other_words: np.ndarray, block_words: int = BLOCK_WORDS
) -> list[tuple[int, int]]:
    """Ranges of ``lines`` in blocks that ``others`` has too, whatever their order.

    What an alignment leaves is aligned again, until no common block is left.
    """
    left = np.arange(len(lines))
    while found := align(lines[left], words[left], others, other_words, block_words):
        stays = np.ones(len(left), bool)
        for a, b in found:
            stays[a:b] = False
        left = left[stays]
    gone = np.ones(len(lines), np.int8)
    gone[left] = 0
    return [(a, b) for a, b in np.flatnonzero(np.diff(gone, prepend=0, append=0)).reshape(-1, 2).tolist()]


def _anchors(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of lines that both have once, the most that come in the same order."""
    once = [{line for line, n in Counter(part).items() if n == 1} for part in (a, b)]
    once = once[0] & once[1]
    place = {line: j for j, line in enumerate(b) if line in once}
    ends: list[int] = []
    series: list[tuple] = []
    for i, line in enumerate(a):
        if line in once:
            j = place[line]
            at = bisect_left(ends, j)
            link = (i, j, series[at - 1] if at else None)
            ends[at : at + 1] = [j]
            series[at : at + 1] = [link]
    found, link = [], series[-1] if series else None
    while link:
        found.append(link[:2])
        link = link[2]
    return found[::-1]


def _common_block(a: np.ndarray, a_words: np.ndarray, b: np.ndarray, b_words: np.ndarray, block_words: int) -> list:
    """Places of the lines of a block that both have, none if they have no common block."""
    blocks, first, end = shortest_blocks(a, a_words, block_words)
    others, other_first, _ = shortest_blocks(b, b_words, block_words)
    common = np.flatnonzero(np.isin(blocks, others))
    if len(common) == 0:
        return []
    i, j = first[common[0]], other_first[np.flatnonzero(others == blocks[common[0]])[0]]
    return [(int(i) + k, int(j) + k) for k in range(int(end[common[0]] - i))]


def _partners(places: list[tuple[int, int]], count: int) -> np.ndarray:
    partner = np.full(count + 1, -2)
    for i, j in places:
        partner[i] = j
    return partner


def _runs(partner: np.ndarray, words: np.ndarray, block_words: int) -> list[tuple[int, int]]:
    """Runs of lines whose partners are neighbours too, with enough words."""
    edges = np.flatnonzero(np.diff(partner, prepend=-2) != 1)
    before = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    runs = [(a, b) for a, b in pairwise([*edges.tolist(), len(partner) - 1]) if a < b and partner[a] >= 0]
    return [(a, b) for a, b in runs if before[b] - before[a] >= block_words]


def count_words(line: bytes) -> int:
    """Number of words in a line, also where no blanks separate them."""
    if not line.isascii():
        line = _UNSPACED.sub(" w ", line.decode("utf-8", "replace")).encode()
    return len(_WORD.findall(line))


def line_hashes(text: Column) -> Column:
    """Struct of the ``hashes`` and the numbers of ``words`` of a text's lines.

    Blanks around a line are ignored.
    """

    @F.arrow_udf("hashes array<long>, words array<int>")
    def of(texts: pa.Array) -> pa.Array:
        out = []
        for text in utf8(texts):
            lines = [line.strip() for line in (text or b"").split(b"\n")]
            hashes = np.array([xxhash.xxh64_intdigest(x) for x in lines], "u8").view("i8")
            out.append({"hashes": hashes, "words": [count_words(x) for x in lines]})
        kind = [("hashes", pa.list_(pa.int64())), ("words", pa.list_(pa.int32()))]
        return pa.array(out, pa.struct(kind))

    return of(text)


def _blocks(hashes: Column, words: Column, block_words: int) -> Column:
    """Array of the shortest blocks of a document: ``(block, first, end)``."""

    @F.arrow_udf("array<struct<block:long,first:int,end:int>>")
    def of(hashes: pa.Array, words: pa.Array) -> pa.Array:
        found, offsets = [], [0]
        for lines, sizes in zip(hashes, words, strict=True):
            found.append(shortest_blocks(_numbers(lines), _numbers(sizes), block_words))
            offsets.append(offsets[-1] + len(found[-1][0]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        kinds = (pa.int64(), pa.int32(), pa.int32())
        parts = [pa.array(c).cast(kind) for c, kind in zip(columns, kinds, strict=True)]
        rows = pa.StructArray.from_arrays(parts, ["block", "first", "end"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    return of(hashes, words)


def _numbers(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy(zero_copy_only=False)


def _aligned(block_words: int) -> Column:
    """Array of the blocks ``(first, end)`` that a document loses to its partner."""

    @F.arrow_udf("array<struct<first:int,end:int>>")
    def of(*columns: pa.Array) -> pa.Array:
        found = [common_lines(*map(_numbers, row), block_words) for row in zip(*columns, strict=True)]
        kind = pa.struct([("first", pa.int32()), ("end", pa.int32())])
        return pa.array([[{"first": a, "end": b} for a, b in blocks] for blocks in found], pa.list_(kind))

    return of("hashes", "words", "other_hashes", "other_words")


def _lines_left(number: Column, hashes: Column, words: Column, found: Column) -> Column:
    """The lines outside the blocks in ``found``: ``(number, hashes, words)``."""

    @F.arrow_udf("number array<int>, hashes array<long>, words array<int>")
    def of(*columns: pa.Array) -> pa.Array:
        out = []
        for *lines, blocks in zip(*columns, strict=True):
            lines = [_numbers(x) for x in lines]
            if blocks.is_valid:
                edges = np.zeros(len(lines[0]) + 1, np.int64)
                np.add.at(edges, blocks.values.field("first").to_numpy(), 1)
                np.add.at(edges, blocks.values.field("end").to_numpy(), -1)
                lines = [x[np.cumsum(edges)[:-1] == 0] for x in lines]
            out.append(dict(zip(("number", "hashes", "words"), lines, strict=True)))
        kinds = [("number", pa.int32()), ("hashes", pa.int64()), ("words", pa.int32())]
        return pa.array(out, pa.struct([(name, pa.list_(kind)) for name, kind in kinds]))

    return of(number, hashes, words, found)


def shared_blocks(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Lines to delete: ``(id, text_hash, removed)``, with the lines' numbers in order, from 0.

    Only documents that lose lines have a row.  The document with the smaller id is the
    earlier one; documents with a null id neither lose lines nor make others lose them,
    and neither do rows with the same id among themselves.  ``text_hash`` tells those apart.
    """
    lines = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
        line_hashes(F.col(text_column)).alias("lines"),
    )
    lines = lines.select("id", "text_hash", "lines.*")
    count = F.size("hashes")
    lines = lines.withColumn("count", count).withColumn("number", F.sequence(F.lit(0), count - 1))
    lines = materialize(lines)
    while True:
        blocks = _blocks(F.col("hashes"), F.col("words"), block_words)
        held = lines.select("id", "text_hash", F.inline(blocks))
        holder = F.min(F.struct("id", "text_hash")).alias("holder")
        holders = held.groupBy("block").agg(holder, F.max("id").alias("last"))
        holders = holders.where(F.col("holder.id") < F.col("last")).select("block", "holder")
        pairs = held.join(holders, "block").where(F.col("id") > F.col("holder.id"))
        pairs = pairs.select("id", "text_hash", "holder").distinct()
        others = lines.select(
            F.struct("id", "text_hash").alias("holder"),
            F.col("hashes").alias("other_hashes"),
            F.col("words").alias("other_words"),
        )
        pairs = pairs.join(others, "holder").join(lines, ["id", "text_hash"])
        aligned = pairs.select("id", "text_hash", _aligned(block_words).alias("blocks"))
        found = F.flatten(F.collect_list("blocks")).alias("found")
        found = materialize(aligned.groupBy("id", "text_hash").agg(found))
        if found.isEmpty():
            break
        left = _lines_left(F.col("number"), F.col("hashes"), F.col("words"), F.col("found"))
        lines = lines.join(found, ["id", "text_hash"], "left")
        lines = lines.select("id", "text_hash", "count", left.alias("left"))
        lines = materialize(lines.select("id", "text_hash", "count", "left.*"))
    shorter = lines.where(F.size("number") < F.col("count")).dropDuplicates(["id", "text_hash"])
    return shorter.select(
        "id",
        "text_hash",
        F.array_except(F.sequence(F.lit(0), F.col("count") - 1), "number").alias("removed"),
    )


def _cut(text: Column, removed: Column) -> Column:
    """The text without the lines whose numbers are in ``removed``."""

    @F.arrow_udf("string")
    def of(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for text, numbers in zip(utf8(texts), removed, strict=True):
            if text is not None:
                gone = set(numbers.as_py())
                text = b"\n".join(x for i, x in enumerate(text.split(b"\n")) if i not in gone).decode("utf-8")
            out.append(text)
        return pa.array(out, pa.string())

    # Only texts that lose lines are sent to Python.
    return of(F.when(removed.isNotNull(), text), removed)


def remove_shared_blocks(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Documents without the blocks they share with earlier ones, and ``removed_lines``.

    ``removed_lines`` is the number of lines taken out.  Every row stays, even if nothing
    of its text does; null texts stay null.  Takes the options of :func:`shared_blocks`.
    """
    blocks = shared_blocks(docs, id_column, text_column, **options)
    # Packed, the input's columns can't clash with those used here.
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    field = F.col("row")
    same = (field[id_column] == F.col("id")) & (F.xxhash64(field[text_column]) == F.col("text_hash"))
    removed = F.col("removed")
    text = F.when(removed.isNull(), field[text_column]).otherwise(_cut(field[text_column], removed))
    kept = [name for name in docs.columns if name != "removed_lines"]
    return rows.join(blocks, same, "left").select(
        *[(text if name == text_column else field[name]).alias(name) for name in kept],
        F.when(removed.isNull(), 0).otherwise(F.size(removed)).alias("removed_lines"),
    )

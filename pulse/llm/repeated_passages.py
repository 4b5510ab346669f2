"""Remove passages that an earlier document already holds, word for word.

A passage counts from ``window_words`` words on.  Every such window of a document holds at
least one whole block, if the document is cut into blocks of half a window.  So:

1. Equal texts are settled by their hashes, and one of each goes on.
2. The blocks of all documents, which don't overlap, are indexed.
3. Every rolling run of a block's length, in every document, probes the index.  A run that
   is found, and isn't the indexed block itself, is a hit.
4. Hits are extended to the windows around them.  The windows are compared by 128-bit hashes
   of their words, and each belongs to the document with the smallest id that holds it.
   Neighbouring windows that belong to others make up a maximal repeat.

The index is probed through a bitmap of at most ``MAX_BITS`` bits.  What passes is joined by
hash, so a crowded bitmap lets more rows through but changes no result.  No documents are
compared in pairs: a window's owner is a minimum, combined before the shuffle, so a passage
that many documents share is no burden to any task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulse.functions.storage import materialize
from pulse.llm.words import utf8, word_count, word_pieces

WINDOW_WORDS = 50
#: Size of the largest bitmap that is sent to every task: 32 MB.
MAX_BITS = 1 << 28
#: Bits of the bitmap for each byte of text, up to that size.
BITS_PER_BYTE = 0.25
#: Text whose words are hashed at once.
SLICE_BYTES = 1 << 20
#: Repeated texts up to which their table, some dozens of bytes a row, is sent to every task.
MOST_BROADCAST = 500_000
_BUCKET_BITS = 1 << 15
_BASE = 0x9E3779B97F4A7C15
#: 1 for each byte that belongs to a word, 0 for the ASCII blanks.
_IS_LETTER = np.array([c != 32 and not 9 <= c <= 13 for c in range(256)], np.int8)


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, end to end, and where each text begins and ends."""
    parts, ends = [np.zeros(0, np.uint64)], [0]
    for text in texts:
        size = 0
        for words in word_pieces(text or b""):
            parts.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
            size += len(words)
        ends.append(ends[-1] + size)
    return np.concatenate(parts), np.array(ends)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of ``length`` words that starts at each word, as far as there is one."""
    count = max(0, len(words) - length + 1)
    found, done = np.zeros(count, np.uint64), 0
    # Runs of 1, 2, 4... words, of which those that add up to the length are put together.
    part, size = words, 1
    while done < length and count:
        shift = np.uint64(pow(_BASE, size, 1 << 64))
        if length & size:
            found = found * shift + part[done : done + count]
            done += size
        part, size = part[:-size] * shift + part[size:], 2 * size
    return found


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``SLICE_BYTES`` of text, or a single longer one."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES, prepend=-1))
        for a, b in pairwise([*cuts.tolist(), len(sizes)]):
            yield batch.slice(a, b - a)


def _runs(texts: list[bytes | None], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs within a text, their texts, their places there, and the texts' sizes."""
    words, ends = word_hashes(texts)
    hashes, sizes = run_hashes(words, length), np.diff(ends)
    owner = np.repeat(np.arange(len(sizes)), sizes)[: len(hashes)]
    place = np.arange(len(hashes)) - ends[owner]
    inside = place + length <= sizes[owner]
    return hashes[inside], owner[inside], place[inside], sizes


class Bitmap:
    """A set of hashes that may hold more than it was given, but never less."""

    def __init__(self, bits: int, rows: list):
        self.mask = np.uint64(bits - 1)
        self.bytes = np.zeros(bits // 8, np.uint8)
        size = _BUCKET_BITS // 8
        for row in rows:
            self.bytes[row.bucket * size : (row.bucket + 1) * size] = np.frombuffer(row.bits, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes & self.mask
        return (self.bytes[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def bitmap_of(hashes: DataFrame, bits: int) -> Bitmap:
    """Bitmap with a bit for each value of the column ``hash``."""
    slot = F.col("hash").bitwiseAND(bits - 1)
    slots = hashes.select(
        F.shiftright(slot, 15).alias("bucket"), slot.bitwiseAND(_BUCKET_BITS - 1).alias("slot")
    )
    # Dealt by bucket first: a partial bitmap from each task would be larger than its slots.
    buckets = slots.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("slot").alias("bits"))
    return Bitmap(bits, buckets.collect())


def repeated_blocks(docs: DataFrame, length: int, bits: int) -> Bitmap:
    """Hashes of blocks of one document that occur elsewhere, in the same document or another."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, _, place, _ = _runs(utf8(batch.column("text")), length)
            found = hashes[place % length == 0]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    texts = docs.select("text")
    index = docs.sparkSession.sparkContext.broadcast(bitmap_of(texts.mapInArrow(blocks, "hash long"), bits))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, _, place, _ = _runs(utf8(batch.column("text")), length)
            indexed = place % length == 0
            found = indexed | index.value.has(hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[found].view(np.int64)), pa.array(indexed[found])], ["hash", "indexed"]
            )

    runs = texts.mapInArrow(probe, "hash long, indexed boolean").groupBy("hash")
    runs = runs.agg(F.count("*").alias("n"), F.max("indexed").alias("indexed"))
    found = bitmap_of(runs.where((F.col("n") > 1) & F.col("indexed")), bits)
    index.unpersist()
    return found


def _texts_with_hits(
    batch: pa.RecordBatch, hits: Bitmap, length: int, window: int
) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """Texts of a batch that have windows with a hit: row, places of the windows, their keys."""
    texts = utf8(batch.column("text"))
    hashes, owner, place, sizes = _runs(texts, length)
    hit = hits.has(hashes)
    owner, place = windows_with(owner[hit], place[hit], sizes, length, window)
    cuts = np.flatnonzero(np.diff(owner, prepend=-1)).tolist()
    for a, b in pairwise([*cuts, len(owner)]):
        yield int(owner[a]), place[a:b], window_keys(texts[owner[a]], place[a:b], window)


def _windows(docs: DataFrame, hits: Broadcast, length: int, window: int) -> DataFrame:
    """Every window with a hit: ``(id, text_hash, place, hash, other_hash)``."""
    names = ["id", "text_hash", "place", "hash", "other_hash"]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = list(_texts_with_hits(batch, hits.value, length, window))
            if found:
                rows, places, keys = zip(*found, strict=True)
                row = pa.array(np.repeat(rows, list(map(len, places))))
                keys = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
                columns = [batch.column(0).take(row), batch.column(1).take(row)]
                columns += [pa.array(np.concatenate(places), pa.int32()), pa.array(keys[:, 0]), pa.array(keys[:, 1])]
                yield pa.RecordBatch.from_arrays(columns, names)

    kinds = [docs.schema["id"].dataType, T.LongType(), T.IntegerType(), T.LongType(), T.LongType()]
    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds, strict=True)])
    return docs.select("id", "text_hash", "text").mapInArrow(extend, schema)


def _places(docs: DataFrame, hits: Broadcast, length: int, window: int) -> DataFrame:
    """Where each text has windows with a hit: ``(id, text_hash, first, last, again, like)``.

    The windows lie between the places in ``first`` and ``last``.  The window at a place in
    ``again`` has the same words as one before it in the same text, whose place ``like`` has.
    """
    names = ["id", "text_hash", "first", "last", "again", "like"]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, lists = [], [[], [], [], []]
            for row, place, keys in _texts_with_hits(batch, hits.value, length, window):
                ends = np.flatnonzero(np.diff(place) != 1)
                _, where, which = np.unique(np.frombuffer(keys, "V16"), return_index=True, return_inverse=True)
                like = place[where[which]]
                again = like != place
                rows.append(row)
                parts = place[np.append(0, ends + 1)], place[np.append(ends, -1)], place[again], like[again]
                for column, part in zip(lists, parts, strict=True):
                    column.append(part)
            row = pa.array(rows, pa.int64())
            columns = [batch.column(0).take(row), batch.column(1).take(row)]
            columns += [pa.array(column, pa.list_(pa.int32())) for column in lists]
            yield pa.RecordBatch.from_arrays(columns, names)

    kinds = [docs.schema["id"].dataType, T.LongType(), *[T.ArrayType(T.IntegerType())] * 4]
    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds, strict=True)])
    return docs.select("id", "text_hash", "text").mapInArrow(extend, schema)


def windows_with(
    owner: np.ndarray, place: np.ndarray, sizes: np.ndarray, length: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Texts and places of all windows that hold one of the given runs, in order."""
    begin = np.concatenate([[0], np.cumsum(sizes)])
    first = begin[owner] + np.maximum(place - (window - length), 0)
    last = begin[owner] + np.minimum(place, sizes[owner] - window)
    first, last = first[first <= last], last[first <= last]
    edges = np.bincount(first, minlength=begin[-1] + 1) - np.bincount(last + 1, minlength=begin[-1] + 1)
    starts = np.flatnonzero(np.cumsum(edges) > 0)
    owner = np.searchsorted(begin, starts, side="right") - 1
    return owner, starts - begin[owner]


def window_keys(text: bytes, starts: np.ndarray, window: int) -> bytes:
    """128-bit hashes of the windows' words, joined by single blanks, end to end."""
    words = list(chain.from_iterable(word_pieces(text)))
    joined = b" ".join(words)
    begin = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    places = map(slice, begin[starts].tolist(), (begin[starts + window] - 1).tolist())
    return b"".join(map(xxhash.xxh3_128_digest, map(joined.__getitem__, places)))


def repeats(
    first: np.ndarray, last: np.ndarray, again: np.ndarray, like: np.ndarray, owned: np.ndarray, window: int
) -> list[dict]:
    """Ranges of words in windows that the text doesn't own; see :func:`_places`."""
    lost = np.zeros(last[-1] + 1, bool)
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        lost[a : b + 1] = True
    lost[owned] = False
    lost[again] = lost[like]
    starts = np.flatnonzero(lost)
    if len(starts) == 0:
        return []
    gaps = np.flatnonzero(np.diff(starts) > window)
    begin, end = starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + window
    return [{"start": a, "end": b} for a, b in zip(begin.tolist(), end.tolist(), strict=True)]


def _repeats(window: int) -> Column:
    @F.arrow_udf("array<struct<start:int,end:int>>")
    def of(*columns: pa.Array) -> pa.Array:
        out = []
        for row in zip(*columns, strict=True):
            out.append(repeats(*[np.array(x.values, np.int64) for x in row], window))
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return of("first", "last", "again", "like", F.coalesce("owned", F.array().cast("array<int>")))


def cut(text: bytes, spans: list[dict]) -> bytes:
    """``text`` without the given ranges of words; all blanks around them stay."""
    letters = _IS_LETTER[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(letters, prepend=0, append=0)).reshape(-1, 2)
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : edges[span["start"], 0]])
        at = edges[span["end"] - 1, 1]
    return b"".join([*kept, text[at:]])


def _without(text: Column, spans: Column) -> Column:
    @F.arrow_udf("string")
    def of(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(utf8(texts), spans.to_pylist(), strict=True)
        return pa.array([None if s is None else cut(t, s).decode("utf-8") for t, s in pairs], pa.string())

    # Only texts that lose something are sent to Python.
    return F.when(spans.isNull(), text).otherwise(of(F.when(spans.isNotNull(), text), spans))


def repeated_spans(texts: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Words that repeat an earlier text: ``(id, text_hash, spans)`` where there are any.

    ``texts`` has ``(id, text_hash, text)`` without nulls.
    """
    length = (window_words + 1) // 2
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = max(_BUCKET_BITS, int(size * BITS_PER_BYTE))
    bits = min(MAX_BITS, 1 << (wanted - 1).bit_length())
    hits = texts.sparkSession.sparkContext.broadcast(repeated_blocks(texts, length, bits))
    # Each window is told to the first text that holds it; the others lose it.
    windows = _windows(texts, hits, length, window_words)
    owners = windows.groupBy("hash", "other_hash").agg(F.min(F.struct("id", "text_hash", "place")).alias("owner"))
    owned = owners.select("owner.*").groupBy("id", "text_hash").agg(F.collect_list("place").alias("owned"))
    places = _places(texts, hits, length, window_words).join(owned, ["id", "text_hash"], "left")
    spans = places.select("id", "text_hash", _repeats(window_words).alias("spans"))
    return spans.where(F.size("spans") > 0).dropDuplicates(["id", "text_hash"])


def first_holders(texts: DataFrame) -> DataFrame:
    """Texts that occur in several rows: ``(text_hash, check, first_id)``, ready to be joined."""
    groups = texts.groupBy("text_hash", F.xxhash64(F.lit(1), "text").alias("check"))
    groups = groups.agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    repeated = materialize(groups.where(F.col("n") > 1).drop("n"))
    return F.broadcast(repeated) if repeated.count() <= MOST_BROADCAST else repeated


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Documents without the passages that a document with a smaller id holds.

    Words are runs of anything but ASCII blanks and compared as they are.  A passage goes
    from the start of its first word to the end of its last, and the blanks around it stay.
    Adds ``removed``, the ranges of words taken out as ``(start, end)``, null where there are
    none; an input column of that name is replaced.  All passages are judged on the texts as
    given.  Every row stays, even if nothing of its text does.  Rows with a null id neither
    lose words nor make others lose them.  Of rows with the same id, equal texts lose nothing
    to each other, and of different texts the one with the smaller hash is the earlier one.
    """
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    field = F.col("row")
    rows = rows.select(
        "row",
        F.when(field[text_column].isNotNull(), field[id_column]).alias("id"),
        F.xxhash64(field[text_column]).alias("text_hash"),
        F.xxhash64(F.lit(1), field[text_column]).alias("check"),
    )
    texts = rows.select("id", "text_hash", "check", field[text_column].alias("text")).where("id IS NOT NULL")
    holders = first_holders(texts)
    first = texts.join(holders, ["text_hash", "check"], "left")
    first = first.where(F.col("first_id").isNull() | (F.col("id") == F.col("first_id")))
    spans = repeated_spans(first.select("id", "text_hash", "text"), window_words)

    n_words = word_count(field[text_column]).cast("int")
    whole = F.array(F.struct(F.lit(0).alias("start"), n_words.alias("end")))
    found = F.when(F.col("id") > F.col("first_id"), F.when(n_words >= window_words, whole))
    joined = rows.join(holders, ["text_hash", "check"], "left").join(spans, ["id", "text_hash"], "left")
    joined = joined.select("row", found.otherwise(F.col("spans")).alias("spans"))
    text = _without(field[text_column], F.col("spans"))
    kept = [name for name in docs.columns if name != "removed"]
    return joined.select(
        *[(text if name == text_column else field[name]).alias(name) for name in kept],
        F.col("spans").alias("removed"),
    )

"""Draw the documents that look most like a target collection, by importance resampling.

Documents are described by their runs of one to three words, hashed into buckets.  A
bucket gains where the target collection uses it more than the documents at large do, and a
document's weight is the sum of gains over all its runs.  Documents are drawn without
replacement by adding Gumbel noise to the weights and taking the highest sums.

Weights are summed bit by bit.  The gains are held as planes of one bit for each bucket, in
two's complement, and a document's counts as planes of the same width.  Where two planes
overlap, the number of common bits times both planes' powers of two is their share of the
weight, so the sum is exact, whatever the order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulse.functions.storage import materialize
from pulse.llm.decontamination import normal_text
from pulse.llm.words import utf8, word_pieces

BUCKETS = 10_000
RUN_WORDS = 3
#: Gains are natural logarithms times this, rounded down.
SCALE = 1000
#: Shorter documents are weighed but never drawn.
MIN_WORDS = 20
#: Share of the long enough documents that is drawn.
PERCENT = 5
SEED = 42
_PLACE_BITS = 33


def bucket_counts(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words of a text, and how many of its runs fall into each bucket."""
    n_words, counts, tail = 0, np.zeros(BUCKETS, np.int64), []
    for piece in word_pieces(normal_text(text)):
        words, old = tail + piece, len(tail)
        spaced = [b" " + word for word in words]
        sums = list(map(crc32, words))
        found = sums[old:]
        for more in range(1, RUN_WORDS):
            # A checksum goes on from that of the run without its last word.
            sums = list(map(crc32, spaced[more:], sums))
            found += sums[max(old - more, 0) :]
        counts += np.bincount(np.array(found, np.int64) % BUCKETS, minlength=BUCKETS)
        n_words += len(piece)
        tail = words[1 - RUN_WORDS :]
    return n_words, counts


def corpus_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Runs in each bucket over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                total += bucket_counts(text)[1]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = docs.select(F.col(text_column)).mapInArrow(count, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a run in each bucket adds to a document's weight, each count raised by one."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [
            math.floor(SCALE * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target)))
            for s, t in zip(documents.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` bits of all values: one row of packed bits for each."""
    planes = (values[None, :] >> np.arange(bits)[:, None] & 1).astype(np.uint8)
    planes = np.pad(planes, ((0, 0), (0, -len(values) % 64)))
    return np.packbits(planes, axis=1).view(np.uint64)


@dataclass(frozen=True)
class Gains:
    """Gains of all buckets as bit planes; the last plane has the sign and counts below zero."""

    planes: np.ndarray
    powers: np.ndarray

    @staticmethod
    def of(gains: np.ndarray) -> Gains:
        bits = int(np.abs(gains).max()).bit_length() + 1
        powers = 1 << np.arange(bits, dtype=np.int64)
        powers[-1] *= -1
        return Gains(bit_planes(gains, bits), powers)

    def weight(self, counts: np.ndarray) -> int:
        """Sum of the gains times ``counts``."""
        planes = bit_planes(counts, int(counts.max()).bit_length())
        total = 0
        for power, plane in enumerate(planes):
            common = np.bitwise_count(plane & self.planes).sum(axis=1, dtype=np.int64)
            total += int(common @ self.powers) << power
        return total


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_text_column: str = "text",
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw the given share of them.

    Returns one row for each row of ``docs``: its id, ``n_features``, ``weight``, ``score``
    and ``rank``, which counts the drawn documents from 1 and is null for the others.  Null
    and empty texts have no runs, weigh 0 and are never drawn.  Equal scores are ordered by
    id, null last; a null id is hashed as an empty text.  Rows that are alike in id and score
    share the places next to each other in any order.  The noise depends on the id and the
    seed only, so reruns draw the same documents.
    """
    gains = Gains.of(bucket_gains(corpus_counts(docs, text_column), corpus_counts(target, target_text_column)))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8(texts):
            n_words, counts = bucket_counts(text)
            rows.append((n_words, int(counts.sum()), gains.weight(counts)))
        columns = list(zip(*rows, strict=True)) or [()] * 3
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"]
        )

    weighed = docs.select(F.col(id_column).alias("id"), weigh(F.col(text_column)).alias("w"))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-float(SCALE) * F.log(-F.log(chance)))
    scored = materialize(weighed.select("id", "w.*", (F.col("w.weight") + noise).alias("score")))
    long_enough = scored.where(F.col("n_words") >= min_words)
    drawn = percent * long_enough.count() // 100
    ranked = number_rows(long_enough, [F.desc("score"), F.asc_nulls_last("id")])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(
        F.col("id").alias(id_column), "n_features", "weight", "score", "rank"
    )


def number_rows(rows: DataFrame, order: list) -> DataFrame:
    """Add ``rank``, which counts the rows from 1 in the given order, without one task for all.

    The rows are sorted across partitions, and each partition counts on from those before it.
    """
    # Noise as the last key lets many equal rows fall into several partitions.
    sorted_rows = rows.orderBy(*order, F.rand(0))
    placed = materialize(sorted_rows.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftrightunsigned("_place", _PLACE_BITS)
    # One row for each partition.
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    starts = F.broadcast(sizes.select("_part", before.alias("_before")))
    within = F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)
    numbered = placed.withColumn("_part", part).join(starts, "_part")
    return numbered.select(*rows.columns, (F.col("_before") + within + 1).alias("rank"))

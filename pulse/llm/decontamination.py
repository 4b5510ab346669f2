"""Find and remove benchmark passages in training documents.

The benchmark's word windows form a hash set that every task gets by broadcast.  Each
document is read once: all its windows are looked up, and the words inside any hit are
marked.  Texts are compared by their words only, so case, punctuation and line breaks
don't hide a passage.

The set is only broadcast up to ``max_words`` benchmark words.  A larger benchmark is
dealt into that many more parts, and the documents pass through the parts one after the
other, each pass adding its hits to those before.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulse.llm.words import each_utf8

WINDOW_WORDS = 10
#: Benchmark words whose windows are broadcast at once: some hundred bytes each.
MAX_WORDS = 2_000_000

#: Letters of either case become lower case; other ASCII but digits separates words.
_NORMAL = bytes(
    c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32
    for c in range(256)
)
HITS = (
    "n_words long, spans array<struct<start:long,end:long>>, items array<string>, "
    "rest array<struct<start:long,length:long>>"
)


def normal_text(text: bytes | None) -> bytes:
    """``text`` in lower case, with blanks for all ASCII characters but letters and digits."""
    return (text or b"").translate(_NORMAL)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and all non-ASCII characters."""
    return normal_text(text).split()


@dataclass(frozen=True)
class Windows:
    """Hash set of benchmark windows, each with the items that hold it.

    ``anchors`` has the longest word of every window, with the number of words before it
    and the window's length.  Only document windows with such a word in that place have
    to be looked up.
    """

    items: dict[bytes, set[str]]
    anchors: dict[bytes, set[tuple[int, int]]]

    @staticmethod
    def of(texts: list[tuple[str, bytes]], size: int) -> Windows:
        items, anchors = defaultdict(set), defaultdict(set)
        for item, text in texts:
            words = words_of(text)
            length = min(size, len(words))
            for at in range(len(words) - length + 1) if words else ():
                window = words[at : at + length]
                items[b" ".join(window)].add(item)
                longest = max(window, key=len)
                anchors[longest].add((window.index(longest), length))
        return Windows(dict(items), dict(anchors))

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by windows that occur, joined where they touch, and their items."""
        ranges, items, anchors = [], set(), self.anchors
        for place in [i for i, word in enumerate(words) if word in anchors]:
            for before, length in anchors[words[place]]:
                start = place - before
                if start < 0 or start + length > len(words):
                    continue
                if held := self.items.get(b" ".join(words[start : start + length])):
                    ranges.append((start, start + length))
                    items |= held
        return merged(ranges), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as ranges that neither overlap nor touch, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    max_words: int = MAX_WORDS,
    hits_column: str = "hits",
) -> DataFrame:
    """Add to each document a struct ``hits`` with the benchmark passages it holds.

    ``hits.n_words`` is the document's number of words, ``hits.spans`` the word ranges
    (end exclusive) inside any occurrence of a benchmark window, and ``hits.items`` the
    benchmark items whose windows occur, as sorted strings.  For a document with hits,
    ``hits.rest`` has the byte ranges of its text outside them.  An item of fewer words
    than a window is one window itself.  A null text has no words; benchmark items
    without words or without an id match nothing.  ``hits_column`` gives the struct another
    name; a column of that name in ``docs`` is replaced.
    """
    known = benchmark.select(
        F.col(item_column).cast("string").alias("item"),
        F.col(item_text_column).cast("binary").alias("text"),
    ).where(F.col("item").isNotNull() & F.col("text").isNotNull())
    # A word takes two bytes at least, its separator included.
    size = known.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    parts = max(1, math.ceil(size / max_words / 3))
    part_of = F.pmod(F.xxhash64("item"), F.lit(parts))
    found = docs.withColumn(hits_column, F.lit(None).cast(f"struct<{_struct(HITS)}>"))
    for part in range(parts):
        items = [(r.item, bytes(r.text)) for r in known.where(part_of == part).collect()]
        windows = docs.sparkSession.sparkContext.broadcast(Windows.of(items, window_words))
        found = found.withColumn(hits_column, _scan(windows)(F.col(text_column), F.col(hits_column)))
    return found


def _struct(fields: str) -> str:
    for name in ("n_words", "spans", "items", "rest"):
        fields = fields.replace(f"{name} ", f"{name}:")
    return fields


def _scan(windows):
    """Function that looks up a document's windows.

    It counts as not deterministic, or Spark would read the texts once more for each filter
    on the hits, each time in another Python process.
    """

    @F.arrow_udf(HITS)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for text, old in zip(each_utf8(texts), before.to_pylist(), strict=True):
            words = words_of(text)
            spans, items = windows.value.hits(words)
            if old:
                spans = merged(spans + [(s["start"], s["end"]) for s in old["spans"]])
                items = items.union(old["items"])
            out.append(
                {
                    "n_words": len(words),
                    "spans": [{"start": s, "end": e} for s, e in spans],
                    "items": sorted(items),
                    "rest": [{"start": s, "length": n} for s, n in _outside(text, spans)],
                }
            )
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        rest = pa.struct([("start", pa.int64()), ("length", pa.int64())])
        kind = [
            ("n_words", pa.int64()),
            ("spans", pa.list_(span)),
            ("items", pa.list_(pa.string())),
            ("rest", pa.list_(rest)),
        ]
        return pa.array(out, pa.struct(kind))

    return scan.asNondeterministic()


def hit_words(hits: Column) -> Column:
    """Number of a document's words inside benchmark windows."""
    return F.aggregate(
        hits["spans"], F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"]
    )


def remove_passages(text: Column, hits: Column) -> Column:
    """Text without the passages in ``hits``; the rest stays as it is, character by character.

    A passage goes from the start of its first word to the end of its last.
    """
    whole = text.cast("binary")
    parts = F.transform(
        hits["rest"],
        lambda part: F.substring(whole, part["start"].cast("int") + 1, part["length"].cast("int")).cast("string"),
    )
    return F.when(F.size(hits["spans"]) > 0, F.array_join(parts, "")).otherwise(text)


def _outside(text: bytes | None, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Start and length, in bytes, of the parts of a text outside ranges of its words."""
    if not spans:
        return []
    plain, starts, ends, at = normal_text(text), [], [], 0
    for word in plain.split():
        at = plain.index(word, at)
        starts.append(at)
        ends.append(at := at + len(word))
    edges = [0, *(edge for start, end in spans for edge in (starts[start], ends[end - 1])), len(plain)]
    return [(a, b - a) for a, b in zip(edges[::2], edges[1::2], strict=True) if b > a]

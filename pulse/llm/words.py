"""Small text helpers that several operators share."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that separate words: the ASCII blanks.
BLANKS = r"\x20\x09-\x0D"

_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow column as UTF-8 bytes, without decoding them."""
    return texts.cast(pa.large_binary()).to_pylist()


def each_utf8(texts: pa.Array, at_once: int = 256) -> Iterator[bytes | None]:
    """The same as :func:`utf8`, a few texts at a time, which keeps memory low."""
    for at in range(0, len(texts), at_once):
        yield from utf8(texts.slice(at, at_once))


def lower_ascii(text: bytes) -> bytes:
    """``text`` with A-Z in lower case and every other byte as it was."""
    return text.translate(_LOWER)


def word_pieces(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text between ASCII blanks, in lists that cover about ``size`` bytes each."""
    at = 0
    while at < len(text):
        blank = _BLANK.search(text, at + size)
        end = blank.start() if blank else len(text)
        yield text[at:end].split()
        at = end


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; 0 for a null or blank text."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{BLANKS}]+", "w")
    return F.length(F.translate(marks, " \t\n\x0b\f\r", "")).cast("long")

"""Document fingerprints as Merkle trees over sections and paragraphs.

Blank lines separate sections, and line ends separate paragraphs.  A paragraph's hash is
taken from its text, a section's from its paragraphs' hashes, and the root's from the
sections' hashes.  Equal roots mean equal texts.  Where roots differ, equal branches can
be skipped, and the differing ones lead to the edited paragraphs.  Short hashes of each
paragraph's phrases tell how much of the texts is alike, even within one paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulse.llm.words import BLANKS

PHRASE_WORDS = 4


def merkle_tree(text: Column) -> Column:
    """Struct of a text's ``root``, ``sections``, ``paragraphs`` and ``phrases``.

    The first is a hexadecimal SHA-256 hash, the others are arrays of hashes: of each
    section, of each section's paragraphs, and of every four neighbouring words in each
    paragraph.  A paragraph of fewer words is one phrase.  Phrases overlap, so a word put
    in or taken out changes only those around it.  A null text has the tree of an empty one.
    """
    text = F.coalesce(text, F.lit(""))
    sections = F.split(text, "\n\n", -1)
    paragraphs = F.transform(
        sections, lambda s: F.transform(F.split(s, "\n", -1), lambda p: F.sha2(p, 256))
    )
    word, gap, more = f"[^{BLANKS}]++", r"[\x20\x09\x0B-\x0D]", PHRASE_WORDS - 1
    # Each match takes one word and looks ahead for the rest of the phrase.
    full = f"(?<![^{BLANKS}])(?=({word}(?:{gap}++{word}){{{more}}})){word}"
    short = f"(?<![^\\n]){gap}*+({word}(?:{gap}++{word}){{0,{more - 1}}}+){gap}*+(?![^\\n])"
    phrases = F.transform(
        F.concat(*(F.regexp_extract_all(text, F.lit(p), F.lit(1)) for p in (full, short))),
        lambda p: F.xxhash64(p),
    )
    # A section's hash can't be taken for a paragraph's: its input is a list of hashes.
    upper = F.transform(paragraphs, lambda hashes: F.sha2(F.array_join(hashes, ","), 256))
    return F.struct(
        F.sha2(F.array_join(upper, ";"), 256).alias("root"),
        upper.alias("sections"),
        paragraphs.alias("paragraphs"),
        F.array_distinct(phrases).alias("phrases"),
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases that two trees have in common: 1 for equal roots, 0 for nothing alike."""
    most = F.greatest(F.size(a["phrases"]), F.size(b["phrases"]), F.lit(1))
    shared = F.size(F.array_intersect(a["phrases"], b["phrases"]))
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(shared / most)


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Places ``(section, paragraph)`` of the new text's paragraphs that the old one lacks.

    Sections whose hash the old tree has are skipped as a whole.
    """
    known = F.flatten(old["paragraphs"])
    branches = F.transform(
        new["paragraphs"],
        lambda hashes, s: F.when(
            F.array_contains(old["sections"], F.element_at(new["sections"], s + 1)),
            F.array().cast("array<struct<section:int,paragraph:int>>"),
        ).otherwise(
            F.filter(
                F.transform(
                    hashes,
                    lambda h, p: F.when(
                        ~F.array_contains(known, h), F.struct(s.alias("section"), p.alias("paragraph"))
                    ),
                ),
                lambda place: place.isNotNull(),
            )
        ),
    )
    return F.flatten(branches)

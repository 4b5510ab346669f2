"""Alignment of documents by patience diff, on made-up lines."""

from __future__ import annotations

import random

import numpy as np

from pulse.llm import line_alignment

WORDS = 6


def blocks(lines: list[str]) -> set[tuple]:
    """All shortest runs of lines with enough words, from each line on."""
    found = set()
    for i in range(len(lines)):
        for end in range(i + 1, len(lines) + 1):
            if sum(len(line.split()) for line in lines[i:end]) >= WORDS:
                found.add(tuple(lines[i:end]))
                break
    return found


def made_up_texts(rng: random.Random) -> list[list[str]]:
    shared = [" ".join(f"s{i}.{k}" for k in range(rng.randint(1, 4))) for i in range(12)]
    texts = []
    for _ in range(25):
        lines = []
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(len(shared))
            lines += shared[at : at + rng.randint(1, 6)]
            lines += [f"u{rng.randrange(10**6)} x" for _ in range(rng.randint(0, 2))]
        texts.append(lines)
    return texts


def test_no_common_block_is_left_and_nothing_else_goes(spark):
    for seed in range(2):
        texts = made_up_texts(random.Random(seed))
        # The last columns share their names with those the operator uses.
        names = "doc_id long, text string, _id long, id long, removed string, row string"
        docs = spark.createDataFrame([(i, "\n".join(t), 7, 8, "x", "y") for i, t in enumerate(texts)], names)
        rows = line_alignment.remove_shared_blocks(docs, block_words=WORDS).collect()
        assert {(r._id, r.id, r.removed, r.row) for r in rows} == {(7, 8, "x", "y")}
        left = {r.doc_id: r.text.split("\n") if r.text else [] for r in rows}
        earlier: set[tuple] = set()
        known: set[str] = set()
        for i, text in enumerate(texts):
            assert not blocks(left[i]) & earlier, i
            earlier |= blocks(left[i])
            # Lines keep their order, and only those that an earlier text has can go.
            rest = iter(text)
            assert all(line in rest for line in left[i])
            assert {line for line in text if line not in known} <= set(left[i])
            known |= set(text)


def test_alignment_keeps_the_order_of_anchors_and_searches_the_gaps():
    a = [1, 2, 3, 9, 9, 9, 4, 5, 6, 7]
    b = [1, 2, 3, 0, 9, 9, 9, 0, 7, 4, 5, 6]
    ones = [np.ones(len(x), np.int32) for x in (a, b)]
    found = line_alignment.align(np.array(a), ones[0], np.array(b), ones[1], 3)
    assert found == [(0, 3), (3, 6), (6, 9)]


def test_a_block_out_of_order_is_found_if_it_is_the_only_one():
    a, b = [1, 2, 3, 10, 20], [10, 0, 20, 0, 1, 0, 1, 2, 3]
    ones = [np.ones(len(x), np.int32) for x in (a, b)]
    assert line_alignment.align(np.array(a), ones[0], np.array(b), ones[1], 3) == [(0, 3)]

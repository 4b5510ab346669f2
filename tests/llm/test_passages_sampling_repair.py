"""Repeated passages, target sampling and conversation repair against brute force.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulse.llm import conversation_repair, repeated_passages, target_sampling
from pulse.llm.conversation_repair import ENDS, Turn, cheapest, repair

DOCS = "doc_id long, text string, removed string, row string, id long, spans string"
#: Columns that share names with those the operators use themselves.
CLASH = ("x", "y", 7, "z")


def frame(spark, texts: list[tuple]):
    return spark.createDataFrame([(i, text, *CLASH) for i, text in texts], DOCS)


def passages(seed: int = 3) -> list[tuple]:
    """Texts that share passages of various lengths, also with themselves, and odd ones."""
    rng = random.Random(seed)
    shared = [[f"s{i}w{rng.randrange(50)}" for _ in range(n)] for i, n in enumerate((49, 50, 51, 80, 200))]
    texts = []
    for i in range(40):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += [f"u{rng.randrange(10**6)}" for _ in range(rng.randint(0, 60))]
            words += rng.choice(shared)[rng.choice((0, 0, 7)) :]
        texts.append((i, rng.choice((" ", "\n", " \t")).join(words)))
    texts += [(50, texts[3][1]), (51, texts[3][1]), (52, None), (53, ""), (54, " \n "), (55, "a " * 5000)]
    return texts + [(56, "a " * 300), (None, texts[3][1]), (57, "é " * 60), (58, texts[3][1].upper())]


def without_repeats(texts: list[tuple], window: int) -> dict[int, list[str]]:
    first: dict[tuple, int] = {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in texts if i is not None}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at : at + window]), i)
    kept = {}
    for i, found in words.items():
        lost = [False] * len(found)
        for at in range(len(found) - window + 1):
            if first[tuple(found[at : at + window])] < i:
                lost[at : at + window] = [True] * window
        kept[i] = [word for word, gone in zip(found, lost, strict=True) if not gone]
    return kept


@pytest.mark.parametrize("window", [50, 7])
def test_repeated_passages_go_from_all_but_the_first_document(spark, window):
    texts = passages()
    docs = frame(spark, texts)
    rows = repeated_passages.remove_repeated_passages(docs, window_words=window)
    assert rows.columns == ["doc_id", "text", "row", "id", "spans", "removed"]
    got = {r.doc_id: r for r in rows.collect()}
    assert len(got) == len(texts)
    for i, kept in without_repeats(texts, window).items():
        assert re.findall(r"[^\x20\x09-\x0D]+", got[i].text or "") == kept, i
        assert (got[i].row, got[i].id, got[i].spans) == CLASH[1:]
    assert got[52].text is None and got[None].text == texts[3][1]


def test_a_full_bitmap_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MAX_BITS", 1 << 15)
    monkeypatch.setattr(repeated_passages, "MOST_BROADCAST", 0)
    monkeypatch.setattr(repeated_passages.Bitmap, "has", lambda self, hashes: hashes == hashes)
    texts = passages(4)
    rows = repeated_passages.remove_repeated_passages(frame(spark, texts)).collect()
    kept = without_repeats(texts, 50)
    assert all((r.text or "").split() == kept[r.doc_id] for r in rows if r.doc_id not in (None, 57))


def test_run_hashes_depend_on_the_words_alone():
    import numpy as np

    words = np.array([3, 1, 4, 1, 5, 9, 2, 6, 3, 1, 4, 1, 5, 9], np.uint64)
    for length in range(1, 7):
        hashes = repeated_passages.run_hashes(words, length)
        assert len(hashes) == 15 - length
        assert len(set(hashes.tolist())) == len({tuple(words[i : i + length]) for i in range(15 - length)})
        assert hashes[0] == hashes[8]
    assert len(repeated_passages.run_hashes(words, 15)) == 0


def test_passages_of_empty_tables_and_tables_without_texts(spark):
    for rows in ([], [(1, None), (None, "a")]):
        assert repeated_passages.remove_repeated_passages(frame(spark, rows)).count() == len(rows)


def runs(text: str | None) -> tuple[int, list[int]]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in found]


def test_weights_scores_and_ranks_equal_a_plain_count(spark):
    rng = random.Random(5)
    vocabulary = [f"W{i}" for i in range(300)] + ["É", "x-y", "z!"]
    texts = [(i, " ".join(rng.choices(vocabulary[i % 200 :], k=rng.randint(0, 90)))) for i in range(300)]
    texts += [(400, None), (401, ""), (402, "one two " * 700_000), (403, "?!"), (None, "w1 " * 30)]
    target = [" ".join(rng.choices(vocabulary[200:], k=50)) for _ in range(20)] + [None]
    docs, wanted = Counter(), Counter()
    for _, text in texts:
        docs.update(runs(text)[1])
    for text in target:
        wanted.update(runs(text)[1])
    n_docs, n_wanted = docs.total() + 10000, wanted.total() + 10000
    gain = {
        b: math.floor(1000 * math.log((wanted[b] + 1) * n_docs / ((docs[b] + 1) * n_wanted))) for b in docs
    }
    expected, long_enough = {}, []
    for i, text in texts:
        n_words, found = runs(text)
        weight = sum(gain[b] for b in found)
        name = f"42:{'' if i is None else i}"
        chance = (int(hashlib.sha256(name.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
        if n_words >= 20:
            long_enough.append(i)
    long_enough.sort(key=lambda i: (-expected[i][2], i is None, i))
    for rank, i in enumerate(long_enough[: 30 * len(long_enough) // 100], 1):
        expected[i][3] = rank

    rows = target_sampling.resample(
        frame(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"), percent=30
    )
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in rows.collect()} == expected


def test_equal_rows_are_numbered_without_gaps(spark):
    rows = spark.range(4000).select((F.col("id") % 3).alias("score"))
    numbered = target_sampling.number_rows(rows, [F.desc("score")]).collect()
    assert sorted(r["rank"] for r in numbered) == list(range(1, 4001))
    assert [r.score for r in sorted(numbered, key=lambda r: r["rank"])] == sorted(
        [i % 3 for i in range(4000)], reverse=True
    )


def test_sampling_from_empty_tables(spark):
    none, texts = frame(spark, []), frame(spark, [(1, "a b")])
    assert target_sampling.resample(none, texts).count() == 0
    assert target_sampling.resample(texts, none).first().n_features == 3


def all_repairs(turns: list[Turn]) -> tuple[int, str]:
    """Cheapest price and first edits in the alphabet, by trying all edits up to that price."""
    best = (4 * len(turns), "D" * len(turns))

    def go(at: int, roles: str, cost: int, audit: str) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        for role in "ua":
            go(at, roles + role, cost + 3, audit + "I")
        if at < len(turns):
            go(at + 1, roles, cost + 4, audit + "D")
            if turns[at].fault not in ("blank", "duplicate"):
                more = 3 if turns[at].fault else 0
                go(at + 1, roles + (turns[at].initial or "?"), cost + more, audit + "K")
                for role in "ua":
                    go(at + 1, roles + role, cost + more + 3, audit + "R")

    go(0, "", 0, "")
    return best


def made_up_turns(rng: random.Random, count: int) -> list[Turn]:
    faults = (None, None, None, "truncated", "blank", "duplicate")
    return [Turn(rng.choice(("s", "u", "u", "a", "a", "t", "")), rng.choice(faults), {}) for _ in range(count)]


def test_repairs_are_the_cheapest_of_all():
    rng = random.Random(1)
    for _ in range(150):
        turns = made_up_turns(rng, rng.randint(0, 4))
        assert cheapest(turns, {"": (0, "")}, ENDS)[0] == all_repairs(turns)


def test_blocks_don_t_change_repairs():
    rng = random.Random(2)
    for _ in range(200):
        turns = made_up_turns(rng, rng.randint(0, 40))
        whole = [(letter, speaker) for letter, _, speaker in repair(turns)]
        for size in (1, 2, 7):
            assert [(letter, speaker) for letter, _, speaker in repair(turns, size)] == whole


def test_repaired_conversations_and_reports(spark):
    rows = [
        (1, 0, "user", "Hello.", "x"),
        (1, 1, "assistant", "Good day.", "x"),
        (1, 1, "assistant", "Good day.", "x"),
        (1, 4, "assistant", "And now", "x"),
        (2, None, None, None, None),
        (None, 1, "system", "Be kind.", None),
        (None, 2, "user", "Yes? \n", None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seen string")
    edits = conversation_repair.repair_conversations(turns)
    lines = {
        (r.conv_id, r.place): (r.edit, r.fault, r.role, r.text) for r in edits.collect()
    }
    assert lines == {
        (1, 0): ("K", None, "user", "Hello."),
        (1, 1): ("K", None, "assistant", "Good day."),
        (1, 2): ("D", "duplicate", None, None),
        (1, 3): ("D", "truncated", None, None),
        (2, 0): ("D", "blank", None, None),
        (None, 0): ("K", None, "system", "Be kind."),
        (None, 1): ("K", None, "user", "Yes? \n"),
        (None, 2): ("I", None, "assistant", ""),
    }
    reports = {r.conv_id: r for r in conversation_repair.repair_reports(edits).collect()}
    assert (reports[1].gaps, reports[1].illegal, reports[1].cost, reports[1].audit) == (2, 2, 8, "KKDD")
    text = "system:Be kind.\nuser:Yes? \n\nassistant:"
    assert reports[None].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    none = conversation_repair.repair_conversations(turns.limit(0))
    assert conversation_repair.repair_reports(none).count() == 0

"""Text operators against brute force, round trips and held-out rows, on small made-up tables."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulse.llm import (
    decontamination,
    jobs,
    line_alignment,
    merkle,
    mixture,
    preferences,
    rendezvous,
    simhash,
    token_files,
    toxicity,
    url_templates,
)
from tests.conftest import scale_dir

DOCS = "doc_id long, text string, source string, hits string"
#: Made up for the tests: nulls, blank and repeated texts, one long text, a clashing column.
ODD = [
    (None, "one two three four five", "a", "x"),
    (1, None, "a", None),
    (2, "", None, None),
    (3, " \n\t ", "b", None),
    (4, "one two three four five", "b", "x"),
    (4, "one two three four five", "b", "x"),
    (5, "word " * 30000, "b", None),
    (6, "Émile ÉMILE 😀 x", None, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def components(fingerprints: list[int], distance: int) -> dict[int, int]:
    """Smallest fingerprint reachable from each, by comparing all pairs."""
    label = {f: f for f in fingerprints}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("distance", [3, 4])
@pytest.mark.parametrize("crowded", [2, 128])
def test_links_connect_the_same_fingerprints_as_all_pairs(spark, monkeypatch, distance, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(distance)
    found = set()
    for _ in range(12):
        seed = rng.getrandbits(64)
        for _ in range(12):
            flipped = seed
            for bit in rng.sample(range(64), rng.randint(0, 6)):
                flipped ^= 1 << bit
            found.add(flipped - 2**64 if flipped >> 63 else flipped)
    table = spark.createDataFrame([(f,) for f in found], "fingerprint long")
    links = simhash.link(table, distance)
    from pulse.llm.components import connected_components

    got = {r.node: r.component for r in connected_components(links).collect()}
    expected = components(sorted(found), distance)
    assert {f: got.get(f, f) for f in found} == expected


def test_fingerprint_is_the_majority_of_each_bit():
    import xxhash

    words = [f"W{i % 7}x{i}" for i in range(50)]
    shingles = [" ".join(words[i : i + 4]).lower().encode() for i in range(47)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 47)
    assert simhash.fingerprint("  ".join(words).encode()) % 2**64 == bits
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"One two") % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)


def test_near_duplicates_of_odd_rows(odd, empty):
    rows = simhash.near_duplicates(odd).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in rows) == [
        ("1", 1), ("2", 1), ("3", 1), ("4", 4), ("4", 4), ("5", 5), ("6", 6), ("None", 4)
    ]
    assert simhash.near_duplicates(empty).count() == 0


def test_benchmark_passages_are_found_in_one_part_or_many(spark, odd, empty):
    rng = random.Random(1)
    word = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(word, k=rng.choice([3, 12, 25])))) for i in range(20)]
    items += [(20, None), (None, "w1 w2"), (21, " .. ")]
    docs = []
    for i in range(60):
        body = rng.choices(word, k=80)
        if i % 2:
            body[30:30] = items[i % 20][1].split()[: rng.choice([9, 10, 25])]
        docs.append((i, ", ".join(body).upper()))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = (text or "").replace(".", " ").split()
        size = min(10, len(words))
        for at in range(len(words) - size + 1) if words and item is not None else ():
            windows.setdefault(tuple(words[at : at + size]), set()).add(str(item))
    expected = {}
    for i, text in docs:
        words, hit, held = text.lower().replace(",", "").split(), set(), set()
        for window, of in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    held |= of
        expected[i] = (len(hit), sorted(held))
    for most in (decontamination.MAX_WORDS, 40):
        found = decontamination.find_benchmark_passages(table, bench, max_words=most)
        rows = found.select("doc_id", decontamination.hit_words(F.col("hits")).alias("n"), "hits.items")
        assert {r.doc_id: (r.n, r["items"]) for r in rows.collect()} == expected
    cut = found.select(decontamination.remove_passages(F.col("text"), F.col("hits")).alias("text"))
    assert sum(len(r.text.split()) for r in cut.collect()) < sum(len(t.split()) for _, t in docs)
    assert decontamination.find_benchmark_passages(odd, bench).count() == len(ODD)
    assert decontamination.find_benchmark_passages(empty, bench.limit(0)).count() == 0


def test_mixture_meets_targets_and_agrees_when_run_again(spark, odd, empty):
    docs = jobs.table(spark, scale_dir("sf0.01"), "documents")
    plan = mixture.plan_mixture(docs).toPandas()
    plan["taken"] = plan["size"] * plan.draws.map(len)
    by_source = plan.groupby("source_size").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert ((by_source.taken - by_source.target).abs() <= by_source["size"] + 50).all()
    assert plan.draws.map(len).max() <= 2
    assert abs(plan.groupby("source_size").target.first().sum() - 1.5 * plan["size"].sum()) < 1e6
    again = mixture.plan_mixture(docs.repartition(5)).toPandas()
    assert set(zip(plan.doc_id, plan.draws.map(tuple))) == set(zip(again.doc_id, again.draws.map(tuple)))
    assert mixture.plan_mixture(odd).count() == len(ODD)
    assert mixture.plan_mixture(empty).count() == 0
    assert mixture.mix(odd).columns == [*odd.columns, "shard"]


def test_sources_are_drawn_in_ranges_of_ranges(spark, monkeypatch):
    monkeypatch.setattr(mixture, "FAN_OUT", 4)
    quotas = spark.range(1, 71).selectExpr("CAST(id AS INT) AS source_number", "id % 13 * 10 AS quota")
    dealt = mixture.shard_quotas(quotas, 5).toPandas()
    given = dealt.groupby("source_number")["blocks"].sum().to_dict()
    assert given == {r.source_number: r.quota for r in quotas.collect()}
    shards = dealt.groupby("shard")["blocks"].sum()
    assert len(shards) == 5 and shards.max() - shards.min() <= 1
    assert (dealt["blocks"] >= 0).all()
    # Each shard's part of a large quota is near a fifth.
    large = dealt[dealt["source_number"].map(given) == 120]["blocks"]
    assert 4 < large.min() and large.max() < 48


def test_columns_that_are_named_like_added_ones_do_no_harm(spark):
    # Made-up rows; the names are those that the operators use or add.
    names = ("shard", "slot", "before", "key", "record", "hits", "row", "size", "number", "Draws", "_row", "_order")
    docs = spark.range(40).selectExpr(
        "id AS doc_id", "concat('text ', id, ' a b c') AS text", "'s' AS source", *(f"'own' AS {n}" for n in names)
    )
    own = sorted(tuple(r) for r in docs.collect())

    def kept(frame, *replaced):
        assert len(set(frame.columns)) == len(frame.columns)
        rest = [F.lit("own").alias(n) if n in replaced else F.col(n) for n in docs.columns]
        return sorted({tuple(r) for r in frame.select(*rest).collect()})

    sharded = rendezvous.assign_shards(docs)
    assert kept(sharded, "shard", "slot") == own
    assert sharded.agg(F.sum("slot")).first()[0] is not None
    assert kept(mixture.mix(docs, total=2.0), "shard") == own
    assert kept(mixture.mix(docs, total=2.0, shard_column="to")) == own


def test_rows_without_an_id_of_their_own_stay_in_the_corpus(spark):
    # Made-up texts: ids are null, shared by different texts, or of exact copies.
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(60)]
    ids = [None] * 20 + [7] * 20 + list(range(100, 120))
    rows = [(i, t, "a") for i, t in zip(ids, texts)]
    copies = [(None, texts[0], "a"), (7, texts[25], "a"), (50, texts[45], "a"), (None, texts[50], "a")]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string, source string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    best = [*rows[:45], copies[2], *rows[46:]]
    assert sorted(kept, key=str) == sorted(best, key=str)
    mixed = mixture.mix(docs, total=2.0).groupBy("doc_id", "text").count().collect()
    assert {(r.doc_id, r.text): r["count"] for r in mixed} == {
        key: 2 * n for key, n in Counter((i, t) for i, t, _ in rows + copies).items()
    }
    part = mixture.mix(docs, total=1.5).count()
    assert abs(part - 1.5 * docs.count()) <= 2


def test_shard_quotas_are_exact_and_shards_even(spark):
    quotas = spark.createDataFrame([(1, 400), (2, 3000), (3, 0), (4, 1)], "source_number int, quota long")
    dealt = mixture.shard_quotas(quotas, 7).toPandas()
    assert dealt.groupby("source_number").blocks.sum().tolist() == [400, 3000, 0, 1]
    sums = dealt.groupby("shard").blocks.sum()
    assert len(sums) == 7 and sums.max() - sums.min() <= 1


@pytest.mark.parametrize("words_apart", [False, True])
def test_token_files_round_trip(spark, odd, empty, words_apart):
    from tokenizers import Tokenizer

    from pulse.functions.storage import fresh_path

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    tokenizer = Tokenizer.from_file(vocabulary)
    folder = fresh_path(spark, "tokens")
    token_files.write_token_files(odd, folder, vocabulary, words_apart=words_apart)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text, *_) in zip(rows, ODD, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        checksum = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), checksum)
        start += len(ids)
    folder = fresh_path(spark, "tokens")
    token_files.write_token_files(empty, folder, vocabulary)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_new_words_keep_their_ids_over_many_lines():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    # Made-up words, more than are encoded in one line, and some of them again.
    words = [f"É{i}-wört{i % 7}" for i in range(3 * token_files._WORDS_AT_ONCE + 1)]
    texts = [" ".join(words[:700]).encode(), " ".join(words[::-1]).encode()]
    encode = token_files._WordEncoder(tokenizer, 2)
    assert list(encode(texts)) == token_files._encode_texts(tokenizer, 2, texts)
    assert list(encode(texts[:1])) == token_files._encode_texts(tokenizer, 2, texts[:1])


def test_toxicity_on_held_out_rows_and_misspellings(odd, spark):
    # The insults and all other words are made up for the test.
    rng = random.Random(3)
    clean = ["".join(rng.choices(["ta", "mi", "ro", "len", "su"], k=3)) for _ in range(300)]
    texts, labels = [], []
    for i in range(600):
        words = rng.choices(clean, k=60)
        if i % 3 == 0:
            words[7] = "grumblewort" + rng.choice(["", "s", "y", "ish"])
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.fit(texts[:400], labels[:400])
    scores = model.scorer()
    right = sum((model.probability(t, scores) >= 0.5) == y for t, y in zip(texts[400:], labels[400:]))
    assert right >= 190
    unseen = " ".join(clean[:60])
    assert model.probability(f"{unseen} grumbelwort", scores) > model.probability(unseen, scores)
    values = odd.select(toxicity.toxicity(model, F.col("text")).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in values)
    assert toxicity.fit([], []).probability(None, toxicity.fit([], []).scorer()) == 0.5


def test_shards_are_gapless_and_growth_moves_rows_only_to_the_new_shard(spark, odd, empty):
    rows = rendezvous.assign_shards(spark.range(5000).withColumnRenamed("id", "doc_id"))
    more = rendezvous.rendezvous_shard(F.col("doc_id"), [1.0] * 17)
    table = rows.withColumn("grown", more).toPandas()
    assert set(table[table.shard != table.grown].grown) == {16}
    for _, slots in table.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots))) and 200 < len(slots) < 430
    assert rendezvous.assign_shards(odd).count() == len(ODD)
    assert rendezvous.assign_shards(empty).count() == 0


def test_common_blocks_go_from_the_later_document(spark, odd, empty):
    passage = "\n".join(" ".join(f"p{i}w{j}" for j in range(30)) for i in range(3))
    short = " ".join(f"s{j}" for j in range(20))
    docs = [(1, f"first\n{passage}\n{short}"), (2, f"own line\n{short}\n{passage}\nend"), (3, short)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_alignment.remove_shared_blocks(table).collect()}
    assert got == {1: (docs[0][1], 0), 2: (f"own line\n{short}\nend", 3), 3: (short, 0)}
    assert line_alignment.remove_shared_blocks(odd).count() == len(ODD)
    assert line_alignment.remove_shared_blocks(empty).count() == 0


def left_of_last(spark, *texts: str) -> str:
    """What is left of the last text next to the earlier ones."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = line_alignment.remove_shared_blocks(docs).collect()
    return next(r.text for r in rows if r.doc_id == len(texts) - 1)


def line(name: str, words: int) -> str:
    return " ".join(f"{name}{i}" for i in range(words))


def test_repeated_and_reordered_blocks_go_and_so_do_those_that_close_up(spark):
    p, x, y = line("p", 60), line("x", 60), line("y", 60)
    assert left_of_last(spark, f"{p}\n{p}\nu", f"{p}\nv\nu") == "v\nu"
    assert left_of_last(spark, f"{x}\n{y}", f"{y}\nown\n{x}") == "own"
    a, b = line("a", 30), line("b", 30)
    assert left_of_last(spark, f"{a}\n{b}\nown\n{p}", f"start\n{a}\n{p}\n{b}\nend") == "start\nend"
    rows = [(1, p), (2, f"{p}\nown"), (2, f"own\nother\n{x}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.text for r in line_alignment.remove_shared_blocks(docs).collect()}
    assert got == {p, "own", rows[2][1]}


def test_a_passage_goes_whose_halves_were_in_different_documents_before(spark):
    a, b = line("a", 40), line("b", 40)
    assert left_of_last(spark, a, b, f"{a}\n{b}", f"{a}\n{b}\nown") == "own"


def test_blocks_of_short_lines_and_texts_without_blanks_go(spark):
    # Made-up texts: a menu, Chinese characters in a row, and one long string.
    menu = "\n".join(f"dish {i} " for i in range(30))
    assert left_of_last(spark, menu, f"{menu}\nown") == "own"
    characters = "".join(chr(0x4E00 + 7 * i) for i in range(120))
    assert left_of_last(spark, characters, f"own\n{characters}") == "own"
    assert left_of_last(spark, "0123456789" * 300, "0123456789" * 300) == ""
    assert left_of_last(spark, characters[:60], characters[:60]) == characters[:60]


def test_a_repeated_id_gives_the_classifier_one_text(spark, monkeypatch):
    # Made-up texts and labels.
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(50)] + [(2, "other")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: (texts, labels))
    assert toxicity.train(docs, labels) == (["text 0", "other"], [1, 0])


def test_thousands_of_sources_meet_their_targets(spark):
    docs = spark.range(2000 * 64).selectExpr("id AS doc_id", "repeat('w ', 20) AS text", "id % 2000 AS source")
    plan = mixture.plan_mixture(docs).withColumn("taken", F.col("size") * F.size("draws"))
    number = F.col("doc_id") % 2000
    sums = plan.groupBy(number).agg(F.first("target").alias("target"), F.sum("taken").alias("taken"))
    error = F.abs(F.col("taken") / F.col("target") - 1)
    assert sums.agg(F.max(error)).first()[0] < 0.06


def test_merkle_trees_find_edits(spark, odd):
    texts = [("a b c d\ne f g h\n\ni j k l m", "a b c d\ne f X h\n\ni j k l m"), ("", None), ("a\n\nb", "a\nb")]
    trees = spark.createDataFrame(texts, "old string, new string").select(
        merkle.merkle_tree(F.col("old")).alias("a"), merkle.merkle_tree(F.col("new")).alias("b")
    )
    rows = trees.select(
        (F.col("a.root") == F.col("b.root")).alias("equal"),
        merkle.likeness(F.col("a"), F.col("b")).alias("near"),
        merkle.edited_paragraphs(F.col("a"), F.col("b")).alias("edits"),
    ).collect()
    assert [r.equal for r in rows] == [False, True, False]
    assert rows[0].near == 0.75 and rows[1].near == 1.0
    assert [tuple(e) for e in rows[0].edits] == [(0, 1)]
    assert odd.select(merkle.merkle_tree(F.col("text")).alias("t")).where("t.root is null").count() == 0


def test_a_word_put_in_or_taken_out_leaves_texts_alike(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(w) for w in (words, ["new", *words], words[1:], words[:90] + words[91:], words[::-1])]
    trees = spark.createDataFrame([(texts[0], t) for t in texts[1:]], "old string, new string").select(
        merkle.likeness(merkle.merkle_tree(F.col("old")), merkle.merkle_tree(F.col("new"))).alias("near")
    )
    added, first, middle, reverse = (r.near for r in trees.collect())
    assert min(added, first, middle) > 0.95 and reverse == 0
    phrases = F.size(merkle.merkle_tree(F.lit(" a b\n\nc  d e f g \n \nh"))["phrases"])
    assert spark.range(1).select(phrases).first()[0] == 4


def test_preferences_share_their_common_turns_once(spark):
    # Made-up conversations.
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 1, "assistant", "hello"), (2, 0, None, None)]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (1, 2, "user", "why"), (2, 0, None, None), (3, 0, "user", "x")]
    rows = preferences.format_preferences(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)
    ).orderBy("conv_id").collect()
    assert [r.conv_id for r in rows] == [1, 2]
    assert rows[0].prompt == "<|user|>\nhi<|end|>\n"
    assert [tuple(s) for s in rows[0].chosen] == [("<|assistant|>\nhello<|end|>\n", True)]
    assert [s.learn for s in rows[0].rejected] == [True, False]
    assert rows[1].chosen == rows[1].rejected == []


def test_url_rules_and_templates(spark):
    urls = ["https://A.example.org/en/12?x", "http://x.com/fr/1#t", "no url", None, "http://example.org/es/1"]
    urls += [f"http://shop.com/{'de' if i % 2 else 'fr'}/{i}" for i in range(60)] + ["http://shop.com/de?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_templates.judge_urls(pages).collect()}
    assert got[0] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert got[1] == ("x.com", "/fr/1", "com/fr/", "allow")
    assert got[2][:3] == got[3][:3] == ("", "", None)
    assert got[4][2:] == ("example.org/es/", "block")
    assert got[65] == ("shop.com", "/de", None, "block")
    assert url_templates.judge_urls(pages.limit(0)).count() == 0

"""Each corpus operator on small made-up rows, against a plain computation, with odd rows among them."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import (
    decontamination, language_model, mixing, quality, repeats, reputation, sharding, templates, text, tokens,
)
from eventide.llm.text import BROADCAST_BYTES, KEY_BYTES, copied_if_small
from eventide.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, key int, size string, row int"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented word salad: copies, near copies, null, empty, blank, short and very long texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 120))) for _ in range(40)]
    near = texts[0].split()
    near[3] = "changed"
    texts += [texts[0], texts[0].upper(), " ".join(near), texts[1] + "\n" + texts[2], "x " * 9000, "", " \t\n", "one two", "One  two"]
    rows = list(enumerate(texts))
    return rows + [rows[4], (None, texts[0]), (None, None), (900, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", None if i and i % 3 == 0 else "s", 1, "x", 2) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


def test_scores_equal_a_plain_model(docs, rows, empty):
    scored = language_model.score_texts(docs, F.col("doc_id") % 5 == 0, pull=10.0).collect()
    single, pairs = Counter(), Counter()
    for i, text in rows:
        if i is not None and i % 5:
            symbols = [b"", *words(text), b""]
            single.update(symbols[1:])
            pairs.update(zip(symbols, symbols[1:]))
    total, types = single.total(), len(single)
    alone = lambda w: (single[w] + 1) / (total + types + 1)
    want = []
    for i, text in rows:
        symbols = [b"", *words(text), b""]
        score = sum(math.log10((pairs[a, b] + 10 * alone(b)) / (single[a] + 10)) for a, b in zip(symbols, symbols[1:]))
        want.append((str(i), len(symbols) - 1, total, round(sum(math.log10(alone(w)) for w in symbols[1:]), 5), round(score, 5)))
    got = [(str(r.doc_id), r.n_tokens, r.train_tokens, round(r.base_score, 5), round(r.score, 5)) for r in scored]
    assert sorted(got) == sorted(want)
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def test_large_key_tables_are_not_copied(spark):
    # A copied key takes about 80 bytes of the driver's memory, several times over while it is sent.
    spark.range(1_000_000).write.parquet(folder := run_folder(spark, "keys"))
    keys = spark.read.parquet(folder)
    assert keys.count() * KEY_BYTES > BROADCAST_BYTES
    hinted = lambda frame: "ResolvedHint" in frame._jdf.queryExecution().analyzed().toString()
    assert not hinted(copied_if_small(keys, KEY_BYTES))
    assert hinted(copied_if_small(keys.where("id < 1000"), KEY_BYTES))


def test_passages_are_found_with_changed_words(spark, docs, rows, empty):
    passage = rows[7][1].split()[5:25]
    passage[9] = "other"
    tests = spark.createDataFrame([(1, " ".join(passage)), (2, "too short"), (3, None), (4, "q w e r t z u i o p a s d f g h j k")], "item_id long, text string")
    found = decontamination.find_overlaps(docs, tests).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(7, 1)}
    assert (found[0].first_word, found[0].last_word) == (5, 24)
    assert decontamination.drop_leaked(docs, tests).count() == docs.count() - 1
    assert decontamination.find_overlaps(empty, tests).count() == 0
    assert decontamination.find_overlaps(docs, tests.limit(0)).count() == 0


def test_two_changed_words_anywhere_in_a_short_passage(spark):
    # Made-up passages of 13 words in other words, with every choice of one, two or three changed words.
    passage = [f"p{i}" for i in range(13)]
    changes = [c for n in (1, 2, 3) for c in itertools.combinations(range(13), n)]
    texts = [" ".join(["before", *("changed" if i in c else w for i, w in enumerate(passage)), "after"]) for c in changes]
    # Every fifth word of a long passage differs.
    long = [f"l{i}" for i in range(60)]
    texts.append(" ".join("changed" if i % 5 == 4 else w for i, w in enumerate(long)))
    tests = spark.createDataFrame([(1, " ".join(passage)), (2, " ".join(long))], "item_id long, text string")
    found = decontamination.find_overlaps(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tests).collect()
    expected = {(i, 1, 1, 13) for i, c in enumerate(changes) if len(c) < 3}
    assert {(r.doc_id, r.item_id, r.first_word, r.last_word) for r in found if r.item_id == 1} == expected
    assert [r.doc_id for r in found if r.item_id == 2] == [len(changes)]


def test_token_counts_equal_the_library(docs, empty):
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = ["<s> a </s>", "  two  blanks ", "日本 🎉🎉", "ab" * 700, "\n\n\t"]
    more = docs.sparkSession.createDataFrame([(i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    for r in tokens.count_tokens(docs.select("doc_id", "text").union(more), model).collect():
        assert r.n_tokens == len(library.encode(r.text or "")) and r.n_bytes == len((r.text or "").encode())
    assert tokens.count_tokens(empty, model).count() == 0


def test_repeated_strings_equal_a_scan(docs, rows, empty):
    seen, want = set(), Counter()
    order = sorted(((i is None, i or 0, t or "") for i, t in rows))
    for missing, i, text in order:
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        want[None if missing else i, len(data), bytes(b for b, g in zip(data, gone) if not g)] += 1
    got = Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert got == want
    assert repeats.remove_repeats(empty).count() == 0


def test_long_runs_without_blanks_take_seconds():
    import time

    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library, merges = sentencepiece.SentencePieceProcessor(model_proto=model), tokens.MergeTable(model)
    rng = random.Random(6)
    runs = ["".join(rng.choices(letters, k=n)) for letters in ("abcdefghijklmnopqrstuvwxyz", "ab", "日本語のété🎉", "e") for n in (401, 5000)]
    million = "".join(rng.choices("etaoinshrdlu", k=1_000_000))
    start = time.monotonic()
    for text in [*runs, million]:
        assert merges.count(merges.split(text)).sum() == len(library.encode(text))
    assert time.monotonic() - start < 60


@pytest.mark.parametrize("length", [33, 100, 101, 102, 103, 130])
def test_strings_that_differ_in_one_byte_are_told_apart(length):
    import numpy as np

    rng = random.Random(length)
    string = [rng.randrange(256) for _ in range(length)]
    for place in range(length):
        other = string.copy()
        other[place] ^= 1
        data = np.array(string + other + string, np.uint8)
        starts = np.flatnonzero(repeats.repeated_strings(data, np.array([length] * 3), length)).tolist()
        assert starts == [2 * length]


def test_shards_are_even_and_gapless(docs, empty):
    placed = sharding.shard_by_bytes(docs.where("length(text) < 9000 or text is null"), shards=4).collect()
    sizes, slots = Counter(), {}
    for r in placed:
        assert r.size == len((r.text or "").encode()) + 8
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) - min(sizes.values()) < 2 * max(r.size for r in placed)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(empty).count() == 0


def test_a_mix_meets_its_targets(spark, empty):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 9), "en", rng.choice(["a", "b", "c", None]), 1, "x", 2) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs).groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"),
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"),
    ).collect()
    total = sum(r["size"] for r in mixed)
    assert abs(sum(r.target for r in mixed) - 1.5 * total) < 1
    for r in mixed:
        assert abs(r.taken - r.target) <= 20 and r.most <= 2 and r.target <= 2 * r["size"]
    assert mixing.take_mix(docs).columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_measures_and_certified_rules(spark, docs, empty):
    text = "a b c d a b c\n\n%% x1\n%% x1\n \nA"
    one = spark.createDataFrame([(text,), (None,)], "text string")
    got = [tuple(r) for r in quality.with_measures(one, F.col("text")).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()]
    assert got == [(12, 16, 4, 1, 6), (0, 0, 0, 0, 0)]
    rows = [(i, "fine words stand here in peace " + str(i), "en") for i in range(2500)] + [(9000 + i, "## %% ## %%", "en") for i in range(20)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = corpus.select("doc_id", (F.col("doc_id") < 9000).cast("int").alias("quality"))
    kept = quality.judge_quality(corpus, labels).groupBy((F.col("doc_id") < 9000).alias("good"), "kept").count().collect()
    assert sorted(tuple(r) for r in kept) == [(False, False, 20), (True, True, 2500)]
    assert quality.judge_quality(docs, labels.limit(0)).where("kept").count() == docs.count()
    assert quality.judge_quality(empty, labels).count() == 0
    tail = spark.range(1).select(quality.binomial_tail(F.lit(3).cast("long"), F.lit(50).cast("long"), 0.1)).first()[0]
    assert tail == pytest.approx(sum(math.comb(50, k) * 0.1**k * 0.9 ** (50 - k) for k in range(4)))


def test_urls_follow_rules_then_reputation(spark):
    pages = [("http://WWW.Example.com/en/x?q", "allow"), ("http://example.com/en/1", "block"), ("http://a.example.com/fr", "allow"),
             ("https://x.net/es/", "block"), ("https://bad.org/1#t", "block"), ("https://new.good.org/", "allow"), ("no url", "allow"), (None, "allow")]
    outcomes = [(f"http://bad.org/{i}", True) for i in range(60)] + [(f"http://good.org/{i}", False) for i in range(300)] + [(None, None)]
    judged = reputation.judge_urls(
        spark.createDataFrame(pages, "url string, host string"), spark.createDataFrame(outcomes, "url string, bad boolean"), reputation.PAGE_RULES)
    verdicts = {r.url: (r.host, r.path, r.verdict) for r in judged.collect()}
    assert {u: v[2] for u, v in verdicts.items()} == dict(pages)
    assert verdicts["http://WWW.Example.com/en/x?q"][:2] == ("www.example.com", "/en/x") and verdicts[None][:2] == ("", "")


def test_pages_take_the_label_of_the_document_they_show(spark, scratch):
    ends = ["", ".html", "/", "?page=2", "#top"]
    pages = [(i, f"http://{'bad' if i < 60 else 'good'}.example.edu/en/{1000 - i}{ends[i % 5]}") for i in range(360)] + [(1000, "http://good.example.edu/"), (1001, None)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    labels = [(1000 - i, int(i >= 60), 0) for i in range(360)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    verdicts = {r.page_id: r.verdict for r in reputation.page_verdicts(spark, scratch).collect()}
    assert verdicts == {i: "block" if i < 60 else "allow" for i, _ in pages}


def test_template_lines_stay_once(spark, docs, empty):
    # Made-up page footers with a number that varies.
    rows = [(i, f"own words {'abcdefgh'[i]} here\nshown to you {i} times by our shop") for i in range(8)] + [(99, None), (None, "")]
    cleaned = {r.doc_id: r for r in templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cleaned[0].text == rows[0][1] and cleaned[0].n_dropped == 0
    assert all(cleaned[i].text == rows[i][1].split("\n")[0] and cleaned[i].n_dropped == 1 for i in range(1, 8))
    assert cleaned[99].text is None and cleaned[None].text == ""
    assert templates.drop_template_lines(empty).count() == 0


def test_long_lines_recur_from_two_documents_on(spark):
    # Made-up passages of 60 words, one of them with a number, and a short line.
    long, numbered = " ".join(f"{a}{b}" for a in "abcdef" for b in "ghijklmnop"), " ".join(["7"] + ["word"] * 59)
    rows = [(i, f"own {'abc'[i]}\n{long}\nshort line of three\n{numbered.replace('7', '789'[i // 2])}") for i in range(3)]
    cleaned = {r.doc_id: r.text for r in templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    kept = [r[1].split("\n") for r in rows]
    assert cleaned == {0: rows[0][1], 1: "\n".join(kept[1][::2]), 2: "\n".join(kept[2][::2] + kept[2][3:])}


@pytest.mark.parametrize("n", [30, 300, 3000])
def test_frequent_field_values_do_not_split_a_template(spark, n):
    # Made-up footers with invented names and towns, between made-up sentences of frequent words.
    rng = random.Random(n)
    letters = "abcdefghijklmnopqrst"
    values = [a + b for a in letters for b in "xy"]
    rows = []
    for i in range(n):
        own = "We saw that " + " ".join(rng.choices(letters, [1 / (k + 1) for k in range(20)], k=9))
        rows.append((i, f"{own}\nThis page was sent to {rng.choice(values)} in {rng.choice(values)} by our friendly shop team"))
    cleaned = {r.doc_id: r for r in templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cleaned[0].text == rows[0][1]
    assert all(cleaned[i].text == rows[i][1].split("\n")[0] for i in range(1, n))


def test_crc_of_a_shard_row(spark, docs, scratch):
    docs.where("doc_id is not null").write.parquet(f"{scratch}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    for r in sharding.document_shards(spark, scratch).collect():
        assert r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())


def test_words_are_listed_only_for_lines_that_may_recur(spark, monkeypatch):
    # Made-up documents: one footer for all, and a line of its own for each.
    copied = []
    monkeypatch.setattr(templates, "copied_if_small", lambda frame, row_bytes: copied.append(frame.count()) or copied_if_small(frame, row_bytes))
    rows = [(i, f"{chr(97 + i)} own words\nprinted on page {i} of this fine book") for i in range(6)]
    cleaned = templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: t if i == 0 else t.split("\n")[0] for i, t in rows}
    assert copied == [1]

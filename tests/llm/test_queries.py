"""The corpus queries and the whole pipeline on small made-up tables, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from eventide.llm import mixing, quality, reputation, sharding
from eventide.llm.text import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with copies, near copies, a leaked benchmark passage, null and empty texts."""
    rng = random.Random(61)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(900)]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 160))) for _ in range(60)]
    near = texts[0].split()
    near[5] = "changed"
    leaked = " ".join(rng.choices(vocabulary, k=30))
    texts += [" ".join(near), texts[1], texts[1].upper(), f"{texts[2][:200]} {leaked} {texts[3][:200]}", "", None, " \n", "a b c a b c\na b c\n#1 $2"]
    docs = [(i, t, "en" if i % 4 else None, ["web", "books", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_pipeline_drops_copies_and_leaks_and_keeps_the_rest(spark, folder):
    docs = {r.doc_id: r for r in table(spark, folder, "documents").collect()}
    placed = corpus_pipeline.run(spark, folder).collect()
    times = Counter(r.doc_id for r in placed)
    groups = [{0, 60}, {1, 61, 62}]
    assert all(sum(i in times for i in group) <= 1 for group in groups) and 63 not in times
    for r in placed:
        assert (r.text, r.lang, r.source, r.n_chars) == tuple(docs[r.doc_id])[1:]
    # The mix takes half as many words again as it is given, each document twice at most.
    given = [i for i in docs if i not in {60, 61, 62, 63}]
    size = lambda i: len(WORD.findall(docs[i].text or ""))
    assert max(times.values()) == 2
    assert sum(size(r.doc_id) for r in placed) == pytest.approx(1.5 * sum(map(size, given)), rel=0.1)
    slots: dict[int, list[int]] = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_quality_measures_equal_plain_counts(spark, folder):
    verdicts = {r.doc_id: r for r in quality.document_quality(spark, folder).collect()}
    for doc in table(spark, folder, "documents").collect():
        text, r = doc.text or "", verdicts[doc.doc_id]
        found = WORD.findall(text)
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0]) and r.kept == (not r.base_failed)


def test_targets_equal_sharing_in_turns(spark):
    rng = random.Random(62)
    for _ in range(3):
        sizes = {name: rng.choice([0, 5, 300, 4000]) + rng.randint(1, 50) for name in ["A", "a", "b", "z", "é", None]}
        weight = dict(zip(sizes, (3, 1, 2) * 2))
        target, left = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
        while left > 1e-6:
            open_sources = [s for s in sizes if target[s] < 2 * sizes[s] - 1e-9]
            shares = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
            for s, share in shares.items():
                given = min(share, 2 * sizes[s] - target[s])
                target[s] += given
                left -= given
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(rows, (3, 1, 2), 1.5, 2).collect()}
        assert got == pytest.approx(target, rel=1e-6)


def test_equal_texts_share_a_shard_where_the_tolerance_allows(spark, folder):
    docs = table(spark, folder, "documents")
    # A fifth of a shard's mean size is more than any document here.
    placed = sharding.shard_by_bytes(docs, shards=3, tolerance=0.2).collect()
    shards: dict[str | None, set[int]] = {}
    for r in placed:
        shards.setdefault(r.text, set()).add(r.shard)
    assert len(placed) == docs.count() and all(len(s) == 1 for s in shards.values())


def test_levels_of_hosts(spark):
    hosts = {
        "a.b.shop.com": ("com", "shop.com", "a.b.shop.com"),
        "x.shop.com.mx": ("com.mx", "shop.com.mx", "x.shop.com.mx"),
        "tax.gov.uk:8080": ("gov.uk", "tax.gov.uk", "tax.gov.uk"),
        "me@shop.de": ("de", "shop.de", "shop.de"),
        "10.0.0.1:80": ("10.0.0.1",) * 3,
        "[::1]:80": ("[::1]",) * 3,
        "localhost": ("localhost",) * 3,
        "telecom.mx": ("mx", "telecom.mx", "telecom.mx"),
    }
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    levels = reputation.host_levels(df["host"])
    got = {r[0]: tuple(r)[1:] for r in df.select("host", *(levels[n].alias(f"_{n}") for n in reputation.LEVELS)).collect()}
    assert got == hosts


def test_verdicts_equal_a_scan_of_the_rules(spark):
    rng = random.Random(63)
    hosts = ["example.com", "WWW.example.com", "a.www.example.com", "notexample.com", "x.net", "net", "internet", "com", "b.org"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/es/1?en=/fr/", "/fr/#a", "?/es/", "/EN/"]
    urls = [f"{rng.choice(['http', 'a b'])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)] + ["", None, "x.net/es/"]

    def judge(url):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            host = re.split(r"[/?#]", rest)[0]
            path = re.split(r"[?#]", rest[len(host) :])[0]
            host = host.lower()
        fits = [r for r in reputation.PAGE_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.host + r.path), default=None)
        return url, host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"

    judged = reputation.judge_urls(
        spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame([], "url string, bad boolean"), reputation.PAGE_RULES)
    got = Counter((r.url, r.host, r.path, r.rule, r.verdict) for r in judged.collect())
    assert got == Counter(map(judge, urls))

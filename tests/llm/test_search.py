"""Ranked search on small made-up texts, against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, queries, top):
    """Made plainly: (item_id, rank, doc_id, score) of every query's best documents."""
    counts = [(i, Counter(plain_terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in set(queries):
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(plain_terms(text)) if c[t]
            )
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        rows += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:top], 1)]
    return Counter(rows)


@pytest.fixture(scope="module")
def made_up():
    """Invented words, with copies, ties, odd characters, null, empty and very long texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéß9") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(400)]
    docs += [(500 + i, docs[i][1].upper()) for i in range(30)]
    docs += [(600, None), (601, ""), (602, "-- !?"), (603, "ab " * 30_000), (None, docs[3][1]), docs[5], (604, "x_y`z\x7fÀ b")]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(20)]
    queries += [queries[0], (1, "another text"), (None, docs[9][1]), (30, None), (31, "  "), (32, "nowhere"), (33, "ab ab AB")]
    return docs, queries


@pytest.mark.parametrize(("top", "width"), [(50, 1024), (3, 16)])
def test_ranking_equals_scoring_everything(spark, made_up, top, width, monkeypatch):
    docs, queries = made_up
    monkeypatch.setattr(search, "QUERIES_PER_PASS", 9 if top == 3 else 512)
    ranked = search.rank_documents(
        spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, query int").repartition(5),
        spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int"), top, width)
    assert ranked.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(tuple(r) for r in ranked.collect()) == plain_ranking(docs, queries, top)


def test_empty_tables_rank_nothing(spark, made_up):
    docs = spark.createDataFrame(made_up[0], "doc_id long, text string")
    queries = spark.createDataFrame(made_up[1], "item_id long, text string")
    assert search.rank_documents(docs.limit(0), queries).count() == 0
    assert search.rank_documents(docs, queries.limit(0)).count() == 0
    assert search.rank_documents(docs.where(F.col("text") == ""), queries).count() == 0

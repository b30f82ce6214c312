"""Vector codes on small made-up vectors, against comparing every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest

from eventide.llm import vectors

SCHEMA = "vec_id long, vector array<float>, label int, code int, low string"


def plain_codes(rows, parts, entries, rounds):
    """Made plainly: (vec_id, label, code, error) of every usable vector, and the codebooks."""
    usable = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    usable.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(usable[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for _, v, _ in usable] for p in range(parts)]
    books = [[list(x) for x in part[:entries]] for part in cut]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return [[min(range(len(book)), key=lambda e: (distance(x, book[e]), e)) for x in part] for part, book in zip(cut, books)]

    for _ in range(rounds):
        for part, book, codes in zip(cut, books, assign()):
            members = defaultdict(list)
            for x, code in zip(part, codes):
                members[code].append(x)
            for code, own in members.items():
                book[code] = [sum(c) // len(own) for c in zip(*own)]
    codes = assign()
    return Counter(
        (i, None if label is None else str(label), "".join(f"{codes[p][n]:02x}" for p in range(parts)),
         sum(distance(cut[p][n], books[p][codes[p][n]]) for p in range(parts)))
        for n, (i, _, label) in enumerate(usable)
    ), books


@pytest.fixture(scope="module")
def made_up():
    """Made-up vectors around a few centres, with copies, ties, nulls and non-finite components."""
    rng = random.Random(8)
    centres = [[rng.uniform(-0.5, 0.5) for _ in range(8)] for _ in range(9)]
    rows = [(i, [round(x + rng.gauss(0, 0.05), 3) for x in rng.choice(centres)], rng.choice([1, 2, None])) for i in range(700)]
    rows += [(1000 + i, rows[i][1], 3) for i in range(50)] + [rows[7], (None, rows[9][1], 1)]
    return rows, [(2000, None, 1), (-5, [0.1] * 7 + [None], 1), (-4, [0.1] * 7 + [math.nan], 1), (-3, [0.1] * 7 + [math.inf], 2), (-2, [], 1)]


@pytest.mark.parametrize(("parts", "entries", "rounds"), [(4, 64, 4), (2, 5, 3), (1, 1, 1), (4, 256, 2)])
def test_codes_equal_comparing_everything(spark, made_up, parts, entries, rounds):
    rows, unusable = made_up
    # Single precision first, as the column holds it.
    import numpy as np

    rows = [(i, [float(np.float32(x)) for x in v], label) for i, v, label in rows]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows + unusable], SCHEMA).repartition(3)
    coded, books = vectors.compress_vectors(frame, parts, entries, rounds)
    want, want_books = plain_codes(rows, parts, entries, rounds)
    assert books == want_books
    assert Counter(tuple(r) for r in coded.collect()) == want


def test_few_vectors_and_none(spark, made_up):
    frame = spark.createDataFrame([(*r, 1, "x") for r in made_up[0][:3]], SCHEMA)
    coded, books = vectors.compress_vectors(frame)
    assert [len(b) for b in books] == [3] * 4 and {r.error for r in coded.collect()} == {0}
    for rows in (frame.limit(0), spark.createDataFrame([(*r, 1, "x") for r in made_up[1]], SCHEMA)):
        coded, books = vectors.compress_vectors(rows)
        assert coded.count() == 0 and books == [[], [], [], []]


def test_embedding_codes_sum_errors_by_label(spark, made_up, scratch):
    rows = [r for r in made_up[0] if r[0] is not None]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    coded = vectors.embedding_codes(spark, scratch).collect()
    assert len(coded) == len(rows) and len({r.codebooks_sha256 for r in coded}) == 1
    labels, totals = dict((r[0], r[2]) for r in rows), Counter()
    for r in coded:
        totals[labels[r.vec_id]] += r.error
    assert all(r.label_error == totals[labels[r.vec_id]] for r in coded)
    _, books = vectors.compress_vectors(spark.createDataFrame(rows, "vec_id long, vector array<float>, label int"))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert coded[0].codebooks_sha256 == hashlib.sha256(text.encode()).hexdigest()

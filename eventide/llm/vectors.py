"""Compressing vectors to a few bytes each by product quantisation, in whole numbers.

A vector is cut into parts, and each part becomes the number of the nearest entry
in a codebook of its own.  The codebooks are trained on all vectors.  Distance bounds
that travel with each vector spare most comparisons after the first round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import Scratch, saved, table

#: A component becomes floor(SCALE * component).
SCALE = 1024
#: Larger components would leave the range in which squared distances are exact.
LARGEST = 1 << 12
#: Of the closest entries, at most a share of the codebook is remembered, and never fewer than another.
MOST, LEAST = 8, 64
#: Full scans for so many vectors in a thousand are cheaper than longer lists for all.
SPARED = 990


def whole_numbers(vector: pa.ListArray, kind: str) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    flat = vector.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(kind).reshape(len(vector), -1)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every entry."""
    # All sums stay below 2**53, so floats hold them exactly.
    points, entries = points.astype(np.float64), entries.astype(np.float64)
    return (points * points).sum(1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(1)


class Bounds:
    """What is known of one part of many vectors.

    ``code`` is the nearest entry.  ``near`` lists the next closest ones, and ``low``
    has a lower bound on the distance to each, followed by one for all entries
    not listed.
    """

    def __init__(self, code: np.ndarray, near: np.ndarray, low: np.ndarray):
        self.code, self.near, self.low = code, near, low

    @classmethod
    def measured(cls, points: np.ndarray, entries: np.ndarray, length: int) -> Bounds:
        """All entries compared."""
        squares = squared_distances(points, entries)
        code = squares.argmin(1)  # the first of equals
        row = np.arange(len(points))
        length = min(length, len(entries) - 1)
        squares[row, code] = np.inf
        if length + 1 < len(entries):
            order = np.argpartition(squares, (length - 1, length) if length else 0, axis=1)[:, : length + 1]
        else:
            order = np.argsort(squares, axis=1)
        ranked = np.take_along_axis(squares, order, 1)
        by_distance = np.argsort(ranked, axis=1, kind="stable")
        order, ranked = np.take_along_axis(order, by_distance, 1), np.take_along_axis(ranked, by_distance, 1)
        low = np.full((len(points), length + 1), np.inf)
        low[:, : ranked.shape[1]] = np.sqrt(ranked[:, : length + 1])
        return cls(code, order[:, :length], _rounded_down(low))

    def moved(self, points: np.ndarray, entries: np.ndarray, moves: np.ndarray, length: int) -> np.ndarray:
        """Follow the entries after they moved by ``moves``; returns how many of the listed ones each point needed."""
        low = self.low.astype(np.float64)
        low[:, :-1] -= moves[self.near]
        low[:, -1] -= moves.max(initial=0)
        # An entry's bound also holds for the entries behind it, once it is the least of those.
        behind = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]
        apart = points.astype(np.int64) - entries[self.code]
        own = (apart * apart).sum(1)
        # Equal distances are uncertain too: the entry with the lower number wins them.
        needed = (behind <= np.sqrt(own)[:, None] * (1 + 1e-9)).sum(1)
        some = np.flatnonzero((needed > 0) & (needed <= self.near.shape[1]))
        if len(some):
            listed = np.concatenate([self.code[some, None], self.near[some]], axis=1)
            apart = points[some, None].astype(np.int64) - entries[listed]
            squares = (apart * apart).sum(2)
            order = np.lexsort((listed, squares), axis=1)
            listed, squares = np.take_along_axis(listed, order, 1), np.take_along_axis(squares, order, 1)
            self.code[some], self.near[some] = listed[:, 0], listed[:, 1:]
            low[some, :-1] = np.sqrt(squares[:, 1:])
        self.low = _rounded_down(low)
        far = np.flatnonzero(needed > self.near.shape[1])
        if len(far):
            fresh = Bounds.measured(points[far], entries, self.near.shape[1])
            self.code[far], self.near[far], self.low[far] = fresh.code, fresh.near, fresh.low
        if length < self.near.shape[1]:
            # Entries that leave the list are covered by the outer bound.
            self.low = np.concatenate([self.low[:, :length], self.low[:, length:].min(1, keepdims=True)], axis=1)
            self.near = self.near[:, :length]
        return needed


def _rounded_down(low: np.ndarray) -> np.ndarray:
    return np.nextafter((low * (1 - 1e-9)).astype(np.float32), np.float32(-np.inf))


STATE = "vec_id long, label string, vector binary, codes binary, near binary, low binary, needed int"


class Round:
    """One assignment of all vectors; travels to the tasks."""

    def __init__(self, books: np.ndarray, kind: str, length: int, moves: np.ndarray | None = None, held: int = 0):
        self.books, self.kind, self.moves = books, kind, moves
        self.length, self.held = min(length, books.shape[1] - 1), held
        self.code = "u1" if books.shape[1] <= 256 else "u2"

    def _packed(self, batch: pa.RecordBatch, vectors: np.ndarray, parts: list[Bounds], needed: np.ndarray) -> pa.RecordBatch:
        def rows(arrays: list[np.ndarray], kind: str) -> pa.Array:
            block = np.ascontiguousarray(np.concatenate(arrays, axis=1).astype(kind))
            return _binary(block)

        return pa.RecordBatch.from_arrays([
            batch.column("vec_id"), batch.column("label"), _binary(vectors), rows([p.code[:, None] for p in parts], self.code),
            rows([p.near for p in parts], self.code), rows([p.low for p in parts], "f4"), pa.array(needed, pa.int32()),
        ], ["vec_id", "label", "vector", "codes", "near", "low", "needed"])

    def first(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_numbers(batch.column("vector"), self.kind)
            cut = np.split(vectors, len(self.books), axis=1)
            parts = [Bounds.measured(p, b, self.length) for p, b in zip(cut, self.books, strict=True)]
            yield self._packed(batch, vectors, parts, np.zeros(len(vectors), np.int32))

    def next(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(self.books)
        for batch in batches:
            vectors, codes = _rows(batch, "vector", self.kind), _rows(batch, "codes", self.code).astype(np.int64)
            near = _rows(batch, "near", self.code).astype(np.int64).reshape(len(vectors), n, self.held)
            low = _rows(batch, "low", "f4").reshape(len(vectors), n, self.held + 1)
            parts, needed = [], np.zeros(len(vectors), np.int32)
            for i, points in enumerate(np.split(vectors, n, axis=1)):
                part = Bounds(codes[:, i].copy(), near[:, i].copy(), low[:, i])
                needed = np.maximum(needed, part.moved(points, self.books[i], self.moves[i], self.length))
                parts.append(part)
            yield self._packed(batch, vectors, parts, needed)


def _binary(block: np.ndarray) -> pa.Array:
    """The rows of a block as byte strings."""
    ends = np.arange(len(block) + 1, dtype=np.int32) * np.int32(block.dtype.itemsize * block.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(block))])


def _rows(batch: pa.RecordBatch, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(column).to_pylist()), kind).reshape(batch.num_rows, -1)


def _sums(n: int, k: int, kind: str, code: str):
    """Each task's sum and number of the parts under every entry, one row an entry."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = None, np.zeros(n * k, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _rows(batch, "vector", kind).astype(np.int64).reshape(batch.num_rows * n, -1)
            place = (_rows(batch, "codes", code).astype(np.int64) + np.arange(n) * k).ravel()
            order = np.argsort(place, kind="stable")
            used, starts = np.unique(place[order], return_index=True)
            if totals is None:
                totals = np.zeros((n * k, vectors.shape[1]), np.int64)
            totals[used] += np.add.reduceat(vectors[order], starts)
            counts += np.bincount(place, minlength=n * k)
        used = np.flatnonzero(counts)
        if len(used):
            yield pa.RecordBatch.from_arrays([
                pa.array(used, pa.int64()), pa.array(counts[used], pa.int64()), pa.array(totals[used].tolist(), pa.list_(pa.int64())),
            ], ["place", "n", "total"])

    return summed


def _errors(books: np.ndarray, kind: str, code: str):
    """Codes as text, and the squared distance of each vector to what its codes stand for."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, codes = _rows(batch, "vector", kind), _rows(batch, "codes", code)
            apart = vectors.astype(np.int64) - np.concatenate([b[c] for b, c in zip(books, codes.T, strict=True)], axis=1)
            names = [row.hex() for row in codes.astype(">" + code).view(f"V{codes.dtype.itemsize * codes.shape[1]}").ravel().tolist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), batch.column("label"), pa.array(names), pa.array((apart * apart).sum(1), pa.int64()),
            ], ["vec_id", "label", "code", "error"])

    return measured


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, list[list[list[int]]]]:
    """(vec_id, label, code, error) of every vector, and the codebooks: [part][entry][component].

    ``vectors`` has ``vec_id``, ``vector`` (an array of numbers) and ``label``.
    Components become floor(1024 * x).  A codebook starts as the parts of the
    ``entries`` vectors with the smallest ids.  Each round gives every part to the
    nearest entry, of equally near ones to the first, and moves each entry to the
    mean of its parts, rounded down.  Entries without parts stay.  A last
    assignment gives the codes, in hexadecimal, and the squared errors.

    Between rounds each part keeps its closest entries with a lower bound on the
    distance to each and one on all others.  Bounds shrink by what the entries
    moved.  Only where a bound no longer proves the nearest entry, exact
    distances decide: to the listed entries, or to all where the outer bound
    fails.  The lists get as short as 99% of the vectors allow.

    Null vectors and those with null or non-finite components are left out.  So
    are components beyond ±4096, and vectors whose length differs from that of
    the smallest id's; that length has to be a multiple of ``parts``.  Missing
    ids come last, repeated rows count each, and with fewer vectors than
    ``entries`` the codebooks are as short.  An empty table gives no rows and
    empty codebooks.  Labels come back as text.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "vector-codes")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    clean = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("vector").cast("array<double>").alias("vector"),
    ).where(F.col("vector").isNotNull() & usable & (F.size("vector") > 0))
    smallest = clean.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector")
    first = smallest.first()
    width = len(first["vector"]) if first else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    clean = clean.where(F.size("vector") == width)
    start = clean.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    if not start:
        return spark.createDataFrame([], "vec_id long, label string, code string, error long"), [[] for _ in range(parts)]
    peak = clean.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0]
    kind = "i2" if SCALE * peak < (1 << 15) - 1 else "i4"
    # parts x entries x components: small whatever the number of vectors.
    books = np.floor(SCALE * np.array([r["vector"] for r in start])).astype(np.int64).reshape(len(start), parts, -1).swapaxes(0, 1)
    k = books.shape[1]
    length = max(1, k // MOST)
    step = Round(books, kind, length)
    state = scratch.saved(clean.mapInArrow(step.first, STATE), "round-0")
    for number in range(1, rounds + 1):
        totals = state.select("vector", "codes").mapInArrow(_sums(parts, k, kind, step.code), "place long, n long, total array<long>")
        sums = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width // parts)]
        moved = books.reshape(parts * k, -1).copy()
        for row in totals.groupBy("place").agg(F.sum("n").alias("n"), *sums).collect():
            moved[row["place"]] = [total // row["n"] for total in row[2:]]
        moved = moved.reshape(books.shape)
        moves = np.sqrt(((moved - books) ** 2).sum(2)) * (1 + 1e-9)
        books, held = moved, step.length
        if number == rounds:
            length = 0  # nothing follows that could use the lists
        elif number > 1:
            length = min(held, max(_list_length(state), k // LEAST))
        step = Round(books, kind, length, moves, held)
        state = scratch.saved(state.mapInArrow(step.next, STATE), f"round-{number}")
        scratch.discard(f"round-{number - 1}")
    coded = state.select("vec_id", "label", "vector", "codes").mapInArrow(
        _errors(books, kind, step.code), "vec_id long, label string, code string, error long")
    return coded, books.tolist()


def _list_length(state: DataFrame) -> int:
    """How many listed entries were enough for nearly all vectors in the last round."""
    counts = dict(state.groupBy("needed").count().collect())
    total, seen, needed = sum(counts.values()), 0, 0
    for needed in sorted(counts):
        seen += counts[needed]
        if 1000 * seen >= SPARED * total:
            break
    return needed


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, with its error, its label's total error and a digest of the codebooks."""
    embeddings = table(spark, folder, "embeddings").withColumnRenamed("embedding", "vector")
    coded, books = compress_vectors(embeddings)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    # A label may hold a large share of the rows, so its total is joined instead of gathering them.
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(saved(totals, "label-errors"), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

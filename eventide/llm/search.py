"""Ranked lexical search: the best documents for every query of a set, exactly.

A document's score is the sum of its terms' impacts, so a small table of maxima
bounds it from above.  Most documents are ruled out by that bound alone.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import saved, table

#: Coordinates of a document's sketch.
WIDTH = 1024
#: Queries and distinct query terms that are looked up in one pass over the documents.
QUERIES_PER_PASS = 512
TERMS_PER_PASS = 50_000
#: Sketches that a task holds at once.
ROWS = 2048
#: A-Z in lower case, and a blank for every other ASCII character that is no letter or digit.
FOLD = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters of a UTF-8 text, A-Z in lower case."""
    return (text or b"").translate(FOLD).split()


class Queries:
    """The queries of one pass and the numbers of their terms."""

    def __init__(self) -> None:
        self.ids: list[object] = []
        self.terms: list[list[int]] = []
        self.numbers: dict[bytes, int] = {}

    def add(self, query_id: object, words: set[bytes]) -> None:
        self.ids.append(query_id)
        self.terms.append([self.numbers.setdefault(w, len(self.numbers)) for w in sorted(words)])

    def full(self) -> bool:
        return len(self.ids) >= QUERIES_PER_PASS or len(self.numbers) >= TERMS_PER_PASS


def _passes(queries: DataFrame) -> Iterator[Queries]:
    """The distinct queries in blocks of bounded size; the driver never holds more than one."""
    block = Queries()
    for row in queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct().toLocalIterator():
        block.add(row["item_id"], set(terms(row["text"])))
        if block.full():
            yield block
            block = Queries()
    if block.ids:
        yield block


def _count_terms(numbers: dict[bytes, int]):
    """Each document's number of terms, and how often it has each term that a query asks for."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, found, times = [], [0], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                counts = Counter(words)
                sizes.append(len(words))
                for word in counts.keys() & numbers.keys():
                    found.append(numbers[word])
                    times.append(counts[word])
                ends.append(len(found))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32())),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times, pa.int32())),
            ], ["doc_id", "n_terms", "terms", "times"])

    return counted


class Best:
    """The best documents of one query so far; equal scores go to the smaller id."""

    def __init__(self, top: int):
        self.top = top
        self.scores, self.docs = np.empty(0, np.int64), np.empty(0, np.int64)

    def threshold(self) -> int:
        """No document with a lower score can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.threshold()
        scores, docs = np.concatenate([self.scores, scores[good]]), np.concatenate([self.docs, docs[good]])
        order = np.lexsort((docs, -scores))[: self.top]
        self.scores, self.docs = scores[order], docs[order]


#: Stands for a missing document id, so that such documents come last among equal scores.
NO_ID = np.iinfo(np.int64).max


def _search(block: Queries, weights: np.ndarray, n_docs: int, n_terms: int, top: int, width: int):
    """Each task's best documents for every query."""
    places = np.array([crc32(word) % width for word in block.numbers], np.int64)
    asks = np.zeros((width, len(block.ids)))
    wanted = np.zeros((len(block.ids), len(block.numbers)), bool)
    for query, numbers in enumerate(block.terms):
        np.add.at(asks[:, query], places[numbers], 1)
        wanted[query, numbers] = True

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in block.ids]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                docs = part.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
                found, times = part.column("terms"), part.column("times")
                counts = found.value_lengths().to_numpy()
                ends = np.cumsum(counts)
                row = np.repeat(np.arange(len(docs)), counts)
                found, times = found.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                length = 50 + 50 * part.column("n_terms").to_numpy() * n_docs // n_terms
                impact = weights[found] * (1_000_000_000 * times // (1000 * times + 20 * length[row]))
                # Whole numbers below 2**53 stay exact as floats, so a bound is never too low.
                sketch = np.zeros((len(docs), width))
                np.maximum.at(sketch, (row, places[found]), impact)
                bounds = sketch @ asks
                for query, held in enumerate(best):
                    bound = bounds[:, query]
                    left = np.flatnonzero(bound >= held.threshold())
                    left = left[np.argsort(-bound[left], kind="stable")]
                    size = top
                    while len(left) and bound[left[0]] >= held.threshold():
                        some, left, size = left[:size], left[size:], 2 * size
                        own = counts[some]
                        starts = np.cumsum(own) - own
                        places_of = np.arange(own.sum()) + np.repeat(ends[some] - own - starts, own)
                        scores = np.add.reduceat(impact[places_of] * wanted[query, found[places_of]], starts)
                        held.add(scores, docs[some])
        number = np.repeat(np.arange(len(best)), [len(b.docs) for b in best])
        docs = np.concatenate([b.docs for b in best])
        yield pa.RecordBatch.from_arrays([
            pa.array(number, pa.int32()), pa.array(docs, pa.int64(), mask=docs == NO_ID),
            pa.array(np.concatenate([b.scores for b in best]), pa.int64()),
        ], ["query", "doc_id", "score"])

    return searched


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 50, width: int = WIDTH) -> DataFrame:
    """One row (item_id, rank, doc_id, score) for each of the ``top`` best documents of every query.

    ``docs`` has whole-number ``doc_id`` and ``text``, ``queries`` has ``item_id``
    and ``text``.  A term is a run of letters, digits and non-ASCII characters; only
    A-Z lose their case.  A term counts more the fewer documents have it, and less
    the longer the document is; all documents take part in these statistics.  Of
    equal scores the smaller ``doc_id`` ranks first.

    The first pass over the texts keeps how often each has the queries' terms.
    Then every document's impacts fold into a sketch: each term has one of
    ``width`` places, and a place keeps the largest impact that falls on it.  The
    sum over a query's places is at least the document's score.  Each task takes
    the documents by descending bound and computes exact scores until the bound
    falls below the worst score it still keeps.

    Null texts and texts without terms match nothing and don't count as documents.
    Documents without an id rank after others of equal score.  Repeated documents
    rank each; repeated queries are answered once, and different queries of the
    same id each.  Queries without terms and empty tables give no rows.  Further
    columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    id_type = queries.schema["item_id"].dataType
    results = spark.createDataFrame([], "rank int, doc_id long, score long").select(
        F.lit(None).cast(id_type).alias("item_id"), "rank", "doc_id", "score")
    for block in _passes(queries):
        counts = saved(texts.mapInArrow(
            _count_terms(block.numbers), "doc_id long, n_terms long, terms array<int>, times array<int>"
        ).where("n_terms > 0"), "term-counts")
        n_docs, n_terms = counts.agg(F.count("*"), F.sum("n_terms")).first()
        # One row for each term of this pass, so a bounded number.
        holders = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(block.numbers))
        ], np.int64)
        found = counts.where(F.size("terms") > 0).mapInArrow(
            _search(block, weights, n_docs, n_terms or 1, top, width), "query int, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query int, item_id {id_type.simpleString()}")
        results = results.union(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return results


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

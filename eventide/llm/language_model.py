"""Scoring texts with a smoothed word-pair model, run as an automaton with failure arcs.

The model of a large corpus fits no single machine, so no machine ever holds it.
Documents are dealt into chunks.  A chunk asks only for the counts of words and
pairs that occur in it, builds the part of the automaton that its texts can
reach, and scores them.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import row_key, saved, table

#: Text that one task learns from or scores at once.
CHUNK_BYTES = 8 << 20
#: The symbol that ends every text; it is also the context of the first word.
END = 0
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class BackoffAutomaton:
    """A word-pair model as states and weighted arcs over the symbols 0 to n - 1.

    Each symbol is a state: the one after reading it.  A pair seen in training is
    an arc of its first symbol's state.  Any other symbol takes the state's
    failure arc to the state without context, which has an arc for every symbol.

    A symbol's own probability is its count plus 1 over all counts and
    ``types`` + 1.  After a context, that probability counts like ``pull`` more
    observations beside the pairs seen.
    """

    def __init__(self, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, total: int, types: int, pull: float):
        self.size = len(counts)
        alone = (counts + 1) / (total + types + 1)
        seen = pair_counts > 0
        self.pairs = pairs[seen]
        before, after = self.pairs // self.size, self.pairs % self.size
        self.arcs = np.log10((pair_counts[seen] + pull * alone[after]) / (counts[before] + pull))
        self.failures = np.log10(pull / (counts + pull))
        self.free = np.log10(alone)

    def score(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The log10 probability of each text; ``symbols`` has the texts end to end.

        All texts are read from left to right in step, longest first, so that the
        ones still running are always the first ones.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        total, state = np.zeros(len(lengths)), np.full(len(lengths), END)
        for step, active in enumerate(running.tolist()):
            symbol = symbols[starts[:active] + step]
            weight = self.failures[state[:active]] + self.free[symbol]
            if len(self.pairs):
                key = state[:active] * self.size + symbol
                at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
                weight = np.where(self.pairs[at] == key, self.arcs[at], weight)
            total[:active] += weight
            state[:active] = symbol
        result = np.empty(len(lengths))
        result[order] = total
        return result


class ChunkIndex:
    """The words and word pairs of one chunk of texts, each with a 64-bit key in ascending order.

    Keys of words are even and those of pairs odd.
    """

    def __init__(self, texts: list[str | None]):
        known: dict[bytes, int] = {b"": END}
        symbols, lengths = [], []
        for text in texts:
            # bytes.lower and bytes.split know only ASCII letters and blanks, as wanted.
            words = (text or "").encode().lower().split()
            symbols.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
            symbols.append(np.array([END]))
            lengths.append(len(words) + 1)
        self.symbols = np.concatenate(symbols) if symbols else np.empty(0, np.int64)
        self.lengths = np.array(lengths, np.int64)
        self.size = len(known)
        hashes = np.frombuffer(b"".join(blake2b(w, digest_size=8).digest() for w in known), np.uint64)
        before = np.roll(self.symbols, 1)  # each text follows an END, the first one that of the last
        self.pairs, self.pair_of = np.unique(before * self.size + self.symbols, return_inverse=True)
        mixed = hashes[self.pairs // self.size] * np.uint64(0x9E3779B97F4A7C15) + hashes[self.pairs % self.size]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        keys = np.concatenate([hashes & ~np.uint64(1), mixed | np.uint64(1)])
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def sorted_counts(self, training: np.ndarray) -> np.ndarray:
        """How often each key occurs in the training texts, in the order of ``keys``."""
        used = np.repeat(training, self.lengths)
        words = np.bincount(self.symbols[used], minlength=self.size)
        return np.concatenate([words, np.bincount(self.pair_of[used], minlength=len(self.pairs))])[self.order]

    def unsorted(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts in the order of ``keys`` as those of the words and those of ``pairs``."""
        counts = np.empty(len(totals), np.int64)
        counts[self.order] = totals
        return counts[: self.size], counts[self.size :]


def _packed(values: np.ndarray) -> bytes:
    """The bytes of sorted numbers, highest ones first: these repeat and compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _count_chunk(parts: int):
    def counted(docs: pa.Table) -> pa.Table:
        index = ChunkIndex(docs["text"].to_pylist())
        counts = index.sorted_counts(~docs["held_out"].to_numpy())
        # Each part takes an equal range of keys.
        edges = np.searchsorted((index.keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
        rows = [(p, slice(a, b)) for p, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b]
        return pa.table({
            "part": pa.array([p for p, _ in rows], pa.int32()),
            "chunk": pa.array([docs["chunk"][0].as_py()] * len(rows), pa.int32()),
            "keys": pa.array([_packed(index.keys[s]) for _, s in rows], pa.binary()),
            "counts": pa.array([_packed(counts[s]) for _, s in rows], pa.binary()),
        })

    return counted


def _total_part(rows: pa.Table) -> pa.Table:
    keys = [_unpacked(k) for k in rows["keys"].to_pylist()]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpacked(c) for c in rows["counts"].to_pylist()])
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, place, counts.astype(np.int64))
    answers = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
    words = totals[distinct & np.uint64(1) == 0]
    once = [1] + [0] * (len(keys) - 1)  # the part's own sums go with its first row
    return pa.table({
        "chunk": rows["chunk"], "part": rows["part"], "totals": pa.array([_packed(a) for a in answers], pa.binary()),
        "tokens": pa.array([int(words.sum()) * i for i in once], pa.int64()),
        "types": pa.array([int((words > 0).sum()) * i for i in once], pa.int64()),
    })


def _score_chunk(tokens: int, types: int, pull: float):
    def scored(docs: pa.Table, answers: pa.Table) -> pa.Table:
        index = ChunkIndex(docs["text"].to_pylist())
        answers = answers.sort_by("part")
        counts, pair_counts = index.unsorted(np.concatenate([_unpacked(t) for t in answers["totals"].to_pylist()]))
        automaton = BackoffAutomaton(counts, index.pairs, pair_counts, tokens, types, pull)
        starts = np.cumsum(index.lengths) - index.lengths
        return pa.table({
            "doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": index.lengths,
            "n_known": np.add.reduceat((counts > 0)[index.symbols].astype(np.int64), starts),
            "train_tokens": np.full(len(starts), tokens),
            "base_score": np.add.reduceat(automaton.free[index.symbols], starts),
            "score": automaton.score(index.symbols, index.lengths),
        })

    return scored


def score_texts(docs: DataFrame, held_out: Column, pull: float = 1000.0) -> DataFrame:
    """One row a document: (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    The model learns from the documents where ``held_out`` is false and scores
    all.  Tokens are words, A-Z in lower case, and one end a text.  ``n_known`` are
    those seen in training, ``train_tokens`` all tokens of the training texts.
    ``base_score`` is the log10 probability of the text by single words alone,
    ``score`` that by the automaton; see ``BackoffAutomaton`` for both and ``pull``.

    Words and pairs are told apart by 64-bit hashes.  Null and empty texts are
    one end.  A null ``held_out`` counts as true.  Rows without an id and repeated
    rows are scored like any others, an empty table gives an empty result, and
    further columns are not read.
    """
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    size = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    texts = texts.withColumn("chunk", F.pmod(row_key(F.col("doc_id"), F.col("text")), F.lit(chunks)).cast("int"))
    answers = saved(
        texts.groupBy("chunk").applyInArrow(_count_chunk(chunks), "part int, chunk int, keys binary, counts binary")
        .groupBy("part").applyInArrow(_total_part, "chunk int, part int, totals binary, tokens long, types long"),
        "ngram-counts",
    )
    tokens, types = answers.agg(F.sum("tokens"), F.sum("types")).first()
    return texts.groupBy("chunk").cogroup(answers.select("chunk", "part", "totals").groupBy("chunk")).applyInArrow(
        _score_chunk(tokens or 0, types or 0, pull), SCORES
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score under a model of the documents outside one fixed seventh."""
    docs = table(spark, folder, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return score_texts(docs, fold == 2)

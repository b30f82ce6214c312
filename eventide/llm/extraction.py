"""Extracting the main text of web pages, free of what a host repeats on its pages."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .markup import ARTICLE, ASIDE, MAIN, PLAIN, text_blocks
from .reputation import host_of
from .text import restore_row, saved, table, with_row

#: Tokens in a row that make a repeat: words, and one token where a block begins.
RUN = 6
#: Tokens of the gram that brings equal runs together.
GRAM = 3
#: What a page asks about a run of its own: nothing, which one it is, or only whether its article has one.
NOTHING, AROUND, NAMED = range(3)
#: Distinct pieces around one gram that a task compares at once.
CROWD = 100_000
#: Tokens compared at once, where groups are small.
TOKENS = 1 << 20


class Tokens:
    """Turns blocks of text into numbers, one for each word and one for each block's start."""

    def __init__(self) -> None:
        self.words: dict[str, int] = {}

    def __call__(self, blocks: list[str]) -> np.ndarray:
        words = [w for text in blocks for w in ("", *text.split(" "))]
        if len(self.words) > 1 << 20:
            self.words.clear()
        for word in set(words).difference(self.words):
            self.words[word] = _token(word)
        # Shorter streams are one run, filled up with zeros.
        return np.array([*map(self.words.__getitem__, words), *[0] * (RUN - len(words))], np.int64)


def _token(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _pieces(tokens: np.ndarray) -> list[tuple[int, int, int]]:
    """Where runs start that share their least gram: (gram's hash, first start, last start)."""
    mixed = tokens.view(np.uint64)
    grams = mixed[: len(tokens) - GRAM + 1].copy()
    for i in range(1, GRAM):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + mixed[i : len(tokens) - GRAM + 1 + i]
    windows = np.lib.stride_tricks.sliding_window_view(grams, RUN - GRAM + 1)
    place = np.arange(len(windows)) + windows.argmin(1)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    last = np.append(first[1:], len(windows)) - 1
    return list(zip(grams[place[first]].view(np.int64).tolist(), first.tolist(), last.tolist(), strict=True))


def _run_hashes(tokens: np.ndarray) -> np.ndarray:
    """A hash of the run that starts at each token."""
    mixed, count = tokens.view(np.uint64), len(tokens) - RUN + 1
    total = np.zeros(count, np.uint64)
    for i in range(RUN):
        total = (total ^ (total >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + mixed[i : i + count]
    return total.view(np.int64)


def _named(blocks: list[tuple[int, str]]) -> int:
    """What the markup calls the main text: the article, else the main element, else ``PLAIN`` for nothing."""
    return max((part for part, _ in blocks if part in (ARTICLE, MAIN)), default=PLAIN)


def _around(blocks: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The blocks that the markup doesn't call the main text."""
    named = _named(blocks)
    return [(part, text) for part, text in blocks if part != named or named == PLAIN]


def _list_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each page's article and the words around it, in pieces that share a gram."""
    tokenize = Tokens()
    for batch in batches:
        rows = []
        for host, page, text in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html")), strict=True):
            blocks = text_blocks(text)
            named, around = _named(blocks), _around(blocks)
            if around:
                tokens = tokenize([text for _, text in around])
                # Without other text that may be the main one, nobody asks which runs are unique.
                asks = AROUND if any(part != ASIDE for part, _ in around) else NOTHING
                rows += {(host, gram, tokens[first : last + RUN].tobytes(), page, asks) for gram, first, last in _pieces(tokens)}
            if named != PLAIN:
                # A whole block is a run of one token, which is no word's.
                tokens = {_token("\n" + text) for part, text in blocks if part == named}
                rows += [(host, token, token.to_bytes(8, "little", signed=True) * RUN, page, NAMED) for token in tokens]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = (pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.int8())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "gram", "piece", "page", "asks"])


def _distinct(pieces: DataFrame) -> DataFrame:
    """Each distinct piece of a host once, with the first and the last page that has it."""
    return pieces.groupBy("host", "gram", "piece").agg(F.min("page").alias("page"), F.max("last").alias("last"), F.max("asks").alias("asks"))


def _spread(pieces: DataFrame) -> DataFrame:
    """``pieces``, with those around a very common gram cut into single runs, which are dealt by all their tokens."""
    crowds = saved(pieces.groupBy("host", "gram").count().where(F.col("count") > CROWD).select("host", "gram"), "common-grams")
    if crowds.isEmpty():
        return pieces
    starts = F.sequence(F.lit(0), (F.octet_length("piece") / 8).cast("int") - RUN)
    runs = pieces.join(crowds, ["host", "gram"]).withColumn("at", F.explode(starts)).withColumn(
        "piece", F.substring("piece", F.col("at") * 8 + 1, F.lit(8 * RUN)))
    runs = runs.select("host", F.xxhash64("piece").alias("gram"), "piece", "page", "last", "asks")
    return pieces.join(crowds, ["host", "gram"], "left_anti").union(_distinct(runs))


def _unique_runs(rows: pa.Table) -> pa.RecordBatch:
    """The runs that a single page has and asks about, from all pieces around some grams.

    A suffix array of the pieces, sorted as deep as a run is long, brings equal runs together.
    """
    pieces = rows["piece"].to_pylist()
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 8
    tokens = np.frombuffer(b"".join(pieces), np.int64)
    _, host = np.unique(np.array(rows["host"].to_pylist(), dtype=object), return_inverse=True)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    start = np.flatnonzero(np.repeat(np.cumsum(sizes), sizes) - np.arange(len(tokens)) >= RUN)
    depth = [tokens[start + i] for i in reversed(range(RUN))]
    order = np.lexsort([*depth, host[owner[start]]])
    suffixes = start[order]
    keys = [host[owner[suffixes]], *(tokens[suffixes + i] for i in range(RUN))]
    first = np.flatnonzero(np.r_[True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys])])
    pages, last, asks = (rows[c].to_numpy()[owner[suffixes]] for c in ("page", "last", "asks"))
    low, high = np.minimum.reduceat(pages, first), np.maximum.reduceat(last, first)
    asks = np.maximum.reduceat(asks, first)
    unique = (low == high) & (asks != NOTHING)
    # Of an article it is enough to know that it has such a run.
    runs = np.where(asks == NAMED, 0, _run_hashes(tokens)[suffixes[first]])
    return pa.RecordBatch.from_arrays([pa.array(c[unique]) for c in (low, runs, asks)], ["page", "run", "asks"])


def _find_unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unique runs from pieces in the order of their hosts and grams, a bounded number of whole groups at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.column("piece").nbytes for b in held) < 8 * TOKENS:
            continue
        rows = pa.Table.from_batches(held)
        host, gram = rows["host"].to_pylist(), rows["gram"].to_numpy()
        end = len(rows) - 1
        while end and (host[end - 1], gram[end - 1]) == (host[-1], gram[-1]):
            end -= 1
        if end:
            yield _unique_runs(rows.slice(0, end))
            held = rows.slice(end).combine_chunks().to_batches()
    if held:
        yield _unique_runs(pa.Table.from_batches(held))


def _assemble(blocks: list[tuple[int, str]], unique: list[int] | None, tokenize: Tokens) -> str:
    """The main text, given the unique runs around an article that has none, or on a page without an article."""
    named = _named(blocks)
    text = "\n".join(text for part, text in blocks if part == named)
    if not unique:
        return text
    around = _around(blocks)
    tokens = tokenize([text for _, text in around])
    repeated = np.flatnonzero(~np.isin(_run_hashes(tokens), np.array(unique, np.int64)))
    covered = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, np.minimum(repeated + RUN, len(tokens)), -1)
    free = np.cumsum(covered) == 0
    texts, at = [], 0
    for part, block in around:
        words = block.split(" ")
        if part != ASIDE:
            texts.append(" ".join(w for w, kept in zip(words, free[at + 1 :].tolist()) if kept))
        at += len(words) + 1
    own = "\n".join(filter(None, texts))
    # An article that also stands on other pages outweighs a date or a byline beside it.
    return text if named != PLAIN and len(text) >= len(own) else own


def _main_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    tokenize = Tokens()
    for pages, unique in batches:
        yield pa.array([_assemble(text_blocks(p or ""), u, tokenize) for p, u in zip(pages.to_pylist(), unique.to_pylist(), strict=True)], pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, one line a block, and ``n_chars``, its code points.

    All pages of a host are compared: their words, with a mark where a block
    begins, lie end to end, and suffix arrays find every run of six or more that
    distinct pages share. In text that markup calls the article, or else the main
    element, each whole block is such a run. If one of them stands on no other
    page, this text is the main one, and all of it is kept, except menus, forms,
    adverts, comments and the like inside. If all are repeated, as in teasers of
    other pages, the unique text around them is the main text, if there is more of it.

    On pages whose markup names no article, repeated runs go and the unique ones
    stay, except in elements that are no main text by their name.  A page without
    a single unique run is a copy of others and keeps its text.

    Each distinct piece of text is moved between tasks once for every host, and
    an article's blocks only as hashes, so that a large host doesn't end up in one task.

    ``pages`` has ``url`` and ``html``.  Null or empty pages have an empty text.
    Urls without a host count as one host.  Pages with equal ``html`` are one page to
    the comparison, and repeated rows are each returned.  An empty table gives an
    empty result.  Input columns named like a new one are replaced.
    """
    packed = with_row(pages, html=F.col("html"), page=F.xxhash64("html"))
    streams = pages.where("html <> ''").select(host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("page"), "html")
    pieces = streams.mapInArrow(_list_pieces, "host string, gram long, piece binary, page long, asks byte")
    pieces = saved(_distinct(pieces.withColumn("last", F.col("page"))), "page-pieces")
    runs = _spread(pieces).repartition("host", "gram").sortWithinPartitions("host", "gram").mapInArrow(_find_unique, "page long, run long, asks byte")
    found = runs.groupBy(F.col("page").alias("of")).agg(F.collect_set("run").alias("unique"), F.max("asks").alias("asks"))
    # Pages whose article has a unique run need no other, so this table is small where markup is good.
    unique = saved(found.where(F.col("asks") == AROUND).select("of", "unique"), "unique-runs")
    joined = packed.join(unique, F.col("page") == F.col("of"), "left")
    texts = joined.select("row", F.arrow_udf(_main_text, "string")("html", "unique").alias("text"))
    return restore_row(texts, text=F.col("text"), n_chars=F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")

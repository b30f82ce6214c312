"""Finding benchmark passages in a corpus by spaced-seed hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import KEY_BYTES, copied_if_small, restore_row, row_key, saved, table, with_row, words

#: 1: the word counts, 0: it may differ. Each mask hashes its own word positions.
#: Wherever two words of 13 differ, one of these masks fits one of the five windows.
MASKS = ("110110111", "111011011", "111000111", "110101110")
#: A test set with more hashed windows than this isn't broadcast but joined by a shuffle.
BROADCAST_WINDOWS = 200_000


def _seeds(word_hashes: Sequence[Column], masks: Sequence[str]) -> Column:
    """Each mask's hash of a window, given the hashes of its words."""
    return F.array(*(
        F.xxhash64(F.lit(i), *(h for h, used in zip(word_hashes, mask, strict=True) if used == "1"))
        for i, mask in enumerate(masks)
    ))


def _test_windows(tests: DataFrame, masks: Sequence[str], overlap: int) -> DataFrame:
    """One row (seed, item_id, around, lead) for each mask at each window of the test items.

    ``around`` has the words of every run of ``overlap`` words that holds the
    window, which starts ``lead`` words after the first of them.
    """
    span = len(masks[0])
    slack = overlap - span
    windows = tests.where(F.size("words") >= overlap).select(
        "item_id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - span)).alias("at")
    ).withColumn("lead", F.least("at", F.lit(slack)))
    around = F.slice("words", F.col("at") - F.col("lead") + 1, F.col("lead") + overlap)
    seeds = _seeds([F.xxhash64(F.get("words", F.col("at") + k)) for k in range(span)], masks)
    return windows.select("item_id", around.alias("around"), "lead", F.explode(seeds).alias("seed")).distinct()


def _document_seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """One row (doc, at, seed) for each position and mask of ``words``."""
    span = len(masks[0])
    hashed = texts.select("doc", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    length = F.greatest(F.size("hashes") - span + 1, F.lit(0))
    # Shifted copies side by side put the words of a window into one row, so that hashing is compiled code.
    shifted = (F.slice("hashes", F.lit(k + 1), length).alias(f"h{k}") for k in range(span))
    windows = hashed.select("doc", F.posexplode(F.arrays_zip(*shifted)).alias("at", "window"))
    seeds = _seeds([F.col("window")[f"h{k}"] for k in range(span)], masks)
    return windows.select("doc", "at", F.explode(seeds).alias("seed"))


def find_overlaps(
    docs: DataFrame, tests: DataFrame, masks: Sequence[str] = MASKS, overlap: int = 13, substitutions: int = 2
) -> DataFrame:
    """One row (doc_id, item_id, n_overlaps, first_word, last_word) for each document and the test item it repeats.

    An overlap is a run of ``overlap`` aligned words of document and item, of
    which at most ``substitutions`` differ, wherever they stand.  Letter case is
    ignored.  Positions count words from 0; ``last_word`` is the last one of the
    last overlap.  The default masks find every overlap of the default length and
    substitutions; for other values, a mask has to agree on some window of it.

    ``docs`` has ``doc_id`` and ``text``, ``tests`` has ``item_id`` and ``text``.
    Texts with fewer words than ``overlap``, and null ones, overlap with nothing.
    Documents without an id are reported under null, repeated ones together.
    Empty tables give an empty result; further columns are not read.
    """
    split = words(F.lower("text"))
    windows = saved(_test_windows(tests.select("item_id", split.alias("words")), masks, overlap), "test-windows")
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    # The window may stand anywhere in a run, so it stands for one run for each number of words before it.
    runs = F.transform(F.sequence(F.lit(0), F.least("at", "lead")), lambda back: F.struct(
        (F.col("at") - back).alias("start"), "item_id", F.slice("around", F.col("lead") - back + 1, F.lit(overlap)).alias("run")
    ))
    texts = docs.select("doc_id", "text", row_key(F.col("doc_id"), F.col("text")).alias("doc"))
    candidates = (
        _document_seeds(texts.select("doc", split.alias("words")), masks).join(windows, "seed")
        .select("doc", F.explode(runs).alias("candidate")).where(F.size("candidate.run") == overlap)
        .groupBy("doc").agg(F.collect_set("candidate").alias("candidates"))
    )

    def holds(candidate: Column) -> Column:
        ours = F.slice("words", candidate["start"] + 1, F.lit(overlap))
        same = F.filter(F.zip_with(ours, candidate["run"], lambda a, b: F.coalesce(a == b, F.lit(False))), lambda x: x)
        return (F.size(ours) == overlap) & (F.size(same) >= overlap - substitutions)

    candidates = saved(candidates, "overlap-candidates")
    # Few documents have a candidate, so the others' texts stay where they are.
    suspects = texts.join(copied_if_small(candidates.select("doc"), KEY_BYTES), "doc", "left_semi")
    return (
        suspects.join(candidates, "doc").select("doc_id", "candidates", split.alias("words"))
        .select("doc_id", F.explode(F.filter("candidates", holds)).alias("found"))
        .groupBy("doc_id", F.col("found.item_id").alias("item_id")).agg(
            F.count_distinct("found.start").alias("n_overlaps"), F.min("found.start").alias("first_word"),
            (F.max("found.start") + overlap - 1).alias("last_word"),
        )
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a passage of a benchmark item, with the item and the place."""
    return find_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_leaked(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """``docs`` without those that repeat a passage of a test item; see ``find_overlaps``."""
    key = row_key(F.col("doc_id"), F.col("text"))
    leaked = find_overlaps(docs.select(key.alias("doc_id"), "text"), tests).select(F.col("doc_id").alias("key")).distinct()
    leaked = copied_if_small(saved(leaked, "leaked-documents"), KEY_BYTES)
    return restore_row(with_row(docs, key=key).join(leaked, "key", "left_anti"))

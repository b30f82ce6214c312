"""Quality rules whose cutoffs are certified on labelled documents.

A rule scores a document from 0 (fine) to 1 and rejects it above a cutoff.
Nobody sets the cutoffs: for each stratum (language), each rule takes the lowest
cutoff for which labelled good documents prove, by an exact binomial bound, that
it rejects no more good documents than allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .text import BLANK, restore_row, row_key, saved, table, with_row, words

#: Characters that count as symbols.
SYMBOLS = "[#*$%&|<>]"
RULES = ("symbols", "shouting", "marks", "repeated_words", "repeated_lines")
CUTOFFS = tuple(i / 20 for i in range(20))


def with_measures(frame: DataFrame, text: Column) -> DataFrame:
    """``frame`` with the counts that the rules use, all 0 for a text without words.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text.  Windows are compared by 64-bit hash; only texts
    with repeated windows sort them, so the work is n log n for any text.
    """
    full = F.coalesce(text, F.lit(""))
    solid = F.regexp_replace(full, BLANK, "")
    lines = F.filter(F.split(full, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    length = lambda chars: F.char_length(chars).cast("long")
    frame = frame.select("*", words(text).alias("_words"), lines.alias("_lines"), solid.alias("_solid"))
    frame = frame.select(
        "*",
        F.when(F.size("_words") > 3, F.transform(
            F.slice("_words", F.lit(1), F.size("_words") - 2),
            lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)),
        )).alias("_windows"),
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    frame = frame.select("*", F.when(repeats, F.array_sort(
        F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))
    )).alias("_sorted"))
    frame = frame.select("*", F.array_sort(F.transform(
        F.filter("_sorted", lambda x, i: (
            F.coalesce(F.get("_sorted", i + 1)["window"] == x["window"], F.lit(False))
            | F.coalesce(F.get("_sorted", i - 1)["window"] == x["window"], F.lit(False))
        )),
        lambda x: x["at"],
    )).alias("_starts"))
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, n: total + n,
    )
    return frame.select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        length("_solid").alias("word_chars"),
        F.regexp_count("_solid", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.regexp_count("_solid", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("_solid", F.lit("[!?]")).cast("long").alias("n_marks"),
    ).drop("_words", "_lines", "_solid", "_windows", "_sorted", "_starts")


def rule_scores() -> dict[str, Column]:
    """Each rule's score from 0 to 1, from the columns of ``with_measures``."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "shouting": share("n_capitals", "word_chars"),
        "marks": share("n_marks", "word_chars"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
    }


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly term by term in log space."""
    odds = F.log(F.lit(p / (1 - p)))
    first = F.struct(
        (n * F.log(F.lit(1 - p))).alias("term"), (n * F.log(F.lit(1 - p))).alias("total")
    )

    def add(sums: Column, i: Column) -> Column:
        term = sums["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(sums["total"], term), F.least(sums["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(steps, first, add)["total"])


def certified_cutoffs(good: DataFrame, max_loss: float, error: float) -> DataFrame:
    """One row (stratum, cutoffs) a stratum; ``cutoffs`` maps certified rules to their cutoff.

    ``good`` has the stratum and the rule scores of labelled good documents.
    With probability 1 - ``error``, all rules together reject at most
    ``max_loss`` of the good documents of every stratum.  The loss is divided
    evenly among the rules, and the error among all pairs of stratum and rule
    (Bonferroni).  Within a pair, cutoffs are tested from the highest down and
    the first failure ends the search, which needs no further correction.
    """
    loss = max_loss / len(RULES)
    tested = (
        good.groupBy("stratum")
        .agg(F.count("*").alias("n"), *(
            F.count(F.when(F.col(rule) > cutoff, 1)).alias(f"{rule} {i}")
            for rule in RULES for i, cutoff in enumerate(CUTOFFS)
        ))
        .withColumn("strata", F.count("*").over(Window.partitionBy()))
        .select("stratum", "n", "strata", F.explode(F.array(*(
            F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"{rule} {i}").alias("lost"))
            for rule in RULES for i, cutoff in enumerate(CUTOFFS)
        ))).alias("test")).select("stratum", "n", "strata", "test.*")
    )
    # A loss seen at or above the allowed one can't pass; leaving it out keeps the sums short.
    chance = F.when(F.col("lost") < F.col("n") * loss, binomial_tail(F.col("lost"), F.col("n"), loss)).otherwise(1.0)
    passed = tested.withColumn("passed", chance <= error / (F.col("strata") * len(RULES)))
    down = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    return (
        passed.withColumn("passed", F.min("passed").over(down)).where("passed")
        .groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def judge_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_loss: float = 0.05, error: float = 0.05
) -> DataFrame:
    """``docs`` with the measures, ``failed_rules`` (names) and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) for some documents;
    see ``certified_cutoffs`` for what ``max_loss`` and ``error`` promise.  A
    stratum with too few labelled good documents has no certified cutoffs, and
    all its documents are kept.

    Null and empty texts score 0 on every rule.  Null is a stratum of its own.
    Labels with a null id or quality are left out; repeated ones count once.
    An empty table gives an empty result.  Input columns named like a new one
    are replaced.
    """
    text = F.col("text")
    key = row_key(F.col("doc_id"), text)
    measured = with_measures(docs.select(key.alias("key"), "doc_id", "text", F.col(stratum).alias("stratum")), text)
    scored = saved(measured.drop("text").select("*", *(c.alias(n) for n, c in rule_scores().items())), "quality-scores")
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = saved(certified_cutoffs(scored.join(good, "doc_id", "left_semi"), max_loss, error), "quality-cutoffs")
    verdicts = scored.withColumn("of", F.struct("stratum")).join(
        cutoffs.select(F.struct("stratum").alias("of"), "cutoffs"), "of", "left"
    )
    failed = F.array_compact(F.array(*(
        F.when(F.col(rule) > F.col("cutoffs")[rule], F.lit(rule)) for rule in RULES
    )))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = verdicts.dropDuplicates(["key"]).select("key", *measures, failed.alias("failed_rules"))
    joined = with_row(docs, key=key).join(verdicts, "key")
    return restore_row(
        joined, **{m: F.col(m) for m in measures},
        failed_rules=F.col("failed_rules"), kept=F.size("failed_rules") == 0,
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document: the fixed base rule first, then the certified rules."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    judged = judge_quality(docs, table(spark, folder, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "failed_rules",
    )

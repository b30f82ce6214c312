"""Dropping lines that repeat a template of earlier documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import KEY_BYTES, WORD, copied_if_small, restore_row, row_key, saved, table, with_row, words

FIELD = "<*>"
#: In a line's coarse shape a word stays constant from this share of what the line's other constants reach.
STEADY = 0.5
#: A coarse shape is a template if it covers this share of the lines that have its rarest constant.
COVERED = 0.1


def _masked(line: Column) -> Column:
    """The words of a line, those with a digit replaced by a field."""
    masked = F.transform(words(line), lambda word: F.when(word.rlike("[0-9]"), FIELD).otherwise(word))
    return F.when(line.rlike("[0-9]"), masked).otherwise(words(line))


def _with_templates(shaped: DataFrame, min_constant: float, depth: int) -> DataFrame:
    """One row (line, templates) for each line, from its ``leaf`` and its ``shape`` (place, word, n).

    The first template keeps every constant.  The second, coarse one keeps those
    that are about as frequent as the constants a template needs, so that frequent
    values of a field don't split it; ``rarest`` is the count of its rarest constant.
    """
    leading = F.size(F.array_compact(F.slice("shape.n", 1, depth)))
    # The words that lead to the leaf are in all of its lines, so they don't tell what is frequent.
    needed = F.greatest(F.ceil(F.lit(min_constant) * F.size("shape")).cast("int"), leading + 1)
    shaped = shaped.withColumn("least", STEADY * F.get(F.sort_array("shape.n", asc=False), needed - 1))
    fine = F.transform("shape", lambda w: F.struct(w["place"].alias("place"), w["word"].alias("word")))
    coarse = F.transform(
        "shape", lambda w: F.struct(w["place"].alias("place"), F.when(w["n"] >= F.col("least"), w["word"]).alias("word"))
    )
    rarest = F.array_min(F.filter("shape.n", lambda n: n >= F.col("least")))
    return shaped.select("line", F.array(
        F.struct(F.xxhash64(F.lit("fine"), "leaf", fine).alias("template"), F.lit(0).cast("long").alias("rarest")),
        F.struct(F.when(F.col("least").isNotNull(), F.xxhash64(F.lit("coarse"), "leaf", coarse)).alias("template"), rarest.alias("rarest")),
    ).alias("templates"))


def line_templates(docs: DataFrame, min_docs: int, depth: int, min_constant: float, long: int) -> DataFrame:
    """One row (doc, at, template, first_doc) for each line and recurring template that it follows."""
    key = row_key(F.col("doc_id"), F.col("text"))
    lines = docs.select("doc_id", key.alias("doc"), F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    # A filter on the words themselves would split every line twice.
    lines = lines.where(F.col("line").rlike(WORD)).select(
        "doc_id", "doc", "at", F.col("line").alias("said"), _masked(F.col("line")).alias("words"), F.xxhash64(F.lit("whole"), F.btrim("line", F.lit(" \t\v\f\r"))).alias("whole")
    ).withColumn("whole", F.when(F.size("words") > long, F.col("whole")))
    leaf = F.xxhash64(F.size("words"), F.slice("words", 1, depth))
    # From here on a line is the hash of its words, and equal lines are worked on once.
    hashed = lines.select("*", leaf.alias("leaf"), F.xxhash64("words").alias("line"))
    places = saved(hashed.drop("words", "said"), "line-places")
    busy = (
        places.groupBy("leaf", "doc").agg(F.lit(1)).groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs)
        .select("leaf")
    )
    counts = places.join(busy, "leaf", "left_semi").groupBy("line", "doc").agg(F.lit(1)).groupBy("line").agg(F.count("*").alias("n_docs"))
    counts = saved(counts, "line-counts")
    # Few lines are left, and a line is shorter than the list of its words, so the words are told apart again afterwards.
    distinct = hashed.select("leaf", "line", "said").join(copied_if_small(counts, KEY_BYTES + 16), "line").dropDuplicates(["line"])
    fields = saved(
        distinct.select("leaf", "line", "n_docs", F.posexplode(_masked(F.col("said"))).alias("place", "word")), "line-words"
    )
    constant = (
        fields.where(F.col("word") != FIELD).groupBy("leaf", "place", "word").agg(F.sum("n_docs").alias("n"))
        .where(F.col("n") >= min_docs).select("leaf", "place", "word", "n")
    )
    shaped = (
        fields.join(constant, ["leaf", "place", "word"], "left")
        .groupBy("leaf", "line").agg(
            F.array_sort(F.collect_list(F.struct("place", F.when(F.col("n").isNotNull(), F.col("word")).alias("word"), "n"))).alias("shape"),
            F.count("n").alias("n_constant"),
        )
        .where(F.col("n_constant") >= min_constant * F.size("shape"))
    )
    shaped = _with_templates(shaped, min_constant, depth)
    followed = saved(places.join(shaped, "line").select("doc_id", "doc", "at", "templates"), "line-templates")
    followed = followed.select("doc_id", "doc", "at", F.inline("templates")).where("template is not null").withColumn("needed", F.lit(min_docs))
    # A long line that is the same in two documents is no coincidence.
    followed = followed.union(places.where("whole is not null").select("doc_id", "doc", "at", "whole", F.lit(0).cast("long"), F.lit(2)))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "doc")
    recurring = (
        followed.groupBy("template", "needed", "doc").agg(F.min(rank).alias("rank"), F.count("*").alias("n_lines"), F.first("rarest").alias("rarest"))
        .groupBy("template", "needed").agg(
            F.count("*").alias("n"), F.min("rank")["doc"].alias("first_doc"), F.sum("n_lines").alias("n_lines"), F.first("rarest").alias("rarest")
        )
        .where((F.col("n") >= F.col("needed")) & (F.col("n_lines") >= COVERED * F.col("rarest")))
    )
    return followed.join(recurring, ["template", "needed"]).select("doc", "at", "template", "first_doc")


def drop_template_lines(
    docs: DataFrame, min_docs: int = 5, depth: int = 3, min_constant: float = 0.5, long: int = 50
) -> DataFrame:
    """``docs`` with repeated template lines taken out of ``text``, ``n_lines`` and ``n_dropped``.

    Lines go down a tree of fixed depth: by their number of words, then by each
    of their first ``depth`` words.  Words with a digit are variable fields from
    the start.  In a leaf that fewer than ``min_docs`` documents reach, nothing
    recurs and its lines stay.  In the others, a word is constant when
    ``min_docs`` documents have it in its place, and any other word is a field.
    Lines with the same constants share a template.  A template recurs when at
    least ``min_constant`` of its words are constant and at least ``min_docs``
    documents have it.  Its lines stay in the first of these documents, by id,
    and go from all others.

    In a large corpus, frequent values of a field reach ``min_docs`` as well.  So
    each line also has a coarse shape, whose constants are those about as frequent
    as the words that the template can't do without.  It recurs under the same
    conditions, if its constants also occur together rather than by chance.

    A line of more than ``long`` words recurs as soon as two documents have it
    word for word.

    Lines end at ``\\n``; blank lines always stay.  Null texts stay null and have
    no lines.  Rows equal in id and text count as one document and keep the same
    lines; a null id comes last.  An empty table gives an empty result.  Input
    columns named like a new one are replaced.
    """
    found = line_templates(docs.select("doc_id", "text"), min_docs, depth, min_constant, long)
    dropped = found.where(F.col("doc") != F.col("first_doc")).groupBy("doc").agg(F.collect_set("at").alias("dropped"))
    packed = with_row(docs, doc=row_key(F.col("doc_id"), F.col("text"))).join(dropped, "doc", "left")
    packed = packed.withColumn("lines", F.split(F.col("row")["text"], "\n", -1))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.when(
        F.col("dropped").isNotNull(), F.array_join(F.transform(left, lambda at: F.get("lines", at)), "\n")
    ).otherwise(F.col("row")["text"])
    size = lambda array: F.coalesce(F.size(array), F.lit(0)).cast("long")
    return restore_row(
        packed, text=text, n_lines=F.when(F.col("lines").isNull(), 0).otherwise(size("lines")),
        n_dropped=F.when(F.col("dropped").isNull(), 0).otherwise(size("dropped")),
    )


def documents_without_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the template lines of earlier documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return drop_template_lines(docs).select("doc_id", "text", "n_lines", "n_dropped")

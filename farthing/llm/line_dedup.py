"""Removing passages of lines that the corpus has seen before.

Every three consecutive lines of a document are a window; a document of fewer
lines is one window as a whole. Blank lines don't count: they stay or go with
the line before them. A window found in several places keeps its first
one, by document id and then by line; the lines of its later occurrences go,
but for those that are part of a first occurrence in the same document (in a run
of equal lines, three stay).
Overlapping windows cover a repeated passage of three lines or more, while a lone
line that many longer documents share (a greeting, a licence notice) stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_LINES = 3
_WINDOW = ["_h1", "_h2"]


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _pieces(text: Column) -> Column:
    """The lines with text, each with the blank lines after it. Blank lines before all text are a piece of their own."""
    return F.split(text, r"\n(?=[ \t\x0B\f\r]*+\S)")


def _window_hashes(pieces: Column) -> Column:
    """For each window, its first piece (``at``) and two independent 64-bit hashes. Blank texts have none.

    White space at the end of a line doesn't count.
    """
    lines = F.transform(pieces, lambda piece: F.xxhash64(F.regexp_replace(piece, r"\s+$", "")))

    def windows(line: Column) -> Column:
        def window(i: Column) -> Column:
            parts = [F.get(line, i + k) for k in range(WINDOW_LINES)]  # NULL beyond the end of a short text
            return F.struct(i.alias("_at"), F.xxhash64(*parts).alias("_h1"), F.xxhash64(F.lit(1), *parts).alias("_h2"))

        start = F.when(F.get(line, F.lit(0)) == F.xxhash64(F.lit("")), 1).otherwise(0)
        return F.when(F.size(line) > start, F.transform(F.sequence(start, F.greatest(F.size(line) - WINDOW_LINES, start)), window))

    return bind(lines, windows)


def _n_lines(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (with doc_id and text) without the later occurrences of repeated windows of lines.

    Adds ``n_removed_lines`` (long). A copy of an earlier document loses all its
    lines and stays with an empty text. A NULL text stays NULL. Rows that repeat
    both id and text are one document: they keep and lose the same lines. Rows
    without an id come last in the order.
    """
    docs = docs.drop("n_removed_lines")
    row = ["_doc", "_text"]
    identity = [F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text")]
    found = (docs.where("text is not null").select(*identity, F.explode(_window_hashes(_pieces(F.col("text")))).alias("_w"))
             .select(*row, "_w.*"))
    order = F.struct(F.col("_doc").isNull().alias("unnamed"), *row, "_at")
    # combined within each task before the shuffle, so a passage in a third of all documents is a few rows here
    repeated = found.groupBy(*_WINDOW).agg(F.min(order).alias("_first"), F.max(order).alias("_last")).where("_first != _last")
    at_home = F.col("_first._doc").eqNullSafe(F.col("_doc")) & (F.col("_first._text") == F.col("_text"))
    kind = F.when(~at_home, "copied").when(F.col("_first._at") == F.col("_at"), "first").otherwise("again")
    marks = found.join(repeated.drop("_last"), _WINDOW).select(*row, "_at", kind.alias("_kind"))

    def lines(kind: str) -> Column:
        starts = F.collect_set(F.when(F.col("_kind") == kind, F.col("_at")))
        return F.flatten(F.transform(starts, lambda i: F.array(*[i + k for k in range(WINDOW_LINES)])))

    covered = (marks.groupBy(*row).agg(F.array_union(lines("copied"), F.array_except(lines("again"), lines("first"))).alias("_gone"))
               .where(F.size("_gone") > 0).toDF("_d", "_t", "_gone"))
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), *identity)  # keeps all names apart
    marked = held.join(covered, F.col("_doc").eqNullSafe(F.col("_d")) & (F.col("_text") == F.col("_t")), "left")
    text = F.col("_row.text")

    def kept(pieces: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), F.col("_gone"))
        return F.array_join(F.transform(left, lambda i: F.get(pieces, i)), "\n")

    def counted(left: Column) -> Column:
        some = left.rlike(r"\S")
        return F.struct(F.when(some, left).otherwise("").alias("text"),
                        (_n_lines(text) - F.when(some, _n_lines(left)).otherwise(0)).cast("long").alias("n"))

    new = F.when(F.col("_gone").isNotNull(), bind(bind(_pieces(text), kept), counted))
    columns = [F.coalesce("_new.text", text).alias(c) if c == "text" else F.col("_row").getField(c).alias(c) for c in docs.columns]
    return marked.withColumn("_new", new).select(*columns, F.coalesce("_new.n", F.lit(0).cast("long")).alias("n_removed_lines"))


def dedup_corpus_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without repeated passages: doc_id, text, n_removed_lines."""
    return drop_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))

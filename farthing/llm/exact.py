"""Exact duplicates by composable polynomial fingerprints.

The bytes of a text are the digits of one long number in base 256; its
remainder by a prime of 60 bits is the text's fingerprint. Remainders compose:
shift the first one by the length of what follows, add the second. So a text
is hashed piece by piece, and the pieces of a huge one in many tasks at once.

Texts with equal fingerprints are then compared piece by piece: of each piece,
the smallest and the largest content that a fingerprint has must be equal.
Spark combines these within each task first, so a text with millions of copies
is a few rows after that. Where different texts met, a remainder by another
prime tells them apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farthing.llm.groups import join_groups
from farthing.llm.line_dedup import bind
from farthing.session import shared_work_dir

#: The largest primes below 2^60.
PRIMES = (2**60 - 93, 2**60 - 107, 2**60 - 173, 2**60 - 179)
#: Bytes that are hashed, and compared, at a time.
PIECE_BYTES = 1 << 15
#: Texts beyond this many bytes are hashed by several tasks.
HUGE_BYTES = 1 << 26
#: Bytes of a huge text that a task hashes.
SHARE_BYTES = 1 << 22

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LOWER = bytes.maketrans(CAPITALS.encode(), SMALL.encode())
_ROW = ["_id", "_hash"]


def joined(first: int, second: int, second_bytes: int, prime: int) -> int:
    """Fingerprint of two pieces in a row, from their own fingerprints and the length of the second."""
    return (first * pow(256, second_bytes, prime) + second) % prime


def fingerprint(data: bytes, prime: int = PRIMES[0], piece_bytes: int = PIECE_BYTES) -> int:
    """Polynomial fingerprint of ``data``: that of its pieces, joined."""
    whole = 0
    for i in range(0, len(data), piece_bytes):
        piece = data[i:i + piece_bytes]
        whole = joined(whole, int.from_bytes(piece, "big") % prime, len(piece), prime)
    return whole


def _printed(text: Column, prime: int, huge_bytes: int) -> Column:
    """Length, fingerprint and SHA-256 of a text with the letters A to Z in lower case.

    The fingerprint of a huge text is left NULL.
    """

    @F.arrow_udf("size long, print long, sha256 string")
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            data = (t.as_py() or "").encode().translate(_LOWER)
            rows.append((len(data), fingerprint(data, prime) if len(data) <= huge_bytes else None,
                         hashlib.sha256(data).hexdigest()))
        size, prints, digests = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(size, pa.int64()), pa.array(prints, pa.int64()),
                                           pa.array(digests, pa.string())], names=["size", "print", "sha256"])

    return of.asNondeterministic()(text)  # else the optimizer may run it once for each field


def _pieces(data: Column, piece_bytes: int) -> Column:
    """The pieces of binary ``data``, each with its number and the bytes that follow it. An empty text is one piece."""
    def cut(whole: Column) -> Column:
        size = F.octet_length(whole)
        last = F.floor(F.greatest(size - 1, F.lit(0)) / piece_bytes).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            i.alias("_at"), F.greatest(size - (i + 1) * piece_bytes, F.lit(0)).alias("_after"),
            F.substring(whole, i * piece_bytes + 1, F.lit(piece_bytes)).alias("_piece")))

    return bind(data, cut)


def _printed_in_shares(docs: DataFrame, prime: int, share_bytes: int) -> DataFrame:
    """Fingerprints of texts whose pieces are dealt to many tasks: _id, _hash, _whole."""

    @F.arrow_udf("long")
    def shifted(pieces: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array([joined(fingerprint(p.as_py().translate(_LOWER), prime), 0, n.as_py(), prime)
                         for p, n in zip(pieces, after)], pa.int64())

    pieces = docs.select(*_ROW, F.explode(_pieces(F.col("text").cast("binary"), share_bytes)).alias("_p"))
    dealt = pieces.select(*_ROW, "_p.*").repartition(*_ROW, "_at")
    parts = dealt.select(*_ROW, shifted("_piece", "_after").cast("decimal(38,0)").alias("_part"))
    return parts.groupBy(*_ROW).agg((F.sum("_part") % F.lit(prime)).cast("long").alias("_whole"))


def _with_texts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts of some rows: _id, _hash, _print, text."""
    wanted = rows.select(F.col("_id").alias("_i"), F.col("_hash").alias("_h"), "_print").distinct()
    return docs.join(wanted, F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_hash") == F.col("_h"))).drop("_i", "_h")


def _grouped(rows: DataFrame) -> DataFrame:
    """``rows`` with the size of each one's group, by ``_print``, and the row that stays of it (``_kept``)."""
    groups = rows.groupBy("_print").agg(F.count("*").alias("group_size"), F.max(F.struct("_id", "_row")).alias("_kept"))
    return join_groups(rows, groups.checkpoint(), "_print", "group_size")


def _mixed(docs: DataFrame, grouped: DataFrame) -> DataFrame:
    """The values of ``_print`` that different texts have, found by comparing the texts themselves."""
    texts = _with_texts(docs, grouped.where("group_size > 1"))
    lower = F.translate(F.coalesce("text", F.lit("")), CAPITALS, SMALL).cast("binary")
    pieces = texts.select("_print", F.explode(_pieces(lower, PIECE_BYTES)).alias("_p")).select("_print", "_p._at", "_p._piece")
    return (pieces.groupBy("_print", "_at").agg(F.min("_piece").alias("_least"), F.max("_piece").alias("_most"))
            .where("_least != _most").select("_print").distinct())


def exact_duplicates(docs: DataFrame, primes: Sequence[int] = PRIMES, huge_bytes: int = HUGE_BYTES,
                     share_bytes: int = SHARE_BYTES) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), the row that stands for all equal texts.

    Texts are equal if they are the same once A to Z are in lower case; NULL
    counts as empty. Columns: doc_id, keep_id (the greatest doc_id of the
    group), group_size, kept and text_sha256 (of the text in lower case).
    Exactly one row of a group is kept, also where rows repeat an id. A row
    without an id is kept only if the whole group has none. Other columns of
    ``docs`` play no part. No rows give no rows.
    """
    shared_work_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), "text")
    rows = docs.select(*_ROW, _printed(F.col("text"), primes[0], huge_bytes).alias("_p")).select(
        *_ROW, "_p.*", F.monotonically_increasing_id().alias("_row")).checkpoint()
    if not rows.where("print is null").isEmpty():
        huge = _printed_in_shares(docs.where(F.octet_length("text") > huge_bytes).dropDuplicates(_ROW), primes[0], share_bytes)
        huge = huge.toDF("_i", "_h", "_whole")
        rows = rows.join(huge, F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_hash") == F.col("_h")), "left").withColumn(
            "print", F.coalesce("print", "_whole")).drop("_i", "_h", "_whole")
    rows = rows.withColumn("_print", F.array("size", "print"))
    grouped = _grouped(rows)
    for prime in [*primes[1:], None]:
        mixed = _mixed(docs, grouped).checkpoint()
        if mixed.isEmpty():
            break
        if prime is None:
            raise ValueError("different texts have equal fingerprints by all primes; pass more of them")
        apart = _with_texts(docs, rows.join(mixed, "_print", "left_semi"))
        apart = apart.select(F.col("_id").alias("_i"), F.col("_hash").alias("_h"),
                             _printed(F.col("text"), prime, 1 << 62)["print"].alias("_next")).dropDuplicates(["_i", "_h"])
        rows = rows.join(apart, F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_hash") == F.col("_h")), "left").withColumn(
            "_print", F.concat("_print", F.array_compact(F.array("_next")))).drop("_i", "_h", "_next").checkpoint()
        grouped = _grouped(rows)
    return grouped.select(
        F.col("_id").alias("doc_id"), F.col("_kept._id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_kept._row")).alias("kept"), F.col("sha256").alias("text_sha256"))


def find_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of several equal documents stays, for every document: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))

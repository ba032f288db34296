"""Compact document fingerprints by one-permutation MinHash.

Each shingle of five words is hashed once. The hash's upper bits choose one of
256 bins and each bin keeps its smallest hash. An empty bin takes the value of
a filled bin, chosen by a hash of its own number and the attempt (optimal
densification), so short texts stay comparable. Of each bin, four bits are kept:
one hexadecimal digit. The share of equal digits, corrected for those that are
equal by chance, estimates the Jaccard similarity of two texts' shingles.

Everything is built from Spark's own functions on one row; nothing is exploded.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farthing.llm.line_dedup import bind

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
#: Kept bits of each bin.
DIGIT_BITS = 4
#: Filled bins tried for an empty one before the choice falls to a hash over all filled bins.
ATTEMPTS = 12
#: Documents in a block of neighbours, and the most blocks; one row per block is broadcast.
BLOCK_DOCUMENTS, MAX_BLOCKS = 1000, 100_000

_WORD_SPLIT = r"[ \t\n\x0B\f\r]+"


def _shingle_hashes(text: Column) -> Column:
    """Hashes (63 bits) of a text's shingles; a shorter text is one shingle, one without words has none."""
    words = F.transform(F.filter(F.split(text, _WORD_SPLIT), lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(word: Column) -> Column:
        last = F.greatest(F.size(word) - SHINGLE_WORDS, F.lit(0))
        return F.when(F.size(word) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), last),
                        lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(word, i + k) for k in range(SHINGLE_WORDS)]), 1)))

    return bind(words, shingles)


def _bin(value: Column) -> Column:
    return F.shiftright(value, 63 - BIN_BITS)


def _smallest_by_bin(hashes: Column) -> Column:
    """The smallest hash of each bin, in bin order, NULL for empty bins.

    The largest value of each bin joins the hashes as its end mark. In sorted
    order, the first value of each bin is its smallest hash, or the mark.
    """
    step = 1 << (63 - BIN_BITS)
    marks = F.transform(F.sequence(F.lit(1), F.lit(BINS)), lambda b: (b - 1).cast("long") * step + (step - 1))

    def firsts(ordered: Column) -> Column:
        before = F.concat(F.array(F.lit(-1).cast("long")), F.slice(ordered, 1, F.size(ordered) - 1))
        first = F.zip_with(ordered, before, lambda x, y: F.when((y < 0) | (_bin(x) != _bin(y)), x))
        return F.transform(F.array_compact(first), lambda x: F.when(x.bitwiseAND(step - 1) != step - 1, x))

    return bind(F.sort_array(F.concat(hashes, marks)), firsts)


def _densified(smallest: Column) -> Column:
    """``smallest`` with each empty bin filled from a filled one; all zero if every bin is empty."""

    def fill(bins: Column) -> Column:
        def value(x: Column, i: Column) -> Column:
            # odd factors make each attempt a permutation of the bins
            tries = [F.get(bins, ((i * (2 * a * a + 4 * a + 5) + 89 * a + 37) % BINS).cast("int")) for a in range(ATTEMPTS)]
            rest = F.array_min(F.transform(F.array_compact(bins), lambda y: F.struct(F.xxhash64(i, _bin(y)), y.alias("y"))))
            return F.coalesce(x, *tries, rest["y"], F.lit(0).cast("long"))

        return F.transform(bins, value)

    return bind(smallest, fill)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column: 256 hexadecimal digits, one for each bin.

    Equal texts have equal fingerprints. Words are divided by ASCII white space.
    A text without words, or NULL, has the digit 0 in all bins.
    """
    digits = F.transform(_densified(_smallest_by_bin(_shingle_hashes(F.coalesce(text, F.lit(""))))),
                         lambda x: F.lower(F.hex(F.xxhash64(x).bitwiseAND((1 << DIGIT_BITS) - 1))))
    return F.array_join(digits, "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints.

    Two digits of different shingles are equal once in sixteen cases; the
    estimate takes that share off.
    """
    def words(fingerprint: Column, i: int) -> Column:
        return F.conv(F.substring(fingerprint, 15 * i + 1, 15), 16, 10).cast("long")

    different = F.lit(0)
    for i in range(ceil(BINS / 15)):  # 15 digits fit a positive long
        x = words(a, i).bitwiseXOR(words(b, i))
        x = x.bitwiseOR(F.shiftright(x, 1))
        x = x.bitwiseOR(F.shiftright(x, 2)).bitwiseAND(0x111111111111111)
        different = different + F.bit_count(x)
    chance = 1 / (1 << DIGIT_BITS)
    return F.greatest(F.lit(0.0), (1 - different / BINS - chance) / (1 - chance))


def with_next(docs: DataFrame, columns: dict[str, str], key: str = "doc_id") -> DataFrame:
    """Add each row's successor by descending ``key``; the last row's successor is the first row.

    ``columns`` maps columns to the names that their next values get. The rows
    are dealt into blocks of neighbouring keys, each with a copy of the first
    row of the block behind it, so every block is worked through on its own and
    rows are shuffled once. Rows with equal keys come in the order of a hash of
    the columns, rows without a key last.
    """
    count, low, high = docs.agg(F.count("*"), F.min(key), F.max(key)).first()
    blocks = min(MAX_BLOCKS, max(1, ceil(count / BLOCK_DOCUMENTS)))
    quantiles = min(blocks, 200)
    cuts = docs.agg(F.percentile_approx(key, [i / quantiles for i in range(quantiles + 1)], 10_000)).first()[0] or [0]
    edges = sorted({low or 0, *cuts, high or 0})
    parts = ceil(blocks / quantiles)

    # quantiles even out uneven keys; within each, equal steps of the key are fine enough
    edge = F.lit(edges)
    segment = F.size(F.filter(edge, lambda e: e <= F.col(key)))
    start, end = [F.get(edge, segment - back).cast("double") for back in (1, 0)]  # doubles: ids may lie 2^64 apart
    along = F.coalesce((F.col(key).cast("double") - start) / F.greatest(end - start, F.lit(1.0)), F.lit(0.0))
    block = F.when(F.col(key).isNull(), F.lit(-1)).otherwise(
        segment * parts + F.least(F.floor(along * parts), F.lit(parts - 1))).cast("long")
    placed = docs.withColumn("_block", block)
    firsts = placed.groupBy("_block").agg(F.max(key).alias("_top"))
    ring = Window.orderBy(F.desc("_block"))
    everything = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = firsts.select(F.col("_block").alias("_b"), "_top",
                           F.coalesce(F.lag("_block").over(ring), F.last("_block").over(everything)).alias("_before"))
    tie = F.xxhash64(*columns)
    guests = placed.join(F.broadcast(before), F.col("_block") == F.col("_b"))
    homes = F.when(F.col(key).eqNullSafe(F.col("_top")), F.array(F.struct(F.col("_block").alias("at"), F.lit(0).alias("guest")),
                                                              F.struct(F.col("_before").alias("at"), F.lit(1).alias("guest")))
                   ).otherwise(F.array(F.struct(F.col("_block").alias("at"), F.lit(0).alias("guest"))))
    rows = guests.select(*docs.columns, F.explode(homes).alias("_home"))
    follow = Window.partitionBy("_home.at").orderBy("_home.guest", F.desc_nulls_last(key), tie)
    return (rows.select("*", *[F.lead(c).over(follow).alias(name) for c, name in columns.items()])
            .where("_home.guest = 0").drop("_home"))


def fingerprint_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited text replaces a document's second half by the start of the next
    document, by descending id. Columns: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (likeness to the
    edited text's and the next document's fingerprint).
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = docs.withColumn("fingerprint", fingerprint(F.col("text")))
    pairs = with_next(printed, {"text": "_next_text", "fingerprint": "_next_fingerprint"})
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (pairs.withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("_edited", F.concat(F.col("text").substr(F.lit(1), F.col("n_chars").cast("int") - half),
                                              F.col("_next_text").substr(F.lit(1), half))))
    return (edited.select("doc_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"), "fingerprint",
                          fingerprint(F.col("_edited")).alias("edited_fingerprint"), "_next_fingerprint")
            .select("*", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("_next_fingerprint")).alias("near_next"))
            .drop("_next_fingerprint"))

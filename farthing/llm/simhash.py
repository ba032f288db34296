"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; documents that share most of their shingles differ
in few. Distinct fingerprints are compared, never documents: a vantage-point
tree divides them by their Hamming distance to chosen fingerprints. By the
triangle inequality, a fingerprint can have neighbours across such a border
only if its own distance lies within the search radius of the border.

The upper levels of the tree are fitted on a bounded sample and divide the work
into shards. Every fingerprint lives in one shard and also visits later shards
whose border it is close to, so each pair meets exactly once. A task builds the
rest of the tree over its shard, finds all pairs and reports, for each linked
fingerprint, only the smallest one it is connected to there. Joining these
links across shards gives the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farthing.llm.groups import join_groups
from farthing.session import shared_work_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints in a shard, and the most shards (shards grow beyond that).
SHARD_FINGERPRINTS, MAX_SHARDS = 4096, 4096
#: Fingerprints that the shards' borders are fitted on.
TREE_SAMPLE = 16_384
#: Fingerprints that are compared without a further division, and comparisons held at a time.
LEAF, BLOCK = 256, 1 << 22

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Letters A to Z are lower-cased and words end at ASCII white space. Repeated
    shingles count as often as they occur. A text with fewer words is one
    shingle; one without words has fingerprint 0.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype=">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long with the same 64 bits; NULL counts as an empty text."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py() or "", shingle_words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Hamming distances of unsigned 64-bit fingerprints."""
    return np.bitwise_count(a ^ b).astype(np.int16)


@dataclass(frozen=True)
class Border:
    """A division of fingerprints: within ``reach`` of ``vantage``, or beyond."""

    vantage: np.uint64
    reach: int


def choose_border(points: np.ndarray) -> Border | None:
    """The border that halves ``points`` with the fewest of them close to it, of eight vantage points.

    None if no border divides the points.
    """
    best, least = None, 2.0
    for vantage in points[np.linspace(0, len(points) - 1, 8).astype(int)]:
        far = distance(points, vantage)
        for reach in {int(np.median(far)), int(np.median(far)) - 1}:
            inside = np.count_nonzero(far <= reach) / len(points)
            if not 0 < inside < 1:
                continue
            cost = np.count_nonzero(abs(far - reach - 0.5) < MAX_BITS) / len(points) + 2 * abs(inside - 0.5)
            if cost < least:
                best, least = Border(vantage, reach), cost
    return best


def fit_shards(sample: np.ndarray, levels: int) -> list[Border | None]:
    """The upper ``levels`` of a vantage-point tree over ``sample``, as a heap: node i has children 2i+1 and 2i+2."""
    tree: list[Border | None] = []
    parts = [sample]
    for _ in range(levels):
        below = []
        for part in parts:
            border = choose_border(part) if len(part) > 1 else None
            tree.append(border)
            near = distance(part, border.vantage) <= border.reach if border else np.ones(len(part), bool)
            below += [part[near], part[~near]]
        parts = below
    return tree


def visits(points: np.ndarray, tree: list[Border | None], radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard: its number, the points to compare there, and which of them live in it.

    A point lives in one shard and visits those later ones that may hold points
    within ``radius`` of it.
    """
    def go(node: int, at: np.ndarray, home: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if not len(at):
            return
        if node >= len(tree):
            yield node - len(tree), at, home
            return
        border = tree[node]
        if border is None:
            yield from go(2 * node + 1, at, home)
            return
        far = distance(points[at], border.vantage)
        inside = far <= border.reach
        left = home & inside | ~home & (far - radius <= border.reach)
        right = ~home & (far + radius > border.reach) | home & (~inside | (far + radius > border.reach))
        yield from go(2 * node + 1, at[left], home[left])
        yield from go(2 * node + 2, at[right], (home & ~inside)[right])

    yield from go(0, np.arange(len(points)), np.ones(len(points), bool))


class Groups:
    """Connected groups of numbered points; each is known by its smallest number."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of ``a[i]`` and ``b[i]`` for all i."""
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            if len(a):
                np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
                while (self.root != (above := self.root[self.root])).any():
                    self.root = above


def link_within(points: np.ndarray, home: np.ndarray, radius: int) -> np.ndarray:
    """Link all ``points`` within ``radius`` of a ``home`` point; returns each point's group.

    A vantage-point tree over the home points is walked with all points at
    once; at each border only those go on to a side that can have neighbours there.
    """
    groups = Groups(len(points))

    def go(stored: np.ndarray, asking: np.ndarray) -> None:
        if not len(stored) or not len(asking):
            return
        border = choose_border(points[stored]) if len(stored) > LEAF else None
        if border is None:  # few points, or equal ones
            step = max(1, BLOCK // len(stored))
            for i in range(0, len(asking), step):
                some = asking[i:i + step]
                a, b = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[stored]) <= radius)
                groups.link(some[a], stored[b])
            return
        inside = distance(points[stored], border.vantage) <= border.reach
        far = distance(points[asking], border.vantage)
        go(stored[inside], asking[far - radius <= border.reach])
        go(stored[~inside], asking[far + radius > border.reach])

    go(np.flatnonzero(home), np.arange(len(points)))
    return groups.root


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all distinct ``fingerprint`` values (long) at most ``max_bits`` apart: columns a > b.

    A group of near copies gives about one link per member and shard, not all its pairs.
    """
    count = fingerprints.count()
    levels = max(0, ceil(log2(max(1, min(MAX_SHARDS, count / SHARD_FINGERPRINTS)))))
    share = min(1.0, TREE_SAMPLE / max(1, count))
    picked = fingerprints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) <= share * 1_000_000)
    sample = np.array(sorted(r[0] for r in picked.limit(2 * TREE_SAMPLE).collect()), np.int64).view(np.uint64)
    tree = fit_shards(np.random.default_rng(SEED).permutation(sample), levels)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            for shard, at, home in visits(points, tree, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), shard, np.int32)),
                                                  pa.array(points[at].view(np.int64)), pa.array(home)],
                                                 names=["shard", "fingerprint", "home"])

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("fingerprint")
        values = table["fingerprint"].to_numpy()
        group = link_within(values.view(np.uint64), table["home"].to_numpy(), max_bits)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": values[linked], "b": values[group[linked]]})

    dealt = fingerprints.select("fingerprint").mapInArrow(deal, "shard int, fingerprint long, home boolean")
    return dealt.groupBy("shard").applyInArrow(search, "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The groups that ``links`` (a, b) make: each linked value as ``member`` with its group's smallest, ``root``.

    Each round ties the neighbours of every value to the smallest of them,
    first the larger neighbours and then the smaller ones, until only stars are
    left; that takes few rounds even for long chains. Rounds are checkpointed,
    so a lost executor repeats one round at most.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, now = None, stars.select(state).first()[0]
    while now != before and now[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").where("b != m").toDF("a", "b")
        stars = small.unionByName(least.toDF("a", "b")).distinct().checkpoint()
        before, now = now, stars.select(state).first()[0]
    return stars.select(F.col("a").alias("member"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("member"), F.col("b").alias("root")).distinct())


def _groups(printed: DataFrame, max_bits: int) -> DataFrame:
    """The group of each fingerprint in ``printed`` (doc_id, fingerprint): fingerprint, n_rows, root, component_id.

    ``root`` is one of the group's fingerprints and tells groups apart, also where rows of several groups share an id.
    """
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_rows")).checkpoint()
    groups = connected(near_links(distinct, max_bits)).withColumnRenamed("member", "fingerprint")
    named = groups.join(distinct, "fingerprint")
    names = named.groupBy("root").agg(F.min("first").alias("name"))
    named = named.join(names, "root").select("fingerprint", "root", "name")
    return distinct.join(named, "fingerprint", "left").select(
        "fingerprint", "n_rows", F.coalesce("root", "fingerprint").alias("root"), F.coalesce("name", "first").alias("component_id"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near duplicates of each row of ``docs`` (doc_id, text).

    Columns: doc_id, fingerprint (long) and component_id, the smallest doc_id
    that can be reached over documents at most ``max_bits`` apart, itself
    included. Exact copies share a fingerprint and are always together. All
    texts without words have fingerprint 0. Rows without doc_id belong to a
    group but never name it; a group of such rows alone has a NULL component_id.
    """
    shared_work_dir(docs.sparkSession)
    printed = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    component = _groups(printed, max_bits).drop("root").checkpoint()
    return join_groups(printed, component, "fingerprint", "n_rows").select("doc_id", "fingerprint", "component_id")


def first_of_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest doc_id.

    Rows that share an id are told apart by a hash of their text. Rows without an id come last.
    """
    shared_work_dir(docs.sparkSession)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0).cast(docs.schema["doc_id"].dataType)).alias("id"),
                   F.xxhash64("text").alias("text"))
    keyed = docs.select(row.alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))  # keeps all names apart
    printed = docs.select("doc_id", row.alias("row"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    firsts = printed.groupBy("fingerprint").agg(F.min("row").alias("row"))
    kept = firsts.join(_groups(printed, max_bits), "fingerprint").groupBy("root").agg(F.min("row").alias("row")).select("row")
    return keyed.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def find_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash as 16 hexadecimal digits, and its group: doc_id, fingerprint, component_id."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

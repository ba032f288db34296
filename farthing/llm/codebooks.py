"""Short codes for vectors, by codebooks that are searched outward from equal averages.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in a codebook of its own. Entries are sorted by the sum of
their components. For parts of d components, the squared distance is at least
(difference of sums)^2 / d, so a search starts at the part's own sum, goes
outward in both directions, and ends a direction as soon as that bound
strictly exceeds the best distance found; equally near entries are still seen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farthing.llm.vectors import usable, whole_components
from farthing.operators.lookups import proven_small
from farthing.session import shared_work_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` (k, d) to each of ``parts`` (n, d), and its squared distance; ties: the first."""
    order = np.argsort(entries.sum(axis=1), kind="stable")
    entries, sums, own = entries[order], entries.sum(axis=1)[order], parts.sum(axis=1)
    best, code = np.full(len(parts), (1 << 62) // parts.shape[1]), np.full(len(parts), len(order))
    start = np.searchsorted(sums, own)
    open_sides = {1: (np.arange(len(parts)), start), -1: (np.arange(len(parts)), start - 1)}
    while open_sides:
        for step, (asking, at) in list(open_sides.items()):
            inside = (at >= 0) & (at < len(sums))
            asking, at = asking[inside], at[inside]
            near = (own[asking] - sums[at]) ** 2 <= parts.shape[1] * best[asking]
            asking, at = asking[near], at[near]
            if not len(asking):
                del open_sides[step]
                continue
            far = ((parts[asking] - entries[at]) ** 2).sum(axis=1)
            better = (far < best[asking]) | (far == best[asking]) & (order[at] < code[asking])
            best[asking[better]], code[asking[better]] = far[better], order[at[better]]
            open_sides[step] = asking, at + step
    return code, best


@dataclass(frozen=True)
class Codebooks:
    """The entries of each part's codebook: (parts, entries, components of a part)."""

    entries: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers (n, parts) and squared distances (n, parts) of whole vectors."""
        parts = vectors.reshape(len(vectors), len(self.entries), -1)
        found = [nearest(parts[:, p], book) for p, book in enumerate(self.entries)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def decode(self, code: str) -> np.ndarray:
        """The vector that a code (two hexadecimal digits for each part) stands for."""
        return np.concatenate([self.entries[p, i] for p, i in enumerate(bytes.fromhex(code))])

    def digest(self) -> str:
        """SHA-256 of all components as text, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return batch["whole"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _moved(whole: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks with every used entry at the floor of the mean of its parts."""
    n_parts, n_entries, size = books.entries.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(n_parts * n_entries, np.int64)
        sums = np.zeros((n_parts * n_entries, size), np.int64)
        for batch in batches:
            values = _values(batch)
            if len(values):
                slot = (books.encode(values)[0] + n_entries * np.arange(n_parts)).ravel()
                count += np.bincount(slot, minlength=len(count))
                np.add.at(sums, slot, values.reshape(-1, size))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(count[used]),
                                          pa.array(sums[used].tolist(), pa.list_(pa.int64()))], names=["slot", "count", "sums"])

    parts = whole.select("whole").mapInArrow(partial, "slot int, count long, sums array<long>")
    total = parts.groupBy("slot").agg(F.sum("count"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(size)]))
    entries = books.entries.copy()
    for slot, count, sums in total.collect():  # one row for each entry at most
        entries[slot // n_entries, slot % n_entries] = [s // count for s in sums]
    return Codebooks(entries)


def whole_vectors(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """The rows of ``vectors`` (vec_id, embedding, label) that can be coded, with ``whole`` components; checkpointed.

    Vectors must have as many components as the one with the smallest id, which must be a multiple of ``parts``.
    """
    shared_work_dir(vectors.sparkSession)
    kept = usable(vectors).select("vec_id", "label", "embedding")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    if first and first[0] % parts:
        raise ValueError(f"vectors of {first[0]} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("embedding") == (first[0] if first else 0))
    return kept.select("vec_id", "label", whole_components(F.col("embedding"), scale).alias("whole")).checkpoint()


def fit_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks of ``whole`` vectors, started from those with the smallest ids; None if there are no vectors.

    At most 256 entries, so that a part's code has two hexadecimal digits.
    """
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").select("whole").limit(min(entries, 256)).collect()
    if not first:
        return None
    start = np.array([r[0] for r in first], np.int64)
    books = Codebooks(np.ascontiguousarray(start.reshape(len(start), parts, -1).transpose(1, 0, 2)))
    for _ in range(rounds):
        books = _moved(whole, books)
    return books


def encode_vectors(whole: DataFrame, books: Codebooks) -> DataFrame:
    """The code of each whole vector: vec_id, label, code and error (squared distance to what the code stands for)."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, far = books.encode(_values(batch)) if batch.num_rows else (np.zeros((0, 1)), np.zeros((0, 1), np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([c.tobytes().hex() for c in codes.astype(np.uint8)], pa.string()),
                 pa.array(far.sum(axis=1))], names=["vec_id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in whole.schema}
    return whole.mapInArrow(coded, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> DataFrame:
    """Code every vector of ``vectors`` (vec_id, embedding, label), with codebooks fitted on all of them.

    Columns: vec_id, code, error (squared), label_error (errors summed over
    rows with the same label; NULL is a label) and codebooks_sha256. Rows whose
    vector is NULL, empty or holds a component that isn't finite are left out,
    as are vectors of another length than the one with the smallest id. Rows
    that repeat an id are vectors of their own. No vectors give no rows.
    """
    whole = whole_vectors(vectors, parts, scale)
    books = fit_codebooks(whole, parts, entries, rounds)
    if books is None:
        nothing = whole.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return nothing.select("*", F.col("error").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    coded = encode_vectors(whole, books).checkpoint()
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    labels = proven_small(labels) or labels
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def compress_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every embedding and its error: vec_id, code, error, label_error, codebooks_sha256."""
    return compress_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))

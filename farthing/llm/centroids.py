"""Clustering of 64-component vectors around centroids, on bit planes.

The components of a vector are whole numbers. Bit b of all 64 components makes
one 64-bit word, the vector's plane b; the top plane holds the signs. The dot
product of two vectors is then a weighted count of common bits:

    v . c = sum over planes i, j of  weight(i) * weight(j) * popcount(v_i AND c_j)

which is exact, as are the squared distances that follow from it and the
centroids' sums, counted bit by bit over the planes. Vectors are packed once;
every round reads the packed words only, and each task returns one sum per
centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farthing.llm.vectors import usable, whole_components
from farthing.session import shared_work_dir

COMPONENTS = 64
CENTROIDS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of whole vectors (n, 64) in two's complement: (n, planes) words."""
    bits = np.stack([(values >> b) & 1 for b in range(planes)], axis=1).astype(np.uint8)
    return np.packbits(bits, axis=2).view(np.uint64)[:, :, 0]


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane is worth; the top plane counts negative."""
    worth = 1 << np.arange(planes, dtype=np.int64)
    worth[-1] *= -1
    return worth


def dot(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Dot products of packed ``points`` (n, planes) and ``others`` (k, planes): (n, k)."""
    worth = weights(points.shape[1])
    total = np.zeros((len(points), len(others)), np.int64)
    for i, x in enumerate(points.T):
        common = np.zeros_like(total)
        for j, y in enumerate(others.T):
            common += worth[j] * np.bitwise_count(x[:, None] & y).astype(np.int64)
        total += worth[i] * common
    return total


def nearest(points: np.ndarray, centroids: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each packed point (ties: the first) and its squared distance. ``norms``: of the points."""
    own = np.array([dot(c[None], c[None])[0, 0] for c in centroids])
    far = own - 2 * dot(points, centroids)
    best = far.argmin(axis=1)
    return best, far[np.arange(len(points)), best] + norms


def component_sums(points: np.ndarray) -> np.ndarray:
    """Sums of packed points by component: how many have each bit, times what it is worth."""
    bits = np.unpackbits(np.ascontiguousarray(points).view(np.uint8).reshape(*points.shape, 8), axis=2)
    return weights(points.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def _unpacked(batch: pa.RecordBatch, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch["planes"].to_pylist()), np.uint64).reshape(-1, planes)


def _round(packed: DataFrame, centroids: np.ndarray) -> list[tuple[int, int, int, list[int]]]:
    """Of each centroid that vectors are nearest to: its number, their count, summed distance and component sums."""
    planes = centroids.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, far = np.zeros(len(centroids), np.int64), np.zeros(len(centroids), np.int64)
        sums = np.zeros((len(centroids), COMPONENTS), np.int64)
        for batch in batches:
            points = _unpacked(batch, planes)
            best, distance = nearest(points, centroids, batch["norm"].to_numpy())
            for c in np.unique(best):
                mine = best == c
                size[c] += mine.sum()
                far[c] += distance[mine].sum()
                sums[c] += component_sums(points[mine])
        some = np.flatnonzero(size)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(size[some]), pa.array(far[some]),
                                          pa.array(sums[some].tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "size", "far", "sums"])

    parts = packed.select("planes", "norm").mapInArrow(partial, "cluster int, size long, far long, sums array<long>")
    total = parts.groupBy("cluster").agg(F.sum("size"), F.sum("far"),
                                         F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(COMPONENTS)]))
    return [tuple(r) for r in total.collect()]


def cluster_vectors(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, scale: int = SCALE,
                    seed: int = SEED) -> DataFrame:
    """Cluster the rows of ``vectors`` (vec_id, embedding) whose embedding has 64 components, all finite.

    Components count as ``floor(scale * x)``. The first centroids are the
    vectors whose ids have the smallest SHA-256 with the seed before them.
    Each round assigns every vector to its nearest centroid (ties: the smaller
    number) and moves the centroids to the floor of their vectors' mean; one
    without vectors stays. Columns: vec_id, cluster, distance (squared),
    cluster_inertia and inertia (distances summed over the cluster and over
    all), centroid (its components). Rows that repeat an id are vectors of
    their own. With fewer vectors than centroids there are fewer centroids; no
    vectors give no rows. A component of 2^27 or more after scaling fails.
    """
    spark = vectors.sparkSession
    shared_work_dir(spark)
    kept = usable(vectors).where(F.size("embedding") == COMPONENTS).select(
        "vec_id", whole_components(F.col("embedding"), scale).alias("whole"))
    low, high = kept.agg(F.min(F.array_min("whole")), F.max(F.array_max("whole"))).first()
    planes = 1 + max((low or 0) ^ ((low or 0) >> 31), high or 0).bit_length()

    def packing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["whole"].flatten().to_numpy().astype(np.int64).reshape(-1, COMPONENTS)
            words = pack(values, planes)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array([w.tobytes() for w in words], pa.binary()),
                                              pa.array((values * values).sum(axis=1))], names=["vec_id", "planes", "norm"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    packed = kept.mapInArrow(packing, f"vec_id {id_type}, planes binary, norm long").checkpoint()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").select("planes").limit(centroids).collect()
    points = np.frombuffer(b"".join(bytes(r[0]) for r in first), np.uint64).reshape(-1, planes)
    bits = np.unpackbits(points.copy().view(np.uint8).reshape(-1, planes, 8), axis=2).astype(np.int64)
    places = np.tensordot(bits, weights(planes), (1, 0)) if len(points) else np.zeros((0, COMPONENTS), np.int64)
    for _ in range(rounds if len(points) else 0):
        for c, size, _far, sums in _round(packed, pack(places, planes)):
            places[c] = [s // size for s in sums]
    inertia = {c: far for c, _, far, _ in _round(packed, pack(places, planes))} if len(points) else {}
    final = pack(places, planes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = nearest(_unpacked(batch, planes), final, batch["norm"].to_numpy())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(best, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    about = spark.createDataFrame(
        [(c, far, sum(inertia.values()), places[c].tolist()) for c, far in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    found = packed.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def cluster_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256."""
    found = cluster_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")

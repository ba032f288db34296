"""Clusters and codes of vectors against plain integer arithmetic, on small made-up vectors."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from math import floor

import numpy as np
import pytest

from farthing.llm import centroids, codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, code string"
NAN, INF = float("nan"), float("inf")


def vectors(n, seed=5):
    """Random vectors with repeated ones, ties and zero vectors among them."""
    rng = np.random.default_rng(seed)
    values = (rng.integers(-9, 9, (n, 64)) / 8).astype(np.float32)
    values[::7] = values[0]
    values[3::50] = 0
    return [(i, v.tolist(), None if i % 5 == 0 else i % 3, "x", "y") for i, v in enumerate(values)]


ODD = [(900, None, 1, "", ""), (901, [], 1, "", ""), (902, [1.0] * 63 + [NAN], 1, "", ""), (903, [INF] + [0.0] * 63, 1, "", ""),
       (904, [None] + [0.0] * 63, 1, "", ""), (905, [0.5] * 32, 1, "", "")]


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def moved(entries, groups):
    return [[floor(sum(x) / len(g)) for x in zip(*g)] if (g := groups.get(i)) else e for i, e in enumerate(entries)]


def closest(v, entries):
    return min((squared(v, e), i) for i, e in enumerate(entries))


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def test_bit_planes_give_exact_products_and_sums():
    values = np.random.default_rng(1).integers(-600, 600, (50, 64))
    packed = centroids.pack(values, 11)
    assert (centroids.dot(packed, packed[:9]) == values @ values[:9].T).all()
    assert (centroids.component_sums(packed) == values.sum(axis=0)).all()


def test_clusters_equal_plain_arithmetic(spark):
    rows = vectors(60)
    whole = {i: [floor(1024 * x) for x in v] for i, v, *_ in rows}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    places = [whole[i] for i in first]
    for _ in range(10):
        groups = defaultdict(list)
        for v in whole.values():
            groups[closest(v, places)[1]].append(v)
        places = moved(places, groups)
    final = {i: closest(v, places) for i, v in whole.items()}
    inertia = defaultdict(int)
    for far, c in final.values():
        inertia[c] += far
    want = {(i, c, far, inertia[c], sum(inertia.values()), tuple(places[c])) for i, (far, c) in final.items()}
    got = centroids.cluster_vectors(spark.createDataFrame(rows + ODD, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {(*r[:5], tuple(r[5])) for r in got} == want


def test_codes_equal_a_full_search(spark):
    rows = vectors(150)
    whole = {i: [floor(256 * x) for x in v] for i, v, *_ in rows}
    cut = lambda v: [v[p:p + 4] for p in range(0, 64, 4)]
    books = [[cut(whole[i])[p] for i in range(64)] for p in range(16)]
    for _ in range(2):
        for p in range(16):
            groups = defaultdict(list)
            for v in whole.values():
                groups[closest(cut(v)[p], books[p])[1]].append(cut(v)[p])
            books[p] = moved(books[p], groups)
    found = {i: [closest(part, books[p]) for p, part in enumerate(cut(v))] for i, v in whole.items()}
    errors = {i: sum(far for far, _ in f) for i, f in found.items()}
    by_label = defaultdict(int)
    for i, _, label, *_ in rows:
        by_label[label] += errors[i]
    sha = digest(x for book in books for e in book for x in e)
    want = {(i, "".join(f"{e:02x}" for _, e in found[i]), errors[i], by_label[label], sha) for i, _, label, *_ in rows}
    got = codebooks.compress_vectors(spark.createDataFrame(rows + ODD, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert set(map(tuple, got)) == want


def test_search_sees_equally_near_entries():
    rng = np.random.default_rng(4)
    parts, entries = rng.integers(-3, 3, (500, 4)), rng.integers(-3, 3, (40, 4))
    far = ((parts[:, None] - entries) ** 2).sum(axis=2)
    code, best = codebooks.nearest(parts, entries)
    assert (code == far.argmin(axis=1)).all() and (best == far.min(axis=1)).all()


def test_a_code_decodes_to_a_vector_at_the_stated_distance(spark):
    whole = codebooks.whole_vectors(spark.createDataFrame(vectors(80), SCHEMA))
    books = codebooks.fit_codebooks(whole, entries=8)
    coded = {r["vec_id"]: r for r in codebooks.encode_vectors(whole, books).collect()}
    for r in whole.collect():
        assert squared(r["whole"], books.decode(coded[r["vec_id"]]["code"]).tolist()) == coded[r["vec_id"]]["error"]


@pytest.mark.parametrize("rows", [[], ODD[:5], [*vectors(3), vectors(3)[0]]])
def test_few_or_no_vectors(spark, rows):
    given = spark.createDataFrame(rows, SCHEMA)
    usable = 0 if len(rows) != 4 else 4
    assert centroids.cluster_vectors(given).count() == codebooks.compress_vectors(given).count() == usable


def test_queries_return_their_columns(spark, tmp_path):
    spark.createDataFrame(vectors(20), SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    clusters = centroids.cluster_embeddings(spark, str(tmp_path))
    assert clusters.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert clusters.select("centroid_sha256").distinct().count() == clusters.select("cluster").distinct().count()
    codes = codebooks.compress_embeddings(spark, str(tmp_path))
    assert codes.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert codes.where("length(code) = 32").count() == 20

"""Exact duplicates against plain grouping, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from farthing.llm import exact

DOCS = "doc_id long, text string, _id string, size int"


def lowered(text):
    return (text or "").encode().translate(bytes.maketrans(exact.CAPITALS.encode(), exact.SMALL.encode()))


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[lowered(text)].append(i)
    out = []
    for data, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for n, i in enumerate(sorted(ids, key=lambda i: (i is not None, i), reverse=True)):
            out.append((i, keep, len(ids), n == 0, hashlib.sha256(data).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, **how):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)
    return sorted(map(tuple, exact.exact_duplicates(docs, **how).collect()), key=str)


TEXTS = [None, "", "A", "a", "\0a", "É", "é", "same Text", "SAME tEXT", "same Text ", "x" * 100_000, "X" * 100_000, "x" * 99_999 + "y"]


def test_pieces_compose():
    data = random.Random(1).randbytes(5000)
    whole = int.from_bytes(data, "big") % exact.PRIMES[0]
    assert exact.fingerprint(data, piece_bytes=7) == exact.fingerprint(data) == whole
    for cut in (0, 1, 4999, 5000):
        a, b = exact.fingerprint(data[:cut]), exact.fingerprint(data[cut:])
        assert exact.joined(a, b, len(data) - cut, exact.PRIMES[0]) == whole


def test_equal_texts_form_groups_and_the_greatest_id_stays(spark):
    rows = [*enumerate(TEXTS), (7, "same Text"), (None, "a"), (None, "no id"), (None, "NO ID"), (-5, "É")]
    assert found(spark, rows) == expected(rows)
    assert found(spark, []) == []


def test_huge_texts_are_hashed_in_shares(spark):
    rows = list(enumerate(TEXTS + ["héllo Wörld " * 900, "HéLLO wörld " * 900]))
    assert found(spark, rows, huge_bytes=3, share_bytes=1000) == expected(rows)


def test_texts_that_share_a_fingerprint_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice("abC") for _ in range(4))) for i in range(300)]
    assert found(spark, rows, primes=(7, 11, 2**60 - 93)) == expected(rows)
    with pytest.raises(ValueError, match="equal fingerprints"):
        found(spark, rows, primes=(7,))


def test_query_returns_a_verdict_for_every_document(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = exact.find_exact_duplicates(spark, str(tmp_path))
    assert out.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, out.collect()), key=str) == expected(rows)

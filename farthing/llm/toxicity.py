"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single words and so misses what only a combination
says: an insult aimed at a group, or a second word of a kind that is harmless
alone. The factorization machine also weighs every pair of terms, through the
product of short vectors, at a cost that stays linear in the number of terms.
Terms are a text's words and the beginnings of longer words, hashed; those that
tell the labels apart best are the model's features.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farthing.llm.language import balanced_sample
from farthing.llm.memo import Memo
from farthing.session import shared_work_dir

#: Labelled documents of either label that a model is fitted on, about; fewer if there are no more.
SAMPLE_DOCUMENTS = 3000
#: Buckets that terms are hashed to, and how many of them a model uses.
BUCKETS, FEATURES = 1 << 22, 2048
#: Lengths of the word beginnings that count as terms.
PREFIX_LENGTHS = (4, 5, 6, 7)
FACTORS = 8
#: From this score on a document is predicted toxic.
THRESHOLD = 0.3
KNOWN_WORDS = 300_000

_WORD = re.compile(r"[^\W\d_]+")


def term_buckets(chunk: str) -> tuple[int, ...]:
    """The buckets of all terms in a lower-case text without white space."""
    terms = [t for word in _WORD.findall(chunk) for t in (word, *(f"{word[:n]}*" for n in PREFIX_LENGTHS if len(word) >= n))]
    return tuple(xxh64_intdigest(t) % BUCKETS for t in terms)


def weight(count: np.ndarray) -> np.ndarray:
    """Value of a feature that occurs ``count`` times in a text."""
    return np.log2(1 + count)


@dataclass(frozen=True)
class FactorizationMachine:
    """``bias``, one weight and one vector per feature; ``features`` maps buckets to features."""

    features: dict[int, int]
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, found: dict[int, int]) -> float:
        """Probability of the label for a text with ``found`` (feature: count)."""
        at = np.fromiter(found, np.int64, len(found))
        x = weight(np.fromiter(found.values(), np.float64, len(found)))
        v = self.factors[at] * x[:, None]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum())
        return 1 / (1 + float(np.exp(-np.clip(self.bias + float(self.linear[at] @ x) + pairs, -30, 30))))


def fit_machine(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, weights: np.ndarray,
                size: int, steps: int = 250, rate: float = 0.05, decay: float = 2e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit bias, linear weights and factors to sparse rows by Adam on the weighted log loss."""
    n = len(labels)
    share = weights / weights.sum()
    base = float(np.clip(share @ labels, 1e-4, 1 - 1e-4))
    p = np.concatenate([[np.log(base / (1 - base))], np.zeros(size),
                        np.random.default_rng(7).normal(0, 0.05, size * FACTORS)])
    mean, square = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        w, v = p[1:size + 1], p[size + 1:].reshape(FACTORS, size)
        parts = v[:, columns] * values
        sums = np.stack([np.bincount(rows, part, n) for part in parts])
        squares = np.bincount(rows, (parts ** 2).sum(axis=0), n)
        logit = p[0] + np.bincount(rows, w[columns] * values, n) + 0.5 * ((sums ** 2).sum(axis=0) - squares)
        error = share * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels)
        slope = error[rows] * values
        gradient = np.concatenate([[error.sum()], np.bincount(columns, slope, size) + decay * w] + [
            np.bincount(columns, slope * (s[rows] - part), size) + decay * f for s, part, f in zip(sums, parts, v)])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        p = p - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return float(p[0]), p[1:size + 1], p[size + 1:].reshape(FACTORS, size).T.copy()


def count_terms(text: Column) -> Column:
    """Map of term bucket to count for a text column."""

    @F.arrow_udf("map<int, int>")
    def counted(texts: pa.Array) -> pa.Array:
        buckets = Memo(term_buckets, KNOWN_WORDS)
        return pa.array([list(Counter(b for chunk in (t.as_py() or "").lower().split() for b in buckets[chunk]).items())
                         for t in texts], pa.map_(pa.int32(), pa.int32()))

    return counted(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> FactorizationMachine:
    """Fit a model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    The fit uses about ``sample_documents`` of either label; weights restore
    the labels' true shares. NULL labels are left out, and of repeated labels
    for a document the highest counts. Without labels every score is 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shares = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    sample = balanced_sample(known, "toxic", "doc_id", sample_documents)  # bounded, so it can be broadcast
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        F.monotonically_increasing_id().alias("row"), "toxic", count_terms(F.col("text")).alias("terms"))
    shared_work_dir(docs.sparkSession)
    rows = rows.checkpoint()
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return FactorizationMachine({}, 30.0 if sizes.get(1) else -30.0, np.zeros(0), np.zeros((0, FACTORS)))

    # the buckets whose shares of toxic and of clean documents differ most, against their spread
    share = {label: F.sum((F.col("toxic") == label).cast("int")) / sizes[label] for label in (0, 1)}
    spread = F.sqrt(share[0] + share[1] + 1 / min(sizes.values()))
    best = (rows.select("toxic", F.explode(F.map_keys("terms")).alias("bucket")).groupBy("bucket")
            .agg((F.abs(share[1] - share[0]) / spread).alias("gain")).orderBy(F.desc("gain"), "bucket").limit(FEATURES).collect())
    features = {r["bucket"]: i for i, r in enumerate(best)}
    used = docs.sparkSession.createDataFrame(list(features.items()), "bucket int, feature int")
    cells = (rows.select("row", F.explode("terms").alias("bucket", "n")).join(F.broadcast(used), "bucket")
             .select("row", "feature", "n").toPandas())
    held = rows.select("row", "toxic").toPandas().sort_values("row")

    at = np.searchsorted(held["row"].to_numpy(), cells["row"].to_numpy())
    columns, values = cells["feature"].to_numpy(), weight(cells["n"].to_numpy(np.float64))
    truth = held["toxic"].to_numpy(np.float64)
    weights = np.where(truth == 1, shares[1] / sizes[1], shares[0] / sizes[0])
    return FactorizationMachine(features, *fit_machine(at, columns, values, truth, weights, len(features)))


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Score (0 to 1) of a text column; NULL counts as an empty text."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = model.features
        features = Memo(lambda chunk: tuple(known[b] for b in term_buckets(chunk) if b in known), KNOWN_WORDS)
        for texts in batches:
            yield pa.array([model.score(Counter(f for chunk in (t.as_py() or "").lower().split() for f in features[chunk]))
                            for t in texts], pa.float64())

    return scored(text)


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.3 on).

    Labels are learned from documents whose CRC-32 of the id does not leave 2
    when divided by four; ``held_out`` marks the others, which measure the model.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    model = fit_toxicity(docs, labels.where(~held_out))
    scores = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

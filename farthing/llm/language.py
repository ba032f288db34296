"""Language identification by known words, backing off to shorter and shorter character n-grams.

A word that the training texts contain scores its log frequency in each
language. An unseen word scores the mean log frequency of its longest character
n-grams that are known, trying four letters first and single letters last. A
text gets the language with the highest sum over all its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farthing.llm.memo import Memo

#: Result for texts that have no letter or when no language is known.
UNKNOWN = "und"
#: Labelled documents per language that a model is fitted on, about (languages with fewer give all they have).
SAMPLE_DOCUMENTS = 500
#: Most frequent words, and n-grams of each length, that a model keeps per language.
MODEL_WORDS, MODEL_GRAMS = 10_000, 4_000
#: Lengths of character n-grams, in the order in which they are tried. ``^`` and ``$`` mark a word's ends.
GRAM_LENGTHS = (4, 3, 2, 1)
#: Distinct words whose scores a task remembers.
KNOWN_WORDS = 200_000

#: Number signs such as ² and Ⅳ are no letters.
_WORD = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language: ``scores[0]`` of words, ``scores[n]`` of n-grams of n characters."""

    languages: tuple[str, ...]
    scores: dict[int, dict[str, tuple[float, ...]]]


def balanced_sample(labelled: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each ``label`` value, chosen by a hash of ``key``; rarer labels are kept whole.

    Only the label column is read to find the shares. Labels are a closed set
    (languages), so their counts fit the driver.
    """
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in sorted(counts.items()):
        share = F.when(F.col(label) == value, min(1.0, rows / n)).otherwise(share)
    return labelled.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)


def fit_language_model(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit a model on ``labelled`` (doc_id, text, lang); rows without text or label are left out.

    The fit uses a sample of about ``sample_documents`` per language, so its
    cost and the model's size stay the same however large the corpus is. An
    empty table gives a model without languages.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sample = balanced_sample(rows, "lang", "doc_id", sample_documents)
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term"))
             .groupBy("lang", "term").agg(F.count("*").alias("n")))
    marked = F.concat(F.lit("^"), "term", F.lit("$"))

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: marked.substr(i, F.lit(n)))

    grams = (words.select("lang", "n", F.explode(F.concat(*map(of_length, GRAM_LENGTHS))).alias("term"))
             .groupBy("lang", "term").agg(F.sum("n").alias("n")).withColumn("size", F.length("term")))
    terms = words.withColumn("size", F.lit(0)).unionByName(grams)
    frequent = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "term")
    kept = (terms.withColumn("rank", F.row_number().over(frequent))
            .where(F.col("rank") <= F.when(F.col("size") == 0, MODEL_WORDS).otherwise(MODEL_GRAMS)).collect())

    languages = tuple(sorted({r["lang"] for r in kept}))
    at = {lang: i for i, lang in enumerate(languages)}
    counts: dict[int, dict[str, np.ndarray]] = defaultdict(lambda: defaultdict(lambda: np.full(len(languages), 0.5)))
    for r in kept:
        counts[r["size"]][r["term"]][at[r["lang"]]] += r["n"]
    scores = {}
    for size, table in counts.items():
        logs = np.log(np.array(list(table.values())))
        logs -= np.log(np.exp(logs).sum(axis=0))
        scores[size] = dict(zip(table, map(tuple, logs.tolist())))
    return LanguageModel(languages, scores)


class LanguageScorer:
    """Applies a model to texts."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = np.zeros((KNOWN_WORDS, len(model.languages)))
        self.rows = Memo(self._row, KNOWN_WORDS)

    def word(self, word: str) -> Sequence[float]:
        """Log frequency of a word by language, by itself or by its longest known n-grams."""
        scores = self.model.scores
        if word in scores.get(0, ()):
            return scores[0][word]
        marked = f"^{word}$"
        for n in GRAM_LENGTHS:
            table = scores.get(n, {})
            known = [score for i in range(len(marked) - n + 1) if (score := table.get(marked[i:i + n]))]
            if known:
                return [sum(by_language) / len(known) for by_language in zip(*known)]
        return [0.0] * len(self.model.languages)

    def _row(self, chunk: str) -> int:
        """Row of ``table`` with the summed scores of a chunk's words."""
        row = len(self.rows) % KNOWN_WORDS
        words = [chunk] if chunk.isalpha() else _WORD.findall(chunk)
        self.table[row] = self.word(words[0]) if len(words) == 1 else sum((np.array(self.word(w)) for w in words), 0.0)
        return row

    def text(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability among the known languages, and whether the text has a letter."""
        chunks = (text or "").lower().split()
        if not any(_WORD.search(c) for c in chunks):
            return UNKNOWN, 0.0, False
        if not self.model.languages:
            return UNKNOWN, 0.0, True
        total = np.zeros(len(self.model.languages))
        for i in range(0, len(chunks), KNOWN_WORDS // 2):  # a memory that starts afresh in between may reuse rows
            part = chunks[i:i + KNOWN_WORDS // 2]
            if len(self.rows) + len(part) >= KNOWN_WORDS:
                self.rows.clear()
            total += self.table[np.fromiter(map(self.rows.__getitem__, part), np.int64, len(part))].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum()), True


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``has_letter`` for a text column.

    A text that is NULL or has no letter gets ``und`` and score 0, as does
    every text under a model without languages.
    """

    @F.arrow_udf("lang_pred string, score double, has_letter boolean")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = LanguageScorer(model)
        for texts in batches:
            found = [scorer.text(t.as_py()) for t in texts]
            lang, score, letters = zip(*found) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(letters, pa.bool_())],
                names=["lang_pred", "score", "has_letter"])

    return scored.asNondeterministic()(text)  # else the optimizer may run it once for each field


def predict_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score.

    The model learns from the labelled documents whose CRC-32 of the id is no
    multiple of five; ``held_out`` marks the others, which measure it.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = fit_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))

"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the source
folder, and returns the documents it keeps; the last one returns the packing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farthing.llm.language import fit_language_model, identify
from farthing.llm.line_dedup import drop_repeated_lines
from farthing.llm.packing import packed_sequences
from farthing.llm.pseudonyms import pseudonymize, secret_key
from farthing.llm.simhash import first_of_groups
from farthing.session import fresh_folder


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text and its length, columns as before."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are written in some language; unlabelled ones get the predicted language.

    Texts that are NULL or have no letter go.
    """
    found = docs.withColumn("_found", identify(F.col("text"), fit_language_model(docs)))
    return (found.where("_found.has_letter").withColumn("lang", F.coalesce("lang", "_found.lang_pred"))
            .select(docs.columns))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that earlier documents have; documents of which nothing is left go."""
    left = drop_repeated_lines(docs).where("n_removed_lines = 0 or trim(text) != ''")
    return _with_text(left, F.col("text")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, or any if none has an id."""
    return first_of_groups(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return _with_text(docs, pseudonymize(F.col("text"), secret_key())["text"]).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packed_sequences(docs)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = fresh_folder(spark, f"corpus-{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

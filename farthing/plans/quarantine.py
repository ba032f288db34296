"""Loading the fact although some fee texts can't be read: their source rows are set aside with a reason."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farthing.plans.refresh import LoadResult, load_fact
from farthing.sources import snapshots
from farthing.sources.tables import PaymentSources

#: Columns that hold fees, discounts and VAT multipliers as text, by source.
FEE_TEXTS = {
    "bankpaymenttransactions": ["corepayfees", "axisfees_aibyte_transform"],
    "bankpayments": ["discount", "vat", "fees_aibyte_transform"],
    "disbursementtransactions": ["employeefeesdiscount", "transactionfeesdiscount_aibyte_transform", "employeefeesvat_aibyte_transform",
                                 "transactionfeesvat_aibyte_transform", "employeefees", "fees_aibyte_transform"],
}
PLAIN_DECIMAL = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def unreadable(text: str) -> Column:
    """Whether a fee text is present but no plain decimal number; never NULL."""
    return F.coalesce(~F.col(text).cast("string").rlike(PLAIN_DECIMAL), F.lit(False))


def unreadable_texts(src: PaymentSources) -> DataFrame:
    """Every unreadable fee text: source, column, text, reason and the whole row as JSON (``source_row``)."""
    found = []
    for table, columns in FEE_TEXTS.items():
        rows = getattr(src, table)
        marks = F.array(*[F.when(unreadable(c), F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("text"))) for c in columns])
        reason = F.when(F.trim("bad.text") == "", "empty text").otherwise("not a plain decimal number")
        found.append(rows.select(F.to_json(F.struct("*")).alias("source_row"), F.explode(F.array_compact(marks)).alias("bad"))
                     .select(F.lit(table).alias("source"), "bad.column", "bad.text", reason.alias("reason"), "source_row"))
    return reduce(DataFrame.unionByName, found)


def readable(src: PaymentSources) -> PaymentSources:
    """The sources without the rows that have an unreadable fee text."""
    def good(table: str) -> DataFrame:
        return getattr(src, table).where(~reduce(lambda a, b: a | b, map(unreadable, FEE_TEXTS[table])))

    return src.replace(**{table: good(table) for table in FEE_TEXTS})


def load_with_quarantine(spark: SparkSession, src: PaymentSources, target: str, quarantine: str, now: datetime
                         ) -> tuple[LoadResult, DataFrame]:
    """Load the fact from the readable rows; publish the others as the table ``quarantine``.

    Returns the load's result and a report: the number of texts set aside per
    source and column. The fact's contract checks run as for any load.
    """
    snapshots.write_snapshot(unreadable_texts(src), quarantine)
    report = snapshots.read_table(spark, quarantine).groupBy("source", "column").agg(F.count("*").alias("texts"))
    return load_fact(spark, readable(src), target, now), report

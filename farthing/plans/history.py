"""A versioned history of status and reversal, kept in step with repeatedly synced transaction rows.

Each version remembers when its values were seen. So a late row can still split
a version or replace an observation, and a later batch only needs the history
of its own transactions, not the rows that built it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farthing.operators.loading import upsert_table
from farthing.sources import snapshots

TRACKED = ["transactionstatus", "isreversedflag"]
OBSERVED = ["id", "transaction_modifiedat_local", "loaddate", *TRACKED]
HISTORY = ["id", "version", *TRACKED, "valid_from", "valid_to", "currentflag"]


def versions(rows: DataFrame) -> DataFrame:
    """The ``HISTORY`` columns of some transaction rows, and ``seen``: the times at which each version was observed.

    Of an id's rows with equal modified time, the one with the greatest
    loaddate counts, then status, then reversal flag, NULL lowest.
    """
    best = F.max(F.struct("loaddate", *TRACKED)).alias("best")
    observed = rows.groupBy("id", "transaction_modifiedat_local").agg(best).select("id", "transaction_modifiedat_local", "best.*")
    order = Window.partitionBy("id").orderBy("transaction_modifiedat_local")
    same = F.row_number().over(order) > 1
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(order))
    numbered = observed.withColumn("starts", (~same).cast("int")).withColumn("version", F.sum("starts").over(order).cast("int"))
    found = numbered.groupBy("id", "version").agg(
        *[F.max(c).alias(c) for c in TRACKED], F.min("transaction_modifiedat_local").alias("valid_from"),
        F.collect_list(F.struct("transaction_modifiedat_local", "loaddate")).alias("seen"))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return found.withColumn("valid_to", following).withColumn("currentflag", F.col("valid_to").isNull()).select(*HISTORY, "seen")


def merge_history(spark: SparkSession, root: str, batch: DataFrame) -> str:
    """Merge a batch of synced transaction rows into the history published at ``root``; return the new version's path.

    The result equals a rebuild from all rows that were ever merged, in
    whatever order they came. The first batch makes the table.
    """
    rows = batch.select(*OBSERVED)
    if not snapshots.table_exists(spark, root):
        return snapshots.write_snapshot(versions(rows), root)
    touched = snapshots.read_table(spark, root).join(rows.select("id").distinct(), "id", "left_semi")
    earlier = touched.select("id", *TRACKED, F.explode("seen").alias("s")).select("id", "s.*", *TRACKED)
    return upsert_table(spark, root, versions(earlier.unionByName(rows)), "id")


def published_history(spark: SparkSession, root: str) -> DataFrame:
    """The published history: one row per version of a transaction."""
    return snapshots.read_table(spark, root).select(*HISTORY)

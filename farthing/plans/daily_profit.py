"""A published daily profit table that follows the fact's refreshes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farthing.functions.clock import load_timestamp
from farthing.functions.text import compact_key
from farthing.plans.fact import FACT_CONTRACT
from farthing.plans.refresh import CREATION_DAY, LoadResult, published_fact
from farthing.plans.reports import WIDE_MONEY
from farthing.sources import snapshots

TOTALS = ["total_cost_before_vat", "total_revenue_before_vat", "total_profit"]


def daily_profit(fact: DataFrame, now: datetime) -> DataFrame:
    """Totals of the fact per creation day (NULL is a day of its own), stamped with the run's load time."""
    return fact.groupBy(CREATION_DAY).agg(
        F.count("*").alias("fact_rows"), F.countDistinct(compact_key("txn_key")).alias("transactions"),
        *[F.sum(c).cast(WIDE_MONEY).alias(c) for c in TOTALS]).withColumn("refreshedat", load_timestamp(now))


def changed_days(before: DataFrame, after: DataFrame, now: datetime) -> DataFrame:
    """Creation days on which a refresh at ``now`` added or replaced fact rows, from the table's versions around it."""
    added = after.where(F.col("loaddate") == load_timestamp(now)).select(compact_key("txn_key").alias("key"), CREATION_DAY)
    held = before.select(compact_key("txn_key").alias("key"), CREATION_DAY)
    replaced = held.join(added.select("key").distinct(), "key", "left_semi").select(CREATION_DAY)
    return added.select(CREATION_DAY).union(replaced).distinct()


def refresh_daily_profit(spark: SparkSession, fact: str, daily: str, load: LoadResult, now: datetime) -> str:
    """Bring the daily table at ``daily`` in step with a load of the fact at ``fact``; return the new version's path.

    After an incremental load only the days that lost or gained a fact row are
    computed again; the others keep their row and stamp, and a day without
    fact rows disappears. A full load, or a missing daily table, computes all
    days. A run that fails leaves the published table as it was.
    """
    current = published_fact(spark, fact)
    if load.previous is None or load.mode == "full" or not snapshots.table_exists(spark, daily):
        return snapshots.write_snapshot(daily_profit(current, now), daily)
    before = snapshots.read_version(spark, load.previous, FACT_CONTRACT)
    days = changed_days(before, current, now).withColumnRenamed(CREATION_DAY, "day")
    days = F.broadcast(days)  # one row for each calendar day at most
    is_changed = F.col(CREATION_DAY).eqNullSafe(F.col("day"))
    kept = snapshots.read_table(spark, daily).join(days, is_changed, "left_anti")
    return snapshots.write_snapshot(kept.unionByName(daily_profit(current.join(days, is_changed, "left_semi"), now)), daily)

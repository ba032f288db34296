"""Jobs on wallet activity, prices over time and profit by kind of transaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farthing.jobs.fact import fact_full
from farthing.plans import activity
from farthing.session import fresh_folder
from farthing.sources.tables import read_payment_sources, read_source

WALLET_VERSIONS = [("id", "string"), ("walletid", "string"), ("profileid", "string"), ("partnerid", "string"), ("valid_from", "timestamp_ntz")]
PROFILE_LIMITS = [("walletprofileid", "string"), ("partnerid", "string"), ("daily_limit", "double"), ("currentflag", "boolean")]


def price_period_gaps(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Spans of a year in which a transaction type has no processing price or several, and the transactions in them."""
    src = read_payment_sources(spark, source_dir)
    return activity.price_period_gaps(src.transactions_dimension, src.txn_proc_cost_table,
                                      datetime(year, 1, 1), datetime(year, 12, 31, 23, 59, 59, 999999))


def wallet_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each wallet's transactions in sessions that are separated by at least 30 idle minutes."""
    return activity.wallet_sessions(read_payment_sources(spark, source_dir).transactions_dimension)


def linked_wallets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of wallets that share a mobile number or a transaction detail id, directly or through others."""
    src = read_payment_sources(spark, source_dir)
    return activity.linked_wallets(src.transactions_dimension, src.wallets_dimension)


def active_wallets_30_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active wallets of the last 30 days for every day.

    The daily summaries go to a fresh folder below the shared work folder, and
    the counts come from them alone.
    """
    summaries = fresh_folder(spark, "wallet-days")
    activity.daily_wallet_sketches(read_payment_sources(spark, source_dir).transactions_dimension).write.parquet(summaries)
    return activity.active_wallets(spark.read.parquet(summaries))


def profit_rollup(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Cost, revenue and profit by type, domain and creation month, with all subtotals, from the published fact."""
    src = read_payment_sources(spark, source_dir)
    return activity.profit_rollup(fact_full(spark, source_dir, now), src.transactions_dimension, src.date_dimension)


def daily_limit_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions that took a wallet above the daily limit of the profile it had at that time."""
    return activity.daily_limit_breaches(
        read_payment_sources(spark, source_dir).transactions_dimension,
        read_source(spark, "wallets_dimension", source_dir, columns=WALLET_VERSIONS),
        read_source(spark, "profiles_dimension", source_dir, columns=PROFILE_LIMITS))

"""Alerts on wallets with many transactions in a short time, from the transaction feed read as a stream.

Transactions are kept per wallet in windows of two hours that start every hour.
The second hour of a window is judged, the first one is what its transactions
look back on. So a busy wallet is many small states and not one large one, and
Spark forgets a window once the watermark, which follows the creation times,
has passed it.

A late row can raise the count of later transactions, so their alerts are given
again with the new count. Counts only grow; a reader takes each transaction's
highest one. That also makes it harmless if a micro-batch is written again after
a failure: a restarted stream neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farthing.functions.clock import utc_instant
from farthing.operators.timelines import duration

HOUR = 3_600_000_000  # microseconds
LATEST_HOURS = 24
LEAST_TRANSACTIONS = 3
ALERT_KEY = ["txn_key", "walletdetailsid", "transaction_createdat_local"]


def counted(windows: DataFrame) -> DataFrame:
    """The transactions in the second half of each window, with how many their wallet made in the hour up to them.

    Transactions less than an hour earlier or at the same moment count, the
    transaction itself included.
    """
    rows = windows.select("walletdetailsid", "window", F.explode("transactions").alias("t")).select("walletdetailsid", "window", "t.*")
    hour = Window.partitionBy("walletdetailsid", "window").orderBy("at").rangeBetween(-(HOUR - 1), 0)
    rows = rows.withColumn("transactions_in_hour", F.count("*").over(hour))
    return rows.where(F.col("at") >= F.unix_micros("window.start") + HOUR).select(*ALERT_KEY, "transactions_in_hour")


def start_burst_alerts(arrivals: DataFrame, alerts: str, checkpoint: str, least: int = LEAST_TRANSACTIONS,
                       latest_hours: int = LATEST_HOURS) -> StreamingQuery:
    """Start adding alerts for a streaming DataFrame of transaction rows to the folder ``alerts``.

    A row arrives at its ``loaddate``; rows that arrive more than
    ``latest_hours`` after their creation, never, or without a wallet are
    ignored. The query handles all that has arrived and stops.
    """
    created = F.col("transaction_createdat_local")
    in_time = F.col("walletdetailsid").isNotNull() & (F.col("loaddate") - created <= duration(minutes=60 * latest_hours))
    rows = arrivals.where(in_time).select(F.col("id").alias("txn_key"), "walletdetailsid", created, utc_instant(created).alias("instant"))
    windows = (rows.withWatermark("instant", f"{latest_hours} hours")
               .groupBy("walletdetailsid", F.window("instant", "2 hours", "1 hour"))
               .agg(F.collect_set(F.struct("txn_key", created, F.unix_micros("instant").alias("at"))).alias("transactions")))

    def add(changed: DataFrame, _epoch: int) -> None:
        counted(changed).where(F.col("transactions_in_hour") >= least).write.mode("append").parquet(alerts)

    return (windows.writeStream.outputMode("update").foreachBatch(add)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alerts given so far, each transaction once with its latest count."""
    return spark.read.parquet(alerts).groupBy(*ALERT_KEY).agg(F.max("transactions_in_hour").alias("transactions_in_hour"))

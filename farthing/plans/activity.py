"""What wallets do over time: sessions, repeats, links, activity, limits, and the prices that applied."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farthing.functions.money import to_money
from farthing.operators.components import connected, links_by_shared_value
from farthing.operators.lookups import lookup, proven_small
from farthing.operators.timelines import close_pairs, coverage_spans, duration, lasting_states, sessions
from farthing.plans.reports import WIDE_MONEY
from farthing.plans.rules import settled

CREATED = "transaction_createdat_local"
#: 2^14 counters per sketch: distinct counts are off by 0.8 % as a standard error.
SKETCH_BITS = 14


def price_period_gaps(td: DataFrame, prices: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Spans from ``first`` to ``last`` in which a type has no price or several, with the distinct transactions created in them."""
    spans = coverage_spans(prices, "transactiontype", "createdat", "endedat", first, last).where("running != 1")
    spans = proven_small(spans) or spans
    rows = td.select("id", F.col("txntype").alias("transactiontype"), CREATED)
    hit = rows.join(spans, "transactiontype").where(F.col(CREATED).between(F.col("span_start"), F.col("span_end")))
    counts = hit.groupBy("transactiontype", "span_start").agg(F.countDistinct("id").alias("transactions"))
    return spans.join(counts, ["transactiontype", "span_start"], "left").select(
        "transactiontype", "span_start", "span_end", F.col("running").cast("long").alias("prices"),
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"))


def last_known_price(td: DataFrame, prices: DataFrame) -> DataFrame:
    """One price for each transaction of a priced type: a valid one, or else the last one that had started.

    Rows with equal id, type and creation time count once. ``is_valid`` tells
    which case it is; a transaction before the first price has none.
    """
    types = prices.select(F.col("transactiontype").alias("txntype")).distinct()
    types = proven_small(types) or types
    rows = td.select(F.col("id").alias("txn_key"), "txntype", CREATED).join(types, "txntype", "left_semi").distinct()
    states = lasting_states(prices, "transactiontype", "createdat", "endedat", "id", ["id", "price"])
    states = proven_small(states) or states
    in_force = lambda c: (c("state_start") <= F.col(CREATED)) & F.coalesce(F.col(CREATED) <= c("state_end"), F.lit(True))
    found = lookup(rows, states, [("txntype", "transactiontype")],
                   {"price_id": "id", "price": "price", "is_valid": "running", "_start": "state_start", "_end": "state_end"},
                   residual=in_force)
    return found.select("txn_key", "txntype", CREATED, "price_id", "price", F.coalesce("is_valid", F.lit(False)).alias("is_valid"))


def wallet_sessions(td: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Each wallet's transactions in sessions with at least ``idle_minutes`` between them."""
    return sessions(td, "walletdetailsid", CREATED, "id", idle_minutes).select(
        "walletdetailsid", "session_start", "session_end", F.col("members").alias("transactions"))


def repeat_payments(td: DataFrame, minutes: int = 10) -> DataFrame:
    """Pairs of settled transactions of one wallet with the same amount, at most ``minutes`` apart."""
    rows = td.where(settled()).select("id", "walletdetailsid", to_money("txn_amount").alias("amount"), CREATED)
    rows = rows.where("walletdetailsid is not null and amount is not null")
    return close_pairs(rows, ["walletdetailsid", "amount"], CREATED, "id", minutes).select(
        F.col("first_member").alias("first_txn_key"), F.col("second_member").alias("second_txn_key"), "walletdetailsid", "amount",
        F.col("first_at").alias("first_createdat"), F.col("second_at").alias("second_createdat"))


def linked_wallets(td: DataFrame, wallets: DataFrame) -> DataFrame:
    """Groups of wallets tied together by a mobile number or a transaction detail id, directly or through others."""
    numbers = links_by_shared_value(wallets, "walletid", "walletnumber")
    details = links_by_shared_value(td, "walletdetailsid", "txndetailsid")
    groups = connected(numbers.unionByName(details))
    sizes = groups.groupBy("root").agg(F.count("*").alias("group_wallets"))
    return groups.join(sizes, "root").select(F.col("member").alias("walletid"), F.col("root").alias("group_id"), "group_wallets")


def daily_wallet_sketches(td: DataFrame) -> DataFrame:
    """One summary per day of the wallets that were active on it: day, sketch. Summaries of any days can be combined."""
    return (td.where("walletdetailsid is not null").groupBy(F.to_date(CREATED).alias("day"))
            .agg(F.hll_sketch_agg("walletdetailsid", F.lit(SKETCH_BITS)).alias("sketch")).where("day is not null"))


def active_wallets(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Distinct wallets of the last ``days`` days for every day from the first to the last, from the daily summaries alone."""
    calendar = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    reach = sketches.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda n: F.date_add("day", n))).alias("day"), "sketch")
    counts = reach.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_wallets"))
    return calendar.join(counts, "day", "left").select("day", F.coalesce("active_wallets", F.lit(0)).cast("long").alias("active_wallets"))


def latest_kinds(td: DataFrame) -> DataFrame:
    """Type and domain of each transaction id, from its last modified row: txn_key, txntype, transactiondomain."""
    order = F.struct("transaction_modifiedat_local", "loaddate", "txntype", "transactiondomain")
    return td.groupBy(F.col("id").alias("txn_key")).agg(F.max(order).alias("last")).select("txn_key", "last.txntype", "last.transactiondomain")


def profit_rollup(fact: DataFrame, td: DataFrame, dates: DataFrame) -> DataFrame:
    """Totals of the fact by type, domain and creation month, with all subtotals and the grand total.

    ``by_type``, ``by_domain`` and ``by_month`` tell a subtotal from a group whose value is NULL.
    """
    totals = ["total_cost_before_vat", "total_revenue_before_vat", "total_profit"]
    parts = ["txntype", "transactiondomain", "month"]
    months = dates.select(F.col("date_id").cast("int").alias("date_txn_created_key"), F.trunc("full_date", "month").cast("date").alias("month"))
    # One row per transaction and month before the eight levels are formed. A transaction has one type and domain, so its
    # first row stands for it on levels without months, and no level needs to shuffle transactions to count them.
    monthly = (fact.select("txn_key", "date_txn_created_key", *totals).join(F.broadcast(months), "date_txn_created_key", "left")
               .repartition("txn_key").groupBy("txn_key", "month").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in totals]))
    rows = (monthly.groupBy("txn_key").agg(F.collect_list(F.struct("month", "n", *totals)).alias("months"))
            .join(latest_kinds(td), "txn_key", "left")
            .select("txntype", "transactiondomain", F.col("txn_key").isNotNull().cast("long").alias("present"), F.posexplode("months").alias("at", "m"))
            .select("txntype", "transactiondomain", "present", F.when(F.col("at") == 0, F.col("present")).otherwise(0).alias("first"), "m.*"))
    transactions = F.when(F.grouping("month") == 0, F.sum("present")).otherwise(F.sum("first"))
    return rows.cube(*parts).agg(
        *[(F.grouping(c) == 0).alias(name) for c, name in zip(parts, ("by_type", "by_domain", "by_month"))],
        F.sum("n").cast("long").alias("fact_rows"), transactions.alias("transactions"),
        *[F.sum(c).cast(WIDE_MONEY).alias(c) for c in totals],
    ).select("by_type", "by_domain", "by_month", *parts, "fact_rows", "transactions", *totals)


def daily_limit_breaches(td: DataFrame, wallets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Settled transactions after which a wallet's sum of the day was above the limit of its profile at that time.

    The wallet's version in force is the last one that had started; the limit
    is the lowest of its current profiles. Equal rows count once.
    """
    rows = (td.where(settled() & F.col("walletdetailsid").isNotNull() & F.col("txn_amount").isNotNull())
            .select(F.col("id").alias("txn_key"), "walletdetailsid", CREATED, to_money("txn_amount").alias("amount")).distinct())
    day = Window.partitionBy("walletdetailsid", F.to_date(CREATED)).orderBy(CREATED, "txn_key", "amount").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("running_total", F.sum("amount").over(day).cast(WIDE_MONEY))
    limits = (profiles.where(F.col("currentflag") == F.lit(True)).groupBy("walletprofileid", "partnerid")
              .agg(F.min("daily_limit").alias("daily_limit")))
    versions = wallets.groupBy("walletid", "valid_from").agg(F.max(F.struct("id", "profileid", "partnerid")).alias("v")).select(
        "walletid", "valid_from", "v.profileid", "v.partnerid",
        (F.lead("valid_from").over(Window.partitionBy("walletid").orderBy("valid_from")) - duration(microseconds=1)).alias("until"))
    versions = lookup(versions, limits, [("profileid", "walletprofileid"), ("partnerid", "partnerid")], {"daily_limit": "daily_limit"})
    versions = proven_small(versions) or versions
    in_force = lambda c: (c("valid_from") <= F.col(CREATED)) & F.coalesce(F.col(CREATED) <= c("until"), F.lit(True))
    found = lookup(rows, versions, [("walletdetailsid", "walletid")],
                   {"daily_limit": "daily_limit", "_from": "valid_from", "_until": "until"}, "inner", residual=in_force)
    return found.where(F.col("running_total").cast("double") > F.col("daily_limit")).drop("_from", "_until")

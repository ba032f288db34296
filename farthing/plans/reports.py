"""Reports over the fact and its sources.

All are single aggregations with map-side partial aggregation, so a hot group
(the merchant wallet, a busy day) is combined inside each task before the
shuffle. Distinct counts are planned by Spark as a two-level aggregation on
``(group, value)`` first, which spreads a hot group over many tasks.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farthing.functions.text import compact_key, packed_text, unpacked_text
from farthing.plans.dimensions import DATE_TIME_KEYS, ENTITY_KEYS
from farthing.plans.ledgers import cost_ledger, revenue_ledger
from farthing.plans.rules import COST_RULES, PRICED_TYPES, REVENUE_RULES, of_types, settled, types_of
from farthing.sources.tables import PaymentSources

MONEY = "decimal(18,2)"


def profit_by(fact: DataFrame, key: str) -> DataFrame:
    """Rows, distinct transactions and summed cost, revenue and profit per value of ``key``."""
    return fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("txn_key").alias("transactions"),
        F.sum("total_cost_before_vat").cast(MONEY).alias("total_cost_before_vat"),
        F.sum("total_revenue_before_vat").cast(MONEY).alias("total_revenue_before_vat"),
        F.sum("total_profit").cast(MONEY).alias("total_profit"),
    )


def profit_by_created_day(fact: DataFrame) -> DataFrame:
    return profit_by(fact, "date_txn_created_key")


def profit_by_wallet(fact: DataFrame) -> DataFrame:
    return profit_by(fact, "wallet_key")


def fanout_txn_keys(fact: DataFrame) -> DataFrame:
    """Transactions with more than one fact row."""
    return (fact.groupBy("txn_key").agg(F.count(F.lit(1)).alias("fact_rows"))
            .where(F.col("fact_rows") > 1))


def unresolved_keys(fact: DataFrame) -> DataFrame:
    """Per dimension key column: fact rows where it stayed NULL, and all fact rows (one pass)."""
    cols = [*DATE_TIME_KEYS, *ENTITY_KEYS]
    counts = fact.agg(F.count(F.lit(1)).alias("__rows"),
                      *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows"),
                 F.col("__rows").cast("long").alias("row_count")) for c in cols]))
    return counts.select(stacked.alias("s")).select("s.column_name", "s.null_rows", "s.row_count")


def shared_detail_ids(td: DataFrame) -> DataFrame:
    """Detail ids held by rows of more than one distinct transaction id."""
    return (td.groupBy("txndetailsid")
            .agg(F.countDistinct("id").alias("transactions"), F.count(F.lit(1)).alias("source_rows"))
            .where(F.col("transactions") > 1))


def type_coverage(td: DataFrame) -> DataFrame:
    """Per exact type text: rows, settled rows, and whether a cost or a revenue rule prices it."""
    cost_types, revenue_types = types_of(COST_RULES), types_of(REVENUE_RULES)
    return td.groupBy("txntype").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(settled(), 1)).alias("settled_rows"),
    ).select(
        "txntype", "row_count", "settled_rows",
        F.coalesce(F.col("txntype").isin(*cost_types), F.lit(False)).alias("has_cost_rule"),
        F.coalesce(F.col("txntype").isin(*revenue_types), F.lit(False)).alias("has_revenue_rule"),
    )


# Natural key of each versioned dimension (several columns are joined by '|').
NATURAL_KEYS = {
    "wallets_dimension": ["walletid"],
    "clients_dimension": ["clientid"],
    "profiles_dimension": ["walletprofileid", "partnerid"],
    "employees_dimension": ["employee_mobile"],
}


def current_version_conflicts(src: PaymentSources) -> DataFrame:
    """Natural keys with more than one current version, per dimension."""
    parts = []
    for table, cols in NATURAL_KEYS.items():
        df = getattr(src, table).where(F.col("currentflag") == F.lit(True))
        key = F.col(cols[0]) if len(cols) == 1 else F.concat_ws("|", *[F.col(c) for c in cols])
        parts.append(df.groupBy(key.alias("natural_key")).agg(F.count(F.lit(1)).alias("current_versions"))
                     .where(F.col("current_versions") > 1)
                     .select(F.lit(table).alias("dimension"), "natural_key", "current_versions"))
    return reduce(DataFrame.unionByName, parts)


def unloaded_transactions(td: DataFrame, fact: DataFrame) -> DataFrame:
    """Transaction ids with no fact row: their source row count and greatest load time."""
    loaded = fact.where(F.col("txn_key").isNotNull()).select(packed_text("txn_key").alias("packed")).distinct()
    return (td.groupBy(packed_text("id").alias("packed"))
            .agg(F.count(F.lit(1)).alias("source_rows"), F.max("loaddate").alias("last_loaddate"))
            .join(loaded, "packed", "left_anti")
            .select(unpacked_text("packed").alias("txn_key"), "source_rows", "last_loaddate"))


def rule_of(rules) -> F.Column:
    """Name of the rule pricing each row's type (the rules of one ledger cover disjoint types)."""
    expr = None
    for r in rules:
        test = F.col("txntype").isin(*r.types)
        expr = F.when(test, F.lit(r.name)) if expr is None else expr.when(test, F.lit(r.name))
    return expr


def ledger_rule_summary(cost: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per ledger and pricing rule: ledger rows, distinct transactions and summed totals in cents.

    Sums run over exact 8-decimal values, so they do not depend on row order.
    """
    parts = [
        cost.select(F.lit("cost").alias("ledger"), rule_of(COST_RULES).alias("rule"), "id",
                    F.col("total_cost_before_vat").alias("before_vat"),
                    F.col("total_cost_after_vat").alias("after_vat")),
        revenue.select(F.lit("revenue").alias("ledger"), rule_of(REVENUE_RULES).alias("rule"), "id",
                       F.col("total_revenue_before_vat").alias("before_vat"),
                       F.col("total_revenue_after_vat").alias("after_vat")),
    ]
    rows = parts[0].unionByName(parts[1])
    return rows.groupBy("ledger", "rule").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.countDistinct("id").alias("transactions"),
        F.round(F.sum(F.col("before_vat").cast("decimal(28,8)")), 2).cast(MONEY).alias("total_before_vat"),
        F.round(F.sum(F.col("after_vat").cast("decimal(28,8)")), 2).cast(MONEY).alias("total_after_vat"),
    )


LATE_AFTER_HOURS = 24


def late_rows(td: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Transactions with rows loaded more than ``hours`` after they were last modified.

    Per transaction id: ``late_rows`` (its rows over the limit) and
    ``max_delay_hours`` (the longest of those delays). Delays are exact to the
    microsecond; rows without a load time are not late.
    """
    delay = F.expr("timestampdiff(MICROSECOND, transaction_modifiedat_local, loaddate)")
    late = td.select("id", delay.alias("delay")).where(F.col("delay") > F.lit(hours * 3_600_000_000))
    return late.groupBy(F.col("id").alias("txn_key")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        (F.max("delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours"))


WIDE_MONEY = "decimal(28,2)"


def profit_by_type_and_day(fact: DataFrame, td: DataFrame) -> DataFrame:
    """Rows, distinct transactions and summed totals of the fact per priced transaction type and creation day.

    A transaction that the source holds under several types counts under each of them.
    """
    types = td.where(of_types(PRICED_TYPES)).select(F.col("id").alias("txn_key"), "txntype").distinct()
    return fact.join(types, "txn_key").groupBy("txntype", "date_txn_created_key").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("txn_key").alias("transactions"),
        *[F.sum(c).cast(WIDE_MONEY).alias(c) for c in (
            "total_cost_before_vat", "total_revenue_before_vat", "total_cost_after_vat", "total_revenue_after_vat",
            "total_profit")])


def wallet_cohort_profit(fact: DataFrame, wallets: DataFrame, dates: DataFrame) -> DataFrame:
    """Activity and profit of wallets by the month of their first transaction and the month of activity.

    All versions of a wallet count as one. Rows without a wallet or a creation day are left out.
    Ids are only compared and counted here, so compact keys stand for them.
    """
    month = F.trunc("full_date", "month").cast("date")
    rows = (fact.select(compact_key("wallet_key").alias("wallet_key"), "date_txn_created_key",
                        compact_key("txn_key").alias("txn_key"), "total_profit")
            .join(wallets.select(compact_key("id").alias("wallet_key"), compact_key("walletid").alias("walletid")), "wallet_key")
            .join(dates.select(F.col("date_id").alias("date_txn_created_key"), month.alias("activity_month")),
                  "date_txn_created_key")
            .select("walletid", "activity_month", "txn_key", "total_profit"))
    first = rows.groupBy("walletid").agg(F.min("activity_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_wallets"))
    active = rows.join(first, "walletid").groupBy("cohort_month", "activity_month").agg(
        F.countDistinct("walletid").alias("active_wallets"),
        F.countDistinct("txn_key").alias("transactions"),
        F.sum("total_profit").cast(WIDE_MONEY).alias("total_profit"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_wallets", "active_wallets", "transactions", "total_profit")


def unpriced_transactions(src: PaymentSources, now: datetime) -> DataFrame:
    """Why settled transactions lack a cost or a revenue, one row per transaction id, type, side and reason.

    ``no_tariff``: no network tariff for the type and domain; ``no_detail``: no bank payment line or
    disbursement; ``no_header``: a payment line without its header; ``no_amount``: a total is NULL though
    no tariff is missing. A side's rows are those that its pricing rule takes.
    """
    on = ["txntype", "transactiondomain"]
    tariffs = src.meeza_cost.select(F.col("transactiontype").alias(on[0]), F.col("transactiondomain")).distinct()
    lines = src.bankpaymenttransactions.select(F.col("originaltransactionid").alias("txndetailsid"), "bankpaymentid")
    headless = lines.join(src.bankpayments, "bankpaymentid", "left_anti")
    paid = src.disbursementtransactions.select(F.col("wallettransactionreference").alias("transactionreference"))

    found = []
    for side, rules, ledger in (("cost", COST_RULES, cost_ledger), ("revenue", REVENUE_RULES, revenue_ledger)):
        def taken(*lookups: str) -> DataFrame:
            """Transactions of the side's rules that use one of these lookups."""
            tests = [r.row_filter() for r in rules if set(lookups) & set(r.lookups)]
            return src.transactions_dimension.where(reduce(lambda a, b: a | b, tests, F.lit(False)))

        def add(reason: str, rows: DataFrame) -> None:
            found.append(rows.select(F.col("id").alias("txn_key"), "txntype", F.lit(side).alias("side"),
                                     F.lit(reason).alias("reason")))

        with_tariffs = [t for r in rules if "tariff" in r.lookups for t in r.types]
        empty = ledger(src, now).where(F.col(f"total_{side}_before_vat").isNull() | F.col(f"total_{side}_after_vat").isNull())
        if with_tariffs:
            add("no_tariff", taken("tariff").join(tariffs, on, "left_anti"))
            add("no_amount", empty.where(of_types(tuple(with_tariffs))).join(tariffs, on, "left_semi"))
        add("no_amount", empty.where(~F.col("txntype").isin(with_tariffs)))
        add("no_detail", taken("bank lines").join(lines, "txndetailsid", "left_anti"))
        add("no_header", taken("bank lines").join(headless, "txndetailsid", "left_semi"))
        add("no_detail", taken("disbursement").join(paid, "transactionreference", "left_anti"))
    return reduce(DataFrame.unionByName, found).distinct()

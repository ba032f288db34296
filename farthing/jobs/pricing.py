"""Jobs pricing transactions: each rule on its own, both ledgers, and their attachment to transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farthing.functions.clock import run_clock
from farthing.functions.money import to_money
from farthing.operators.lookups import date_keys
from farthing.plans.fact import MULTIPLICITY_TYPE, TERM_TYPE
from farthing.plans.ledgers import COST_TOTALS, REVENUE_TOTALS, cost_ledger as build_cost_ledger
from farthing.plans.ledgers import ledger_totals, with_ledger_totals
from farthing.plans.ledgers import revenue_ledger as build_revenue_ledger
from farthing.plans import reports
from farthing.plans.rules import RULES_BY_NAME, apply_rule, of_types, typed
from farthing.sources.tables import read_payment_sources


def _rule(name: str, spark: SparkSession, source_dir: str, now: datetime) -> DataFrame:
    now = run_clock(now)
    return apply_rule(RULES_BY_NAME[name], read_payment_sources(spark, source_dir), now)


def cost_network_interchange(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Cost of network receipts and ATM use: tariff, plus interchange on debits."""
    return _rule("cost_network_interchange", spark, source_dir, now)


def cost_bill_topup(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Cost of bill payments and top-ups: half the service fee when off-us."""
    return _rule("cost_bill_topup", spark, source_dir, now)


def cost_bank_payment(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Cost of bank payments: line core fees plus header discount, with the valid processing price."""
    return _rule("cost_bank_payment", spark, source_dir, now)


def cost_sme_deposit(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Cost of SME deposits: tariff plus the disbursement's fee discounts."""
    return _rule("cost_sme_deposit", spark, source_dir, now)


def revenue_bank_payment(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Revenue of non-reversed bank payments: header fees with header VAT, and line bank fees."""
    return _rule("revenue_bank_payment", spark, source_dir, now)


def revenue_sme_deposit(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Revenue of SME deposits: disbursement fees with their VAT multipliers added."""
    return _rule("revenue_sme_deposit", spark, source_dir, now)


def revenue_sme_payroll(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Revenue of SME payroll deposits: as SME deposits, fee breakdown keeping NULLs."""
    return _rule("revenue_sme_payroll", spark, source_dir, now)


def revenue_subscription(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Revenue of non-reversed SME subscription payments: the amount."""
    return _rule("revenue_subscription", spark, source_dir, now)


def revenue_p2p_interchange(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Revenue of outgoing peer transfers: interchange on off-us credits."""
    return _rule("revenue_p2p_interchange", spark, source_dir, now)


def revenue_atm(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Revenue of ATM use and reversals: interchange plus service fee on credits with fees."""
    return _rule("revenue_atm", spark, source_dir, now)


def revenue_bill_topup(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Revenue of bill payments and top-ups: the service fee."""
    return _rule("revenue_bill_topup", spark, source_dir, now)


def revenue_card_fees(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Revenue of virtual card fees: the amount."""
    return _rule("revenue_card_fees", spark, source_dir, now)


def revenue_advance_redeem(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Revenue of SME in-advance deposit redemptions: the service fee when it applies."""
    return _rule("revenue_advance_redeem", spark, source_dir, now)


def cost_ledger(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """The cost ledger: distinct union of the four cost rules."""
    now = run_clock(now)
    return build_cost_ledger(read_payment_sources(spark, source_dir), now)


def revenue_ledger(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """The revenue ledger: distinct union of the nine revenue rules."""
    now = run_clock(now)
    return build_revenue_ledger(read_payment_sources(spark, source_dir), now)


def join_ledgers(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Every transaction with every cost and revenue ledger row of its detail id (unrounded totals)."""
    now = run_clock(now)
    src = read_payment_sources(spark, source_dir)
    cost = build_cost_ledger(src, now).select("txndetailsid", *COST_TOTALS)
    revenue = build_revenue_ledger(src, now).select("txndetailsid", *REVENUE_TOTALS)
    rows = src.transactions_dimension.select("id", "txndetailsid")
    return rows.join(cost, "txndetailsid", "left").join(revenue, "txndetailsid", "left").select(
        "id", "txndetailsid", *COST_TOTALS, *REVENUE_TOTALS)


def _weighted_term(revenue: str, cost: str) -> F.Column:
    term = (F.coalesce(F.col(revenue), F.lit(0.0)) - F.coalesce(F.col(cost), F.lit(0.0))).cast(TERM_TYPE)
    rows = F.coalesce(F.col("cost_rows"), F.lit(1)) * F.coalesce(F.col("revenue_rows"), F.lit(1))
    return term * rows.cast(MULTIPLICITY_TYPE)


def agg_profit(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Ledger rows collapsed to transaction, amount and totals, with summed unrounded profit."""
    now = run_clock(now)
    src = read_payment_sources(spark, source_dir)
    rows = src.transactions_dimension.select(F.col("id").alias("txn_key"), F.col("txn_amount").alias("amount"),
                                             "txndetailsid")
    joined = with_ledger_totals(rows, src, now)
    keys = ["txn_key", "amount", *COST_TOTALS, *REVENUE_TOTALS]
    # Unrounded profit: a double sum, each ledger combination weighted by how often it occurs.
    term = (F.coalesce(F.col("total_revenue_before_vat"), F.lit(0.0))
            - F.coalesce(F.col("total_cost_before_vat"), F.lit(0.0)))
    rows = F.coalesce(F.col("cost_rows"), F.lit(1)) * F.coalesce(F.col("revenue_rows"), F.lit(1))
    return joined.groupBy(*keys).agg(F.sum(term * rows.cast("double")).alias("profit"))


def bill_topup_daily_profit(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Profit on each bill payment and top-up, with the day it was created."""
    now = run_clock(now)
    src = read_payment_sources(spark, source_dir)
    cost = ledger_totals((RULES_BY_NAME["cost_bill_topup"],), src, now,
                         ["total_cost_before_vat"], "cost_rows")
    revenue = ledger_totals((RULES_BY_NAME["revenue_bill_topup"],), src, now,
                            ["total_revenue_before_vat"], "revenue_rows")
    rows = (src.transactions_dimension.where(of_types(typed("BILL_PAYMENT", "TOP_UP")))
            .select(F.col("id").alias("txn_key"), F.col("txn_amount").alias("amount"), "txndetailsid",
                    "transaction_createdat_local"))
    rows = date_keys(rows, src.date_dimension, {"date_txn_created_key": "transaction_createdat_local"})
    joined = rows.join(cost, "txndetailsid", "left").join(revenue, "txndetailsid", "left")
    keys = ["txn_key", "date_txn_created_key", "amount", "total_cost_before_vat", "total_revenue_before_vat"]
    grouped = joined.groupBy(*keys).agg(
        F.sum(_weighted_term("total_revenue_before_vat", "total_cost_before_vat")).alias("profit"))
    return grouped.select(
        "txn_key", "date_txn_created_key", "amount",
        to_money(F.coalesce(F.col("total_cost_before_vat"), F.lit(0.0))).alias("total_cost_before_vat"),
        to_money(F.coalesce(F.col("total_revenue_before_vat"), F.lit(0.0))).alias("total_revenue_before_vat"),
        F.round(F.col("profit"), 2).cast("decimal(18,2)").alias("total_profit"))


def ledger_rule_summary(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Per ledger and pricing rule: rows, transactions and summed totals, for reconciling the rules."""
    now = run_clock(now)
    src = read_payment_sources(spark, source_dir)
    return reports.ledger_rule_summary(build_cost_ledger(src, now), build_revenue_ledger(src, now))


def unpriced_transactions(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Settled transactions whose cost or revenue lacks a tariff, payment line, header, disbursement or amount."""
    now = run_clock(now)
    return reports.unpriced_transactions(read_payment_sources(spark, source_dir), now)

"""Pricing rules of the mobile-wallet payments fact.

Each rule is a plain value: the transaction types it prices, an optional
extra row filter, the lookups it needs and its measure expressions. A rule
prices settled rows only, and returns every transaction column plus its
ledger's layout. Adding a transaction type is one more entry here.

Cost rules fill the cost layout, revenue rules the revenue layout; within one
ledger no type is priced by two rules, which is what allows the join-free
rules of a ledger to be evaluated together in one pass (see ``ledgers``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farthing.functions.clock import utc_wall
from farthing.functions.money import num, one_if_null, to_cents, zero_if_null
from farthing.operators.ledger import Measure, with_measures
from farthing.operators.lookups import lookup, lookup_valid_at
from farthing.sources.tables import TRANSACTION_COLUMNS, PaymentSources

# Code prefixes and the status, domain and action values the rules test.
TYPE_PREFIX = "TransactionTypes_"
SETTLED_STATUSES = ("TransactionStatus_POSTED", "TransactionStatus_PENDING_ADVICE")
OFF_US = "TransactionDomains_OFF_US"
DEBIT = "debit"
CREDIT = "credit"

TXN_COLUMNS = [name for name, _ in TRANSACTION_COLUMNS]

# The twelve cost columns and the nine revenue columns, in ledger order.
COST_LAYOUT = [
    Measure("meeza_processing_fees"),
    Measure("corepay_fees"),
    Measure("total_fees_cost_before_vat"),
    Measure("total_fees_cost_after_vat"),
    Measure("employee_discount"),
    Measure("transaction_discount"),
    Measure("discount"),
    Measure("entity", "string", None),
    Measure("protocol", "string", None),
    Measure("price"),
    Measure("total_cost_before_vat"),
    Measure("total_cost_after_vat"),
]

REVENUE_LAYOUT = [
    Measure("employee_vat"),
    Measure("transaction_vat"),
    Measure("bank_vat"),
    Measure("total_vat"),
    Measure("employee_fees"),
    Measure("transaction_fees"),
    Measure("bank_fees"),
    Measure("total_revenue_before_vat"),
    Measure("total_revenue_after_vat"),
]


def typed(*names: str) -> tuple[str, ...]:
    """Stored type codes for bare type names."""
    return tuple(TYPE_PREFIX + n for n in names)


def of_types(types: tuple[str, ...]) -> Column:
    """Exact, case- and space-sensitive test of the stored type code."""
    return F.col("txntype").isin(*types)


def settled() -> Column:
    """Posted or pending-advice transactions; NULL and every other status are not settled."""
    return F.col("transactionstatus").isin(*SETTLED_STATUSES)


def not_reversed() -> Column:
    """Reversal flag false; an unknown (NULL) flag is dropped too."""
    return F.col("isreversedflag") == F.lit(False)


def action_is(value: str) -> Column:
    """Case-insensitive (but not space-insensitive) interchange action test."""
    return F.lower(F.col("interchangeaction")) == F.lit(value)


def off_us() -> Column:
    return F.col("transactiondomain") == F.lit(OFF_US)


# --- lookups used by the rules -------------------------------------------------

def with_tariff(rows: DataFrame, src: PaymentSources, how: str) -> DataFrame:
    """Network tariff by exact type and domain: ``mc_amount``, ``mc_vat``; ``has_tariff`` is true where one was found."""
    return lookup(rows, src.meeza_cost.withColumn("found", F.lit(True)),
                  [("txntype", "transactiontype"), ("transactiondomain", "transactiondomain")],
                  {"mc_amount": "amount", "mc_vat": "vat", "has_tariff": "found"}, how)


def bank_lines(src: PaymentSources) -> DataFrame:
    """Bank payment lines with their header's values repeated on each line.

    The header lookup is joined on the line side first, which is equivalent to
    chaining both left joins from the transaction and keeps the transaction
    rows out of a shuffle by header id.
    """
    lines = src.bankpaymenttransactions.select(
        F.col("originaltransactionid"), F.col("bankpaymentid"),
        F.col("corepayfees").alias("bt_corepayfees"), F.col("axisfees_aibyte_transform").alias("bt_axisfees"))
    return lookup(lines, src.bankpayments, [("bankpaymentid", "bankpaymentid")],
                  {"bp_discount": "discount", "bp_vat": "vat", "bp_fees": "fees_aibyte_transform"})


def with_bank_chain(rows: DataFrame, src: PaymentSources) -> DataFrame:
    return lookup(rows, bank_lines(src), [("txndetailsid", "originaltransactionid")],
                  {"bt_corepayfees": "bt_corepayfees", "bt_axisfees": "bt_axisfees",
                   "bp_discount": "bp_discount", "bp_vat": "bp_vat", "bp_fees": "bp_fees"})


def with_price(rows: DataFrame, src: PaymentSources, now: datetime) -> DataFrame:
    """Every processing price valid at creation; an open period lasts until the clock."""
    return lookup_valid_at(rows, src.txn_proc_cost_table, [("txntype", "transactiontype")],
                           {"tp_entity": "entity", "tp_protocol": "protocol", "tp_price": "price"},
                           at="transaction_createdat_local", start="createdat", end="endedat",
                           open_end=utc_wall(now))


def with_disbursement(rows: DataFrame, src: PaymentSources, how: str = "left") -> DataFrame:
    return lookup(rows, src.disbursementtransactions, [("transactionreference", "wallettransactionreference")],
                  {"dt_ed": "employeefeesdiscount", "dt_xd": "transactionfeesdiscount_aibyte_transform",
                   "dt_ev": "employeefeesvat_aibyte_transform", "dt_tv": "transactionfeesvat_aibyte_transform",
                   "dt_ef": "employeefees", "dt_tf": "fees_aibyte_transform"}, how)


# --- the rules -----------------------------------------------------------------

Attach = Callable[[DataFrame, PaymentSources, datetime], DataFrame]


@dataclass(frozen=True)
class PricingRule:
    name: str
    types: tuple[str, ...]
    measures: Callable[[], Mapping[str, Column]]
    layout: tuple[Measure, ...]
    exclude_reversed: bool = False
    attach: Attach | None = None
    lookups: tuple[str, ...] = ()
    """What ``attach`` looks up: "tariff", "bank lines" or "disbursement"."""
    needs_tariff: bool = False
    """Whether transactions without a network tariff are left out."""

    def row_filter(self) -> Column:
        cond = settled() & of_types(self.types)
        return cond & not_reversed() if self.exclude_reversed else cond


def _cost_network_interchange() -> dict[str, Column]:
    fee = to_cents("mc_amount")
    fee_vat = to_cents(F.col("mc_vat") * F.col("mc_amount"))
    debit = action_is(DEBIT)
    interchange = to_cents("interchange_amount")
    return {
        "meeza_processing_fees": F.col("mc_amount"),
        "total_fees_cost_before_vat": fee,
        "total_fees_cost_after_vat": fee_vat,
        "total_cost_before_vat": F.when(debit, interchange + fee).otherwise(fee),
        "total_cost_after_vat": F.when(debit, interchange + fee_vat).otherwise(fee),
    }


def _cost_bill_topup() -> dict[str, Column]:
    half = F.when(off_us(), F.col("service_fees") / F.lit(2)).otherwise(F.lit(0.0))
    return {"total_cost_before_vat": half, "total_cost_after_vat": half}


def _cost_bank_payment() -> dict[str, Column]:
    core = zero_if_null("bt_corepayfees")
    disc = zero_if_null("bp_discount")
    return {
        "corepay_fees": core,
        "total_fees_cost_before_vat": core,
        "total_fees_cost_after_vat": core,
        "discount": disc,
        "entity": F.col("tp_entity"),
        "protocol": F.col("tp_protocol"),
        "price": F.col("tp_price"),
        "total_cost_before_vat": core + disc,
        "total_cost_after_vat": core + disc,
    }


def _cost_sme_deposit() -> dict[str, Column]:
    fee = to_cents("mc_amount")
    fee_vat = to_cents(F.col("mc_vat") * F.col("mc_amount"))
    ed, xd = zero_if_null("dt_ed"), zero_if_null("dt_xd")
    return {
        "meeza_processing_fees": F.col("mc_amount"),
        "total_fees_cost_before_vat": fee,
        "total_fees_cost_after_vat": fee_vat,
        "employee_discount": ed,
        "transaction_discount": xd,
        "discount": F.coalesce(num("dt_ed") + num("dt_xd"), F.lit(0.0)),
        "price": F.lit(None).cast("double"),
        "total_cost_before_vat": ed + xd + fee.cast("double"),
        "total_cost_after_vat": ed + xd + fee_vat.cast("double"),
    }


def _revenue_bank_payment() -> dict[str, Column]:
    vat = zero_if_null("bp_vat")
    fees = zero_if_null("bp_fees")
    return {
        "bank_vat": vat,
        "total_vat": vat,
        "bank_fees": zero_if_null("bt_axisfees"),
        "total_revenue_before_vat": fees,
        "total_revenue_after_vat": fees * one_if_null("bp_vat"),
    }


def _revenue_sme(keep_fee_nulls: bool) -> Callable[[], dict[str, Column]]:
    def measures() -> dict[str, Column]:
        ev, tv = zero_if_null("dt_ev"), zero_if_null("dt_tv")
        ef, tf = zero_if_null("dt_ef"), zero_if_null("dt_tf")
        before = ef + tf
        return {
            "employee_vat": ev,
            "transaction_vat": tv,
            "total_vat": ev + tv,
            # The two VAT multipliers are added, not multiplied (both missing doubles the fees).
            "total_revenue_before_vat": before,
            "total_revenue_after_vat": (one_if_null("dt_ev") + one_if_null("dt_tv")) * before,
            "employee_fees": num("dt_ef") if keep_fee_nulls else ef,
            "transaction_fees": num("dt_tf") if keep_fee_nulls else tf,
        }
    return measures


def _same_both(value: Callable[[], Column]) -> Callable[[], dict[str, Column]]:
    def measures() -> dict[str, Column]:
        v = value()
        return {"total_revenue_before_vat": v, "total_revenue_after_vat": v}
    return measures


COST_RULES: tuple[PricingRule, ...] = (
    PricingRule("cost_network_interchange",
                typed("RECEIVE_P2P", "ATM_CASH_OUT", "ATM_CASH_IN", "RECEIVE_AGENT_CASH_IN",
                      "RECEIVE_DEPOSIT", "RECEIVE_EXPAYNET"),
                _cost_network_interchange, tuple(COST_LAYOUT),
                attach=lambda rows, src, now: with_tariff(rows, src, "inner"), lookups=("tariff",),
                needs_tariff=True),
    PricingRule("cost_bill_topup", typed("BILL_PAYMENT", "TOP_UP"), _cost_bill_topup, tuple(COST_LAYOUT)),
    PricingRule("cost_bank_payment", typed("SEND_BANK_PAYMENT"), _cost_bank_payment, tuple(COST_LAYOUT),
                attach=lambda rows, src, now: with_price(with_bank_chain(rows, src), src, now), lookups=("bank lines",)),
    PricingRule("cost_sme_deposit", typed("SEND_SME_DEPOSIT"), _cost_sme_deposit, tuple(COST_LAYOUT),
                attach=lambda rows, src, now: with_disbursement(with_tariff(rows, src, "left"), src),
                lookups=("tariff", "disbursement")),
)

REVENUE_RULES: tuple[PricingRule, ...] = (
    PricingRule("revenue_bank_payment", typed("SEND_BANK_PAYMENT"), _revenue_bank_payment,
                tuple(REVENUE_LAYOUT), exclude_reversed=True,
                attach=lambda rows, src, now: with_bank_chain(rows, src), lookups=("bank lines",)),
    PricingRule("revenue_sme_deposit", typed("SEND_SME_DEPOSIT"), _revenue_sme(False), tuple(REVENUE_LAYOUT),
                attach=lambda rows, src, now: with_disbursement(rows, src),
                lookups=("disbursement",)),
    PricingRule("revenue_sme_payroll", typed("SEND_SME_PAYROLL_DEPOSIT"), _revenue_sme(True),
                tuple(REVENUE_LAYOUT), attach=lambda rows, src, now: with_disbursement(rows, src),
                lookups=("disbursement",)),
    PricingRule("revenue_subscription", typed("SEND_SME_SUBSCRIPTION_PAYMENT"),
                _same_both(lambda: F.coalesce(F.col("txn_amount"), F.lit(0.0))), tuple(REVENUE_LAYOUT),
                exclude_reversed=True),
    PricingRule("revenue_p2p_interchange", typed("SEND_P2P"),
                _same_both(lambda: F.when(action_is(CREDIT) & off_us(), F.col("interchange_amount"))
                           .otherwise(F.lit(0.0))), tuple(REVENUE_LAYOUT)),
    PricingRule("revenue_atm", typed("ATM_CASH_OUT", "ATM_CASH_IN", "ATM_CASH_OUT_REVERSAL", "ATM_CASH_IN_REVERSAL"),
                _same_both(lambda: F.when(action_is(CREDIT) & (F.col("hasservicefees") == F.lit(True)),
                                          F.col("interchange_amount") + F.col("service_fees"))
                           .otherwise(F.coalesce(F.col("service_fees"), F.lit(0.0)))), tuple(REVENUE_LAYOUT)),
    PricingRule("revenue_bill_topup", typed("BILL_PAYMENT", "TOP_UP"),
                _same_both(lambda: F.col("service_fees")), tuple(REVENUE_LAYOUT)),
    PricingRule("revenue_card_fees", typed("CREATE_VCN_FEES"),
                _same_both(lambda: F.col("txn_amount")), tuple(REVENUE_LAYOUT)),
    PricingRule("revenue_advance_redeem", typed("SEND_REDEEM_SME_INADVANCE_DEPOSIT"),
                _same_both(lambda: F.when(F.col("hasservicefees") == F.lit(True), F.col("service_fees"))
                           .otherwise(F.lit(0.0))), tuple(REVENUE_LAYOUT)),
)

RULES_BY_NAME: dict[str, PricingRule] = {r.name: r for r in (*COST_RULES, *REVENUE_RULES)}

# The seventeen priced types, in the order the rules name them.
PRICED_TYPES: tuple[str, ...] = typed(
    "RECEIVE_P2P", "ATM_CASH_OUT", "ATM_CASH_IN", "RECEIVE_AGENT_CASH_IN", "RECEIVE_DEPOSIT", "RECEIVE_EXPAYNET",
    "BILL_PAYMENT", "TOP_UP", "SEND_BANK_PAYMENT", "SEND_SME_DEPOSIT", "SEND_SME_PAYROLL_DEPOSIT",
    "SEND_SME_SUBSCRIPTION_PAYMENT", "SEND_P2P", "ATM_CASH_OUT_REVERSAL", "ATM_CASH_IN_REVERSAL",
    "CREATE_VCN_FEES", "SEND_REDEEM_SME_INADVANCE_DEPOSIT")


def types_of(rules: tuple[PricingRule, ...]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(t for r in rules for t in r.types))


def priced_rows(rule: PricingRule, src: PaymentSources, now: datetime) -> DataFrame:
    """One rule applied: settled rows of its types with its lookups and its measures (not de-duplicated)."""
    rows = src.transactions_dimension.where(rule.row_filter())
    if rule.attach is not None:
        rows = rule.attach(rows, src, now)
    return with_measures(rows, TXN_COLUMNS, rule.layout, dict(rule.measures()))


def apply_rule(rule: PricingRule, src: PaymentSources, now: datetime) -> DataFrame:
    """A rule's output: one row per distinct row over all its columns, NULLs equal."""
    return priced_rows(rule, src, now).distinct()


def merged_rows(rules: tuple[PricingRule, ...], src: PaymentSources) -> DataFrame:
    """Join-free rules of one ledger evaluated in a single pass over the transactions.

    Their types are disjoint, so each row takes the measures of the one rule
    that names its type, exactly as if each rule had run on its own.
    """
    if any(r.attach is not None for r in rules):
        raise ValueError("only join-free rules can be merged")
    rows = src.transactions_dimension.where(priced_by(rules))
    return with_measures(rows, TXN_COLUMNS, rules[0].layout, merged_measures(rules))


def priced_by(rules: tuple[PricingRule, ...]) -> Column:
    """Whether any of the rules prices a row, as far as the transaction alone tells."""
    return reduce(lambda a, b: a | b, [r.row_filter() for r in rules])


def merged_measures(rules: tuple[PricingRule, ...]) -> dict[str, Column]:
    """Every measure of a ledger, taken from the one rule that names the row's type."""
    per_rule = [(of_types(r.types), dict(r.measures())) for r in rules]
    values: dict[str, Column] = {}
    for m in rules[0].layout:
        expr = None
        for test, measures in per_rule:
            v = measures.get(m.name, F.lit(m.default)).cast(m.type)
            expr = F.when(test, v) if expr is None else expr.when(test, v)
        values[m.name] = expr
    return values

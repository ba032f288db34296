"""Jobs exercising the generic operators on the payments sources: reads, filters, lookups, unions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farthing.functions.clock import run_clock, utc_wall
from farthing.operators.ledger import union_distinct as distinct_union
from farthing.operators.ledger import with_measures
from farthing.operators.loading import high_watermark, newer_than
from farthing.operators.lookups import (
    date_keys,
    lookup,
    lookup_current,
    lookup_valid_at,
    mark_broadcastable,
    time_keys,
)
from farthing.plans.dimensions import DATE_ROLES, TIME_ROLES, client_ref, with_client, with_employee, with_wallet
from farthing.plans.rules import (
    COST_LAYOUT,
    PRICED_TYPES,
    TXN_COLUMNS,
    action_is,
    not_reversed,
    off_us,
    settled,
    of_types,
    typed,
)
from farthing.sources.tables import read_payment_sources, read_source


def _td(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, "transactions_dimension", source_dir)


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transactions source with its required columns, after checking all twelve sources."""
    return read_payment_sources(spark, source_dir).transactions_dimension


def filter_not_reversed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose reversal flag is false (unknown flags dropped too)."""
    return _td(spark, source_dir).where(not_reversed())


def filter_settled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posted and pending-advice transactions."""
    return _td(spark, source_dir).where(settled())


def filter_txn_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions of the seventeen priced types (exact text)."""
    return _td(spark, source_dir).where(of_types(PRICED_TYPES))


def case_when(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interchange direction and the off-us credit condition; unknown conditions take the default."""
    direction = (F.when(action_is("debit"), F.lit("debit"))
                 .when(action_is("credit"), F.lit("credit")).otherwise(F.lit("other")))
    return _td(spark, source_dir).select(
        "id", direction.alias("direction"),
        F.when(action_is("credit") & off_us(), F.lit(True)).otherwise(F.lit(False)).alias("off_us_credit"))


def count_within_periods(rows: DataFrame, periods: DataFrame, at: str, period_id: str, start: str, end: str,
                         count_name: str = "matches") -> DataFrame:
    """Per period: rows whose ``at`` lies in ``[start, end]``, ends included; a NULL bound matches nothing.

    Each closed period is expanded to the calendar days it touches, so rows
    meet periods through an equality on the day (plus the exact range test)
    instead of a nested loop; the expansion is broadcast only when its row
    count is proven small. Every period appears, with 0 when nothing matches.
    """
    closed = periods.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
    days = closed.select(
        F.col(period_id).alias("__period"), F.col(start).alias("__start"), F.col(end).alias("__end"),
        F.explode(F.sequence(F.to_date(F.col(start)), F.to_date(F.col(end)))).alias("__day"))
    days = mark_broadcastable({"days": days})["days"]
    hits = rows.select(F.col(at).alias("__at")).join(
        days, (F.to_date(F.col("__at")) == F.col("__day")) & F.col("__at").between(F.col("__start"), F.col("__end")))
    counts = hits.groupBy("__period").agg(F.count(F.lit(1)).alias("__n"))
    return (periods.select(F.col(period_id).alias("__period"))
            .join(counts, "__period", "left")
            .select(F.col("__period").alias(period_id),
                    F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias(count_name)))


def between_inclusive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions created within each processing price period, both ends included."""
    src = read_payment_sources(spark, source_dir)
    out = count_within_periods(src.transactions_dimension, src.txn_proc_cost_table,
                               "transaction_createdat_local", "id", "createdat", "endedat")
    return out.withColumnRenamed("id", "price_id")


def _tariff_join(spark: SparkSession, source_dir: str, how: str) -> DataFrame:
    src = read_payment_sources(spark, source_dir)
    rows = src.transactions_dimension.select("id", "txntype", "transactiondomain")
    return lookup(rows, src.meeza_cost,
                  [("txntype", "transactiontype"), ("transactiondomain", "transactiondomain")],
                  {"tariff_id": "id", "amount": "amount", "vat": "vat"}, how)


def join_tariff_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions with each network tariff of their type and domain; untariffed ones dropped."""
    return _tariff_join(spark, source_dir, "inner")


def join_tariff_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions with each network tariff of their type and domain; untariffed ones kept."""
    return _tariff_join(spark, source_dir, "left")


def join_bank_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bank-payment transactions with each payment line and the line's header, text as stored."""
    src = read_payment_sources(spark, source_dir)
    lines = src.bankpaymenttransactions.select(
        "originaltransactionid", F.col("id").alias("line_id"), "bankpaymentid", "corepayfees",
        "axisfees_aibyte_transform")
    lines = lookup(lines, src.bankpayments, [("bankpaymentid", "bankpaymentid")],
                   {"discount": "discount", "vat": "vat", "fees_aibyte_transform": "fees_aibyte_transform"})
    rows = src.transactions_dimension.where(of_types(typed("SEND_BANK_PAYMENT"))).select("id", "txndetailsid")
    cols = ["line_id", "bankpaymentid", "corepayfees", "axisfees_aibyte_transform", "discount", "vat",
            "fees_aibyte_transform"]
    return lookup(rows, lines, [("txndetailsid", "originaltransactionid")], {c: c for c in cols})


DISBURSEMENT_FIELDS = ["employeefeesdiscount", "transactionfeesdiscount_aibyte_transform",
                       "employeefeesvat_aibyte_transform", "transactionfeesvat_aibyte_transform",
                       "employeefees", "fees_aibyte_transform"]


def join_disbursement(spark: SparkSession, source_dir: str) -> DataFrame:
    """SME deposit and payroll transactions with each disbursement row of their reference."""
    src = read_payment_sources(spark, source_dir)
    rows = (src.transactions_dimension.where(of_types(typed("SEND_SME_DEPOSIT", "SEND_SME_PAYROLL_DEPOSIT")))
            .select("id", "transactionreference"))
    return lookup(rows, src.disbursementtransactions, [("transactionreference", "wallettransactionreference")],
                  {"disbursement_id": "id", **{c: c for c in DISBURSEMENT_FIELDS}})


def join_effective_dated(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Bank payments with every processing price valid at creation (open periods last until the clock)."""
    now = run_clock(now)
    src = read_payment_sources(spark, source_dir)
    rows = (src.transactions_dimension.where(of_types(typed("SEND_BANK_PAYMENT")))
            .select("id", "txntype", "transaction_createdat_local"))
    out = lookup_valid_at(rows, src.txn_proc_cost_table, [("txntype", "transactiontype")],
                          {"price_id": "id", "entity": "entity", "protocol": "protocol", "price": "price"},
                          at="transaction_createdat_local", start="createdat", end="endedat",
                          open_end=utc_wall(now))
    return out.select("id", "transaction_createdat_local", "price_id", "entity", "protocol", "price")


def join_current_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions with each current version of their wallet."""
    src = read_payment_sources(spark, source_dir)
    return lookup_current(src.transactions_dimension.select("id", "walletdetailsid"), src.wallets_dimension,
                          [("walletdetailsid", "walletid")],
                          {"wallet_key": "id", "walletnumber": "walletnumber", "profileid": "profileid",
                           "partnerid": "partnerid"})


def join_employee_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions with their current wallet and the current employee of that wallet's number at creation."""
    src = read_payment_sources(spark, source_dir)
    rows = src.transactions_dimension.select("id", "walletdetailsid", "transaction_createdat_local")
    return with_employee(with_wallet(rows, src, take_profile=False), src).select("id", "wallet_key", "employee_key")


def join_json_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions with the current client named by their JSON client details."""
    src = read_payment_sources(spark, source_dir)
    rows = src.transactions_dimension.select("id", "clientdetails")
    return with_client(rows, src).select("id", client_ref().alias("client_ref"), "client_key")


def join_date_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date keys of the modified, created and commit times."""
    src = read_payment_sources(spark, source_dir)
    rows = src.transactions_dimension.select("id", *DATE_ROLES.values())
    return date_keys(rows, src.date_dimension, DATE_ROLES).select("id", *DATE_ROLES.keys())


def join_time_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minute-of-day time keys of the modified, created and commit times."""
    src = read_payment_sources(spark, source_dir)
    rows = src.transactions_dimension.select("id", *TIME_ROLES.values())
    return time_keys(rows, src.time_dimension, TIME_ROLES).select("id", *TIME_ROLES.keys())


def join_profile_snowflake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions with their current wallet's current profile."""
    src = read_payment_sources(spark, source_dir)
    rows = src.transactions_dimension.select("id", "walletdetailsid")
    return with_wallet(rows, src).select("id", "wallet_key", "profile_key")


LINE_COLUMNS = [
    ("id", "string"), ("originaltransactionid", "string"), ("bankpaymentid", "string"),
    ("corepayfees", "string"), ("axisfees_aibyte_transform", "string"), ("beneficiaryname", "string"),
    ("lineamount", "double"), ("createdat", "timestamp_ntz"),
]


def union_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct union of the bank payment lines with themselves: one row per distinct line row."""
    lines = read_source(spark, "bankpaymenttransactions", source_dir, columns=LINE_COLUMNS)
    return distinct_union(lines, lines)


def project_padded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions padded to the cost ledger layout: zero measures, NULL text."""
    return with_measures(_td(spark, source_dir), TXN_COLUMNS, COST_LAYOUT, {})


# High-water mark of the first of two loads: that run's clock (2024-07-01 UTC) plus three hours.
FIRST_LOAD_WATERMARK = datetime(2024, 7, 1, 3, 0, 0)


def load_high_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction rows stamped strictly after a fact's high-water mark."""
    return newer_than(_td(spark, source_dir), FIRST_LOAD_WATERMARK)


def agg_max_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greatest load time of the transactions, 1900-01-01 when there is none."""
    return high_watermark(_td(spark, source_dir), "loaddate")

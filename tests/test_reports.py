"""Ledger joins and profit reports on hand-worked rows (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from farthing.jobs import activity, fact, functions, pricing
from tests.builders import folder, txn

NOW = datetime(2025, 2, 1, tzinfo=timezone.utc)
FEBRUARY = datetime(2024, 2, 3, 9, 30)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return folder(
        spark, f"{tmp_path_factory.mktemp('reports')}/tables",
        transactions_dimension=[
            txn("a", "TOP_UP", service_fees=3.0, txn_amount=20.0, walletdetailsid="W1"),
            txn("b", "BILL_PAYMENT", transactiondomain="TransactionDomains_OFF_US", service_fees=1.0, walletdetailsid="W1",
                transaction_createdat_local=FEBRUARY),
            txn("c", "RECEIVE_P2P", interchangeaction="debit", interchange_amount=1.5, walletdetailsid="W2"),
            txn("d", "NOT_PRICED", txndetailsid="D-a", loaddate=None),
            txn("e", "TOP_UP", service_fees=2.0), txn("e", "TOP_UP", service_fees=2.5, transaction_commitat_local=None),
        ],
        meeza_cost=[("M", "TransactionTypes_RECEIVE_P2P", "TransactionDomains_ON_US", 2.0, 1.14)],
        wallets_dimension=[("w1", "W1", "1", "P", "N", True), ("w2", "W2", "2", "P", "N", True)])


def rows(df, *columns):
    plain = lambda v: float(v) if isinstance(v, Decimal) else v
    return sorted((tuple(plain(r[c]) for c in (columns or df.columns)) for r in df.collect()), key=str)


def test_ledgers_join_by_detail_id(spark, tables):
    assert rows(pricing.join_ledgers(spark, tables, now=NOW)) == sorted([
        ("a", "D-a", 0, 0, 3, 3), ("b", "D-b", 0.5, 0.5, 1, 1), ("c", "D-c", 3.5, 3.78, None, None), ("d", "D-a", 0, 0, 3, 3),
        *[("e", "D-e", 0, 0, fees, fees) for fees in (2, 2.5) for _ in range(4)]], key=str)  # two rows, two costs each


def test_profit_is_summed_over_joined_rows(spark, tables):
    found = rows(pricing.agg_profit(spark, tables, now=NOW), "txn_key", "amount", "total_cost_before_vat", "total_revenue_before_vat", "profit")
    assert found == [("a", 20, 0, 3, 3), ("b", None, 0.5, 1, 0.5), ("c", None, 3.5, None, -3.5), ("d", None, 0, 3, 3),
                     ("e", None, 0, 2, 8), ("e", None, 0, 2.5, 10)]


def test_bill_and_topup_profit(spark, tables):
    assert rows(pricing.bill_topup_daily_profit(spark, tables, now=NOW)) == [
        ("a", 20240110, 20, 0, 3, 3), ("b", 20240203, None, 0.5, 1, 0.5), ("e", 20240110, None, 0, 2, 8), ("e", 20240110, None, 0, 2.5, 10)]


def test_rule_summary(spark, tables):
    assert rows(pricing.ledger_rule_summary(spark, tables, now=NOW)) == [
        ("cost", "cost_bill_topup", 4, 3, 0.5, 0.5), ("cost", "cost_network_interchange", 1, 1, 3.5, 3.78),
        ("revenue", "revenue_bill_topup", 4, 3, 8.5, 8.5)]


def test_profit_reports(spark, tables):
    totals = ["fact_rows", "transactions", "total_cost_before_vat", "total_revenue_before_vat", "total_profit"]
    assert rows(fact.profit_by_created_day(spark, tables, now=NOW), "date_txn_created_key", *totals) == [
        (20240110, 7, 4, 3.5, 15, 20.5), (20240203, 1, 1, 0.5, 1, 0.5)]
    assert rows(fact.profit_by_wallet(spark, tables, now=NOW), "wallet_key", *totals) == [
        ("w1", 2, 2, 0.5, 4, 3.5), ("w2", 1, 1, 3.5, 0, -3.5), (None, 5, 2, 0, 12, 21)]
    assert rows(fact.profit_by_type_and_day(spark, tables, now=NOW), "txntype", "date_txn_created_key", "fact_rows", "total_profit") == [
        ("TransactionTypes_BILL_PAYMENT", 20240203, 1, 0.5), ("TransactionTypes_RECEIVE_P2P", 20240110, 1, -3.5),
        ("TransactionTypes_TOP_UP", 20240110, 5, 21)]
    assert rows(fact.fanout_txn_keys(spark, tables, now=NOW)) == [("e", 4)]
    missing = {r["column_name"]: (r["null_rows"], r["row_count"]) for r in fact.unresolved_keys_report(spark, tables, now=NOW).collect()}
    assert (missing["wallet_key"], missing["client_key"], missing["date_txn_commit_key"], missing["time_txn_created_key"]) == ((5, 8), (8, 8), (2, 8), (0, 8))


def test_cohorts(spark, tables):
    january, february = datetime(2024, 1, 1).date(), datetime(2024, 2, 1).date()
    assert rows(fact.wallet_cohort_profit(spark, tables, now=NOW)) == [(january, january, 0, 2, 2, 2, -0.5), (january, february, 1, 2, 1, 1, 0.5)]


def test_rollup_has_all_levels(spark, tables):
    found = activity.profit_rollup(spark, tables, now=NOW)
    whole = found.where("not by_type and not by_domain and not by_month")
    assert rows(whole, "txntype", "fact_rows", "transactions", "total_profit") == [(None, 8, 5, 21)]
    assert rows(found.where("by_type and not by_domain and not by_month"), "txntype", "fact_rows", "total_revenue_before_vat") == [
        ("TransactionTypes_BILL_PAYMENT", 1, 1), ("TransactionTypes_NOT_PRICED", 1, 3), ("TransactionTypes_RECEIVE_P2P", 1, 0), ("TransactionTypes_TOP_UP", 5, 12)]
    levels = found.groupBy("by_type", "by_domain", "by_month").sum("fact_rows").collect()
    assert len(levels) == 8 and {r[3] for r in levels} == {8}


def test_load_times_as_instants(spark, tables):
    found = functions.fn_cast_timestamp(spark, tables).selectExpr("id", "unix_seconds(loaddate_instant) s", "cast(floor_ts as string) f").distinct()
    seconds = int(datetime(2024, 1, 11, tzinfo=timezone.utc).timestamp())
    assert rows(found) == [("a", seconds, "1900-01-01 00:00:00"), ("b", seconds, "1900-01-01 00:00:00"), ("c", seconds, "1900-01-01 00:00:00"),
                           ("d", None, "1900-01-01 00:00:00"), ("e", seconds, "1900-01-01 00:00:00")]

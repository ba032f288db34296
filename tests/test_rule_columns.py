"""Every output column of the thirteen pricing rules on hand-worked rows (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from farthing.jobs import pricing
from tests.builders import CREATED, folder, txn

NOW = datetime(2025, 2, 1, tzinfo=timezone.utc)
ON, OFF = "TransactionDomains_ON_US", "TransactionDomains_OFF_US"
COST = ["meeza_processing_fees", "corepay_fees", "total_fees_cost_before_vat", "total_fees_cost_after_vat", "employee_discount",
        "transaction_discount", "discount", "entity", "protocol", "price", "total_cost_before_vat", "total_cost_after_vat"]
REVENUE = ["employee_vat", "transaction_vat", "bank_vat", "total_vat", "employee_fees", "transaction_fees", "bank_fees",
           "total_revenue_before_vat", "total_revenue_after_vat"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    atm = dict(interchangeaction="Credit", interchange_amount=1.5)
    return folder(
        spark, f"{tmp_path_factory.mktemp('rules')}/tables",
        transactions_dimension=[
            txn("net1", "RECEIVE_P2P", interchangeaction="DEBIT", interchange_amount=1.5), txn("net2", "ATM_CASH_IN", interchange_amount=9.0),
            txn("net3", "RECEIVE_DEPOSIT", interchangeaction="debit"), txn("net4", "RECEIVE_EXPAYNET"),
            txn("bill1", "BILL_PAYMENT", transactiondomain=OFF, service_fees=3.0), txn("bill2", "TOP_UP", service_fees=3.0),
            txn("bill3", "TOP_UP", transactiondomain=OFF),
            txn("bank1", "SEND_BANK_PAYMENT"), txn("bank2", "SEND_BANK_PAYMENT", transaction_createdat_local=datetime(2023, 1, 1)),
            txn("bank3", "SEND_BANK_PAYMENT", isreversedflag=True),
            txn("sme1", "SEND_SME_DEPOSIT"), txn("sme2", "SEND_SME_DEPOSIT", transactiondomain=OFF),
            txn("pay1", "SEND_SME_PAYROLL_DEPOSIT"), txn("pay2", "SEND_SME_PAYROLL_DEPOSIT"),
            txn("sub1", "SEND_SME_SUBSCRIPTION_PAYMENT", txn_amount=50.0), txn("sub2", "SEND_SME_SUBSCRIPTION_PAYMENT"),
            txn("sub3", "SEND_SME_SUBSCRIPTION_PAYMENT", txn_amount=50.0, isreversedflag=None),
            txn("p2p1", "SEND_P2P", transactiondomain=OFF, **atm), txn("p2p2", "SEND_P2P", **atm),
            txn("p2p3", "SEND_P2P", transactiondomain=OFF, interchangeaction="credit"),
            txn("atm1", "ATM_CASH_OUT", hasservicefees=True, service_fees=4.0, **atm), txn("atm2", "ATM_CASH_IN_REVERSAL", hasservicefees=True, **atm),
            txn("atm3", "ATM_CASH_OUT_REVERSAL", service_fees=4.0, **atm), txn("atm4", "ATM_CASH_OUT"),
            txn("card1", "CREATE_VCN_FEES", txn_amount=10.0), txn("card2", "CREATE_VCN_FEES"),
            txn("adv1", "SEND_REDEEM_SME_INADVANCE_DEPOSIT", hasservicefees=True, service_fees=7.0),
            txn("adv2", "SEND_REDEEM_SME_INADVANCE_DEPOSIT", service_fees=7.0),
            txn("failed", "TOP_UP", service_fees=3.0, transactionstatus="TransactionStatus_FAILED"),
        ],
        meeza_cost=[("1", "TransactionTypes_RECEIVE_P2P", ON, 2.005, 1.14), ("2", "TransactionTypes_ATM_CASH_IN", ON, 1.0, None),
                    ("3", "TransactionTypes_RECEIVE_DEPOSIT", ON, 1.0, 1.14), ("4", "TransactionTypes_SEND_SME_DEPOSIT", ON, 2.0, 1.14)],
        txn_proc_cost_table=[("T", "TransactionTypes_SEND_BANK_PAYMENT", "Some Bank", "ACH", 4.5, datetime(2024, 1, 1), CREATED)],
        bankpaymenttransactions=[("1", "D-bank1", "B1", " 1.25", "0.75"), ("2", "D-bank2", "B2", None, None), ("3", "D-bank3", "B1", "1", "1")],
        bankpayments=[("B1", "0.5", "1.14", "10"), ("B2", None, None, "10")],
        disbursementtransactions=[("1", "R-sme1", "0.25", "0.5", "1.14", "1.1", "3", "2"), ("2", "R-sme2", "0.25", None, None, "1.1", None, "2"),
                                  ("3", "R-pay1", None, None, "1.14", None, "3", None)])


def both(value):
    """Revenue columns of the rules that set the two totals only."""
    return [0, 0, 0, 0, 0, 0, 0, value, value]


NONE = [None, None]
EXPECTED = {
    "cost_network_interchange": {
        "net1": [2.005, 0, 2.01, 2.29, 0, 0, 0, *NONE, 0, 3.51, 3.79],
        "net2": [1.0, 0, 1.0, None, 0, 0, 0, *NONE, 0, 1.0, 1.0],
        "net3": [1.0, 0, 1.0, 1.14, 0, 0, 0, *NONE, 0, None, None]},
    "cost_bill_topup": {
        "bill1": [0, 0, 0, 0, 0, 0, 0, *NONE, 0, 1.5, 1.5], "bill2": [0, 0, 0, 0, 0, 0, 0, *NONE, 0, 0, 0],
        "bill3": [0, 0, 0, 0, 0, 0, 0, *NONE, 0, None, None]},
    "cost_bank_payment": {
        "bank1": [0, 1.25, 1.25, 1.25, 0, 0, 0.5, "Some Bank", "ACH", 4.5, 1.75, 1.75],
        "bank2": [0, 0, 0, 0, 0, 0, 0, None, None, None, 0, 0],
        "bank3": [0, 1, 1, 1, 0, 0, 0.5, "Some Bank", "ACH", 4.5, 1.5, 1.5]},
    "cost_sme_deposit": {
        "sme1": [2.0, 0, 2.0, 2.28, 0.25, 0.5, 0.75, *NONE, None, 2.75, 3.03],
        "sme2": [None, 0, None, None, 0.25, 0, 0, *NONE, None, None, None]},
    "revenue_bank_payment": {
        "bank1": [0, 0, 1.14, 1.14, 0, 0, 0.75, 10, 11.4], "bank2": [0, 0, 0, 0, 0, 0, 0, 10, 10]},
    "revenue_sme_deposit": {
        "sme1": [1.14, 1.1, 0, 2.24, 3, 2, 0, 5, 11.2], "sme2": [0, 1.1, 0, 1.1, 0, 2, 0, 2, 4.2]},
    "revenue_sme_payroll": {
        "pay1": [1.14, 0, 0, 1.14, 3, None, 0, 3, 6.42], "pay2": [0, 0, 0, 0, None, None, 0, 0, 0]},
    "revenue_subscription": {"sub1": both(50), "sub2": both(0)},
    "revenue_p2p_interchange": {"p2p1": both(1.5), "p2p2": both(0), "p2p3": both(None)},
    "revenue_atm": {"atm1": both(5.5), "atm2": both(None), "atm3": both(4), "atm4": both(0), "net2": both(0)},
    "revenue_bill_topup": {"bill1": both(3), "bill2": both(3), "bill3": both(None)},
    "revenue_card_fees": {"card1": both(10), "card2": both(None)},
    "revenue_advance_redeem": {"adv1": both(7), "adv2": both(0)},
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_all_columns_of_a_rule(spark, tables, name):
    columns = COST if name.startswith("cost") else REVENUE
    rows = getattr(pricing, name)(spark, tables, now=NOW).collect()
    assert sorted(r["id"] for r in rows) == sorted(EXPECTED[name])
    for r in rows:
        got = [r[c] if r[c] is None or isinstance(r[c], str) else pytest.approx(float(r[c])) for c in columns]
        assert dict(zip(columns, EXPECTED[name][r["id"]])) == dict(zip(columns, got)), r["id"]


def test_ledgers_hold_the_rows_of_all_their_rules(spark, tables):
    for side, columns in (("cost", COST), ("revenue", REVENUE)):
        rows = getattr(pricing, f"{side}_ledger")(spark, tables, now=NOW).collect()
        want = {(name, i): values for name, by_id in EXPECTED.items() if name.startswith(side) for i, values in by_id.items()}
        assert sorted(r["id"] for r in rows) == sorted(i for _, i in want)
        for r in rows:
            values = next(v for (_, i), v in want.items() if i == r["id"])
            assert [r[c] if r[c] is None or isinstance(r[c], str) else pytest.approx(float(r[c])) for c in columns] == values

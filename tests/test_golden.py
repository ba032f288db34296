"""Hand-worked cases: one transaction per case, priced through the whole fact build.

Each case pins one pricing rule or one behaviour that is easy to get wrong
(rounding, NULL operands, fan-out, reversed rows, shared detail ids).
Tariffs are 2.00 with a 1.14 VAT multiplier; amounts are shown before / after VAT.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from farthing.plans.fact import FACT_CONTRACT, build_fact
from tests.builders import sources, txn

NOW = datetime(2025, 2, 1, tzinfo=timezone.utc)


def bank(id_: str, created: datetime, **values) -> dict:
    return txn(id_, "SEND_BANK_PAYMENT", transaction_createdat_local=created, **values)


@pytest.fixture(scope="module")
def fact_rows(spark):
    td = [
        txn("g1", "RECEIVE_P2P", interchangeaction="DEBIT", interchange_amount=1.50),
        txn("g2", "RECEIVE_P2P", interchangeaction="credit", interchange_amount=1.50),
        txn("g3", "RECEIVE_P2P", transactiondomain="TransactionDomains_OTHER", interchangeaction="DEBIT",
            interchange_amount=1.50),
        txn("g4", "RECEIVE_P2P", interchangeaction="DEBIT", interchange_amount=None),
        txn("g5", "BILL_PAYMENT", transactiondomain="TransactionDomains_OFF_US", service_fees=0.05),
        txn("g6", "TOP_UP", service_fees=3.0),
        bank("g7", datetime(2024, 1, 3, 10)),
        bank("g8", datetime(2024, 1, 3, 10), isreversedflag=True),
        bank("g8n", datetime(2024, 1, 3, 10), isreversedflag=None),
        bank("g9", datetime(2024, 1, 12, 10)),
        bank("g10", datetime(2024, 1, 22, 10)),
        txn("g11", "SEND_SME_DEPOSIT"),
        txn("g12", "SEND_SME_DEPOSIT", transactiondomain="TransactionDomains_OTHER"),
        txn("g13", "SEND_SME_PAYROLL_DEPOSIT"),
        txn("g14", "SEND_SME_SUBSCRIPTION_PAYMENT", txn_amount=100.0),
        txn("g15", "SEND_P2P", interchangeaction="Credit", transactiondomain="TransactionDomains_OFF_US",
            interchange_amount=0.75),
        txn("g16", "ATM_CASH_OUT", interchangeaction="credit", hasservicefees=True, interchange_amount=1.50,
            service_fees=4.0),
        txn("g17", "ATM_CASH_OUT_REVERSAL", interchangeaction="credit", hasservicefees=True,
            interchange_amount=1.50, service_fees=4.0),
        txn("g18", "CREATE_VCN_FEES", txn_amount=10.0, isreversedflag=True),
        txn("g19", "SEND_REDEEM_SME_INADVANCE_DEPOSIT", hasservicefees=True, service_fees=7.0),
        txn("g20", "SEND_SME_SUBSCRIPTION_PAYMENT", txn_amount=100.0, transactionstatus="TransactionStatus_FAILED"),
        txn("g21", "SEND_SME_SUBSCRIPTION_PAYMENT", txn_amount=100.0, transactionstatus="TransactionStatus_FAILED",
            txndetailsid="D-g14"),
        txn("g22", "send_p2p ", interchangeaction="credit", transactiondomain="TransactionDomains_OFF_US",
            interchange_amount=5.0),
        txn("g23", "TOP_UP", service_fees=2.0),
        txn("g23", "TOP_UP", service_fees=2.0),
    ]
    tariffs = [
        ("MC1", "TransactionTypes_RECEIVE_P2P", "TransactionDomains_ON_US", 2.0, 1.14),
        ("MC2", "TransactionTypes_ATM_CASH_OUT", "TransactionDomains_ON_US", 2.0, 1.14),
        ("MC3", "TransactionTypes_SEND_SME_DEPOSIT", "TransactionDomains_ON_US", 2.0, 1.14),
        ("MC4", "TransactionTypes_RECEIVE_P2P", None, 9.0, 1.14),
    ]
    t = "TransactionTypes_SEND_BANK_PAYMENT"
    prices = [
        ("TP1", t, "Entity A", "ACH", 9.0, datetime(2024, 1, 1), datetime(2024, 1, 5)),
        ("TP2", t, "Entity A", "ACH", 9.0, datetime(2024, 1, 10), datetime(2024, 1, 15)),
        ("TP3", t, "Entity B", "RTGS", 5.0, datetime(2024, 1, 10), datetime(2024, 1, 15)),
        ("TP4", t, "Entity A", "ACH", 9.0, datetime(2024, 1, 20), datetime(2024, 1, 25)),
        ("TP5", t, "Entity A", "ACH", 9.0, datetime(2024, 1, 20), datetime(2024, 1, 25)),
    ]
    lines = [(f"L-{g}", f"D-{g}", f"B-{g}", "1", "0.5") for g in ("g7", "g8", "g8n", "g9", "g10")]
    headers = [(f"B-{g}", "0.5", " 1.14", "10") for g in ("g7", "g8", "g8n", "g9", "g10")]
    disb = [
        ("DT11", "R-g11", "0.5", None, "1.14", "1.14", "3", "2"),
        ("DT12", "R-g12", "0.5", None, "1.14", "1.14", "3", "2"),
        ("DT13", "R-g13", None, None, None, None, "3", None),
    ]
    src = sources(spark, transactions_dimension=td, meeza_cost=tariffs, txn_proc_cost_table=prices,
                  bankpaymenttransactions=lines, bankpayments=headers, disbursementtransactions=disb)
    rows = build_fact(src, NOW).collect()
    out: dict[str, list] = {}
    for r in rows:
        out.setdefault(r["txn_key"], []).append(r)
    return out


def money(*values: float) -> tuple:
    return tuple(Decimal(f"{v:.2f}") for v in values)


CASES = {
    # id: (cost before, cost after, revenue before, revenue after, profit)
    "g1": (3.50, 3.78, 0, 0, -3.50),
    "g2": (2.00, 2.00, 0, 0, -2.00),
    "g3": (0, 0, 0, 0, 0),
    "g4": (0, 0, 0, 0, 0),
    "g5": (0.03, 0.03, 0.05, 0.05, 0.03),
    "g6": (0, 0, 3.00, 3.00, 3.00),
    "g7": (1.50, 1.50, 10.00, 11.40, 8.50),
    "g8": (1.50, 1.50, 0, 0, -1.50),
    "g8n": (1.50, 1.50, 0, 0, -1.50),
    "g9": (1.50, 1.50, 10.00, 11.40, 17.00),
    "g10": (1.50, 1.50, 10.00, 11.40, 8.50),
    "g11": (2.50, 2.78, 5.00, 11.40, 2.50),
    "g12": (0, 0, 5.00, 11.40, 5.00),
    "g13": (0, 0, 3.00, 6.00, 3.00),
    "g14": (0, 0, 100.00, 100.00, 100.00),
    "g15": (0, 0, 0.75, 0.75, 0.75),
    "g16": (2.00, 2.00, 5.50, 5.50, 3.50),
    "g17": (0, 0, 5.50, 5.50, 5.50),
    "g18": (0, 0, 10.00, 10.00, 10.00),
    "g19": (0, 0, 7.00, 7.00, 7.00),
    "g20": (0, 0, 0, 0, 0),
    "g21": (0, 0, 100.00, 100.00, 100.00),
    "g22": (0, 0, 0, 0, 0),
    "g23": (0, 0, 2.00, 2.00, 4.00),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_case(fact_rows, case):
    rows = fact_rows[case]
    assert len(rows) == 1, f"{case}: {len(rows)} fact rows"
    r = rows[0]
    got = (r["total_cost_before_vat"], r["total_cost_after_vat"], r["total_revenue_before_vat"],
           r["total_revenue_after_vat"], r["total_profit"])
    assert got == money(*CASES[case])


def test_every_transaction_gets_a_row(fact_rows):
    assert set(fact_rows) == set(CASES)


def test_fact_columns_follow_the_contract(spark):
    src = sources(spark, transactions_dimension=[txn("x", "TOP_UP")])
    assert build_fact(src, NOW).schema.fieldNames() == FACT_CONTRACT.fieldNames()
    assert [f.dataType for f in build_fact(src, NOW).schema.fields] == [f.dataType for f in FACT_CONTRACT.fields]


def test_load_stamp_and_ids(fact_rows):
    rows = [r for rs in fact_rows.values() for r in rs]
    assert {r["loaddate"] for r in rows} == {datetime(2025, 2, 1, 3, 0, 0)}
    ids = [r["id"] for r in rows]
    assert None not in ids and len(set(ids)) == len(ids)

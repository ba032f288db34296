"""The lookup jobs on hand-worked rows (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from farthing.jobs import operators
from tests.builders import CREATED, folder, txn

OFF_US = "TransactionDomains_OFF_US"
BANK, P2P, DEPOSIT = "TransactionTypes_SEND_BANK_PAYMENT", "TransactionTypes_RECEIVE_P2P", "TransactionTypes_SEND_SME_DEPOSIT"
LATE = datetime(2024, 1, 10, 23, 59, 59)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return folder(
        spark, f"{tmp_path_factory.mktemp('lookups')}/tables",
        transactions_dimension=[
            txn("p2p", "RECEIVE_P2P", walletdetailsid="W1", clientdetails='{"clientId": 7}'),
            txn("off", "RECEIVE_P2P", transactiondomain=OFF_US, walletdetailsid="W2", clientdetails='{"clientId": "8"}'),
            txn("nodomain", "RECEIVE_P2P", transactiondomain=None, walletdetailsid="W3"),
            txn("bank", "SEND_BANK_PAYMENT", walletdetailsid=None, transaction_commitat_local=None),
            txn("bank2", "SEND_BANK_PAYMENT", transaction_createdat_local=LATE, transaction_modifiedat_local=datetime(2025, 6, 1)),
            txn("sme", "SEND_SME_DEPOSIT", walletdetailsid="W1", transaction_createdat_local=LATE),
        ],
        meeza_cost=[("M1", P2P, "TransactionDomains_ON_US", 2.0, 1.14), ("M2", P2P, "TransactionDomains_ON_US", 3.0, None),
                    ("M3", P2P, None, 9.0, 1.0), ("M4", DEPOSIT, OFF_US, 4.0, 1.0)],
        bankpaymenttransactions=[("L1", "D-bank", "B1", "1", " 0.5"), ("L2", "D-bank", "gone", "2", None), ("L3", "D-p2p", "B1", "3", "3")],
        bankpayments=[("B1", "0.1", "1.14", "10"), ("B2", "0.2", "1.14", "20")],
        disbursementtransactions=[("S1", "R-sme", "1", "2", "3", "4", "5", "6"), ("S2", "R-sme", *[None] * 6), ("S3", "R-p2p", *["9"] * 6)],
        txn_proc_cost_table=[("T1", BANK, "A", "ACH", 1.0, datetime(2024, 1, 1), CREATED), ("T2", BANK, "B", "RTGS", 2.0, CREATED, None),
                             ("T3", BANK, "C", "ACH", 3.0, datetime(2024, 1, 11), None), ("T4", P2P, "D", "ACH", 4.0, datetime(2023, 1, 1), None)],
        wallets_dimension=[("w1", "W1", "0100", "P1", "N1", True), ("w1old", "W1", "0100", "P1", "N1", False),
                           ("w2a", "W2", "0200", "P2", "N1", True), ("w2b", "W2", "0201", None, "N1", True), ("w3", "W3", "0300", "P1", "N1", None)],
        profiles_dimension=[("p1", "P1", "N1", True), ("p1b", "P1", "N1", True), ("p1old", "P1", "N1", False), ("p2", "P2", "N2", True)],
        employees_dimension=[("e1", "0100", datetime(2024, 1, 1), CREATED, True), ("e2", "0100", CREATED, datetime(2024, 2, 1), True),
                             ("e3", "0200", datetime(2024, 1, 1), None, True), ("e4", "0201", datetime(2024, 1, 1), LATE, False)],
        clients_dimension=[("c7", "7", True), ("c7old", "7", False), ("c8", "8", False)])


EXPECTED = {
    "join_tariff_inner": {("p2p", "M1", 2.0, 1.14), ("p2p", "M2", 3.0, None)},
    "join_tariff_left": {("p2p", "M1", 2.0, 1.14), ("p2p", "M2", 3.0, None), *[(i, None, None, None) for i in ("off", "nodomain", "bank", "bank2", "sme")]},
    "join_bank_chain": {("bank", "L1", "B1", "1", " 0.5", "0.1", "1.14", "10"), ("bank", "L2", "gone", "2", None, None, None, None), ("bank2", *[None] * 7)},
    "join_disbursement": {("sme", "S1", "1", "2", "3", "4", "5", "6"), ("sme", "S2", *[None] * 6)},
    "join_effective_dated": {("bank", CREATED, "T1", "A", "ACH", 1.0), ("bank", CREATED, "T2", "B", "RTGS", 2.0), ("bank2", LATE, "T2", "B", "RTGS", 2.0)},
    "join_current_version": {("p2p", "w1", "0100", "P1", "N1"), ("sme", "w1", "0100", "P1", "N1"), ("off", "w2a", "0200", "P2", "N1"),
                             ("off", "w2b", "0201", None, "N1"), *[(i, *[None] * 4) for i in ("nodomain", "bank", "bank2")]},
    "join_employee_interval": {("p2p", "w1", "e1"), ("p2p", "w1", "e2"), ("sme", "w1", "e2"), ("off", "w2a", None), ("off", "w2b", None),
                               ("nodomain", None, None), ("bank", None, None), ("bank2", None, None)},
    "join_json_key": {("p2p", "7", "c7"), ("off", "8", None), *[(i, None, None) for i in ("nodomain", "bank", "bank2", "sme")]},
    "join_date_roles": {*[(i, 20240110, 20240110, 20240110) for i in ("p2p", "off", "nodomain", "sme")],
                        ("bank", 20240110, 20240110, None), ("bank2", None, 20240110, 20240110)},
    "join_time_roles": {*[(i, 131400, 131400, 131400) for i in ("p2p", "off", "nodomain")], ("bank", 131400, 131400, None),
                        ("bank2", 0, 235900, 131400), ("sme", 131400, 235900, 131400)},
    "join_profile_snowflake": {("p2p", "w1", "p1"), ("p2p", "w1", "p1b"), ("sme", "w1", "p1"), ("sme", "w1", "p1b"), ("off", "w2a", None),
                               ("off", "w2b", None), *[(i, None, None) for i in ("nodomain", "bank", "bank2")]},
}
SHOWN = {  # the columns of which the expected rows are made, where they are not all
    "join_tariff_inner": ["id", "tariff_id", "amount", "vat"], "join_tariff_left": ["id", "tariff_id", "amount", "vat"],
    "join_bank_chain": ["id", "line_id", "bankpaymentid", "corepayfees", "axisfees_aibyte_transform", "discount", "vat", "fees_aibyte_transform"],
    "join_disbursement": ["id", "disbursement_id", *operators.DISBURSEMENT_FIELDS],
    "join_current_version": ["id", "wallet_key", "walletnumber", "profileid", "partnerid"],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_lookup(spark, tables, name):
    clock = {"now": datetime(2025, 2, 1, tzinfo=timezone.utc)} if name == "join_effective_dated" else {}
    found = getattr(operators, name)(spark, tables, **clock)
    rows = [tuple(r) for r in found.select(SHOWN.get(name, found.columns)).collect()]
    assert len(rows) == len(EXPECTED[name]) and set(rows) == EXPECTED[name]


def test_open_prices_last_until_the_clock(spark, tables):
    early = operators.join_effective_dated(spark, tables, now=datetime(2024, 1, 10, 20, tzinfo=timezone.utc)).where("id = 'bank2'").collect()
    assert [r["price_id"] for r in early] == [None]
    assert operators.join_effective_dated(spark, tables).where("id = 'bank2'").count() == 1  # the present time is later

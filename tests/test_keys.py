"""Dimension key resolution on hand-built dimensions (all values made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from farthing.functions.text import packed_text, unpacked_text
from farthing.plans.fact import build_fact
from tests.builders import CREATED, sources, txn

NOW = datetime(2025, 2, 1, tzinfo=timezone.utc)
START = datetime(2024, 1, 5)
END = datetime(2024, 1, 20)


@pytest.fixture(scope="module")
def rows(spark):
    td = [
        txn("k_start", "TOP_UP", walletdetailsid="W1", transaction_createdat_local=START),
        txn("k_end", "TOP_UP", walletdetailsid="W1", transaction_createdat_local=END),
        txn("k_after", "TOP_UP", walletdetailsid="W1", transaction_createdat_local=datetime(2024, 1, 20, 0, 0, 1)),
        txn("k_open_end", "TOP_UP", walletdetailsid="W4"),
        txn("k_time", "TOP_UP", transaction_commitat_local=None),
        txn("k_num", "TOP_UP", clientdetails='{"clientId": 7, "channel": "web"}'),
        txn("k_text", "TOP_UP", clientdetails='{"channel": "api", "clientId": "7"}'),
        txn("k_case", "TOP_UP", clientdetails='{"clientid": 7}'),
        txn("k_broken", "TOP_UP", clientdetails='{"clientId": 7, "chan'),
        txn("k_nested", "TOP_UP", clientdetails='{"a": {"clientId": 7}}'),
        txn("k_no_current", "TOP_UP", walletdetailsid="W3"),
        txn("k_two_current", "TOP_UP", walletdetailsid="W2"),
        txn("k_null_wallet", "TOP_UP", walletdetailsid=None),
        txn("k_late", "TOP_UP", transaction_modifiedat_local=datetime(2024, 3, 1, 8, 30)),
    ]
    wallets = [
        ("WK1", "W1", "0100", "P1", "N1", True),
        ("WK1old", "W1", "0100", "P1", "N1", False),
        ("WK2a", "W2", "0200", "P1", "N1", True),
        ("WK2b", "W2", "0201", "P1", "N1", True),
        ("WK3", "W3", "0300", "P1", "N1", False),
        ("WK4", "W4", "0400", "P9", "N9", True),
        ("WK5", "W5", "0500", "P1", "N1", None),
    ]
    employees = [
        ("E1", "0100", START, END, True),
        ("E1old", "0100", START, END, False),
        ("E4", "0400", START, None, True),
    ]
    clients = [("C7", "7", True), ("C7old", "7", False)]
    profiles = [("PK1", "P1", "N1", True), ("PK1old", "P1", "N1", False)]
    src = sources(spark, transactions_dimension=td, wallets_dimension=wallets, employees_dimension=employees,
                  clients_dimension=clients, profiles_dimension=profiles)
    out: dict[str, list] = {}
    for r in build_fact(src, NOW).collect():
        out.setdefault(r["txn_key"], []).append(r)
    return out


def one(rows, key):
    assert len(rows[key]) == 1, rows[key]
    return rows[key][0]


def test_employee_period_ends_are_included(rows):
    assert one(rows, "k_start")["employee_key"] == "E1"
    assert one(rows, "k_end")["employee_key"] == "E1"
    assert one(rows, "k_after")["employee_key"] is None


def test_open_employee_period_never_matches(rows):
    r = one(rows, "k_open_end")
    assert r["wallet_key"] == "WK4" and r["employee_key"] is None and r["is_employee"] is False


def test_minute_and_null_time_keys(rows):
    r = one(rows, "k_time")
    assert CREATED.second == 59
    assert r["time_txn_created_key"] == 131400 and r["date_txn_created_key"] == 20240110
    assert r["date_txn_commit_key"] is None and r["time_txn_commit_key"] is None


def test_date_missing_from_calendar_is_null(rows):
    assert one(rows, "k_late")["date_txn_modified_key"] is None


def test_client_member_as_number_or_text(rows):
    assert one(rows, "k_num")["client_key"] == "C7"
    assert one(rows, "k_text")["client_key"] == "C7"
    for key in ("k_case", "k_broken", "k_nested"):
        assert one(rows, key)["client_key"] is None


def test_no_current_wallet_gives_null_wallet_employee_and_profile(rows):
    for key in ("k_no_current", "k_null_wallet"):
        r = one(rows, key)
        assert (r["wallet_key"], r["employee_key"], r["profile_key"]) == (None, None, None)


def test_two_current_wallet_versions_give_two_rows(rows):
    got = rows["k_two_current"]
    assert sorted(r["wallet_key"] for r in got) == ["WK2a", "WK2b"]
    assert len({r["id"] for r in got}) == 2
    assert {r["profile_key"] for r in got} == {"PK1"}


def test_is_employee_needs_client_and_employee(rows):
    assert one(rows, "k_start")["is_employee"] is False


def test_hot_wallet_split_matches_plain_joins(spark):
    """Forcing the shuffled path (no whole-dimension broadcast) with and without the hot-wallet split."""
    from collections import Counter

    from farthing.plans.dimensions import resolve_keys
    from farthing.plans.fact import SPINE_COLUMNS

    td = [txn(f"h{i}", "TOP_UP", walletdetailsid="W1") for i in range(30)]
    td += [txn("c1", "TOP_UP", walletdetailsid="W2"), txn("c2", "TOP_UP", walletdetailsid=None),
           txn("c3", "TOP_UP", walletdetailsid="W9")]
    wallets = [("WK1", "W1", "0100", "P1", "N1", True), ("WK2", "W2", "0200", "P1", "N1", True)]
    employees = [("E1", "0100", START, END, True), ("E2", "0200", START, END, True)]
    src = sources(spark, transactions_dimension=td, wallets_dimension=wallets, employees_dimension=employees,
                  profiles_dimension=[("PK1", "P1", "N1", True)])
    spine = src.transactions_dimension.select(*SPINE_COLUMNS)
    split = resolve_keys(spine, src, hot_share=0.2, broadcast_bytes=0)
    plain = resolve_keys(spine, src, hot_share=None, broadcast_bytes=0)
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect()))
    assert "Union" in split._jdf.queryExecution().optimizedPlan().toString()


def test_small_clients_are_attached_without_a_shuffle(spark):
    from farthing.plans.dimensions import with_client

    src = sources(spark, transactions_dimension=[txn("t", "TOP_UP", clientdetails='{"clientId": 7}'), txn("none", "TOP_UP")],
                  clients_dimension=[("C7", "7", True), ("C7old", "7", False)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        small, large = (with_client(src.transactions_dimension, src, broadcast_bytes=limit) for limit in (1000, 1))
        for found, shuffled in ((small, False), (large, True)):
            assert ("hashpartitioning" in found._jdf.queryExecution().executedPlan().toString()) == shuffled
            assert {r["id"]: r["client_key"] for r in found.collect()} == {"t": "C7", "none": None}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_broadcasts_are_limited_by_bytes(spark):
    from farthing.operators.lookups import frame_bytes, proven_small

    few_long = spark.createDataFrame([("x" * 5000,), (None,)], "v string")
    assert 5000 < frame_bytes({"few": few_long})["few"] < 5100
    assert frame_bytes({"none": few_long.limit(0)}) == {"none": 0}
    assert proven_small(few_long, 4000) is None and proven_small(few_long, 6000) is not None


def test_rehired_employee_has_one_row_for_each_valid_period(spark):
    from farthing.plans.dimensions import with_wallet_and_employee
    from farthing.plans.fact import SPINE_COLUMNS

    src = sources(spark, transactions_dimension=[txn("t", "TOP_UP", walletdetailsid="W1")],
                  wallets_dimension=[("WK1", "W1", "0100", "P1", "N1", True)],
                  employees_dimension=[("E1", "0100", START, END, True), ("E2", "0100", START, END, True),
                                       ("E3", "0100", END, END, True)])
    found = with_wallet_and_employee(src.transactions_dimension.select(*SPINE_COLUMNS), src)
    assert sorted(r["employee_key"] for r in found.collect()) == ["E1", "E2"]


def test_packed_texts_are_short_and_come_back(spark):
    texts = ["f80f6c3d-7111-478d-8000-3f59fc80f78d", "F80F6C3D-7111-478d-8000-3f59fc80f78d", "TXN-1", "", "\x01", "\u0642", None]
    packed = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed_text("t").alias("p"))
    rows = packed.select("t", unpacked_text("p").alias("back"), F.length("p").alias("bytes")).collect()
    assert [r["back"] for r in rows] == texts
    assert rows[0]["bytes"] == 17

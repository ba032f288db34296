"""Sessions, prices over time, repeats, links, limits, alerts and histories on rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from farthing.operators.components import connected
from farthing.plans import activity
from farthing.plans.daily_profit import refresh_daily_profit
from farthing.plans.history import merge_history, published_history, versions
from farthing.plans.quarantine import load_with_quarantine
from farthing.plans.refresh import load_fact, published_fact
from farthing.sources import snapshots
from farthing.streaming.burst_alerts import read_alerts, start_burst_alerts
from tests.builders import frame, sources, txn

TICK = timedelta(microseconds=1)
NOON = datetime(2024, 5, 5, 12)
PRICE = "id string, transactiontype string, entity string, protocol string, price double, createdat timestamp_ntz, endedat timestamp_ntz"


def payments(spark, rows, **values):
    """Transactions from (id, wallet, time)."""
    return frame(spark, "transactions_dimension", [
        txn(i, "TOP_UP", walletdetailsid=w, transaction_createdat_local=t, **values) for i, w, t in rows])


def tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sessions_end_after_thirty_minutes_and_pass_midnight(spark):
    night, gap = datetime(2024, 5, 5, 23, 50), timedelta(minutes=30)
    rows = [("a", "W", night), ("b", "W", night + gap - TICK), ("a", "W", night + gap - TICK), ("c", "W", night + 2 * gap - TICK), ("d", None, night)]
    assert tuples(activity.wallet_sessions(payments(spark, rows))) == [("W", night, night + gap - TICK, 2), ("W", night + 2 * gap - TICK, night + 2 * gap - TICK, 1)]


def test_price_gaps_and_overlaps(spark):
    day = lambda n: datetime(2024, 1, n)
    kind = "TransactionTypes_TOP_UP"
    prices = spark.createDataFrame([
        ("1", kind, "", "", 1.0, datetime(2023, 1, 1), day(5)), ("2", kind, "", "", 1.0, day(5) + TICK, day(10)), ("3", kind, "", "", 1.0, day(8), day(10)),
        ("4", kind, "", "", 1.0, day(12), None), ("5", kind, "", "", 1.0, day(20), day(2)), ("6", "other", "", "", 1.0, datetime(2025, 1, 1), None)], PRICE)
    td = payments(spark, [("a", "W", day(10)), ("a", "W", day(9)), ("b", "W", day(10) + TICK), ("c", "W", day(12))])
    assert tuples(activity.price_period_gaps(td, prices, day(1), day(31))) == [
        (kind, day(10) + TICK, day(12) - TICK, 0, 1), (kind, day(8), day(10), 2, 1), ("other", day(1), day(31), 0, 0)]


def test_one_price_for_each_transaction(spark):
    day = lambda n: datetime(2024, 1, n)
    kind = "TransactionTypes_TOP_UP"
    prices = spark.createDataFrame([
        ("1", kind, "", "", 1.0, day(2), day(10)), ("2", kind, "", "", 2.0, day(4), day(6)), ("3", kind, "", "", None, day(4), day(6)), ("4", kind, "", "", 4.0, day(8), day(1))], PRICE)
    td = payments(spark, [("early", "W", day(1)), ("one", "W", day(3)), ("tie", "W", day(6)), ("after", "W", day(6) + TICK), ("after", "W", day(6) + TICK), ("ended", "W", day(20))])
    found = {r["txn_key"]: (r["price_id"], r["price"], r["is_valid"]) for r in activity.last_known_price(td, prices).collect()}
    assert found == {"early": (None, None, False), "one": ("1", 1.0, True), "tie": ("3", None, True), "after": ("1", 1.0, True), "ended": ("4", 4.0, False)}
    assert activity.last_known_price(td, prices).count() == 5


def test_repeats_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(f"t{i}", rng.choice("UVW"), NOON + timedelta(minutes=rng.randrange(60)) + rng.choice([0, 1]) * TICK) for i in range(120)]
    rows += [("t0", rows[0][1], rows[0][2]), ("x", "U", datetime(1969, 12, 31, 23, 55)), ("y", "U", datetime(1970, 1, 1, 0, 5))]
    want = {(a[0], b[0]) for a in rows for b in rows if a[0] != b[0] and a[1] == b[1]
            and (a[2], a[0]) < (b[2], b[0]) and b[2] - a[2] <= timedelta(minutes=10)}
    found = activity.repeat_payments(payments(spark, rows, txn_amount=5.0)).collect()
    assert {(r["first_txn_key"], r["second_txn_key"]) for r in found} == want and len(found) == len(want)
    assert activity.repeat_payments(payments(spark, rows)).count() == 0  # no amount


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    links = [(f"{a}", f"{b}") for a, b in [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]] + [(f"c{i}", f"c{i + 1}") for i in range(70)]
    group = {x: {x} for link in links for x in link}
    for a, b in links:
        merged = group[a] | group[b]
        for x in merged:
            group[x] = merged
    want = {(x, min(g)) for x, g in group.items() if len(g) > 1}
    assert set(tuples(connected(spark.createDataFrame(links, "a string, b string")))) == want
    assert connected(spark.createDataFrame([], "a string, b string")).count() == 0


def test_wallets_are_linked_by_numbers_and_details(spark):
    src = sources(spark, transactions_dimension=[txn("1", "TOP_UP", walletdetailsid="W3", txndetailsid="D"), txn("2", "TOP_UP", walletdetailsid="Unknown", txndetailsid="D"),
                                                 txn("3", "TOP_UP", walletdetailsid="W9"), txn("4", "TOP_UP", txndetailsid="D")],
                  wallets_dimension=[("a", "W2", "01", "P", "N", False), ("b", "W3", "01", "P", "N", True), ("c", "W9", None, "P", "N", True), ("d", "W8", None, "P", "N", True)])
    assert tuples(activity.linked_wallets(src.transactions_dimension, src.wallets_dimension)) == [("Unknown", "Unknown", 3), ("W2", "Unknown", 3), ("W3", "Unknown", 3)]


def test_active_wallets_of_thirty_days(spark):
    start = datetime(2024, 1, 1, 8)
    rows = [("a", "V", start), ("b", "W", start + timedelta(days=2)), ("b", "W", start + timedelta(days=2)), ("c", "V", start + timedelta(days=35)), ("d", None, start)]
    found = activity.active_wallets(activity.daily_wallet_sketches(payments(spark, rows))).orderBy("day").collect()
    assert [r["active_wallets"] for r in found] == [1, 1] + [2] * 28 + [1] * 2 + [0] * 3 + [1]
    assert found[0]["day"] == date(2024, 1, 1)
    assert activity.active_wallets(activity.daily_wallet_sketches(payments(spark, []))).count() == 0


def test_daily_limits(spark):
    wallets = spark.createDataFrame([("1", "W", "P1", "N", datetime(2024, 1, 1)), ("2", "W", "P2", "N", NOON)],
                                    "id string, walletid string, profileid string, partnerid string, valid_from timestamp_ntz")
    profiles = spark.createDataFrame([("P1", "N", 10.0, True), ("P1", "N", None, True), ("P1", "N", 1.0, False), ("P2", "N", 25.0, True)],
                                     "walletprofileid string, partnerid string, daily_limit double, currentflag boolean")
    rows = [("a", "W", NOON - 2 * TICK), ("b", "W", NOON - TICK), ("c", "W", NOON), ("d", "W", NOON + TICK), ("e", "W", NOON + timedelta(days=1)), ("f", "none", NOON)]
    found = activity.daily_limit_breaches(payments(spark, rows + rows[:1], txn_amount=10.0), wallets, profiles).collect()
    assert sorted((r["txn_key"], float(r["running_total"]), r["daily_limit"]) for r in found) == [("b", 20, 10), ("c", 30, 25), ("d", 40, 25)]


def test_alerts_survive_restarts_and_late_rows(spark, tmp_path):
    feed, minute = f"{tmp_path}/feed", timedelta(minutes=1)
    hours = lambda n: timedelta(hours=n)
    batches = [
        [("a", NOON, hours(1)), ("b", NOON + 59 * minute, hours(1)), ("old", NOON + 30 * minute, hours(25))],
        [("c", NOON + 60 * minute - TICK, hours(1)), ("d", NOON + 60 * minute, hours(1)), ("d", NOON + 60 * minute, hours(2))],
        [("late", NOON + 10 * minute, hours(20))]]
    for batch in batches:
        rows = [txn(i, "TOP_UP", walletdetailsid="W", transaction_createdat_local=t, loaddate=t + wait) for i, t, wait in batch]
        arriving = frame(spark, "transactions_dimension", rows)
        arriving.write.mode("append").parquet(feed)
        query = start_burst_alerts(spark.readStream.schema(arriving.schema).parquet(feed), f"{tmp_path}/alerts", f"{tmp_path}/progress")
        query.awaitTermination()
    found = {r["txn_key"]: r["transactions_in_hour"] for r in read_alerts(spark, f"{tmp_path}/alerts").collect()}
    assert found == {"b": 3, "c": 4, "d": 4}


def test_merged_history_equals_a_rebuild(spark, tmp_path):
    rng = random.Random(6)
    rows = [txn(f"t{rng.randrange(12)}", "TOP_UP", transactionstatus=rng.choice(["A", "B", None]), isreversedflag=rng.choice([True, None]),
                transaction_modifiedat_local=NOON + timedelta(hours=rng.randrange(9)), loaddate=rng.choice([None, NOON, NOON + TICK])) for _ in range(150)]
    for part in (rows[100:], rows[:50], rows[40:110]):
        merge_history(spark, f"{tmp_path}/history", frame(spark, "transactions_dimension", part))
    found = tuples(published_history(spark, f"{tmp_path}/history"))
    assert found == tuples(versions(frame(spark, "transactions_dimension", rows)).drop("seen"))
    by_id = defaultdict(list)
    for r in sorted(found, key=lambda r: (r[0], r[1])):
        by_id[r[0]].append(r)
    for history in by_id.values():
        assert [r[1] for r in history] == list(range(1, len(history) + 1)) and [r[6] for r in history] == [False] * (len(history) - 1) + [True]
        assert all(a[5] == b[4] and a[2:4] != b[2:4] for a, b in zip(history, history[1:]))


def test_daily_profit_follows_refreshes(spark, tmp_path):
    fact, daily = f"{tmp_path}/fact", f"{tmp_path}/daily"
    on_day = lambda i, day, fees, year=2024, **v: txn(i, "TOP_UP", service_fees=fees, transaction_createdat_local=datetime(year, 1, day), **v)
    first, second = datetime(2024, 1, 20, tzinfo=timezone.utc), datetime(2024, 1, 22, tzinfo=timezone.utc)
    rows = [on_day("a", 3, 1.0), on_day("b", 4, 2.0), on_day("c", 5, 3.0), on_day("far", 28, 3.0, 2030)]
    refresh_daily_profit(spark, fact, daily, load_fact(spark, sources(spark, transactions_dimension=rows), fact, first), first)
    moved = [on_day("a", 4, 1.5, loaddate=datetime(2024, 1, 21)), *rows[1:]]
    refresh_daily_profit(spark, fact, daily, load_fact(spark, sources(spark, transactions_dimension=moved), fact, second), second)
    found = {r["date_txn_created_key"]: (r["fact_rows"], float(r["total_profit"]), r["refreshedat"].day) for r in snapshots.read_table(spark, daily).collect()}
    assert found == {20240104: (2, 3.5, 22), 20240105: (1, 3.0, 20), None: (1, 3.0, 20)}


def test_unreadable_fees_are_set_aside(spark, tmp_path):
    src = sources(spark, transactions_dimension=[txn("good", "SEND_BANK_PAYMENT"), txn("bad", "SEND_BANK_PAYMENT")],
                  bankpaymenttransactions=[("1", "D-good", "B", " 1.5 ", "0"), ("2", "D-bad", "B", "n/a", " "), ("3", "D-bad", "B", "1e3", None),
                                           ("4", "D-bad", "B", "2\n", None)], bankpayments=[("B", "0", None, "+.5")])
    result, report = load_with_quarantine(spark, src, f"{tmp_path}/fact", f"{tmp_path}/aside", datetime(2025, 2, 1, tzinfo=timezone.utc))
    assert result.mode == "full" and tuples(report) == [("bankpaymenttransactions", "axisfees_aibyte_transform", 1), ("bankpaymenttransactions", "corepayfees", 3)]
    aside = snapshots.read_table(spark, f"{tmp_path}/aside").select("text", "reason")
    assert tuples(aside) == [(" ", "empty text"), ("1e3", "not a plain decimal number"),
                             ("2\n", "not a plain decimal number"), ("n/a", "not a plain decimal number")]
    costs = {r["txn_key"]: float(r["total_cost_before_vat"]) for r in published_fact(spark, f"{tmp_path}/fact").collect()}
    assert costs == {"good": 1.5, "bad": 0}

"""Refreshes, backfills and late arrivals, on rows made up for the tests."""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from farthing.operators.loading import upsert_batches, upsert_table
from farthing.operators.ledger import row_digest
from farthing.plans.ledgers import COST_TOTALS, REVENUE_TOTALS, build_ledger, ledger_totals, with_ledger_totals
from farthing.plans.refresh import backfill_days, load_fact, published_fact
from farthing.plans.reports import unpriced_transactions
from farthing.plans.rules import COST_RULES, REVENUE_RULES
from farthing.sources import snapshots
from farthing.sources.tables import read_payment_sources
from farthing.streaming.fact_stream import start_fact_stream
from tests.builders import sources, txn

FIRST = datetime(2024, 1, 20, 9, 0, tzinfo=timezone.utc)
NEXT = datetime(2024, 1, 22, tzinfo=timezone.utc)


def on_day(id_, day, fees, **values):
    return txn(id_, "TOP_UP", service_fees=fees, transaction_createdat_local=datetime(2024, 1, day), **values)


def revenue(spark, root):
    return sorted((r["txn_key"], r["date_txn_created_key"], float(r["total_revenue_before_vat"]))
                  for r in published_fact(spark, root).collect())


def test_refresh_moves_a_transaction_to_its_new_day(spark):
    root = tempfile.mkdtemp(prefix="fact-") + "/fact"
    rows = [on_day("a", 3, 1.0), on_day("b", 4, 2.0), on_day("c", 5, 3.0), on_day("d", 6, 4.0)]
    load_fact(spark, sources(spark, transactions_dimension=rows), root, FIRST)
    # "a" moves to the day of "b"; its old version is gone from the source.
    moved = [on_day("a", 4, 1.5, loaddate=datetime(2024, 1, 21)), *rows[1:]]
    load_fact(spark, sources(spark, transactions_dimension=moved), root, NEXT)
    assert revenue(spark, root) == [("a", 20240104, 1.5), ("b", 20240104, 2.0), ("c", 20240105, 3.0), ("d", 20240106, 4.0)]


def test_upsert_keeps_rows_whatever_their_text(spark):
    root = tempfile.mkdtemp(prefix="table-") + "/table"
    odd = ["a:b", "", " ", "x=y/%2F", "none", None, "é"]
    snapshots.write_snapshot(spark.createDataFrame([(i, v) for i, v in enumerate(odd)] + [(99, "a:b")], "id int, v string"), root)
    upsert_table(spark, root, spark.createDataFrame([(0, "new")], "id int, v string"), "id")
    assert sorted((r["id"], str(r["v"])) for r in snapshots.read_table(spark, root).collect()) == [
        (0, "new"), *[(i, str(v)) for i, v in enumerate(odd) if i], (99, "a:b")]


def test_backfill_rebuilds_days_and_drops_vanished_transactions(spark):
    root = tempfile.mkdtemp(prefix="fact-") + "/fact"
    load_fact(spark, sources(spark, transactions_dimension=[on_day("a", 3, 1.0), on_day("b", 4, 2.0), on_day("c", 4, 3.0)]),
              root, FIRST)
    now = sources(spark, transactions_dimension=[on_day("a", 3, 9.0), on_day("b", 4, 8.0), on_day("n", 4, 7.0, loaddate=None)])
    for _ in range(2):
        backfill_days(spark, now, root, NEXT, date(2024, 1, 4), date(2024, 1, 4))
        assert revenue(spark, root) == [("a", 20240103, 1.0), ("b", 20240104, 8.0), ("n", 20240104, 7.0)]


def test_late_older_version_changes_nothing(spark):
    newer = on_day("a", 3, 5.0, txndetailsid="new", loaddate=datetime(2024, 1, 9))
    older = on_day("a", 4, 1.0, txndetailsid="old", loaddate=datetime(2024, 1, 8))
    src = sources(spark, transactions_dimension=[newer, older])
    work = tempfile.mkdtemp(prefix="stream-")
    for row in (newer, older):
        spark.createDataFrame([tuple(row.values())], src.transactions_dimension.schema).write.mode("append").parquet(f"{work}/feed")
        stream = spark.readStream.schema(src.transactions_dimension.schema).parquet(f"{work}/feed")
        query = start_fact_stream(stream, src, f"{work}/fact", f"{work}/progress")
        query.awaitTermination()
        assert query.exception() is None
        assert revenue(spark, f"{work}/fact") == [("a", 20240103, 5.0)]


def test_changed_batches_are_refused_and_others_load(spark):
    root = tempfile.mkdtemp(prefix="table-") + "/table"
    snapshots.write_snapshot(spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), root)
    refused = upsert_batches(spark, root, [
        ("wider", spark.createDataFrame([(1, "x", "n")], "id int, v string, note string")),
        ("same", spark.createDataFrame([(2, "y"), (3, "z")], "id int, v string"))], "id")
    assert refused == {"wider": [("note", "added", None, "string")]}
    assert sorted(tuple(r) for r in snapshots.read_table(spark, root).collect()) == [(1, "a"), (2, "y"), (3, "z")]


@pytest.mark.parametrize("folder", ["smallest", "odd"])
def test_counts_by_row_digest_equal_distinct_rows(spark, request, folder):
    src = read_payment_sources(spark, request.getfixturevalue(folder))
    for rules, totals in ((COST_RULES, COST_TOTALS), (REVENUE_RULES, REVENUE_TOTALS)):
        keys = ["txndetailsid", *totals]
        wide = build_ledger(rules, src, NEXT).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        assert wide.exceptAll(ledger_totals(rules, src, NEXT, totals, "n")).count() == 0
        assert ledger_totals(rules, src, NEXT, totals, "n").exceptAll(wide).count() == 0


def test_row_digests_differ_as_rows_do(spark):
    rows = [("a,b", "c", 0.0), ("a", "b,c", 0.0), ("", None, 0.0), (None, "", 0.0), (None, None, 0.0), (None, None, None),
            ("1", "", 1.0), ("a", "b,c", -0.0)]
    df = spark.createDataFrame(rows, "a string, b string, n double")
    digests = [r[0] for r in df.select(row_digest(df)).collect()]
    assert len(set(digests)) == 7 and digests[1] == digests[7]


def test_whole_rows_are_digested_without_json(spark):
    df = spark.createDataFrame([("a", 1.0)], "a string, n double")
    assert "to_json" not in df.select(row_digest(df))._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("folder", ["smallest", "odd"])
def test_one_pass_gives_the_rows_of_both_ledgers(spark, request, folder):
    src = read_payment_sources(spark, request.getfixturevalue(folder))
    ids = src.transactions_dimension.select("txndetailsid").distinct()
    got = with_ledger_totals(ids, src, NEXT)
    for rules, totals, n in ((COST_RULES, COST_TOTALS, "cost_rows"), (REVENUE_RULES, REVENUE_TOTALS, "revenue_rows")):
        keys = ["txndetailsid", *totals]
        wanted = build_ledger(rules, src, NEXT).groupBy(*keys).agg(F.count(F.lit(1)).alias(n))
        side = got.where(f"{n} is not null").select(*keys, n).distinct()
        assert wanted.exceptAll(side).count() == 0
        assert side.exceptAll(wanted).count() == 0


def test_reasons_of_missing_prices(spark):
    rows = [txn("tariff", "RECEIVE_P2P"), txn("amount", "CREATE_VCN_FEES"), txn("line", "SEND_BANK_PAYMENT"),
            txn("header", "SEND_BANK_PAYMENT"), txn("reversed", "SEND_BANK_PAYMENT", isreversedflag=True),
            txn("fine", "TOP_UP", service_fees=1.0), txn("open", "RECEIVE_P2P", transactionstatus="made up")]
    src = sources(spark, transactions_dimension=rows, bankpaymenttransactions=[("1", "D-header", "none", "1", "1")])
    got = {(r["txn_key"], r["side"], r["reason"]) for r in unpriced_transactions(src, NEXT).collect()}
    assert got == {("tariff", "cost", "no_tariff"), ("amount", "revenue", "no_amount"),
                   ("line", "cost", "no_detail"), ("line", "revenue", "no_detail"),
                   ("header", "cost", "no_header"), ("header", "revenue", "no_header"),
                   ("reversed", "cost", "no_detail")}

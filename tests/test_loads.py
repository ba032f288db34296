"""Load sequences on hand-built rows: first load, reruns, watermark edges, upserts, drift, stops."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farthing.operators.contracts import ContractError
from farthing.operators.loading import high_watermark_value, newer_than, replaced_keys, upsert, upsert_table
from farthing.plans.refresh import empty_fact, load_fact, published_fact
from farthing.sources import snapshots
from tests.builders import sources, txn

NINE = datetime(2024, 1, 20, 9, 0, tzinfo=timezone.utc)
STAMP = datetime(2024, 1, 20, 12, 0)


def target() -> str:
    return tempfile.mkdtemp(prefix="fact-") + "/transactions_fact"


def base_rows():
    return [txn("a", "TOP_UP", service_fees=1.0, loaddate=datetime(2024, 1, 20, 8)),
            txn("b", "BILL_PAYMENT", service_fees=2.0, transactiondomain="TransactionDomains_OFF_US",
                loaddate=datetime(2024, 1, 20, 8))]


def keys(spark, root):
    return sorted((r["txn_key"], str(r["total_revenue_before_vat"])) for r in published_fact(spark, root).collect())


def test_first_load_then_empty_rerun(spark):
    root = target()
    src = sources(spark, transactions_dimension=base_rows())
    assert load_fact(spark, src, root, NINE).mode == "full"
    first = published_fact(spark, root).collect()
    assert {r["loaddate"] for r in first} == {STAMP}
    result = load_fact(spark, src, root, NINE)
    assert result.mode == "incremental" and result.watermark == STAMP
    assert sorted(r["id"] for r in published_fact(spark, root).collect()) == sorted(r["id"] for r in first)


def test_watermark_is_strict_and_skips_null_stamps(spark):
    root = target()
    load_fact(spark, sources(spark, transactions_dimension=base_rows()), root, NINE)
    later = base_rows() + [
        txn("at11", "TOP_UP", service_fees=1.0, loaddate=datetime(2024, 1, 20, 11)),
        txn("at12", "TOP_UP", service_fees=1.0, loaddate=STAMP),
        txn("null", "TOP_UP", service_fees=1.0, loaddate=None),
        txn("at1201", "TOP_UP", service_fees=1.0, loaddate=datetime(2024, 1, 20, 12, 1)),
    ]
    load_fact(spark, sources(spark, transactions_dimension=later), root, datetime(2024, 1, 21, tzinfo=timezone.utc))
    assert [k for k, _ in keys(spark, root)] == ["a", "at1201", "b"]


def test_changed_transaction_replaces_its_rows(spark):
    root = target()
    load_fact(spark, sources(spark, transactions_dimension=base_rows()), root, NINE)
    before = {r["txn_key"]: r["id"] for r in published_fact(spark, root).collect()}
    changed = base_rows() + [txn("a", "TOP_UP", service_fees=5.0, loaddate=datetime(2024, 1, 21))]
    load_fact(spark, sources(spark, transactions_dimension=changed), root, datetime(2024, 1, 22, tzinfo=timezone.utc))
    after = published_fact(spark, root).collect()
    a_rows = [r for r in after if r["txn_key"] == "a"]
    # Both versions of "a" are rebuilt (the older one shares the detail id, so it sees the new ledger row too).
    assert len(a_rows) == 2 and all(r["id"] != before["a"] for r in a_rows)
    assert [r["id"] for r in after if r["txn_key"] == "b"] == [before["b"]]


def test_fee_change_alone_reloads_nothing(spark):
    root = target()
    rows = base_rows()
    load_fact(spark, sources(spark, transactions_dimension=rows), root, NINE)
    before = keys(spark, root)
    rows[0]["service_fees"] = 9.0
    load_fact(spark, sources(spark, transactions_dimension=rows), root, datetime(2024, 1, 22, tzinfo=timezone.utc))
    assert keys(spark, root) == before


def test_existing_empty_table_loads_every_stamped_row(spark):
    root = target()
    snapshots.write_snapshot(empty_fact(spark), root)
    rows = base_rows() + [txn("null", "TOP_UP", loaddate=None)]
    result = load_fact(spark, sources(spark, transactions_dimension=rows), root, NINE)
    assert result.mode == "incremental" and result.watermark == datetime(1900, 1, 1)
    assert [k for k, _ in keys(spark, root)] == ["a", "b"]


def test_drifted_target_fails_before_writing(spark):
    root = target()
    load_fact(spark, sources(spark, transactions_dimension=base_rows()), root, NINE)
    drifted = published_fact(spark, root).withColumn("note", F.lit("x"))
    snapshots.write_snapshot(drifted, root)
    current = snapshots.current_path(spark, root)
    with pytest.raises(ContractError, match="note"):
        load_fact(spark, sources(spark, transactions_dimension=base_rows()), root,
                  datetime(2024, 1, 22, tzinfo=timezone.utc))
    assert snapshots.current_path(spark, root) == current


def test_stopped_run_leaves_table_and_rerun_completes(spark):
    root = target()
    load_fact(spark, sources(spark, transactions_dimension=base_rows()), root, NINE)
    current = snapshots.current_path(spark, root)
    more = base_rows() + [txn("c", "TOP_UP", service_fees=3.0, loaddate=datetime(2024, 1, 21))]

    def stop(_staged):
        raise KeyboardInterrupt("stopped")

    with pytest.raises(KeyboardInterrupt):
        load_fact(spark, sources(spark, transactions_dimension=more), root,
                  datetime(2024, 1, 22, tzinfo=timezone.utc), before_publish=stop)
    assert snapshots.current_path(spark, root) == current
    assert [k for k, _ in keys(spark, root)] == ["a", "b"]
    load_fact(spark, sources(spark, transactions_dimension=more), root, datetime(2024, 1, 23, tzinfo=timezone.utc))
    assert [k for k, _ in keys(spark, root)] == ["a", "b", "c"]


def test_full_refresh_replaces_older_layout(spark):
    root = target()
    snapshots.write_snapshot(spark.createDataFrame([("old", 1)], "txn_key string, other int"), root)
    load_fact(spark, sources(spark, transactions_dimension=base_rows()), root, NINE, full_refresh=True)
    assert [k for k, _ in keys(spark, root)] == ["a", "b"]
    assert published_fact(spark, root).columns[0] == "id"


def test_upsert_keeps_repeated_batch_rows(spark):
    target_df = spark.createDataFrame([("k1", 1), ("k2", 2), (None, 3)], "k string, v int")
    batch = spark.createDataFrame([("k1", 10), ("k1", 10), (None, 30)], "k string, v int")
    got = sorted((r["k"] or "", r["v"]) for r in upsert(target_df, batch, "k").collect())
    assert got == [("", 3), ("", 30), ("k1", 10), ("k1", 10), ("k2", 2)]


def test_watermark_floor_and_selection(spark):
    df = spark.createDataFrame([(None,)], "loaddate timestamp_ntz")
    assert high_watermark_value(df) == datetime(1900, 1, 1)
    rows = spark.createDataFrame([(datetime(2024, 1, 1),), (datetime(2024, 1, 2),), (None,)], "loaddate timestamp_ntz")
    assert newer_than(rows, datetime(2024, 1, 1)).count() == 1


def test_staging_is_invisible_to_readers(spark):
    root = target()
    snapshots.write_snapshot(spark.createDataFrame([(1,)], "x int"), root)
    snapshots.stage(spark.createDataFrame([(2,), (3,)], "x int"), root, "unpublished")
    assert [r["x"] for r in snapshots.read_table(spark, root).collect()] == [1]
    with pytest.raises(ValueError):
        snapshots.remove_own(spark, root)


def test_only_keys_of_both_sides_are_replaced(spark):
    held = spark.createDataFrame([("k1",), ("k1",), ("k2",), (None,)], "k string")
    coming = spark.createDataFrame([("k1",), ("k3",), (None,)], "k string")
    assert [bytes(r[0]) for r in replaced_keys(held, coming, "k").collect()] == [b"k1"]


def test_upsert_writes_its_batch_once(spark):
    root, seen = target(), []
    snapshots.write_snapshot(spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int"), root)
    batch = spark.createDataFrame([("k1", 10), ("k3", 30)], "k string, v int")

    def staged_rows(_staged: str) -> None:
        folders = [f for f in Path(root).iterdir() if f.name.startswith("_staging-")]
        seen.extend(r["v"] for f in folders for r in spark.read.parquet(str(f)).collect() if "v" in r)

    upsert_table(spark, root, batch, "k", before_publish=staged_rows)
    assert sorted(seen) == [2, 10, 30]
    assert sorted(r["v"] for r in snapshots.read_table(spark, root).collect()) == [2, 10, 30]


def test_load_of_an_empty_table_compares_no_keys(spark, monkeypatch):
    from farthing.operators import loading

    def compared(*_args):
        raise AssertionError("an empty table has no keys to compare")

    monkeypatch.setattr(loading, "replaced_keys", compared)
    root = target()
    snapshots.write_snapshot(empty_fact(spark), root)
    result = load_fact(spark, sources(spark, transactions_dimension=base_rows()), root, NINE)
    assert result.mode == "incremental" and [k for k, _ in keys(spark, root)] == ["a", "b"]

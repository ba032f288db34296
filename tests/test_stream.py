"""The streaming refresh keeps only each transaction's latest version (made-up rows)."""

from __future__ import annotations

import tempfile
from datetime import datetime

from farthing.plans.refresh import published_fact
from farthing.streaming.fact_stream import latest_versions, start_fact_stream
from tests.builders import sources, txn


def test_stream_upserts_each_arrival(spark):
    first = [txn("a", "TOP_UP", service_fees=1.0, loaddate=datetime(2024, 1, 20)),
             txn("b", "TOP_UP", service_fees=2.0, loaddate=datetime(2024, 1, 20)),
             txn("a", "TOP_UP", service_fees=1.5, loaddate=datetime(2024, 1, 20, 1))]
    second = [txn("a", "TOP_UP", service_fees=4.0, loaddate=datetime(2024, 1, 21)),
              txn("c", "TOP_UP", service_fees=3.0, loaddate=None)]
    src = sources(spark, transactions_dimension=first + second)
    feed = tempfile.mkdtemp(prefix="feed-")
    for rows in (first, second):
        spark.createDataFrame([tuple(r.values()) for r in rows], src.transactions_dimension.schema) \
            .coalesce(1).write.mode("append").parquet(feed)
    root = tempfile.mkdtemp(prefix="fact-") + "/transactions_fact"
    stream = spark.readStream.schema(src.transactions_dimension.schema).option("maxFilesPerTrigger", 1).parquet(feed)
    query = start_fact_stream(stream, src, root, tempfile.mkdtemp(prefix="ckpt-"))
    query.awaitTermination()
    assert query.exception() is None
    got = sorted((r["txn_key"], float(r["total_revenue_before_vat"])) for r in published_fact(spark, root).collect())
    # "a" ends with its latest version only; its detail id is shared by all its versions, so every
    # version's ledger row attaches to it; "c" never arrives (no load time).
    assert got == [("a", 1.0), ("a", 1.5), ("a", 4.0), ("b", 2.0)]


def test_latest_versions_keeps_ties(spark):
    rows = spark.createDataFrame(
        [("a", datetime(2024, 1, 1)), ("a", datetime(2024, 1, 2)), ("a", datetime(2024, 1, 2)), ("b", None)],
        "id string, loaddate timestamp_ntz")
    assert sorted(tuple(r) for r in latest_versions(rows).collect()) == [("a", datetime(2024, 1, 2))] * 2

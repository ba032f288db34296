"""Bad numbers, bad JSON, changed columns and odd time zones (all values are made up for the tests)."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farthing.functions.clock import minute_text, time_text
from farthing.functions.money import num
from farthing.functions.text import json_member_text
from farthing.operators.contracts import ContractError
from farthing.operators.loading import upsert_table
from farthing.plans.fact import build_fact
from farthing.sources import snapshots
from tests.builders import sources, txn


@pytest.mark.parametrize("text", ["12d", "0x1p3", "NaN", "Infinity", "", "1,5"])
def test_text_that_is_no_number_fails(spark, text):
    with pytest.raises(Exception, match="not a number"):
        spark.createDataFrame([(text,)], "x string").select(num("x")).collect()


def test_numbers(spark):
    rows = spark.createDataFrame([(" 1.140",), ("3",), (".5",), ("-2e1",), (None,)], "x string").select(num("x")).collect()
    assert [r[0] for r in rows] == [1.14, 3.0, 0.5, -20.0, None]


def test_only_valid_json_has_members(spark):
    samples = {'{"clientId": 7}': "7", '{"clientId": "8"}': "8", '{"clientid": 7}': None, '{"clientId": 7} xyz': None,
               "{'clientId': 7}": None, '{"clientId": 7': None, '{"clientId": 7}, {"a": 1}': None, "": None}
    rows = spark.createDataFrame([(s,) for s in samples], "x string").select("x", json_member_text("x", "clientId")).collect()
    assert {r[0]: r[1] for r in rows} == samples


def test_upsert_refuses_other_columns(spark):
    root = tempfile.mkdtemp(prefix="upsert-") + "/table"
    snapshots.write_snapshot(spark.createDataFrame([(1, "a", "n")], "id int, v string, note string"), root)
    with pytest.raises(ContractError, match="note"):
        upsert_table(spark, root, spark.createDataFrame([(1, "b")], "id int, v string"), "id")
    assert [tuple(r) for r in snapshots.read_table(spark, root).collect()] == [(1, "a", "n")]


def test_time_text_ignores_the_session_time_zone(spark):
    rows = spark.createDataFrame([(datetime(2024, 4, 26, 0, 30, 9, 5),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Africa/Cairo")  # this half hour does not exist there
    try:
        assert tuple(rows.select(minute_text("t"), time_text("t")).first()) == ("00:30:00", "00:30:09")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_large_amounts_keep_their_profit(spark):
    src = sources(spark, transactions_dimension=[txn("big", "SEND_SME_SUBSCRIPTION_PAYMENT", txn_amount=1e13)])
    assert float(build_fact(src, datetime(2025, 2, 1)).select(F.max("total_profit")).first()[0]) == 1e13

"""Source reading: required columns, tolerated extras, strict fee text, rounding (made-up rows)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farthing.functions.money import num, to_cents, to_money
from farthing.functions.text import json_member_text, surrogate_key
from farthing.sources.tables import MissingColumnError, conform_columns, sources_from_frames
from tests.builders import SCHEMAS, frame


def test_missing_column_fails_naming_it(spark):
    frames = {t: frame(spark, t, []) for t in SCHEMAS}
    frames["bankpayments"] = frames["bankpayments"].drop("vat")
    with pytest.raises(MissingColumnError, match="'vat'"):
        sources_from_frames(frames)


def test_extra_columns_pass_and_are_dropped(spark):
    df = frame(spark, "clients_dimension", [("C1", "1", True)]).withColumn("segment", F.lit("retail"))
    out = conform_columns(df, "clients_dimension", [("id", "string"), ("clientid", "string"),
                                                    ("currentflag", "boolean")])
    assert out.columns == ["id", "clientid", "currentflag"]


def test_fee_text_is_parsed_with_spaces_and_bad_text_fails(spark):
    df = spark.createDataFrame([(" 1.14",), ("1.140",), ("3",), (None,)], "t string")
    assert [r[0] for r in df.select(num("t")).collect()] == [1.14, 1.14, 3.0, None]
    # Deliberately malformed fee text, made up for this test.
    bad = spark.createDataFrame([("1,14",)], "t string")
    with pytest.raises(Exception):
        bad.select(num("t")).collect()


def test_cents_round_half_away_from_zero_after_eight_decimals(spark):
    df = spark.createDataFrame([(2.675,), (-2.675,), (0.00499999999,), (0.0049,), (0.125,), (None,)], "x double")
    got = [(str(r[0]) if r[0] is not None else None, str(r[1]) if r[1] is not None else None)
           for r in df.select(to_cents("x"), to_money("x")).collect()]
    assert [g[0] for g in got] == ["2.68", "-2.68", "0.01", "0.00", "0.13", None]
    assert df.select(to_money("x")).schema[0].dataType.simpleString() == "decimal(18,2)"


def test_json_member_and_surrogate_key(spark):
    df = spark.createDataFrame([('{"clientId": 12}',), ('{"clientId": "12"}',), ('{"clientid": 12}',),
                                ('{"clientId": 12, "no',), (None,)], "j string")
    assert [r[0] for r in df.select(json_member_text("j", "clientId")).collect()] == ["12", "12", None, None, None]
    keys = spark.createDataFrame([("T1", None, "R1")], "a string, b string, c string")
    import hashlib
    expected = hashlib.md5("run-1-T1--R1".encode()).hexdigest()
    assert keys.select(surrogate_key("a", "b", "c", salt="run-1")).collect()[0][0] == expected


def test_bad_fee_text_fails_without_ansi_mode(spark):
    # Deliberately malformed fee text, made up for this test.
    bad = spark.createDataFrame([("12 EGP",)], "t string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="not a number"):
            bad.select(num("t")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")

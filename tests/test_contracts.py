"""Contract checks report planted violations (made-up rows) and schema drift."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farthing.operators.contracts import (
    ContractError,
    ForeignKey,
    assert_same_schema,
    conform,
    contract_report,
    copy_differences,
    duplicate_keys,
    null_violations,
)
from farthing.plans.fact import FACT_CONTRACT


@pytest.fixture()
def planted(spark):
    fact = spark.createDataFrame(
        [("a", "W1", "P1"), ("b", "W1", None), ("b", "W9", "P2"), (None, None, "P2"), ("c", "W2", "P1")],
        "id string, wallet_key string, profile_key string")
    wallets = spark.createDataFrame([("W1",), ("W2",), ("W2",)], "id string")
    profiles = spark.createDataFrame([("P1",), ("P2",)], "id string")
    return fact, {"wallets": wallets, "profiles": profiles}


def test_report_counts_each_planted_violation(planted):
    fact, parents = planted
    fks = [ForeignKey("wallet_key", "wallets", "id"), ForeignKey("profile_key", "profiles", "id")]
    got = {(r["check_name"], r["column_name"]): r["violations"]
           for r in contract_report(fact, ["id"], ["id"], fks, parents).collect()}
    assert got == {
        ("not_null", "id"): 1,
        ("primary_key", "id"): 2,
        ("foreign_key", "wallet_key"): 1,
        ("foreign_key", "profile_key"): 0,
        ("many_to_one", "wallet_key"): 1,
        ("many_to_one", "profile_key"): 0,
    }


def test_null_and_duplicate_listings(planted):
    fact, _ = planted
    assert [tuple(r) for r in null_violations(fact, ["id", "wallet_key"]).collect()] == [("id", 1), ("wallet_key", 1)]
    assert [tuple(r) for r in duplicate_keys(fact, ["id"]).collect()] == [("b", 2)]


def test_conform_orders_and_rejects(spark):
    df = spark.createDataFrame([], FACT_CONTRACT)
    shuffled = df.select(*reversed(df.columns))
    assert conform(shuffled, FACT_CONTRACT).columns == FACT_CONTRACT.fieldNames()
    with pytest.raises(ContractError, match="amount"):
        conform(df.withColumn("amount", F.col("amount").cast("float")), FACT_CONTRACT)
    with pytest.raises(ContractError, match="loaddate"):
        conform(df.drop("loaddate"), FACT_CONTRACT)
    with pytest.raises(ContractError, match="note"):
        conform(df.withColumn("note", F.lit("x")), FACT_CONTRACT)


def test_schema_guard_lists_and_refuses(spark):
    batch = (spark.createDataFrame([], FACT_CONTRACT).withColumn("note", F.lit(None).cast("string"))
             .withColumn("amount", F.col("amount").cast("float")).drop("loaddate"))
    with pytest.raises(ContractError):
        assert_same_schema(batch.schema, FACT_CONTRACT)
    assert_same_schema(spark.createDataFrame([], FACT_CONTRACT).schema, FACT_CONTRACT)


def test_copy_differences_counts_copies_with_nulls_equal(spark):
    left = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "k string, v int")
    right = spark.createDataFrame([("a", None), ("b", 1), ("c", 2)], "k string, v int")
    got = sorted(tuple(r) for r in copy_differences(left, right, ["k", "v"]).collect())
    assert got == [("a", None, 2, 1), ("c", 2, 0, 1)]


def test_equal_rows_are_compared_by_digest(spark, capsys):
    left = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    copy_differences(left, left, ["k", "v"]).explain()
    assert "BroadcastHashJoin [digest" in capsys.readouterr().out

"""The transaction fact: priced, keyed and grouped to its grain.

Every transaction row (any status or type, repeated rows included) is
extended by each combination of its dimension keys, its cost ledger rows and
its revenue ledger rows (both matched on ``txndetailsid``), then grouped by
the amount, the four unrounded ledger totals, the ten dimension keys and the
transaction id. Profit is summed over the joined rows of a group, so fan-out
(repeated rows, overlapping price periods, shared detail ids) multiplies
profit but not the displayed totals.

Plan shape: the transactions enter the key joins as a narrow projection. One
more pass over them prices both ledgers and reduces them to their totals and
counts per ``txndetailsid``, so the wide ledger rows never meet the
transactions and a single join attaches both; a third, narrow pass finds the
references of disbursements. Profit terms are exact decimals multiplied
by the ledger multiplicities, so the sum does not depend on row order.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from farthing.functions.clock import as_utc, load_timestamp
from farthing.functions.money import to_money
from farthing.functions.text import compact_key, packed_text, row_key, unpacked_text
from farthing.operators.contracts import ForeignKey, conform
from farthing.plans.dimensions import DATE_TIME_KEYS, ENTITY_KEYS, resolve_keys
from farthing.plans.ledgers import COST_TOTALS, DETAIL_KEY, REVENUE_TOTALS, with_ledger_totals
from farthing.sources.tables import PaymentSources

MONEY = DecimalType(18, 2)

# The fact's declared columns, in contract order.
FACT_CONTRACT = StructType([
    StructField("id", StringType()),
    StructField("date_txn_modified_key", IntegerType()),
    StructField("time_txn_modified_key", IntegerType()),
    StructField("date_txn_created_key", IntegerType()),
    StructField("time_txn_created_key", IntegerType()),
    StructField("date_txn_commit_key", IntegerType()),
    StructField("time_txn_commit_key", IntegerType()),
    StructField("wallet_key", StringType()),
    StructField("client_key", StringType()),
    StructField("employee_key", StringType()),
    StructField("profile_key", StringType()),
    StructField("txn_key", StringType()),
    StructField("is_employee", BooleanType()),
    StructField("amount", DoubleType()),
    StructField("total_cost_before_vat", MONEY),
    StructField("total_revenue_before_vat", MONEY),
    StructField("total_cost_after_vat", MONEY),
    StructField("total_revenue_after_vat", MONEY),
    StructField("total_profit", MONEY),
    StructField("loaddate", TimestampNTZType()),
])

NOT_NULL = ["id"]
PRIMARY_KEY = ["id"]

# Declared foreign keys; the date and time relationships apply to all three roles.
FOREIGN_KEYS = [
    ForeignKey("date_txn_modified_key", "date_dimension", "date_id"),
    ForeignKey("date_txn_created_key", "date_dimension", "date_id"),
    ForeignKey("date_txn_commit_key", "date_dimension", "date_id"),
    ForeignKey("time_txn_modified_key", "time_dimension", "time_id"),
    ForeignKey("time_txn_created_key", "time_dimension", "time_id"),
    ForeignKey("time_txn_commit_key", "time_dimension", "time_id"),
    ForeignKey("wallet_key", "wallets_dimension", "id"),
    ForeignKey("client_key", "clients_dimension", "id"),
    ForeignKey("employee_key", "employees_dimension", "id"),
    ForeignKey("profile_key", "profiles_dimension", "id"),
    ForeignKey("txn_key", "transactions_dimension", "id"),
]

SPINE_COLUMNS = ["id", "txn_amount", "txndetailsid", "walletdetailsid", "clientdetails",
                 "transaction_createdat_local", "transaction_modifiedat_local", "transaction_commitat_local"]

GRAIN = ["txn_key", "amount", *COST_TOTALS, *REVENUE_TOTALS, *DATE_TIME_KEYS, *ENTITY_KEYS]

# Exact profit terms: money below 10^16 at 8 decimals, times a row multiplicity.
TERM_TYPE = "decimal(24,8)"
MULTIPLICITY_TYPE = "decimal(12,0)"


def parents(src: PaymentSources) -> dict[str, DataFrame]:
    """Parent tables of the fact's foreign keys, by name."""
    return {
        "date_dimension": src.date_dimension,
        "time_dimension": src.time_dimension,
        "wallets_dimension": src.wallets_dimension,
        "clients_dimension": src.clients_dimension,
        "employees_dimension": src.employees_dimension,
        "profiles_dimension": src.profiles_dimension,
        "transactions_dimension": src.transactions_dimension,
    }


def run_salt(now: datetime) -> str:
    """A salt unique to one run, so row ids are new on every load."""
    return f"{as_utc(now).isoformat()}|{uuid.uuid4().hex}"


# The fact's ids travel through its shuffles in packed form.
PACKED = ["txn_key", *ENTITY_KEYS]


def _with_packed_ids(src: PaymentSources) -> PaymentSources:
    """The sources with the ids of the dimensions that the fact's keys name in packed form."""
    return src.replace(**{t: getattr(src, t).withColumn("id", packed_text("id")) for t in (
        "wallets_dimension", "clients_dimension", "employees_dimension", "profiles_dimension")})


def priced_grain(src: PaymentSources, now: datetime, spine_rows: DataFrame | None = None,
                 ledger_src: PaymentSources | None = None, few: bool = True) -> DataFrame:
    """Fact rows before rounding and ids: the grain columns plus the exact ``profit``.

    ``spine_rows`` are the transactions to build rows for (all by default);
    ``ledger_src`` the sources the ledgers are priced from (``src`` by
    default). An incremental run passes the new rows as the spine; the ledgers are
    then priced for the detail ids of these rows only, unless ``few`` is false.
    """
    td = src.transactions_dimension if spine_rows is None else spine_rows
    detail = compact_key("txndetailsid").alias(DETAIL_KEY)
    only = None if spine_rows is None or not few else td.select(detail).where(F.col(DETAIL_KEY).isNotNull()).distinct()
    narrow = td.select(packed_text("id").alias("id"), *[c for c in SPINE_COLUMNS if c not in ("id", "txndetailsid")], detail)
    spine = resolve_keys(narrow, _with_packed_ids(src))
    lsrc = src if ledger_src is None else ledger_src
    joined = with_ledger_totals(spine, lsrc, now, only)
    term = (F.coalesce(F.col("total_revenue_before_vat"), F.lit(0.0))
            - F.coalesce(F.col("total_cost_before_vat"), F.lit(0.0))).cast(TERM_TYPE)
    rows = (F.coalesce(F.col("cost_rows"), F.lit(1)) * F.coalesce(F.col("revenue_rows"), F.lit(1)))
    return (joined.withColumnRenamed("id", "txn_key").withColumnRenamed("txn_amount", "amount")
            .groupBy(*GRAIN).agg(F.sum(term * rows.cast(MULTIPLICITY_TYPE)).alias("profit"))
            .withColumns({c: unpacked_text(c) for c in PACKED}))


def finish_fact(grain: DataFrame, now: datetime, salt: str | None = None) -> DataFrame:
    """Round the grain rows to cents and add the row id, load stamp and employee flag."""
    salt = run_salt(now) if salt is None else salt
    out = grain.select(
        row_key(*GRAIN, salt=salt).alias("id"),
        *[F.col(k) for k in DATE_TIME_KEYS],
        *[F.col(k) for k in ENTITY_KEYS],
        F.col("txn_key"),
        (F.col("client_key").isNotNull() & F.col("employee_key").isNotNull()).alias("is_employee"),
        F.col("amount"),
        to_money(F.coalesce(F.col("total_cost_before_vat"), F.lit(0.0))).alias("total_cost_before_vat"),
        to_money(F.coalesce(F.col("total_revenue_before_vat"), F.lit(0.0))).alias("total_revenue_before_vat"),
        to_money(F.coalesce(F.col("total_cost_after_vat"), F.lit(0.0))).alias("total_cost_after_vat"),
        to_money(F.coalesce(F.col("total_revenue_after_vat"), F.lit(0.0))).alias("total_revenue_after_vat"),
        F.round(F.col("profit"), 2).cast(MONEY).alias("total_profit"),
        load_timestamp(now).alias("loaddate"),
    )
    return conform(out, FACT_CONTRACT)


def build_fact(src: PaymentSources, now: datetime, spine_rows: DataFrame | None = None,
               ledger_src: PaymentSources | None = None, salt: str | None = None, few: bool = True) -> DataFrame:
    """The 20-column fact, in contract order (lazy; nothing is written)."""
    return finish_fact(priced_grain(src, now, spine_rows, ledger_src, few), now, salt)

"""Jobs building, checking and summarising the transaction fact."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farthing.functions.clock import run_clock
from farthing.operators.contracts import (
    cardinality_violations,
    conform,
    contract_report,
    duplicate_keys,
    null_violations,
    orphans,
)
from farthing.plans import reports
from farthing.plans.dimensions import DATE_TIME_KEYS, ENTITY_KEYS, resolve_keys
from farthing.plans.fact import (
    FACT_CONTRACT,
    FOREIGN_KEYS,
    NOT_NULL,
    PRIMARY_KEY,
    SPINE_COLUMNS,
    build_fact,
    parents,
)
from farthing.plans.refresh import load_fact, published_fact
from farthing.session import fresh_folder
from farthing.sources.tables import PaymentSources, read_payment_sources


def _fact(spark: SparkSession, source_dir: str, now: datetime | None = None) -> tuple[PaymentSources, DataFrame]:
    now = run_clock(now)
    src = read_payment_sources(spark, source_dir)
    return src, build_fact(src, now)


def fact_full(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Build, check and publish the whole fact into a new table; return the published table.

    The table goes to a fresh folder below the session's shared work folder.
    """
    now = run_clock(now)
    src = read_payment_sources(spark, source_dir)
    target = fresh_folder(spark, "transactions_fact")
    load_fact(spark, src, target, now, full_refresh=True)
    return published_fact(spark, target)


def fact_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transaction id with every distinct combination of its resolved dimension keys."""
    src = read_payment_sources(spark, source_dir)
    keys = resolve_keys(src.transactions_dimension.select(*SPINE_COLUMNS), src)
    return keys.select(F.col("id").alias("txn_key"), *DATE_TIME_KEYS, *ENTITY_KEYS, "is_employee").distinct()


def flag_is_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a transaction resolved both a client and an employee, per distinct key combination."""
    src = read_payment_sources(spark, source_dir)
    keys = resolve_keys(src.transactions_dimension.select(*SPINE_COLUMNS), src)
    return keys.select(F.col("id").alias("txn_key"), "client_key", "employee_key", "is_employee").distinct()


def check_contract(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """The fact conformed to its declared columns, types and order (schema checked without reading rows)."""
    _, fact = _fact(spark, source_dir, now)
    return conform(fact, FACT_CONTRACT)


def check_not_null(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """NULL counts of the fact's not-null columns."""
    _, fact = _fact(spark, source_dir, now)
    return null_violations(fact, NOT_NULL)


def check_primary_key(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Primary-key values of the fact held by more than one row."""
    _, fact = _fact(spark, source_dir, now)
    return duplicate_keys(fact, PRIMARY_KEY, "row_count")


def check_foreign_keys(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Per foreign key: fact rows pointing at no parent row, and rows with NULL there."""
    src, fact = _fact(spark, source_dir, now)
    return orphans(fact, FOREIGN_KEYS, parents(src))


def check_many_to_one(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Per relationship: fact rows whose key matches several parent rows."""
    src, fact = _fact(spark, source_dir, now)
    return cardinality_violations(fact, FOREIGN_KEYS, parents(src))


def fact_contract_report(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """All contract checks of the fact in one report (one scan of the fact)."""
    src, fact = _fact(spark, source_dir, now)
    return contract_report(fact, NOT_NULL, PRIMARY_KEY, FOREIGN_KEYS, parents(src))


def profit_by_created_day(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Daily rows, transactions, cost, revenue and profit by creation date."""
    _, fact = _fact(spark, source_dir, now)
    return reports.profit_by_created_day(fact)


def profit_by_wallet(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Rows, transactions, cost, revenue and profit per wallet."""
    _, fact = _fact(spark, source_dir, now)
    return reports.profit_by_wallet(fact)


def fanout_txn_keys(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Transactions that produced more than one fact row."""
    _, fact = _fact(spark, source_dir, now)
    return reports.fanout_txn_keys(fact)


def unresolved_keys_report(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Per dimension key column, fact rows where the key stayed unresolved."""
    _, fact = _fact(spark, source_dir, now)
    return reports.unresolved_keys(fact)


def shared_detail_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail ids shared by several transactions."""
    return reports.shared_detail_ids(read_payment_sources(spark, source_dir).transactions_dimension)


def type_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per type text: rows, settled rows and whether a cost or revenue rule prices it."""
    return reports.type_coverage(read_payment_sources(spark, source_dir).transactions_dimension)


def current_version_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension natural keys with more than one current version."""
    return reports.current_version_conflicts(read_payment_sources(spark, source_dir))


def late_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions loaded more than a day after their last modification, which the watermark picks up late."""
    return reports.late_rows(read_payment_sources(spark, source_dir).transactions_dimension)


def profit_by_type_and_day(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Daily rows, transactions, cost, revenue and profit per priced transaction type."""
    src, fact = _fact(spark, source_dir, now)
    return reports.profit_by_type_and_day(fact, src.transactions_dimension)


def wallet_cohort_profit(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """How many wallets of each first month stay active in later months, and the profit they bring.

    Reads the published fact, since the report needs it twice.
    """
    src = read_payment_sources(spark, source_dir)
    return reports.wallet_cohort_profit(fact_full(spark, source_dir, now), src.wallets_dimension, src.date_dimension)

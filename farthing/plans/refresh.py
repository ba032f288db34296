"""Loading the fact: full load, incremental refresh, and the entry point choosing between them.

Full load: build the whole fact, stage it, run the contract checks on the
written rows, publish it as the table's new version.

Incremental refresh: read the published fact's greatest ``loaddate`` (the
watermark; 1900-01-01 for an empty table), take the transaction rows stamped
strictly after it, build their fact rows, check the batch, and replace every
published row whose ``txn_key`` occurs in the batch by the batch rows. Both
ledgers still see every transaction that shares a detail id with the batch
(a join prunes the rest), so a new row picks up ledger rows of older
versions exactly as a full build would. The batch is written before it is
merged, which cuts its lineage: the checks and the merge read the written
rows instead of recomputing the batch.

The watermark is the fact's own load stamp (UTC plus three hours) compared
with the source's ``loaddate``; rows stamped at or before it are never picked
up. Callers that track the source's own load time can pass another column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farthing.operators.contracts import ContractError, contract_report
from farthing.operators.loading import high_watermark_value, newer_than, upsert_table
from farthing.plans.fact import FACT_CONTRACT, FOREIGN_KEYS, NOT_NULL, PRIMARY_KEY, SPINE_COLUMNS, build_fact, parents
from farthing.sources import snapshots
from farthing.sources.tables import PaymentSources

# The one check that is reported but does not block publishing: a transaction id
# with several source rows (repeated rows, later versions) is a known property of
# the source, not a build error.
REPORTED_ONLY = ("many_to_one", "txn_key")
CREATION_DAY = "date_txn_created_key"


@dataclass
class LoadResult:
    mode: str
    path: str
    watermark: datetime | None = None
    report: list[Row] = field(default_factory=list)
    previous: str | None = None
    """Path of the version before; None if there was none."""


def check_fact(src: PaymentSources, written: DataFrame) -> list[Row]:
    """Run the fact's contract checks on written rows; fail if one that blocks publishing finds violations."""
    report = contract_report(written, NOT_NULL, PRIMARY_KEY, FOREIGN_KEYS, parents(src)).collect()
    failing = [r for r in report if r["violations"] > 0
               and (r["check_name"], r["column_name"]) != REPORTED_ONLY]
    if failing:
        desc = ", ".join(f"{r['check_name']}({r['column_name']})={r['violations']}" for r in failing)
        raise ContractError(f"fact contract violated: {desc}")
    return report


def _read_written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_CONTRACT).parquet(path).select(*FACT_CONTRACT.fieldNames())


def facts_of(src: PaymentSources, rows: DataFrame, now: datetime, salt: str | None = None, few: bool = True) -> DataFrame:
    """Fact rows of some transaction rows only. The ledgers see every transaction that shares a detail id with them.

    Without ``few``, all detail ids are priced: the result is the same, but the ids of the rows needn't be collected first.
    """
    return build_fact(src, now, spine_rows=rows, salt=salt, few=few)


def full_load(spark: SparkSession, src: PaymentSources, target: str, now: datetime,
              before_publish: Callable[[str], None] | None = None, salt: str | None = None) -> LoadResult:
    """Replace the fact table as a whole by a complete, checked rebuild."""
    fact = build_fact(src, now, salt=salt)
    staged = snapshots.stage(fact, target, snapshots.new_run_id())
    report = check_fact(src, _read_written(spark, staged))
    if before_publish is not None:
        before_publish(staged)
    previous = snapshots.current_path(spark, target)
    return LoadResult("full", snapshots.publish(spark, target, staged), None, report, previous)


def incremental_load(spark: SparkSession, src: PaymentSources, target: str, now: datetime,
                     before_publish: Callable[[str], None] | None = None, salt: str | None = None,
                     stamp_column: str = "loaddate") -> LoadResult:
    """Upsert the fact rows of transactions stamped after the published fact's watermark."""
    previous = snapshots.current_path(spark, target)
    held = snapshots.read_table(spark, target)
    watermark = high_watermark_value(held, "loaddate")
    batch = facts_of(src, newer_than(src.transactions_dimension, watermark, stamp_column), now, salt, few=not held.isEmpty())
    report: list[Row] = []
    path = upsert_table(spark, target, batch, "txn_key", [lambda written: report.extend(check_fact(src, written))],
                        before_publish)
    return LoadResult("incremental", path, watermark, report, previous)


def backfill_days(spark: SparkSession, src: PaymentSources, target: str, now: datetime, first: date, last: date,
                  before_publish: Callable[[str], None] | None = None, salt: str | None = None) -> LoadResult:
    """Rebuild the fact of the creation days ``first`` to ``last``, both included, whatever the watermark.

    Every transaction with a row created on one of these days gets the rows
    that a full build has for it. Rows of these days whose transactions are
    gone from the source vanish; all other rows stay.
    """
    td = src.transactions_dimension
    created = F.to_date("transaction_createdat_local").between(F.lit(first), F.lit(last))
    chosen = td.join(td.where(created).select("id").distinct(), "id", "left_semi").select(*SPINE_COLUMNS)
    # Written once, since several steps read them.
    rows_path = snapshots.stage(chosen, target, f"{snapshots.new_run_id()}-rows")
    rows = spark.read.schema(chosen.schema).parquet(rows_path)
    days = src.date_dimension.where(F.col("full_date").between(F.lit(first), F.lit(last))).select("date_id")
    keys = [r[0] for r in days.collect()]
    report: list[Row] = []
    previous = snapshots.current_path(spark, target)
    path = upsert_table(spark, target, facts_of(src, rows, now, salt), "txn_key",
                        [lambda written: report.extend(check_fact(src, written))], before_publish,
                        also_remove=F.col(CREATION_DAY).isin(keys))
    snapshots.remove_own(spark, rows_path)
    return LoadResult("backfill", path, None, report, previous)


def load_fact(spark: SparkSession, src: PaymentSources, target: str, now: datetime, full_refresh: bool = False,
              before_publish: Callable[[str], None] | None = None, salt: str | None = None) -> LoadResult:
    """Full load when the table is absent or a full refresh is requested, incremental otherwise."""
    if full_refresh or not snapshots.table_exists(spark, target):
        return full_load(spark, src, target, now, before_publish, salt)
    return incremental_load(spark, src, target, now, before_publish, salt)


def published_fact(spark: SparkSession, target: str) -> DataFrame:
    """The published fact in contract column order and types."""
    return snapshots.read_table(spark, target, schema=FACT_CONTRACT)


def empty_fact(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FACT_CONTRACT)


def source_rows_up_to(td: DataFrame, cutoff: datetime, column: str = "loaddate") -> DataFrame:
    """The transaction rows a source held at ``cutoff``: stamped at or before it (NULL stamps excluded)."""
    return td.where(F.col(column) <= F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))

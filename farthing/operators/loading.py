"""Loading: high-water marks, batch selection, upserts and full replacement.

Targets are snapshot-published tables (see ``farthing.sources.snapshots``):
every load stages what it changes, runs its checks on written rows, and only
then publishes. A failed or stopped load leaves
the published table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farthing.functions.clock import wall_floor, wall_literal
from farthing.functions.text import compact_key
from farthing.operators.contracts import assert_same_schema, schema_changes
from farthing.operators.lookups import proven_small
from farthing.sources import snapshots

EMPTY_WATERMARK = "1900-01-01 00:00:00"


def high_watermark(df: DataFrame, col: str = "loaddate", floor: str = EMPTY_WATERMARK) -> DataFrame:
    """One row, ``watermark``: the greatest ``col`` (NULLs ignored), or ``floor`` if there is none."""
    return df.agg(F.coalesce(F.max(F.col(col)), wall_floor(floor)).alias("watermark"))


def high_watermark_value(df: DataFrame, col: str = "loaddate", floor: str = EMPTY_WATERMARK) -> datetime:
    """The high-water mark as a Python value: one aggregated row reaches the driver."""
    return high_watermark(df, col, floor).collect()[0]["watermark"]


def newer_than(df: DataFrame, watermark: datetime | Column, col: str = "loaddate") -> DataFrame:
    """Rows stamped strictly after the watermark; a NULL stamp never qualifies.

    A Python watermark becomes a literal, so the filter reaches the Parquet scan.
    """
    mark = wall_literal(watermark) if isinstance(watermark, datetime) else watermark
    return df.where(F.col(col) > mark)


REPLACED = "replaced_key"


def replaced_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Distinct compact keys that both the target and the batch hold, as ``replaced_key``; NULL is no key."""
    held, coming = (df.where(F.col(key).isNotNull()).select(compact_key(key).alias(REPLACED)).distinct()
                    for df in (target, batch))
    return held.join(coming, REPLACED, "left_semi")


def unreplaced(target: DataFrame, key: str, replaced: DataFrame) -> DataFrame:
    """The target's rows whose key is none of the ``replaced_keys``."""
    return target.join(replaced, compact_key(target[key]) == replaced[REPLACED], "left_anti")


def upsert(target: DataFrame, batch: DataFrame, key: str, replaced: DataFrame | None = None) -> DataFrame:
    """Delete-then-insert by key: target rows whose key occurs in the batch go, all batch rows come.

    Repeated keys and rows of the batch all stay; a NULL key deletes nothing.
    ``replaced`` are the ``replaced_keys``, if they are known already.
    """
    replaced = replaced_keys(target, batch, key) if replaced is None else replaced
    return unreplaced(target, key, replaced).unionByName(batch)


Check = Callable[[DataFrame], None]


def upsert_table(spark: SparkSession, root: str, batch: DataFrame, key: str,
                 checks: Sequence[Check] = (), before_publish: Callable[[str], None] | None = None,
                 also_remove: Column | None = None) -> str:
    """Upsert ``batch`` into the published table at ``root`` by ``key``; return the new version's path.

    A batch whose columns differ from the table's fails before anything is
    written. The batch is written once and checked; then the rows that stay are
    written beside it, which makes the new version of the table.
    ``also_remove`` marks further rows of the table to drop.

    Most rows of a table are not replaced by a batch. So the replaced keys are
    found first, from the keys alone, and broadcast if they are proven small:
    the table's whole rows are then not shuffled. A table without rows has
    nothing to replace or keep.
    """
    current = snapshots.read_table(spark, root)
    assert_same_schema(batch.schema, current.schema)
    run = snapshots.new_run_id()
    staged = snapshots.stage(batch.select(*current.columns), root, run)
    written = spark.read.schema(current.schema).parquet(staged)
    for check in checks:
        check(written)
    keys_path = None
    if not current.isEmpty():
        stays = F.lit(True) if also_remove is None else ~F.coalesce(also_remove, F.lit(False))
        keys_path = snapshots.stage(replaced_keys(current, written, key), root, f"{run}-keys")
        replaced = spark.read.schema(f"{REPLACED} binary").parquet(keys_path)
        small = proven_small(replaced)
        snapshots.add_to_staged(unreplaced(current.where(stays), key, replaced if small is None else small), staged)
    if before_publish is not None:
        before_publish(staged)
    path = snapshots.publish(spark, root, staged)
    if keys_path is not None:
        snapshots.remove_own(spark, keys_path)
    return path


def upsert_batches(spark: SparkSession, root: str, batches: Iterable[tuple[str, DataFrame]], key: str
                   ) -> dict[str, list[tuple[str, str, str | None, str | None]]]:
    """Upsert named batches in turn. One whose columns differ from the table's is refused whole.

    Returns the changed columns of each refused batch, as ``schema_changes`` gives them.
    """
    refused = {}
    for name, batch in batches:
        changes = schema_changes(batch.schema, snapshots.read_table(spark, root).schema)
        if changes:
            refused[name] = changes
        else:
            upsert_table(spark, root, batch, key)
    return refused

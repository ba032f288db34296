"""Contracts and data-quality checks.

Parquet stores no constraints, so the declared ones (exact columns and types,
not-null, primary key, foreign keys, many-to-one relationships) are checked
by Spark jobs that return their violations. The schema checks read no rows.
The key checks pre-aggregate: the values of all checked columns are counted
together with the keys of their parents, so each table is scanned once for all
checks and each distinct key value is shuffled once, however many rows hold it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from farthing.functions.text import compact_key
from farthing.operators.ledger import row_digest
from farthing.operators.lookups import proven_small
from farthing.session import fresh_folder


class ContractError(ValueError):
    """A result does not match its declared contract."""


@dataclass(frozen=True)
class ForeignKey:
    """A fact column that must name a row of ``parent`` (by ``parent_column``)."""

    column: str
    parent: str
    parent_column: str


def schema_changes(batch: StructType, target: StructType) -> list[tuple[str, str, str | None, str | None]]:
    """Columns added, removed or retyped in ``batch`` relative to ``target``.

    Returns ``(column, change, target_type, batch_type)`` with Spark simple
    type names; names compare exactly. Target order first, then added ones.
    """
    t = {f.name: f.dataType for f in target.fields}
    b = {f.name: f.dataType for f in batch.fields}
    out: list[tuple[str, str, str | None, str | None]] = []
    for name, dtype in t.items():
        if name not in b:
            out.append((name, "removed", dtype.simpleString(), None))
        elif b[name].simpleString() != dtype.simpleString():  # nullability plays no part
            out.append((name, "retyped", dtype.simpleString(), b[name].simpleString()))
    for name, dtype in b.items():
        if name not in t:
            out.append((name, "added", None, dtype.simpleString()))
    return out


SCHEMA_CHANGE_SCHEMA = StructType([
    StructField("column_name", StringType()),
    StructField("change", StringType()),
    StructField("target_type", StringType()),
    StructField("batch_type", StringType()),
])


def schema_change_frame(spark: SparkSession, batch: StructType, target: StructType) -> DataFrame:
    """``schema_changes`` as a DataFrame (built from the two schemas only)."""
    return spark.createDataFrame(schema_changes(batch, target), SCHEMA_CHANGE_SCHEMA)


def assert_same_schema(batch: StructType, target: StructType) -> None:
    """Fail before writing if a batch column was added, removed or retyped."""
    changes = schema_changes(batch, target)
    if changes:
        desc = ", ".join(f"{c} {kind} ({tt} -> {bt})" for c, kind, tt, bt in changes)
        raise ContractError(f"batch schema differs from target: {desc}")


def conform(df: DataFrame, contract: StructType) -> DataFrame:
    """Exactly the contract's columns with its types, in its order; otherwise fail naming the column.

    Matching is by name, not position. Only the schema is inspected.
    """
    changes = schema_changes(df.schema, contract)
    if changes:
        c, kind, tt, bt = changes[0]
        raise ContractError(f"column {c!r} {kind}: contract type {tt}, result type {bt}")
    return df.select(*contract.fieldNames())


def null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, null_rows)`` for each column, in one pass."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows"))
                                  for c in cols]))
    return counts.select(stacked.alias("s")).select("s.column_name", "s.null_rows")


def duplicate_keys(df: DataFrame, cols: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Non-NULL key values held by more than one row, with their row counts."""
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def _key_findings(df: DataFrame, own: Sequence[str], fks: Sequence[ForeignKey],
                  parents: Mapping[str, DataFrame]) -> DataFrame:
    """Per checked column: null_rows, repeated_rows, orphan_rows, violating_rows, repeated_parents.

    The keys of the checked rows and those of their parents are counted in one
    aggregation, so both sides are scanned and shuffled once, as compact keys.
    Columns that refer to the same parent key share its groups, each with a
    count of its own.
    """
    groups: dict[tuple[str, str] | None, list[str]] = {None: list(own)} if own else {}
    for fk in fks:
        groups.setdefault((fk.parent, fk.parent_column), []).append(fk.column)
    names = list(groups.values())
    slots = range(max(map(len, names)))
    used = F.explode(F.array(*[F.struct(F.lit(g).alias("group"), compact_key(c).alias("key"), F.lit(i).alias("slot"))
                               for g, columns in enumerate(names) for i, c in enumerate(columns)]))
    keys = [df.select(used.alias("u")).select("u.*")]
    for g, source in enumerate(groups):
        if source is not None:
            parent, column = source
            keys.append(parents[parent].where(F.col(column).isNotNull())
                        .select(F.lit(g).alias("group"), compact_key(column).alias("key"), F.lit(-1).alias("slot")))
    counts = reduce(DataFrame.unionByName, keys).groupBy("group", "key").agg(
        F.count(F.when(F.col("slot") == -1, 1)).alias("parent_rows"),
        *[F.count(F.when(F.col("slot") == i, 1)).alias(f"rows_{i}") for i in slots])
    column_name = F.array(*[F.array(*[F.lit(c) for c in columns]) for columns in names])
    per_key = (counts.select("group", "key", "parent_rows", F.posexplode(F.array(*[f"rows_{i}" for i in slots])).alias("slot", "rows"))
               .where("rows > 0").withColumn("column_name", column_name[F.col("group")][F.col("slot")])
               .withColumn("own", F.lit(bool(own)) & (F.col("group") == 0)))

    def rows_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("rows")).otherwise(0)).cast("long")

    return per_key.groupBy("own", "column_name").agg(
        rows_where("key is null").alias("null_rows"),
        rows_where("key is not null and rows > 1").alias("repeated_rows"),
        rows_where("key is not null and parent_rows = 0").alias("orphan_rows"),
        rows_where("parent_rows > 1").alias("violating_rows"),
        F.count(F.when(F.col("parent_rows") > 1, 1)).cast("long").alias("repeated_parents"))


def key_check_counts(df: DataFrame, fks: Sequence[ForeignKey], parents: Mapping[str, DataFrame]) -> DataFrame:
    """Per foreign-key column: orphan, NULL and many-to-one violation counts.

    Columns: column_name, parent, orphan_rows, null_rows, violating_rows,
    repeated_parents. A NULL value passes both checks.
    """
    names = df.sparkSession.createDataFrame([(fk.column, fk.parent) for fk in fks], "column_name string, parent string")
    return names.join(_key_findings(df, [], fks, parents), "column_name", "left").select(
        "column_name", "parent",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
          for c in ("orphan_rows", "null_rows", "violating_rows", "repeated_parents")])


def orphans(df: DataFrame, fks: Sequence[ForeignKey], parents: Mapping[str, DataFrame]) -> DataFrame:
    """``(column_name, parent, orphan_rows, null_rows)``: rows whose non-NULL key has no parent."""
    return key_check_counts(df, fks, parents).select("column_name", "parent", "orphan_rows", "null_rows")


def cardinality_violations(df: DataFrame, fks: Sequence[ForeignKey], parents: Mapping[str, DataFrame]) -> DataFrame:
    """``(column_name, parent, violating_rows, repeated_parents)``: keys matching several parent rows."""
    return key_check_counts(df, fks, parents).select("column_name", "parent", "violating_rows", "repeated_parents")


REPORT_SCHEMA = StructType([
    StructField("check_name", StringType()),
    StructField("column_name", StringType()),
    StructField("violations", LongType()),
])


def contract_report(df: DataFrame, not_null: Sequence[str], primary_key: Sequence[str],
                    fks: Sequence[ForeignKey], parents: Mapping[str, DataFrame]) -> DataFrame:
    """One violation count per check and column.

    ``not_null``: rows with NULL; ``primary_key``: rows whose non-NULL value
    occurs more than once; ``foreign_key``: rows whose non-NULL value has no
    parent; ``many_to_one``: rows whose non-NULL value has several parents.
    """
    own = list(dict.fromkeys([*not_null, *primary_key]))
    checks = F.when(F.col("own"), F.create_map(F.lit("not_null"), "null_rows", F.lit("primary_key"), "repeated_rows")).otherwise(
        F.create_map(F.lit("foreign_key"), "orphan_rows", F.lit("many_to_one"), "violating_rows"))
    found = _key_findings(df, own, fks, parents).select("column_name", F.explode(checks).alias("check_name", "violations"))
    spark = df.sparkSession
    expected = spark.createDataFrame(
        [("not_null", c) for c in not_null] + [("primary_key", c) for c in primary_key]
        + [("foreign_key", fk.column) for fk in fks] + [("many_to_one", fk.column) for fk in fks],
        "check_name string, column_name string")
    return expected.join(found, ["check_name", "column_name"], "left").select(
        "check_name", "column_name", F.coalesce(F.col("violations"), F.lit(0).cast("long")).alias("violations"))


def copy_differences(left: DataFrame, right: DataFrame, columns: Sequence[str],
                     left_name: str = "left_copies", right_name: str = "right_copies") -> DataFrame:
    """Distinct rows over ``columns`` whose number of copies differs between two written tables.

    NULLs compare equal. Digests stand for the rows while their copies are
    counted, so only rows that differ are moved whole. Both tables are read twice.
    """
    sides = [df.select(*columns).withColumn("digest", row_digest(df.select(*columns))) for df in (left, right)]
    tagged = reduce(DataFrame.unionByName, [df.select("digest", F.lit(side).alias("side")) for side, df in enumerate(sides)])
    counts = tagged.groupBy("digest").agg(F.count(F.when(F.col("side") == 0, 1)).alias(left_name),
                                          F.count(F.when(F.col("side") == 1, 1)).alias(right_name))
    spark = left.sparkSession
    # Written once, since they are measured before they are joined.
    path = fresh_folder(spark, "differing_rows")
    counts.where(F.col(left_name) != F.col(right_name)).write.parquet(path)
    differing = spark.read.schema(counts.schema).parquet(path)
    small = proven_small(differing)
    rows = reduce(DataFrame.unionByName, sides).join(differing if small is None else small, "digest")
    return rows.select(*columns, left_name, right_name).distinct()

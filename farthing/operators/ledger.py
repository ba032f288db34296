"""Ledger composition: padded measure layouts, distinct unions, grain aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, NumericType, TimestampNTZType, TimestampType


@dataclass(frozen=True)
class Measure:
    """One column of a ledger layout with the value used when a rule leaves it out."""

    name: str
    type: str = "double"
    default: float | str | None = 0.0


def with_measures(df: DataFrame, base: Sequence[str], layout: Sequence[Measure],
                  values: Mapping[str, Column]) -> DataFrame:
    """The ``base`` columns plus every layout column, padded with its default.

    Values are cast to the layout type, so all rules of a ledger produce the
    same columns in the same order with the same types.
    """
    unknown = set(values) - {m.name for m in layout}
    if unknown:
        raise KeyError(f"not in layout: {sorted(unknown)}")
    cols = [F.col(c) for c in base]
    for m in layout:
        expr = values.get(m.name, F.lit(m.default))
        cols.append(expr.cast(m.type).alias(m.name))
    return df.select(*cols)


# Types whose values hold no comma as text.
PLAIN_TYPES = (BooleanType, NumericType, DateType, TimestampType, TimestampNTZType)


def row_digest(df: DataFrame) -> Column:
    """Half of the SHA-256 of a whole row: equal for rows that ``distinct`` takes as equal (0.0 and -0.0, NULL and NULL)."""
    strings = [F.col(f.name).cast("string") for f in df.schema if not isinstance(f.dataType, PLAIN_TYPES)]
    others = [F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, DoubleType) else F.col(f.name)
              for f in df.schema if isinstance(f.dataType, PLAIN_TYPES)]
    # The lengths come first, so that no two rows give the same text; a NULL has none.
    heads = [F.coalesce(v.cast("string"), F.lit("")) for v in [*map(F.octet_length, strings), *others]]
    return F.substring(F.unhex(F.sha2(F.concat_ws(",", *heads, *strings), 256)), 1, 16)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION``: positional union with every repeated row removed, also within one input.

    NULLs compare equal. Spark plans one aggregation for the whole chain, with
    partial (map-side) de-duplication before the shuffle.
    """
    if not dfs:
        raise ValueError("union_distinct needs at least one input")
    return reduce(DataFrame.union, dfs).distinct()

"""Embedding vectors as whole numbers, so that sums and distances are exact in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components must be smaller than this, so that squared distances of 64 of them fit 64 bits.
LARGEST = 1 << 27


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, as integers; fails on a component that is too large for exact distances."""
    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(scaled) < LARGEST, scaled.cast("int")).otherwise(
            F.raise_error(F.lit("a vector component is too large for exact distances")).cast("int"))

    return F.transform(vector, whole)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is neither NULL nor empty nor holds a component that is NULL, NaN or infinite."""
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(x.isNotNull() & (F.size(x) > 0)).where(~bad)

"""Lookups: attaching dimension rows to a driving table.

Every lookup is an equi-join (optionally with a residual range test), so Spark
plans it as a hash or sort-merge join; none becomes a nested loop. Dimension
columns are projected and renamed before the join, so lookups compose without
name clashes and only the needed dimension columns travel through a shuffle.

Broadcasting is never assumed: ``mark_broadcastable`` measures candidate sides
(all in one job) and hints only those under a limit in bytes. Anything larger is
left to the planner and adaptive execution, which also splits skewed
partitions of the driving side (a single busy wallet can hold a large share
of all transactions).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farthing.functions.clock import minute_text

# Size under which a dimension side is hinted for broadcast. The fixed
# dimensions of the payments fact are far below it; anything that grows with
# the data is expected to exceed it at scale and is then shuffled instead.
BROADCAST_MAX_BYTES = 100 * 1024 * 1024

KeySpec = Sequence[tuple[Column | str, str]]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def frame_bytes(frames: Mapping[str, DataFrame]) -> dict[str, int]:
    """Size of each frame, measured over all its rows in a single Spark job.

    A row counts as eight bytes a column, as Spark lays rows out, plus its
    values as JSON text, which covers strings and arrays of any length.
    """
    if not frames:
        return {}
    parts = []
    for name, df in frames.items():
        row = F.octet_length(F.to_json(F.struct(*df.columns))) + F.lit(8 * (len(df.columns) + 1))
        parts.append(df.agg(F.coalesce(F.sum(row), F.lit(0)).alias("bytes")).select(F.lit(name).alias("name"), "bytes"))
    return {r["name"]: int(r["bytes"]) for r in reduce(DataFrame.unionByName, parts).collect()}


def mark_broadcastable(frames: Mapping[str, DataFrame], max_bytes: int = BROADCAST_MAX_BYTES) -> dict[str, DataFrame]:
    """Hint for broadcast those frames whose size is proven to be at most ``max_bytes``."""
    sizes = frame_bytes(frames)
    return {name: (F.broadcast(df) if sizes[name] <= max_bytes else df) for name, df in frames.items()}


def _key_name(dim_col: str) -> str:
    return f"__key_{dim_col}"


def _value_name(src: str) -> str:
    return f"__val_{src}"


def lookup(left: DataFrame, dim: DataFrame, keys: KeySpec, take: Mapping[str, str],
           how: str = "left", residual=None) -> DataFrame:
    """Attach ``take`` columns (``out_name -> dim_column``) of every ``dim`` row matching ``keys``.

    ``keys`` pairs a driving-side column or expression with a dimension column;
    NULL never matches. ``residual`` is an optional function of a name-mapping
    function (dimension column -> projected column) returning an extra join
    condition, such as a validity range. With ``how="left"`` an unmatched row
    keeps NULLs; several matches give several rows.

    The dimension is projected to canonical names that depend only on its own
    columns, so repeated lookups of one dimension (a date for three roles, a
    tariff for two rules) plan identical exchanges that Spark builds once.
    """
    dim_cols = list(dict.fromkeys([d for _, d in keys]))
    value_cols = list(dict.fromkeys(take.values()))
    proj = dim.select(*[F.col(d).alias(_key_name(d)) for d in dim_cols],
                      *[F.col(v).alias(_value_name(v)) for v in value_cols])
    cond = reduce(lambda a, b: a & b, [_col(lc) == F.col(_key_name(d)) for lc, d in keys])
    if residual is not None:
        cond = cond & residual(lambda c: F.col(_value_name(c)))
    joined = left.join(proj, cond, how)
    return joined.select(*left.columns, *[F.col(_value_name(src)).alias(name) for name, src in take.items()])


def lookup_current(left: DataFrame, dim: DataFrame, keys: KeySpec, take: Mapping[str, Column | str],
                   flag: str = "currentflag", how: str = "left") -> DataFrame:
    """Lookup restricted to current dimension versions (flag true; false or NULL is not current).

    The flag test sits on the dimension side, inside the join condition, so
    transactions without a current version are kept with NULLs.
    """
    return lookup(left, dim.where(F.col(flag) == F.lit(True)), keys, take, how)


def lookup_valid_at(left: DataFrame, dim: DataFrame, keys: KeySpec, take: Mapping[str, str],
                    at: Column | str, start: str, end: str, open_end: Column | None = None,
                    how: str = "left") -> DataFrame:
    """Lookup of every dimension row valid at ``at``: ``start <= at <= end``, ends included.

    A NULL ``end`` means ``open_end`` when given (an open period lasts until
    the clock), otherwise it never matches. All valid rows match, not only
    the latest. The equality keys stay hash keys; the range is a residual.
    """
    take_all = {**take, f"__start_{start}": start, f"__end_{end}": end}

    def in_range(c) -> Column:
        upper = c(end) if open_end is None else F.coalesce(c(end), open_end)
        return _col(at).between(c(start), upper)

    out = lookup(left, dim, keys, take_all, how, residual=in_range)
    return out.drop(f"__start_{start}", f"__end_{end}")


def date_keys(df: DataFrame, date_dim: DataFrame, roles: Mapping[str, str],
              key: str = "date_id", day: str = "full_date") -> DataFrame:
    """For each ``out_col -> timestamp_col`` role, the key of the calendar date of the timestamp."""
    dims = date_dim.select(F.col(key).cast("int").alias(key), day)
    for out_col, ts_col in roles.items():
        df = lookup(df, dims, [(F.to_date(F.col(ts_col)), day)], {out_col: key})
    return df


def time_keys(df: DataFrame, time_dim: DataFrame, roles: Mapping[str, str],
              key: str = "time_id", text: str = "full_time") -> DataFrame:
    """For each role, the key of the ``HH:MM:00`` time-of-day row of the timestamp.

    Only rows whose text ends in ``:00`` can equal a minute text, so the
    dimension is narrowed to them before the join; repeated rows are kept.
    """
    minutes = time_dim.where(F.col(text).endswith(":00")).select(F.col(key).cast("int").alias(key), text)
    for out_col, ts_col in roles.items():
        df = lookup(df, minutes, [(minute_text(ts_col), text)], {out_col: key})
    return df


def frequent_values(df: DataFrame, col: str, min_share: float = 0.01) -> list:
    """Values of ``col`` that may hold at least ``min_share`` of the rows (NULL excluded).

    Uses Spark's frequent-items pass (one aggregation with counters bounded
    by ``1 / min_share``), so at most about ``1 / min_share`` values come back
    to the driver; the list can include a few less frequent values, which is
    harmless where it only steers work to another, equally exact, join path.
    """
    found = df.select(col).stat.freqItems([col], support=min_share).collect()[0][0]
    return sorted(v for v in found if v is not None)


def proven_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame | None:
    """``df`` hinted for broadcast when its size is at most ``max_bytes``, else ``None``."""
    return F.broadcast(df) if frame_bytes({"df": df})["df"] <= max_bytes else None

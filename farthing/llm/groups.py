"""Joining rows to what is known about their group, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than one of this many rows is large; there are fewer than this many large groups.
LARGE_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` joined to ``groups`` on ``key``; ``groups`` has one row per key, with the group's ``size``.

    Groups that hold more than a thousandth of all rows, fewer than a thousand
    in number, are broadcast, so that their rows stay where they are. All other
    rows are shuffled. ``groups`` is read several times and should be written or
    checkpointed.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.where(F.col(size) * LARGE_SHARE > total))
    small = groups.where(F.col(size) * LARGE_SHARE <= total)
    return rows.join(large, key).unionByName(rows.join(large.select(key), key, "left_anti").join(small, key))

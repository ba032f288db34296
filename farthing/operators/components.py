"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farthing.session import shared_work_dir


def links_by_shared_value(rows: DataFrame, member: str, value: str) -> DataFrame:
    """Links (a, b) that tie all ``member`` values with an equal ``value`` together.

    Each member is linked to the smallest one with the same value, so a value
    shared by n members makes n links and not all their pairs. NULL ties nothing.
    """
    rows = rows.where(F.col(member).isNotNull() & F.col(value).isNotNull()).select(F.col(member).alias("a"), value).distinct()
    least = rows.groupBy(value).agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(least, value).where("a != b").select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """The groups that ``links`` (a, b) make: each linked value as ``member`` with its group's smallest, ``root``.

    Each round ties the neighbours of every value to the smallest of them,
    first the larger neighbours and then the smaller ones, until only stars are
    left; that takes few rounds even for long chains. Rounds are checkpointed,
    so a lost executor repeats one round at most.
    """
    shared_work_dir(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, now = None, stars.select(state).first()[0]
    while now != before and now[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").where("b != m").toDF("a", "b")
        stars = small.unionByName(least.toDF("a", "b")).distinct().checkpoint()
        before, now = now, stars.select(state).first()[0]
    return stars.select(F.col("a").alias("member"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("member"), F.col("b").alias("root")).distinct())

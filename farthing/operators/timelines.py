"""Operators over time: spans between changes, sessions, states that last, and events close to each other.

All of them work on wall-clock ``timestamp_ntz`` columns and count in whole
microseconds. A busy key (a merchant wallet, say) never has to fit one task:
its events are divided by day or by minutes first, and only what is left of
each part is put in order as a whole.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farthing.functions.clock import wall_literal


def duration(minutes: int = 0, microseconds: int = 0) -> Column:
    """An interval that can be added to a wall-clock time."""
    return F.expr(f"INTERVAL '{minutes}' MINUTE + INTERVAL '{microseconds / 1_000_000:.6f}' SECOND")


def coverage_spans(periods: DataFrame, key: str, start: str, end: str, first: datetime, last: datetime) -> DataFrame:
    """For each ``key``, the time from ``first`` to ``last`` cut where the number of running periods changes.

    Periods include both ends; a NULL end lasts, one before its start never
    runs. Columns: key, span_start, span_end (both included) and ``running``,
    the number of periods that run all through the span. Every key is covered
    from ``first`` to ``last``, also outside all of its periods.

    The starts and ends of all periods are summed by moment and added up in
    order, so periods are never compared with each other.
    """
    low, high, tick = wall_literal(first), wall_literal(last), duration(microseconds=1)
    begin, until = F.col(start), F.col(end)
    touching = periods.where((begin <= high) & (until.isNull() | ((until >= low) & (until >= begin))))
    changes = (touching.select(key, F.greatest(begin, low).alias("span_start"), F.lit(1).alias("change"))
               .unionByName(touching.where(until < high).select(key, (until + tick).alias("span_start"), F.lit(-1).alias("change")))
               .unionByName(periods.select(key, low.alias("span_start"), F.lit(0).alias("change"))))
    moments = (changes.groupBy(key, "span_start").agg(F.sum("change").alias("change"))
               .where((F.col("change") != 0) | (F.col("span_start") == low)))
    order = Window.partitionBy(key).orderBy("span_start")
    return moments.select(key, "span_start", F.coalesce(F.lead("span_start").over(order) - tick, high).alias("span_end"),
                          F.sum("change").over(order).alias("running"))


def sessions(events: DataFrame, key: str, at: str, member: str, idle_minutes: int = 30) -> DataFrame:
    """Events of each ``key`` grouped into sessions that are at least ``idle_minutes`` apart.

    Columns: key, session_start, session_end (first and last event) and
    ``members``, the distinct ``member`` values of the session. Events without
    a key or a time are left out.

    Sessions are formed within each day first. A day leaves few of them however
    busy it was, and only these are put in order over all days, to join the
    ones that run past midnight.
    """
    gap = duration(minutes=idle_minutes)
    rows = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, at, member).distinct()
    daily = Window.partitionBy(key, F.to_date(at)).orderBy(at)
    opens = F.coalesce(F.col(at) - F.lag(at).over(daily) >= gap, F.lit(True))
    rows = rows.withColumn("opens", F.when(opens, F.col(at)))
    rows = rows.withColumn("part_start", F.max("opens").over(daily)).drop("opens")
    parts = rows.groupBy(key, "part_start").agg(F.max(at).alias("part_end"))
    overall = Window.partitionBy(key).orderBy("part_start")
    apart = F.coalesce(F.col("part_start") - F.lag("part_end").over(overall) >= gap, F.lit(True))
    parts = parts.withColumn("opens", F.when(apart, F.col("part_start")))
    parts = parts.select(key, "part_start", F.max("opens").over(overall).alias("session_start"))
    return rows.join(parts, [key, "part_start"]).groupBy(key, "session_start").agg(
        F.max(at).alias("session_end"), F.countDistinct(member).alias("members"))


def lasting_states(periods: DataFrame, key: str, start: str, end: str, rank: str, take: list[str]) -> DataFrame:
    """What is in force at any time: the period that runs, or else the last one that did.

    Of several running periods the latest start wins, then the greatest
    ``rank``; if none runs, the latest start of all that have begun. Columns:
    key, state_start, state_end (NULL for the last state), the ``take`` columns
    and ``running``. States of a key follow each other without gaps, so each
    moment from the first start on has exactly one.

    Only the moments at which a period starts or has ended are looked at. They
    are compared with the periods of the same key, which suits price lists and
    other tables with few periods per key.
    """
    tick = duration(microseconds=1)
    moments = (periods.select(key, F.col(start).alias("state_start"))
               .union(periods.where(F.col(end) >= F.col(start)).select(key, F.col(end) + tick)).distinct())
    begun = moments.join(periods.withColumnRenamed(key, "_key"), (F.col(key) == F.col("_key")) & (F.col(start) <= F.col("state_start")))
    runs = F.coalesce(F.col(end) >= F.col("state_start"), F.lit(True))
    best = begun.groupBy(key, "state_start").agg(F.max(F.struct(runs.alias("running"), start, rank, *[c for c in take if c != rank])).alias("best"))
    order = Window.partitionBy(key).orderBy("state_start")
    return best.select(key, "state_start", (F.lead("state_start").over(order) - tick).alias("state_end"),
                       *[F.col(f"best.{c}").alias(c) for c in take], "best.running")


def _minutes(at: Column) -> Column:
    """Whole minutes since 1970 of a wall-clock time."""
    return F.date_diff(F.to_date(at), F.lit("1970-01-01").cast("date")) * 1440 + F.hour(at) * 60 + F.minute(at)


def close_pairs(events: DataFrame, same: list[str], at: str, member: str, minutes: int = 10) -> DataFrame:
    """Pairs of events with equal ``same`` columns, different ``member`` and times at most ``minutes`` apart.

    Columns: ``same``, first_member, first_at, second_member, second_at. The
    first event is the earlier one, at equal times the one with the smaller
    ``member``. NULL in a ``same`` column pairs with nothing; equal events count once.

    Times are dealt into bins of ``minutes``. A later partner lies in the same
    bin or the next one, so every event is looked up in two bins instead of
    among all events of its key.
    """
    rows = events.select(*same, at, member).distinct()
    place = F.floor(_minutes(F.col(at)) / minutes)
    first = rows.select(*same, F.col(member).alias("first_member"), F.col(at).alias("first_at"),
                        F.explode(F.array(place, place + 1)).alias("place"))
    second = rows.select(*same, F.col(member).alias("second_member"), F.col(at).alias("second_at"), place.alias("place"))
    apart = F.col("second_at") - F.col("first_at")
    later = (F.col("second_at") > F.col("first_at")) | ((F.col("second_at") == F.col("first_at")) & (F.col("second_member") > F.col("first_member")))
    return (first.join(second, [*same, "place"]).where(later & (apart <= duration(minutes=minutes)) & (F.col("first_member") != F.col("second_member")))
            .drop("place"))

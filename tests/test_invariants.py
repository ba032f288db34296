"""Results do not depend on how the work is partitioned."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

from farthing.plans.fact import build_fact
from farthing.sources.tables import read_payment_sources

NOW = datetime(2025, 2, 1, tzinfo=timezone.utc)


def test_fact_is_independent_of_shuffle_partitions(spark, odd):
    src = read_payment_sources(spark, odd)
    seen = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            seen.append(Counter(tuple(r) for r in build_fact(src, NOW, salt="fixed").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen[0] == seen[1]
    assert sum(seen[0].values()) > 0

"""Keep the fact current from the transaction feed, read as a stream.

Each micro-batch of arriving transaction rows is turned into fact rows with
the same plan as a full build, and upserted into the published fact table by
``txn_key``. Within a micro-batch only the latest version of each transaction
(its rows with the greatest ``loaddate``, all of them if several share it)
is used, and so it is across micro-batches: the latest arrived rows of each
transaction are kept in a table beside the stream's checkpoint, so an older
version that arrives late changes nothing.
The ledgers are priced from the whole transactions table (a static read,
pruned by a semi-join to the detail ids of the micro-batch), so a row sees
the ledger rows of every transaction sharing its detail id.

Progress is kept in the query's checkpoint, and the upsert by key is
idempotent, so a restarted stream neither loses nor repeats rows: a batch
that is replayed after a failure replaces the rows it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farthing.operators.loading import upsert_table
from farthing.plans.fact import SPINE_COLUMNS
from farthing.plans.refresh import check_fact, empty_fact, facts_of
from farthing.sources import snapshots
from farthing.sources.tables import PaymentSources


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def latest_versions(rows: DataFrame, key: str = "id", stamp: str = "loaddate") -> DataFrame:
    """Rows carrying their key's greatest stamp (all of them on a tie); NULL stamps are dropped.

    The per-key maximum is a map-side combined aggregation joined back on
    ``(key, stamp)``, rather than a window that would hold a key's rows in one task.
    """
    stamped = rows.where(F.col(stamp).isNotNull())
    newest = stamped.groupBy(key).agg(F.max(stamp).alias(stamp))
    return stamped.join(newest, [key, stamp], "left_semi")


def upsert_arrivals(src: PaymentSources, target: str, arrivals: str, clock: Callable[[], datetime] = utc_now
                    ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler upserting the fact rows of each micro-batch into ``target``.

    ``arrivals`` is a table of the latest arrived rows of every transaction.
    """

    def handle(arrived: DataFrame, epoch_id: int) -> None:
        spark = arrived.sparkSession
        rows = arrived.select(*SPINE_COLUMNS, "loaddate", F.lit(epoch_id).cast("long").alias("epoch"))
        if not snapshots.table_exists(spark, arrivals):
            snapshots.write_snapshot(rows.limit(0), arrivals)
        # A micro-batch that is replayed brings its own rows again.
        earlier = snapshots.read_table(spark, arrivals).where(F.col("epoch") != epoch_id)
        found = latest_versions(earlier.join(rows.select("id").distinct(), "id", "left_semi").unionByName(rows))
        # Written once, since several steps read them.
        latest_path = snapshots.stage(found, arrivals, f"{snapshots.new_run_id()}-latest")
        latest = spark.read.schema(found.schema).parquet(latest_path)
        upsert_table(spark, arrivals, latest, "id")
        if not snapshots.table_exists(spark, target):
            snapshots.write_snapshot(empty_fact(spark), target)
        upsert_table(spark, target, facts_of(src, latest, clock()), "txn_key", [lambda written: check_fact(src, written)])
        snapshots.remove_own(spark, latest_path)

    return handle


def start_fact_stream(arrivals: DataFrame, src: PaymentSources, target: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None,
                      clock: Callable[[], datetime] = utc_now) -> StreamingQuery:
    """Start the continuous refresh of ``target`` from a streaming DataFrame of transaction rows.

    ``checkpoint`` must be on storage shared by the cluster. With
    ``available_now`` the query processes everything that has arrived and
    stops; otherwise it runs on ``processing_time`` triggers.
    """
    writer = (arrivals.where(F.col("loaddate").isNotNull()).writeStream
              .foreachBatch(upsert_arrivals(src, target, f"{checkpoint.rstrip('/')}-arrivals", clock))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

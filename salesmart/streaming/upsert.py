"""Streaming upserts: each micro-batch of landed rows is merged as it arrives.

The landing table is read as a file stream (an append-only feed); the
stream's checkpoint is the feed position. ``foreachBatch`` runs the
warehouse upsert with the micro-batch id as the curated version, skips
empty batches, and quarantines invalid records. Because the curated write
is versioned by batch id, a batch replayed after a failure between its
write and its commit finds its version complete and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesmart import specs as S
from salesmart.pipeline import Warehouse


def maintain_curated(
    warehouse: Warehouse,
    landed_stream: DataFrame,
    spec: S.EntitySpec,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    after_batch: Callable[[DataFrame, int], None] | None = None,
    version_of: Callable[[int], int] = lambda batch_id: batch_id,
) -> StreamingQuery:
    """Start the upsert stream of one entity.

    ``after_batch(batch, batch_id)`` runs after the curated write, e.g. to
    refresh aggregates touched by the batch. ``version_of`` maps a batch id
    to the curated version it writes (it must be increasing).
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        warehouse.upsert(spec, batch, version_of(batch_id))
        if after_batch is not None:
            after_batch(batch, batch_id)

    writer = (
        landed_stream.writeStream.queryName(f"upsert_{spec.entity}")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()

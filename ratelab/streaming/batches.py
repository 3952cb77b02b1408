"""Helper for starting a streaming query with a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch, batch_id)`` for each micro-batch, resuming from ``checkpoint``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(batch, batch_id)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )

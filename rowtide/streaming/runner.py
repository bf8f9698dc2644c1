"""Helper for starting a streaming query with a ``foreachBatch`` sink."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.clock import now_ms
from rowtide.storage.versions import Batch


def start(
    stream: DataFrame,
    checkpoint: str,
    write: Callable[[DataFrame, Batch], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write`` for each micro-batch, resuming from ``checkpoint``.

    With an ``interval`` such as ``"30 seconds"`` the query runs until it is stopped. Without one it
    processes the input available at startup and then terminates.

    Spark replays an interrupted batch on restart. A ``Batch`` holds both the query ID and the batch
    ID, so tables can detect a replay without mistaking a new checkpoint's batches for duplicates.
    """
    query_id: Future[str] = Future()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write(batch_df, Batch(query_id.result(), batch_id, now_ms()))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )
    query_id.set_result(query.id)
    return query

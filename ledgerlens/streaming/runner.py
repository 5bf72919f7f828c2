"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(writer_df: DataFrame, checkpoint: str, *, sink: str | None = None, foreach_batch=None,
          once: bool = True, name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start a query with a checkpoint.

    ``once=True`` processes everything available now (in as many batches as
    the source's limits give) and stops; otherwise the query runs until it
    is stopped.  Either a Parquet ``sink`` folder (exactly-once file sink) or
    a ``foreach_batch`` function receives the output.
    """
    writer = writer_df.writeStream.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch).outputMode(output_mode)
    else:
        writer = writer.format("parquet").option("path", sink).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

"""Exactly-once updates of a table set from a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tablewright.sources.table_set import TableSet


def build_table_writer(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    update_tables: Callable[[TableSet, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that calls ``update_tables`` and commits one version per micro-batch.

    Spark replays a batch if the query stopped before checkpointing its completion. The batch ID
    is committed atomically with the tables, so replayed batches are detected and skipped. The ID
    is tracked per checkpoint, because a new checkpoint restarts batch IDs at 0.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        counter_key = "batch of " + spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        tables = TableSet(spark, target)
        if batch_id <= tables.counters.get(counter_key, -1):
            return
        update_tables(tables, batch_df)
        tables.counters[counter_key] = batch_id
        tables.publish()

    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint
    )


def drain(writer: DataStreamWriter) -> None:
    """Process all available data, respecting the source's batch size limits, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def catch_up(writer: DataStreamWriter) -> None:
    """Run until there is no new data, then stop. For sources without ``availableNow`` support."""
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()

"""Writes a stream's micro-batches to a table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerline.sources.tables import MAX_PENDING_WRITES, Table

BatchWriter = Callable[[Table, DataFrame, str], object]


def run_available_now(
    stream: DataFrame,
    table: Table,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> DataFrame:
    """Process all data that has arrived since the last call and return the table's contents.

    `write_batch(table, batch, label)` must commit each batch in a single labelled write. Spark replays interrupted
    batches, and the label serves as the idempotency key. The checkpoint is stored in the table's directory, so the two
    cannot be mismatched. Periodic size-based compaction bounds the number of directories a reader has to open.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.has(label):
            # Evaluate the replayed batch anyway: Spark only commits streaming state when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        write_batch(table, batch, label)
        table.compact(beyond=MAX_PENDING_WRITES)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{table.path}/progress"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    return table.read()

"""Running a Structured Streaming query over everything available, restartably.

Streams read a table folder (new parquet files are new input), keep their
progress and aggregation state in a checkpoint folder below the shared folder,
and write through idempotent sinks, so a stopped query restarted on the same
folders continues where it left off without losing or repeating input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_until_caught_up(stream: DataFrame, checkpoint: str, foreach_batch: Callable[[DataFrame, int], None],
                        output_mode: str = "update", name: str | None = None) -> None:
    """Process all input available now in micro-batches, then stop.

    ``foreach_batch(batch_df, epoch_id)`` must be idempotent per epoch: after a
    failure Spark replays the last uncommitted epoch with the same rows.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(foreach_batch)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def run_and_close_windows(stream: DataFrame, checkpoint: str, foreach_batch: Callable[[DataFrame, int], None],
                          output_mode: str = "append", timeout_s: float = 120.0) -> None:
    """Like :func:`run_until_caught_up`, but also let the watermark close finished windows.

    Windows are emitted by the micro-batch after the one that moved the
    watermark past them, so the query keeps running on a short processing-time
    trigger until, after all input is processed, a batch without new rows has
    run, then stops.
    """
    import time

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(foreach_batch)
        .trigger(processingTime="1 second")
        .start()
    )
    try:
        query.processAllAvailable()
        start_batch = (query.lastProgress or {}).get("batchId", -1)
        deadline = time.monotonic() + timeout_s
        while time.monotonic() < deadline:
            progress = query.lastProgress or {}
            if progress.get("batchId", -1) > start_batch and progress.get("numInputRows", 1) == 0:
                break
            if query.exception() is not None:
                break
            time.sleep(0.5)
        else:
            raise TimeoutError(f"windows were still open after {timeout_s} s")
        query.processAllAvailable()
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


class StreamPlan:
    """A streaming job ready to run: its input, checkpoint, micro-batch handler and result.

    ``run_available()`` processes everything available now and returns the
    current result; ``start(interval)`` starts the same query as a long-running
    one on a processing-time trigger and returns its ``StreamingQuery``.  Both
    share the checkpoint, so they can take turns on the same folders.
    """

    def __init__(self, stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
                 output_mode: str, result: Callable[[], DataFrame], close_windows: bool = False,
                 after: Callable[[], None] | None = None):
        self.stream = stream
        self.checkpoint = checkpoint
        self.handle = handle
        self.output_mode = output_mode
        self.result = result
        self.close_windows = close_windows
        self.after = after

    def run_available(self) -> DataFrame:
        if self.close_windows:
            run_and_close_windows(self.stream, self.checkpoint, self.handle, self.output_mode)
        else:
            run_until_caught_up(self.stream, self.checkpoint, self.handle, self.output_mode)
        if self.after is not None:
            self.after()
        return self.result()

    def start(self, interval: str = "1 minute"):
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.handle)
            .trigger(processingTime=interval)
            .start()
        )


__all__ = ["run_until_caught_up", "run_and_close_windows", "StreamPlan"]

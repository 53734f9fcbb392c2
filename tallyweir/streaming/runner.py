"""Run Structured Streaming queries that write to a workspace."""

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyweir.storage.scratch import scratch_scope
from tallyweir.storage.workspace import Workspace

# Statements can arrive months late, so state has no watermark to bound it and must be kept off the JVM heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclasses.dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its ``foreachBatch`` handler.

    Progress is checkpointed in the workspace under the job's ``name``, so a restart reads only new input. Spark
    replays the last micro-batch if it was interrupted, so ``process`` must be idempotent.
    """

    workspace: Workspace
    name: str
    stream: DataFrame
    process: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query in the background, with ``every`` as the trigger interval, or ``availableNow`` if unset."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.workspace.path(f"checkpoints/{self.name}")
            )
            .foreachBatch(self._process_batch)
        )
        # A query copies the session config at startup, so these defaults can be unset immediately afterwards.
        conf = self.stream.sparkSession.conf
        missing_keys = [key for key in _STATE_STORE_CONFIG if key not in conf.getAll]
        try:
            for key in missing_keys:
                conf.set(key, _STATE_STORE_CONFIG[key])
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()
        finally:
            for key in missing_keys:
                conf.unset(key)

    def catch_up(self) -> None:
        """Process all available input, blocking until the query terminates."""
        self.start().awaitTermination()

    def _process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.workspace.spark):
            self.process(batch_df, batch_id)

"""Write streams to tables without losing or duplicating rows on restart."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rooftally.operators.groups import top_n_per_group
from rooftally.session import default_settings, get_parallelism
from rooftally.sources.folders import scratch_table, write_parquet
from rooftally.sources.outputs import MAX_APPENDED_FOLDERS, OutputStore
from rooftally.sources.tables import empty_table

# Deduplication state grows without bound, so store it on disk in RocksDB instead of on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config at startup, so concurrent starts must not revert each other's settings.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """A run of the streaming query that writes the output ``name``, checkpointed under ``_progress/<name>``."""

    outputs: OutputStore
    name: str
    poll_seconds: int | None = None
    max_folders: int = MAX_APPENDED_FOLDERS

    def _run(self, writer: DataStreamWriter) -> None:
        writer = writer.queryName(f"{self.name} in {self.outputs.path}")
        writer = writer.option(
            "checkpointLocation", f"{self.outputs.path}/_progress/{self.name}"
        )
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        # Spark never coalesces state partitions, and the default 200 state stores would overload a single machine.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self.outputs.spark))
        }
        with _START_LOCK, default_settings(
            self.outputs.spark, _STATE_STORE_SETTINGS | shuffle_settings
        ):
            query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> None:
        """Call ``process_batch`` on each micro-batch of new or updated rows. It must handle a replayed last batch."""
        self._run(
            stream_df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: process_batch(batch_df)
            )
        )

    def append(
        self, stream_df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append the stream to a Parquet table and return the table. The file sink log ensures exactly-once writes."""
        path = f"{self.outputs.path}/{self.name}"
        writer = stream_df.writeStream.format("parquet").option("path", path)
        self._run(writer.partitionBy(partition_by) if partition_by else writer)
        return self.outputs.spark.read.schema(stream_df.schema).parquet(path)

    def append_batches(
        self, stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to each micro-batch, append the result exactly once, and return the full table.

        Joins inside a stateful streaming query cannot use adaptive broadcast or skew handling.
        """
        spark = self.outputs.spark
        versions = self.outputs.versions(self.name)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A replayed batch must still be fully consumed to commit the stream's state.
            with scratch_table(spark, batch_df) as staged_df:
                if not versions.ends_with(label := f"batch{batch_id}"):
                    with versions.new(label) as path:
                        write_parquet(transform(staged_df), path)
            versions.compact(
                lambda path: write_parquet(self.outputs.read_appended(self.name), path),
                self.max_folders,
            )

        self._run(stream_df.writeStream.foreachBatch(write_batch))
        if versions.latest():
            return self.outputs.read_appended(self.name)
        return transform(empty_table(spark, dict(stream_df.dtypes)))

    def upsert(self, aggregates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert streaming aggregates into a table by ``keys`` and return the table.

        Each micro-batch contains the new totals for the updated groups, so the merge is idempotent.
        """
        spark = self.outputs.spark
        versions = self.outputs.versions(self.name)

        def read_latest() -> DataFrame:
            if path := versions.latest():
                return spark.read.schema(aggregates_df.schema).parquet(path)
            return empty_table(spark, dict(aggregates_df.dtypes))

        def merge_batch(updates_df: DataFrame) -> None:
            combined_df = updates_df.withColumn("age", F.lit(0)).unionByName(
                read_latest().withColumn("age", F.lit(1))
            )
            with versions.new() as path:
                write_parquet(
                    top_n_per_group(combined_df, keys, ["age"], 1).drop("age"), path
                )

        self.for_each_batch(aggregates_df, merge_batch)
        return read_latest()

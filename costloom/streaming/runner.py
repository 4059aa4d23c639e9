"""Shared source, checkpoint and sink handling for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from costloom.errors import DataQualityError
from costloom.session import is_single_machine
from costloom.sources import files
from costloom.sources.store import StoredTable
from costloom.sources.tables import read_table, stream_table

# Epoch microseconds: over 250,000 years ahead, with headroom to add intervals without overflow.
_MAX_EVENT_TIME = 9 * 10**18
# Spark's initial watermark is the Unix epoch, so without an offset it drops rows from unset clocks.
_EVENT_TIME_OFFSET = "INTERVAL 720000 DAYS"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_PROGRESS_RETENTION_KEY = "spark.sql.streaming.numRecentProgressUpdates"
_POLL_INTERVAL_SECONDS = 2
# Defaults, applied only if the session doesn't already set them.
_CLUSTER_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def restore_event_time(time_col: str) -> Column:
    """Remove the event-time offset added by :meth:`StreamRun.watermarked`."""
    return col(time_col) - expr(_EVENT_TIME_OFFSET)


@dataclass(frozen=True)
class StreamRun:
    """One incremental run of a job, which processes the files added since the last run and stops.

    Checkpoints and state are stored in ``output_dir``, so give each job its own directory. State is
    split into ``state_partitions``, a count fixed by the first run. By default, a single machine
    uses one per core, and a cluster uses its shuffle partition count with off-heap RocksDB state.

    Watermarked jobs defer their most recent results to the next run. ``final`` marks the end of
    the feed, which flushes those results and closes the directory to further non-final runs.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    files_per_batch: int | None = None
    state_partitions: int | None = None
    final: bool = False

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream."""
        return stream_table(self.spark, self.data_dir, name, self.files_per_batch)

    def snapshot(self, name: str) -> DataFrame:
        """Read the current contents of an input table as a static DataFrame."""
        return read_table(self.spark, self.data_dir, name)

    def table(
        self, name: str, keys: Sequence[str] = (), dated_by: str | None = None
    ) -> StoredTable:
        """Return a result table in the output directory."""
        return StoredTable(
            self.spark, f"{self.output_dir}/{name}", keys, dated_by=dated_by
        )

    def writer(
        self,
        stream: DataFrame,
        checkpoint_name: str = "main",
        output_mode: str = "append",
    ) -> DataStreamWriter:
        """Create a stream writer that checkpoints under ``checkpoint_name``."""
        return (
            stream.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation", f"{self.output_dir}/checkpoints/{checkpoint_name}"
            )
            .trigger(availableNow=True)
        )

    def each_batch(
        self,
        stream: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame], object],
        checkpoint_name: str = "main",
    ) -> DataStreamWriter:
        """Create a writer that passes each micro-batch to ``write_batch``, which must be idempotent."""

        def on_batch(batch_df: DataFrame, _: int) -> None:
            write_batch(batch_df)

        return self.writer(stream, checkpoint_name, output_mode).foreachBatch(on_batch)

    def watermarked(
        self, stream: DataFrame, time_col: str, delay: str, **join_keys: Column
    ) -> DataFrame:
        """Apply ``withWatermark``, with an end-of-feed marker that advances it past every row.

        The marker row is filtered out right afterwards. ``join_keys`` give it non-null join key
        values, so the optimiser's inferred null filter can't drop it ahead of the watermark.

        ``time_col`` is shifted forward by whole days; use :func:`restore_event_time` to undo this.
        """
        max_event_time = timestamp_micros(lit(_MAX_EVENT_TIME))
        marker_stream = self.spark.readStream.text(
            f"{self.output_dir}/{{end_of_feed}}"
        ).select(
            lit(True).alias("_is_marker"),
            max_event_time.alias(time_col),
            *[value.alias(name) for name, value in join_keys.items()],
        )
        return (
            stream.unionByName(marker_stream, allowMissingColumns=True)
            .withColumn(time_col, col(time_col) + expr(_EVENT_TIME_OFFSET))
            .withWatermark(time_col, delay)
            # Referencing the event-time column prevents predicate pushdown past the watermark.
            .filter(col("_is_marker").isNull() | (col(time_col) < max_event_time))
            .drop("_is_marker")
        )

    def drain(self, *writers: DataStreamWriter) -> None:
        """Run the writers concurrently until they have processed all available input.

        If a watermark drops a late row, the output directory is marked ``incomplete``, and this run
        and all later runs fail. To recover, reprocess the feed in order into a new directory.
        """
        self._require_complete()
        marker_path = f"{self.output_dir}/end_of_feed"
        is_closed = files.exists(self.spark, marker_path)
        if is_closed and not self.final:
            raise DataQualityError(
                f"The feed into {self.output_dir} was declared ended"
            )
        if self.final and not is_closed:
            if self.files_per_batch:
                # Process the backlog first, or the marker in the first batch makes the rest late.
                self._catch_up(writers)
            files.create_text_file(self.spark, marker_path, "ended\n")
        self._catch_up(writers)

    def _catch_up(self, writers: Sequence[DataStreamWriter]) -> None:
        queries = []
        try:
            with self._state_settings():
                queries.extend(writer.start() for writer in writers)
            for query in queries:
                while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
                    self._mark_losses(
                        [q.lastProgress for q in queries if q.lastProgress]
                    )
                    self._require_complete()
        finally:
            for query in queries:
                query.stop()
                self._mark_losses(query.recentProgress)
        self._require_complete()

    def _mark_losses(self, progress_updates: Sequence[StreamingQueryProgress]) -> None:
        operators = (
            operator
            for progress in progress_updates
            for operator in progress.stateOperators
        )
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in operators
        )
        if dropped_count and not files.exists(self.spark, self._loss_mark):
            files.create_text_file(
                self.spark,
                self._loss_mark,
                f"A watermark dropped {dropped_count} rows.\n",
            )

    def _require_complete(self) -> None:
        if files.exists(self.spark, self._loss_mark):
            raise DataQualityError(
                f"Input came out of order, so the results in {self.output_dir} are incomplete"
            )

    @property
    def _loss_mark(self) -> str:
        return f"{self.output_dir}/incomplete"

    @contextmanager
    def _state_settings(self) -> Iterator[None]:
        """Temporarily apply the state store, partition and progress settings.

        A query copies the session config when it starts, so the config can be restored right away.
        """
        conf = self.spark.conf
        if is_single_machine(self.spark):
            overrides = {
                _SHUFFLE_PARTITIONS_KEY: self.spark.sparkContext.defaultParallelism
            }
        else:
            overrides = {
                name: conf.get(name, value)
                for name, value in _CLUSTER_STATE_STORE_SETTINGS.items()
            }
        # Dropped rows are reported only in their own batch's progress, so retain every update.
        overrides[_PROGRESS_RETENTION_KEY] = 2**31 - 1
        if self.state_partitions:
            overrides[_SHUFFLE_PARTITIONS_KEY] = self.state_partitions
        original_settings = {name: conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)

    def keep_current(
        self, aggregate_df: DataFrame, name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the changed rows of a streaming aggregate into a table, and return the table.

        Each row holds its key's totals rather than an increment, so replaying a batch is idempotent.
        """
        table = self.table(name, keys)
        self.drain(self.each_batch(aggregate_df, "update", table.upsert))
        return table.read_or_empty(aggregate_df.schema)

"""Base class for starting, triggering and stopping Structured Streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pixelweir.options import BATCH_SECONDS, IDLE_LIMIT, require_positive
from pixelweir.session import IMAGE_SETTINGS, overriding
from pixelweir.streaming.idle import IdleCounter

_STREAM_SETTINGS = {
    # There is no watermark, so state is never evicted. Use RocksDB to keep it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra lookup for every row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Emit an event for every idle trigger instead of once every ten seconds.
    "spark.sql.streaming.noDataProgressEventInterval": "0",
}
_POLL_SECONDS = 0.05
_ONE_DAY = 24 * 60 * 60
_start_lock = Lock()


class StreamJob(ABC):
    """A streaming transformation with a ``foreachBatch`` sink.

    A job restarted with the same ``out_dir`` resumes from its checkpoint. The last micro-batch may be
    replayed, so ``store`` must be idempotent.
    """

    # Image jobs use ``IMAGE_SETTINGS`` as defaults. Values already set on the session take precedence.
    reads_pictures = True

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self.settings = dict(_STREAM_SETTINGS)
        if self.reads_pictures:
            self.settings |= {
                name: spark.conf.get(name, value)
                for name, value in IMAGE_SETTINGS.items()
            }

    @abstractmethod
    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Build the transformation that produces the new or updated rows of each micro-batch."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of ``plan``."""

    def start(
        self, stream_df: DataFrame, interval_seconds: float = BATCH_SECONDS
    ) -> StreamingQuery:
        """Run one micro-batch per trigger interval until the returned query is stopped."""
        require_positive("interval_seconds", interval_seconds)
        return self._start(stream_df, processingTime=f"{interval_seconds:.3f} seconds")

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available input, respecting the source's rate limit, then stop."""
        self._start(stream_df, availableNow=True).awaitTermination()

    def run_one_batch(self, stream_df: DataFrame) -> None:
        """Run the next micro-batch and stop, even if more input is available."""
        query = self.start(stream_df, interval_seconds=_ONE_DAY)
        _stop_when(query, lambda: query.lastProgress is not None)

    def run_until_idle(
        self,
        stream_df: DataFrame,
        interval_seconds: float = BATCH_SECONDS,
        idle_limit: int = IDLE_LIMIT,
        consecutive: bool = False,
    ) -> None:
        """Run until ``idle_limit`` trigger intervals have had no input.

        By default, idle intervals are counted from the start of the query. With ``consecutive``, only consecutive
        idle intervals after the first input count, so a slow start or a short stall does not end the run.
        """
        idle_counter = IdleCounter(consecutive)
        self.spark.streams.addListener(idle_counter)
        try:
            query = self.start(stream_df, interval_seconds)
            _stop_when(
                query, lambda: idle_counter.idle_intervals(query.runId) >= idle_limit
            )
        finally:
            self.spark.streams.removeListener(idle_counter)

    def _start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        writer = (
            self.plan(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        # A query copies the session config at startup, so the overrides are only needed while it starts.
        with _start_lock, overriding(stream_df.sparkSession, self.settings):
            return writer.start(checkpointLocation=f"{self.out_dir}/checkpoint")


def _stop_when(query: StreamingQuery, is_done: Callable[[], bool]) -> None:
    """Stop the query between micro-batches once ``is_done`` returns true. Propagate any earlier query failure."""
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if is_done() and not query.status["isTriggerActive"]:
                return
    finally:
        query.stop()

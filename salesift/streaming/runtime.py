"""Read the feed as a stream and start queries that resume from their checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesift.schemas import FEED
from salesift.sources.files import Location
from salesift.sources.store import Store

# Messages can arrive arbitrarily late, so state is never evicted and must be stored off-heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from a Parquet file or a directory of incoming Parquet files."""
    reader = spark.readStream.schema(FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamTarget:
    """The output and checkpoint location of a streaming job.

    Without a trigger ``interval`` such as ``"5 minutes"``, the job processes the available data and
    stops. However long it runs, only the latest ``keep_versions`` that it published are retained.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    keep_versions: int = 2

    @property
    def store(self) -> Store:
        return Store(self.spark, self.folder, self.keep_versions)

    def start_batches(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``process_batch`` may receive the same batch twice."""
        writer = df.writeStream.outputMode(output_mode)
        return self.start(
            writer.foreachBatch(lambda batch_df, _batch_id: process_batch(batch_df))
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume the query. State store settings on the session override the defaults."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        unset_keys = [
            key for key in _STATE_STORE_CONF if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, _STATE_STORE_CONF[key])
        try:
            # The query copies the session config when it starts.
            return writer.start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

"""Base class for streaming jobs, providing the file source and exactly-once batch processing."""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from deedworks.fields import to_ddl_schema
from deedworks.operators.staging import scratch_scope
from deedworks.session import override_conf
from deedworks.sources.filesystem import escape_glob
from deedworks.sources.store import TableStore
from deedworks.streaming.history import AppendOnlyTable

# By default, Spark skips files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """Reads Parquet drops, each a subfolder of ``landing``, and maintains tables in ``target``.

    A drop must be renamed into place atomically, so that it is never split across batches.
    A batch's tables are published in one release together with its batch ID, so a batch replayed
    after a restart is skipped and a partially applied batch has no visible effect.
    Deeds can arrive years late, so no job sets a watermark.
    """

    #: The declared schema of the columns that the job reads.
    fields: ClassVar[dict[str, str]]
    output_mode: ClassVar[str] = "append"

    #: Session config that the query captures at startup and keeps for its lifetime.
    settings: ClassVar[dict[str, str]] = {}

    #: The tables that every batch appends to; each is compacted once it reaches ``max_folders`` folders.
    histories: ClassVar[tuple[AppendOnlyTable, ...]] = ()
    max_folders = 64

    def __init__(self, spark: SparkSession, landing: str, target: str):
        self.spark = spark
        self.landing = landing
        self.target = target

    def source(self, reader: DataStreamReader) -> DataFrame:
        """Return a streaming DataFrame over the landing folder."""
        return reader.schema(to_ddl_schema(self.fields)).parquet(
            f"{escape_glob(self.landing)}/*"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, using its own state store."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, store: TableStore) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self, store: TableStore) -> DataFrame:
        """Return the job's output table."""

    def current(self) -> DataFrame:
        """Return the result as of the last published batch."""
        return self.result(TableStore(self.spark, self.target))

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.transform(
                self.source(self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE))
            )
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.target}/_checkpoint")
            .foreachBatch(self.handle_batch)
            .trigger(**trigger)
        )
        with override_conf(self.spark, self.settings):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply and publish a batch unless it has already been committed."""
        store = TableStore(batch.sparkSession, self.target)
        if batch_id <= store.notes.get("batch_id", -1):
            # Force evaluation: Spark only commits its state for this batch once the rows are computed.
            batch.write.format("noop").mode("append").save()
            return
        self.commit(batch, store, batch_id=batch_id)

    def commit(self, batch: DataFrame, store: TableStore, **notes: Any) -> None:
        """Apply a batch and publish the tables together with ``notes``."""
        with scratch_scope(store.spark):
            self.apply(batch, store)
        for history in self.histories:
            if len(store.folders(history.name)) >= self.max_folders:
                history.compact(store)
        store.publish(**notes)

"""Base class for streaming jobs, with file sources and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.frames import union_all
from ledgerline.schemas import Table
from ledgerline.sources.files import Folder
from ledgerline.sources.store import Store

# By default, Spark ignores files more than a week older than the newest file.
_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


class StreamJob(ABC):
    """A job that streams Parquet files from `<landing_dir>/<table name>/` for each of its `inputs`.

    Output tables and the Spark checkpoint are both stored in `out_dir`. Each micro-batch is one
    commit that records the batch ID, so a batch replayed after a restart is not applied twice.
    """

    inputs: ClassVar[tuple[Table, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, landing_dir: str, out_dir: str):
        self.spark = spark
        self.landing = Folder(spark, landing_dir)
        self.out_dir = out_dir
        for table in self.inputs:
            self.landing.make(table.name)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the union of the input streams. The `feed` column names each row's source."""
        return stream

    @abstractmethod
    def apply(self, store: Store, batch: DataFrame) -> None:
        """Apply one micro-batch to `store` without committing."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def open_store(self) -> Store:
        return Store(self.spark, f"{self.out_dir}/tables")

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` like "5 minutes", or with `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        stream = union_all(
            self._source(table, files_per_batch) for table in self.inputs
        )
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.out_dir}/checkpoint")
            .foreachBatch(self._apply_once)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Resume from the checkpoint, process all available files, and stop."""
        self.start(files_per_batch=files_per_batch).awaitTermination()

    def _source(self, table: Table, files_per_batch: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(table.schema).options(**_SOURCE_OPTIONS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(f"{self.landing.uri}/{table.name}")
        return stream.withColumn("feed", lit(table.name))

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        store = self.open_store()
        if batch_id <= store.properties.get("batch_id", -1):
            # Force evaluation, since Spark only updates its state store when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        self.apply(store, batch)
        store.commit(batch_id=batch_id)


def get_table_rows(batch: DataFrame, table: Table) -> DataFrame:
    """Return the rows of `batch` that came from `table`, conformed to its schema."""
    return table.conform(batch.filter(col("feed") == table.name))

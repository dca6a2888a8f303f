"""An append-only Parquet folder that streams read in size-limited micro-batches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wharfline.sources import files

MAX_BATCH_BYTES = 16 * 2**30


def create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Create a stream reader that reads up to ``batch_bytes`` per batch, but at least one file."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


@dataclass(frozen=True)
class Inbox:
    """An append-only streaming source. Each consumer tracks its offset in its own checkpoint."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def append(self, df: DataFrame) -> None:
        """Append rows to the inbox."""
        df.write.mode("append").parquet(self.path)

    def stream(self, batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream rows as they arrive. The stream is empty until the first write."""
        files.make_folder(self.spark, self.path)
        reader = create_stream_reader(self.spark, batch_bytes).option(
            "recursiveFileLookup", True
        )
        return reader.schema(self.schema).parquet(self.path)

"""Streaming sources of JSON batch lines, with the schema that the streaming jobs expect."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pixelweir.options import BYTES_PER_TRIGGER, require_positive


def create_file_stream_reader(
    spark: SparkSession,
    schema: str,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its modification time.

    Micro-batches are limited to ``files_per_trigger`` files if set, and otherwise to ``bytes_per_trigger``.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_trigger is None:
        require_positive("bytes_per_trigger", bytes_per_trigger)
        return reader.option("maxBytesPerTrigger", bytes_per_trigger)
    require_positive("files_per_trigger", files_per_trigger)
    return reader.option("maxFilesPerTrigger", files_per_trigger)


def stream_lines(
    spark: SparkSession,
    source: str,
    split: str = "train",
    files_per_trigger: int | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream lines from the text files that arrive in a folder, tagged with ``split``.

    If ``source`` is ``tcp://host:port``, lines are read from a sender listening at that address. Use this only for
    experimentation: Spark reads the socket on a single machine and cannot replay lines after a failure.
    """
    address = urlsplit(source)
    if address.scheme == "tcp":
        return messages_to_lines(
            spark.readStream.load(
                format="socket", host=address.hostname, port=address.port
            ),
            split,
        )
    return messages_to_lines(
        create_file_stream_reader(
            spark, "value string", files_per_trigger, bytes_per_trigger
        ).text(source),
        split,
    )


def messages_to_lines(
    messages_df: DataFrame, split: str, id_cols: list[str] | None = None
) -> DataFrame:
    """Convert any source with a ``value`` column, such as text, socket or Kafka, to the line schema.

    ``received_at`` is the micro-batch start time, which Spark preserves across restarts. ``line_id`` is a hash of
    ``id_cols``, for example Kafka's partition and offset. If they are omitted, the consuming job derives an ID
    from the line's position.
    """
    return messages_df.select(
        *([F.xxhash64(*id_cols).alias("line_id")] if id_cols else []),
        F.lit(split).alias("split"),
        F.current_timestamp().alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )

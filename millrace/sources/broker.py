"""Kafka topic access through Spark's Kafka connector.

Requires the ``spark-sql-kafka-0-10`` package on the session's classpath.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from millrace.schemas import ENVELOPE_SCHEMA, POSITION_COLUMNS
from millrace.sources.topics import SEQUENCE

_FORMAT = "kafka"

# Maps envelope column names to Kafka connector column names.
_KAFKA_COLUMN_NAMES = {
    "topic": "topic",
    "partition_no": "partition",
    "offset_no": "offset",
    "ts": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
    "headers": "headers",
}


@dataclass(frozen=True)
class BrokerLog:
    """A :class:`~millrace.sources.topics.TopicLog` backed by Kafka.

    Kafka assigns offsets and timestamps. Idempotency tokens are ignored, so delivery is
    at-least-once: a retried micro-batch is sent again. Ordering within a Kafka partition is only
    guaranteed per producer, so ordered writes send each key from a single task.
    """

    spark: SparkSession
    servers: str
    topics: Sequence[str]
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return from_connector(
            self.spark.read.load(format=_FORMAT, **self._read_options())
        )

    def stream(self, pattern: str | None = None) -> DataFrame:
        options = self._read_options(pattern)
        return from_connector(self.spark.readStream.load(format=_FORMAT, **options))

    def append(self, records: DataFrame, token: str | None = None) -> None:
        if SEQUENCE in records.columns:
            null_key_salt = when(isnull("msg_key"), col(SEQUENCE))
            partitioned = records.repartition("topic", "msg_key", null_key_salt)
            records = partitioned.sortWithinPartitions(SEQUENCE)
        self.send(to_kafka_columns(records))

    def mirror(self, records: DataFrame, token: str | None = None) -> None:
        ordered = records.repartition("topic", "partition_no").sortWithinPartitions(
            *POSITION_COLUMNS
        )
        self.send(to_kafka_columns(ordered.drop("partition_no")))

    def send(self, df: DataFrame) -> None:
        """Write a DataFrame that is already in the connector's schema to Kafka."""
        df.write.save(format=_FORMAT, mode="append", **self._connection())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _read_options(self, pattern: str | None = None) -> dict[str, str]:
        return {
            **(
                {"subscribePattern": pattern}
                if pattern
                else {"subscribe": ",".join(self.topics)}
            ),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self._connection(),
        }


def from_connector(df: DataFrame) -> DataFrame:
    """Rename and cast Kafka connector columns to the envelope schema."""
    return df.select(
        *(
            col(_KAFKA_COLUMN_NAMES[f.name]).cast(f.dataType).alias(f.name)
            for f in ENVELOPE_SCHEMA
        )
    )


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """Select the columns a producer can set, renamed for the Kafka connector."""
    partition_cols = (
        [col("partition_no").alias("partition")]
        if "partition_no" in records.columns
        else []
    )
    return records.select(
        "topic",
        *partition_cols,
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        col("headers").cast("array<struct<key:string,value:binary>>"),
    )

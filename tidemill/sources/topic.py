"""Read a partitioned message topic from Kafka brokers or from a folder of captured records."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sources.captured import read_source_snapshot, read_stream

POSITION = ["partition_no", "msg_offset"]
# Total ordering across partitions, for keys that occur in more than one.
TOPIC_ORDER = ["appended_at", *POSITION]

EARLIEST = "earliest"
LATEST = "latest"


@dataclass(frozen=True)
class Topic:
    """A topic's source configuration, including where to start if the job has no stored offsets.

    Set either ``brokers`` and ``name``, or a ``folder`` of captured records, in which case ``name``
    optionally selects one topic. Reading from brokers requires Spark's Kafka connector.

    ``group_id`` and ``settings``, such as ``security.protocol``, are passed to the Kafka client.
    ``max_records`` limits the size of a micro-batch and defers the rest to later ones. A file
    cannot be split across batches, so for a folder the limit means one file per batch.
    """

    folder: str | None = None
    brokers: str | None = None
    name: str | None = None
    starting: str = EARLIEST
    group_id: str | None = None
    max_records: int | None = None
    # Excluded from repr because these may contain credentials, which must not be logged.
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if (self.folder is None) == (self.brokers is None):
            raise ValueError("give either a folder or brokers")
        if self.brokers and not self.name:
            raise ValueError("reading from brokers needs a topic name")
        if self.starting not in (EARLIEST, LATEST):
            raise ValueError(
                f"starting must be {EARLIEST!r} or {LATEST!r}, got {self.starting!r}"
            )
        if self.max_records is not None and self.max_records < 1:
            raise ValueError(f"max_records must be at least 1, got {self.max_records}")

    def kafka_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            f"kafka.{name.removeprefix('kafka.')}": v
            for name, v in self.settings.items()
        }
        overrides = {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.group.id": self.group_id,
            "subscribe": self.name,
            "startingOffsets": self.starting,
            "maxOffsetsPerTrigger": self.max_records,
        }
        return options | {
            name: str(value) for name, value in overrides.items() if value is not None
        }

    def stream(self, spark: SparkSession, max_bytes: int | None = None) -> DataFrame:
        """Read the topic as a stream. Records may be duplicated or arrive out of order."""
        if self.brokers:
            return from_kafka(
                spark.readStream.load(format="kafka", **self.kafka_options())
            )
        # A micro-batch always reads at least one file, however small the limit.
        max_bytes = max_bytes if self.max_records is None else 1
        return self._own(read_stream(spark, self.folder, "sales_topic", max_bytes))

    def landed(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""
        if self.brokers:
            options = self.kafka_options() | {"startingOffsets": EARLIEST}
            for consumer_option in ("kafka.group.id", "maxOffsetsPerTrigger"):
                options.pop(consumer_option, None)
            return from_kafka(spark.read.load(format="kafka", **options))
        return self._own(read_source_snapshot(spark, self.folder, "sales_topic"))

    def _own(self, records: DataFrame) -> DataFrame:
        return records.filter(F.col("topic") == self.name) if self.name else records


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the captured topic schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("partition_no"),
        "topic",
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def appended_before(timestamp_ms: int) -> Column:
    """Return a predicate for records appended before ``timestamp_ms``."""
    return F.col("appended_at") < F.timestamp_millis(F.lit(timestamp_ms))

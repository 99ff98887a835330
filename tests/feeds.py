"""Test harness that runs streaming code one micro-batch at a time, restarting between batches."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.sinks.files import read_output
from tidemill.sources.captured import SCHEMAS
from tidemill.sources.topic import Topic
from tidemill.streaming.batches import start_with_state
from tidemill.streaming.run import CATCH_UP
from tidemill.streaming.state import get_state_table


def at(epoch_ms: float) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=epoch_ms)


def sale(offset: int, value: str | bytes | None, partition: int = 0) -> tuple:
    """Build a sales topic record with an append time of ``offset`` seconds after the epoch."""
    value = value.encode() if isinstance(value, str) else value
    return offset, partition, "sales", at(offset * 1000), None, value


class Feed:
    """Source, output and checkpoint directories for a captured stream type or a DDL schema."""

    def __init__(self, spark, folder: Path, kind: str):
        self.spark = spark
        self.schema = SCHEMAS.get(kind, kind)
        self.folder = folder / "source"
        self.folder.mkdir(parents=True)
        self.source = (
            Topic(str(self.folder)) if kind == "sales_topic" else str(self.folder)
        )
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")

    def deliver(self, *rows: tuple) -> "Feed":
        schema = to_arrow_schema(StructType.fromDDL(self.schema))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return self

    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(str(self.folder))

    def table(self):
        return self.spark.read.schema(self.schema).parquet(str(self.folder))

    def run(self, job, trigger=CATCH_UP, **options) -> "Feed":
        locations = self.source, self.output, self.checkpoint
        job(self.spark, *locations, trigger=trigger, **options).wait()
        return self

    def through(self, operator, *batches):
        """Run ``operator(rows, state)``, restarting it for each batch, and return its output."""
        for rows in batches:
            locations = f"{self.output}/rows", self.checkpoint
            start_with_state(
                self.deliver(*rows).stream(), operator, *locations, CATCH_UP
            ).wait()
        return self.read("rows")

    def read(self, name: str):
        return read_output(self.spark, f"{self.output}/{name}")

    def saved_state(self, name: str):
        return get_state_table(self.spark, self.checkpoint, name).read()

    def state_store(self, query: str, **options):
        return self.spark.read.load(
            f"{self.checkpoint}/queries/{query}", "statestore", **options
        )

    def lose_last_commit(self) -> "Feed":
        """Delete each query's latest commit to simulate a crash after writing the last batch."""
        for commits_dir in Path(self.checkpoint).glob("queries/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        return self

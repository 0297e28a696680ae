"""Settings shared by all commands."""

import logging
import uuid
from dataclasses import KW_ONLY, dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.schemas import Schema
from millrace.sources.broker import BrokerLog
from millrace.sources.rejects import RejectSink
from millrace.sources.scratch import is_local
from millrace.sources.topics import TopicLog
from millrace.streaming.reader import Reader
from millrace.workspace import Workspace

LOCAL_ROOT = "millrace-data"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Site:
    """Storage and streaming configuration for a command.

    Attributes:
        root: Workspace directory, which must be accessible to all executors. Optional only in
            local mode, where it defaults to a subdirectory of the working directory.
        brokers: Broker bootstrap servers. If unset, topics are stored as directories.
        broker_options: Extra Spark connector options, such as a per-micro-batch rate limit.
        follow: Streaming trigger interval, such as ``1 second``. If unset, the stream processes
            the available records and stops.
        strict: Whether an invalid record fails the job instead of being quarantined.
        partitions: Number of partitions for new records written to a file-backed log.
    """

    spark: SparkSession
    _: KW_ONLY
    root: str = ""
    brokers: str = ""
    broker_options: dict = field(default_factory=dict)
    follow: str = ""
    strict: bool = False
    partitions: int = 8

    @property
    def work(self) -> Workspace:
        if not (self.root or is_local(self.spark)):
            raise ValueError(
                "on a cluster, --root must name a folder that all executors can reach"
            )
        return Workspace.at(self.spark, self.root or LOCAL_ROOT)

    def log(self, name: str) -> TopicLog:
        """Return a log for writing. On a broker, ``name`` may be a comma-separated topic list."""
        if self.brokers and "/" not in name:
            return BrokerLog(
                self.spark, self.brokers, name.split(","), self.broker_options
            )
        return self.work.log(name, partitions=self.partitions)

    def source(self, name: str) -> TopicLog:
        """Return a log for reading. A workspace topic can be read before its first write."""
        if self.brokers and "/" not in name:
            return self.log(name)
        log = self.work.log(name)
        if "/" not in name:
            log.path.make_folder()
        log.check()
        return log

    def table(self, path: str, schema: Schema) -> DataFrame:
        """Read a Parquet input table with the given schema."""
        return self.spark.read.schema(schema).parquet(path)

    def reader(self, reader_id: str) -> Reader:
        return self.work.reader(reader_id, self.follow or None)

    def rejects(self, name: str) -> RejectSink:
        return self.work.rejects(name, self.strict)

    def patience(self, timeout: timedelta, final: bool) -> timedelta:
        """Return the timeout for missing records, or zero if ``final`` marks the input complete."""
        if final and self.follow:
            raise ValueError("a stream that is followed has no final record")
        return timedelta(0) if final else timeout


def topic_name(log_name: str) -> str:
    """Return the topic name of a single-topic log, which is its last path component."""
    return log_name.rstrip("/").rpartition("/")[2]


def id_or_new(run_id: str) -> str:
    """Return the given id, or generate and log one for a new run if it is empty."""
    if not run_id:
        run_id = uuid.uuid4().hex
        _log.info(
            "this run has the id %s; give that id to continue it after a stop", run_id
        )
    return run_id

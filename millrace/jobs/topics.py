"""Jobs that derive new topics by re-keying, compacting, deduplicating and fanning out records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from millrace.operators.keyed import first_per_key, last_per_key
from millrace.operators.payloads import parse_valid_json
from millrace.operators.tasks import fan_out
from millrace.schemas import (
    ENVELOPE_SCHEMA,
    HEADERS_TYPE,
    LOG_ORDER,
    SENT_ORDER,
    string_struct,
)
from millrace.sources.files import SharedPath
from millrace.sources.folders import BatchFolder
from millrace.sources.topics import ORIGIN, TopicLog, build_records

# A re-keyed record's origin is its source partition and offset.
REKEYED_ORIGIN = "partition_no int, offset_no bigint"
# A compacted or deduplicated record's origin is the number of source records it represents.
MERGED_ORIGIN = "n_records bigint"


def rekey(records: DataFrame, log: TopicLog, topic: str, key_field: str = "id") -> None:
    """Copy JSON records to a topic keyed by ``key_field``, preserving send order per key.

    Records without that field are dropped. Values, timestamps and headers are unchanged.
    """
    key = col("payload")[key_field]
    keyed = parse_valid_json(records, string_struct(key_field)).filter(key.isNotNull())
    log.append(
        build_records(
            keyed,
            topic=lit(topic),
            key=key,
            value=col("msg_value"),
            headers=col("headers"),
            ts=col("ts"),
            sequence=SENT_ORDER,
            origin=["partition_no", "offset_no"],
        )
    )


def compact(records: DataFrame, log: TopicLog) -> None:
    """Copy the latest record per key and partition. Values aren't parsed, so tombstones remain."""
    keyed = records.filter(isnotnull("msg_key"))
    keys = ["topic", "partition_no", "msg_key"]
    compacted = last_per_key(keyed, keys, ["offset_no"], n_records=count("*"))
    log.mirror(compacted.withColumn(ORIGIN, struct("n_records")))


def remove_resends(records: DataFrame, log: TopicLog) -> None:
    """Deduplicate records that differ only in partition and offset, copying the first of each."""
    normalized = records.withColumn(
        "header_list", coalesce("headers", array().cast(HEADERS_TYPE))
    )
    dedup_keys = ["topic", "ts", "msg_key", "msg_value", "header_list"]
    deduplicated = first_per_key(
        normalized, dedup_keys, LOG_ORDER, n_records=count("*")
    )
    log.mirror(deduplicated.withColumn(ORIGIN, struct("n_records")))


def inboxes(path: SharedPath) -> BatchFolder:
    """Return a deliveries folder partitioned by worker inbox."""
    return BatchFolder(
        path,
        StructType([*ENVELOPE_SCHEMA, *string_struct("worker", "inbox")]),
        ["inbox"],
    )


def deliver_to_workers(
    records: DataFrame, workers_df: DataFrame, deliveries: BatchFolder
) -> None:
    """Fan out every record to each enabled worker's inbox.

    Worker names are embedded in the query plan as one literal, which avoids joining or shuffling
    the records. All deliveries are committed in one atomic write.
    """
    workers = [
        row.worker for row in workers_df.filter("enabled").select("worker").collect()
    ]
    copies = fan_out(records, workers)
    deliveries.append(copies.withColumn("inbox", concat(lit("worker-"), "worker")))


def read_inbox(deliveries: BatchFolder, worker: str) -> DataFrame:
    """Read one worker's records. Partition pruning skips the other workers' files."""
    return (
        deliveries.read()
        .filter(col("inbox") == f"worker-{worker}")
        .select(ENVELOPE_SCHEMA.names)
    )

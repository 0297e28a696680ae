"""Commands for writing, reading and copying topics, and for running predefined plans."""

from pyspark.sql import DataFrame

from millrace.commands.site import Site, topic_name
from millrace.jobs import topics as jobs
from millrace.jobs import typed
from millrace.jobs.messages import publish_messages, route_messages
from millrace.plans.catalog import discover_plans
from millrace.protocol import MESSAGE_TOPIC, REQUEST_LOG
from millrace.schemas import OUTBOX_SCHEMA, ROSTER_SCHEMA
from millrace.streaming import consumers


def publish(
    site: Site, *, outbox: str, topic: str = MESSAGE_TOPIC, run_id: str = ""
) -> None:
    """Publish an outbox table's messages to one topic. Idempotent for a given run id."""
    publish_messages(
        site.table(outbox, OUTBOX_SCHEMA), site.log(topic), topic_name(topic), run_id
    )


def consume(
    site: Site, *, topic: str = MESSAGE_TOPIC, reader_id: str = "consume"
) -> DataFrame:
    """Store a topic's records as text, resuming from this reader id's checkpoint."""
    output = site.work.folder(reader_id, consumers.TEXT_RECORDS_SCHEMA)
    records = site.source(topic).stream()
    consumers.consume_text(records, output, site.reader(reader_id)).awaitTermination()
    return output.read()


def route(
    site: Site, *, outbox: str, sink: str = REQUEST_LOG, run_id: str = ""
) -> None:
    """Append outbox messages to their target topics, preserving order per routing key."""
    route_messages(
        site.table(outbox, OUTBOX_SCHEMA),
        site.log(sink),
        site.work.unsendable(),
        run_id,
    )


def tap(site: Site, *, source: str, sink: str, reader_id: str = "tap") -> DataFrame:
    """Copy a topic unchanged to a file-backed log and return processing metrics."""
    metrics = site.work.folder(reader_id, consumers.TAP_METRICS_SCHEMA)
    records = site.source(source).stream()
    sink_log = site.work.log(sink)
    consumers.tap(records, sink_log, metrics, site.reader(reader_id)).awaitTermination()
    return consumers.aggregate_tap_metrics(metrics)


def rekey(site: Site, *, source: str, sink: str, field: str = "id") -> None:
    """Copy a JSON topic to another topic, keyed by a field of the record value."""
    jobs.rekey(site.source(source).read(), site.log(sink), topic_name(sink), field)


def compact(site: Site, *, source: str, sink: str) -> None:
    """Compact a changelog into a file-backed log, keeping the last record per key and partition."""
    jobs.compact(site.source(source).read(), site.work.log(sink))


def remove_resends(site: Site, *, source: str, sink: str) -> None:
    """Copy a topic to a file-backed log, dropping duplicates resent by producers."""
    jobs.remove_resends(site.source(source).read(), site.work.log(sink))


def fan_out(site: Site, *, source: str, roster: str, sink: str = "inboxes") -> None:
    """Write a separate copy of a topic for each enabled worker in a roster table."""
    deliveries = jobs.inboxes(site.work.locate("output", sink))
    jobs.deliver_to_workers(
        site.source(source).read(), site.table(roster, ROSTER_SCHEMA), deliveries
    )


def export_json(
    site: Site, *, table: str, key_schema: str, value_schema: str, sink: str
) -> None:
    """Publish Parquet rows as JSON records. DDL schemas select the key and value columns."""
    df = site.spark.read.parquet(table)
    typed.export_json(df, site.log(sink), topic_name(sink), key_schema, value_schema)


def load_json(site: Site, *, source: str, schema: str, store: str) -> DataFrame:
    """Load a topic's JSON values into a table using a DDL schema and return its rows."""
    table = site.work.table(store, typed.typed_table_spec(schema))
    typed.load_json(
        site.source(source).read(), schema, table, site.rejects(topic_name(store))
    )
    return table.read()


def run(site: Site, *, plan: str, data: str) -> DataFrame:
    """Run a predefined plan on a directory of exported tables."""
    plans = discover_plans()
    if plan not in plans:
        raise ValueError(
            f"unknown plan {plan!r}; choose one of {', '.join(sorted(plans))}"
        )
    return plans[plan](site.spark, data)

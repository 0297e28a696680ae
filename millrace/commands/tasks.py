"""Commands for the task workflow."""

from pyspark.sql import DataFrame

from millrace.commands.site import Site, id_or_new, topic_name
from millrace.functions.times import DAY, SECOND
from millrace.jobs import tasks as jobs
from millrace.operators.rollup import RollUp, published_statuses
from millrace.protocol import (
    CHANGED_STATE,
    QUORUM,
    STATUS_TOPIC,
    TASK_INPUT_TOPIC,
    TASK_OUTPUT_TOPIC,
    TASK_REPLY_TOPIC,
    WORKERS,
)
from millrace.schemas import STATUS_SCHEMA, TASK_SCHEMA, TASK_ORDERS_SCHEMA, Schema
from millrace.streaming import tasks as streams
from millrace.streaming.consumers import TAP_METRICS_SCHEMA, aggregate_tap_metrics
from millrace.streaming.tables import STATE_BOARD, maintain_state_board
from millrace.streaming.timeouts import ALERT_TOPIC, TimeoutMonitor

_WORKER_LIST = ",".join(WORKERS)


def rewrite_states(
    site: Site,
    *,
    source: str = TASK_INPUT_TOPIC,
    sink: str = TASK_OUTPUT_TOPIC,
    state: str = CHANGED_STATE,
    reader_id: str = "rewrite-states",
) -> DataFrame:
    """Copy JSON tasks to another topic with a new state and return processing metrics."""
    metrics = site.work.folder(reader_id, TAP_METRICS_SCHEMA)
    streams.rewrite_states(
        site.source(source).stream(),
        site.log(sink),
        metrics,
        site.rejects(reader_id),
        site.reader(reader_id),
        state,
        topic_name(sink),
    ).awaitTermination()
    return aggregate_tap_metrics(metrics)


def list_tasks(
    site: Site, *, source: str = TASK_OUTPUT_TOPIC, reader_id: str = ""
) -> DataFrame:
    """List each task record's id and state, from the earliest offset unless --reader-id is set."""
    return _list_task_states(site, source, TASK_SCHEMA, id_or_new(reader_id))


def list_statuses(
    site: Site, *, source: str = STATUS_TOPIC, reader_id: str = ""
) -> DataFrame:
    """List each status record's id and state, from the earliest offset unless --reader-id is set."""
    return _list_task_states(site, source, STATUS_SCHEMA, id_or_new(reader_id))


def submit_tasks(
    site: Site, *, orders: str, topic: str = STATUS_TOPIC, run_id: str = ""
) -> None:
    """Publish an INITIAL status for each order. Reusing a run id produces the same task ids."""
    orders_df = site.table(orders, TASK_ORDERS_SCHEMA)
    jobs.submit_tasks(orders_df, site.log(topic), id_or_new(run_id), topic_name(topic))


def serve_tasks(
    site: Site,
    *,
    source: str = STATUS_TOPIC,
    sink: str = TASK_REPLY_TOPIC,
    workers: str = _WORKER_LIST,
    reader_id: str = "serve-tasks",
) -> None:
    """Publish a reply from each worker for every INITIAL status."""
    streams.serve_tasks(
        site.source(source).stream(),
        site.log(sink),
        site.rejects(reader_id),
        site.reader(reader_id),
        workers.split(","),
    ).awaitTermination()


def reply_once(
    site: Site,
    *,
    sink: str,
    source: str = TASK_REPLY_TOPIC,
    reader_id: str = "reply-once",
) -> None:
    """Deduplicate replies by task and worker into a file-backed log for the roll-up to read."""
    replies_df = site.source(source).stream()
    sink_log = site.work.log(sink)
    streams.deduplicate_replies(
        replies_df, sink_log, site.reader(reader_id)
    ).awaitTermination()


def roll_up(
    site: Site,
    *,
    source: str = TASK_REPLY_TOPIC,
    sink: str = STATUS_TOPIC,
    quorum: int = QUORUM,
    merge_seconds: int = 0,
    reader_id: str = "roll-up",
) -> None:
    """Aggregate worker replies into task statuses.

    A task's updates are merged per micro-batch, or per event-time window if --merge-seconds is set.
    """
    settings = {"quorum": quorum, "topic": topic_name(sink)}
    streams.roll_up(
        site.source(source).stream(),
        (
            RollUp.every(merge_seconds * SECOND, **settings)
            if merge_seconds
            else RollUp(**settings)
        ),
        site.log(sink),
        site.rejects(reader_id),
        site.reader(reader_id),
    ).awaitTermination()


def watch_timeouts(
    site: Site,
    *,
    statuses: str = STATUS_TOPIC,
    replies: str = TASK_REPLY_TOPIC,
    sink: str = ALERT_TOPIC,
    timeout_seconds: int = 60,
    lag_seconds: int = 60,
    quorum: int = QUORUM,
    final: bool = False,
    reader_id: str = "watch-timeouts",
) -> None:
    """Publish alerts for tasks that do not reach quorum in time.

    Alerts fire after the timeout plus the reply lag in processing time, unless --final is set.
    """
    timeout = timeout_seconds * SECOND
    alert_delay = site.patience(timeout + lag_seconds * SECOND, final)
    TimeoutMonitor(timeout, alert_delay, quorum, topic_name(sink)).start(
        site.source(statuses).stream(),
        site.source(replies).stream(),
        site.log(sink),
        site.reader(reader_id),
    ).awaitTermination()


def restore_roll_up(
    site: Site,
    *,
    statuses: str = STATUS_TOPIC,
    replies: str = TASK_REPLY_TOPIC,
    quorum: int = QUORUM,
    store: str = "restored-roll-ups",
) -> DataFrame:
    """Restore each task from its last published status, apply newer replies and publish updates."""
    table = site.work.table(store, jobs.RESTORED_ROLLUPS)
    rollup = RollUp(quorum, topic_name(statuses))
    statuses_df = site.source(statuses).read()
    replies_df = site.source(replies).read()
    jobs.restore_rollups(statuses_df, replies_df, table, site.log(statuses), rollup)
    return table.read()


def unpack_lists(
    site: Site,
    *,
    sink: str,
    source: str = TASK_INPUT_TOPIC,
    schema: str = f"array<{TASK_SCHEMA.simpleString()}>",
    reader_id: str = "unpack-lists",
) -> None:
    """Explode a topic of JSON arrays into one record per element, using a DDL array schema."""
    streams.unpack_lists(
        site.source(source).stream(),
        schema,
        site.log(sink),
        site.rejects(reader_id),
        site.reader(reader_id),
        topic_name(sink),
    ).awaitTermination()


def publish_answers(
    site: Site, *, sink: str, source: str = TASK_REPLY_TOPIC
) -> DataFrame:
    """Publish a JSON map of worker to reply state for each task and return the sink's contents."""
    jobs.publish_answer_maps(
        site.source(source).read(), site.log(sink), topic_name(sink)
    )
    return jobs.read_answer_maps(site.source(sink).read())


def scatter_gather(
    site: Site,
    *,
    orders: str,
    workers: str = _WORKER_LIST,
    quorum: int = QUORUM,
    run_id: str = "",
) -> DataFrame:
    """Run the full task workflow on file-backed workspace logs and return the status history."""
    status_log, reply_log = (
        site.work.log(name, partitions=site.partitions)
        for name in (STATUS_TOPIC, TASK_REPLY_TOPIC)
    )
    orders_df = site.table(orders, TASK_ORDERS_SCHEMA)
    resolved_run_id = id_or_new(run_id)
    jobs.scatter_gather(
        orders_df, status_log, reply_log, resolved_run_id, workers.split(","), quorum
    )
    return published_statuses(status_log.read()).select(
        "id", "state", "action", "n_tasks"
    )


def status_table(
    site: Site, *, source: str = STATUS_TOPIC, store: str = "statuses"
) -> DataFrame:
    """Rebuild and return a table of the latest status for each task."""
    table = site.work.table(store, jobs.CURRENT_STATUSES)
    jobs.compact_statuses(
        site.source(source).read(), table, site.rejects(topic_name(store))
    )
    return table.read()


def state_board(
    site: Site, *, source: str = STATUS_TOPIC, store: str = "state-board"
) -> DataFrame:
    """Maintain and return a table of task counts by current state."""
    table = site.work.table(store, STATE_BOARD)
    reader = site.reader(f"{store}-keeper")
    maintain_state_board(site.source(source).stream(), table, reader).awaitTermination()
    return table.read()


def expire_statuses(
    site: Site, *, topic: str = STATUS_TOPIC, retention_days: int = 7
) -> None:
    """Publish a tombstone for each finished task with no status update in the retention period."""
    jobs.expire_statuses(
        site.source(topic).read(), site.log(topic), retention_days * DAY
    )


def redispatch(
    site: Site,
    *,
    statuses: str = STATUS_TOPIC,
    replies: str = TASK_REPLY_TOPIC,
    sink: str = "task-retries",
    workers: str = _WORKER_LIST,
) -> None:
    """Requeue each unfinished task for the workers that have not replied to it."""
    statuses_df = site.source(statuses).read()
    replies_df = site.source(replies).read()
    jobs.redispatch(statuses_df, replies_df, site.log(sink), workers.split(","))


def _list_task_states(
    site: Site, source: str, schema: Schema, reader_id: str
) -> DataFrame:
    output = site.work.folder(reader_id, streams.LISTED_STATES_SCHEMA)
    records = site.source(source).stream()
    rejects = site.rejects(reader_id)
    streams.list_states(
        records, schema, output, rejects, site.reader(reader_id)
    ).awaitTermination()
    return output.read()

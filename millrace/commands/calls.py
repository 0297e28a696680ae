"""Request/reply commands. Handlers are Python functions specified as ``module:function``."""

from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from millrace.commands.site import Site, id_or_new, topic_name
from millrace.functions.times import SECOND
from millrace.jobs import loss_model, messages, migration, retries, takeover
from millrace.operators.handlers import python_try_handler, python_handler
from millrace.protocol import (
    COLLECTED_REPLY_TOPIC,
    PRIVATE_TOPIC_PATTERN,
    REPLY_LOG,
    REQUEST_LOG,
)
from millrace.schemas import COMMITS_SCHEMA, OUTBOX_SCHEMA, as_struct
from millrace.streaming import consumers
from millrace.streaming.matching import (
    OUTCOMES_SCHEMA,
    CallMatcher,
    get_latest_outcomes,
)


def send_requests(
    site: Site,
    *,
    outbox: str,
    sink: str = REQUEST_LOG,
    reply_topic: str = "",
    run_id: str = "",
) -> None:
    """Send outbox messages to their topics, as calls if a reply is expected and one-way otherwise.

    Calls share --reply-topic if it is set. Otherwise, each call gets its own reply topic.
    """
    outbox_df = site.table(outbox, OUTBOX_SCHEMA)
    sink_log = site.log(sink)
    resolved_run_id = id_or_new(run_id)
    messages.send_requests(
        outbox_df, sink_log, site.work.unsendable(), f"{resolved_run_id}/one-way"
    )
    messages.send_calls(
        outbox_df, sink_log, site.work.unsendable(), resolved_run_id, reply_topic
    )


def serve_requests(
    site: Site,
    *,
    handler: str,
    source: str = REQUEST_LOG,
    sink: str = REPLY_LOG,
    dead_letters: str = "",
    reader_id: str = "serve-requests",
) -> None:
    """Apply a text handler to each request and route the results using the request headers.

    A handler error fails the query unless a dead-letter log is configured.
    """
    handler_fn = resolve_name(handler)
    reader = site.reader(reader_id)
    requests_df = site.source(source).stream()
    reply_log = site.log(sink)
    if dead_letters:
        dead_letter_log = site.log(dead_letters)
        query = consumers.serve_with_dead_letters(
            requests_df,
            python_try_handler(handler_fn),
            reply_log,
            dead_letter_log,
            reader,
        )
    else:
        query = consumers.serve_requests(
            requests_df, python_handler(handler_fn), reply_log, reader
        )
    query.awaitTermination()


def serve_typed(
    site: Site,
    *,
    handler: str,
    takes: str,
    returns: str,
    source: str,
    sink: str = REPLY_LOG,
    reader_id: str = "serve-typed",
) -> None:
    """Apply a dict-to-dict handler to a JSON topic. Input and output schemas are DDL strings."""
    consumers.serve_typed(
        site.source(source).stream(),
        python_handler(resolve_name(handler), as_struct(returns)),
        takes,
        returns,
        site.log(sink),
        site.rejects(reader_id),
        site.reader(reader_id),
    ).awaitTermination()


def match_calls(
    site: Site,
    *,
    requests: str = REQUEST_LOG,
    replies: str = REPLY_LOG,
    reply_pattern: str = "",
    window_seconds: int = 60,
    lag_seconds: int = 60,
    spread: int = 1,
    final: bool = False,
    reader_id: str = "match-calls",
) -> DataFrame:
    """Record each call's reply or timeout as it occurs, and return the latest outcomes.

    Timeouts fire after the window plus the reply lag in processing time, unless --final is set.
    """
    outcomes = site.work.folder(reader_id, OUTCOMES_SCHEMA)
    window = window_seconds * SECOND
    CallMatcher(
        window, site.patience(window + lag_seconds * SECOND, final), spread
    ).start(
        site.source(requests).stream(),
        site.source(replies).stream(reply_pattern),
        outcomes,
        site.reader(reader_id),
    ).awaitTermination()
    return get_latest_outcomes(outcomes.read())


def collect_replies(
    site: Site,
    *,
    source: str = REPLY_LOG,
    pattern: str = PRIVATE_TOPIC_PATTERN,
    sink: str = COLLECTED_REPLY_TOPIC,
    reader_id: str = "collect-replies",
) -> None:
    """Merge all topics matching a name pattern into one topic keyed by correlation id."""
    replies_df = site.source(source).stream(pattern)
    reader = site.reader(reader_id)
    consumers.collect_replies(
        replies_df, site.log(sink), reader, topic_name(sink)
    ).awaitTermination()


def call(
    site: Site, *, outbox: str, handler: str, reply_topic: str = "", run_id: str = ""
) -> DataFrame:
    """Run an outbox's calls through file-backed workspace logs and return the handler's replies."""
    return messages.make_calls(
        site.table(outbox, OUTBOX_SCHEMA),
        python_handler(resolve_name(handler)),
        site.work.log(REQUEST_LOG, partitions=site.partitions),
        site.work.log(REPLY_LOG, partitions=site.partitions),
        site.work.unsendable(),
        id_or_new(run_id),
        reply_topic,
    )


def retry_calls(
    site: Site,
    *,
    requests: str = REQUEST_LOG,
    replies: str = REPLY_LOG,
    sink: str = REQUEST_LOG,
    patience_seconds: int = 300,
) -> None:
    """Send one retry for each call that has timed out without a reply."""
    requests_df = site.source(requests).read()
    replies_df = site.source(replies).read()
    retries.retry_calls(
        requests_df, replies_df, site.log(sink), patience_seconds * SECOND
    )


def resume(site: Site, *, commits: str, source: str = REQUEST_LOG) -> DataFrame:
    """Resume consumer groups from committed offsets, storing and committing pending requests."""
    return takeover.resume(
        site.source(source).read(),
        site.table(commits, COMMITS_SCHEMA),
        site.work.folder("resumed", takeover.RESUMED_SCHEMA),
        site.work.folder("commits", COMMITS_SCHEMA),
    )


def reset_offsets(
    site: Site, *, commits: str, since: datetime, source: str = REQUEST_LOG
) -> DataFrame:
    """Move the worker groups to a point in time; resume and work-until-failure go on from there."""
    records = site.source(source).read()
    commit_log = site.work.folder("commits", COMMITS_SCHEMA)
    return takeover.reset_offsets(
        records, site.table(commits, COMMITS_SCHEMA), since, commit_log
    )


def migrate(
    site: Site, *, commits: str, sink: str, source: str = REQUEST_LOG
) -> DataFrame:
    """Migrate topics to an empty directory with offsets from 0 and return the remapped commits."""
    commit_log = site.work.folder(
        f"{topic_name(sink)}-commits", migration.MIGRATED_COMMITS
    )
    records = site.source(source).read()
    old_commits = site.table(commits, COMMITS_SCHEMA)
    migration.migrate_topics(records, old_commits, site.work.log(sink), commit_log)
    return commit_log.read()


def work_until_failure(
    site: Site, *, handler: str, source: str = REQUEST_LOG, sink: str = REPLY_LOG
) -> DataFrame:
    """Reply to requests and commit offsets in each partition up to the first handler failure.

    The handler must be free of side effects: it runs on all requests at once, including those
    after a failure. For handlers with side effects, use serve-requests with --dead-letters.
    """
    return takeover.work_until_failure(
        site.source(source).read(),
        python_try_handler(resolve_name(handler)),
        site.log(sink),
        site.work.folder("commits", COMMITS_SCHEMA),
    )


def train_loss_model(
    site: Site,
    *,
    until: datetime,
    requests: str = REQUEST_LOG,
    replies: str = REPLY_LOG,
    store: str = "loss-model",
) -> DataFrame:
    """Train and save a model that predicts unanswered calls, then score calls after the cutoff."""
    return loss_model.train_and_score(
        site.source(requests).read(),
        site.source(replies).read(),
        until,
        site.work.table(store, loss_model.LOSS_MODEL),
        site.work.folder(f"{store}-errors", loss_model.LOSS_ERRORS),
    )

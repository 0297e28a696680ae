"""Materialize changelog streams into tables, and query the tables while the streams run."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.counts import (
    BAD_LENGTH,
    NO_KEY,
    decode_counts,
    compact_counts,
    get_and_list,
)
from millrace.operators.payloads import decode_json
from millrace.operators.tasks import to_status_changelog
from millrace.protocol import DEFAULT_WORD
from millrace.schemas import LOG_ORDER, string_struct
from millrace.sources.folders import NO_BATCH, BatchFolder
from millrace.sources.rejects import RejectSink
from millrace.sources.tables import VersionedTable, TableSpec
from millrace.streaming.keyed_state import Step, fold_by_key, prefilter_top_n
from millrace.streaming.reader import Reader

STATE_BOARD = TableSpec("state string, n_tasks bigint", keys=("state",))
STORE_QUERY_RESULTS_SCHEMA = "store_version int, kind string, word string, cnt bigint"


def materialize_counts(
    changelog: DataFrame, table: VersionedTable, rejects: RejectSink, reader: Reader
) -> StreamingQuery:
    """Upsert a count changelog into a table of compacted counts.

    The table deduplicates by log position, so it tolerates out-of-order and duplicate records, and
    each micro-batch only needs to read its own input.
    """

    def write_batch(batch_df: DataFrame, token: str) -> None:
        table.upsert(
            compact_counts(rejects.screen(batch_df, NO_KEY, BAD_LENGTH, token=token)),
            token,
        )

    return reader.start(decode_counts(changelog), write_batch)


def maintain_state_board(
    statuses: DataFrame, table: VersionedTable, reader: Reader
) -> StreamingQuery:
    """Maintain the count of record keys in each state, updating it as their statuses change."""

    def write_batch(deltas_df: DataFrame, token: str) -> None:
        grouped = deltas_df.unionByName(table.read()).groupBy("state")
        table.replace(
            grouped.agg(F.sum("n_tasks").alias("n_tasks")).filter("n_tasks > 0"), token
        )

    changes_df = to_status_changelog(
        decode_json(statuses, string_struct("state"))
    ).select(
        "msg_key", *LOG_ORDER, isnotnull("payload").alias("is_live"), "payload.state"
    )
    latest_df = prefilter_top_n(changes_df, ["msg_key"], LOG_ORDER, 1, descending=True)
    deltas_df = fold_by_key(
        latest_df,
        ["msg_key"],
        _apply_status_changes,
        STATE_BOARD.schema,
        groups=reader.key_groups(),
    )
    return reader.start_stateful(deltas_df, write_batch)


def watch_table(
    table: VersionedTable,
    query: StreamingQuery,
    poll_seconds: float = 0.2,
    after: int = NO_BATCH,
) -> Iterator[tuple[int, DataFrame]]:
    """Poll a table and yield ``(version, df)`` for each version until the query has caught up.

    The query is neither paused nor stopped. Each version contains only complete micro-batches.
    Versions up to and including ``after`` are skipped.
    """
    pool = ThreadPoolExecutor(max_workers=1)
    catch_up_future = pool.submit(query.processAllAvailable)
    pool.shutdown(wait=False)
    version = after
    while True:
        is_done = bool(wait([catch_up_future], timeout=poll_seconds).done)
        while version < table.version():
            version += 1
            yield version, table.read(version)
        if is_done:
            catch_up_future.result()
            return


def query_each_version(
    store: VersionedTable,
    query: StreamingQuery,
    output: BatchFolder,
    word: str = DEFAULT_WORD,
    after: int = NO_BATCH,
) -> None:
    """Look up a word and list all counts for each store version that :func:`watch_table` yields."""
    for version, counts_df in watch_table(store, query, after=after):
        output.append(
            get_and_list(counts_df, word).withColumn("store_version", lit(version))
        )


def _apply_status_changes(
    current: list | None, changes: list[dict], now_ms: int
) -> Step:
    """Store a key's latest status, and emit count deltas: -1 for its old state, +1 for its new one."""
    statuses = [
        [change[name] for name in (*LOG_ORDER, "is_live", "state")]
        for change in changes
    ]
    latest = max(
        [current, *statuses] if current else statuses, key=lambda status: status[:2]
    )
    if current and current[2:] == latest[2:]:
        return Step(latest)
    deltas = [(current, -1), (latest, 1)]
    return Step(
        latest,
        [
            {"state": status[3], "n_tasks": delta}
            for status, delta in deltas
            if status and status[2]
        ],
    )

"""Commands for computing and querying word counts."""

from pyspark.sql import DataFrame

from millrace.commands.site import Site, topic_name
from millrace.jobs import counts as jobs
from millrace.jobs import sketches
from millrace.operators.counts import (
    COMPACTED_COUNTS,
    WORD_COUNTS,
    get_and_list,
    drop_tombstones,
)
from millrace.operators.skew import ensure_min_partitions
from millrace.protocol import COUNT_TOPIC, DEFAULT_WORD, TEXT_TOPIC
from millrace.schemas import WORD_LOOKUPS_SCHEMA
from millrace.streaming import words as streams
from millrace.streaming.tables import materialize_counts

DEFAULT_STORE = "word-counts"
COMPACTED_STORE = "count-table"


def word_count(
    site: Site, *, texts: str, column: str = "text", sink: str = COUNT_TOPIC
) -> None:
    """Count the words in a Parquet table's text column and export the counts to a topic."""
    texts_df = ensure_min_partitions(site.spark.read.parquet(texts))
    jobs.export_word_counts(texts_df, site.log(sink), column, topic_name(sink))


def word_count_stream(
    site: Site,
    *,
    source: str = TEXT_TOPIC,
    sink: str = COUNT_TOPIC,
    reader_id: str = "word-count-stream",
    every_update: bool = False,
) -> None:
    """Publish running word counts as a changelog, merging updates per micro-batch by default."""
    publish = (
        streams.publish_every_count if every_update else streams.publish_word_counts
    )
    lines = site.source(source).stream()
    publish(
        lines, site.log(sink), site.reader(reader_id), topic_name(sink)
    ).awaitTermination()


def word_count_store(
    site: Site,
    *,
    source: str = TEXT_TOPIC,
    store: str = DEFAULT_STORE,
    word: str = DEFAULT_WORD,
) -> DataFrame:
    """Write a text topic's word counts to a store, then look up a word and list all counts."""
    table = site.work.table(store, WORD_COUNTS)
    reader = site.reader(f"{store}-counter")
    streams.store_word_counts(
        site.source(source).stream(), table, reader
    ).awaitTermination()
    return get_and_list(table.read(), word)


def word_count_hourly(
    site: Site, *, source: str = TEXT_TOPIC, store: str = "hourly"
) -> DataFrame:
    """Store and return a text topic's word counts per event-time hour."""
    table = site.work.table(store, streams.HOURLY_COUNTS)
    reader = site.reader(f"{store}-counter")
    streams.store_hourly_counts(
        site.source(source).stream(), table, reader
    ).awaitTermination()
    return table.read()


def heavy_words(
    site: Site,
    *,
    source: str = TEXT_TOPIC,
    store: str = "heavy-words",
    share: float = streams.HEAVY_HITTER_THRESHOLD,
) -> DataFrame:
    """Track heavy hitters (words with a relative frequency above --share) in a fixed-size store."""
    table = site.work.table(store, streams.HEAVY_HITTERS)
    reader = site.reader(f"{store}-counter")
    streams.track_heavy_hitters(
        site.source(source).stream(), table, reader, share
    ).awaitTermination()
    return streams.heavy_words(table, share)


def estimate_vocabulary(
    site: Site, *, source: str = TEXT_TOPIC, store: str = "vocabulary"
) -> DataFrame:
    """Store daily vocabulary sketches and return approximate distinct word counts."""
    sketch_table = site.work.table(store, sketches.DAILY_VOCABULARY)
    sketches.summarise_vocabulary(site.source(source).read(), sketch_table)
    return sketches.vocabulary_estimates(sketch_table)


def estimate_counts(
    site: Site, *, lookups: str, source: str = "", store: str = "frequencies"
) -> DataFrame:
    """Estimate counts for lookup words from a stored count-min sketch; --source rebuilds it first."""
    sketch = sketches.CountMinSketch(site.work.table(store, sketches.FREQUENCY_CELLS))
    if source:
        sketch.build(site.source(source).read())
    sketch.cells.require()
    lookups_df = (
        site.table(lookups, WORD_LOOKUPS_SCHEMA).select("lookup_id", "word").distinct()
    )
    return sketch.estimate(lookups_df)


def count_table(
    site: Site,
    *,
    source: str = COUNT_TOPIC,
    store: str = COMPACTED_STORE,
    word: str = DEFAULT_WORD,
) -> DataFrame:
    """Rebuild a store from a count changelog, then look up a word and list all counts."""
    table = site.work.table(store, COMPACTED_COUNTS)
    jobs.rebuild_count_table(
        site.source(source).read(), table, site.rejects(topic_name(store))
    )
    return query_store(site, store=store, word=word)


def follow_count_table(
    site: Site, *, source: str = COUNT_TOPIC, store: str = COMPACTED_STORE
) -> None:
    """Incrementally materialize a count changelog into a store."""
    reader_id = f"{topic_name(store)}-follower"
    materialize_counts(
        site.source(source).stream(),
        site.work.table(store, COMPACTED_COUNTS),
        site.rejects(reader_id),
        site.reader(reader_id),
    ).awaitTermination()


def merge_counts(site: Site, *, source: str, store: str = COMPACTED_STORE) -> DataFrame:
    """Merge a batch of count changelog records into a store and report the changes."""
    return jobs.merge_counts(
        site.source(source).read(), site.work.table(store, COMPACTED_COUNTS)
    )


def import_counts(
    site: Site, *, source: str = COUNT_TOPIC, store: str = "count-history"
) -> None:
    """Store a count changelog as typed rows without compacting it."""
    history = site.work.table(store, jobs.COUNT_HISTORY)
    jobs.import_counts(
        site.source(source).read(), history, site.rejects(topic_name(store))
    )


def restore_counts(
    site: Site,
    *,
    source: str,
    changelog: str = COUNT_TOPIC,
    store: str = "restored-counts",
) -> None:
    """Restore counts from a changelog, add counts from unprocessed lines and publish the totals."""
    changelog_df = site.source(changelog).read()
    lines = site.source(source).read()
    table = site.work.table(store, jobs.RESTORED_COUNTS)
    jobs.restore_counts(
        changelog_df, lines, table, site.log(changelog), topic_name(changelog)
    )


def enrich_lines(
    site: Site,
    *,
    source: str = TEXT_TOPIC,
    store: str = COMPACTED_STORE,
    reader_id: str = "enrich",
) -> DataFrame:
    """Enrich each line with the number of its words found in a store and the rarest of them."""
    lines = site.source(source).stream()
    counts = _read_stored_counts(site, store)
    output = site.work.folder(reader_id, streams.ENRICHED_LINES_SCHEMA)
    streams.enrich_lines(
        lines, counts, output, site.reader(reader_id)
    ).awaitTermination()
    return output.read()


def query_store(
    site: Site, *, store: str = DEFAULT_STORE, word: str = DEFAULT_WORD
) -> DataFrame:
    """Look up a word and list all counts in a store. Safe to run during concurrent writes."""
    return get_and_list(_read_stored_counts(site, store), word)


def _read_stored_counts(site: Site, store: str) -> DataFrame:
    # Stores written by a streaming count have no changelog positions, so the last write wins.
    table = site.work.table(store, COMPACTED_COUNTS)
    table.require()
    return drop_tombstones(table.read())

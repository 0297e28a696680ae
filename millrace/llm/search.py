"""Exact top-k search with BM25 over a sharded inverted index.

Documents are partitioned into shards of bounded size. Each shard stores its postings with the
corpus-wide document frequency of each term, so its scores are final. Merging the top ``k`` hits
from each group of shards therefore gives the exact global top ``k``.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from millrace.llm.arrays import (
    bounded_slices,
    to_byte_buffer,
    distinct,
    find_sorted,
    argsort_hashes,
    lengths_to_offsets,
    run_ids,
    concat_ranges,
    find_runs,
)
from millrace.llm.block_max import Block, Hits, Traversal
from millrace.llm.cluster import open_shared, checkpoint
from millrace.llm.corpus import Corpus, text_slices
from millrace.llm.exchange import (
    KeyedValues,
    pack_varints,
    unpack_varints,
    with_corpus_totals,
)
from millrace.llm.words import Words
from millrace.llm.worker_memory import Step
from millrace.session import session_settings

# A term's score in a document is rounded up to a multiple of this value.
SCORE_UNIT = 2.0**-24
_BUCKETS_PER_SHARD = 2
_BUCKETS_PER_PART = 8
# Overhead per query and per hit, added to the text size to bound partitions of short queries.
_QUERY_BYTES, _HIT_BYTES = 768, 48
# A leading word gets dedicated blocks if it leads at least one in _TEXTS_PER_FOLLOWER texts, and
# dedicated query partitions if its queries fill at least _LEAST_PART_SHARE of a partition.
_TEXTS_PER_FOLLOWER = 32
_LEAST_PART_SHARE = 1 / 12
_SHARDS_PER_TASK = 96
_TASKS_PER_CORE = 4
_DOCS_PER_BLOCK = 512
_WORDS_PER_BLOCK = 1 << 18
_PAIRS_PER_BLOCK = 3 << 20
_MERGE_FAN_IN = 1024
_NUMBER_COLUMNS = ("ids", "n_words", "list_lengths", "frequencies", "members", "counts")
_SHARD = ", ".join(
    [
        "n_docs long, total_words long, terms binary",
        *(f"{c} binary" for c in _NUMBER_COLUMNS),
    ]
)
_PARTIAL_HITS = "part long, query_ids binary, doc_ids binary, scores binary"
_LED_TEXTS = "doc_id long, text string, leader long"
_SHARD_BY_SHARD = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}


@dataclass(frozen=True)
class Bm25:
    """Okapi BM25 with non-negative inverse document frequency (IDF)."""

    k1: float = 1.2
    b: float = 0.75

    def weights(self, shard: "Shard", n_docs: int, total_words: int) -> np.ndarray:
        """Compute each posting's score in units of ``SCORE_UNIT``."""
        idf = np.log1p((n_docs - shard.frequencies + 0.5) / (shard.frequencies + 0.5))
        norms = self.k1 * (
            1 - self.b + self.b * shard.n_words * (n_docs / max(total_words, 1))
        )
        saturated_tf = (
            shard.counts * (self.k1 + 1) / (shard.counts + norms[shard.members])
        )
        return np.ceil(np.repeat(idf, shard.list_lengths) * saturated_tf / SCORE_UNIT)


def build_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index with one row per shard. The result can be saved directly.

    Null and empty texts count as documents but never match a query. Rows with a null id are
    dropped, and rows with the same id are treated as a single document.
    """

    def count_doc_frequencies(bucket: pa.Table) -> KeyedValues:
        return _build_postings(Words.of(bucket["text"]))[0]

    def build_shard(bucket: pa.Table, frequency_updates: KeyedValues) -> pa.Table:
        return Shard.of(bucket, frequency_updates).packed()

    corpus = Corpus.of(docs)
    n_shards = corpus.n_buckets(_BUCKETS_PER_SHARD)
    shards = with_corpus_totals(
        corpus, n_shards, count_doc_frequencies, np.add, build_shard, _SHARD
    )
    return checkpoint(shards, maxRecordsPerFile=1)


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Find the top ``k`` documents for each query, given as ``query_id`` and ``text``.

    Returns ``query_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Terms are weighted by their
    frequency in the query. Only documents containing a query term are returned, so a null or empty
    query produces no rows. Ties are broken by ascending ``doc_id``. Null and duplicate query ids
    are handled like document ids in :func:`build_index`.

    Queries are written to partitions of bounded size. Each task runs one partition against a group
    of shards, raising its pruning thresholds as it goes, and returns only that group's top hits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark, search_step = index.sparkSession, Step()
    totals = index.agg(count("*"), F.sum("n_docs"), F.sum("total_words"))
    n_shards, n_docs, total_words = totals.first()
    weight_fn = partial(bm25.weights, n_docs=n_docs, total_words=total_words)
    part_files = _write_query_parts(queries, k)
    if not part_files:
        return _merged(spark.createDataFrame([], _PARTIAL_HITS), 0, k)

    def search_shards(
        part: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        search_step.begin()
        shards = chain.from_iterable(map(Shard.unpack_all, batches))
        hits = _search_shards(part_files[part], shards, weight_fn, k)
        if len(hits.doc_ids):
            yield _pack_hits(part, hits)

    n_parts = len(part_files)
    n_cores = spark.sparkContext.defaultParallelism
    cores_per_part = min(n_cores, math.ceil(_TASKS_PER_CORE * n_cores / n_parts))
    # Use at least two partitions: Spark would run a union of single partitions as one task.
    n_runs = max(math.ceil(n_shards / _SHARDS_PER_TASK), cores_per_part, 2)
    part_results = (
        index.coalesce(n_runs).mapInArrow(partial(search_shards, part), _PARTIAL_HITS)
        for part in range(n_parts)
    )
    with session_settings(spark, _SHARD_BY_SHARD):
        partial_hits = checkpoint(reduce(DataFrame.union, part_results))
    return _merged(partial_hits, n_runs, k)


def traverse(
    queries: Block, blocks: Iterable[Block], n_terms: int, k: int
) -> Traversal:
    """Run a query block against document blocks. All blocks must use the same term ids."""
    traversal = Traversal(queries, n_terms, k)
    for block in blocks:
        traversal.cross(block)
    return traversal


@dataclass(frozen=True)
class Shard:
    """Posting lists for a subset of texts.

    ``ids`` and ``n_words`` have one entry per text. ``terms`` (sorted hashes), ``list_lengths``
    and ``frequencies`` (corpus-wide document frequencies) have one per term. ``members`` (text
    indices) and ``counts`` (term frequencies) have one per posting.
    """

    terms: np.ndarray
    ids: np.ndarray
    n_words: np.ndarray
    list_lengths: np.ndarray
    frequencies: np.ndarray
    members: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Table, corpus_frequencies: KeyedValues | None = None
    ) -> "Shard":
        """Build a shard from rows of ``doc_id`` and ``text``.

        Texts are sorted by leading word, which separates languages, and then by length. Blocks of
        similar texts have fewer distinct terms and tighter score upper bounds.
        """
        words = Words.of(texts["text"])
        local, doc_idx, counts = _build_postings(words)
        frequencies = (
            local.updated(corpus_frequencies) if corpus_frequencies else local.values
        )
        ids = texts["doc_id"].to_numpy()
        order = np.lexsort(
            (ids, -words.counts, _leading_words(len(ids), local, doc_idx, counts))
        )
        doc_idx = np.argsort(order)[doc_idx]
        n_words = words.counts[order]
        return cls(
            local.keys, ids[order], n_words, local.values, frequencies, doc_idx, counts
        )

    @classmethod
    def unpack_all(cls, rows: pa.RecordBatch | pa.Table) -> Iterator["Shard"]:
        """Deserialise shards from rows produced by :meth:`packed`."""
        for row in (rows[i : i + 1] for i in range(len(rows))):
            terms = to_byte_buffer(row["terms"])[0].copy().view("<u8")
            yield cls(
                terms, **{name: unpack_varints(row[name]) for name in _NUMBER_COLUMNS}
            )

    def packed(self) -> pa.Table:
        """Serialise this shard to a single row."""
        totals = {"n_docs": [len(self.ids)], "total_words": [self.n_words.sum()]}
        varint_columns = _pack_columns(
            {name: getattr(self, name) for name in _NUMBER_COLUMNS}
        )
        return pa.table(
            totals | {"terms": [self.terms.astype("<u8").tobytes()]} | varint_columns
        )

    def document_blocks(
        self,
        weights: np.ndarray,
        size: int = _DOCS_PER_BLOCK,
        terms: np.ndarray | None = None,
    ) -> list[Block]:
        """Split the texts into blocks with the given weights, optionally restricted to ``terms``.

        Blocks with the most terms per text come first, since they raise thresholds the most.
        """
        full_block = self._block(weights, self.terms if terms is None else terms)
        blocks = map(full_block.cut, _similar_slices(self.n_words, size))
        return sorted(blocks, key=lambda block: -block.lengths.mean())

    def query_block(self, vocabulary: np.ndarray) -> Block:
        """Return all texts as one compact block, weighted by term frequency."""
        counts = self.counts.astype(np.min_scalar_type(self.counts.max(initial=0)))
        return self._block(counts, vocabulary)

    def _block(self, weights: np.ndarray, vocabulary: np.ndarray) -> Block:
        """Build a block of postings for the terms in ``vocabulary``, using their indices as ids."""
        found, term_ids = find_sorted(vocabulary, self.terms)
        postings = np.flatnonzero(np.repeat(found, self.list_lengths))
        doc_idx = self.members.take(postings)
        order = np.argsort(
            doc_idx.astype(np.min_scalar_type(len(self.ids))), kind="stable"
        )
        terms = np.repeat(term_ids.astype(np.int32), self.list_lengths[found]).take(
            order
        )
        lengths = np.bincount(doc_idx, minlength=len(self.ids))
        return Block(self.ids, lengths, terms, weights.take(postings).take(order))


def _write_query_parts(queries: DataFrame, k: int) -> list[list[str]]:
    """Index queries, partitioned by leading word and length, and return each partition's files.

    Similar queries share their common terms and skip the same blocks.
    """
    corpus = Corpus.of(queries.select(col("query_id").alias("doc_id"), "text"))
    bucket_bytes = corpus.bucket_bytes
    index_step = Step()
    part_bytes = _BUCKETS_PER_PART * bucket_bytes

    def add_leader(bucket: pa.Table) -> pa.Table:
        leaders = _leading_words(
            len(bucket), *_build_postings(Words.of(bucket["text"]))
        )
        return bucket.select(["doc_id", "text"]).append_column(
            "leader", [leaders.view(np.int64)]
        )

    def index_part(part: pa.Table) -> pa.Table:
        index_step.begin()
        rows = [
            Shard.of(part[chunk]).packed()
            for chunk in text_slices(part["text"], bucket_bytes)
        ]
        part_ids = pa.repeat(pc.min(part["doc_id"]), len(rows))
        return pa.concat_tables(rows).append_column("part", part_ids)

    texts = checkpoint(
        corpus.buckets(corpus.n_buckets()).applyInArrow(add_leader, _LED_TEXTS)
    )
    size = octet_length("text").cast("long") + (_QUERY_BYTES + _HIT_BYTES * k)
    texts = texts.withColumn("size_class", floor(8 * log2(size)))
    classes = texts.groupBy("leader", "size_class").agg(F.sum(size).alias("bytes"))
    is_large = (
        F.sum("bytes").over(Window.partitionBy("leader"))
        >= _LEAST_PART_SHARE * part_bytes
    )
    classes = classes.withColumn("group", when(is_large, col("leader")).otherwise(0))
    # Size classes get consecutive byte ranges in a group; query ids hash into their class's range.
    group_window = Window.partitionBy("group")
    total = F.sum("bytes").over(group_window)
    offset = F.sum("bytes").over(group_window.orderBy("size_class", "leader")) - col(
        "bytes"
    )
    classes = classes.withColumns(
        {"before": offset, "step": total / ceil(total / part_bytes)}
    )
    part_idx = floor((col("before") + pmod(xxhash64("doc_id"), "bytes")) / col("step"))
    joined = texts.join(broadcast(classes), ["leader", "size_class"])
    parts = joined.select("doc_id", "text", "group", part_idx.alias("place")).groupBy(
        "group", "place"
    )
    indexed = checkpoint(
        parts.applyInArrow(index_part, f"{_SHARD}, part long"), maxRecordsPerFile=1
    )
    files = sorted(indexed.select("part", "_metadata.file_path").collect())
    return [
        [uri for _, uri in group] for _, group in groupby(files, lambda file: file.part)
    ]


def _search_shards(
    files: list[str],
    shards: Iterable[Shard],
    weight_fn: Callable[[Shard], np.ndarray],
    k: int,
) -> Hits:
    """Return the top hits for a stored query partition, holding one shard in memory at a time."""
    terms, queries = _read_part(files)
    block_size = min(_DOCS_PER_BLOCK, math.ceil(_PAIRS_PER_BLOCK / len(queries.ids)))
    blocks = map(
        lambda shard: shard.document_blocks(weight_fn(shard), block_size, terms), shards
    )
    return traverse(queries, chain.from_iterable(blocks), len(terms), k).hits()


def _read_part(files: list[str]) -> tuple[np.ndarray, Block]:
    """Read a query partition, returning its distinct terms and its queries as one block."""

    def read_shards() -> Iterator[Shard]:
        for uri in files:
            with open_shared(uri) as file:
                yield from Shard.unpack_all(
                    pq.ParquetFile(file).read(use_threads=False)
                )

    terms, _ = distinct(np.concatenate([shard.terms for shard in read_shards()]))
    return terms, Block.joined([shard.query_block(terms) for shard in read_shards()])


def _merged(partial_hits: DataFrame, n_runs: int, k: int) -> DataFrame:
    """Merge partial hits per query partition, in as many rounds as needed to bound the fan-in."""

    def select_top_k(batches: Iterator[pa.RecordBatch]) -> Hits:
        hits = Hits.best([], k)
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            hits = Hits.best(
                [hits, Hits(*(unpack_varints(row[name]) for name in vars(hits)))], k
            )
        return hits

    def merge(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _pack_hits(key[0].as_py(), select_top_k(batches))

    def rank_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = select_top_k(batches)
        ranks = concat_ranges(1, find_runs(hits.query_ids)[1])
        columns = [hits.query_ids, ranks, hits.doc_ids, hits.scores * SCORE_UNIT]
        yield pa.record_batch(columns, ["query_id", "rank", "doc_id", "score"])

    n_reducers = n_runs
    while (n_reducers := math.ceil(n_reducers / _MERGE_FAN_IN)) > 1:
        salted = partial_hits.withColumn(
            "merger", pmod(xxhash64("doc_ids"), lit(n_reducers))
        )
        partial_hits = salted.groupBy("part", "merger").applyInArrow(
            merge, _PARTIAL_HITS
        )
    schema = "query_id long, rank long, doc_id long, score double"
    return partial_hits.groupBy("part").applyInArrow(rank_hits, schema)


def _pack_hits(part: int, hits: Hits) -> pa.RecordBatch:
    return pa.record_batch({"part": [part]} | _pack_columns(vars(hits)))


def _leading_words(
    n_texts: int, doc_freqs: KeyedValues, doc_idx: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the hash of each text's leading word, used as a clustering key.

    A leading word is frequent in the text and is also the most frequent word of many texts. The
    result is 0 if the text has no words or too few texts share its leading word.
    """
    hashes = np.insert(doc_freqs.keys, 0, 0)
    terms = run_ids(doc_freqs.values) + 1

    def select_top_terms(scores: np.ndarray) -> np.ndarray:
        packed_max = np.zeros(n_texts, np.int64)
        np.maximum.at(packed_max, doc_idx, scores * len(hashes) + terms)
        return packed_max % len(hashes)

    votes = np.bincount(select_top_terms(counts), minlength=len(hashes))
    leaders = select_top_terms(counts * np.sqrt(votes).astype(np.int64)[terms])
    return hashes[
        leaders * (np.bincount(leaders)[leaders] * _TEXTS_PER_FOLLOWER >= n_texts)
    ]


def _similar_slices(n_words: np.ndarray, max_texts: int) -> Iterator[slice]:
    """Yield bounded slices of texts, also splitting where length increases (a new leading word)."""
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(n_words) > 0) + 1, len(n_words)]
    ):
        for texts in bounded_slices(n_words[start:stop], _WORDS_PER_BLOCK, max_texts):
            yield slice(start + texts.start, start + texts.stop)


def _build_postings(words: Words) -> tuple[KeyedValues, np.ndarray, np.ndarray]:
    """Return document frequencies, plus each posting's text index and count, ordered by term."""
    order = argsort_hashes(words.hashes)
    terms = words.hashes[order]
    doc_idx = run_ids(words.counts)[order]
    postings, counts = find_runs(terms, doc_idx)
    list_starts, list_lengths = find_runs(terms[postings])
    return (
        KeyedValues(terms[postings[list_starts]], list_lengths),
        doc_idx[postings],
        counts,
    )


def _pack_columns(columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    return {
        name: pack_varints(c, lengths_to_offsets([len(c)]))
        for name, c in columns.items()
    }

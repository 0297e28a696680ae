"""Find and remove passages that are exact or near duplicates of a passage in an earlier document.

Only regions that consist mostly of repeated shingles can match. Compact windows generate candidate
sources for these regions, and each candidate is verified against the source text. Any remaining
passages are compared with all other earlier regions that could match them. Every reported passage
has a match, and no exact duplicate is missed.

A passage is retained in the document with the smallest id. Duplicates within a single document are
ignored, as are texts that are null or shorter than a passage. Rows with a null id are dropped, and
rows with the same id are treated as one document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    when,
)

from millrace.llm.arrays import to_byte_buffer, merge_intervals, run_ids
from millrace.llm.cluster import checkpoint
from millrace.llm.compact_windows import PassageRule, find_candidate_passages
from millrace.llm.corpus import Corpus, text_slices, temp_column_name, valid_text
from millrace.llm.other_holders import (
    CandidateRegions,
    find_shared_regions,
    find_spans_from_other_sources,
)
from millrace.llm.passage_matches import iter_comparisons
from millrace.llm.words import Words
from millrace.operators.joins import SideTable, lookup_join

# Each row is either a verified span or an unconfirmed passage with the hash of its words.
_MATCH_COLUMNS = ("doc_id", "source_id", "start", "stop", "verified", "fingerprint")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("n_removed_words", pa.int64()), ("removed", _SPANS_TYPE)]
)
_SPANS_DDL = "array<struct<start: long, stop: long>>"


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return the word spans ``[start, stop)`` of each ``doc_id`` that match text in ``source_id``.

    Spans may overlap.
    """
    return _find_repeated_spans(Corpus.of(docs), rule).distinct()


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return every document with repeated passages removed from its ``text``.

    Adds ``n_removed_words`` and ``removed``, the disjoint word spans that were removed. Whitespace
    following a span is removed with it. All other texts, including nulls, are unchanged.
    """
    result_col = temp_column_name()
    report_columns = {
        "n_removed_words": coalesce(col(result_col)["n_removed_words"], lit(0)),
        "removed": coalesce(col(result_col)["removed"], array().cast(_SPANS_DDL)),
    }
    return (
        _with_passages_removed(Corpus.of(docs), rule, result_col)
        .withColumns(report_columns)
        .drop(result_col)
    )


def drop_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Like :func:`remove_repeated_passages`, but add no columns and drop documents it leaves blank."""
    corpus = Corpus.of(docs)
    result_col = temp_column_name()
    deduplicated = _with_passages_removed(corpus, rule, result_col)
    filtered = deduplicated.filter(
        col(result_col).isNull() | col("text").rlike(r"\S")
    ).drop(result_col)
    return filtered.to(corpus.documents.schema.toNullable())


def _with_passages_removed(
    corpus: Corpus, rule: PassageRule, result_col: str
) -> DataFrame:
    """Remove repeated passages and add a ``result_col`` struct of details, null if unchanged."""
    spans_by_doc = _find_repeated_spans(corpus, rule).groupBy("doc_id")
    spans_by_doc = spans_by_doc.agg(
        collect_set(array("start", "stop")).alias(result_col)
    )
    docs = SideTable.of(spans_by_doc, ["doc_id"]).join(corpus.documents, ["text"])
    remove_spans_udf = arrow_udf(
        _cut_out, f"text string, n_removed_words long, removed {_SPANS_DDL}"
    )
    affected_text = when(col(result_col).isNotNull(), valid_text())
    docs = docs.withColumn(
        result_col, remove_spans_udf.asNondeterministic()(affected_text, result_col)
    )
    return docs.withColumn("text", coalesce(col(result_col)["text"], "text"))


def _find_repeated_spans(corpus: Corpus, rule: PassageRule) -> DataFrame:
    regions = find_shared_regions(corpus, rule)
    spans = checkpoint(_find_spans_from_first_sources(corpus, regions, rule))
    return spans.unionByName(find_spans_from_other_sources(regions, spans, rule))


def _find_spans_from_first_sources(
    corpus: Corpus, regions: CandidateRegions, rule: PassageRule
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in _verify_candidates(batch, rule):
                yield pa.record_batch(list(columns), _MATCH_COLUMNS)

    candidates = checkpoint(find_candidate_passages(regions, rule))
    sources = corpus.texts.withColumnRenamed("doc_id", "source_id")
    pairs = lookup_join(candidates, sources, ["source_id"], ["stretches"], "inner")
    matches = checkpoint(
        pairs.mapInArrow(verify, ", ".join(f"{name} long" for name in _MATCH_COLUMNS))
    )

    # If all of a passage's min-hashes first occur elsewhere, its duplicates are never paired with
    # its first occurrence. That occurrence is then unconfirmed too, so join them by fingerprint.
    unconfirmed = matches.filter("verified = 0").drop("source_id")
    doc_id_ranges = unconfirmed.groupBy("fingerprint").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    repeated = SideTable.of(
        doc_id_ranges.filter("source_id < last_id"), ["fingerprint"]
    )
    duplicates = repeated.join(unconfirmed, ["doc_id"], "inner").filter(
        "source_id < doc_id"
    )
    columns = ("doc_id", "start", "stop", "source_id")
    return (
        matches.filter("verified = 1")
        .select(*columns)
        .union(duplicates.select(*columns))
    )


def _verify_candidates(
    batch: pa.RecordBatch, rule: PassageRule
) -> Iterator[np.ndarray]:
    """Verify regions against their source ``text``, yielding columns in ``_MATCH_COLUMNS`` order."""
    regions = batch["stretches"].flatten()
    source_rows = run_ids(batch["stretches"].value_lengths().to_numpy())
    id_pairs = np.array(
        [regions.field("doc_id").to_numpy(), batch["source_id"].to_numpy()[source_rows]]
    )
    for chunk, comparison in iter_comparisons(
        regions.field("text"), source_rows, batch["text"], rule
    ):
        pairs = id_pairs[:, chunk]
        first_words = regions.field("first_word")[chunk].to_numpy()
        region_idx, *bounds = comparison.spans()
        verified = np.broadcast_arrays(
            *pairs[:, region_idx], *(bounds + first_words[region_idx]), 1, 0
        )
        expected = to_byte_buffer(regions.field("expected")[chunk])[0].view(bool)
        region_idx, starts, fingerprints = comparison.unconfirmed(expected)
        starts += first_words[region_idx]
        unconfirmed = np.broadcast_arrays(
            *pairs[:, region_idx], starts, starts + rule.min_words, 0, fingerprints
        )
        yield np.hstack([verified, unconfirmed])


def _cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given word spans from each text, returning null for texts with no spans."""
    results = []
    for chunk in text_slices(texts):
        words, (data, offsets) = Words.of(texts[chunk]), to_byte_buffer(texts[chunk])
        for row, row_spans in enumerate(spans[chunk].to_pylist()):
            word_starts = words.byte_starts[words.offsets[row] : words.offsets[row + 1]]
            text = data[offsets[row] : offsets[row + 1]]
            results.append(
                row_spans
                and _remove_spans(
                    text, word_starts - offsets[row], *np.array(row_spans).T
                )
            )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _remove_spans(
    text: np.ndarray, word_starts: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[bytes, int, list[tuple[int, int]]]:
    first_idx, stops, _ = merge_intervals(starts, stops)
    removed = list(zip(starts[first_idx].tolist(), stops.tolist(), strict=True))
    byte_bounds = np.append(word_starts, len(text))[np.ravel(removed)]
    remaining_text = np.concatenate(np.split(text, byte_bounds)[::2]).tobytes()
    return remaining_text, sum(stop - start for start, stop in removed), removed

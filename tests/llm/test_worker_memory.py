"""Tests for caching and memory usage in reused Python workers."""

import tracemalloc

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from millrace.llm import token_ids
from millrace.llm.corpus import apply_text_udf
from millrace.llm.queries import byte_pair_encoder
from tests.llm.support import TextGenerator, unique_words


def test_tokenizer_cache_is_scoped_to_one_step(spark, tokenizer_dir):
    encoder = byte_pair_encoder(1, str(tokenizer_dir))

    def get_cache_sizes(texts):
        return pa.array(
            [token_ids._get_worker_encoder.cache_info().currsize] * len(texts)
        )

    def get_cache_sizes_before_encoding(texts):
        cache_sizes = get_cache_sizes(texts)
        encoder.encode(texts)
        return cache_sizes

    def collect_distinct_results(func):
        docs_df = spark.range(0, 64, numPartitions=32).selectExpr(
            "'some words' AS text"
        )
        column = apply_text_udf(docs_df, func, "long", max_bytes=1)
        return {value for (value,) in docs_df.select(column).collect()}

    assert collect_distinct_results(get_cache_sizes_before_encoding) == {0, 1}
    assert collect_distinct_results(get_cache_sizes) == {0}


def test_large_batch_peak_memory_is_proportional_to_output_size(tokenizer_dir):
    encoder = byte_pair_encoder(1, str(tokenizer_dir))
    text = "the mill is by the river. " * 100
    expected = (
        Tokenizer.from_str(encoder.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    texts = pa.array([text] * (token_ids.ENCODE_BYTES // len(text)))
    encoder.encode(texts[:1])
    tracemalloc.start()
    try:
        (ids, offsets), (_, peak_bytes) = (
            encoder.encode(texts),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert np.array_equal(ids, np.tile([*expected, 1], len(texts)))
    assert np.array_equal(offsets, np.arange(len(texts) + 1) * (len(expected) + 1))
    assert peak_bytes < 2.5 * ids.nbytes


def test_rare_words_do_not_evict_frequent_words(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(token_ids, "_MAX_REMEMBERED_BYTES", 20_000)
    tokenizer = Tokenizer.from_str(byte_pair_encoder(1, str(tokenizer_dir)).definition)
    encoder = token_ids._WordEncoder(tokenizer)
    frequent_text = " " + TextGenerator().text(100)
    for text in [frequent_text] * 20 + [unique_words(f"{i}w", 100) for i in range(20)]:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder._words.nbytes + encoder._ids.nbytes <= 20_000
    assert {f" {word}".encode() for word in frequent_text.split()} <= set(
        encoder._words.to_pylist()
    )

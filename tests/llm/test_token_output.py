"""Tests for tokenizer parity, token file round trips and sequence packing invariants."""

import statistics
from collections import Counter, defaultdict
from dataclasses import dataclass, replace
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import rans
from millrace.llm.packing import (
    AttentionCost,
    assemble_sequences,
    assign_pieces,
    pack_documents,
)
from millrace.llm.token_files import read_documents, read_range, write_token_files
from millrace.llm.token_ids import DocumentEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assign_ids,
    documents,
    with_conflicting_columns,
)
from tests.support import rows

END_TOKEN_ID = 9
TEXTS = assign_ids(
    [*TextGenerator().families(30), *EDGE_CASE_TEXTS, TextGenerator().text(60_000)]
)
EDGE_CASE_FRAGMENTS = [*"a Zé7'.\n\t\r\x1c\x85\xa0  　😀", "'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return DocumentEncoder.from_file(tokenizer_dir / "byte_bpe_50k.json", END_TOKEN_ID)


@pytest.fixture(scope="module")
def library(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_TOKEN_ID,
    ]


@pytest.fixture
def odd_table(many_buckets):
    return with_conflicting_columns(
        documents(many_buckets, [*TEXTS.items(), *TEXTS.items(), (None, "no id")])
    )


def unpacked(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library, texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr("millrace.llm.token_ids._MAX_REMEMBERED_BYTES", 500)
    for text in TextGenerator().families(2):
        assert encoder.encode(pa.array([text]))[0].tolist() == library(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_dir):
    path = str(tokenizer_dir / "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Mill  Race", add_special_tokens=False).ids
    )
    ids, _ = DocumentEncoder.from_file(path, END_TOKEN_ID).encode(
        pa.array(["Mill  Race", ""])
    )
    assert ids.tolist() == [*expected, END_TOKEN_ID, END_TOKEN_ID]


@pytest.mark.parametrize("n_ids", [1, 33, rans.BLOCK_TOKENS, 3 * rans.BLOCK_TOKENS + 1])
@pytest.mark.parametrize("n_different", [1, 2, 70_000])
def test_rans_round_trips_and_compresses_close_to_entropy(n_ids, n_different):
    ids = (np.random.default_rng(0).zipf(1.2, n_ids) % n_different).astype("<u4")
    blocks = rans.encode(ids)
    counts = np.unique(ids, return_counts=True)[1]
    assert (rans.decode(blocks) == ids).all()
    assert 32 * len(blocks.words) <= -1.01 * (counts * np.log2(counts / n_ids)).sum()


def test_token_files_store_all_documents_in_order(
    many_buckets, odd_table, encoder, library, tmp_path
):
    output_dir = str(tmp_path / "token files")
    write_token_files(odd_table, output_dir, encoder, segment_bytes=5000)
    expected = list(map(library, TEXTS.values()))
    starts = accumulate(map(len, expected), initial=0)
    actual = rows(read_documents(many_buckets, output_dir))
    assert [row[:3] for row in actual] == list(
        zip(TEXTS, starts, map(len, expected), strict=False)
    )
    assert [unpacked(row[3]) for row in actual] == expected
    assert len(list(Path(output_dir).glob("*.rans"))) > 1

    all_tokens = [token for ids in expected for token in ids]
    for start, stop in [
        (0, 1),
        (7, 7),
        (1000, 70_000),
        (len(all_tokens) - 40_000, 10**9),
    ]:
        parts = rows(read_range(many_buckets, output_dir, start, stop))
        assert unpacked(b"".join(ids for _, ids in parts)) == all_tokens[start:stop]
    with pytest.raises(FileExistsError):
        write_token_files(odd_table, output_dir, encoder)


@pytest.mark.parametrize(
    ("place", "complaint"), [(0, "begins"), (20, "header"), (-900, "block")]
)
def test_detects_corrupt_token_files(spark, encoder, tmp_path, place, complaint):
    write_token_files(
        documents(spark, {1: TextGenerator().text(3000)}), str(tmp_path), encoder
    )
    [file] = tmp_path.glob("*.rans")
    # Flip one bit to simulate corruption.
    content = bytearray(file.read_bytes())
    content[place] ^= 0x10
    file.write_bytes(content)
    with pytest.raises(Exception, match=f"CorruptTokens: .*{complaint}"):
        rows(read_documents(spark, str(tmp_path)))


def test_ignores_files_from_failed_writes(spark, encoder, tmp_path):
    @dataclass(frozen=True)
    class FailingEncoder(DocumentEncoder):
        def encode(self, texts):
            if "second" in texts.to_pylist():
                raise RuntimeError("staged crash")
            return DocumentEncoder.encode(replace(self, end_id=0), texts)

    docs_df = documents(spark, {1: "first", 2: "second"})
    output_dir = str(tmp_path)
    with pytest.raises(Exception, match="staged crash"):
        write_token_files(
            docs_df,
            output_dir,
            FailingEncoder(encoder.definition, END_TOKEN_ID),
            segment_bytes=1,
        )
    write_token_files(docs_df, output_dir, encoder)
    assert len(list(tmp_path.glob("*.rans"))) == 2
    assert [
        unpacked(row[3])[1:] for row in rows(read_documents(spark, output_dir))
    ] == [[END_TOKEN_ID]] * 2


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1), st.integers(1, 16))
def test_packing_uses_fewest_sequences_without_gaps_or_overlaps(lengths, capacity):
    tokens, slots = [], defaultdict(list)
    for doc_index, start, n_tokens, sequence_id, offset in assign_pieces(
        lengths, capacity, AttentionCost()
    ):
        tokens += [(doc_index, pos) for pos in range(start, start + n_tokens)]
        slots[sequence_id] += range(offset, offset + n_tokens)
    assert sorted(tokens) == [
        (i, pos) for i, length in enumerate(lengths) for pos in range(length)
    ]
    assert all(
        used == list(range(len(used))) and len(used) <= capacity
        for used in slots.values()
    )
    assert len(slots) == -(-sum(lengths) // capacity)


def test_packing_prefers_lowest_cost_over_most_free_space():
    def get_last_sequence_id(cost):
        *_, (_, _, _, sequence_id, _) = assign_pieces([7, 4, 4, 2], 10, cost)
        return sequence_id

    assert (
        get_last_sequence_id(AttentionCost(1, 0)),
        get_last_sequence_id(AttentionCost(0, 1)),
    ) == (0, 1)


def test_packing_balances_attention_cost_across_sequences():
    cost = AttentionCost(1, 0.01)
    sequence_costs = Counter()
    lengths = np.random.default_rng(0).integers(1, 700, 2000).tolist()
    for _, _, length, sequence_id, _ in assign_pieces(lengths, 2048, cost):
        sequence_costs[sequence_id] += cost.of(length)
    assert statistics.stdev(sequence_costs.values()) < 0.02 * statistics.mean(
        sequence_costs.values()
    )


def test_packed_sequences_contain_each_token_exactly_once(odd_table, encoder, library):
    def pack(docs_df):
        return pack_documents(docs_df, encoder, capacity=256, group_bytes=100_000)

    pieces_df = pack(odd_table)
    actual = rows(pieces_df, "doc_id", "start", "sequence_id", "offset", "token_ids")
    sequences = dict(
        rows(assemble_sequences(pieces_df, 256, 70_000), "sequence_id", "token_ids")
    )
    tokens_by_doc = defaultdict(list)
    for doc_id, start, sequence_id, offset, ids in actual:
        assert start == len(tokens_by_doc[doc_id]) and sequences[sequence_id][
            4 * offset :
        ].startswith(ids)
        tokens_by_doc[doc_id] += unpacked(ids)
    assert tokens_by_doc == {doc_id: library(text) for doc_id, text in TEXTS.items()}
    assert set(map(len, sequences.values())) == {4 * 256}
    assert unpacked(b"".join(sequences.values())).count(70_000) < 0.01 * 256 * len(
        sequences
    )
    assert rows(pack(odd_table.repartition(5))) == rows(pieces_df)

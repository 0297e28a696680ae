"""Encode whole texts as token ids using a ``tokenizers`` vocabulary file.

Columns named ``token_ids`` pack little-endian unsigned 32-bit integers into one binary value, which
``numpy.frombuffer`` reads without copying and Spark transfers without per-element overhead.
"""

import json
import os
import sys
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millrace.llm.arrays import to_binary_array, to_byte_buffer, lengths_to_offsets
from millrace.llm.corpus import text_slices
from millrace.llm.worker_memory import release_freed_memory, step_cache

ID_TYPE = np.dtype("<u4")
# Target number of text bytes per encode call.
ENCODE_BYTES = 6 << 20
# Per-byte and per-word arrays are allocated for this many bytes of text at a time.
_BATCH_BYTES = 1 << 20
_MAX_REMEMBERED_BYTES = 8 << 20
_WORDS_PER_CALL = 512


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes texts without special tokens and appends ``end_id``. Serialisable for use in tasks."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "DocumentEncoder":
        """Load a vocabulary file, which only needs to exist on the submitting machine."""
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), end_id)

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        encoder = _get_worker_encoder(self.definition)
        id_chunks = [np.empty(0, ID_TYPE)]
        lengths = np.empty(len(texts), np.int64)
        for row_slice in text_slices(texts, _BATCH_BYTES):
            ids, offsets = encoder.encode(texts[row_slice])
            id_chunks.append(np.insert(ids, offsets[1:], self.end_id))
            lengths[row_slice] = np.diff(offsets) + 1
            release_freed_memory()
        return np.concatenate(id_chunks), lengths_to_offsets(lengths)


@step_cache
def _get_worker_encoder(definition: str) -> "_TextEncoder | _WordEncoder":
    # Default to one thread because Spark allocates the other cores to other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    can_encode_by_word = _is_plain_byte_bpe(json.loads(definition))
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _WordEncoder(tokenizer) if can_encode_by_word else _TextEncoder(tokenizer)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the config is plain byte-level BPE, where no token crosses a word boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or not all("!" <= c <= "~" for c in token["content"])
            for token in config["added_tokens"]
        )
    )


@dataclass(frozen=True)
class _TextEncoder:
    """Passes each full text to the tokenizer."""

    tokenizer: Tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self.tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_tokens) for text_tokens in ids]
        )


class _WordEncoder:
    """Tokenizes only uncached words, keeping the most frequently used in a size-bounded cache."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._ends_in_space = _white_space_endings()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.empty(0, np.float32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = self._word_bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids.values.to_numpy(), token_offsets.astype(np.int64)

    def _word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return offsets of text boundaries and of spaces or line feeds not preceded by whitespace."""
        is_boundary = np.append((data == 0x20) | (data == 0x0A), True)
        positions = np.flatnonzero(is_boundary[:-1])
        preceding_bytes = (
            data.take(positions - 2, mode="clip").astype(np.uint16) << 8
            | data[positions - 1]
        )
        is_boundary[positions[self._ends_in_space[preceding_bytes]]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, self._tokenize(words.take(misses))]
            )
            self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        ids = self._ids.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES
        ):
            self._forget_rare_words()
        return ids

    def _forget_rare_words(self) -> None:
        """Evict the least used quarter and decay usage counts so new words can displace old ones."""
        by_frequency = np.argsort(self._uses, kind="stable")
        retained_indices = np.sort(by_frequency[len(by_frequency) // 4 + 1 :])
        self._words, self._ids = self._words.take(retained_indices), self._ids.take(
            retained_indices
        )
        self._uses = self._uses[retained_indices] * 0.9

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        id_chunks = []
        for word_batch in batched(
            words.cast(pa.string()).to_numpy(False), _WORDS_PER_CALL
        ):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [list(word_batch)], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, ID_TYPE))
        ids = np.concatenate(id_chunks)
        # Every byte belongs to exactly one token, so token lengths determine each word's offset.
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), to_byte_buffer(words)[1]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _white_space_endings() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a Unicode whitespace character."""
    endings = np.zeros((256, 256), bool)
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    for character in characters[np.char.isspace(characters)]:
        *leading_bytes, last_byte = str(character).encode()
        endings[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return endings.ravel()

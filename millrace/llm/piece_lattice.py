"""SentencePiece vocabulary and the lattice of all possible segmentations of a batch of texts.

The lattice is built over UTF-8 bytes. Each text is first split into spans at boundaries that no
piece can cross. Each node represents a distinct span suffix, so common words and suffixes are
processed only once per batch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2 as model_format

from millrace.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
)
from millrace.llm.token_ids import ID_TYPE

_SPACE_MARK = "▁"
_Piece = model_format.ModelProto.SentencePiece
# Log-probability penalty for byte fallback pieces, relative to the rarest regular piece.
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class PieceVocabulary:
    """The bytes and log probability of each piece, with a trie for matching pieces in text.

    A trie transition is encoded as ``state * 256 + byte``. Entry ``i`` of the sorted ``trie_steps``
    array leads to state ``i + 1`` and matches piece ``trie_pieces[i]`` (-1 if no piece ends there).
    """

    spellings: pa.Array
    log_probs: np.ndarray
    byte_pieces: np.ndarray
    trie_steps: np.ndarray
    trie_pieces: np.ndarray
    joinable_pairs: np.ndarray
    leading_space: bool

    @classmethod
    def from_file(cls, path: str) -> "PieceVocabulary":
        """Load a ``.model`` file, which must use byte fallback and no text normalisation.

        Unigram model scores are used directly as log probabilities. BPE models only define a merge
        order, so their pieces get probabilities inversely proportional to rank (Zipf's law).
        """
        with open(path, "rb") as file:
            model = model_format.ModelProto.FromString(file.read())
        types = np.array([piece.type for piece in model.pieces])
        normaliser = model.normalizer_spec
        byte_pieces = np.flatnonzero(types == _Piece.BYTE)
        normalises_text = (
            normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces
        )
        if len(byte_pieces) != 256 or normalises_text:
            raise ValueError("the model must have byte fallback and no normalisation")

        regular_ids = np.flatnonzero(
            np.isin(types, (_Piece.NORMAL, _Piece.USER_DEFINED))
        )
        log_probs = np.array([piece.score for piece in model.pieces])
        if model.trainer_spec.model_type != model_format.TrainerSpec.UNIGRAM:
            weights = 1 / np.arange(1, len(regular_ids) + 1)
            log_probs[regular_ids] = np.log(weights / weights.sum())
        log_probs[byte_pieces] = log_probs[regular_ids].min() - _FALLBACK_PENALTY

        pieces = [_piece_bytes(piece) for piece in model.pieces]
        joinable = np.zeros((256, 256), bool)
        for piece_id in regular_ids:
            joinable[list(pieces[piece_id][:-1]), list(pieces[piece_id][1:])] = True
        trie = _build_trie({pieces[piece_id]: piece_id for piece_id in regular_ids})
        leading_space = normaliser.add_dummy_prefix
        return cls(
            pa.array(pieces),
            log_probs,
            byte_pieces,
            *trie,
            joinable.ravel(),
            leading_space
        )

    def spelled(self, texts: pa.Array) -> pa.Array:
        """Prepend a space to non-empty texts if the model uses a dummy prefix."""
        if not self.leading_space:
            return texts
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode packed token ids to UTF-8 bytes. Control and unknown pieces produce no output."""
        data, offsets = to_byte_buffer(token_ids)
        pieces = self.spellings.take(data.view(ID_TYPE))
        text_offsets = np.frombuffer(pieces.buffers()[1], np.int32)[
            offsets // ID_TYPE.itemsize
        ]
        texts = to_binary_array(
            np.frombuffer(pieces.buffers()[2], np.uint8), text_offsets
        )
        if not self.leading_space:
            return texts
        without_prefix = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_prefix, texts)


def _piece_bytes(piece: _Piece) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    if piece.type in (_Piece.CONTROL, _Piece.UNKNOWN):
        return b""
    return piece.piece.replace(_SPACE_MARK, " ").encode()


def _build_trie(piece_ids: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    prefixes = {
        piece[:length] for piece in piece_ids for length in range(len(piece) + 1)
    }
    # Numbering states by prefix length, then lexicographically, keeps the transitions sorted.
    ordered = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
    states = {prefix: state for state, prefix in enumerate(ordered)}
    transitions = [states[prefix[:-1]] * 256 + prefix[-1] for prefix in ordered[1:]]
    return np.array(transitions), np.array(
        [piece_ids.get(prefix, -1) for prefix in ordered[1:]]
    )


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch, with edge probabilities conditioned on the source node.

    Span ``i`` starts at byte ``span_starts[i]`` with node ``span_nodes[i]``, and ends at node 0.
    The outgoing edges of node ``n`` are ``first_edges[n]:first_edges[n + 1]``, longest piece first.
    ``cumulative`` holds their cumulative probabilities, with the last edge set to infinity.
    """

    text_starts: np.ndarray
    span_starts: np.ndarray
    span_nodes: np.ndarray
    first_edges: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    log_probs: np.ndarray
    cumulative: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, vocabulary: PieceVocabulary, alpha: float
    ) -> "Lattice":
        """Build a lattice that weights each segmentation by its probability raised to ``alpha``."""
        data, text_starts = to_byte_buffer(vocabulary.spelled(texts))
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~vocabulary.joinable_pairs.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[text_starts] = True
        splits = np.flatnonzero(is_split)
        spans = to_binary_array(data, splits).dictionary_encode()

        roots, first_bytes, tails, levels = _index_suffixes(
            *to_byte_buffer(spans.dictionary)
        )
        sources, targets, pieces, lengths = _build_edges(first_bytes, tails, vocabulary)
        first_edges = lengths_to_offsets(np.bincount(sources, minlength=len(tails)))

        # Backward pass. Shorter suffixes have lower ids, so targets are computed before sources.
        log_probs = alpha * vocabulary.log_probs[pieces]
        log_totals = np.zeros(len(tails))
        for low, high in zip(levels[:-1], levels[1:], strict=True):
            edges = slice(first_edges[low], first_edges[high])
            log_probs[edges] += log_totals[targets[edges]]
            starts = first_edges[low:high] - edges.start
            log_totals[low:high] = np.logaddexp.reduceat(log_probs[edges], starts)
        log_probs -= log_totals[sources]

        edges = sources, targets, pieces.astype(ID_TYPE), lengths, log_probs
        cumulative = _cumsum_per_node(np.exp(log_probs), first_edges)
        return cls(
            text_starts,
            splits[:-1],
            roots[spans.indices],
            first_edges,
            *edges,
            cumulative
        )

    def draw(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node using the given uniform random values."""
        edges = self.first_edges[nodes]
        pending = np.flatnonzero(self.cumulative[edges] <= uniforms)
        while len(pending):
            edges[pending] = next_edges = edges[pending] + 1
            pending = pending[self.cumulative[next_edges] <= uniforms[pending]]
        return edges


def _index_suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Assign node ids to distinct span suffixes, shortest first, with 0 for the empty suffix.

    Returns the root node of each span, the first byte of each suffix, the node of its tail (the
    suffix without that byte), and the first node id for each suffix length.
    """
    roots = np.zeros(len(offsets) - 1, np.int64)
    spans = np.arange(len(roots))
    positions = offsets[1:] - 1
    links = [[0]]
    levels = [1]
    while len(spans):
        unique_links, inverse = np.unique(
            roots[spans] << 8 | data[positions], return_inverse=True
        )
        roots[spans] = levels[-1] + inverse
        links.append(unique_links)
        levels.append(levels[-1] + len(unique_links))
        has_more = positions > offsets[spans]
        spans = spans[has_more]
        positions = positions[has_more] - 1
    links = np.concatenate(links)
    return roots, links & 0xFF, links >> 8, np.array(levels)


def _build_edges(
    first_bytes: np.ndarray, tails: np.ndarray, vocabulary: PieceVocabulary
) -> np.ndarray:
    """Return each edge's source, target, piece and length, sorted by source, then longest first."""
    sources = np.arange(1, len(tails))
    nodes = sources
    states = np.zeros(len(sources), np.int64)
    matches = []
    is_unmatched = np.arange(len(tails)) > 0
    while len(sources):
        found, indices = find_sorted(
            vocabulary.trie_steps, states << 8 | first_bytes[nodes]
        )
        sources = sources[found]
        nodes = tails[nodes[found]]
        states = indices + 1
        pieces = vocabulary.trie_pieces[indices]
        hits = np.flatnonzero(pieces >= 0)
        matches.insert(
            0,
            np.broadcast_arrays(
                sources[hits], nodes[hits], pieces[hits], len(matches) + 1
            ),
        )
        is_unmatched[sources[hits]] = False
        active = np.flatnonzero(nodes)
        sources = sources[active]
        nodes = nodes[active]
        states = states[active]
    unmatched = np.flatnonzero(is_unmatched)
    fallback_edges = (
        unmatched,
        tails[unmatched],
        vocabulary.byte_pieces[first_bytes[unmatched]],
        1,
    )
    edges = np.concatenate([*matches, np.broadcast_arrays(*fallback_edges)], axis=1)
    return edges.take(np.argsort(edges[0], kind="stable"), axis=1)


def _cumsum_per_node(probs: np.ndarray, first_edges: np.ndarray) -> np.ndarray:
    """Accumulate probabilities per node, so rounding is independent of the rest of the batch."""
    counts = np.diff(first_edges)
    edges = first_edges[:-1][counts > 1] + 1
    is_last = concat_ranges(1 - counts, counts) == 0
    while len(edges):
        probs[edges] += probs[edges - 1]
        edges = edges[~is_last[edges]] + 1
    probs[is_last] = np.inf
    return probs

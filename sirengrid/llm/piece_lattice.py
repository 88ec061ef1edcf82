"""SentencePiece encoding as a best-path (Viterbi) search over a lattice in max-plus algebra.

For a unigram model, an edge's weight is its piece's score. A BPE encoding is the only segmentation
in which every adjacent pair of pieces re-encodes to the same pair in isolation. For BPE, an edge
therefore has weight 0 after a compatible piece and minus infinity otherwise, so the only finite
path is exactly the BPE result. The search is vectorized across strings, one position at a time.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from sirengrid.llm.batches import counts_to_offsets, concat_ranges, slice_by_size
from sirengrid.llm.words import from_code_points, to_code_points

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values in the model's protocol buffer.
_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2
_UNKNOWN_PENALTY = 10.0

# One past the maximum code point, so it cannot occur in any piece.
_END_SENTINEL = 0x110000
_CHAR_BITS = 21
_LATTICE_CHARS = 2**17
_PAIR_CACHE_SIZE = 4_000_037


class Pieces(NamedTuple):
    """Token ids for a batch of strings: string n has `ids[offsets[n]:offsets[n + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray


class Edge(NamedTuple):
    """A lattice edge: a piece id and the character span it covers."""

    start: int
    end: int
    piece: int


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protocol buffer message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while message[position] & 0x80:
            value, shift = value | (message[position] & 0x7F) << shift, shift + 7
            position += 1
        position += 1
        return value | message[position - 1] << shift

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : position + size]
            position += size


class PieceModel:
    """An array-backed tokenizer built from a serialized SentencePiece model."""

    def __init__(self, serialized: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=serialized)
        spec = b"".join(
            value
            for number, value in _parse_protobuf_fields(serialized)
            if number == _TRAINER_SPEC
        )
        model_type = dict(_parse_protobuf_fields(spec)).get(_MODEL_TYPE, _UNIGRAM)
        self.normalize = processor.normalize
        self.unknown = processor.unk_id()
        self.size = len(processor)
        self.is_bpe = model_type == _BPE

        all_ids = list(range(self.size))
        self._names = names = processor.id_to_piece(all_ids)
        is_byte = processor.is_byte(all_ids)
        is_control = processor.is_control(all_ids)
        is_special = np.any([is_byte, is_control, processor.is_unused(all_ids)], axis=0)
        is_special[self.unknown] = True
        self.id_of = {
            names[piece]: piece for piece in np.flatnonzero(~is_special).tolist()
        }
        spans_words = any(
            WORD_BOUNDARY_MARKER in name.lstrip(WORD_BOUNDARY_MARKER)
            for name in self.id_of
        )
        if model_type not in (_UNIGRAM, _BPE) or spans_words:
            raise ValueError(
                "the model must be unigram or BPE, with no piece that spans two words"
            )

        self.longest = max(map(len, self.id_of))
        self._lengths = np.where(is_special, 1, list(map(len, names)))
        self._scores = np.array(processor.get_score(all_ids))
        self._scores[self.unknown] = self._scores[~is_special].min() - _UNKNOWN_PENALTY
        self._score_of = {
            name: float(self._scores[piece]) for name, piece in self.id_of.items()
        }
        self._byte_ids = np.flatnonzero(is_byte).astype(np.int32)
        self._adds_mark = processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)
        self._build_trie()
        self._pair_keys = np.full(
            _PAIR_CACHE_SIZE, -1, np.min_scalar_type(-(self.size**2))
        )
        self._pair_weights = np.zeros(_PAIR_CACHE_SIZE, np.float32)

        surfaces = [name.replace(WORD_BOUNDARY_MARKER, " ").encode() for name in names]
        for piece in np.flatnonzero(is_special).tolist():
            surfaces[piece] = processor.decode([piece]).encode()
        for value, piece in enumerate(self._byte_ids):
            surfaces[piece] = bytes([value])
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def _build_trie(self) -> None:
        """Build the trie. A node id is the 1-based index of its (parent, char) key; root is 0."""
        node_by_key, piece_by_node = {}, {}
        for name, piece in self.id_of.items():
            node = 0
            for char in name:
                node = node_by_key.setdefault(
                    node << _CHAR_BITS | ord(char), len(node_by_key) + 1
                )
            piece_by_node[node] = piece
        self._trie = pd.Index(np.fromiter(node_by_key, np.int64))
        self._piece_at = np.full(len(node_by_key) + 1, self.unknown, np.int32)
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to a short text, highest score first and leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self._score_of.get(left + right, -np.inf)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == -np.inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts

    def _pair_weight(self, key: int) -> float:
        names = [
            self._names[piece]
            for piece in divmod(key, self.size)
            if piece != self.unknown
        ]
        return 0.0 if self._merged("".join(names)) == names else -np.inf

    def weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return each piece's weight given its predecessor; the unknown id means no predecessor."""
        if not self.is_bpe:
            return self._scores[pieces]
        keys = prev_pieces.astype(self._pair_keys.dtype) * self.size + pieces
        slots = (keys % _PAIR_CACHE_SIZE).astype(np.intp)
        weights = self._pair_weights[slots]
        misses = np.flatnonzero(self._pair_keys[slots] != keys)
        if len(misses):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            weights[misses] = np.array(
                list(map(self._pair_weight, unique_keys.tolist()))
            )[inverse]
            self._pair_keys[slots[misses]] = keys[misses]
            self._pair_weights[slots[misses]] = weights[misses]
        return weights

    def _edges(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of each piece match; out-of-vocabulary characters are unknown."""
        starts = np.flatnonzero(chars != _END_SENTINEL)
        nodes, matches = np.zeros_like(starts), []
        for depth in range(self.longest):
            nodes = (
                self._trie.get_indexer(nodes << _CHAR_BITS | chars[starts + depth]) + 1
            )
            pieces = self._piece_at[nodes]
            edges = np.flatnonzero(pieces != self.unknown) if depth else slice(None)
            matches.append((starts[edges], pieces[edges]))
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def forward(
        self, chars: np.ndarray, offsets: np.ndarray, prev_pieces: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass, returning each prefix's best score and last piece.

        The empty prefix of string n, which follows `prev_pieces[n]`, is at index `offsets[n] + n`.
        """
        chars = np.insert(chars, offsets[1:], _END_SENTINEL)
        sizes = np.diff(offsets) + 1
        origins = counts_to_offsets(sizes)[:-1]
        best_scores = np.full(len(chars), -np.inf)
        last_pieces = np.full(len(chars), self.unknown, np.int32)
        best_scores[origins], last_pieces[origins] = 0, prev_pieces

        starts, pieces = self._edges(chars)
        positions = concat_ranges(0 * origins, sizes).astype(
            np.min_scalar_type(sizes.max())
        )[starts]
        order = np.argsort(positions, kind="stable")
        starts, pieces = starts[order], pieces[order]
        ends = starts + self._lengths[pieces]
        for first, stop in pairwise(counts_to_offsets(np.bincount(positions)).tolist()):
            start = starts[first:stop]
            end = ends[first:stop]
            piece = pieces[first:stop]
            scores = best_scores[start] + self.weights(last_pieces[start], piece)
            improved = np.flatnonzero(scores > best_scores[end])
            end = end[improved]
            best_scores[end], last_pieces[end] = scores[improved], piece[improved]
        return best_scores, last_pieces

    def _best_paths(self, chars: np.ndarray, offsets: np.ndarray) -> Pieces:
        """Run the forward pass and backtrace each string's best path. Strings must be non-empty."""
        _, last_pieces = self.forward(chars, offsets, self.unknown)
        last_pieces = np.delete(last_pieces, offsets[:-1] + np.arange(len(offsets) - 1))
        is_piece_end = np.zeros(len(chars), bool)
        starts, ends = offsets[:-1], offsets[1:]
        while len(ends):
            is_piece_end[ends - 1] = True
            ends = ends - self._lengths[last_pieces[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        ids = last_pieces[is_piece_end]
        offsets = counts_to_offsets(is_piece_end)[offsets]

        unknown = np.flatnonzero(ids == self.unknown)
        if len(self._byte_ids) and len(unknown):
            code_points = chars[is_piece_end][unknown]
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, side="right"
            )
            ids = np.repeat(ids, sizes)
            offsets = counts_to_offsets(sizes)[offsets]
            utf8_bytes = np.frombuffer(from_code_points(code_points).encode(), np.uint8)
            ids[ids == self.unknown] = self._byte_ids[utf8_bytes]
        return Pieces(ids, offsets)

    def encode(self, normalized: Sequence[str]) -> Pieces:
        """Encode normalized strings. Pieces never span words, so unique words are encoded once."""
        chars = to_code_points("".join(normalized))
        bounds = counts_to_offsets(list(map(len, normalized)))
        if not len(chars):
            return Pieces(np.zeros(0, np.int32), bounds)
        is_marker = chars == ord(WORD_BOUNDARY_MARKER)
        is_boundary = np.concatenate(([True], is_marker[1:] & ~is_marker[:-1], [True]))
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(word_bounds * chars.itemsize),
            pa.py_buffer(chars),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_bounds) - 1, buffers
        ).dictionary_encode()

        _, starts, content = words.dictionary.buffers()
        starts = (
            np.frombuffer(starts, np.int64, len(words.dictionary) + 1) // chars.itemsize
        )
        content = np.frombuffer(content, np.uint32, starts[-1])
        paths = []
        for part in slice_by_size(np.diff(starts), _LATTICE_CHARS):
            part_starts = starts[part.start : part.stop + 1]
            paths.append(
                self._best_paths(
                    content[part_starts[0] : part_starts[-1]],
                    part_starts - part_starts[0],
                )
            )
        counts = np.concatenate([np.diff(path.offsets) for path in paths])
        ids = np.concatenate([path.ids for path in paths])
        ids_by_word = pa.LargeListArray.from_arrays(
            counts_to_offsets(counts), ids
        ).take(words.indices)
        offsets = np.asarray(ids_by_word.offsets)[np.searchsorted(word_bounds, bounds)]
        return Pieces(np.asarray(ids_by_word.values), offsets)

    def join_unknown_runs(self, pieces: Pieces) -> Pieces:
        """Collapse consecutive unknown pieces into one, as a model without byte fallback does."""
        if len(self._byte_ids):
            return pieces
        ids, offsets = pieces
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.unknown) | (ids[:-1] != self.unknown)
        keep_mask[offsets] = True
        return Pieces(ids[keep_mask[:-1]], counts_to_offsets(keep_mask)[offsets])

    def decode(self, pieces: Pieces) -> list[str]:
        """Decode token ids to strings, removing the leading space added by normalization."""
        _, starts, content = self._surfaces.take(pieces.ids).buffers()
        bounds = np.frombuffer(starts, np.int64, len(pieces.ids) + 1)[
            pieces.offsets
        ].tolist()
        content, dummy_prefix = memoryview(content), " " * self._adds_mark
        return [
            str(content[start:end], "utf-8", "replace").removeprefix(dummy_prefix)
            for start, end in pairwise(bounds)
        ]

    def edges_over(self, text: str, boundary: int) -> list[Edge]:
        """Return the possible states at a boundary: all edges covering the preceding character."""
        if boundary == 0:
            return [Edge(0, 0, self.unknown)]
        return [
            Edge(start, end, self.id_of.get(text[start:end], self.unknown))
            for start in range(max(boundary - self.longest, 0), boundary)
            for end in range(boundary, min(start + self.longest, len(text)) + 1)
            if end - start == 1 or text[start:end] in self.id_of
        ]


@lru_cache(maxsize=2)
def load_model(serialized: bytes) -> PieceModel:
    """Load the model, caching it in each Python worker."""
    return PieceModel(serialized)

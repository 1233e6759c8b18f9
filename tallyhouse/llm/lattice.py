"""Batched construction of lattices that represent every SentencePiece segmentation of a text.

Texts are split into words between adjacent bytes that no piece can span. A text's lattice is the concatenation of
its word lattices, so lattices are built only for distinct words.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import Words, pack_texts, lengths_to_offsets, unpack_texts

SPACE_MARK = "▁"
# Terminal node, reached after a word's last piece.
END = -1
# Knuth's 64-bit linear congruential generator, which gives each word its own random stream.
MULTIPLIER = np.uint64(6364136223846793005)
INCREMENT = np.uint64(1442695040888963407)


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    if model.is_byte(piece_id):
        return bytes.fromhex(model.id_to_piece(piece_id)[3:5])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()


class Vocabulary:
    """A byte-level trie of a model's pieces, with their log weights scaled by ``alpha``.

    Unigram model scores are log probabilities. BPE models only provide ranks, so their weights follow Zipf's law.
    """

    def __init__(self, model_path: str, alpha: float = 1.0):
        model = SentencePieceProcessor(model_file=model_path)
        piece_bytes = [
            _piece_to_bytes(model, piece_id) for piece_id in range(len(model))
        ]
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        self.byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not model.is_byte(int(self.byte_pieces[0])):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot spell every text"
            )
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.prefix = b" " if model.normalize("a").startswith(SPACE_MARK) else b""
        self.is_character = np.array(
            [len(model.id_to_piece(piece_id)) == 1 for piece_id in range(len(model))]
        )

        scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
        if (scores == scores.round()).all():
            zipf = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf / zipf.sum())
        self.log_weights = np.full(len(model), alpha * scores.min())
        self.log_weights[normal_ids] = alpha * scores

        transitions, node_to_piece = {}, {}
        self.is_joined = np.zeros((256, 256), bool)
        self.is_joined[:, 0x80:0xC0] = True
        for piece_id in normal_ids:
            node = 0
            for byte in piece_bytes[piece_id]:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            node_to_piece[node] = piece_id
            for pair in pairwise(piece_bytes[piece_id]):
                self.is_joined[pair] = True
        self.branches = pd.Index(list(transitions))
        self.piece_at = np.array(
            [node_to_piece.get(node, -1) for node in range(len(transitions) + 1)]
        )

    def words(self, texts: pa.Array) -> Words:
        """Prepend the model's prefix to non-empty binary texts, then split at boundaries that no piece can span."""
        prefixed = pc.if_else(
            pc.equal(texts, b""),
            texts,
            pc.binary_join_element_wise(self.prefix, texts, b""),
        )
        data, offsets = pack_texts(prefixed)
        return Words.cut(
            data, offsets, 1 + np.flatnonzero(~self.is_joined[data[:-1], data[1:]])
        )

    def matches(self, data: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Return the start, length and id of each piece matching within a word's ``remaining`` bytes, longest first."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        matches_by_length = []
        needs_fallback = np.ones(len(data), bool)
        while len(starts):
            nodes = 1 + self.branches.get_indexer(256 * nodes + data[starts + length])
            length += 1
            matched = np.flatnonzero(self.piece_at[nodes] >= 0)
            pieces = self.piece_at[nodes[matched]]
            matches_by_length.append(
                [starts[matched], np.full(len(matched), length), pieces]
            )
            needs_fallback[starts[matched[self.is_character[pieces]]]] = False
            active = np.flatnonzero((nodes > 0) & (remaining[starts] > length))
            starts, nodes = starts[active], nodes[active]
        starts = np.flatnonzero(needs_fallback)
        fallbacks = [starts, np.ones_like(starts), self.byte_pieces[data[starts]]]
        return np.concatenate([*reversed(matches_by_length), fallbacks], axis=1)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes, skipping null and out-of-vocabulary ids."""
        pieces = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (pieces >= 0) & (pieces < len(self.spellings))
        data, offsets = pack_texts(
            self.spellings.take(pa.array(pieces, mask=~in_vocab))
        )
        texts = unpack_texts(
            data,
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        texts = texts.cast(pa.binary())
        unprefixed = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), unprefixed, texts)


class Lattice:
    """Segmentation lattices for a batch of words, in which each edge represents one piece.

    The outgoing edges of node ``n`` start at index ``first_edge[n]``. A path's probability is proportional to the
    product of its piece weights. ``log_chance`` is the log probability of taking an edge from its source node,
    marginalized over all paths to the end. ``log_rest`` is the log probability of taking any other edge instead.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = pack_texts(words)
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        # Number nodes by distance from the word's end, so each distance has a contiguous range of nodes and edges.
        node_ids = np.full(len(data) + 1, END)
        node_ids[np.argsort(remaining, kind="stable")] = np.arange(len(data))
        matches = vocabulary.matches(data, remaining)
        starts, lengths, pieces = matches.take(
            np.argsort(node_ids[matches[0]], kind="stable"), axis=1
        )
        self.first_node = node_ids[offsets[:-1]]
        self.pieces = pieces.astype(np.int32)
        self.sources = node_ids[starts]
        self.targets = np.where(
            lengths < remaining[starts], node_ids[starts + lengths], END
        )
        self.first_edge = edge_offsets = lengths_to_offsets(np.bincount(self.sources))

        log_weights = vocabulary.log_weights[pieces]
        backward_scores = np.zeros(len(data) + 1)
        for low, high in pairwise(np.cumsum(np.bincount(remaining)).tolist()):
            edges = slice(edge_offsets[low], edge_offsets[high])
            edge_scores = log_weights[edges] + backward_scores[self.targets[edges]]
            backward_scores[low:high] = np.logaddexp.reduceat(
                edge_scores, edge_offsets[low:high] - edges.start
            )
        self.log_chance = np.minimum(
            log_weights + backward_scores[self.targets] - backward_scores[self.sources],
            0,
        )
        with np.errstate(divide="ignore"):
            self.log_rest = np.log(-np.expm1(self.log_chance))

        self.cumulative = np.exp(self.log_chance)
        self.cumulative[edge_offsets[1:] - 1] = np.inf
        edges = edge_offsets[:-1]
        while len(edges := edges[self.cumulative[edges] < np.inf] + 1):
            self.cumulative[edges] += self.cumulative[edges - 1]

    def walk(
        self, word_ids: np.ndarray, rng_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path for each word from its 64-bit RNG state. Return the flattened edges and per-word offsets."""
        path_indices = np.arange(len(word_ids))
        nodes = self.first_node[word_ids]
        steps = []
        lengths = np.zeros(len(word_ids), np.int64)
        while len(nodes):
            rng_states = rng_states * MULTIPLIER + INCREMENT
            draws = rng_states * 2.0**-64
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(draws > self.cumulative[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] > self.cumulative[edges[pending]]]
            steps.append((path_indices, edges))
            lengths[path_indices] = len(steps)
            nodes = self.targets[edges]
            active = np.flatnonzero(nodes != END)
            path_indices = path_indices[active]
            nodes = nodes[active]
            rng_states = rng_states[active]
        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int64)
        for step, (path_indices, edges) in enumerate(steps):
            paths[offsets[path_indices] + step] = edges
        return paths, offsets

    def siblings(self, edges: tuple[int, ...]) -> list[int]:
        """Return the other edges that share a source node with ``edges``."""
        return [
            edge for edge in self.leaving(self.sources[edges[0]]) if edge not in edges
        ]

    def leaving(self, node: int) -> list[int]:
        return (
            []
            if node == END
            else list(range(self.first_edge[node], self.first_edge[node + 1]))
        )

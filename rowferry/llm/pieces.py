"""Subword segmentation lattices, stored in a trie so that words share common prefixes."""

import base64
import os
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from rowferry.llm.arrays import ragged_indices, run_starts
from rowferry.llm.text import Texts

# Longer words are split into chunks of this many bytes, which bounds the trie's depth.
MAX_WORD_LENGTH = 512


class Vocabulary:
    """Byte strings in rank order. Missing single bytes are added, so any text can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        pieces = list(
            dict.fromkeys([*filter(None, pieces), *(bytes([b]) for b in range(256))])
        )
        self.size = len(pieces)
        transitions, final_states = {}, []
        for piece in pieces:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            final_states.append(state)
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[final_states] = np.arange(self.size)

    @classmethod
    def from_ranks(cls, path: str) -> Self:
        """Load a `.tiktoken` rank file. Relative paths are resolved against `$TOKENIZER_DIR`."""
        lines = (
            Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes().splitlines()
        )
        entries = (line.rpartition(b" ") for line in lines if line)
        ranked = sorted(
            (int(rank), base64.b64decode(piece)) for piece, _, rank in entries
        )
        return cls(piece for _, piece in ranked)

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte. The initial state is 0; a result of 0 means no match."""
        return self._steps.get_indexer(states << 8 | next_bytes) + 1


class TrieLevel(NamedTuple):
    """The piece edges ending at the `nodes` of one trie depth, grouped by node at offsets `groups`.

    Each edge runs from the ancestor node `origin` to the node at index `target` within the level.
    """

    nodes: slice
    groups: np.ndarray
    target: np.ndarray
    origin: np.ndarray
    piece: np.ndarray


class PrefixTrie:
    """A trie of words with vocabulary pieces as lattice edges between its nodes.

    Node 0 is the root and word i ends at `terminals[i]`. Dynamic programming over `levels`
    processes each prefix once, regardless of how many words share it.
    """

    def __init__(self, words: Texts, vocabulary: Vocabulary):
        lengths = np.diff(words.bounds)
        active_words = np.arange(len(words))
        self.terminals = np.zeros(len(words), np.int64)
        self.levels: list[TrieLevel] = []
        nodes = slice(0, 1)
        # Track the origin and state of the partial matches at each node of the previous level.
        match_offsets, origin, state = (np.zeros(size, np.int64) for size in (2, 1, 1))
        for depth in range(lengths.max(initial=0)):
            active_words = active_words[lengths[active_words] > depth]
            next_bytes = words.data[words.bounds[active_words] + depth]
            child, transitions = pd.factorize(
                self.terminals[active_words] << 8 | next_bytes
            )
            self.terminals[active_words] = nodes.stop + child
            parent = (transitions >> 8) - nodes.start

            target, match_idx = ragged_indices(np.diff(match_offsets)[parent] + 1)
            parent_match = match_offsets[parent][target] + match_idx - 1
            origin = np.where(
                match_idx, origin[parent_match], nodes.start + parent[target]
            )
            state = vocabulary.advance(
                np.where(match_idx, state[parent_match], 0), transitions[target] & 0xFF
            )
            valid_idx = np.flatnonzero(state)
            target = target[valid_idx]
            origin = origin[valid_idx]
            state = state[valid_idx]
            match_offsets = np.append(run_starts(target), len(target))

            nodes = slice(nodes.stop, nodes.stop + len(transitions))
            piece = vocabulary.piece_at[state]
            complete_idx = np.flatnonzero(piece >= 0)
            end_nodes = target[complete_idx]
            self.levels.append(
                TrieLevel(
                    nodes,
                    run_starts(end_nodes),
                    end_nodes,
                    origin[complete_idx],
                    piece[complete_idx],
                )
            )
        self.size = nodes.stop

    def least_costs(self, costs: np.ndarray) -> np.ndarray:
        """Return the minimum segmentation cost of each node's prefix (Viterbi)."""
        min_costs = np.zeros(self.size, costs.dtype)
        for level in self.levels:
            path_costs = min_costs[level.origin] + costs[level.piece]
            min_costs[level.nodes] = np.minimum.reduceat(path_costs, level.groups)
        return min_costs

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log probability of each node's prefix, marginalised over all segmentations."""
        log_alpha = np.zeros(self.size)
        for level in self.levels:
            path_scores = log_alpha[level.origin] + log_probs[level.piece]
            max_scores = np.maximum.reduceat(path_scores, level.groups)
            scaled_probs = np.exp(path_scores - max_scores[level.target])
            log_alpha[level.nodes] = max_scores + np.log(
                np.bincount(level.target, scaled_probs)
            )
        return log_alpha

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece across the words (forward-backward)."""
        log_alpha = self.forward(log_probs)
        expected_counts = np.zeros(len(log_probs))
        node_counts = np.bincount(self.terminals, word_counts, self.size)
        for level in reversed(self.levels):
            target = level.nodes.start + level.target
            edge_probs = np.exp(
                log_alpha[level.origin] + log_probs[level.piece] - log_alpha[target]
            )
            edge_counts = node_counts[target] * edge_probs
            np.add.at(node_counts, level.origin, edge_counts)
            np.add.at(expected_counts, level.piece, edge_counts)
        return expected_counts

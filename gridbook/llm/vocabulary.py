"""Shared tokenizer utilities: vocabulary loading and vectorized token lookup.

A token sequence is the byte-pair encoding (BPE) of its text if and only if every adjacent pair is the encoding of
its own text (Berglund and van der Merwe, 2023). The encoding of a prefix is therefore that of a shorter prefix plus
one token, and can be computed left to right by checking pairs.
"""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark.sql import SparkSession

from gridbook.errors import GridbookError
from gridbook.paths import SharedPath

NO_MERGE_RANK = math.inf
NO_TOKEN = -1
# Bit width of each half of a packed pair key. Each half is a token ID, trie node or code point.
PART_BITS = 24
CACHE_BITS = 20
# Fibonacci hashing multiplier (2^64 / golden ratio), which distributes keys evenly across cache slots.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

MergeRanks = Mapping[tuple[str, str], float]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of file ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise GridbookError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a file from a driver-local path or any URL that Spark can open. Executors do not need access to it."""
    return SharedPath(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    ).read_bytes()


def sort_words_by_length(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start offsets, longest word first, and the number of words with at least 1, 2, ... symbols."""
    lengths = np.diff(offsets)
    num_longer = len(lengths) - np.cumsum(np.bincount(lengths))
    return offsets[np.argsort(-lengths, kind="stable")], num_longer[:-1]


def iter_merge_steps(
    symbols: list[str], ranks: MergeRanks
) -> Iterator[tuple[float, str, str]]:
    """Repeatedly merge the leftmost lowest-rank pair, yielding (next rank, first token, last token) for each state."""
    pair_ranks = [ranks.get(pair, NO_MERGE_RANK) for pair in pairwise(symbols)]
    while (min_rank := min(pair_ranks, default=NO_MERGE_RANK)) != NO_MERGE_RANK:
        yield min_rank, symbols[0], symbols[-1]
        idx = pair_ranks.index(min_rank)
        symbols[idx] += symbols.pop(idx + 1)
        start = max(idx - 1, 0)
        pair_ranks[start : idx + 2] = [
            ranks.get(pair, NO_MERGE_RANK)
            for pair in pairwise(symbols[start : idx + 2])
        ]
    yield NO_MERGE_RANK, symbols[0], symbols[-1]


class PairCache:
    """Fixed-size, direct-mapped cache for an element-wise function of two integer arrays."""

    def __init__(
        self, compute: Callable[[np.ndarray, np.ndarray], np.ndarray], dtype: type
    ):
        self._compute, self._dtype = compute, dtype

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(1 << CACHE_BITS, np.iinfo(np.int64).min), np.zeros(
            1 << CACHE_BITS, self._dtype
        )

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        cached_keys, cached_values = self._table
        keys = _pack_pair_keys(left, right)
        slots = (keys.view(np.uint64) * HASH_MULTIPLIER >> 64 - CACHE_BITS).view(
            np.int64
        )
        results = cached_values.take(slots)
        misses = np.flatnonzero(cached_keys.take(slots) != keys)
        if len(misses):
            results[misses] = self._compute(left[misses], right[misses])
            cached_keys[slots[misses]], cached_values[slots[misses]] = (
                keys[misses],
                results[misses],
            )
        return results


class PairTable:
    """Immutable mapping from integer pairs to numbers, with vectorized lookup."""

    def __init__(self, entries: Mapping[tuple[int, int], float], default: float):
        keys = _pack_pair_keys(*np.array(list(entries), np.int64).reshape(-1, 2).T)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._values = np.array([*entries.values(), default])[np.append(order, -1)]

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(left, right)
        idx = self._keys.searchsorted(keys)
        return self._values[np.where(self._keys[idx] == keys, idx, -1)]


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << PART_BITS) + right


class Trie:
    """Prefix tree over all token strings in ``vocabularies``. Node 0 is the root (the empty prefix).

    ``step(nodes, code_points)`` returns the child nodes, or 0 where there is no edge. ``tokens[k][node]`` is the
    node's token ID in the k-th vocabulary.
    """

    def __init__(self, *vocabularies: Mapping[str, int]):
        prefixes = {
            text[:size]
            for vocab in vocabularies
            for text in vocab
            for size in range(len(text) + 1)
        }
        nodes = {text: node_id for node_id, text in enumerate(sorted(prefixes))}
        edges = {
            (nodes[text[:-1]], ord(text[-1])): node_id
            for text, node_id in nodes.items()
            if text
        }
        self.step = PairCache(PairTable(edges, 0), np.int32)
        self.tokens = [
            np.array([vocab.get(text, NO_TOKEN) for text in nodes], np.int32)
            for vocab in vocabularies
        ]


class MergeRules:
    """Determines which tokens BPE can produce (``formed``) and which pairs it leaves unmerged (``apart``).

    ``token_symbols`` holds each token's initial symbol sequence. ``NO_TOKEN`` never merges with any token.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        token_symbols: Iterable[list[str]],
        ranks: MergeRanks,
    ):
        states = [(NO_MERGE_RANK, NO_TOKEN, NO_TOKEN)]
        self._first_state = np.zeros(max(ids.values()) + 2, np.int64)
        self.formed: dict[str, int] = {}
        for symbols in token_symbols:
            text, steps = "".join(symbols), list(iter_merge_steps(symbols, ranks))
            if steps[-1][1] == text:
                self.formed[text], self._first_state[ids[text]] = ids[text], len(states)
                states += [(rank, ids[first], ids[last]) for rank, first, last in steps]
        self._next_rank, self._first, self._last = map(np.array, zip(*states))
        self._rank = PairTable(
            {(ids[left], ids[right]): rank for (left, right), rank in ranks.items()},
            NO_MERGE_RANK,
        )
        self.apart = PairCache(self._replay, bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both tokens' merges and return True where no merge across their boundary takes priority."""
        is_unmerged = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_state[left]
        right = self._first_state[right]
        while len(pending):
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            boundary_rank = self._rank(self._last[left], self._first[right])
            min_rank = np.minimum(np.minimum(left_rank, right_rank), boundary_rank)
            is_unmerged[pending[min_rank == NO_MERGE_RANK]] = True
            advance_left = left_rank == min_rank
            active = (min_rank != NO_MERGE_RANK) & (
                advance_left | (boundary_rank != min_rank)
            )
            pending = pending[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return is_unmerged

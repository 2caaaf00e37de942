"""Linear-time byte-pair encoding of text chunks, using dynamic programming over their prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is *compatible*: encoding
the pair's bytes in isolation yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Among the tokens that are suffixes of a prefix, exactly one is therefore compatible with
the last token of the preceding text. That token is stored, and its length serves as the backpointer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from tollscope.llm.arrays import lengths_to_offsets, mix64

NO_TOKEN = -1
PAIR_CACHE_SIZE = 1 << 18
# Chunks are vectorized, advancing one byte per step. Once at most this many remain, a scalar loop is faster.
FEW_CHUNKS = 200


class SuffixAutomaton:
    """Finds the tokens that end at each input byte: ``longest`` first, then the rest via ``shorter`` links.

    Each state is the longest suffix of the input that is a prefix of a token (Aho and Corasick, 1975).
    """

    def __init__(self, ids: Mapping[bytes, int]):
        prefixes = sorted(
            {token[:end] for token in ids for end in range(len(token) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._moves = {
            states[prefix[:-1]] << 8 | prefix[-1]: states[prefix]
            for prefix in prefixes[1:]
        }
        self._fallbacks = [0]
        self.longest = np.full(len(prefixes), NO_TOKEN)
        self.shorter = np.full(max(ids.values()) + 1, NO_TOKEN)
        for state, prefix in enumerate(prefixes[1:], 1):
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            self._fallbacks.append(states[suffix])
            self.longest[state] = ids.get(
                prefix, suffix_token := self.longest[states[suffix]]
            )
            if prefix in ids:
                self.shorter[ids[prefix]] = suffix_token

    def step(self, state: int, byte: int) -> int:
        while (transition := state << 8 | byte) not in self._moves:
            state = self._fallbacks[state]
        return self._moves[transition]


class PrefixEncoder:
    """Produces the same token ids as applying ``merges`` lowest rank first, with ties broken left to right."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        reachable = {
            token: token_id for token, token_id in ids.items() if len(token) == 1
        }
        if len(reachable) < 256:
            raise ValueError("Every single byte must be a token")
        self._lengths = np.zeros(max(ids.values()) + 1, np.int64)
        self._lengths[list(ids.values())] = list(map(len, ids))
        self._halves = [(ids[left], ids[right]) for left, right in merges]
        self._merge_ranks = {pair: rank for rank, pair in enumerate(self._halves)}
        self._token_ranks = dict.fromkeys(reachable.values(), -1)
        for rank, (left, right) in enumerate(merges):
            merged_id, pair = ids[left + right], self._halves[rank]
            if merged_id in self._token_ranks or not all(
                token_id in self._token_ranks for token_id in pair
            ):
                raise ValueError("Each merge must make a new token of two earlier ones")
            self._token_ranks[merged_id] = rank
            if (
                left in reachable
                and right in reachable
                and self.stay_apart(*pair, until=rank)
            ):
                reachable[left + right] = merged_id
        self._automaton = SuffixAutomaton(reachable)
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self.stay_apart)

    def stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return whether no merge with a rank below ``until`` crosses the boundary between two tokens.

        The merges that produced the tokens are undone in reverse order. Each step exposes a smaller pair
        at the boundary, whose own merge must not take priority over the one just undone.
        """
        while self._merge_ranks.get((left, right), math.inf) >= until:
            left_rank = self._token_ranks[left]
            right_rank = self._token_ranks[right]
            if left_rank > right_rank:
                until = left_rank
                left = self._halves[left_rank][1]
            elif right_rank >= 0:
                until = right_rank + 1
                right = self._halves[right_rank][0]
            else:
                return True
        return False

    def encode(self, content: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each chunk of ``content``, delimited by ``offsets``. Chunks must be non-empty."""
        last_ids = self.last_tokens(content, offsets)
        is_token_end = np.zeros(len(content), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._lengths[last_ids[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        token_offsets = lengths_to_offsets(is_token_end)[offsets]
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), last_ids[is_token_end].astype(np.int32)
        )

    def last_tokens(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the last token in the encoding of the chunk prefix that ends at that byte."""
        last_ids = np.full(len(content), NO_TOKEN)
        positions = offsets[:-1]
        ends = offsets[1:]
        states = np.zeros(len(positions), np.int64)
        prefix_length = 0
        while len(positions) > FEW_CHUNKS:
            prefix_length += 1
            states = _map_distinct_pairs(
                self._automaton.step, states, content[positions]
            )
            self._store_compatible(
                last_ids, positions, self._automaton.longest[states], prefix_length
            )
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            states = states[active]
        for start, end in zip(positions - prefix_length, ends):
            last_ids[start:end] = self._last_tokens_of_one(content[start:end].tobytes())
        return last_ids

    def _store_compatible(
        self,
        last_ids: np.ndarray,
        positions: np.ndarray,
        tokens: np.ndarray,
        prefix_length: int,
    ) -> None:
        while len(positions):
            last_ids[positions] = tokens
            with_predecessor = np.flatnonzero(self._lengths[tokens] < prefix_length)
            positions = positions[with_predecessor]
            tokens = tokens[with_predecessor]
            incompatible = (
                _map_distinct_pairs(
                    self._compatible,
                    last_ids[positions - self._lengths[tokens]],
                    tokens,
                )
                == 0
            )
            positions = positions[incompatible]
            tokens = self._automaton.shorter[tokens[incompatible]]

    def _last_tokens_of_one(self, chunk: bytes) -> list[int]:
        automaton = self._automaton
        lengths = self._lengths.data
        last_ids = []
        state = 0
        longest = automaton.longest.data
        shorter = automaton.shorter.data
        for byte in chunk:
            state = automaton.step(state, byte)
            token = longest[state]
            while lengths[token] <= len(last_ids) and not self._compatible(
                last_ids[-lengths[token]], token
            ):
                token = shorter[token]
            last_ids.append(token)
        return last_ids


def _map_distinct_pairs(
    func: Callable[[int, int], int], firsts: np.ndarray, seconds: np.ndarray
) -> np.ndarray:
    """Apply ``func`` to each pair of integers, calling it only once per distinct pair."""
    codes, uniques = pd.factorize(mix64((firsts << 32 | seconds).view(np.uint64)))
    unique_indices = np.empty(len(uniques), np.intp)
    unique_indices[codes] = np.arange(len(codes))
    results = map(
        func, firsts[unique_indices].tolist(), seconds[unique_indices].tolist()
    )
    return np.fromiter(results, np.int64, len(uniques))[codes]

"""Byte-pair merges as a finite-state transducer from bytes to tokens.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is unchanged when
re-encoded in isolation (Berglund, Martens and van der Merwe, 2024). A nondeterministic transducer
can therefore guess token boundaries and check only adjacent pairs. It is determinized by subset
construction with delayed output: a state is the set of active hypotheses, and a token is emitted
once all of them start with it. States are built lazily, when the input first reaches them.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping
from functools import lru_cache

Tokens = tuple[int, ...]
# Complete tokens that have not been emitted yet, and the byte prefix of the next token.
Hypothesis = tuple[Tokens, bytes]
State = tuple[Hypothesis, ...]


class MergeRules:
    """BPE merge rules derived from a rank table. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 bytes")
        self.parts: dict[int, tuple[int, int]] = {}
        for token_bytes, token in ranks.items():
            if len(pieces := _find_merge_pair(token_bytes, ranks)) == 2:
                if any(len(piece) > 1 and ranks[piece] > token for piece in pieces):
                    raise ValueError(f"token {token} ranks before one of its parts")
                self.parts[token] = (ranks[pieces[0]], ranks[pieces[1]])
        self.merged = {pair: token for token, pair in self.parts.items()}
        reachable = {
            token_bytes: token
            for token_bytes, token in ranks.items()
            if len(token_bytes) == 1 or token in self.parts
        }
        # Map every token prefix to its token id, or to None if it is not a reachable token itself.
        self.prefixes = {
            token_bytes[:end]: None
            for token_bytes in reachable
            for end in range(len(token_bytes))
        } | reachable
        self._spellings = sorted(reachable)

    def may_follow(self, token: int, prefix: bytes) -> bool:
        """Check whether any token starting with ``prefix`` can follow ``token``."""
        i = bisect_left(self._spellings, prefix)
        while i < len(self._spellings) and self._spellings[i].startswith(prefix):
            if self.stay_apart(token, self.prefixes[self._spellings[i]]):
                return True
            i += 1
        return False

    def stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, by undoing both tokens' merges in reverse."""
        rank_limit = math.inf
        while self.merged.get((left, right), math.inf) >= rank_limit:
            # Merges of equal rank are applied left to right.
            if left in self.parts and (left > right or right not in self.parts):
                rank_limit, left = left, self.parts[left][1]
            elif right in self.parts:
                rank_limit = right + 1
                right = self.parts[right][0]
            else:
                return True
        return False


class Transducer:
    """Encodes bytes from left to right without backtracking.

    The lookahead is bounded by the vocabulary, not by the input. To bound memory as well, the
    state cache is cleared when it reaches ``max_arcs`` arcs and rebuilt on demand.
    """

    def __init__(self, merges: MergeRules, max_arcs: int = 300_000):
        self._merges = merges
        self._max_arcs = max_arcs
        self._may_follow = lru_cache(max_arcs)(merges.may_follow)
        self._forget()

    @property
    def state_count(self) -> int:
        return len(self._states)

    def encode(self, data: bytes) -> list[int]:
        state_id, output = 0, []
        for byte in data:
            state_id, emitted = self._arcs.get(state_id << 8 | byte) or self._add_arc(
                state_id, byte
            )
            output += emitted
        output += self._states[state_id][-1][0]
        return output

    def _forget(self) -> None:
        self._states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._arcs: dict[int, tuple[int, Tokens]] = {}
        self._number((((), b""),))

    def _add_arc(self, state_id: int, byte: int) -> tuple[int, Tokens]:
        emitted, hypotheses = _split_common_prefix(
            self._advance(self._states[state_id], bytes([byte]))
        )
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            return self._number(hypotheses), emitted
        arc = self._arcs[state_id << 8 | byte] = (self._number(hypotheses), emitted)
        return arc

    def _advance(self, hypotheses: State, byte: bytes) -> list[Hypothesis]:
        """Advance the hypotheses by one byte. Exactly one ends at a token boundary, and it is returned last."""
        prefixes = self._merges.prefixes
        active = [
            (tokens, extended)
            for tokens, prefix in hypotheses
            if (extended := prefix + byte) in prefixes
            and (not tokens or self._may_follow(tokens[-1], extended))
        ]
        for tokens, prefix in active:
            token = prefixes[prefix]
            if token is not None and (
                not tokens or self._merges.stay_apart(tokens[-1], token)
            ):
                return [*active, ((*tokens, token), b"")]
        raise AssertionError("every byte string has an encoding")

    def _number(self, hypotheses: State) -> int:
        if (state_id := self._numbers.get(hypotheses)) is None:
            state_id = self._numbers[hypotheses] = len(self._states)
            self._states.append(hypotheses)
        return state_id


def _split_common_prefix(hypotheses: list[Hypothesis]) -> tuple[Tokens, State]:
    """Split off the longest token prefix common to all hypotheses."""
    lowest = min(hypotheses)[0]
    highest = max(hypotheses)[0]
    common_length = 0
    while (
        common_length < len(lowest) and lowest[common_length] == highest[common_length]
    ):
        common_length += 1
    if not common_length:
        return (), tuple(hypotheses)
    return lowest[:common_length], tuple(
        [(tokens[common_length:], prefix) for tokens, prefix in hypotheses]
    )


def _find_merge_pair(token_bytes: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge a token's bytes by rank until two pieces are left or no rule applies."""
    pieces = [bytes([byte]) for byte in token_bytes]
    while len(pieces) > 2:
        rank, i = min(
            (ranks.get(pieces[i] + pieces[i + 1], math.inf), i)
            for i in range(len(pieces) - 1)
        )
        if rank == math.inf:
            break
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
    return pieces

"""Linear-time byte-pair encoding (BPE) using longest-match search with backtracking.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its own text.
The encoder therefore picks the longest token compatible with the previous one and backtracks to shorter tokens. Each
prefix of a word has only one valid encoding, so no position is reached twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import ahocorasick

from sensorframe.errors import SettingsError

NO_TOKEN = -1
PAIR_CACHE_SIZE = 1 << 18


class BacktrackingEncoder:
    """BPE encoder for words represented as strings with one character per base symbol.

    ``base_vocab`` maps those characters to token ids, and ``merges`` lists ``(left, right, merged)`` ids by priority.
    """

    def __init__(
        self, base_vocab: Mapping[str, int], merges: Sequence[tuple[int, int, int]]
    ):
        self._n_ids = 1 + max(
            [*base_vocab.values(), *(merged for _, _, merged in merges)]
        )
        self._rank = [-1] * self._n_ids
        self._halves: dict[int, tuple[int, int]] = {}
        self._merge_rank: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}
        self._n_merges = len(merges)
        if len({merged for _, _, merged in merges}) < len(merges):
            raise SettingsError("every token must come from a single merge")

        token_to_text = {token: symbol for symbol, token in base_vocab.items()}
        for rank, (left, right, merged) in enumerate(merges):
            # A merge is unreachable if an earlier merge always crosses the boundary between its two tokens.
            if (
                left in token_to_text
                and right in token_to_text
                and self._border_holds(left, right, rank)
            ):
                token_to_text[merged] = token_to_text[left] + token_to_text[right]
                self._rank[merged], self._halves[merged] = rank, (left, right)
                self._merge_rank[left * self._n_ids + right] = rank

        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, text in token_to_text.items():
            self._matcher.add_word(text, token)
        self._matcher.make_automaton()
        self._length = [0] * self._n_ids
        self._shorter = [NO_TOKEN] * self._n_ids
        for token, text in token_to_text.items():
            prefixes = (
                self._matcher.get(text[:end], NO_TOKEN)
                for end in range(len(text) - 1, 0, -1)
            )
            self._length[token] = len(text)
            self._shorter[token] = next(
                (prefix for prefix in prefixes if prefix != NO_TOKEN), NO_TOKEN
            )

    def encode(self, word: str) -> list[int]:
        """Return the token ids that applying the merges in priority order would produce."""
        token_lengths = self._length
        longest_prefix = self._shorter
        longest_match = [NO_TOKEN] * (len(word) + 1)
        for end_index, token in self._matcher.iter(word):
            longest_match[end_index + 1 - token_lengths[token]] = token
        tokens: list[int] = []
        position, token = 0, longest_match[0]
        while position < len(word):
            if token == NO_TOKEN:
                rejected_token = tokens.pop()
                position = position - token_lengths[rejected_token]
                token = longest_prefix[rejected_token]
            elif not tokens or self._may_follow(tokens[-1], token):
                tokens.append(token)
                position += token_lengths[token]
                token = longest_match[position]
            else:
                token = longest_prefix[token]
        return tokens

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether ``right`` can follow ``left``. Cached lazily, as a full table has billions of entries."""
        key = left * self._n_ids + right
        is_compatible = self._compatible.get(key)
        if is_compatible is None:
            if len(self._compatible) >= PAIR_CACHE_SIZE:
                self._compatible.clear()
            is_compatible = self._compatible[key] = self._border_holds(
                left, right, self._n_merges
            )
        return is_compatible

    def _border_holds(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge before ``rank_limit`` crosses the token boundary, by undoing both tokens' merges."""
        while (
            self._merge_rank.get(left * self._n_ids + right, rank_limit) >= rank_limit
        ):
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._halves[left][1]
            elif self._rank[right] >= 0:
                # Each merge is applied left to right, so at equal rank the cross-boundary merge takes precedence.
                rank_limit = self._rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

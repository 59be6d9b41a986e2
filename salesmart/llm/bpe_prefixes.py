"""Byte-pair encoding of a single word by dynamic programming over its prefixes.

Dropping the last token of an encoding gives the encoding of the remaining prefix, and a token
sequence is a valid encoding if and only if every adjacent pair is (van Antwerpen and Neubeck,
2024). So exactly one of the tokens that end a prefix is compatible with the last token of the
preceding text. Storing that token for every prefix takes time linear in the word length.
"""

from collections.abc import Callable, Hashable, Iterable, Sequence

_NO_TOKEN = -1
_MAX_CACHED_PAIRS = 170_000


class _BoundedCache(dict):
    """A memoization cache that is cleared when it would exceed ``max_entries``."""

    def __init__(self, function: Callable, max_entries: int) -> None:
        self._function = function
        self._max_entries = max_entries

    def __missing__(self, key: Hashable):
        if len(self) >= self._max_entries:
            self.clear()
        self[key] = result = self._function(key)
        return result


class PrefixEncoder:
    """A BPE encoder for sequences of symbols in ``range(n_symbols)``.

    Token ids follow merge order: first the base symbols, then one token for each of the
    ``merges``, which are pairs of earlier tokens.
    """

    def __init__(self, n_symbols: int, merges: Sequence[tuple[int, int]]) -> None:
        self._n_symbols = n_symbols
        self._halves = [None] * n_symbols + list(merges)
        self._merged = {pair: token for token, pair in enumerate(merges, n_symbols)}
        self._compatible = _BoundedCache(self._is_compatible, _MAX_CACHED_PAIRS)

        # Skip tokens that do not encode to themselves, since they cannot appear in any encoding.
        token_symbols = {symbol: (symbol,) for symbol in range(n_symbols)}
        for (left, right), token in self._merged.items():
            if (
                left in token_symbols
                and right in token_symbols
                and self._stay_apart(left, right, token)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        self._lengths = [
            len(token_symbols.get(token, ())) for token in range(len(self._halves))
        ]
        self._build_automaton(token_symbols)

    def encode(self, symbols: Iterable[int]) -> list[int]:
        """Return the same tokens as applying the merges in order, each from left to right."""
        edges = self._edges
        failure_links = self._fallback
        n_symbols = self._n_symbols
        longest_match = self._longest
        shorter_match = self._shorter
        lengths = self._lengths
        compatible = self._compatible

        state, last_tokens = 0, [_NO_TOKEN]
        for symbol in symbols:
            while (next_state := edges.get(state * n_symbols + symbol)) is None:
                state = failure_links[state]
            state = next_state
            token = longest_match[state]
            while not compatible[last_tokens[-lengths[token]], token]:
                token = shorter_match[token]
            last_tokens.append(token)

        tokens, end = [], len(last_tokens) - 1
        while end:
            tokens.append(token := last_tokens[end])
            end -= lengths[token]
        return tokens[::-1]

    def _is_compatible(self, pair: tuple[int, int]) -> bool:
        return pair[0] == _NO_TOKEN or self._stay_apart(*pair, len(self._halves))

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return whether no merge before ``rank_limit`` crosses the boundary between two tokens.

        Undoing their merges in reverse order visits every pair that was adjacent at the boundary.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < self._n_symbols:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _build_automaton(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build an Aho-Corasick automaton that lists tokens ending at a position, longest first."""
        symbols_to_token = {symbols: token for token, symbols in token_symbols.items()}
        prefixes = {
            symbols[:end]
            for symbols in symbols_to_token
            for end in range(len(symbols) + 1)
        }
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }

        self._edges: dict[int, int] = {}
        self._fallback, self._longest = [0], [_NO_TOKEN]
        self._shorter = [_NO_TOKEN] * len(self._halves)
        for prefix, state in list(states.items())[1:]:
            self._edges[states[prefix[:-1]] * self._n_symbols + prefix[-1]] = state
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            suffix_token = self._longest[states[suffix]]
            self._fallback.append(states[suffix])
            self._longest.append(symbols_to_token.get(prefix, suffix_token))
            if prefix in symbols_to_token:
                self._shorter[symbols_to_token[prefix]] = suffix_token

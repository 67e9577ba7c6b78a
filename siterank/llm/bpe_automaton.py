"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
Construction starts from a single state that accepts every symbol. Each merge ``u v`` adds an arc
``uv`` alongside every path ``u, v``, and redirects the ``u`` arcs to a copy of their target state
without the ``v`` arc. Every word then has exactly one accepting path, whose labels are its
encoding, so no merges have to be applied at encoding time.

Two properties keep the transition table small. An arc's target depends only on its label, so a
state can be stored as a bitset of labels. Labels can also be ordered so that each merge clears one
contiguous bit range, which lets a copied state share all other bitset pages with the original.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from siterank.llm.arrays import KeyIndex

# A symbol is a byte value, plus this offset if it is the last byte of a word.
WORD_END = 256

_SYMBOL_BITS = 9
_PAGE_BITS = 512
_NO_TOKEN = -1

Merge = tuple[int, int, int]


class TokenAutomaton:
    """DFA transition tables compiled from a list of BPE merges.

    Args:
        base_tokens: The symbol sequence of each token that is not produced by a merge.
        merges: The ``(left, right, merged)`` tokens of each merge, highest priority first.
    """

    def __init__(
        self, base_tokens: Mapping[int, tuple[int, ...]], merges: Sequence[Merge]
    ):
        vocab = dict(base_tokens)
        for left, right, merged in merges:
            if left not in vocab or right not in vocab or merged in vocab:
                raise ValueError(
                    "Each merge must make a new token out of two earlier ones"
                )
            vocab[merged] = vocab[left] + vocab[right]
        builder = _AutomatonBuilder(base_tokens, merges)
        for merge in merges:
            builder.add(*merge)

        # Token-indexed tables end with a sentinel for _NO_TOKEN, whose bit is unset in every state.
        tokens = range(max(vocab) + 2)
        self._bit = np.array([builder.bit.get(token, len(vocab)) for token in tokens])
        self._length = np.array([len(vocab.get(token, ())) for token in tokens])
        self._target, self._rows, self._pages = builder.tables(tokens)
        self._labels = _LabelTrie(
            {token: vocab[token] for token in builder.target}, tokens
        )

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc for its token. State 0 is the start state."""
        page, bit = np.divmod(self._bit.take(tokens), _PAGE_BITS)
        return self._pages[self._rows[states, page], bit >> 3] >> (bit & 7) & 1 == 1

    def accepts(self, tokens: np.ndarray) -> bool:
        """Return whether the tokens are the canonical BPE encoding of the words they decode to."""
        states = np.append(0, self._target[tokens])[:-1]
        return bool(self.has_arc(states, tokens).all())

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-empty words. Both input and output are a flat array with offsets.

        The search is vectorized across words. It tries matching labels from longest to shortest
        and backtracks at a dead end. Only one accepting path reaches any position in a word, so no
        position is entered twice and the running time is linear in the word length.
        """
        symbols = data.astype(np.uint64)
        symbols[offsets[1:] - 1] += WORD_END
        candidates = self._labels.longest(symbols)
        states = np.zeros(len(data), np.int32)
        backpointers = np.full(len(data), -1)
        positions = offsets[:-1]
        backpointers[positions] = positions
        while len(positions):
            tokens = candidates[positions]
            accepted = self.has_arc(states[positions], tokens)
            retry_at = np.where(
                tokens == _NO_TOKEN, backpointers[positions], positions
            )[~accepted]
            candidates[retry_at] = self._labels.shorter[candidates[retry_at]]

            ends = positions + self._length[tokens]
            active = np.flatnonzero(accepted & (symbols[ends - 1] < WORD_END))
            next_at = ends[active]
            states[next_at], backpointers[next_at] = (
                self._target[tokens[active]],
                positions[active],
            )
            positions = np.concatenate([next_at, retry_at])
        path = np.flatnonzero((backpointers >= 0) & (candidates != _NO_TOKEN))
        return candidates[path], np.searchsorted(path, offsets)


class _AutomatonBuilder:
    """Builds the DFA one merge at a time. A state is a tuple of pages, each an integer bitset.

    A token's bit comes after the bits of all tokens that will extend it through merges on its
    right, in merge order. Those bits are set up front, so a new arc ``uv`` already exists wherever
    ``u`` does, and removing ``v`` clears its bit along with those of its pending extensions.
    """

    def __init__(
        self, base_tokens: Mapping[int, tuple[int, ...]], merges: Sequence[Merge]
    ):
        self._span = dict.fromkeys(
            [*base_tokens, *(merged for *_, merged in merges)], 1
        )
        for left, _, merged in reversed(merges):
            self._span[left] += self._span[merged]
        self.bit, self._unborn, n_bits = {}, {}, 0
        for token in base_tokens:
            n_bits = self._reserve(token, n_bits)
        self._start = tuple(
            _page_mask(0, n_bits, page) for page in range(n_bits // _PAGE_BITS + 1)
        )
        self.target = dict.fromkeys(base_tokens, self._start)

    def add(self, left: int, right: int, merged: int) -> None:
        """Apply a merge. Arcs change only if its two tokens are adjacent on an accepting path."""
        low = self._unborn[right]
        high = self.bit[right] + 1
        self._unborn[left] = self._reserve(merged, self._unborn[left])
        last_page, bit = divmod(self.bit[right], _PAGE_BITS)
        if (
            left in self.target
            and right in self.target
            and self.target[left][last_page] >> bit & 1
        ):
            self.target[merged] = self.target[right]
            new_state = list(self.target[left])
            for page in range(low // _PAGE_BITS, last_page + 1):
                new_state[page] &= ~_page_mask(low, high, page)
            self.target[left] = tuple(new_state)

    def tables(self, tokens: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's target state, each state's page indices, and each page's bytes."""
        states, pages = {self._start: 0}, {}
        targets = [
            states.setdefault(self.target.get(t, self._start), len(states))
            for t in tokens
        ]
        rows = [
            [pages.setdefault(page, len(pages)) for page in state] for state in states
        ]
        buffer = b"".join(page.to_bytes(_PAGE_BITS // 8, "little") for page in pages)
        page_bytes = np.frombuffer(buffer, np.uint8).reshape(len(pages), -1)
        return np.array(targets, np.int32), np.array(rows, np.int32), page_bytes

    def _reserve(self, token: int, start_bit: int) -> int:
        self._unborn[token], self.bit[token] = (
            start_bit,
            start_bit + self._span[token] - 1,
        )
        return start_bit + self._span[token]


def _page_mask(low: int, high: int, page: int) -> int:
    """Return a mask for the part of the bit range ``[low, high)`` that falls within ``page``."""
    low, high = (
        min(max(bound - page * _PAGE_BITS, 0), _PAGE_BITS) for bound in (low, high)
    )
    return (1 << high) - (1 << low)


class _LabelTrie:
    """A trie for longest-prefix matching. ``shorter`` maps each label to the next-longest match."""

    def __init__(self, vocab: Mapping[int, tuple[int, ...]], tokens: range):
        edges, token_at = {}, [_NO_TOKEN]
        self.shorter = np.full(len(tokens), _NO_TOKEN, np.int32)
        for token in sorted(vocab, key=lambda token: len(vocab[token])):
            node = 0
            for symbol in vocab[token]:
                parent = node
                node = edges.setdefault(node << _SYMBOL_BITS | symbol, len(token_at))
                if node == len(token_at):
                    token_at.append(token_at[parent])
            self.shorter[token], token_at[node] = token_at[node], token
        self._edges = KeyIndex(np.array(list(edges), np.uint64))
        self._token_at = np.array(token_at, np.int32)

    def longest(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest matching label at each position."""
        nodes = np.zeros(len(symbols), np.uint64)
        positions, depth = np.arange(len(symbols)), 0
        while len(positions):
            next_symbols = symbols[positions + depth]
            children = (
                self._edges.find(nodes[positions] << _SYMBOL_BITS | next_symbols) + 1
            )
            matched = np.flatnonzero(children)
            nodes[positions[matched]] = children[matched]
            positions = positions[matched[next_symbols[matched] < WORD_END]]
            depth = depth + 1
        return self._token_at[nodes]

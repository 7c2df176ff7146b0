"""Single-pass greedy WordPiece token counting (Song et al., "Fast WordPiece tokenization", 2021)."""

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from adrank.llm.kernels.words import chunks, remembering, split_words

_WORD_START, _CONTINUATION, _DEAD = 0, 1, -1


class LongestMatchAutomaton:
    """Two tries with failure links: one of word-initial pieces and one of continuation pieces.

    When the next character has no transition, greedy matching pops pieces off the consumed text
    until the remaining suffix is in the continuation trie. Each node stores that pop count and a
    failure link to the suffix's node, so matching never backtracks or builds substrings.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self.children: list[dict[str, int]] = [{}, {}]
        terminals = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminals |= {
            self._insert(_CONTINUATION, piece) for piece in continuation_pieces if piece
        }
        nodes = range(len(self.children))
        self.failure = [_CONTINUATION if node in terminals else _DEAD for node in nodes]
        self.pops = [int(node in terminals) for node in nodes]
        self._link(_CONTINUATION, terminals)
        self._link(_WORD_START, terminals)

    def count(self, word: str) -> int:
        """Return the number of pieces in a non-empty word, or 0 if it cannot be tokenized."""
        children = self.children
        failure = self.failure
        pops = self.pops
        node, num_pieces = _WORD_START, 0
        for char in word:
            while (child := children[node].get(char)) is None:
                num_pieces += pops[node]
                if (node := failure[node]) == _DEAD:
                    return 0
            node = child
        while node != _CONTINUATION:
            num_pieces += pops[node]
            if (node := failure[node]) == _DEAD:
                return 0
        return num_pieces

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            node = self.children[node].setdefault(char, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _link(self, root: int, terminals: set[int]) -> None:
        """Build failure links breadth-first, so a node's shorter suffixes are linked before it."""
        queue = deque([root])
        while queue:
            parent = queue.popleft()
            for char, node in self.children[parent].items():
                queue.append(node)
                if node in terminals:
                    continue
                fallback = self.failure[parent]
                num_pops = self.pops[parent]
                while fallback != _DEAD and char not in self.children[fallback]:
                    fallback, num_pops = (
                        self.failure[fallback],
                        num_pops + self.pops[fallback],
                    )
                if fallback != _DEAD:
                    self.failure[node], self.pops[node] = (
                        self.children[fallback][char],
                        num_pops,
                    )


def count_pieces(
    automaton: LongestMatchAutomaton, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Compute ``n_words``, ``n_tokens`` and ``n_unknown`` for each text."""
    count_cached = remembering(lambda words: list(map(automaton.count, words)))
    for texts in batches:
        for chunk in chunks(texts):
            words = split_words(texts[chunk])
            piece_counts = np.array(count_cached(words.distinct), dtype=np.int64)
            unknown_counts = words.totals(piece_counts == 0)
            yield pa.StructArray.from_arrays(
                [
                    np.diff(words.starts),
                    words.totals(piece_counts) + unknown_counts,
                    unknown_counts,
                ],
                ["n_words", "n_tokens", "n_unknown"],
            )
